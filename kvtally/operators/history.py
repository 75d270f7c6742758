"""What the write log says about the past: versions of keys, daily counts, hot keys.

All three take good writes only (a key and a known table), match table names as
the upsert jobs do, count replayed copies of a write once and ignore arrival
times.  No step gathers all writes of a hot key in one task: writes are reduced
per key and hour, per key and day, or per key before any window sees them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kvtally.operators.writes import good_writes, resolve_tables

KEY = ["table_id", "num_key"]
_HOUR_MICROS = 3_600_000_000


def _periods(moment: str, micros: int) -> Column:
    """Whole UTC periods since 1970, whatever the session's time zone."""
    return F.floor(F.unix_micros(moment) / F.lit(micros)).cast("int")


def key_history(current: DataFrame, log: DataFrame, catalog: DataFrame) -> DataFrame:
    """``table_id, num_key, version, num_val, valid_from, valid_to``: every value a key has held.

    The rows of ``current`` are the oldest versions and have no ``valid_from``;
    the last version of a key has no ``valid_to``.  Of writes to a key with one
    ``written_at`` the greatest ``write_id`` counts.  Versions are numbered within
    each hour of a key and then across its hours, so a key written all the time
    is spread over as many tasks as it has hours.  Across the hours go only the
    starting rows and the first version of each hour, which stands for the others.
    """
    # starting rows come before every hour, writes without a time right after them
    before_all = -(1 << 31)
    no_time = F.lit(None).cast("timestamp")
    keyed = F.col("table_id").isNotNull() & F.col("num_key").isNotNull()
    of_hour = Window.partitionBy(*KEY, "hour")
    in_hour = of_hour.orderBy("valid_from")
    writes = (good_writes(resolve_tables(log, catalog)).where(keyed)
              .withColumn("hour", F.coalesce(_periods("written_at", _HOUR_MICROS), F.lit(before_all + 1)))
              .repartition(*KEY, "hour")
              .groupBy(*KEY, "hour", F.col("written_at").alias("valid_from"))
              .agg(F.max(F.struct("write_id", "num_val")).alias("w"))
              .select(*KEY, "hour", "valid_from", "w.num_val", F.row_number().over(in_hour).alias("place"),
                      F.lead("valid_from").over(in_hour).alias("next"), F.count(F.lit(1)).over(of_hour).alias("n")))
    start = current.where(keyed).select(
        *KEY, F.lit(before_all).alias("hour"), no_time.alias("valid_from"), "num_val", F.lit(1).cast("long").alias("n"))

    earlier = Window.partitionBy(*KEY).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    firsts = (start.unionByName(writes.where("place = 1").select(*start.columns)).select(
        "*", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"),
        F.expr("lead(valid_from) IGNORE NULLS OVER (PARTITION BY table_id, num_key ORDER BY hour)").alias("next_hour"))
        .withColumn("v", F.struct(F.lit(1).alias("place"), "num_val", "valid_from", no_time.alias("next")))
        .drop("num_val", "valid_from"))
    # Only hours with several versions meet their writes again.  As a left join this needs the
    # same columns of ``firsts`` as the other hours do, so one shuffle serves both.
    each = writes.where("n > 1").select(*KEY, "hour", F.struct("place", "num_val", "valid_from", "next").alias("each"))
    several = (firsts.where("n > 1").join(each, [*KEY, "hour"], "left")
               .withColumn("v", F.coalesce("each", "v")).drop("each"))
    return firsts.where("n = 1").unionByName(several).select(
        *KEY, (F.col("before") + F.col("v.place")).alias("version"), "v.num_val", "v.valid_from",
        F.coalesce("v.next", "next_hour").alias("valid_to"))


def daily_value_counts(current: DataFrame, log: DataFrame, catalog: DataFrame) -> DataFrame:
    """``table_id, num_val, day, cnt, change``: how many keys hold a value at the end of each
    UTC day on which that number changed.

    Per key only the last write of a day matters, an aggregate that combines on
    the map side; each such step takes one from the count of the old value and
    adds one to the new value's.  The starting rows are steps before the first day.
    """
    day = F.date_from_unix_date(_periods("written_at", 24 * _HOUR_MICROS)).alias("day")
    steps = (good_writes(resolve_tables(log, catalog)).groupBy(*KEY, day)
             .agg(F.max(F.struct("written_at", "write_id", "num_val")).alias("w"))
             .select(*KEY, "day", "w.num_val")
             .unionByName(current.select(*KEY, F.lit(None).cast("date").alias("day"), "num_val")))
    held = F.struct("num_val")
    old = F.lag(held).over(Window.partitionBy(*KEY).orderBy(F.col("day").asc_nulls_first()))
    moves = F.array_compact(F.array(
        F.struct("num_val", F.lit(1).alias("by")),
        F.when(F.col("old").isNotNull(), F.struct(F.col("old.num_val").alias("num_val"), F.lit(-1).alias("by")))))
    changes = (steps.withColumn("old", old).select("table_id", "day", F.inline(moves))
               .groupBy("table_id", "num_val", "day").agg(F.sum("by").alias("change")).filter("change <> 0"))
    so_far = Window.partitionBy("table_id", "num_val").orderBy(F.col("day").asc_nulls_first())
    return (changes.withColumn("cnt", F.sum("change").over(so_far)).filter("day IS NOT NULL")
            .select("table_id", "num_val", "day", "cnt", "change"))


def merged_with_origin(current: DataFrame, log: DataFrame, catalog: DataFrame) -> DataFrame:
    """``table_id, num_key, num_val, written``: all tables after the upsert, and whether a write gave the value.

    Stored rows rank below every write, so one aggregation over both merges them
    and reads the log once.
    """
    stored = current.select(*KEY, F.lit(0).alias("rank"), F.lit(None).cast("timestamp").alias("written_at"),
                            F.lit(None).cast("long").alias("write_id"), "num_val")
    writes = good_writes(resolve_tables(log, catalog)).withColumn("rank", F.lit(1))
    return (stored.unionByName(writes).groupBy(*KEY)
            .agg(F.max(F.struct("rank", "written_at", "write_id", "num_val")).alias("w"))
            .select(*KEY, "w.num_val", (F.col("w.rank") == 1).alias("written")))


def hot_keys(log: DataFrame, catalog: DataFrame, n: int = 10) -> DataFrame:
    """``table_id, place, num_key, writes, table_writes``: the ``n`` most written keys of each table.

    Equally written keys are placed by ``num_key``.  The ranking keeps only a
    task's first ``n`` keys of a table before the shuffle.
    """
    writes = (good_writes(resolve_tables(log, catalog)).groupBy(*KEY)
              .agg(F.count_distinct("write_id").alias("writes")))
    place = F.row_number().over(Window.partitionBy("table_id").orderBy(F.desc("writes"), "num_key"))
    totals = writes.groupBy("table_id").agg(F.sum("writes").alias("table_writes"))
    return (writes.withColumn("place", place).filter(F.col("place") <= n).join(totals, "table_id")
            .select("table_id", "place", "num_key", "writes", "table_writes"))
