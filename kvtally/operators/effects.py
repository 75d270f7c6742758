"""What client writes did to keyed tables, what undoing some of them restores, and how tables agree.

All take good writes as ``kvtally.operators.writes`` defines them; replayed copies of a
write count once.  Two nulls are equal values, null and a number are not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEY = ["table_id", "num_key"]
_DAY_MICROS = 86_400_000_000
_WRITE = "struct(written_at, write_id, num_val)"


def write_effects(current: DataFrame, good: DataFrame) -> DataFrame:
    """``write_id, table_id, num_key, effect, old_val, new_val``: what each write did when it arrived.

    ``good`` has ``arrived_at`` beside the columns of good writes.  A write is
    ``overtaken`` if a newer one to its key had arrived before it; else it
    ``created`` the key, left its value the ``same`` or ``changed`` it.

    Each write is compared with the newest one before it: within the day of its
    arrival, and over the days before, of which a key has one row each.  So the
    writes to a hot key are spread over as many tasks as it has days.
    """
    good = good.dropDuplicates(["write_id", *KEY]).withColumn("day", F.floor(F.unix_micros("arrived_at") / F.lit(_DAY_MICROS)))
    days = good.groupBy(*KEY, "day").agg(F.max(F.expr(_WRITE)).alias("newest"))
    days = days.select(*KEY, "day", F.max("newest").over(
        Window.partitionBy(*KEY).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)).alias("earlier"))
    in_day = Window.partitionBy(*KEY, "day").orderBy("arrived_at", "write_id").rowsBetween(Window.unboundedPreceding, -1)
    steps = (good.withColumn("before", F.max(F.expr(_WRITE)).over(in_day)).join(days, [*KEY, "day"])
             .withColumn("before", F.greatest("before", "earlier")))
    start = current.select(*KEY, F.col("num_val").alias("start_val"), F.lit(True).alias("stored"))
    old = F.when(F.col("before").isNotNull(), F.col("before.num_val")).otherwise(F.col("start_val"))
    overtaken = F.col("before").isNotNull() & (
        F.struct("before.written_at", "before.write_id") > F.struct("written_at", "write_id"))
    effect = (F.when(overtaken, "overtaken").when(F.col("before").isNull() & F.col("stored").isNull(), "created")
              .when(old.eqNullSafe(F.col("num_val")), "same").otherwise("changed"))
    return (steps.join(start, KEY, "left")
            .select("write_id", *KEY, effect.alias("effect"), old.alias("old_val"),
                    F.when(overtaken, old).otherwise(F.col("num_val")).alias("new_val")))


def reverted_keys(current: DataFrame, good: DataFrame, faulty: Column) -> DataFrame:
    """The keys that hold another value once the ``faulty`` writes are taken back.

    ``table_id, num_key, action, bad_val, good_val, written_at, write_id``: ``remove``
    for keys that only faulty writes made, else ``restore``, with the write that the
    good value comes from (null for a value of ``current``).
    """
    newest = good.groupBy(*KEY).agg(F.max(F.expr(_WRITE)).alias("bad"), F.max(F.when(~faulty, F.expr(_WRITE))).alias("good"))
    newest = newest.filter(~F.col("bad").eqNullSafe(F.col("good")))
    start = current.select(*KEY, F.col("num_val").alias("start_val"), F.lit(True).alias("stored"))
    good_val = F.when(F.col("good").isNotNull(), F.col("good.num_val")).otherwise(F.col("start_val"))
    remove = F.col("good").isNull() & F.col("stored").isNull()
    return (newest.join(start, KEY, "left").filter(remove | ~good_val.eqNullSafe(F.col("bad.num_val")))
            .select(*KEY, F.when(remove, "remove").otherwise("restore").alias("action"), F.col("bad.num_val").alias("bad_val"),
                    good_val.alias("good_val"), "good.written_at", "good.write_id"))


def changed_rows(earlier: DataFrame, newer: DataFrame) -> DataFrame:
    """The rows of ``newer`` (``table_id, num_key, num_val``) that ``earlier`` lacks or holds with another value."""
    same = [F.col(f"n.{c}") == F.col(f"e.{c}") for c in KEY] + [F.col("n.num_val").eqNullSafe(F.col("e.num_val"))]
    return newer.alias("n").join(earlier.alias("e"), same, "left_anti").select(*KEY, "num_val")


def table_agreement(family: DataFrame) -> DataFrame:
    """``table_a, table_b, shared_keys, equal_vals`` for every two tables with a common key.

    A key gives one pair for every two of the tables that hold it, at most as many as the
    family has; pairs are added up before they are shuffled.
    """
    of_key = family.groupBy("num_key").agg(F.sort_array(F.collect_set(F.struct("table_id", "num_val"))).alias("held"))
    pairs = (of_key.select("held", F.explode("held").alias("a")).select("a", F.explode("held").alias("b"))
             .filter("a.table_id < b.table_id"))
    return pairs.groupBy(F.col("a.table_id").alias("table_a"), F.col("b.table_id").alias("table_b")).agg(
        F.count(F.lit(1)).alias("shared_keys"),
        F.count_if(F.col("a.num_val").eqNullSafe(F.col("b.num_val"))).alias("equal_vals"))
