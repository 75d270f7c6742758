"""Last-write-wins loading of a client write log into keyed tables.

A write names its table as the client typed it; the table is found by trimming
surrounding white space and ignoring case.  Writes without a key or to a
table the catalog does not list go to quarantine.  Among the good writes to
one ``(table_id, num_key)``, the greatest ``written_at`` wins and ties go to
the greater ``write_id``; arrival order plays no part, so late writes never
overwrite newer ones.

The winner is a ``max`` over a struct, an aggregate that combines on the map
side: replayed copies of a write and hot keys written thousands of times
collapse to one partial row per partition before the shuffle.  Copies need no
separate de-duplication, since the maximum of equal rows is that row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kvtally.functions.text import trim_space

REASON_NO_KEY = "no_key"
REASON_UNKNOWN_TABLE = "unknown_table"


def resolve_tables(writes: DataFrame, catalog: DataFrame) -> DataFrame:
    """The write log with ``table_id`` (null for an unknown table) and ``reason``
    (null for a good write)."""
    names = catalog.select(F.lower(trim_space("table_name")).alias("_table"), "table_id")
    tagged = writes.withColumn("_table", F.lower(trim_space("table_name")))
    joined = tagged.join(names, "_table", "left").drop("_table")
    reason = (F.when(F.col("num_key").isNull(), F.lit(REASON_NO_KEY))
              .when(F.col("table_id").isNull(), F.lit(REASON_UNKNOWN_TABLE)))
    return joined.withColumn("reason", reason)


def quarantine(resolved: DataFrame) -> DataFrame:
    """``write_id, table_name, reason``: one row per bad write, repeats once."""
    bad = resolved.where(F.col("reason").isNotNull())
    return bad.select("write_id", "table_name", "reason").dropDuplicates(["write_id"])


def validate_writes(writes: DataFrame, catalog: DataFrame) -> DataFrame:
    """The writes that cannot be applied, with the reason."""
    return quarantine(resolve_tables(writes, catalog))


def good_writes(resolved: DataFrame) -> DataFrame:
    return resolved.where(F.col("reason").isNull()).select(
        "table_id", "num_key", "num_val", "written_at", "write_id")


def last_writes(good: DataFrame) -> DataFrame:
    """``table_id, num_key, num_val, written_at, write_id``: the winning write per key."""
    winner = F.max(F.struct("written_at", "write_id", "num_val")).alias("w")
    return (good.groupBy("table_id", "num_key").agg(winner)
            .select("table_id", "num_key", "w.num_val", "w.written_at", "w.write_id"))


def load_keyed(writes: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row per written ``(table_id, num_key)``: its last value and write time."""
    return last_writes(good_writes(resolve_tables(writes, catalog))).select(
        "table_id", "num_key", "num_val", "written_at")


def merge_into(current: DataFrame, winners: DataFrame) -> DataFrame:
    """Stored rows with the winning writes applied: ``table_id, num_key, num_val``.

    Existing rows lose to any write.  The stored side passes through a left
    anti join against the written keys, so when the writes are small adaptive
    execution broadcasts them and the stored tables are read once without a
    shuffle; otherwise both sides are sort-merged on the key.
    """
    keys = ["table_id", "num_key"]
    kept = current.select("table_id", "num_key", "num_val").join(
        winners.select(*keys), keys, "left_anti")
    return kept.unionByName(winners.select("table_id", "num_key", "num_val"))


def upsert_writes(current: DataFrame, writes: DataFrame, catalog: DataFrame) -> DataFrame:
    """All rows of all tables after merging the write log into ``current``."""
    winners = last_writes(good_writes(resolve_tables(writes, catalog)))
    return merge_into(current, winners)
