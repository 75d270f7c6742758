"""Bounded-memory estimates over a keyspace.

Both estimates keep a fixed-size summary per table, whatever the number of
rows or distinct values: a HyperLogLog++ register set for distinct counts and
a count-min sketch for value counts.  The sketch is itself a grouped count
over ``(table_id, hash row, bucket)``, so it is built with map-side partial
aggregation like any other count.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct_values(tables: DataFrame, rsd: float = 0.01) -> DataFrame:
    """``table_id, approx_distinct``: estimated distinct non-null values per table.

    HyperLogLog++ with relative standard deviation ``rsd``; nulls are ignored, a
    table of nulls only gives 0, and repeated rows do not change the estimate.
    """
    return (tables.groupBy("table_id")
            .agg(F.approx_count_distinct("num_val", rsd=rsd).cast("long")
                 .alias("approx_distinct")))


def count_min_shape(eps: float, delta: float) -> tuple[int, int]:
    """Width and depth of a count-min sketch with additive error ``eps * N``
    that holds with probability ``1 - delta`` per estimate."""
    return math.ceil(math.e / eps), math.ceil(math.log(1.0 / delta))


def approx_value_counts_per_table(family: DataFrame, eps: float = 0.001,
                                  delta: float = 0.01, seed: int = 17) -> DataFrame:
    """``table_id, num_val, approx_cnt`` from one count-min sketch per table.

    For a value with true count ``c`` in a table of ``N`` rows the estimate is
    never below ``c`` and, with probability ``1 - delta``, at most
    ``c + eps * N``.  Null is its own value; absent values give no row.  The
    sketch has ``depth x width`` cells per table, independent of the data size.
    """
    width, depth = count_min_shape(eps, delta)
    hash_row = F.explode(F.sequence(F.lit(0), F.lit(depth - 1))).alias("hash_row")

    def bucket():
        return F.pmod(F.xxhash64(F.col("num_val"), F.col("hash_row"), F.lit(seed)),
                      F.lit(width)).alias("bucket")

    cells = (family.select("table_id", "num_val", hash_row)
             .select("table_id", "hash_row", bucket())
             .groupBy("table_id", "hash_row", "bucket")
             .agg(F.count(F.lit(1)).alias("cell")))
    probes = (family.select("table_id", "num_val").distinct()
              .select("table_id", "num_val", hash_row)
              .select("table_id", "num_val", "hash_row", bucket()))
    return (probes.join(cells, ["table_id", "hash_row", "bucket"], "inner")
            .groupBy("table_id", "num_val")
            .agg(F.min("cell").alias("approx_cnt")))
