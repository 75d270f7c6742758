"""Seeded generation of keyed integer tables.

A number table of ``100 * volume`` rows with keys from 0 and values of
``value_bits`` bits, and a family of ``tables`` tables of ``volume`` rows each
with keys restarting at 0.  A row's value depends only on the seed, its table
and its key, never on partitioning or row order: it is the first 8 hex digits
of ``md5('<seed>:<table_id>:<num_key>')`` read as an integer, modulo
``2^value_bits``.  The same rows come out for any number of partitions, and an
SQL engine with ``md5`` can produce them too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kvtally import schema as S


def seeded_value(seed: int, table_id: Column, num_key: Column, value_bits: int) -> Column:
    digest = F.md5(F.concat_ws(":", F.lit(str(seed)), table_id.cast("string"),
                               num_key.cast("string")))
    as_int = F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")
    return F.pmod(as_int, F.lit(1 << value_bits)).cast("long")


def generate_numbers(spark: SparkSession, volume: int, seed: int = 42,
                     value_bits: int = 7, partitions: int | None = None) -> DataFrame:
    """``num_key bigint, num_val bigint``: ``100 * volume`` rows."""
    ids = spark.range(0, 100 * volume, 1, partitions)
    return ids.select(F.col("id").alias("num_key"),
                      seeded_value(seed, F.lit(S.NUMBER_TABLE_ID), F.col("id"), value_bits)
                      .alias("num_val"))


def generate_table_family(spark: SparkSession, volume: int, seed: int = 42,
                          value_bits: int = 4, tables: int = S.FAMILY_SIZE,
                          partitions: int | None = None) -> DataFrame:
    """``table_id int, num_key bigint, num_val bigint``: ``tables`` tables of ``volume`` rows."""
    ids = spark.range(0, tables * volume, 1, partitions)
    table_id = (F.floor(F.col("id") / volume) + 1).cast("int")
    num_key = F.col("id") % volume
    return ids.select(table_id.alias("table_id"), num_key.alias("num_key"),
                      seeded_value(seed, table_id, num_key, value_bits).alias("num_val"))
