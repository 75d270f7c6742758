"""Operators over a family of tables held in one DataFrame.

All family tables live in one DataFrame tagged by ``table_id``, so a per-table
result is one grouped aggregation over one scan instead of one job per table.
Tables are never merged: every grouping key starts with ``table_id``.
Aggregations combine on the map side first, so a table that holds a third of
all rows reaches the shuffle as a handful of partial rows per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kvtally.operators.values import factorials_of
from kvtally.schema import MAX_FACTORIAL_N


def value_counts_per_table(family: DataFrame) -> DataFrame:
    """``table_id, num_val, cnt``: rows per value in each table; null is a value."""
    return (family.groupBy("table_id", "num_val")
            .agg(F.count(F.lit(1)).alias("cnt")))


def factorial_table_per_table(family: DataFrame,
                              max_n: int = MAX_FACTORIAL_N) -> DataFrame:
    """Exact factorials of the distinct values of each table, tables kept apart.

    A value that occurs in many tables is still computed once: factorials are
    taken over the distinct values of the whole family and joined back to the
    distinct ``(table_id, num_val)`` pairs with a null-safe key.
    """
    pairs = family.select("table_id", "num_val").distinct()
    facts = factorials_of(pairs.select("num_val").distinct(), max_n).withColumnRenamed("num_val", "value")
    joined = pairs.join(facts, F.col("num_val").eqNullSafe(F.col("value")), "left")
    return joined.select("table_id", "num_val", "factorial")


def missing_values_per_table(family: DataFrame, low: int = 0, high: int = 15) -> DataFrame:
    """For each table with rows, the values in ``low..high`` that never occur in it.

    Each table is reduced to a bit mask of the in-range values it holds (a
    partial ``bit_or`` aggregate); the mask is then expanded over the fixed
    range.  Nulls and out-of-range values neither fill nor add gaps.
    """
    if high - low >= 63:
        raise ValueError("the value range must have at most 63 values")
    in_range = F.col("num_val").between(low, high)
    bit = F.when(in_range, F.expr(f"shiftleft(CAST(1 AS BIGINT), CAST(num_val - {low} AS INT))"))
    masks = family.groupBy("table_id").agg(
        F.coalesce(F.bit_or(bit), F.lit(0).cast("long")).alias("mask"))
    values = F.explode(F.sequence(F.lit(low).cast("long"), F.lit(high).cast("long")))
    expanded = masks.select("table_id", "mask", values.alias("num_val"))
    present = F.expr(f"shiftright(mask, CAST(num_val - {low} AS INT)) & 1")
    return expanded.where(present == 0).select("table_id", "num_val")


def top_values_per_table(family: DataFrame) -> DataFrame:
    """For each table, every non-null value whose count equals the table's highest
    count, ties kept.

    The per-table maximum is an aggregate over the count rows, joined back on
    ``(table_id, cnt)``; no table's values are gathered into one task.
    """
    counts = value_counts_per_table(family.where(F.col("num_val").isNotNull()))
    best = counts.groupBy("table_id").agg(F.max("cnt").alias("cnt"))
    return counts.join(best, ["table_id", "cnt"], "inner").select("table_id", "num_val", "cnt")


def table_profile(tables: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row per catalog table, empty tables included: row and null counts,
    distinct non-null values, min and max, and values outside the table's
    intended width ``0 .. 2^value_bits - 1``.

    ``tables`` holds every table of the keyspace, tagged by ``table_id``.  The
    scan is first reduced to counts per ``(table_id, num_val)``; only that small
    result meets the catalog.
    """
    return _profile(value_counts_per_table(tables), catalog, {"out_of_range": "cnt"})


def table_profile_with_origin(merged: DataFrame, catalog: DataFrame) -> DataFrame:
    """:func:`table_profile` and ``written_out_of_range``: the out-of-range values
    of rows whose ``written`` is true."""
    counts = merged.groupBy("table_id", "num_val").agg(
        F.count(F.lit(1)).alias("cnt"), F.count_if("written").alias("written"))
    return _profile(counts, catalog, {"out_of_range": "cnt", "written_out_of_range": "written"})


def _profile(counts: DataFrame, catalog: DataFrame, outside_counts: dict[str, str]) -> DataFrame:
    """The profile from counts per value; each entry of ``outside_counts`` adds up one
    of their columns over the values outside a table's width."""
    bits = catalog.select("table_id", "value_bits")
    top = F.expr("shiftleft(CAST(1 AS BIGINT), value_bits) - 1")
    outside = F.col("num_val").isNotNull() & ((F.col("num_val") < 0) | (F.col("num_val") > top))
    stats = (counts.join(bits, "table_id", "left")
             .groupBy("table_id")
             .agg(F.sum("cnt").alias("rows"),
                  F.sum(F.when(F.col("num_val").isNull(), F.col("cnt"))).alias("null_vals"),
                  F.count("num_val").alias("distinct_vals"),
                  F.min("num_val").alias("min_val"),
                  F.max("num_val").alias("max_val"),
                  *[F.sum(F.when(outside, F.col(of))).alias(name) for name, of in outside_counts.items()]))
    zero = F.lit(0).cast("long")
    return (catalog.select("table_id").join(stats, "table_id", "left")
            .select("table_id",
                    F.coalesce("rows", zero).cast("long").alias("rows"),
                    F.coalesce("null_vals", zero).cast("long").alias("null_vals"),
                    F.coalesce("distinct_vals", zero).cast("long").alias("distinct_vals"),
                    F.col("min_val").cast("long").alias("min_val"),
                    F.col("max_val").cast("long").alias("max_val"),
                    *[F.coalesce(name, zero).cast("long").alias(name) for name in outside_counts]))
