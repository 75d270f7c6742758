"""Operators on one bag of numbers: the number table's ``num_val`` column.

Every function takes a DataFrame with a ``num_val`` column (and ``num_key``
where the result keeps it) and returns a lazy DataFrame.  Factorials are
computed once per distinct value, never per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kvtally.functions.factorial import exact_factorial
from kvtally.functions.text import decimal_text
from kvtally.schema import MAX_FACTORIAL_N


def select_values(numbers: DataFrame) -> DataFrame:
    """The value column only, as exact 64-bit integers; duplicates and nulls kept."""
    return numbers.select(F.col("num_val").cast("long").alias("num_val"))


def key_by_string(numbers: DataFrame) -> DataFrame:
    """Each row with ``num_str``, the decimal text of its value (null for null)."""
    return numbers.select("num_key", "num_val", decimal_text("num_val").alias("num_str"))


def distinct_values(numbers: DataFrame) -> DataFrame:
    """The set of values; a null value appears once if any row has it."""
    return select_values(numbers).distinct()


def value_counts(numbers: DataFrame) -> DataFrame:
    """How often each value occurs (a word count over numbers).

    Null is its own group and counts are 64-bit.  The aggregation is partial on
    the map side, so a value held by a third of all rows still shuffles only one
    partial count per input partition.
    """
    return select_values(numbers).groupBy("num_val").agg(F.count(F.lit(1)).alias("cnt"))


def _spread(values: DataFrame, key: str = "num_val") -> DataFrame:
    # The distinct values are few, and adaptive execution would merge them into
    # a single partition; spread them over the cluster so the factorials are
    # computed by many Python workers at once.
    n = values.sparkSession.sparkContext.defaultParallelism
    return values.repartition(n, key)


def factorials_of(values: DataFrame, max_n: int = MAX_FACTORIAL_N) -> DataFrame:
    """``num_val, factorial`` for a DataFrame of *distinct* values."""
    return _spread(values).select(
        "num_val", exact_factorial("num_val", max_n).alias("factorial"))


def factorial_table(numbers: DataFrame, max_n: int = MAX_FACTORIAL_N) -> DataFrame:
    """One row per distinct value with its exact factorial as decimal digits.

    The plan is scan (``num_val`` only) -> partial distinct -> shuffle -> final
    distinct -> spread -> Arrow factorial.  ``"1"`` for ``n <= 1``, null for
    null; a value above ``max_n`` fails the job.
    """
    return factorials_of(distinct_values(numbers), max_n)


def join_on_key(numbers: DataFrame, max_n: int = MAX_FACTORIAL_N) -> DataFrame:
    """The factorial table built as a join on the values' decimal text.

    Left: each distinct non-null value keyed by its text; right: the same text
    keyed to the factorial; inner join on ``num_str``.  Both sides come from one
    distinct set, whose shuffle Spark reuses, and nulls find no partner.  The
    result equals :func:`factorial_table` without its null row.
    """
    values = distinct_values(numbers).where(F.col("num_val").isNotNull())
    left = values.select(decimal_text("num_val").alias("num_str"), "num_val")
    right = factorials_of(values, max_n).select(
        decimal_text("num_val").alias("num_str"), "factorial")
    return left.join(right, "num_str", "inner").select("num_str", "num_val", "factorial")


def with_factorial(numbers: DataFrame, max_n: int = MAX_FACTORIAL_N) -> DataFrame:
    """Every row with the exact factorial of its value.

    Factorials are computed on the distinct values and joined back on
    ``num_val``.  Adaptive execution broadcasts the factorial side only when
    its measured size is under the broadcast threshold and falls back to a
    sort-merge join, with skewed values split, when it is not.  Null values
    keep their row and get a null factorial.
    """
    facts = factorial_table(numbers, max_n)
    rows = numbers.select("num_key", F.col("num_val").cast("long").alias("num_val"))
    return rows.join(facts, "num_val", "left").select("num_key", "num_val", "factorial")
