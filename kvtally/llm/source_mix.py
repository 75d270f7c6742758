"""Mix document sources to target weights by repeating documents.

The words of each source are summed, a source's repetition rate is its target
over its size, and each document is taken ``floor(rate)`` times plus once more
with probability ``rate - floor(rate)``, decided by a seeded hash of its id.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5.0, 2.0, 1.0)
MAX_REPEATS = 3
#: Seeds tried per source; the one whose extra copies come nearest the target is used.
SEEDS = 32


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS,
                   max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``source, source_size, weight, target`` from one row per source.

    Sources in code-point order, null last, take the weights in turn and share
    the total size by them.  No target exceeds ``max_repeats`` times its
    source's size; what that leaves over goes to the other sources by weight.
    Sharing it again and again ends at one level ``target = level * weight`` for
    every source below its limit, so the level is found by adding up sources in
    the order in which they reach their limit.  The windows see one row per
    source, never documents.
    """
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    limit = F.col("source_size") * F.lit(max_repeats)
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (
        sizes
        .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")))
        .withColumn("limit", limit.cast("double"))
        .withColumn("left", F.sum("source_size").over(everything)
                    - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
        .withColumn("weight_left", F.sum("weight").over(everything)
                    - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
        # the first source whose limit lies above the level that remains sets the level
        .withColumn("level", F.min(F.when(
            F.col("left") * F.col("weight") <= F.col("limit") * F.col("weight_left"),
            F.struct(F.col("limit") / F.col("weight"), (F.col("left") / F.col("weight_left")).alias("level")))).over(everything)["level"])
        .withColumn("target", F.least("limit", F.coalesce(F.col("level") * F.col("weight"), F.col("limit"))))
        .select("source", "source_size", "weight", "target")
    )


def _draw(seed: int, id_column: str) -> Column:
    """A number in [0, 1) that depends on the seed and the document's id alone."""
    return F.pmod(F.xxhash64(F.lit(seed), F.col(id_column)), F.lit(1 << 52)) / F.lit(float(1 << 52))


def mix_copies(spark: SparkSession, docs: DataFrame, weights: tuple[float, ...] = WEIGHTS,
               max_repeats: int = MAX_REPEATS, seeds: int = SEEDS) -> DataFrame:
    """``doc_id, source, size, source_size, target, copies``, one row per document.

    ``size`` is the document's number of words; a null or empty text has none.
    Every source, null among them, is a source of its own.  Rows with the same
    id are taken alike.  An empty table gives an empty result.  Of ``seeds``
    seeds, each source uses the one whose copies come nearest its target, so a
    few very long documents do not carry a small source away from it.
    """
    sizes = docs.select(
        "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
    ).checkpoint()
    targets = source_targets(sizes.groupBy("source").agg(F.sum("size").alias("source_size")),
                             weights, max_repeats)
    rate = F.when(F.col("source_size") > 0, F.least(F.col("target") / F.col("source_size"),
                                                    F.lit(float(max_repeats)))).otherwise(0.0)
    rates = targets.withColumn("rate", rate).withColumnRenamed("source", "s").checkpoint()
    rated = sizes.join(rates, F.col("source").eqNullSafe(F.col("s"))).drop("s")
    whole, part = F.floor("rate"), F.col("rate") - F.floor("rate")
    extra = [F.sum(F.when(_draw(i, "doc_id") < part, F.col("size")).otherwise(0)).alias(f"extra_{i}")
             for i in range(seeds)]
    missed = [F.struct(F.abs(F.col(f"extra_{i}") - (F.col("target") - whole * F.col("source_size"))).alias("by"),
                       F.lit(i).alias("seed")) for i in range(seeds)]
    chosen = (
        rated.groupBy("source", "source_size", "target", "rate").agg(*extra)
        .select(F.col("source").alias("s"), F.array_min(F.array(*missed))["seed"].alias("seed"))
    )
    draw = reduce(lambda rest, i: F.when(F.col("seed") == i, _draw(i, "doc_id")).otherwise(rest),
                  range(seeds), F.lit(1.0))
    return (
        rated.join(chosen, F.col("source").eqNullSafe(F.col("s"))).drop("s")
        .withColumn("copies", (whole + F.when(draw < part, 1).otherwise(0)).cast("int"))
        .select("doc_id", "source", "size", "source_size", "target", "copies")
    )


def mixed_documents(spark: SparkSession, docs: DataFrame, **options) -> DataFrame:
    """The documents themselves, each repeated as often as the mix takes it."""
    taken = mix_copies(spark, docs, **options).select(
        F.col("doc_id").alias("taken_id"), F.col("source").alias("taken_source"), "copies").distinct()
    return (
        docs.join(taken, F.col("doc_id").eqNullSafe(F.col("taken_id")) & F.col("source").eqNullSafe(F.col("taken_source")))
        .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
        .filter("copies > 0")
        .select(*docs.columns)
    )


def source_mix_query(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the words that the mix takes of it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return mix_copies(spark, docs).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
