"""Tables of vectors, packed so that a task compares many of them at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors in one packed row.
PACKED = 8192


def usable_vectors(vectors: DataFrame, *, zero: bool) -> DataFrame:
    """``vec_id, v`` (array of doubles) of the vectors that can be compared.

    Left out are null ids, null and empty vectors, those with a null, infinite
    or undefined component, zero vectors unless ``zero``, and vectors whose
    length is not the table's most frequent one.
    """
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    found = (vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("v"))
             .filter((F.size("v") > 0) & finite & F.col("vec_id").isNotNull()))
    if not zero:
        found = found.filter(F.exists("v", lambda x: x != 0))
    usual = found.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return found.filter(F.size("v") == (usual["n"] if usual else 0))


def packed(vectors: DataFrame, keys: list[str], parts: Column | int, ids: str, values: str) -> DataFrame:
    """One row per key and part with arrays of ids and vectors; parts are dealt by a hash of the id."""
    return (vectors.groupBy(*keys, F.pmod(F.xxhash64("vec_id"), parts).alias("part"))
            .agg(F.collect_list(F.struct("vec_id", "v")).alias("rows"))
            .select(*keys, F.col("part").alias(f"{ids}_part"), F.col("rows.vec_id").alias(ids), F.col("rows.v").alias(values)))


def unpacked(ids: pa.Scalar, values: pa.Scalar) -> tuple[np.ndarray, np.ndarray]:
    """Ids and the matrix of vectors of one packed row, in order of id."""
    number = ids.values.to_numpy(zero_copy_only=False)
    matrix = values.values.flatten().to_numpy(zero_copy_only=False).reshape(len(number), -1)
    order = np.argsort(number, kind="stable")
    return number[order], matrix[order]


def best_per_query(found: DataFrame, k: int, score: Column) -> DataFrame:
    """``query_id, rank, vec_id, score``: each query's first ``k`` by ``score`` and then ``vec_id``."""
    order = Window.partitionBy("query_id").orderBy(score, "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
