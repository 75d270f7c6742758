"""Exact top-k search by inner product, pruned block by block.

Candidates lie in blocks of neighbouring ids.  For every component a block
stores its largest and smallest value, whose products with a query's components
add up to a bound on any score in the block.  A query visits blocks from the
highest bound down, scores all vectors of a block from the block's own matrix,
and stops at the first bound below its k-th best score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kvtally.llm.vectors import PACKED, best_per_query, packed, unpacked, usable_vectors

BLOCK = 256
#: Vectors with a component from here on are searched apart, so that they do not slow down the others.
LARGE = 2.0 ** 20
LONG_MAX = (1 << 63) - 1
#: Added to a score of any size to make it positive, and the bytes that hold the sum.
OFFSET, OFFSET_BYTES = 1 << 2110, 264


def search_blocks(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, matrix: np.ndarray,
                  k: int, block: int = BLOCK) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query index, candidate id and score of each query's ``k`` best; ties go to smaller ids.

    Scores are exact: products are added as doubles while every partial sum is
    below 2**53, as 64-bit integers below 2**62, and as Python's integers beyond.
    """
    largest = np.abs(queries).max(initial=0), np.abs(matrix).max(axis=0, initial=0).sum()
    size = float(largest[0]) * float(largest[1])  # no score and no bound is larger
    if size < 2.0 ** 53:
        empty = -np.inf
    elif size < 2.0 ** 62:
        queries, matrix, empty = queries.astype(np.int64), matrix.astype(np.int64), -LONG_MAX
    else:
        whole = np.frompyfunc(int, 1, 1)
        queries, matrix, empty = whole(queries), whole(matrix), -OFFSET
    starts = np.arange(0, len(ids), block)
    high, low = np.maximum.reduceat(matrix, starts), np.minimum.reduceat(matrix, starts)
    bounds = np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T
    order = np.argsort(-bounds, axis=1, kind="stable")
    best_ids = np.full((len(queries), k), np.iinfo(np.int64).max)
    best = np.full((len(queries), k), empty, matrix.dtype)
    filled = np.zeros(len(queries), np.int64)
    for turn in range(len(starts)):
        visit = order[:, turn]
        open_ = (filled < k) | (bounds[np.arange(len(queries)), visit] >= best[:, -1])
        if not open_.any():
            break
        for b in np.unique(visit[open_]):
            rows = np.flatnonzero(open_ & (visit == b))
            here = slice(starts[b], starts[b] + block)
            own = queries[rows] @ matrix[here].T
            valid = ids[here][None, :] != query_ids[rows][:, None]
            scores = np.concatenate((best[rows], own), axis=1)
            names = np.concatenate((best_ids[rows], np.where(valid, ids[here], np.iinfo(np.int64).max)), axis=1)
            scores[:, k:][~valid] = empty
            # blocks are not visited in order of id, so ties are sorted by id first
            by_name = np.argsort(names, axis=1, kind="stable") if scores.dtype == object else None
            first = np.lexsort((names, -scores), axis=1)[:, :k] if by_name is None else np.take_along_axis(
                by_name, np.argsort(-np.take_along_axis(scores, by_name, axis=1), axis=1, kind="stable"), axis=1)[:, :k]
            best[rows] = np.take_along_axis(scores, first, axis=1)
            best_ids[rows] = np.take_along_axis(names, first, axis=1)
            filled[rows] += valid.sum(axis=1)
    row, place = np.nonzero(best_ids != np.iinfo(np.int64).max)
    scores = best[row, place]
    return row, best_ids[row, place], scores if scores.dtype == object else scores.astype(np.int64)


def _found(query_ids: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> pa.RecordBatch:
    """Scores that a 64-bit integer cannot hold are cut to its range, and ``beyond`` has their order."""
    beyond = [(int(s) + OFFSET).to_bytes(OFFSET_BYTES, "big") if abs(s) >= LONG_MAX else None for s in scores
              ] if scores.dtype == object else [None] * len(scores)
    held = np.array([max(-LONG_MAX, min(LONG_MAX, s)) for s in scores], np.int64) if scores.dtype == object else scores
    return pa.RecordBatch.from_pydict(
        {"query_id": query_ids, "vec_id": ids, "score": held, "beyond": pa.array(beyond, pa.binary())})


def exact_top_k(spark: SparkSession, vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """``query_id, rank, vec_id, score`` for the vectors ``vec_id, v`` of whole numbers.

    Queries and candidates are packed, and every pack of queries meets every pack of
    candidates once; each meeting returns at most ``k`` rows per query, and as many of
    large vectors.  A query is no candidate of its own.  Ties go to the smaller id; an
    empty side gives an empty result.  Ranks are exact for scores of any size; a score
    beyond a 64-bit integer is given as the largest or smallest one.
    """
    parts = vectors.count() // PACKED + 1
    candidates = packed(vectors.withColumn("pack", F.pmod(F.xxhash64("vec_id"), F.lit(parts))), ["pack"], F.lit(1), "ids", "matrix")
    asked = packed(queries, [], F.lit(queries.count() // 1024 + 1), "query_ids", "queries").withColumn(
        "pack", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)).cast("array<long>")))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for q_ids, q, ids, matrix in zip(*(batch.column(i) for i in range(4))):
                (query_ids, q), (ids, matrix) = unpacked(q_ids, q), unpacked(ids, matrix)
                large_q, large = (np.abs(x).max(axis=1) >= LARGE for x in (q, matrix))
                for asks in (large_q, ~large_q):
                    for has in (large, ~large):
                        if asks.any() and has.any():
                            row, found, score = search_blocks(query_ids[asks], q[asks], ids[has], matrix[has], k)
                            yield _found(query_ids[asks][row], found, score)

    found = asked.join(candidates, "pack").select("query_ids", "queries", "ids", "matrix").mapInArrow(
        search, "query_id long, vec_id long, score long, beyond binary")
    return best_per_query(found, k, F.struct("score", "beyond").desc())


def exact_topk_query(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best of all vectors for every twentieth one, by inner product of 64ths."""
    # floor gives a 64-bit integer; a number too large for that has no fraction of a 64th
    vectors = usable_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"), zero=True).withColumn(
        "v", F.transform("v", lambda x: F.when(F.abs(x) < 2.0 ** 50, F.floor(x * 64).cast("double")).otherwise(x * 64))).checkpoint()
    return exact_top_k(spark, vectors, vectors.filter("vec_id % 20 = 0"), 20)
