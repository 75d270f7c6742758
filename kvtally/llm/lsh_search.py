"""Approximate nearest neighbours by p-stable hashing with many probes.

Each table projects vectors on a few random directions and cuts every
projection into steps; the steps name a bucket.  A query visits its own bucket
and then others in the order of their estimated success, which falls with the
squared distance from the query's projections to the bucket.  It stops once
the visited buckets hold a given share of the table.  Candidates from all tables
are ranked by their exact distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kvtally.llm.vectors import PACKED, best_per_query, packed, unpacked, usable_vectors

TABLES = 4
DIRECTIONS = 6
#: Width of a step against the spread of the projections.
STEP = 2.5
#: Share of all vectors that a query's buckets hold, per table.  Vectors without clear
#: clusters have neighbours hardly nearer than the rest, and need this much for a recall over 0.9.
SHARE = 0.3
#: Vectors on which the steps are fitted at most.
SAMPLE_ROWS = 2000
#: Found neighbours that a task holds before it reduces them to the nearest ones and passes those on.
HELD_ROWS = 1_000_000


class Projections:
    """Random directions and steps for each table, fitted to a sample's centre and spread."""

    def __init__(self, sample: np.ndarray, tables: int, directions: int, step: float, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.directions = rng.normal(size=(tables, sample.shape[1], directions))
        at = np.einsum("nd,tdm->tnm", sample, self.directions)
        self.width = np.maximum(step * at.std(axis=1), 1e-12)
        self.start = at.mean(axis=1) - rng.uniform(0, 1, (tables, directions)) * self.width

    def place(self, table: int, vectors: np.ndarray) -> np.ndarray:
        """Projections in steps: the whole part names the bucket."""
        return (vectors @ self.directions[table] - self.start[table]) / self.width[table]


def nearest(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, matrix: np.ndarray,
            k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query index, candidate id and Euclidean distance of each query's ``k`` nearest."""
    square = (queries ** 2).sum(axis=1)[:, None] + (matrix ** 2).sum(axis=1) - 2 * queries @ matrix.T
    square[query_ids[:, None] == ids] = np.inf
    limit = np.partition(square, min(k, len(ids)) - 1, axis=1)[:, min(k, len(ids)) - 1]
    # the expanded square is rounded, so all near the limit are measured again
    slack = 1e-9 * (1 + (queries ** 2).sum(axis=1) + (matrix ** 2).sum(axis=1).max())
    row, column = np.nonzero((square <= (limit + slack)[:, None]) & (square < np.inf))
    distance = np.sqrt(((queries[row] - matrix[column]) ** 2).sum(axis=1))
    order = np.lexsort((ids[column], distance, row))
    row, column, distance = row[order], column[order], distance[order]
    first = np.arange(len(row)) - np.searchsorted(row, row) < k
    return row[first], ids[column[first]], distance[first]


def nearest_of(found: list[tuple[np.ndarray, np.ndarray, np.ndarray]], k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of query ids, candidate ids and distances from several buckets, each query's ``k`` nearest different candidates."""
    query, candidate, distance = map(np.concatenate, zip(*found))
    order = np.lexsort((candidate, distance, query))
    query, candidate, distance = query[order], candidate[order], distance[order]
    # a candidate found in several tables has the same distance each time, so its repeats are neighbours here
    new = np.ones(len(query), bool)
    new[1:] = (query[1:] != query[:-1]) | (candidate[1:] != candidate[:-1])
    query, candidate, distance = query[new], candidate[new], distance[new]
    first = np.arange(len(query)) - np.searchsorted(query, query) < k
    return query[first], candidate[first], distance[first]


def nearest_neighbours(spark: SparkSession, vectors: DataFrame, queries: DataFrame, k: int, tables: int = TABLES,
                       directions: int = DIRECTIONS, step: float = STEP, share: float = SHARE) -> DataFrame:
    """``query_id, rank, vec_id, score`` with exact distances, for ``vec_id, v`` on both sides.

    Every vector is indexed.  A query is no candidate of its own, and ties go to
    the smaller id.  The driver holds one count per bucket; the steps follow the
    data's spread, so the number of buckets depends on tables and directions and not on
    the number of vectors.
    """
    sample = [row.v for row in vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).select("v").collect()]
    schema = "query_id long, vec_id long, score double"
    if not sample:
        return best_per_query(spark.createDataFrame([], schema), k, F.col("score"))
    shared = spark.sparkContext.broadcast(Projections(np.array(sample), tables, directions, step))

    def matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
        for batch in batches:
            if batch.num_rows:
                yield batch, batch.column("v").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, matrix in matrices(batches):
            for table in range(tables):
                steps = np.floor(shared.value.place(table, matrix)).astype(np.int64)
                yield pa.RecordBatch.from_pydict({
                    "bucket": pa.array([f"{table}:" + ",".join(map(str, row)) for row in steps.tolist()]),
                    "vec_id": batch.column("vec_id"), "v": batch.column("v")})

    filed = vectors.mapInArrow(file, "bucket string, vec_id long, v array<double>").checkpoint()
    counts = filed.groupBy("bucket").count().collect()
    buckets = []
    for table in range(tables):
        own = [(row["bucket"], row["count"]) for row in counts if row["bucket"].startswith(f"{table}:")]
        buckets.append((np.array([name for name, _ in own], object), np.array([n for _, n in own]),
                        np.array([[int(x) for x in name.split(":")[1].split(",")] for name, _ in own])))
    places = spark.sparkContext.broadcast(buckets)

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, matrix in matrices(batches):
            for table, (names, sizes, steps) in enumerate(places.value):
                # a small table's share may hold fewer than the query itself and k others
                wanted = max(share * sizes.sum(), min(k + 1, sizes.sum()))
                for row, at in enumerate(shared.value.place(table, matrix)):
                    away = np.maximum(0, np.maximum(steps - at, at - steps - 1))
                    order = np.argsort((away ** 2).sum(axis=1), kind="stable")
                    visits = int(np.searchsorted(np.cumsum(sizes[order]), wanted)) + 1
                    chosen = order[:visits]
                    yield pa.RecordBatch.from_pydict({
                        "bucket": pa.array(names[chosen], pa.string()),
                        "vec_id": pa.array(np.full(len(chosen), batch.column("vec_id")[row].as_py())),
                        "v": batch.column("v").take(pa.array(np.full(len(chosen), row)))})

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # a query visits many buckets; a task passes on its nearest of all of them, not of each
        def reduced() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict(dict(zip(("query_id", "vec_id", "score"), nearest_of(held, k))))

        held, rows = [], 0
        for batch in batches:
            for q_ids, q, ids, matrix in zip(*(batch.column(i) for i in range(4))):
                query_ids, q = unpacked(q_ids, q)
                row, found, distance = nearest(query_ids, q, *unpacked(ids, matrix), k)
                held.append((query_ids[row], found, distance))
                rows += len(row)
                if rows > HELD_ROWS:
                    yield reduced()
                    held, rows = [], 0
        if held:
            yield reduced()

    candidates = packed(filed, ["bucket"], F.lit(sum(row["count"] for row in counts) // tables // PACKED + 1), "ids", "matrix")
    asked = packed(queries.mapInArrow(probe, "bucket string, vec_id long, v array<double>"), ["bucket"],
                   F.lit(queries.count() // 1024 + 1), "query_ids", "queries")
    found = asked.join(candidates, "bucket").select("query_ids", "queries", "ids", "matrix").mapInArrow(rank, schema)
    return best_per_query(found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score")), k, F.col("score"))


def nearest_neighbours_query(spark: SparkSession, folder: str) -> DataFrame:
    """Ten near vectors for every hundredth one."""
    vectors = usable_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"), zero=False).checkpoint()
    return nearest_neighbours(spark, vectors, vectors.filter("vec_id % 100 = 0"), 10)
