"""A factorisation machine that scores document quality.

A document's features are its hashed words and a few measures of its structure
and length, each measure cut into steps.  Besides one weight per feature, every
feature has a short vector, and each pair of features that occur together adds
the product of their vectors.  All pairs are summed in time linear in the
number of features: half of (the square of the sum less the sum of squares).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kvtally.llm.text_arrays import IS_SPACE, LOWER, row_chunks, text_bytes, word_hashes, word_spans

WORD_SLOTS = 1024
#: Documents a model is fitted on at most; which ones is decided by a hash of their ids.
SAMPLE_ROWS = 4000
RANK = 6
STEPS = 250

_UPPER = np.zeros(256, bool)
_UPPER[65:91] = True
_DIGIT = np.zeros(256, bool)
_DIGIT[48:58] = True
_MARK = ~(IS_SPACE | _UPPER | _DIGIT)
_MARK[97:123] = _MARK[128:] = False
_SENTENCE = np.isin(np.arange(256), [44, 46])
#: Upper bounds of the steps into which each measure is cut.
_SHARES = (0.002, 0.005, 0.01, 0.02, 0.04, 0.08, 0.15, 0.3, 0.5, 0.7, 0.9)
_SIZES = (1, 5, 20, 50, 100, 200, 400, 800, 1600, 5000)
MEASURES = {"marks": _SHARES, "upper": _SHARES, "digits": _SHARES, "repeated words": _SHARES,
            "repeats of the word before": _SHARES, "bytes per word": (2, 3, 4, 5, 6, 7, 8, 10, 14),
            "words": _SIZES, "characters": tuple(6 * size for size in _SIZES)}
FEATURES = WORD_SLOTS + sum(len(steps) + 1 for steps in MEASURES.values())


def document_features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of ``FEATURES`` values per text; the hashed words of a text have length 1 together."""
    starts, ends, words = word_spans(data, offsets)
    hashes = word_hashes(LOWER[data], starts, ends)
    rows = np.repeat(np.arange(len(words)), words)
    out = np.zeros((len(words), FEATURES), np.float32)
    slots = (hashes % np.uint64(WORD_SLOTS)).astype(np.int64)
    counts = np.bincount(rows * WORD_SLOTS + slots, minlength=len(words) * WORD_SLOTS).reshape(-1, WORD_SLOTS)
    out[:, :WORD_SLOTS] = counts / np.maximum(np.sqrt((counts.astype(float) ** 2).sum(axis=1)), 1)[:, None]

    def of_bytes(kind: np.ndarray) -> np.ndarray:
        sums = np.concatenate(([0], np.cumsum(kind[data])))
        return sums[offsets[1:]] - sums[offsets[:-1]]

    size, some = np.maximum(np.diff(offsets), 1), np.maximum(words, 1)
    order = np.lexsort((hashes, rows))
    again = (np.diff(hashes[order], prepend=np.uint64(0)) == 0) & (np.diff(rows[order], prepend=-1) == 0)
    stutter = (np.diff(hashes, prepend=np.uint64(0)) == 0) & (np.diff(rows, prepend=-1) == 0)
    measures = (
        (of_bytes(_MARK) - of_bytes(_SENTENCE)) / size, of_bytes(_UPPER) / size, of_bytes(_DIGIT) / size,
        np.bincount(rows[order][again], minlength=len(words)) / some,
        np.bincount(rows[stutter], minlength=len(words)) / some,
        np.diff(offsets) / some, words, np.diff(offsets),
    )
    at = WORD_SLOTS
    for steps, values in zip(MEASURES.values(), measures):
        out[np.arange(len(words)), at + np.searchsorted(steps, values)] = 1
        at += len(steps) + 1
    return out


@dataclass
class FactorisationMachine:
    bias: np.float32
    weights: np.ndarray   # features
    vectors: np.ndarray   # features x rank

    def margin(self, x: np.ndarray) -> np.ndarray:
        sums = x @ self.vectors
        pairs = (sums ** 2).sum(axis=1) - (x ** 2) @ (self.vectors ** 2).sum(axis=1)
        return self.bias + x @ self.weights + pairs / 2

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.margin(x), -30, 30)))


def fit_machine(x: np.ndarray, y: np.ndarray, rank: int = RANK, steps: int = STEPS,
                rate: float = 0.03, shrink: float = 1e-4) -> FactorisationMachine:
    """Fit by gradient descent with momentum and per-parameter step sizes.

    Without rows of both classes the machine gives every text the share of class 1.
    """
    share = (y.sum() + 0.5) / (len(y) + 1)
    vectors = np.random.default_rng(8).normal(0, 0.05, (x.shape[1], rank)).astype(np.float32)
    machine = FactorisationMachine(np.float32(np.log(share / (1 - share))), np.zeros(x.shape[1], np.float32),
                                   vectors)
    if len(np.unique(y)) < 2:
        machine.vectors = np.zeros_like(vectors)
        return machine
    squares = x ** 2
    moments = [[0.0, 0.0] for _ in range(3)]
    for step in range(1, steps + 1):
        error = ((machine.score(x) - y) / len(y)).astype(np.float32)
        sums = x @ machine.vectors
        gradients = (error.sum(), x.T @ error + shrink * machine.weights,
                     x.T @ (error[:, None] * sums) - (squares.T @ error)[:, None] * machine.vectors
                     + shrink * machine.vectors)
        moves = []
        for moment, gradient in zip(moments, gradients):
            moment[0] = 0.9 * moment[0] + 0.1 * gradient
            moment[1] = 0.999 * moment[1] + 0.001 * gradient ** 2
            moves.append(rate * (moment[0] / (1 - 0.9 ** step))
                         / (np.sqrt(moment[1] / (1 - 0.999 ** step)) + 1e-8))
        machine.bias = np.float32(machine.bias - moves[0])
        machine.weights = (machine.weights - moves[1]).astype(np.float32)
        machine.vectors = (machine.vectors - moves[2]).astype(np.float32)
    return machine


def fit_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> FactorisationMachine:
    """Fit on the documents that have a non-null ``quality`` in ``labels``.

    At most ``sample_rows`` of them are used, chosen by a hash of the id, so the
    sample that reaches the driver has a fixed bound.
    """
    chosen = (labels.filter("quality IS NOT NULL AND doc_id IS NOT NULL")
              .select("doc_id", F.col("quality").cast("int").alias("quality"))
              .orderBy(F.xxhash64(F.lit(8), "doc_id"), "doc_id", "quality").limit(sample_rows))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in row_chunks(batch):
                x = document_features(*text_bytes(rows.column("text")))
                yield pa.RecordBatch.from_pydict({
                    "quality": rows.column("quality"),
                    "x": pa.array([row.astype(np.float16).tobytes() for row in x], pa.binary())})

    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("quality", "text")
    rows = rows.mapInArrow(features, "quality int, x binary").toPandas()
    x = np.frombuffer(b"".join(map(bytes, rows["x"])), np.float16).reshape(-1, FEATURES).astype(np.float32)
    return fit_machine(x, rows["quality"].to_numpy(np.float32))


def score_quality(spark: SparkSession, docs: DataFrame, machine: FactorisationMachine,
                  keep: list[str | Column] = ()) -> DataFrame:
    """``keep`` columns and ``score`` (0 to 1) for every row; a null text is scored as an empty one."""
    shared = spark.sparkContext.broadcast(machine)
    kept = docs.select(*keep).schema
    names = kept.names

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in row_chunks(batch, "text_"):
                x = document_features(*text_bytes(rows.column("text_")))
                yield pa.RecordBatch.from_pydict({
                    **{name: rows.column(name) for name in names},
                    "score": pa.array(shared.value.score(x).astype(float))})

    schema = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in kept)
    return docs.select(*keep, F.col("text").alias("text_")).mapInArrow(score, f"{schema}score double")


def quality_query(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; the labels of a fifth of them are held out from learning."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    machine = fit_quality(docs, labels.filter(~held_out))
    return (score_quality(spark, docs, machine, keep=["doc_id", held_out.alias("held_out")])
            .withColumn("predicted", (F.col("score") >= 0.3).cast("int")))
