"""Language proportions of every document by expectation-maximisation.

Byte trigrams are counted per language over all labelled documents.  A
document is a bag of words, each written in one language with the likelihood
of its trigrams; expectation-maximisation finds the proportions of languages
that make the document likeliest.  A further language is kept only if it
raises the log-likelihood by more than a penalty that grows with the logarithm
of the document's length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kvtally.llm.text_arrays import IS_SPACE, LOWER, row_chunks, text_bytes, word_spans

UNKNOWN = "und"
#: Trigrams are counted in this many hashed slots, so the model's size is fixed per language.
SLOTS = 1 << 16
STEPS = 8
_LETTER = regex.compile(r"\p{L}").search


def _trigrams(data: np.ndarray) -> np.ndarray:
    """The slot of the trigram that ends at each byte; white space is one symbol."""
    letters = np.where(IS_SPACE[data], np.uint8(32), LOWER[data]).astype(np.uint32)
    one = np.concatenate((np.full(min(1, len(letters)), 32, np.uint32), letters[:-1]))
    two = np.concatenate((np.full(min(1, len(one)), 32, np.uint32), one[:-1]))
    return ((letters | one << 8 | two << 16) * np.uint32(2654435761) >> np.uint32(16)).astype(np.int64)


def trigram_counts(docs: DataFrame) -> DataFrame:
    """``lang, slot, n`` over all documents with a language; a few rows per slot leave each task."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for rows in row_chunks(batch):
                data, offsets = text_bytes(rows.column("text"))
                slots, langs = _trigrams(data), np.array(rows.column("lang").to_pylist(), object)
                of_byte = np.repeat(np.arange(len(langs)), np.diff(offsets))
                for lang in set(langs):
                    own = slots[(langs == lang)[of_byte]]
                    totals[lang] = totals.get(lang, 0) + np.bincount(own, minlength=SLOTS)
        for lang, counts in totals.items():
            used = np.flatnonzero(counts)
            yield pa.RecordBatch.from_pydict({
                "lang": pa.array([lang] * len(used), pa.string()), "slot": used, "n": counts[used]})

    return (docs.filter("lang IS NOT NULL AND text IS NOT NULL").select("text", "lang")
            .mapInArrow(count, "lang string, slot long, n long")
            .groupBy("lang", "slot").agg(F.sum("n").alias("n")))


class LanguageModel:
    """Log-probability of each trigram slot in each language."""

    def __init__(self, languages: list[str], log_probability: np.ndarray):
        self.languages = languages
        self.log_probability = log_probability  # slots x languages


def fit_languages(docs: DataFrame) -> LanguageModel:
    """Learn every non-null ``lang`` from the ``text`` of its documents.

    The driver receives one count per language and slot, whatever the number of
    documents.  Without a labelled text the model knows no language.
    """
    counts = trigram_counts(docs).toPandas()
    languages = sorted(counts["lang"].unique())
    table = np.full((SLOTS, len(languages)), 0.5)
    for i, lang in enumerate(languages):
        own = counts[counts["lang"] == lang]
        table[own["slot"].to_numpy(), i] += own["n"].to_numpy()
    return LanguageModel(languages, np.log(table / table.sum(axis=0)).astype(np.float32))


def _proportions(fit: np.ndarray, words: np.ndarray, steps: int) -> tuple[np.ndarray, np.ndarray]:
    """Proportions per document (rows) and the log-likelihood they reach.

    ``fit`` has each word's likelihood per language, relative to its best one;
    ``words`` has each document's number of words, none of them zero.
    """
    first = np.concatenate(([0], np.cumsum(words)[:-1]))
    share = np.full((len(words), fit.shape[1]), 1 / fit.shape[1], np.float32)
    for _ in range(steps):
        joint = fit * np.repeat(share, words, axis=0)
        joint /= np.maximum(joint.sum(axis=1, keepdims=True), 1e-30)
        share = np.add.reduceat(joint, first, axis=0) / words[:, None].astype(np.float32)
    total = np.einsum("wl,wl->w", fit, np.repeat(share, words, axis=0))
    return share, np.add.reduceat(np.log(np.maximum(total, 1e-30)).astype(float), first)


def document_shares(data: np.ndarray, offsets: np.ndarray, model: LanguageModel) -> np.ndarray:
    """Language proportions of each text after choosing its set of languages; zeros without words."""
    starts, ends, words = word_spans(data, offsets)
    out = np.zeros((len(words), len(model.languages)), np.float32)
    some = np.flatnonzero(words)
    if not len(some) or not model.languages:
        return out
    words = words[some]
    # a word's likelihood: its own trigrams and the one that ends with the space before it
    score = np.empty((len(starts), len(model.languages)), np.float32)
    slots = _trigrams(data)
    for i in range(len(model.languages)):
        sums = np.concatenate(([0.0], np.cumsum(model.log_probability[slots, i], dtype=float)))
        score[:, i] = sums[ends] - sums[starts]
    fit = np.exp(np.maximum(score - score.max(axis=1, keepdims=True), -60))
    share, reached = _proportions(fit, words, STEPS)
    order = np.argsort(-share, axis=1, kind="stable")
    best = np.zeros_like(share)
    best[np.arange(len(words)), order[:, 0]] = 1
    first = np.concatenate(([0], np.cumsum(words)[:-1]))
    lone = np.add.reduceat(np.log(np.maximum(fit, 1e-30)), first, axis=0)
    reached_now = lone[np.arange(len(words)), order[:, 0]].astype(float)
    penalty = np.log(words + 1.0)
    for size in range(2, len(model.languages) + 1):
        # a larger set cannot reach more than all languages together do
        open_ = np.flatnonzero(reached - reached_now > penalty)
        if not len(open_):
            break
        rows = np.repeat(np.isin(np.arange(len(words)), open_), words)
        allowed = np.zeros((len(open_), share.shape[1]), np.float32)
        np.put_along_axis(allowed, order[open_, :size], 1, axis=1)
        own, got = _proportions(fit[rows] * np.repeat(allowed, words[open_], axis=0), words[open_], STEPS)
        better = got - reached_now[open_] > penalty[open_]
        best[open_[better]] = own[better]
        reached_now[open_[better]] = got[better]
    out[some] = best
    return out


def predict_languages(spark: SparkSession, docs: DataFrame, model: LanguageModel,
                      keep: list[str | Column] = (), keep_text: bool = False) -> DataFrame:
    """``keep`` columns, ``text_`` with ``keep_text``, and ``lang_pred, score, languages`` for every row of ``docs``.

    ``languages`` lists the chosen languages with their shares, largest first;
    ``lang_pred`` is the first and ``score`` its share.  A text that is null or
    has no letters gets ``und``, score 0 and no languages, and so does every
    text if the model knows no language.
    """
    shared = spark.sparkContext.broadcast(model)
    sent = docs.select(*keep, F.col("text").alias("text_"))
    kept = [f for f in sent.schema if keep_text or f.name != "text_"]
    names = [f.name for f in kept]

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages = np.array([*shared.value.languages, UNKNOWN], object)
        for batch in batches:
            for rows in row_chunks(batch, "text_"):
                texts = rows.column("text_")
                share = document_shares(*text_bytes(texts), shared.value)
                known = np.array([_LETTER(text.as_py() or "") is not None for text in texts]) & (share.sum(axis=1) > 0)
                top = np.where(known, share.argmax(axis=1) if share.shape[1] else 0, len(languages) - 1)
                found = [[{"lang": languages[i], "share": float(row[i])}
                          for i in np.argsort(-row, kind="stable") if row[i] > 0] if ok else []
                         for row, ok in zip(share, known)]
                columns = {name: rows.column(name) for name in names}
                columns["lang_pred"] = pa.array(languages[top], pa.string())
                columns["score"] = pa.array(np.where(known, np.minimum(share.max(axis=1, initial=0), 1), 0.0).astype(float))
                columns["languages"] = pa.array(found, pa.list_(pa.struct([("lang", pa.string()), ("share", pa.float64())])))
                yield pa.RecordBatch.from_pydict(columns)

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept)
    return sent.mapInArrow(
        predict, f"{schema}{', ' if schema else ''}lang_pred string, score double, "
                 "languages array<struct<lang: string, share: double>>")


def documents_in_known_languages(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The documents whose language can be told; those without letters go.

    Where no document says its language, none can be learned, and all documents with letters stay.
    """
    model = fit_languages(docs)
    if not len(model.languages):
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    # the text goes to the tasks' workers once, not in the row as well
    others = F.struct(*[c for c in docs.columns if c != "text"]).alias("row")
    found = predict_languages(spark, docs, model, keep=[others], keep_text=True)
    return found.filter(F.col("lang_pred") != UNKNOWN).select(*[
        F.col("text_").alias("text") if c == "text" else F.col("row").getField(c).alias(c) for c in docs.columns])


def language_mixture_query(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a third of them is held out from learning."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = fit_languages(docs.filter(~held_out))
    return predict_languages(spark, docs, model, keep=["doc_id", held_out.alias("held_out")])
