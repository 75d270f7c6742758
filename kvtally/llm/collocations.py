"""Phrases whose words stand together more often than chance, per language.

Counts are kept as stripes: every prefix has a counter of the words that follow
it.  Tasks send the stripes of the texts they read; stripes of one prefix are
merged entry by entry, so that no prefix, however frequent, has to fit in one
row.  The merged entries give everything that the scores need: how often each
phrase occurs, how often its parts do, and how often its commonest extension does.

Most phrases are rare, and their stripes would fill the shuffle.  A phrase is only
frequent if the phrase without its last and that without its first word are, so
a sweep for each length first counts the hashes of phrases whose parts are
frequent.  Tasks know the frequent ones from a bit table of fixed size, which may let
rare phrases pass (they are counted and then dropped) but never stops a frequent
one.  The last sweep makes the stripes of all lengths, without the rare phrases.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kvtally.llm.text_arrays import LOWER, mix, row_chunks, text_bytes, word_hashes, word_spans
from kvtally.session import shared_dir

UNKNOWN = "und"
MIN_COUNT = 100
MAX_WORDS = 5
MAX_PHRASES = 2000
#: Bits of a table of frequent phrases: 8 MB, whatever the number of phrases.
TABLE_BITS = 26
#: Bits of the hash by which phrases are first counted.
KEY_BITS = 48
#: Bytes of text whose phrases a task counts together.
COUNTED_BYTES = 8_000_000

_PIECE_END, _GAP = 10, 32
_PLAIN = LOWER.copy()
_PLAIN[[ord(c) for c in ".,;:!?\n\v\f\r"]] = _PIECE_END
_PLAIN[9] = _GAP
_WORD = r"[^ \t.,;:!?\n-\r]+"


def _phrase_keys(hashes: np.ndarray, length: int) -> np.ndarray:
    """A number of ``KEY_BITS`` bits for the phrase of ``length`` words that starts at each word."""
    out = hashes[:max(len(hashes) - length + 1, 0)].copy()
    for i in range(1, length):
        out = mix(out) + hashes[i:i + len(out)]
    return (mix(out) >> np.uint64(64 - KEY_BITS)).astype(np.int64)


def _is_set(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    slots = keys >> (KEY_BITS - TABLE_BITS)
    return (table[slots >> 3] >> (slots & 7).astype(np.uint8) & 1).astype(bool)


class Words:
    """The words of ``lang, text`` rows, and the phrases that start at them.

    ``tables`` holds the bit tables of frequent phrases, of one word first.
    """

    def __init__(self, rows: pa.RecordBatch, tables: list[np.ndarray]):
        data, offsets = text_bytes(rows.column("text"))
        self.plain, self.tables = _PLAIN[data], tables
        self.starts, self.ends, words = word_spans(self.plain, offsets)
        self.hashes = word_hashes(self.plain, self.starts, self.ends)
        self.piece = np.searchsorted(np.flatnonzero(self.plain == _PIECE_END), self.starts)
        self.text = np.repeat(np.arange(len(words)), words)

    def phrases(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Where the phrases of ``length`` words start that may be frequent, and their keys."""
        keys = _phrase_keys(self.hashes, length)
        last = slice(length - 1, None)
        fit = (self.piece[:len(keys)] == self.piece[last]) & (self.text[:len(keys)] == self.text[last])
        if len(keys) and length > 1:
            parts = _is_set(self.tables[length - 2], _phrase_keys(self.hashes, length - 1))
            fit &= parts[:-1] & parts[1:]
        if length <= len(self.tables):
            fit &= _is_set(self.tables[length - 1], keys)
        at = np.flatnonzero(fit)
        return at, keys[at]

    def spelled(self) -> pa.DictionaryArray:
        letters = np.ascontiguousarray(self.plain[(self.plain != _PIECE_END) & (self.plain != _GAP)])
        offsets = np.concatenate(([0], np.cumsum(self.ends - self.starts)))
        return pa.Array.from_buffers(pa.large_string(), len(self.starts), [
            None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(letters)]).dictionary_encode()


def count_phrases(rows: pa.RecordBatch, tables: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """The stripes of the frequent phrases in ``lang, text`` rows, length by length."""
    words = Words(rows, tables)
    if not len(words.starts):
        return
    coded = words.spelled()
    code, vocabulary = coded.indices.to_numpy().astype(np.int64), coded.dictionary
    langs = rows.column("lang").dictionary_encode()
    lang_of = langs.indices.to_numpy().astype(np.int64)[words.text]
    for length in range(1, len(tables) + 1):
        at, _ = words.phrases(length)
        if not len(at):
            continue
        prefix = lang_of[at]
        for i in range(length - 1):
            _, prefix = np.unique(prefix * len(vocabulary) + code[at + i], return_inverse=True)
        entry, first, counts = np.unique(prefix * len(vocabulary) + code[at + length - 1], return_index=True, return_counts=True)
        place = at[first]
        stripe = np.flatnonzero(np.diff(entry // len(vocabulary), prepend=-1))
        heads = place[stripe]
        parts = [vocabulary.take(pa.array(code[heads + i])) for i in range(length - 1)]
        names = (pc.binary_join_element_wise(*parts, pa.scalar(" ", pa.large_string())) if parts
                 else pa.array([""] * len(heads), pa.large_string()))
        followers = pa.StructArray.from_arrays([
            vocabulary.take(pa.array(code[place + length - 1])).cast(pa.string()), pa.array(counts.astype(np.int64))], ["next", "n"])
        yield pa.RecordBatch.from_pydict({
            "lang": langs.dictionary.take(pa.array(lang_of[heads])), "words": pa.array(np.full(len(heads), length, np.int32)),
            "prefix": names.cast(pa.string()),
            "followers": pa.ListArray.from_arrays(pa.array(np.append(stripe, len(entry)).astype(np.int32)), followers)})


def merged_stripes(docs: DataFrame, tables: list[np.ndarray]) -> DataFrame:
    """``lang, words, prefix, next, n`` over all texts: the stripes' entries, each once."""
    shared = docs.sparkSession.sparkContext.broadcast(tables)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in row_chunks(batch):
                yield from count_phrases(rows, shared.value)

    return (docs.mapInArrow(count, "lang string, words int, prefix string, followers array<struct<next: string, n: long>>")
            .select("lang", "words", "prefix", F.inline("followers"))
            .groupBy("lang", "words", "prefix", "next").agg(F.sum("n").alias("n")))


def frequent_keys(docs: DataFrame, length: int, tables: list[np.ndarray], min_count: int) -> np.ndarray:
    """The bit table of the phrases of ``length`` words that may occur ``min_count`` times."""
    shared = docs.sparkSession.sparkContext.broadcast(tables)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in row_chunks(batch, chunk_bytes=COUNTED_BYTES):
                # only the keys of all these texts are held together, not their words
                keys, counts = np.unique(np.concatenate([
                    Words(part, shared.value).phrases(length)[1] for part in row_chunks(rows)]), return_counts=True)
                yield pa.RecordBatch.from_pydict({"key": keys, "n": counts.astype(np.int64)})

    return _bit_table(docs.mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
                      .filter(F.col("n") >= min_count))


def _bit_table(phrases: DataFrame) -> np.ndarray:
    """The places of the phrases' keys as bits; the driver receives the table's size at most."""
    table = np.zeros((1 << TABLE_BITS) >> 3, np.uint8)
    part = 1 << 15  # bits in one value of the bitmap aggregate
    slot = F.shiftright("key", KEY_BITS - TABLE_BITS)
    for row in (phrases.groupBy(F.shiftright("key", KEY_BITS - TABLE_BITS + 15).alias("part"))
                .agg(F.bitmap_construct_agg(slot % part).alias("bits")).toLocalIterator()):
        table[row.part * part >> 3:(row.part + 1) * part >> 3] = np.frombuffer(bytes(row.bits), np.uint8)
    return table


def frequent_phrases(spark: SparkSession, docs: DataFrame, min_count: int = MIN_COUNT,
                     max_words: int = MAX_WORDS) -> tuple[DataFrame, DataFrame]:
    """All phrases of up to ``max_words`` words that occur ``min_count`` times, and the words of each language.

    The first table has ``lang, words, prefix, phrase, a``, the second ``lang, n``.
    """
    shared_dir(spark)
    docs = docs.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), "text")
    tables: list[np.ndarray] = []
    while len(tables) < max_words:
        tables.append(frequent_keys(docs, len(tables) + 1, tables, min_count))
        if not tables[-1].any():
            break
    entries = merged_stripes(docs, tables).filter(F.col("n") >= min_count).checkpoint()
    phrase = F.when(F.col("words") == 1, F.col("next")).otherwise(F.concat_ws(" ", "prefix", "next"))
    totals = docs.groupBy("lang").agg(F.sum(F.regexp_count("text", F.lit(_WORD))).cast("long").alias("n")).checkpoint()
    return entries.select("lang", "words", "prefix", phrase.alias("phrase"), F.col("n").alias("a")), totals


def collocations(spark: SparkSession, docs: DataFrame, min_count: int = MIN_COUNT, max_words: int = MAX_WORDS,
                 max_phrases: int = MAX_PHRASES) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: each language's best phrases of 2 to ``max_words`` words.

    ``a`` is how often the phrase occurs, ``n`` the words of the language.  The
    phrase is cut in two where that gives the lowest ``1000 * a * n / (l * r)``,
    rounded down, with ``l`` and ``r`` the occurrences of its parts.  A phrase
    that only occurs inside one longer phrase is left out.

    Words are split at space and tab, in lower case for A to Z; phrases don't
    cross punctuation or line ends.  A null ``lang`` is ``und``, a null text is
    empty, repeated rows count again, and other columns are ignored.
    """
    found, totals = frequent_phrases(spark, docs, min_count, max_words)
    longer = found.filter("words > 2")
    extended = (longer.select("lang", F.col("prefix").alias("phrase"), "a")
                .union(longer.select("lang", F.expr("substr(phrase, instr(phrase, ' ') + 1)"), "a"))
                .groupBy("lang", "phrase").agg(F.max("a").alias("most")))
    open_ = (found.filter("words > 1").join(extended, ["lang", "phrase"], "left")
             .filter("most IS NULL OR most < a").select("lang", "phrase", "words", "a"))
    counts = found.select("lang", "phrase", F.col("a").alias("f"))
    cuts = (open_.withColumn("k", F.explode(F.expr("sequence(1, words - 1)")))
            .withColumn("head", F.expr("substring_index(phrase, ' ', k)"))
            .withColumn("tail", F.expr("substring_index(phrase, ' ', k - words)")))
    cuts = (cuts.join(counts.select("lang", F.col("phrase").alias("head"), F.col("f").alias("l")), ["lang", "head"])
            .join(counts.select("lang", F.col("phrase").alias("tail"), F.col("f").alias("r")), ["lang", "tail"])
            .join(totals, "lang"))
    wide = {c: f"CAST({c} AS decimal(18, 0))" for c in "alrn"}
    score = F.expr(f"(1000 * {wide['a']} * {wide['n']}) div ({wide['l']} * {wide['r']})")
    best = (cuts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
            .select("lang", "phrase", "a", "n", "cut.*"))
    # the best of a language are among the best of its parts, so that no task sorts all of them
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    for part in ([F.col("lang"), F.hash("phrase") % 64], [F.col("lang")]):
        best = best.withColumn("rank", F.row_number().over(Window.partitionBy(*part).orderBy(*order))).filter(
            F.col("rank") <= max_phrases)
    return best.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def collocations_query(spark: SparkSession, folder: str) -> DataFrame:
    """The best phrases of every language in ``documents``."""
    return collocations(spark, spark.read.parquet(f"{folder}/documents.parquet"))
