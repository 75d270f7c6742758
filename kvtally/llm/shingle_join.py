"""Groups of documents whose sets of word shingles overlap, found exactly.

Two documents are linked if their sets have a Jaccard similarity of at least a
threshold.  Three steps keep the work in proportion to the documents:

1. Documents with equal sets become one.
2. Two sets that differ in at most d shingles agree in at least one of d + 1
   parts, when shingles are dealt to parts by a hash.  A few more parts make sure
   that one of those has shingles.  Documents that share a
   whole part meet in one neighbourhood; all others are never compared.  At lower
   thresholds, where parts are small, documents meet by their rarest shingles instead.
3. Within a neighbourhood, each document searches an inverted index for those
   that share enough shingles with it: short lists are merged, long ones are
   only probed for the candidates that the short ones give.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kvtally.llm.components import connected_components
from kvtally.llm.text_arrays import LOWER, mix, row_chunks, text_bytes, word_hashes, word_spans
from kvtally.session import run_dir

#: Shingles that one task of the last step holds; larger neighbourhoods are compared block by block.
BLOCK_SHINGLES = 2_000_000
#: Candidates whose sets are probed one by one.
PROBED = 20
#: Ids that are sent to all tasks (8 MB); with more, the texts are shuffled to them.
BROADCAST_ROWS = 1_000_000


def shingle_sets(texts: pa.Array, words_each: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of every text.

    Words are runs of anything but ASCII white space, with A to Z in lower
    case.  A text with fewer words is one shingle; one without words has none.
    """
    data, offsets = text_bytes(texts)
    starts, ends, words = word_spans(data, offsets)
    hashes = word_hashes(LOWER[data], starts, ends)
    shingles = hashes[:max(len(hashes) - words_each + 1, 0)].copy()
    for i in range(1, words_each):
        shingles = mix(shingles) + hashes[i:i + len(shingles)]
    shingles = mix(shingles)
    first = 0
    for count in words:
        if count >= words_each:
            yield np.unique(shingles[first:first + count - words_each + 1])
        elif count:
            short = np.zeros(1, np.uint64)
            for word in hashes[first:first + count]:
                short = mix(short + np.uint64(count)) + word
            yield mix(short)
        else:
            yield np.zeros(0, np.uint64)
        first += count


class PartKeys:
    """Keys under which a set meets every set similar to it.

    Sets are handled by size class, each class half as large again as the one
    before.  A similar set may lie in the next class, so a set near its class's
    upper end is dealt out for both.
    """

    def __init__(self, percent: int):
        self.percent = percent
        self.tops = [1]
        while self.tops[-1] < 1 << 40:
            self.tops.append(self.tops[-1] * 3 // 2 + 1)

    def __call__(self, shingles: np.ndarray) -> np.ndarray:
        size = len(shingles)
        if not size:
            return np.zeros(0, np.uint64)
        keys = []
        own = int(np.searchsorted(self.tops, size))
        for number in (own, own + 1):
            if number > own and size * 100 < self.tops[own] * self.percent:
                break
            # union - shared <= (100 - percent) % of the union, and union + shared <= 2 * top
            differ = 2 * self.tops[number] * (100 - self.percent) // (100 + self.percent)
            if differ == 0:
                continue  # only equal sets are similar
            # sets agree in more parts than may stay empty, so in one that has shingles
            spare = (differ + 1) // 8 + 1
            parts, salt = differ + 1 + spare, np.array([number], np.uint64)
            for attempt in range(16):
                salt = mix(salt + np.uint64(parts + 1))
                dealt = mix(shingles ^ salt)
                order = np.argsort(part := dealt % np.uint64(parts), kind="stable")
                used, first = np.unique(part[order], return_index=True)
                sums = np.add.reduceat(mix(dealt)[order], first)
                keys.append(mix(sums + mix(used + salt)))
                if len(used) >= parts - spare:
                    break
                # All parts that two sets agree in may be empty ones.  Both sets then see
                # more empty parts than the spare ones, and both deal their shingles out again.
            else:
                keys.append(mix(salt + np.uint64(parts + 2)))
        return np.unique(np.concatenate(keys)) if keys else np.zeros(0, np.uint64)


def shingle_profiles(docs: DataFrame, words_each: int) -> DataFrame:
    """``doc_id, n_shingles, set_a, set_b`` per document; the two numbers tell its set."""
    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in row_chunks(batch):
                sizes, a, b = [], [], []
                for shingles in shingle_sets(rows.column("text"), words_each):
                    sizes.append(len(shingles))
                    a.append(int(shingles.sum(dtype=np.uint64).astype(np.int64)))
                    b.append(int(mix(shingles ^ np.uint64(77)).sum(dtype=np.uint64).astype(np.int64)))
                yield pa.RecordBatch.from_pydict({
                    "doc_id": rows.column("doc_id"), "n_shingles": pa.array(sizes, pa.int64()),
                    "set_a": pa.array(a, pa.int64()), "set_b": pa.array(b, pa.int64())})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        profile, "doc_id long, n_shingles long, set_a long, set_b long")


def meeting_keys(texts: DataFrame, words_each: int, percent: int) -> DataFrame:
    """``node, key``: the keys under which each text of ``id, text`` meets similar ones."""
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part_keys = PartKeys(percent)
        for batch in batches:
            for rows in row_chunks(batch):
                keys = [part_keys(shingles) for shingles in shingle_sets(rows.column("text"), words_each)]
                yield pa.RecordBatch.from_pydict({
                    "node": np.repeat(rows.column("id").to_numpy(), [len(own) for own in keys]),
                    "key": np.concatenate(keys).astype(np.int64)})

    return texts.mapInArrow(deal, "node long, key long")


def pick(texts: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """``texts`` joined with ``ids`` on ``id``; few ids go to all tasks, so that the texts stay where they are."""
    return texts.join(F.broadcast(ids) if ids.count() <= BROADCAST_ROWS else ids, "id", how)


def _shingles(texts: DataFrame, words_each: int, one_in: int = 1) -> DataFrame:
    """``node, n, key``: the shingles of each text of ``id, text``, or those with a hash divisible by ``one_in``."""
    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in row_chunks(batch):
                own = list(shingle_sets(rows.column("text"), words_each))
                sizes = np.array([len(shingles) for shingles in own])
                own = [shingles[shingles % np.uint64(one_in) == 0] for shingles in own]
                sent = np.array([len(shingles) for shingles in own])
                yield pa.RecordBatch.from_pydict({
                    "node": np.repeat(rows.column("id").to_numpy(), sent), "n": np.repeat(sizes, sent),
                    "key": np.concatenate(own).astype(np.int64)})

    return texts.mapInArrow(spread, "node long, n long, key long")


def rare_shingle_keys(texts: DataFrame, words_each: int, percent: int) -> DataFrame:
    """``node, key``: the rarest shingles of each text of ``id, text``, enough of them that similar texts share one.

    Of n shingles at most ``n - need`` may be missing in a similar text.  Texts with more
    shingles that no other text has are similar to none; a part of the shingles shows
    that for most texts, and they go first.  Of the others, the first ``n - need + 1``
    shingles in any common order contain a shared one.  The order is by the number of
    texts that have a shingle.
    """
    missing = f"(n - (n * {percent} + 99) div 100)"
    lone = (_shingles(texts, words_each, max(60 // max(100 - percent, 1), 1)).groupBy("key")
            .agg(F.count("*").alias("texts"), F.min("node").alias("id"), F.min("n").alias("n")).filter("texts = 1")
            .groupBy("id", "n").count().filter(f"count > {missing}").select("id").checkpoint())
    shared = (_shingles(pick(texts, lone, "left_anti"), words_each)
              .withColumn("texts", F.count("*").over(Window.partitionBy("key"))).filter("texts > 1"))
    keys = shared.groupBy("node", "n").agg(F.sort_array(F.collect_list(F.struct("texts", "key"))).getField("key").alias("keys"))
    return (keys.withColumn("first", F.expr(f"CAST({missing} + 1 - (n - size(keys)) AS int)")).filter("first > 0")
            .select("node", F.explode(F.expr("slice(keys, 1, first)")).alias("key")))


def similar_roots(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For every set the smallest index it is linked with through any number of links.

    Each set searches the ones before it.  Its shingles' lists are split: of the
    ``need`` shingles it must share, at most ``long`` lie in the longest lists,
    so every match shows up in the others.  Members of a group that the set
    already belongs to need no check, which keeps a group of near copies cheap.
    """
    count = len(sets)
    root = np.arange(count)
    if count < 2:
        return root
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(count), sizes)
    _, token = np.unique(np.concatenate(sets), return_inverse=True)
    bounds = np.concatenate(([0], np.cumsum(sizes)))
    order = np.argsort(token, kind="stable")
    lists = owner[order]                       # each token's sets, in order of index
    starts = np.searchsorted(token[order], np.arange(token.max() + 2))
    entry = np.empty(len(token), np.int64)     # where a set stands in each of its tokens' lists
    entry[order] = np.arange(len(token))
    for i in range(1, count):
        own = token[bounds[i]:bounds[i + 1]]
        low, high = starts[own], entry[bounds[i]:bounds[i + 1]]
        length = high - low                    # earlier sets in each list
        need = -(-sizes[i] * percent // 100)   # the least that any similar set shares
        by_length = np.argsort(length, kind="stable")
        short = by_length[:len(own) - need + 1]
        merged = np.concatenate([lists[low[j]:high[j]] for j in short]) if length[short].any() else ()
        if not len(merged):
            continue
        found = np.unique(merged)
        found = found[(sizes[found] * 100 >= sizes[i] * percent) & (sizes[found] * percent <= sizes[i] * 100)]
        found = found[root[found] != root[i]]
        counts = None
        if len(found) > PROBED:  # many candidates: merging the long lists too is cheaper than probing them
            counts = np.bincount(np.concatenate([lists[a:b] for a, b in zip(low, high)]), minlength=i)
            found = found[100 * counts[found] >= percent * (sizes[i] + sizes[found] - counts[found])]
        while len(found):
            other = found[-1]
            if counts is None:
                mine, theirs = sets[i], sets[other]
                at = np.minimum(np.searchsorted(theirs, mine), len(theirs) - 1)
                shared = int((theirs[at] == mine).sum())
            else:
                shared = counts[other]
            if 100 * shared >= percent * (sizes[i] + sizes[other] - shared):
                low_root, high_root = sorted((root[i], root[other]))
                root[root == high_root] = low_root
                found = found[root[found] != low_root]
            else:
                found = found[:-1]
    return root


def similar_documents(spark: SparkSession, docs: DataFrame, words_each: int = 5, percent: int = 80,
                      keys: Callable[[DataFrame, int, int], DataFrame] = rare_shingle_keys) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs``.

    Two documents are linked if ``100 * shared >= percent * all`` over their
    distinct shingles of ``words_each`` words; ``component_id`` is the smallest
    ``doc_id`` reachable by links.  Null and empty texts have no shingles and
    are linked with nothing.  Rows that repeat an id count as separate documents
    with that id.  A null ``doc_id`` takes no part: it keeps its number of
    shingles, and its ``component_id`` is null.

    ``keys`` finds the texts to compare.  :func:`meeting_keys` makes fewer keys, which
    suits high thresholds; at lower ones its parts are so small that strangers share them.
    """
    profiles = shingle_profiles(docs, words_each).checkpoint()
    usable = profiles.filter("doc_id IS NOT NULL AND n_shingles > 0")
    sets = usable.groupBy("set_a", "set_b").agg(
        F.min("doc_id").alias("node"), F.first("n_shingles").alias("n")).checkpoint()
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), F.col("text"))
    by_key = Window.partitionBy("key")
    # keys take more room than the texts, so they are made here, from one text of each set, and stored nowhere
    one_each = pick(texts, sets.select(F.col("node").alias("id")), "left_semi")
    meeting = (keys(one_each, words_each, percent)
               .withColumn("first", F.min("node").over(by_key))
               .filter("node <> first").select(F.col("node").alias("a"), F.col("first").alias("b")))
    near = connected_components(meeting)
    near = near.join(sets.select(F.col("node").alias("id"), "n"), "id")
    blocks = near.groupBy("component").agg(
        F.ceil(F.sum("n") / F.lit(BLOCK_SHINGLES)).cast("int").alias("blocks"))
    near = near.join(blocks, "component").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    # every two blocks of a neighbourhood meet in one cell; most neighbourhoods are one block
    cells = near.select("id", "component", F.explode(F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1),
        lambda other: F.struct(F.least("block", other).alias("x"), F.greatest("block", other).alias("y")))).alias("cell"))

    def link(group: pa.Table) -> pa.Table:
        group = group.sort_by("id")
        ids = group.column("id").to_numpy()
        found = []
        for batch in group.select(["id", "text"]).combine_chunks().to_batches():
            for rows in row_chunks(batch):
                found += shingle_sets(rows.column("text"), words_each)
        root = similar_roots(found, percent)
        linked = root != np.arange(len(root))
        return pa.table({"a": ids[linked], "b": ids[root[linked]]})

    links = (pick(texts, cells.checkpoint(), "inner").dropDuplicates(["id", "cell"])
             .groupBy("component", "cell").applyInArrow(link, "a long, b long"))
    groups = connected_components(links)
    of_set = sets.join(groups, F.col("node") == F.col("id"), "left").select(
        F.col("set_a").alias("sa"), F.col("set_b").alias("sb"), F.coalesce("component", "node").alias("of_set"))
    return profiles.join(
        of_set, (F.col("set_a") == F.col("sa")) & (F.col("set_b") == F.col("sb")) & (F.col("n_shingles") > 0), "left",
    ).select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("of_set", "doc_id")).alias("component_id"))


def one_document_per_group(spark: SparkSession, docs: DataFrame, **options) -> DataFrame:
    """The documents without their near copies: of every group the one with the smallest id stays.

    Rows are told apart by a key of their own, as ids can be repeated or null; a null id comes last.
    """
    path = f"{run_dir(spark, 'near-copies')}/keyed"
    # written, because the keys would change if rows were read again in another order
    docs.withColumn("row_key", F.monotonically_increasing_id()).write.parquet(path)
    keyed = spark.read.parquet(path)
    groups = similar_documents(spark, keyed.select(F.col("row_key").alias("doc_id"), "text"), **options)
    kept = (groups.select(F.col("doc_id").alias("row_key"), "component_id").join(keyed.select("row_key", "doc_id"), "row_key")
            .groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key")).alias("first"))
            .select("first.row_key"))
    return keyed.join(kept, "row_key", "left_semi").select(*docs.columns)


def shingle_join_query(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return similar_documents(spark, spark.read.parquet(f"{folder}/documents.parquet"), words_each=3, percent=90,
                             keys=meeting_keys)
