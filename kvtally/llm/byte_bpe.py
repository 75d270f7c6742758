"""Byte-level BPE encoding and decoding with a bitmap rank queue.

A text is split by the tokenizer's pattern and each part is merged on its own.
Every adjacent pair with a merge rank waits in the bucket of that rank, and a
two-level bitmap names the buckets in use, so the next merge is found with two
find-first-set steps however much is waiting.  Tokens form a linked list over
byte positions; an entry whose tokens have changed since it was queued is
skipped when it comes up.  One queue serves the different words of many texts
together, and all pairs of a bucket are joined at once, as numpy arrays.  Nothing is
remembered from one batch of texts to the next, so a worker's memory stays that of a batch.
"""

from __future__ import annotations

import base64
import hashlib
import os
from array import array
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession

from kvtally.llm.text_arrays import row_chunks

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Bytes of text whose words go through one queue.
QUEUED_BYTES = 16_000_000

_GAP = -1  # stands between two parts and pairs with nothing


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes to rank, from a file with a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _slices(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The slices of ``values`` that begin at ``starts``, one after another."""
    ends = np.cumsum(sizes)
    return values[np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)]


class BytePairEncoder:
    """Encodes and decodes texts by merge ranks."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        tokens = [b""] * (max(ranks.values()) + 1)
        pairs = []  # two neighbouring tokens and the token they join to
        for token, rank in ranks.items():
            tokens[rank] = token
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs.append((left << 32 | right, rank))
        pairs.append((np.iinfo(np.int64).max, -1))
        self.pairs, self.joined = np.array(sorted(pairs), np.int64).T.copy()
        self.sizes = np.array([len(token) for token in tokens], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.letters = np.array([ranks[bytes([i])] for i in range(256)], np.int32)
        self.letter_pairs = self.rank(
            np.repeat(self.letters, 256), np.tile(self.letters, 256)).reshape(256, 256).astype(np.int32)
        # tokens that can form a pair of lower rank than their own
        self.may_lower = np.zeros(len(tokens), bool)
        for part in (self.pairs[:-1] >> 32, self.pairs[:-1] & 0xFFFFFFFF):
            self.may_lower[part[self.joined[:-1] < part]] = True
        self.split = regex.compile(pattern).findall
        self.space_after_space = regex.compile(r"\s ").search

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of tokens, -1 if they do not join."""
        keys = left.astype(np.int64) << 32 | right
        at = np.searchsorted(self.pairs, keys)
        return np.where(self.pairs[at] == keys, self.joined[at], -1)

    def merge(self, parts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all parts and their number in each: always join a part's leftmost pair of lowest rank."""
        data = np.frombuffer(b"".join((b"\0", b"\0".join(parts), b"\0")), np.uint8)
        gaps = np.cumsum([0, *(len(part) + 1 for part in parts)])
        token = self.letters[data]
        token[gaps] = _GAP
        after = np.arange(1, len(token) + 1, dtype=np.int32)  # where the next token starts; 0 inside a token
        before = np.arange(-1, len(token) - 1, dtype=np.int32)
        buckets: dict[int, list[np.ndarray]] = {}
        groups, words = 0, [0] * ((len(self.sizes) >> 8) + 1)  # bit g of groups: words[g] is not 0

        def add(ranks: np.ndarray, starts: np.ndarray) -> None:
            nonlocal groups
            known = np.flatnonzero(ranks >= 0)
            order = known[np.argsort(ranks[known], kind="stable")]
            ranks, starts = ranks[order], starts[order]
            cuts = np.flatnonzero(ranks[1:] != ranks[:-1]) + 1
            first = 0
            for rank, end in zip(ranks[np.append(cuts - 1, len(ranks) - 1)].tolist() if len(ranks) else (),
                                 [*cuts.tolist(), len(ranks)]):
                if rank in buckets:
                    buckets[rank].append(starts[first:end])
                else:
                    buckets[rank] = [starts[first:end]]
                    groups |= 1 << (rank >> 8)
                    words[rank >> 8] |= 1 << (rank & 255)
                first = end

        ranks = self.letter_pairs[data[:-1], data[1:]]
        ranks[(token[:-1] == _GAP) | (token[1:] == _GAP)] = -1
        add(ranks, np.arange(len(ranks), dtype=np.int32))
        while groups:
            group = (groups & -groups).bit_length() - 1
            word = words[group]
            joined = group << 8 | (word & -word).bit_length() - 1
            words[group] = word = word & (word - 1)
            if not word:
                groups &= groups - 1
            waiting = np.concatenate(buckets.pop(joined))
            waiting.sort()
            middle = after[waiting]
            fresh = (after[middle] - waiting == self.sizes[joined]) & (token[middle] != _GAP)
            fresh[1:] &= waiting[1:] != waiting[:-1]
            waiting, middle = waiting[fresh], middle[fresh]
            if not len(waiting):
                continue
            start = waiting
            shared = start[1:] == middle[:-1]
            if shared.any():  # of pairs that share tokens, every other one is joined, from the left
                place = np.arange(len(start))
                run = np.maximum.accumulate(np.where(np.append(True, ~shared), place, 0))
                start, middle = start[(place - run) % 2 == 0], middle[(place - run) % 2 == 0]
            end = after[middle]
            if len(start) > 1 and self.may_lower[joined]:
                left = token[before[start]]
                left[1:][end[:-1] == start[1:]] = joined
                new = np.stack((self.rank(np.full(len(end), joined), token[end]), self.rank(left, np.full(len(end), joined))))
                lower = ((new >= 0) & (new < joined)).any(axis=0)
                if lower.any():  # what is right of a new pair of lower rank in its part waits for that pair
                    part = np.searchsorted(gaps, start)
                    earlier = np.cumsum(lower) - lower
                    now = earlier == earlier[np.searchsorted(part, part)]
                    if not now.all():
                        add(np.full(len(waiting), joined), waiting)
                        start, middle, end = start[now], middle[now], end[now]
            after[start], after[middle], before[end], token[start] = end, 0, start, joined
            left, own = before[start], np.full(len(start), joined)
            add(self.rank(np.concatenate((own, token[left])), np.concatenate((token[end], own))), np.concatenate((start, left)))
        kept = np.flatnonzero((after > 0) & (token != _GAP))
        return token[kept], np.diff(np.searchsorted(kept, gaps))

    def encode_parts(self, texts: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts and their number in each, the different parts of all texts in one queue."""
        numbers: dict[str, int] = {}
        listed, ends = array("q"), array("q", [0])
        for text in texts:
            listed.extend([numbers.setdefault(part, len(numbers)) for part in self.split(text)])
            ends.append(len(listed))
        ids, counts = self.merge([part.encode() for part in numbers])
        parts = np.array(listed, np.int64)
        sizes = counts[parts]
        return _slices(ids, (np.cumsum(counts) - counts)[parts], sizes), np.diff(np.append(0, np.cumsum(sizes))[ends])

    def encode_all(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Token ids of each text of a string column without nulls.

        The pattern never matches across the step from another character to a
        space, so each different word with the space before it is encoded once.
        Where a space follows other white space that does not hold, and the text
        is split as a whole.
        """
        whole = [self.space_after_space(text.as_py()) is not None for text in texts]
        cut = pc.split_pattern(pc.if_else(pa.array(whole, pa.bool_()), "", texts), " ")
        coded = cut.flatten().dictionary_encode()
        code, bounds = coded.indices.to_numpy().copy(), cut.offsets.to_numpy()
        code[bounds[:-1]] = len(coded.dictionary) + np.arange(len(texts))  # no space before the first word
        words = (" " + word.as_py() for word in coded.dictionary)
        firsts = (text.as_py() if own else text.as_py().partition(" ")[0] for text, own in zip(texts, whole))
        ids, sizes = self.encode_parts(chain(words, firsts))
        starts = np.cumsum(sizes) - sizes
        for first, last in zip(bounds[:-1], bounds[1:]):
            own = code[first:last]
            yield _slices(ids, starts[own], sizes[own])

    def encode(self, text: str) -> list[int]:
        """Token ids of a text."""
        return next(self.encode_all(pa.array([text], pa.string()))).tolist()

    def decode(self, ids: list[int] | np.ndarray) -> bytes:
        ids = np.asarray(ids, np.int64)
        return _slices(self.bytes, self.starts[ids], self.sizes[ids]).tobytes()


_encoders: dict[str, BytePairEncoder] = {}  # by vocabulary; a Python worker keeps the last one


def encode_documents(spark: SparkSession, docs: DataFrame, ranks_path: str, *, keep_ids: bool = True) -> DataFrame:
    """``doc_id, n_tokens, token_ids, ids_sha256, decoded_sha256`` per row of ``docs``.

    A null text is encoded as an empty one, which has no tokens.  The ids are
    decoded again, and the digest of the resulting bytes lets a reader check the
    round trip against the text.  Without ``keep_ids`` the ids are left out.
    The driver reads the vocabulary file once and broadcasts it (its size is
    that of the vocabulary, whatever the number of documents).
    """
    ranks = spark.sparkContext.broadcast(read_ranks(ranks_path))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoders.get(ranks_path)
        if encoder is None:
            _encoders.clear()
            encoder = _encoders[ranks_path] = BytePairEncoder(ranks.value)
        names = np.array([b"%d " % i for i in range(len(encoder.sizes))])
        for batch in batches:
            for rows in row_chunks(batch, chunk_bytes=QUEUED_BYTES):
                counts, all_ids, id_digests, text_digests = [], [], [], []
                for ids in encoder.encode_all(rows.column("text").fill_null("")):
                    counts.append(len(ids))
                    if keep_ids:
                        all_ids.append(ids)
                    listed = names[ids].tobytes().translate(None, b"\0")[:-1]
                    id_digests.append(hashlib.sha256(listed).hexdigest())
                    text_digests.append(hashlib.sha256(encoder.decode(ids)).hexdigest())
                columns = {"doc_id": rows.column(0), "n_tokens": pa.array(counts, pa.int64()),
                           "ids_sha256": pa.array(id_digests, pa.string()),
                           "decoded_sha256": pa.array(text_digests, pa.string())}
                if keep_ids:
                    columns["token_ids"] = pa.array(all_ids, pa.list_(pa.int32()))
                yield pa.RecordBatch.from_pydict(columns)

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_tokens long, ids_sha256 string, " \
             "decoded_sha256 string" + (", token_ids array<int>" if keep_ids else "")
    return docs.select("doc_id", "text").mapInArrow(encode, schema)


def byte_bpe_query(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document, by the vocabulary in ``TOKENIZER_DIR``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return encode_documents(spark, docs, path, keep_ids=False)
