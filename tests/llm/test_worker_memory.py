"""The room that Python workers take for their numbers about a batch of texts."""

import tracemalloc

import numpy as np
import pyarrow as pa

from kvtally.llm import byte_bpe, collocations, text_arrays


def _peak_mb(work) -> float:
    tracemalloc.start()
    try:
        work()
        return tracemalloc.get_traced_memory()[1] / 1e6
    finally:
        tracemalloc.stop()


def test_hashing_takes_little_more_room_than_the_hashes():
    data, offsets = text_arrays.text_bytes(pa.array(["some words of a text " * 100_000]))
    starts, ends, _ = text_arrays.word_spans(data, offsets)
    assert _peak_mb(lambda: text_arrays.word_hashes(data, starts, ends)) < 20
    again = text_arrays.word_hashes(data, starts, ends).reshape(-1, 5)
    assert (again == again[0]).all() and len(np.unique(again[0])) == 5


def test_equal_parts_of_texts_are_merged_once():
    encoder = byte_bpe.BytePairEncoder({bytes([i]): i for i in range(256)} | {b"ab": 256, b" ab": 257})
    texts = ["ab ab ba", "", "ab"] * 20_000
    found = []
    assert _peak_mb(lambda: found.extend(encoder.encode_parts(texts))) < 12
    ids, sizes = found
    assert sizes.tolist() == [5, 0, 1] * 20_000
    assert ids.reshape(-1, 6).tolist() == [[256, 257, 32, 98, 97, 256]] * 20_000


def test_words_of_phrases_take_little_room():
    rows = pa.RecordBatch.from_pydict({"lang": ["en"], "text": ["some words. of a text " * 90_000]})
    found = []
    assert _peak_mb(lambda: found.append(collocations.Words(rows, []))) < 25
    assert found[0].piece[:7].tolist() == [0, 0, 1, 1, 1, 1, 1]
