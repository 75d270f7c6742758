"""Proofs of the Merkle manifest against a plain construction of the whole tree."""

from hashlib import sha256
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from kvtally.llm import merkle_manifest as m

COLUMNS = "doc_id long, text string, lang string, source string, n_chars int, leaf string"


def _hash(parts):
    return sha256("".join(parts).encode()).hexdigest()


def _leaf(row, text):
    values = [row.doc_id, row.source, row.lang, row.n_chars, text]
    return _hash("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values)


def _tree(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([_hash(levels[-1][i:i + 16]) for i in range(0, len(levels[-1]), 16)])
    return levels


def _siblings(levels, at):
    for nodes in levels[:-1]:
        start = at - at % 16
        yield nodes[start:at], nodes[at + 1:start + 16]
        at //= 16


def _expected(rows):
    by_source = {}
    for row in rows:
        by_source.setdefault(row.source, []).append(row)
    order = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for source in order:
        by_source[source].sort(key=lambda r: (r.doc_id is not None, r.doc_id or 0, _leaf(r, r.text)))
        trees[source] = _tree([_leaf(r, r.text) for r in by_source[source]])
    top = _tree([trees[s][-1][0] for s in order])
    root = top[-1][0]
    for number, source in enumerate(order):
        for at, row in enumerate(by_source[source]):
            path = [*_siblings(trees[source], at), *_siblings(top, number)]
            changed = row.doc_id is not None and crc32(str(row.doc_id).encode()) % 5 == 0 and row.text is not None
            text = "".join(c.lower() if "A" <= c <= "Z" else c for c in row.text) if changed else row.text
            folded = _leaf(row, text)
            for before, after in path:
                folded = _hash([*before, folded, *after])
            yield (row.doc_id, trees[source][0][at], trees[source][-1][0], root,
                   _hash(h for before, after in path for h in before + after), folded, folded == root)


def _write(spark, rows, folder):
    spark.createDataFrame(rows, COLUMNS).repartition(3).write.parquet(f"{folder}/documents.parquet")
    return spark.read.parquet(f"{folder}/documents.parquet")


@pytest.mark.parametrize("hot", [0, 1, 17, 4_096, 4_500])
def test_proofs_equal_those_of_the_whole_tree(spark, scratch, hot):
    rows = [(i * 3, f"Text {i} É", "en" if i % 3 else None, "hot", i, "x") for i in range(hot)]
    rows += [(10**6 + i, "Small", "de", f"s{i % 19}", 5, "x") for i in range(40)]
    rows += [(2 * 10**6, None, None, None, None, None), (2 * 10**6 + 1, "", "en", None, 0, "x"), (5, "Lone", "fr", "ß", 4, "x")]
    rows += [(77, "Twice", "en", "s1", 5, "x")] * 2 + [(None, "No id", "en", "s1", 5, "x")]
    docs = _write(spark, rows, scratch)
    found = sorted(map(tuple, m.merkle_manifest_query(spark, scratch).collect()), key=str)
    assert found == sorted(_expected(docs.collect()), key=str)


def test_single_source_row_and_empty_table(spark):
    one = spark.createDataFrame([(1, "a", "en", "s", 1, "x")], COLUMNS)
    row = m.merkle_manifest(spark, one).first()
    assert row.leaf == row.subroot == row.root == row.folded_root and row.verified
    assert row.proof_sha256 == sha256(b"").hexdigest()
    assert m.merkle_manifest(spark, one.filter(F.lit(False))).count() == 0
