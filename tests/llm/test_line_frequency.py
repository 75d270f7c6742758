"""Text measures and boilerplate lines against plain Python, on texts made up for the tests."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from kvtally.llm import line_frequency as lf

COLUMNS = "doc_id long, text string, source string, lines_removed string, row string, host string"
WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def _measures(text):
    text = text or ""
    words = WORDS.findall(text)
    runs = Counter(zip(words, words[1:], words[2:]))
    repeated = {i + k for i in range(len(words) - 2) if runs[tuple(words[i:i + 3])] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if WORDS.search(line)]
    return (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(repeated))


def _plain(line):
    line = "".join(x.lower() if x < "\x80" else x for x in line)
    return re.sub("[0-9]", "0", re.sub(r"[\x20\x09-\x0D]", "", line))


def _rows():
    rng = random.Random(8)

    def prose(words):
        return " ".join(f"w{rng.randint(0, 5000)}é" for _ in range(words))

    rows = [(i, f"{prose(60)}\nPage {i} of 9\n{prose(20)}", "a", "x", "x", "x") for i in range(30)]
    footer = " ".join(f"Footer{i}" for i in range(70))
    rows += [(i, f"{footer}\n \n{prose(5)} {i}", "a", "x", "x", "x") for i in range(30, 42)]
    rows += [(i, f"{footer}\n{prose(5)}", "b", "x", "x", "x") for i in range(50, 53)]
    rows += [(60, None, "a", None, None, None), (61, "", None, "x", "x", "x"), (62, "a b c a b c # |\n" * 30_000, "a", "x", "x", "x"),
             (63, "one two three one two three four\n\n two\n two", None, "x", "x", "x"), (None, prose(55), "b", "x", "x", "x")]
    return rows + [rows[30], rows[0]]


def test_measures_and_verdicts_equal_plain_python(spark):
    rows = _rows()
    docs = spark.createDataFrame(rows, COLUMNS).repartition(3)
    found = lf.judge_documents(docs, max_share=0.1, max_documents=5).collect()
    hosts, counts = Counter(r[2] for r in rows), Counter()
    for r in rows:
        counts.update({(r[2], _plain(line)) for line in (r[1] or "").split("\n") if _plain(line)})
    expected = []
    for r in rows:
        lines = (r[1] or "").split("\n")
        gone = [counts[r[2], _plain(x)] > max(5, hosts[r[2]] * 0.1) for x in lines]
        n, chars, symbols, same, again = _measures(r[1])
        left = sum(len(_plain(x)) for x, drop in zip(lines, gone) if not drop) / chars if chars else 0.0
        failed = n < 50 or 2 * again > n
        text = r[1] and "\n".join(x for x, drop in zip(lines, gone) if not drop)
        expected.append((r[0], n, chars, symbols, same, again, failed, sum(gone), not failed and left >= 0.5, text))
    assert sorted(((*f[:8], f.kept, f.row.text) for f in found), key=str) == sorted(expected, key=str)
    assert {f.row.source for f in found} == {"a", "b", None}


def test_clean_documents_keep_their_columns_and_lose_boilerplate(spark):
    docs = spark.createDataFrame(_rows(), COLUMNS)
    clean = lf.documents_without_boilerplate(docs, max_share=0.1, max_documents=5)
    assert clean.columns == docs.columns
    rows = {r.doc_id: r for r in clean.collect()}
    assert set(range(30)) | {50, 51, 52} <= set(rows) and not set(range(30, 42)) & set(rows)
    assert "Page" not in rows[3].text and rows[3].lines_removed == "x"
    assert lf.judge_documents(docs.filter(F.lit(False))).count() == 0
