"""Phrases and scores against a plain count over all texts, on words drawn at random."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from kvtally.llm import collocations as c

COLUMNS = "doc_id long, text string, lang string, n long"


def _expected(rows, min_count, max_phrases):
    counts, words = Counter(), Counter()
    for row in rows:
        lang, text = row.lang or "und", "".join(x.lower() if x < "\x80" else x for x in row.text or "")
        for piece in re.split("[.,;:!?\x0A-\x0D]", text):
            own = re.findall("[^\x20\x09]+", piece)
            words[lang] += len(own)
            counts.update((lang, *own[i:i + k]) for k in range(1, 6) for i in range(len(own) - k + 1))
    found = {}
    for phrase, a in counts.items():
        lang, *parts = phrase
        if a < min_count or len(parts) < 2:
            continue
        if any(f >= a and len(p) > len(phrase) and p[0] == lang and f >= min_count
               and any(p[i:i + len(parts)] == phrase[1:] for i in range(1, len(p))) for p, f in counts.items()):
            continue
        cuts = []
        for k in range(1, len(parts)):
            l, r = counts[(lang, *parts[:k])], counts[(lang, *parts[k:])]
            cuts.append((1000 * a * words[lang] // (l * r), k, l, r))
        score, _, l, r = min(cuts)
        found.setdefault(lang, []).append((-score, -a, " ".join(parts).encode(), l, r))
    return {(lang, i + 1, p.decode(), -a, l, r, words[lang], -s)
            for lang, own in found.items() for i, (s, a, p, l, r) in enumerate(sorted(own)[:max_phrases])}


def test_phrases_equal_a_plain_count(spark):
    rng = random.Random(3)
    names = ["New", "york", "É", "ﬁ", "a", "of", "the", "b-c", "x'", "city"]

    def text():
        out = []
        for _ in range(rng.randint(0, 60)):
            out.append("New York city" if rng.random() < 0.1 else rng.choice(names))
            out.append(rng.choice([" ", " ", " ", "\t", "  ", ". ", ",", "\n", "\r\n", "\x0b"]))
        return "".join(out)

    rows = [(i, text(), rng.choice(["en", "de", None]), 1) for i in range(400)]
    rows += [(900, None, "en", 1), (901, "", None, 1), (None, "lone", "fr", 1), (902, "over and " * 5000, "en", None)] + rows[:20]
    docs = spark.createDataFrame(rows, COLUMNS).repartition(3)
    for min_count, best in ((5, 2000), (30, 7)):
        found = [tuple(r) for r in c.collocations(spark, docs, min_count, max_phrases=best).collect()]
        assert len(found) == len(set(found)) and set(found) == _expected(docs.collect(), min_count, best)



def test_no_texts_give_no_phrases(spark):
    docs = spark.createDataFrame([(1, None, "en", 1), (2, "a b", "en", 1)], COLUMNS)
    assert c.collocations(spark, docs).count() == 0
    assert c.collocations(spark, docs.filter(F.lit(False))).count() == 0
