"""Phrases against counting every phrase of every text."""

import random
import re
from collections import Counter, defaultdict

import pytest

from offerlake.llm import phrases

#: Made-up texts: phrases across breaks and capitals, null and empty texts, a null and a rare language, long words.
MADE = [
    ("en", "New York is big. new york, New\nYork new york new york"),
    ("en", "the new york times the new york times; the new york times"),
    ("en", None),
    ("en", ""),
    ("en", " .,\n"),
    (None, "a a a a a a a. b a b a b a ü\x0bÜ ü"),
    ("und", "a a b\ta b a b\xa0c"),
    ("xx", "x" * 3000 + " y " + "x" * 3000 + " y"),
]


def mined(rows, least, best):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, 5):
                counts[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, own in counts.items():
        found = {p: a for p, a in own.items() if len(p) > 1 and a >= least}
        inside = defaultdict(int)
        for p, a in found.items():
            for part in {p[i:j] for i in range(len(p)) for j in range(i + 2, len(p) + 1)} - {p}:
                inside[part] = max(inside[part], a)
        scored = []
        for p, a in found.items():
            if 100 * inside[p] >= 80 * a:
                continue
            cuts = [(2000000 * a // (own[p[:k]] + own[p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            scored.append((-score, -a, " ".join(p).encode(), own[p[:k]], own[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:best], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


@pytest.mark.parametrize("common", [0, 0.02, 1 / 5_000, 1])
def test_phrases_equal_those_of_counting_all(spark, monkeypatch, common):
    monkeypatch.setattr(phrases, "COMMON", common)
    random.seed(5)
    drawn = [("en", " ".join(random.choice(["a", "b", "c", "dd", "e.", "F"]) for _ in range(random.randrange(90)))) for _ in range(60)]
    rows = MADE + drawn
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "lang string, text string, n int, words int")
    for least, best in ((2, 10_000), (5, 7)):
        assert sorted(map(tuple, phrases.mine_phrases(docs, least, best).collect())) == mined(rows, least, best)


def test_phrases_of_given_documents_and_of_none(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    rows = [tuple(r) for r in docs.select("lang", "text").collect()]
    assert sorted(map(tuple, phrases.mine_phrases(docs, 4, 2000).collect())) == mined(rows, 4, 2000)
    assert phrases.mine_phrases(docs.limit(0)).count() == 0
