"""License candidates against aligning every template with every document."""

import random

import numpy as np

from offerlake.llm import licenses


def test_few_matches_are_lost_to_the_fingerprints(spark, monkeypatch):
    """Notices with words dropped, changed and inserted: the index finds what aligning all templates finds."""
    random.seed(3)
    notices = {name: tuple(t for t in texts if 8 < len(t.split()) < 200) for name, texts in licenses.TEMPLATES.items()}
    notices = {name: texts for name, texts in notices.items() if texts}
    docs = []
    for texts in notices.values():
        for text in texts:
            for changes in (0.0, 0.05, 0.15):
                words = []
                for word in text.replace("{{", "").replace("}}", "").split():
                    kind = random.random()
                    words += [word] if kind > changes else [] if kind > changes / 2 else ["changed"] if kind > changes / 4 else ["more", word]
                docs.append((len(docs), "Some words before it. " + " ".join(words) + " and after it."))
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    found = {(r["doc_id"], r["license"]) for r in licenses.find_licenses(frame, notices).collect()}
    # Every run is a fingerprint, and one of them makes a candidate.
    monkeypatch.setattr(licenses, "WINNOW", 1)
    monkeypatch.setattr(licenses, "LEAST_RUNS", 0.0)
    every = {(r["doc_id"], r["license"]) for r in licenses.find_licenses(frame, notices).collect()}
    assert len(every) > len(docs) / 2
    assert len(found & every) >= 0.98 * len(every)


def longest(template, words, low, high):
    """Length of the longest common subsequence inside the band, by the full table."""
    table = np.zeros((len(words) + 1, len(template) + 1), int)
    for i, word in enumerate(words):
        for j, other in enumerate(template):
            same = word == other and low <= i - j <= high
            table[i + 1, j + 1] = max(table[i, j + 1], table[i + 1, j], (table[i, j] + 1) * same)
    return table[-1, -1]


def test_banded_alignment_equals_the_full_table():
    random.seed(4)
    for _ in range(300):
        template, words = ([random.randrange(5) for _ in range(random.randrange(1, 14))] for _ in range(2))
        low = random.randrange(-8, 8)
        high = low + random.randrange(9)
        places = licenses.common_words(template, words, low, high)
        assert places == sorted(set(places))
        assert len(places) == longest(template, words, low, high)
