"""Language identification: feature extraction, codewords, held-out accuracy and odd rows."""

import numpy as np
import pyarrow as pa
import pytest

from offerlake.llm import jobs, languages


def test_features_do_not_depend_on_neighbouring_texts():
    texts = ["Ab c", None, "", "x", "é!", "12 \U0001f600", "ab C"]
    numbers, owner, has = languages.letter_groups(pa.array(texts))
    assert has.tolist() == [True, False, False, True, True, False, True]
    for i, text in enumerate(texts):
        alone, _, _ = languages.letter_groups(pa.array([text], pa.string()))
        assert numbers[owner == i].tolist() == alone.tolist()
    assert numbers[owner == 0].tolist() == numbers[owner == 6].tolist()
    assert languages.letter_groups(pa.array(texts).slice(3, 2))[0].tolist() == numbers[(owner == 3) | (owner == 4)].tolist()


@pytest.mark.parametrize("count", [1, 2, 3, 4, 5, 6, 30])
def test_codewords_differ_in_several_bits(count):
    codes = languages.codewords(count).astype(int)
    assert len(codes) == count
    distances = [np.sum(a != b) for i, a in enumerate(codes) for b in codes[:i]]
    assert min(distances, default=9) >= (1 if count == 2 else 2 if count == 3 else 4)


def test_most_held_out_documents_get_their_language(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    rows = jobs.document_languages(spark, sf001).join(docs, "doc_id").where("held_out").collect()
    assert len(rows) > 300
    assert np.mean([row["lang"] == row["lang_pred"] for row in rows]) > 0.98
    assert all(0 <= row["score"] <= 1 for row in rows)


def test_odd_texts_and_tables(spark):
    #: Made-up texts in two languages, some without letters, with repeated rows and a null language.
    rows = [(i, "der hund und die katze " * (i % 5), "de") for i in range(20)]
    rows += [(i, "the dog and the cat " * (i % 5), "en") for i in range(20, 40)]
    rows += [(40, None, "en"), (41, "?! 12 \U0001f600", "de"), (42, "hund", None), (42, "hund", None), (None, "the dog", None), (43, "the " * 50000, "en")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, lang string, score string")
    found = languages.identify(docs, languages.train(docs)).collect()
    assert len(found) == len(rows)
    by_id = {row["doc_id"]: row for row in found}
    for doc, text, _ in rows:
        wanted = "und" if not any(map(str.isalpha, text or "")) else "de" if "hund" in text else "en"
        assert by_id[doc]["lang_pred"] == wanted
        assert (by_id[doc]["score"] == 0) == (wanted == "und")
    assert languages.identify(docs.limit(0), languages.train(docs)).count() == 0
    nothing = languages.identify(docs, languages.train(docs.where("lang is null"))).collect()
    assert {(row["lang_pred"], row["score"], row["ambiguous"]) for row in nothing} == {("und", 0.0, False)}
    one = languages.identify(docs, languages.train(docs.where("lang = 'de'"))).collect()
    assert {row["lang_pred"] for row in one} == {"und", "de"}
