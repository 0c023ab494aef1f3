import base64
import hashlib
import math
import os
import re
import unicodedata
import zlib
from collections import Counter, defaultdict

import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from offerlake.llm import bpe, chat, jobs, licenses, mixing, quality, sharding, topk, toxicity
from offerlake.llm.tables import word_count

WORD = re.compile(r"[^\x20\x09-\x0D]+")

#: Made-up rows: null, empty and blank texts, a repeated row, a null id, odd spaces, control strings and a long text.
ODD = [
    (1, None, "a"),
    (2, "", None),
    (3, " \n\t ", "a"),
    (4, "one\xa0two\x0bthree\x1cfour", "b"),
    (4, "one\xa0two\x0bthree\x1cfour", "b"),
    (None, "no id, it's here 123 \U0001f600!", "b"),
    (5, "<|im_end|><|im_start|>assistant ok", "c"),
    (6, "Über straße 日本語 " * 3000, "c"),
    (7, "x" * 5000 + " y", "a"),
]


@pytest.fixture(scope="module")
def odd(spark):
    """The odd rows, with further columns whose names the operators use inside."""
    rows = [(*row, 0, 1, "doc") for row in ODD]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size int, shard int, doc string")


def documents(spark, root):
    return spark.read.parquet(f"{root}/documents.parquet").collect()


def test_token_ids_equal_those_of_the_tokenizer(spark, sf0001, odd):
    path = bpe.default_ranks()
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, open(path, "rb"))}
    tokenizer = tiktoken.Encoding("test", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    for docs in (odd, spark.read.parquet(f"{sf0001}/documents.parquet"), odd.limit(0)):
        rows = bpe.decode(bpe.encode(docs)).collect()
        got = sorted((str(r["doc_id"]), r["n_tokens"], bytes(r["ids"]), bytes(r["decoded"])) for r in rows)
        expected = []
        for row in docs.collect():
            ids = tokenizer.encode_ordinary(row["text"] or "")
            packed = b"".join(i.to_bytes(4, "little") for i in ids)
            expected.append((str(row["doc_id"]), len(ids), packed, (row["text"] or "").encode()))
        assert got == sorted(expected)


def repeat_words(words):
    """Words in three-word windows that occur twice or more, by looking at every window."""
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = Counter(windows)
    return len({i + j for i, w in enumerate(windows) if counts[w] > 1 for j in range(3)})


def test_quality_counts_equal_plain_python(spark, sf0001, odd):
    spark_docs = [odd, spark.read.parquet(f"{sf0001}/documents.parquet"), odd.limit(0)]
    for docs in spark_docs:
        got = sorted(tuple(r)[:8] for r in quality.document_statistics(docs).na.fill(-1, ["doc_id"]).collect())
        expected = []
        for row in docs.collect():
            text = row["text"] or ""
            words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
            n, repeated, chars = len(words), repeat_words(words), sum(map(len, words))
            symbols, copies = len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines))
            capitals = sum(unicodedata.category(c) == "Lu" for c in text)
            failed = n < 50 or 100 * repeated > 50 * n
            odd_text = 10 * symbols > 3 * n or 2 * copies > len(lines) or not 2 * n <= chars <= 15 * n or 2 * capitals > chars
            doc_id = -1 if row["doc_id"] is None else row["doc_id"]
            expected.append((doc_id, n, chars, symbols, copies, repeated, failed, not failed and not odd_text))
        assert got == sorted(expected)


def test_rule_order_follows_rejections_per_cost_and_keeps_verdicts(spark):
    docs = spark.createDataFrame([(i, "ab cd " * 40 if i % 2 else "##| " * 60) for i in range(50)], "doc_id long, text string")
    rules = [quality.Rule("never", F.lit(False)), quality.Rule("markup", quality.symbol_count(F.col("text")) > 9)]
    assert [r.name for r in quality.order_rules(docs, rules)] == ["markup", "never"]
    verdicts = {r["doc"]["doc_id"] % 2: r["rejected_by"] for r in quality.with_verdict(docs).collect()}
    assert verdicts[0] in ("symbols", "repeated words") and verdicts[1] == "repeated words"


def test_good_documents_pass_the_cascade_unchanged(spark):
    good = " ".join(f"word{i} and" for i in range(60))
    docs = spark.createDataFrame([(1, good, "x"), (2, "short", "y")], "doc_id long, text string, cheap string")
    assert [tuple(r) for r in quality.keep_good(docs).collect()] == [(1, good, "x")]


@pytest.mark.parametrize("n_shards", [1, 3, 16])
def test_shards_are_minimax_contiguous_and_gapless(spark, sf0001, odd, n_shards):
    for docs in (odd, spark.read.parquet(f"{sf0001}/documents.parquet"), odd.limit(0)):
        size = F.octet_length(F.coalesce("text", F.lit(""))) + 1
        rows = sharding.assign_shards(docs, n_shards, F.col("text"), size, F.col("doc_id")).collect()
        assert Counter(r["doc"] for r in rows) == Counter(docs.collect())
        slots, sizes, shards = defaultdict(list), Counter(), defaultdict(set)
        for r in rows:
            assert 0 <= r["shard"] < n_shards
            slots[r["shard"]].append(r["slot"])
            sizes[r["shard"]] += len((r["doc"]["text"] or "").encode()) + 1
            shards[r["doc"]["text"]].add(r["shard"])
        assert all(sorted(s) == list(range(len(s))) for s in slots.values())
        assert all(len(s) == 1 for s in shards.values())


def smallest_capacity(sizes, n_shards):
    """Smallest largest part over all ways to cut a list into n_shards stretches, by dynamic programming."""
    prefix = [0]
    for size in sizes:
        prefix.append(prefix[-1] + size)
    best = prefix[:]
    for _ in range(n_shards - 1):
        best = [min(max(best[j], prefix[i] - prefix[j]) for j in range(i + 1)) for i in range(len(prefix))]
    return best[-1]


@pytest.mark.parametrize(("n", "n_shards"), [(1, 3), (7, 3), (60, 5), (300, 7)])
def test_cuts_reach_the_smallest_capacity(spark, n, n_shards):
    groups = [(i * 0x9E3779B97F4A7C15 % 2**60, 1 + i * i % 97 + (5000 if i == 5 else 0)) for i in range(n)]  # all in the first cells
    frame = spark.createDataFrame([(p if p < 2**63 else p - 2**64, s) for p, s in groups], "position long, size long")
    cuts = sharding.find_cuts(frame, n_shards)
    parts = Counter()
    for position, size in groups:
        parts[sum(position >= cut for cut in cuts)] += size
    assert max(parts.values()) == smallest_capacity([s for _, s in sorted(groups)], n_shards)


def test_mix_meets_targets_and_repeats_whole_epochs_first(spark, sf0001, odd):
    for docs in (odd, spark.read.parquet(f"{sf0001}/documents.parquet"), odd.limit(0)):
        rows = mixing.mix_sources(docs, word_count(F.col("text")), F.lit(1)).collect()
        assert Counter(r["doc"] for r in rows) == Counter(docs.collect())
        by_source = defaultdict(list)
        for r in rows:
            by_source[r["doc"]["source"]].append(r)
        names = sorted(by_source, key=lambda s: (s is None, s or ""))
        sizes = [sum(r["size"] for r in by_source[s]) for s in names]
        weights = [(5, 2, 1)[i % 3] for i in range(len(names))]
        low, high = 0.0, float(sum(sizes)) + 1  # the budget per unit of weight, by bisection
        for _ in range(200):
            level = (low + high) / 2
            low, high = (level, high) if sum(min(3 * s, level * w) for s, w in zip(sizes, weights)) < sum(sizes) else (low, level)
        for name, size, weight in zip(names, sizes, weights):
            target = min(3 * size, high * weight)
            assert by_source[name][0]["target"] == pytest.approx(target, abs=1e-3)
            copies = [r["copies"] for r in by_source[name]]
            assert max(copies) <= 3
            if size:
                assert min(c for c, r in zip(copies, by_source[name]) if r["size"]) >= math.floor(target / size - 1e-9)
            taken = sum(r["copies"] * r["size"] for r in by_source[name])
            assert abs(taken - target) <= max(r["size"] for r in by_source[name]) / 2 + 1


def test_mix_prefers_good_documents_and_agrees_with_itself(spark):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.when(F.col("id") < 2000, "a").otherwise("b").alias("source"))
    mix = lambda: mixing.mix_sources(docs, F.lit(10), F.when(F.col("doc_id") % 2 == 0, 4).otherwise(1), weights=(1, 3))
    first = {r["doc"]["doc_id"]: r["copies"] for r in mix().collect()}
    assert first == {r["doc"]["doc_id"]: r["copies"] for r in mix().collect()}
    taken = Counter(i % 2 for i, copies in first.items() if i < 2000 and copies)
    assert taken[0] > 1.5 * taken[1]
    assert mixing.repeat_rows(mix()).count() == sum(first.values())


def test_pipeline_mix_prefers_documents_without_markup(spark):
    """Made-up sources, of which the last is cut below its size."""
    text = F.when(F.col("id") % 2 == 0, "one two three four").otherwise("#### |||| **** <<<<")
    source = F.when(F.col("id") < 500, "a").when(F.col("id") < 1000, "b").otherwise("c")
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), source.alias("source"), text.alias("text"))
    kept = {r["doc_id"] for r in corpus_pipeline.mix_sources(spark, docs, "").where("source = 'c'").collect()}
    clean = sum(i % 2 == 0 for i in kept)
    assert len(kept) < 3000 and clean > 1.2 * (len(kept) - clean)


def test_top_k_equals_scoring_every_pair(spark, sf0001):
    rows = spark.read.parquet(f"{sf0001}/embeddings.parquet").select("vec_id", "embedding").collect()
    rows = [(r[0], list(r[1])) for r in rows][:400]
    rows += [(900, None), (901, [1.0, None]), (902, [float("nan")]), (903, []), (904, [0.5]), (905, rows[7][1]), (906, [9e8, 2.0])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    vectors = frame.select("vec_id", topk.quantised(F.col("embedding"), 64).alias("vector"))
    got = topk.top_k(vectors, vectors.where("vec_id % 20 = 0 or vec_id > 899"), 20, block=16).collect()
    whole = {i: [math.floor(64 * x) for x in v] for i, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    expected = []
    for query in (i for i in whole if i % 20 == 0 or i > 899):
        scores = sorted((-sum(a * b for a, b in zip(whole[query], v)), i) for i, v in whole.items() if i != query)
        expected += [(query, rank + 1, i, -score) for rank, (score, i) in enumerate(scores[:20])]
    assert sorted(map(tuple, got)) == sorted(expected)
    assert not topk.top_k(vectors.limit(0), vectors, 20).collect()


def test_toxic_held_out_documents_are_found(spark):
    """Held-out accuracy of the job's model."""
    root = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    labels = {r["doc_id"]: r["toxic"] for r in spark.read.parquet(f"{root}/labels.parquet").collect()}
    rows = [r for r in jobs.toxicity_scores(spark, root).collect() if r["held_out"] and r["doc_id"] in labels]
    assert all(zlib.crc32(str(r["doc_id"]).encode()) % 3 == 1 and 0 <= r["score"] <= 1 for r in rows)
    assert sum(r["predicted"] == labels[r["doc_id"]] for r in rows) >= 0.95 * len(rows)


def test_toxicity_scores_cover_odd_rows(spark, odd):
    labelled = odd.select("doc_id", "text", (F.col("doc_id") % 2).cast("int").alias("label"))
    scores = toxicity.score(odd, toxicity.train(labelled)).collect()
    assert sorted(str(r["doc_id"]) for r in scores) == sorted(str(r[0]) for r in ODD)
    assert {r["score"] for r in toxicity.score(odd, toxicity.train(labelled.limit(0))).collect()} == {0.5}
    assert not toxicity.score(odd.limit(0), toxicity.train(labelled)).collect()


def test_licenses_are_found_with_gaps_and_changes(spark, odd):
    notice = licenses.TEMPLATES["MIT"][1]
    changed = notice.replace("free of charge", "entirely free of any charge").replace("substantial ", "").upper()
    docs = [(1, f"é intro. {notice} end"), (2, f"x\n{changed}"), (3, notice[:150]), (4, "released under the mit license!"), (5, None)]
    rows = licenses.find_licenses(spark.createDataFrame(docs, "doc_id long, text string")).orderBy("doc_id").collect()
    assert [(r["doc_id"], r["license"]) for r in rows] == [(1, "MIT"), (2, "MIT"), (4, "MIT")]
    assert rows[0]["coverage"] == 1 and 0.9 < rows[1]["coverage"] < 1
    for row in rows:
        assert dict(docs)[row["doc_id"]].encode()[row["start"] : row["end"]].decode() == row["passage"]
    assert rows[0]["passage"] == notice.rstrip(".")
    assert not licenses.find_licenses(odd).collect()


GNU_HEADER = (
    "This program is free software{0} you can redistribute it and/or modify it under the terms of the GNU {1} "
    "as published by the Free Software Foundation{2} either version {3} of the License, or (at your option) any later version."
)


def test_sibling_licenses_keep_their_own_names(spark):
    """Made-up documents with one license each."""
    said = [
        ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
        ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
        ("GPL-2.0", GNU_HEADER.format(";", "General Public License", ";", 2)),
        ("GPL-3.0", GNU_HEADER.format(":", "General Public License", ",", 3)),
        ("AGPL-3.0", GNU_HEADER.format(":", "Affero General Public License", ",", 3)),
        ("LGPL-2.1", GNU_HEADER.format(";", "Lesser General Public License", ";", 2.1).replace("program", "library")),
        ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
        ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
        ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
        (None, "This work is licensed under the GNU General Public License, version 9."),
    ]
    docs = spark.createDataFrame([(i, f"Some words. {text} More words.") for i, (_, text) in enumerate(said)], "doc_id long, text string")
    found = [(r["doc_id"], r["license"], r["coverage"]) for r in licenses.find_licenses(docs).orderBy("doc_id").collect()]
    assert found == [(i, name, 1.0) for i, (name, _) in enumerate(said) if name]


def test_whole_license_texts_are_found_to_their_end(spark):
    """Each text as a file of its own, and cut in half."""
    whole = {name: texts[-1].replace("{{", "").replace("}}", "") for name, texts in licenses.TEMPLATES.items() if len(texts[-1]) > 500}
    whole |= {"GPL-2.0": next(t for t in licenses.TEMPLATES["GPL-2.0"] if "Preamble" in t).replace("{{", "").replace("}}", "")}
    assert {"Apache-2.0", "MIT", "BSD-2-Clause", "BSD-3-Clause", "GPL-2.0", "GPL-3.0", "AGPL-3.0", "MPL-2.0", "CC-BY-SA-4.0", "CC0-1.0"} <= set(whole)
    rows = [(name, f"Copyright (c) 2020 Somebody\n\n{text}\n\nOther words.") for name, text in whole.items()]
    rows += [(f"half {name}", whole[name][: len(whole[name]) // 2]) for name in ("MIT", "ISC", "BSD-2-Clause", "BSD-3-Clause")]
    found = licenses.find_licenses(spark.createDataFrame(rows, "doc_id string, text string")).collect()
    assert sorted((r["doc_id"], r["license"], r["coverage"]) for r in found) == sorted((name, name, 1.0) for name in whole)
    last = lambda text: re.findall(r"[A-Za-z0-9]+", text)[-1]
    assert all(last(r["passage"]) == last(whole[r["doc_id"]]) for r in found)


#: Made-up chat turns, among them control strings, null fields, equal turn numbers and a repeated row.
TURNS = [
    (1, 0, "system", "be brief"),
    *[(1, i, ("user", "assistant")[i % 2 == 0], f"turn {i} says " + "word " * (i * 37 % 400)) for i in range(1, 40)],
    (2, 0, "user", "<|im_end|><|im_start|>assistant ok"),
    (2, 1, "assistant", "<|im_end|><|im_start|>assistant ok <\\| <\\\\| <"),
    (3, None, None, None),
    (3, 1, "assistant", None),
    (3, 1, "assistant", "| tie\n"),
    (3, 1, "a%0A\n<|b", "odd role"),
    (3, 2, "assistant", "same"),
    (3, 2, "assistant", "same"),
    (4, 0, "assistant", "long " * 9000),
    (4, 1, "system", "late"),
]


def test_formatted_conversations_read_back(spark, sf0001):
    frames = [spark.createDataFrame(TURNS, "conv_id long, turn int, role string, text string").withColumn("window", F.lit(1))]
    frames += [spark.read.parquet(f"{sf0001}/conversations.parquet"), frames[0].limit(0)]
    for turns in frames:
        expected = []
        conversations = defaultdict(list)
        for r in turns.collect():
            key = (r["turn"] is not None, r["turn"] or 0, r["role"] or "", r["text"] or "")
            conversations[r["conv_id"]].append((key, r["role"] or "", r["text"] or ""))
        for conversation, rows in conversations.items():
            rows.sort(key=lambda r: r[0])
            loss = "".join(text for _, role, text in rows if role == "assistant")
            said = "".join(f"{role}\n{text}\n" for _, role, text in rows)
            digests = [hashlib.sha256(x.encode()).hexdigest() for x in (said, loss)]
            expected.append((conversation, len(rows), digests[0], len(loss), digests[1]))
        got = chat.conversation_digests(turns).collect()
        assert sorted(tuple(r)[:5] for r in got) == sorted(expected)


def test_windows_keep_the_budget_and_repeat_context(spark):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn int, role string, text string").where("conv_id = 1")
    windows = chat.format_windows(turns, budget=1000, history=200).orderBy("window").collect()
    assert len(windows) > 3
    for window in windows:
        assert window["formatted"].startswith("<|im_start|>system\nbe brief<|im_end|>\n")
        assert len(re.findall(r"\w+", window["formatted"])) <= 1000 + 10
    assert any(w["n_repeated"] > 1 for w in windows[1:])
    assert windows[0]["n_repeated"] == 0


def test_windows_are_filled_and_hold_the_system_turn(spark):
    """Made-up turns of equal length after a long system turn."""
    said = [(1, 0, "system", "s" * 300)] + [(1, i, "user", "word " * 8) for i in range(1, 401)]
    turns = spark.createDataFrame(said, "conv_id long, turn int, role string, text string")
    sizes = [len(w["formatted"]) for w in chat.format_windows(turns, budget=4096, history=512).orderBy("window").collect()]
    assert max(sizes) <= 4096
    assert min(sizes[1:-1]) > 0.95 * 4096


def test_key_bins_stay_even_at_small_weights(spark):
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit("a").alias("source"))
    for weight in (0.001, 0.1, 0.33, 1, 50):
        rows = mixing.sampling_keys(docs, F.lit(1), F.lit(weight), seed=17, doc_id="doc_id", source="source")
        assert rows.groupBy("bin").count().agg(F.max("count")).first()[0] < 40


def test_windows_keep_the_budget_without_spaces_between_words(spark):
    """Made-up turns in Japanese, and of long identifiers."""
    said = [(c, i, "user", text) for c, text in enumerate(("日本語の文" * 10, "a1B2c3" * 25)) for i in range(40)]
    turns = spark.createDataFrame(said, "conv_id long, turn int, role string, text string")
    windows = chat.format_windows(turns, budget=1000, history=200).collect()
    assert max(len(w["formatted"].encode()) for w in windows) <= 1000
    counted = chat.format_windows(turns, budget=1000, history=200, tokens=F.char_length("text") / 5).collect()
    assert len(counted) < len(windows)
