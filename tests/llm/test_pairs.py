import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from offerlake.llm import near_duplicates, repeats
from offerlake.llm.components import connected_components, in_blocks
from offerlake.llm.words import split_words

WORD = re.compile(r"[^\x20\x09-\x0D]+")

#: Made-up texts: copies, near copies around the threshold, short and empty ones, other cases.
BASE = [f"w{i * 7919 % 1000}" for i in range(300)]
TEXTS = [
    " ".join(BASE),
    " ".join(BASE).upper(),
    "\n".join(BASE),
    *[" ".join([*BASE[:k], f"new{k}", *BASE[k + 1 :]]) for k in range(0, 300, 23)],
    *[" ".join([*BASE[: 300 - k], *(f"end{k}x{i}" for i in range(k))]) for k in (25, 30, 33, 34, 35, 40, 70)],
    "one two three",
    "One two three ",
    "one two",
    "",
    " \n",
    None,
    "Übung macht den Meister heute",
    "übung macht den Meister heute",
    "a " * 120,
    "a " * 90 + "b",
]


def shingles(text):
    words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")]
    if 0 < len(words) < 5:
        return {tuple(words)}
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def components_by_pairs(rows):
    """Component of each row, by comparing every pair."""
    sets = [shingles(text) for _, text in rows]
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            if a and b and 4 * len(a) <= 5 * len(b) and 4 * len(b) <= 5 * len(a) and 100 * len(a & b) >= 80 * len(a | b):
                root[find(i)] = find(j)
    smallest = {}
    for i, (doc, _) in enumerate(rows):
        smallest[find(i)] = min(doc, smallest.get(find(i), doc))
    return sorted((doc, len(sets[i]), smallest[find(i)]) for i, (doc, _) in enumerate(rows))


@pytest.mark.parametrize("block", [2_000_000, 900])
def test_components_equal_comparing_every_pair(spark, sf0001, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", block)
    made = [(i * 31 % 101, text) for i, text in enumerate(TEXTS)]
    given_rows = [tuple(r) for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect()]
    for rows in (made, given_rows):
        docs = spark.createDataFrame([(*r, 5) for r in rows], "doc_id long, text string, set_id int")
        assert sorted(map(tuple, near_duplicates.components(docs).collect())) == components_by_pairs(rows)


def test_slices_with_the_same_texts_in_another_order_stay_apart(spark):
    x, y = (" ".join(f"{name}{i}" for i in range(60)) for name in "xy")
    rows = [(1, x), (2, y), (3, y), (4, x)]
    docs = spark.sparkContext.parallelize(rows, 2).toDF("doc_id long, text string")
    assert sorted(map(tuple, near_duplicates.components(docs).collect())) == components_by_pairs(rows)
    assert sorted(r["doc_id"] for r in near_duplicates.keep_one(docs).collect()) == [1, 2]


def test_block_pairs_of_one_group_run_in_several_tasks(spark):
    merging = "spark.sql.adaptive.coalescePartitions.enabled"  # would join tasks as small as these
    before = spark.conf.get(merging)
    spark.conf.set(merging, "false")
    rows = spark.range(70).selectExpr("1L as group", "id", "1 as size")
    blocks = in_blocks(rows, "group", "id", "size", 10).withColumn("task", F.spark_partition_id())
    tasks = blocks.groupBy("group", "i", "j").agg(F.first("task").alias("task")).collect()
    spark.conf.set(merging, before)
    assert len(tasks) > 20
    assert len({row["task"] for row in tasks}) > 1


def test_one_document_of_each_component_stays(spark):
    rows = [(i, text) for i, text in enumerate(TEXTS)]
    docs = spark.createDataFrame([(*r, "x") for r in [*rows, rows[0], rows[-1]]], "doc_id long, text string, root string")
    kept = near_duplicates.keep_one(docs).collect()
    assert sorted(r["doc_id"] for r in kept) == sorted({c for _, n, c in components_by_pairs(rows)})
    assert kept[0].asDict().keys() == {"doc_id", "text", "root"}
    assert not near_duplicates.keep_one(docs.limit(0)).collect()


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.integers(-9, 9), st.integers(-9, 9)), max_size=25))
def test_connected_components_equal_walking_the_graph(spark, edges):
    near = defaultdict(set)
    for a, b in edges:
        if a != b:
            near[a].add(b)
            near[b].add(a)
    expected = []
    for node in near:
        seen, todo = {node}, [node]
        while todo:
            new = near[todo.pop()] - seen
            seen |= new
            todo += new
        expected.append((node, min(seen)))
    got = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert sorted(map(tuple, got)) == sorted(expected)


def without_repeats(texts):
    """(words, removed words, words left) of each text, by counting every window."""
    split = [WORD.findall(t or "") for t in texts]
    windows = Counter(tuple(w[i : i + 35]) for w in split for i in range(len(w) - 34))
    rows = []
    for words in split:
        cut = {i + j for i in range(len(words) - 34) if windows[tuple(words[i : i + 35])] > 1 for j in range(35)}
        rows.append((len(words), len(cut), [w for i, w in enumerate(words) if i not in cut]))
    return rows


def passages():
    """Made-up texts that share passages of 34 to 80 words, some inside one text, some periodic."""
    word = lambda *x: "-".join(map(str, x))
    own = lambda t, n: [word("own", t, i) for i in range(n)]
    common = [word("p", i) for i in range(80)]
    return [
        " ".join([*own(0, 50), *common, *own(0, 9)]),
        "\n ".join([*own(1, 5), *common[10:60], *own(2, 40), *common[20:54]]),
        " ".join([*common[:35], *own(3, 3), *common[45:]]),
        " ".join([*common[:34], *own(4, 30)]),
        " ".join([*own(5, 40), *own(6, 20), *own(5, 40)]),
        "é " * 80,
        "x y " * 17,
        "x y " * 18 + "z",
        " ".join(own(7, 60)),
        " ".join(own(7, 60)),
        *[" ".join([*common[:k], "changed", *common[k + 1 :]]) for k in range(0, 80, 9)],
        *TEXTS,
    ]


@pytest.mark.parametrize("shard", [200_000, 150])
def test_repeated_passages_equal_counting_every_window(spark, sf0001, monkeypatch, shard):
    monkeypatch.setattr(repeats, "SHARD_WORDS", shard)
    documents = [r["text"] for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()]
    for texts in (passages(), documents):
        docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, kept string")
        rows = repeats.remove_repeats(docs).orderBy("doc.doc_id").collect()
        got = [(r["n_words"], r["n_removed"], WORD.findall(r["kept"])) for r in rows]
        assert got == without_repeats(texts)
        assert all(r["kept"] == (t or "") for r, t in zip(rows, texts) if not r["n_removed"])
        assert [r["doc"]["kept"] for r in rows] == ["x"] * len(texts)
    assert not repeats.remove_repeats(docs.limit(0)).collect()


@settings(max_examples=60, deadline=None)
@given(st.lists(st.lists(st.integers(0, 2), max_size=14), max_size=5))
def test_automaton_gives_the_longest_suffix_seen_before(texts):
    automaton = repeats.SuffixAutomaton()
    read, at = [], 0
    for text in texts:
        automaton.restart()
        for i, word in enumerate(text):
            state = automaton.read(word, at)
            earlier = [*(tuple(t) for t in read), tuple(text[:i])]
            holds = lambda s: any(s == t[j : j + len(s)] for t in earlier for j in range(len(t)))
            inside = lambda s: holds(s) or any(s == tuple(text[j : j + len(s)]) for j in range(i - len(s) + 1))
            longest = max((k for k in range(i + 2) if k == 0 or inside(tuple(text[i + 1 - k : i + 1]))), default=0)
            assert automaton.length[state] == longest
            at += 1
        read.append(text)


@settings(max_examples=100, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(st.sampled_from("aB \n\té\x1c\xa0"), max_size=30)), min_size=1, max_size=6))
def test_words_are_split_like_the_pattern_says(texts):
    words = split_words(pa.array(["cut", *texts], pa.string())[1:])
    expected = [WORD.findall(t or "") for t in texts]
    found = [words.data[a:b].tobytes().decode() for a, b in zip(words.starts, words.ends)]
    assert found == [w for t in expected for w in t]
    assert words.counts().tolist() == [len(t) for t in expected]
    hashes = dict(zip(found, words.hashes.tolist()))
    assert [hashes[w] for w in found] == words.hashes.tolist()
    assert len(set(hashes.values())) == len(hashes)


def test_long_words_and_texts_hash_by_content():
    texts = ["x" * 700_000, "X" * 700_000, "y " * 300_000 + "tail", "tail"]
    words = split_words(pa.array(texts), lower=True)
    assert words.hashes[0] == words.hashes[1] and words.hashes[-1] == words.hashes[-2]
    assert len(np.unique(words.hashes)) == 3
