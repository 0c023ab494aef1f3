"""The trie of conversation prefixes against one built from the rebuilt turns themselves."""

import hashlib
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from offerlake.llm import jobs, prefixes

#: Chat turns made up for the test: repeated and null turns, null texts, a missing base, equal conversations.
MADE = [
    (100, 0, "system", "be kind"),
    (100, 1, "user", "hello"),
    (100, 2, "assistant", "hi"),
    *[(c, t, "user" if t % 2 else "system", f"turn {t}") for c in range(101, 140) for t in range(c % 9)],
    (140, None, None, "first"),
    (140, 0, "user", None),
    (140, 0, "user", None),
    (140, 1, "user", "ü\U0001f600"),
    (301, 0, "user", "no base"),
    (302, 0, "user", "no base"),
    (303, 0, "user:", "no base"),
    *[(400, t, "user", f"long {t % 3}") for t in range(60)],
    *[(401, t, "user", f"long {t % 3}") for t in range(60)],
]


def trie(rows):
    """The nodes by their sequences of turns."""
    turns = {}
    for conv, turn, role, text in rows:
        turns.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    turns = {c: [t[2:] for t in sorted(own)] for c, own in turns.items()}
    rebuilt = {}
    for c, own in turns.items():
        h = zlib.crc32(str(c).encode()) % 6
        rebuilt[c] = tuple(turns.get(c - c % 100, [])[:h] + own[h:])
    members = {}
    for c, own in rebuilt.items():
        for d in range(len(own) + 1):
            members.setdefault(own[:d], []).append(c)
    children = {}
    for node in members:
        if node:
            children.setdefault(node[:-1], []).append(node)
    saved, leaves = {}, {}
    for node in sorted(members, key=len, reverse=True):
        below = children.get(node, [])
        own = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        saved[node] = own + sum(saved[x] for x in below)
        leaves[node] = sum(leaves[x] for x in below) or 1
    out = []
    for node, own in members.items():
        ends = ",".join(str(c) for c in sorted(own) if len(rebuilt[c]) == len(node))
        out.append(
            (
                min(own),
                len(node),
                min(members[node[:-1]]) if node else -1,
                len(own),
                len(children.get(node, [])),
                leaves[node],
                saved[node],
                hashlib.sha256(ends.encode()).hexdigest(),
            )
        )
    return sorted(out)


def collected(df):
    return sorted(tuple(-1 if x is None else x for x in row) for row in df.collect())


def test_nodes_equal_those_of_the_rebuilt_turns(spark, sf0001, tmp_path):
    given = [tuple(r) for r in spark.read.parquet(f"{sf0001}/conversations.parquet").select("conv_id", "turn", "role", "text").collect()]
    for i, rows in enumerate((MADE, given)):
        table = spark.createDataFrame([(*r, 7) for r in rows], "conv_id long, turn long, role string, text string, place int")
        table.write.parquet(f"{tmp_path}/{i}/conversations.parquet")
        assert collected(jobs.shared_prefixes(spark, f"{tmp_path}/{i}")) == trie(rows)


def test_an_empty_table_has_no_nodes(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert prefixes.prefix_trie(empty, F.col("conv_id"), F.lit(0)).count() == 0


@pytest.mark.parametrize("places", [-5, -1, 0, 1, 77])
def test_shifting_multiplies_by_a_power_of_the_base(places):
    values = [0, 1, 12345678901234567, prefixes.PRIME - 1]
    got = prefixes._times(np.array(values, np.uint64), prefixes._power(np.full(4, places)))
    assert got.tolist() == [v * pow(prefixes.BASE, places, prefixes.PRIME) % prefixes.PRIME for v in values]
