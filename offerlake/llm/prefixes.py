"""The trie of shared conversation prefixes, with what a cache of prefixes would save.

Conversations can be rebuilt: each starts with the first turns of a base conversation and goes on
with its own. No rebuilt text is ever written out. Every turn has a digest, and a sequence of
turns has a fingerprint

    print(x) = sum of digest(x[i]) * BASE**i  (modulo a prime),

which forms a monoid: print(x + y) = print(x) + BASE**len(x) * print(y). The fingerprint of a
rebuilt prefix thus follows from running sums over the stored conversations. Prefixes with the
same depth and fingerprint are one node, and each node checks that its members agree in their
last turn's full digest and in the node above.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from offerlake.llm.tables import stored
from offerlake.operators.skew import salted_join

#: Fingerprints are numbers modulo this prime; BASE is any number without structure below it.
PRIME = (1 << 61) - 1
BASE = 0x1D8AF066E1F9C5B7 % PRIME
#: Turns of the base conversation that a rebuilt one starts with, at most.
LONGEST_HEAD = 5

_LOW = np.uint64((1 << 32) - 1)
_PRIME = np.uint64(PRIME)


def _times(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """a * b modulo PRIME, for numbers below it."""
    shift, half = np.uint64(32), np.uint64(29)
    a_high, a_low, b_high, b_low = a >> shift, a & _LOW, b >> shift, b & _LOW
    middle = a_high * b_low + a_low * b_high  # below 2**62
    low = a_low * b_low
    # 2**64 is 8 and 2**61 is 1 modulo PRIME, so middle * 2**32 folds at its 29th bit.
    total = a_high * b_high * np.uint64(8) + (middle >> half) + ((middle & ((np.uint64(1) << half) - np.uint64(1))) << shift)
    total = (total & _PRIME) + (total >> np.uint64(61)) + (low & _PRIME) + (low >> np.uint64(61))
    total = (total & _PRIME) + (total >> np.uint64(61))
    return np.where(total >= _PRIME, total - _PRIME, total)


def _power(exponents: np.ndarray) -> np.ndarray:
    """BASE to each exponent modulo PRIME; negative exponents give inverses."""
    exponents = exponents.astype(np.int64) % (PRIME - 1)
    powers, factor = np.ones(len(exponents), np.uint64), BASE
    while exponents.any():
        powers = np.where(exponents & 1, _times(powers, np.full(len(powers), factor, np.uint64)), powers)
        exponents, factor = exponents >> 1, factor * factor % PRIME
    return powers


@F.pandas_udf(T.LongType())
def shifted(value: pd.Series, places: pd.Series) -> pd.Series:
    """The fingerprint of turns that stand so many places later in a sequence."""
    return pd.Series(_times(value.to_numpy().astype(np.uint64), _power(places.to_numpy())).astype(np.int64))


def running_sums(rows: DataFrame, key: str, order: list[Column], sums: dict[str, Column]) -> DataFrame:
    """rows with inclusive running sums within each key, in an order that has no ties.

    The rows are dealt by ranges of key and order, so a key with very many rows is summed in
    several tasks, whose totals are added up afterwards.
    """
    dealt = rows.select(*rows.columns, *[c.alias(f"_{name}") for name, c in sums.items()])
    ranked = dealt.repartitionByRange(F.col(key), *order).withColumn("_part", F.spark_partition_id())
    ranked = stored(ranked, "running-sums")
    inside = Window.partitionBy(key, "_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranked.groupBy(key, "_part").agg(*[F.sum(f"_{name}").alias(f"_{name}_all") for name in sums])
    before = totals.select(key, "_part", *[F.coalesce(F.sum(f"_{n}_all").over(earlier), F.lit(0)).alias(f"_{n}_before") for n in sums])
    local = ranked.withColumns({name: F.sum(f"_{name}").over(inside) for name in sums})
    return local.join(before, [key, "_part"]).select(
        *rows.columns, *[(F.col(name) + F.col(f"_{name}_before")).alias(name) for name in sums]
    )


def numbered_turns(conversations: DataFrame) -> DataFrame:
    """conv_id, place (from 1), turn_sha, chars and print, the fingerprint up to this turn, of every turn.

    Turns come in the order of turn, null first; equal ones in the order of their digests.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    body = F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text)
    turns = conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        "turn",
        F.unhex(F.sha2(body, 256)).alias("turn_sha"),
        F.char_length(text).cast("long").alias("chars"),
        F.monotonically_increasing_id().alias("row"),
    )
    order = [F.col("turn").asc_nulls_first(), F.col("turn_sha"), F.col("row")]
    placed = running_sums(turns, "conv_id", order, {"place": F.lit(1).cast("long")})
    number = F.pmod(F.xxhash64("turn_sha"), F.lit(PRIME))
    placed = placed.select("conv_id", "place", "turn_sha", "chars", shifted(number, F.col("place") - 1).alias("term"))
    summed = running_sums(placed, "conv_id", [F.col("place")], {"print": F.col("term").cast("decimal(38,0)")})
    return summed.select("conv_id", "place", "turn_sha", "chars", (F.col("print") % PRIME).cast("long").alias("print"))


def _modulo(total: Column) -> Column:
    """A sum of a few fingerprints, of either sign, as one."""
    return F.pmod(total.cast("decimal(38,0)"), F.lit(PRIME).cast("decimal(38,0)")).cast("long")


def rebuilt_prefixes(turns: DataFrame, base: Column, head: Column) -> DataFrame:
    """Every prefix of every rebuilt conversation: conv_id, depth, print, above, turn_sha, chars and size.

    A conversation takes the first `head` turns of the conversation `base` (all if it has
    fewer), then its own turns after its first `head`. print is the prefix's fingerprint and
    above that of the prefix one turn shorter; turn_sha and chars belong to its last turn;
    size is the number of turns of the whole rebuilt conversation.
    """
    at_heads = turns.where(F.col("place") <= LONGEST_HEAD)
    plans = turns.groupBy("conv_id").agg(F.count("*").alias("own")).select(
        "conv_id", "own", base.alias("base"), head.cast("long").alias("head")
    )
    lengths = plans.select(F.col("conv_id").alias("base"), F.col("own").alias("base_own"))
    plans = plans.join(lengths, "base", "left").withColumn("taken", F.least("head", F.coalesce("base_own", F.lit(0))))
    prints = at_heads.select(F.col("conv_id"), F.col("place"), F.col("print"))
    taken = prints.select(F.col("conv_id").alias("base"), F.col("place").alias("taken"), F.col("print").alias("taken_print"))
    skipped = prints.select("conv_id", F.col("place").alias("head"), F.col("print").alias("skipped_print"))
    plans = plans.join(taken, ["base", "taken"], "left").join(skipped, ["conv_id", "head"], "left").select(
        "conv_id",
        "base",
        "head",
        "taken",
        F.coalesce("taken_print", F.lit(0)).alias("taken_print"),
        F.coalesce("skipped_print", F.lit(0)).alias("skipped_print"),
        (F.col("taken") + F.greatest(F.col("own") - F.col("head"), F.lit(0))).alias("size"),
    )
    plans = stored(plans, "prefixes")
    before = F.lag("print", 1, 0).over(Window.partitionBy("conv_id").orderBy("place"))
    heads = at_heads.withColumn("above", before).withColumnRenamed("conv_id", "base")
    heads = plans.join(heads, "base").where("place <= taken").select(
        "conv_id", F.col("place").alias("depth"), "print", "above", "turn_sha", "chars", "size"
    )
    number = F.pmod(F.xxhash64("turn_sha"), F.lit(PRIME))
    own = salted_join(turns, plans, "conv_id").where("place > head")
    own = own.withColumn("depth", F.col("taken") + F.col("place") - F.col("head"))
    own = own.withColumn("moved", shifted(_modulo(F.col("print") - F.col("skipped_print")), F.col("taken") - F.col("head")))
    own = own.withColumn("last", shifted(number, F.col("depth") - 1)).select(
        "conv_id",
        "depth",
        _modulo(F.col("taken_print") + F.col("moved")).alias("print"),
        _modulo(F.col("taken_print") + F.col("moved") - F.col("last")).alias("above"),
        "turn_sha",
        "chars",
        "size",
    )
    nothing, zero = F.lit(None).cast("binary"), F.lit(0).cast("long")
    roots = plans.select("conv_id", zero.alias("depth"), zero.alias("print"), zero.alias("above"), nothing.alias("turn_sha"), zero.alias("chars"), "size")
    return heads.union(own).union(roots)


def _joined_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ids of each run of equal nodes, joined by commas."""
    for batch in batches:
        depth, node, ids = (batch.column(i).to_numpy() for i in range(3))
        edges = np.flatnonzero((np.diff(depth, prepend=-1) != 0) | (np.diff(node, prepend=-1) != 0))
        ends = [*edges[1:].tolist(), len(ids)]
        joined = [",".join(map(str, ids[a:b].tolist())) for a, b in zip(edges.tolist(), ends, strict=False)]
        columns = [pa.array(depth[edges]), pa.array(node[edges]), pa.array(ids[edges]), pa.array(joined, pa.string())]
        yield pa.RecordBatch.from_arrays(columns, names=["depth", "print", "first", "ids"])


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the lists of ids of each node, whose pieces come in order."""
    current, state, done = None, None, []
    for batch in batches:
        for depth, node, _, ids in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if (depth, node) == current:
                state.update(b",")
            else:
                if current is not None:
                    done.append((*current, state.hexdigest()))
                current, state = (depth, node), hashlib.sha256()
            state.update(ids.encode())
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*done, strict=True)], names=["depth", "print", "ends_sha256"])
            done = []
    if current is not None:
        yield pa.RecordBatch.from_pydict({"depth": [current[0]], "print": [current[1]], "ends_sha256": [state.hexdigest()]})


def end_digests(prefixes: DataFrame) -> DataFrame:
    """depth, print and ends_sha256, the digest of the ids that end at a node, ascending.

    The ids are joined in pieces by ranges, and one task per node reads its pieces as a stream.
    """
    ends = prefixes.where("depth = size").select("depth", "print", "conv_id")
    order = ["depth", "print", "conv_id"]
    pieces = ends.repartitionByRange(*order).sortWithinPartitions(*order)
    pieces = pieces.mapInArrow(_joined_ids, "depth long, print long, first long, ids string")
    dealt = pieces.repartition("depth", "print").sortWithinPartitions("depth", "print", "first")
    return dealt.mapInArrow(_digests, "depth long, print long, ends_sha256 string")


def prefix_trie(conversations: DataFrame, base: Column, head: Column) -> DataFrame:
    """A row per node of the trie of rebuilt conversations (see rebuilt_prefixes for base and head).

    conversations has conv_id, turn, role and text; base and head are columns over conv_id, and
    head is LONGEST_HEAD at most. A node is a distinct sequence of first turns, from the root
    without turns; its members are the conversations that start with it. The columns are
    conv_id (smallest member), depth, parent_conv_id (null for the root), n_convs, n_children,
    n_leaves (nodes without children in its subtree, itself included), saved_tokens (over its
    subtree, characters of last turns that repeat an earlier member's) and ends_sha256 (digest of
    the ids of members that have no further turn).

    Null roles and texts are empty ones; null turns come first; repeated rows are turns of their
    own; rows without conv_id are left out. An empty table has no nodes.
    """
    turns = stored(numbered_turns(conversations), "prefixes")
    prefixes = stored(rebuilt_prefixes(turns, base, head), "prefixes")
    same = (F.min("above") == F.max("above")) & F.min("turn_sha").eqNullSafe(F.max("turn_sha"))
    nodes = prefixes.groupBy("depth", "print").agg(
        F.min("conv_id").alias("conv_id"),
        F.count("*").alias("n_convs"),
        F.when(same, F.min("above")).otherwise(F.raise_error(F.lit("two prefixes have one fingerprint; change BASE"))).alias("above"),
        F.max("chars").alias("chars"),
    )
    inner = nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("above").alias("print"))
    nodes = nodes.join(inner.agg(F.count("*").alias("n_children")), ["depth", "print"], "left")
    nodes = stored(nodes.withColumn("n_children", F.coalesce("n_children", F.lit(0))), "prefixes")
    # Each node counts once, in the prefixes of its smallest member; what lies below a node is then
    # the sum, over all its members, of their running sums from the last turn back to its depth.
    own = nodes.select(
        "conv_id",
        "depth",
        ((F.col("n_convs") - 1) * F.col("chars")).alias("own_saved"),
        (F.col("n_children") == 0).cast("long").alias("own_leaf"),
    )
    counted = prefixes.select("conv_id", "depth", "print").join(own, ["conv_id", "depth"], "left")
    below = running_sums(
        counted,
        "conv_id",
        [F.col("depth").desc()],
        {"saved_tokens": F.coalesce("own_saved", F.lit(0)), "n_leaves": F.coalesce("own_leaf", F.lit(0))},
    )
    below = below.groupBy("depth", "print").agg(F.sum("saved_tokens").alias("saved_tokens"), F.sum("n_leaves").alias("n_leaves"))
    nodes = nodes.join(below, ["depth", "print"]).join(end_digests(prefixes), ["depth", "print"], "left")
    key = F.concat_ws(":", "depth", "print")
    parents = nodes.where("n_children > 0").select(key.alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    above = F.when(F.col("depth") > 0, F.concat_ws(":", F.col("depth") - 1, "above"))
    return salted_join(nodes.withColumn("parent", above), parents, "parent", "left").select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
    )
