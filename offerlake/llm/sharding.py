"""Cutting a corpus into shards of nearly equal size without splitting groups.

Groups (such as all copies of one text) are atomic. They are laid out in the order
of a hash, and the row of groups is cut into contiguous shards. The cut minimises
the largest shard: a binary search over the capacity finds the smallest one for
which filling shards greedily uses no more than the allowed number.

The search needs prefix sums over all groups, which may be billions. It works on a
histogram of the hash order instead: the number of cells is bounded, and only the
cells in which a cut can still fall are split further, until the result is exact.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from offerlake.llm.tables import stored

FIRST_BITS = 12
MORE_BITS = 8
#: Rows that are numbered together within a shard.
SLOT_ROWS = 20_000


@dataclass
class Cells:
    """Consecutive ranges of the hash order: first position, width in bits, bytes and groups."""

    start: np.ndarray
    bits: np.ndarray
    size: np.ndarray
    groups: np.ndarray

    def prefix(self) -> np.ndarray:
        return np.concatenate([[0], np.cumsum(self.size)])


def _fill(cells: Cells, prefix: np.ndarray, capacity: int, n_shards: int, divisible: bool) -> list[int]:
    """Where each shard ends, in bytes from the start, when shards are filled greedily.

    With divisible, a cell of several groups can be cut anywhere; else no cell can.
    """
    ends, at = [], 0
    for _ in range(n_shards):
        end = min(at + capacity, int(prefix[-1]))
        i = int(np.searchsorted(prefix, end, side="right")) - 1
        if i < len(cells.size) and not (divisible and cells.groups[i] > 1):
            end = max(int(prefix[i]), at)
        at = end
        ends.append(at)
    return ends


def _capacity(cells: Cells, prefix: np.ndarray, n_shards: int, divisible: bool) -> int:
    """The smallest capacity with which n_shards shards hold everything."""
    total = int(prefix[-1])
    low, high = -(-total // n_shards), total
    while low < high:
        middle = (low + high) // 2
        if _fill(cells, prefix, middle, n_shards, divisible)[-1] == total:
            high = middle
        else:
            low = middle + 1
    return low


def _histogram(groups: DataFrame, bits: int, within: tuple[int, np.ndarray] | None) -> Cells:
    """Cells of 2**(64 - bits) positions; within: only those inside wider cells (their bits, their numbers)."""
    number = lambda n: F.shiftrightunsigned("position", 64 - n)
    if within is not None:
        wide = groups.sparkSession.createDataFrame([(int(x),) for x in within[1]], "wide long")
        groups = groups.join(F.broadcast(wide), number(within[0]) == F.col("wide"), "left_semi")
    rows = groups.groupBy(number(bits).alias("cell")).agg(F.sum("size"), F.count("*")).collect()
    rows = np.array(sorted(map(tuple, rows)), dtype=np.int64).reshape(-1, 3)
    start = rows[:, 0].astype(np.uint64) << np.uint64(64 - bits)
    return Cells(start, np.full(len(rows), bits), rows[:, 1], rows[:, 2])


def find_cuts(groups: DataFrame, n_shards: int) -> list[int]:
    """First positions of shards 1 to n_shards - 1, as unsigned 64-bit integers.

    groups has one row per atomic group: position (a hash, long, read as unsigned)
    and size (long, above 0). No shard is larger than the smallest feasible
    capacity; below it, shards are kept as even as the groups allow.
    """
    cells = _histogram(groups, FIRST_BITS, None)
    if not len(cells.size):
        return [2**64 - 1] * (n_shards - 1)
    while True:
        prefix = cells.prefix()
        low = _capacity(cells, prefix, n_shards, divisible=True)
        high = _capacity(cells, prefix, n_shards, divisible=False)
        if low == high:
            break
        split = np.zeros(len(cells.size), bool)
        for first, last in zip(
            _fill(cells, prefix, low, n_shards, False), _fill(cells, prefix, high, n_shards, True), strict=True
        ):
            split |= (prefix[1:] >= first) & (prefix[:-1] <= last)
        split &= (cells.groups > 1) & (cells.bits < 64)
        if not split.any():
            break
        parts = [Cells(*(x[~split] for x in (cells.start, cells.bits, cells.size, cells.groups)))]
        for bits in np.unique(cells.bits[split]):
            numbers = (cells.start[split & (cells.bits == bits)] >> np.uint64(64 - bits)).astype(np.int64)
            parts.append(_histogram(groups, min(64, int(bits) + MORE_BITS), (int(bits), numbers)))
        whole = [np.concatenate([getattr(p, n) for p in parts]) for n in ("start", "bits", "size", "groups")]
        order = np.argsort(whole[0], kind="stable")
        cells = Cells(*(x[order] for x in whole))
    return _even_cuts(cells, high, n_shards)


def _even_cuts(cells: Cells, capacity: int, n_shards: int) -> list[int]:
    """Cuts nearest to even sizes among those that keep every shard within the capacity."""
    prefix = cells.prefix()
    total = int(prefix[-1])
    needed = [total]  # where the last k shards must start at the latest
    for _ in range(n_shards - 1):
        needed.append(int(prefix[np.searchsorted(prefix, max(0, needed[-1] - capacity))]))
    cuts, at = [], 0
    for shard in range(1, n_shards):
        goal = at + (total - at) / (n_shards - shard + 1)
        i = int(np.searchsorted(prefix, goal))
        if i and (i == len(prefix) or goal - prefix[i - 1] < prefix[i] - goal):
            i -= 1
        first = int(np.searchsorted(prefix, needed[n_shards - shard]))
        last = int(np.searchsorted(prefix, at + capacity, side="right")) - 1
        i = min(max(i, first), last)
        at = int(prefix[i])
        cuts.append(int(cells.start[i]) if i < len(cells.start) else 2**64 - 1)
    return cuts


def assign_shards(docs: DataFrame, n_shards: int, group: Column, size: Column, order: Column) -> DataFrame:
    """Each row of docs with its shard and its slot.

    Rows with equal group stay together; a null group is a group too. size is a
    positive long; null counts as 1. order numbers the rows inside a shard from 0;
    rows equal in it are numbered arbitrarily. Returns doc (a struct of the whole
    row, so no column name can clash), shard int and slot long. An empty table gives
    no rows, and shards stay empty when there are fewer groups than shards.
    """
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"),
        F.xxhash64(group).alias("position"),
        F.coalesce(size.cast("long"), F.lit(1)).alias("size"),
        order.alias("order"),
    )
    groups = stored(rows.groupBy("position").agg(F.sum("size").alias("size"), F.count("*").alias("rows")), "sharding")
    n_rows = groups.agg(F.sum("rows")).first()[0] or 0
    cuts = find_cuts(groups, n_shards)
    # Signed comparison orders unsigned numbers once their top bit is flipped.
    flipped = F.col("position").bitwiseXOR(F.lit(-(2**63)))
    shard = sum((F.when(flipped >= F.lit(cut - 2**63), 1).otherwise(0) for cut in cuts), F.lit(0))
    parts = max(4, -(-n_rows // (n_shards * SLOT_ROWS)))
    placed = rows.select(
        "doc", "order", shard.cast("int").alias("shard"), F.pmod(F.xxhash64("order"), F.lit(parts)).alias("part")
    )
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        placed.groupBy("shard", "part")
        .count()
        .select("shard", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    )
    within = Window.partitionBy("shard", "part").orderBy("order")
    return (
        placed.withColumn("number", F.row_number().over(within) - 1)
        .join(offsets, ["shard", "part"])
        .select("doc", "shard", (F.col("offset") + F.col("number")).alias("slot"))
    )


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write the rows of assign_shards as one Parquet folder per shard, in slot order within each file."""
    (
        assigned.select("doc.*", "shard", "slot")
        .repartitionByRange("shard", "slot")
        .sortWithinPartitions("shard", "slot")
        .write.partitionBy("shard")
        .parquet(path)
    )
