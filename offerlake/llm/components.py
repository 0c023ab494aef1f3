"""Connected components of an undirected graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlake.llm.tables import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """node and root, the smallest node reachable, for every node of the edges a, b (long).

    Alternates the large-star and small-star steps: every node links its larger, then its
    smaller neighbours to the smallest one, until the graph is a set of stars. The edges
    never grow in number, and chains shrink by half a round. A hot node's edges can be
    split over tasks, as its minimum is a plain aggregate that is joined back.
    """
    edges = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, before = stored(edges, "components"), None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        edges = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = edges.groupBy("a").agg(F.min("b").alias("m"))
        small = edges.join(least, "a").select("a", "b", "m")
        edges = small.select("a", F.col("m").alias("b")).union(small.where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b")))
        edges = stored(edges.distinct(), "components")
        state = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38)"))).first())
        if state == before:
            break
        before = state
    roots = edges.select("b").distinct().select(F.col("b").alias("node"), F.col("b").alias("root"))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)


def in_blocks(rows: DataFrame, group: str, key: str, size: str, most: int) -> DataFrame:
    """Rows with the columns i and j, so that each two rows of a group share at least one (group, i, j).

    A group is dealt into blocks whose sizes add up to about `most`. The rows are shuffled by
    (group, i, j), so the pairs of blocks of one group are compared in different tasks. A
    group that fits has one block.
    The column block says which one a row is in, by a hash of key.
    """
    blocks = rows.groupBy(group).agg(F.ceil(F.sum(size) / most).cast("int").alias("blocks"))
    dealt = rows.join(blocks, group).withColumn("block", F.pmod(F.xxhash64(key), F.col("blocks")).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    pairs = dealt.select(*rows.columns, "block", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"))
    return pairs.repartition(group, "i", "j")  # rows dealt by group alone would stay so
