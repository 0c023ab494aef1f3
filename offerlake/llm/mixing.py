"""Mixing sources of documents to target weights.

Each source has a budget of words. Complete passes over a source come first; the rest
of the budget is filled by a weighted random sample without replacement
(Efraimidis-Spirakis): each document draws an exponential key divided by its quality
weight, and documents are taken in the order of their keys until their prefix sum
reaches the budget.

A source may hold most of the corpus, so its documents are never sorted in one task.
Keys are binned, bins are summed, and the prefix sum of a document is that of its bin
plus the sum inside the bin.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Bins of the sampling key per unit of its logarithm. A weight only shifts the logarithm of an
#: exponential key, whose density is below 0.37, so no bin has more than 0.37 / LOG_BINS of a source.
LOG_BINS = 1024


def source_targets(sizes: DataFrame, weights: Sequence[float], max_epochs: float) -> DataFrame:
    """The budget of each source.

    sizes has one row per source: source (a struct with the field name) and source_size.
    Names in code point order, null last, weigh as weights say, repeating. Budgets add up to all sizes and follow
    the weights, but none exceeds max_epochs times its source; the excess goes to the
    others by weight. Returns source, source_size and target double.

    With r = cap / weight ascending, the common budget per unit of weight is the
    largest (total - caps before) / (weights from here on). The windows without a
    partition run over one row per source.
    """
    by_name = Window.orderBy(F.col("source.name").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    ranked = sizes.select(
        "source",
        "source_size",
        F.element_at(cycle, ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int")).alias("weight"),
        (F.col("source_size") * float(max_epochs)).alias("cap"),
    )
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), "source")
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_cap.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    return ranked.withColumn("level", left / F.sum("weight").over(onward)).select(
        "source",
        "source_size",
        F.least("cap", F.col("weight") * F.max("level").over(everything)).alias("target"),
    )


def sampling_keys(docs: DataFrame, size: Column, quality: Column, seed: int, doc_id: str, source: str) -> DataFrame:
    """doc, source, size, id, and the sampling key of each row with its bin."""
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(doc_id)), 11) + 0.5) / float(2**53)
    weight = F.greatest(F.coalesce(quality.cast("double"), F.lit(0.0)), F.lit(1e-6))
    keys = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"),
        F.struct(F.col(source).alias("name")).alias("source"),  # never null, so it joins
        F.coalesce(size.cast("long"), F.lit(0)).alias("size"),
        (-F.log(uniform) / weight).alias("key"),
        F.col(doc_id).alias("id"),
    )
    return keys.withColumn("bin", F.floor(F.log("key") * LOG_BINS))


def mix_sources(
    docs: DataFrame,
    size: Column,
    quality: Column,
    weights: Sequence[float] = (5, 2, 1),
    max_epochs: float = 3,
    seed: int = 17,
    doc_id: str = "doc_id",
    source: str = "source",
) -> DataFrame:
    """How often the mix takes each row of docs.

    size is the number of words (null: 0), quality a positive weight of the sampling
    (null or not positive: a very small one). Returns doc (a struct of the whole row),
    size, source_size, target and copies, all of the row's source. A null source is a
    source of its own. The draw depends on seed and doc_id alone, so reruns agree;
    repeated rows are drawn together and may be cut apart at the budget. The sample
    ends with the document that brings it nearest to the budget. An empty table gives
    no rows; a row without words is taken or not, and counts nothing.
    """
    rows = sampling_keys(docs, size, quality, seed, doc_id, source)
    bins = rows.groupBy("source", "bin").agg(F.sum("size").alias("bin_size"))
    earlier = Window.partitionBy("source").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    bins = bins.withColumn("offset", F.coalesce(F.sum("bin_size").over(earlier), F.lit(0)))
    targets = source_targets(bins.groupBy("source").agg(F.sum("bin_size").alias("source_size")), weights, max_epochs)
    plan = bins.join(targets, "source").select("source", "bin", "offset", "source_size", "target")
    inside = Window.partitionBy("source", "bin").orderBy("key", "id", "size")
    before = F.coalesce(F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    budget = F.col("target") - epochs * F.col("source_size")
    sampled = F.col("offset") + F.col("before") + F.col("size") / 2 < budget
    return (
        rows.withColumn("before", before)
        .join(plan, ["source", "bin"])
        .select("doc", "size", "source_size", "target", (epochs + sampled.cast("long")).alias("copies"))
    )


def markup_weight(symbols: Column, words: Column) -> Column:
    """A quality weight for mix_sources: the more markup characters a document has per word, the smaller."""
    return 1 / (1 + symbols / F.greatest(words, F.lit(1)))


def repeat_rows(mixed: DataFrame) -> DataFrame:
    """The rows of mix_sources as the mix reads them: each as often as it is taken."""
    return mixed.where("copies > 0").select("doc", F.explode(F.sequence(F.lit(1), "copies")).alias("copy")).select("doc.*")
