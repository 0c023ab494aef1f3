"""Receipt-to-completion pairing without a self-join.

A completion at time t pairs with receipts of the same customer and offer at
or before t. A self-join on (customer_id, offer_id) grows with the square of a
key's rows, and one shared card can hold a large share of all events. Instead,
rows are first counted per (customer_id, offer_id, t) - an aggregation that
Spark combines map-side, so a hot key shrinks to one row per distinct time -
and a running window over those few steps gives, for each completion time,
the number of earlier receipts n and the sum s of their times. The completions
at t then contribute nc x n pairs and nc x (n x t - s) hours of gap.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offerlake.functions import parsing as P
from offerlake.functions.measures import COMPLETED, RECEIVED

PAIRINGS = ("all", "latest")


def offer_steps(clean_events: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Receipts nr and completions nc per (customer_id, offer_id, t).

    Only rows with both ids and a time that reads as a number take part.
    """
    keys = ["customer_id", "offer_id", *extra_keys]
    timed = clean_events.where(
        F.col("customer_id").isNotNull()
        & F.col("offer_id").isNotNull()
        & F.col("event").isin(RECEIVED, COMPLETED)
    ).select(*keys, "event", P.read_time("time").alias("t"))
    return (
        timed.where(F.col("t").isNotNull())
        .groupBy(*keys, "t")
        .agg(
            F.count_if(F.col("event") == RECEIVED).alias("nr"),
            F.count_if(F.col("event") == COMPLETED).alias("nc"),
        )
    )


def completion_pairs(
    clean_events: DataFrame, pairing: str = "all", extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Per (customer_id, offer_id, completion time): pairs and gap_sum.

    pairing="all" pairs each completion with every receipt at or before it;
    pairing="latest" only with the latest such receipt time (receipts sharing
    that time count once), so pairs is the number of completion rows.
    Only completion times with at least one pair are returned.
    """
    return pairs_from_steps(offer_steps(clean_events, extra_keys), pairing, extra_keys)


def pairs_from_steps(steps: DataFrame, pairing: str = "all", extra_keys: Sequence[str] = ()) -> DataFrame:
    """completion_pairs over steps (customer_id, offer_id, *extra_keys, t, nr, nc), one row per key and t."""
    if pairing not in PAIRINGS:
        raise ValueError(f"pairing must be one of {PAIRINGS}")
    keys = ["customer_id", "offer_id", *extra_keys]
    upto = Window.partitionBy(*keys).orderBy("t").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    if pairing == "all":
        n = F.sum("nr").over(upto)
        s = F.sum(F.col("nr") * F.col("t")).over(upto)
        out = steps.select(
            *keys,
            "t",
            (F.col("nc") * n).alias("pairs"),
            (F.col("nc") * (n * F.col("t") - s)).alias("gap_sum"),
        )
    else:
        last = F.max(F.when(F.col("nr") > 0, F.col("t"))).over(upto)
        out = steps.select(
            *keys,
            "t",
            F.when(last.isNotNull(), F.col("nc")).otherwise(F.lit(0)).alias("pairs"),
            (F.col("nc") * (F.col("t") - last)).alias("gap_sum"),
        )
    return out.where(F.col("pairs") > 0)


def mean_gap(pairs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Total pairs and mean gap, overall or per `by` group."""
    aggs = [
        F.coalesce(F.sum("pairs"), F.lit(0)).cast("bigint").alias("pairs"),
        F.try_divide(F.sum("gap_sum"), F.sum("pairs").cast("double")).alias("avg_time_to_complete"),
    ]
    if by:
        return pairs.groupBy(*by).agg(*aggs)
    return pairs.agg(*aggs)
