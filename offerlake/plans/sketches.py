"""Approximate summaries: distinct counts and quantiles.

Distinct counts use HyperLogLog++ sketches and value quantiles use Spark's
Greenwald-Khanna percentile sketch; both merge map-side, so a hot key never
gathers its rows in one task.

Quantiles of receipt-to-completion gaps need more care: the gaps belong to
pairs of rows, and a busy (customer, offer) key holds a number of pairs that
grows with the square of its rows. Pairs are therefore never listed. Counting
the pairs with a gap of at most x only takes a sliding range window over the
per-time steps of each key (see offerlake.operators.pairing), so an order
statistic is found by a few counting passes that narrow a bracket of gap
values, as in a distributed selection algorithm. Each pass is one Spark job
over the steps and returns a handful of counts to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerlake.functions.measures import RECEIVED, age_group
from offerlake.operators.cleaning import with_clean_tables
from offerlake.operators.pairing import offer_steps
from offerlake.operators.skew import salted_join
from offerlake.plans.gold import AGE_BAND_SQL, ALL_PAIRS_SQL
from offerlake.sources import lake

# Relative standard deviation of the HyperLogLog++ distinct-count sketches.
DISTINCT_RSD = 0.01
# Accuracy of percentile_approx: the rank error is at most n / accuracy.
PERCENTILE_ACCURACY = 10_000

GAP_QUANTILES = (0.25, 0.5, 0.75, 0.9)
# Largest allowed distance between a reported gap's rank and q x N, as a share of N.
RANK_TOLERANCE = 0.01
# Candidate gap values tried per quantile in one counting pass.
CANDIDATES_PER_PASS = 8


def approx_recipients_per_offer(clean_events: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per offer: exact receipts and an estimate of distinct recipients."""
    return (
        clean_events.where((F.col("event") == RECEIVED) & F.col("offer_id").isNotNull())
        .groupBy("offer_id")
        .agg(
            F.count("*").alias("receipts"),
            F.approx_count_distinct("customer_id", rsd).alias("approx_recipients"),
        )
    )


def spend_quantiles_by_age_band(
    clean_members: DataFrame, clean_events: DataFrame, accuracy: int = PERCENTILE_ACCURACY
) -> DataFrame:
    """Per age band: purchases, and approximate median and 90th percentile amount.

    Purchases are rows with an amount by customers of the cleaned member
    table. Only (customer_id, amount) moves through the join, which spreads
    a customer holding a large share of all purchases (a shared card) over
    several tasks, and the percentile sketch is built partially on each side
    of the final shuffle.
    """
    purchases = clean_events.where(F.col("amount").isNotNull() & F.col("customer_id").isNotNull()).select(
        "customer_id", "amount"
    )
    bands = clean_members.select("customer_id", age_group("age").alias("age_group"))
    quantiles = F.percentile_approx("amount", [0.5, 0.9], accuracy)
    return (
        salted_join(purchases, bands, "customer_id")
        .groupBy("age_group")
        .agg(F.count("*").alias("purchases"), quantiles.alias("_q"))
        .select(
            "age_group",
            "purchases",
            F.col("_q")[0].cast("double").alias("median_amount"),
            F.col("_q")[1].cast("double").alias("p90_amount"),
        )
    )


def _literal(x: float) -> str:
    return repr(float(x))


def _frame(agg: str, start: str, end: str) -> Column:
    return F.expr(f"{agg} OVER (PARTITION BY customer_id, offer_id ORDER BY t RANGE BETWEEN {start} AND {end})")


def _largest_gap_up_to(x: float) -> Column:
    """At a completion step: its largest gap of at most x (null when none)."""
    earliest = _frame("min(CASE WHEN nr > 0 THEN t END)", f"{_literal(x)} PRECEDING", "CURRENT ROW")
    return F.col("t") - earliest


def _span(steps: DataFrame) -> float | None:
    """The span of step times, a bound no gap exceeds; None when there is no completion."""
    row = steps.agg((F.max("t") - F.min("t")).alias("span"), F.count_if(F.col("nc") > 0).alias("c")).first()
    if not row["c"] or row["span"] is None:
        return None
    return float(row["span"])


def _counts_at(steps: DataFrame, xs: Sequence[float]) -> dict[float, tuple[int, int]]:
    """For each candidate x: pairs with gap <= x and pairs with gap < x, in one window pass.

    Every completion step asks, for each x, how many receipts of its key lie
    at or before s = t - x. The questions become rows: two per (completion
    step, x), one ordered just before the receipts at time s and one just
    after. A single running sum over receipts and questions, ordered by time,
    then answers all of them. The candidates are data in an array literal, so
    the plan is the same for any number of them.
    """
    keys = ["customer_id", "offer_id"]
    # Each distinct candidate is asked once; a repeated one would count its pairs twice.
    distinct_xs = sorted({float(x) for x in xs})
    so_far = Window.partitionBy(*keys).orderBy("t").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    completions = steps.withColumn("_at_t", F.sum("nr").over(so_far)).where(F.col("nc") > 0)
    questions = completions.select(
        *keys,
        "nc",
        "_at_t",
        F.explode(F.array(*[F.lit(x) for x in distinct_xs])).alias("x"),
        F.col("t").alias("_t"),
    ).select(
        *keys,
        "nc",
        "_at_t",
        "x",
        (F.col("_t") - F.col("x")).alias("s"),
        F.explode(F.array(F.lit(0), F.lit(2))).alias("kind"),
        F.lit(0).cast("bigint").alias("nr"),
    )
    receipts = steps.where(F.col("nr") > 0).select(
        *keys,
        F.lit(None).cast("bigint").alias("nc"),
        F.lit(None).cast("bigint").alias("_at_t"),
        F.lit(None).cast("double").alias("x"),
        F.col("t").alias("s"),
        F.lit(1).alias("kind"),
        "nr",
    )
    ordered = Window.partitionBy(*keys).orderBy("s", "kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    answered = questions.unionByName(receipts).withColumn("_before", F.sum("nr").over(ordered))
    pairs = F.col("nc") * (F.col("_at_t") - F.col("_before"))
    rows = (
        answered.where(F.col("kind") != 1)
        .groupBy("x")
        .agg(
            F.sum(F.when(F.col("kind") == 0, pairs)).alias("le"),
            F.sum(F.when(F.col("kind") == 2, pairs)).alias("lt"),
        )
        .collect()
    )
    found = {r["x"]: (int(r["le"] or 0), int(r["lt"] or 0)) for r in rows}
    return {x: found.get(float(x), (0, 0)) for x in xs}


def _largest_gaps_up_to(steps: DataFrame, xs: Sequence[float]) -> dict[float, float | None]:
    """For each x: the largest gap of at most x (None when there is none)."""
    row = (
        steps.select("nc", *[_largest_gap_up_to(x).alias(f"g{i}") for i, x in enumerate(xs)])
        .where(F.col("nc") > 0)
        .agg(*[F.max(f"g{i}").alias(f"g{i}") for i in range(len(xs))])
        .first()
    )
    return {x: row[f"g{i}"] for i, x in enumerate(xs)}


def _ranks_off(counts: tuple[int, int], position: float) -> float | None:
    """Distance from position to the nearest rank (lt, le] of a gap value; None when x is no gap."""
    le, lt = counts
    if le <= lt:
        return None
    lowest, highest = lt + 1, le
    if lowest <= position <= highest:
        return 0.0
    return min(abs(lowest - position), abs(highest - position))


def _bracket(
    known: dict[float, tuple[int, int]], rank: int, bracket: tuple[float, float]
) -> tuple[float, float]:
    """The narrowest (lo, hi] among counted points with count(lo) < rank <= count(hi)."""
    lo, hi = bracket
    for x, (le, _) in known.items():
        if le < rank and x > lo:
            lo = x
        if le >= rank and x < hi:
            hi = x
    return lo, hi


def gap_quantiles(
    steps: DataFrame,
    probabilities: Sequence[float] = GAP_QUANTILES,
    rank_tolerance: float = RANK_TOLERANCE,
    per_pass: int = CANDIDATES_PER_PASS,
) -> tuple[int, list[float | None]]:
    """Total pairs N and, per probability q, a gap whose rank is within rank_tolerance x N of q x N.

    `steps` holds (customer_id, offer_id, t, nr, nc) as made by offer_steps.
    For each q the search keeps a bracket (lo, hi] around the gap of rank
    r = ceil(q x N): fewer than r gaps are <= lo and at least r are <= hi.
    Each pass counts at a grid of points inside every open bracket. A q is
    settled when a candidate is itself a gap with a rank close to q x N, or
    when its bracket holds few enough gaps (or is too narrow to split); then
    the largest gap up to hi is the answer.
    """
    span = _span(steps)
    if span is None:
        return 0, [None for _ in probabilities]
    # The first pass counts at a grid over [0, span]; the count at span is N.
    known = _counts_at(steps, [span * j / per_pass for j in range(1, per_pass)] + [span])
    n = known[span][0]
    if n == 0:
        return 0, [None for _ in probabilities]
    # Half the allowed distance, or that of the exact order statistic where few pairs leave none so close.
    ranks = {q: max(1, math.ceil(round(q * n, 6))) for q in probabilities}
    tolerances = {q: max(0.5 * rank_tolerance * n, ranks[q] - q * n + 1e-6) for q in probabilities}
    answers: dict[float, float | None] = {}
    settle_at_hi: list[float] = []
    brackets = {q: _bracket(known, ranks[q], (-1.0, span)) for q in probabilities}
    while True:
        pending = []
        for q in probabilities:
            if q in answers or q in settle_at_hi:
                continue
            scored = [(_ranks_off(c, q * n), x) for x, c in known.items()]
            close = [(off, x) for off, x in scored if off is not None and off <= tolerances[q]]
            lo, hi = brackets[q]
            if close:
                answers[q] = min(close)[1]
            elif known[hi][0] <= q * n + tolerances[q] or hi - lo <= 1e-9 * max(1.0, abs(hi)):
                settle_at_hi.append(q)
            else:
                pending.append(q)
        if not pending:
            break
        xs: set[float] = set()
        for q in pending:
            lo, hi = brackets[q]
            width = (hi - lo) / per_pass
            xs.update(lo + width * j for j in range(1, per_pass))
        xs = {x for x in xs if x >= 0 and x not in known}
        if not xs:
            settle_at_hi.extend(pending)
            break
        known.update(_counts_at(steps, sorted(xs)))
        for q in pending:
            brackets[q] = _bracket(known, ranks[q], brackets[q])
    rest = [q for q in probabilities if q not in answers]
    if rest:
        tops = _largest_gaps_up_to(steps, sorted({brackets[q][1] for q in rest}))
        for q in rest:
            answers[q] = tops[brackets[q][1]]
    return n, [answers[q] for q in probabilities]


def time_to_complete_quantiles(
    clean_events: DataFrame, probabilities: Sequence[float] = GAP_QUANTILES
) -> DataFrame:
    """One row: pairs, p25, p50, p75 and p90 of receipt-to-completion gaps (all pairings).

    The steps are written once to the session's checkpoint folder, so every
    counting pass reads them back without parsing the events again.
    """
    spark = clean_events.sparkSession
    steps = lake.checkpointed(offer_steps(clean_events))
    n, values = gap_quantiles(steps, probabilities)
    names = [f"p{round(q * 100)}" for q in probabilities]
    schema = "pairs bigint, " + ", ".join(f"{name} double" for name in names)
    return spark.createDataFrame([(n, *[None if v is None else float(v) for v in values])], schema)


# DuckDB statements of the queries above, used to test them. The sketches are
# approximate, so these give the exact values they are compared against.

EXACT_RECIPIENTS_PER_OFFER_SQL = with_clean_tables("""
SELECT offer_id, count(*) AS receipts, count(DISTINCT customer_id) AS recipients
FROM clean_offer_events WHERE event = 'offer received' AND offer_id IS NOT NULL
GROUP BY offer_id
""")

# Every purchase amount of each age band, for checking ranks of the approximate quantiles.
BAND_PURCHASE_AMOUNTS_SQL = with_clean_tables(f"""
SELECT {AGE_BAND_SQL} AS age_group, amount
FROM clean_offer_events e JOIN clean_members m USING (customer_id)
WHERE e.amount IS NOT NULL
""")

# Every receipt-to-completion gap, listed pair by pair (a brute-force check).
ALL_GAPS_SQL = with_clean_tables(f"SELECT gap FROM ({ALL_PAIRS_SQL})")
