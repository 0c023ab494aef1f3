"""Approximate queries checked against exact values computed by DuckDB."""

import bisect
import math
import os
from collections import defaultdict

import pytest

from offerlake import jobs
from offerlake.plans import sketches
from tests.oracle import duckdb_rows

SCALES = ["sf0.01", "odd"]


def _root(scale: str) -> str:
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def _rank_ok(sorted_values, value, q, tolerance=0.01):
    """Some position (1-based) of value in sorted_values lies within tolerance x n of q x n."""
    n = len(sorted_values)
    lo = bisect.bisect_left(sorted_values, value) + 1
    hi = bisect.bisect_right(sorted_values, value)
    if lo > hi:
        return False
    slack = max(tolerance * n, math.ceil(round(q * n, 6)) - q * n + 1e-6)
    return hi >= q * n - slack and lo <= q * n + slack


@pytest.mark.parametrize("scale", SCALES)
def test_recipients_within_five_percent(spark, scale):
    root = _root(scale)
    got = {r["offer_id"]: r for r in jobs.approx_recipients_per_offer(spark, root).collect()}
    _, want = duckdb_rows(root, sketches.EXACT_RECIPIENTS_PER_OFFER_SQL)
    assert set(got) == {w[0] for w in want}
    for offer_id, receipts, recipients in want:
        assert got[offer_id]["receipts"] == receipts
        assert abs(got[offer_id]["approx_recipients"] - recipients) <= 0.05 * recipients


@pytest.mark.parametrize("scale", SCALES)
def test_spend_quantiles_are_amounts_of_the_right_rank(spark, scale):
    root = _root(scale)
    got = jobs.spend_quantiles_by_age_band(spark, root).collect()
    _, rows = duckdb_rows(root, sketches.BAND_PURCHASE_AMOUNTS_SQL)
    amounts = defaultdict(list)
    for band, amount in rows:
        amounts[band].append(amount)
    assert {r["age_group"] for r in got} == set(amounts)
    for r in got:
        values = sorted(amounts[r["age_group"]])
        assert r["purchases"] == len(values)
        assert _rank_ok(values, r["median_amount"], 0.5)
        assert _rank_ok(values, r["p90_amount"], 0.9)


@pytest.mark.parametrize("scale", SCALES)
def test_gap_quantiles_match_brute_force_ranks(spark, scale):
    root = _root(scale)
    (row,) = jobs.time_to_complete_quantiles(spark, root).collect()
    _, rows = duckdb_rows(root, sketches.ALL_GAPS_SQL)
    gaps = sorted(g for (g,) in rows)
    assert row["pairs"] == len(gaps)
    for q, name in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.9, "p90")]:
        assert _rank_ok(gaps, row[name], q), (name, row[name])


def test_gap_quantiles_on_small_made_up_steps(spark):
    # Made-up steps: one key with receipts at 0 and 10, completions at 10 (twice) and 30.
    steps = spark.createDataFrame(
        [("c", "o", 0.0, 1, 0), ("c", "o", 10.0, 1, 2), ("c", "o", 30.0, 0, 1), ("d", "o", 5.0, 1, 1)],
        "customer_id string, offer_id string, t double, nr bigint, nc bigint",
    )
    # Gaps: 10 and 0 for each completion at 10, then 30 and 20, and 0 for key d.
    gaps = sorted([10, 0, 10, 0, 30, 20, 0])
    n, values = sketches.gap_quantiles(steps, (0.25, 0.5, 0.75, 0.9), rank_tolerance=0.0)
    assert n == len(gaps)
    for q, v in zip((0.25, 0.5, 0.75, 0.9), values):
        assert _rank_ok(gaps, v, q, tolerance=0.0)


def test_gap_quantiles_without_pairs(spark):
    steps = spark.createDataFrame([("c", "o", 5.0, 0, 1)], "customer_id string, offer_id string, t double, nr bigint, nc bigint")
    assert sketches.gap_quantiles(steps) == (0, [None, None, None, None])
