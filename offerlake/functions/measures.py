"""Metric expressions shared by the gold and report queries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

RECEIVED = "offer received"
VIEWED = "offer viewed"
COMPLETED = "offer completed"
TRANSACTION = "transaction"

# Lower edges of the customer age bands; each edge belongs to the band above it.
AGE_BAND_EDGES = (20, 30, 40, 50, 60, 70)
AGE_BAND_LABELS = ("Under 20", "20-29", "30-39", "40-49", "50-59", "60-69", "70+")

# Start of the study window: event time 0 is this instant (UTC).
STUDY_START = "2026-11-02 00:00:00"
HOURS_PER_DAY = 24


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def completion_rate(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """(numerator / denominator) x 100 as decimal(5,2), rounded half up.

    Null when the denominator is 0 or the value does not fit (1000 or more).
    """
    ratio = F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))
    return (ratio * F.lit(100.0)).try_cast("decimal(5,2)")


def percent_rounded(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """numerator x 100.0 / denominator as a double rounded half up to 2 places."""
    value = F.try_divide(_col(numerator).cast("double") * F.lit(100.0), _col(denominator).cast("double"))
    return F.round(value, 2)


def share(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """numerator / denominator as a double, null when the denominator is 0."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def age_group(age: ColumnOrName) -> Column:
    """Age band label: 'Under 20', '20-29', ..., '60-69', '70+'."""
    age = _col(age)
    expr = F.when(age < AGE_BAND_EDGES[0], AGE_BAND_LABELS[0])
    for edge, label in zip(AGE_BAND_EDGES[1:], AGE_BAND_LABELS[1:-1]):
        expr = expr.when(age < edge, label)
    return F.when(age.isNotNull(), expr.otherwise(AGE_BAND_LABELS[-1]))


def band_by_edges(value: ColumnOrName, edges: Sequence[float]) -> Column:
    """The largest edge not above value, else 0; null (and NaN) values give null."""
    value = _col(value)
    expr = F.lit(0)
    for edge in sorted(edges):
        expr = F.when(value >= edge, F.lit(edge)).otherwise(expr)
    return F.when(value.isNotNull() & ~F.isnan(value.cast("double")), expr)


def money(amount: ColumnOrName) -> Column:
    """An amount rounded half up to cents, as decimal(18,2)."""
    return _col(amount).try_cast("decimal(18,2)")


def money_sum(amount: ColumnOrName) -> Column:
    """Sum of amounts, each rounded half up to cents, as decimal(18,2)."""
    return F.sum(money(amount)).try_cast("decimal(18,2)")


def count_label(event: ColumnOrName, label: str) -> Column:
    """Number of rows whose event is exactly the label."""
    return F.count_if(_col(event) == F.lit(label))


def day_index(t: ColumnOrName, ticks_per_day: int = HOURS_PER_DAY) -> Column:
    """floor(t / ticks_per_day) as a bigint."""
    return F.floor(_col(t) / F.lit(float(ticks_per_day))).cast("bigint")
