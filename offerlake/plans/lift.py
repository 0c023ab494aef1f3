"""Do offers of a type raise spend at all?

Spend inside an offer's validity window is compared with what the same customer spends in a
window of equal length at the same hour of the day, in which the customer holds no offer. That
matched window is the nearest free one, earlier or later. Receipts without one are left out of
the comparison, and counted.

A customer's validity windows are merged first, which leaves a short list of free gaps. In a gap,
the fitting start nearest to a receipt follows from a division, so no start is tried in turn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerlake.functions.measures import HOURS_PER_DAY
from offerlake.operators.cleaning import sql_double, with_clean_tables
from offerlake.operators.pairing import offer_steps
from offerlake.plans.offers import catalog_offers
from offerlake.plans.uplift import purchase_steps, spend_in_windows

#: First and last hour of the study window; no window may leave it.
FIRST_HOUR, LAST_HOUR = 0.0, 714.0


def offer_windows(clean_events: DataFrame, clean_catalog: DataFrame) -> DataFrame:
    """The validity window [t, until] of every distinct receipt of an offer with a duration."""
    durations = catalog_offers(clean_catalog).where(F.col("duration").isNotNull()).select("offer_id", "duration")
    length = F.lit(float(HOURS_PER_DAY)) * F.col("duration")
    receipts = offer_steps(clean_events).where(F.col("nr") > 0).join(durations, "offer_id")
    return receipts.select("customer_id", "offer_id", "t", (F.col("t") + length).alias("until"))


def free_gaps(windows: DataFrame) -> DataFrame:
    """customer_id and gaps, an array of (after, before): open ranges that no window touches.

    The first gap has no start and the last one no end. Windows are first reduced to one per
    customer and starting hour.
    """
    longest = windows.groupBy("customer_id", "t").agg(F.max("until").alias("until"))
    earlier = Window.partitionBy("customer_id").orderBy("t").rowsBetween(Window.unboundedPreceding, -1)
    starts = longest.withColumn("covered", F.max("until").over(earlier))
    opens = F.col("covered").isNull() | (F.col("t") > F.col("covered"))
    gap = F.when(opens, F.struct(F.col("covered").alias("after"), F.col("t").alias("before")))
    last = F.struct(F.max("until").alias("after"), F.lit(None).cast("double").alias("before"))
    return starts.groupBy("customer_id").agg(F.concat(F.collect_list(gap), F.array(last)).alias("gaps"))


def nearest_start(gap: Column) -> Column:
    """The start nearest to t, whole days away, of a window as long as [t, until] inside a gap; else null.

    The row needs the columns t and until. Of two equally near starts the earlier one counts.
    """
    t, length, day = F.col("t"), F.col("until") - F.col("t"), F.lit(float(HOURS_PER_DAY))

    def fits(start: Column) -> Column:
        inside = (start >= FIRST_HOUR) & (start + length <= LAST_HOUR)
        after = F.coalesce(start > gap["after"], F.lit(True))
        return F.when(inside & after & F.coalesce(start + length < gap["before"], F.lit(True)), start)

    # The fewest days that lead past the gap's start, or back before its end.
    later = F.greatest(F.lit(1.0), F.floor((F.coalesce(gap["after"], t) - t) / day) + 1)
    sooner = F.greatest(F.lit(1.0), F.floor((F.coalesce(F.col("until") - gap["before"], F.lit(0.0))) / day) + 1)
    starts = F.array(fits(t - sooner * day), fits(t + later * day))
    return F.array_min(F.transform(F.array_compact(starts), lambda s: F.struct(F.abs(s - t).alias("away"), s.alias("start"))))


def matched_windows(windows: DataFrame) -> DataFrame:
    """windows with start, where the nearest free window of equal length begins; null if there is none."""
    best = F.array_min(F.array_compact(F.transform("gaps", nearest_start)))["start"]
    inside = (F.col("t") >= FIRST_HOUR) & (F.col("until") <= LAST_HOUR)
    found = windows.join(free_gaps(windows), "customer_id").withColumn("start", F.when(inside, best))
    return found.drop("gaps")


def spend_lift_by_offer_type(clean_events: DataFrame, clean_catalog: DataFrame) -> DataFrame:
    """Per offer type: receipts, matched_receipts, spend in their windows and in the matched ones, and lift.

    lift is offer_spend / matched_spend - 1, null when nothing was spent in matched windows.
    """
    matched = matched_windows(offer_windows(clean_events, clean_catalog))
    length = F.col("until") - F.col("t")
    both = F.array(
        F.struct("t", "until", F.lit(True).alias("offered")),
        F.struct(F.col("start").alias("t"), (F.col("start") + length).alias("until"), F.lit(False).alias("offered")),
    )
    windows = matched.where(F.col("start").isNotNull()).select("customer_id", "offer_id", F.explode(both).alias("w"))
    windows = windows.groupBy("customer_id", "offer_id", "w.t", "w.until", "w.offered").agg(F.count("*").alias("nr"))
    spent = spend_in_windows(windows, purchase_steps(clean_events), "offered")
    spent = spent.groupBy("offer_id").agg(
        *[F.sum(F.when(F.col("offered") == side, F.col("nr") * F.col("spent"))).alias(name)
          for name, side in (("offer_spend", True), ("matched_spend", False))]
    )
    receipts = matched.groupBy("offer_id").agg(F.count("*").alias("receipts"), F.count("start").alias("matched_receipts"))
    offers = catalog_offers(clean_catalog).select("offer_id", "offer_type")
    sums = receipts.join(offers, "offer_id").join(spent, "offer_id", "left").groupBy("offer_type").agg(
        F.sum("receipts").alias("receipts"),
        F.sum("matched_receipts").alias("matched_receipts"),
        *[F.coalesce(F.sum(c), F.lit(0)).cast("decimal(18,2)").alias(c) for c in ("offer_spend", "matched_spend")],
    )
    lift = F.try_divide(F.col("offer_spend").cast("double"), F.col("matched_spend").cast("double")) - 1
    return sums.withColumn("lift", lift)


# DuckDB statement of the query above, which tries every start of a matched window against every receipt.
SPEND_LIFT_BY_OFFER_TYPE_SQL = with_clean_tables(f"""
, offers AS (SELECT offer_id, min(offer_type) AS offer_type, max(duration) AS d FROM clean_offer_catalog GROUP BY offer_id),
timed AS (
  SELECT customer_id, offer_id, event, amount, {sql_double('time')} AS t FROM clean_offer_events
  WHERE customer_id IS NOT NULL AND isfinite({sql_double('time')})
),
rec AS (
  SELECT DISTINCT customer_id, offer_id, offer_type, t, t + 24 * d AS until
  FROM timed JOIN offers USING (offer_id) WHERE event = 'offer received' AND d IS NOT NULL
),
tries AS (
  SELECT r.*, r.t + 24 * k AS s FROM rec r, (SELECT unnest(range(-30, 31)) AS k)
  WHERE k <> 0 AND r.t >= 0 AND r.until <= 714 AND r.t + 24 * k >= 0 AND r.until + 24 * k <= 714
),
free AS (
  SELECT * FROM tries x WHERE NOT EXISTS (
    SELECT 1 FROM rec o WHERE o.customer_id = x.customer_id AND o.t <= x.s + x.until - x.t AND o.until >= x.s)
),
best AS (
  SELECT customer_id, offer_id, offer_type, t, until, arg_min(s, abs(s - t) * 10000 + s) AS s FROM free GROUP BY ALL
),
buy AS (SELECT customer_id, t, TRY_CAST(amount AS DECIMAL(18,2)) AS amount FROM timed WHERE amount IS NOT NULL),
spent AS (
  SELECT b.offer_type,
         (SELECT sum(amount) FROM buy p WHERE p.customer_id = b.customer_id AND p.t BETWEEN b.t AND b.until) AS own,
         (SELECT sum(amount) FROM buy p WHERE p.customer_id = b.customer_id AND p.t BETWEEN b.s AND b.s + b.until - b.t) AS other
  FROM best b
),
sums AS (
  SELECT offer_type, count(*) AS n, coalesce(sum(own), 0) AS own, coalesce(sum(other), 0) AS other FROM spent GROUP BY 1
)
SELECT offer_type, count(*) AS receipts, coalesce(any_value(n), 0) AS matched_receipts,
       CAST(coalesce(any_value(own), 0) AS DECIMAL(18,2)) AS offer_spend,
       CAST(coalesce(any_value(other), 0) AS DECIMAL(18,2)) AS matched_spend,
       CAST(any_value(own) AS DOUBLE) / nullif(CAST(any_value(other) AS DOUBLE), 0) - 1 AS lift
FROM rec LEFT JOIN sums USING (offer_type) GROUP BY offer_type
""")
