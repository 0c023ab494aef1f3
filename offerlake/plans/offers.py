"""Offer-level metrics: per offer, per channel and per offer type.

Events are first reduced to one row per offer_id (or per customer and offer),
which leaves a table no larger than the catalog times the customers who saw
each offer; the catalog is joined after that, so its channel fan-out never
multiplies raw events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offerlake.functions import parsing as P
from offerlake.functions.measures import (
    COMPLETED,
    HOURS_PER_DAY,
    RECEIVED,
    VIEWED,
    age_group,
    completion_rate,
    count_label,
    day_index,
    money_sum,
    share,
)
from offerlake.operators.cleaning import sql_double, with_clean_tables
from offerlake.operators.pairing import completion_pairs, mean_gap, offer_steps
from offerlake.plans.gold import AGE_BAND_SQL


def offer_event_counts(clean_events: DataFrame) -> DataFrame:
    """Per non-null offer_id: receipts, views, completions, distinct recipients and rewards paid."""
    return (
        clean_events.where(F.col("offer_id").isNotNull())
        .groupBy("offer_id")
        .agg(
            count_label("event", RECEIVED).alias("received"),
            count_label("event", VIEWED).alias("viewed"),
            count_label("event", COMPLETED).alias("completed"),
            F.count_distinct(F.when(F.col("event") == RECEIVED, F.col("customer_id"))).alias("recipients"),
            F.coalesce(F.sum(F.when(F.col("event") == COMPLETED, F.col("reward"))), F.lit(0))
            .cast("bigint")
            .alias("rewards_paid"),
        )
    )


def catalog_offers(clean_catalog: DataFrame) -> DataFrame:
    """One row per catalog offer: the smallest offer_type and the largest duration."""
    return clean_catalog.groupBy("offer_id").agg(
        F.min("offer_type").alias("offer_type"), F.max("duration").alias("duration")
    )


def offer_metrics(clean_events: DataFrame, clean_catalog: DataFrame) -> DataFrame:
    """Per catalog offer: type, receipts, completions, rate, recipients and rewards paid."""
    counts = offer_event_counts(clean_events)
    return (
        catalog_offers(clean_catalog)
        .join(counts, "offer_id", "left")
        .select(
            "offer_id",
            "offer_type",
            F.coalesce("received", F.lit(0)).alias("offers_received"),
            F.coalesce("completed", F.lit(0)).alias("offers_completed"),
            completion_rate(F.coalesce("completed", F.lit(0)), F.coalesce("received", F.lit(0))).alias(
                "completion_rate"
            ),
            F.coalesce("recipients", F.lit(0)).alias("recipients"),
            F.coalesce("rewards_paid", F.lit(0)).cast("bigint").alias("rewards_paid"),
        )
    )


def _per_offer_labels(clean_events: DataFrame) -> DataFrame:
    return (
        clean_events.where(F.col("offer_id").isNotNull())
        .groupBy("offer_id")
        .agg(
            count_label("event", RECEIVED).alias("received"),
            count_label("event", VIEWED).alias("viewed"),
            count_label("event", COMPLETED).alias("completed"),
        )
    )


def channel_effectiveness_by_offer_type(clean_events: DataFrame, clean_catalog: DataFrame) -> DataFrame:
    """Receipts, completions and completion rate per (channel, offer_type)."""
    return (
        _per_offer_labels(clean_events)
        .join(clean_catalog.select("offer_id", "channel", "offer_type"), "offer_id")
        .groupBy("channel", "offer_type")
        .agg(
            F.sum("received").cast("bigint").alias("offers_received"),
            F.sum("completed").cast("bigint").alias("offers_completed"),
        )
        .withColumn("completion_rate", completion_rate("offers_completed", "offers_received"))
    )


def channel_effectiveness_by_age_band(
    clean_members: DataFrame, clean_events: DataFrame, clean_catalog: DataFrame
) -> DataFrame:
    """Receipts, completions and completion rate per (channel, age band), for targeting.

    Events of valid members only, each counted once per channel of its offer,
    as in channel_effectiveness. Events are first counted per (customer, offer);
    after the member join they are counted again per (age band, offer), a table
    of a few rows per offer, and only that meets the catalog.
    """
    per_pair = (
        clean_events.where(
            F.col("customer_id").isNotNull()
            & F.col("offer_id").isNotNull()
            & F.col("event").isin(RECEIVED, COMPLETED)
        )
        .groupBy("customer_id", "offer_id")
        .agg(count_label("event", RECEIVED).alias("received"), count_label("event", COMPLETED).alias("completed"))
    )
    bands = clean_members.select("customer_id", age_group("age").alias("age_group"))
    per_band = (
        per_pair.join(bands, "customer_id")
        .groupBy("age_group", "offer_id")
        .agg(F.sum("received").alias("received"), F.sum("completed").alias("completed"))
    )
    return (
        per_band.join(clean_catalog.select("offer_id", "channel"), "offer_id")
        .groupBy("channel", "age_group")
        .agg(
            F.sum("received").cast("bigint").alias("offers_received"),
            F.sum("completed").cast("bigint").alias("offers_completed"),
        )
        .withColumn("completion_rate", completion_rate("offers_completed", "offers_received"))
        .orderBy("channel", "age_group")
    )


def channel_view_rate(clean_events: DataFrame, clean_catalog: DataFrame) -> DataFrame:
    """Per channel: receipts, views and view rate."""
    return (
        _per_offer_labels(clean_events)
        .join(clean_catalog.select("offer_id", "channel"), "offer_id")
        .groupBy("channel")
        .agg(
            F.sum("received").cast("bigint").alias("offers_received"),
            F.sum("viewed").cast("bigint").alias("offers_viewed"),
        )
        .withColumn("view_rate", completion_rate("offers_viewed", "offers_received"))
    )


def offer_type_summary(clean_events: DataFrame, clean_catalog: DataFrame) -> DataFrame:
    """Per offer type: offers, receipts, completions, rate, rewards paid and mean time to complete.

    Events count once per (type, offer), never per channel; an offer listed
    under two types counts under both.
    """
    types = clean_catalog.select("offer_type", "offer_id").distinct()
    counts = offer_event_counts(clean_events)
    gaps = completion_pairs(clean_events, "all").groupBy("offer_id").agg(
        F.sum("pairs").alias("pairs"), F.sum("gap_sum").alias("gap_sum")
    )
    return (
        types.join(counts, "offer_id", "left")
        .join(gaps, "offer_id", "left")
        .groupBy("offer_type")
        .agg(
            F.count("*").alias("offers"),
            F.coalesce(F.sum("received"), F.lit(0)).cast("bigint").alias("offers_received"),
            F.coalesce(F.sum("completed"), F.lit(0)).cast("bigint").alias("offers_completed"),
            F.coalesce(F.sum("rewards_paid"), F.lit(0)).cast("bigint").alias("rewards_paid"),
            F.try_divide(F.sum("gap_sum"), F.sum("pairs").cast("double")).alias("avg_time_to_complete"),
        )
        .select(
            "offer_type",
            "offers",
            "offers_received",
            "offers_completed",
            completion_rate("offers_completed", "offers_received").alias("completion_rate"),
            "rewards_paid",
            "avg_time_to_complete",
        )
    )


def time_to_complete_by_offer(clean_events: DataFrame) -> DataFrame:
    """Receipt-to-completion pairs and mean hours per offer with at least one pair."""
    return mean_gap(completion_pairs(clean_events, "all"), by=["offer_id"])


def customer_offer_state(clean_events: DataFrame) -> DataFrame:
    """Per (customer_id, offer_id): receipts, views, completions, first receipt and last completion."""
    t = P.read_time("time")
    return (
        clean_events.where(F.col("customer_id").isNotNull() & F.col("offer_id").isNotNull())
        .groupBy("customer_id", "offer_id")
        .agg(
            count_label("event", RECEIVED).alias("received"),
            count_label("event", VIEWED).alias("viewed"),
            count_label("event", COMPLETED).alias("completed"),
            F.min(F.when(F.col("event") == RECEIVED, t)).alias("first_received"),
            F.max(F.when(F.col("event") == COMPLETED, t)).alias("last_completed"),
        )
    )


def top_offers_per_channel(clean_events: DataFrame, clean_catalog: DataFrame, k: int = 3) -> DataFrame:
    """Per channel, its k offers with the most completions, ties by offer_id."""
    completions = _per_offer_labels(clean_events).select("offer_id", "completed")
    ranked = (
        clean_catalog.select("channel", "offer_id")
        .distinct()
        .join(completions, "offer_id", "left")
        .withColumn("offers_completed", F.coalesce("completed", F.lit(0)).cast("bigint"))
    )
    w = Window.partitionBy("channel").orderBy(F.col("offers_completed").desc(), F.col("offer_id").asc())
    return (
        ranked.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("channel", "rank", "offer_id", "offers_completed")
    )


def offer_funnel(clean_events: DataFrame, clean_catalog: DataFrame) -> DataFrame:
    """Per catalog offer: distinct customers who received, and of them viewed, completed, or both."""
    per_customer = (
        clean_events.where(F.col("customer_id").isNotNull() & F.col("offer_id").isNotNull())
        .groupBy("offer_id", "customer_id")
        .agg(
            F.bool_or(F.col("event") == RECEIVED).alias("r"),
            F.bool_or(F.col("event") == VIEWED).alias("v"),
            F.bool_or(F.col("event") == COMPLETED).alias("c"),
        )
        .where(F.col("r"))
        .groupBy("offer_id")
        .agg(
            F.count("*").alias("received_customers"),
            F.count_if(F.col("v")).alias("viewed_customers"),
            F.count_if(F.col("c")).alias("completed_customers"),
            F.count_if(F.col("v") & F.col("c")).alias("viewed_and_completed"),
        )
    )
    zero = F.lit(0).cast("bigint")
    return (
        clean_catalog.select("offer_id")
        .distinct()
        .join(per_customer, "offer_id", "left")
        .select(
            "offer_id",
            *[
                F.coalesce(c, zero).alias(c)
                for c in ("received_customers", "viewed_customers", "completed_customers", "viewed_and_completed")
            ],
        )
    )


def offer_timeline(clean_events: DataFrame) -> DataFrame:
    """Receipts nr, views nv and completions nc per (customer_id, offer_id, t)."""
    timed = clean_events.where(
        F.col("customer_id").isNotNull()
        & F.col("offer_id").isNotNull()
        & F.col("event").isin(RECEIVED, VIEWED, COMPLETED)
    ).select("customer_id", "offer_id", "event", P.read_time("time").alias("t"))
    return (
        timed.where(F.col("t").isNotNull())
        .groupBy("customer_id", "offer_id", "t")
        .agg(
            count_label("event", RECEIVED).alias("nr"),
            count_label("event", VIEWED).alias("nv"),
            count_label("event", COMPLETED).alias("nc"),
        )
    )


def _offer_durations(clean_catalog: DataFrame) -> DataFrame:
    return catalog_offers(clean_catalog).where(F.col("duration").isNotNull()).select("offer_id", "duration")


def completion_within_duration(clean_events: DataFrame, clean_catalog: DataFrame) -> DataFrame:
    """Per offer: receipts, receipts completed within the validity period, and their share.

    A receipt at t of an offer valid d days is completed in time when the
    customer completes that offer at a time in [t, t + 24 d]. The earliest
    completion at or after each receipt time comes from a running minimum over
    time steps in descending order, so no receipt is ever paired with
    completions one by one.
    """
    steps = offer_steps(clean_events).join(_offer_durations(clean_catalog), "offer_id")
    later = (
        Window.partitionBy("customer_id", "offer_id")
        .orderBy(F.col("t").desc())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    next_completion = F.min(F.when(F.col("nc") > 0, F.col("t"))).over(later)
    in_time = next_completion <= F.col("t") + F.lit(float(HOURS_PER_DAY)) * F.col("duration")
    return (
        steps.withColumn("_in_time", F.coalesce(in_time, F.lit(False)))
        .where(F.col("nr") > 0)
        .groupBy("offer_id")
        .agg(
            F.sum("nr").cast("bigint").alias("receipts"),
            F.sum(F.when(F.col("_in_time"), F.col("nr")).otherwise(0)).cast("bigint").alias("completed_in_time"),
        )
        .withColumn("in_time_rate", share("completed_in_time", "receipts"))
    )


def offer_attribution(clean_events: DataFrame, clean_catalog: DataFrame) -> DataFrame:
    """Each completion (customer, offer, time) with its latest receipt, whether it was viewed
    since that receipt, and whether it fell within the offer's validity."""
    timeline = offer_timeline(clean_events)
    upto = (
        Window.partitionBy("customer_id", "offer_id")
        .orderBy("t")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    received = F.max(F.when(F.col("nr") > 0, F.col("t"))).over(upto)
    viewed = F.max(F.when(F.col("nv") > 0, F.col("t"))).over(upto)
    marked = timeline.select(
        "customer_id", "offer_id", "t", "nc", received.alias("received_time"), viewed.alias("_last_view")
    ).where(F.col("nc") > 0)
    return marked.join(_offer_durations(clean_catalog), "offer_id", "left").select(
        "customer_id",
        "offer_id",
        F.col("t").alias("completed_time"),
        "received_time",
        F.coalesce(F.col("_last_view") >= F.col("received_time"), F.lit(False)).alias("viewed"),
        F.coalesce(
            F.col("t") <= F.col("received_time") + F.lit(float(HOURS_PER_DAY)) * F.col("duration"), F.lit(False)
        ).alias("in_window"),
    )


def time_to_view_by_channel(clean_events: DataFrame, clean_catalog: DataFrame) -> DataFrame:
    """Per channel: receipts, receipts later viewed, and mean hours to the first view."""
    timeline = offer_timeline(clean_events)
    later = (
        Window.partitionBy("customer_id", "offer_id")
        .orderBy(F.col("t").desc())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    gap = F.min(F.when(F.col("nv") > 0, F.col("t"))).over(later) - F.col("t")
    per_offer = (
        timeline.withColumn("_gap", gap)
        .where(F.col("nr") > 0)
        .groupBy("offer_id")
        .agg(
            F.sum("nr").alias("receipts"),
            F.sum(F.when(F.col("_gap").isNotNull(), F.col("nr")).otherwise(0)).alias("viewed_receipts"),
            F.sum(F.col("nr") * F.col("_gap")).alias("gap_sum"),
        )
    )
    return (
        per_offer.join(clean_catalog.select("offer_id", "channel"), "offer_id")
        .groupBy("channel")
        .agg(
            F.sum("receipts").cast("bigint").alias("receipts"),
            F.sum("viewed_receipts").cast("bigint").alias("viewed_receipts"),
            F.try_divide(F.sum("gap_sum"), F.sum("viewed_receipts").cast("double")).alias("avg_hours_to_view"),
        )
    )


def daily_rewards_by_offer_type(clean_events: DataFrame, clean_catalog: DataFrame) -> DataFrame:
    """Completions, rewards paid and distinct customers per (day, offer_type)."""
    completions = (
        clean_events.where((F.col("event") == COMPLETED) & F.col("offer_id").isNotNull())
        .withColumn("day", day_index(P.read_time("time")))
        .where(F.col("day").isNotNull())
        .groupBy("offer_id", "day", "customer_id")
        .agg(F.count("*").alias("n"), F.sum("reward").alias("rewards"))
    )
    types = clean_catalog.select("offer_id", "offer_type").distinct()
    return (
        completions.join(types, "offer_id")
        .groupBy("day", "offer_type")
        .agg(
            F.sum("n").cast("bigint").alias("completions"),
            F.coalesce(F.sum("rewards"), F.lit(0)).cast("bigint").alias("rewards_paid"),
            F.count_distinct("customer_id").alias("customers"),
        )
    )


def offer_influenced_spend(clean_events: DataFrame, clean_catalog: DataFrame) -> DataFrame:
    """Purchases and spend made while the customer held an active offer, versus without.

    A receipt at t of an offer valid d days makes the customer active from t
    to t + 24 d. Per customer and time step, the latest end of any window
    opened so far is a running maximum, so a purchase at p is influenced when
    that maximum is at least p. Purchases and receipts are first reduced to one
    row per (customer, time).
    """
    t = P.read_time("time")
    durations = _offer_durations(clean_catalog)
    opened = (
        clean_events.where(
            (F.col("event") == RECEIVED) & F.col("customer_id").isNotNull() & F.col("offer_id").isNotNull()
        )
        .select("customer_id", "offer_id", t.alias("t"))
        .where(F.col("t").isNotNull())
        .join(durations, "offer_id")
        .groupBy("customer_id", "t")
        .agg(F.max(F.col("t") + F.lit(float(HOURS_PER_DAY)) * F.col("duration")).alias("active_until"))
    )
    bought = (
        clean_events.where(F.col("customer_id").isNotNull() & F.col("amount").isNotNull())
        .select("customer_id", t.alias("t"), "amount")
        .where(F.col("t").isNotNull())
        .groupBy("customer_id", "t")
        .agg(F.count("*").alias("purchases"), money_sum("amount").alias("spend"))
    )
    steps = opened.join(bought, ["customer_id", "t"], "full")
    upto = Window.partitionBy("customer_id").orderBy("t").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    active_until = F.max("active_until").over(upto)
    return (
        steps.withColumn("influenced", F.coalesce(active_until >= F.col("t"), F.lit(False)))
        .where(F.col("purchases").isNotNull())
        .groupBy("influenced")
        .agg(
            F.sum("purchases").cast("bigint").alias("purchases"),
            F.count_distinct("customer_id").alias("customers"),
            F.sum("spend").cast("decimal(18,2)").alias("spend"),
        )
    )


# DuckDB statements of the queries above, used to test them. They pair events
# with plain joins, as a brute-force check of the window-based plans.


def _rate(c: str, r: str) -> str:
    return f"TRY_CAST(CAST({c} AS DOUBLE) / nullif({r}, 0) * 100 AS DECIMAL(5,2))"


_TIMED = f"""
SELECT customer_id, offer_id, event, {sql_double('time')} AS t FROM clean_offer_events
WHERE customer_id IS NOT NULL AND offer_id IS NOT NULL AND {sql_double('time')} IS NOT NULL
"""

_DURATIONS = "SELECT offer_id, max(duration) AS d FROM clean_offer_catalog GROUP BY offer_id HAVING max(duration) IS NOT NULL"

OFFER_METRICS_SQL = with_clean_tables(f"""
SELECT o.offer_id, o.offer_type,
       count(e.event) FILTER (WHERE e.event = 'offer received') AS offers_received,
       count(e.event) FILTER (WHERE e.event = 'offer completed') AS offers_completed,
       {_rate("count(e.event) FILTER (WHERE e.event = 'offer completed')", "count(e.event) FILTER (WHERE e.event = 'offer received')")} AS completion_rate,
       count(DISTINCT e.customer_id) FILTER (WHERE e.event = 'offer received') AS recipients,
       CAST(coalesce(sum(e.reward) FILTER (WHERE e.event = 'offer completed'), 0) AS BIGINT) AS rewards_paid
FROM (SELECT offer_id, min(offer_type) AS offer_type FROM clean_offer_catalog GROUP BY offer_id) o
LEFT JOIN clean_offer_events e USING (offer_id)
GROUP BY o.offer_id, o.offer_type
""")

CHANNEL_EFFECTIVENESS_BY_OFFER_TYPE_SQL = with_clean_tables(f"""
SELECT channel, offer_type,
       count(*) FILTER (WHERE event = 'offer received') AS offers_received,
       count(*) FILTER (WHERE event = 'offer completed') AS offers_completed,
       {_rate("count(*) FILTER (WHERE event = 'offer completed')", "count(*) FILTER (WHERE event = 'offer received')")} AS completion_rate
FROM clean_offer_events JOIN clean_offer_catalog USING (offer_id)
GROUP BY channel, offer_type
""")

CHANNEL_EFFECTIVENESS_BY_AGE_BAND_SQL = with_clean_tables(f"""
SELECT channel, {AGE_BAND_SQL} AS age_group,
       count(*) FILTER (WHERE event = 'offer received') AS offers_received,
       count(*) FILTER (WHERE event = 'offer completed') AS offers_completed,
       {_rate("count(*) FILTER (WHERE event = 'offer completed')", "count(*) FILTER (WHERE event = 'offer received')")} AS completion_rate
FROM clean_offer_events e JOIN clean_members m USING (customer_id) JOIN clean_offer_catalog c USING (offer_id)
WHERE e.event IN ('offer received', 'offer completed')
GROUP BY 1, 2
ORDER BY 1, 2
""")

CHANNEL_VIEW_RATE_SQL = with_clean_tables(f"""
SELECT channel,
       count(*) FILTER (WHERE event = 'offer received') AS offers_received,
       count(*) FILTER (WHERE event = 'offer viewed') AS offers_viewed,
       {_rate("count(*) FILTER (WHERE event = 'offer viewed')", "count(*) FILTER (WHERE event = 'offer received')")} AS view_rate
FROM clean_offer_events JOIN clean_offer_catalog USING (offer_id)
GROUP BY channel
""")

_PAIRS = f"""
SELECT r.offer_id, c.t - r.t AS gap
FROM ({_TIMED}) r JOIN ({_TIMED}) c ON r.customer_id = c.customer_id AND r.offer_id = c.offer_id
WHERE r.event = 'offer received' AND c.event = 'offer completed' AND c.t >= r.t
"""

TIME_TO_COMPLETE_BY_OFFER_SQL = with_clean_tables(f"""
SELECT offer_id, count(*) AS pairs, avg(gap) AS avg_time_to_complete FROM ({_PAIRS}) GROUP BY offer_id
""")

OFFER_TYPE_SUMMARY_SQL = with_clean_tables(f"""
, types AS (SELECT DISTINCT offer_type, offer_id FROM clean_offer_catalog),
ev AS (
  SELECT offer_id, count(*) FILTER (WHERE event = 'offer received') AS r,
         count(*) FILTER (WHERE event = 'offer completed') AS c,
         sum(reward) FILTER (WHERE event = 'offer completed') AS rw
  FROM clean_offer_events GROUP BY offer_id
),
gaps AS ({_PAIRS})
SELECT t.offer_type, count(*) AS offers,
       CAST(coalesce(sum(r), 0) AS BIGINT) AS offers_received, CAST(coalesce(sum(c), 0) AS BIGINT) AS offers_completed,
       {_rate('coalesce(sum(c), 0)', 'coalesce(sum(r), 0)')} AS completion_rate,
       CAST(coalesce(sum(rw), 0) AS BIGINT) AS rewards_paid,
       (SELECT avg(g.gap) FROM gaps g JOIN types t2 USING (offer_id) WHERE t2.offer_type IS NOT DISTINCT FROM t.offer_type) AS avg_time_to_complete
FROM types t LEFT JOIN ev USING (offer_id)
GROUP BY t.offer_type
""")

CUSTOMER_OFFER_STATE_SQL = with_clean_tables(f"""
SELECT customer_id, offer_id,
       count(*) FILTER (WHERE event = 'offer received') AS received,
       count(*) FILTER (WHERE event = 'offer viewed') AS viewed,
       count(*) FILTER (WHERE event = 'offer completed') AS completed,
       min({sql_double('time')}) FILTER (WHERE event = 'offer received') AS first_received,
       max({sql_double('time')}) FILTER (WHERE event = 'offer completed') AS last_completed
FROM clean_offer_events WHERE customer_id IS NOT NULL AND offer_id IS NOT NULL
GROUP BY customer_id, offer_id
""")

TOP_OFFERS_PER_CHANNEL_SQL = with_clean_tables("""
SELECT channel, CAST(rank AS INTEGER) AS rank, offer_id, offers_completed FROM (
  SELECT channel, offer_id, offers_completed,
         row_number() OVER (PARTITION BY channel ORDER BY offers_completed DESC, offer_id) AS rank
  FROM (SELECT DISTINCT channel, offer_id FROM clean_offer_catalog) l
  LEFT JOIN (SELECT offer_id, count(*) AS offers_completed FROM clean_offer_events
             WHERE event = 'offer completed' GROUP BY offer_id) c USING (offer_id)
) WHERE rank <= 3
""").replace("offer_id, offers_completed,\n         row_number()", "offer_id, coalesce(offers_completed, 0) AS offers_completed,\n         row_number()")

OFFER_FUNNEL_SQL = with_clean_tables("""
, f AS (
  SELECT offer_id, customer_id, bool_or(event = 'offer received') AS r, bool_or(event = 'offer viewed') AS v,
         bool_or(event = 'offer completed') AS c
  FROM clean_offer_events WHERE customer_id IS NOT NULL AND offer_id IS NOT NULL GROUP BY 1, 2
)
SELECT o.offer_id, count(f.customer_id) FILTER (WHERE r) AS received_customers,
       count(f.customer_id) FILTER (WHERE r AND v) AS viewed_customers,
       count(f.customer_id) FILTER (WHERE r AND c) AS completed_customers,
       count(f.customer_id) FILTER (WHERE r AND v AND c) AS viewed_and_completed
FROM (SELECT DISTINCT offer_id FROM clean_offer_catalog) o LEFT JOIN f USING (offer_id)
GROUP BY o.offer_id
""")

COMPLETION_WITHIN_DURATION_SQL = with_clean_tables(f"""
, timed AS ({_TIMED}),
receipts AS (SELECT r.*, d.d FROM timed r JOIN ({_DURATIONS}) d USING (offer_id) WHERE r.event = 'offer received')
SELECT offer_id, count(*) AS receipts,
       count(*) FILTER (WHERE ok) AS completed_in_time,
       count(*) FILTER (WHERE ok) / count(*) AS in_time_rate
FROM (
  SELECT r.offer_id, EXISTS (SELECT 1 FROM timed c WHERE c.event = 'offer completed' AND c.customer_id = r.customer_id
                             AND c.offer_id = r.offer_id AND c.t BETWEEN r.t AND r.t + 24 * r.d) AS ok
  FROM receipts r
) GROUP BY offer_id
""")

OFFER_ATTRIBUTION_SQL = with_clean_tables(f"""
, timed AS ({_TIMED}),
done AS (SELECT DISTINCT customer_id, offer_id, t FROM timed WHERE event = 'offer completed'),
att AS (
  SELECT c.*, (SELECT max(r.t) FROM timed r WHERE r.event = 'offer received' AND r.customer_id = c.customer_id
                AND r.offer_id = c.offer_id AND r.t <= c.t) AS rt
  FROM done c
)
SELECT a.customer_id, a.offer_id, a.t AS completed_time, a.rt AS received_time,
       coalesce(EXISTS (SELECT 1 FROM timed v WHERE v.event = 'offer viewed' AND v.customer_id = a.customer_id
                        AND v.offer_id = a.offer_id AND v.t BETWEEN a.rt AND a.t), false) AS viewed,
       coalesce(a.t <= a.rt + 24 * d.d, false) AS in_window
FROM att a LEFT JOIN ({_DURATIONS}) d USING (offer_id)
""")

TIME_TO_VIEW_BY_CHANNEL_SQL = with_clean_tables(f"""
, timed AS ({_TIMED}),
gaps AS (
  SELECT r.offer_id, (SELECT min(v.t) FROM timed v WHERE v.event = 'offer viewed' AND v.customer_id = r.customer_id
                      AND v.offer_id = r.offer_id AND v.t >= r.t) - r.t AS gap
  FROM timed r WHERE r.event = 'offer received'
)
SELECT channel, count(*) AS receipts, count(gap) AS viewed_receipts, avg(gap) AS avg_hours_to_view
FROM gaps JOIN clean_offer_catalog USING (offer_id) GROUP BY channel
""")

DAILY_REWARDS_BY_OFFER_TYPE_SQL = with_clean_tables(f"""
SELECT CAST(floor(t / 24) AS BIGINT) AS day, offer_type, count(*) AS completions,
       CAST(coalesce(sum(reward), 0) AS BIGINT) AS rewards_paid, count(DISTINCT customer_id) AS customers
FROM (SELECT *, {sql_double('time')} AS t FROM clean_offer_events WHERE event = 'offer completed') e
JOIN (SELECT DISTINCT offer_id, offer_type FROM clean_offer_catalog) USING (offer_id)
WHERE t IS NOT NULL GROUP BY 1, 2
""")

OFFER_INFLUENCED_SPEND_SQL = with_clean_tables(f"""
, rec AS (
  SELECT e.customer_id, {sql_double('e.time')} AS t, d.d FROM clean_offer_events e JOIN ({_DURATIONS}) d USING (offer_id)
  WHERE e.event = 'offer received' AND e.customer_id IS NOT NULL AND {sql_double('e.time')} IS NOT NULL
),
buy AS (
  SELECT customer_id, {sql_double('time')} AS t, amount FROM clean_offer_events
  WHERE customer_id IS NOT NULL AND amount IS NOT NULL AND {sql_double('time')} IS NOT NULL
)
SELECT influenced, count(*) AS purchases, count(DISTINCT customer_id) AS customers,
       CAST(sum(TRY_CAST(amount AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS spend
FROM (SELECT b.*, EXISTS (SELECT 1 FROM rec r WHERE r.customer_id = b.customer_id AND b.t BETWEEN r.t AND r.t + 24 * r.d) AS influenced
      FROM buy b)
GROUP BY influenced
""")
