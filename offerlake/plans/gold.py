"""The gold answers: channel effectiveness, age analysis, time to complete and
offer coverage, plus the lookups of the exploratory notebook.

Every function takes cleaned tables (see offerlake.operators.cleaning) and
returns a DataFrame. Events are counted per offer or per customer before they
meet a dimension, so the big table shrinks to one row per key before any join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlake.functions import parsing as P
from offerlake.functions.measures import COMPLETED, RECEIVED, age_group, completion_rate, count_label, percent_rounded
from offerlake.operators.cleaning import sql_double, with_clean_tables
from offerlake.operators.pairing import completion_pairs, mean_gap


def events_per_offer(clean_events: DataFrame) -> DataFrame:
    """Receipts and completions per non-null offer_id (any customer)."""
    return (
        clean_events.where(F.col("offer_id").isNotNull())
        .groupBy("offer_id")
        .agg(count_label("event", RECEIVED).alias("received"), count_label("event", COMPLETED).alias("completed"))
    )


def channel_effectiveness(clean_events: DataFrame, clean_catalog: DataFrame) -> DataFrame:
    """Receipts, completions and completion rate per channel, best first.

    An event counts once for each channel of its offer; events of unknown or
    null offers drop out. Labels are exact.
    """
    per_offer = events_per_offer(clean_events)
    channels = clean_catalog.select("offer_id", "channel")
    return (
        per_offer.join(channels, "offer_id")
        .groupBy("channel")
        .agg(
            F.sum("received").cast("bigint").alias("offers_received"),
            F.sum("completed").cast("bigint").alias("offers_completed"),
        )
        .withColumn("completion_rate", completion_rate("offers_completed", "offers_received"))
        .orderBy(F.col("completion_rate").desc_nulls_last(), F.col("channel").asc_nulls_last())
    )


CHANNEL_EFFECTIVENESS_SQL = with_clean_tables("""
SELECT channel,
       count(*) FILTER (WHERE event = 'offer received') AS offers_received,
       count(*) FILTER (WHERE event = 'offer completed') AS offers_completed,
       TRY_CAST(CAST(count(*) FILTER (WHERE event = 'offer completed') AS DOUBLE)
                / nullif(count(*) FILTER (WHERE event = 'offer received'), 0) * 100 AS DECIMAL(5,2)) AS completion_rate
FROM clean_offer_events e JOIN clean_offer_catalog o USING (offer_id)
GROUP BY channel
ORDER BY completion_rate DESC NULLS LAST, channel
""")


def events_per_customer(clean_events: DataFrame) -> DataFrame:
    """Receipts and completions per non-null customer_id."""
    return (
        clean_events.where(F.col("customer_id").isNotNull() & F.col("event").isin(RECEIVED, COMPLETED))
        .groupBy("customer_id")
        .agg(count_label("event", RECEIVED).alias("received"), count_label("event", COMPLETED).alias("completed"))
    )


def age_analysis(clean_members: DataFrame, clean_events: DataFrame) -> DataFrame:
    """Receipts, completions, mean age and completion rate per age band.

    The mean is over joined event rows, so active customers weigh more; it is
    computed exactly as sum(age x rows) / sum(rows) from per-customer counts.
    """
    per_customer = events_per_customer(clean_events)
    joined = clean_members.select("customer_id", "age").join(per_customer, "customer_id")
    n = F.col("received") + F.col("completed")
    return (
        joined.withColumn("age_group", age_group("age"))
        .groupBy("age_group")
        .agg(
            F.sum("received").cast("bigint").alias("offers_received"),
            F.sum("completed").cast("bigint").alias("offers_completed"),
            (F.sum(F.col("age").cast("bigint") * n).cast("double") / F.sum(n).cast("double")).alias("avg_age"),
        )
        .withColumn("completion_rate", completion_rate("offers_completed", "offers_received"))
        .orderBy("age_group")
    )


AGE_BAND_SQL = """CASE WHEN age < 20 THEN 'Under 20' WHEN age < 30 THEN '20-29' WHEN age < 40 THEN '30-39'
     WHEN age < 50 THEN '40-49' WHEN age < 60 THEN '50-59' WHEN age < 70 THEN '60-69' ELSE '70+' END"""

RATE_SQL = "TRY_CAST(CAST({c} AS DOUBLE) / nullif({r}, 0) * 100 AS DECIMAL(5,2))"

AGE_ANALYSIS_SQL = with_clean_tables(f"""
SELECT {AGE_BAND_SQL} AS age_group,
       count(*) FILTER (WHERE event = 'offer received') AS offers_received,
       count(*) FILTER (WHERE event = 'offer completed') AS offers_completed,
       avg(age) AS avg_age,
       {RATE_SQL.format(c="count(*) FILTER (WHERE event = 'offer completed')", r="count(*) FILTER (WHERE event = 'offer received')")} AS completion_rate
FROM clean_members m
JOIN (SELECT * FROM clean_offer_events WHERE event IN ('offer received', 'offer completed')) e USING (customer_id)
GROUP BY 1
ORDER BY 1
""")


def avg_time_to_complete(clean_events: DataFrame) -> DataFrame:
    """One row: the mean gap over all receipt/completion pairs (null when none)."""
    return mean_gap(completion_pairs(clean_events, "all")).select("avg_time_to_complete")


def avg_time_to_complete_latest(clean_events: DataFrame) -> DataFrame:
    """One row: pairs and mean gap when each completion pairs with its latest receipt."""
    return mean_gap(completion_pairs(clean_events, "latest"))


TIMED_EVENTS_SQL = f"""
SELECT customer_id, offer_id, event, {sql_double('time')} AS t
FROM clean_offer_events
WHERE customer_id IS NOT NULL AND offer_id IS NOT NULL AND {sql_double('time')} IS NOT NULL
"""

ALL_PAIRS_SQL = f"""
SELECT r.customer_id, r.offer_id, r.t AS received_time, c.t AS completed_time, c.t - r.t AS gap
FROM ({TIMED_EVENTS_SQL}) r JOIN ({TIMED_EVENTS_SQL}) c
  ON r.customer_id = c.customer_id AND r.offer_id = c.offer_id
WHERE r.event = 'offer received' AND c.event = 'offer completed' AND c.t >= r.t
"""

AVG_TIME_TO_COMPLETE_SQL = with_clean_tables(f"""
SELECT avg(gap) AS avg_time_to_complete FROM ({ALL_PAIRS_SQL})
""")

AVG_TIME_TO_COMPLETE_LATEST_SQL = with_clean_tables(f"""
, timed AS ({TIMED_EVENTS_SQL}),
latest AS (
  SELECT c.customer_id, c.offer_id, c.t,
         (SELECT max(r.t) FROM timed r
          WHERE r.event = 'offer received' AND r.customer_id = c.customer_id
            AND r.offer_id = c.offer_id AND r.t <= c.t) AS rt
  FROM timed c WHERE c.event = 'offer completed'
)
SELECT count(rt) AS pairs, avg(t - rt) AS avg_time_to_complete FROM latest
""")


def completed_offer_ids(clean_events: DataFrame) -> DataFrame:
    """Distinct offer_id of completions, known to the catalog or not; null forms one row."""
    return clean_events.where(F.col("event") == COMPLETED).select("offer_id").distinct()


COMPLETED_OFFER_IDS_SQL = with_clean_tables("""
SELECT DISTINCT offer_id FROM clean_offer_events WHERE event = 'offer completed'
""")


def offer_coverage(clean_events: DataFrame, clean_catalog: DataFrame) -> DataFrame:
    """Per channel: distinct offers, offers ever completed, and their percentage.

    This counts offers, not events: each offer once per channel.
    """
    done = completed_offer_ids(clean_events).where(F.col("offer_id").isNotNull()).withColumn("done", F.lit(True))
    listed = clean_catalog.select("channel", "offer_id").distinct()
    return (
        listed.join(done, "offer_id", "left")
        .groupBy("channel")
        .agg(F.count("*").alias("total_offers"), F.count_if(F.col("done")).alias("completed_offers"))
        .withColumn("completion_rate", percent_rounded("completed_offers", "total_offers"))
        .orderBy(F.col("completion_rate").desc_nulls_last(), "channel")
    )


OFFER_COVERAGE_SQL = with_clean_tables("""
SELECT channel, count(*) AS total_offers, count(d.offer_id) AS completed_offers,
       round(count(d.offer_id) * 100.0 / count(*), 2)::DOUBLE AS completion_rate
FROM (SELECT DISTINCT channel, offer_id FROM clean_offer_catalog) l
LEFT JOIN (SELECT DISTINCT offer_id FROM clean_offer_events
           WHERE event = 'offer completed' AND offer_id IS NOT NULL) d USING (offer_id)
GROUP BY channel
ORDER BY completion_rate DESC, channel
""")


def offer_coverage_notebook(clean_events: DataFrame, clean_catalog: DataFrame) -> DataFrame:
    """The notebook's literal coverage table over comma-split raw channel text.

    Each catalog row (one per offer and channel) splits its raw channels text
    at commas, without trimming, so an offer under n channels contributes its
    tokens n times and tokens keep brackets and quotes.
    """
    done = completed_offer_ids(clean_events).where(F.col("offer_id").isNotNull()).withColumn("done", F.lit(True))
    tokens = clean_catalog.select("offer_id", F.explode(P.split_raw_channels("channels")).alias("channel"))
    return (
        tokens.join(done, "offer_id", "left")
        .groupBy("channel")
        .agg(F.count("*").alias("total_offers"), F.count_if(F.col("done")).alias("completed_offers"))
        .withColumn("completion_rate", percent_rounded("completed_offers", "total_offers"))
        .orderBy(F.col("completion_rate").desc_nulls_last(), "channel")
    )


OFFER_COVERAGE_NOTEBOOK_SQL = with_clean_tables("""
SELECT channel, count(*) AS total_offers, count(d.offer_id) AS completed_offers,
       round(count(d.offer_id) * 100.0 / count(*), 2)::DOUBLE AS completion_rate
FROM (SELECT offer_id, unnest(string_split(channels, ',')) AS channel FROM clean_offer_catalog) l
LEFT JOIN (SELECT DISTINCT offer_id FROM clean_offer_events
           WHERE event = 'offer completed' AND offer_id IS NOT NULL) d USING (offer_id)
GROUP BY channel
ORDER BY completion_rate DESC, channel
""")


def customer_offer_history(clean_events: DataFrame, customer_id: str | None, offer_id: str | None) -> DataFrame:
    """One customer's cleaned rows for one offer, ids compared as exact text.

    Ordered by time read as a number, then time text, then event.
    """
    if customer_id is None or offer_id is None:
        return clean_events.limit(0)
    return (
        clean_events.where((F.col("customer_id") == F.lit(customer_id)) & (F.col("offer_id") == F.lit(offer_id)))
        .orderBy(P.read_time("time").asc_nulls_last(), F.col("time").asc_nulls_last(), F.col("event").asc_nulls_last())
    )


def busiest_customer_offer(clean_events: DataFrame) -> DataFrame:
    """The (customer_id, offer_id) with the most cleaned rows, ties by ids ascending."""
    return (
        clean_events.where(F.col("customer_id").isNotNull() & F.col("offer_id").isNotNull())
        .groupBy("customer_id", "offer_id")
        .count()
        .orderBy(F.col("count").desc(), "customer_id", "offer_id")
        .limit(1)
        .select("customer_id", "offer_id")
    )


def history_of_busiest_pair(clean_events: DataFrame) -> DataFrame:
    """customer_offer_history for the busiest (customer_id, offer_id), found by Spark."""
    key = busiest_customer_offer(clean_events)
    return (
        clean_events.join(key, ["customer_id", "offer_id"])
        .select("customer_id", "event", "time", "offer_id", "amount", "reward")
        .orderBy(P.read_time("time").asc_nulls_last(), F.col("time").asc_nulls_last(), F.col("event").asc_nulls_last())
    )
