"""Spend inside offer validity windows: informational offer uplift and reward cost.

Informational offer uplift: does viewing an informational offer go with more spend?

Informational offers carry no reward and are never completed, so completion
rates cannot rate them. Instead, each receipt of an informational offer at
hour t, valid d days, opens the window [t, t + 24 d]. The receipt counts as
viewed when the customer views that offer inside the window. The query
compares purchases and spend inside the windows of viewed and unviewed
receipts, per offer.

Receipts never meet purchases one by one. Purchases are first reduced to one
row per (customer, hour). Each receipt then asks two questions: how much the
customer had bought before t, and how much by t + 24 d. The questions become
rows in the customer's time line, and one running sum answers both. A
customer therefore costs one row per distinct hour, however many purchases it
holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offerlake.functions import parsing as P
from offerlake.functions.measures import COMPLETED, HOURS_PER_DAY, RECEIVED, VIEWED, money, share
from offerlake.operators.cleaning import sql_double, with_clean_tables
from offerlake.operators.pairing import offer_steps
from offerlake.plans.offers import catalog_offers

INFORMATIONAL = "INFORMATIONAL"


def informational_offers(clean_catalog: DataFrame) -> DataFrame:
    """offer_id and duration of catalog offers whose type is informational and that have a duration."""
    return (
        catalog_offers(clean_catalog)
        .where((F.col("offer_type") == INFORMATIONAL) & F.col("duration").isNotNull())
        .select("offer_id", "duration")
    )


def viewed_receipts(clean_events: DataFrame, clean_catalog: DataFrame) -> DataFrame:
    """Per (customer_id, offer_id, t) of an informational receipt: nr receipts, window end, viewed flag."""
    timed = (
        clean_events.where(
            F.col("customer_id").isNotNull() & F.col("offer_id").isNotNull() & F.col("event").isin(RECEIVED, VIEWED)
        )
        .select("customer_id", "offer_id", "event", P.read_time("time").alias("t"))
        .where(F.col("t").isNotNull())
        .join(informational_offers(clean_catalog), "offer_id")
        .groupBy("customer_id", "offer_id", "t", "duration")
        .agg(
            F.count_if(F.col("event") == RECEIVED).alias("nr"),
            F.count_if(F.col("event") == VIEWED).alias("nv"),
        )
    )
    later = (
        Window.partitionBy("customer_id", "offer_id")
        .orderBy(F.col("t").desc())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    next_view = F.min(F.when(F.col("nv") > 0, F.col("t"))).over(later)
    until = F.col("t") + F.lit(float(HOURS_PER_DAY)) * F.col("duration")
    return (
        timed.withColumn("until", until)
        .withColumn("viewed", F.coalesce(next_view <= F.col("until"), F.lit(False)))
        .where(F.col("nr") > 0)
        .select("customer_id", "offer_id", "t", "until", "nr", "viewed")
    )


def purchase_steps(clean_events: DataFrame) -> DataFrame:
    """Purchases per (customer_id, hour): count n and spend (amounts rounded to cents)."""
    return (
        clean_events.where(F.col("customer_id").isNotNull() & F.col("amount").isNotNull())
        .select("customer_id", P.read_time("time").alias("s"), money("amount").alias("amount"))
        .where(F.col("s").isNotNull())
        .groupBy("customer_id", "s")
        .agg(F.count("*").alias("n"), F.sum("amount").alias("spend"))
    )


def spend_in_windows(windows: DataFrame, purchases: DataFrame, flag: str) -> DataFrame:
    """Per window (customer_id, offer_id, t, until, nr, flag): purchases `bought` and `spent` in [t, until].

    Both ends of each window become question rows in the customer's time line
    of purchase steps; one running sum answers them, and the difference of the
    two answers is what the customer bought inside the window.
    """
    line_rows = purchases.select(
        "customer_id",
        "s",
        F.lit(1).alias("kind"),
        "n",
        "spend",
        F.lit(None).cast("string").alias("offer_id"),
        F.lit(None).cast("double").alias("t"),
        F.lit(None).cast("bigint").alias("nr"),
        F.lit(None).cast("boolean").alias(flag),
    )
    # kind 0 sits before the purchases of its hour (bought before t), kind 2 after them (bought by the window end).
    questions = windows.select(
        "customer_id",
        "offer_id",
        "t",
        "nr",
        flag,
        F.explode(
            F.array(
                F.struct(F.col("t").alias("s"), F.lit(0).alias("kind")),
                F.struct(F.col("until").alias("s"), F.lit(2).alias("kind")),
            )
        ).alias("q"),
    ).select(
        "customer_id",
        F.col("q.s").alias("s"),
        F.col("q.kind").alias("kind"),
        F.lit(0).cast("bigint").alias("n"),
        F.lit(None).cast("decimal(28,2)").alias("spend"),
        "offer_id",
        "t",
        "nr",
        flag,
    )
    line = Window.partitionBy("customer_id").orderBy("s", "kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    answered = (
        line_rows.unionByName(questions)
        .withColumn("_bought", F.sum("n").over(line))
        .withColumn("_spent", F.coalesce(F.sum("spend").over(line), F.lit(0).cast("decimal(28,2)")))
        .where(F.col("kind") != 1)
    )
    sign = F.when(F.col("kind") == 2, F.lit(1)).otherwise(F.lit(-1))
    return answered.groupBy("customer_id", "offer_id", "t", "nr", flag).agg(
        F.sum(sign * F.col("_bought")).alias("bought"),
        F.sum(sign * F.col("_spent")).alias("spent"),
    )


def informational_offer_uplift(clean_events: DataFrame, clean_catalog: DataFrame) -> DataFrame:
    """Per informational offer and viewed flag: receipts, purchases and spend in the validity windows."""
    per_receipt = spend_in_windows(viewed_receipts(clean_events, clean_catalog), purchase_steps(clean_events), "viewed")
    return (
        per_receipt.groupBy("offer_id", "viewed")
        .agg(
            F.sum("nr").cast("bigint").alias("receipts"),
            F.sum(F.col("nr") * F.col("bought")).cast("bigint").alias("purchases"),
            F.sum(F.col("nr") * F.col("spent")).cast("decimal(18,2)").alias("spend"),
        )
        .withColumn("spend_per_receipt", (F.col("spend").cast("double") / F.col("receipts").cast("double")))
    )


def completed_receipts(clean_events: DataFrame, clean_catalog: DataFrame) -> DataFrame:
    """Per (customer_id, offer_id, t) of a receipt of an offer with a duration: nr, window end, completed flag.

    completed is true when the customer completes that offer within the
    validity window [t, t + 24 d], found as in completion_within_duration.
    """
    durations = catalog_offers(clean_catalog).where(F.col("duration").isNotNull()).select("offer_id", "duration")
    steps = offer_steps(clean_events).join(durations, "offer_id")
    later = (
        Window.partitionBy("customer_id", "offer_id")
        .orderBy(F.col("t").desc())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    next_completion = F.min(F.when(F.col("nc") > 0, F.col("t"))).over(later)
    until = F.col("t") + F.lit(float(HOURS_PER_DAY)) * F.col("duration")
    return (
        steps.withColumn("until", until)
        .withColumn("completed", F.coalesce(next_completion <= F.col("until"), F.lit(False)))
        .where(F.col("nr") > 0)
        .select("customer_id", "offer_id", "t", "until", "nr", "completed")
    )


def reward_cost_per_completion(clean_events: DataFrame, clean_catalog: DataFrame) -> DataFrame:
    """Per catalog offer: rewards paid against completions and against the spend they went with.

    completions and rewards_paid count the offer's completion rows and their
    rewards. completed_receipts are receipts completed within the validity
    window, and window_spend is what those customers bought inside those
    windows, so spend_per_reward_paid weighs an offer's generosity against the
    spend around it.
    """
    paid = (
        clean_events.where((F.col("event") == COMPLETED) & F.col("offer_id").isNotNull())
        .groupBy("offer_id")
        .agg(F.count("*").alias("completions"), F.coalesce(F.sum("reward"), F.lit(0)).cast("bigint").alias("rewards_paid"))
    )
    per_receipt = spend_in_windows(
        completed_receipts(clean_events, clean_catalog), purchase_steps(clean_events), "completed"
    )
    windows = per_receipt.groupBy("offer_id").agg(
        F.sum("nr").cast("bigint").alias("receipts"),
        F.sum(F.when(F.col("completed"), F.col("nr")).otherwise(0)).cast("bigint").alias("completed_receipts"),
        F.coalesce(F.sum(F.when(F.col("completed"), F.col("nr") * F.col("spent"))), F.lit(0))
        .cast("decimal(18,2)")
        .alias("window_spend"),
    )
    offers = catalog_offers(clean_catalog).select("offer_id", "offer_type")
    return (
        offers.join(paid, "offer_id", "left")
        .join(windows, "offer_id", "left")
        .select(
            "offer_id",
            "offer_type",
            F.coalesce("completions", F.lit(0)).cast("bigint").alias("completions"),
            F.coalesce("rewards_paid", F.lit(0)).cast("bigint").alias("rewards_paid"),
            F.coalesce("receipts", F.lit(0)).cast("bigint").alias("receipts"),
            F.coalesce("completed_receipts", F.lit(0)).cast("bigint").alias("completed_receipts"),
            F.coalesce("window_spend", F.lit(0).cast("decimal(18,2)")).alias("window_spend"),
        )
        .select(
            "offer_id",
            "offer_type",
            "completions",
            "rewards_paid",
            share("rewards_paid", "completions").alias("reward_per_completion"),
            "receipts",
            "completed_receipts",
            "window_spend",
            share("window_spend", "rewards_paid").alias("spend_per_reward_paid"),
        )
    )


# DuckDB statement of the query above, each receipt checked against purchases one by one.
INFORMATIONAL_OFFER_UPLIFT_SQL = with_clean_tables(f"""
, info AS (
  SELECT offer_id, max(duration) AS d FROM clean_offer_catalog GROUP BY offer_id
  HAVING min(offer_type) = 'INFORMATIONAL' AND max(duration) IS NOT NULL
),
timed AS (
  SELECT customer_id, offer_id, event, {sql_double('time')} AS t FROM clean_offer_events
  WHERE customer_id IS NOT NULL AND offer_id IS NOT NULL AND {sql_double('time')} IS NOT NULL
),
rec AS (
  SELECT r.customer_id, r.offer_id, r.t, i.d, count(*) AS nr,
         EXISTS (SELECT 1 FROM timed v WHERE v.event = 'offer viewed' AND v.customer_id = r.customer_id
                 AND v.offer_id = r.offer_id AND v.t >= r.t AND v.t <= r.t + 24 * i.d) AS viewed
  FROM timed r JOIN info i USING (offer_id) WHERE r.event = 'offer received'
  GROUP BY r.customer_id, r.offer_id, r.t, i.d
),
buy AS (
  SELECT customer_id, {sql_double('time')} AS t, TRY_CAST(amount AS DECIMAL(18,2)) AS amount FROM clean_offer_events
  WHERE customer_id IS NOT NULL AND amount IS NOT NULL AND {sql_double('time')} IS NOT NULL
),
per_receipt AS (
  SELECT r.offer_id, r.viewed, r.nr,
         (SELECT count(*) FROM buy b WHERE b.customer_id = r.customer_id AND b.t >= r.t AND b.t <= r.t + 24 * r.d) AS bought,
         (SELECT coalesce(sum(b.amount), 0) FROM buy b
          WHERE b.customer_id = r.customer_id AND b.t >= r.t AND b.t <= r.t + 24 * r.d) AS spent
  FROM rec r
)
SELECT offer_id, viewed, CAST(sum(nr) AS BIGINT) AS receipts, CAST(sum(nr * bought) AS BIGINT) AS purchases,
       CAST(sum(nr * spent) AS DECIMAL(18,2)) AS spend,
       CAST(sum(nr * spent) AS DOUBLE) / sum(nr) AS spend_per_receipt
FROM per_receipt GROUP BY offer_id, viewed
""")

# DuckDB statement of reward_cost_per_completion, each receipt checked against
# completions and purchases one by one.
REWARD_COST_PER_COMPLETION_SQL = with_clean_tables(f"""
, offers AS (SELECT offer_id, min(offer_type) AS offer_type, max(duration) AS d FROM clean_offer_catalog GROUP BY offer_id),
timed AS (
  SELECT customer_id, offer_id, event, {sql_double('time')} AS t FROM clean_offer_events
  WHERE customer_id IS NOT NULL AND offer_id IS NOT NULL AND {sql_double('time')} IS NOT NULL
),
rec AS (
  SELECT r.customer_id, r.offer_id, r.t, o.d, count(*) AS nr,
         EXISTS (SELECT 1 FROM timed c WHERE c.event = 'offer completed' AND c.customer_id = r.customer_id
                 AND c.offer_id = r.offer_id AND c.t >= r.t AND c.t <= r.t + 24 * o.d) AS completed
  FROM timed r JOIN offers o USING (offer_id) WHERE r.event = 'offer received' AND o.d IS NOT NULL
  GROUP BY r.customer_id, r.offer_id, r.t, o.d
),
buy AS (
  SELECT customer_id, {sql_double('time')} AS t, TRY_CAST(amount AS DECIMAL(18,2)) AS amount FROM clean_offer_events
  WHERE customer_id IS NOT NULL AND amount IS NOT NULL AND {sql_double('time')} IS NOT NULL
),
windows AS (
  SELECT offer_id, sum(nr) AS receipts, sum(nr) FILTER (WHERE completed) AS completed_receipts,
         sum(nr * (SELECT coalesce(sum(b.amount), 0) FROM buy b WHERE b.customer_id = r.customer_id
                   AND b.t >= r.t AND b.t <= r.t + 24 * r.d)) FILTER (WHERE completed) AS window_spend
  FROM rec r GROUP BY offer_id
),
paid AS (
  SELECT offer_id, count(*) AS completions, coalesce(sum(reward), 0) AS rewards_paid
  FROM clean_offer_events WHERE event = 'offer completed' AND offer_id IS NOT NULL GROUP BY offer_id
)
SELECT o.offer_id, o.offer_type, CAST(coalesce(p.completions, 0) AS BIGINT) AS completions,
       CAST(coalesce(p.rewards_paid, 0) AS BIGINT) AS rewards_paid,
       CAST(coalesce(p.rewards_paid, 0) AS DOUBLE) / nullif(coalesce(p.completions, 0), 0) AS reward_per_completion,
       CAST(coalesce(w.receipts, 0) AS BIGINT) AS receipts,
       CAST(coalesce(w.completed_receipts, 0) AS BIGINT) AS completed_receipts,
       CAST(coalesce(w.window_spend, 0) AS DECIMAL(18,2)) AS window_spend,
       CAST(coalesce(w.window_spend, 0) AS DOUBLE) / nullif(coalesce(p.rewards_paid, 0), 0) AS spend_per_reward_paid
FROM offers o LEFT JOIN paid p USING (offer_id) LEFT JOIN windows w USING (offer_id)
""")
