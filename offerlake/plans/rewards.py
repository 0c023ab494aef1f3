"""Audit of rewards: completions that break the terms of their offer.

An offer pays its reward when a customer who received it spends its difficulty
within its duration. The audit lists completions without a receipt that was still
valid, with too little spend since that receipt, or with another reward than the
catalog states.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offerlake.functions import parsing as P
from offerlake.functions.measures import COMPLETED, HOURS_PER_DAY, RECEIVED, money
from offerlake.operators.cleaning import PARSED_OFFER_EVENTS_SQL, parse_events, sql_double, with_clean_tables

PAIR = ("customer_id", "offer_id")


def offer_terms(clean_catalog: DataFrame) -> DataFrame:
    """offer_id, difficulty, reward and duration (each the largest) of offers that state all three."""
    terms = ("difficulty", "reward", "duration")
    return clean_catalog.groupBy("offer_id").agg(*[F.max(c).alias(c) for c in terms]).dropna(subset=list(terms))


def completions_with_receipt(clean_events: DataFrame, terms: DataFrame) -> DataFrame:
    """Completions with the terms, the reward paid and received_time, the earliest receipt still valid.

    A receipt is put at the hour it expires. The first one at or after the completion is
    then the earliest valid receipt, unless it came after the completion.
    """
    steps = (
        clean_events.where(F.col("event").isin(RECEIVED, COMPLETED))
        .select(*PAIR, (F.col("event") == RECEIVED).alias("receipt"), P.read_time("time").alias("t"), "reward")
        .where(F.col("customer_id").isNotNull() & F.col("t").isNotNull())
        .groupBy(*PAIR, "receipt", "t")
        .agg(F.min("reward").alias("reward_paid"))
        .join(terms, "offer_id")
    )
    expiry = F.col("t") + F.lit(float(HOURS_PER_DAY)) * F.col("duration")
    later = (
        Window.partitionBy(*PAIR)
        .orderBy(F.col("at").desc(), F.col("receipt").desc())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    first_valid = F.min(F.when(F.col("receipt"), F.col("t"))).over(later)
    return (
        steps.withColumn("at", F.when(F.col("receipt"), expiry).otherwise(F.col("t")))
        .withColumn("first_valid", first_valid)
        .where(~F.col("receipt"))
        .select(
            *PAIR,
            F.col("t").alias("completed_time"),
            F.when(F.col("first_valid") <= F.col("t"), F.col("first_valid")).alias("received_time"),
            "reward_paid",
            "difficulty",
            "reward",
        )
    )


def hourly_spend(events: DataFrame) -> DataFrame:
    """Spend per customer and hour over raw events; repeated deliveries of a purchase count once."""
    return (
        parse_events(events)
        .select("customer_id", P.read_time("time").alias("at"), money("amount").alias("amount"))
        .dropna()
        .distinct()
        .groupBy("customer_id", "at")
        .agg(F.sum("amount").alias("spend"))
    )


def with_spend(completions: DataFrame, purchases: DataFrame) -> DataFrame:
    """completions with `spend`, the purchases from received_time to completed_time.

    Both ends become rows in the customer's time line of purchases, where one running sum
    answers them; completions never meet purchases one by one.
    """
    ends = F.array(
        F.struct(F.col("received_time").alias("at"), F.lit(0).alias("place"), F.lit(-1).alias("sign")),
        F.struct(F.col("completed_time").alias("at"), F.lit(2).alias("place"), F.lit(1).alias("sign")),
    )
    columns = completions.columns
    questions = completions.where(F.col("received_time").isNotNull()).select(F.struct(*columns).alias("asked"), F.explode(ends).alias("end"))
    line = Window.partitionBy("customer_id").orderBy("at", "place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    answered = (
        questions.select("asked.customer_id", "end.*", "asked")
        .unionByName(purchases.withColumn("place", F.lit(1)), allowMissingColumns=True)
        .withColumn("so_far", F.coalesce(F.sum("spend").over(line), F.lit(0)))
        .where(F.col("asked").isNotNull())
        .groupBy("asked")
        .agg(F.sum(F.col("sign") * F.col("so_far")).cast("decimal(18,2)").alias("spend"))
        .select("asked.*", "spend")
    )
    return answered.unionByName(completions.where(F.col("received_time").isNull()), allowMissingColumns=True)


def reward_eligibility_audit(events: DataFrame, clean_events: DataFrame, clean_catalog: DataFrame) -> DataFrame:
    """Completions that break their offer's terms, with a flag per broken term.

    Purchases come from the raw events, as cleaning keeps one purchase per customer and hour.
    """
    completions = completions_with_receipt(clean_events, offer_terms(clean_catalog))
    return (
        with_spend(completions, hourly_spend(events))
        .select(
            *PAIR,
            "completed_time",
            "received_time",
            "spend",
            "reward_paid",
            F.col("received_time").isNull().alias("no_valid_receipt"),
            F.coalesce(F.col("spend") < F.col("difficulty"), F.lit(False)).alias("underspent"),
            (~F.col("reward_paid").eqNullSafe(F.col("reward"))).alias("wrong_reward"),
        )
        .where("no_valid_receipt OR underspent OR wrong_reward")
    )


# DuckDB statement of the audit, checking each completion on its own, used to test the plan above.
_TIME = f"(CASE WHEN isfinite({sql_double('time')}) THEN {sql_double('time')} END)"

REWARD_ELIGIBILITY_AUDIT_SQL = with_clean_tables(f""",
terms AS (
  SELECT offer_id, max(difficulty) AS difficulty, max(reward) AS reward, max(duration) AS duration
  FROM clean_offer_catalog GROUP BY offer_id
  HAVING max(difficulty) IS NOT NULL AND max(reward) IS NOT NULL AND max(duration) IS NOT NULL
),
timed AS (SELECT *, {_TIME} AS t FROM clean_offer_events),
purchases AS (
  SELECT DISTINCT customer_id, {_TIME} AS t, TRY_CAST(amount AS DECIMAL(18,2)) AS amount
  FROM ({PARSED_OFFER_EVENTS_SQL}) WHERE amount IS NOT NULL
),
completions AS (
  SELECT customer_id, offer_id, t AS completed_time, min(reward) AS reward_paid
  FROM timed WHERE event = 'offer completed' AND customer_id IS NOT NULL AND t IS NOT NULL GROUP BY ALL
),
received AS (
  SELECT c.*, o.difficulty, o.reward,
         (SELECT min(r.t) FROM timed r
          WHERE r.event = 'offer received' AND r.customer_id = c.customer_id AND r.offer_id = c.offer_id
            AND r.t <= c.completed_time AND c.completed_time <= r.t + 24 * o.duration) AS received_time
  FROM completions c JOIN terms o USING (offer_id)
),
spent AS (
  SELECT *, CASE WHEN received_time IS NOT NULL THEN CAST(coalesce(
           (SELECT sum(p.amount) FROM purchases p
            WHERE p.customer_id = r.customer_id AND p.t >= r.received_time AND p.t <= r.completed_time), 0)
         AS DECIMAL(18,2)) END AS spend
  FROM received r
)
SELECT * FROM (
  SELECT customer_id, offer_id, completed_time, received_time, spend, reward_paid,
         received_time IS NULL AS no_valid_receipt, coalesce(spend < difficulty, false) AS underspent,
         reward_paid IS DISTINCT FROM reward AS wrong_reward
  FROM spent
) WHERE no_valid_receipt OR underspent OR wrong_reward
""")
