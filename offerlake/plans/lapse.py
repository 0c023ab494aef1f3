"""Which customers will buy nothing in the coming week, for a win-back mailing.

The model looks at what each customer did in the weeks before a cutoff and learns whether they
bought anything in the week after it. It learns from the week that has just ended and is then
asked about the one that begins, with the same measures taken a week later. Events from the coming
week on, or without a readable time, are only used to say who did lapse.

Both cutoffs are measured in one aggregation per customer, which Spark combines before the
shuffle, so a customer with very many events is no burden.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlake.functions import parsing as P
from offerlake.functions.measures import COMPLETED, RECEIVED, VIEWED, money
from offerlake.operators.cleaning import with_clean_tables
from offerlake.plans.propensity import member_features
from offerlake.sources import lake

WEEK = 168.0
#: The coming week begins at this hour of the study window.
COMING_WEEK = 546.0

MEMBER_MEASURES = ("age", "income", "is_female", "is_male", "membership_days")
ACTIVITY = ("purchases_1", "purchases_2", "spend_2", "silence", "never_bought", "received_1", "viewed_1", "completed_2")


def activity_before(cutoff: float, suffix: str) -> list[Column]:
    """Aggregates over a customer's events (event, t, amount) in the two weeks before a cutoff.

    Counts and spend enter as logarithms. silence is the time since the last purchase, in weeks.
    """
    t, bought = F.col("t"), F.col("amount").isNotNull()

    def weeks_before(n: int) -> Column:
        return (t < cutoff) & (t >= cutoff - n * WEEK)

    spend = F.sum(F.when(bought & weeks_before(2), F.greatest(money("amount"), F.lit(0))))
    last = F.max(F.when(bought & weeks_before(2), t))
    measures = {
        "purchases_1": F.log1p(F.count_if(bought & weeks_before(1))),
        "purchases_2": F.log1p(F.count_if(bought & weeks_before(2))),
        "spend_2": F.log1p(F.coalesce(spend.cast("double"), F.lit(0.0))),
        "silence": F.coalesce((F.lit(cutoff) - last) / F.lit(WEEK), F.lit(2.0)),
        "never_bought": last.isNull().cast("double"),
        "received_1": F.log1p(F.count_if((F.col("event") == RECEIVED) & weeks_before(1))),
        "viewed_1": F.log1p(F.count_if((F.col("event") == VIEWED) & weeks_before(1))),
        "completed_2": F.log1p(F.count_if((F.col("event") == COMPLETED) & weeks_before(2))),
    }
    return [measures[name].alias(f"{name}{suffix}") for name in ACTIVITY]


def customer_weeks(clean_members: DataFrame, clean_events: DataFrame, coming_week: float) -> DataFrame:
    """Per member: measures before the past and the coming week, and whether they bought in each."""
    timed = clean_events.where(F.col("customer_id").isNotNull()).withColumn("t", P.read_time("time"))
    bought = F.col("amount").isNotNull()
    past_week = coming_week - WEEK
    activity = timed.where(F.col("t").isNotNull()).groupBy("customer_id").agg(
        *activity_before(past_week, "_past"),
        *activity_before(coming_week, "_coming"),
        F.bool_or(bought & (F.col("t") >= past_week) & (F.col("t") < coming_week)).alias("bought_past"),
        F.bool_or(bought & (F.col("t") >= coming_week)).alias("bought_coming"),
    )
    without_events = {f"{name}{s}": float({"silence": 2, "never_bought": 1}.get(name, 0)) for name in ACTIVITY for s in ("_past", "_coming")}
    joined = member_features(clean_members).join(activity, "customer_id", "left")
    return joined.fillna({**without_events, "bought_past": False, "bought_coming": False})


def _measured(customers: DataFrame, week: str) -> DataFrame:
    """The model's inputs before one of the two weeks. Members without an income count as average ones."""
    has_income = F.col("income") >= 0
    return customers.select(
        "customer_id",
        *[c for c in MEMBER_MEASURES if c != "income"],
        F.when(has_income, F.log1p("income")).otherwise(F.lit(11.0)).alias("income"),
        *[F.col(f"{name}_{week}").alias(name) for name in ACTIVITY],
        (~F.col(f"bought_{week}")).alias("lapsed"),
    )


def lapsing_customers(clean_members: DataFrame, clean_events: DataFrame, coming_week: float = COMING_WEEK) -> DataFrame:
    """Per valid member: whether they buy nothing from the coming week on, and the predicted probability of it.

    Members without events are predicted like the rest.
    """
    customers = lake.checkpointed(customer_weeks(clean_members, clean_events, coming_week))
    train = _measured(customers, "past").withColumn("target", F.col("lapsed").cast("double"))
    asked = _measured(customers, "coming")
    if train.isEmpty():
        return asked.select("customer_id", "lapsed", F.lit(0.0).alias("probability"))
    inputs = [*MEMBER_MEASURES, *ACTIVITY]
    assembler = VectorAssembler(inputCols=inputs, outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="target", regParam=0.001, maxIter=50)
    scored = Pipeline(stages=[assembler, model]).fit(train).transform(asked)
    # Sums over tasks differ in their last digits from run to run; the rounding hides that.
    return scored.select("customer_id", "lapsed", F.round(vector_to_array("probability")[1], 6).alias("probability"))


# DuckDB statement of who lapsed, used to test the labels above.
LAPSED_SQL = with_clean_tables(f"""
SELECT customer_id, NOT EXISTS (
  SELECT 1 FROM clean_offer_events e
  WHERE e.customer_id = m.customer_id AND e.amount IS NOT NULL
    AND isfinite(TRY_CAST(trim(e.time) AS DOUBLE)) AND TRY_CAST(trim(e.time) AS DOUBLE) >= {COMING_WEEK}) AS lapsed
FROM clean_members m
""")
