"""Offer completion propensity: will a received offer be completed in time?

Examples are the distinct receipts (customer_id, offer_id, received_time) of
cleaned events whose offer has a validity period and whose customer is a valid
member. A receipt is a positive example when the customer completes that offer
within [t, t + 24 x duration]; as in completion_within_duration, the earliest
completion at or after each receipt time comes from a running minimum over the
per-time steps of each (customer, offer), so no receipt meets completions one
by one.

Features come only from the member record (age, income, gender, days of
membership at the start of the study window) and the offer catalog (type,
difficulty, reward, duration and one flag per channel), never from events.
A gradient-boosted tree classifier from Spark MLlib is trained on customers
outside a fixed slice of the id space and scores the customers inside it.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offerlake.functions.measures import HOURS_PER_DAY, STUDY_START
from offerlake.operators.cleaning import with_clean_tables
from offerlake.operators.pairing import offer_steps
from offerlake.plans.gold import TIMED_EVENTS_SQL
from offerlake.plans.offers import catalog_offers
from offerlake.sources import lake

CHANNELS = ("web", "email", "mobile", "social")
OFFER_TYPES = ("BOGO", "DISCOUNT", "INFORMATIONAL")
# Customers whose id starts with two hex digits below this value form the scored (test) slice.
TEST_PREFIX_BELOW = 52
SEED = 11

FEATURES = (
    "age",
    "income",
    "is_female",
    "is_male",
    "membership_days",
    *[f"type_{t.lower()}" for t in OFFER_TYPES],
    "difficulty",
    "reward",
    "duration",
    *[f"on_{c}" for c in CHANNELS],
)


def labelled_receipts(clean_events: DataFrame, clean_catalog: DataFrame) -> DataFrame:
    """customer_id, offer_id, received_time and label (completed within the validity period)."""
    durations = catalog_offers(clean_catalog).where(F.col("duration").isNotNull()).select("offer_id", "duration")
    steps = offer_steps(clean_events).join(durations, "offer_id")
    later = (
        Window.partitionBy("customer_id", "offer_id")
        .orderBy(F.col("t").desc())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    next_completion = F.min(F.when(F.col("nc") > 0, F.col("t"))).over(later)
    in_time = next_completion <= F.col("t") + F.lit(float(HOURS_PER_DAY)) * F.col("duration")
    return (
        steps.withColumn("label", F.coalesce(in_time, F.lit(False)))
        .where(F.col("nr") > 0)
        .select("customer_id", "offer_id", F.col("t").alias("received_time"), "label")
    )


def _known(c: F.Column, missing: float = -1.0) -> F.Column:
    """A double feature with null and NaN replaced by a value outside its range."""
    c = c.cast("double")
    return F.when(c.isNull() | F.isnan(c), F.lit(missing)).otherwise(c)


def member_features(clean_members: DataFrame) -> DataFrame:
    """Per member: age, income, gender flags and days of membership at the start of the study window."""
    start = F.to_date(F.lit(STUDY_START[:10]))
    return clean_members.select(
        "customer_id",
        _known(F.col("age")).alias("age"),
        _known(F.col("income")).alias("income"),
        F.coalesce((F.col("gender") == "F").cast("double"), F.lit(0.0)).alias("is_female"),
        F.coalesce((F.col("gender") == "M").cast("double"), F.lit(0.0)).alias("is_male"),
        _known(F.datediff(start, F.col("became_member_on")), -1e6).alias("membership_days"),
    )


def offer_features(clean_catalog: DataFrame) -> DataFrame:
    """One row per offer: type flags, difficulty, reward, duration and channel flags.

    Where rows of one offer differ, the smallest type and the largest numbers count.
    """
    offers = clean_catalog.groupBy("offer_id").agg(
        F.min("offer_type").alias("offer_type"),
        F.max("difficulty").cast("double").alias("difficulty"),
        F.max("reward").cast("double").alias("reward"),
        F.max("duration").cast("double").alias("duration"),
        *[F.max((F.col("channel") == c).cast("double")).alias(f"on_{c}") for c in CHANNELS],
    )
    return offers.select(
        "offer_id",
        *[(F.col("offer_type") == t).cast("double").alias(f"type_{t.lower()}") for t in OFFER_TYPES],
        *[_known(F.col(n)).alias(n) for n in ("difficulty", "reward", "duration")],
        *[F.coalesce(F.col(f"on_{c}"), F.lit(0.0)).alias(f"on_{c}") for c in CHANNELS],
    )


def in_test_slice(customer_id: str = "customer_id") -> F.Column:
    """True for ids whose first two characters, read as hex, are in the test range; other ids train."""
    digits = F.regexp_extract(F.col(customer_id), "^[0-9a-fA-F]{2}", 0)
    prefix = F.when(digits != "", F.conv(digits, 16, 10).try_cast("int"))
    return F.coalesce(prefix < F.lit(TEST_PREFIX_BELOW), F.lit(False))


def examples(clean_members: DataFrame, clean_events: DataFrame, clean_catalog: DataFrame) -> DataFrame:
    """Labelled receipts of valid members with their member and offer features."""
    receipts = labelled_receipts(clean_events, clean_catalog)
    return (
        receipts.join(member_features(clean_members), "customer_id")
        .join(offer_features(clean_catalog), "offer_id")
        .select("customer_id", "offer_id", "received_time", "label", *FEATURES)
    )


def fitted_model(train: DataFrame, seed: int) -> PipelineModel:
    """Gradient-boosted trees fitted to labelled receipts with their features."""
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features", handleInvalid="keep")
    model = GBTClassifier(
        featuresCol="features", labelCol="target", maxIter=20, maxDepth=5, stepSize=0.1, seed=seed
    )
    return Pipeline(stages=[assembler, model]).fit(train.withColumn("target", F.col("label").cast("double")))


def completion_propensity(
    clean_members: DataFrame, clean_events: DataFrame, clean_catalog: DataFrame, seed: int = SEED
) -> DataFrame:
    """Test-slice receipts with label and the predicted probability of completion in time."""
    data = lake.checkpointed(examples(clean_members, clean_events, clean_catalog))
    scored = fitted_model(data.where(~in_test_slice()), seed).transform(data.where(in_test_slice()))
    return scored.select(
        "customer_id",
        "offer_id",
        "received_time",
        "label",
        vector_to_array("probability")[1].alias("probability"),
    )


def next_best_offer(
    clean_members: DataFrame, clean_events: DataFrame, clean_catalog: DataFrame, seed: int = SEED
) -> DataFrame:
    """Per valid member the offer that they are most likely to complete in time, with its probability.

    Every member is scored against every catalog offer with a duration; the offers, a short
    catalog, are part of the plan. The model learns from customers outside the test slice only, so
    the choice can be judged on the receipts of the others. Equal probabilities go to the smaller
    offer_id. Without receipts to learn from, every probability is 0.
    """
    train = lake.checkpointed(examples(clean_members, clean_events, clean_catalog).where(~in_test_slice()))
    durations = catalog_offers(clean_catalog).where(F.col("duration").isNotNull()).select("offer_id")
    offers = offer_features(clean_catalog).join(durations, "offer_id").orderBy("offer_id")
    choices = F.array(*[F.struct(*[F.lit(v).alias(c) for c, v in row.asDict().items()]) for row in offers.collect()])
    pairs = member_features(clean_members).withColumn("offer", F.explode(choices)).select("*", "offer.*")
    if train.isEmpty():
        scored = pairs.withColumn("chance", F.lit(0.0))
    else:
        scored = fitted_model(train, seed).transform(pairs).withColumn("chance", vector_to_array("probability")[1])
    best = scored.groupBy("customer_id").agg(F.min(F.struct((-F.col("chance")).alias("c"), "offer_id")).alias("best"))
    return best.select("customer_id", "best.offer_id", F.abs("best.c").alias("probability"))


# DuckDB statement of the test-slice examples and their labels, each receipt
# checked against completions one by one, used to test the plan above.
_HEX = "'0123456789abcdef'"
TEST_SLICE_LABELS_SQL = with_clean_tables(f"""
, timed AS ({TIMED_EVENTS_SQL}),
durations AS (SELECT offer_id, max(duration) AS d FROM clean_offer_catalog GROUP BY offer_id HAVING max(duration) IS NOT NULL),
receipts AS (SELECT DISTINCT customer_id, offer_id, t FROM timed WHERE event = 'offer received')
SELECT r.customer_id, r.offer_id, r.t AS received_time,
       EXISTS (SELECT 1 FROM timed c
               WHERE c.event = 'offer completed' AND c.customer_id = r.customer_id AND c.offer_id = r.offer_id
                 AND c.t >= r.t AND c.t <= r.t + 24 * d.d) AS label
FROM receipts r JOIN durations d USING (offer_id) JOIN clean_members m USING (customer_id)
WHERE (strpos({_HEX}, lower(substr(r.customer_id, 1, 1))) - 1) * 16
      + strpos({_HEX}, lower(substr(r.customer_id, 2, 1))) - 1 < {TEST_PREFIX_BELOW}
""")
