"""Segments and the propensity model checked by their defining properties."""

import os

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from offerlake import jobs
from offerlake.plans import propensity, segments
from tests.oracle import duckdb_rows, normalize


def _root(scale):
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_segments_are_a_kmeans_fixed_point(spark, scale):
    root = _root(scale)
    members = jobs.clean_members(spark, root)
    events = jobs.clean_offer_events(spark, root)
    names = list(segments.FEATURES)
    got = jobs.customer_kmeans_segments(spark, root)
    points = segments.standardize(segments.segment_features(members, events), names)
    usable = members.where(F.col("age").isNotNull() & F.col("income").isNotNull() & ~F.isnan("income"))
    assert got.count() == usable.count() == got.select("customer_id").distinct().count()
    joined = points.join(got, "customer_id").persist()
    centroids = joined.groupBy("segment").agg(*[F.avg(n).alias(n) for n in names]).collect()
    assert sorted(r["segment"] for r in centroids) == list(range(segments.SEGMENTS))
    distances = [
        sum((F.col(n) - F.lit(r[n])) * (F.col(n) - F.lit(r[n])) for n in names).alias(f"d{r['segment']}")
        for r in centroids
    ]
    rows = joined.select("segment", *distances).collect()
    for row in rows:
        own = row[f"d{row['segment']}"]
        best = min(row[f"d{k}"] for k in range(segments.SEGMENTS))
        assert own <= best * (1 + 1e-6) + 1e-12


def test_each_step_of_the_segments_reads_the_points_once(spark, monkeypatch):
    points = spark.range(200).select((F.col("id") * F.col("id")).cast("double").alias("x")).persist()
    means, steps = segments._means, []
    monkeypatch.setattr(segments, "_means", lambda *args: steps.append(args) or means(*args))
    spark.sparkContext.setJobGroup("segment-steps", "steps towards the segments")
    segments.lloyd(points, ["x"], [[0.0], [1.0], [4.0]])
    jobs_run = spark.sparkContext.statusTracker().getJobIdsForGroup("segment-steps")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(jobs_run) == len(steps) > 5


def test_propensity_labels_and_accuracy(spark):
    root = _root("sf0.01")
    got = jobs.completion_propensity(spark, root).persist()
    _, want = duckdb_rows(root, propensity.TEST_SLICE_LABELS_SQL)
    keys = got.select("customer_id", "offer_id", "received_time", "label").collect()
    assert normalize(keys) == normalize(want)
    assert got.where((F.col("probability") < 0) | (F.col("probability") > 1) | F.col("probability").isNull()).count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="y").evaluate(
        got.withColumn("y", F.col("label").cast("double"))
    )
    assert auc >= 0.65


def test_features_ignore_events(spark):
    root = _root("odd")
    used = set(propensity.FEATURES)
    member_cols = set(propensity.member_features(jobs.clean_members(spark, root)).columns)
    offer_cols = set(propensity.offer_features(jobs.clean_offer_catalog(spark, root)).columns)
    assert used <= (member_cols | offer_cols) - {"customer_id", "offer_id"}


def test_the_chosen_offers_are_completed_more_often(spark):
    root = _root("sf0.1")
    members = jobs.clean_members(spark, root)
    chosen = jobs.next_best_offer(spark, root).persist()
    assert chosen.count() == chosen.select("customer_id").distinct().count() == members.count()
    assert chosen.where("not probability between 0 and 1").count() == 0
    held_out = propensity.examples(members, jobs.clean_offer_events(spark, root), jobs.clean_offer_catalog(spark, root))
    held_out = held_out.where(propensity.in_test_slice()).withColumn("hit", F.col("label").cast("double")).persist()
    hits = held_out.join(chosen, ["customer_id", "offer_id"]).agg(F.count("*"), F.avg("hit")).first()
    assert hits[0] >= 1000
    assert hits[1] >= 1.2 * held_out.agg(F.avg("hit")).first()[0]


def test_without_receipts_every_chance_is_zero(spark):
    root = _root("odd")
    events = jobs.clean_offer_events(spark, root).where("event = 'transaction'")
    members = jobs.clean_members(spark, root)
    rows = propensity.next_best_offer(members, events, jobs.clean_offer_catalog(spark, root)).collect()
    assert len(rows) == members.count()
    assert {r["probability"] for r in rows} == {0.0} and len({r["offer_id"] for r in rows}) == 1
