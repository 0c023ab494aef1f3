"""Lapsing customers: labels, quality on real weeks, and no look into the coming week."""

import os

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from offerlake import jobs
from offerlake.functions import parsing as P
from offerlake.plans import lapse
from tests.oracle import assert_same


def test_labels_ranking_and_level(spark):
    root = f"{os.environ['TEST_DATA_DIR']}/sf0.01"
    got = jobs.lapsing_customers(spark, root).persist()
    assert_same(got.drop("probability"), root, lapse.LAPSED_SQL)
    scored = got.withColumn("y", F.col("lapsed").cast("double"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="y").evaluate(scored)
    share, mean = scored.agg(F.avg("y"), F.avg("probability")).first()
    print(f"area under the curve {auc:.3f}, lapsed {share:.3f}, predicted {mean:.3f}")
    assert auc >= 0.65
    assert abs(share - mean) < 0.1


def test_later_and_undated_events_change_no_probability(spark):
    root = f"{os.environ['TEST_DATA_DIR']}/odd"
    members, events = jobs.clean_members(spark, root), jobs.clean_offer_events(spark, root)
    known = events.where(P.read_time("time") < lapse.COMING_WEEK)
    everything = lapse.lapsing_customers(members, events).select("customer_id", "probability")
    without = {r[0]: r[2] for r in lapse.lapsing_customers(members, known).collect()}
    rows = everything.collect()
    assert len(rows) == len(without) == members.count()
    assert all(abs(p - without[c]) <= 1e-6 for c, p in rows)


def test_no_members_and_no_events(spark):
    root = f"{os.environ['TEST_DATA_DIR']}/odd"
    members, events = jobs.clean_members(spark, root), jobs.clean_offer_events(spark, root)
    assert lapse.lapsing_customers(members.limit(0), events).collect() == []
    quiet = lapse.lapsing_customers(members, events.limit(0)).collect()
    assert all(r["lapsed"] and r["probability"] == 1.0 for r in quiet) and quiet
