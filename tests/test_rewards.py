"""Reward audit and merged event feeds."""

import os

import pytest

from offerlake import jobs
from offerlake.operators import cleaning
from offerlake.plans import pipeline, rewards
from offerlake.sources import schemas
from tests.oracle import assert_same


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_reward_audit_equals_checking_each_completion(spark, scale):
    root = f"{os.environ['TEST_DATA_DIR']}/{scale}"
    assert_same(jobs.reward_eligibility_audit(spark, root), root, rewards.REWARD_ELIGIBILITY_AUDIT_SQL)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_merged_feeds_equal_the_statement_and_merge_again_without_change(spark, scale, tmp_path):
    root = f"{os.environ['TEST_DATA_DIR']}/{scale}"
    merged = jobs.merge_event_feeds(spark, root, str(tmp_path))
    assert_same(merged, root, pipeline.MERGE_EVENT_FEEDS_SQL)
    before = merged.count()
    assert pipeline.merge_event_feeds(spark, str(tmp_path)).count() == before


def test_reward_terms_on_known_completions(spark):
    """Made-up offer: spend 10 within one day for a reward of 5."""
    terms = spark.createDataFrame([("o", "web", "BOGO", 10, 5, 1, "")], schemas.CLEAN_OFFER_CATALOG)
    rows = []
    for who, bought, done, paid in [("right", 10, 24, 5), ("poor", 9, 24, 5), ("late", 10, 25, 5), ("odd", 10, 3, 4)]:
        rows += [
            (who, "offer received", "{'offer id': 'o'}", "0"),
            (who, "transaction", f"{{'amount': {bought}}}", "2"),
            (who, "transaction", f"{{'amount': {bought}}}", "2.0"),
            (who, "offer completed", f"{{'offer_id': 'o', 'reward': {paid}}}", str(done)),
        ]
    events = spark.createDataFrame(rows, schemas.EVENT_RECORDS)
    audit = rewards.reward_eligibility_audit(events, cleaning.clean_offer_events(events), terms)
    flags = {r["customer_id"]: (r["no_valid_receipt"], r["underspent"], r["wrong_reward"]) for r in audit.collect()}
    assert flags == {"poor": (False, True, False), "late": (True, False, False), "odd": (False, False, True)}
