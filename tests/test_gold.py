import os

import pytest

from offerlake import jobs
from offerlake.operators import cleaning
from offerlake.plans import gold
from offerlake.sources import schemas
from tests.oracle import assert_same

CASES = [
    ("clean_members", cleaning.CLEAN_MEMBERS_SQL),
    ("clean_offer_events", cleaning.CLEAN_OFFER_EVENTS_SQL),
    ("clean_offer_catalog", cleaning.CLEAN_OFFER_CATALOG_SQL),
    ("channel_effectiveness", gold.CHANNEL_EFFECTIVENESS_SQL),
    ("age_analysis", gold.AGE_ANALYSIS_SQL),
    ("avg_time_to_complete", gold.AVG_TIME_TO_COMPLETE_SQL),
    ("avg_time_to_complete_latest", gold.AVG_TIME_TO_COMPLETE_LATEST_SQL),
    ("offer_coverage", gold.OFFER_COVERAGE_SQL),
    ("offer_coverage_notebook", gold.OFFER_COVERAGE_NOTEBOOK_SQL),
    ("completed_offer_ids", gold.COMPLETED_OFFER_IDS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, name, sql, scale):
    root = f"{os.environ['TEST_DATA_DIR']}/{scale}"
    assert_same(getattr(jobs, name)(spark, root), root, sql)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_gold_orders(spark, scale):
    root = f"{os.environ['TEST_DATA_DIR']}/{scale}"
    assert_same(jobs.channel_effectiveness(spark, root), root, gold.CHANNEL_EFFECTIVENESS_SQL, ordered=True)
    assert_same(jobs.age_analysis(spark, root), root, gold.AGE_ANALYSIS_SQL, ordered=True)
    bands = [r["age_group"] for r in jobs.age_analysis(spark, root).collect()]
    assert bands[-1] == "Under 20" or "Under 20" not in bands


def test_history_holds_one_customer_and_offer_in_time_order(spark):
    #: Events made up for the test, with another customer and offer, equal hours and an unreadable time.
    rows = [
        ("a", "offer completed", "30", "o", None, 5),
        ("a", "offer viewed", "6", "o", None, None),
        ("a", "offer received", "6", "o", None, None),
        ("a", "offer received", "soon", "o", None, None),
        ("a", "offer received", "0", "p", None, None),
        ("b", "offer received", "0", "o", None, None),
    ]
    events = spark.createDataFrame(rows, schemas.CLEAN_OFFER_EVENTS)
    got = gold.customer_offer_history(events, "a", "o").collect()
    assert [r["event"] for r in got if r["time"] != "soon"] == ["offer received", "offer viewed", "offer completed"]
    assert sorted(tuple(r[c] for c in events.columns) for r in got if r["reward"]) == [rows[0]]
    assert len(got) == 4
    assert gold.customer_offer_history(events, "a", None).count() == 0
