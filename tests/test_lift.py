"""Spend lift against trying every matched window, and on made-up customers."""

import os

import pytest

from offerlake import jobs
from offerlake.plans import lift
from offerlake.sources import schemas
from tests.oracle import assert_same


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_lift_equals_trying_every_window(spark, scale):
    root = f"{os.environ['TEST_DATA_DIR']}/{scale}"
    assert_same(jobs.spend_lift_by_offer_type(spark, root), root, lift.SPEND_LIFT_BY_OFFER_TYPE_SQL)


def test_the_nearest_free_window_matches(spark):
    #: Receipts made up for the test, as (customer, start, end).
    windows = [
        ("alone", 48.0, 72.0),  # both neighbours touch the window itself
        ("edge", 0.0, 24.0),
        ("late", 690.0, 714.0),
        ("over", 700.0, 724.0),
        ("two", 100.0, 148.0),
        ("two", 172.0, 196.0),
        ("full", 0.0, 714.0),
    ]
    df = spark.createDataFrame(windows, "customer_id string, t double, until double")
    got = {(r["customer_id"], r["t"]): r["start"] for r in lift.matched_windows(df).collect()}
    assert got == {
        ("alone", 48.0): 0.0,
        ("edge", 0.0): 48.0,
        ("late", 690.0): 642.0,
        ("over", 700.0): None,
        ("two", 100.0): 28.0,
        ("two", 172.0): 220.0,
        ("full", 0.0): None,
    }


def test_lift_of_known_spend(spark):
    terms = spark.createDataFrame([("o", "web", "BOGO", 10, 5, 1, "")], schemas.CLEAN_OFFER_CATALOG)
    events = [("a", "offer received", "48", "o", None, None)]
    events += [("a", "transaction", str(t), None, amount, None) for t, amount in ((50, 30.0), (72, 6.0), (73, 99.0), (0, 20.0), (24, 4.0))]
    row = lift.spend_lift_by_offer_type(spark.createDataFrame(events, schemas.CLEAN_OFFER_EVENTS), terms).first()
    assert (row["receipts"], row["matched_receipts"], float(row["offer_spend"]), float(row["matched_spend"])) == (1, 1, 36.0, 24.0)
    assert row["lift"] == 0.5
