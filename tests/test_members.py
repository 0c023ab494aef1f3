"""Member deliveries merged one run at a time give the table of a single merge."""

import datetime as dt
import os

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from offerlake.operators import members
from offerlake.sources import landing


def _bag(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_deliveries_in_separate_runs_equal_one_merge(spark, tmp_path):
    raw = landing.read_members(spark, f"{os.environ['TEST_DATA_DIR']}/odd")
    whole = members.typed_members(members.upsert_members(None, raw))
    arrivals = sorted(r[0] for r in raw.select("landed_at").distinct().collect())
    table_root = str(tmp_path / "current")
    # Oldest half first, then everything (the first half again included), then the last delivery again.
    half = arrivals[len(arrivals) // 2]
    members.merge_new_deliveries(spark, raw.where(F.col("landed_at") <= F.lit(half)), table_root)
    members.merge_new_deliveries(spark, raw, table_root)
    again = members.merge_new_deliveries(spark, raw.where(F.col("landed_at") == F.lit(arrivals[-1])), table_root)
    assert _bag(again) == _bag(whole)


def test_a_later_delivery_replaces_attributes_even_with_nulls(spark, tmp_path):
    # Made-up deliveries of one member: the later one blanks the income.
    schema = members.RAW_SCHEMA
    first = spark.createDataFrame([("c1", "20170101", "F", "40", "50000", dt.datetime(2026, 1, 1))], schema)
    later = spark.createDataFrame([("c1", "20170101", "F", "41", " ", dt.datetime(2026, 2, 1))], schema)
    root = str(tmp_path / "current")
    members.merge_new_deliveries(spark, first, root)
    (row,) = members.merge_new_deliveries(spark, later, root).collect()
    assert row["age"] == 41 and row["income"] is None and row["valid"] is False


# Made-up deliveries: two customers, four arrival times, a few attribute values with blanks and nulls.
deliveries = st.lists(
    st.tuples(
        st.sampled_from(["c1", "c2"]),
        st.sampled_from(["20170101", "20180101", None]),
        st.sampled_from(["F", "M", " ", None]),
        st.sampled_from(["40", "41"]),
        st.sampled_from(["50000", None]),
        st.sampled_from([dt.datetime(2026, 1, d) for d in (1, 8, 15, 22)]),
    ),
    min_size=1,
    max_size=20,
)


@settings(max_examples=20, deadline=None)
@given(deliveries)
def test_member_history_versions_chain(spark, rows):
    history = members.member_history(spark.createDataFrame(rows, members.RAW_SCHEMA)).collect()
    by_customer = {}
    for r in history:
        by_customer.setdefault(r["customer_id"], []).append(r)
    assert set(by_customer) == {r[0] for r in rows}
    for versions in by_customer.values():
        versions.sort(key=lambda r: r["valid_from"])
        for before, after in zip(versions, versions[1:]):
            assert before["valid_to"] == after["valid_from"] and not before["is_current"]
            attrs = ("became_member_on", "gender", "age", "income")
            assert tuple(before[a] for a in attrs) != tuple(after[a] for a in attrs)
        assert versions[-1]["valid_to"] is None and versions[-1]["is_current"]
