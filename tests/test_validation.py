"""Landing validation keeps every row: accepted plus rejected equals the input."""

from hypothesis import given, settings
from hypothesis import strategies as st

from offerlake.operators import quality

# Made-up event rows with blank, white-space and missing required values.
values = st.sampled_from(["c1", "offer received", "5", "", " ", "\t", None])
rows = st.lists(st.tuples(values, values, values, values), max_size=25)


@settings(max_examples=20, deadline=None)
@given(rows)
def test_split_loses_no_row_and_names_every_missing_column(spark, data):
    df = spark.createDataFrame(data, "customer_id string, event string, value string, time string")
    required = ("customer_id", "event", "time")
    accepted, rejected = quality.split_by_required(df, required)
    assert accepted.count() + rejected.count() == len(data)
    want = sorted(
        sorted(f"missing {c}" for c, v in zip(("customer_id", "event", "value", "time"), row) if c in required and (v is None or not v.strip()))
        for row in data
    )
    got = sorted(sorted(r["reasons"]) for r in rejected.collect())
    assert got == [w for w in want if w]
