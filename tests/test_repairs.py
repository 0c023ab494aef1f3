"""Hand-written cases in which rows, values or time zones are easily lost."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from offerlake import jobs
from offerlake.functions import parsing
from offerlake.operators import cleaning, members, quality
from offerlake.plans import propensity, segments, sketches
from offerlake.sources import lake, landing, schemas
from offerlake.streaming import events

#: Made-up CSV events whose payload has doubled quotes and commas.
CSV = 'customer_id,event,value,time\nc1,offer completed,"{""offer_id"": ""o1"", ""reward"": 5}",30\n'


def write(path, age_days=0):
    path.parent.mkdir(exist_ok=True)
    path.write_text(CSV.replace("c1", path.stem))
    moment = dt.datetime.now().timestamp() - age_days * 86400
    os.utime(path, (moment, moment))


def test_payloads_with_doubled_quotes_keep_their_columns(spark, tmp_path):
    write(tmp_path / "offer_events" / "c1.csv")
    (row,) = cleaning.clean_offer_events(landing.read_csv_table(spark, str(tmp_path), "offer_events")).collect()
    assert (row["customer_id"], row["offer_id"], row["reward"], float(row["time"])) == ("c1", "o1", 5, 30.0)


def test_stream_loads_old_files_and_replays_with_a_new_checkpoint(spark, tmp_path):
    write(tmp_path / "in" / "new.csv")
    stream = events.EventStream(str(tmp_path / "in"), str(tmp_path / "lake"), file_format="csv")
    stream.run(spark)
    write(tmp_path / "in" / "old.csv", age_days=30)
    stream.run(spark)
    rows = lambda: sorted(tuple(r) for r in stream.silver(spark).select("customer_id", "offer_id", "reward").collect())
    assert rows() == [("new", "o1", 5), ("old", "o1", 5)]

    class Restarted(events.EventStream):
        checkpoint_path = str(tmp_path / "new-checkpoint")

    write(tmp_path / "in" / "later.csv")
    Restarted(str(tmp_path / "in"), str(tmp_path / "lake"), files_per_batch=1, file_format="csv").run(spark)
    assert rows() == [("later", "o1", 5), ("new", "o1", 5), ("old", "o1", 5)]


@pytest.mark.parametrize(("text", "hours"), [("168.0", 168.0), (" 12 ", 12.0), ("NaN", None), ("Infinity", None), ("-inf", None)])
def test_only_finite_times_are_read(spark, text, hours):
    assert spark.createDataFrame([(text,)], "time string").select(parsing.read_time("time")).first()[0] == hours


def test_delays_and_load_stamps_do_not_depend_on_the_session_time_zone(spark):
    landed = dt.datetime(2026, 11, 2, 10, tzinfo=dt.timezone.utc)
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = spark.createDataFrame([("c", "transaction", "{}", "4", "f", landed)], schemas.OFFER_EVENTS)
        assert quality.late_event_report(rows).first()["max_delay_hours"] == 6.0
        stamped = lake.stamp(spark.range(1), "at", landed).select(F.unix_seconds("at")).first()[0]
        assert stamped == landed.timestamp()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_member_merges_take_late_parts_and_ignore_stopped_writes(spark, tmp_path):
    moment = dt.datetime(2026, 11, 2, tzinfo=dt.timezone.utc)
    delivery = lambda *ids: spark.createDataFrame(
        [(i, "20200101", "F", "40", "50000", "f", moment) for i in ids], schemas.LANDING["members"]
    )
    root = str(tmp_path / "members")
    members.merge_new_deliveries(spark, delivery("a"), root)
    (tmp_path / "members" / "current" / "1" / "_temporary").mkdir(parents=True)
    merged = members.merge_new_deliveries(spark, delivery("b"), root)
    assert sorted(r["customer_id"] for r in merged.collect()) == ["a", "b"]


def test_history_of_a_null_customer_is_empty(spark, sf0001):
    assert jobs.customer_offer_history(spark, sf0001).count() > 0
    assert jobs.customer_offer_history(spark, sf0001, None, None).count() == 0


#: Made-up payloads with the offer id, amount and reward that they state.
PAYLOADS = [
    ("{'offer_id': 'o1', 'reward': 5.9}", "o1", None, 5),
    ('{"offer id": "o2"}', "o2", None, None),
    ("{'offer_id': 5, 'offer id': 'o3', 'amount': 1.5}", "o3", 1.5, None),
    ("{'amount': 'NaN', 'reward': '5'}", None, None, None),
    ("{'amount': 2} and more", None, None, None),
    ("{'amount': 2}, {'amount': 3}", None, None, None),
    ("{'amount': None}", None, None, None),
    ("[{'amount': 2}]", None, None, None),
    (" {'amount': 2e1} ", None, 20.0, None),
    ("", None, None, None),
    (None, None, None, None),
]


def test_payload_fields_count_only_with_their_own_type(spark):
    rows = spark.createDataFrame([(str(i), "e", p[0], "0") for i, p in enumerate(PAYLOADS)], schemas.EVENT_RECORDS)
    got = {r["customer_id"]: (r["offer_id"], r["amount"], r["reward"]) for r in cleaning.parse_events(rows).collect()}
    assert got == {str(i): p[1:] for i, p in enumerate(PAYLOADS)}


def test_profile_of_an_empty_table_has_all_columns(spark):
    empty = spark.createDataFrame([], schemas.OFFER_CATALOG)
    rows = quality.column_profile({"offers": empty}).collect()
    assert {tuple(r) for r in rows} == {("offers", c, 0, 0, 0, 0, None) for c in empty.columns}


def test_only_hex_ids_are_held_out(spark):
    ids = spark.createDataFrame([("00a",), ("zz1",), ("0",), ("ffa",)], "customer_id string")
    assert [r[0] for r in ids.where(propensity.in_test_slice()).collect()] == ["00a"]


def test_quantiles_of_few_gaps_are_the_exact_order_statistics(spark):
    steps = [("c", "o", 0.0, 1, 0), *[("c", "o", float(i * i), 0, 1) for i in range(1, 41)]]
    steps = spark.createDataFrame(steps, "customer_id string, offer_id string, t double, nr long, nc long")
    assert sketches.gap_quantiles(steps) == (40, [100.0, 400.0, 900.0, 1296.0])


def test_segments_settle_from_a_poor_start(spark):
    points = spark.createDataFrame([(float(x),) for x in (0, 1, 2, 50, 51, 52, 99, 100)], "x double")
    centers = segments.lloyd(points, ["x"], [[-5.0], [-4.0], [-3.0]])
    groups = points.groupBy(segments.nearest(["x"], centers).alias("g")).agg(F.sort_array(F.collect_list("x")).alias("xs"))
    assert sorted(r["xs"] for r in groups.collect()) == [[0, 1, 2], [50, 51, 52], [99, 100]]
    few = segments.lloyd(points.limit(1), ["x"], [[0.0], [7.0]])
    assert len(few) == 2
