"""Lake sources and sinks, and properties the gold answers must keep."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from offerlake.operators import cleaning
from offerlake.plans import gold
from offerlake.sources import lake, landing, schemas


def _bag(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_csv_landing_binds_by_position_and_pads_short_rows(spark, tmp_path):
    # Made-up member rows: a normal one, a short one, a long one and one with a quoted comma.
    path = tmp_path / "members.csv"
    path.write_text(
        "customer_id,became_member_on,gender,age,income,source_file,landed_at\n"
        "a1,20170101,F,45,64000.0,full.csv,2026-11-01 00:00:00\n"
        "a2,20180202\n"
        "a3,20190303,M,30,50000.0,full.csv,2026-11-01 00:00:00,extra\n"
        'a4,20200404,"F",51,"72,000",full.csv,2026-11-01 00:00:00\n'
    )
    df = landing.read_csv_landing(spark, str(path), schemas.MEMBERS)
    rows = {r["customer_id"]: r for r in df.collect()}
    assert set(rows) == {"a1", "a2", "a3", "a4"}
    assert rows["a2"]["gender"] is None and rows["a2"]["landed_at"] is None
    assert rows["a3"]["landed_at"] == dt.datetime(2026, 11, 1)
    assert rows["a4"]["income"] == "72,000"


@pytest.mark.parametrize("mode", ["overwrite", "append", "error", "ignore"])
def test_save_modes(spark, tmp_path, mode):
    schema = "k string, v bigint"
    first = spark.createDataFrame([("a", 1), ("b", 2)], schema)
    second = spark.createDataFrame([("c", 3)], schema)
    path = str(tmp_path / "t")
    lake.write_table(first, path, add_timestamp=False)
    if mode == "error":
        with pytest.raises(Exception):
            lake.write_table(second, path, mode=mode, add_timestamp=False)
        expected = [("a", 1), ("b", 2)]
    else:
        lake.write_table(second, path, mode=mode, add_timestamp=False)
        expected = {
            "overwrite": [("c", 3)],
            "append": [("a", 1), ("b", 2), ("c", 3)],
            "ignore": [("a", 1), ("b", 2)],
        }[mode]
    assert _bag(spark.read.parquet(path)) == sorted(expected, key=repr)


def test_unknown_save_mode_is_refused(spark, tmp_path):
    with pytest.raises(ValueError):
        lake.write_table(spark.range(1), str(tmp_path / "t"), mode="merge")


def test_null_partition_values_read_back_as_null(spark, tmp_path):
    schema = schemas.CLEAN_OFFER_EVENTS
    # Made-up events, one with a null label (the partition column).
    rows = [("c1", "offer received", "0", "o1", None, None), ("c2", None, "5", None, 12.5, None)]
    path = str(tmp_path / "events")
    lake.write_table(spark.createDataFrame(rows, schema), path, partition_by="event", add_timestamp=False)
    back = lake.read_table(spark, path, schema)
    assert back.schema == schema
    assert _bag(back) == sorted(rows, key=repr)


def test_stamp_is_kept_when_present(spark, tmp_path):
    early = dt.datetime(2026, 1, 1)
    late = dt.datetime(2026, 6, 1)
    df = lake.stamp(spark.range(2), schemas.INGESTION_TIMESTAMP, early)
    path = str(tmp_path / "t")
    lake.write_table(df, path, run_ts=late)
    stamps = {r[0] for r in spark.read.parquet(path).select(schemas.INGESTION_TIMESTAMP).collect()}
    assert stamps == {early}


def _gold_answers(spark, root):
    events = cleaning.clean_offer_events(landing.read_offer_events(spark, root))
    members = cleaning.clean_members(landing.read_members(spark, root))
    catalog = cleaning.clean_offer_catalog(landing.read_offer_catalog(spark, root))
    return {
        "channel_effectiveness": gold.channel_effectiveness(events, catalog).collect(),
        "age_analysis": gold.age_analysis(members, events).collect(),
        "avg_time_to_complete": gold.avg_time_to_complete(events).collect(),
        "offer_coverage": gold.offer_coverage(events, catalog).collect(),
    }


@pytest.fixture(scope="module")
def odd_root():
    return f"{os.environ['TEST_DATA_DIR']}/odd"


def test_gold_is_the_same_with_ansi_on_and_off(spark, odd_root):
    before = spark.conf.get("spark.sql.ansi.enabled")
    try:
        spark.conf.set("spark.sql.ansi.enabled", "true")
        on = _gold_answers(spark, odd_root)
        spark.conf.set("spark.sql.ansi.enabled", "false")
        off = _gold_answers(spark, odd_root)
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    assert on == off


def test_duplicated_and_reshuffled_input_changes_no_gold_value(spark, odd_root):
    events = landing.read_offer_events(spark, odd_root)
    members = landing.read_members(spark, odd_root)
    catalog = landing.read_offer_catalog(spark, odd_root)
    doubled = {
        "events": cleaning.clean_offer_events(events.unionByName(events).repartition(7)),
        "members": cleaning.clean_members(members.unionByName(members).repartition(5)),
        "catalog": cleaning.clean_offer_catalog(catalog.unionByName(catalog)),
    }
    got = {
        "channel_effectiveness": gold.channel_effectiveness(doubled["events"], doubled["catalog"]).collect(),
        "age_analysis": gold.age_analysis(doubled["members"], doubled["events"]).collect(),
        "avg_time_to_complete": gold.avg_time_to_complete(doubled["events"]).collect(),
        "offer_coverage": gold.offer_coverage(doubled["events"], doubled["catalog"]).collect(),
    }
    assert got == _gold_answers(spark, odd_root)


def test_gold_plans_have_no_python_and_no_cartesian_product(spark, odd_root):
    events = cleaning.clean_offer_events(landing.read_offer_events(spark, odd_root))
    members = cleaning.clean_members(landing.read_members(spark, odd_root))
    catalog = cleaning.clean_offer_catalog(landing.read_offer_catalog(spark, odd_root))
    for df in (
        gold.channel_effectiveness(events, catalog),
        gold.age_analysis(members, events),
        gold.avg_time_to_complete(events),
    ):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "Python" not in plan and "Cartesian" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_event_scan_reads_only_needed_columns(spark, odd_root):
    events = cleaning.clean_offer_events(landing.read_offer_events(spark, odd_root))
    plan = gold.avg_time_to_complete(events)._jdf.queryExecution().executedPlan().toString()
    assert "landed_at" not in plan and "source_file" not in plan


def test_spread_only_small_scans(spark, tmp_path):
    path = str(tmp_path / "one")
    spark.range(100).coalesce(1).write.parquet(path)
    small = spark.read.parquet(path)
    cores = spark.sparkContext.defaultParallelism
    assert small.rdd.getNumPartitions() == 1
    spread = landing.spread(small)
    assert spread.rdd.getNumPartitions() == cores
    assert sorted(r[0] for r in spread.collect()) == list(range(100))
    wide = spark.range(0, 100, numPartitions=cores + 1)
    assert landing.spread(wide) is wide


def test_checkpointed_cuts_lineage(spark):
    df = spark.range(10).withColumn("y", F.col("id") * 2)
    cut = lake.checkpointed(df)
    plan = cut._jdf.queryExecution().analyzed().toString()
    assert "Range" not in plan
    assert sorted(r[1] for r in cut.collect()) == [2 * i for i in range(10)]


def test_stored_rows_are_read_back_from_parquet(spark):
    df = spark.sql("SELECT id, struct(if(id > 1, NULL, id * 0.5D) AS x) AS s, timestamp_micros(id) AS t FROM range(3)")
    stored = lake.stored(df)
    assert stored.dtypes == df.dtypes and _bag(stored) == _bag(df)
    assert all("/stored/" in f for f in stored.inputFiles()) and stored.select("id").inputFiles()
    assert lake.stored(df.where("id < 0")).count() == 0
