import os

import pytest
from pyspark.sql import functions as F

from offerlake import jobs
from offerlake.operators import cleaning
from offerlake.plans import gold, pipeline
from offerlake.sources import lake, landing


def _bag(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def refreshed(spark, tmp_path_factory):
    root = f"{os.environ['TEST_DATA_DIR']}/odd"
    lake_root = str(tmp_path_factory.mktemp("lake"))
    report = pipeline.full_refresh(spark, root, lake_root)
    return root, lake_root, report


def test_report_lists_nine_tables(spark, refreshed):
    root, _, report = refreshed
    layers = [(layer, t) for layer, t, _ in report.rows]
    assert layers == [
        ("bronze", "members"), ("bronze", "offer_events"), ("bronze", "offer_catalog"),
        ("silver", "members"), ("silver", "events"), ("silver", "offers"),
        ("gold", "channel_effectiveness"), ("gold", "age_analysis"), ("gold", "avg_time_to_complete"),
    ]
    counts = {t: n for layer, t, n in report.rows if layer == "bronze"}
    for name in pipeline.BRONZE_TABLES:
        assert counts[name] == landing.read_landing(spark, root, name).count()


def test_bronze_is_an_exact_copy(spark, refreshed):
    root, lake_root, _ = refreshed
    for name in pipeline.BRONZE_TABLES:
        src = landing.read_landing(spark, root, name)
        copy = pipeline.read_bronze(spark, lake_root, name)
        assert copy.select(pipeline.STAMP).distinct().count() == 1
        assert _bag(copy.drop(pipeline.STAMP)) == _bag(src)


def test_silver_reads_back_as_cleaned(spark, refreshed):
    root, lake_root, _ = refreshed
    expected = {
        "members": cleaning.clean_members(landing.read_members(spark, root)),
        "events": cleaning.clean_offer_events(landing.read_offer_events(spark, root)),
        "offers": cleaning.clean_offer_catalog(landing.read_offer_catalog(spark, root)),
    }
    for name, want in expected.items():
        got = pipeline.stamp_free(pipeline.read_silver(spark, lake_root, name))
        assert got.schema == want.schema, name
        assert _bag(got) == _bag(want), name


def test_silver_keeps_bronze_stamp(spark, refreshed):
    _, lake_root, _ = refreshed
    bronze_ts = pipeline.read_bronze(spark, lake_root, "offer_events").select(pipeline.STAMP).distinct().collect()
    silver_ts = pipeline.read_silver(spark, lake_root, "events").select(pipeline.STAMP).distinct().collect()
    assert bronze_ts == silver_ts
    assert pipeline.read_silver(spark, lake_root, "events").where(F.col(pipeline.UPDATED).isNull()).count() == 0


def test_gold_matches_queries(spark, refreshed):
    root, lake_root, _ = refreshed
    for name in pipeline.GOLD_TABLES:
        got = pipeline.stamp_free(pipeline.read_gold(spark, lake_root, name))
        want = getattr(jobs, name)(spark, root)
        assert _bag(got) == _bag(want), name


def test_rerun_gives_equal_tables(spark, refreshed):
    root, lake_root, _ = refreshed
    before = {n: _bag(pipeline.stamp_free(pipeline.read_silver(spark, lake_root, n))) for n in pipeline.SILVER_TABLES}
    pipeline.full_refresh(spark, root, lake_root)
    after = {n: _bag(pipeline.stamp_free(pipeline.read_silver(spark, lake_root, n))) for n in pipeline.SILVER_TABLES}
    assert before == after


def test_empty_input_gives_one_null_gold_row(spark, tmp_path):
    empty = spark.createDataFrame([], cleaning.parse_events(landing.read_offer_events(spark, f"{os.environ['TEST_DATA_DIR']}/odd")).schema)
    row = gold.avg_time_to_complete(empty).collect()
    assert len(row) == 1 and row[0][0] is None


def test_empty_partitioned_table_reads_back(spark, tmp_path):
    schema = pipeline.SILVER_SCHEMAS["events"]
    path = str(tmp_path / "events")
    lake.write_table(spark.createDataFrame([], schema), path, partition_by="event", add_timestamp=False)
    back = lake.read_table(spark, path, schema)
    assert back.count() == 0 and back.schema == schema


def test_stop_at_first_error(spark, tmp_path):
    with pytest.raises(pipeline.RefreshError) as err:
        pipeline.full_refresh(spark, str(tmp_path / "no-landing"), str(tmp_path / "lake"))
    assert err.value.step == "land_to_bronze"


def test_gold_over_silver_prunes_event_partitions(spark, refreshed):
    _, lake_root, _ = refreshed
    events = pipeline.read_silver(spark, lake_root, "events")
    members = pipeline.read_silver(spark, lake_root, "members")
    for df in (gold.age_analysis(members, events), gold.avg_time_to_complete(events)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        filters = [part.split("]", 1)[0] for part in plan.split("PartitionFilters: [")[1:]]
        assert any("event" in f and "offer received" in f for f in filters), filters


def test_csv_landing_refresh(spark, tmp_path):
    # Made-up CSV deliveries of the three landing tables.
    root = tmp_path / "landing"
    for name, text in {
        "members": "customer_id,became_member_on,gender,age,income\n"
        "c1,20170101,F,45,64000.0\nc2,20180101,M,118,\nc3,20190101,M,33,50000\n",
        "offer_events": "customer_id,event,value,time\n"
        "c1,offer received,\"{'offer id': 'o1'}\",0\nc1,offer completed,\"{'offer_id': 'o1', 'reward': 5}\",30\n"
        "c3,offer received,\"{'offer id': 'o1'}\",6\n",
        "offer_catalog": "offer_id,offer_type,difficulty,reward,duration,channels\n"
        "o1,bogo,5,5,7,\"['web', 'email']\"\n",
    }.items():
        (root / name).mkdir(parents=True)
        (root / name / "part-1.csv").write_text(text)
    lake_root = str(tmp_path / "lake")
    report = pipeline.full_refresh(spark, str(root), lake_root, landing_format="csv")
    counts = {(layer, t): n for layer, t, n in report.rows}
    assert counts[("bronze", "members")] == 3 and counts[("bronze", "offer_events")] == 3
    assert counts[("silver", "members")] == 2 and counts[("silver", "offers")] == 2
    bronze = pipeline.read_bronze(spark, lake_root, "members")
    assert bronze.where(F.col("source_file").endswith("part-1.csv") & F.col("landed_at").isNotNull()).count() == 3
    gold_rows = pipeline.stamp_free(pipeline.read_gold(spark, lake_root, "channel_effectiveness")).collect()
    assert sorted((r["channel"], r["offers_received"], r["offers_completed"]) for r in gold_rows) == [
        ("email", 2, 1),
        ("web", 2, 1),
    ]


@pytest.mark.parametrize("job", ["customer_metrics", "offer_funnel", "rolling_daily_metrics", "time_to_complete_by_offer"])
def test_metrics_of_a_lake_read_its_silver_tables(spark, refreshed, job):
    root, lake_root, _ = refreshed
    from_silver = getattr(jobs, job)(spark, lake_root)
    assert "from_json" not in from_silver._jdf.queryExecution().toString()
    assert _bag(from_silver) == _bag(getattr(jobs, job)(spark, root))
