"""Layers rebuilt on their own, metric tables from silver, and empty partition values."""

import os

import pytest

from offerlake import jobs
from offerlake.plans import pipeline
from offerlake.sources import lake, schemas
from tests.oracle import assert_same


@pytest.fixture(scope="module")
def odd_lake(spark, tmp_path_factory):
    root = f"{os.environ['TEST_DATA_DIR']}/odd"
    lake_root = str(tmp_path_factory.mktemp("lake"))
    pipeline.full_refresh(spark, root, lake_root)
    return root, lake_root


def stamps(spark, lake_root, layer):
    return {
        name: {r[0] for r in spark.read.parquet(lake.layer_path(lake_root, layer, name)).select(stamp).distinct().collect()}
        for name in pipeline.LAYERS[layer]
        for stamp in [pipeline.UPDATED if layer == lake.SILVER else pipeline.STAMP]
    }


def test_rerun_needs_no_landing_tables_and_leaves_other_layers(spark, odd_lake):
    root, lake_root = odd_lake
    before = {layer: stamps(spark, lake_root, layer) for layer in pipeline.LAYERS}
    assert_same(jobs.rerun_layer(spark, "/no/landing", lake_root), root, pipeline.RERUN_SILVER_SQL)
    after = {layer: stamps(spark, lake_root, layer) for layer in pipeline.LAYERS}
    assert after["bronze"] == before["bronze"] and after["gold"] == before["gold"]
    assert all(after["silver"][name] != before["silver"][name] for name in pipeline.SILVER_TABLES)


@pytest.mark.parametrize("layer", ["silver", "gold"])
def test_rerun_without_the_layer_before_writes_nothing(spark, tmp_path, layer):
    with pytest.raises(FileNotFoundError):
        jobs.rerun_layer(spark, "/no/landing", str(tmp_path), layer)
    assert not list(tmp_path.iterdir())


def test_metric_tables_equal_their_queries(spark, odd_lake):
    root, lake_root = odd_lake
    for _ in range(2):  # a second run replaces the tables
        report = jobs.silver_to_metric_tables(spark, "/no/landing", lake_root)
        assert_same(report, root, pipeline.SILVER_TO_METRIC_TABLES_SQL)
    for name in pipeline.METRIC_TABLES:
        want = getattr(jobs, name)(spark, root)
        got = spark.read.parquet(lake.layer_path(lake_root, lake.GOLD, name)).select(*want.columns)
        assert sorted(map(repr, got.collect())) == sorted(map(repr, want.collect())), name


def test_empty_and_null_partition_values_stay_apart(spark, tmp_path):
    # Made-up events with an empty, a null and a usual label.
    rows = [(who, label, "0", None, None, None) for who, label in [("a", ""), ("b", None), ("c", "transaction")]]
    path = str(tmp_path / "events")
    events = spark.createDataFrame(rows, schemas.CLEAN_OFFER_EVENTS)
    lake.write_table(events, path, partition_by="event", add_timestamp=False)
    back = lake.read_table(spark, path, schemas.CLEAN_OFFER_EVENTS, "event")
    assert sorted(tuple(r) for r in back.collect()) == rows
    assert [r["customer_id"] for r in back.where("event = ''").collect()] == ["a"]
