"""Withdrawn files and erased customers leave the lake and stay out of it."""

import os

import pytest
from pyspark.sql import functions as F

from offerlake import jobs
from offerlake.operators import cleaning
from offerlake.plans import pipeline, removal
from offerlake.sources import exclusions, lake, landing
from offerlake.streaming import reminders
from tests.oracle import assert_same


def bag(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def odd():
    return f"{os.environ['TEST_DATA_DIR']}/odd"


@pytest.fixture
def lake_root(spark, odd, tmp_path):
    pipeline.land_to_bronze(spark, odd, str(tmp_path))
    pipeline.bronze_to_silver(spark, str(tmp_path))
    pipeline.ingest_terminal_exports(spark, landing.read_event_lines(spark, odd), str(tmp_path))
    return str(tmp_path)


def test_a_withdrawn_file_is_as_if_it_never_arrived(spark, odd, lake_root):
    name = removal.largest_event_file(spark, lake_root)
    assert_same(jobs.withdraw_event_file(spark, odd, lake_root, name), odd, removal.WITHDRAW_EVENT_FILE_SQL)
    others = landing.read_offer_events(spark, odd).where(~F.col("source_file").eqNullSafe(name))
    expected = bag(cleaning.clean_offer_events(others))

    def silver():
        return bag(pipeline.stamp_free(pipeline.read_silver(spark, lake_root, "events")))

    assert silver() == expected
    assert jobs.withdraw_event_file(spark, odd, lake_root, name).count() == 0
    assert silver() == expected
    pipeline.full_refresh(spark, odd, lake_root)
    assert silver() == expected
    assert jobs.withdraw_event_file(spark, odd, lake_root, "no such file").count() == 0
    assert silver() == expected


def test_keys_that_other_files_hold_are_replaced_or_stay(spark, tmp_path):
    #: Purchases made up for the test: only in the file, cheaper in it, dearer in it, and equal in both.
    rows = [("a", 1, "x"), ("b", 1, "x"), ("b", 2, "y"), ("c", 3, "x"), ("c", 2, "y"), ("d", 4, "x"), ("d", 4, "y"), ("d", 4, None)]
    stamp = F.lit("2026-11-02").cast("timestamp")
    events = spark.createDataFrame(rows, "customer_id string, amount int, source_file string").select(
        "customer_id",
        F.lit("transaction").alias("event"),
        F.format_string("{'amount': %d}", "amount").alias("value"),
        F.lit("5").alias("time"),
        "source_file",
        stamp.alias("landed_at"),
    )
    events.write.parquet(f"{tmp_path}/landing/offer_events.parquet")
    for name in ("members", "offer_catalog"):
        landing.read_landing(spark, f"{os.environ['TEST_DATA_DIR']}/odd", name).write.parquet(f"{tmp_path}/landing/{name}.parquet")
    changes = jobs.withdraw_event_file(spark, f"{tmp_path}/landing").select("customer_id", "change", "amount_before", "amount_after")
    assert bag(changes) == [("a", "removed", 1.0, None), ("b", "replaced", 1.0, 2.0)]


def test_erased_customers_leave_every_table_and_stay_out(spark, odd, lake_root, tmp_path):
    ids = [r[0] for r in landing.read_members(spark, odd).select("customer_id").distinct().collect()]
    gone = {i.strip().lower() for i in ids if i.startswith(("0", "a"))}
    requests = f"{tmp_path}/requests"
    spark.createDataFrame([(f" {i.upper()}",) for i in gone] + [(None,)], "customer_id string").write.parquet(requests)
    jobs.recover_terminal_files(spark, odd, lake_root)
    # Reminders made up for the test, one per customer.
    sent = [(i, "o1", 0.0, None, n % 2, False) for n, i in enumerate(ids)]
    lake.write_layer(
        spark.createDataFrame(sent, reminders.REMINDERS), lake_root, lake.GOLD, "offer_reminders",
        partition_by=["ingest_batch", "after_last_file"], add_timestamp=False,
    )
    tables = [*removal.CUSTOMER_TABLES, (lake.BRONZE, "recovered_terminal_events"), (lake.GOLD, "offer_reminders")]

    def ids_in(layer, name):
        rows = spark.read.parquet(lake.layer_path(lake_root, layer, name)).select("customer_id").collect()
        return [r[0] for r in rows]

    before = {table: ids_in(*table) for table in tables}
    report = {tuple(r)[:2]: tuple(r)[2:] for r in jobs.erase_customers(spark, odd, requests, lake_root).collect()}
    for table in tables:
        left = [i for i in before[table] if i is None or i.strip().lower() not in gone]
        assert sorted(ids_in(*table), key=repr) == sorted(left, key=repr)
        assert report[table] == (len(before[table]), len(before[table]) - len(left), len(left))
    assert sum(r[1] for r in report.values()) > 0
    bronze = cleaning.clean_offer_events(pipeline.read_bronze(spark, lake_root, "offer_events"))
    assert bag(pipeline.stamp_free(pipeline.read_silver(spark, lake_root, "events"))) == bag(bronze)
    again = jobs.erase_customers(spark, odd, requests, lake_root).collect()
    assert all(r["rows_erased"] == 0 and r["rows_left"] == report[tuple(r)[:2]][2] for r in again)
    pipeline.full_refresh(spark, odd, lake_root)
    pipeline.ingest_terminal_exports(spark, landing.read_event_lines(spark, odd), lake_root)
    jobs.recover_terminal_files(spark, odd, lake_root)
    assert {table: len(ids_in(*table)) for table in tables} == {table: counts[2] for table, counts in report.items()}


def test_streamed_tables_keep_the_other_customers(spark, tmp_path):
    root = str(tmp_path)
    # Rows made up for the test: only the ids and the partitions matter.
    gone = spark.createDataFrame([("c1",)], "customer_id string")
    exclusions.exclude(root, exclusions.ERASED_CUSTOMERS, F.col("customer_id"), gone)
    for (layer, name), (schema, partition_by) in removal.OPTIONAL_CUSTOMER_TABLES.items():
        if schema is None:
            continue
        ids = spark.createDataFrame([("c1", 1), ("c2", 1), (None, 2)], "customer_id string, n int")
        known = {"customer_id": F.col("customer_id"), "ingest_batch": F.col("n"), "day": F.col("n"), "bucket": F.col("n"), "after_last_file": F.lit(False)}
        rows = ids.select(*[known.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in schema.fields])
        path = lake.write_layer(rows, root, layer, name, partition_by=partition_by, add_timestamp=False)
        kept = bag(rows.where("customer_id is distinct from 'c1'"))
        assert removal._erased_rows(lake.read_table(spark, path, schema), root, path, partition_by) == (3, 1, 2)
        assert bag(lake.read_table(spark, path, schema)) == kept
