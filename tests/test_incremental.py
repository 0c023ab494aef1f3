"""Regular runs leave the lake as one full refresh would, and report what they changed."""

import os

from pyspark.sql import functions as F

from offerlake.operators import cleaning
from offerlake.plans import gold, incremental
from offerlake.sources import lake, landing


def keyed(df, size):
    return {tuple(r)[:size]: repr(tuple(r)[size:]) for r in df.collect()}


def test_each_run_equals_cleaning_all_rows_so_far(spark, tmp_path):
    root, lake_root = f"{os.environ['TEST_DATA_DIR']}/odd", str(tmp_path)
    tables = {
        "members": (landing.read_members(spark, root), cleaning.clean_members, 1),
        "events": (landing.read_offer_events(spark, root), cleaning.clean_offer_events, 4),
    }
    held, taken = {name: {} for name in tables}, dict.fromkeys(tables, 0)

    def silver(name):
        columns = tables[name][1](tables[name][0]).columns
        return spark.read.parquet(lake.layer_path(lake_root, "silver", name)).select(*columns)

    # The last two runs find nothing new, at a later and at an earlier time.
    for until in (*incremental.RUN_TIMES, None, incremental.RUN_TIMES[0]):
        report = {r["table_name"]: r for r in incremental.refresh(spark, root, lake_root, until).collect()}
        for name, (rows, clean, size) in tables.items():
            landed = rows if until is None else rows.where(F.col("landed_at") < F.lit(until))
            count = max(landed.count(), taken[name])
            now = keyed(clean(landed), size) if count > taken[name] else held[name]
            assert keyed(silver(name), size) == now
            inserted = len(now.keys() - held[name].keys())
            updated = sum(now[key] != values for key, values in held[name].items())
            row = report[name]
            assert (row["rows_taken"], row["inserted"], row["updated"], row["rows"]) == (count - taken[name], inserted, updated, len(now))
            held[name], taken[name] = now, count
    events, offers = cleaning.clean_offer_events(tables["events"][0]), cleaning.clean_offer_catalog(landing.read_offer_catalog(spark, root))
    written = spark.read.parquet(lake.layer_path(lake_root, "gold", "channel_effectiveness")).drop("ingestion_timestamp")
    assert sorted(map(tuple, written.collect())) == sorted(map(tuple, gold.channel_effectiveness(events, offers).collect()))
