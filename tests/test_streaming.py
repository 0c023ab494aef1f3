"""Incremental event loads: batching, restarts and replays give the batch results."""

import os
from pathlib import Path
from urllib.parse import unquote

import pytest
from pyspark.sql import functions as F

from offerlake.operators import cleaning
from offerlake.plans import gold
from offerlake.sources import landing
from offerlake.streaming import events


def _bag(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _stage(spark, root, folder):
    """One Parquet file per landing file, its modification time set to landed_at."""
    table = landing.read_offer_events(spark, root)
    table.repartition("source_file").write.partitionBy("source_file").parquet(folder)
    arrivals = {
        r[0]: r[1].timestamp() for r in table.groupBy("source_file").agg(F.min("landed_at")).collect()
    }
    for sub in Path(folder).iterdir():
        if sub.name.startswith("source_file="):
            ts = arrivals[unquote(sub.name.removeprefix("source_file="))]
            for f in sub.iterdir():
                os.utime(f, (ts, ts))
    return table


@pytest.fixture(scope="module")
def staged(spark, tmp_path_factory):
    root = f"{os.environ['TEST_DATA_DIR']}/sf0.001"
    folder = str(tmp_path_factory.mktemp("landing") / "offer_events")
    _stage(spark, root, folder)
    return root, folder


@pytest.fixture(scope="module")
def finished(spark, staged, tmp_path_factory):
    root, folder = staged
    lake_root = str(tmp_path_factory.mktemp("lake"))
    stream = events.EventStream(folder, lake_root, files_per_batch=40)
    channels = stream.channel_effectiveness(cleaning.clean_offer_catalog(landing.read_offer_catalog(spark, root)))
    days = stream.daily_metrics()
    pairs = stream.time_to_complete()
    stream.run(spark)
    return stream, channels, days, pairs


def test_silver_keys_equal_batch_keys(spark, staged, finished):
    root, _ = staged
    stream, *_ = finished
    key = list(cleaning.EVENT_KEY)
    got = stream.silver(spark)
    want = cleaning.clean_offer_events(landing.read_offer_events(spark, root))
    assert got.count() == want.count()
    assert _bag(got.select(*key)) == _bag(want.select(*key))


def test_earliest_landing_wins_within_a_key(spark, staged, finished):
    root, _ = staged
    stream, *_ = finished
    key = list(cleaning.EVENT_KEY)
    parsed = cleaning.parse_events(landing.read_offer_events(spark, root), keep=["landed_at"])
    first = parsed.groupBy(*key).agg(F.min("landed_at").alias("first_landed"))
    silver = events.read_stream_events(spark, stream.silver_path)
    joined = silver.join(first, [silver[k].eqNullSafe(first[k]) for k in key])
    assert joined.where(F.col("landed_at") != F.col("first_landed")).count() == 0


def test_batch_channel_table_matches(spark, staged, finished):
    root, _ = staged
    _, channels, _, _ = finished
    want = gold.channel_effectiveness(
        cleaning.clean_offer_events(landing.read_offer_events(spark, root)),
        cleaning.clean_offer_catalog(landing.read_offer_catalog(spark, root)),
    )
    assert channels.result(spark).collect() == want.collect()


def test_restart_and_other_batching_give_the_same_rows(spark, staged, finished, tmp_path):
    _, folder = staged
    stream, _, _, pairs = finished
    other = events.EventStream(folder, str(tmp_path / "lake"), files_per_batch=25)
    other_pairs = other.time_to_complete()
    other.run(spark, max_batches=2)
    partial = other.silver(spark).count()
    other.run(spark)
    assert partial < other.silver(spark).count()
    assert _bag(other.silver(spark)) == _bag(stream.silver(spark))
    assert other_pairs.result(spark).collect() == pairs.result(spark).collect()


def test_replay_adds_nothing(spark, staged, finished, tmp_path):
    root, folder = staged
    stream, *_ = finished
    before = _bag(stream.silver(spark))
    stream.run(spark)
    assert _bag(stream.silver(spark)) == before
    # A landing file delivered again under a new name adds no row.
    again = tmp_path / "again"
    table = landing.read_offer_events(spark, root)
    name = table.agg(F.min("source_file")).first()[0]
    one = table.where(F.col("source_file") == F.lit(name))
    one.withColumn("source_file", F.lit("redelivered.csv")).write.partitionBy("source_file").parquet(str(again))
    Path(folder, "source_file=redelivered.csv").mkdir()
    for f in Path(again, "source_file=redelivered.csv").iterdir():
        Path(folder, "source_file=redelivered.csv", f.name).write_bytes(f.read_bytes())
    stream.run(spark)
    assert _bag(stream.silver(spark)) == before


def test_csv_landing_files_stream_in(spark, tmp_path):
    # Made-up CSV exports: two files, the second repeating one row of the first and landing later.
    folder = tmp_path / "csv"
    folder.mkdir()
    header = "customer_id,event,value,time\n"
    (folder / "events-1.csv").write_text(
        header + "c1,offer received,\"{'offer id': 'o1'}\",0\n" + "c1,transaction,\"{'amount': 5.5}\",3\n"
    )
    (folder / "events-2.csv").write_text(
        header + "c1,offer completed,\"{'offer_id': 'o1', 'reward': 5}\",4\n" + "c1,offer received,\"{'offer id': 'o1'}\",0\n"
    )
    os.utime(folder / "events-1.csv", (1_000_000, 1_000_000))
    os.utime(folder / "events-2.csv", (2_000_000, 2_000_000))
    stream = events.EventStream(str(folder), str(tmp_path / "lake"), files_per_batch=1, file_format="csv")
    pairs = stream.time_to_complete()
    stream.run(spark)
    rows = events.read_stream_events(spark, stream.silver_path).collect()
    assert len(rows) == 3
    first = [r for r in rows if r["event"] == "offer received"]
    assert len(first) == 1 and first[0]["source_file"].endswith("events-1.csv")
    assert pairs.result(spark).collect()[0]["pairs"] == 1


def test_late_rows_add_only_customers_new_to_their_day(spark, tmp_path):
    # Made-up batches: c1 comes back on day 0 in the second, together with c2, who is new there.
    updater = events.DailyMetricsUpdater(*[str(tmp_path / name) for name in ("customers", "changes", "table")])
    batches = [
        [("c1", "offer received", "1", "o1", None), ("c1", "transaction", "30", None, 2.5)],
        [("c1", "transaction", "3", None, 4.0), ("c2", "transaction", "4", None, 1.0), (None, "transaction", "5", None, 1.0)],
    ]
    for number, rows in enumerate(batches):
        added = spark.createDataFrame(rows, "customer_id string, event string, time string, offer_id string, amount double")
        added = added.withColumn("reward", F.lit(None).cast("int"))
        for _ in range(2):  # the second time as after a failure
            updater.update(spark, added, number)
    got = [(r["day"], r["receipts"], r["completions"], r["active_customers"], float(r["spend"])) for r in updater.result(spark).collect()]
    assert sorted(got) == [(0, 1, 0, 2, 6.0), (1, 0, 0, 1, 2.5)]


def test_a_long_backlog_takes_few_batches_with_one_folder_each(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(events, "FILES_PER_BATCH", 1)
    monkeypatch.setattr(events, "BACKLOG_BATCHES", 2)
    folder = tmp_path / "in"
    folder.mkdir()
    # Made up for the test: one customer receives and completes an offer, a file per event.
    for i in range(6):
        label = "offer completed" if i % 2 else "offer received"
        (folder / f"{i}.csv").write_text(f"customer_id,event,value,time\na,{label},{{'offer id': 'o'}},{24 * i}\n")
        os.utime(folder / f"{i}.csv", (1_000_000 + i, 1_000_000 + i))
    stream = events.EventStream(str(folder), str(tmp_path / "lake"), file_format="csv")
    days, pairs = stream.daily_metrics(), stream.time_to_complete()
    stream.run(spark)
    for path in (stream.silver_path, days.customers_path, pairs.steps_path):
        batches = sorted(Path(path).glob("ingest_batch=*"))
        assert len(batches) == 2
        assert not [f for batch in batches for f in batch.iterdir() if f.is_dir()]
    assert [r["active_customers"] for r in days.result(spark).collect()] == [1] * 6
    assert tuple(pairs.result(spark).first()) == (6, 56.0)


def test_listing_a_batch_takes_a_task_per_core_at_most(spark, tmp_path):
    folder = tmp_path / "in"
    folder.mkdir()
    # Made up for the test: one file with one purchase.
    (folder / "0.csv").write_text("customer_id,event,value,time\na,transaction,{'amount': 1.0},0\n")
    before, during = spark.conf.get(events.LISTING_TASKS), []

    class Watch:
        def update(self, session, added, batch_id):
            during.append(int(session.conf.get(events.LISTING_TASKS)))

    events.EventStream(str(folder), str(tmp_path / "lake"), updaters=[Watch()], file_format="csv").run(spark)
    assert during == [spark.sparkContext.defaultParallelism]
    assert spark.conf.get(events.LISTING_TASKS) == before
