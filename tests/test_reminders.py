"""Offer reminders: each receipt on its own, over made-up files, in any split into batches."""

import datetime as dt
import os
from pathlib import Path

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from offerlake.sources import schemas
from offerlake.streaming import reminders

START = dt.datetime(2026, 11, 2, tzinfo=dt.timezone.utc)


def _at(hour):
    return START + dt.timedelta(hours=hour)


def _write_files(spark, folder, files):
    """Made-up landing files: (name, rows); a row is (customer, event, offer, time text, hour of landing)."""
    for name, rows in files:
        records = [
            (c, event, f"{{'offer id': '{offer}'}}", time, name, _at(hour)) for c, event, offer, time, hour in rows
        ]
        by_name = {"customer_id": 0, "event": 1, "value": 2, "time": 3, "source_file": 4, "landed_at": 5}
        ordered = [tuple(r[by_name[f]] for f in schemas.OFFER_EVENTS.fieldNames()) for r in records]
        path = Path(folder, name)
        spark.createDataFrame(ordered, schemas.OFFER_EVENTS).coalesce(1).write.parquet(str(path))
        first = min(r[4] for r in rows)
        for f in path.iterdir():
            os.utime(f, (_at(first).timestamp(),) * 2)


def _catalog(spark):
    # Made-up offers: o1 and o2 run two days; o3 has no reward, o4 no duration.
    return spark.createDataFrame(
        [("o1", 2, 5), ("o1", 1, 0), ("o2", 2, 1), ("o3", 2, 0), ("o4", None, 5)],
        "offer_id string, duration int, reward int",
    )


def _expected(files):
    rows = {row for _, rows in files for row in rows}
    latest = max(r[4] for r in rows)
    out = set()
    for customer, event, offer, time, _ in rows:
        if event != "offer received" or customer is None or offer not in ("o1", "o2"):
            continue
        due = float(time) + 24
        mine = [r for r in rows if r[0] == customer and r[2] == offer and r[4] <= due]
        received = any(r[1] == "offer received" and float(r[3]) == float(time) for r in mine)
        completed = any(r[1] == "offer completed" and float(r[3]) >= float(time) for r in mine)
        if received and not completed and due <= latest:
            out.add((customer, offer, float(time), _at(due)))
    return sorted(out)


def _sent(spark, stream):
    rows = stream.result(spark).collect()
    return sorted((r[0], r[1], r[2], r[3].astimezone(dt.timezone.utc)) for r in rows)


FILES = [
    ("a", [("c1", "offer received", "o1", "0", 1), ("c2", "offer received", "o1", " 0.0 ", 1), ("c3", "offer received", "o3", "0", 1)]),
    # c2 completes in time; c4's receipt lands after its reminder was due.
    ("b", [("c2", "offer completed", "o1", "5", 20), ("c4", "offer received", "o1", "0", 25), (None, "offer received", "o1", "0", 20)]),
    # Lands exactly when reminders are due: c5's completion counts, c1's repeated receipt changes nothing.
    ("c", [("c5", "offer received", "o2", "6", 28), ("c6", "offer received", "o2", "6", 28), ("c1", "offer received", "o1", "0", 28)]),
    ("d", [("c5", "offer completed", "o2", "7", 30), ("c1", "offer completed", "o1", "3", 30)]),
]


def test_restart_and_batch_size_change_nothing(spark, tmp_path):
    _write_files(spark, tmp_path / "landing", FILES)
    want = _expected(FILES)
    assert [r[0] for r in want] == ["c1", "c6"]
    for size in (1, 3):
        stream = reminders.OfferReminders(str(tmp_path / "landing" / "*"), _catalog(spark), str(tmp_path / f"lake{size}"), size)
        stream.run(spark, max_batches=1)
        assert _sent(spark, stream) != want
        stream.run(spark)
        stream.run(spark)
        assert _sent(spark, stream) == want


def test_files_that_come_later_do_not_send_again(spark, tmp_path):
    landing = tmp_path / "landing"
    stream = reminders.OfferReminders(str(landing / "*"), _catalog(spark), str(tmp_path / "lake"), 1)
    for n in range(1, len(FILES) + 1):
        _write_files(spark, landing, FILES[n - 1 : n])
        stream.run(spark)
        assert _sent(spark, stream) == _expected(FILES[:n])
    for slot in (0, 1):  # the state holds open offers only
        state = spark.read.parquet(f"{stream.checkpoint_path}/open_offers/slot={slot}")
        clock = spark.read.parquet(f"{stream.checkpoint_path}/progress/slot={slot}").first()["clock"]
        assert state.where(state["due"] < clock).isEmpty()


ROW = st.tuples(
    st.sampled_from(["c1", "c2"]),
    st.sampled_from(["offer received", "offer completed", "offer viewed"]),
    st.just("o1"),
    st.integers(0, 12).map(str),
    st.integers(0, 40),
)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(ROW, min_size=3, max_size=25), cuts=st.tuples(st.integers(0, 25), st.integers(0, 25)))
def test_any_split_matches_checking_each_receipt(spark, tmp_path_factory, rows, cuts):
    """Batches of rows in order of landing, cut anywhere, even between rows that landed together."""
    rows = sorted(rows, key=lambda r: r[4])
    low, high = sorted(cuts)
    parts = [[], rows[:low], rows[low:high], rows[high:]]  # files can be empty
    stream = reminders.OfferReminders("", _catalog(spark), str(tmp_path_factory.mktemp("lake")))
    for number, part in enumerate(parts):
        records = [(c, e, f"{{'offer id': '{o}'}}", t, f"file-{number}", _at(h)) for c, e, o, t, h in part]
        batch = spark.createDataFrame(
            records, "customer_id string, event string, value string, time string, source_file string, landed_at timestamp"
        )
        stream.process_batch(batch, number)
        if number == 0:
            stream.process_batch(batch, number)  # as after a failure
    stream._send_up_to_latest(spark)
    assert _sent(spark, stream) == _expected([("all", rows)])
