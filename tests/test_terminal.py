"""Terminal exports: strict line checks and an ingest that a rerun does not repeat."""

import os

from offerlake import jobs
from offerlake.sources import landing, terminal
from tests.oracle import assert_same


def _bag(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_rerun_adds_nothing(spark, tmp_path):
    root = f"{os.environ['TEST_DATA_DIR']}/odd"
    lake_root = str(tmp_path / "lake")
    first = _bag(jobs.ingest_terminal_exports(spark, root, lake_root))
    second = _bag(jobs.ingest_terminal_exports(spark, root, lake_root))
    assert first == second
    assert len(first) == terminal.terminal_records(landing.read_event_lines(spark, root)).count()


def test_made_up_lines(spark):
    # Made-up export lines covering each rejection reason and quoting rules.
    header = "customer_id,event,value,time"
    rows = [
        ("a.csv", 1, header),
        ("a.csv", 2, 'c1,offer received,"{\'offer id\': \'o1\'}",0'),
        ("a.csv", 3, ""),
        ("a.csv", 4, header),
        ("a.csv", 5, 'c2,transaction,"{""amount"": 5}",7\r'),
        ("a.csv", 6, 'c3,transaction,"open,7'),
        ("a.csv", 7, "c4,transaction,{},7,extra"),
        ("a.csv", 8, "c5,,{},7"),
        ("a.csv", 9, 'c6,trans"action,{},7'),
        ("b.csv", 1, "﻿" + header),
        ("b.csv", 2, "c7,offer viewed,{},3"),
    ]
    lines = spark.createDataFrame(rows, "source_file string, line_no bigint, line string")
    rejected = {(r[0], r[1]): r[2] for r in terminal.validate_terminal_lines(lines).collect()}
    assert rejected == {
        ("a.csv", 3): "blank",
        ("a.csv", 4): "repeated header",
        ("a.csv", 6): "bad quoting",
        ("a.csv", 7): "field count",
        ("a.csv", 8): "missing field",
        ("a.csv", 9): "bad quoting",
        ("b.csv", 1): "bad header",
        ("b.csv", 2): "bad header",
    }
    records = {r["line_no"]: r for r in terminal.terminal_records(lines).collect()}
    assert set(records) == {2, 5}
    assert records[2]["value"] == "{'offer id': 'o1'}"
    assert records[5]["value"] == '{"amount": 5}' and records[5]["time"] == "7"


def test_made_up_files_with_bad_headers(spark):
    # Made-up exports: each file's header line is wrong in a way of its own.
    rows = [
        # The header names the fields' real order, with a byte-order mark and semicolons.
        ("named.csv", 1, "﻿customer_id;event;time;value"),
        ("named.csv", 2, "c1;transaction;7;\"{'amount': 5, 'a;b': 1}\"\r"),
        ("named.csv", 3, "c1;transaction;7;\"{'amount': 5, 'a;b': 1}\""),
        ("named.csv", 4, "customer_id;event;time;value"),
        ("named.csv", 5, ";transaction;7;{}"),
        ("named.csv", 6, ""),
        ("named.csv", 7, 'c1;"open;7;{}'),
        # The header names another order than the fields have.
        ("wrong.csv", 1, "event,customer_id,time,value"),
        ("wrong.csv", 2, "c2,offer viewed,{},3"),
        ("wrong.csv", 3, "c3,refund,{},x"),
        ("wrong.csv", 4, "c4,offer viewed,3"),
        # No line looks right in either order, so the usual order counts.
        ("tied.csv", 1, "event,customer_id,value,time"),
        ("tied.csv", 2, "a,b,c,d"),
        # No header at all: line 1 is a record.
        ("none.csv", 1, "c5,offer received,{},0"),
        ("good.csv", 1, "customer_id,event,value,time"),
        ("good.csv", 2, "c6,offer received,{},0"),
    ]
    lines = spark.createDataFrame(rows, "source_file string, line_no bigint, line string")
    read = terminal.read_rejected_files(lines).collect()
    left = {(r["source_file"], r["line_no"]): r["reason"] for r in read if r["reason"]}
    assert left == {
        ("named.csv", 1): "header",
        ("named.csv", 4): "header",
        ("named.csv", 5): "missing field",
        ("named.csv", 6): "blank",
        ("named.csv", 7): "bad quoting",
        ("wrong.csv", 1): "header",
        ("wrong.csv", 4): "field count",
        ("tied.csv", 1): "header",
    }
    value = "{'amount': 5, 'a;b': 1}"
    assert _bag(terminal.read_rejected_files(lines).where("reason is null").drop("reason")) == [
        ("named.csv", 2, "c1", "transaction", value, "7"),
        ("named.csv", 3, "c1", "transaction", value, "7"),
        ("none.csv", 1, "c5", "offer received", "{}", "0"),
        ("tied.csv", 2, "a", "b", "c", "d"),
        ("wrong.csv", 2, "c2", "offer viewed", "{}", "3"),
        ("wrong.csv", 3, "c3", "refund", "{}", "x"),
    ]


def test_recovered_records_match_sql_and_a_rerun_adds_nothing(spark, tmp_path):
    for scale in ("odd", "sf0.01"):
        root = f"{os.environ['TEST_DATA_DIR']}/{scale}"
        lake_root = str(tmp_path / scale)
        first = jobs.recover_terminal_files(spark, root, lake_root)
        assert_same(first, root, terminal.RECOVER_TERMINAL_FILES_SQL)
        assert _bag(jobs.recover_terminal_files(spark, root, lake_root)) == _bag(first)
