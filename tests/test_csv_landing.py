"""CSV landing keeps every value, and sets broken records aside."""

import csv

from offerlake.plans import csv_landing
from offerlake.sources import lake

#: Values made up for the test: breaks, quotes, commas, backslashes, spaces and signs inside fields.
VALUES = ["a\nb", 'say "hi"', "x,y", "back\\slash\\", " padded ", "", "ü\U0001f600", '"', "\r", "a\r\nb", "#x", "\\\"", "NULL", "\t"]


def write_files(root, broken=()):
    rows = {}
    for name, columns in csv_landing.CSV_TABLES.items():
        rows[name] = [[f"{i}", *[VALUES[(i + j) % len(VALUES)] for j in range(len(columns) - 1)]] for i in range(len(VALUES))]
        (root / f"{name}.csv").mkdir(parents=True)
        for part in range(2):
            with open(root / f"{name}.csv" / f"{part}.csv", "w", newline="", encoding="utf-8") as file:
                writer = csv.writer(file, lineterminator="\n")
                writer.writerow(columns)
                writer.writerows([*rows[name][part::2], *broken])
    return rows


def test_every_value_lands_unchanged(spark, tmp_path):
    rows = write_files(tmp_path / "csv")
    report = csv_landing.land_csv_files(spark, str(tmp_path / "csv"), str(tmp_path / "lake")).collect()
    for name, columns in csv_landing.CSV_TABLES.items():
        table = spark.read.parquet(lake.layer_path(str(tmp_path / "lake"), "bronze", name))
        assert table.select("ingestion_timestamp").distinct().count() == 1
        assert sorted([x or "" for x in row] for row in table.select(*columns).collect()) == sorted(rows[name])
        for i, column in enumerate(columns):
            values = [row[i] for row in rows[name]]
            (got,) = [tuple(r)[2:] for r in report if r["table_name"] == name and r["column_name"] == column]
            assert got == (len(values), sum(v != "" for v in values), sum(map(len, values)), 0, 0)


def test_broken_records_are_set_aside_with_their_text(spark, tmp_path):
    short, long = ["7", 'a,"b\nc'], ["7", *["x,\n"] * 9]
    rows = write_files(tmp_path / "csv", [short, long, long])
    for _ in range(2):  # a rerun replaces the tables
        report = csv_landing.land_csv_files(spark, str(tmp_path / "csv"), str(tmp_path / "lake")).collect()
        assert {(r["rows"], r["too_short"], r["too_long"]) for r in report} == {(len(VALUES), 2, 4)}
    for name in rows:
        aside = spark.read.parquet(lake.layer_path(str(tmp_path / "lake"), "quarantine", f"{name}_records")).collect()
        texts = {row["reason"]: next(csv.reader([row["record"]])) for row in aside}
        assert texts == {csv_landing.TOO_SHORT: short, csv_landing.TOO_LONG: long}


def test_files_with_only_a_header_give_empty_tables(spark, tmp_path):
    for name, columns in csv_landing.CSV_TABLES.items():
        (tmp_path / f"{name}.csv").write_text(",".join(columns) + "\n")
    report = csv_landing.land_csv_files(spark, str(tmp_path), str(tmp_path / "lake")).collect()
    assert len(report) == 15 and {tuple(r)[2:] for r in report} == {(0, 0, 0, 0, 0)}
