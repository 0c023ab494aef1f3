import os

import pytest

from offerlake import jobs
from offerlake.operators import members, quality
from offerlake.plans import pipeline
from offerlake.sources import lake, terminal
from tests.oracle import assert_same

CASES = [
    ("validate_landing", quality.VALIDATE_LANDING_SQL),
    ("quality_report", quality.QUALITY_REPORT_SQL),
    ("orphan_events", quality.ORPHAN_EVENTS_SQL),
    ("duplicate_event_keys", quality.DUPLICATE_EVENT_KEYS_SQL),
    ("late_event_report", quality.LATE_EVENT_REPORT_SQL),
    ("landing_file_audit", quality.LANDING_FILE_AUDIT_SQL),
    ("column_profile", quality.COLUMN_PROFILE_SQL),
    ("heavy_customer_ids", quality.HEAVY_CUSTOMER_IDS_SQL),
    ("member_upsert", members.MEMBER_UPSERT_SQL),
    ("member_history", members.MEMBER_HISTORY_SQL),
    ("validate_terminal_lines", terminal.VALIDATE_TERMINAL_LINES_SQL),
    ("ingest_terminal_exports", terminal.INGEST_TERMINAL_EXPORTS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, name, sql, scale):
    root = f"{os.environ['TEST_DATA_DIR']}/{scale}"
    assert_same(getattr(jobs, name)(spark, root), root, sql)


def test_more_rows_are_audited_by_more_tasks(spark):
    rows = spark.range(3_000_001).selectExpr(
        "cast(id as string) customer_id", "'e' event", "'{}' value", "'0' time", "'f' source_file", "timestamp_seconds(0) landed_at"
    )
    audit = quality.file_audit("offer_events", rows)
    assert ", 7), REPARTITION_BY_NUM" in audit._jdf.queryExecution().toString()
    assert [tuple(r)[4:] for r in audit.collect()] == [(3_000_001, 0, 0)]


def test_the_gate_keeps_silver_when_a_rule_fails(spark, tmp_path):
    root, lake_root = f"{os.environ['TEST_DATA_DIR']}/odd", str(tmp_path)
    silver = [lake.layer_path(lake_root, "silver", name) for name in pipeline.SILVER_TABLES]
    report = lake.layer_path(lake_root, "quality", "report")
    gate = jobs.quality_gate(spark, root, 0.0, lake_root)
    assert not all(r["passed"] for r in gate.collect())
    assert lake.table_exists(spark, report)
    assert not any(lake.table_exists(spark, path) for path in silver)
    assert all(r["passed"] for r in jobs.quality_gate(spark, root, 1.0, lake_root).collect())
    written = pipeline.read_silver(spark, lake_root, "events").agg({"last_updated": "max"}).first()
    assert all(lake.table_exists(spark, path) for path in silver)
    assert not all(r["passed"] for r in jobs.quality_gate(spark, root, 0.0, lake_root).collect())
    assert pipeline.read_silver(spark, lake_root, "events").agg({"last_updated": "max"}).first() == written
