"""The layered refresh: landing -> bronze -> silver -> gold.

Bronze is a byte-for-byte Parquet copy of the landing tables with one load
stamp per run. Silver holds the cleaned tables (events partitioned by event,
offers by offer_type) and keeps each row's bronze load stamp. Gold holds the
three headline answers. Every step overwrites its tables, so a rerun after a
failure rebuilds everything from the landing tables, which are only read.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from offerlake.operators import cleaning, quality
from offerlake.plans import customers, daily, gold, offers
from offerlake.sources import exclusions, lake, landing, schemas, terminal

BRONZE_TABLES = ("members", "offer_events", "offer_catalog")
SILVER_TABLES = ("members", "events", "offers")
GOLD_TABLES = ("channel_effectiveness", "age_analysis", "avg_time_to_complete")
LAYERS = {lake.BRONZE: BRONZE_TABLES, lake.SILVER: SILVER_TABLES, lake.GOLD: GOLD_TABLES}

#: The metric tables of the gold layer, each with its columns of receipts and completions.
METRIC_TABLES = {
    "customer_metrics": ("offers_received", "offers_completed"),
    "offer_metrics": ("offers_received", "offers_completed"),
    "daily_metrics": ("receipts", "completions"),
}

SILVER_PARTITIONS = {"members": None, "events": "event", "offers": "offer_type"}

STAMP = schemas.INGESTION_TIMESTAMP
UPDATED = schemas.LAST_UPDATED

SILVER_SCHEMAS = {
    "members": schemas.stamped(schemas.CLEAN_MEMBERS, STAMP, UPDATED),
    "events": schemas.stamped(schemas.CLEAN_OFFER_EVENTS, STAMP, UPDATED),
    "offers": schemas.stamped(schemas.CLEAN_OFFER_CATALOG, STAMP, UPDATED),
}

GOLD_SCHEMAS = {
    "channel_effectiveness": T.StructType(
        [
            T.StructField("channel", T.StringType()),
            T.StructField("offers_received", T.LongType()),
            T.StructField("offers_completed", T.LongType()),
            T.StructField("completion_rate", T.DecimalType(5, 2)),
            T.StructField(STAMP, T.TimestampType()),
        ]
    ),
    "age_analysis": T.StructType(
        [
            T.StructField("age_group", T.StringType()),
            T.StructField("offers_received", T.LongType()),
            T.StructField("offers_completed", T.LongType()),
            T.StructField("avg_age", T.DoubleType()),
            T.StructField("completion_rate", T.DecimalType(5, 2)),
            T.StructField(STAMP, T.TimestampType()),
        ]
    ),
    "avg_time_to_complete": T.StructType(
        [T.StructField("avg_time_to_complete", T.DoubleType()), T.StructField(STAMP, T.TimestampType())]
    ),
}


@dataclass
class RefreshReport:
    """Rows written per (layer, table), in the order written."""

    rows: list[tuple[str, str, int]] = field(default_factory=list)

    def add(self, layer: str, table: str, n: int) -> None:
        self.rows.append((layer, table, n))

    def to_df(self, spark: SparkSession, with_layer: bool = True) -> DataFrame:
        if with_layer:
            schema = "layer string, table_name string, rows bigint"
            return spark.createDataFrame(self.rows, schema)
        return spark.createDataFrame([(t, n) for _, t, n in self.rows], "table_name string, rows bigint")


LANDING_FORMATS = ("parquet", "csv")


def land_to_bronze(
    spark: SparkSession,
    landing_root: str,
    lake_root: str,
    run_ts: dt.datetime | None = None,
    landing_format: str = "parquet",
) -> RefreshReport:
    """Copy members, offer_events and offer_catalog unchanged into bronze with one load stamp.

    Landing tables are Parquet tables <root>/<name>.parquet, or with
    landing_format="csv" folders <root>/<name> of CSV files with a header.
    When one of them is missing, nothing is written. What the lake excludes stays out.
    """
    if landing_format not in LANDING_FORMATS:
        raise ValueError(f"landing_format must be one of {LANDING_FORMATS}")
    run_ts = run_ts or lake.run_timestamp()
    report = RefreshReport()
    if landing_format == "csv":
        landed = {name: landing.read_csv_table(spark, landing_root, name) for name in BRONZE_TABLES}
    else:
        landed = {name: landing.read_landing(spark, landing_root, name, spread_small=False) for name in BRONZE_TABLES}
    for name, df in landed.items():
        df = exclusions.admitted(df, lake_root)
        path = lake.write_layer(df, lake_root, lake.BRONZE, name, mode="overwrite", run_ts=run_ts)
        report.add(lake.BRONZE, name, lake.row_count(spark, path))
    return report


def require_tables(spark: SparkSession, lake_root: str, layer: str, names: Sequence[str]) -> None:
    """Raises FileNotFoundError when a table of a layer was never written."""
    missing = [name for name in names if not lake.table_exists(spark, lake.layer_path(lake_root, layer, name))]
    if missing:
        raise FileNotFoundError(f"{lake_root} has no {layer} tables {missing}")


def read_bronze(spark: SparkSession, lake_root: str, name: str) -> DataFrame:
    """The rows of a bronze table that the lake doesn't exclude.

    They are spread over the cores when the table reads as fewer splits, as its text is parsed next.
    """
    schema = schemas.stamped(schemas.LANDING[name], STAMP)
    table = landing.spread(lake.read_table(spark, lake.layer_path(lake_root, lake.BRONZE, name), schema))
    return exclusions.admitted(table, lake_root)


def silver_tables(spark: SparkSession, lake_root: str) -> dict[str, DataFrame]:
    """The three cleaning queries over bronze, each row carrying its bronze load stamp."""
    return {
        "members": cleaning.clean_members(read_bronze(spark, lake_root, "members"), keep=[STAMP]),
        "events": cleaning.clean_offer_events(read_bronze(spark, lake_root, "offer_events"), keep=[STAMP]),
        "offers": cleaning.clean_offer_catalog(read_bronze(spark, lake_root, "offer_catalog"), keep=[STAMP]),
    }


def bronze_to_silver(
    spark: SparkSession, lake_root: str, run_ts: dt.datetime | None = None
) -> RefreshReport:
    """Clean the bronze tables and write silver members, events (by event) and offers (by offer_type)."""
    require_tables(spark, lake_root, lake.BRONZE, BRONZE_TABLES)
    run_ts = run_ts or lake.run_timestamp()
    report = RefreshReport()
    for name, df in silver_tables(spark, lake_root).items():
        df = lake.stamp(df, UPDATED, run_ts)
        path = lake.write_layer(
            df, lake_root, lake.SILVER, name, mode="overwrite", partition_by=SILVER_PARTITIONS[name], add_timestamp=False
        )
        report.add(lake.SILVER, name, lake.row_count(spark, path))
    return report


def read_silver(spark: SparkSession, lake_root: str, name: str) -> DataFrame:
    """A silver table with its declared column order and types."""
    path = lake.layer_path(lake_root, lake.SILVER, name)
    return lake.read_table(spark, path, SILVER_SCHEMAS[name], SILVER_PARTITIONS[name])


def gold_tables(spark: SparkSession, lake_root: str) -> dict[str, DataFrame]:
    """The three gold answers computed from silver."""
    members = read_silver(spark, lake_root, "members")
    events = read_silver(spark, lake_root, "events")
    offers = read_silver(spark, lake_root, "offers")
    return {
        "channel_effectiveness": gold.channel_effectiveness(events, offers),
        "age_analysis": gold.age_analysis(members, events),
        "avg_time_to_complete": gold.avg_time_to_complete(events),
    }


def silver_to_gold(spark: SparkSession, lake_root: str, run_ts: dt.datetime | None = None) -> RefreshReport:
    """Write the gold tables from silver; avg_time_to_complete always holds one row."""
    require_tables(spark, lake_root, lake.SILVER, SILVER_TABLES)
    run_ts = run_ts or lake.run_timestamp()
    report = RefreshReport()
    for name, df in gold_tables(spark, lake_root).items():
        path = lake.write_layer(df.coalesce(1), lake_root, lake.GOLD, name, mode="overwrite", run_ts=run_ts)
        report.add(lake.GOLD, name, lake.row_count(spark, path))
    return report


def read_gold(spark: SparkSession, lake_root: str, name: str) -> DataFrame:
    return lake.read_table(spark, lake.layer_path(lake_root, lake.GOLD, name), GOLD_SCHEMAS[name])


class RefreshError(RuntimeError):
    """A step of the refresh failed; tables written before it stay as they are."""

    def __init__(self, step: str, report: RefreshReport, cause: BaseException):
        super().__init__(f"refresh stopped at {step}: {cause}")
        self.step = step
        self.report = report


def full_refresh(
    spark: SparkSession,
    landing_root: str,
    lake_root: str,
    run_ts: dt.datetime | None = None,
    landing_format: str = "parquet",
) -> RefreshReport:
    """Rebuild bronze, silver and gold in order, stopping at the first failing step."""
    run_ts = run_ts or lake.run_timestamp()
    report = RefreshReport()
    steps = (
        ("land_to_bronze", lambda: land_to_bronze(spark, landing_root, lake_root, run_ts, landing_format)),
        ("bronze_to_silver", lambda: bronze_to_silver(spark, lake_root, run_ts)),
        ("silver_to_gold", lambda: silver_to_gold(spark, lake_root, run_ts)),
    )
    for step, run in steps:
        try:
            report.rows.extend(run().rows)
        except Exception as exc:
            raise RefreshError(step, report, exc) from exc
    return report


def rerun_layer(
    spark: SparkSession, landing_root: str, lake_root: str, layer: str = lake.SILVER, run_ts: dt.datetime | None = None
) -> DataFrame:
    """Rebuild one layer of a refreshed lake from the layer before it; the others stay as they are.

    Silver and gold need no landing tables. A missing source table stops the run before it
    writes. Returns the rows of every table of the lake, and whether it was rebuilt.
    """
    rebuild = {
        lake.BRONZE: lambda: land_to_bronze(spark, landing_root, lake_root, run_ts),
        lake.SILVER: lambda: bronze_to_silver(spark, lake_root, run_ts),
        lake.GOLD: lambda: silver_to_gold(spark, lake_root, run_ts),
    }
    if layer not in rebuild:
        raise ValueError(f"layer must be one of {tuple(rebuild)}")
    rebuild[layer]()
    rows = [
        (held, name, lake.row_count(spark, lake.layer_path(lake_root, held, name)), held == layer)
        for held, names in LAYERS.items()
        for name in names
    ]
    return spark.createDataFrame(rows, "layer string, table_name string, rows bigint, rebuilt boolean")


def silver_to_metric_tables(spark: SparkSession, lake_root: str, run_ts: dt.datetime | None = None) -> DataFrame:
    """Write the gold customer, offer and daily metric tables from silver, without parsing landing text again.

    Returns each table's rows, receipts and completions. The sums differ where a table leaves
    events out: those of unknown customers, of offers outside the catalog, or without a time.
    """
    require_tables(spark, lake_root, lake.SILVER, SILVER_TABLES)
    run_ts = run_ts or lake.run_timestamp()
    members, events, catalog = (stamp_free(read_silver(spark, lake_root, name)) for name in SILVER_TABLES)
    metrics = {
        "customer_metrics": customers.customer_metrics(members, events),
        "offer_metrics": offers.offer_metrics(events, catalog),
        "daily_metrics": daily.daily_metrics(events),
    }
    totals = []
    for name, df in metrics.items():
        path = lake.write_layer(df, lake_root, lake.GOLD, name, run_ts=run_ts)
        sums = [F.coalesce(F.sum(c), F.lit(0)).cast("bigint") for c in METRIC_TABLES[name]]
        total = lake.read_table(spark, path, df.schema).agg(
            F.count("*").alias("rows"), sums[0].alias("receipts"), sums[1].alias("completions")
        )
        totals.append(total.select(F.lit(name).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, totals)


def stamp_free(df: DataFrame) -> DataFrame:
    """df without its audit columns, for comparing runs."""
    return df.drop(*[c for c in (STAMP, UPDATED) if c in df.columns])


@dataclass
class GatedRefresh:
    """The quality gate's rows and whether silver was written."""

    gate: DataFrame
    passed: bool


def gated_silver_refresh(
    spark: SparkSession, landing_root: str, lake_root: str, max_failed_share: float, run_ts: dt.datetime | None = None
) -> GatedRefresh:
    """Land bronze, check quality, and write silver only when every rule passes.

    The report is written to <lake_root>/quality/report either way. When a
    rule fails, the silver tables keep their previous content.
    """
    run_ts = run_ts or lake.run_timestamp()
    land_to_bronze(spark, landing_root, lake_root, run_ts)
    bronze = {name: stamp_free(read_bronze(spark, lake_root, name)) for name in BRONZE_TABLES}
    report = quality.quality_report(bronze["members"], bronze["offer_events"], bronze["offer_catalog"])
    path = lake.write_layer(report, lake_root, "quality", "report", run_ts=run_ts)
    gate = quality.quality_gate(stamp_free(spark.read.parquet(path)), max_failed_share)
    passed = gate.where(~F.col("passed")).limit(1).count() == 0
    if passed:
        bronze_to_silver(spark, lake_root, run_ts)
    return GatedRefresh(gate=gate, passed=passed)


TERMINAL_EVENTS, RECOVERED_TERMINAL_EVENTS = "terminal_events", "recovered_terminal_events"


def ingest_terminal_exports(spark: SparkSession, lines: DataFrame, lake_root: str) -> DataFrame:
    """Append records of accepted terminal lines not yet in bronze terminal_events; return the table."""
    return _append_terminal_records(spark, terminal.terminal_records(lines), lake_root, TERMINAL_EVENTS)


def _append_terminal_records(spark: SparkSession, records: DataFrame, lake_root: str, table: str) -> DataFrame:
    path = lake.layer_path(lake_root, lake.BRONZE, table)
    existing = spark.read.parquet(path) if lake.table_exists(spark, path) else None
    new = terminal.append_new_records(exclusions.admitted(records, lake_root), existing)
    lake.write_table(new, path, mode="append", add_timestamp=True)
    return lake.read_table(spark, path, records.schema)


def recover_terminal_files(spark: SparkSession, lines: DataFrame, lake_root: str) -> DataFrame:
    """Append records of files with a bad header to bronze recovered_terminal_events; return the table.

    The lines that are no records replace the quarantine table unrecovered_terminal_lines.
    """
    read = terminal.read_rejected_files(lines)
    left = read.where(F.col("reason").isNotNull()).select("source_file", "line_no", "reason")
    lake.write_layer(left, lake_root, "quarantine", "unrecovered_terminal_lines", add_timestamp=False)
    records = read.where(F.col("reason").isNull()).drop("reason")
    return _append_terminal_records(spark, records, lake_root, RECOVERED_TERMINAL_EVENTS)


def write_silver_events(events: DataFrame, lake_root: str, run_ts: dt.datetime) -> str:
    """Replace the silver events, which keep their bronze load stamps; returns the table's path."""
    events = lake.stamp(events, UPDATED, run_ts)
    partition = SILVER_PARTITIONS["events"]
    return lake.write_layer(events, lake_root, lake.SILVER, "events", partition_by=partition, add_timestamp=False)


def merge_event_feeds(spark: SparkSession, lake_root: str, run_ts: dt.datetime | None = None) -> DataFrame:
    """Write bronze offer_events and terminal_events as one silver events table and rebuild gold.

    Returns the silver events with the feed that each came from. The other silver tables must
    exist. Merging again gives the same rows.
    """
    run_ts = run_ts or lake.run_timestamp()
    schema = schemas.stamped(schemas.EVENT_RECORDS, STAMP)
    exported = lake.read_table(spark, lake.layer_path(lake_root, lake.BRONZE, TERMINAL_EVENTS), schema)
    merged = cleaning.merge_event_feeds(read_bronze(spark, lake_root, "offer_events"), exported, keep=[STAMP])
    path = write_silver_events(merged, lake_root, run_ts)
    silver_to_gold(spark, lake_root, run_ts)
    return lake.read_table(spark, path, merged.schema, SILVER_PARTITIONS["events"]).drop(STAMP)


# DuckDB statements of the row counts each step reports, used to test them.
LAND_TO_BRONZE_SQL = """
SELECT 'members' AS table_name, count(*) AS rows FROM members
UNION ALL SELECT 'offer_events', count(*) FROM offer_events
UNION ALL SELECT 'offer_catalog', count(*) FROM offer_catalog
"""

BRONZE_TO_SILVER_SQL = cleaning.with_clean_tables("""
SELECT 'members' AS table_name, count(*) AS rows FROM clean_members
UNION ALL SELECT 'events', count(*) FROM clean_offer_events
UNION ALL SELECT 'offers', count(*) FROM clean_offer_catalog
""")

SILVER_TO_GOLD_SQL = cleaning.with_clean_tables("""
SELECT 'channel_effectiveness' AS table_name,
       (SELECT count(DISTINCT channel) FROM clean_offer_events JOIN clean_offer_catalog USING (offer_id)) AS rows
UNION ALL
SELECT 'age_analysis', (SELECT count(DISTINCT CASE WHEN age < 20 THEN 'Under 20' WHEN age < 30 THEN '20-29'
                               WHEN age < 40 THEN '30-39' WHEN age < 50 THEN '40-49' WHEN age < 60 THEN '50-59'
                               WHEN age < 70 THEN '60-69' ELSE '70+' END)
                        FROM clean_members JOIN clean_offer_events USING (customer_id)
                        WHERE event IN ('offer received', 'offer completed'))
UNION ALL
SELECT 'avg_time_to_complete', 1
""")

FULL_REFRESH_SQL = (
    "SELECT 'bronze' AS layer, table_name, rows FROM (" + LAND_TO_BRONZE_SQL + ")\nUNION ALL\n"
    "SELECT 'silver', table_name, rows FROM (" + BRONZE_TO_SILVER_SQL + ")\nUNION ALL\n"
    "SELECT 'gold', table_name, rows FROM (" + SILVER_TO_GOLD_SQL + ")"
)

SILVER_TO_METRIC_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, count(*) AS rows, CAST(coalesce(sum({METRIC_TABLES[name][0]}), 0) AS BIGINT) AS receipts, "
    f"CAST(coalesce(sum({METRIC_TABLES[name][1]}), 0) AS BIGINT) AS completions FROM ({sql})"
    for name, sql in {
        "customer_metrics": customers.CUSTOMER_METRICS_SQL,
        "offer_metrics": offers.OFFER_METRICS_SQL,
        "daily_metrics": daily.DAILY_METRICS_SQL,
    }.items()
)

RERUN_SILVER_SQL = f"SELECT *, layer = 'silver' AS rebuilt FROM ({FULL_REFRESH_SQL})"

QUALITY_GATE_SQL = (
    "SELECT table_name, rule, failed_share, coalesce(failed_share <= 0.05, true) AS passed FROM ("
    + quality.QUALITY_REPORT_SQL
    + ")"
)

MERGE_EVENT_FEEDS_SQL = f"""
WITH feeds AS (
  SELECT customer_id, event, value, time, 'landing' AS source_file, landed_at FROM offer_events
  UNION ALL SELECT customer_id, event, value, time, 'terminal', NULL FROM ({terminal.INGEST_TERMINAL_EXPORTS_SQL})
),
parsed AS ({cleaning.PARSED_OFFER_EVENTS_SQL.replace("FROM offer_events", "FROM feeds")})
SELECT customer_id, event, time, offer_id, amount, reward,
       CASE WHEN first_feed = last_feed THEN first_feed ELSE 'both' END AS feed
FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id, event, time, offer_id
                               ORDER BY amount ASC NULLS LAST, reward ASC NULLS LAST) AS rn,
         min(source_file) OVER (PARTITION BY customer_id, event, time, offer_id) AS first_feed,
         max(source_file) OVER (PARTITION BY customer_id, event, time, offer_id) AS last_feed
  FROM parsed
)
WHERE rn = 1
"""
