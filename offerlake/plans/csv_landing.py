"""Landing of CSV files into bronze, record by record.

The files customers.csv, events.csv and offers.csv (each a file or a folder of files) become
bronze tables of the same names. A record whose fields don't match the header goes to a
quarantine table with its text and the reason, instead of being padded, cut or shifted.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlake.sources import lake, landing, schemas

TOO_SHORT, TOO_LONG = "too few fields", "too many fields"

#: The columns of each file, in the order of its header.
CSV_TABLES = {
    "customers": ("customer_id", "became_member_on", "gender", "age", "income"),
    "events": schemas.EVENT_RECORD_FIELDS,
    "offers": tuple(schemas.OFFER_CATALOG.fieldNames()),
}


def land_csv_table(spark: SparkSession, csv_root: str, lake_root: str, name: str, run_ts: dt.datetime) -> DataFrame:
    """Write one file's records to bronze and quarantine, and return a row per column of what landed.

    The columns are table_name, column_name, rows, filled (values neither null nor empty),
    characters (of the filled values), too_short and too_long (quarantined records).
    """
    columns = CSV_TABLES[name]
    # Parsed once for both tables.
    records = lake.checkpointed(landing.read_csv_records(spark, f"{csv_root.rstrip('/')}/{name}.csv", columns))
    broken = F.col(landing.BROKEN)
    reason = F.when(landing.csv_field_count(broken) < len(columns), TOO_SHORT).otherwise(TOO_LONG)
    intact = lake.write_layer(records.where(broken.isNull()).select(*columns), lake_root, lake.BRONZE, name, run_ts=run_ts)
    rejected = records.where(broken.isNotNull()).select(broken.alias("record"), reason.alias("reason"))
    aside = lake.write_layer(rejected, lake_root, "quarantine", f"{name}_records", run_ts=run_ts)
    landed = lake.read_table(spark, intact, records.select(*columns).schema)
    lengths = [F.coalesce(F.sum(F.char_length(c)), F.lit(0)).alias(f"{c}_characters") for c in columns]
    filled = [F.count_if(F.col(c) != "").alias(f"{c}_filled") for c in columns]
    counts = landed.agg(F.count("*").alias("rows"), *filled, *lengths).crossJoin(  # one row each
        lake.read_table(spark, aside, rejected.schema).agg(
            F.count_if(F.col("reason") == TOO_SHORT).alias("too_short"),
            F.count_if(F.col("reason") == TOO_LONG).alias("too_long"),
        )
    )
    per_column = [
        F.struct(F.lit(c).alias("column_name"), F.col(f"{c}_filled").alias("filled"), F.col(f"{c}_characters").alias("characters"))
        for c in columns
    ]
    unfolded = counts.select("rows", "too_short", "too_long", F.explode(F.array(*per_column)).alias("c"))
    return unfolded.select(
        F.lit(name).alias("table_name"), "c.column_name", "rows", "c.filled", "c.characters", "too_short", "too_long"
    )


def land_csv_files(spark: SparkSession, csv_root: str, lake_root: str, run_ts: dt.datetime | None = None) -> DataFrame:
    """Land the three CSV files, replacing their bronze tables, with one load stamp (see land_csv_table)."""
    run_ts = run_ts or lake.run_timestamp()
    landed = [land_csv_table(spark, csv_root, lake_root, name, run_ts) for name in CSV_TABLES]
    return reduce(DataFrame.unionByName, landed)


# DuckDB statement of what lands from files that hold the landing tables' rows, used to test the plan above.
LAND_CSV_FILES_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS table_name, '{column}' AS column_name, count(*) AS rows,
       count(*) FILTER ({column} <> '') AS filled, CAST(coalesce(sum(length({column})), 0) AS BIGINT) AS characters
FROM {table}"""
    for (name, columns), table in zip(CSV_TABLES.items(), ("members", "offer_events", "offer_catalog"), strict=True)
    for column in columns
)
