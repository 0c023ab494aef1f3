"""Taking data back out of a lake: a faulty event file, or customers who asked for erasure.

Both jobs first note what must stay out (see sources.exclusions) and then rewrite the tables, so
a run that was interrupted can simply be repeated. The landing tables are only read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlake.operators import cleaning
from offerlake.plans import pipeline
from offerlake.sources import exclusions, lake
from offerlake.streaming import events as event_stream
from offerlake.streaming import reminders


def largest_event_file(spark: SparkSession, lake_root: str) -> str | None:
    """The source file with the most rows in bronze offer_events, the smallest name among equals."""
    files = pipeline.read_bronze(spark, lake_root, "offer_events").groupBy("source_file").count()
    row = files.orderBy(F.col("count").desc(), "source_file").first()
    return row and row["source_file"]


def events_with_and_without(events: DataFrame, source_file: str) -> DataFrame:
    """Per event key: from_file (whether the file has a row of it), and its values before and after.

    before and after hold the amount, the reward and the load stamp that clean_offer_events keeps,
    from all rows and from those of other files; after is null when there are none. One
    aggregation gives both, and combines rows before they are shuffled.
    """
    parsed = cleaning.parse_events(events, keep=["source_file", pipeline.STAMP])
    values = ("amount", "reward", pipeline.STAMP)
    row = F.struct(*[c for v in values for c in (F.col(v).isNull().alias(f"no_{v}"), F.col(v))])  # nulls last
    own = F.col("source_file").eqNullSafe(F.lit(source_file))
    return parsed.groupBy(*cleaning.EVENT_KEY).agg(
        F.bool_or(own).alias("from_file"), F.min(row).alias("before"), F.min(F.when(~own, row)).alias("after")
    )


def withdraw_event_file(
    spark: SparkSession, lake_root: str, source_file: str, run_ts: dt.datetime | None = None
) -> DataFrame:
    """Take an event landing file out of silver events, rebuild gold, and keep the file out of later loads.

    Returns the event keys that are gone (change 'removed') or have other values ('replaced'),
    with the amount and reward before and after. A file that bronze doesn't hold changes
    nothing and gives no rows.
    """
    run_ts = run_ts or lake.run_timestamp()
    pipeline.require_tables(spark, lake_root, lake.BRONZE, pipeline.BRONZE_TABLES)
    compared = lake.checkpointed(
        events_with_and_without(pipeline.read_bronze(spark, lake_root, "offer_events"), source_file)
    )
    named = spark.createDataFrame([(source_file,)], "source_file string")
    exclusions.exclude(lake_root, exclusions.WITHDRAWN_FILES, F.col("source_file"), named)
    left = compared.where(F.col("after").isNotNull()).select(
        *cleaning.EVENT_KEY, *[f"after.{v}" for v in ("amount", "reward", pipeline.STAMP)]
    )
    pipeline.write_silver_events(left, lake_root, run_ts)
    pipeline.silver_to_gold(spark, lake_root, run_ts)
    same = [F.col(f"before.{v}").eqNullSafe(F.col(f"after.{v}")) for v in ("amount", "reward")]
    return compared.where(F.col("from_file") & (F.col("after").isNull() | ~(same[0] & same[1]))).select(
        *cleaning.EVENT_KEY,
        F.when(F.col("after").isNull(), "removed").otherwise("replaced").alias("change"),
        *[F.col(f"{when}.{v}").alias(f"{v}_{when}") for when in ("before", "after") for v in ("amount", "reward")],
    )


#: The tables with a customer_id, and the text column each is partitioned by.
CUSTOMER_TABLES = {
    (lake.BRONZE, "members"): None,
    (lake.BRONZE, "offer_events"): None,
    (lake.BRONZE, pipeline.TERMINAL_EVENTS): None,
    (lake.SILVER, "members"): None,
    (lake.SILVER, "events"): pipeline.SILVER_PARTITIONS["events"],
}


#: Tables with a customer_id that only some lakes have: their schema, if not the written one, and partition columns.
OPTIONAL_CUSTOMER_TABLES = {
    (lake.BRONZE, pipeline.RECOVERED_TERMINAL_EVENTS): (None, []),
    (lake.SILVER, "stream_events"): (event_stream.STREAM_EVENTS, [event_stream.BATCH]),
    (event_stream.STATE, "day_customers"): (event_stream.DAY_CUSTOMERS, [event_stream.BATCH]),
    (event_stream.STATE, "pair_steps"): (event_stream.PAIR_STEPS, [event_stream.BATCH]),
    (lake.GOLD, "offer_reminders"): (reminders.REMINDERS, [event_stream.BATCH, "after_last_file"]),
}


def _erased_rows(df: DataFrame, lake_root: str, path: str, partition_by: str | list[str] | None) -> tuple[int, int, int]:
    """Rewrite the table at path, which df reads, without the rows now excluded; rows before, erased and left."""
    before = lake.row_count(df.sparkSession, path)
    left = lake.stored(exclusions.admitted(df, lake_root))
    rows_left = left.count()
    if rows_left < before:
        lake.write_table(left, path, partition_by=partition_by, add_timestamp=False)
    return before, before - rows_left, rows_left


def erase_customers(
    spark: SparkSession, lake_root: str, requests: DataFrame, run_ts: dt.datetime | None = None
) -> DataFrame:
    """Erase the customers in requests (customer_id) from the lake, and keep them out of later loads.

    An id counts in any letter case and with any spaces around it. Rows without a customer_id
    stay. The tables of CUSTOMER_TABLES, and the optional ones that exist, are rewritten where they
    hold such rows, and gold is rebuilt. Returns rows_before, rows_erased and rows_left of each table.
    """
    tables = list(CUSTOMER_TABLES)
    for layer in (lake.BRONZE, lake.SILVER):
        pipeline.require_tables(spark, lake_root, layer, [name for held, name in tables if held == layer])
    exclusions.exclude(lake_root, exclusions.ERASED_CUSTOMERS, F.col("customer_id"), requests)
    counts = []
    for (layer, name), partition in CUSTOMER_TABLES.items():
        path = lake.layer_path(lake_root, layer, name)
        # The written schema, as tables of both layers also have load stamps.
        schema = pipeline.SILVER_SCHEMAS[name] if layer == lake.SILVER else spark.read.parquet(path).schema
        df = lake.read_table(spark, path, schema, partition)
        counts.append((layer, name, *_erased_rows(df, lake_root, path, partition)))
    for (layer, name), (schema, partition_by) in OPTIONAL_CUSTOMER_TABLES.items():
        path = lake.layer_path(lake_root, layer, name)
        if lake.table_exists(spark, path):
            df = lake.read_table(spark, path, schema or spark.read.parquet(path).schema)
            counts.append((layer, name, *_erased_rows(df, lake_root, path, partition_by)))
    pipeline.silver_to_gold(spark, lake_root, run_ts)
    return spark.createDataFrame(
        counts, "layer string, table_name string, rows_before bigint, rows_erased bigint, rows_left bigint"
    )


# DuckDB statement of what withdrawing the largest file changes, used to test the plan above.
WITHDRAW_EVENT_FILE_SQL = f"""
WITH f AS (SELECT source_file AS name FROM offer_events GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1),
parsed AS ({cleaning.PARSED_OFFER_EVENTS_SQL}),
ranked AS (
  SELECT *, source_file = (SELECT name FROM f) AS own,
         row_number() OVER (PARTITION BY customer_id, event, time, offer_id
                            ORDER BY amount NULLS LAST, reward NULLS LAST) AS place,
         row_number() OVER (PARTITION BY customer_id, event, time, offer_id, source_file = (SELECT name FROM f)
                            ORDER BY amount NULLS LAST, reward NULLS LAST) AS own_place
  FROM parsed
),
keys AS (
  SELECT customer_id, event, time, offer_id, bool_and(own) AS gone,
         max(amount) FILTER (place = 1) AS amount_before, max(reward) FILTER (place = 1) AS reward_before,
         max(amount) FILTER (NOT own AND own_place = 1) AS amount_after,
         max(reward) FILTER (NOT own AND own_place = 1) AS reward_after
  FROM ranked GROUP BY customer_id, event, time, offer_id HAVING bool_or(own)
)
SELECT customer_id, event, time, offer_id, CASE WHEN gone THEN 'removed' ELSE 'replaced' END AS change,
       amount_before, reward_before, amount_after, reward_after
FROM keys
WHERE gone OR amount_before IS DISTINCT FROM amount_after OR reward_before IS DISTINCT FROM reward_after
"""
