"""The regular run: take in what landed since the last run and bring silver and gold up to date.

Cleaning keeps the best row per key, and the best of all rows is the best of those kept before
and those that are new. So a run reads only new landing rows, merges them with the kept rows of
the customers and days that they touch, and leaves other days' files alone. The end of each run
is noted last: a run that was interrupted takes the same rows again, and merging a row twice
changes nothing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from offerlake.functions import parsing as P
from offerlake.functions.measures import HOURS_PER_DAY
from offerlake.operators import cleaning
from offerlake.operators.members import ATTRS, RAW_COLUMNS, RAW_SCHEMA
from offerlake.plans import gold, pipeline
from offerlake.sources import exclusions, lake, landing, schemas

#: When the runs of a first load over a study's history take place, the last one without a limit.
RUN_TIMES = (dt.datetime(2026, 11, 9, tzinfo=dt.timezone.utc), dt.datetime(2026, 11, 23, tzinfo=dt.timezone.utc), None)

RUNS_SCHEMA = T.StructType([T.StructField("run", T.IntegerType()), T.StructField("until", T.TimestampType())])
#: Silver events are partitioned by day; days beyond this number and unreadable ones share a partition.
DAY, LAST_DAY, OTHER_DAY = "day", 36_500, -1
DAY_SCHEMA = T.StructType([*schemas.CLEAN_OFFER_EVENTS.fields, T.StructField(DAY, T.IntegerType())])


def _smallest(columns: Sequence[str]) -> Column:
    """The values of a row so that the smallest struct has the smallest values, nulls last."""
    return F.struct(*[c for v in columns for c in (F.col(v).isNull().alias(f"no_{v}"), F.col(v))])


def _changes(merged: DataFrame, columns: Sequence[str], taken: int, rows: int, name: str) -> DataFrame:
    """One report row; merged has before and after, structs of the columns, for every touched key."""
    same = reduce(Column.__and__, [F.col(f"before.{c}").eqNullSafe(F.col(f"after.{c}")) for c in columns])
    return merged.agg(
        F.lit(name).alias("table_name"),
        F.lit(taken).cast("bigint").alias("rows_taken"),
        F.count_if(F.col("before").isNull() & F.col("after").isNotNull()).alias("inserted"),
        F.count_if(F.col("before").isNotNull() & ~same).alias("updated"),
        F.lit(rows).cast("bigint").alias("rows"),
    )


def merge_events(spark: SparkSession, lake_root: str, new: DataFrame) -> DataFrame:
    """Merge new event rows into silver events, rewriting only the days they touch; returns the report row."""
    path = lake.layer_path(lake_root, lake.SILVER, "events")
    day = F.floor(P.read_time("time") / HOURS_PER_DAY)
    parsed = cleaning.parse_events(new).withColumn(DAY, F.when(day.between(0, LAST_DAY), day).otherwise(OTHER_DAY).cast("int"))
    parsed = lake.stored(parsed)
    days = [row[0] for row in parsed.select(DAY).distinct().collect()]
    kept = lake.read_table(spark, path, DAY_SCHEMA).where(F.col(DAY).isin(days))
    both = kept.withColumn("kept", F.lit(True)).unionByName(parsed.withColumn("kept", F.lit(False)))
    values = _smallest(["amount", "reward"])
    merged = lake.stored(
        both.groupBy(*cleaning.EVENT_KEY, DAY).agg(F.min(F.when(F.col("kept"), values)).alias("before"), F.min(values).alias("after"))
    )
    silver = merged.select(*cleaning.EVENT_KEY, "after.amount", "after.reward", DAY).hint("rebalance", DAY)
    silver.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(DAY).parquet(path)
    return _changes(merged, ["amount", "reward"], parsed.count(), lake.row_count(spark, path), "events")


def merge_members(spark: SparkSession, lake_root: str, new: DataFrame) -> DataFrame:
    """Merge new member rows into silver members; returns the report row.

    The raw text of each customer's kept row stays beside the typed table, as it decides between
    rows that landed together.
    """
    path, raw_path = (lake.layer_path(lake_root, layer, "members") for layer in (lake.SILVER, "_state"))
    valid = cleaning.members_with_blanks_as_null(new.select(*RAW_COLUMNS)).where(cleaning.member_is_valid())
    both = lake.read_table(spark, raw_path, RAW_SCHEMA).withColumn("kept", F.lit(True))
    both = both.unionByName(valid.withColumn("kept", F.lit(False)))
    # The latest row wins, so the smallest negative time comes first.
    both = both.withColumn("age_of_row", -F.unix_micros("landed_at"))
    values = _smallest(["age_of_row", *ATTRS])
    found = both.groupBy("customer_id").agg(F.min(F.when(F.col("kept"), values)).alias("old"), F.min(values).alias("new"))
    landed = F.timestamp_micros(-F.col("new.age_of_row")).alias("landed_at")
    found = lake.stored(found)
    raw = found.select("customer_id", *[f"new.{c}" for c in ATTRS], landed)
    raw.write.mode("overwrite").parquet(raw_path)
    typed = {
        side: cleaning.type_member_columns(found.where(F.col(side).isNotNull()).select("customer_id", *[f"{side}.{c}" for c in ATTRS]))
        for side in ("old", "new")
    }
    typed["new"].write.mode("overwrite").parquet(path)
    row = F.struct(*ATTRS)
    merged = typed["new"].select("customer_id", row.alias("after")).join(
        typed["old"].select("customer_id", row.alias("before")), "customer_id", "left"
    )
    return _changes(merged, ATTRS, new.count(), lake.row_count(spark, path), "members")


def write_gold(spark: SparkSession, lake_root: str, run_ts: dt.datetime) -> None:
    """The three gold answers from the silver tables of this lake."""
    members = lake.read_table(spark, lake.layer_path(lake_root, lake.SILVER, "members"), schemas.CLEAN_MEMBERS)
    events = lake.read_table(spark, lake.layer_path(lake_root, lake.SILVER, "events"), DAY_SCHEMA).drop(DAY)
    offers = lake.read_table(spark, lake.layer_path(lake_root, lake.SILVER, "offers"), schemas.CLEAN_OFFER_CATALOG)
    answers = {
        "channel_effectiveness": gold.channel_effectiveness(events, offers),
        "age_analysis": gold.age_analysis(members, events),
        "avg_time_to_complete": gold.avg_time_to_complete(events),
    }
    for name, answer in answers.items():
        lake.write_layer(answer.coalesce(1), lake_root, lake.GOLD, name, run_ts=run_ts)


def refresh(spark: SparkSession, landing_root: str, lake_root: str, until: dt.datetime | None = None) -> DataFrame:
    """One run over the rows that landed before `until` and that no earlier run took.

    Without `until`, all rows there are count. Returns run, table_name, rows_taken, inserted,
    updated and rows for members and events.
    """
    runs_path = lake.layer_path(lake_root, exclusions.CONTROL, "refresh_runs")
    last = lake.read_table(spark, runs_path, RUNS_SCHEMA).agg(F.max("run"), F.max("until")).first()
    run, since = (last[0] or 0) + 1, last[1]
    tables = {name: landing.read_landing(spark, landing_root, name) for name in ("members", "offer_events")}
    if until is None:
        newest = [table.agg(F.max("landed_at")).first()[0] for table in tables.values()]
        newest = [t for t in newest if t is not None]
        until = max(newest) + dt.timedelta(microseconds=1) if newest else since
    for name, table in tables.items():
        fresh = F.lit(True) if since is None else F.col("landed_at") >= F.lit(since)
        fresh = fresh & (F.lit(False) if until is None else F.col("landed_at") < F.lit(until))
        tables[name] = exclusions.admitted(table.where(fresh), lake_root)
    reports = [merge_members(spark, lake_root, tables["members"]), merge_events(spark, lake_root, tables["offer_events"])]
    report = lake.checkpointed(reduce(DataFrame.unionByName, reports))
    catalog = cleaning.clean_offer_catalog(landing.read_offer_catalog(spark, landing_root))
    lake.write_layer(catalog, lake_root, lake.SILVER, "offers", add_timestamp=False)
    write_gold(spark, lake_root, lake.run_timestamp())
    if until is not None and (since is None or until.timestamp() > since.timestamp()):
        spark.createDataFrame([(run, until)], RUNS_SCHEMA).write.mode("append").parquet(runs_path)
    return report.select(F.lit(run).alias("run"), "*")


def incremental_refresh(
    spark: SparkSession, landing_root: str, lake_root: str, times: Sequence[dt.datetime | None] = RUN_TIMES
) -> DataFrame:
    """The reports of one run at each of the given times (see refresh)."""
    return reduce(DataFrame.unionByName, [refresh(spark, landing_root, lake_root, until) for until in times])
