"""Runnable jobs: one function per query, taking (spark, root).

`root` is a folder holding the landing tables members.parquet,
offer_events.parquet, offer_catalog.parquet and event_lines.parquet. Jobs
that need only cleaned tables also take the root of a lake and read its
silver tables. Each function reads what it needs with the declared schemas
and returns a DataFrame; jobs that write lake tables do so under a fresh run folder in the
cluster's shared checkpoint folder and return the counts they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlake.operators import cleaning, members, quality
from offerlake.plans import csv_landing, customers, daily, gold, incremental, lapse, lift, offers, pipeline, propensity, removal, rewards, segments, sketches, uplift
from offerlake.sources import lake, landing, schemas, terminal

#: Stands for ids that a caller leaves out.
BUSIEST = "the busiest pair"


def _cleaned(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """A silver table when root is a lake that has it, so that no landing text is parsed again."""
    if not lake.table_exists(spark, lake.layer_path(root, lake.SILVER, name)):
        return None
    return pipeline.stamp_free(pipeline.read_silver(spark, root, name))


def _members(spark: SparkSession, root: str) -> DataFrame:
    silver = _cleaned(spark, root, "members")
    return cleaning.clean_members(landing.read_members(spark, root)) if silver is None else silver


def _events(spark: SparkSession, root: str) -> DataFrame:
    silver = _cleaned(spark, root, "events")
    return cleaning.clean_offer_events(landing.read_offer_events(spark, root)) if silver is None else silver


def _catalog(spark: SparkSession, root: str) -> DataFrame:
    silver = _cleaned(spark, root, "offers")
    return cleaning.clean_offer_catalog(landing.read_offer_catalog(spark, root)) if silver is None else silver


# Cleaning.


def clean_members(spark: SparkSession, root: str) -> DataFrame:
    return _members(spark, root)


def clean_offer_events(spark: SparkSession, root: str) -> DataFrame:
    return _events(spark, root)


def clean_offer_catalog(spark: SparkSession, root: str) -> DataFrame:
    return _catalog(spark, root)


# Gold answers and notebook lookups.


def channel_effectiveness(spark: SparkSession, root: str) -> DataFrame:
    return gold.channel_effectiveness(_events(spark, root), _catalog(spark, root))


def age_analysis(spark: SparkSession, root: str) -> DataFrame:
    return gold.age_analysis(_members(spark, root), _events(spark, root))


def avg_time_to_complete(spark: SparkSession, root: str) -> DataFrame:
    return gold.avg_time_to_complete(_events(spark, root))


def avg_time_to_complete_latest(spark: SparkSession, root: str) -> DataFrame:
    return gold.avg_time_to_complete_latest(_events(spark, root))


def offer_coverage(spark: SparkSession, root: str) -> DataFrame:
    return gold.offer_coverage(_events(spark, root), _catalog(spark, root))


def offer_coverage_notebook(spark: SparkSession, root: str) -> DataFrame:
    return gold.offer_coverage_notebook(_events(spark, root), _catalog(spark, root))


def completed_offer_ids(spark: SparkSession, root: str) -> DataFrame:
    return gold.completed_offer_ids(_events(spark, root))


def customer_offer_history(
    spark: SparkSession, root: str, customer_id: str | None = BUSIEST, offer_id: str | None = BUSIEST
) -> DataFrame:
    """One customer's history for one offer; without ids, the busiest pair's. A null id has no rows."""
    events = _events(spark, root)
    if customer_id is BUSIEST and offer_id is BUSIEST:
        return gold.history_of_busiest_pair(events)
    return gold.customer_offer_history(events, customer_id, offer_id)


# Customer metrics.


def customer_metrics(spark: SparkSession, root: str) -> DataFrame:
    return customers.customer_metrics(_members(spark, root), _events(spark, root))


def customer_segments(spark: SparkSession, root: str) -> DataFrame:
    return customers.customer_segments(_members(spark, root), _events(spark, root))


def customer_profile_wide(spark: SparkSession, root: str) -> DataFrame:
    return customers.customer_profile_wide(_members(spark, root), _events(spark, root))


def completer_age_distribution(spark: SparkSession, root: str) -> DataFrame:
    return customers.completer_age_distribution(_members(spark, root), _events(spark, root))


def income_analysis(spark: SparkSession, root: str) -> DataFrame:
    return customers.income_analysis(_members(spark, root), _events(spark, root))


def demographic_completion_rollup(spark: SparkSession, root: str) -> DataFrame:
    return customers.demographic_completion_rollup(_members(spark, root), _events(spark, root))


def membership_cohorts(spark: SparkSession, root: str) -> DataFrame:
    return customers.membership_cohorts(_members(spark, root), _events(spark, root))


def member_retention_by_cohort(spark: SparkSession, root: str) -> DataFrame:
    return customers.member_retention_by_cohort(_members(spark, root), _events(spark, root))


def membership_growth(spark: SparkSession, root: str) -> DataFrame:
    return customers.membership_growth(_members(spark, root))


def top_spenders(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    return customers.top_spenders(_events(spark, root), k)


def inter_purchase_gaps(spark: SparkSession, root: str) -> DataFrame:
    return customers.inter_purchase_gaps(_events(spark, root))


# Offer metrics.


def offer_metrics(spark: SparkSession, root: str) -> DataFrame:
    return offers.offer_metrics(_events(spark, root), _catalog(spark, root))


def channel_effectiveness_by_offer_type(spark: SparkSession, root: str) -> DataFrame:
    return offers.channel_effectiveness_by_offer_type(_events(spark, root), _catalog(spark, root))


def channel_effectiveness_by_age_band(spark: SparkSession, root: str) -> DataFrame:
    return offers.channel_effectiveness_by_age_band(_members(spark, root), _events(spark, root), _catalog(spark, root))


def informational_offer_uplift(spark: SparkSession, root: str) -> DataFrame:
    return uplift.informational_offer_uplift(_events(spark, root), _catalog(spark, root))


def reward_cost_per_completion(spark: SparkSession, root: str) -> DataFrame:
    return uplift.reward_cost_per_completion(_events(spark, root), _catalog(spark, root))


def spend_lift_by_offer_type(spark: SparkSession, root: str) -> DataFrame:
    return lift.spend_lift_by_offer_type(_events(spark, root), _catalog(spark, root))


def channel_view_rate(spark: SparkSession, root: str) -> DataFrame:
    return offers.channel_view_rate(_events(spark, root), _catalog(spark, root))


def offer_type_summary(spark: SparkSession, root: str) -> DataFrame:
    return offers.offer_type_summary(_events(spark, root), _catalog(spark, root))


def time_to_complete_by_offer(spark: SparkSession, root: str) -> DataFrame:
    return offers.time_to_complete_by_offer(_events(spark, root))


def customer_offer_state(spark: SparkSession, root: str) -> DataFrame:
    return offers.customer_offer_state(_events(spark, root))


def top_offers_per_channel(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    return offers.top_offers_per_channel(_events(spark, root), _catalog(spark, root), k)


def offer_funnel(spark: SparkSession, root: str) -> DataFrame:
    return offers.offer_funnel(_events(spark, root), _catalog(spark, root))


def completion_within_duration(spark: SparkSession, root: str) -> DataFrame:
    return offers.completion_within_duration(_events(spark, root), _catalog(spark, root))


def offer_attribution(spark: SparkSession, root: str) -> DataFrame:
    return offers.offer_attribution(_events(spark, root), _catalog(spark, root))


def time_to_view_by_channel(spark: SparkSession, root: str) -> DataFrame:
    return offers.time_to_view_by_channel(_events(spark, root), _catalog(spark, root))


def daily_rewards_by_offer_type(spark: SparkSession, root: str) -> DataFrame:
    return offers.daily_rewards_by_offer_type(_events(spark, root), _catalog(spark, root))


def offer_influenced_spend(spark: SparkSession, root: str) -> DataFrame:
    return offers.offer_influenced_spend(_events(spark, root), _catalog(spark, root))


# Daily metrics.


def daily_metrics(spark: SparkSession, root: str, ticks_per_day: int = 24) -> DataFrame:
    return daily.daily_metrics(_events(spark, root), ticks_per_day)


def rolling_daily_metrics(spark: SparkSession, root: str) -> DataFrame:
    return daily.rolling_daily_metrics(_events(spark, root))


def hour_of_day_activity(spark: SparkSession, root: str) -> DataFrame:
    return daily.hour_of_day_activity(_events(spark, root))


def approx_daily_active_customers(spark: SparkSession, root: str) -> DataFrame:
    return daily.approx_daily_active_customers(_events(spark, root))


# Approximate summaries.


def approx_recipients_per_offer(spark: SparkSession, root: str) -> DataFrame:
    return sketches.approx_recipients_per_offer(_events(spark, root))


def spend_quantiles_by_age_band(spark: SparkSession, root: str) -> DataFrame:
    return sketches.spend_quantiles_by_age_band(_members(spark, root), _events(spark, root))


def time_to_complete_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return sketches.time_to_complete_quantiles(_events(spark, root))


# Rewards.


def reward_eligibility_audit(spark: SparkSession, root: str) -> DataFrame:
    """Completions whose reward breaks the terms of the offer."""
    return rewards.reward_eligibility_audit(
        landing.read_offer_events(spark, root), _events(spark, root), _catalog(spark, root)
    )


# Models.


def customer_kmeans_segments(spark: SparkSession, root: str, k: int = segments.SEGMENTS) -> DataFrame:
    return segments.kmeans_segments(_members(spark, root), _events(spark, root), k)


def completion_propensity(spark: SparkSession, root: str) -> DataFrame:
    return propensity.completion_propensity(_members(spark, root), _events(spark, root), _catalog(spark, root))


def lapsing_customers(spark: SparkSession, root: str) -> DataFrame:
    return lapse.lapsing_customers(_members(spark, root), _events(spark, root))


def next_best_offer(spark: SparkSession, root: str) -> DataFrame:
    return propensity.next_best_offer(_members(spark, root), _events(spark, root), _catalog(spark, root))


# The layered refresh. Each job writes under a fresh run folder.


def land_to_bronze(spark: SparkSession, root: str, lake_root: str | None = None) -> DataFrame:
    lake_root = lake_root or lake.run_folder(spark, "land_to_bronze", root)
    return pipeline.land_to_bronze(spark, root, lake_root).to_df(spark, with_layer=False)


def bronze_to_silver(spark: SparkSession, root: str, lake_root: str | None = None) -> DataFrame:
    """Silver from the bronze tables of lake_root; without one, bronze is landed in a new folder first."""
    if lake_root is None:
        lake_root = lake.run_folder(spark, "bronze_to_silver", root)
        pipeline.land_to_bronze(spark, root, lake_root)
    return pipeline.bronze_to_silver(spark, lake_root).to_df(spark, with_layer=False)


def silver_to_gold(spark: SparkSession, root: str, lake_root: str | None = None) -> DataFrame:
    """Gold from the silver tables of lake_root; without one, a new folder gets the earlier layers first."""
    if lake_root is None:
        lake_root = lake.run_folder(spark, "silver_to_gold", root)
        pipeline.land_to_bronze(spark, root, lake_root)
        pipeline.bronze_to_silver(spark, lake_root)
    return pipeline.silver_to_gold(spark, lake_root).to_df(spark, with_layer=False)


def full_refresh(
    spark: SparkSession, root: str, lake_root: str | None = None, landing_format: str = "parquet"
) -> DataFrame:
    """Bronze, silver and gold rebuilt from the landing tables (Parquet, or CSV folders)."""
    lake_root = lake_root or lake.run_folder(spark, "full_refresh", root)
    return pipeline.full_refresh(spark, root, lake_root, landing_format=landing_format).to_df(spark)


def incremental_refresh(spark: SparkSession, root: str, lake_root: str | None = None) -> DataFrame:
    """What the regular run took in and changed, for lake_root; a new lake gets its history in three runs."""
    if lake_root is not None:
        return incremental.refresh(spark, root, lake_root)
    return incremental.incremental_refresh(spark, root, lake.run_folder(spark, "incremental_refresh", root))


def rerun_layer(spark: SparkSession, root: str, lake_root: str | None = None, layer: str = lake.SILVER) -> DataFrame:
    """One layer of lake_root rebuilt from the layer before it; without lake_root, a new lake is filled first."""
    if lake_root is None:
        lake_root = lake.run_folder(spark, "rerun_layer", root)
        pipeline.full_refresh(spark, root, lake_root)
    return pipeline.rerun_layer(spark, root, lake_root, layer)


def silver_to_metric_tables(spark: SparkSession, root: str, lake_root: str | None = None) -> DataFrame:
    """Metric tables from the silver tables of lake_root; without one, a new folder gets the earlier layers first."""
    if lake_root is None:
        lake_root = lake.run_folder(spark, "silver_to_metric_tables", root)
        pipeline.land_to_bronze(spark, root, lake_root)
        pipeline.bronze_to_silver(spark, lake_root)
    return pipeline.silver_to_metric_tables(spark, lake_root)


def land_csv_files(spark: SparkSession, root: str, lake_root: str | None = None) -> DataFrame:
    """What landed in bronze, per column, from the files customers.csv, events.csv and offers.csv under root."""
    lake_root = lake_root or lake.run_folder(spark, "land_csv_files", root)
    return csv_landing.land_csv_files(spark, root, lake_root).drop("too_short", "too_long")


def quarantine_csv_records(spark: SparkSession, root: str, lake_root: str | None = None) -> DataFrame:
    """Records of the same files that landed, and those set aside for too few or too many fields."""
    lake_root = lake_root or lake.run_folder(spark, "quarantine_csv_records", root)
    return csv_landing.land_csv_files(spark, root, lake_root).select(
        "table_name", "column_name", F.col("rows").alias("landed"), "too_short", "too_long", "characters"
    )


def withdraw_event_file(
    spark: SparkSession, root: str, lake_root: str | None = None, source_file: str | None = None
) -> DataFrame:
    """Event keys that are gone or changed once a landing file, by default the largest, is taken out of silver.

    Without lake_root, a new lake is filled first.
    """
    if lake_root is None:
        lake_root = lake.run_folder(spark, "withdraw_event_file", root)
        pipeline.land_to_bronze(spark, root, lake_root)
        pipeline.bronze_to_silver(spark, lake_root)
    source_file = source_file or removal.largest_event_file(spark, lake_root)
    return removal.withdraw_event_file(spark, lake_root, source_file)


def erase_customers(spark: SparkSession, root: str, requests: str, lake_root: str | None = None) -> DataFrame:
    """Rows erased per table for the customers in requests, a Parquet table with a customer_id column.

    Without lake_root, a new lake is filled from root first.
    """
    if lake_root is None:
        lake_root = lake.run_folder(spark, "erase_customers", root)
        pipeline.land_to_bronze(spark, root, lake_root)
        pipeline.bronze_to_silver(spark, lake_root)
        pipeline.ingest_terminal_exports(spark, landing.read_event_lines(spark, root), lake_root)
    return removal.erase_customers(spark, lake_root, spark.read.parquet(requests))


# Data quality and audits.


def _landing_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {name: landing.read_landing(spark, root, name) for name in ("members", "offer_events", "offer_catalog")}


def validate_landing(spark: SparkSession, root: str, lake_root: str | None = None) -> DataFrame:
    """Rejections per (table, reason); accepted rows and quarantined rows (with reasons) are written."""
    lake_root = lake_root or lake.run_folder(spark, "validate_landing", root)
    quarantined = {}
    for name, df in _landing_tables(spark, root).items():
        accepted, rejected = quality.split_by_required(df, schemas.REQUIRED[name])
        lake.write_layer(accepted, lake_root, "accepted", name, add_timestamp=False)
        path = lake.write_layer(rejected, lake_root, "quarantine", name, add_timestamp=False)
        quarantined[name] = lake.read_table(spark, path, rejected.schema)
    return quality.rejection_report(quarantined)


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    t = _landing_tables(spark, root)
    return quality.quality_report(t["members"], t["offer_events"], t["offer_catalog"])


def quality_gate(
    spark: SparkSession, root: str, max_failed_share: float = quality.MAX_FAILED_SHARE, lake_root: str | None = None
) -> DataFrame:
    """Gate the silver write on the quality report; the report is written either way."""
    lake_root = lake_root or lake.run_folder(spark, "quality_gate", root)
    result = pipeline.gated_silver_refresh(spark, root, lake_root, max_failed_share)
    return result.gate


def orphan_events(spark: SparkSession, root: str) -> DataFrame:
    t = _landing_tables(spark, root)
    return quality.orphan_events(_events(spark, root), t["members"], t["offer_catalog"])


def duplicate_event_keys(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_event_keys(landing.read_offer_events(spark, root))


def late_event_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.late_event_report(landing.read_offer_events(spark, root))


def landing_file_audit(spark: SparkSession, root: str) -> DataFrame:
    return quality.landing_file_audit(landing.read_members(spark, root), landing.read_offer_events(spark, root))


def column_profile(spark: SparkSession, root: str) -> DataFrame:
    return quality.column_profile(_landing_tables(spark, root))


def heavy_customer_ids(spark: SparkSession, root: str, min_share: float = quality.HEAVY_MIN_SHARE) -> DataFrame:
    return quality.heavy_customer_ids(landing.read_offer_events(spark, root), landing.read_members(spark, root), min_share)


# Terminal exports.


def validate_terminal_lines(spark: SparkSession, root: str, lake_root: str | None = None) -> DataFrame:
    """Rejected lines with their reason; they are also kept in a quarantine table."""
    lake_root = lake_root or lake.run_folder(spark, "validate_terminal_lines", root)
    rejected = terminal.validate_terminal_lines(landing.read_event_lines(spark, root))
    path = lake.write_layer(rejected, lake_root, "quarantine", "terminal_lines", add_timestamp=False)
    return lake.read_table(spark, path, rejected.schema)


def ingest_terminal_exports(spark: SparkSession, root: str, lake_root: str | None = None) -> DataFrame:
    """Accepted terminal lines appended to the bronze terminal_events table; a rerun adds nothing."""
    lake_root = lake_root or lake.run_folder(spark, "ingest_terminal_exports", root)
    lines = landing.read_event_lines(spark, root)
    return pipeline.ingest_terminal_exports(spark, lines, lake_root)


def recover_terminal_files(spark: SparkSession, root: str, lake_root: str | None = None) -> DataFrame:
    """Event records of the terminal files that were rejected whole for their header line."""
    lake_root = lake_root or lake.run_folder(spark, "recover_terminal_files", root)
    return pipeline.recover_terminal_files(spark, landing.read_event_lines(spark, root), lake_root)


def merge_event_feeds(spark: SparkSession, root: str, lake_root: str | None = None) -> DataFrame:
    """Silver events of both feeds, landing files and terminal exports, with gold rebuilt from them."""
    lake_root = lake_root or lake.run_folder(spark, "merge_event_feeds", root)
    pipeline.land_to_bronze(spark, root, lake_root)
    pipeline.bronze_to_silver(spark, lake_root)
    pipeline.ingest_terminal_exports(spark, landing.read_event_lines(spark, root), lake_root)
    return pipeline.merge_event_feeds(spark, lake_root)


# Member deliveries.


def member_upsert(spark: SparkSession, root: str, lake_root: str | None = None) -> DataFrame:
    """The current member table after merging every delivery not merged before (kept under lake_root)."""
    lake_root = lake_root or lake.run_folder(spark, "member_upsert", root)
    table_root = lake.layer_path(lake_root, lake.SILVER, "member_current")
    return members.merge_new_deliveries(spark, landing.read_members(spark, root), table_root)


def member_history(spark: SparkSession, root: str) -> DataFrame:
    return members.member_history(landing.read_members(spark, root))
