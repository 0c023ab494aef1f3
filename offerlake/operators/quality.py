"""Data quality: landing validation, rule reports, gates and audits.

All checks are aggregations over the landing tables. Where a check needs a
reference set (known members, catalog offers, earlier deliveries), the big
side is first reduced to one row per key, so the join never sees a hot key's
raw rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerlake.functions import parsing as P
from offerlake.functions.measures import STUDY_START, TRANSACTION, money, share
from offerlake.operators import cleaning
from offerlake.sources import schemas

MAX_FAILED_SHARE = 0.05
LATE_AFTER_HOURS = 24.0
HEAVY_MIN_SHARE = 0.01
#: Rows that one task of the file audit sorts, about.
ROWS_PER_TASK = 500_000


def missing_reasons(df: DataFrame, required: Sequence[str]) -> Column:
    """Array of 'missing <column>' for each required column that is null or blank."""
    return F.filter(
        F.array(*[F.when(P.is_missing(c), F.lit(f"missing {c}")) for c in required]), lambda x: x.isNotNull()
    )


def split_by_required(df: DataFrame, required: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected): rejected rows carry a `reasons` array; accepted plus rejected is the input."""
    marked = df.withColumn("reasons", missing_reasons(df, required))
    accepted = marked.where(F.size("reasons") == 0).drop("reasons")
    rejected = marked.where(F.size("reasons") > 0)
    return accepted, rejected


def rejection_counts(table_name: str, rejected: DataFrame) -> DataFrame:
    """Per reason, the rejected rows carrying it (a row with two reasons counts under both)."""
    return (
        rejected.select(F.explode("reasons").alias("reason"))
        .groupBy("reason")
        .agg(F.count("*").alias("rejected_rows"))
        .select(F.lit(table_name).alias("table_name"), "reason", "rejected_rows")
    )


def rejection_report(rejected: Mapping[str, DataFrame]) -> DataFrame:
    """Rejections per (table, reason) over the rejected rows of each table."""
    return reduce(DataFrame.unionByName, [rejection_counts(name, rows) for name, rows in rejected.items()])


def _rule(table: str, rule: str, checked: Column, failed: Column) -> Column:
    return F.struct(
        F.lit(table).alias("table_name"),
        F.lit(rule).alias("rule"),
        checked.cast("bigint").alias("rows_checked"),
        failed.cast("bigint").alias("rows_failed"),
    )


def _rules_frame(df: DataFrame) -> DataFrame:
    return df.select(F.explode("rules").alias("r")).select("r.*").withColumn(
        "failed_share", share("rows_failed", "rows_checked")
    )


def member_rules(members: DataFrame) -> DataFrame:
    """Rules on members: null gender, null income, age sentinel, bad age, bad date, repeated key."""
    age = P.read_int("age")
    stats = members.agg(
        F.count("*").alias("n"),
        F.count_if(P.is_missing("gender")).alias("null_gender"),
        F.count_if(P.is_missing("income")).alias("null_income"),
        F.count_if(age == cleaning.UNKNOWN_AGE).alias("sentinel"),
        F.count_if(~P.is_missing("age") & age.isNull()).alias("bad_age"),
        F.count_if(P.is_bad_date("became_member_on")).alias("bad_date"),
        F.count_distinct("customer_id").alias("ids"),
    )
    n = F.col("n")
    rules = F.array(
        _rule("members", "null gender", n, F.col("null_gender")),
        _rule("members", "null income", n, F.col("null_income")),
        _rule("members", "age sentinel", n, F.col("sentinel")),
        _rule("members", "bad age", n, F.col("bad_age")),
        _rule("members", "bad date", n, F.col("bad_date")),
        _rule("members", "repeated key", n, n - F.col("ids")),
    )
    return _rules_frame(stats.select(rules.alias("rules")))


def event_rules(events: DataFrame, members: DataFrame, catalog: DataFrame) -> DataFrame:
    """Rules on offer_events: bad payload, bad time, unknown offer, orphan customer, repeated key.

    The events are read once and counted by event key, then by customer and offer; only these
    counts meet the members and the catalog.
    """
    parsed = cleaning.parse_events(events.withColumn("_given", ~P.is_missing("value")), keep=["_given"])
    unreadable = F.col("offer_id").isNull() & F.col("amount").isNull() & F.col("reward").isNull()
    per_key = parsed.groupBy(*cleaning.EVENT_KEY).agg(
        F.count("*").alias("n"), F.count_if(F.col("_given") & unreadable).alias("bad_payload")
    )
    bad_time = ~P.is_missing("time") & P.read_time("time").isNull()
    per_pair = per_key.groupBy("customer_id", "offer_id").agg(
        F.sum("n").alias("n"),
        F.count("*").alias("keys"),
        F.sum("bad_payload").alias("bad_payload"),
        F.sum(F.when(bad_time, F.col("n"))).alias("bad_time"),
    )
    member_ids = members.select("customer_id").distinct().withColumn("_member", F.lit(True))
    offer_ids = catalog.select("offer_id").distinct().withColumn("_listed", F.lit(True))
    orphan = ~P.is_missing("customer_id") & F.col("_member").isNull()
    unknown = F.col("offer_id").isNotNull() & F.col("_listed").isNull()

    def total(rows: Column) -> Column:
        return F.coalesce(F.sum(rows), F.lit(0))

    stats = per_pair.join(member_ids, "customer_id", "left").join(offer_ids, "offer_id", "left").agg(
        total(F.col("n")).alias("n"),
        total(F.col("keys")).alias("keys"),
        total(F.col("bad_payload")).alias("bad_payload"),
        total(F.col("bad_time")).alias("bad_time"),
        total(F.when(unknown, F.col("n"))).alias("unknown"),
        total(F.when(orphan, F.col("n"))).alias("orphans"),
    )
    n = F.col("n")
    rules = F.array(
        _rule("offer_events", "bad payload", n, F.col("bad_payload")),
        _rule("offer_events", "bad time", n, F.col("bad_time")),
        _rule("offer_events", "unknown offer", n, F.col("unknown")),
        _rule("offer_events", "orphan customer", n, F.col("orphans")),
        _rule("offer_events", "repeated key", n, n - F.col("keys")),
    )
    return _rules_frame(stats.select(rules.alias("rules")))


def quality_report(members: DataFrame, events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Rows checked, rows failed and failed share per (table_name, rule)."""
    return member_rules(members).unionByName(event_rules(events, members, catalog))


def quality_gate(report: DataFrame, max_failed_share: float = MAX_FAILED_SHARE) -> DataFrame:
    """Per rule: its failed share and whether it is within max_failed_share."""
    return report.select(
        "table_name",
        "rule",
        "failed_share",
        F.coalesce(F.col("failed_share") <= F.lit(max_failed_share), F.lit(True)).alias("passed"),
    )


def orphan_events(clean_events: DataFrame, members: DataFrame, catalog: DataFrame) -> DataFrame:
    """Cleaned events whose customer or offer reference does not resolve, per reason.

    The events are read once and counted by customer and offer before they meet the other tables.
    """
    member_ids = members.select("customer_id").distinct().withColumn("_member", F.lit(True))
    offer_ids = catalog.select("offer_id").distinct().withColumn("_listed", F.lit(True))
    customer, offer = F.col("customer_id"), F.col("offer_id")
    faults = [
        (customer.isNull(), "missing customer", F.lit(None).cast("string")),
        (customer.isNotNull() & F.col("_member").isNull(), "unknown customer", customer),
        (offer.isNotNull() & F.col("_listed").isNull(), "unknown offer", offer),
    ]
    found = F.array(*[F.when(c, F.struct(F.lit(reason).alias("reason"), i.alias("id"))) for c, reason, i in faults])
    per_pair = clean_events.groupBy("customer_id", "offer_id").agg(F.count("*").alias("events"))
    return (
        per_pair.join(member_ids, "customer_id", "left")
        .join(offer_ids, "offer_id", "left")
        .select("events", F.explode(F.array_compact(found)).alias("fault"))
        .groupBy("fault.reason", "fault.id")
        .agg(F.sum("events").alias("events"))
        .groupBy("reason")
        .agg(F.sum("events").alias("events"), F.count("id").alias("distinct_ids"))
    )


def duplicate_event_keys(events: DataFrame) -> DataFrame:
    """Event keys held by two or more raw rows, with the spend that deduplication drops."""
    parsed = cleaning.parse_events(events)
    return (
        parsed.groupBy(*cleaning.EVENT_KEY)
        .agg(
            F.count("*").alias("rows"),
            F.count_distinct("amount").alias("distinct_amounts"),
            F.coalesce(F.sum(money("amount")), F.lit(0)).alias("_all"),
            F.coalesce(money(F.min("amount")), F.lit(0)).alias("_kept"),
        )
        .where(F.col("rows") >= 2)
        .select(
            *cleaning.EVENT_KEY,
            "rows",
            "distinct_amounts",
            (F.col("_all") - F.col("_kept")).cast("decimal(18,2)").alias("dropped_amount"),
        )
    )


def late_event_report(events: DataFrame, late_after_hours: float = LATE_AFTER_HOURS) -> DataFrame:
    """Per landing file: its last arrival, rows, rows landing over a day after their event hour,
    and the largest delay in hours."""
    start_us = F.unix_micros(F.to_timestamp(F.lit(f"{STUDY_START}+00:00")))
    t = P.read_time("time")
    delay = (F.unix_micros("landed_at") - start_us).cast("double") / F.lit(3.6e9) - t
    return events.groupBy("source_file").agg(
        F.max("landed_at").alias("landed_at"),
        F.count("*").alias("rows"),
        F.count_if(delay > F.lit(late_after_hours)).alias("late_rows"),
        F.max(delay).alias("max_delay_hours"),
    )


BUSINESS_COLUMNS = {
    "members": ("customer_id", "became_member_on", "gender", "age", "income"),
    "offer_events": ("customer_id", "event", "value", "time"),
}


def file_audit(table_name: str, df: DataFrame) -> DataFrame:
    """Per landing file: arrival times, rows, repeats inside the file and rows delivered before.

    Rows are first reduced to distinct complete rows with a multiplicity, so
    exact repeats, however many, cost one row each; the earliest landed_at of
    each business row is then a window over those. Both work on the same
    partitions, whose number grows with the table, so a task's memory doesn't.
    """
    business = list(BUSINESS_COLUMNS[table_name])
    cores = df.sparkSession.sparkContext.defaultParallelism
    df = df.repartition(max(cores, -(-df.count() // ROWS_PER_TASK)), *business)
    distinct_rows = df.groupBy(*business, "source_file", "landed_at").agg(F.count("*").alias("n"))
    first_seen = F.min("landed_at").over(Window.partitionBy(*business))
    marked = distinct_rows.withColumn("_redelivered", F.col("landed_at") > first_seen)
    return marked.groupBy("source_file").agg(
        F.lit(table_name).alias("table_name"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
        F.sum("n").cast("bigint").alias("rows"),
        (F.sum("n") - F.count("*")).cast("bigint").alias("repeat_rows"),
        F.sum(F.when(F.col("_redelivered"), F.col("n")).otherwise(0)).cast("bigint").alias("redelivered_rows"),
    ).select("table_name", "source_file", "first_landed_at", "last_landed_at", "rows", "repeat_rows", "redelivered_rows")


def landing_file_audit(members: DataFrame, events: DataFrame) -> DataFrame:
    return file_audit("members", members).unionByName(file_audit("offer_events", events))


def column_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Null, blank, distinct and length profile of every column of each table.

    Each table is unpivoted to (column, value) and counted per distinct value
    first, so a frequent value is combined map-side; the profile is then one
    small aggregation per column.
    """
    parts = []
    for name, df in tables.items():
        timestamp_cols = {f.name for f in df.schema.fields if f.dataType.typeName() == "timestamp"}
        values = df.select(
            F.explode(
                F.array(
                    *[
                        F.struct(
                            F.lit(c).alias("column_name"),
                            F.col(c).cast("string").alias("value"),
                            F.lit(c in timestamp_cols).alias("is_ts"),
                        )
                        for c in df.columns
                    ]
                )
            ).alias("cv")
        ).select("cv.*")
        per_value = values.groupBy("column_name", "value", "is_ts").agg(F.count("*").alias("n"))
        # A row that counts nothing gives the columns of an empty table their profile.
        columns = [(c, None, c in timestamp_cols, 0) for c in df.columns]
        per_value = per_value.unionByName(df.sparkSession.createDataFrame(columns, per_value.schema))
        parts.append(
            per_value.groupBy("column_name")
            .agg(
                F.sum("n").cast("bigint").alias("rows"),
                F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).cast("bigint").alias("null_count"),
                F.sum(F.when(P.is_blank("value"), F.col("n")).otherwise(0)).cast("bigint").alias("blank_count"),
                F.count("value").alias("distinct_count"),
                F.max(F.when(~F.col("is_ts"), F.char_length("value"))).cast("int").alias("max_length"),
            )
            .select(F.lit(name).alias("table_name"), "column_name", "rows", "null_count", "blank_count", "distinct_count", "max_length")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def heavy_customer_ids(events: DataFrame, members: DataFrame, min_share: float = HEAVY_MIN_SHARE) -> DataFrame:
    """Customer ids whose share of all offer_events rows is at least min_share."""
    total = events.agg(F.count("*")).scalar()
    per_id = events.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count("*").alias("rows"), F.count_if(F.col("event") == TRANSACTION).alias("transactions")
    )
    heavy = per_id.withColumn("share", F.col("rows").cast("double") / total.cast("double")).where(
        F.col("share") >= F.lit(min_share)
    )
    member_ids = members.select("customer_id").distinct().withColumn("member", F.lit(True))
    return heavy.join(member_ids, "customer_id", "left").select(
        "customer_id", "rows", "share", "transactions", F.coalesce("member", F.lit(False)).alias("member")
    )


# DuckDB statements of the checks above, used to test them.

_BLANK = r"regexp_matches({c}, '^\s*$')"


def _missing_sql(c: str) -> str:
    return f"({c} IS NULL OR {_BLANK.format(c=c)})"


VALIDATE_LANDING_SQL = "SELECT table_name, reason, count(*) AS rejected_rows FROM (\n" + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, 'missing {c}' AS reason FROM {t} WHERE {_missing_sql(c)}"
    for t, cols in schemas.REQUIRED.items()
    for c in cols
) + "\n) GROUP BY table_name, reason"

ORPHAN_EVENTS_SQL = cleaning.with_clean_tables("""
SELECT reason, count(*) AS events, count(DISTINCT id) AS distinct_ids FROM (
  SELECT 'missing customer' AS reason, NULL AS id FROM clean_offer_events WHERE customer_id IS NULL
  UNION ALL
  SELECT 'unknown customer', customer_id FROM clean_offer_events e
  WHERE customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM members m WHERE m.customer_id = e.customer_id)
  UNION ALL
  SELECT 'unknown offer', offer_id FROM clean_offer_events e
  WHERE offer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM offer_catalog o WHERE o.offer_id = e.offer_id)
) GROUP BY reason
""")

DUPLICATE_EVENT_KEYS_SQL = f"""
SELECT customer_id, event, time, offer_id, count(*) AS rows, count(DISTINCT amount) AS distinct_amounts,
       CAST(coalesce(sum(TRY_CAST(amount AS DECIMAL(18,2))), 0) - coalesce(TRY_CAST(min(amount) AS DECIMAL(18,2)), 0)
            AS DECIMAL(18,2)) AS dropped_amount
FROM ({cleaning.PARSED_OFFER_EVENTS_SQL})
GROUP BY customer_id, event, time, offer_id HAVING count(*) >= 2
"""

LATE_EVENT_REPORT_SQL = f"""
SELECT source_file, max(landed_at) AS landed_at, count(*) AS rows,
       count(*) FILTER (WHERE delay > 24) AS late_rows, max(delay) AS max_delay_hours
FROM (SELECT *, CAST(epoch_us(landed_at) - epoch_us(TIMESTAMPTZ '2026-11-02 00:00:00+00') AS DOUBLE) / 3.6e9
                - {cleaning.sql_double('time')} AS delay
      FROM offer_events)
GROUP BY source_file
"""


def _audit_sql(table: str) -> str:
    cols = ", ".join(BUSINESS_COLUMNS[table])
    return f"""
SELECT '{table}' AS table_name, source_file, min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at,
       CAST(sum(n) AS BIGINT) AS rows, CAST(sum(n) - count(*) AS BIGINT) AS repeat_rows,
       CAST(coalesce(sum(n) FILTER (WHERE landed_at > first_seen), 0) AS BIGINT) AS redelivered_rows
FROM (SELECT *, min(landed_at) OVER (PARTITION BY {cols}) AS first_seen
      FROM (SELECT {cols}, source_file, landed_at, count(*) AS n FROM {table} GROUP BY ALL))
GROUP BY source_file
"""


LANDING_FILE_AUDIT_SQL = _audit_sql("members") + "UNION ALL" + _audit_sql("offer_events")


def _profile_sql(table: str, column: str, is_timestamp: bool) -> str:
    length = "CAST(NULL AS INTEGER)" if is_timestamp else f"CAST(max(length({column})) AS INTEGER)"
    blank = "0" if is_timestamp else f"count(*) FILTER (WHERE {_BLANK.format(c=column)})"
    return (
        f"SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS rows, "
        f"count(*) - count({column}) AS null_count, {blank} AS blank_count, "
        f"count(DISTINCT {column}) AS distinct_count, {length} AS max_length FROM {table}"
    )


COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    _profile_sql(t, f.name, f.dataType.typeName() == "timestamp")
    for t in ("members", "offer_events", "offer_catalog")
    for f in schemas.LANDING[t].fields
)

HEAVY_CUSTOMER_IDS_SQL = """
SELECT customer_id, count(*) AS rows, count(*) / (SELECT count(*) FROM offer_events) AS share,
       count(*) FILTER (WHERE event = 'transaction') AS transactions,
       EXISTS (SELECT 1 FROM members m WHERE m.customer_id = e.customer_id) AS member
FROM offer_events e WHERE customer_id IS NOT NULL
GROUP BY customer_id HAVING count(*) / (SELECT count(*) FROM offer_events) >= 0.01
"""

_AGE = cleaning.sql_int("age")

QUALITY_REPORT_SQL = f"""
WITH m AS (
  SELECT count(*) AS n,
         count(*) FILTER (WHERE {_missing_sql('gender')}) AS null_gender,
         count(*) FILTER (WHERE {_missing_sql('income')}) AS null_income,
         count(*) FILTER (WHERE {_AGE} = 118) AS sentinel,
         count(*) FILTER (WHERE NOT {_missing_sql('age')} AND {_AGE} IS NULL) AS bad_age,
         count(*) FILTER (WHERE NOT {_missing_sql('became_member_on')} AND NOT coalesce(
             regexp_matches(became_member_on, '^[0-9]{{8}}$') AND try_strptime(became_member_on, '%Y%m%d') IS NOT NULL, false)) AS bad_date,
         count(DISTINCT customer_id) AS ids
  FROM members
),
p AS ({cleaning.PARSED_OFFER_EVENTS_SQL.replace("SELECT customer_id, event, time,", "SELECT customer_id, event, time, value,", 1)}),
e AS (
  SELECT count(*) AS n,
         count(*) FILTER (WHERE NOT {_missing_sql('value')} AND offer_id IS NULL AND amount IS NULL AND reward IS NULL) AS bad_payload,
         count(*) FILTER (WHERE NOT {_missing_sql('time')} AND {cleaning.sql_double('time')} IS NULL) AS bad_time,
         count(*) FILTER (WHERE offer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM offer_catalog o WHERE o.offer_id = p.offer_id)) AS unknown,
         count(*) FILTER (WHERE NOT {_missing_sql('customer_id')} AND NOT EXISTS (SELECT 1 FROM members x WHERE x.customer_id = p.customer_id)) AS orphan,
         (SELECT count(*) FROM ({cleaning.CLEAN_OFFER_EVENTS_SQL})) AS kept
  FROM p
)
SELECT table_name, rule, rows_checked, rows_failed, rows_failed / rows_checked AS failed_share FROM (
  SELECT 'members' AS table_name, 'null gender' AS rule, n AS rows_checked, null_gender AS rows_failed FROM m
  UNION ALL SELECT 'members', 'null income', n, null_income FROM m
  UNION ALL SELECT 'members', 'age sentinel', n, sentinel FROM m
  UNION ALL SELECT 'members', 'bad age', n, bad_age FROM m
  UNION ALL SELECT 'members', 'bad date', n, bad_date FROM m
  UNION ALL SELECT 'members', 'repeated key', n, n - ids FROM m
  UNION ALL SELECT 'offer_events', 'bad payload', n, bad_payload FROM e
  UNION ALL SELECT 'offer_events', 'bad time', n, bad_time FROM e
  UNION ALL SELECT 'offer_events', 'unknown offer', n, unknown FROM e
  UNION ALL SELECT 'offer_events', 'orphan customer', n, orphan FROM e
  UNION ALL SELECT 'offer_events', 'repeated key', n, n - kept FROM e
)
"""
