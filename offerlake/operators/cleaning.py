"""Cleaning of the three landing tables into typed silver rows.

Each function is DataFrame -> DataFrame and takes the landing (or bronze)
table as it is: all business columns are strings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlake.functions import parsing as P
from offerlake.operators.dedup import asc_nulls_last, keep_first

MEMBER_ATTRIBUTES = ("became_member_on", "gender", "age", "income")
EVENT_KEY = ("customer_id", "event", "time", "offer_id")
CATALOG_KEY = ("offer_id", "channel")

# Age that stands for "unknown" in member records.
UNKNOWN_AGE = 118


def members_with_blanks_as_null(members: DataFrame) -> DataFrame:
    """members with empty or white-space attribute values turned into nulls."""
    return members.withColumns({c: P.blank_as_null(c) for c in MEMBER_ATTRIBUTES})


def type_member_columns(df: DataFrame) -> DataFrame:
    """The typed attribute columns: date, strict gender, integer age, double income."""
    return df.withColumns(
        {
            "became_member_on": P.read_member_date("became_member_on"),
            "gender": P.strict_gender("gender"),
            "age": P.read_int("age"),
            "income": P.read_double("income"),
        }
    )


def member_is_valid(gender: str = "gender", income: str = "income", age: str = "age"):
    """Keep rule on raw (blank-as-null) text: gender and income present, age readable and not 118."""
    a = P.read_int(age)
    return F.col(gender).isNotNull() & F.col(income).isNotNull() & a.isNotNull() & (a != UNKNOWN_AGE)


def clean_members(members: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One valid, typed row per customer_id.

    Rows need gender and income, and an age that reads as an integer other
    than 118. Of a customer's rows the latest landed_at wins, ties broken by the
    attributes and source_file ascending, nulls last. Gender stays only when it
    is exactly 'M' or 'F'; a row with another gender is kept with a null gender.
    """
    raw = members_with_blanks_as_null(members).where(member_is_valid())
    latest = keep_first(
        raw,
        ["customer_id"],
        [F.col("landed_at").desc_nulls_last(), *asc_nulls_last(*MEMBER_ATTRIBUTES, "source_file")],
    )
    return type_member_columns(latest).select("customer_id", *MEMBER_ATTRIBUTES, *keep)


def parse_events(events: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Event rows with the payload replaced by offer_id, amount and reward."""
    parsed = events.select("customer_id", "event", "time", P.parse_payload("value").alias("payload"), *keep)
    return parsed.select("customer_id", "event", "time", "payload.*", *keep)


def clean_offer_events(
    events: DataFrame,
    keep: Sequence[str] = (),
    key: Sequence[str] = EVENT_KEY,
) -> DataFrame:
    """One row per (customer_id, event, time, offer_id), nulls equal to nulls.

    customer_id, event and time stay raw text. Among rows sharing a key the
    smallest amount, then the smallest reward, nulls last, survives, so
    duplicating input rows changes nothing.
    """
    parsed = parse_events(events, keep)
    return keep_first(parsed, list(key), asc_nulls_last("amount", "reward", *keep))


def merge_event_feeds(landed: DataFrame, exported: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Both event feeds cleaned as one table by the rules of clean_offer_events.

    feed says which of them has rows with the key: 'landing', 'terminal' or 'both'.
    """
    feeds = parse_events(landed, keep).withColumn("landed", F.lit(True)).unionByName(
        parse_events(exported, keep).withColumn("landed", F.lit(False))
    )
    values = ("amount", "reward", *keep)
    order = [c for v in values for c in (F.col(v).isNull().alias(f"no_{v}"), F.col(v))]  # nulls last
    return (
        feeds.groupBy(*EVENT_KEY)
        .agg(F.min(F.struct(*order)).alias("first"), F.bool_or("landed").alias("any"), F.bool_and("landed").alias("all"))
        .select(
            *EVENT_KEY,
            *[f"first.{v}" for v in values],
            F.when(F.col("all"), "landing").when(F.col("any"), "both").otherwise("terminal").alias("feed"),
        )
    )


def clean_offer_catalog(catalog: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One typed row per (offer_id, channel).

    The channel list is parsed as JSON (single or double quotes); an empty
    list or text that is not a list gives no row. When rows of one offer
    differ, the smallest (offer_type, difficulty, reward, duration, channels)
    wins, nulls last. channels keeps the raw text of the kept row.
    """
    typed = catalog.select(
        "offer_id",
        F.explode(P.parse_channel_list("channels")).alias("channel"),
        P.normalize_label("offer_type").alias("offer_type"),
        P.read_int("difficulty").alias("difficulty"),
        P.read_int("reward").alias("reward"),
        P.read_int("duration").alias("duration"),
        "channels",
        *keep,
    )
    return keep_first(
        typed,
        list(CATALOG_KEY),
        asc_nulls_last("offer_type", "difficulty", "reward", "duration", "channels", *keep),
    )


# DuckDB statements of the three cleaning queries, used to test them. Each is
# the body of a common table expression over the landing tables named
# members, offer_events and offer_catalog.
SQL_INT = r"TRY_CAST(NULLIF(regexp_extract({x}, '^\s*([+-]?\d+)(\.\d*)?\s*$', 1), '') AS INTEGER)"
SQL_DOUBLE = (
    r"TRY_CAST(NULLIF(regexp_extract({x}, "
    r"'^\s*([+-]?(?:(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?|(?i:nan|inf|infinity)))\s*$', 1), '') AS DOUBLE)"
)
SQL_BLANK_AS_NULL = r"CASE WHEN regexp_matches({x}, '^\s*$') THEN NULL ELSE {x} END"


def sql_int(x: str) -> str:
    return SQL_INT.format(x=x)


def sql_double(x: str) -> str:
    return SQL_DOUBLE.format(x=x)


def sql_blank_as_null(x: str) -> str:
    return SQL_BLANK_AS_NULL.format(x=x)


CLEAN_MEMBERS_SQL = f"""
SELECT customer_id,
       CASE WHEN regexp_matches(became_member_on, '^[0-9]{{8}}$')
            THEN CAST(try_strptime(became_member_on, '%Y%m%d') AS DATE) END AS became_member_on,
       CASE WHEN gender IN ('M', 'F') THEN gender END AS gender,
       {sql_int('age')} AS age,
       {sql_double('income')} AS income
FROM (
  SELECT *, row_number() OVER (
           PARTITION BY customer_id
           ORDER BY landed_at DESC NULLS LAST, became_member_on ASC NULLS LAST, gender ASC NULLS LAST,
                    age ASC NULLS LAST, income ASC NULLS LAST, source_file ASC NULLS LAST) AS rn
  FROM (
    SELECT customer_id, source_file, landed_at,
           {sql_blank_as_null('became_member_on')} AS became_member_on,
           {sql_blank_as_null('gender')} AS gender,
           {sql_blank_as_null('age')} AS age,
           {sql_blank_as_null('income')} AS income
    FROM members
  )
  WHERE gender IS NOT NULL AND income IS NOT NULL
    AND {sql_int('age')} IS NOT NULL AND {sql_int('age')} <> 118
)
WHERE rn = 1
"""

# Payload text in DuckDB: single quotes become double quotes before JSON parsing.
_PAYLOAD = "CASE WHEN json_valid(replace(value, '''', '\"')) AND json_type(replace(value, '''', '\"')) = 'OBJECT' THEN CAST(replace(value, '''', '\"') AS JSON) END"


def _json_text(field: str) -> str:
    return (
        f"CASE WHEN json_type(p, '$.\"{field}\"') NOT IN ('NULL') "
        f"THEN json_extract_string(p, '$.\"{field}\"') END"
    )


def _json_number(field: str) -> str:
    return (
        f"CASE WHEN json_type(p, '$.\"{field}\"') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') "
        f"THEN CAST(json_extract(p, '$.\"{field}\"') AS DOUBLE) END"
    )


PARSED_OFFER_EVENTS_SQL = f"""
SELECT customer_id, event, time,
       coalesce({_json_text('offer_id')}, {_json_text('offer id')}) AS offer_id,
       {_json_number('amount')} AS amount,
       TRY_CAST(trunc({_json_number('reward')}) AS INTEGER) AS reward,
       source_file, landed_at
FROM (SELECT *, {_PAYLOAD} AS p FROM offer_events)
"""

CLEAN_OFFER_EVENTS_SQL = f"""
SELECT customer_id, event, time, offer_id, amount, reward
FROM (
  SELECT *, row_number() OVER (
           PARTITION BY customer_id, event, time, offer_id
           ORDER BY amount ASC NULLS LAST, reward ASC NULLS LAST) AS rn
  FROM ({PARSED_OFFER_EVENTS_SQL})
)
WHERE rn = 1
"""

CLEAN_OFFER_CATALOG_SQL = f"""
SELECT offer_id, channel, offer_type, difficulty, reward, duration, channels
FROM (
  SELECT *, row_number() OVER (
           PARTITION BY offer_id, channel
           ORDER BY offer_type ASC NULLS LAST, difficulty ASC NULLS LAST, reward ASC NULLS LAST,
                    duration ASC NULLS LAST, channels ASC NULLS LAST) AS rn
  FROM (
    SELECT offer_id, upper(trim(offer_type)) AS offer_type,
           {sql_int('difficulty')} AS difficulty, {sql_int('reward')} AS reward,
           {sql_int('duration')} AS duration, channels,
           unnest(CASE WHEN json_valid(replace(channels, '''', '"'))
                        AND json_type(replace(channels, '''', '"')) = 'ARRAY'
                       THEN CAST(json_extract_string(replace(channels, '''', '"'), '$[*]') AS VARCHAR[]) END) AS channel
    FROM offer_catalog
  )
)
WHERE rn = 1
"""


def with_clean_tables(body: str) -> str:
    """A DuckDB query over the cleaned tables, defined as common table expressions."""
    return (
        "WITH clean_members AS (" + CLEAN_MEMBERS_SQL + "),\n"
        "clean_offer_events AS (" + CLEAN_OFFER_EVENTS_SQL + "),\n"
        "clean_offer_catalog AS (" + CLEAN_OFFER_CATALOG_SQL + ")\n" + body
    )
