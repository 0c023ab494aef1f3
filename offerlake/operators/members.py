"""Member deliveries: the current table (upsert) and the version history.

A delivery is all member rows with one landed_at. The current table keeps,
per customer, the row of the latest delivery; when one delivery holds
differing rows for a customer, the smallest attributes win, nulls last (blank
text counts as null). The stored current table keeps the raw attribute text,
so merging a delivery a second time compares exactly what the first merge
compared and changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from offerlake.functions import parsing as P
from offerlake.operators import cleaning
from offerlake.operators.dedup import asc_nulls_last, keep_first
from offerlake.sources import lake

ATTRS = cleaning.MEMBER_ATTRIBUTES
RAW_COLUMNS = ("customer_id", *ATTRS, "landed_at")


def _with_sort_keys(df: DataFrame) -> DataFrame:
    return df.withColumns({f"_k_{c}": P.blank_as_null(c) for c in ATTRS})


def _attribute_order():
    return [*asc_nulls_last(*[f"_k_{c}" for c in ATTRS]), *asc_nulls_last(*ATTRS)]


def upsert_members(current: DataFrame | None, delivery: DataFrame) -> DataFrame:
    """Merge deliveries into the raw current table: per customer the latest landed_at wins.

    A later delivery replaces every attribute, even with nulls. Applying a
    delivery twice, or deliveries in separate runs, gives the same table.
    """
    incoming = delivery.select(*RAW_COLUMNS)
    merged = incoming if current is None else current.select(*RAW_COLUMNS).unionByName(incoming)
    ordered = _with_sort_keys(merged)
    kept = keep_first(ordered, ["customer_id"], [F.col("landed_at").desc_nulls_last(), *_attribute_order()])
    return kept.select(*RAW_COLUMNS)


RAW_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in RAW_COLUMNS[:-1]] + [T.StructField("landed_at", T.TimestampType())])
VERSIONS_SCHEMA = T.StructType([T.StructField("version", T.LongType())])


def merge_new_deliveries(spark: SparkSession, members: DataFrame, table_root: str) -> DataFrame:
    """Merge deliveries into the stored current table; return it typed.

    Every merge writes a new version, <table_root>/current/<number>, and lists it in
    <table_root>/versions once it is complete. Readers take the last listed version, so a
    merge that stops halfway leaves the table as it was. The latest landed_at wins per
    customer, so deliveries may come in parts, in any order, or again.
    """
    root = table_root.rstrip("/")
    listed = _read_or_none(spark, f"{root}/versions", VERSIONS_SCHEMA)
    last = listed.agg(F.max("version")).first()[0] if listed is not None else None
    current = spark.read.schema(RAW_SCHEMA).parquet(f"{root}/current/{last}") if last is not None else None
    version = 0 if last is None else last + 1
    path = f"{root}/current/{version}"
    upsert_members(current, members.select(*RAW_COLUMNS)).write.mode("overwrite").parquet(path)
    spark.createDataFrame([(version,)], VERSIONS_SCHEMA).write.mode("append").parquet(f"{root}/versions")
    return typed_members(spark.read.schema(RAW_SCHEMA).parquet(path))


def _read_or_none(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    try:
        df = spark.read.schema(schema).parquet(path)
        df.limit(0).collect()
        return df
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc):
            return None
        raise


def typed_members(current: DataFrame) -> DataFrame:
    """The current table typed as in clean_members, with landed_at and the validity flag."""
    blanked = cleaning.members_with_blanks_as_null(current)
    return cleaning.type_member_columns(blanked.withColumn("valid", cleaning.member_is_valid())).select(
        "customer_id", *ATTRS, "landed_at", "valid"
    )


def member_history(members: DataFrame) -> DataFrame:
    """Every version of each member's raw attributes with the period it held.

    Each delivery is reduced to one row per customer; walking a customer's
    deliveries in landed_at order, a delivery equal to the previous one (nulls
    equal, exact text) extends the version and any difference starts a new
    one. valid_to is the next version's valid_from, null for the current one.
    """
    per_delivery = keep_first(_with_sort_keys(members.select(*RAW_COLUMNS)), ["customer_id", "landed_at"], _attribute_order())
    by_time = Window.partitionBy("customer_id").orderBy("landed_at")
    same_as_previous = F.lit(True)
    for c in ATTRS:
        same_as_previous = same_as_previous & F.col(c).eqNullSafe(F.lag(c).over(by_time))
    starts = per_delivery.withColumn(
        "_new", (F.row_number().over(by_time) == 1) | ~same_as_previous
    ).where(F.col("_new"))
    versions = Window.partitionBy("customer_id").orderBy("valid_from")
    return (
        starts.select("customer_id", *ATTRS, F.col("landed_at").alias("valid_from"))
        .withColumn("valid_to", F.lead("valid_from").over(versions))
        .withColumn("is_current", F.col("valid_to").isNull())
    )


# DuckDB statements of the queries above, used to test them.
_K = ", ".join(f"{cleaning.sql_blank_as_null(c)} ASC NULLS LAST" for c in ATTRS)
_RAW = ", ".join(f"{c} ASC NULLS LAST" for c in ATTRS)

MEMBER_UPSERT_SQL = f"""
SELECT customer_id,
       CASE WHEN regexp_matches(b, '^[0-9]{{8}}$') THEN CAST(try_strptime(b, '%Y%m%d') AS DATE) END AS became_member_on,
       CASE WHEN g IN ('M', 'F') THEN g END AS gender,
       {cleaning.sql_int('a')} AS age, {cleaning.sql_double('i')} AS income, landed_at,
       (g IS NOT NULL AND i IS NOT NULL AND coalesce({cleaning.sql_int('a')} <> 118, false)) AS valid
FROM (
  SELECT customer_id, landed_at,
         {cleaning.sql_blank_as_null('became_member_on')} AS b, {cleaning.sql_blank_as_null('gender')} AS g,
         {cleaning.sql_blank_as_null('age')} AS a, {cleaning.sql_blank_as_null('income')} AS i,
         row_number() OVER (PARTITION BY customer_id ORDER BY landed_at DESC NULLS LAST, {_K}, {_RAW}) AS rn
  FROM members
) WHERE rn = 1
"""

MEMBER_HISTORY_SQL = f"""
WITH d AS (
  SELECT customer_id, became_member_on, gender, age, income, landed_at FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id, landed_at ORDER BY {_K}, {_RAW}) AS rn FROM members
  ) WHERE rn = 1
),
v AS (
  SELECT *, row_number() OVER w = 1
            OR became_member_on IS DISTINCT FROM lag(became_member_on) OVER w
            OR gender IS DISTINCT FROM lag(gender) OVER w
            OR age IS DISTINCT FROM lag(age) OVER w
            OR income IS DISTINCT FROM lag(income) OVER w AS starts
  FROM d WINDOW w AS (PARTITION BY customer_id ORDER BY landed_at)
)
SELECT customer_id, became_member_on, gender, age, income, landed_at AS valid_from,
       lead(landed_at) OVER (PARTITION BY customer_id ORDER BY landed_at) AS valid_to,
       lead(landed_at) OVER (PARTITION BY customer_id ORDER BY landed_at) IS NULL AS is_current
FROM v WHERE starts
"""
