"""Declared schemas of the landing, silver and gold tables."""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()

MEMBERS = T.StructType(
    [
        T.StructField("customer_id", S),
        T.StructField("became_member_on", S),
        T.StructField("gender", S),
        T.StructField("age", S),
        T.StructField("income", S),
        T.StructField("source_file", S),
        T.StructField("landed_at", T.TimestampType()),
    ]
)

OFFER_EVENTS = T.StructType(
    [
        T.StructField("customer_id", S),
        T.StructField("event", S),
        T.StructField("value", S),
        T.StructField("time", S),
        T.StructField("source_file", S),
        T.StructField("landed_at", T.TimestampType()),
    ]
)

OFFER_CATALOG = T.StructType(
    [
        T.StructField("offer_id", S),
        T.StructField("offer_type", S),
        T.StructField("difficulty", S),
        T.StructField("reward", S),
        T.StructField("duration", S),
        T.StructField("channels", S),
    ]
)

EVENT_LINES = T.StructType(
    [
        T.StructField("source_file", S),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", S),
    ]
)

# The four fields of an event record, in the header order of a terminal export.
EVENT_RECORD_FIELDS = ("customer_id", "event", "value", "time")
EVENT_RECORDS = T.StructType([T.StructField(name, S) for name in EVENT_RECORD_FIELDS])

LANDING = {
    "members": MEMBERS,
    "offer_events": OFFER_EVENTS,
    "offer_catalog": OFFER_CATALOG,
    "event_lines": EVENT_LINES,
}

# Required columns of each landing table, as declared by the landing contract.
REQUIRED = {
    "members": ("customer_id",),
    "offer_events": ("customer_id", "event", "time"),
    "offer_catalog": ("offer_id", "offer_type", "difficulty", "reward", "duration", "channels"),
}

CLEAN_MEMBERS = T.StructType(
    [
        T.StructField("customer_id", S),
        T.StructField("became_member_on", T.DateType()),
        T.StructField("gender", S),
        T.StructField("age", T.IntegerType()),
        T.StructField("income", T.DoubleType()),
    ]
)

CLEAN_OFFER_EVENTS = T.StructType(
    [
        T.StructField("customer_id", S),
        T.StructField("event", S),
        T.StructField("time", S),
        T.StructField("offer_id", S),
        T.StructField("amount", T.DoubleType()),
        T.StructField("reward", T.IntegerType()),
    ]
)

CLEAN_OFFER_CATALOG = T.StructType(
    [
        T.StructField("offer_id", S),
        T.StructField("channel", S),
        T.StructField("offer_type", S),
        T.StructField("difficulty", T.IntegerType()),
        T.StructField("reward", T.IntegerType()),
        T.StructField("duration", T.IntegerType()),
        T.StructField("channels", S),
    ]
)

INGESTION_TIMESTAMP = "ingestion_timestamp"
LAST_UPDATED = "last_updated"


def with_fields(schema: T.StructType, *fields: T.StructField) -> T.StructType:
    """A copy of schema with fields appended."""
    return T.StructType(list(schema.fields) + list(fields))


def stamped(schema: T.StructType, *names: str) -> T.StructType:
    """schema with timestamp audit columns appended."""
    return with_fields(schema, *(T.StructField(n, T.TimestampType()) for n in names))
