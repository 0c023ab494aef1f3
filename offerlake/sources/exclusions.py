"""What must stay out of a lake: event files taken back, and customers who asked for erasure.

Both lists are tables of the lake, <root>/control/withdrawn_files and
<root>/control/erased_customers. Every load into the lake goes through admitted, so an excluded
row that is delivered again doesn't come back.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from offerlake.sources import lake

CONTROL = "control"
WITHDRAWN_FILES, ERASED_CUSTOMERS = "withdrawn_files", "erased_customers"


def customer_key(customer_id: Column) -> Column:
    """A customer id without surrounding spaces and with small letters for A to Z."""
    return F.translate(F.trim(customer_id), string.ascii_uppercase, string.ascii_lowercase)


#: The column that each list excludes by, and how its values compare.
LISTS = {WITHDRAWN_FILES: ("source_file", lambda c: c), ERASED_CUSTOMERS: ("customer_id", customer_key)}


def excluded(spark: SparkSession, lake_root: str, name: str) -> DataFrame | None:
    """The values of one list, as the column `key`; None before the first."""
    path = lake.layer_path(lake_root, CONTROL, name)
    if not lake.table_exists(spark, path):
        return None
    return lake.read_table(spark, path, T.StructType([T.StructField("key", T.StringType())]))


def exclude(lake_root: str, name: str, values: Column, source: DataFrame) -> None:
    """Add the values of a column of source to a list, each once; nulls are left out."""
    _, key = LISTS[name]
    new = source.select(key(values).alias("key")).where(F.col("key").isNotNull()).distinct()
    known = excluded(source.sparkSession, lake_root, name)
    if known is not None:
        new = new.join(known, "key", "left_anti")
    lake.write_layer(new, lake_root, CONTROL, name, mode="append", add_timestamp=False)


def admitted(df: DataFrame, lake_root: str) -> DataFrame:
    """The rows of df that no list excludes, by the source_file and customer_id columns it has."""
    for name, (column, key) in LISTS.items():
        out = excluded(df.sparkSession, lake_root, name) if column in df.columns else None
        if out is not None:
            df = df.join(out, key(df[column]) == out["key"], "left_anti")
    return df
