"""Reading the landing tables.

Landing data arrives either as Parquet tables with all-string business columns
(one table per name under a root folder) or as CSV files with a header. Both
readers bind the declared schema, so nothing is inferred.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from offerlake.sources import schemas


def table_path(root: str, name: str) -> str:
    """Path of a landing table under root."""
    return f"{root.rstrip('/')}/{name}.parquet"


def spread(df: DataFrame) -> DataFrame:
    """df spread over all cores when its scan has fewer splits than the cluster has cores.

    Parsing landing text is CPU work that runs in the scan's tasks. A large
    table comes in many splits and is left as it is; a small one (a single
    file with one row group reads as one split) is dealt round-robin to
    every core first, which costs one shuffle of a small table. Round-robin
    names no column, so the scan still reads only the columns a query uses.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_landing(spark: SparkSession, root: str, name: str, spread_small: bool = True) -> DataFrame:
    """A landing table under root, read with its declared schema.

    With spread_small, a table read as fewer splits than there are cores is
    spread over them (see spread); a plain copy has no parsing to spread.
    """
    df = spark.read.schema(schemas.LANDING[name]).parquet(table_path(root, name))
    return spread(df) if spread_small else df


def read_members(spark: SparkSession, root: str) -> DataFrame:
    return read_landing(spark, root, "members")


def read_offer_events(spark: SparkSession, root: str) -> DataFrame:
    return read_landing(spark, root, "offer_events")


def read_offer_catalog(spark: SparkSession, root: str) -> DataFrame:
    return read_landing(spark, root, "offer_catalog")


def read_event_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_landing(spark, root, "event_lines")


#: How landing files are written: quotes inside a quoted field are doubled, and it may hold line breaks.
CSV_FORMAT = {"header": "true", "escape": '"', "multiLine": "true"}


def read_csv_landing(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """CSV files with a header row under a fixed schema (see CSV_FORMAT).

    Columns bind by position, short rows are padded with nulls and long rows are cut, as
    Spark's permissive CSV reader does; read_csv_records tells such rows apart. One task
    reads a file, as a line break may stand inside a value, so large tables should come
    in several files.
    """
    return spark.read.schema(schema).options(**CSV_FORMAT).csv(path)


#: Column with the text of a CSV record that has another number of fields than its header.
BROKEN = "_broken_record"


def read_csv_records(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """CSV records as text columns, with the record's own text in BROKEN when its fields don't match."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in (*columns, BROKEN)])
    reader = spark.read.schema(schema).options(**CSV_FORMAT).option("columnPruning", "false")
    return reader.option("columnNameOfCorruptRecord", BROKEN).csv(path)


def csv_field_count(record: Column) -> Column:
    """Fields in the text of a CSV record; commas between quotes don't count."""
    return F.regexp_count(F.regexp_replace(record, '"[^"]*+"', ""), F.lit(",")) + 1


FILE_COLUMNS = ("source_file", "landed_at")


def read_csv_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A landing table delivered as CSV files under <root>/<name>, with the declared schema.

    The files hold the business columns after a header row. Where the
    declared schema has source_file and landed_at, they come from each
    file's path and modification time.
    """
    schema = schemas.LANDING[name]
    business = T.StructType([f for f in schema.fields if f.name not in FILE_COLUMNS])
    df = read_csv_landing(spark, f"{root.rstrip('/')}/{name}", business)
    extra = {
        "source_file": F.col("_metadata.file_path"),
        "landed_at": F.col("_metadata.file_modification_time"),
    }
    return df.select(*[F.col(c) if c in business.fieldNames() else extra[c].alias(c) for c in schema.fieldNames()])
