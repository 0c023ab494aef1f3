"""The lake: Parquet tables at <root>/<layer>/<table>.

A write adds a load stamp only when the column is absent, so a silver table
keeps the bronze load time of each row. Reads bind a declared schema, so an
empty or partitioned table reads back with its declared types.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BRONZE = "bronze"
SILVER = "silver"
GOLD = "gold"

SAVE_MODES = ("overwrite", "append", "error", "errorifexists", "ignore")


def layer_path(root: str, layer: str, table: str) -> str:
    """Path of a lake table."""
    return f"{root.rstrip('/')}/{layer}/{table}"


def run_timestamp() -> dt.datetime:
    """One load time for a run, with its time zone, so that it is the same instant in any session."""
    return dt.datetime.now(dt.timezone.utc)


def stamp(df: DataFrame, name: str, run_ts: dt.datetime | None = None) -> DataFrame:
    """df with a timestamp column `name`, set only when the column is absent."""
    if name in df.columns:
        return df
    value = F.lit(run_ts).cast("timestamp") if run_ts is not None else F.current_timestamp()
    return df.withColumn(name, value)


def empty_mark(column: str) -> str:
    """Name of the column that tells an empty partition value from a null one."""
    return f"{column}_is_empty"


def _names(columns: str | Sequence[str] | None) -> list[str]:
    return [columns] if isinstance(columns, str) else list(columns or ())


def write_table(
    df: DataFrame,
    path: str,
    mode: str = "overwrite",
    partition_by: str | Sequence[str] | None = None,
    add_timestamp: bool = True,
    timestamp_col: str = "ingestion_timestamp",
    run_ts: dt.datetime | None = None,
) -> None:
    """Write df as Parquet at path.

    Modes are overwrite, append, error and ignore. A partitioned write is
    rebalanced on its partition columns first, so each partition value gets a
    few files of even size instead of one file per task. Partition folders
    name empty text and null alike, so a column beside them marks empty text.
    """
    if mode not in SAVE_MODES:
        raise ValueError(f"unknown save mode {mode!r}")
    if add_timestamp:
        df = stamp(df, timestamp_col, run_ts)
    cols = _names(partition_by)
    if cols:
        texts = [c for c in cols if df.schema[c].dataType == T.StringType()]
        df = df.withColumns({empty_mark(c): F.col(c) == "" for c in texts}).hint("rebalance", *cols)
    writer = df.write.mode(mode)
    if cols:
        writer = writer.partitionBy(*cols)
    writer.parquet(path)


def write_layer(df: DataFrame, root: str, layer: str, table: str, **kwargs) -> str:
    """Write a named table into a layer of the lake and return its path."""
    path = layer_path(root, layer, table)
    write_table(df, path, **kwargs)
    return path


def read_table(
    spark: SparkSession, path: str, schema: T.StructType, partition_by: str | Sequence[str] | None = None
) -> DataFrame:
    """A lake table read with its declared schema, columns in declared order.

    An empty table (no data files) reads as zero rows of that schema. With
    partition_by, the text columns that the table is partitioned by, empty
    values come back as empty; the other values still prune folders.
    """
    cols = _names(partition_by)
    stored = T.StructType([*schema.fields, *[T.StructField(empty_mark(c), T.BooleanType()) for c in cols]])
    try:
        df = spark.read.schema(stored).parquet(path)
    except Exception as exc:  # an empty partitioned table may have no files at all
        if "PATH_NOT_FOUND" not in str(exc) and "UNABLE_TO_INFER_SCHEMA" not in str(exc):
            raise
        df = spark.createDataFrame([], stored)
    for c in cols:
        unnamed = df.where(F.col(c).isNull()).withColumn(c, F.when(F.col(empty_mark(c)), F.lit("")))
        df = df.where(F.col(c).isNotNull()).unionByName(unnamed)
    return df.select(*schema.fieldNames())


def row_count(spark: SparkSession, path: str) -> int:
    """Rows of a written Parquet table, which may have no files; a metadata-only scan."""
    return spark.read.schema("unread int").parquet(path).count()


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a table was written at path, empty or not."""
    try:
        spark.read.schema("unread int").parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        return False
    return True


def checkpoint_base(spark: SparkSession) -> str:
    """The shared folder for written intermediate tables and stream checkpoints.

    This is the cluster's spark.checkpoint.dir; when that is unset, the SQL
    warehouse folder.
    """
    for key in ("spark.checkpoint.dir",):
        value = spark.conf.get(key, None) or spark.sparkContext.getConf().get(key, None)
        if value:
            return value.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """df written to the session's checkpoint folder and read back, cutting its lineage.

    The folder is the one Spark was given (spark.checkpoint.dir or
    SparkContext.setCheckpointDir). Only when neither is set does this choose
    one, under checkpoint_base.
    """
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(f"{checkpoint_base(df.sparkSession)}/offerlake-checkpoints")
    return df.checkpoint(eager=True)


def stored(df: DataFrame) -> DataFrame:
    """df written as Parquet to a new folder under checkpoint_base and read back, cutting its lineage.

    For large tables: a checkpoint holds them uncompressed, and every later read takes all columns.
    """
    path = run_folder(df.sparkSession, "stored")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def run_folder(spark: SparkSession, job: str, source_root: str | None = None) -> str:
    """A fresh folder for one run of a job under the shared base folder."""
    tag = hashlib.sha1((source_root or "").encode()).hexdigest()[:10]
    return f"{checkpoint_base(spark)}/offerlake/{job}/{tag}-{uuid.uuid4().hex[:12]}"
