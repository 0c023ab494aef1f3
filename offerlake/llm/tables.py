"""Intermediate tables and the word definition shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlake.sources import lake

#: A word is a run of characters other than the space and the controls tab to carriage return.
WORD = r"[^\x20\x09-\x0D]+"
SPACE = r"[\x20\x09-\x0D]"


def stored(df: DataFrame, name: str) -> DataFrame:
    """df written as Parquet under the shared checkpoint folder and read back.

    Cuts the lineage of a result that several jobs read, and survives the loss
    of an executor.
    """
    spark = df.sparkSession
    path = f"{lake.run_folder(spark, name)}/table"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def word_count(text: Column) -> Column:
    """Words in a text as long; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")
