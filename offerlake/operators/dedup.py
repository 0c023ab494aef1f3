"""Keeping one row per key by a stated order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key (nulls equal to nulls): the first row in `order`.

    `row_number() == 1` lets Spark insert a partial WindowGroupLimit before the
    shuffle, so a hot key is cut to one row per map task before it moves.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def asc_nulls_last(*names: str) -> list[Column]:
    return [F.col(n).asc_nulls_last() for n in names]
