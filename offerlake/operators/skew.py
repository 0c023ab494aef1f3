"""Joins that stay balanced when one key holds a large share of the rows.

A shared store card can carry a third of all events. In a shuffle join every
row of that card meets in one task. salted_join first finds the keys that hold
at least `min_share` of the big side (at most 1 / min_share keys, so the list
is small by construction), then spreads each such key's big-side rows over
`salts` buckets by a hash of the whole row, and repeats the matching small-side
rows once per bucket. Keys that are not hot keep bucket 0 and join as usual.
The hash is deterministic, so a retried task sends every row where it went
before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOT_SHARE = 0.01
SALTS = 32
SALT = "_salt"


def hot_keys(df: DataFrame, key: str, min_share: float = HOT_SHARE) -> list:
    """Non-null key values holding at least min_share of df's rows (at most 1 / min_share values)."""
    total = df.agg(F.count("*")).scalar()
    per_key = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count("*").alias("_n"))
    hot = per_key.where(F.col("_n") >= F.lit(min_share) * total).select(key)
    return [r[0] for r in hot.collect()]


def salted_join(
    big: DataFrame,
    small: DataFrame,
    key: str,
    how: str = "inner",
    min_share: float = HOT_SHARE,
    salts: int = SALTS,
) -> DataFrame:
    """big joined with small on key (inner or left), with hot keys spread over salts tasks.

    small must hold few rows per key (a dimension); its rows of hot keys are
    repeated once per salt.
    """
    if how not in ("inner", "left"):
        raise ValueError("salted_join supports inner and left joins")
    hot = hot_keys(big, key, min_share)
    if not hot:
        return big.join(small, key, how)
    is_hot = F.col(key).isin(hot)
    row_hash = F.xxhash64(*[F.col(c) for c in big.columns])
    big_salted = big.withColumn(SALT, F.when(is_hot, F.pmod(row_hash, F.lit(salts))).otherwise(F.lit(0)).cast("int"))
    every_salt = F.sequence(F.lit(0), F.lit(salts - 1))
    small_salted = small.withColumn(SALT, F.explode(F.when(is_hot, every_salt).otherwise(F.array(F.lit(0)))))
    return big_salted.join(small_salted, [key, SALT], how).drop(SALT)
