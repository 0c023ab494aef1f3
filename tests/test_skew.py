"""Salted joins give the plain join's rows and spread hot keys."""

import pytest
from pyspark.sql import functions as F

from offerlake.operators import skew


def _bag(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_equals_plain_join(spark, how):
    # Made-up rows: customer "hot" holds most purchases, "gone" has no member row, one id is null.
    purchases = spark.createDataFrame(
        [("hot", float(i % 7)) for i in range(500)] + [("a", 1.0), ("b", 2.0), ("gone", 3.0), (None, 4.0)],
        "customer_id string, amount double",
    )
    members = spark.createDataFrame([("hot", "70+"), ("a", "20-29"), ("b", "30-39")], "customer_id string, band string")
    got = skew.salted_join(purchases, members, "customer_id", how, salts=8)
    assert _bag(got) == _bag(purchases.join(members, "customer_id", how))


def test_hot_rows_spread_over_salts(spark):
    purchases = spark.createDataFrame([("hot", float(i)) for i in range(400)] + [("a", 1.0)], "customer_id string, amount double")
    members = spark.createDataFrame([("hot", 1), ("a", 2)], "customer_id string, v int")
    assert skew.hot_keys(purchases, "customer_id", 0.5) == ["hot"]
    salted = purchases.withColumn(
        skew.SALT, F.pmod(F.xxhash64("customer_id", "amount"), F.lit(8))
    ).where(F.col("customer_id") == "hot")
    assert salted.select(skew.SALT).distinct().count() == 8
    assert skew.salted_join(purchases, members, "customer_id", salts=8).count() == 401


def test_no_hot_key_is_a_plain_join(spark):
    left = spark.createDataFrame([(str(i), i) for i in range(200)], "k string, v int")
    right = spark.createDataFrame([(str(i), -i) for i in range(200)], "k string, w int")
    assert skew.hot_keys(left, "k", 0.05) == []
    assert _bag(skew.salted_join(left, right, "k", min_share=0.05)) == _bag(left.join(right, "k"))
