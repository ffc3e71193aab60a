"""Salted joins give the plain join's result while spreading a hot key."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tableshift.operators.skew import hot_keys, salted_join


@pytest.fixture(scope="module")
def skewed(spark):
    # a third of the rows share key 0; NULL keys and keys without a partner occur too
    big = spark.range(0, 3000).select(
        F.when(F.col("id") % 3 == 0, F.lit(0)).when(F.col("id") % 50 == 1, F.lit(None))
        .otherwise(F.col("id") % 97).alias("k"), F.col("id").alias("v"))
    small = spark.createDataFrame([(0, "zero"), (5, "five"), (5, "five again"), (200, "none"), (None, "null")],
                                  "k long, label string")
    return big, small


def test_hot_key_found(skewed):
    big, _ = skewed
    assert [r.k for r in hot_keys(big, ["k"], partitions=8).collect()] == [0]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_equals_plain_join(skewed, how):
    big, small = skewed
    plain = Counter(tuple(r) for r in big.join(small, ["k"], how).collect())
    salted = Counter(tuple(r) for r in salted_join(big, small, ["k"], how, partitions=8).collect())
    assert salted == plain


def test_hot_key_rows_spread_over_tasks(spark, skewed):
    big, small = skewed
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1"}
    previous = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        joined = salted_join(big, small, ["k"], "inner", partitions=8)
        per_task = joined.filter(F.col("k") == 0).groupBy(F.spark_partition_id()).count().collect()
        assert len(per_task) > 1 and max(r["count"] for r in per_task) < 1000
    finally:
        for k, v in previous.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
