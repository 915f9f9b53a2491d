"""Hot-key joins give the same rows as plain joins."""

import pytest
from pyspark.sql import functions as F

from laurel.operators.skew import hot_keys, skew_join


@pytest.fixture(scope="module")
def frames(spark):
    # Made-up rows: key k0 holds 40% of the big side, k1 10%, the rest are spread;
    # keys k7 and k8 exist only on one side, and NULL keys appear on the big side.
    big = spark.range(20000).select(
        F.when(F.col("id") % 10 < 4, F.lit("k0"))
        .when(F.col("id") % 10 == 4, F.lit("k1"))
        .when(F.col("id") % 97 == 5, F.lit(None))
        .otherwise(F.concat(F.lit("k"), (F.col("id") % 500 + 2).cast("string"))).alias("key"),
        F.col("id").alias("v"))
    small = spark.createDataFrame(
        [("k0", "zero"), ("k1", "one"), ("k7", "seven")] + [(f"k{i}", f"n{i}") for i in range(9, 400)],
        "key string, label string")
    return big, small


def test_hot_keys_are_the_big_ones(frames):
    big, _ = frames
    assert {r["key"] for r in hot_keys(big, "key", share=0.05).collect()} == {"k0", "k1"}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_same_rows_as_a_plain_join(frames, how):
    big, small = frames
    got = skew_join(big, small, "key", how, share=0.05)
    want = big.join(small, "key", how)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_hot_rows_join_by_broadcast(frames):
    big, small = frames
    text = skew_join(big, small, "key", "inner", share=0.05)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in text


def test_large_small_side_takes_the_split(frames, spark):
    big, small = frames
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    try:
        got = skew_join(big, small, "key", "inner", share=0.05)
        text = got._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in text and "BroadcastHashJoin" in text
        want = big.join(small, "key", "inner")
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
