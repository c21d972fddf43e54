"""The skew-safe ordering helpers equal their plain window-function counterparts on random data where one key
holds a third of the rows, keys may be NULL and order values repeat."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from sellerflow.functions.ordering import latest_by, position_within, previous_within


def _frame(spark, seed, n=3000):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        r = rng.random()
        key = "hot" if r < 1 / 3 else (None if r < 0.4 else f"k{rng.randint(0, 40)}")
        rows.append((i, key, rng.randint(0, 50), rng.choice([None, rng.random()])))
    return spark.createDataFrame(rows, "uid long, key string, ts int, value double")


@pytest.mark.parametrize("seed,parts", [(1, 8), (2, 3), (3, 17)])
def test_position_within_equals_row_number(spark, seed, parts):
    df = _frame(spark, seed)
    got = position_within(df, ["key"], ["ts", "uid"], num_partitions=parts)
    want = df.withColumn("pos", F.row_number().over(Window.partitionBy("key").orderBy("ts", "uid")) - 1)
    assert sorted(got.select("uid", "pos").collect()) == sorted(want.select("uid", F.col("pos").cast("long")).collect())


@pytest.mark.parametrize("seed,parts", [(4, 8), (5, 5)])
def test_previous_within_equals_lag(spark, seed, parts):
    df = _frame(spark, seed)
    got = previous_within(df, ["key"], ["ts", "uid"], "value", num_partitions=parts)
    want = df.withColumn("previous", F.lag("value").over(Window.partitionBy("key").orderBy("ts", "uid")))
    assert sorted(got.select("uid", "previous").collect()) == sorted(want.select("uid", "previous").collect())


@pytest.mark.parametrize("earliest", [False, True])
def test_latest_by_equals_first_row(spark, earliest):
    df = _frame(spark, 6)
    got = latest_by(df, ["key"], ["ts", "uid"], ["uid", "value"], earliest=earliest)
    order = [F.col("ts").asc(), F.col("uid").asc()] if earliest else [F.col("ts").desc(), F.col("uid").desc()]
    want = (df.withColumn("rn", F.row_number().over(Window.partitionBy("key").orderBy(*order)))
            .filter("rn = 1").select("key", "uid", "value"))
    assert sorted(got.collect(), key=str) == sorted(want.collect(), key=str)


def test_position_within_without_keys_numbers_globally(spark):
    df = _frame(spark, 7, n=500)
    got = {r["uid"]: r["pos"] for r in position_within(df, [], ["ts", "uid"], num_partitions=6).collect()}
    order = sorted(df.collect(), key=lambda r: (r["ts"], r["uid"]))
    assert got == {r["uid"]: i for i, r in enumerate(order)}


def test_positions_of_a_million_rows_with_a_column_outside_the_order(spark):
    """Ids stay distinct and consecutive when one use of the rows reads more columns than another."""
    df = spark.range(1_000_000).select(F.xxhash64("id").alias("uid"), (F.col("id") % 7).alias("ts"), F.repeat(F.lit("x"), 20).alias("note"))
    numbered = position_within(df, [], ["ts", "uid"], num_partitions=8)
    found = numbered.agg(F.count_distinct("pos"), F.min("pos"), F.max("pos"), F.max(F.length("note"))).first()
    assert tuple(found) == (1_000_000, 0, 999_999, 20)
