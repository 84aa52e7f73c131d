"""The skew-safe ordered helpers agree with plain per-key windows, with one key holding most rows."""

import random

import pandas as pd
from pyspark.sql import Window
from pyspark.sql import functions as F

from quote_engine.operators.sequence import global_position, neighbor, ordered_context, range_bucket, running_before


def frame(spark, n=3000, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        key = "HOT" if rnd.random() < 0.6 else f"K{rnd.randint(0, 40)}"
        rows.append((key, rnd.randint(0, 10_000), i, rnd.choice([0, 0, 1, 2, 3])))
    return spark.createDataFrame(rows, "k string, t long, id long, v long")


def test_neighbor_matches_lag_and_lead(spark):
    df = frame(spark)
    bucket = range_bucket(df, "t", target=16)
    got = neighbor(df, ["k"], ["t", "id"], ["v"], bucket, name="p")
    got = neighbor(got, ["k"], ["t", "id"], ["v"], bucket, direction="next", name="n")
    w = Window.partitionBy("k").orderBy("t", "id")
    want = df.select("id", F.lag("v").over(w).alias("pv"), F.lead("id").over(w).alias("nid"))
    a = got.select("id", F.col("p.v").alias("pv"), F.col("n.id").alias("nid")).toPandas().sort_values("id")
    b = want.toPandas().sort_values("id")
    pd.testing.assert_frame_equal(a.reset_index(drop=True), b.reset_index(drop=True), check_dtype=False)


def test_running_before_matches_window(spark):
    df = frame(spark)
    bucket = range_bucket(df, "t", target=16)
    got = running_before(df, ["k"], ["t", "id"], F.col("v"), bucket, how="sum", name="s")
    got = running_before(got, ["k"], ["t", "id"], F.col("t") * 10 + F.col("v"), bucket, how="max", name="m")
    w = Window.partitionBy("k").orderBy("t", "id").rowsBetween(Window.unboundedPreceding, -1)
    want = df.select(
        "id",
        F.coalesce(F.sum("v").over(w), F.lit(0)).alias("s"),
        F.max(F.col("t") * 10 + F.col("v")).over(w).alias("m"),
    )
    a = got.select("id", "s", "m").toPandas().sort_values("id").reset_index(drop=True)
    b = want.toPandas().sort_values("id").reset_index(drop=True)
    pd.testing.assert_frame_equal(a, b, check_dtype=False)


def test_global_position_is_a_dense_rank(spark):
    df = frame(spark)
    got = global_position(df, ["t", "id"], range_bucket(df, "t", target=8))
    want = df.select("id", F.row_number().over(Window.orderBy("t", "id")).alias("position"))
    a = got.select("id", "position").toPandas().sort_values("id").reset_index(drop=True)
    b = want.toPandas().sort_values("id").reset_index(drop=True)
    pd.testing.assert_frame_equal(a, b, check_dtype=False)


def test_ordered_context_matches_windows(spark):
    df = frame(spark)
    got = ordered_context(df, ["k"], ["t", "id"], range_bucket(df, "t", target=16), previous=["v"], following=[], rank="r")
    w = Window.partitionBy("k").orderBy("t", "id")
    want = df.select(
        "id", F.lag("v").over(w).alias("pv"), F.lead("t").over(w).alias("nt"), F.row_number().over(w).alias("r")
    )
    a = got.select("id", F.col("prev.v").alias("pv"), F.col("next.t").alias("nt"), "r").toPandas()
    b = want.toPandas()
    pd.testing.assert_frame_equal(
        a.sort_values("id").reset_index(drop=True), b.sort_values("id").reset_index(drop=True), check_dtype=False
    )


def test_range_buckets_bear_outliers(spark):
    rows = spark.range(200_000).select((F.col("id") * 10 + 1_700_000_000_000).alias("x"))
    far = spark.createDataFrame([(0,), (-9_000_000_000_000_000_000,), (9_000_000_000_000_000_000,)], "x bigint")
    largest = []
    for table in (rows, rows.union(far)):
        numbered = table.select("x", range_bucket(table, "x", 1000).alias("bucket"))
        largest.append(numbered.groupBy("bucket").count().agg(F.max("count")).first()[0])
        back = F.lag("bucket").over(Window.orderBy("x")) > F.col("bucket")
        assert numbered.select(back.alias("back")).where("back").count() == 0
    assert largest[1] <= 3 * largest[0] <= 1200
