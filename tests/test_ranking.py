"""Distributed ranks, tiles and quantiles equal their single-task forms."""

import numpy as np
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerlake.functions.ranking import exact_quantiles, global_row_number, ntile


def test_global_row_number_matches_row_number(spark):
    # Heavy ties in the value, unique key as the tie-break.
    df = spark.range(0, 500).select(F.col("id"), (F.col("id") % 7).alias("v"))
    got = global_row_number(df, [F.col("v").desc(), F.col("id").asc()], "rn", partitions=5)
    want = df.withColumn("rn2", F.row_number().over(Window.orderBy(F.col("v").desc(), F.col("id"))))
    joined = got.join(want, "id").where(F.col("rn") != F.col("rn2"))
    assert joined.count() == 0


def test_ntile_matches_sql_ntile(spark):
    for n in (1, 4, 5, 13, 101):
        df = spark.range(0, n).select(F.col("id"), (F.col("id") * 37 % 11).alias("v"))
        got = ntile(df, [F.col("v").asc(), F.col("id").asc()], 5, "t", partitions=3)
        want = df.withColumn("t2", F.ntile(5).over(Window.orderBy("v", "id")))
        assert got.join(want, "id").where(F.col("t") != F.col("t2")).count() == 0


def test_exact_quantiles_match_numpy_linear(spark):
    values = [3.0, 1.0, 4.0, 1.0, 5.0, 9.0, 2.0, 6.0, 5.0, 3.0, 5.0]
    df = spark.createDataFrame([(float(v),) for v in values], "x double")
    probs = [0.1, 0.2, 0.25, 0.5, 0.8, 0.9]
    got = {r.p: r.q for r in exact_quantiles(df, "x", probs, partitions=3).collect()}
    for p in probs:
        assert abs(got[p] - np.quantile(values, p)) < 1e-12
