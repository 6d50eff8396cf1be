"""Forecast recurrences and the isolation forest on planted signals."""

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from ledgerlake.operators import forecast, ml


def test_holt_winters_follows_its_recurrence():
    t = np.arange(36)
    y = 100 + 2.0 * t + 10 * np.sin(2 * np.pi * t / 12)
    fc, (a, b, g) = forecast.hw_forecast(y, 12)
    # Recompute with the reported parameters.
    sse, level, trend, season = forecast.hw_sse(y, np.array([a]), np.array([b]), np.array([g]))
    again = [level[0] + h * trend[0] + season[0][(len(y) + h - 1) % 12] for h in range(1, 13)]
    assert np.allclose(fc, again, rtol=1e-9)
    # The fitted trend carries on: a year ahead is higher by about 12 x 2.
    assert 15 < fc[11] - fc[0] + (season[0][(len(y)) % 12] - season[0][(len(y) + 11) % 12]) < 35


def test_naive_forecast_rule(spark):
    rows = [("B", dt.date(2026, m, 1), float(v)) for m, v in zip(range(1, 9), [10, 20, 30, 40, 50, 60, 70, 80])]
    series = spark.createDataFrame(rows, "branch_name string, month_start date, volume double")
    got = {r.step: r.forecast for r in forecast.naive_forecast(series).collect()}
    base = np.mean([10, 20, 30, 40, 50, 60, 70, 80])
    trend = (np.mean([60, 70, 80]) - np.mean([10, 20, 30])) / 8
    assert abs(got[1] - (base + trend)) < 1e-9 and abs(got[12] - (base + 12 * trend)) < 1e-9


def test_isolation_forest_flags_planted_outliers(spark):
    rng = np.random.default_rng(0)
    rows = [(f"t{i}", float(rng.normal(100, 10)), float(rng.normal()), 300.0, 1, 0) for i in range(3000)]
    rows += [(f"x{i}", 1e6, 40.0, 5e6, 4, 1) for i in range(10)]
    feats = spark.createDataFrame(rows, "transaction_id string, amount double, z double, window5_volume double, "
                                        "window5_branches long, is_weekend int")
    out = ml.isolation_scores(feats, trees=50, sample_size=128)
    flagged = {r.transaction_id for r in out.where(F.col("is_anomaly")).collect()}
    assert {f"x{i}" for i in range(10)} <= flagged
    assert 25 <= len(flagged) <= 40


def test_fraud_features_do_not_join_transactions_to_themselves(spark):
    rows = [(f"t{i}", i % 3, i % 2, dt.datetime(2026, 1, 1 + i % 9), i) for i in range(40)]
    ct = spark.createDataFrame(rows, "transaction_id string, customer_id long, branch_id long, transaction_date timestamp, amount int")
    features = ml.fraud_features(ct.withColumn("amount", F.col("amount").cast("decimal(18,2)")))
    assert features.count() == 40
    assert "hashpartitioning(transaction_id" not in features._jdf.queryExecution().executedPlan().toString()
