"""Fraud and anomaly detection over clean transactions.

Per-customer statistics are plain aggregates (partial aggregation absorbs a
busy customer) joined back to the rows. Trailing windows over a customer's
transactions use :mod:`ledgerlake.functions.windows`, which splits a customer
by day so one busy customer does not become one task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.expressions import (
    attach_scalars,
    dround,
    DEFAULT_AS_OF,
    conform,
    full_name,
    is_weekend,
    lit_date,
    weekday_name,
    weekday_num_monday,
)
from ledgerlake.functions.ranking import exact_median
from ledgerlake.functions.windows import trailing_stats

NEAR_LOW = 9000
NEAR_HIGH = 9999
HIGH_RISK = 70


def near_threshold(amount="amount", lo=NEAR_LOW, hi=NEAR_HIGH):
    return F.col(amount).between(F.lit(lo), F.lit(hi))


def customer_amount_stats(ct: DataFrame) -> DataFrame:
    """Per customer: rows, mean and sample deviation of the amount (doubles)."""
    return ct.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("cust_rows"),
        F.avg(F.col("amount").cast("double")).alias("cust_mean"),
        F.stddev_samp(F.col("amount").cast("double")).alias("cust_sd"),
    )


def with_customer_z(ct: DataFrame, undefined_as_zero: bool = True) -> DataFrame:
    """Add ``z`` = (amount - customer mean) / customer sample sd."""
    return amount_z(ct.join(customer_amount_stats(ct), "customer_id"), undefined_as_zero)


def amount_z(rows: DataFrame, undefined_as_zero: bool = True) -> DataFrame:
    """Add ``z`` to rows that carry their customer's statistics."""
    z = F.when(F.col("cust_sd") > 0, (F.col("amount").cast("double") - F.col("cust_mean")) / F.col("cust_sd"))
    return rows.withColumn("z", F.coalesce(z, F.lit(0.0)) if undefined_as_zero else z)


def rolling_window_stats(ct: DataFrame, n: int = 5, branches: bool = True) -> DataFrame:
    """Per row: sum, count and, with ``branches``, distinct branches over this row
    and the customer's ``n - 1`` preceding rows in (date, id) order."""
    order = ["transaction_date", "transaction_id"]
    out = trailing_stats(ct, "customer_id", order, n - 1, "amount", "branch_id" if branches else None)
    return out.withColumnRenamed("window_distinct", "window_branches")


def velocity_rows(ct: DataFrame, window: int = 5, min_volume: float = 50000) -> DataFrame:
    """Every full window of ``window`` consecutive rows summing above ``min_volume``."""
    # Only what the sums need, so that both sides of the windows share one shuffle.
    needed = ct.select("customer_id", "transaction_id", "transaction_date", "amount")
    rolled = rolling_window_stats(needed, window, branches=False)
    kept = rolled.where((F.col("window_count") == window) & (F.col("window_sum") > min_volume))
    return kept.select(
        "customer_id",
        "transaction_id",
        "transaction_date",
        "window_sum",
        "window_count",
        dround(F.col("window_sum").cast("double") / window, 2).alias("window_avg"),
    )


def velocity_alerts(ct: DataFrame, window: int = 5, min_volume: float = 50000, n: int = 100) -> DataFrame:
    """Top ``n`` windows of five consecutive transactions summing above 50,000."""
    out = velocity_rows(ct, window, min_volume).orderBy(
        F.col("window_sum").desc(), "customer_id", "transaction_id"
    ).limit(n)
    return conform(
        out,
        "customer_id bigint, transaction_id string, transaction_date timestamp, "
        "window_sum decimal(28,2), window_count bigint, window_avg double",
    )


def structuring_alerts(ct: DataFrame, customers: DataFrame, min_count: int = 3) -> DataFrame:
    """Customer-days with at least ``min_count`` amounts in the 9,000-9,999 band."""
    days = (
        ct.where(near_threshold())
        .groupBy("customer_id", F.to_date("transaction_date").alias("day"))
        .agg(F.count(F.lit(1)).alias("near_threshold_count"), F.sum("amount").alias("near_threshold_volume"))
        .where(F.col("near_threshold_count") >= min_count)
    )
    out = days.join(
        customers.select("customer_id", full_name("first_name", "last_name").alias("customer_name")),
        "customer_id",
        "left",
    ).withColumn("risk_tier", F.lit("High"))
    return conform(
        out,
        "customer_id bigint, customer_name string, day date, near_threshold_count bigint, "
        "near_threshold_volume decimal(28,2), risk_tier string",
    )


def outlier_rows(ct: DataFrame, min_history: int = 30, z: float = 3.0) -> DataFrame:
    stats = customer_amount_stats(ct).where(F.col("cust_rows") >= min_history)
    rows = ct.select("transaction_id", "customer_id", "amount", "transaction_date").join(stats, "customer_id")
    rows = rows.withColumn(
        "z", F.when(F.col("cust_sd") > 0, (F.col("amount").cast("double") - F.col("cust_mean")) / F.col("cust_sd"))
    ).where(F.abs("z") >= z)
    return rows.select(
        "transaction_id",
        "customer_id",
        "amount",
        "transaction_date",
        F.col("cust_mean").alias("customer_mean"),
        F.col("cust_sd").alias("customer_sd"),
        "z",
        F.when(F.abs("z") >= 5, "Critical").otherwise("High").alias("risk_tier"),
    )


def amount_outliers(ct: DataFrame, min_history: int = 30, z: float = 3.0, n: int = 200) -> DataFrame:
    """Top ``n`` transactions by absolute z-score against the customer's history."""
    out = outlier_rows(ct, min_history, z).orderBy(F.abs("z").desc(), "transaction_id").limit(n)
    return conform(
        out,
        "transaction_id string, customer_id bigint, amount decimal(18,2), customer_mean double, "
        "customer_sd double, z double, risk_tier string",
    )


def fraud_risk_score(ct: DataFrame) -> DataFrame:
    """Composite 0-100 risk score per customer."""
    amt = F.col("amount").cast("double")
    per = ct.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.sum("amount").alias("total_volume"),
        F.count_if(near_threshold()).alias("near_threshold_count"),
        F.count_distinct("branch_id").alias("branch_count"),
        F.max(amt).alias("max_amt"),
        F.avg(amt).alias("mean_amt"),
        F.coalesce(F.stddev_samp(amt), F.lit(0.0)).alias("sd_amt"),
        F.count_if(is_weekend("transaction_date")).alias("weekend_rows"),
    )
    score = (
        F.when(F.col("near_threshold_count") >= 5, 30).when(F.col("near_threshold_count") >= 2, 15).otherwise(0)
        + F.when(F.col("max_amt") > F.col("mean_amt") + 4 * F.col("sd_amt"), 25).otherwise(0)
        + F.least(4 * F.col("branch_count"), F.lit(20))
        + F.when(F.col("weekend_rows") / F.col("transaction_count") > 0.5, 15).otherwise(0)
        + F.least(0.05 * F.col("transaction_count"), F.lit(10.0))
    )
    out = per.withColumn("fraud_risk_score", dround(F.greatest(F.lit(0.0), F.least(F.lit(100.0), score)), 2))
    return conform(
        out,
        "customer_id bigint, transaction_count bigint, total_volume decimal(28,2), "
        "near_threshold_count bigint, branch_count bigint, fraud_risk_score decimal(6,2)",
    )


def transaction_risk(ct: DataFrame) -> DataFrame:
    """Per-row score of booked transactions against their customer's amounts."""
    return risk_columns(with_customer_z(ct))


def risk_columns(scored: DataFrame) -> DataFrame:
    """Add ``risk_score``, min(8 |z|, 60) + 25 near threshold + 5 at weekends, and the flags behind it."""
    weekend = is_weekend("transaction_date")
    risk = (
        F.least(8 * F.abs("z"), F.lit(60.0))
        + F.when(near_threshold(), 25).otherwise(0)
        + F.when(weekend, 5).otherwise(0)
    )
    scored = scored.withColumn("is_weekend", weekend).withColumn("risk_score", risk.cast("double"))
    return scored.withColumn("is_high_risk", F.col("risk_score") >= HIGH_RISK)


def transaction_risk_report(ct: DataFrame) -> DataFrame:
    return conform(
        transaction_risk(ct),
        "transaction_id string, customer_id bigint, amount decimal(18,2), z double, "
        "is_weekend boolean, risk_score double",
    )


def risk_summary(ct: DataFrame) -> DataFrame:
    """Headline counts of scored transactions and the exact median score."""
    scored = transaction_risk(ct).select("transaction_id", "z", "amount", "risk_score")
    counts = scored.agg(
        F.count_if(F.abs("z") >= 3).alias("high_z_rows"),
        F.count_if(near_threshold()).alias("near_threshold_rows"),
        F.count_if(F.col("risk_score") >= HIGH_RISK).alias("high_risk_rows"),
    )
    # An aggregate, so that there is a row even without transactions.
    median = exact_median(scored, "risk_score", tie_break="transaction_id").agg(F.max("median").alias("median_score"))
    out = attach_scalars(counts, median)
    return conform(
        out, "high_z_rows bigint, near_threshold_rows bigint, median_score double, high_risk_rows bigint"
    )


def top_risk_transactions(ct: DataFrame, branches: DataFrame, n: int = 25) -> DataFrame:
    """The ``n`` highest-scoring transactions with branch, state, type and z."""
    top = transaction_risk(ct).orderBy(F.col("risk_score").desc(), "transaction_id").limit(n)
    out = top.join(
        F.broadcast(branches.select("branch_id", "branch_name", F.col("state").alias("branch_state"))),
        "branch_id",
        "left",
    )
    return conform(
        out,
        "transaction_id string, transaction_date timestamp, branch_name string, branch_state string, "
        "transaction_type string, amount decimal(18,2), z double, risk_score double",
    )


def activity_heatmap(ct: DataFrame) -> DataFrame:
    """Volume and count by weekday (Monday first) and hour."""
    out = ct.groupBy(
        weekday_num_monday("transaction_date").alias("weekday_num"),
        weekday_name("transaction_date").alias("weekday"),
        F.hour("transaction_date").alias("hour"),
    ).agg(F.sum("amount").alias("total_volume"), F.count(F.lit(1)).alias("transaction_count"))
    return conform(
        out, "weekday_num int, weekday string, hour int, total_volume decimal(28,2), transaction_count bigint"
    )


def branch_daily_anomaly_rows(ct: DataFrame, branches: DataFrame, window: int = 30) -> DataFrame:
    daily = ct.groupBy("branch_id", F.to_date("transaction_date").alias("day")).agg(
        F.sum("amount").alias("daily_volume")
    )
    # One row per branch-day: a branch's window holds at most its active days.
    w = Window.partitionBy("branch_id").orderBy("day").rowsBetween(-window, -1)
    v = F.col("daily_volume").cast("double")
    # The mean is kept exact (decimal) so rounding to cents is exact too.
    out = daily.withColumn("m_exact", F.sum("daily_volume").over(w) / F.count("daily_volume").over(w))
    out = out.withColumn("m", F.col("m_exact").cast("double")).withColumn("s", F.stddev_samp(v).over(w))
    out = out.where(F.col("s") > 0).withColumn("zr", (v - F.col("m")) / F.col("s"))
    sev = (
        F.when(F.abs("zr") >= 4, "Critical")
        .when(F.abs("zr") >= 3, "High")
        .when(F.abs("zr") >= 2, "Medium")
        .otherwise("Normal")
    )
    out = out.join(F.broadcast(branches.select("branch_id", "branch_name", "state")), "branch_id")
    return out.select(
        "branch_id",
        "branch_name",
        "state",
        "day",
        "daily_volume",
        F.round("m_exact", 2).cast("double").alias("rolling_mean"),
        dround("s", 2).alias("rolling_sd"),
        dround("zr", 3).alias("z"),
        sev.alias("severity"),
    )


def branch_daily_anomaly(ct: DataFrame, branches: DataFrame, window: int = 30) -> DataFrame:
    """Branch-days against the mean and sd of the branch's 30 preceding active days."""
    return conform(
        branch_daily_anomaly_rows(ct, branches, window),
        "branch_id bigint, branch_name string, state string, day date, daily_volume decimal(28,2), "
        "rolling_mean double, rolling_sd double, z double, severity string",
    )


def behavior_shift(ct: DataFrame, customers: DataFrame, as_of=DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """Recent volume against 30 x the customer's earlier mean ticket."""
    cut = F.date_sub(lit_date(as_of), days)
    recent = F.to_date("transaction_date") >= cut
    per = ct.groupBy("customer_id").agg(
        F.sum(F.when(recent, F.col("amount"))).alias("recent_volume"),
        F.count_if(recent).alias("recent_rows"),
        F.avg(F.when(~recent, F.col("amount").cast("double"))).alias("earlier_mean"),
        F.count_if(~recent).alias("earlier_rows"),
    )
    per = per.where((F.col("recent_rows") > 0) & (F.col("earlier_rows") > 0))
    per = per.withColumn("expected_volume", 30.0 * F.col("earlier_mean")).where(F.col("expected_volume") > 0)
    ratio = F.col("recent_volume").cast("double") / F.col("expected_volume")
    per = per.withColumn("ratio_raw", ratio).withColumn("volume_ratio", dround(ratio, 3))
    per = per.withColumn(
        "behavior",
        F.when(F.col("ratio_raw") >= 3, "Surge").when(F.col("ratio_raw") <= 0.3, "Drop").otherwise("Normal"),
    )
    out = per.join(
        customers.select("customer_id", full_name("first_name", "last_name").alias("customer_name")),
        "customer_id",
        "left",
    )
    return conform(
        out,
        "customer_id bigint, customer_name string, recent_volume decimal(28,2), expected_volume double, "
        "volume_ratio double, behavior string",
    )


def fraud_alert_feed(ct: DataFrame, customers: DataFrame, branches: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One alert table: velocity, structuring, outlier, branch anomaly and
    behaviour-shift alerts, without the top-n limits of the single reports."""
    schema = (
        "alert_type string, entity_type string, entity_id bigint, alert_date date, ref string, "
        "severity string, metric double"
    )
    vel = velocity_rows(ct).select(
        F.lit("velocity").alias("alert_type"),
        F.lit("customer").alias("entity_type"),
        F.col("customer_id").alias("entity_id"),
        F.to_date("transaction_date").alias("alert_date"),
        F.col("transaction_id").alias("ref"),
        F.lit("High").alias("severity"),
        F.col("window_sum").cast("double").alias("metric"),
    )
    struct = structuring_alerts(ct, customers).select(
        F.lit("structuring"),
        F.lit("customer"),
        "customer_id",
        "day",
        F.lit(None).cast("string"),
        F.lit("High"),
        F.col("near_threshold_volume").cast("double"),
    )
    outl = outlier_rows(ct).select(
        F.lit("outlier"),
        F.lit("customer"),
        "customer_id",
        F.to_date("transaction_date"),
        "transaction_id",
        "risk_tier",
        "z",
    )
    anom = (
        branch_daily_anomaly_rows(ct, branches)
        .where(F.col("severity").isin("High", "Critical"))
        .select(F.lit("branch_anomaly"), F.lit("branch"), "branch_id", "day", F.lit(None).cast("string"), "severity", "z")
    )
    last_day = lit_date(as_of) - F.expr("INTERVAL 1 DAY")
    shift = (
        behavior_shift(ct, customers, as_of)
        .where(F.col("behavior").isin("Surge", "Drop"))
        .select(
            F.lit("behavior_shift"),
            F.lit("customer"),
            "customer_id",
            F.to_date(last_day),
            F.lit(None).cast("string"),
            "behavior",
            "volume_ratio",
        )
    )
    parts = [conform(p.toDF(*[f.split()[0] for f in schema.split(", ")]), schema) for p in (vel, struct, outl, anom, shift)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def append_new_alerts(alerts: DataFrame, existing: DataFrame | None) -> DataFrame:
    """Alerts not yet in ``existing`` (matched on type, entity, date and ref)."""
    if existing is None:
        return alerts
    key = ["alert_type", "entity_id", "alert_date"]
    cond = [alerts[k] == existing[k] for k in key] + [alerts["ref"].eqNullSafe(existing["ref"])]
    return alerts.join(existing, cond, "left_anti")


def benford_deviation(ct: DataFrame, min_rows: int = 30, limit: float = 15.507) -> DataFrame:
    """Customers' leading digits against Benford's law.

    ``limit`` is the chi-square value that honest figures exceed in one case of
    twenty, at eight degrees of freedom. Amounts of 0 have no leading digit.
    """
    digit = F.regexp_extract(F.col("amount").cast("string"), "[1-9]", 0)
    counts = (
        ct.where(F.col("amount") != 0)
        .withColumn("digit", digit)
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("amount_count"), *[F.count_if(F.col("digit") == str(d)).alias(f"n{d}") for d in range(1, 10)])
        .where(F.col("amount_count") >= min_rows)
    )
    expected = {d: F.col("amount_count") * math.log10(1 + 1 / d) for d in range(1, 10)}
    excess = {d: F.col(f"n{d}") - expected[d] for d in expected}
    chi_square = sum((excess[d] * excess[d] / expected[d] for d in expected), F.lit(0.0))
    # Of equal excesses the smaller digit counts.
    largest = F.array_max(F.array(*[F.struct(excess[d].alias("excess"), F.lit(-d).alias("digit")) for d in expected]))
    out = counts.withColumns({"chi_square": chi_square, "excess_digit": -largest["digit"]})
    out = out.withColumn("deviates", F.col("chi_square") > limit)
    return conform(out, "customer_id bigint, amount_count bigint, chi_square double, excess_digit int, deviates boolean")
