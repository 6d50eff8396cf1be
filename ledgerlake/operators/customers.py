"""Customer analytics: churn risk, cohorts, RFM and lifetime value.

Tiles and quantiles over customers use the distributed helpers of
:mod:`ledgerlake.functions.ranking`; customers grow with the data, so no
global window ever runs over them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.expressions import (
    attach_scalars,
    dround,
    DEFAULT_AS_OF,
    conform,
    lit_date,
    month_diff,
    month_start,
    whole_days_between,
)
from ledgerlake.functions.ranking import exact_quantiles, global_row_number, ntile


def _zero():
    return F.lit(0).cast("decimal(28,2)")


def churn_risk(ct: DataFrame, customers: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Tier and score for every customer from idle days and lifetime activity."""
    act = ct.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("lifetime_txns"),
        F.sum("amount").alias("lifetime_volume"),
        F.max(F.to_date("transaction_date")).alias("last_day"),
    )
    out = customers.select("customer_id").join(act, "customer_id", "left")
    d = F.datediff(lit_date(as_of), F.col("last_day"))
    n = F.coalesce(F.col("lifetime_txns"), F.lit(0))
    tier = (
        F.when(d.isNull(), "Inactive")
        .when(d >= 180, "Critical")
        .when(d >= 90, "High")
        .when(d >= 45, "Medium")
        .otherwise("Low")
    )
    base = (
        F.when(d.isNull(), 95).when(d >= 180, 90).when(d >= 90, 70).when(d >= 45, 45).when(d >= 15, 25).otherwise(10)
    )
    score = dround(base - 0.2 * F.least(0.1 * n, F.lit(100.0)), 2)
    out = out.select(
        "customer_id",
        n.alias("lifetime_txns"),
        F.coalesce("lifetime_volume", _zero()).alias("lifetime_volume"),
        d.alias("days_since_last"),
        tier.alias("churn_risk_tier"),
        score.alias("churn_risk_score"),
    )
    return conform(
        out,
        "customer_id bigint, lifetime_txns bigint, lifetime_volume decimal(28,2), days_since_last int, "
        "churn_risk_tier string, churn_risk_score decimal(6,2)",
    )


CHURN_TIERS = (("Active", 0, 14), ("Watch", 15, 44), ("Medium", 45, 89), ("High", 90, 179), ("Critical", 180, 9999))


def churn_tiers(ct: DataFrame) -> DataFrame:
    """Customers, volume and count per inactivity tier, measured from the
    latest transaction in the data; every tier is listed."""
    latest = ct.agg(F.max("transaction_date").alias("_as_of"))
    per = ct.groupBy("customer_id").agg(
        F.max("transaction_date").alias("last_ts"),
        F.sum("amount").alias("v"),
        F.count(F.lit(1)).alias("c"),
    )
    per = attach_scalars(per, latest).withColumn("days", whole_days_between("last_ts", "_as_of"))
    tier = None
    for name, lo, hi in CHURN_TIERS:
        cond = F.col("days").between(lo, hi)
        tier = F.when(cond, name) if tier is None else tier.when(cond, name)
    per = per.withColumn("churn_tier", tier).where(F.col("churn_tier").isNotNull())
    agg = per.groupBy("churn_tier").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("v").alias("total_volume"), F.sum("c").alias("transaction_count")
    )
    tiers = ct.sparkSession.createDataFrame([(t[0], i) for i, t in enumerate(CHURN_TIERS)], "churn_tier string, _o int")
    out = tiers.join(agg, "churn_tier", "left").orderBy("_o").select(
        "churn_tier",
        F.coalesce("customers", F.lit(0)).alias("customers"),
        F.coalesce("total_volume", _zero()).alias("total_volume"),
        F.coalesce("transaction_count", F.lit(0)).alias("transaction_count"),
    )
    return conform(out, "churn_tier string, customers bigint, total_volume decimal(28,2), transaction_count bigint")


def customer_months(ct: DataFrame) -> DataFrame:
    """Distinct (customer, activity month) with the customer's cohort month."""
    months = ct.select("customer_id", month_start("transaction_date").alias("month")).distinct()
    cohort = months.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    return months.join(cohort, "customer_id")


def cohort_retention(ct: DataFrame) -> DataFrame:
    """Active customers per cohort month and months since, against the whole cohort."""
    cm = customer_months(ct)
    sizes = cm.groupBy("cohort_month").agg(F.count_distinct("customer_id").alias("cohort_size"))
    active = cm.groupBy("cohort_month", month_diff("cohort_month", "month").alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_customers")
    )
    out = active.join(sizes, "cohort_month").withColumn(
        "retention_pct", dround(100.0 * F.col("active_customers") / F.col("cohort_size"), 2)
    )
    return conform(
        out,
        "cohort_month date, months_since int, active_customers bigint, cohort_size bigint, "
        "retention_pct decimal(5,2)",
    )


def cohort_matrix(ct: DataFrame) -> DataFrame:
    """Retention % of every cohort in every month of the data, gaps as 0."""
    cm = customer_months(ct)
    sizes = cm.groupBy("cohort_month").agg(F.count_distinct("customer_id").alias("cohort_size"))
    active = cm.groupBy("cohort_month", "month").agg(F.count(F.lit(1)).alias("active"))
    bounds = ct.agg(
        month_start(F.min("transaction_date")).alias("lo"), month_start(F.max("transaction_date")).alias("hi")
    )
    # Each cohort row expands to the months of the data (bounded by the span).
    grid = attach_scalars(sizes, bounds).select(
        "cohort_month", "cohort_size", F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("month")
    )
    out = grid.join(active, ["cohort_month", "month"], "left").withColumn(
        "retention_pct", dround(100.0 * F.coalesce("active", F.lit(0)) / F.col("cohort_size"), 2)
    )
    return conform(out, "cohort_month date, month date, retention_pct double")


def _segment(r, f, m, dashboard: bool):
    seg = (
        F.when((r == 5) & (f >= 4) & (m >= 4), "Champions")
        .when((r >= 4) & (f >= 3) & (m >= 3), "Loyal" if dashboard else "Loyal Customers")
        .when((r >= 4) & (f <= 2), "New / Promising")
    )
    if not dashboard:
        seg = seg.when((r == 3) & (f >= 3), "Potential Loyalist")
    seg = seg.when((r <= 2) & (f >= 4) & (m >= 4), "At Risk — High Value").when(
        (r == 1) & (f == 1), "Hibernating" if dashboard else "Lost / Hibernating"
    )
    return seg.otherwise("Need Attention")


def rfm_values(ct: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    return ct.groupBy("customer_id").agg(
        F.datediff(lit_date(as_of), F.max(F.to_date("transaction_date"))).alias("recency"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum("amount").alias("monetary"),
    )


def rfm_ntile(ct: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Quintile scores (5 best) by NTILE semantics, 3-digit code and segment."""
    base = rfm_values(ct, as_of).withColumn(
        "avg_ticket", dround(F.col("monetary").cast("double") / F.col("frequency"), 2)
    )
    cid = F.col("customer_id").asc()
    t = ntile(base, [F.col("recency").asc(), cid], 5, "r_tile")
    t = ntile(t, [F.col("frequency").desc(), cid], 5, "f_tile")
    t = ntile(t, [F.col("monetary").desc(), cid], 5, "m_tile")
    r, f, m = 6 - F.col("r_tile"), 6 - F.col("f_tile"), 6 - F.col("m_tile")
    out = t.select(
        "customer_id",
        "recency",
        "frequency",
        "monetary",
        "avg_ticket",
        r.alias("r_score"),
        f.alias("f_score"),
        m.alias("m_score"),
        F.concat(r.cast("string"), f.cast("string"), m.cast("string")).alias("rfm_code"),
        _segment(r, f, m, dashboard=False).alias("segment"),
    )
    return conform(
        out,
        "customer_id bigint, recency int, frequency bigint, monetary decimal(28,2), avg_ticket double, "
        "r_score int, f_score int, m_score int, rfm_code string, segment string",
    )


def _bin_by_edges(df: DataFrame, value: str, edges: DataFrame, name: str, distinct_edges: bool = False) -> DataFrame:
    """1 + number of edges strictly below ``value``; edges are a small table."""
    e = edges.select("q")
    if distinct_edges:
        e = e.distinct()
    arr = e.agg(F.collect_list("q").alias("_edges"))
    out = attach_scalars(df, arr)
    out = out.withColumn(
        name, (1 + F.size(F.filter("_edges", lambda x: x < F.col(value).cast("double")))).cast("int")
    )
    return out.drop("_edges")


def rfm_quantile(ct: DataFrame) -> DataFrame:
    """Dashboard RFM: bins from interpolated quintile edges; ties share the lower bin."""
    latest = ct.agg(F.max("transaction_date").alias("_latest"))
    per = ct.groupBy("customer_id").agg(
        F.max("transaction_date").alias("last_ts"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum("amount").alias("monetary"),
    )
    per = attach_scalars(per, latest).withColumn("recency", whole_days_between("last_ts", "_latest").cast("int"))
    per = per.select("customer_id", "recency", "frequency", "monetary")
    per = global_row_number(per, [F.col("frequency").asc(), F.col("customer_id").asc()], "f_rank")
    probs = [0.2, 0.4, 0.6, 0.8]
    r_edges = exact_quantiles(per, "recency", probs)
    m_edges = exact_quantiles(per, "monetary", probs)
    f_edges = exact_quantiles(per, "f_rank", probs)
    out = _bin_by_edges(per, "recency", r_edges, "r_bin")
    out = _bin_by_edges(out, "monetary", m_edges, "m_score")
    out = _bin_by_edges(out, "f_rank", f_edges, "f_score")
    r = 6 - F.col("r_bin")
    out = out.withColumn("r_score", r)
    out = out.withColumn("segment", _segment(F.col("r_score"), F.col("f_score"), F.col("m_score"), dashboard=True))
    return conform(
        out,
        "customer_id bigint, recency int, frequency bigint, monetary decimal(28,2), r_score int, "
        "f_score int, m_score int, segment string",
    )


def rfm_summary(rfm: DataFrame) -> DataFrame:
    """Customers per segment with overall count and exact medians."""
    counts = rfm.groupBy("segment").agg(F.count(F.lit(1)).alias("customers"))
    total = rfm.agg(F.count(F.lit(1)).alias("total_customers"))
    mf = exact_quantiles(rfm, "frequency", [0.5]).select(F.col("q").alias("median_frequency"))
    mm = exact_quantiles(rfm, "monetary", [0.5]).select(F.col("q").alias("median_monetary"))
    out = attach_scalars(attach_scalars(attach_scalars(counts, total), mf), mm)
    return conform(
        out, "segment string, customers bigint, total_customers bigint, median_frequency double, median_monetary double"
    )


def customer_lifetime_value(ct: DataFrame, as_of=DEFAULT_AS_OF, months: int = 24) -> DataFrame:
    """Tenure, monthly rate, projected 24-month value and value decile (1 highest)."""
    per = ct.groupBy("customer_id").agg(
        F.min(F.to_date("transaction_date")).alias("first_txn"),
        F.max(F.to_date("transaction_date")).alias("last_txn"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum("amount").alias("lifetime_value"),
    )
    m = month_diff("first_txn", "last_txn")
    idle = F.datediff(lit_date(as_of), F.col("last_txn"))
    per = per.select(
        "*",
        (F.datediff("last_txn", "first_txn") + 1).alias("tenure_days"),
        F.when(m != 0, F.round(F.col("frequency").cast("decimal(20,0)") / m.cast("decimal(6,0)"), 2)).alias("txns_per_month"),
        dround(
            F.col("lifetime_value").cast("double") / (m + 1) * months * (1 - 0.3 * idle / 365),
            2,
        ).alias("projected_24m"),
    )
    out = ntile(per, [F.col("lifetime_value").desc(), F.col("customer_id").asc()], 10, "clv_decile")
    return conform(
        out,
        "customer_id bigint, first_txn date, last_txn date, frequency bigint, lifetime_value decimal(28,2), "
        "tenure_days int, txns_per_month decimal(8,2), projected_24m decimal(18,2), clv_decile int",
    )


def customer_monetary(ct: DataFrame) -> DataFrame:
    return ct.groupBy("customer_id").agg(F.sum("amount").alias("monetary"))


def value_deciles(ct: DataFrame) -> DataFrame:
    """Customers and mean monetary per decile of exact edges; repeated edges merge."""
    mon = customer_monetary(ct)
    edges = exact_quantiles(mon, "monetary", [k / 10 for k in range(1, 10)])
    binned = _bin_by_edges(mon, "monetary", edges, "decile", distinct_edges=True)
    out = binned.groupBy("decile").agg(
        F.count(F.lit(1)).alias("customers"), F.avg(F.col("monetary").cast("double")).alias("mean_monetary")
    )
    return conform(out, "decile int, customers bigint, mean_monetary double")


def approx_value_deciles(ct: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate decile edges (``percentile_approx``) with exact counts and
    means for the reported edges."""
    mon = customer_monetary(ct).withColumn("m", F.col("monetary").cast("double"))
    edges_arr = mon.agg(F.percentile_approx("m", [k / 10 for k in range(1, 10)], accuracy).alias("_e"))
    out = attach_scalars(mon, edges_arr).withColumn(
        "decile", (1 + F.size(F.filter("_e", lambda x: x < F.col("m")))).cast("int")
    )
    agg = out.groupBy("decile").agg(
        F.count(F.lit(1)).alias("customers"), F.avg("m").alias("mean_monetary"), F.first("_e").alias("_e")
    )
    agg = agg.withColumn("upper_edge", F.when(F.col("decile") <= 9, F.element_at("_e", F.col("decile"))))
    return conform(agg, "decile int, upper_edge double, customers bigint, mean_monetary double")

