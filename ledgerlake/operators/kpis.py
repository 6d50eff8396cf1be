"""Executive KPI catalogue and the green/amber/red scorecard."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.expressions import attach_scalars, conform, month_start, pct_change


def revenue_per_customer(ct: DataFrame) -> DataFrame:
    per = ct.groupBy("customer_id").agg(F.sum("amount").alias("v"))
    out = per.agg(
        F.coalesce(F.sum("v"), F.lit(0).cast("decimal(28,2)")).alias("total_volume"),
        F.count(F.lit(1)).alias("active_customers"),
    ).withColumn(
        "revenue_per_customer",
        F.when(F.col("active_customers") > 0, F.col("total_volume").cast("double") / F.col("active_customers")),
    )
    return conform(out, "total_volume decimal(28,2), active_customers bigint, revenue_per_customer double")


def growth_rates(ct: DataFrame, loans: DataFrame) -> DataFrame:
    """Per month of the activity range: deposit growth, loan origination
    growth and year-on-year change of active customers."""
    bounds = ct.agg(
        month_start(F.min("transaction_date")).alias("lo"), month_start(F.max("transaction_date")).alias("hi")
    )
    spine = bounds.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("month_start"))
    dep = ct.where(F.col("transaction_type") == "Deposit").groupBy(
        month_start("transaction_date").alias("month_start")
    ).agg(F.sum("amount").alias("deposit_volume"))
    act = ct.groupBy(month_start("transaction_date").alias("month_start")).agg(
        F.count_distinct("customer_id").alias("active_customers")
    )
    orig = loans.groupBy(month_start("start_date").alias("month_start")).agg(
        F.sum("principal_amount").alias("loan_originations")
    )
    zero = F.lit(0).cast("decimal(28,2)")
    out = spine.join(dep, "month_start", "left").join(orig, "month_start", "left").join(act, "month_start", "left")
    out = out.select(
        "month_start",
        F.coalesce("deposit_volume", zero).alias("deposit_volume"),
        F.coalesce("loan_originations", zero).alias("loan_originations"),
        F.coalesce("active_customers", F.lit(0)).alias("active_customers"),
    )
    w = Window.orderBy("month_start")  # one row per month: bounded
    out = out.select(
        "*",
        pct_change("deposit_volume", F.lag("deposit_volume", 1).over(w)).alias("deposit_growth_pct"),
        pct_change("loan_originations", F.lag("loan_originations", 1).over(w)).alias("loan_growth_pct"),
        pct_change("active_customers", F.lag("active_customers", 12).over(w)).alias("active_customers_yoy_pct"),
    )
    return conform(
        out,
        "month_start date, deposit_volume decimal(28,2), deposit_growth_pct double, "
        "loan_originations decimal(28,2), loan_growth_pct double, active_customers bigint, "
        "active_customers_yoy_pct double",
    )


def ownership_pairs(owners: DataFrame, accounts: DataFrame, customers: DataFrame) -> DataFrame:
    """Distinct (account, customer) owner pairs whose account and customer exist."""
    return (
        owners.select("account_id", "customer_id")
        .distinct()
        .join(accounts.select("account_id"), "account_id", "left_semi")
        .join(customers.select("customer_id"), "customer_id", "left_semi")
    )


def cross_sell_index(owners: DataFrame, accounts: DataFrame, customers: DataFrame) -> DataFrame:
    """Mean number of distinct account types held per owning customer."""
    pairs = ownership_pairs(owners, accounts, customers).join(
        accounts.select("account_id", "account_type"), "account_id"
    )
    per = pairs.groupBy("customer_id").agg(F.count_distinct("account_type").alias("products"))
    out = per.agg(
        F.count(F.lit(1)).alias("customers"), F.avg(F.col("products").cast("double")).alias("cross_sell_index")
    )
    return conform(out, "customers bigint, cross_sell_index double")


def branch_concentration(ct: DataFrame, branches: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` branch names with the largest volume and their share of the total."""
    per_branch = ct.groupBy("branch_id").agg(F.sum("amount").alias("v"))
    per_name = per_branch.join(F.broadcast(branches.select("branch_id", "branch_name")), "branch_id").groupBy(
        "branch_name"
    ).agg(F.sum("v").alias("volume"))
    total = per_branch.agg(F.sum("v").alias("_total"))
    # Names are bounded by the branch table: a global window is fine.
    w = Window.orderBy(F.col("volume").desc(), F.col("branch_name").asc())
    ranked = attach_scalars(per_name, total).withColumn("position", F.row_number().over(w)).where(F.col("position") <= n)
    ranked = ranked.withColumn("share_pct", 100.0 * F.col("volume").cast("double") / F.col("_total").cast("double"))
    ranked = ranked.withColumn(
        "cumulative_pct", F.sum("share_pct").over(Window.orderBy("position").rowsBetween(Window.unboundedPreceding, 0))
    )
    return conform(ranked, "position int, branch_name string, volume decimal(28,2), share_pct double, cumulative_pct double")


def wallet_share(ct: DataFrame) -> DataFrame:
    """Each customer's share of each branch's volume."""
    per = ct.groupBy("customer_id", "branch_id").agg(F.sum("amount").alias("customer_volume"))
    totals = per.groupBy("branch_id").agg(F.sum("customer_volume").alias("branch_volume"))
    out = per.join(totals, "branch_id").withColumn(
        "wallet_share_pct",
        F.when(
            F.col("branch_volume") != 0,
            100.0 * F.col("customer_volume").cast("double") / F.col("branch_volume").cast("double"),
        ),
    )
    return conform(
        out,
        "customer_id bigint, branch_id bigint, customer_volume decimal(28,2), branch_volume decimal(28,2), "
        "wallet_share_pct double",
    )


def branch_utilization(ct: DataFrame, branches: DataFrame, employees: DataFrame) -> DataFrame:
    txns = ct.groupBy("branch_id").agg(F.count(F.lit(1)).alias("transactions"))
    staff = employees.groupBy("branch_id").agg(F.count(F.lit(1)).alias("employees"))
    out = branches.select("branch_id").join(txns, "branch_id", "left").join(staff, "branch_id", "left")
    out = out.select(
        "branch_id",
        F.coalesce("transactions", F.lit(0)).alias("transactions"),
        F.coalesce("employees", F.lit(0)).alias("employees"),
    ).withColumn("txns_per_employee", F.when(F.col("employees") > 0, F.col("transactions") / F.col("employees")))
    return conform(out, "branch_id bigint, transactions bigint, employees bigint, txns_per_employee double")


def kpi_status(kpi: str, value: F.Column) -> F.Column:
    """Green, amber or red from the decision thresholds of each KPI."""
    bands = {
        "npl_ratio": F.when(value <= 2, "green").when(value <= 5, "amber").otherwise("red"),
        "branch_concentration": F.when(value <= 20, "green").when(value <= 35, "amber").otherwise("red"),
        "weekend_share": F.when(value < 15, F.lit(None).cast("string"))
        .when(value <= 35, "green")
        .when(value <= 45, "amber")
        .otherwise("red"),
        "churn_90d": F.when(value < 10, "green").when(value <= 20, "amber").otherwise("red"),
        "fraud_risk": F.when(value < 30, "green").when(value < 60, "amber").otherwise("red"),
        "dq_score": F.when(value >= 99, "green").when(value >= 95, "amber").otherwise("red"),
    }
    return F.when(value.isNull(), F.lit(None).cast("string")).otherwise(bands[kpi])


def kpi_scorecard(values: dict[str, DataFrame]) -> DataFrame:
    """Stack one-row KPI values (column ``value``) with their status."""
    parts = []
    for kpi, df in values.items():
        v = F.col("value").cast("double")
        parts.append(df.select(F.lit(kpi).alias("kpi"), v.alias("value"), kpi_status(kpi, v).alias("status")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return conform(out, "kpi string, value double, status string")
