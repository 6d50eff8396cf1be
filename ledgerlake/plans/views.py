"""The reporting views, registered by name for SQL users.

Each view is a lazy DataFrame from the operators, exposed as a temporary
view; querying it runs the operator's plan through Catalyst like any table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators import branches, customers, fraud, loans, reports
from ledgerlake.operators.transactions import clean_from
from ledgerlake.sources.tables import BankTables


def semantic_layer(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    """The fourteen reporting views over the source tables in ``base_dir``."""
    t = BankTables(spark, base_dir)
    ct = clean_from(t)
    return {
        "vw_executive_kpi": reports.executive_kpi(ct),
        "vw_branch_performance": reports.branch_performance(ct, t.branches),
        "vw_customer_360": reports.customer_360(ct, t.customers),
        "vw_monthly_trend": reports.monthly_trend(ct),
        "vw_loan_portfolio": reports.loan_portfolio(loans.loan_fact(t.loans), t.branches, t.customers),
        "vw_fraud_risk_score": fraud.fraud_risk_score(ct),
        "vw_branch_daily_anomaly": fraud.branch_daily_anomaly(ct, t.branches),
        "vw_customer_behavior_shift": fraud.behavior_shift(ct, t.customers),
        "vw_churn_risk": customers.churn_risk(ct, t.customers),
        "vw_cohort_retention": customers.cohort_retention(ct),
        "vw_customer_rfm": customers.rfm_ntile(ct),
        "vw_customer_clv": customers.customer_lifetime_value(ct),
        "vw_branch_efficiency": branches.branch_efficiency(ct, t.branches),
        "vw_governorate_league": branches.state_league(ct, t.branches),
    }


def register_views(spark: SparkSession, base_dir: str) -> list[str]:
    views = semantic_layer(spark, base_dir)
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)


def view_row_counts(spark: SparkSession, names: list[str]) -> DataFrame:
    """Row count of each registered view, read back through SQL."""
    parts = [spark.sql(f"SELECT '{n}' AS view_name, COUNT(*) AS row_count FROM {n}") for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("view_name", F.col("row_count").cast("long"))
