"""Ready-made jobs: read the source tables in a folder and run one operator.

Every job takes ``(spark, base_dir)`` where ``base_dir`` holds the source
tables as ``<name>.parquet``, and returns a lazy DataFrame. Parameters use
the bank's reporting defaults (as-of date 2027-01-01, the thresholds of the
operators); call the operators directly for other values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.operators import (
    branches,
    connections,
    customers,
    drift,
    forecast,
    fraud,
    governance,
    kpis,
    ledger,
    lineage,
    loans,
    ml,
    money_trail,
    quality,
    reports,
    slices,
    statements,
    subject_access,
    warehouse,
)
from ledgerlake.plans import erasure, medallion, publish, refresh
from ledgerlake.sources.feed import parse_feed
from ledgerlake.functions.expressions import conform
from ledgerlake.operators.transactions import clean_from, silver_rows, valid_accounts
from ledgerlake.session import COMPRESSION_SETTING, SESSION_DEFAULTS, checkpoint_root
from ledgerlake.sources.tables import BankTables, path_exists, table_path

PERIOD_START = "2026-10-01"
PERIOD_END = "2026-12-31"
RUN_TIMESTAMP = "2027-01-01 00:00:00"
RUN_USER = "ledgerlake"


def _tables(spark: SparkSession, base_dir: str) -> BankTables:
    # Every date, hour and weekday of the bank's reports is taken in UTC.
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set(COMPRESSION_SETTING, SESSION_DEFAULTS[COMPRESSION_SETTING])
    # Jobs checkpoint and write scratch output under the shared folder.
    checkpoint_root(spark)
    return BankTables(spark, base_dir)


def _ctx(spark: SparkSession, base_dir: str):
    t = _tables(spark, base_dir)
    return t, clean_from(t)


def _full_rows(t: BankTables) -> DataFrame:
    """Clean transactions of which every column, the related account included, is
    that of the row that the silver table keeps."""
    return silver_rows(t.account_txns).join(valid_accounts(t.accounts, t.customers, t.branches), "account_id")


# ---- semantic reports -------------------------------------------------------


def executive_kpi(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-row executive summary of all clean transactions."""
    _, ct = _ctx(spark, base_dir)
    return reports.executive_kpi(ct)


def branch_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every branch with activity totals and volume rank."""
    t, ct = _ctx(spark, base_dir)
    return reports.branch_performance(ct, t.branches)


def customer_360(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every customer with activity totals and idle days."""
    t, ct = _ctx(spark, base_dir)
    return reports.customer_360(ct, t.customers)


def monthly_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly volume with month-on-month and year-on-year change."""
    _, ct = _ctx(spark, base_dir)
    return reports.monthly_trend(ct)


def top_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top ten customer names by Deposit and Transfer volume."""
    t, ct = _ctx(spark, base_dir)
    return reports.top_customers(ct, t.customers)


def deposit_growth(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly deposit volume and growth."""
    _, ct = _ctx(spark, base_dir)
    return reports.deposit_growth(ct)


def branch_running_total(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily and running volume per branch name in the latest month."""
    t, ct = _ctx(spark, base_dir)
    return reports.branch_running_total(ct, t.branches)


def product_rank_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Account products ranked by volume within each customer state."""
    t, ct = _ctx(spark, base_dir)
    return reports.product_rank_by_state(ct, t.customers)


def monthly_branch_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deposits and withdrawals by branch, month and customer state."""
    t, ct = _ctx(spark, base_dir)
    return reports.monthly_branch_summary(ct, t.branches, t.customers)


# ---- fraud and anomalies ----------------------------------------------------


def velocity_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top 100 five-transaction windows above 50,000."""
    _, ct = _ctx(spark, base_dir)
    return fraud.velocity_alerts(ct)


def structuring_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer-days with three or more near-threshold amounts."""
    t, ct = _ctx(spark, base_dir)
    return fraud.structuring_alerts(ct, t.customers)


def amount_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top 200 amount outliers by customer z-score."""
    _, ct = _ctx(spark, base_dir)
    return fraud.amount_outliers(ct)


def fraud_risk_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """Composite fraud risk score per customer."""
    _, ct = _ctx(spark, base_dir)
    return fraud.fraud_risk_score(ct)


def transaction_risk(spark: SparkSession, base_dir: str) -> DataFrame:
    """Risk score of every clean transaction."""
    _, ct = _ctx(spark, base_dir)
    return fraud.transaction_risk_report(ct)


def risk_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Headline counts and median of transaction risk scores."""
    _, ct = _ctx(spark, base_dir)
    return fraud.risk_summary(ct)


def top_risk_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 25 highest-scoring transactions."""
    t, ct = _ctx(spark, base_dir)
    return fraud.top_risk_transactions(ct, t.branches)


def activity_heatmap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Volume and count by weekday and hour."""
    _, ct = _ctx(spark, base_dir)
    return fraud.activity_heatmap(ct)


def branch_daily_anomaly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Branch-days far from the branch's recent daily volume."""
    t, ct = _ctx(spark, base_dir)
    return fraud.branch_daily_anomaly(ct, t.branches)


def behavior_shift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers whose last 30 days surge or drop against their history."""
    t, ct = _ctx(spark, base_dir)
    return fraud.behavior_shift(ct, t.customers)


def benford_deviation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers whose amounts stray from Benford's law of leading digits."""
    _, ct = _ctx(spark, base_dir)
    return fraud.benford_deviation(ct)


def suspect_money_trail(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accounts that money from structured deposits could have reached."""
    t = _tables(spark, base_dir)
    return money_trail.money_trail(_full_rows(t), t.accounts, t.customers)


def fraud_alert_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """All alert kinds in one table for investigators, appended to the alert
    table without repeating earlier alerts."""
    t, ct = _ctx(spark, base_dir)
    out = fraud.fraud_alert_feed(ct, t.customers, t.branches).checkpoint()
    publish.append_alerts(out, medallion.scratch_dir(spark, "alerts") + "/fraud_alerts")
    return out


def daily_alert_append(spark: SparkSession, base_dir: str) -> DataFrame:
    """The lasting alert table after three runs: one over the booked
    transactions, one after the feed has arrived, and a repeat that adds nothing."""
    t, ct = _ctx(spark, base_dir)
    ct = ct.checkpoint()  # every kind of alert reads them, in each run
    path = medallion.scratch_dir(spark, "alert-runs") + "/fraud_alerts"
    publish.append_alert_run(fraud.fraud_alert_feed(ct, t.customers, t.branches), path, 1)
    arrived = medallion.new_feed_transactions(parse_feed(t.txn_feed), t.accounts, t.customers, t.branches, ct)
    together = ct.unionByName(arrived.select(*ct.columns)).checkpoint()
    for run_no in (2, 3):
        publish.append_alert_run(fraud.fraud_alert_feed(together, t.customers, t.branches), path, run_no)
    return spark.read.parquet(path)


# ---- customers --------------------------------------------------------------


def connected_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers linked by joint accounts or an email, with their group's active loans."""
    t = _tables(spark, base_dir)
    return connections.connected_customers(t.customers, t.accounts, t.account_owners, t.loans)


def churn_risk(spark: SparkSession, base_dir: str) -> DataFrame:
    """Churn tier and score of every customer."""
    t, ct = _ctx(spark, base_dir)
    return customers.churn_risk(ct, t.customers)


def churn_tiers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers per inactivity tier."""
    _, ct = _ctx(spark, base_dir)
    return customers.churn_tiers(ct)


def cohort_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Retention by first-activity cohort and months since."""
    _, ct = _ctx(spark, base_dir)
    return customers.cohort_retention(ct)


def cohort_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cohort-by-month retention grid."""
    _, ct = _ctx(spark, base_dir)
    return customers.cohort_matrix(ct)


def rfm_ntile(spark: SparkSession, base_dir: str) -> DataFrame:
    """RFM quintile tiles, code and segment."""
    _, ct = _ctx(spark, base_dir)
    return customers.rfm_ntile(ct)


def rfm_quantile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dashboard RFM from quintile edges."""
    _, ct = _ctx(spark, base_dir)
    return customers.rfm_quantile(ct)


def rfm_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers per dashboard RFM segment with medians."""
    _, ct = _ctx(spark, base_dir)
    return customers.rfm_summary(customers.rfm_quantile(ct))


def customer_lifetime_value(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lifetime value, projection and value decile per customer."""
    _, ct = _ctx(spark, base_dir)
    return customers.customer_lifetime_value(ct)


def value_deciles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers and mean value per exact monetary decile."""
    _, ct = _ctx(spark, base_dir)
    return customers.value_deciles(ct)


def approx_value_deciles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate monetary decile edges with exact counts."""
    _, ct = _ctx(spark, base_dir)
    return customers.approx_value_deciles(ct)


# ---- branches ---------------------------------------------------------------


def branch_efficiency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Branch efficiency score and rank within the state."""
    t, ct = _ctx(spark, base_dir)
    return branches.branch_efficiency(ct, t.branches)


def state_league(spark: SparkSession, base_dir: str) -> DataFrame:
    """League table of branch states."""
    t, ct = _ctx(spark, base_dir)
    return branches.state_league(ct, t.branches)


def branch_rank_by_product(spark: SparkSession, base_dir: str) -> DataFrame:
    """Branch volume ranked within each account type."""
    t, ct = _ctx(spark, base_dir)
    return branches.branch_rank_by_product(ct, t.branches)


def branch_profitability(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top ten branch names by profitability score."""
    t, ct = _ctx(spark, base_dir)
    return branches.branch_profitability(ct, t.branches)


def slice_efficiency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top ten (branch name, state) pairs by efficiency score."""
    t, ct = _ctx(spark, base_dir)
    return branches.slice_efficiency(ct, t.branches)


def slice_league(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dashboard league of branch states."""
    t, ct = _ctx(spark, base_dir)
    return branches.slice_league(ct, t.branches)


# ---- dashboard slices ----------------------------------------------------------


def _wide(spark: SparkSession, base_dir: str) -> DataFrame:
    t, ct = _ctx(spark, base_dir)
    return slices.enrich_transactions(ct, t.customers, t.branches)


def enriched_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The wide transaction table, written partitioned by year."""
    path = medallion.scratch_dir(spark, "wide") + "/transactions_wide"
    slices.write_wide(_wide(spark, base_dir), path)
    return conform(spark.read.schema(slices.WIDE_SCHEMA).parquet(path), slices.WIDE_SCHEMA)


def period_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Headline KPIs of the last quarter against the quarter before."""
    return slices.period_kpis(_ctx(spark, base_dir)[1], PERIOD_START, PERIOD_END)


def net_flow(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deposits against withdrawals."""
    return slices.net_flow(_ctx(spark, base_dir)[1])


def dimension_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Volume and count by type, state, age group and account type."""
    return slices.dimension_mix(_wide(spark, base_dir))


def drilldown_cube(spark: SparkSession, base_dir: str) -> DataFrame:
    """Volume, count and customers by every combination of month, state, account and transaction type."""
    t, ct = _ctx(spark, base_dir)
    return slices.drilldown_cube(ct, t.customers)


def slice_domains(spark: SparkSession, base_dir: str) -> DataFrame:
    """Filter domains of the dashboard."""
    return slices.slice_domains(_wide(spark, base_dir))


def operations_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekend share, busiest hour and transactions per active day."""
    return slices.operations_summary(_ctx(spark, base_dir)[1])


def hourly_throughput(spark: SparkSession, base_dir: str) -> DataFrame:
    """Transactions per hour of day."""
    return slices.hourly_throughput(_ctx(spark, base_dir)[1])


def weekday_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Volume and count per weekday."""
    return slices.weekday_distribution(_ctx(spark, base_dir)[1])


def peak_hour_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Busiest hour of day and its transaction count."""
    return slices.peak_hour_load(_ctx(spark, base_dir)[1])


# ---- loans ------------------------------------------------------------------


def enriched_loans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loans with branch attributes and age."""
    t = _tables(spark, base_dir)
    return loans.enrich_loans(t.loans, t.branches)


def loan_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loan book headline."""
    return loans.loan_summary(_tables(spark, base_dir).loans)


def loan_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Principal by type and count by status."""
    return loans.loan_mix(_tables(spark, base_dir).loans)


def loan_vintage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loans by start year and status."""
    return loans.loan_vintage(_tables(spark, base_dir).loans)


def rate_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Box-plot statistics of rates per loan type."""
    return loans.rate_distribution(_tables(spark, base_dir).loans)


def loan_star(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loan fact with outstanding balance and risk flags."""
    return loans.loan_star(_tables(spark, base_dir).loans)


def loan_portfolio(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loan portfolio view with branch and borrower attributes."""
    t = _tables(spark, base_dir)
    return reports.loan_portfolio(loans.loan_fact(t.loans), t.branches, t.customers)


def npl_ratio(spark: SparkSession, base_dir: str) -> DataFrame:
    """Defaulted principal as % of all principal."""
    return loans.npl_ratio(_tables(spark, base_dir).loans)


def delinquency_ratio(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of Active loans past their scheduled end."""
    return loans.delinquency_ratio(_tables(spark, base_dir).loans)


def interest_margin(spark: SparkSession, base_dir: str) -> DataFrame:
    """Interest income of Active loans and mean Active balance."""
    t = _tables(spark, base_dir)
    return loans.interest_margin(t.loans, t.accounts)


# ---- KPI catalogue ------------------------------------------------------------


def revenue_per_customer(spark: SparkSession, base_dir: str) -> DataFrame:
    """Volume per active customer."""
    _, ct = _ctx(spark, base_dir)
    return kpis.revenue_per_customer(ct)


def growth_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly deposit, loan origination and active-customer growth."""
    t, ct = _ctx(spark, base_dir)
    return kpis.growth_rates(ct, t.loans)


def cross_sell_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean distinct account types per owning customer."""
    t = _tables(spark, base_dir)
    return kpis.cross_sell_index(t.account_owners, t.accounts, t.customers)


def branch_concentration(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top five branch names' share of volume."""
    t, ct = _ctx(spark, base_dir)
    return kpis.branch_concentration(ct, t.branches)


def wallet_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer share of branch volume."""
    _, ct = _ctx(spark, base_dir)
    return kpis.wallet_share(ct)


def branch_utilization(spark: SparkSession, base_dir: str) -> DataFrame:
    """Transactions per employee per branch."""
    t, ct = _ctx(spark, base_dir)
    return kpis.branch_utilization(ct, t.branches, t.employees)


def kpi_scorecard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Six headline KPIs with green, amber or red status."""
    from pyspark.sql import functions as F

    t, ct = _ctx(spark, base_dir)
    npl = loans.npl_ratio(t.loans).select(F.col("npl_pct").alias("value"))
    conc = kpis.branch_concentration(ct, t.branches)
    conc = conc.orderBy(F.col("position").desc()).limit(1).select(F.col("cumulative_pct").alias("value"))
    wk = reports.executive_kpi(ct).select((100 * F.col("weekend_share")).alias("value"))
    churn = customers.churn_risk(ct, t.customers).where(F.col("days_since_last").isNotNull()).agg(
        (100.0 * F.count_if(F.col("days_since_last") >= 90) / F.count(F.lit(1))).alias("value")
    )
    fr = fraud.fraud_risk_score(ct).agg(F.avg(F.col("fraud_risk_score").cast("double")).alias("value"))
    dq = quality.quality_score(silver_rows(t.account_txns), t.accounts).select(F.col("score").alias("value"))
    return kpis.kpi_scorecard(
        {"npl_ratio": npl, "branch_concentration": conc, "weekend_share": wk, "churn_90d": churn,
         "fraud_risk": fr, "dq_score": dq}
    )


# ---- quality --------------------------------------------------------------------


def transaction_validation_issues(spark: SparkSession, base_dir: str) -> DataFrame:
    """Issues of the raw transaction table, columns that its file lacks included."""
    t = _tables(spark, base_dir)
    # Read with the file's own columns: a declared schema would fill missing ones with nulls.
    return quality.validate_transactions(spark.read.parquet(table_path(base_dir, "account_txns")), t.accounts)


def foreign_key_orphans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orphan and null counts of every foreign key."""
    return quality.foreign_key_orphans(_tables(spark, base_dir))


def transaction_quality_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of silver transactions."""
    t = _tables(spark, base_dir)
    return quality.quality_score(silver_rows(t.account_txns), t.accounts)


def quarantine_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw transactions flagged by the operational rules; valid and
    quarantined rows are written apart."""
    out = quality.quarantine_transactions(_tables(spark, base_dir).account_txns).checkpoint()
    publish.write_split(out, medallion.scratch_dir(spark, "quarantine-transactions"))
    return out


def quarantine_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers flagged by the birth-date and email rules; valid and
    quarantined customers are written apart."""
    out = quality.quarantine_customers(_tables(spark, base_dir).customers).checkpoint()
    publish.write_split(out, medallion.scratch_dir(spark, "quarantine-customers"))
    return out


def quarantine_loans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loans flagged by the amount, rate, term and status rules."""
    return quality.quarantine_loans(_tables(spark, base_dir).loans)


def quarantine_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accounts flagged by type, status and parent rules."""
    t = _tables(spark, base_dir)
    return quality.quarantine_accounts(t.accounts, t.customers, t.branches)


def column_completeness(spark: SparkSession, base_dir: str) -> DataFrame:
    """% non-null of every column of every source table."""
    from ledgerlake.sources.tables import SOURCE_TABLES

    t = _tables(spark, base_dir)
    return quality.column_completeness({n: t.get(n) for n in SOURCE_TABLES})


def quality_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dashboard quality index of raw transactions."""
    return quality.quality_summary(_tables(spark, base_dir).account_txns)


def data_freshness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest event time and age per source table."""
    t = _tables(spark, base_dir)
    cols = {
        "account_txns": (t.account_txns, "transaction_date"),
        "txn_feed": (t.txn_feed, "arrived_at"),
        "account_requests": (t.account_requests, "requested_at"),
        "customer_updates": (t.customer_updates, "changed_on"),
        "loans": (t.loans, "start_date"),
        "accounts": (t.accounts, "open_date"),
        "customers": (t.customers, "join_date"),
    }
    return quality.data_freshness(cols)


def silver_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleansed transactions; written to a scratch silver folder when the gate passes."""
    t = _tables(spark, base_dir)
    rows, _, _, _ = medallion.silver_transactions(
        t.account_txns, t.accounts, medallion.scratch_dir(spark, "silver") + "/transactions"
    )
    return rows


def bronze_landing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Land all source tables into a scratch bronze folder; rows per table."""
    return medallion.bronze_landing(spark, base_dir, medallion.scratch_dir(spark, "bronze"), RUN_TIMESTAMP)


def run_audit_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run landing, cleansing and the warehouse once and return the audit rows."""
    t = _tables(spark, base_dir)
    audit = medallion.RunAudit(spark, "run-" + RUN_TIMESTAMP.replace(" ", "T"))
    root = medallion.scratch_dir(spark, "run")
    try:
        medallion.bronze_landing(spark, base_dir, root + "/bronze", RUN_TIMESTAMP, audit=audit)
        medallion.silver_transactions(t.account_txns, t.accounts, root + "/silver/transactions", audit=audit)
        medallion.gold_star_build(spark, t.account_txns, t.accounts, t.customers, t.branches, root + "/gold", audit=audit)
    finally:  # a failed run leaves its rows too
        audit.append_to(root + "/audit")
    return audit.frame()


# ---- warehouse --------------------------------------------------------------------


def gold_star_build(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the star schema to a scratch gold folder and return the fact."""
    t = _tables(spark, base_dir)
    return medallion.gold_star_build(
        spark, t.account_txns, t.accounts, t.customers, t.branches, medallion.scratch_dir(spark, "gold")
    )


def dim_date_calendar(spark: SparkSession, base_dir: str) -> DataFrame:
    """Calendar from the first to the last transaction date."""
    _, ct = _ctx(spark, base_dir)
    return warehouse.dim_date(ct)


def dim_customer(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer dimension with dense keys and age groups."""
    return warehouse.dim_customer(_tables(spark, base_dir).customers)


def agg_branch_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Branch-by-month aggregate, overwriting the aggregate table."""
    _, ct = _ctx(spark, base_dir)
    path = medallion.scratch_dir(spark, "gold") + "/agg_branch_monthly"
    warehouse.agg_branch_monthly(ct).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def agg_customer_annual(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer-by-year aggregate, overwriting the aggregate table."""
    _, ct = _ctx(spark, base_dir)
    path = medallion.scratch_dir(spark, "gold") + "/agg_customer_annual"
    warehouse.agg_customer_annual(ct).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def approx_branch_month_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct customers per branch and month."""
    _, ct = _ctx(spark, base_dir)
    return warehouse.approx_branch_month_customers(ct)


def branch_visits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer-branch-day visits."""
    _, ct = _ctx(spark, base_dir)
    return warehouse.branch_visits(ct)


def unvisited_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers with no visit in the last quarter."""
    t, ct = _ctx(spark, base_dir)
    return warehouse.unvisited_customers(ct, t.customers, PERIOD_START, PERIOD_END)


def bridge_account_customer(spark: SparkSession, base_dir: str) -> DataFrame:
    """Account-owner bridge with ownership shares."""
    t = _tables(spark, base_dir)
    return warehouse.bridge_account_customer(t.account_owners, t.accounts, t.customers)


def daily_balance_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """End-of-day balance per account and day."""
    t, ct = _ctx(spark, base_dir)
    return warehouse.daily_balance(ct, t.accounts)


def customer_scd2_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Type-2 customer versions from the monthly change batches, written as a
    new dimension snapshot with a report of ignored changes."""
    t = _tables(spark, base_dir)
    versions, ignored = warehouse.scd2_history(t.customers, t.customer_updates)
    path = publish.publish_dimension_snapshot(versions, ignored, medallion.scratch_dir(spark, "scd2"))
    return spark.read.parquet(path)


def transaction_customer_version(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each transaction with the customer version in force on its date."""
    from pyspark.sql import functions as F

    t, ct = _ctx(spark, base_dir)
    versions, _ = warehouse.scd2_history(t.customers, t.customer_updates)
    facts = ct.select("transaction_id", "customer_id", F.to_date("transaction_date").alias("day"))
    out = warehouse.scd2_lookup(facts, versions, "day")
    return out.select("transaction_id", "customer_id", "version", "city", "state")


def late_customer_resolution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Transactions of customers missing from the customer table, linked to
    the late-arriving customer or to the unknown member."""
    from pyspark.sql import functions as F

    t = _tables(spark, base_dir)
    acc = t.accounts.select("account_id", "customer_id", "branch_id").join(
        F.broadcast(t.branches.select("branch_id")), "branch_id", "left_semi"
    ).join(t.customers.select("customer_id"), "customer_id", "left_anti")
    rows = silver_rows(t.account_txns).join(acc, "account_id")
    late = t.customer_updates.select("customer_id").distinct().withColumn("_late", F.lit(True))
    out = rows.join(late, "customer_id", "left").select(
        "transaction_id",
        "account_id",
        F.col("customer_id").alias("source_customer_id"),
        F.when(F.col("_late"), F.col("customer_id")).otherwise(F.lit(warehouse.UNKNOWN_CUSTOMER_ID)).alias("resolved_customer_id"),
    ).withColumn("is_resolved", F.col("resolved_customer_id") != warehouse.UNKNOWN_CUSTOMER_ID)
    return out


def warehouse_incremental_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the clean transactions as the existing fact, then append the
    feed's new transactions and unseen dimension members; returns the rows
    the refresh appended."""
    t, ct = _ctx(spark, base_dir)
    root = medallion.scratch_dir(spark, "warehouse")
    publish.incremental_refresh(warehouse.fact_transaction(ct), t.accounts, t.customers, t.branches, root)
    loaded = path_exists(spark, root + "/fact_transaction")  # not written without transactions
    existing = spark.read.parquet(root + "/fact_transaction").drop("year") if loaded else spark.createDataFrame([], warehouse.FACT_SCHEMA)
    batch = medallion.incremental_fact_rows(parse_feed(t.txn_feed), t.accounts, t.customers, t.branches, existing)
    return publish.incremental_refresh(batch, t.accounts, t.customers, t.branches, root)


def feed_line_lineage(spark: SparkSession, base_dir: str) -> DataFrame:
    """What became of every feed line in the warehouse load; writes control
    totals per file and whatever the fact and the lines disagree on."""
    t, ct = _ctx(spark, base_dir)
    root = medallion.scratch_dir(spark, "lineage")
    fact, lines = warehouse.fact_transaction(ct).checkpoint(), parse_feed(t.txn_feed)
    out = lineage.feed_line_lineage(lines, t.accounts, t.customers, t.branches, fact).checkpoint()
    lineage.control_totals(out).write.parquet(f"{root}/control_totals")
    appended = medallion.incremental_fact_rows(lines, t.accounts, t.customers, t.branches, fact)
    lineage.unreconciled(out, appended).write.parquet(f"{root}/unreconciled")
    return out


def medallion_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the transactions into a lasting warehouse, then the feed week by
    week; returns its branch-by-month aggregate."""
    t = _tables(spark, base_dir)
    home = refresh.LastingWarehouse(spark, medallion.scratch_dir(spark, "lasting-warehouse"))
    home.refresh("initial", {name: t.get(name) for name in ("account_txns", *refresh.REFERENCES)})
    refresh.refresh_by_week(home, t.txn_feed)
    return home.branch_monthly().withColumnRenamed("period", "last_week")


def semantic_views(spark: SparkSession, base_dir: str) -> DataFrame:
    """Register the reporting views and return each view's row count."""
    from ledgerlake.plans.views import register_views, view_row_counts

    names = register_views(spark, base_dir)
    return view_row_counts(spark, names)


# ---- ledger and governance ----------------------------------------------------------


def post_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Post the feed against account balances; logs accepted lines, writes
    rejected lines and the new balances."""
    t = _tables(spark, base_dir)
    out = ledger.post_transactions(t.txn_feed, t.accounts).checkpoint()
    publish.publish_postings(out, parse_feed(t.txn_feed), t.accounts, medallion.scratch_dir(spark, "postings"),
                             RUN_USER, RUN_TIMESTAMP)
    return out


def apply_transfers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Execute the feed's transfers in arrival order; records the Transfer
    rows and writes the new balances."""
    t = _tables(spark, base_dir)
    out = ledger.apply_transfers(t.txn_feed, t.accounts).checkpoint()
    publish.publish_transfers(out, t.accounts, medallion.scratch_dir(spark, "transfers"))
    return out


def open_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Open accounts from Open requests; appends the accounts and their
    opening deposits."""
    t = _tables(spark, base_dir)
    out = ledger.open_accounts(t.account_requests, t.customers, t.branches, t.accounts).checkpoint()
    publish.publish_open_accounts(out, medallion.scratch_dir(spark, "accounts"))
    return out


def guard_account_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accept transactions only on Active accounts; refused rows are written apart."""
    _, ct = _ctx(spark, base_dir)
    out = ledger.guard_account_status(ct).checkpoint()
    publish.write_guarded(out, medallion.scratch_dir(spark, "guard"))
    return out


def set_account_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply suspend, close and reactivate requests."""
    t = _tables(spark, base_dir)
    return ledger.set_account_status(t.account_requests, t.accounts)


def account_change_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Audit rows of accounts changed by the day's postings and requests."""
    t = _tables(spark, base_dir)
    after = ledger.day_end_accounts(t.txn_feed, t.account_requests, t.accounts)
    out = ledger.account_changes(t.accounts, after).checkpoint()
    publish.publish_account_audit(out, medallion.scratch_dir(spark, "audit"), RUN_USER, RUN_TIMESTAMP)
    return out


def account_statements(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly statements of every account, written by month with their totals."""
    t = _tables(spark, base_dir)
    root = medallion.scratch_dir(spark, "statements")
    statements.write_statements(statements.statement_lines(_full_rows(t), t.accounts), root)
    return statements.read_statements(spark, root)


def mask_customer_pii(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers as an Analyst sees them."""
    return governance.mask_pii(_tables(spark, base_dir).customers, "Analyst")


def customer_erasure(spark: SparkSession, base_dir: str) -> DataFrame:
    """Erase the personal data of customers who have left from the lasting
    tables; returns the customer table afterwards."""
    from pyspark.sql import functions as F

    t = _tables(spark, base_dir)
    root = medallion.scratch_dir(spark, "personal-data")
    erasure.store({name: t.get(name) for name in erasure.PERSONAL}, root)
    erasure.erase(spark, root, erasure.customers_who_left(t.customers, t.accounts, t.account_owners, t.loans), RUN_USER, RUN_TIMESTAMP)
    erased = spark.read.parquet(f"{root}/erasures").select("customer_id", F.lit(True).alias("erased"))
    after = erasure.stored(spark, root, "customers").join(erased, "customer_id", "left")
    return after.select(*t.customers.columns, F.coalesce("erased", F.lit(False)).alias("is_erased"))


def subject_access_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export every customer's records in full; returns the index of the export."""
    t = _tables(spark, base_dir)
    path = medallion.scratch_dir(spark, "subject-access") + "/records"
    subject_access.write_export(subject_access.customer_records({n: t.get(n) for n in subject_access.RECORDS}), path)
    return subject_access.export_index(subject_access.read_export(spark, path))


def branch_row_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows each report user may see."""
    t = _tables(spark, base_dir)
    return governance.branch_row_filter(t.user_access, t.accounts, t.loans, t.employees)


# ---- models and forecasts --------------------------------------------------------------


def churn_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Point-in-time churn features and label."""
    t, ct = _ctx(spark, base_dir)
    return ml.churn_features(ct, t.customers, t.accounts)


def stratified_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """75/25 split of churn-labelled customers by class."""
    feats = churn_features(spark, base_dir)
    return ml.stratified_split(feats).select("customer_id", "label", "is_test")


def churn_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train the churn classifier; held-out metrics. The model is saved."""
    feats = churn_features(spark, base_dir)
    model, metrics, _ = ml.fit_classifier(feats, ml.CHURN_FEATURES)
    if model is not None:
        model.write().overwrite().save(medallion.scratch_dir(spark, "models") + "/churn_gbt")
    return metrics.select("auc", "accuracy", "precision", "recall", "train_rows", "test_rows")


def churn_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Churn probability for every customer."""
    feats = churn_features(spark, base_dir)
    model, _, split = ml.fit_classifier(feats, ml.CHURN_FEATURES)
    from pyspark.sql import functions as F

    return ml.predict_proba(model, split).select("customer_id", F.col("probability_1").alias("churn_probability"))


def default_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loan default features and label."""
    t = _tables(spark, base_dir)
    return ml.default_features(t.loans, t.customers)


def default_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train the default classifier; held-out metrics."""
    _, metrics, _ = ml.fit_classifier(default_features(spark, base_dir), ml.DEFAULT_FEATURES, min_positives=5)
    return metrics


def fraud_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-transaction fraud features."""
    _, ct = _ctx(spark, base_dir)
    return ml.fraud_features(ct)


def model_input_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Drift of the fraud features of each month against the year before."""
    _, ct = _ctx(spark, base_dir)
    return drift.input_drift(ml.fraud_features(ct, keep=["transaction_date"]), ml.FRAUD_FEATURES)


def isolation_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Isolation-forest scores and top-1% flags."""
    _, ct = _ctx(spark, base_dir)
    return ml.isolation_scores(ml.fraud_features(ct).select("transaction_id", *ml.FRAUD_FEATURES).checkpoint())


def rfm_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recency, frequency and monetary per customer."""
    _, ct = _ctx(spark, base_dir)
    return ml.rfm_features(ct)


def customer_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five named k-means segments."""
    _, ct = _ctx(spark, base_dir)
    return ml.segment_customers(ml.rfm_features(ct))


def next_best_offer(spark: SparkSession, base_dir: str) -> DataFrame:
    """Segment and next best offer per customer."""
    return ml.next_best_offer(customer_segments(spark, base_dir))


def monthly_branch_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly volume series per branch name."""
    t, ct = _ctx(spark, base_dir)
    return forecast.monthly_branch_series(ct, t.branches)


def naive_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Naive 12-month forecast per branch name."""
    return forecast.naive_forecast(monthly_branch_series(spark, base_dir))


def holt_winters_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Holt-Winters 12-month forecast per branch name."""
    return forecast.holt_winters_forecast(monthly_branch_series(spark, base_dir))


def forecast_champion(spark: SparkSession, base_dir: str) -> DataFrame:
    """The naive and the seasonal forecast, tested on each branch name's last twelve months."""
    return forecast.forecast_champion(monthly_branch_series(spark, base_dir))


def total_volume_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total monthly volume with a 12-month forecast."""
    _, ct = _ctx(spark, base_dir)
    return forecast.total_volume_forecast(ct)



# ---- streams ------------------------------------------------------------------------


def feed_stream_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the feed into the fact (starting from the clean transactions);
    returns the rows appended."""
    from ledgerlake.streaming import feed as streams
    from ledgerlake.sources.tables import table_path

    t, ct = _ctx(spark, base_dir)
    root = medallion.scratch_dir(spark, "feed-load")
    stream = streams.feed_stream(spark, table_path(base_dir, "txn_feed"), files_per_trigger=None)
    streams.run_fact_load(stream, t.accounts, t.customers, t.branches, warehouse.fact_transaction(ct), root)
    return streams.appended_rows(spark, root)


def stream_postings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Post the feed as a stream with balances carried between micro-batches."""
    from ledgerlake.streaming import feed as streams
    from ledgerlake.streaming import postings
    from ledgerlake.sources.tables import table_path

    t = _tables(spark, base_dir)
    root = medallion.scratch_dir(spark, "postings")
    postings.run_postings(streams.feed_stream(spark, table_path(base_dir, "txn_feed"), files_per_trigger=None), t.accounts, root)
    return postings.posted_rows(spark, root)


def stream_vs_batch_postings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Post the feed as streams of 1, 3 and 9 micro-batches and compare every
    line with the batch posting."""
    from pyspark.sql import functions as F

    from ledgerlake.streaming import postings

    t = _tables(spark, base_dir)
    batch = ledger.post_transactions(t.txn_feed, t.accounts).checkpoint()
    out = None
    for cuts in (1, 3, 9):
        streamed = postings.post_in_batches(t.txn_feed, t.accounts, cuts, medallion.scratch_dir(spark, "postings"))
        compared = postings.compare_postings(batch, streamed).select(F.lit(cuts).alias("micro_batches"), "*")
        out = compared if out is None else out.unionByName(compared)
    return out


def live_transaction_scoring(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score the feed's new transactions as a stream against their customers' past amounts."""
    from ledgerlake.sources.tables import table_path
    from ledgerlake.streaming import feed as streams
    from ledgerlake.streaming import scoring

    t, ct = _ctx(spark, base_dir)
    root = medallion.scratch_dir(spark, "live-scores")
    scoring.store_history(ct, root)
    scoring.run_scoring(streams.feed_stream(spark, table_path(base_dir, "txn_feed"), files_per_trigger=None), t.accounts, t.customers, t.branches, root)
    return scoring.scores(spark, root)
