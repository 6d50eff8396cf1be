"""Loan book analytics and the loan-grain star."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.expressions import DEFAULT_AS_OF, attach_scalars, conform, date_key, dround, lit_date, month_diff


def _zero():
    return F.lit(0).cast("decimal(28,2)")


def delinquent(as_of=DEFAULT_AS_OF) -> F.Column:
    """Active and past its scheduled end (start + term months before as_of)."""
    end = F.add_months("start_date", F.col("term_months"))
    return (F.col("status") == "Active") & (end < lit_date(as_of))


def loan_fact(loans: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Loan fact: outstanding balance, age and risk flags as of a date.

    Outstanding is 0 when Paid, the principal when defaulted or delinquent,
    otherwise straight-line over the term by calendar months elapsed.
    """
    elapsed = month_diff("start_date", lit_date(as_of))
    p = F.col("principal_amount")
    is_def = F.coalesce(F.col("status") == "Defaulted", F.lit(False))
    is_del = F.coalesce(delinquent(as_of), F.lit(False))
    straight = F.round(
        # Multiplied first and divided last, so that only the final rounding counts.
        p * F.greatest(F.lit(0), F.col("term_months") - elapsed).cast("decimal(6,0)") / F.col("term_months").cast("decimal(6,0)"),
        2,
    )
    outstanding = (
        F.when(F.col("status") == "Paid", F.lit(0))
        .when(is_def | is_del, p)
        .when(F.col("term_months") <= 0, p)
        .otherwise(straight)
    )
    return loans.select(
        "*",
        date_key("start_date").alias("start_date_key"),
        F.datediff(lit_date(as_of), "start_date").alias("days_since_start"),
        is_del.alias("is_delinquent"),
        is_def.alias("is_defaulted"),
        outstanding.cast("decimal(18,2)").alias("outstanding_balance"),
    )


def loan_star(loans: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    return conform(
        loan_fact(loans, as_of),
        "loan_id bigint, customer_id bigint, branch_id bigint, start_date_key int, "
        "principal_amount decimal(18,2), outstanding_balance decimal(18,2), days_since_start int, "
        "is_delinquent boolean, is_defaulted boolean",
    )


def enrich_loans(loans: DataFrame, branches: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Loans with branch attributes and loan age in days; loans are kept
    when the branch is missing."""
    br = branches.select(
        "branch_id",
        "branch_name",
        F.col("city").alias("branch_city"),
        F.col("state").alias("branch_state"),
    )
    out = loans.join(F.broadcast(br), "branch_id", "left").withColumn(
        "loan_age_days", F.datediff(lit_date(as_of), "start_date")
    )
    return conform(
        out,
        "loan_id bigint, customer_id bigint, branch_id bigint, loan_type string, principal_amount decimal(18,2), "
        "interest_rate decimal(5,2), term_months int, start_date date, status string, branch_name string, "
        "branch_city string, branch_state string, loan_age_days int",
    )


def loan_summary(loans: DataFrame) -> DataFrame:
    """Total principal, mean rate, status counts and defaulted % by count."""
    out = loans.agg(
        F.coalesce(F.sum("principal_amount"), _zero()).alias("total_principal"),
        dround(F.avg(F.col("interest_rate").cast("double")), 2).alias("mean_rate"),
        F.count_if(F.col("status") == "Active").alias("active_loans"),
        F.count_if(F.col("status") == "Paid").alias("paid_loans"),
        F.count_if(F.col("status") == "Defaulted").alias("defaulted_loans"),
        F.count(F.lit(1)).alias("_n"),
    ).withColumn("default_pct", dround(F.when(F.col("_n") > 0, 100.0 * F.col("defaulted_loans") / F.col("_n")), 2))
    return conform(
        out,
        "total_principal decimal(28,2), mean_rate double, active_loans bigint, paid_loans bigint, "
        "defaulted_loans bigint, default_pct double",
    )


def loan_mix(loans: DataFrame) -> DataFrame:
    """Loans and principal by type, and by status, in one grouping-sets pass."""
    g = loans.groupingSets([["loan_type"], ["status"]], "loan_type", "status").agg(
        F.count(F.lit(1)).alias("loans"),
        F.sum("principal_amount").alias("total_principal"),
        F.grouping_id().alias("_gid"),
    )
    # grouping_id is 1 for the loan_type set (status aggregated away), 2 for status.
    out = g.select(
        F.when(F.col("_gid") == 1, "loan_type").otherwise("status").alias("grouping"),
        F.when(F.col("_gid") == 1, F.col("loan_type")).otherwise(F.col("status")).alias("value"),
        "loans",
        "total_principal",
    )
    return conform(out, "grouping string, value string, loans bigint, total_principal decimal(28,2)")


def loan_vintage(loans: DataFrame) -> DataFrame:
    out = loans.groupBy(F.year("start_date").alias("start_year"), "status").agg(
        F.count(F.lit(1)).alias("loans"), F.sum("principal_amount").alias("total_principal")
    )
    return conform(out, "start_year int, status string, loans bigint, total_principal decimal(28,2)")


def rate_distribution(loans: DataFrame) -> DataFrame:
    """Box-plot statistics of the rate per loan type.

    ``percentile`` keeps a count per distinct value; rates are decimal(5,2),
    so its buffer is bounded by the rate domain, not by the number of loans.
    """
    r = F.col("interest_rate").cast("double")
    q = loans.groupBy("loan_type").agg(
        F.min(r).alias("min_rate"),
        F.max(r).alias("max_rate"),
        F.percentile(r, [0.25, 0.5, 0.75]).alias("_q"),
    )
    q = q.select(
        "loan_type", "min_rate", "max_rate",
        F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"),
    ).withColumn("iqr", F.col("q3") - F.col("q1"))
    q = q.withColumn("lo", F.col("q1") - 1.5 * F.col("iqr")).withColumn("hi", F.col("q3") + 1.5 * F.col("iqr"))
    joined = loans.select("loan_type", r.alias("rate")).join(F.broadcast(q.select("loan_type", "lo", "hi")), "loan_type")
    whisk = joined.groupBy("loan_type").agg(
        F.min(F.when(F.col("rate") >= F.col("lo"), F.col("rate"))).alias("lower_whisker"),
        F.max(F.when(F.col("rate") <= F.col("hi"), F.col("rate"))).alias("upper_whisker"),
        F.count_if((F.col("rate") < F.col("lo")) | (F.col("rate") > F.col("hi"))).alias("outliers"),
    )
    out = q.join(whisk, "loan_type")
    return conform(
        out,
        "loan_type string, min_rate double, q1 double, median double, q3 double, max_rate double, "
        "lower_whisker double, upper_whisker double, outliers bigint",
    )


def npl_ratio(loans: DataFrame) -> DataFrame:
    out = loans.agg(
        F.coalesce(F.sum(F.when(F.col("status") == "Defaulted", F.col("principal_amount"))), _zero()).alias("defaulted_principal"),
        F.coalesce(F.sum("principal_amount"), _zero()).alias("total_principal"),
    ).withColumn(
        "npl_pct",
        F.when(F.col("total_principal") != 0, 100.0 * F.col("defaulted_principal").cast("double") / F.col("total_principal").cast("double")),
    )
    return conform(out, "defaulted_principal decimal(28,2), total_principal decimal(28,2), npl_pct double")


def delinquency_ratio(loans: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    out = loans.agg(
        F.count_if(F.col("status") == "Active").alias("active_loans"),
        F.count_if(delinquent(as_of)).alias("delinquent_loans"),
    ).withColumn(
        "delinquency_pct",
        F.when(F.col("active_loans") > 0, 100.0 * F.col("delinquent_loans") / F.col("active_loans")),
    )
    return conform(out, "active_loans bigint, delinquent_loans bigint, delinquency_pct double")


def interest_margin(loans: DataFrame, accounts: DataFrame) -> DataFrame:
    """Interest income of Active loans and mean balance of Active accounts,
    aggregated separately and joined as two one-row results."""
    income = loans.where(F.col("status") == "Active").agg(
        F.sum(F.col("principal_amount").cast("double") * F.col("interest_rate").cast("double") / 100).alias("interest_income"),
        F.count(F.lit(1)).alias("active_loans"),
    )
    assets = accounts.where(F.col("status") == "Active").agg(
        F.avg(F.col("balance").cast("double")).alias("avg_earning_assets"),
        F.count(F.lit(1)).alias("active_accounts"),
    )
    out = attach_scalars(income, assets).withColumn(
        "margin_ratio", F.when(F.col("avg_earning_assets") != 0, F.col("interest_income") / F.col("avg_earning_assets"))
    )
    return conform(
        out, "interest_income double, active_loans bigint, avg_earning_assets double, active_accounts bigint, margin_ratio double"
    )
