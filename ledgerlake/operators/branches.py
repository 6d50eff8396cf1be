"""Branch benchmarking: efficiency, state leagues and product ranks.

Branch-level tables are bounded by the branch reference table (a few
hundred rows however much activity there is), so global windows over them
run in one small task; the transaction aggregation before them is parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.expressions import conform, dround
from ledgerlake.functions.ranking import average_rank_pct


def _percent_rank(value: str) -> F.Column:
    """(rank - 1) / (n - 1) ascending with nulls smallest; 0 when n = 1."""
    return F.percent_rank().over(Window.orderBy(F.col(value).asc_nulls_first()))


def branch_efficiency(ct: DataFrame, branches: DataFrame) -> DataFrame:
    """Efficiency score from percent ranks of volume, customers and ticket."""
    act = ct.groupBy("branch_id").agg(
        F.sum("amount").alias("volume"),
        F.count(F.lit(1)).alias("txn_count"),
        F.count_distinct("customer_id").alias("unique_customers"),
        F.count_distinct("account_id").alias("unique_accounts"),
    )
    out = branches.select("branch_id", "branch_name", "state").join(act, "branch_id", "left")
    out = out.select(
        "branch_id",
        "branch_name",
        "state",
        "volume",
        F.coalesce("txn_count", F.lit(0)).alias("txn_count"),
        F.coalesce("unique_customers", F.lit(0)).alias("unique_customers"),
        F.coalesce("unique_accounts", F.lit(0)).alias("unique_accounts"),
        (F.col("volume").cast("double") / F.col("txn_count")).alias("avg_ticket"),
    )
    out = (
        out.withColumn("volume_percentile", _percent_rank("volume"))
        .withColumn("customers_percentile", _percent_rank("unique_customers"))
        .withColumn("ticket_percentile", _percent_rank("avg_ticket"))
    )
    out = out.withColumn(
        "efficiency_score",
        dround(
            100
            * (
                0.4 * F.col("volume_percentile")
                + 0.4 * F.col("customers_percentile")
                + 0.2 * F.col("ticket_percentile")
            ),
            2,
        ),
    ).withColumn(
        "rank_in_state",
        F.rank().over(Window.partitionBy("state").orderBy(F.col("volume").desc_nulls_last())),
    )
    return conform(
        out,
        "branch_id bigint, branch_name string, state string, volume decimal(28,2), txn_count bigint, "
        "unique_customers bigint, unique_accounts bigint, avg_ticket double, volume_percentile double, "
        "customers_percentile double, ticket_percentile double, efficiency_score decimal(6,2), rank_in_state int",
    )


def state_league(ct: DataFrame, branches: DataFrame) -> DataFrame:
    """Per branch state: branches, activity, distinct customers and two ranks."""
    b = branches.select("branch_id", "state")
    counts = b.groupBy("state").agg(F.count(F.lit(1)).alias("branch_count"))
    per_cust = ct.groupBy("branch_id", "customer_id").agg(F.count(F.lit(1)).alias("c"), F.sum("amount").alias("v"))
    act = per_cust.join(F.broadcast(b), "branch_id").groupBy("state").agg(
        F.sum("c").alias("total_transactions"),
        F.sum("v").alias("total_volume"),
        F.count_distinct("customer_id").alias("unique_customers"),
    )
    out = counts.join(act, "state", "left").select(
        "state",
        "branch_count",
        F.coalesce("total_transactions", F.lit(0)).alias("total_transactions"),
        "total_volume",
        (F.col("total_volume").cast("double") / F.col("total_transactions")).alias("avg_ticket"),
        F.coalesce("unique_customers", F.lit(0)).alias("unique_customers"),
    )
    out = out.withColumn("volume_rank", F.rank().over(Window.orderBy(F.col("total_volume").desc_nulls_last())))
    out = out.withColumn("customer_rank", F.rank().over(Window.orderBy(F.col("unique_customers").desc())))
    return conform(
        out,
        "state string, branch_count bigint, total_transactions bigint, total_volume decimal(28,2), "
        "avg_ticket double, unique_customers bigint, volume_rank int, customer_rank int",
    )


def branch_rank_by_product(ct: DataFrame, branches: DataFrame) -> DataFrame:
    """Branch volume ranked within each account type."""
    per = ct.groupBy("account_type", "branch_id").agg(F.sum("amount").alias("volume"))
    per = per.join(F.broadcast(branches.select("branch_id", "branch_name")), "branch_id")
    out = per.withColumn("type_rank", F.rank().over(Window.partitionBy("account_type").orderBy(F.col("volume").desc())))
    return conform(
        out, "account_type string, branch_id bigint, branch_name string, volume decimal(28,2), type_rank int"
    )


def _named_groups(ct: DataFrame, branches: DataFrame, keys: list[str]) -> DataFrame:
    b = branches.select("branch_id", "branch_name", "state")
    per = ct.groupBy("branch_id", "customer_id").agg(F.count(F.lit(1)).alias("c"), F.sum("amount").alias("v"))
    per = per.join(F.broadcast(b), "branch_id")
    return per.groupBy(*keys).agg(
        F.sum("v").alias("volume"),
        F.sum("c").alias("txns"),
        F.count_distinct("customer_id").alias("customers"),
    ).withColumn("avg_ticket", F.col("volume").cast("double") / F.col("txns"))


def branch_profitability(ct: DataFrame, branches: DataFrame, n: int = 10) -> DataFrame:
    """Top ``n`` branch names by 100 x (0.5 volume + 0.3 ticket + 0.2 customers) average ranks."""
    g = _named_groups(ct, branches, ["branch_name"])
    g = g.withColumn(
        "profitability_score",
        100
        * (
            0.5 * average_rank_pct("volume")
            + 0.3 * average_rank_pct("avg_ticket")
            + 0.2 * average_rank_pct("customers")
        ),
    )
    out = g.orderBy(F.col("profitability_score").desc(), "branch_name").limit(n)
    return conform(
        out, "branch_name string, volume decimal(28,2), avg_ticket double, customers bigint, profitability_score double"
    )


def slice_efficiency(ct: DataFrame, branches: DataFrame, n: int = 10) -> DataFrame:
    """Top ``n`` (branch name, state) pairs by 100 x (0.4 volume + 0.4 customers + 0.2 ticket)."""
    g = _named_groups(ct, branches, ["branch_name", "state"])
    g = g.withColumn(
        "efficiency_score",
        100
        * (
            0.4 * average_rank_pct("volume")
            + 0.4 * average_rank_pct("customers")
            + 0.2 * average_rank_pct("avg_ticket")
        ),
    )
    out = g.orderBy(F.col("efficiency_score").desc(), "branch_name", "state").limit(n)
    return conform(
        out,
        "branch_name string, state string, volume decimal(28,2), txns bigint, customers bigint, "
        "avg_ticket double, efficiency_score double",
    )


def slice_league(ct: DataFrame, branches: DataFrame) -> DataFrame:
    """Per state: volume, summed (name, state) customer counts, distinct names, position."""
    g = _named_groups(ct, branches, ["branch_name", "state"])
    out = g.groupBy("state").agg(
        F.sum("volume").alias("volume"),
        F.sum("customers").alias("customers"),
        F.count_distinct("branch_name").alias("branches"),
    )
    out = out.withColumn("position", F.row_number().over(Window.orderBy(F.col("volume").desc(), F.col("state").asc())))
    return conform(out, "state string, volume decimal(28,2), customers bigint, branches bigint, position int")
