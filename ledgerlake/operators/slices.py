"""Dashboard computations over the wide transaction table.

The wide table is clean transactions with account, customer and branch
attributes and calendar fields. Slices are plain filters on it, so Catalyst
pushes date bounds down to the Parquet scan when the wide table is stored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.expressions import (
    attach_scalars,
    dround,
    AGE_GROUPS,
    DEFAULT_AS_OF,
    age_group_elapsed,
    conform,
    is_weekend,
    lit_date,
    month_name,
    month_start,
    weekday_name,
    weekday_num_monday,
)

WIDE_SCHEMA = (
    "transaction_id string, transaction_date timestamp, transaction_type string, amount decimal(18,2), "
    "account_id bigint, account_type string, account_status string, customer_id bigint, "
    "customer_state string, age_group string, branch_id bigint, branch_name string, branch_state string, "
    "year int, quarter int, month_name string, month_start date, hour int, is_weekend boolean"
)


def _zero():
    return F.lit(0).cast("decimal(28,2)")


def enrich_transactions(ct: DataFrame, customers: DataFrame, branches: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The wide table: one row per clean transaction with its attributes."""
    cust = customers.select(
        "customer_id",
        F.col("state").alias("customer_state"),
        age_group_elapsed("date_of_birth", as_of).alias("age_group"),
    )
    br = branches.select("branch_id", "branch_name", F.col("state").alias("branch_state"))
    d = F.col("transaction_date")
    out = ct.join(cust, "customer_id", "left").join(F.broadcast(br), "branch_id", "left")
    out = out.select(
        "*",
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        month_name(d).alias("month_name"),
        month_start(d).alias("month_start"),
        F.hour(d).alias("hour"),
        is_weekend(d).alias("is_weekend"),
    )
    return conform(out, WIDE_SCHEMA)


def write_wide(wide: DataFrame, path: str) -> None:
    """Store the wide table partitioned by year, sorted by time within files,
    so date filters prune whole years and row groups.

    Rebalancing gathers a year's rows and lets adaptive execution split large
    years over several tasks.
    """
    (
        wide.hint("rebalance", "year")
        .sortWithinPartitions("year", "transaction_date")
        .write.mode("overwrite")
        .partitionBy("year")
        .parquet(path)
    )


def apply_slice(wide: DataFrame, start=None, end=None, types=None, states=None, age_groups=None,
                account_types=None, amount_range=None) -> DataFrame:
    """Filter the wide table; ``end`` is a whole day (rows before the next midnight)."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col("transaction_date") >= lit_date(start).cast("timestamp"))
    if end is not None:
        cond = cond & (F.col("transaction_date") < F.date_add(lit_date(end), 1).cast("timestamp"))
    for column, values in (("transaction_type", types), ("customer_state", states),
                           ("age_group", age_groups), ("account_type", account_types)):
        if values is not None:
            cond = cond & F.col(column).isin(list(values))
    if amount_range is not None:
        cond = cond & F.col("amount").between(amount_range[0], amount_range[1])
    return wide.where(cond)


def prior_slice(wide: DataFrame, start, end, **filters) -> DataFrame:
    """The same slice over the equally long period just before ``start``."""
    s = dt.date.fromisoformat(start) if isinstance(start, str) else start
    e = dt.date.fromisoformat(end) if isinstance(end, str) else end
    days = (e - s).days + 1
    return apply_slice(wide, s - dt.timedelta(days=days), s - dt.timedelta(days=1), **filters)


def volume_trend(wide: DataFrame, grain: str = "month") -> DataFrame:
    """Volume per month, quarter or year start."""
    out = wide.groupBy(F.date_trunc(grain, "transaction_date").cast("date").alias("period_start")).agg(
        F.sum("amount").alias("total_volume")
    )
    return out.orderBy("period_start")


def period_kpis(wide: DataFrame, start, end) -> DataFrame:
    """Volume, count, ticket, distinct accounts and customers for the slice
    and the equally long period before, with % change."""
    s = dt.date.fromisoformat(start) if isinstance(start, str) else start
    e = dt.date.fromisoformat(end) if isinstance(end, str) else end
    days = (e - s).days + 1
    ps = s - dt.timedelta(days=days)
    day = F.to_date("transaction_date")
    tagged = wide.where(day.between(lit_date(ps), lit_date(e))).withColumn(
        "period", F.when(day >= lit_date(s), "current").otherwise("prior")
    )
    agg = tagged.groupBy("period").agg(
        F.sum("amount").cast("double").alias("volume"),
        F.count(F.lit(1)).cast("double").alias("transactions"),
        F.count_distinct("account_id").cast("double").alias("active_accounts"),
        F.count_distinct("customer_id").cast("double").alias("active_customers"),
    ).withColumn("avg_ticket", F.col("volume") / F.col("transactions"))
    metrics = ["volume", "transactions", "avg_ticket", "active_accounts", "active_customers"]
    long = agg.select(
        "period",
        F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("value")) for m in metrics])).alias("kv"),
    ).select("period", "kv.metric", "kv.value")
    spark = wide.sparkSession
    names = spark.createDataFrame([(m, i) for i, m in enumerate(metrics)], "metric string, _o int")
    cur = long.where(F.col("period") == "current").select("metric", F.col("value").alias("current_value"))
    pri = long.where(F.col("period") == "prior").select("metric", F.col("value").alias("prior_value"))
    out = names.join(cur, "metric", "left").join(pri, "metric", "left").orderBy("_o")
    zero_metrics = ["volume", "transactions", "active_accounts", "active_customers"]
    out = out.select(
        "metric",
        F.when(F.col("metric").isin(zero_metrics), F.coalesce("current_value", F.lit(0.0))).otherwise(F.col("current_value")).alias("current_value"),
        F.when(F.col("metric").isin(zero_metrics), F.coalesce("prior_value", F.lit(0.0))).otherwise(F.col("prior_value")).alias("prior_value"),
    ).withColumn(
        "pct_change",
        dround(
            F.when(F.col("prior_value") != 0, 100 * (F.col("current_value") - F.col("prior_value")) / F.col("prior_value")),
            2,
        ),
    )
    return conform(out, "metric string, current_value double, prior_value double, pct_change double")


def net_flow(wide: DataFrame) -> DataFrame:
    """Deposits, withdrawals, their difference and the direction."""
    typ = F.col("transaction_type")
    out = wide.agg(
        F.coalesce(F.sum(F.when(typ == "Deposit", F.col("amount"))), _zero()).alias("deposits"),
        F.coalesce(F.sum(F.when(typ == "Withdrawal", F.col("amount"))), _zero()).alias("withdrawals"),
    )
    out = out.withColumn("net", F.col("deposits") - F.col("withdrawals")).withColumn(
        "direction", F.when(F.col("net") >= 0, "Inflow").otherwise("Outflow")
    )
    return conform(out, "deposits decimal(28,2), withdrawals decimal(28,2), net decimal(28,2), direction string")


def aggregate_by(wide: DataFrame, cols: list[str], n: int | None = None, by: str = "total_volume") -> DataFrame:
    """Volume and count by any columns, optionally the top ``n`` by ``by``."""
    out = wide.groupBy(*cols).agg(F.sum("amount").alias("total_volume"), F.count(F.lit(1)).alias("transaction_count"))
    if n is not None:
        out = out.orderBy(F.col(by).desc(), *cols).limit(n)
    return out


def dimension_mix(wide: DataFrame) -> DataFrame:
    """Volume and count by transaction type, customer state, age group and
    account type, stacked; every age group is listed."""
    dims = ["transaction_type", "customer_state", "age_group", "account_type"]
    # Pre-aggregate on all four dimensions at once, then roll up each one.
    cube = wide.groupBy(*dims).agg(F.sum("amount").alias("v"), F.count(F.lit(1)).alias("c"))
    parts = []
    for d in dims:
        parts.append(
            cube.groupBy(F.col(d).alias("value")).agg(F.sum("v").alias("total_volume"), F.sum("c").alias("transaction_count"))
            .select(F.lit(d).alias("dimension"), "value", "total_volume", "transaction_count")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    spark = wide.sparkSession
    ages = spark.createDataFrame([("age_group", a) for a in AGE_GROUPS], "dimension string, value string")
    missing = ages.join(out, ["dimension", "value"], "left_anti").select(
        "dimension", "value", _zero().alias("total_volume"), F.lit(0).cast("long").alias("transaction_count")
    )
    return conform(out.unionByName(missing), "dimension string, value string, total_volume decimal(28,2), transaction_count bigint")


def slice_domains(wide: DataFrame) -> DataFrame:
    """Date bounds, largest amount and sorted distinct values of the filter columns."""
    columns = {"customer_state": "states", "transaction_type": "types",
               "account_type": "account_types", "age_group": "age_groups"}
    # One pass: the combinations of these values are few, so little is left for the last step.
    day = F.to_date("transaction_date")
    combined = wide.groupBy(*columns).agg(
        F.min(day).alias("min_date"), F.max(day).alias("max_date"), F.max("amount").alias("max_amount")
    )
    out = combined.agg(
        F.min("min_date").alias("min_date"),
        F.max("max_date").alias("max_date"),
        F.max("max_amount").alias("max_amount"),
        *[F.array_sort(F.collect_set(c)).alias(name) for c, name in columns.items()],
    )
    return conform(
        out,
        "min_date date, max_date date, max_amount decimal(18,2), states array<string>, types array<string>, "
        "account_types array<string>, age_groups array<string>",
    )


def hourly_counts(wide: DataFrame) -> DataFrame:
    return wide.groupBy(F.hour("transaction_date").alias("hour")).agg(F.count(F.lit(1)).alias("transaction_count"))


def hourly_throughput(wide: DataFrame) -> DataFrame:
    return conform(hourly_counts(wide), "hour int, transaction_count bigint")


def peak_hour_load(wide: DataFrame) -> DataFrame:
    """The hour of day with most transactions (earliest on a tie) and its count."""
    h = hourly_counts(wide)
    out = h.orderBy(F.col("transaction_count").desc(), "hour").limit(1).select(
        F.col("hour").alias("peak_hour"), F.col("transaction_count").alias("peak_count")
    )
    return conform(out, "peak_hour int, peak_count bigint")


def operations_summary(wide: DataFrame) -> DataFrame:
    """Weekend % of rows, busiest hour and mean transactions per active day."""
    base = wide.agg(
        F.count_if(is_weekend("transaction_date")).alias("_weekend"),
        F.count(F.lit(1)).alias("_rows"),
        F.count_distinct(F.to_date("transaction_date")).alias("_days"),
    ).select(
        F.when(F.col("_rows") > 0, dround(100.0 * F.col("_weekend") / F.col("_rows"), 2)).alias("weekend_pct"),
        F.when(F.col("_days") > 0, dround(F.col("_rows") / F.col("_days"), 2)).alias("avg_txns_per_active_day"),
    )
    # An aggregate, so that there is a row even without transactions.
    busiest = peak_hour_load(wide).agg(F.max("peak_hour").alias("busiest_hour"))
    out = attach_scalars(base, busiest)
    return conform(out, "weekend_pct double, busiest_hour int, avg_txns_per_active_day double")


def weekday_distribution(wide: DataFrame) -> DataFrame:
    """Volume and count per weekday, Monday first."""
    out = wide.groupBy(
        weekday_num_monday("transaction_date").alias("weekday_num"),
        weekday_name("transaction_date").alias("weekday"),
    ).agg(F.sum("amount").alias("total_volume"), F.count(F.lit(1)).alias("transaction_count"))
    return conform(out.orderBy("weekday_num"), "weekday_num int, weekday string, total_volume decimal(28,2), transaction_count bigint")



CUBE_DIMENSIONS = ("month", "customer_state", "account_type", "transaction_type")
CUBE_CUSTOMERS = 2_500  # known customers per task, so that a task's memory does not grow with the bank


def drilldown_cube(ct: DataFrame, customers: DataFrame) -> DataFrame:
    """Volume, count and distinct customers for every subset of the cube's dimensions.

    Rows are first reduced to one per customer and combination of values. A
    customer's rows then share a task, which builds the sixteen levels without
    moving them again. ``level`` names a row's dimensions; the others are null
    there.
    """
    states = customers.select("customer_id", F.col("state").alias("customer_state"))
    month = F.to_date(F.date_trunc("month", "transaction_date"))
    rows = ct.withColumn("month", month).join(states, "customer_id")
    base = rows.groupBy("customer_id", *CUBE_DIMENSIONS).agg(F.sum("amount").alias("volume"), F.count(F.lit(1)).alias("n"))
    base = base.repartition(customers.count() // CUBE_CUSTOMERS + 1, "customer_id")
    subsets = [[d for k, d in enumerate(CUBE_DIMENSIONS) if chosen >> k & 1] for chosen in range(2 ** len(CUBE_DIMENSIONS))]
    levels = F.explode(F.array(*[F.lit(",".join(s)) for s in subsets])).alias("level")
    kept = [F.when(F.array_contains(F.split("level", ","), d), F.col(d)).alias(d) for d in CUBE_DIMENSIONS]
    per_customer = base.select("*", levels).select("customer_id", "level", *kept, "volume", "n")
    per_customer = per_customer.groupBy("customer_id", "level", *CUBE_DIMENSIONS).agg(F.sum("volume").alias("volume"), F.sum("n").alias("n"))
    out = per_customer.groupBy("level", *CUBE_DIMENSIONS).agg(
        F.sum("volume").alias("total_volume"), F.sum("n").alias("transaction_count"), F.count(F.lit(1)).alias("active_customers")
    )
    return conform(
        out,
        "level string, month date, customer_state string, account_type string, transaction_type string, "
        "total_volume decimal(28,2), transaction_count bigint, active_customers bigint",
    )
