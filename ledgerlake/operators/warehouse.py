"""Star-schema loading: calendar, dimensions, the transaction fact,
aggregates, versioned customers, snapshots and bridges.

Plain Parquet has no MERGE, so loads are expressed as anti joins against
what exists (new members only) and new snapshots; existing keys stay stable.
Surrogate keys come from the distributed row numbering of
:mod:`ledgerlake.functions.ranking`, never from a single-partition window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.expressions import (
    attach_scalars,
    dround,
    DEFAULT_AS_OF,
    age_group_calendar,
    conform,
    date_key,
    is_weekend,
    lit_date,
    month_name,
    year_month,
)
from ledgerlake.functions.ranking import global_row_number

DATE_DIM_SCHEMA = (
    "date_key int, full_date date, year int, quarter int, month int, month_name string, day_of_month int, "
    "day_of_week int, day_name string, is_weekend boolean"
)
FACT_SCHEMA = (
    "transaction_id string, date_key int, customer_id bigint, account_id bigint, branch_id bigint, "
    "transaction_type string, amount decimal(18,2)"
)
DIM_CUSTOMER_SCHEMA = (
    "customer_key bigint, customer_id bigint, first_name string, last_name string, age_group string, "
    "city string, state string, effective_date date, expiration_date date, is_current boolean"
)


def assign_keys(df: DataFrame, business_key: str, key_name: str, start_after: DataFrame | None = None,
                bounded: bool = False) -> DataFrame:
    """Dense surrogate keys 1..n in business-key order, continuing after the
    largest key of ``start_after`` (a frame with column ``key_name``).

    ``bounded`` marks a reference table of fixed size (branches), numbered
    with a plain window; growing tables use the distributed numbering.
    """
    if bounded:
        numbered = df.withColumn("_key_idx", F.row_number().over(Window.orderBy(business_key)).cast("long"))
    else:
        numbered = global_row_number(df, [F.col(business_key).asc()], "_key_idx")
    if start_after is None:
        return numbered.withColumn(key_name, F.col("_key_idx")).drop("_key_idx")
    offset = start_after.agg(F.coalesce(F.max(key_name), F.lit(0)).cast("long").alias("_key_base"))
    return (
        attach_scalars(numbered, offset)
        .withColumn(key_name, F.col("_key_base") + F.col("_key_idx"))
        .drop("_key_idx", "_key_base")
    )


def calendar_rows(days: DataFrame, week_starts: str = "Sunday") -> DataFrame:
    """Calendar attributes of a frame with a ``full_date`` column; day 1 of
    the week is Sunday (the warehouse's convention) or Monday."""
    d = F.col("full_date")
    dow = F.dayofweek(d) if week_starts == "Sunday" else (F.weekday(d) + 1)
    out = days.select(
        date_key(d).alias("date_key"),
        d,
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        month_name(d).alias("month_name"),
        F.dayofmonth(d).alias("day_of_month"),
        dow.alias("day_of_week"),
        F.date_format(d, "EEEE").alias("day_name"),
        is_weekend(d).alias("is_weekend"),
    )
    return conform(out, DATE_DIM_SCHEMA)


def dim_date(ct: DataFrame, as_of=DEFAULT_AS_OF, week_starts: str = "Sunday") -> DataFrame:
    """Every day from the first to the last transaction date; the year up
    to ``as_of`` when there are no transactions. Sunday is day 1."""
    bounds = ct.agg(F.min(F.to_date("transaction_date")).alias("lo"), F.max(F.to_date("transaction_date")).alias("hi"))
    end = lit_date(as_of)
    start = F.make_date(F.year(end) - 1, F.lit(1), F.lit(1))
    bounds = bounds.select(
        F.when(F.col("lo").isNull(), start).otherwise(F.col("lo")).alias("lo"),
        F.when(F.col("hi").isNull(), end).otherwise(F.col("hi")).alias("hi"),
    )
    days = bounds.select(F.explode(F.sequence("lo", "hi")).alias("full_date"))
    return calendar_rows(days, week_starts)


def month_spine(calendar: DataFrame) -> DataFrame:
    """Every month start within a calendar (no recursion: one ``sequence``)."""
    b = calendar.agg(F.trunc(F.min("full_date"), "month").alias("lo"), F.trunc(F.max("full_date"), "month").alias("hi"))
    return b.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("month_start"))


# Flag domains of the junk dimension: weekend, high value and channel.
JUNK_CHANNELS = ("Branch", "Online", "Mobile", "ATM")


def junk_dimension(spark) -> DataFrame:
    """All 16 combinations of weekend, high value and channel, keyed 1..16."""
    rows = [(w, h, c) for w in (False, True) for h in (False, True) for c in JUNK_CHANNELS]
    df = spark.createDataFrame(rows, "is_weekend boolean, is_high_value boolean, channel string")
    return df.withColumn(
        "junk_key", F.row_number().over(Window.orderBy("is_weekend", "is_high_value", "channel")).cast("long")
    )


def dim_loan(loans: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Loan dimension with dense keys in loan-id order."""
    new = loans.select("loan_id", "loan_type", "principal_amount", "interest_rate", "term_months", "status", "start_date")
    if existing is not None:
        new = new.join(existing.select("loan_id"), "loan_id", "left_anti")
    return assign_keys(new, "loan_id", "loan_key", existing)


def dim_branch(branches: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Branches not yet in the dimension, keyed after the existing maximum."""
    new = branches.select("branch_id", "branch_name", "city", "state", "zip_code")
    if existing is not None:
        new = new.join(existing.select("branch_id"), "branch_id", "left_anti")
    return assign_keys(new, "branch_id", "branch_key", existing, bounded=True)


def dim_account(accounts: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    new = accounts.select("account_id", "account_type", "open_date", "status")
    if existing is not None:
        new = new.join(existing.select("account_id"), "account_id", "left_anti")
    return assign_keys(new, "account_id", "account_key", existing)


def dim_customer(customers: DataFrame, as_of=DEFAULT_AS_OF, existing: DataFrame | None = None) -> DataFrame:
    """New customers as current versions with calendar-rule age groups."""
    new = customers.select(
        "customer_id",
        "first_name",
        "last_name",
        age_group_calendar("date_of_birth", as_of).alias("age_group"),
        "city",
        "state",
        lit_date(as_of).alias("effective_date"),
        F.lit(None).cast("date").alias("expiration_date"),
        F.lit(True).alias("is_current"),
    )
    if existing is not None:
        new = new.join(existing.select("customer_id"), "customer_id", "left_anti")
    return conform(assign_keys(new, "customer_id", "customer_key", existing), DIM_CUSTOMER_SCHEMA)


UNKNOWN_CUSTOMER_ID = -1


def unknown_member(spark) -> DataFrame:
    """The placeholder customer that facts point to until the real row arrives."""
    return spark.createDataFrame(
        [(0, UNKNOWN_CUSTOMER_ID, "UNKNOWN", "UNKNOWN", None, None, "UNK", None, None, True)],
        DIM_CUSTOMER_SCHEMA.replace("effective_date date", "effective_date string"),
    ).withColumn("effective_date", lit_date("1900-01-01"))


def fact_transaction(ct: DataFrame) -> DataFrame:
    """Fact rows keyed by date key and business keys of customer, account and branch."""
    out = ct.withColumn("date_key", date_key("transaction_date"))
    return conform(out, FACT_SCHEMA)


def fact_with_orphans(silver: DataFrame, accounts: DataFrame, customers: DataFrame, branches: DataFrame,
                      orphans: str = "drop") -> DataFrame:
    """Fact rows under an orphan policy: ``drop`` rows whose account,
    customer or branch is unknown; ``keep`` them with null keys; or point
    unknown customers at the ``unknown`` member (-1)."""
    from ledgerlake.operators.transactions import valid_accounts

    if orphans == "drop":
        return fact_transaction(silver.join(valid_accounts(accounts, customers, branches), "account_id"))
    acc = accounts.select("account_id", "customer_id", "branch_id")
    x = silver.join(acc, "account_id", "left")
    known_c = customers.select(F.col("customer_id").alias("_c"))
    x = x.join(known_c, x["customer_id"] == known_c["_c"], "left")
    if orphans == "unknown":
        x = x.withColumn("customer_id", F.when(F.col("_c").isNull(), F.lit(UNKNOWN_CUSTOMER_ID)).otherwise(F.col("customer_id")))
    else:
        x = x.withColumn("customer_id", F.col("_c"))
    return fact_transaction(x)


def write_fact(fact: DataFrame, path: str, mode: str = "append") -> None:
    """Store the fact in yearly partitions sorted by date key, so date
    filters skip whole years and row groups."""
    (
        fact.withColumn("year", (F.col("date_key") / 10000).cast("int"))
        .repartition("year")
        .sortWithinPartitions("date_key")
        .write.mode(mode)
        .partitionBy("year")
        .parquet(path)
    )


def append_new(batch: DataFrame, target: DataFrame, key: str = "transaction_id") -> DataFrame:
    """Rows of ``batch`` whose business key is not in ``target`` (reads only the key)."""
    return batch.join(target.select(key), key, "left_anti")


def fact_dates(fact: DataFrame) -> DataFrame:
    """The fact with its calendar date recovered from ``date_key``."""
    k = F.col("date_key")
    return fact.withColumn(
        "transaction_date",
        F.make_date((k / 10000).cast("int"), ((k / 100).cast("int") % 100), k % 100).cast("timestamp"),
    )


def agg_branch_monthly(ct: DataFrame) -> DataFrame:
    typ = F.col("transaction_type")
    zero = F.lit(0).cast("decimal(28,2)")
    out = ct.groupBy("branch_id", year_month("transaction_date").alias("year_month")).agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.sum("amount").alias("total_volume"),
        F.coalesce(F.sum(F.when(typ == "Deposit", F.col("amount"))), zero).alias("deposit_volume"),
        F.coalesce(F.sum(F.when(typ == "Withdrawal", F.col("amount"))), zero).alias("withdrawal_volume"),
        F.count_distinct("customer_id").alias("unique_customers"),
    )
    return conform(
        out,
        "branch_id bigint, year_month int, transaction_count bigint, total_volume decimal(28,2), "
        "deposit_volume decimal(28,2), withdrawal_volume decimal(28,2), unique_customers bigint",
    )


def approx_branch_month_customers(ct: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact counts with HyperLogLog++ distinct customers per branch and month;
    the sketch merges map-side, so no exact distinct set is shuffled."""
    out = ct.groupBy("branch_id", year_month("transaction_date").alias("year_month")).agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.approx_count_distinct("customer_id", rsd).alias("approx_customers"),
    )
    return conform(out, "branch_id bigint, year_month int, transaction_count bigint, approx_customers bigint")


def agg_customer_annual(ct: DataFrame) -> DataFrame:
    out = ct.groupBy("customer_id", F.year("transaction_date").alias("year_value")).agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.sum("amount").alias("total_volume"),
    ).withColumn("avg_ticket", dround(F.col("total_volume").cast("double") / F.col("transaction_count"), 2))
    return conform(
        out, "customer_id bigint, year_value int, transaction_count bigint, total_volume decimal(28,2), avg_ticket double"
    )


def branch_visits(ct: DataFrame) -> DataFrame:
    """Factless visits: distinct (customer, branch, day) with activity."""
    out = ct.select("customer_id", "branch_id", F.to_date("transaction_date").alias("visit_date")).distinct()
    out = out.withColumn("date_key", date_key("visit_date"))
    return conform(out, "customer_id bigint, branch_id bigint, visit_date date, date_key int")


def unvisited_customers(ct: DataFrame, customers: DataFrame, start, end) -> DataFrame:
    """Customers with no visit in [start, end], with their last visit before it."""
    day = F.to_date("transaction_date")
    per = ct.groupBy("customer_id").agg(
        F.count_if(day.between(lit_date(start), lit_date(end))).alias("_in"),
        F.max(F.when(day < lit_date(start), day)).alias("last_visit_date"),
    )
    out = customers.select("customer_id").join(per, "customer_id", "left").where(F.coalesce("_in", F.lit(0)) == 0)
    return conform(out, "customer_id bigint, last_visit_date date")


def bridge_account_customer(owners: DataFrame, accounts: DataFrame, customers: DataFrame) -> DataFrame:
    """Owner pairs with role (Primary wins) and equal ownership shares."""
    pairs = (
        owners.join(accounts.select("account_id"), "account_id", "left_semi")
        .join(customers.select("customer_id"), "customer_id", "left_semi")
        .groupBy("account_id", "customer_id")
        .agg(F.max(F.when(F.col("role") == "Primary", 1).otherwise(0)).alias("_primary"))
    )
    owners_per = pairs.groupBy("account_id").agg(F.count(F.lit(1)).alias("_owners"))
    out = pairs.join(owners_per, "account_id").select(
        "account_id",
        "customer_id",
        F.when(F.col("_primary") == 1, "Primary").otherwise("Joint").alias("role"),
        dround(100.0 / F.col("_owners"), 2).alias("ownership_pct"),
    )
    return conform(out, "account_id bigint, customer_id bigint, role string, ownership_pct double")


def daily_balance(ct: DataFrame, accounts: DataFrame, end=None) -> DataFrame:
    """End-of-day balance per account and day, quiet days included.

    Movements are aggregated per (account, day) first, so the running sum per
    account sees at most one row per day however busy the account is; quiet
    days are generated in parallel from each movement day up to the next.
    """
    if end is None:
        end = "2026-12-31"
    typ = F.col("transaction_type")
    own = ct.select(
        "account_id",
        F.to_date("transaction_date").alias("day"),
        F.when(typ == "Deposit", F.col("amount"))
        .when(typ.isin("Withdrawal", "Payment", "Transfer"), -F.col("amount"))
        .alias("delta"),
    ).where(F.col("delta").isNotNull())
    incoming = (
        ct.where((typ == "Transfer") & F.col("related_account_id").isNotNull())
        .select(F.col("related_account_id").alias("account_id"), F.to_date("transaction_date").alias("day"), F.col("amount").alias("delta"))
        .join(accounts.select("account_id"), "account_id", "left_semi")
    )
    daily = own.unionByName(incoming).groupBy("account_id", "day").agg(F.sum("delta").alias("delta"))
    daily = daily.join(accounts.select("account_id", F.col("balance").alias("opening")), "account_id")
    w = Window.partitionBy("account_id").orderBy("day")
    daily = daily.withColumn("moved", F.sum("delta").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    last = F.max("day").over(Window.partitionBy("account_id"))
    stop = F.greatest(last, lit_date(end))
    daily = daily.withColumn(
        "until", F.coalesce(F.date_sub(F.lead("day").over(w), 1), stop)
    )
    out = daily.select(
        "account_id",
        F.explode(F.sequence("day", "until")).alias("snapshot_date"),
        (F.col("opening") + F.col("moved")).alias("end_of_day_balance"),
    )
    return conform(out, "account_id bigint, snapshot_date date, end_of_day_balance decimal(38,2)")


# ---- type-2 customer history --------------------------------------------------

TRACKED = ("first_name", "last_name", "city", "state")


def scd2_history(customers: DataFrame, updates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Versioned customers from monthly change batches.

    Returns (versions, ignored changes). Version 1 is the customer row from
    its join date; a change that alters a tracked field starts a new version
    and expires the previous one the day before. All work is per customer:
    the ordered fold of a customer's changes is a ``lag`` over that
    customer's change rows only.
    """
    base = customers.select("customer_id", "join_date", *TRACKED)
    upd = updates.select("customer_id", "batch_no", "changed_on", *TRACKED).distinct()
    known = upd.join(base.select("customer_id", "join_date"), "customer_id", "left")
    ignored = known.where(F.col("join_date").isNull() | (F.col("changed_on") <= F.col("join_date"))).withColumn(
        "reason", F.when(F.col("join_date").isNull(), "unknown_customer").otherwise("not_after_join_date")
    ).drop("join_date")
    valid = known.where(F.col("join_date").isNotNull() & (F.col("changed_on") > F.col("join_date"))).drop("join_date")
    # Of several changes on one day only the last applied counts. Order of
    # application: batch, then city, state, last and first name ascending with
    # nulls first; a struct orders the same way, so the last change is a
    # max_by aggregate (combines map-side, unlike a window over the day).
    order = F.struct("batch_no", "city", "state", "last_name", "first_name")
    last_of_day = (
        valid.groupBy("customer_id", "changed_on")
        .agg(F.max_by(F.struct(*TRACKED), order).alias("_last"))
        .select("customer_id", "changed_on", *[F.col(f"_last.{c}").alias(c) for c in TRACKED])
    )
    v1 = base.select("customer_id", F.col("join_date").alias("changed_on"), *TRACKED, F.lit(True).alias("_base"))
    allrows = v1.unionByName(last_of_day.withColumn("_base", F.lit(False)))
    # A null field keeps the previous value: carry fields forward over the
    # customer's changes (one row per day, so bounded by days, not rows).
    seq = Window.partitionBy("customer_id").orderBy("changed_on").rowsBetween(Window.unboundedPreceding, 0)
    eod = allrows
    for c in TRACKED:
        eod = eod.withColumn(c, F.last(c, ignorenulls=True).over(seq))
    prev = Window.partitionBy("customer_id").orderBy("changed_on")
    same = None
    for c in TRACKED:
        eq = F.col(c).eqNullSafe(F.lag(c).over(prev))
        same = eq if same is None else same & eq
    versions = eod.withColumn("_same", F.coalesce(same, F.lit(False))).where(F.col("_base") | ~F.col("_same"))
    versions = versions.withColumn("version", F.row_number().over(prev).cast("int"))
    versions = versions.withColumn("effective_date", F.col("changed_on"))
    versions = versions.withColumn("expiration_date", F.date_sub(F.lead("changed_on").over(prev), 1))
    versions = versions.withColumn("is_current", F.col("expiration_date").isNull())
    out = conform(
        versions,
        "customer_id bigint, version int, first_name string, last_name string, city string, state string, "
        "effective_date date, expiration_date date, is_current boolean",
    )
    return out, ignored


def scd2_lookup(facts: DataFrame, versions: DataFrame, day_col: str = "day") -> DataFrame:
    """Attach the customer version in force on each fact's day (as-of join).

    An equi-join on the customer with a range condition; a customer has few
    versions, so the join fans out only by that small number before the
    range filter. Facts before the first version keep null attributes.
    """
    v = versions.select(
        F.col("customer_id").alias("_vc"), "version", "city", "state", "effective_date", "expiration_date"
    )
    cond = (
        (facts["customer_id"] == v["_vc"])
        & (facts[day_col] >= v["effective_date"])
        & (v["expiration_date"].isNull() | (facts[day_col] <= v["expiration_date"]))
    )
    return facts.join(v, cond, "left").drop("_vc", "effective_date", "expiration_date")
