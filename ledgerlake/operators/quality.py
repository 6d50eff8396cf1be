"""Validation, quality scoring, constraint quarantine and completeness.

Checks run as one aggregate per table (every count in a single pass) and
emit issue rows ``(column_name, rule, severity, issue_count)`` only when the
count is positive. Foreign-key checks are anti joins on the key column only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.expressions import (
    attach_scalars,
    dround,
    ACCOUNT_STATUSES,
    ACCOUNT_TYPES,
    DEFAULT_AS_OF,
    LOAN_STATUSES,
    TRANSACTION_TYPES,
    conform,
    lit_date,
    lit_ts,
    whole_days_between,
)

ISSUE_SCHEMA = "column_name string, rule string, severity string, issue_count bigint"
AMOUNT_RANGE = (0.01, 1_000_000_000)
REQUIRED_TXN_COLUMNS = ("transaction_id", "account_id", "amount", "transaction_type", "transaction_date")
NOT_NULL_TXN_COLUMNS = ("transaction_id", "account_id", "amount")


def _issues_from_row(agg: DataFrame, specs: list[tuple[str, str, str, str]]) -> DataFrame:
    """Turn one aggregate row into issue rows: specs are (count column,
    column_name, rule, severity); rows with a zero count are dropped."""
    arr = F.array(
        *[
            F.struct(
                F.lit(name).alias("column_name"),
                F.lit(rule).alias("rule"),
                F.lit(sev).alias("severity"),
                F.col(c).cast("long").alias("issue_count"),
            )
            for c, name, rule, sev in specs
        ]
    )
    out = agg.select(F.inline(arr)).where(F.col("issue_count") > 0)
    return conform(out, ISSUE_SCHEMA)


def coerce_types(df: DataFrame, schema: str) -> DataFrame:
    """Apply declared types to string columns; values that do not parse
    become null instead of failing (dates, timestamps, numbers)."""
    from pyspark.sql import types as T

    out = []
    for f in T._parse_datatype_string(schema).fields:
        if f.name not in df.columns:
            continue
        c = F.col(f.name)
        if isinstance(f.dataType, T.TimestampType):
            v = F.coalesce(F.try_to_timestamp(c), F.try_to_timestamp(c, F.lit("dd/MM/yyyy HH:mm")))
        elif isinstance(f.dataType, T.DateType):
            v = F.to_date(F.try_to_timestamp(c))
        else:
            v = c.try_cast(f.dataType)
        out.append(v.alias(f.name))
    return df.select(*out)


def check_schema(df: DataFrame, required) -> DataFrame:
    """One critical ``schema`` issue naming every missing column."""
    missing = [c for c in required if c not in df.columns]
    rows = [(",".join(missing), "schema", "critical", len(missing))] if missing else []
    return df.sparkSession.createDataFrame(rows, ISSUE_SCHEMA)


def check_nulls(df: DataFrame, cols) -> DataFrame:
    cols = [c for c in cols if c in df.columns]
    if not cols:
        return df.sparkSession.createDataFrame([], ISSUE_SCHEMA)
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(cols)])
    return _issues_from_row(agg, [(f"n{i}", c, "not_null", "critical") for i, c in enumerate(cols)])


def check_unique(df: DataFrame, cols) -> DataFrame:
    """Rows beyond the first per value, null counting as one value."""
    cols = [c for c in cols if c in df.columns]
    if not cols:
        return df.sparkSession.createDataFrame([], ISSUE_SCHEMA)
    parts = []
    for c in cols:
        agg = df.agg(
            (F.count(F.lit(1)) - F.count_distinct(c) - F.max(F.when(F.col(c).isNull(), 1).otherwise(0))).alias("d")
        )
        parts.append(_issues_from_row(agg, [("d", c, "unique", "critical")]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_ranges(df: DataFrame, ranges: dict) -> DataFrame:
    """Warnings for values outside inclusive bounds; nulls pass."""
    items = [(c, lo, hi) for c, (lo, hi) in ranges.items() if c in df.columns]
    if not items:
        return df.sparkSession.createDataFrame([], ISSUE_SCHEMA)
    agg = df.agg(*[F.count_if(~F.col(c).between(F.lit(lo), F.lit(hi))).alias(f"r{i}") for i, (c, lo, hi) in enumerate(items)])
    return _issues_from_row(agg, [(f"r{i}", c, "range", "warning") for i, (c, _, _) in enumerate(items)])


def check_foreign_key(child: DataFrame, parent: DataFrame, fk: str, pk: str) -> DataFrame:
    """Critical ``fk`` issue counting child rows whose key has no parent
    (null-safe: a null key is an orphan unless the parent has a null key)."""
    keys = parent.select(F.col(pk).alias("_pk")).distinct()
    rows = child.select(F.col(fk).alias("_fk"))
    orphans = rows.join(keys, rows["_fk"].eqNullSafe(keys["_pk"]), "left_anti").agg(F.count(F.lit(1)).alias("o"))
    return _issues_from_row(orphans, [("o", fk, "fk", "critical")])


def validate_table(df: DataFrame, required=(), not_null=(), unique=(), ranges=None) -> DataFrame:
    """Schema, null, uniqueness and range issues of any table."""
    out = check_schema(df, required)
    for part in (check_nulls(df, not_null), check_unique(df, unique), check_ranges(df, ranges or {})):
        out = out.unionByName(part)
    return out


def validation_summary(issues: DataFrame, df: DataFrame) -> DataFrame:
    """Rows, issues, and the number of critical and warning issues."""
    counts = issues.agg(
        F.count(F.lit(1)).alias("issues"),
        F.count_if(F.col("severity") == "critical").alias("critical"),
        F.count_if(F.col("severity") == "warning").alias("warnings"),
    )
    return attach_scalars(df.agg(F.count(F.lit(1)).alias("rows")), counts)


def quality_gate(score: DataFrame, zone: str) -> DataFrame:
    """The score row with ``gate`` and ``promote``: data moves to ``zone``
    only at or above its gate."""
    gate = QUALITY_GATES[zone]
    return score.withColumn("gate", F.lit(gate)).withColumn("promote", F.col("score") >= gate)


def clamp_0_100(value) -> F.Column:
    """Clamp to 0-100; a null stays null (``least``/``greatest`` would skip it)."""
    v = F.col(value) if isinstance(value, str) else value
    return F.when(v.isNull(), v).when(v < 0, F.lit(0)).when(v > 100, F.lit(100)).otherwise(v)


def count_orphans(child: DataFrame, parent: DataFrame, fk: str, pk: str, null_is_orphan: bool = True) -> DataFrame:
    """One-row frame with the number of child rows whose key has no parent."""
    keys = parent.select(F.col(pk).alias("_pk")).distinct()
    rows = child.select(F.col(fk).alias("_fk"))
    if not null_is_orphan:
        rows = rows.where(F.col("_fk").isNotNull())
    orphans = rows.join(keys, rows["_fk"] == keys["_pk"], "left_anti")
    return orphans.agg(F.count(F.lit(1)).alias("orphans"))


def validate_transactions(txns: DataFrame, accounts: DataFrame) -> DataFrame:
    """Issues of a transaction table: schema, nulls, duplicate ids, amount
    range and orphan accounts."""
    spark = txns.sparkSession
    missing = [c for c in REQUIRED_TXN_COLUMNS if c not in txns.columns]
    parts = []
    if missing:
        parts.append(
            spark.createDataFrame([(",".join(missing), "schema", "critical", len(missing))], ISSUE_SCHEMA)
        )
    aggs = []
    specs = []
    for c in NOT_NULL_TXN_COLUMNS:
        if c in txns.columns:
            aggs.append(F.count_if(F.col(c).isNull()).alias(f"null_{c}"))
            specs.append((f"null_{c}", c, "not_null", "critical"))
    if "transaction_id" in txns.columns:
        aggs.append(
            (
                F.count(F.lit(1))
                - F.count_distinct("transaction_id")
                - F.max(F.when(F.col("transaction_id").isNull(), 1).otherwise(0))
            ).alias("dup_id")
        )
        specs.append(("dup_id", "transaction_id", "unique", "critical"))
    if "amount" in txns.columns:
        lo, hi = AMOUNT_RANGE
        aggs.append(F.count_if(~F.col("amount").between(F.lit(lo), F.lit(hi))).alias("range_amount"))
        specs.append(("range_amount", "amount", "range", "warning"))
    if aggs:
        parts.append(_issues_from_row(txns.agg(*aggs), specs))
    if "account_id" in txns.columns:
        fk = count_orphans(txns, accounts, "account_id", "account_id")
        parts.append(_issues_from_row(fk, [("orphans", "account_id", "fk", "critical")]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def quality_score(
    df: DataFrame,
    accounts: DataFrame,
    columns=("transaction_id", "account_id", "amount"),
    weights=(0.4, 0.2, 0.3, 0.1),
) -> DataFrame:
    """0-100 score of a transaction table: completeness, uniqueness,
    validity and integrity, capped at 80 when any critical issue exists."""
    lo, hi = AMOUNT_RANGE
    n = F.count(F.lit(1))
    agg = df.agg(
        n.alias("row_count"),
        sum([F.count(c) for c in columns], F.lit(0)).alias("_filled"),
        F.count_distinct("transaction_id").alias("_distinct"),
        F.count_if(~F.col("amount").between(F.lit(lo), F.lit(hi))).alias("_bad_amount"),
        F.count_if(F.col("transaction_id").isNull()).alias("_null_id"),
        F.count_if(F.col("account_id").isNull()).alias("_null_acct"),
        F.count_if(F.col("amount").isNull()).alias("_null_amount"),
        F.max(F.when(F.col("transaction_id").isNull(), 1).otherwise(0)).alias("_has_null_id"),
    )
    fk = count_orphans(df, accounts, "account_id", "account_id").withColumnRenamed("orphans", "_orphans")
    s = attach_scalars(agg, fk)
    rows = F.col("row_count")
    denom = F.greatest(rows, F.lit(1))
    completeness = F.when(rows == 0, 0.0).otherwise(100.0 * F.col("_filled") / (rows * len(columns)))
    uniqueness = F.when(rows == 0, 100.0).otherwise(100.0 * F.col("_distinct") / rows)
    validity = F.greatest(F.lit(0.0), 100.0 * (1 - F.col("_bad_amount") / denom))
    integrity = F.greatest(F.lit(0.0), 100.0 * (1 - F.col("_orphans") / denom))
    dup = rows - F.col("_distinct") - F.coalesce(F.col("_has_null_id"), F.lit(0))
    checks = [F.col("_null_id"), F.col("_null_acct"), F.col("_null_amount"), dup, F.col("_orphans")]
    critical = sum([F.when(c > 0, 1).otherwise(0) for c in checks], F.lit(0))
    w_c, w_u, w_v, w_i = weights
    raw = w_c * completeness + w_u * uniqueness + w_v * validity + w_i * integrity
    score = dround(F.when(critical > 0, F.least(raw, F.lit(80.0))).otherwise(raw), 2)
    out = s.select(
        "row_count",
        dround(completeness, 2).alias("completeness"),
        dround(uniqueness, 2).alias("uniqueness"),
        dround(validity, 2).alias("validity"),
        dround(integrity, 2).alias("integrity"),
        score.alias("score"),
        critical.cast("long").alias("critical_issues"),
    ).withColumn("passed", F.col("score") >= 95)
    return conform(
        out,
        "row_count bigint, completeness double, uniqueness double, validity double, integrity double, "
        "score double, critical_issues bigint, passed boolean",
    )


# Quality gates per zone: data is promoted only at or above the score.
QUALITY_GATES = {"bronze": 80.0, "silver": 95.0, "gold": 99.0}


def _flag(rules: list[tuple[str, F.Column]]) -> list[F.Column]:
    """``failed_rules`` (rule names in order, nulls passing) and ``quarantined``."""
    failed = F.filter(
        F.array(*[F.when(F.coalesce(broken, F.lit(False)), F.lit(name)) for name, broken in rules]),
        lambda x: x.isNotNull(),
    )
    return [failed.alias("failed_rules"), (F.size(failed) > 0).alias("quarantined")]


def quarantine_transactions(txns: DataFrame) -> DataFrame:
    """Every transaction row with the operational rules it breaks."""
    rules = [
        ("bad_type", ~F.col("transaction_type").isin(*TRANSACTION_TYPES)),
        ("non_positive_amount", F.col("amount") <= 0),
        ("self_transfer", F.col("related_account_id") == F.col("account_id")),
    ]
    out = txns.select("transaction_id", "account_id", "transaction_type", "amount", "related_account_id", *_flag(rules))
    return conform(
        out,
        "transaction_id string, account_id bigint, transaction_type string, amount decimal(18,2), "
        "related_account_id bigint, failed_rules array<string>, quarantined boolean",
    )


EMAIL_PATTERN = "(?s)^.+@.+\\..+$"


def quarantine_customers(customers: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Customers breaking the birth-date, email format or email uniqueness rules."""
    key = F.lower(F.trim(F.col("email")))
    shared = (
        customers.where(F.col("email").isNotNull())
        .groupBy(key.alias("_email_key"))
        .agg(F.count(F.lit(1)).alias("_email_rows"))
        .where(F.col("_email_rows") > 1)
    )
    c = customers.withColumn("_email_key", key).join(shared, "_email_key", "left")
    rules = [
        (
            "bad_birth_date",
            (F.col("date_of_birth") < lit_date("1900-01-01")) | (F.col("date_of_birth") > lit_date(as_of)),
        ),
        ("bad_email", ~F.col("email").rlike(EMAIL_PATTERN)),
        ("duplicate_email", F.when(F.col("email").isNotNull(), F.col("_email_rows").isNotNull())),
    ]
    out = c.select("customer_id", "email", "date_of_birth", *_flag(rules))
    return conform(
        out,
        "customer_id bigint, email string, date_of_birth date, failed_rules array<string>, quarantined boolean",
    )


def quarantine_loans(loans: DataFrame) -> DataFrame:
    rules = [
        ("non_positive_principal", F.col("principal_amount") <= 0),
        ("bad_rate", ~F.col("interest_rate").between(F.lit(0.01), F.lit(99.99))),
        ("non_positive_term", F.col("term_months") <= 0),
        ("bad_status", ~F.col("status").isin(*LOAN_STATUSES)),
    ]
    return conform(loans.select("loan_id", *_flag(rules)), "loan_id bigint, failed_rules array<string>, quarantined boolean")


def quarantine_accounts(accounts: DataFrame, customers: DataFrame, branches: DataFrame) -> DataFrame:
    cust = customers.select(F.col("customer_id").alias("_c"), F.lit(True).alias("_has_c")).distinct()
    br = branches.select(F.col("branch_id").alias("_b"), F.lit(True).alias("_has_b")).distinct()
    a = accounts.join(cust, accounts["customer_id"] == cust["_c"], "left").join(
        F.broadcast(br), accounts["branch_id"] == br["_b"], "left"
    )
    rules = [
        ("bad_type", ~F.col("account_type").isin(*ACCOUNT_TYPES)),
        ("bad_status", ~F.col("status").isin(*ACCOUNT_STATUSES)),
        ("unknown_customer", F.col("_has_c").isNull()),
        ("unknown_branch", F.col("_has_b").isNull()),
    ]
    return conform(
        a.select("account_id", *_flag(rules)), "account_id bigint, failed_rules array<string>, quarantined boolean"
    )


def split_quarantine(flagged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows, quarantined rows) of a flagged table."""
    return flagged.where(~F.col("quarantined")), flagged.where(F.col("quarantined"))


def column_completeness(tables: dict[str, DataFrame]) -> DataFrame:
    """% non-null of every column of every table, in one pass per table."""
    parts = []
    for name, df in tables.items():
        n = F.count(F.lit(1))
        agg = df.agg(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.when(n > 0, dround(100.0 * F.count(F.col(c)) / n, 2)).otherwise(0.0).alias("pct_non_null"),
                    )
                    for c in df.columns
                ]
            ).alias("_cols")
        )
        parts.append(agg.select(F.lit(name).alias("table_name"), F.inline("_cols")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return conform(out, "table_name string, column_name string, pct_non_null double")


def quality_summary(txns: DataFrame) -> DataFrame:
    """Dashboard index: 0.5 mean completeness + 0.25 id uniqueness + 0.25 % positive amounts."""
    cols = txns.columns
    n = F.greatest(F.count(F.lit(1)), F.lit(1))  # every share is 0 without transactions
    comp = sum([100.0 * F.count(F.col(c)) / n for c in cols], F.lit(0.0)) / len(cols)
    agg = txns.agg(
        comp.alias("mc"),
        (100.0 * F.count_distinct("transaction_id") / n).alias("iu"),
        (100.0 * F.count_if(F.col("amount") > 0) / n).alias("pp"),
    )
    out = agg.select(
        dround("mc", 2).alias("mean_completeness"),
        dround("iu", 2).alias("id_uniqueness"),
        dround("pp", 2).alias("positive_amount_pct"),
        dround(0.5 * F.col("mc") + 0.25 * F.col("iu") + 0.25 * F.col("pp"), 2).alias("quality_index"),
    )
    return conform(out, "mean_completeness double, id_uniqueness double, positive_amount_pct double, quality_index double")


def data_freshness(time_columns: dict[str, tuple[DataFrame, str]], as_of=DEFAULT_AS_OF) -> DataFrame:
    """Latest time per table and its age in whole days at ``as_of``."""
    parts = []
    for name, (df, column) in time_columns.items():
        latest = df.agg(F.max(F.col(column).cast("timestamp")).alias("latest"))
        parts.append(
            latest.select(
                F.lit(name).alias("table_name"),
                "latest",
                whole_days_between("latest", lit_ts(as_of)).alias("age_days"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return conform(out, "table_name string, latest timestamp, age_days bigint")


# Foreign keys between the source tables: (child, column, parent, parent column).
FOREIGN_KEYS = (
    ("accounts", "customer_id", "customers", "customer_id"),
    ("accounts", "branch_id", "branches", "branch_id"),
    ("account_owners", "account_id", "accounts", "account_id"),
    ("account_owners", "customer_id", "customers", "customer_id"),
    ("loans", "customer_id", "customers", "customer_id"),
    ("loans", "branch_id", "branches", "branch_id"),
    ("employees", "branch_id", "branches", "branch_id"),
    ("account_txns", "account_id", "accounts", "account_id"),
    ("account_txns", "related_account_id", "accounts", "account_id"),
    ("account_requests", "customer_id", "customers", "customer_id"),
    ("account_requests", "branch_id", "branches", "branch_id"),
    ("account_requests", "account_id", "accounts", "account_id"),
)


def foreign_key_orphans(tables) -> DataFrame:
    """Orphan and null counts for every foreign key between the source tables."""
    parts = []
    for child, column, parent, pcol in FOREIGN_KEYS:
        c = tables.get(child)
        nulls = c.agg(F.count_if(F.col(column).isNull()).alias("null_rows"))
        orph = count_orphans(c, tables.get(parent), column, pcol, null_is_orphan=False).withColumnRenamed(
            "orphans", "orphan_rows"
        )
        parts.append(
            attach_scalars(orph, nulls).select(
                F.lit(child).alias("child_table"),
                F.lit(column).alias("child_column"),
                F.lit(parent).alias("parent_table"),
                "orphan_rows",
                "null_rows",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return conform(
        out, "child_table string, child_column string, parent_table string, orphan_rows bigint, null_rows bigint"
    )
