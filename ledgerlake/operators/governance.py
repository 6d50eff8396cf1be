"""Publishing transforms: masking personal data and branch-level row filters.

These shape a DataFrame for a reader; they are not access control, since
anyone who can read the underlying files can bypass them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.expressions import attach_scalars, conform

# Roles cleared to see personal data and every branch.
CLEARED_ROLES = ("Executive", "DataEngineer")


def mask_pii(customers: DataFrame, role: str) -> DataFrame:
    """Customers with email, phone and address masked unless ``role`` is cleared."""
    cols = ["customer_id", "first_name", "last_name", "email", "phone", "address", "city", "state"]
    if role in CLEARED_ROLES:
        return conform(customers.select(*cols), ", ".join(f"{c} {'bigint' if c == 'customer_id' else 'string'}" for c in cols))
    out = customers.select(
        "customer_id",
        "first_name",
        "last_name",
        F.when(F.col("email").isNotNull(), F.concat(F.substring("email", 1, 1), F.lit("XXX@XXXX.com"))).alias("email"),
        F.when(F.col("phone").isNotNull(), F.concat(F.lit("+20XXXXXX"), F.expr("right(phone, 4)"))).alias("phone"),
        F.when(F.col("address").isNotNull(), F.lit("XXXX")).alias("address"),
        "city",
        "state",
    )
    return conform(
        out,
        "customer_id bigint, first_name string, last_name string, email string, phone string, address string, "
        "city string, state string",
    )


def branch_filter(df: DataFrame, users: DataFrame, user_name: str) -> DataFrame:
    """Rows of ``df`` (with ``branch_id``) that ``user_name`` may see."""
    u = users.where(F.col("user_name") == user_name).select("role_name", F.col("branch_id").alias("_ub"))
    cond = F.col("role_name").isin(*CLEARED_ROLES) | (F.col("branch_id") == F.col("_ub"))
    return df.join(F.broadcast(u), cond, "left_semi")


def branch_row_filter(users: DataFrame, accounts: DataFrame, loans: DataFrame, employees: DataFrame) -> DataFrame:
    """Per user, the number of accounts, loans and employees their access shows.

    Rows are counted per branch first, so the user table (a small reference
    table) joins against one row per branch, never against the rows.
    """
    def per_branch(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("branch_id").agg(F.count(F.lit(1)).alias(name))

    counts = (
        per_branch(accounts, "a")
        .join(per_branch(loans, "l"), "branch_id", "full_outer")
        .join(per_branch(employees, "e"), "branch_id", "full_outer")
        .na.fill(0, ["a", "l", "e"])
    )
    totals = counts.agg(F.sum("a").alias("ta"), F.sum("l").alias("tl"), F.sum("e").alias("te"))
    u = attach_scalars(users.select("user_name", "role_name", "branch_id"), totals)
    u = u.join(counts.where(F.col("branch_id").isNotNull()), "branch_id", "left")
    cleared = F.col("role_name").isin(*CLEARED_ROLES)
    out = u.select(
        "user_name",
        "role_name",
        F.when(cleared, F.col("ta")).otherwise(F.coalesce("a", F.lit(0))).alias("visible_accounts"),
        F.when(cleared, F.col("tl")).otherwise(F.coalesce("l", F.lit(0))).alias("visible_loans"),
        F.when(cleared, F.col("te")).otherwise(F.coalesce("e", F.lit(0))).alias("visible_employees"),
    )
    return conform(
        out, "user_name string, role_name string, visible_accounts bigint, visible_loans bigint, visible_employees bigint"
    )
