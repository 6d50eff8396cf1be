"""Customers linked by what they share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.components import connected_components
from ledgerlake.functions.expressions import conform

USABLE_EMAIL = "^[^@]+@.+\\..+$"


def connected_customers(customers: DataFrame, accounts: DataFrame, owners: DataFrame, loans: DataFrame) -> DataFrame:
    """Every customer with its group and the group's active loans.

    Owners of one account and customers with one email belong together, and so
    do all that such links lead to. Emails are compared without surrounding
    blanks and case. Whatever thousands share links each of them only to the
    smallest, so links grow with the customers, not with their pairs.
    """
    known = customers.select("customer_id")
    owned = owners.join(accounts.select("account_id"), "account_id", "left_semi").join(known, "customer_id", "left_semi")
    email = F.lower(F.trim("email"))
    shared = owned.select("customer_id", F.col("account_id").cast("string").alias("shared")).unionByName(
        customers.where(email.rlike(USABLE_EMAIL)).select("customer_id", email.alias("shared"))
    )
    first = shared.groupBy("shared").agg(F.min("customer_id").alias("first"), F.max("customer_id").alias("last"))
    links = shared.join(first.where("first < last"), "shared").select(F.col("customer_id").alias("a"), F.col("first").alias("b"))
    groups = connected_components(links.where("a <> b").distinct())
    member = known.join(groups.withColumnRenamed("node", "customer_id"), "customer_id", "left").select(
        "customer_id", F.coalesce("component", "customer_id").alias("group_id")
    )
    owed = loans.where(F.col("status") == "Active").groupBy("customer_id").agg(F.sum("principal_amount").alias("owed"))
    total = member.join(owed, "customer_id", "left").groupBy("group_id").agg(
        F.count(F.lit(1)).alias("group_size"), F.coalesce(F.sum("owed"), F.lit(0)).alias("group_principal")
    )
    return conform(
        member.join(total, "group_id"), "customer_id bigint, group_id bigint, group_size bigint, group_principal decimal(28,2)"
    )
