"""Erasure of the personal data of customers who have left.

Tables with personal data last under one root, one copy per zone, in parts by
customer. Erasing rewrites only the parts that hold somebody to erase, and the
rewritten files replace the old ones. Accounts, loans and transactions carry no
personal data and stay as they are.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators.subject_access import customer_accounts
from ledgerlake.plans.publish import append_new_rows

# Per table: the columns that tell who a customer is.
PERSONAL = {
    "customers": ("first_name", "last_name", "email", "phone", "address", "date_of_birth"),
    "customer_updates": ("first_name", "last_name"),
}
ZONES = ("bronze", "silver")
PARTS = 64


def customers_who_left(customers: DataFrame, accounts: DataFrame, owners: DataFrame, loans: DataFrame) -> DataFrame:
    """Ids of customers whose accounts, joint ones included, are all closed and whose loans are all paid."""
    open_account = ~F.coalesce(F.col("status") == "Closed", F.lit(False))
    held = customer_accounts(customers, accounts, owners).join(accounts.select("account_id", "status"), "account_id")
    closed = held.groupBy("customer_id").agg(F.count_if(open_account).alias("open")).where("open = 0")
    unpaid = loans.where(~F.coalesce(F.col("status") == "Paid", F.lit(False))).select("customer_id")
    return closed.select("customer_id").join(unpaid, "customer_id", "left_anti")


def store(tables: Mapping[str, DataFrame], root: str) -> None:
    """Start the lasting copies of the tables that hold personal data."""
    for name in PERSONAL:
        placed = tables[name].withColumn("part", F.pmod("customer_id", F.lit(PARTS)).cast("int"))
        for zone in ZONES:
            placed.hint("rebalance", "part").write.partitionBy("part").parquet(f"{root}/{zone}/{name}")


def stored(spark: SparkSession, root: str, name: str, zone: str = ZONES[-1]) -> DataFrame:
    """A lasting table as it is now."""
    path = f"{root}/{zone}/{name}"
    spark.catalog.refreshByPath(path)
    return spark.read.parquet(path)


def erase(spark: SparkSession, root: str, left: DataFrame, user: str, at) -> int:
    """Erase the customers in ``left`` from every lasting table and log who was
    erased, by id. Returns how many the log gained; a second run changes nothing."""
    left = left.select("customer_id", F.lit(True).alias("gone")).distinct().checkpoint()
    for name, columns in PERSONAL.items():
        for zone in ZONES:
            rows = stored(spark, root, name, zone).join(left, "customer_id", "left")
            named = F.col("gone") & F.coalesce(*[F.col(c).cast("string") for c in columns]).isNotNull()
            # At most one row for each part.
            touched = rows.where(named).select("part").distinct()
            erased = rows.join(F.broadcast(touched), "part", "left_semi")
            erased = erased.withColumns({c: F.when(F.col("gone").isNull(), F.col(c)) for c in columns})
            # The checkpoint holds the new rows, so the parts that they came from can be replaced.
            erased = erased.select(*stored(spark, root, name, zone).columns).checkpoint()
            if erased.take(1):
                writer = erased.hint("rebalance", "part").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                writer.partitionBy("part").parquet(f"{root}/{zone}/{name}")
    log = left.select("customer_id", F.lit(user).alias("erased_by"), F.lit(at).cast("timestamp").alias("erased_at"))
    return append_new_rows(log, f"{root}/erasures", ["customer_id"])
