"""Where the money of structured deposits could have gone, transfer by transfer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.expressions import conform
from ledgerlake.operators import fraud

TRAIL_SCHEMA = "account_id bigint, reached_at timestamp, via_transaction_id string, hops int"


def suspect_deposits(ct: DataFrame, customers: DataFrame) -> DataFrame:
    """Deposits just under the reporting threshold, on days when their customer made several such movements."""
    alerts = fraud.structuring_alerts(ct, customers).select("customer_id", "day")
    near = ct.where(fraud.near_threshold() & (F.col("transaction_type") == "Deposit"))
    return near.withColumn("day", F.to_date("transaction_date")).join(alerts, ["customer_id", "day"], "left_semi")


def first_arrivals(deposits: DataFrame, links: DataFrame) -> DataFrame:
    """Earliest time at which money from ``deposits`` can be on each account.

    Every round follows the accounts that were reached, or reached earlier than
    known, in the round before. An account that is reached earlier only adds the
    transfers between its new and its old time, so each transfer is followed once.
    """
    reached = deposits.groupBy("account_id").agg(F.min("transaction_date").alias("reached_at"))
    reached = reached.select("*", F.lit(None).cast("timestamp").alias("known_at"), F.lit(True).alias("is_new")).checkpoint()
    while reached.where("is_new").take(1):
        new = reached.where("is_new").select(F.col("account_id").alias("source"), "reached_at", "known_at")
        arrivals = (
            links.join(new, "source")
            .where("sent_at > reached_at and (known_at is null or sent_at <= known_at)")
            .groupBy(F.col("target").alias("account_id"))
            .agg(F.min("sent_at").alias("arrived_at"))
        )
        reached = reached.select("account_id", F.col("reached_at").alias("known_at")).join(arrivals, "account_id", "full_outer")
        reached = reached.select(
            "account_id", F.least("known_at", "arrived_at").alias("reached_at"), "known_at",
            F.coalesce(F.col("known_at").isNull() | (F.col("arrived_at") < F.col("known_at")), F.lit(False)).alias("is_new"),
        ).checkpoint()
    return reached.select("account_id", "reached_at")


def count_hops(steps: DataFrame) -> DataFrame:
    """Steps from each account back to a deposit. ``came_from`` is the account
    before, null at a deposit; every round doubles how far back it looks."""
    steps = steps.withColumn("hops", F.when(F.col("came_from").isNull(), 0).otherwise(1)).checkpoint()
    while steps.where("came_from is not null").take(1):
        back = steps.select(F.col("account_id").alias("came_from"), F.col("came_from").alias("before"), F.col("hops").alias("more"))
        steps = steps.join(back, "came_from", "left").select(
            "account_id", F.col("before").alias("came_from"), (F.col("hops") + F.coalesce("more", F.lit(0))).alias("hops")
        ).checkpoint()
    return steps.select("account_id", "hops")


def money_trail(ct: DataFrame, accounts: DataFrame, customers: DataFrame) -> DataFrame:
    """Every account that money from suspect deposits could have reached: when
    first, by which transaction, and how many transfers away."""
    deposits = suspect_deposits(ct, customers).select("account_id", "transaction_date", "transaction_id").checkpoint()
    links = (
        ct.where((F.col("transaction_type") == "Transfer") & (F.col("amount") > 0))
        .where(F.col("related_account_id") != F.col("account_id"))
        .select(F.col("account_id").alias("source"), F.col("related_account_id").alias("target"), F.col("transaction_date").alias("sent_at"), "transaction_id")
        .join(accounts.select(F.col("account_id").alias("target")), "target", "left_semi")
        .checkpoint()
    )
    reached = first_arrivals(deposits, links).checkpoint()
    sender = reached.select(F.col("account_id").alias("source"), F.col("reached_at").alias("sender_at"))
    by_deposit = deposits.select("account_id", F.col("transaction_date").alias("reached_at"), F.struct(
        F.lit(0).alias("kind"), "transaction_id", F.lit(None).cast("bigint").alias("source")).alias("via"))
    by_link = links.join(sender, "source").where("sender_at < sent_at").select(
        F.col("target").alias("account_id"), F.col("sent_at").alias("reached_at"), F.struct(F.lit(1).alias("kind"), "transaction_id", "source").alias("via"))
    via = reached.join(by_deposit.unionByName(by_link), ["account_id", "reached_at"]).groupBy("account_id", "reached_at").agg(F.min("via").alias("via"))
    via = via.checkpoint()
    hops = count_hops(via.select("account_id", F.col("via.source").alias("came_from")))
    return conform(via.withColumn("via_transaction_id", F.col("via.transaction_id")).join(hops, "account_id"), TRAIL_SCHEMA)
