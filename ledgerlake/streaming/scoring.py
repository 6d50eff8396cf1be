"""Fraud scores of transactions as they arrive.

Feed lines are read as a stream and compared with what is known of their
customer: mean and deviation of the amounts booked so far, stored before the
stream starts. The state store remembers every transaction that has been scored,
so a later delivery of it, in whatever micro-batch, is not scored again. The
Parquet sink and the checkpoint make a restart continue where the last run
stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.expressions import conform
from ledgerlake.operators import fraud
from ledgerlake.operators.transactions import valid_accounts
from ledgerlake.sources.feed import ARRIVAL_ORDER, parse_feed
from ledgerlake.sources.tables import path_exists
from ledgerlake.streaming.repeats import mark_streamed_repeats

LINE_COLUMNS = ("transaction_id", "customer_id", "transaction_date", "amount")
SCORE_SCHEMA = (
    "transaction_id string, customer_id bigint, transaction_date timestamp, amount decimal(18,2), z double, "
    "risk_score double, is_high_risk boolean"
)


def store_history(booked: DataFrame, root: str) -> None:
    """Store what scoring needs of the transactions booked so far, unless ``root`` holds it already."""
    spark = booked.sparkSession
    for name, rows in (("usual_amounts", fraud.customer_amount_stats(booked)), ("booked_ids", booked.select("transaction_id"))):
        if not path_exists(spark, f"{root}/{name}/_SUCCESS"):
            rows.write.mode("append").parquet(f"{root}/{name}")


def run_scoring(stream: DataFrame, accounts: DataFrame, customers: DataFrame, branches: DataFrame, root: str) -> None:
    """Score the feed's new transactions, each once by its first accepted line, and wait until all are done.

    Lines that cannot be parsed, whose account, customer or branch is unknown,
    or whose transaction is booked already are passed over.
    """
    spark = stream.sparkSession
    lines = parse_feed(stream).where(F.col("parsed") & F.col("transaction_id").isNotNull())
    lines = lines.join(valid_accounts(accounts, customers, branches).select("account_id", "customer_id"), "account_id")
    lines = lines.join(spark.read.schema("transaction_id string").parquet(f"{root}/booked_ids"), "transaction_id", "left_anti")
    marked = mark_streamed_repeats(lines.select(*ARRIVAL_ORDER, *LINE_COLUMNS))
    new = marked.where(~F.col("is_repeat")).select(*LINE_COLUMNS)
    usual = spark.read.parquet(f"{root}/usual_amounts")
    scored = fraud.risk_columns(fraud.amount_z(new.join(usual, "customer_id", "left")))
    (
        conform(scored, SCORE_SCHEMA)
        .writeStream.format("parquet")
        .option("path", f"{root}/scores")
        .option("checkpointLocation", f"{root}/_checkpoint_scores")
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )


def scores(spark: SparkSession, root: str) -> DataFrame:
    """All transactions scored so far."""
    return spark.read.schema(SCORE_SCHEMA).parquet(f"{root}/scores")
