"""What became of every line of the transaction feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.operators.transactions import valid_accounts
from ledgerlake.sources.feed import ARRIVAL_ORDER

OUTCOMES = ("rejected", "orphan", "already_loaded", "repeated", "loaded")
CONTENT = ("account_id", "amount", "transaction_type")


def feed_line_lineage(lines: DataFrame, accounts: DataFrame, customers: DataFrame, branches: DataFrame, fact: DataFrame) -> DataFrame:
    """The outcome of each parsed feed line when the feed is appended to ``fact``.

    The first line of a transaction that is complete and whose account, customer
    and branch exist loads it. ``clashes`` tells whether a line says something
    else than the fact row of its transaction. A line without an id cannot be
    loaded and counts as rejected.
    """
    known = valid_accounts(accounts, customers, branches).select("account_id", F.lit(True).alias("known"))
    lines = lines.join(known, "account_id", "left")
    usable = F.col("parsed") & F.col("transaction_id").isNotNull()
    firsts = (
        lines.where(usable & F.col("known"))
        .groupBy("transaction_id")
        .agg(F.min(F.struct(*ARRIVAL_ORDER, *CONTENT)).alias("first"))
    )
    stored = fact.select("transaction_id", F.struct("account_id", "amount", F.nullif("transaction_type", F.lit("")).alias("transaction_type")).alias("stored"))
    x = lines.join(firsts.join(stored, "transaction_id", "left"), "transaction_id", "left")
    is_first = F.struct(*ARRIVAL_ORDER) == F.struct(*[F.col(f"first.{c}") for c in ARRIVAL_ORDER])
    outcome = (
        F.when(~usable, "rejected")
        .when(F.col("known").isNull(), "orphan")
        .when(F.col("stored").isNotNull(), "already_loaded")
        .when(~is_first, "repeated")
        .otherwise("loaded")
    )
    x = x.withColumn("outcome", outcome)
    in_feed = F.col("outcome").isin("loaded", "repeated")
    same = F.lit(True)
    for c in CONTENT:
        fact_value = F.when(F.col("outcome") == "repeated", F.col(f"first.{c}")).otherwise(F.col(f"stored.{c}"))
        same = same & F.col(c).eqNullSafe(fact_value)
    return x.select(
        "source_file", "line_no", "transaction_id", "outcome",
        F.when(in_feed, F.col("first.source_file")).alias("loaded_file"),
        F.when(in_feed, F.col("first.line_no")).alias("loaded_line"),
        F.when(F.col("outcome").isin("already_loaded", "repeated"), ~same).alias("clashes"),
    )


def control_totals(lineage: DataFrame) -> DataFrame:
    """Lines per file, in all and by outcome."""
    return lineage.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"), *[F.count_if(F.col("outcome") == o).alias(o) for o in OUTCOMES]
    )


def unreconciled(lineage: DataFrame, appended: DataFrame) -> DataFrame:
    """Transactions that the lineage calls loaded but the fact did not gain, and the reverse."""
    loaded = lineage.where(F.col("outcome") == "loaded").select("transaction_id", F.lit(True).alias("in_lineage"))
    gained = appended.select("transaction_id", F.lit(True).alias("in_fact"))
    return loaded.join(gained, "transaction_id", "full_outer").where("in_lineage is null or in_fact is null")
