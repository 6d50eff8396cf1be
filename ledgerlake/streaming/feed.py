"""The landed feed as a stream, and its load into the transaction fact.

The load does its work in ``foreachBatch``. Every micro-batch writes its output
into a folder keyed by its batch id with overwrite, and the stream's checkpoint
records finished batches, so a restart after a failure re-runs a batch
idempotently and never loses or repeats rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators import warehouse
from ledgerlake.operators.transactions import valid_accounts
from ledgerlake.sources.feed import ARRIVAL_ORDER, parse_feed
from ledgerlake.sources.tables import path_exists, schema_of


def feed_stream(spark: SparkSession, feed_path: str, files_per_trigger: int | None = 1) -> DataFrame:
    """The landed feed as a file stream with the declared feed schema. Without
    ``files_per_trigger``, all files that have landed make one micro-batch.

    ``feed_path`` is a landing folder (files are picked up in arrival order)
    or a single Parquet file, which is matched through a one-name glob since
    a file stream watches folders.
    """
    if os.path.isfile(feed_path):
        head, tail = os.path.split(feed_path)
        feed_path = os.path.join(head, f"{tail[:-1]}[{tail[-1]}]")
    reader = spark.readStream.schema(schema_of("txn_feed"))
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(feed_path)


def _batch_path(root: str, name: str, batch_id: int) -> str:
    return f"{root}/{name}/batch_id={batch_id}"


def run_fact_load(stream: DataFrame, accounts: DataFrame, customers: DataFrame, branches: DataFrame,
                  initial_fact: DataFrame, root: str) -> None:
    """Load feed lines into the fact as they arrive, each transaction id once.

    Parsed lines with a known account, customer and branch become fact rows
    unless their id is already in the fact (the initial fact or any earlier
    batch); within a batch the first line in arrival order wins. Rejected
    lines go to a quarantine table with file, line and reason.
    """
    spark = stream.sparkSession
    base_path = f"{root}/fact_base"
    if _try_read(spark, base_path) is None:
        initial_fact.write.mode("overwrite").parquet(base_path)
    good_accounts = valid_accounts(accounts, customers, branches)

    def load(batch: DataFrame, batch_id: int) -> None:
        lines = parse_feed(batch)
        known = lines.join(good_accounts, "account_id", "left").withColumn(
            "reason",
            F.when(~F.col("parsed"), "unparseable").when(F.col("customer_id").isNull(), "unknown_account"),
        )
        known.where(F.col("reason").isNotNull()).select("source_file", "line_no", "reason").write.mode(
            "overwrite"
        ).parquet(_batch_path(root, "quarantine", batch_id))
        ok = known.where(F.col("reason").isNull() & F.col("transaction_id").isNotNull())
        key = F.struct(*[F.col(c) for c in ARRIVAL_ORDER], *[F.col(c) for c in ok.columns if c not in ARRIVAL_ORDER])
        first = ok.groupBy("transaction_id").agg(F.min(key).alias("_r")).select("_r.*")
        loaded = spark.read.parquet(base_path).select("transaction_id")
        new = warehouse.append_new(first, loaded)
        earlier = _try_read(spark, f"{root}/appended")
        if earlier is not None:
            new = warehouse.append_new(new, earlier.where(F.col("batch_id") < batch_id).select("transaction_id"))
        warehouse.fact_transaction(new).write.mode("overwrite").parquet(_batch_path(root, "appended", batch_id))

    (
        stream.writeStream.foreachBatch(load)
        .option("checkpointLocation", f"{root}/_checkpoint_fact")
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )


def appended_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every fact row the stream appended, across all batches."""
    return spark.read.parquet(f"{root}/appended").select(*[c.split()[0] for c in warehouse.FACT_SCHEMA.split(", ")])


def _try_read(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing was written there yet."""
    if not path_exists(spark, path):
        return None
    # Files appended since the last read must be listed again.
    spark.catalog.refreshByPath(path)
    return spark.read.parquet(path)
