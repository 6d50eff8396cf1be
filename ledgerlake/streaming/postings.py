"""The feed posted as a stream, with ids and balances in Spark's state store.

The state tells which transaction ids earlier lines had, and the balance of every
account after its last line. A micro-batch reads and writes only the pages of it
that its own lines touch. Ids and accounts are different keys, so they belong to two
streams: the first marks repeated ids, the second reads what the first
wrote and posts it. Their Parquet sinks and checkpoints make a restart continue where
the last run stopped, without losing or repeating a line.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ledgerlake.functions.expressions import attach_scalars, conform
from ledgerlake.functions.ranking import global_row_number, tile_of
from ledgerlake.operators import ledger
from ledgerlake.sources.feed import ARRIVAL_ORDER, parse_feed
from ledgerlake.streaming.feed import feed_stream
from ledgerlake.streaming.repeats import mark_streamed_repeats, page_of

# Account ids pass through pandas as text: a column of integers with nulls would turn into floats.
LINE_SCHEMA = (
    "source_file string, line_no bigint, arrived_at timestamp, transaction_id string, account_id string, "
    "transaction_type string, amount decimal(18,2), parsed boolean"
)
MARKED_SCHEMA = f"{LINE_SCHEMA}, is_repeat boolean"
POSTED_SCHEMA = ledger.POSTING_SCHEMA.replace("account_id bigint", "account_id string")


def _post(key: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Post the lines of one page's accounts, for each account in order of arrival."""
    columns = [field.split()[0] for field in POSTED_SCHEMA.split(", ")]
    kept = []
    for part in parts:
        direct = part[~part["known"]]  # no account, so no balance
        if len(direct):
            yield direct.assign(accepted=False, reason=direct["static_reason"], balance_after=None)[columns]
        kept.append(part[part["known"]])
    lines = pd.concat(kept).sort_values(["account_id", *ARRIVAL_ORDER])
    if not len(lines):
        return
    balances = dict(state.get[0]) if state.exists else {}
    start = [balances.get(account, opening) for account, opening in zip(lines["account_id"], lines["opening"])]
    for posted in ledger.fold_segments([lines.assign(seg=0, start=start)]):
        last = posted.drop_duplicates("account_id", keep="last")
        balances.update(zip(last["account_id"], last["balance_after"]))
        state.update((balances,))
        yield posted[columns]


def _write(stream: DataFrame, root: str, name: str) -> None:
    """Append all that ``stream`` has to the table ``name`` under ``root`` and wait until it is done."""
    (
        stream.writeStream.format("parquet")
        .option("path", f"{root}/{name}")
        .option("checkpointLocation", f"{root}/_checkpoint_{name}")
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )


def run_postings(stream: DataFrame, accounts: DataFrame, root: str) -> None:
    """Post all lines that have landed and wait until they are done; the union of
    all runs equals :func:`ledger.post_transactions`.

    The lines that one page of accounts gained since the last run are sorted in one task,
    so run it as often as keeps these few enough for a task.
    """
    _write(mark_streamed_repeats(conform(parse_feed(stream), LINE_SCHEMA)), root, "marked")

    marked = stream.sparkSession.readStream.schema(MARKED_SCHEMA).parquet(f"{root}/marked")
    checked = ledger.with_static_reasons(marked.withColumn("account_id", F.col("account_id").cast("bigint")), accounts)
    checked = checked.withColumn("account_id", F.col("account_id").cast("string"))
    paged = checked.withColumn("page", page_of(F.when(F.col("known"), F.col("account_id"))))
    posted = paged.groupBy("page").applyInPandasWithState(
        _post, POSTED_SCHEMA, "balances map<string, decimal(28,2)>", "append", GroupStateTimeout.NoTimeout
    )
    _write(conform(posted, ledger.POSTING_SCHEMA), root, "postings")


def posted_rows(spark: SparkSession, root: str) -> DataFrame:
    """All lines posted so far."""
    return spark.read.schema(ledger.POSTING_SCHEMA).parquet(f"{root}/postings")


def post_in_batches(feed: DataFrame, accounts: DataFrame, cuts: int, root: str) -> DataFrame:
    """Post ``feed`` as a stream of ``cuts`` micro-batches of equal size.

    Each part lands when the one before is posted, and the stream starts again
    from its checkpoint, so every cut is a restart too.
    """
    spark = feed.sparkSession
    numbered = global_row_number(feed, [F.col(c).asc() for c in ARRIVAL_ORDER], "_at")
    total = feed.agg(F.count(F.lit(1)).alias("_lines"))
    parts = attach_scalars(numbered, total).withColumn("_part", tile_of(F.col("_at"), F.col("_lines"), cuts))
    for part in range(1, cuts + 1):
        parts.where(F.col("_part") == part).select(*feed.columns).write.mode("append").parquet(f"{root}/landing")
        run_postings(feed_stream(spark, f"{root}/landing", files_per_trigger=None), accounts, root)
    return posted_rows(spark, root)


COMPARED = ("accepted", "reason", "balance_after")


def compare_postings(batch: DataFrame, streamed: DataFrame) -> DataFrame:
    """Both results of every line side by side; ``matches`` when they are equal.
    A line that one side lacks has nulls there and does not match."""
    key = ["source_file", "line_no"]
    sides = [
        df.select(*key, F.col("transaction_id").alias(f"{side}_id"), *[F.col(c).alias(f"{side}_{c}") for c in COMPARED])
        for side, df in (("batch", batch), ("stream", streamed))
    ]
    both = sides[0].join(sides[1], key, "full_outer")
    equal = F.col("batch_accepted").isNotNull() & F.col("stream_accepted").isNotNull()
    for c in COMPARED:
        equal = equal & F.col(f"batch_{c}").eqNullSafe(F.col(f"stream_{c}"))
    return both.select(
        *key, F.coalesce("batch_id", "stream_id").alias("transaction_id"),
        *[f"{side}_{c}" for side in ("batch", "stream") for c in COMPARED], equal.alias("matches"),
    )
