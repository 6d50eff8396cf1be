"""The streamed postings and feed load equal their batch forms when the feed
lands in several files (several micro-batches)."""

import datetime as dt
import os
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from compare import diff
from ledgerlake.operators import ledger
from ledgerlake.operators import warehouse
from ledgerlake.plans import jobs, medallion
from ledgerlake.sources.tables import BankTables, schema_of
from ledgerlake.streaming import feed as streams
from ledgerlake.streaming import postings, repeats


def _land_in_files(spark, feed, parts: int) -> str:
    """Write the feed, in arrival order, as ``parts`` files landing one after another."""
    landing = tempfile.mkdtemp(prefix="ledgerlake-landing-")
    rows = feed.orderBy("arrived_at", "source_file", "line_no").collect()
    size = (len(rows) + parts - 1) // parts
    for i in range(parts):
        chunk = rows[i * size:(i + 1) * size]
        if chunk:
            spark.createDataFrame(chunk, feed.schema).coalesce(1).write.parquet(os.path.join(landing, f"part{i}"))
            time.sleep(1.1)
    return os.path.join(landing, "part*")


def _tuples(df):
    return sorted(tuple(r) for r in df.collect())


def test_stream_postings_equal_batch(spark, sf0001):
    t = BankTables(spark, sf0001)
    landing = _land_in_files(spark, t.txn_feed, 4)
    root = medallion.scratch_dir(spark, "test-postings")
    postings.run_postings(streams.feed_stream(spark, landing), t.accounts, root)
    streamed = postings.posted_rows(spark, root)
    batch = ledger.post_transactions(t.txn_feed, t.accounts)
    assert _tuples(streamed) == _tuples(batch)
    # A second run on the same checkpoint adds nothing.
    postings.run_postings(streams.feed_stream(spark, landing), t.accounts, root)
    assert postings.posted_rows(spark, root).count() == batch.count()


def test_stream_postings_resume_after_stop(spark, sf0001):
    """Files landing after a stop are picked up on the next run from the same
    checkpoint, with balances and seen ids carried over."""
    t = BankTables(spark, sf0001)
    rows = t.txn_feed.orderBy("arrived_at", "source_file", "line_no").collect()
    half = len(rows) // 2
    landing = tempfile.mkdtemp(prefix="ledgerlake-landing-")
    root = medallion.scratch_dir(spark, "test-resume")
    spark.createDataFrame(rows[:half], t.txn_feed.schema).coalesce(1).write.parquet(os.path.join(landing, "part0"))
    postings.run_postings(streams.feed_stream(spark, os.path.join(landing, "part*")), t.accounts, root)
    first = postings.posted_rows(spark, root).count()
    time.sleep(1.1)
    spark.createDataFrame(rows[half:], t.txn_feed.schema).coalesce(1).write.parquet(os.path.join(landing, "part1"))
    postings.run_postings(streams.feed_stream(spark, os.path.join(landing, "part*")), t.accounts, root)
    streamed = postings.posted_rows(spark, root)
    batch = ledger.post_transactions(t.txn_feed, t.accounts)
    assert first == half
    assert _tuples(streamed) == _tuples(batch)


def test_every_cut_of_the_stream_matches_the_batch(spark, sf0001):
    t = BankTables(spark, sf0001)
    batch = ledger.post_transactions(t.txn_feed, t.accounts).checkpoint()
    for cuts in (1, 4):
        root = medallion.scratch_dir(spark, "test-cuts")
        compared = postings.compare_postings(batch, postings.post_in_batches(t.txn_feed, t.accounts, cuts, root))
        assert compared.where("matches").count() == compared.count() == t.txn_feed.count()
        assert len(os.listdir(f"{root}/_checkpoint_postings/commits".removeprefix("file:"))) >= cuts


def test_lines_that_differ_or_are_missing_do_not_match(spark):
    # Postings made up for the test: equal, another balance, only in the batch.
    row = lambda line, balance: ("f", line, f"t{line}", 1, True, None, balance)
    batch = spark.createDataFrame([row(1, 5), row(2, 5), row(3, 5)], ledger.POSTING_SCHEMA.replace("decimal(28,2)", "int"))
    streamed = spark.createDataFrame([row(1, 5), row(2, 6)], batch.schema)
    got = {r.line_no: r.matches for r in postings.compare_postings(batch, streamed).collect()}
    assert got == {1: True, 2: False, 3: False}


@pytest.fixture(scope="module")
def late_files_first(spark, sf0001, tmp_path_factory):
    """The tables with a feed of two files, of which the first to land holds later lines:
    made-up repeats of every transaction with another amount."""
    base = tmp_path_factory.mktemp("late")
    for name in os.listdir(sf0001):
        if not name.startswith("txn_feed"):
            os.symlink(os.path.join(sf0001, name), base / name)
    feed = BankTables(spark, sf0001).txn_feed
    late = feed.withColumns({
        "line_no": F.col("line_no") + 1_000_000, "amount": F.lit("1.25"),
        "arrived_at": F.col("arrived_at") + F.expr("INTERVAL 900 DAYS"),
    })
    for rows in (late, feed):
        rows.coalesce(1).write.mode("append").parquet(str(base / "txn_feed.parquet"))
        time.sleep(1.1)
    return str(base)


def test_postings_follow_arrival_whatever_file_lands_first(spark, late_files_first):
    t = BankTables(spark, late_files_first)
    assert _tuples(jobs.stream_postings(spark, late_files_first)) == _tuples(ledger.post_transactions(t.txn_feed, t.accounts))


def test_ids_and_balances_that_share_a_page_stay_apart(spark, tmp_path, monkeypatch):
    """Made-up lines of many accounts and ids on one page, over two runs."""
    monkeypatch.setattr(repeats, "PAGES", 1)
    at = dt.datetime(2026, 1, 1)
    day = "2026-01-01 00:00:00"
    lines = [("f", i, f"t{i % 30}" if i % 7 else "", str(i % 5), ("Deposit", "Withdrawal")[i % 2], str(i), day, "", "",
              at + dt.timedelta(minutes=i)) for i in range(60)]
    accounts = spark.createDataFrame([(a, 20, "Active") for a in range(4)], "account_id long, balance int, status string")
    accounts = accounts.withColumn("balance", F.col("balance").cast("decimal(18,2)"))
    root, landing = medallion.scratch_dir(spark, "test-page"), str(tmp_path / "landing")
    for part in (lines[:35], lines[35:]):
        spark.createDataFrame(part, schema_of("txn_feed")).write.mode("append").parquet(landing)
        postings.run_postings(streams.feed_stream(spark, landing, files_per_trigger=None), accounts, root)
    batch = ledger.post_transactions(spark.createDataFrame(lines, schema_of("txn_feed")), accounts)
    assert sorted(map(str, _tuples(postings.posted_rows(spark, root)))) == sorted(map(str, _tuples(batch)))
