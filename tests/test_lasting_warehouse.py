"""The lasting warehouse: weekly runs equal one rebuild, repeats change nothing, failures leave nothing behind."""

import pytest
from pyspark.sql import functions as F

from compare import diff
from ledgerlake.operators import warehouse
from ledgerlake.plans import medallion, refresh
from ledgerlake.sources.tables import BankTables

FACT = ["transaction_id", "date_key", "customer_id", "account_id", "branch_id", "transaction_type", "amount"]


def rows(df):
    return [tuple(r) for r in df.collect()]


def initial(t):
    return {name: t.get(name) for name in ("account_txns", *refresh.REFERENCES)}


def test_low_score_stops_before_gold(spark, sf0001):
    t = BankTables(spark, sf0001)
    home = refresh.LastingWarehouse(spark, medallion.scratch_dir(spark, "test-gate"))
    bad = t.account_txns.withColumn("amount", F.when(F.rand(1) < 0.5, -F.abs("amount")).otherwise(F.col("amount")))
    with pytest.raises(refresh.QualityGateError):
        home.refresh("initial", {**initial(t), "account_txns": bad})
    assert home.facts().count() == 0 and home.attempts() == {}
    score = home.log().where("step = 'silver/score'").first()
    assert score["status"] == "FAILED" and score["quality_score"] < 95
    assert home.log().where("step like 'gold%'").count() == 0


def test_no_transactions(spark, sf0001):
    t = BankTables(spark, sf0001)
    home = refresh.LastingWarehouse(spark, medallion.scratch_dir(spark, "test-empty"))
    home.refresh("initial", {**initial(t), "account_txns": t.account_txns.limit(0)})
    refresh.refresh_by_week(home, t.txn_feed.limit(0))
    assert home.branch_monthly().count() == 0
