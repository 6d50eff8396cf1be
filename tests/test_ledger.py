"""Ordered postings, transfers and the feed parser on hand-built lines.

Feed lines below are made up for the tests."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerlake.operators import ledger

FEED_SCHEMA = (
    "source_file string, line_no bigint, transaction_id string, account_id string, transaction_type string, "
    "amount string, transaction_date string, description string, related_account_id string, arrived_at timestamp"
)
ACCOUNTS_SCHEMA = (
    "account_id bigint, customer_id bigint, branch_id bigint, account_type string, balance decimal(18,2), "
    "open_date date, status string"
)


def _line(n, tid, acct, typ, amount, related="", when="2026-12-01 10:00:00"):
    return ("f1.csv", n, tid, acct, typ, amount, when, "", related, dt.datetime(2026, 12, 1, 10, 0, n))


def _accounts(spark, rows):
    return spark.createDataFrame(
        [(a, 1, 1, "Checking", Decimal(b), dt.date(2020, 1, 1), s) for a, b, s in rows], ACCOUNTS_SCHEMA)


def test_refused_withdrawal_then_smaller_one_succeeds(spark):
    feed = spark.createDataFrame([
        _line(1, "t1", "100", "Withdrawal", "80.00"),
        _line(2, "t2", " 100 ", "Withdrawal", "30"),
        _line(3, "t3", "100", "Deposit", "5.5"),
        _line(4, "t3", "100", "Deposit", "5.5"),
        _line(5, "t5", "ACC100", "Deposit", "1"),
        _line(6, "t6", "100", "Payment", "12,50"),
        _line(7, "t7", "200", "Deposit", "1"),
        _line(8, "t8", "300", "Deposit", "1"),
        _line(9, "t9", "100", "Refund", "1"),
        _line(10, "t10", "100", "Withdrawal", "-1"),
        _line(11, "t11", "100", "Deposit", "1", when="2026-02-30 10:00:00"),
    ], FEED_SCHEMA)
    accounts = _accounts(spark, [(100, "50.00", "Active"), (300, "0", "Suspended")])
    got = {r.line_no: (r.accepted, r.reason, r.balance_after) for r in ledger.post_transactions(feed, accounts).collect()}
    assert got[1] == (False, "insufficient_funds", Decimal("50.00"))
    assert got[2] == (True, None, Decimal("20.00"))
    assert got[3] == (True, None, Decimal("25.50"))
    assert got[4] == (False, "duplicate", Decimal("25.50"))
    assert got[5][1] == "unparseable" and got[5][2] is None
    assert got[6][1] == "unparseable"
    assert got[7] == (False, "unknown_account", None)
    assert got[8] == (False, "not_active", Decimal("0.00"))
    assert got[9] == (False, "bad_type", Decimal("25.50"))
    assert got[10] == (False, "bad_amount", Decimal("25.50"))
    assert got[11][1] == "unparseable"


def test_transfer_chain_conserves_money(spark):
    feed = spark.createDataFrame([
        _line(1, "a", "1", "Transfer", "60", "2"),
        _line(2, "b", "2", "Transfer", "100", "3"),
        _line(3, "c", "3", "Transfer", "500", "1"),
        _line(4, "d", "1", "Transfer", "5", "1"),
        _line(5, "e", "4", "Transfer", "1", "9"),
        _line(6, "f", "4", "Transfer", "0", "5"),
    ], FEED_SCHEMA)
    accounts = _accounts(spark, [(1, "100", "Active"), (2, "50", "Active"), (3, "10", "Closed"),
                                 (4, "7", "Active"), (5, "0", "Active")])
    res = ledger.apply_transfers(feed, accounts)
    got = {r.line_no: (r.accepted, r.reason, r.from_balance_after, r.to_balance_after) for r in res.collect()}
    assert got[1] == (True, None, Decimal("40.00"), Decimal("110.00"))
    assert got[2] == (True, None, Decimal("10.00"), Decimal("110.00"))
    assert got[3] == (False, "insufficient_funds", Decimal("110.00"), Decimal("40.00"))
    assert got[4] == (False, "same_account", Decimal("40.00"), Decimal("40.00"))
    assert got[5] == (False, "unknown_account", Decimal("7.00"), None)
    assert got[6] == (False, "bad_amount", Decimal("7.00"), Decimal("0.00"))
    after = ledger.balances_after_transfers(res, accounts)
    assert after.agg(F.sum("balance")).first()[0] == accounts.agg(F.sum("balance")).first()[0]


def test_status_requests_last_one_wins(spark):
    accounts = _accounts(spark, [(1, "0", "Active"), (2, "0", None), (3, "0", "Active")])
    req = spark.createDataFrame([
        (1, "Suspend", None, None, 1, None, None, dt.datetime(2026, 1, 1)),
        (2, "Reactivate", None, None, 1, None, None, dt.datetime(2026, 1, 2)),
        (2, "Reactivate", None, None, 1, None, None, dt.datetime(2026, 1, 2)),
        (3, "Close", None, None, 2, None, None, dt.datetime(2026, 1, 1)),
        (4, "Close", None, None, 99, None, None, dt.datetime(2026, 1, 1)),
    ], "request_id bigint, action string, customer_id bigint, branch_id bigint, account_id bigint, "
       "account_type string, amount decimal(18,2), requested_at timestamp")
    got = {r.account_id: (r.new_status, r.changed) for r in ledger.set_account_status(req, accounts).collect()}
    assert got == {1: ("Active", False), 2: ("Closed", True), 3: ("Active", False)}
