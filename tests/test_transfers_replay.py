"""Transfers decided in parallel equal one replay in arrival order."""

import datetime as dt
import random
import re
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerlake.operators import ledger
from ledgerlake.sources.tables import BankTables


def _acct(s):
    return int(s.strip()) if s and re.fullmatch(r"[0-9]+", s.strip()) else None


def _parsed(r):
    amount_ok = r.amount and re.fullmatch(r"-?[0-9]+(\.[0-9]{1,2})?", r.amount)
    try:
        when = dt.datetime.strptime(r.transaction_date, "%Y-%m-%d %H:%M:%S") if r.transaction_date and re.fullmatch(
            r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", r.transaction_date) else None
    except ValueError:
        when = None
    return _acct(r.account_id) is not None and amount_ok and when is not None


def test_transfers_match_global_replay(spark, sf001):
    t = BankTables(spark, sf001)
    balances = {a.account_id: a.balance for a in t.accounts.collect()}
    want = {}
    lines = sorted(t.txn_feed.collect(), key=lambda r: (r.arrived_at, r.source_file, r.line_no))
    for r in lines:
        if not _parsed(r) or r.transaction_type != "Transfer":
            continue
        src, dst, amount = _acct(r.account_id), _acct(r.related_account_id), Decimal(r.amount)
        if amount <= 0:
            reason = "bad_amount"
        elif dst == src:
            reason = "same_account"
        elif src not in balances or dst not in balances:
            reason = "unknown_account"
        elif balances[src] < amount:
            reason = "insufficient_funds"
        else:
            reason = None
            balances[src] -= amount
            balances[dst] += amount
        want[(r.source_file, r.line_no)] = (reason is None, reason, balances.get(src), balances.get(dst))
    res = ledger.apply_transfers(t.txn_feed, t.accounts)
    got = {(r.source_file, r.line_no): (r.accepted, r.reason, r.from_balance_after, r.to_balance_after)
           for r in res.collect()}
    assert got == want
    after = ledger.balances_after_transfers(res, t.accounts)
    assert after.agg(F.sum("balance")).first()[0] == t.accounts.agg(F.sum("balance")).first()[0]


def test_a_hub_account_and_tight_balances_match_a_replay(spark, monkeypatch):
    """Made-up transfers around one hub with little money; few rounds leave some to the replay."""
    rng = random.Random(8)
    opening = {a: Decimal(rng.randint(0, 300)) for a in range(40)}
    lines = []
    for k in range(1500):
        a, b = rng.sample(range(40), 2)
        a, b = rng.choice([(0, b), (a, 0), (a, b)])
        if a != b:
            lines.append((dt.datetime(2026, 12, 1, k // 200), f"f{k // 100:03}", k % 100, a, b, Decimal(rng.randint(1, 200))))
    balances, want = dict(opening), {}
    for _, file, line, a, b, amount in lines:
        want[file, line] = balances[a] >= amount
        if balances[a] >= amount:
            balances[a] -= amount
            balances[b] += amount
    schema = "arrived_at timestamp, source_file string, line_no bigint, from_account_id bigint, to_account_id bigint, amount decimal(18,2)"
    rows = spark.createDataFrame(lines, schema)
    for side in ("from", "to"):
        opened = spark.createDataFrame(list(opening.items()), f"{side}_account_id bigint, {side}_open decimal(28,2)")
        rows = rows.join(opened, f"{side}_account_id")
    for rounds in (3, 12):
        monkeypatch.setattr(ledger, "PLAIN_ROUNDS", rounds)
        got = {(r["source_file"], r["line_no"]): r["accepted"] for r in ledger.decide_transfers(rows).collect()}
        assert got == want and len(set(want.values())) == 2
