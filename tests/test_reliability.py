"""Saved state, long chains of accounts, bad numbers, exact rounding and empty tables.

The rows are made up for these tests.
"""

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import pytest

from ledgerlake.functions.components import connected_components
from ledgerlake.operators import ledger, loans
from ledgerlake.session import checkpoint_root
from ledgerlake.sources.tables import BankTables, path_exists


def test_the_checkpoint_folder_stays_the_same_and_its_files_are_found(spark):
    root = checkpoint_root(spark)
    assert checkpoint_root(spark) == root
    spark.range(3).write.parquet(f"{root}/found-again")
    assert path_exists(spark, f"{root}/found-again") and not path_exists(spark, f"{root}/never-written")
    with pytest.raises(Exception):
        path_exists(spark, "nosuchfilesystem://host/path")


def test_a_chain_of_accounts_is_one_group(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(900, 901), (7, 7)], "a long, b long")
    groups = {r["node"]: r["component"] for r in connected_components(chain).collect()}
    assert groups == {i: 0 for i in range(201)} | {900: 900, 901: 900}
    labels = ledger.account_groups(chain, spark.createDataFrame([(5,), (5000,)], "node long")).collect()
    assert len(labels) == 204 and {r["label"] for r in labels} == {0, 900, 5000}


def test_outstanding_balances_are_exact_to_the_cent(spark, sf001):
    as_of = dt.date(2027, 1, 1)
    running = loans.loan_fact(BankTables(spark, sf001).loans, as_of).where(
        "status not in ('Paid', 'Defaulted') and not is_delinquent and term_months > 0"
    )
    for r in running.collect():
        elapsed = 12 * (as_of.year - r["start_date"].year) + as_of.month - r["start_date"].month
        exact = Fraction(r["principal_amount"]) * max(0, r["term_months"] - elapsed) / r["term_months"]
        cents = (exact * 100 + Fraction(1, 2)).__floor__()
        assert r["outstanding_balance"] == (Decimal(cents) / 100).quantize(Decimal("0.01"), ROUND_HALF_UP)
