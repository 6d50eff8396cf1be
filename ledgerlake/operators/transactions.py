"""Clean transactions: the silver rows that the warehouse and every report use.

A clean transaction is an ``account_txns`` row with a date, an amount and an
account, kept once per ``transaction_id`` (earliest date, then smallest
amount, account, type, description and related account), whose account
exists and whose account's customer and branch exist. The account gives the
transaction its customer and branch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TXN_COLUMNS = (
    "transaction_id",
    "account_id",
    "transaction_type",
    "amount",
    "transaction_date",
    "description",
    "related_account_id",
)

# Tie-break order when one transaction id appears on several rows.
DEDUPE_ORDER = (
    "transaction_date",
    "amount",
    "account_id",
    "transaction_type",
    "description",
    "related_account_id",
)


def drop_incomplete(txns: DataFrame, required=("transaction_date", "amount", "account_id")) -> DataFrame:
    """Drop rows missing any of the required columns."""
    cond = None
    for c in required:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return txns.where(cond)


def dedupe_first(df: DataFrame, key: str = "transaction_id", order=DEDUPE_ORDER) -> DataFrame:
    """Keep one row per ``key``: the smallest by ``order``, nulls first.

    Written as an aggregate of ``min(struct(order...))`` rather than a
    window, so repeated copies of one id collapse in the map-side partial
    aggregation and a key with very many copies never fills one task.
    """
    rest = [c for c in df.columns if c != key and c not in order]
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest])
    return (
        df.groupBy(key)
        .agg(F.min(packed).alias("_first"))
        .select(key, *[F.col(f"_first.{c}").alias(c) for c in (*order, *rest)])
        .select(*df.columns)
    )


def silver_rows(txns: DataFrame) -> DataFrame:
    """Complete transactions, one row per id, source columns unchanged."""
    return dedupe_first(drop_incomplete(txns.select(*TXN_COLUMNS)))


def valid_accounts(accounts: DataFrame, customers: DataFrame, branches: DataFrame) -> DataFrame:
    """Accounts whose customer and branch exist, with the attributes facts need.

    Branches are a reference table of bounded size and are broadcast;
    customers grow with the data, so the join strategy is left to adaptive
    execution, which broadcasts only after measuring the side.
    """
    acc = accounts.select(
        "account_id",
        "customer_id",
        "branch_id",
        "account_type",
        F.col("status").alias("account_status"),
    )
    acc = acc.join(customers.select("customer_id"), "customer_id", "left_semi")
    acc = acc.join(F.broadcast(branches.select("branch_id")), "branch_id", "left_semi")
    return acc


def clean_transactions(
    txns: DataFrame, accounts: DataFrame, customers: DataFrame, branches: DataFrame
) -> DataFrame:
    """Clean transactions with ``customer_id``, ``branch_id``, ``account_type``
    and ``account_status`` from the account.

    The free-text description is left out: no analytic uses it, and keeping
    it out of the dedupe lets the scan skip the widest column.
    """
    cols = [c for c in TXN_COLUMNS if c != "description"]
    order = [c for c in DEDUPE_ORDER if c != "description"]
    rows = dedupe_first(drop_incomplete(txns.select(*cols)), order=order)
    return rows.join(valid_accounts(accounts, customers, branches), "account_id")


def clean_from(tables) -> DataFrame:
    """Clean transactions from a :class:`BankTables`."""
    return clean_transactions(tables.account_txns, tables.accounts, tables.customers, tables.branches)
