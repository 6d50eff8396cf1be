"""Validation and scoring on small hand-built frames."""

from decimal import Decimal

from pyspark.sql import functions as F

from ledgerlake.operators import quality


def _issues(rows):
    return {(r.column_name, r.rule): r.issue_count for r in rows}


def test_missing_columns_make_one_schema_issue(spark):
    txns = spark.createDataFrame([(1,), (2,), (3,)], "transaction_id string")
    accounts = spark.createDataFrame([(1,)], "account_id bigint")
    got = quality.validate_transactions(txns, accounts).collect()
    schema = [r for r in got if r.rule == "schema"]
    assert len(schema) == 1 and schema[0].issue_count == 4
    assert schema[0].column_name == "account_id,amount,transaction_type,transaction_date"


def test_null_duplicate_range_and_orphan_counts(spark):
    rows = [("a", 1, 10.0), ("a", 1, 20.0), (None, 2, -10.0), ("c", None, 1000.0), ("d", 99, None)]
    txns = spark.createDataFrame(rows, "transaction_id string, account_id bigint, amount double").withColumn(
        "transaction_type", F.lit("Deposit")).withColumn("transaction_date", F.current_timestamp())
    accounts = spark.createDataFrame([(1,), (2,)], "account_id bigint")
    got = _issues(quality.validate_transactions(txns, accounts).collect())
    assert got[("transaction_id", "not_null")] == 1
    assert got[("account_id", "not_null")] == 1
    assert got[("amount", "not_null")] == 1
    # 5 rows, distinct non-null ids a, c, d = 3, null counts as one value.
    assert got[("transaction_id", "unique")] == 1
    assert got[("amount", "range")] == 1
    # account 99 and the null account are orphans.
    assert got[("account_id", "fk")] == 2


def test_clean_table_scores_100_and_nulls_cap_at_80(spark):
    accounts = spark.createDataFrame([(1,)], "account_id bigint")
    cols = ("transaction_id", "account_id", "amount")
    clean = spark.createDataFrame([(str(i), 1, 10.0 * i) for i in range(1, 5)], "transaction_id string, account_id bigint, amount double")
    s = quality.quality_score(clean, accounts, columns=cols).first()
    assert (s.completeness, s.uniqueness, s.validity, s.integrity, s.score) == (100.0, 100.0, 100.0, 100.0, 100.0)
    dirty = spark.createDataFrame([("1", 1, 10.0), ("2", None, 20.0), ("3", 1, None)],
                                  "transaction_id string, account_id bigint, amount double")
    s = quality.quality_score(dirty, accounts, columns=cols).first()
    assert s.completeness == 77.78 and s.score == 80.0 and not s.passed


def test_quarantine_rules_in_order_and_nulls_pass(spark):
    txns = spark.createDataFrame(
        [("x", 1, "deposit", Decimal("-1"), 1), ("y", 2, None, None, None), ("z", 3, "Transfer", Decimal("5"), 4)],
        "transaction_id string, account_id bigint, transaction_type string, amount decimal(18,2), related_account_id bigint",
    )
    got = {r.transaction_id: r.failed_rules for r in quality.quarantine_transactions(txns).collect()}
    assert got == {"x": ["bad_type", "non_positive_amount", "self_transfer"], "y": [], "z": []}


def test_customer_email_rules(spark):
    rows = [(1, "a@b.co", None), (2, "A@B.co ", None), (3, "bad", None), (4, "x@y", None), (5, None, None)]
    cust = spark.createDataFrame(rows, "customer_id bigint, email string, date_of_birth date")
    got = {r.customer_id: r.failed_rules for r in quality.quarantine_customers(cust).collect()}
    assert got[1] == ["duplicate_email"] and got[2] == ["duplicate_email"]
    assert got[3] == ["bad_email"] and got[4] == ["bad_email"] and got[5] == []
