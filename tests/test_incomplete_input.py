"""Jobs over tables that lack rows or a column, and runs that fail half-way."""

import pytest

from ledgerlake.plans import jobs, medallion
from ledgerlake.sources.tables import BankTables, table_path


def test_star_schema_without_transactions(spark, sf0001, tmp_path):
    t = BankTables(spark, sf0001)
    none = t.account_txns.where("false")
    fact = medallion.gold_star_build(spark, none, t.accounts, t.customers, t.branches, str(tmp_path / "gold"))
    assert fact.count() == 0
    assert spark.read.parquet(str(tmp_path / "gold" / "dim_customer")).count() == t.customers.count()


def test_a_missing_column_is_a_schema_issue(spark, sf0001, tmp_path):
    t = BankTables(spark, sf0001)
    t.account_txns.drop("transaction_type").write.parquet(table_path(str(tmp_path), "account_txns"))
    t.accounts.write.parquet(table_path(str(tmp_path), "accounts"))
    issues = jobs.transaction_validation_issues(spark, str(tmp_path)).collect()
    assert [tuple(r)[:3] for r in issues if "schema" in tuple(r)] == [("transaction_type", "schema", "critical")]


def test_a_failed_run_leaves_its_audit_rows(spark, sf0001, tmp_path, monkeypatch):
    monkeypatch.setattr(medallion, "scratch_dir", lambda spark, name: str(tmp_path / name))
    monkeypatch.setattr(medallion.warehouse, "dim_branch", lambda df: df.selectExpr("raise_error('disk full') x"))
    with pytest.raises(Exception, match="disk full"):
        jobs.run_audit_log(spark, sf0001)
    rows = spark.read.parquet(str(tmp_path / "run" / "audit")).collect()
    failed = [r for r in rows if r["step"] == "gold:dim_branch"]
    assert len(failed) == 1 and failed[0]["status"] == "FAILED" and "disk full" in failed[0]["error"]
    assert any(r["step"] == "gold:fact_transaction" and r["status"] == "SUCCESS" for r in rows)


def test_jobs_without_transactions(spark, sf0001, tmp_path):
    t = BankTables(spark, sf0001)
    for name in ("accounts", "customers", "branches", "txn_feed"):
        t.get(name).write.parquet(table_path(str(tmp_path), name))
    t.account_txns.limit(0).write.parquet(table_path(str(tmp_path), "account_txns"))
    assert tuple(jobs.quality_summary(spark, str(tmp_path)).first()) == (0.0, 0.0, 0.0, 0.0)
    assert jobs.enriched_transactions(spark, str(tmp_path)).count() == 0
    assert jobs.warehouse_incremental_refresh(spark, str(tmp_path)).count() > 0
