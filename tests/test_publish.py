"""Writes of the jobs: reruns add nothing, snapshots never overwrite input."""

from ledgerlake.operators import warehouse
from ledgerlake.plans import medallion
from ledgerlake.sources.tables import BankTables


def test_silver_gate_writes_issues_and_score(spark, sf0001):
    t = BankTables(spark, sf0001)
    root = medallion.scratch_dir(spark, "test-silver")
    rows, issues, score, written = medallion.silver_transactions(t.account_txns, t.accounts, root + "/transactions")
    value = score.first()["score"]
    assert written == (value >= 95)
    assert spark.read.parquet(root + "/transactions_issues").count() == issues.count()


def test_run_audit_records_a_failing_step_under_its_own_name(spark):
    audit = medallion.RunAudit(spark, "run-test")
    try:
        with audit.step("gold:broken") as info:
            info["rows"] = 3
            raise RuntimeError("disk full")
    except RuntimeError:
        pass
    with audit.step("gold:ok") as info:
        info["rows"] = 5
    rows = {r.step: (r.status, r.rows_written, r.error) for r in audit.frame().collect()}
    assert rows["gold:broken"] == ("FAILED", 3, "RuntimeError: disk full")
    assert rows["gold:ok"] == ("SUCCESS", 5, None)
