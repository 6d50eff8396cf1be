"""Each job with a SQL statement of what it returns is compared with DuckDB."""

import pytest

from compare import diff, duck
from ledgerlake.plans import jobs
from ledgerlake.plans.sql import load_sql_checks

CHECKS = load_sql_checks()


@pytest.mark.parametrize("name", sorted(CHECKS))
def test_job_matches_sql(spark, sf0001, name):
    got = getattr(jobs, name)(spark, sf0001).collect()
    want = duck(sf0001).execute(CHECKS[name]).fetchall()
    assert not diff(got, want), "\n".join(diff(got, want))


ODD_ROWS = [
    "executive_kpi", "fraud_risk_score", "velocity_alerts", "rfm_ntile", "churn_risk", "quarantine_customers",
    "foreign_key_orphans", "transaction_quality_score", "daily_balance_snapshot", "warehouse_incremental_refresh",
    "dimension_mix", "value_deciles", "rfm_quantile", "branch_efficiency", "churn_features",
]
