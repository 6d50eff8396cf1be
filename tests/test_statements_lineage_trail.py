"""Statements, feed lineage, money trails, drift, forecast tests and erasure on small made-up rows."""

import datetime as dt
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlake.operators import drift, forecast, lineage, money_trail, statements
from ledgerlake.operators.transactions import silver_rows, valid_accounts
from ledgerlake.operators.warehouse import fact_transaction
from ledgerlake.plans import erasure, medallion
from ledgerlake.sources.tables import BankTables


def _time(hour: int) -> dt.datetime:
    return dt.datetime(2026, 3, 2, hour)


def test_one_statement_is_read_alone_and_follows_the_one_before(spark, sf0001):
    t = BankTables(spark, sf0001)
    rows = silver_rows(t.account_txns).join(valid_accounts(t.accounts, t.customers, t.branches), "account_id")
    root = medallion.scratch_dir(spark, "test-statements")
    statements.write_statements(statements.statement_lines(rows, t.accounts), root)
    totals = spark.read.parquet(f"{root}/totals").where("account_id = 1000000000").orderBy("statement_month").collect()
    assert len(totals) > 12
    assert all(later.opening_balance == earlier.closing_balance for earlier, later in zip(totals, totals[1:]))
    one = statements.read_statements(spark, root, 1000000000, totals[3].statement_month)
    assert [r.line_no for r in one.orderBy("line_no").collect()] == list(range(1, totals[3].lines + 1))
    plan = one._jdf.queryExecution().toString()
    assert "PartitionFilters: [isnotnull(statement_month" in plan and "EqualTo(account_id,1000000000)" in plan


def test_money_follows_transfers_only_forward_in_time(spark):
    # Transfers made up for the test: the short way to account 4 is later than the long one.
    links = spark.createDataFrame(
        [(1, 2, _time(2), "a"), (2, 3, _time(3), "b"), (3, 4, _time(4), "c"), (1, 4, _time(9), "d"), (4, 5, _time(5), "e"),
         (5, 6, _time(5), "f"), (5, 1, _time(6), "g")],
        "source long, target long, sent_at timestamp, transaction_id string",
    )
    deposits = spark.createDataFrame([(1, _time(1))], "account_id long, transaction_date timestamp")
    reached = {r.account_id: r.reached_at for r in money_trail.first_arrivals(deposits, links).collect()}
    assert reached == {n: _time(n) for n in range(1, 6)}  # 6 was sent money before 5 had any


def test_hops_are_counted_along_a_long_chain(spark):
    steps = spark.createDataFrame([(n, n - 1 if n else None) for n in range(40)], "account_id long, came_from long")
    assert {r.account_id: r.hops for r in money_trail.count_hops(steps).collect()} == {n: n for n in range(40)}


def test_equal_years_do_not_drift_and_moved_ones_do(spark):
    rows = [(f"{year}-{n}", dt.datetime(year, 1 + n % 12, 1), float(n // 12) + (500 if year == 2026 else 0))
            for year in (2024, 2025, 2026) for n in range(1200)]
    found = drift.input_drift(spark.createDataFrame(rows, "transaction_id string, transaction_date timestamp, x double"), ["x"])
    by_year = {}
    for r in found.collect():
        by_year.setdefault(r.month.year, set()).add((round(r.psi, 9) == 0, r.status))
    assert by_year == {2025: {(True, "stable")}, 2026: {(False, "retrain")}}


def test_backtest_equals_fitting_every_month_anew():
    rng = np.random.default_rng(5)
    y = 100 + np.arange(40) + 20 * np.sin(np.arange(40) * np.pi / 6) + rng.normal(0, 5, 40)
    for t, found in zip(range(34, 40), forecast.hw_backtest(y, 6), strict=True):
        (expected,), parameters = forecast.hw_forecast(y[:t], 1)
        assert found == pytest.approx((expected, *parameters))


def test_champion_is_the_method_with_the_smaller_error(spark):
    months = [dt.date(2022 + n // 12, 1 + n % 12, 1) for n in range(48)]
    seasonal = [("seasonal", m, Decimal(1000 + 500 * (m.month % 3)), False) for m in months]
    short = [("short", m, Decimal(10), False) for m in months[:35]]
    series = spark.createDataFrame(seasonal + short, "branch_name string, month_start date, volume decimal(28,2), is_filled boolean")
    rows = forecast.forecast_champion(series).collect()
    assert len(rows) == 24 and {(r.branch_name, r.champion) for r in rows} == {("seasonal", "holt_winters")}
    naive = min((r for r in rows if r.method == "naive"), key=lambda r: r.month_start)
    past = [float(v) for _, _, v, _ in seasonal[:36]]
    assert naive.forecast == pytest.approx(np.mean(past[-12:]) + (np.mean(past[-3:]) - np.mean(past[:3])) / 36)


def test_erased_customers_leave_no_name_in_any_file(spark, sf0001):
    t = BankTables(spark, sf0001)
    root = medallion.scratch_dir(spark, "test-erasure")
    erasure.store({name: t.get(name) for name in erasure.PERSONAL}, root)
    left = t.customer_updates.select("customer_id").distinct().orderBy("customer_id").limit(3).checkpoint()
    assert erasure.erase(spark, root, left, "test", _time(1)) == 3
    assert erasure.erase(spark, root, left, "test", _time(2)) == 0
    for name, columns in erasure.PERSONAL.items():
        for zone in erasure.ZONES:
            now = erasure.stored(spark, root, name, zone)
            assert now.count() == t.get(name).count()
            assert now.join(left, "customer_id").where(F.coalesce(*[F.col(c).cast("string") for c in columns]).isNotNull()).count() == 0
            kept = [df.select(t.get(name).columns).join(left, "customer_id", "left_anti") for df in (now, t.get(name))]
            assert kept[0].exceptAll(kept[1]).count() == 0


def test_yearly_edges_count_equal_values_once(spark):
    values = [0.0] * 75 + [1.0] * 15 + [2.0] * 10
    found = drift.yearly_edges(spark.createDataFrame([("x", 2025, v) for v in values], "feature string, year int, value double"))
    assert [r.edges for r in found.collect()] == [[0.0] * 7 + [1.0] * 2]
