"""Plans that stay within bounds as the bank grows: what is broadcast, and how rows are dealt to tasks."""

import datetime as dt
from itertools import product

from ledgerlake.operators import slices
from ledgerlake.operators.transactions import valid_accounts
from ledgerlake.plans import jobs, refresh


def test_many_customers_are_not_broadcast(spark, tmp_path, capsys):
    ids = spark.range(400_000)
    ids.selectExpr("id customer_id").write.parquet(str(tmp_path / "customers.parquet"))
    ids.selectExpr("id account_id", "id customer_id", "id % 9 branch_id", "'Savings' account_type", "'Active' status").write.parquet(
        str(tmp_path / "accounts.parquet")
    )
    jobs._tables(spark, str(tmp_path))
    accounts, customers = (spark.read.parquet(str(tmp_path / f"{n}.parquet")) for n in ("accounts", "customers"))
    valid_accounts(accounts, customers, spark.range(9).selectExpr("id branch_id")).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin [customer_id" in plan and "BroadcastHashJoin [customer_id" not in plan


def test_cube_deals_customers_to_more_tasks_as_they_grow(spark, monkeypatch, capsys):
    monkeypatch.setattr(slices, "CUBE_CUSTOMERS", 2)
    states = {1: "NY", 2: None, 3: "NY", 4: "CA", 5: None}
    kinds = [("Savings", "Deposit"), (None, "Deposit"), ("Savings", None)]
    rows = [(c, dt.datetime(2026, m, 3), *kinds[(c + m) % 3], 10 * c + m) for c in states for m in (1, 2, 2)]
    ct = spark.createDataFrame(rows, "customer_id long, transaction_date timestamp, account_type string, transaction_type string, amount long")
    cube = slices.drilldown_cube(ct.withColumn("amount", ct.amount.cast("decimal(18,2)")), spark.createDataFrame(list(states.items()), "customer_id long, state string"))
    expected = {}
    for c, day, account, kind, amount in rows:
        values = dict(zip(slices.CUBE_DIMENSIONS, (day.date().replace(day=1), states[c], account, kind)))
        for chosen in product((False, True), repeat=4):
            names = [d for d, wanted in zip(values, chosen) if wanted]
            cell = expected.setdefault((",".join(names), *[values[d] if d in names else None for d in values]), [0, 0, set()])
            cell[0] += amount
            cell[1] += 1
            cell[2].add(c)
    assert {tuple(r[:5]): (r[5], r[6], r[7]) for r in cube.collect()} == {k: (v, n, len(who)) for k, (v, n, who) in expected.items()}
    cube.explain()
    assert "hashpartitioning(customer_id" in (plan := capsys.readouterr().out) and ", 3), REPARTITION_BY_NUM" in plan


def test_refresh_does_not_broadcast_accounts_and_customers(spark, tmp_path, capsys):
    home = refresh.LastingWarehouse(spark, str(tmp_path))
    for name in refresh.REFERENCES:
        spark.createDataFrame([], refresh.SOURCE_SCHEMAS[name]).write.parquet(f"{tmp_path}/silver/{name}/attempt=a")
    run = refresh._Run(home, "run", [], {})
    refresh._placed(spark.range(5).withColumnRenamed("id", "account_id"), *map(run.reference, refresh.REFERENCES)).explain()
    plan = capsys.readouterr().out
    assert plan.count("SortMergeJoin") == 3 and plan.count("BroadcastHashJoin") == plan.count("BroadcastHashJoin [branch_id") == 1
