"""Acceptance bounds of the approximate, sampled and model queries."""

from pyspark.sql import functions as F

from ledgerlake.operators import customers, ml, warehouse
from ledgerlake.operators.transactions import clean_from
from ledgerlake.sources.tables import BankTables


def test_approx_distinct_customers_within_bounds(spark, sf001):
    ct = clean_from(BankTables(spark, sf001))
    approx = warehouse.approx_branch_month_customers(ct)
    exact = ct.groupBy("branch_id", (F.year("transaction_date") * 100 + F.month("transaction_date")).alias("year_month")).agg(
        F.count_distinct("customer_id").alias("exact"))
    j = approx.join(exact, ["branch_id", "year_month"]).collect()
    ok = [abs(r.approx_customers - r.exact) <= (1 if r.exact < 20 else 0.05 * r.exact) for r in j]
    assert sum(ok) >= 0.95 * len(j)
    assert all(abs(r.approx_customers - r.exact) <= 0.15 * max(r.exact, 1) + 1 for r in j)


def test_approx_deciles_edges_within_one_percent(spark, sf001):
    ct = clean_from(BankTables(spark, sf001))
    out = customers.approx_value_deciles(ct).orderBy("decile").collect()
    mon = [float(r.m) for r in customers.customer_monetary(ct).select(F.col("monetary").alias("m")).collect()]
    n = len(mon)
    for r in out:
        if r.upper_edge is not None:
            below = sum(1 for v in mon if v <= r.upper_edge)
            assert abs(below - r.decile * n / 10) <= 0.01 * n + 1
    assert sum(r.customers for r in out) == n


def test_stratified_split_keeps_proportions_and_ignores_partitioning(spark, sf0001):
    t = BankTables(spark, sf0001)
    feats = ml.churn_features(clean_from(t), t.customers, t.accounts)
    a = ml.stratified_split(feats).select("customer_id", "label", "is_test")
    b = ml.stratified_split(feats.repartition(7)).select("customer_id", "label", "is_test")
    assert a.exceptAll(b).count() == 0
    for r in a.groupBy("label").agg(F.count(F.lit(1)).alias("n"), F.count_if("is_test").alias("t")).collect():
        assert abs(r.t - 0.25 * r.n) <= 1
    assert a.count() == t.customers.count()
