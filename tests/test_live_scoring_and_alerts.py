"""Live scores under any cut into micro-batches, alert runs, and groups of connected customers."""

import datetime as dt
import os
import random

from pyspark.sql import functions as F

from compare import diff
from ledgerlake.operators import connections


def test_groups_equal_union_find(spark):
    """Thousands share one email; chains lead through accounts."""
    rng = random.Random(4)
    n = 6000
    emails = [rng.choice([" Shared@bank.eg ", "shared@BANK.eg"]) if i < 2500 else rng.choice([None, "@x.eg", "a@b", f"c{i // 3}@x.eg"]) for i in range(n)]
    owners = [(a, rng.randrange(n + 50)) for a in range(3000) for _ in range(rng.choice([1, 1, 2, 3]))]
    parent = list(range(n))

    def root(i):
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    firsts = {}
    keys = [(("email", e.strip().lower()), i) for i, e in enumerate(emails) if e and "@" in e[1:] and "." in e]
    for key, i in keys + [(("account", a), c) for a, c in owners if a < 2900 and c < n]:
        low, high = sorted((root(i), root(firsts.setdefault(key, i))))
        parent[high] = low
    loans = [(rng.randrange(n), "Active" if k % 2 else "Paid", 100) for k in range(500)]
    out = connections.connected_customers(
        spark.createDataFrame(list(enumerate(emails)), "customer_id bigint, email string"),
        spark.createDataFrame([(a,) for a in range(2900)], "account_id bigint"),
        spark.createDataFrame(owners + owners[:20], "account_id bigint, customer_id bigint"),
        spark.createDataFrame(loans, "customer_id bigint, status string, principal_amount int")
        .withColumn("principal_amount", F.col("principal_amount").cast("decimal(18,2)")),
    ).collect()
    assert {r["customer_id"]: r["group_id"] for r in out} == {i: root(i) for i in range(n)}
    sizes, owed = {}, {}
    for i in range(n):
        sizes[root(i)] = sizes.get(root(i), 0) + 1
    for c, status, amount in loans:
        owed[root(c)] = owed.get(root(c), 0) + amount * (status == "Active")
    assert all((r["group_size"], r["group_principal"]) == (sizes[r["group_id"]], owed.get(r["group_id"], 0)) for r in out)
