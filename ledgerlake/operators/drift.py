"""Drift of a model's inputs: each month's distributions against the year before."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.expressions import conform, month_start
from ledgerlake.functions.ranking import global_row_number

BINS = 10
LEAST_SHARE = 0.0001  # an empty bin would make the index infinite
WATCH, RETRAIN = 0.1, 0.25


def yearly_edges(values: DataFrame) -> DataFrame:
    """The nine values that cut each feature's year into ten parts of about equal size.

    Edge k is the smallest value with at least k tenths of the rows at or below it.
    Equal values are counted first, then the distinct ones are numbered in parallel.
    """
    group = ["feature", "year"]
    distinct = values.groupBy(*group, "value").agg(F.count(F.lit(1)).alias("n"))
    numbered = global_row_number(distinct, [F.col("value").asc()], "last", group=group, count="n")
    rows = values.groupBy(*group).agg(F.count(F.lit(1)).alias("rows"))
    tenths = F.explode(F.transform(F.sequence(F.lit(1), F.lit(BINS - 1)), lambda k: F.ceil(k * F.col("rows") / BINS)))
    # Nine rows for each feature and year.
    wanted = F.broadcast(rows.select(*group, tenths.alias("at")))
    found = numbered.join(wanted, group).where((F.col("at") <= F.col("last")) & (F.col("at") > F.col("last") - F.col("n")))
    return found.groupBy(*group).agg(F.sort_array(F.collect_list("value")).alias("edges"))


def input_drift(rows: DataFrame, features: Sequence[str], date: str = "transaction_date") -> DataFrame:
    """Population stability index of every feature and month against the calendar year before.

    Months without a year before them are left out. ``status`` says whether the
    model can stay as it is, needs watching, or should be trained again.
    """
    stored = rows.select(month_start(date).alias("month"), *[F.round(F.col(f).cast("double"), 6).alias(f) for f in features]).checkpoint()
    values = stored.unpivot(["month"], list(features), "feature", "value").withColumn("year", F.year("month"))
    edges = yearly_edges(values).checkpoint()
    before = edges.select("feature", (F.col("year") + 1).alias("year"), F.col("edges").alias("edges_before"))
    binned = values.join(F.broadcast(edges), ["feature", "year"]).join(F.broadcast(before), ["feature", "year"], "left")
    bins = {name: F.size(F.filter(name, lambda e: e < F.col("value"))) for name in ("edges", "edges_before")}
    counts = binned.groupBy("feature", "year", "month", bins["edges"].alias("own_bin"),
                            F.when(F.col("edges_before").isNotNull(), bins["edges_before"]).alias("bin")).agg(F.count(F.lit(1)).alias("n")).checkpoint()

    def shares(of: str, name: str) -> list:
        total = F.sum("n")
        return [F.greatest(F.coalesce(F.sum(F.when(F.col(of) == b, F.col("n"))), F.lit(0)) / total, F.lit(LEAST_SHARE)).alias(f"{name}{b}") for b in range(BINS)]

    reference = counts.groupBy("feature", (F.col("year") + 1).alias("year")).agg(*shares("own_bin", "p"))
    months = counts.where("bin is not null").groupBy("feature", "year", "month").agg(F.sum("n").alias("row_count"), *shares("bin", "q"))
    p, q = ([F.col(f"{name}{b}") for b in range(BINS)] for name in "pq")
    psi = sum(((q[b] - p[b]) * F.log(q[b] / p[b]) for b in range(BINS)), F.lit(0.0))
    out = months.join(reference, ["feature", "year"]).withColumn("psi", psi)
    out = out.withColumn("status", F.when(F.col("psi") < WATCH, "stable").when(F.col("psi") < RETRAIN, "watch").otherwise("retrain"))
    return conform(out, "month date, feature string, row_count bigint, psi double, status string")
