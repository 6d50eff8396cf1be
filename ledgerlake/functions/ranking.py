"""Global ranks, tiles and exact quantiles without a single-partition window.

``row_number().over(Window.orderBy(...))`` with no partition moves every row
into one task. For tables that grow with the data (customers, transactions)
these helpers range-partition on the sort key, number rows within each range
partition, and add the row counts of earlier partitions, which are a table of
one row per partition and so safe to broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.expressions import attach_scalars

from ledgerlake.session import checkpoint_root


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def global_row_number(
    df: DataFrame,
    order: Sequence[Column],
    name: str = "row_index",
    group: Sequence[str] = (),
    partitions: int | None = None,
    count: str | None = None,
) -> DataFrame:
    """Add a 1-based row number in ``order``, restarting per ``group``.

    With ``count``, each row stands for that many equal ones and gets the number of the last.

    ``order`` must end in a unique key so the numbering is repeatable. The
    ranged and numbered frame is checkpointed to the shared checkpoint folder
    so that both the offset count and the final numbering see the same
    partition assignment.
    """
    checkpoint_root(df.sparkSession)
    group_cols = [F.col(g) for g in group]
    sort_cols = group_cols + list(order)
    n = _partitions(df, partitions)
    ranged = df.repartitionByRange(n, *sort_cols).withColumn("_rk_pid", F.spark_partition_id())
    number = F.sum(count) if count else F.row_number()
    local = ranged.withColumn(
        "_rk_local",
        number.over(Window.partitionBy("_rk_pid", *group).orderBy(*sort_cols)),
    ).checkpoint(eager=True)
    counts = local.groupBy("_rk_pid", *group).agg((F.sum(count) if count else F.count(F.lit(1))).alias("_rk_n"))
    before = Window.partitionBy(*group).orderBy("_rk_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_rk_pid", *group, F.coalesce(F.sum("_rk_n").over(before), F.lit(0)).alias("_rk_offset")
    )
    # One row per (partition, group) present: bounded by partitions x groups.
    joined = local.join(F.broadcast(offsets), ["_rk_pid", *group])
    return joined.withColumn(name, (F.col("_rk_offset") + F.col("_rk_local")).cast("long")).drop(
        "_rk_pid", "_rk_local", "_rk_offset"
    )


def tile_of(index: Column, total: Column, k: int) -> Column:
    """Tile (1..k) of 1-based ``index`` among ``total`` rows, as SQL NTILE:
    the first ``total mod k`` tiles hold one row more."""
    q = F.floor(total / k)
    r = total - q * k
    big = r * (q + 1)
    return (
        F.when(index <= big, F.floor((index - 1) / (q + 1)) + 1)
        .otherwise(r + F.floor((index - big - 1) / q) + 1)
        .cast("int")
    )


def ntile(
    df: DataFrame,
    order: Sequence[Column],
    k: int,
    name: str,
    partitions: int | None = None,
) -> DataFrame:
    """NTILE(k) over the whole frame in ``order``, computed in parallel."""
    numbered = global_row_number(df, order, "_nt_idx", partitions=partitions)
    total = numbered.agg(F.count(F.lit(1)).alias("_nt_total"))
    return (
        attach_scalars(numbered, total)
        .withColumn(name, tile_of(F.col("_nt_idx"), F.col("_nt_total"), k))
        .drop("_nt_idx", "_nt_total")
    )


def exact_quantiles(
    df: DataFrame,
    value: str,
    probabilities: Sequence[float],
    tie_break: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Linear-interpolation quantiles (position p x (n - 1) from 0), exactly.

    Returns one row per probability: ``p``, ``k`` (its 1-based index in
    ``probabilities``) and ``q``. Only the two order statistics around each
    position are read back, so no task ever holds all values.
    """
    spark = df.sparkSession
    vals = df.select(F.col(value).cast("double").alias("_q_v"), *([tie_break] if tie_break else []))
    vals = vals.where(F.col("_q_v").isNotNull())
    order = [F.col("_q_v").asc()] + ([F.col(tie_break).asc()] if tie_break else [])
    numbered = global_row_number(vals, order, "_q_i", partitions=partitions)
    total = numbered.agg(F.count(F.lit(1)).alias("_q_n"))
    probs = spark.createDataFrame([(i + 1, float(p)) for i, p in enumerate(probabilities)], "k int, p double")
    pos = attach_scalars(probs, total).select(
        "k", "p", "_q_n", (F.col("p") * (F.col("_q_n") - 1)).alias("_q_pos")
    ).select(
        "k",
        "p",
        "_q_pos",
        (F.floor("_q_pos") + 1).cast("long").alias("_q_lo"),
        (F.ceil("_q_pos") + 1).cast("long").alias("_q_hi"),
    )
    # Probabilities are few: broadcast them and keep only the needed rows.
    wanted = pos.select("_q_lo").union(pos.select("_q_hi")).distinct().withColumnRenamed("_q_lo", "_q_i")
    stats = numbered.join(F.broadcast(wanted), "_q_i").select("_q_i", "_q_v")
    lo = stats.withColumnRenamed("_q_i", "_q_lo").withColumnRenamed("_q_v", "_q_vlo")
    hi = stats.withColumnRenamed("_q_i", "_q_hi").withColumnRenamed("_q_v", "_q_vhi")
    out = pos.join(lo, "_q_lo").join(hi, "_q_hi")
    frac = F.col("_q_pos") - F.floor("_q_pos")
    return out.select(
        "k", "p", (F.col("_q_vlo") + frac * (F.col("_q_vhi") - F.col("_q_vlo"))).alias("q")
    )


def exact_median(df: DataFrame, value: str, tie_break: str | None = None) -> DataFrame:
    """One-row frame with the exact median of ``value`` (mean of the two
    middle values for an even count)."""
    q = exact_quantiles(df, value, [0.5], tie_break)
    return q.select(F.col("q").alias("median"))


def average_rank_pct(value: str, over: Sequence[str] = ()) -> Column:
    """pandas ``rank(pct=True)``: (rank + (ties - 1) / 2) / n, ascending.

    Uses plain windows; meant for bounded sets such as branches or states.
    """
    w_order = Window.partitionBy(*over).orderBy(F.col(value).asc_nulls_first())
    w_ties = Window.partitionBy(*over, value)
    w_all = Window.partitionBy(*over)
    rank = F.rank().over(w_order)
    ties = F.count(F.lit(1)).over(w_ties)
    n = F.count(F.lit(1)).over(w_all)
    return (rank + (ties - 1) / 2.0) / n
