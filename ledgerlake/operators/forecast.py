"""Monthly revenue series and forecasts.

Series are built with Spark (aggregation, a month spine, forward fill), and
fitted in parallel, one series per group with ``applyInPandas``; a series
holds one row per month, so a group is small however much activity it sums.
Holt-Winters follows Winters (1960): additive trend and season, smoothing
parameters chosen by least squared one-step error on a grid.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.expressions import conform, month_start

SEASON = 12
GRID = np.round(np.arange(0.0, 1.0000001, 0.05), 10)


def monthly_branch_series(ct: DataFrame, branches: DataFrame, min_points: int = 6) -> DataFrame:
    """Monthly volume per branch name, gaps forward-filled, short series dropped."""
    per = ct.groupBy("branch_id", month_start("transaction_date").alias("month_start")).agg(F.sum("amount").alias("v"))
    per = per.join(F.broadcast(branches.select("branch_id", "branch_name")), "branch_id")
    per = per.groupBy("branch_name", "month_start").agg(F.sum("v").alias("v"))
    span = per.groupBy("branch_name").agg(F.min("month_start").alias("lo"), F.max("month_start").alias("hi"))
    spine = span.select("branch_name", F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("month_start"))
    s = spine.join(per, ["branch_name", "month_start"], "left")
    w = Window.partitionBy("branch_name").orderBy("month_start")
    s = s.withColumn("is_filled", F.col("v").isNull()).withColumn(
        "volume", F.last("v", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))
    )
    s = s.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy("branch_name"))).where(F.col("_n") >= min_points)
    return conform(s, "branch_name string, month_start date, volume decimal(28,2), is_filled boolean")


def naive_forecast(series: DataFrame, horizon: int = 12) -> DataFrame:
    """base = mean of the last min(12, n) points; trend = (mean of last 3 -
    mean of first 3) / n; step h = base + h x trend."""
    w = Window.partitionBy("branch_name")
    s = series.withColumn("_i", F.row_number().over(w.orderBy("month_start"))).withColumn(
        "_n", F.count(F.lit(1)).over(w)
    )
    v = F.col("volume").cast("double")
    agg = s.groupBy("branch_name").agg(
        F.max("_n").alias("n"),
        F.max("month_start").alias("last"),
        F.avg(F.when(F.col("_i") > F.col("_n") - F.least(F.lit(12), F.col("_n")), v)).alias("base"),
        F.avg(F.when(F.col("_i") > F.col("_n") - 3, v)).alias("last3"),
        F.avg(F.when(F.col("_i") <= 3, v)).alias("first3"),
    )
    out = agg.select(
        "branch_name", "n", "last", "base", ((F.col("last3") - F.col("first3")) / F.col("n")).alias("trend"),
        F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"),
    ).select(
        "branch_name",
        "step",
        F.add_months("last", F.col("step")).alias("month_start"),
        (F.col("base") + F.col("step") * F.col("trend")).alias("forecast"),
    )
    return conform(out, "branch_name string, step int, month_start date, forecast double")


def hw_states(y: np.ndarray, a: np.ndarray, b: np.ndarray, g: np.ndarray):
    """Additive Holt-Winters run for parameter vectors (vectorised over candidates).

    Yields (sse, level, trend, season) as they stand before each point after the
    first season, and after the last one; sse sums the squared one-step errors so far.
    """
    m = SEASON
    k = len(a)
    level = np.full(k, y[:m].mean())
    trend = np.full(k, (y[m:2 * m].mean() - y[:m].mean()) / m)
    season = np.tile(y[:m] - y[:m].mean(), (k, 1))  # season[:, i] is s for month index i mod 12
    sse = np.zeros(k)
    for t in range(m, len(y)):
        yield sse, level, trend, season
        s_prev = season[:, t % m].copy()
        err = y[t] - (level + trend + s_prev)
        sse = sse + err * err
        new_level = a * (y[t] - s_prev) + (1 - a) * (level + trend)
        trend = b * (new_level - level) + (1 - b) * trend
        season[:, t % m] = g * (y[t] - new_level) + (1 - g) * s_prev
        level = new_level
    yield sse, level, trend, season


def hw_sse(y: np.ndarray, a: np.ndarray, b: np.ndarray, g: np.ndarray):
    """Squared one-step errors over the whole series, and (level, trend, season) at its end."""
    *_, last = hw_states(y, a, b, g)
    return last


def fit_holt_winters(y: np.ndarray):
    """Grid search of (alpha, beta, gamma) on a 0.05 grid."""
    a, b, g = (p.ravel() for p in np.meshgrid(GRID, GRID, GRID, indexing="ij"))
    sse, level, trend, season = hw_sse(y, a, b, g)
    i = int(np.nanargmin(sse))
    return float(a[i]), float(b[i]), float(g[i]), float(level[i]), float(trend[i]), season[i]


def hw_forecast(y: np.ndarray, horizon: int):
    a, b, g, level, trend, season = fit_holt_winters(y)
    n = len(y)
    out = [level + h * trend + season[(n + h - 1) % SEASON] for h in range(1, horizon + 1)]
    return out, (a, b, g)


def holt_fit_trend(y: np.ndarray):
    """Additive trend only (l0 = y1, b0 = y2 - y1), grid-fitted alpha and beta."""
    a, b = (p.ravel() for p in np.meshgrid(GRID, GRID, indexing="ij"))
    level = np.full(len(a), y[0])
    trend = np.full(len(a), y[1] - y[0])
    sse = np.zeros(len(a))
    for t in range(1, len(y)):
        err = y[t] - (level + trend)
        sse += err * err
        new_level = a * y[t] + (1 - a) * (level + trend)
        trend = b * (new_level - level) + (1 - b) * trend
        level = new_level
    i = int(np.nanargmin(sse))
    return float(a[i]), float(b[i]), float(level[i]), float(trend[i])


def holt_winters_forecast(series: DataFrame, horizon: int = 12, min_seasonal: int = 2 * SEASON) -> DataFrame:
    """Holt-Winters per branch name from 24 points; the naive forecast otherwise."""
    counts = series.groupBy("branch_name").agg(F.count(F.lit(1)).alias("_n"))
    long = series.join(counts.where(F.col("_n") >= min_seasonal).select("branch_name"), "branch_name", "left_semi")
    short = series.join(counts.where(F.col("_n") < min_seasonal).select("branch_name"), "branch_name", "left_semi")
    schema = "branch_name string, step int, month_start date, forecast double, method string, alpha double, beta double, gamma double"

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("month_start")
        y = pdf["volume"].astype(float).to_numpy()
        fc, (a, b, g) = hw_forecast(y, horizon)
        last = pd.Timestamp(pdf["month_start"].iloc[-1])
        months = [(last + pd.DateOffset(months=h)).date() for h in range(1, horizon + 1)]
        return pd.DataFrame({
            "branch_name": pdf["branch_name"].iloc[0], "step": list(range(1, horizon + 1)), "month_start": months,
            "forecast": fc, "method": "holt_winters", "alpha": a, "beta": b, "gamma": g,
        })

    hw = long.select("branch_name", "month_start", F.col("volume").cast("double").alias("volume")).groupBy(
        "branch_name"
    ).applyInPandas(fit, schema)
    naive = naive_forecast(short, horizon).select(
        "*", F.lit("naive").alias("method"), *[F.lit(None).cast("double").alias(p) for p in ("alpha", "beta", "gamma")]
    )
    return conform(hw.unionByName(naive), schema)


def hw_backtest(y: np.ndarray, tests: int) -> list[tuple[float, float, float, float]]:
    """One-step forecast of each of the last ``tests`` points with its (alpha, beta,
    gamma), chosen anew from the points before it. One run over the series serves
    all of them, as the errors up to a point do not depend on later ones."""
    a, b, g = (p.ravel() for p in np.meshgrid(GRID, GRID, GRID, indexing="ij"))
    out = []
    for t, (sse, level, trend, season) in enumerate(hw_states(y, a, b, g), start=SEASON):
        if len(y) - tests <= t < len(y):
            i = int(np.nanargmin(sse))
            out.append((float(level[i] + trend[i] + season[i, t % SEASON]), float(a[i]), float(b[i]), float(g[i])))
    return out


def forecast_champion(series: DataFrame, tests: int = 12) -> DataFrame:
    """Both forecasts of each of the last ``tests`` months, one month ahead, and the
    method that was closer on average.

    Takes series of at least two seasons before their test months, so that the
    seasonal method can always be fitted.
    """
    name = Window.partitionBy("branch_name")
    order = name.orderBy("month_start")
    s = series.select("branch_name", "month_start", F.col("volume").cast("double").alias("actual")).withColumns(
        {"at": F.row_number().over(order), "months": F.count(F.lit(1)).over(name)}
    ).where(F.col("months") >= 2 * SEASON + tests)
    recent, last3 = (F.avg("actual").over(order.rowsBetween(-n, -1)) for n in (12, 3))
    first3 = F.avg(F.when(F.col("at") <= 3, F.col("actual"))).over(name)
    no_fit = [F.lit(None).cast("double").alias(p) for p in ("alpha", "beta", "gamma")]
    naive = s.withColumn("forecast", recent + (last3 - first3) / (F.col("at") - 1)).where(F.col("at") > F.col("months") - tests)
    naive = naive.select("branch_name", "month_start", F.lit("naive").alias("method"), "forecast", "actual", *no_fit)

    columns = naive.columns

    def test_months(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("month_start")
        found = pd.DataFrame(hw_backtest(pdf["actual"].to_numpy(), tests), columns=["forecast", "alpha", "beta", "gamma"])
        kept = pdf.tail(tests).reset_index(drop=True)[["branch_name", "month_start", "actual"]]
        return pd.concat([kept, found], axis=1).assign(method="holt_winters")[columns]

    both = naive.unionByName(s.select("branch_name", "month_start", "actual").groupBy("branch_name").applyInPandas(test_months, naive.schema))
    error = F.abs(F.col("forecast") - F.col("actual"))
    misses = {m: F.avg(F.when(F.col("method") == m, error)).over(name) for m in ("naive", "holt_winters")}
    out = both.withColumn("champion", F.when(misses["holt_winters"] < misses["naive"], "holt_winters").otherwise("naive"))
    return conform(
        out,
        "branch_name string, month_start date, method string, forecast double, actual double, alpha double, beta double, "
        "gamma double, champion string",
    )


def total_volume_forecast(ct: DataFrame, horizon: int = 12) -> DataFrame:
    """Total monthly volume history stacked with a forecast: Holt-Winters from
    24 months, trend only from 3, nothing below 3; flat mean of the last 6 on failure."""
    hist = ct.groupBy(month_start("transaction_date").alias("month_start")).agg(
        F.sum("amount").cast("double").alias("volume")
    )
    schema = "month_start date, volume double, row_type string, alpha double, beta double, gamma double"

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("month_start")
        y = pdf["volume"].to_numpy(dtype=float)
        out = pd.DataFrame({"month_start": pdf["month_start"], "volume": y, "row_type": "history",
                            "alpha": np.nan, "beta": np.nan, "gamma": np.nan})
        n = len(y)
        if n < 3:
            return out
        last = pd.Timestamp(pdf["month_start"].iloc[-1])
        months = [(last + pd.DateOffset(months=h)).date() for h in range(1, horizon + 1)]
        a = b = g = np.nan
        try:
            if n >= 2 * SEASON:
                fc, (a, b, g) = hw_forecast(y, horizon)
            else:
                a, b, level, trend = holt_fit_trend(y)
                fc = [level + h * trend for h in range(1, horizon + 1)]
            if not np.all(np.isfinite(fc)):
                raise ValueError("non-finite forecast")
        except Exception:
            fc = [float(np.mean(y[-6:]))] * horizon
            a = b = g = np.nan
        f = pd.DataFrame({"month_start": months, "volume": fc, "row_type": "forecast", "alpha": a, "beta": b, "gamma": g})
        return pd.concat([out, f], ignore_index=True)

    # One row per month: the whole history is one small group.
    out = hist.withColumn("_k", F.lit(0)).groupBy("_k").applyInPandas(
        lambda pdf: fit(pdf.drop(columns=["_k"])), schema
    )
    return conform(out, schema)
