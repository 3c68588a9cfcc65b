"""Learning the canal model from history: lead time, transfer curve, fit.

Pairs are canal observations at instant t with the resampled upstream flow at
t - lag.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeflow.functions.curve import apply_curve
from gaugeflow.functions.stats import pearson

# Bin edges (m3/s of upstream flow) for fitting transfer-curve knots; the last
# bin is open above 130 and flows below 0 join the first bin.
CURVE_EDGES = [0, 2, 4, 6, 8, 10, 12, 14.5, 18, 22.5, 35, 65, 130]

HOUR = 3_600_000_000  # microseconds


def lagged_pairs(obs: DataFrame, upstream_grid: DataFrame, lags_h) -> DataFrame:
    """(canal, lag_h, ts, x, q): canal flow q at ts with upstream grid value x
    at ts - lag; pairs without x are dropped.

    ``obs`` is (canal, ts, q); ``upstream_grid`` is (canal, ts, value) on the
    regular grid of the canal's upstream gauge. Both meet in stretches of time
    as long as the lags reach, so an observation is shuffled once and not once
    for each lag.
    """
    lags = [round(float(h) * HOUR) for h in lags_h]
    stretch = max(HOUR, max(lags) - min(lags))

    def start(t: Column) -> Column:
        return t - F.pmod(t, F.lit(stretch))

    at, source = F.unix_micros("ts"), F.unix_micros("_at")
    o = obs.select("canal", "ts", "q", start(at).alias("_from"))
    g = upstream_grid.where(F.col("value").isNotNull()).select(
        "canal", F.col("ts").alias("_at"), F.col("value").alias("x"),
        F.explode(F.sequence(start(at + min(lags)), start(at + max(lags)), F.lit(stretch))).alias("_from"))
    # A merge join: generated rows are far more than their source lets expect, too many to broadcast.
    met = o.join(g.hint("merge"), ["canal", "_from"]).where((at - source).isin(lags))
    return met.select("canal", ((at - source) / HOUR).alias("lag_h"), "ts", "x", "q")


def best_lag(pairs: DataFrame, canals: DataFrame | None = None, lags_h=()) -> DataFrame:
    """Pearson r per canal and lag; ``best`` marks the highest r, the smallest
    lag winning ties. With ``canals``, each of them has a row for every one of
    ``lags_h``, with n = 0 where there are no pairs."""
    per = pairs.groupBy("canal", "lag_h").agg(F.count("*").alias("n"), pearson("x", "q").alias("r"))
    if canals is not None:
        lags = F.explode(F.array(*[F.lit(float(h)) for h in lags_h])).alias("lag_h")
        per = canals.select("canal").where("canal is not null").distinct().select("canal", lags).join(per, ["canal", "lag_h"], "left")
    first = F.row_number().over(Window.partitionBy("canal").orderBy(F.desc_nulls_last("r"), "lag_h")) == 1
    return per.select("canal", "lag_h", F.coalesce("n", F.lit(0)).alias("n"), "r", (first & F.col("r").isNotNull()).alias("best"))


def bin_index(x, edges=CURVE_EDGES) -> Column:
    """Index of the bin [e_i, e_i+1) holding x; below the first edge is bin 0."""
    x = F.col(x) if isinstance(x, str) else x
    idx = F.lit(0)
    for i, e in enumerate(edges[1:], start=1):
        idx = F.when(x >= e, F.lit(i)).otherwise(idx)
    return idx


def fit_curve(pairs: DataFrame, edges=CURVE_EDGES) -> DataFrame:
    """Knots as (mean x, mean q) of each non-empty bin, sorted by x: (canal, n, knots)."""
    b = pairs.groupBy("canal", bin_index("x", edges).alias("_bin")).agg(
        F.avg("x").alias("x"), F.avg("q").alias("y"), F.count("*").alias("_n"))
    return b.groupBy("canal").agg(
        F.sum("_n").alias("n"), F.array_sort(F.collect_list(F.struct("x", "y"))).alias("knots"))


def fit_scores(pairs_with_pred: DataFrame, key: str = "canal") -> DataFrame:
    """n, r, R^2 = 1 - SSE/SST, mean absolute error and residual deviation of
    pred against q, NULL where undefined."""
    q, p = F.col("q"), F.col("pred")
    resid = q - p
    agg = pairs_with_pred.groupBy(key).agg(
        F.count("*").alias("n"), pearson("pred", "q").alias("r"),
        F.sum(resid * resid).alias("_sse"), F.var_pop(q).alias("_vq"),
        F.avg(F.abs(resid)).alias("mae"), F.stddev_samp(resid).alias("resid_sd"))
    sst = F.col("_vq") * F.col("n")
    r2 = F.when(sst > 0, 1 - F.try_divide(F.col("_sse"), sst))
    return agg.select(key, "n", "r", r2.alias("r2"), "mae", "resid_sd")


def with_prediction(pairs: DataFrame, knots) -> DataFrame:
    """Add ``pred`` = curve(x); ``knots`` is a column or (x, y) pairs."""
    return pairs.withColumn("pred", apply_curve(F.col("x"), knots))
