"""Flood waves: chaining episode peaks down a river's gauge chain.

The greedy one-to-one matching is sequential, so it runs in Python, but only on
small independent groups: no link can cross a gap of more than ``max_lag_h``
in a river's merged peak times, so each river is split at such gaps
("bursts") and every burst is chained on its own.
"""

from __future__ import annotations

import bisect
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugeflow.functions.clock import epoch_seconds
from gaugeflow.operators.ordered import carry_last, neighbours

# The chaining function ships by value, so executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LAST_MICRO = 253_402_300_799_999_999  # the end of the year 9999, the last one of a timestamp


def _claim(free: list[int], times: list[int], wanted: list[int], max_lag: int) -> list[int | None]:
    """For each wanted time in turn, the first free peak from it on, no peak twice. ``free`` is in order of ``times``."""
    starts, free = [times[i] for i in free], list(free)
    claimed = []
    for t in wanted:
        i = bisect.bisect_left(starts, t)
        found = i < len(starts) and starts[i] <= t + max_lag
        claimed.append(free.pop(i) if found else None)
        if found:
            starts.pop(i)
    return claimed


def _chain_burst(ords: list[int], times: list[int], max_lag: int) -> list[int]:
    """For each peak of one burst, given in order of gauge and time, the peak that starts its wave, or -1.
    All peaks of a start gauge that are in no wave yet travel down together: at each lower gauge they claim
    peaks in their order, and those that find none pass it by."""
    start = [-1] * len(ords)
    gauges = {}
    for i, o in enumerate(ords):
        gauges.setdefault(o, []).append(i)
    order = list(gauges)
    for k, top in enumerate(order[:-1]):
        starts = [i for i in gauges[top] if start[i] < 0]
        last = [times[i] for i in starts]
        for lower in order[k + 1:]:
            free = [i for i in gauges[lower] if start[i] < 0]
            for j, peak in enumerate(_claim(free, times, last, max_lag)):
                if peak is not None:
                    start[starts[j]] = start[peak] = starts[j]
                    last[j] = times[peak]
    return start


def chain_waves(peaks: DataFrame, gauges: DataFrame, max_lag_h: float = 30.0) -> DataFrame:
    """Link peaks (series, peak_ts, peak) down each river's chain one-to-one.

    Output: (river, wave, series, ord, peak_ts, peak), waves numbered from 1 per
    river by start gauge ord, then start time; no peak is in two waves.
    """
    g = gauges.select("river", "series", "ord").distinct()
    p = peaks.select("series", "peak_ts", "peak").join(g, "series")
    p = neighbours(p, ["river"], ["peak_ts", "ord", "series"], [], want_next=False)
    gap = epoch_seconds("peak_ts") - epoch_seconds("prev_peak_ts")
    p = p.withColumn("_new", F.when(F.col("prev_peak_ts").isNull() | (gap > max_lag_h * 3600), F.col("peak_ts")))
    p = carry_last(p, ["river"], ["peak_ts", "ord", "series"], "_new", "burst")
    bursts = p.groupBy("river", "burst").agg(
        F.array_sort(F.collect_list(F.struct("ord", "peak_ts", "series", "peak"))).alias("peaks"))
    max_lag = round(max_lag_h * 3_600_000_000)

    @F.pandas_udf("array<int>")
    def chained(ords: pd.Series, times: pd.Series) -> pd.Series:
        return pd.Series([_chain_burst(o.tolist(), t.tolist(), max_lag) for o, t in zip(ords, times)])

    starts = chained(F.col("peaks.ord"), F.transform("peaks.peak_ts", F.unix_micros))
    found = bursts.select("river", "peaks", F.posexplode(starts).alias("_i", "_start")).where("_start >= 0")
    own, first = F.get("peaks", F.col("_i")), F.get("peaks", F.col("_start"))
    found = found.select("river", first["ord"].alias("start_ord"), first["peak_ts"].alias("start_ts"),
                         *[own[c].alias(c) for c in ("series", "ord", "peak_ts", "peak")])
    w = Window.partitionBy("river").orderBy("start_ord", "start_ts")
    return found.select(
        "river", F.dense_rank().over(w).cast("int").alias("wave"), "series", "ord", "peak_ts", "peak")


def wave_legs(waves: DataFrame, suspicious_h: float = 15.0) -> DataFrame:
    """Per wave member after the first: the previous member (up), the lag in
    hours, the wave's span from first to last member, and a flag on long legs.
    Also carries ``up_peak``, the upstream member's peak."""
    w = Window.partitionBy("river", "wave").orderBy("ord")
    wall = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    legs = waves.select(
        "river", "wave", F.col("series").alias("down"),
        F.lag("series").over(w).alias("up"),
        F.lag("peak").over(w).alias("up_peak"),
        ((epoch_seconds("peak_ts") - epoch_seconds(F.lag("peak_ts").over(w))) / 3600).alias("lag_h"),
        ((epoch_seconds(F.last("peak_ts").over(wall)) - epoch_seconds(F.first("peak_ts").over(wall))) / 3600)
        .alias("span_h"),
    ).where(F.col("up").isNotNull())
    return legs.select("river", "wave", "up", "down", "lag_h", "span_h",
                       (F.col("lag_h") > suspicious_h).alias("suspicious"), "up_peak")


def travel_time_stats(legs: DataFrame) -> DataFrame:
    """Median, minimum, maximum and count of the lag per (up, down) pair."""
    return legs.groupBy("up", "down").agg(
        F.percentile("lag_h", F.lit(0.5)).alias("median_h"), F.min("lag_h").alias("min_h"),
        F.max("lag_h").alias("max_h"), F.count("lag_h").alias("n"))


def flow_travel_time(legs: DataFrame, min_legs: int = 2) -> DataFrame:
    """Fit T = T10 * (Q / 10) ** -b per pair by least squares of ln(lag) on
    ln(Q / 10), Q being the upstream peak; legs need lag > 0 and Q > 0.
    NULL fit when all Q are equal."""
    ok = legs.where((F.col("lag_h") > 0) & (F.col("up_peak") > 0))
    x, y = F.log(F.col("up_peak") / 10.0), F.log(F.col("lag_h"))
    fit = ok.groupBy("up", "down").agg(
        F.count("*").alias("n"), F.covar_pop(x, y).alias("_cxy"), F.var_pop(x).alias("_vx"),
        F.avg(x).alias("_mx"), F.avg(y).alias("_my"))
    slope = F.when(F.col("_vx") > 1e-15, F.try_divide(F.col("_cxy"), F.col("_vx")))
    return fit.where(F.col("n") >= min_legs).select(
        "up", "down", "n", F.exp(F.col("_my") - slope * F.col("_mx")).alias("t10_h"), (-slope).alias("b"))


def shift_by_travel_time(readings: DataFrame, fits: DataFrame) -> DataFrame:
    """Move each upstream reading to its expected arrival at every fitted
    downstream gauge: ts + T10 * (value / 10) ** -b hours.

    A fit to nearly equal flows can give other flows travel times of thousands
    of years; ``arrival_ts`` is NULL if it is after the year 9999.
    Output: (series, down, ts, value, travel_h, arrival_ts)."""
    f = fits.where(F.col("b").isNotNull()).select(F.col("up").alias("series"), "down", "t10_h", "b")
    r = readings.where(F.col("value") > 0).join(f, "series")
    hours = F.col("t10_h") * F.pow(F.col("value") / 10.0, -F.col("b"))
    arrival = F.try_add(F.unix_micros("ts"), (hours * 3_600_000_000).try_cast("long"))
    return r.select("series", "down", "ts", "value", hours.alias("travel_h"),
                    F.timestamp_micros(F.when(arrival <= LAST_MICRO, arrival)).alias("arrival_ts"))
