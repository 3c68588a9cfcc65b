"""Regular grids, interpolation and rolling baselines per series.

Grids are generated in two steps (days, then ticks inside a day), so no single
array spans years, and every sliding window runs per (series, chunk) with the
rows it needs copied in from the previous chunk.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from gaugeflow.operators.ordered import DAY, WEEK, exact_percentiles, neighbours, with_context

# The median function ships by value, so executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def grid_bounds(clean: DataFrame, key: str = "series", align_seconds: int = 3600) -> DataFrame:
    """Per key: first ts floored and last ts raised to ``align_seconds`` (epoch seconds)."""
    s = F.unix_micros("ts")
    return clean.groupBy(key).agg(F.min(s).alias("_lo"), F.max(s).alias("_hi")).select(
        key,
        (F.floor(F.col("_lo") / 1e6 / align_seconds) * align_seconds).cast("long").alias("g_lo"),
        (F.ceil(F.col("_hi") / 1e6 / align_seconds) * align_seconds).cast("long").alias("g_hi"),
    )


def grid(bounds: DataFrame, key: str = "series", step_seconds: int = 900) -> DataFrame:
    """Every ``step_seconds`` tick in [g_lo, g_hi] per key: (key, ts)."""
    days = bounds.select(key, "g_lo", "g_hi", F.explode(F.sequence(
        F.floor(F.col("g_lo") / DAY).cast("long"), F.floor(F.col("g_hi") / DAY).cast("long"))).alias("_d"))
    first = F.greatest(F.col("g_lo"), F.ceil(F.col("_d") * DAY / step_seconds).cast("long") * step_seconds)
    last = F.least(F.col("g_hi"), F.floor(((F.col("_d") + 1) * DAY - 1) / step_seconds).cast("long") * step_seconds)
    ticks = days.where(first <= last).select(key, F.explode(F.sequence(first, last, F.lit(step_seconds))).alias("_s"))
    return ticks.select(key, F.timestamp_seconds("_s").alias("ts"))


def resample_interpolate(clean: DataFrame, step_seconds: int = 900, limit: int = 4,
                         key: str = "series") -> DataFrame:
    """Put each series on a regular grid by time-weighted linear interpolation.

    The grid runs from the first reading floored to the hour to the last
    raised to the hour. A grid point equal to a reading takes its value.
    Between two consecutive readings (off-grid ones included) only the first
    ``limit`` empty grid points are filled, on the line towards the next
    reading however far it is; up to ``limit`` points after the last reading
    repeat it; points before the first reading stay NULL.
    Output: (key, ts, value) with one row per grid point.
    """
    pts = clean.select(key, "ts", "value")
    nb = neighbours(pts, [key], ["ts"], ["value"], want_prev=False)
    bounds = grid_bounds(pts, key)
    s_a = F.unix_micros("ts")
    step_us = step_seconds * 1_000_000
    first = (F.floor(s_a / step_us) + 1).cast("long") * step_us
    offs = F.sequence(F.lit(0).cast("long"), F.lit(limit - 1).cast("long"))
    fills = nb.select(key, "ts", "value", "next_ts", "next_value",
                      F.explode(F.transform(offs, lambda j: first + j * F.lit(step_us).cast("long"))).alias("_g"))
    s_n = F.unix_micros("next_ts")
    frac = (F.col("_g") - s_a) / (s_n - s_a)
    # Points that repeat the last reading may lie beyond the grid's end; the join below leaves them out.
    fills = fills.where(F.col("next_ts").isNull() | (F.col("_g") < s_n)).select(
        key, F.timestamp_micros("_g").alias("ts"),
        F.when(F.col("next_ts").isNull(), F.col("value"))
        .otherwise(F.col("value") + (F.col("next_value") - F.col("value")) * frac).alias("value"),
    )
    exact = pts.where(F.pmod(F.unix_micros("ts"), F.lit(step_us)) == 0)
    known = exact.unionByName(fills)
    # A merge join: the grid is far larger than its bounds let expect, too large to broadcast.
    return grid(bounds, key, step_seconds).join(known.hint("merge"), [key, "ts"], "left")


def _window_medians(seconds: np.ndarray, values: np.ndarray, known: np.ndarray, wanted: np.ndarray, back: int,
                    min_periods: int) -> pa.Array:
    """For each ``wanted`` row the median of the ``known`` values at most ``back`` seconds before it, its own included;
    NULL below ``min_periods`` values. ``seconds`` rise."""
    times, values = seconds[known], values[known]
    start, end = np.searchsorted(times, seconds[wanted] - back), np.searchsorted(times, seconds[wanted], "right")
    count = end - start
    medians = np.zeros(len(count))
    width = max(int(count.max(initial=0)), 1)
    enough = np.flatnonzero(count >= max(min_periods, 1))
    for part in np.array_split(enough, len(enough) * width // 500_000 + 1):
        at = start[part, None] + np.arange(width)
        # NaN sorts last, behind the values of the window.
        window = np.where(at < end[part, None], values[np.minimum(at, len(values) - 1)] if len(values) else np.nan, np.nan)
        window.sort(axis=1)
        rows, n = np.arange(len(part)), count[part]
        low, high = window[rows, (n - 1) // 2], window[rows, n // 2]
        medians[part] = np.where(low == high, low, low * 0.5 + high * 0.5)
    return pa.array(medians, mask=count < max(min_periods, 1))


def rolling_baseline(gridded: DataFrame, window_seconds: int = 86_400, step_seconds: int = 900,
                     min_periods: int = 3, key: str = "series", chunk_seconds: int = 4 * WEEK) -> DataFrame:
    """Exact median of the non-NULL values in (t - window, t] on the grid.

    NULL below ``min_periods`` values; an even count averages the middle two.
    Runs per (series, four weeks) with the previous day's rows copied in.
    """
    back = window_seconds - step_seconds
    names = gridded.columns

    def based(chunk: pa.Table) -> pa.Table:
        seconds = chunk["ts"].cast(pa.int64()).to_numpy() // 1_000_000
        order = np.argsort(seconds, kind="stable")
        chunk, seconds = chunk.take(order), seconds[order]
        known = chunk["value"].is_valid().to_numpy()
        values = chunk["value"].fill_null(0.0).to_numpy()
        home = np.flatnonzero(chunk["_ctx_home"].to_numpy())
        base = _window_medians(seconds, values, known, home, back, min_periods)
        return chunk.select(names).take(home).append_column("base", base)

    ctx = with_context(gridded, "ts", chunk_seconds, before_seconds=back)
    schema = StructType([*gridded.schema.fields, StructField("base", DoubleType())])
    return ctx.groupBy(key, "_ctx_chunk").applyInArrow(based, schema)


def ratio_ahead(gridded: DataFrame, horizons_h=(24, 72), key: str = "series") -> DataFrame:
    """value(t + h) / value(t) where both are set and value(t) > 0: (key, h, ts, ratio).

    An equi-join of the grid with itself shifted by h, not a window."""
    a = gridded.where(F.col("value").isNotNull() & (F.col("value") > 0)).select(
        key, "ts", F.col("value").alias("v0"), F.explode(F.array(*[F.lit(int(h)) for h in horizons_h])).alias("h"))
    a = a.withColumn("ts_h", F.timestamp_seconds(F.unix_seconds("ts") + F.col("h") * 3600))
    b = gridded.where(F.col("value").isNotNull()).select(key, F.col("ts").alias("ts_h"), F.col("value").alias("v1"))
    return a.join(b.hint("merge"), [key, "ts_h"]).select(key, "h", "ts", (F.col("v1") / F.col("v0")).alias("ratio"))


def ratio_climatology(gridded: DataFrame, horizons_h=(24, 72), key: str = "series") -> DataFrame:
    """10th, 50th and 90th percentile of the flow ratio per series and horizon."""
    r = ratio_ahead(gridded, horizons_h, key)
    p = F.col("percentiles")
    return exact_percentiles(r, [key, "h"], "ratio", [0.1, 0.5, 0.9], width=0.01).select(
        key, F.col("h").cast("int").alias("h"), "n", p[0].alias("p10"), p[1].alias("p50"), p[2].alias("p90"))


def grid_value_at(gridded: DataFrame, key: str = "series") -> DataFrame:
    """The non-NULL grid values, for equi-joins on (key, ts)."""
    return gridded.where(F.col("value").isNotNull()).select(key, "ts", "value")

