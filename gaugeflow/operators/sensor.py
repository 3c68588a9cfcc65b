"""Wave-sensor series: keying, usable levels and runs, upserts and tails.

A sensor series is keyed by (sensor, minute instant). Raw rows carry mixed ISO
time strings; :func:`sensor_series` turns them into one point per minute.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeflow.functions.clock import BERLIN, canonical_minute, epoch_seconds, instant_to_local
from gaugeflow.operators.ordered import exact_percentiles, neighbours


def keyed_levels(log: DataFrame, tz: str = BERLIN, time_col: str = "time") -> DataFrame:
    """Parse every raw row's time to its canonical minute instant ``ts``;
    rows with an unparsable time or a NULL level are dropped."""
    return (
        log.withColumn("ts", canonical_minute(time_col, tz))
        .where(F.col("ts").isNotNull() & F.col("percent").isNotNull())
    )


def sensor_series(log: DataFrame, tz: str = BERLIN) -> DataFrame:
    """One point per sensor and minute: the smallest ``row_id`` wins.

    Output: sensor, ts, percent, temp_c, row_id, source. The choice is a
    partial aggregate, so a hot sensor is combined map-side before the shuffle.
    """
    keyed = keyed_levels(log, tz)
    best = F.min(F.struct("row_id", "percent", "temp_c", "source")).alias("_b")
    return keyed.groupBy("sensor", "ts").agg(best).select(
        "sensor", "ts", F.col("_b.percent").alias("percent"), F.col("_b.temp_c").alias("temp_c"),
        F.col("_b.row_id").alias("row_id"), F.col("_b.source").alias("source"),
    )


def filter_usable(points: DataFrame, min_value: float = 57.0, hours: tuple[int, int] = (8, 20),
                  tz: str = BERLIN, value_col: str = "percent") -> DataFrame:
    """Keep levels of at least ``min_value`` whose local hour is in ``[hours)``."""
    hour = F.hour(instant_to_local("ts", tz))
    return points.where((F.col(value_col) >= min_value) & (hour >= hours[0]) & (hour < hours[1]))


def usable_runs(points: DataFrame, max_gap_minutes: float = 15, min_minutes: float = 30,
                key: str = "sensor", value_col: str = "percent", tz: str = BERLIN) -> DataFrame:
    """Split usable points into runs at gaps over ``max_gap_minutes`` and keep
    runs lasting at least ``min_minutes``: (key, start, end, peak).

    ``points`` are those of :func:`filter_usable`. No level is usable at night,
    so a run lies within one local day, and a long or hot series is dealt out
    by day.
    """
    day = Window.partitionBy(key, "_day").orderBy("ts")
    p = points.select(key, "ts", value_col, instant_to_local("ts", tz).cast("date").alias("_day"))
    gap = epoch_seconds("ts") - epoch_seconds(F.lag("ts").over(day))
    p = p.withColumn("_first", F.when(gap > max_gap_minutes * 60, 1).otherwise(0))
    p = p.withColumn("_run", F.sum("_first").over(day))
    runs = p.groupBy(key, "_day", "_run").agg(
        F.min("ts").alias("start"), F.max("ts").alias("end"), F.max(value_col).alias("peak"))
    length = epoch_seconds("end") - epoch_seconds("start")
    return runs.where(length >= min_minutes * 60).select(key, "start", "end", "peak")


def last_usable_slot(runs: DataFrame, key: str = "sensor") -> DataFrame:
    """Per key, the run that ends last (not the longest)."""
    best = F.max(F.struct("end", "start", "peak")).alias("_b")
    return runs.groupBy(key).agg(best).select(
        key, F.col("_b.start").alias("start"), F.col("_b.end").alias("end"), F.col("_b.peak").alias("peak_cm"))


def recent_tail(points: DataFrame, n: int = 1100, key: str = "sensor", value_col: str = "percent") -> DataFrame:
    """The ``n`` newest points per key, rank 1 being the newest.

    Spark plans the rank filter as a window group limit, which trims each
    key to ``n`` rows before and after the shuffle.
    """
    w = Window.partitionBy(key).orderBy(F.col("ts").desc())
    return (
        points.select(key, "ts", value_col)
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select(key, F.col("rank").cast("int").alias("rank"), "ts", value_col)
    )


def upsert(existing: DataFrame, incoming: DataFrame, keys: Sequence[str], value_cols: Sequence[str],
           existing_rank: Column, incoming_rank: Column) -> DataFrame:
    """Union keyed on ``keys``: any incoming row beats existing ones; within a
    side the row with the largest rank wins. Keys only in ``existing`` stay.
    Adds ``origin`` ('incoming' or 'existing')."""
    keys, value_cols = list(keys), list(value_cols)
    e = existing.select(*keys, *value_cols, F.lit(0).alias("_side"), existing_rank.alias("_rank"),
                        F.lit("existing").alias("origin"))
    i = incoming.select(*keys, *value_cols, F.lit(1).alias("_side"), incoming_rank.alias("_rank"),
                        F.lit("incoming").alias("origin"))
    best = F.max(F.struct("_side", "_rank", *value_cols, "origin")).alias("_b")
    return e.unionByName(i).groupBy(*keys).agg(best).select(
        *keys, *[F.col("_b")[c].alias(c) for c in value_cols], F.col("_b.origin").alias("origin"))


def upsert_sensor_log(log: DataFrame, tz: str = BERLIN) -> DataFrame:
    """Upsert uploaded rows (source ``upload:*``) into the live rows: per sensor
    and minute an upload beats live rows, the largest upload ``row_id`` wins
    among uploads and the smallest ``row_id`` among live rows."""
    keyed = keyed_levels(log, tz)
    existing = keyed.where(F.col("source") == "live")
    incoming = keyed.where(F.col("source").startswith("upload:"))
    return upsert(existing, incoming, ["sensor", "ts"], ["percent"],
                  existing_rank=-F.col("row_id"), incoming_rank=F.col("row_id"))


def step_changes(points: DataFrame, key: str = "sensor", value_col: str = "percent") -> DataFrame:
    """Absolute change between consecutive points of each key: (key, ts, step)."""
    p = neighbours(points.select(key, "ts", value_col), [key], ["ts"], [value_col], want_next=False)
    return p.where(F.col("prev_ts").isNotNull()).select(
        key, "ts", F.abs(F.col(value_col) - F.col("prev_" + value_col)).alias("step"))


def step_percentile(points: DataFrame, p: float = 0.999, key: str = "sensor",
                    value_col: str = "percent") -> DataFrame:
    """Exact percentile (linear interpolation) of the absolute step per key."""
    steps = step_changes(points, key, value_col)
    found = exact_percentiles(steps, [key], "step", [p], width=1.0)
    return found.select(key, F.col("n").alias("n_steps"), F.col("percentiles")[0].alias("p999"))


SKETCH_SIZE = 20_000  # rank error of about 0.0002; days with fewer steps are kept exactly


def step_summaries(points: DataFrame, before: DataFrame | None = None, tz: str = BERLIN) -> DataFrame:
    """What each series' steps of a local day leave for later: (series, day, n, sketch, last_ts, last_value).

    ``points`` is (series, ts, value), one per series and instant, of whole days. A day's first step comes from the
    last point of an earlier day, so with the summaries of earlier days as ``before``, only new days' points are read.
    """
    p = points.withColumn("day", instant_to_local("ts", tz).cast("date"))
    inside = Window.partitionBy("series", "day").orderBy("ts")
    own = p.select("series", "day", F.abs(F.col("value") - F.lag("value").over(inside)).alias("step")).where("step is not null")
    ends = p.groupBy("series", "day").agg(F.min(F.struct("ts", "value"))["value"].alias("first"), F.max(F.struct("ts", "value")).alias("end"))
    known = ends
    if before is not None:
        latest = before.groupBy("series").agg(F.max(F.struct("day", "last_ts", "last_value")).alias("b"))
        last = F.struct(F.col("b.last_ts").alias("ts"), F.col("b.last_value").alias("value")).alias("end")
        known = ends.unionByName(latest.select("series", F.col("b.day").alias("day"), F.lit(None).cast("double").alias("first"), last))
    over = F.abs(F.col("first") - F.lag("end.value").over(Window.partitionBy("series").orderBy("day")))
    bridges = known.select("series", "day", over.alias("step")).where("step is not null")
    steps = own.unionByName(bridges).groupBy("series", "day").agg(F.count("*").alias("n"), F.kll_sketch_agg_double("step", F.lit(SKETCH_SIZE)).alias("sketch"))
    return ends.join(steps, ["series", "day"], "left").select(
        "series", "day", F.coalesce("n", F.lit(0)).alias("n"), "sketch", F.col("end.ts").alias("last_ts"), F.col("end.value").alias("last_value"))


def rolling_limits(summaries: DataFrame, days: int = 14, p: float = 0.999) -> DataFrame:
    """(series, day, n, p999): steps of each day with steps and the ``days - 1`` dates before it, and their percentile.

    Every summary is put together with those of the dates it counts for; no point is read.
    """
    with_steps = summaries.where("n > 0")
    counted = with_steps.select("series", "n", "sketch", F.explode(F.sequence("day", F.date_add("day", days - 1))).alias("day"))
    own = with_steps.select("series", "day")
    merged = counted.join(own, ["series", "day"], "left_semi").groupBy("series", "day").agg(
        F.sum("n").alias("n"), F.kll_merge_agg_double("sketch", F.lit(SKETCH_SIZE)).alias("sketch"))
    return merged.select("series", "day", "n", F.kll_sketch_get_quantile_double("sketch", F.lit(p)).alias("p999"))
