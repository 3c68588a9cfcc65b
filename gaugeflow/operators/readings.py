"""Typed gauge readings: cleaning, deduplication and simple summaries.

``readings(seq, series, ts, value, fetched_at)`` holds every fetched copy of an
observation. Every fetch resends the last days, so most observations come
several times; ``seq`` is the arrival order and breaks every tie.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeflow.functions.clock import add_seconds, floor_to


def valid_values(readings: DataFrame) -> DataFrame:
    """Rows whose ts and value are set and whose value is not NaN."""
    return readings.where(F.col("ts").isNotNull() & F.col("value").isNotNull() & ~F.isnan("value"))


def latest_arrival(readings: DataFrame, keys=("series", "ts")) -> DataFrame:
    """One row per key, the largest ``seq`` winning (a partial aggregate)."""
    keys = list(keys)
    others = [c for c in readings.columns if c not in keys and c != "seq"]
    best = F.max(F.struct("seq", *others)).alias("_b")
    return readings.groupBy(*keys).agg(best).select(
        *keys, F.col("_b.seq").alias("seq"), *[F.col("_b")[c].alias(c) for c in others])


def clean_readings(readings: DataFrame, series: DataFrame | None = None) -> DataFrame:
    """Valid readings, one per (series, ts), the last arrival winning.

    With ``series`` (a DataFrame with a ``series`` column) only those series are
    kept; the semi-join runs before the dedupe so the filter reaches the scan.
    """
    r = valid_values(readings.select("seq", "series", "ts", "value"))
    if series is not None:
        r = r.join(series.select("series").distinct(), "series", "left_semi")
    return latest_arrival(r)


def dedupe_readings(readings: DataFrame, last_suffixes=(":q", ":w")) -> DataFrame:
    """One row per (series, ts): gauge series (``last_suffixes``) keep the last
    arrival, all other series (the weir sensor) the first. NULL or NaN values
    are ordinary values here; rows without ts are dropped."""
    r = readings.where(F.col("ts").isNotNull())
    gauge = F.lit(False)
    for s in last_suffixes:
        gauge = gauge | F.col("series").endswith(s)
    others = [c for c in readings.columns if c not in ("series", "ts", "seq")]
    s = F.struct("seq", *others)
    pick = F.when(gauge, F.max(s)).otherwise(F.min(s)).alias("_b")
    return r.groupBy("series", "ts").agg(pick).select(
        F.col("_b.seq").alias("seq"), "series", "ts", *[F.col("_b")[c].alias(c) for c in others])


def series_summary(clean: DataFrame) -> DataFrame:
    """Count, value range and first and last time per series."""
    return clean.groupBy("series").agg(
        F.count("*").alias("n"), F.min("value").alias("min_value"), F.max("value").alias("max_value"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))


def hourly_mean(readings: DataFrame) -> DataFrame:
    """Mean and count per series and UTC hour; every fetched copy counts."""
    r = valid_values(readings)
    return r.groupBy("series", floor_to("ts", 3600).alias("hour")).agg(
        F.avg("value").alias("mean"), F.count("*").alias("n"))


def slice_horizon(df: DataFrame, as_of: str, past_h: float = 168, fore_h: float = 24, ts_col: str = "ts") -> DataFrame:
    """Rows with ``ts`` in [floor_hour(as_of) - past_h, floor_hour(as_of) + fore_h].

    Both bounds are literals, so the range reaches the Parquet scan as a
    pushed filter."""
    now = floor_to(F.lit(as_of).cast("timestamp"), 3600)
    lo, hi = add_seconds(now, -past_h * 3600), add_seconds(now, fore_h * 3600)
    return df.where(F.col(ts_col).between(lo, hi))


def velocity_proxy(clean: DataFrame) -> DataFrame:
    """Discharge over stage per station and time; NULL when the stage is 0."""
    station = F.regexp_replace("series", r":[qw]$", "")
    q = clean.where(F.col("series").endswith(":q")).select(station.alias("station"), "ts", F.col("value").alias("q"))
    w = clean.where(F.col("series").endswith(":w")).select(station.alias("station"), "ts", F.col("value").alias("w"))
    return q.join(w, ["station", "ts"]).select(
        "station", "ts", "q", "w", F.try_divide(F.col("q"), F.when(F.col("w") != 0, F.col("w"))).alias("proxy"))
