"""Flood episodes on gridded series: elevated points, gaps and islands, peaks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugeflow.functions.clock import epoch_seconds
from gaugeflow.operators.ordered import carry_last, neighbours


def detect_episodes(based: DataFrame, factor: float = 1.25, min_rise: float = 1.0, merge_gap_h: float = 3.0,
                    min_h: float = 1.0, key: str = "series") -> DataFrame:
    """Runs of elevated grid points: (key, episode, start, end, n_elevated).

    A point is elevated when value > max(factor * base, base + min_rise). A gap
    over ``merge_gap_h`` between elevated points starts a new episode (exactly
    the gap still merges); episodes shorter than ``min_h`` are dropped.
    Episodes are numbered from 1 per key by start.
    """
    v, b = F.col("value"), F.col("base")
    elevated = based.where(v.isNotNull() & b.isNotNull() & (v > F.greatest(b * factor, b + min_rise)))
    e = neighbours(elevated.select(key, "ts"), [key], ["ts"], [], want_next=False)
    gap = epoch_seconds("ts") - epoch_seconds("prev_ts")
    e = e.withColumn("_new", F.when(F.col("prev_ts").isNull() | (gap > merge_gap_h * 3600), F.col("ts")))
    e = carry_last(e, [key], ["ts"], "_new", "start")
    eps = e.groupBy(key, "start").agg(F.max("ts").alias("end"), F.count("*").cast("int").alias("n_elevated"))
    eps = eps.where(epoch_seconds("end") - epoch_seconds("start") >= min_h * 3600)
    w = Window.partitionBy(key).orderBy("start")
    return eps.select(key, F.row_number().over(w).cast("int").alias("episode"), "start", "end", "n_elevated")


def episode_peaks(based: DataFrame, episodes: DataFrame, key: str = "series") -> DataFrame:
    """Peak over all grid points in [start, end] of each episode, its earliest
    time, and the baseline there; plus the number of episodes of the series.

    Each grid point learns its episode by carrying the latest episode start
    forward in time order, which avoids a range join.
    """
    marks = episodes.select(key, F.col("start").alias("ts"),
                            F.struct("episode", "start", "end").alias("_ep"))
    g = based.select(key, "ts", "value", "base").join(marks, [key, "ts"], "left")
    g = carry_last(g, [key], ["ts"], "_ep", "_cur")
    inside = g.where(F.col("_cur").isNotNull() & (F.col("ts") <= F.col("_cur.end")) & F.col("value").isNotNull())
    best = F.min(F.struct((-F.col("value")).alias("nv"), F.col("ts").alias("ts"), F.col("base").alias("base")))
    peaks = inside.groupBy(key, F.col("_cur.episode").alias("episode"), F.col("_cur.start").alias("start"),
                           F.col("_cur.end").alias("end")).agg(best.alias("_b"))
    counts = episodes.groupBy(key).agg(F.count("*").cast("int").alias("n_episodes"))
    return peaks.select(key, "episode", "start", "end", F.col("_b.ts").alias("peak_ts"),
                        (-F.col("_b.nv")).alias("peak"), F.col("_b.base").alias("base")).join(counts, key)


def grid_counts(gridded: DataFrame, key: str = "series") -> DataFrame:
    """Non-NULL grid values per key."""
    return gridded.groupBy(key).agg(F.count("value").alias("n_grid"))


def active_series(wanted: DataFrame, clean: DataFrame, gridded: DataFrame, min_points: int = 10,
                  key: str = "series") -> DataFrame:
    """Per wanted series: n_grid, n_raw, active (n_grid >= min_points) and
    missing (n_raw < min_points); a series can be both or neither."""
    raw = clean.groupBy(key).agg(F.count("*").alias("n_raw"))
    out = wanted.select(key).distinct().join(grid_counts(gridded, key), key, "left").join(raw, key, "left")
    n_grid, n_raw = F.coalesce("n_grid", F.lit(0)).cast("long"), F.coalesce("n_raw", F.lit(0)).cast("long")
    return out.select(key, n_grid.alias("n_grid"), n_raw.alias("n_raw"),
                      (n_grid >= min_points).alias("active"), (n_raw < min_points).alias("missing"))
