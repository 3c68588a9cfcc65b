"""Gauge-series jobs over ``readings`` and ``gauges``: summaries, regular
grids, baselines, flood episodes, waves and travel times."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.operators import episodes as ep
from gaugeflow.operators import readings as rd
from gaugeflow.operators import resample as rs
from gaugeflow.operators import waves as wv
from gaugeflow.session import materialize, use_utc
from gaugeflow.sinks.files import scratch_folder
from gaugeflow.sources.tables import load


def _readings(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return load(spark, root, "readings")


def _gauges(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "gauges").select("river", "series", "ord").distinct()


def dedupe_readings(spark: SparkSession, root: str) -> DataFrame:
    """One reading per series and time: last arrival for gauges, first for the weir."""
    out = rd.dedupe_readings(_readings(spark, root))
    return out.select("seq", "series", "ts", "value", "fetched_at")


def series_summary(spark: SparkSession, root: str) -> DataFrame:
    """Count, range and time span of every clean series."""
    return rd.series_summary(rd.clean_readings(_readings(spark, root)))


def hourly_mean(spark: SparkSession, root: str) -> DataFrame:
    """Mean reading per series and UTC hour, every copy counting."""
    return rd.hourly_mean(_readings(spark, root))


def slice_horizon(spark: SparkSession, root: str, as_of: str = "2026-01-20T12:34:00Z",
                  past_h: float = 168, fore_h: float = 24) -> DataFrame:
    """Readings around the as-of hour for display."""
    r = _readings(spark, root).select("seq", "series", "ts", "value")
    return rd.slice_horizon(r, as_of, past_h, fore_h)


def velocity_proxy(spark: SparkSession, root: str) -> DataFrame:
    """Discharge over stage per station and time."""
    return rd.velocity_proxy(rd.clean_readings(_readings(spark, root)))


def gauge_grid(spark: SparkSession, root: str, all_series: bool = False) -> DataFrame:
    """Clean gauge series on the 15-minute grid."""
    r = _readings(spark, root)
    # The grid reads its input in several differently pruned branches; one
    # written copy replaces repeated scans and aggregations.
    clean = materialize(rd.clean_readings(r, None if all_series else _gauges(spark, root)))
    return rs.resample_interpolate(clean)


def resample_interpolate(spark: SparkSession, root: str) -> DataFrame:
    """Gauge series on a 15-minute grid, at most four points filled per gap."""
    return gauge_grid(spark, root)


def rolling_baseline(spark: SparkSession, root: str) -> DataFrame:
    """Rolling 24 h median baseline of every gauge grid."""
    return rs.rolling_baseline(gauge_grid(spark, root))


def _active_grid(spark: SparkSession, root: str, all_series: bool = False, min_points: int = 10) -> DataFrame:
    g = materialize(gauge_grid(spark, root, all_series))
    keep = ep.grid_counts(g).where(F.col("n_grid") >= min_points).select("series")
    return g.join(keep, "series", "left_semi")


def detect_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Flood episodes of every gauge series."""
    return ep.detect_episodes(rs.rolling_baseline(gauge_grid(spark, root)))


def _peaks(spark: SparkSession, root: str, all_series: bool = False) -> DataFrame:
    based = materialize(rs.rolling_baseline(_active_grid(spark, root, all_series)))
    return materialize(ep.episode_peaks(based, ep.detect_episodes(based)))


def episode_peaks(spark: SparkSession, root: str) -> DataFrame:
    """Peak, peak time and baseline of every gauge episode."""
    return _peaks(spark, root).select("series", "episode", "start", "end", "peak_ts", "peak", "base", "n_episodes")


def readings_flood_scan(spark: SparkSession, root: str) -> DataFrame:
    """Episode detection over every series of the readings store."""
    return _peaks(spark, root, all_series=True).select("series", "episode", "start", "end", "peak_ts", "peak")


def active_series(spark: SparkSession, root: str) -> DataFrame:
    """Which gauge series have enough grid points and which too few raw values."""
    r = _readings(spark, root)
    g = _gauges(spark, root)
    clean = rd.clean_readings(r, g)
    return ep.active_series(g, clean, rs.resample_interpolate(clean))


def chain_waves(spark: SparkSession, root: str) -> DataFrame:
    """Flood waves: peaks chained down each river's gauges."""
    return wv.chain_waves(_peaks(spark, root), _gauges(spark, root))


def flood_wave_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The wave table of the flood-wave analysis, sorted by river, wave and ord; also written as Parquet to ``out``."""
    out = out or scratch_folder(spark, "flood-waves")
    order = ["river", "wave", "ord"]
    chain_waves(spark, root).orderBy(*order).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out).orderBy(*order)


def wave_legs(spark: SparkSession, root: str) -> DataFrame:
    """Per-leg lags of every wave, with the span and a flag on long legs."""
    return wv.wave_legs(chain_waves(spark, root)).drop("up_peak")


def travel_time_stats(spark: SparkSession, root: str) -> DataFrame:
    """Travel-time statistics per upstream and downstream gauge pair."""
    return wv.travel_time_stats(wv.wave_legs(chain_waves(spark, root)))


def flow_travel_time(spark: SparkSession, root: str) -> DataFrame:
    """Flow-dependent travel time fitted per gauge pair."""
    return wv.flow_travel_time(wv.wave_legs(chain_waves(spark, root)))


def left_out_series(spark: SparkSession, root: str, min_points: int = 10) -> DataFrame:
    """Gauge series the wave analysis leaves out for too few grid values."""
    return active_series(spark, root).where(F.col("n_grid") < min_points).select("series", "n_grid", "n_raw")


def ratio_climatology(spark: SparkSession, root: str) -> DataFrame:
    """Percentiles of the 24 h and 72 h flow ratio per gauge series."""
    return rs.ratio_climatology(gauge_grid(spark, root))


def anchored_upstream(spark: SparkSession, root: str, as_of: str = "2026-01-20T12:00:00Z",
                      window_h: float = 48) -> DataFrame:
    """The most upstream gauge's recent readings scaled to the most downstream
    gauge by their ratio at the as-of time."""
    r = _readings(spark, root)
    g = _gauges(spark, root)
    ends = g.groupBy("river").agg(F.min("ord").alias("o_far"), F.max("ord").alias("o_near"))
    far = g.join(ends, "river").where(F.col("ord") == F.col("o_far")).select("river", F.col("series").alias("far"))
    near = g.join(ends, "river").where(F.col("ord") == F.col("o_near")).select("river", F.col("series").alias("near"))
    wanted = far.select(F.col("far").alias("series")).union(near.select(F.col("near").alias("series")))
    clean = rd.clean_readings(r, wanted)
    t = F.lit(as_of).cast("timestamp")
    at = clean.where(F.col("ts") <= t).groupBy("series").agg(F.max_by("value", "ts").alias("v"))
    vf = far.join(at.withColumnRenamed("series", "far"), "far", "left").select("river", "far", F.col("v").alias("vf"))
    vn = near.join(at.withColumnRenamed("series", "near"), "near", "left").select("river", F.col("v").alias("vn"))
    ratio = vf.join(vn, "river").select(
        "river", "far", F.when(F.col("vf") != 0, F.try_divide(F.col("vn"), F.col("vf"))).alias("ratio"))
    lo = F.timestamp_micros(F.unix_micros(t) - int(window_h * 3600 * 1_000_000))
    rows = clean.where((F.col("ts") > lo) & (F.col("ts") <= t))
    return rows.join(ratio.withColumnRenamed("far", "series"), "series").select(
        "river", "ts", F.col("value").alias("far_value"), "ratio", (F.col("value") * F.col("ratio")).alias("scaled"))


def shifted_upstream(spark: SparkSession, root: str) -> DataFrame:
    """Every gauge reading moved to its expected arrival at each downstream
    gauge by the fitted flow-dependent travel time of that pair."""
    fits = materialize(wv.flow_travel_time(wv.wave_legs(chain_waves(spark, root))))
    clean = rd.clean_readings(_readings(spark, root), _gauges(spark, root))
    return wv.shift_by_travel_time(clean, fits)
