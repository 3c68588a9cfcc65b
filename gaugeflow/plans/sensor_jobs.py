"""Wave-sensor jobs over ``sensor_log``.

Each job takes a session and the folder holding the tables and returns a
DataFrame; nothing is collected. Times are keyed by their canonical minute
instant (Europe/Berlin for naive strings).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gaugeflow.functions.clock import BERLIN, canonical_minute, format_local_with_offset
from gaugeflow.operators import despike, sensor
from gaugeflow.session import materialize, use_utc
from gaugeflow.sinks.files import scratch_folder
from gaugeflow.sources.tables import load


def _series(spark: SparkSession, root: str, tz: str = BERLIN) -> DataFrame:
    use_utc(spark)
    return sensor.sensor_series(load(spark, root, "sensor_log"), tz)


def _scanned_series(spark: SparkSession, root: str, tz: str = BERLIN) -> DataFrame:
    """The sensor series written once, for jobs whose ordered scans read it in
    several differently pruned branches."""
    return materialize(_series(spark, root, tz))


def canonicalize_time(spark: SparkSession, root: str, tz: str = BERLIN) -> DataFrame:
    """Every sensor_log row's time as one instant, rounded half up to the minute."""
    use_utc(spark)
    log = load(spark, root, "sensor_log")
    return log.select("row_id", canonical_minute("time", tz).alias("ts"))


def filter_usable(spark: SparkSession, root: str, min_value: float = 57.0, tz: str = BERLIN) -> DataFrame:
    """Sensor levels of at least ``min_value`` cm in local hours 08:00-20:00."""
    pts = sensor.filter_usable(_series(spark, root, tz), min_value, tz=tz)
    return pts.select("sensor", "ts", "percent")


def usable_runs(spark: SparkSession, root: str, max_gap_minutes: float = 15, min_minutes: float = 30,
                tz: str = BERLIN) -> DataFrame:
    """Usable runs per sensor: start, end and peak level."""
    pts = sensor.filter_usable(_series(spark, root, tz), tz=tz)
    return sensor.usable_runs(pts, max_gap_minutes, min_minutes, tz=tz)


def last_usable_slot(spark: SparkSession, root: str, tz: str = BERLIN) -> DataFrame:
    """Per sensor, the usable run that ends last."""
    return sensor.last_usable_slot(usable_runs(spark, root, tz=tz))


def recent_tail(spark: SparkSession, root: str, n: int = 1100, tz: str = BERLIN) -> DataFrame:
    """The newest ``n`` points of each sensor series for live display."""
    return sensor.recent_tail(_series(spark, root, tz), n)


def upsert_series(spark: SparkSession, root: str, tz: str = BERLIN) -> DataFrame:
    """Uploaded rows upserted into the live rows, with the winning side."""
    use_utc(spark)
    return sensor.upsert_sensor_log(load(spark, root, "sensor_log"), tz)


def despike_points(spark: SparkSession, root: str) -> DataFrame:
    """Sensor rows in stored order without single-point spikes."""
    use_utc(spark)
    log = load(spark, root, "sensor_log").where(F.col("percent").isNotNull())
    kept = despike.despike_points(log.select("row_id", "sensor", "percent"), ["sensor"])
    return kept.select("row_id", "sensor", "percent")


def despike_blocks(spark: SparkSession, root: str, tz: str = BERLIN) -> DataFrame:
    """Points removed as false-level blocks."""
    return despike.despike_blocks(_scanned_series(spark, root, tz))


def step_percentile(spark: SparkSession, root: str, p: float = 0.999, tz: str = BERLIN) -> DataFrame:
    """The 99.9th percentile of the absolute step per sensor."""
    return sensor.step_percentile(_series(spark, root, tz), p)


def step_percentile_approx(spark: SparkSession, root: str, p: float = 0.999, accuracy: int = 100_000,
                           tz: str = BERLIN) -> DataFrame:
    """Approximate percentile of the absolute step over all sensors and over the
    weir series, for histories too large to sort; the count is exact.

    ``percentile_approx`` keeps a mergeable sketch per group, so the pooled
    histories are aggregated map-side; its rank error is at most n / accuracy.
    """
    from gaugeflow.operators.readings import clean_readings

    steps_s = sensor.step_changes(_series(spark, root, tz)).select(F.lit("sensor_log").alias("source"), "step")
    weir = clean_readings(load(spark, root, "readings")).where(F.col("series") == "WEIR-01:cm")
    steps_r = sensor.step_changes(weir, key="series", value_col="value").select(
        F.lit("readings").alias("source"), "step")
    return steps_s.unionByName(steps_r).groupBy("source").agg(
        F.count("*").alias("n"), F.percentile_approx("step", p, accuracy).alias("q999"))


def rolling_step_limits(spark: SparkSession, root: str, out: str | None = None, tz: str = BERLIN) -> DataFrame:
    """Each day's 14-day jump limit of every wave sensor and of the weir, from one stored summary per series and day.

    The summaries are written under ``out``; with :func:`gaugeflow.operators.sensor.step_summaries` later days add theirs.
    """
    from gaugeflow.operators.readings import clean_readings

    levels = _series(spark, root, tz).select(F.col("sensor").alias("series"), "ts", F.col("percent").alias("value"))
    weir = clean_readings(load(spark, root, "readings").where(F.col("series") == "WEIR-01:cm")).select("series", "ts", "value")
    target = os.path.join(out or scratch_folder(spark, "step-summaries"), "summaries")
    sensor.step_summaries(materialize(levels.unionByName(weir)), tz=tz).write.mode("append").parquet(target)
    return sensor.rolling_limits(spark.read.parquet(target))


def numbered_lines(points: DataFrame, tz: str = BERLIN) -> DataFrame:
    """Points as lines of a file for each sensor: ordered by instant, numbered from 1, local time with its own offset.

    Lines are numbered within each week, after those of earlier weeks, so a long series is spread over its weeks.
    """
    points = points.withColumn("_week", F.date_trunc("week", "ts"))
    earlier = Window.partitionBy("sensor").orderBy("_week").rowsBetween(Window.unboundedPreceding, -1)
    weeks = points.groupBy("sensor", "_week").agg(F.count("*").alias("_n")).select(
        F.col("sensor").alias("_sensor"), F.col("_week").alias("_from"), F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    own = F.row_number().over(Window.partitionBy("sensor", "_week").orderBy("ts"))
    lines = points.withColumn("_own", own)
    same = F.col("sensor").eqNullSafe(F.col("_sensor")) & (F.col("_week") == F.col("_from"))
    return lines.join(weeks, same).select(
        "sensor", (F.col("_own") + F.col("_before")).alias("line_no"), format_local_with_offset("ts", tz).alias("time"), "percent")


def export_rows(spark: SparkSession, root: str, tz: str = BERLIN) -> DataFrame:
    """The rows a sensor export writes, see :func:`numbered_lines`."""
    return numbered_lines(_scanned_series(spark, root, tz), tz)


def sensor_quality_audit(spark: SparkSession, root: str, tz: str = BERLIN) -> DataFrame:
    """Per sensor: raw rows, unparsable times, NULL levels, collapsed duplicates,
    point spikes and block points that cleaning removes."""
    use_utc(spark)
    log = load(spark, root, "sensor_log")
    parsed = log.withColumn("ts", canonical_minute("time", tz))
    counts = parsed.groupBy("sensor").agg(
        F.count("*").alias("n_rows"),
        F.count_if(F.col("ts").isNull()).alias("n_bad_time"),
        F.count_if(F.col("ts").isNotNull() & F.col("percent").isNull()).alias("n_null"),
        F.count_if(F.col("ts").isNotNull() & F.col("percent").isNotNull()).alias("_ok"),
    )
    distinct_minutes = parsed.where(F.col("ts").isNotNull() & F.col("percent").isNotNull()) \
        .groupBy("sensor", "ts").agg(F.lit(1).alias("_one")).groupBy("sensor").agg(F.count("*").alias("_dm"))
    spikes = despike.despike_points(
        log.where(F.col("percent").isNotNull()).select("row_id", "sensor", "percent"), ["sensor"], flag_only=True
    ).groupBy("sensor").agg(F.count_if("spike").alias("n_point_spikes"))
    blocks = despike.despike_blocks(sensor.sensor_series(log, tz)).groupBy("sensor").agg(
        F.count("*").alias("n_block_points"))
    out = counts.join(distinct_minutes, "sensor", "left").join(spikes, "sensor", "left").join(blocks, "sensor", "left")
    return out.select(
        "sensor", "n_rows", "n_bad_time", "n_null",
        (F.col("_ok") - F.coalesce("_dm", F.lit(0))).alias("n_dupes"),
        F.coalesce("n_point_spikes", F.lit(0)).cast("long").alias("n_point_spikes"),
        F.coalesce("n_block_points", F.lit(0)).cast("long").alias("n_block_points"))
