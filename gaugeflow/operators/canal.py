"""Canal yearly files: stacking, local times to instants, observations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeflow.functions.clock import BERLIN, local_to_instant_first_valid, parse_local

CANAL_TIME = "yyyy-MM-dd HH:mm:ss"
CANAL_TIME_RE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"


def canal_local_time(col="time") -> F.Column:
    """A canal file's naive ``yyyy-MM-dd HH:mm:ss`` time, NULL if invalid."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(CANAL_TIME_RE), parse_local(c, CANAL_TIME))


def union_vintages(*tables: DataFrame) -> DataFrame:
    """Stack yearly canal files whose columns differ, dropping rows without a
    valid time or flow and keeping duplicates; a missing level reads NULL."""
    stacked = tables[0]
    for t in tables[1:]:
        stacked = stacked.unionByName(t, allowMissingColumns=True)
    if "level_m" not in stacked.columns:
        stacked = stacked.withColumn("level_m", F.lit(None).cast("double"))
    ts = canal_local_time("time")
    return stacked.select("row_id", "canal", "vintage", ts.alias("ts"), "level_m", "q_m3s").where(
        F.col("ts").isNotNull() & F.col("q_m3s").isNotNull())


def localize_slots(canal: DataFrame, tz: str = BERLIN) -> DataFrame:
    """Local canal times to UTC instants: a repeated hour is summer time, a
    skipped one moves to the first valid instant; invalid times give NULL."""
    return canal.select("row_id", local_to_instant_first_valid(canal_local_time("time"), tz).alias("ts"))


def canal_observations(canal: DataFrame, tz: str = BERLIN) -> DataFrame:
    """Flow observations per canal and instant; a row repeated across vintages
    counts once, the largest ``row_id`` winning: (canal, ts, q)."""
    obs = canal.where(F.col("q_m3s").isNotNull()).select(
        "canal", "row_id", "q_m3s", local_to_instant_first_valid(canal_local_time("time"), tz).alias("ts"))
    best = F.max(F.struct("row_id", "q_m3s")).alias("_b")
    return obs.where(F.col("ts").isNotNull()).groupBy("canal", "ts").agg(best).select(
        "canal", "ts", F.col("_b.q_m3s").alias("q"))


def latest_with_age(readings: DataFrame, canal: DataFrame, as_of: str, stale_minutes: int = 72 * 60,
                    tz: str = BERLIN) -> DataFrame:
    """Latest valid value per gauge series (by arrival) and per canal (by time),
    its age in minutes rounded half up, and a stale flag."""
    r = readings.where(F.col("ts").isNotNull() & F.col("value").isNotNull() & ~F.isnan("value"))
    r_last = r.groupBy("series").agg(F.max(F.struct("seq", "ts", "value")).alias("_b")).select(
        F.lit("readings").alias("source"), F.col("series").alias("name"),
        F.col("_b.ts").alias("ts"), F.col("_b.value").alias("value"))
    c = canal.where(F.col("q_m3s").isNotNull()).select(
        "canal", "row_id", "q_m3s", local_to_instant_first_valid(canal_local_time("time"), tz).alias("ts"))
    c_last = c.where(F.col("ts").isNotNull()).groupBy("canal").agg(
        F.max(F.struct("ts", "row_id", "q_m3s")).alias("_b")).select(
        F.lit("canal").alias("source"), F.col("canal").alias("name"),
        F.col("_b.ts").alias("ts"), F.col("_b.q_m3s").alias("value"))
    t = F.lit(as_of).cast("timestamp")
    age = F.round((F.unix_micros(t) - F.unix_micros("ts")) / 60_000_000.0, 0).cast("long")
    return r_last.unionByName(c_last).select(
        "source", "name", "ts", "value", age.alias("age_min"), (age > stale_minutes).alias("stale"))
