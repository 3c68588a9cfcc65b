"""Reports on how good the data are: failing sources, filled cells, verified forecasts, usable days, drivers of the wave."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.functions.clock import BERLIN, epoch_seconds, instant_to_local
from gaugeflow.operators import sensor
from gaugeflow.operators.canal import canal_observations
from gaugeflow.operators.drivers import ranked_drivers
from gaugeflow.operators.health import document_health
from gaugeflow.operators.readings import clean_readings
from gaugeflow.operators.repair import fill_from_archive, weather_cells, weather_columns
from gaugeflow.operators.snapshot import layout
from gaugeflow.session import materialize, use_utc
from gaugeflow.sources import documents as dc
from gaugeflow.sources.tables import load, small

WEIR = "WEIR-01:cm"


def successes(payloads: DataFrame, tz: str = BERLIN) -> DataFrame:
    """The landed documents that gave at least one value, with the time of the newest reading of gauge and groundwater pages."""
    pages = [(dc.gauge_latest(payloads), "value"), (dc.groundwater_latest(payloads), "level_m")]
    found = [(dc.chart_series(payloads, tz), "percent"), (dc.any_format_points(payloads.where("kind != 'chart_page'"), tz), "percent"),
             (dc.weather_current(payloads), "coalesce(rain_mm, temp_c)"), (dc.weather_series(payloads), "value")]
    made = [df.where(f"{value} is not null").select("payload_id", "ts") for df, value in pages]
    made += [df.where(f"{value} is not null").select("payload_id", F.lit(None).cast("timestamp_ntz").alias("ts")) for df, value in found]
    every = made[0]
    for df in made[1:]:
        every = every.union(df)
    return every.groupBy("payload_id").agg(F.max("ts").alias("reading"))


def source_health(spark: SparkSession, root: str, tz: str = BERLIN) -> DataFrame:
    """Per source of landed documents: failures, the longest failing streak, the longest time without data, stale pages."""
    use_utc(spark)
    payloads = load(spark, root, "payloads")
    good = successes(payloads, tz).withColumn("ok", F.lit(True))
    rows = payloads.select("source", "fetched_at", "payload_id").join(good, "payload_id", "left")
    return document_health(rows.withColumn("ok", F.coalesce("ok", F.lit(False))))


def weather_fill_report(spark: SparkSession, root: str, tz: str = BERLIN) -> DataFrame:
    """Empty weather cells of the snapshot table that the archive repair fills, and those that stay empty, per column and in all ('*')."""
    use_utc(spark)
    snapshots, cols = load(spark, root, "snapshots"), layout(load(spark, root, "column_map"))
    present = set(snapshots.columns)
    fed = {c.name for c, _, _ in weather_columns(cols, present)}
    names = weather_cells(cols, present)
    repaired = fill_from_archive(snapshots, load(spark, root, "forecasts"), cols, tz)
    counts = repaired.agg(F.count("*").alias("rows"), *[x for i, c in enumerate(names) for x in (
        F.count_if(F.col(f"`{c}__filled`") if c in fed else F.lit(False)).alias(f"filled{i}"), F.count_if(F.col(f"`{c}`").isNull()).alias(f"empty{i}"))])

    def line(name: str, which: list[int]):
        return F.struct(F.lit(name).alias("column_name"), *[
            sum((F.col(f"{side}{i}") for i in which), F.lit(0).cast("bigint")).alias(to) for side, to in (("filled", "filled"), ("empty", "still_empty"))])

    return counts.select(F.inline(F.array(*[line(c, [i]) for i, c in enumerate(names)], line("*", list(range(len(names)))))))


def forecast_verification(spark: SparkSession, root: str, tz: str = BERLIN) -> DataFrame:
    """Hourly weather forecasts against the values observed later, per point, variable and whole days ahead.

    A forecast has two times, that of its issue and the one it is valid for. The latter meets the observation, the
    difference of both tells the days ahead.
    """
    use_utc(spark)
    rows = load(spark, root, "forecasts").withColumn("value", F.nanvl("value", F.lit(None).cast("double")))
    newest = F.max(F.struct("issued_at", "pos", "value"))["value"].alias("observed")
    observed = rows.where("origin = 'archive'").groupBy("point", "variable", "ts").agg(newest)
    issue = F.date_trunc("hour", instant_to_local("issued_at", tz))
    ahead = epoch_seconds("ts") - epoch_seconds(issue)
    made = rows.where("origin = 'forecast' and variable != 'precipitation_sum'").select(
        "point", "variable", "ts", "value", F.floor(ahead / 86400).cast("int").alias("lead_day")).where("lead_day >= 0")
    off = F.col("value") - F.col("observed")  # NULL without a pair
    rain, paired = F.col("variable") == "precipitation", off.isNotNull()
    wet = F.when(paired, ((F.col("value") > 0) == (F.col("observed") > 0)).cast("double"))
    total = [F.sum(F.when(paired, F.col(c))) for c in ("value", "observed")]
    return made.join(observed, ["point", "variable", "ts"], "left").groupBy("point", "variable", "lead_day").agg(
        F.count(off).alias("n"), F.avg(off).alias("bias"), F.avg(F.abs(off)).alias("mae"),
        F.try_divide(*total).alias("ratio"), F.avg(wet).alias("wet_agree"),
    ).withColumns({c: F.when(rain, F.col(c)) for c in ("ratio", "wet_agree")})


def noted_days(annotations: DataFrame) -> DataFrame:
    """(day, noted): whether hand-written notes call a day surfable; days without a verdict or with both are left out."""
    text = F.regexp_replace(F.lower("note"), r"(?U)\s+", " ")
    says = F.when(text.contains("nicht surfbar"), False).when(text.contains("surfbar"), True)
    days = annotations.select(F.substring("time", 1, 10).try_cast("date").alias("day"), says.alias("says"), "time")
    days = days.where(F.col("says").isNotNull() & F.col("time").rlike(r"^\d{4}-\d{2}-\d{2}"))
    return days.groupBy("day").agg(F.bool_and("says").alias("noted"), F.bool_or("says").alias("some")).where("noted = some").select("day", "noted")


def usable_calendar(spark: SparkSession, root: str, hours: tuple[int, int] = (8, 20), tz: str = BERLIN) -> DataFrame:
    """Per wave sensor and local day: points measured, usable runs and their lengths, and whether notes agree."""
    use_utc(spark)
    # Written once: days are counted from all levels, runs from the usable ones.
    series = materialize(sensor.sensor_series(load(spark, root, "sensor_log"), tz).select("sensor", "ts", "percent"))
    day = instant_to_local("ts", tz).cast("date").alias("day")
    days = sensor.filter_usable(series, float("-inf"), hours, tz).groupBy("sensor", day).agg(F.count("*").alias("n_points"))
    minutes = (epoch_seconds("end") - epoch_seconds("start")) / 60
    runs = sensor.usable_runs(sensor.filter_usable(series, hours=hours, tz=tz), tz=tz).withColumn("minutes", minutes)
    runs = runs.groupBy("sensor", instant_to_local("start", tz).cast("date").alias("day")).agg(
        F.count("*").alias("runs"), F.sum("minutes").alias("usable_min"), F.max("minutes").alias("longest_min"),
        F.min("start").alias("first_start"), F.max("end").alias("last_end"), F.max("peak").alias("peak"))
    both = days.join(runs, ["sensor", "day"], "left").join(small(noted_days(load(spark, root, "annotations"))), "day", "left")
    both = both.fillna(0, ["runs", "usable_min", "longest_min"])
    return both.select("sensor", "day", "n_points", "runs", "usable_min", "longest_min", "first_start", "last_end", "peak",
                       "noted", (F.col("noted") == (F.col("runs") > 0)).alias("agrees"))


def wave_driver_ranking(spark: SparkSession, root: str, tz: str = BERLIN) -> DataFrame:
    """Every gauge's discharge and every canal's flow by how well it explains the weir's wave level, each at its best delay."""
    use_utc(spark)
    readings, canal = load(spark, root, "readings"), load(spark, root, "canal")
    clean = materialize(clean_readings(readings.where(F.col("series").endswith(":q") | (F.col("series") == WEIR))).select("series", "ts", "value"))
    flows = canal_observations(canal.where(~F.isnan("q_m3s")), tz).select(F.concat(F.lit("canal/"), "canal").alias("candidate"), "ts", F.col("q").alias("value"))
    candidates = clean.where(F.col("series") != WEIR).withColumnRenamed("series", "candidate").unionByName(flows)
    names = readings.where(F.col("series").endswith(":q")).select(F.col("series").alias("candidate"))
    names = names.union(canal.select(F.concat(F.lit("canal/"), "canal"))).distinct()
    return ranked_drivers(candidates, clean.where(F.col("series") == WEIR).withColumnRenamed("series", "name"), names)
