"""Snapshot-table jobs: slots, long series, alignment, assembling runs from
landed documents, and the gauge and weather repairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.functions.clock import BERLIN, instant_to_local
from gaugeflow.operators import repair as rp
from gaugeflow.operators import sensor
from gaugeflow.operators import snapshot as sn
from gaugeflow.operators.canal import canal_local_time
from gaugeflow.session import materialize, use_utc
from gaugeflow.sinks import files
from gaugeflow.sources import documents as dc
from gaugeflow.sources.tables import load


def _layout(spark: SparkSession, root: str) -> list[sn.LayoutColumn]:
    use_utc(spark)
    return sn.layout(load(spark, root, "column_map"))


def assign_slot(spark: SparkSession, root: str, tz: str = BERLIN) -> DataFrame:
    """Each snapshot row's 15-minute slot."""
    cols = _layout(spark, root)
    s = load(spark, root, "snapshots")
    return s.select("site", "collected_at", sn.assign_slot(s, cols, tz=tz).alias("slot"))


def snapshot_to_series(spark: SparkSession, root: str, tz: str = BERLIN) -> DataFrame:
    """The snapshot table unpivoted into long series."""
    cols = _layout(spark, root)
    return sn.snapshot_to_series(load(spark, root, "snapshots"), cols, tz)


def reservoir_fill(spark: SparkSession, root: str) -> DataFrame:
    """Lake level as a percentage of its managed band."""
    use_utc(spark)
    return sn.reservoir_fill(load(spark, root, "snapshots"))


def align_sources(spark: SparkSession, root: str, flow_col: str = "arnfeld_q_m3s", tz: str = BERLIN,
                  step_seconds: int = 900) -> DataFrame:
    """Snapshots, sensor levels, canal flow and notes on one 15-minute local slot."""
    use_utc(spark)

    def slot_of(local):
        return F.timestamp_seconds(F.floor(F.unix_seconds(local.cast("timestamp")) / step_seconds) * step_seconds) \
            .cast("timestamp_ntz")

    snaps = load(spark, root, "snapshots").select(
        slot_of(instant_to_local(sn.collected_instant(), tz)).alias("slot"), F.col(flow_col).alias("v"))
    snaps = snaps.where(F.col("slot").isNotNull()).groupBy("slot").agg(F.avg("v").alias("snapshot_q"))
    levels = sensor.sensor_series(load(spark, root, "sensor_log"), tz).select(
        slot_of(instant_to_local("ts", tz)).alias("slot"), "percent")
    levels = levels.groupBy("slot").agg(F.avg("percent").alias("sensor_level"))
    canal = load(spark, root, "canal").select(slot_of(canal_local_time("time")).alias("slot"), "q_m3s")
    canal = canal.where(F.col("slot").isNotNull()).groupBy("slot").agg(F.avg("q_m3s").alias("canal_q"))
    notes = load(spark, root, "annotations").select(
        F.substring("time", 1, 10).try_cast("date").alias("_date"),
        F.when(F.col("note").isNull(), F.col("event")).otherwise(F.concat_ws(": ", "event", "note")).alias("_t"))
    notes = notes.where(F.col("_date").isNotNull()).groupBy("_date").agg(
        F.array_join(F.array_sort(F.collect_list("_t")), " / ").alias("notes"))
    slots = snaps.join(levels, "slot", "full").join(canal, "slot", "full")
    return slots.withColumn("_date", F.col("slot").cast("date")).join(notes, "_date", "left").select(
        "slot", "snapshot_q", "sensor_level", "canal_q", "notes")


def _assembled(spark: SparkSession, root: str) -> DataFrame:
    cols = _layout(spark, root)
    p = load(spark, root, "payloads")
    return sn.assemble_snapshot(dc.gauge_latest(p), dc.groundwater_latest(p), p, cols)


def assemble_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """One wide row per collecting run from the gauge, lake, station-rain and
    groundwater pages fetched in it."""
    return _assembled(spark, root)


def _run_of(c):
    return F.timestamp_seconds(F.floor(F.unix_seconds(c) / 900) * 900)


def _latest_per_run(rows: DataFrame) -> DataFrame:
    """Rows of the newest payload per run and point (latest fetch, then the
    largest payload id)."""
    r = rows.withColumn("run", _run_of(F.col("fetched_at")))
    pick = r.groupBy("run", "point").agg(F.max(F.struct("fetched_at", "payload_id")).alias("_p"))
    return r.join(pick, ["run", "point"]).where(
        (F.col("fetched_at") == F.col("_p.fetched_at")) & (F.col("payload_id") == F.col("_p.payload_id"))).drop("_p")


def _as_forecasts(rows: DataFrame, issued) -> DataFrame:
    return rows.select("run", "point", issued.alias("issued_at"), "variable", "pos", "ts", "value",
                       F.lit("forecast").alias("origin"))


def append_runs(runs: DataFrame, path: str) -> DataFrame:
    """Append the collecting runs that the table at ``path`` does not hold yet; returns the whole table."""
    stored = files.read_if_there(runs.sparkSession, path)
    new = runs if stored is None else runs.join(stored.select("run"), "run", "left_anti").select(*runs.columns)
    files.append_evolving(new, path)
    return files.read_evolving(runs.sparkSession, path)


def collect_snapshots(spark: SparkSession, root: str, site: str = "main", basin: str = "middle",
                      tz: str = BERLIN, out: str | None = None) -> DataFrame:
    """Append the rows of :func:`collected_runs` to the snapshot table at ``out``, and return the table."""
    return append_runs(collected_runs(spark, root, site, basin, tz), out or files.scratch_folder(spark, "collected"))


def collected_runs(spark: SparkSession, root: str, site: str = "main", basin: str = "middle",
                   tz: str = BERLIN) -> DataFrame:
    """The collecting step per 15-minute run: the assembled gauge, lake,
    station-rain and groundwater row, plus current rain and temperature, 6 h
    and 24 h forecast rain sums, soil moisture at the run's hour, and the
    eight-day area rain of ``basin``, in snapshot layout order."""
    from gaugeflow.operators import forecast as fc

    cols = _layout(spark, root)
    p = load(spark, root, "payloads")
    gauges = sn.assemble_snapshot(dc.gauge_latest(p), dc.groundwater_latest(p), p, cols)
    names = {c.series: c.name for c in cols if c.series}

    cur = _latest_per_run(dc.weather_current(p))
    current = cur.select("run", F.explode(F.array(
        F.struct(F.concat(F.col("point"), F.lit(":rain")).alias("series"), F.col("rain_mm").alias("value")),
        F.struct(F.concat(F.col("point"), F.lit(":temp")).alias("series"), F.col("temp_c").alias("value")),
    )).alias("_e")).select("run", "_e.series", "_e.value")

    series = dc.weather_series(p)
    hourly = _latest_per_run(series.where(F.col("variable").startswith("precipitation")
                                          | F.col("variable").startswith("soil_moisture_")))
    hourly = hourly.where(F.col("variable") != "precipitation_sum")
    as_fc = _as_forecasts(hourly, F.col("fetched_at"))
    sums = fc.horizon_sums(as_fc).join(as_fc.select("point", "issued_at", "run").distinct(), ["point", "issued_at"])
    sum_cells = sums.select("run", F.explode(F.array(
        F.struct(F.concat(F.col("point"), F.lit(":rain6h")).alias("series"), F.col("sum_6h").alias("value")),
        F.struct(F.concat(F.col("point"), F.lit(":rain24h")).alias("series"), F.col("sum_24h").alias("value")),
    )).alias("_e")).select("run", "_e.series", "_e.value")
    soil = fc.value_at_hour(as_fc, tz).join(as_fc.select("point", "issued_at", "run").distinct(),
                                            ["point", "issued_at"])
    soil_cells = soil.select("run", F.explode(F.array(*[
        F.struct(F.concat(F.col("point"), F.lit(":soil_" + layer)).alias("series"), F.col("m_" + layer).alias("value"))
        for layer in fc.SOIL_LAYERS])).alias("_e")).select("run", "_e.series", "_e.value")
    soil_time = soil.groupBy("run").agg(F.max(F.struct("point", "soil_time")).alias("_t")).select(
        "run", F.date_format("_t.soil_time", "yyyy-MM-dd'T'HH:mm").alias("soil_moisture_time"))

    daily = _latest_per_run(series.where(F.col("variable") == "precipitation_sum"))
    area = fc.area_weighted_rain(_as_forecasts(daily, F.col("run")), load(spark, root, "catchment"), basin)
    area_cells = area.select(F.col("issued_at").alias("run"),
                             F.concat(F.lit("area:rain_d"), F.col("day").cast("string")).alias("series"),
                             F.col("rain_mm").alias("value"))
    area_start = area.groupBy(F.col("issued_at").alias("run")).agg(
        F.date_format(F.min("start_date"), "yyyy-MM-dd").alias("forecast_area_rain_start_date"))

    cells = current.unionByName(sum_cells).unionByName(soil_cells).unionByName(area_cells)
    wanted = [c for c in cols if c.series in names and c.kind in ("rain_now", "temp_now", "forecast_sum", "soil",
                                                                   "area_rain")]
    wide = cells.where(F.col("series").isin([c.series for c in wanted])).groupBy("run").pivot(
        "series", [c.series for c in wanted]).agg(F.first("value"))
    wide = wide.select("run", *[F.col(f"`{c.series}`").alias(c.name) for c in wanted])
    out = gauges.join(wide, "run", "left").join(soil_time, "run", "left").join(area_start, "run", "left")
    present = set(out.columns)
    ordered = [F.lit(site).alias("site"), F.date_format("collected_at", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").alias(
        "collected_at")]
    ordered += [F.col(c.name) if c.name in present else F.lit(None).cast("string" if c.kind in ("time", "date")
                                                                              else "double").alias(c.name)
                for c in cols if c.name not in ("site", "collected_at")]
    return out.select("run", *ordered)


def _history(spark: SparkSession, root: str) -> DataFrame:
    return dc.gauge_history(load(spark, root, "payloads"))


def nearest_join(spark: SparkSession, root: str, tz: str = BERLIN) -> DataFrame:
    """Per gauge column and snapshot slot, the history reading at that time or
    the nearest within 8 minutes."""
    cols = _layout(spark, root)
    s = load(spark, root, "snapshots")
    gcols = rp.gauge_columns(cols, set(s.columns))
    hist = rp.column_history(_history(spark, root), gcols)
    slots = s.select(sn.assign_slot(s, cols, tz=tz).alias("slot"))
    return rp.nearest_matches(slots, hist, gcols)


def fill_missing_cells(spark: SparkSession, root: str, tz: str = BERLIN) -> DataFrame:
    """Per snapshot row and gauge column: final value and time, and whether filled."""
    cols = _layout(spark, root)
    return rp.gauge_cells_filled(load(spark, root, "snapshots"), _history(spark, root), cols, tz)


def gauge_history_repair(spark: SparkSession, root: str, tz: str = BERLIN) -> DataFrame:
    """The snapshot table repaired from gauge history pages."""
    cols = _layout(spark, root)
    return rp.gauge_history_repair(load(spark, root, "snapshots"), materialize(_history(spark, root)), cols, tz)


def insert_missing_slots(spark: SparkSession, root: str, tz: str = BERLIN) -> DataFrame:
    """Rows the gauge repair adds for history times no run of the site covers."""
    rep = gauge_history_repair(spark, root, tz)
    rest = [c for c in rep.columns if c not in ("site", "slot", "collected_at", "inserted")]
    return rep.where("inserted").select("site", "slot", "collected_at", *rest)


def change_audit(spark: SparkSession, root: str, tz: str = BERLIN) -> DataFrame:
    """Cells filled per gauge column and rows inserted by the gauge repair."""
    cols = _layout(spark, root)
    before = load(spark, root, "snapshots")
    repaired = materialize(gauge_history_repair(spark, root, tz))
    return rp.change_audit(before, repaired, cols)


def weather_history_repair(spark: SparkSession, root: str, tz: str = BERLIN) -> DataFrame:
    """Snapshot rain, temperature and soil cells filled from the weather archive."""
    cols = _layout(spark, root)
    s = load(spark, root, "snapshots")
    filled = rp.fill_from_archive(s, load(spark, root, "forecasts"), cols, tz)
    return filled.select("site", "collected_at", *rp.weather_cells(cols, set(s.columns)))


def fill_from_hourly(spark: SparkSession, root: str, tz: str = BERLIN) -> DataFrame:
    """Long form of the weather repair: value and filled flag per cell."""
    cols = _layout(spark, root)
    s = load(spark, root, "snapshots")
    filled = rp.fill_from_archive(s, load(spark, root, "forecasts"), cols, tz)
    fed = {c.name for c, _, _ in rp.weather_columns(cols, set(s.columns))}
    cells = F.array(*[F.struct(F.lit(n).alias("column_name"), F.col(n).alias("value"),
                               (F.col(n + "__filled") if n in fed else F.lit(False)).alias("filled"))
                      for n in rp.weather_cells(cols, set(s.columns))])
    return filled.select("site", "collected_at", F.inline(cells))
