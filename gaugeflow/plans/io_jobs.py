"""Jobs that merge fetched or uploaded sensor documents into stored series,
and jobs that write or read files (exports, repairs, CSV and document folders).

File outputs go to a new folder under the shared checkpoint folder unless a
target folder is passed.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from gaugeflow.functions.clock import BERLIN, canonical_minute, local_to_instant, round_half_up_minute
from gaugeflow.operators import despike, sensor
from gaugeflow.operators.repair import fill_from_archive, repaired_snapshots, weather_columns
from gaugeflow.operators.snapshot import layout
from gaugeflow.plans.sensor_jobs import numbered_lines
from gaugeflow.session import materialize, use_utc
from gaugeflow.sinks import files
from gaugeflow.sources import documents as dc
from gaugeflow.sources.tables import load

STATUS_AS_OF = "2026-05-01T00:00:00Z"


def merge_pages(stored: DataFrame, pages: DataFrame) -> DataFrame:
    """Per (sensor, minute): any page beats stored rows; among pages the latest
    fetch, then the largest payload id, then the last position wins; among
    stored rows the smallest row id. ``stored`` is keyed sensor_log rows;
    ``pages`` is (sensor, ts, percent, temp_c, fetched_at, payload_id, pos).
    Output (sensor, ts, percent, temp_c, origin)."""
    inc_rank = F.struct(F.unix_micros("fetched_at").alias("f"), F.col("payload_id").alias("p"), F.col("pos").alias("i"))
    ex_rank = F.struct(F.lit(0).cast("long").alias("f"), (-F.col("row_id")).alias("p"), F.lit(0).alias("i"))
    return sensor.upsert(stored, pages, ["sensor", "ts"], ["percent", "temp_c"], ex_rank, inc_rank)


def live_pages(payloads: DataFrame, tz: str = BERLIN) -> DataFrame:
    """Chart pages as minute-keyed points with a level."""
    pts = dc.chart_series(payloads, tz)
    return pts.select(
        "sensor", round_half_up_minute(local_to_instant("ts", tz)).alias("ts"), "percent", "temp_c",
        "fetched_at", "payload_id", "pos").where(F.col("percent").isNotNull())


def recent(as_of: str, window_days: float | None) -> Column:
    """Whether ``ts`` lies in the last ``window_days`` before ``as_of`` or later; with None every time does."""
    if window_days is None:
        return F.lit(True)
    return F.col("ts") >= F.timestamp_seconds(F.unix_seconds(F.lit(as_of).cast("timestamp")) - int(window_days * 86400))


def sensor_live_merge_frames(payloads: DataFrame, log: DataFrame, tz: str = BERLIN) -> tuple[DataFrame, DataFrame]:
    """(merged, false levels): the live series merged with fetched chart pages, and
    the points of false-level blocks in all of its history."""
    stored = sensor.keyed_levels(log.where(F.col("source") == "live"), tz)
    # Written once: the block search reads the merged series in several branches.
    merged = materialize(merge_pages(stored, live_pages(payloads, tz)))
    return merged, materialize(despike.despike_blocks(merged.select("sensor", "ts", "percent")))


def write_series(points: DataFrame, out: str, tz: str = BERLIN) -> None:
    """Write each sensor's series, ordered by instant, to ``<out>/series`` and its last usable slot beside it."""
    files.export_sensor_csv(numbered_lines(points, tz), os.path.join(out, "series"))
    runs = sensor.usable_runs(sensor.filter_usable(points, tz=tz), tz=tz)
    files.write_slot_summary(sensor.last_usable_slot(runs), os.path.join(out, "last_usable_slot"), tz)


MEASURES = ("percent", "temp_c")


def merge_report(log: DataFrame, payloads: DataFrame, false_levels: DataFrame, as_of: str = STATUS_AS_OF,
                 window_days: float | None = 14, tz: str = BERLIN) -> DataFrame:
    """What merging fetched chart pages changes per sensor and measure (level and temperature, each without its own
    NULLs): minutes stored, incoming, added and replaced, points removed as false levels within the window and in all
    history, and points left. Temperatures are never removed."""
    def minutes(rows: DataFrame, ts: Column, side: str) -> DataFrame:
        cells = F.inline(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("value")) for m in MEASURES]))
        known = rows.select("sensor", ts.alias("ts"), cells).where("ts is not null and value is not null")
        return known.select("sensor", "measure", "ts", F.lit(side).alias("side"))

    stored = minutes(log.where("source = 'live'"), canonical_minute("time", tz), "stored")
    pages = minutes(dc.chart_series(payloads, tz), round_half_up_minute(local_to_instant("ts", tz)), "incoming")
    both = stored.union(pages).groupBy("sensor", "measure", "ts").agg(
        F.bool_or(F.col("side") == "stored").alias("old"), F.bool_or(F.col("side") == "incoming").alias("new"))
    counts = both.groupBy("sensor", "measure").agg(
        F.count_if("old").alias("n_stored"), F.count_if("new").alias("n_incoming"),
        F.count_if(~F.col("old")).alias("n_added"), F.count_if(F.col("old") & F.col("new")).alias("n_replaced"))
    gone = false_levels.groupBy("sensor").agg(F.count_if(recent(as_of, window_days)).alias("n_removed"), F.count("*").alias("n_removed_full"))
    gone = gone.withColumn("measure", F.lit("percent"))
    removed, full = (F.coalesce(c, F.lit(0)) for c in ("n_removed", "n_removed_full"))
    return counts.join(gone, ["sensor", "measure"], "left").select(
        "sensor", "measure", "n_stored", "n_incoming", "n_added", "n_replaced", removed.alias("n_removed"),
        full.alias("n_removed_full"), (F.col("n_stored") + F.col("n_added") - removed).alias("n_left"))


def sensor_live_merge(spark: SparkSession, root: str, as_of: str = STATUS_AS_OF, tz: str = BERLIN,
                      window_days: float | None = 14, out: str | None = None) -> DataFrame:
    """Each sensor's stored live series merged with the fetched chart pages,
    recent false-level blocks removed: (sensor, ts, percent).

    ``window_days`` None cleans the whole series. The series, each sensor's last
    usable slot and the counts of :func:`merge_report` are written under ``out``.
    """
    use_utc(spark)
    out = out or files.scratch_folder(spark, "live-merge")
    log, payloads = load(spark, root, "sensor_log"), load(spark, root, "payloads")
    merged, false_levels = sensor_live_merge_frames(payloads, log, tz)
    removed = false_levels.where(recent(as_of, window_days))
    clean = materialize(despike.remove_blocks(merged.select("sensor", "ts", "percent"), removed))
    write_series(clean, out, tz)
    report = merge_report(log, payloads, false_levels, as_of, window_days, tz)
    report.coalesce(1).write.mode("overwrite").json(os.path.join(out, "report"))
    return clean


def live_merge_report(spark: SparkSession, root: str, as_of: str = STATUS_AS_OF, tz: str = BERLIN) -> DataFrame:
    """What merging the fetched chart pages changes per sensor and measure, without writing the series."""
    use_utc(spark)
    log, payloads = load(spark, root, "sensor_log"), load(spark, root, "payloads")
    _, false_levels = sensor_live_merge_frames(payloads, log, tz)
    return merge_report(log, payloads, false_levels, as_of, tz=tz)


def upload_elements(decoded: DataFrame, tz: str = BERLIN) -> DataFrame:
    """Every element of decoded documents: (payload_id, pos, percent, fetched_at, sensor, ts), an unparsable time being NULL."""
    pts = dc.decoded_points(decoded).where(F.col("form").isNotNull())
    return pts.select("payload_id", "pos", "percent", "fetched_at",
                      F.get(F.split("source", "/"), 1).alias("sensor"), canonical_minute("time", tz).alias("ts"))


def upload_points(elements: DataFrame) -> DataFrame:
    """Elements with a level and a time, point spikes dropped within each upload in
    document order: (payload_id, pos, percent, fetched_at, sensor, ts)."""
    pts = elements.where(F.col("percent").isNotNull() & F.col("ts").isNotNull())
    return despike.despike_points(pts, ["payload_id"], order="pos", chunk=F.lit(0))


def import_report(decoded: DataFrame, elements: DataFrame, stored: DataFrame, kept: DataFrame) -> DataFrame:
    """What each uploaded document brought, or why it failed: (payload_id, sensor, form, reason, n_read, n_unusable,
    n_spikes, n_added, n_replaced).

    ``decoded`` holds the documents as :func:`gaugeflow.sources.documents.decoded_uploads` gives them,
    ``elements`` what :func:`upload_elements` found in them, ``stored`` the minutes (sensor, ts) known before, ``kept`` the uploads' points without spikes. Every new
    minute is credited to the earliest upload that has it, by one aggregate over all uploads.
    """
    documents = decoded.select(
        "payload_id", F.get(F.split("source", "/"), 1).alias("sensor"), F.col("_c.form").cast("int").alias("form"),
        F.when(F.col("_c").isNull(), "no data").alias("reason"))
    good = F.col("percent").isNotNull() & F.col("ts").isNotNull()
    read = elements.groupBy("payload_id").agg(
        F.count("*").alias("n_read"), F.count_if(~good).alias("n_unusable"))
    minutes = kept.groupBy("payload_id", "fetched_at", "sensor", "ts").agg(F.count("*").alias("n"))
    own = minutes.groupBy("payload_id").agg(F.sum("n").alias("n_kept"), F.count("*").alias("n_minutes"))
    earliest = minutes.groupBy("sensor", "ts").agg(F.min(F.struct("fetched_at", "payload_id"))["payload_id"].alias("payload_id"))
    added = earliest.join(stored.select("sensor", "ts"), ["sensor", "ts"], "left_anti").groupBy("payload_id").agg(F.count("*").alias("n_added"))
    joined = documents
    for part in (read, own, added):
        joined = joined.join(part, "payload_id", "left")
    joined = joined.fillna(0, ["n_read", "n_unusable", "n_kept", "n_minutes", "n_added"])
    return joined.select(
        "payload_id", "sensor", "form", "reason", "n_read", "n_unusable",
        (F.col("n_read") - F.col("n_unusable") - F.col("n_kept")).alias("n_spikes"), "n_added",
        (F.col("n_minutes") - F.col("n_added")).alias("n_replaced"))


def _imported(spark: SparkSession, root: str, tz: str, out: str | None) -> tuple[DataFrame, DataFrame]:
    """The merged manual series and the report on its uploads, after writing both under ``out``."""
    use_utc(spark)
    out = out or files.scratch_folder(spark, "file-import")
    log, payloads = load(spark, root, "sensor_log"), load(spark, root, "payloads")
    stored = sensor.keyed_levels(log.where(F.col("source").startswith("upload:")), tz)
    # Written once: decoding and parsing times take the most time, and the merge and the report read their results.
    decoded = materialize(dc.decoded_uploads(payloads, tz))
    elements = materialize(upload_elements(decoded, tz))
    points = materialize(upload_points(elements))
    merged = materialize(merge_pages(stored, points.withColumn("temp_c", F.lit(None).cast("double"))).select("sensor", "ts", "percent"))
    write_series(merged, out, tz)
    import_report(decoded, elements, stored, points).write.mode("overwrite").parquet(os.path.join(out, "report"))
    return merged, spark.read.parquet(os.path.join(out, "report"))


def sensor_file_import(spark: SparkSession, root: str, tz: str = BERLIN, out: str | None = None) -> DataFrame:
    """Uploaded sensor documents upserted into the stored manual series: (sensor, ts, percent).

    The series, last usable slots and a report on every document are written under ``out``.
    """
    return _imported(spark, root, tz, out)[0]


def file_import_report(spark: SparkSession, root: str, tz: str = BERLIN, out: str | None = None) -> DataFrame:
    """The import of :func:`sensor_file_import`, of which this returns the report on every document."""
    return _imported(spark, root, tz, out)[1]


def export_ordered(spark: SparkSession, root: str, out: str | None = None, tz: str = BERLIN) -> DataFrame:
    """Write each sensor's series as headed CSV ordered by instant with local
    times and offsets, plus the last-usable-slot summary; returns the rows
    written, read back from the files."""
    out = out or files.scratch_folder(spark, "sensor-export")
    write_series(materialize(sensor.sensor_series(load(spark, root, "sensor_log"), tz)), out, tz)
    schema = StructType([StructField("line_no", LongType()), StructField("time", StringType()),
                         StructField("percent", DoubleType()), StructField("sensor", StringType())])
    back = spark.read.schema(schema).option("header", True).csv(os.path.join(out, "series"))
    return back.select(F.col("sensor").cast("string").alias("sensor"), "line_no", "time", "percent")


def publish_repair(spark: SparkSession, root: str, mode: str = "side", target: str | None = None,
                   tz: str = BERLIN, part: str = "weather") -> DataFrame:
    """Publish the repair of the snapshot table's ``weather`` or ``gauges`` (dry run, side table or in place with
    a backup); nothing is written without changes. Returns a one-row report, in which an added row counts as
    one changed cell."""
    use_utc(spark)
    snaps = load(spark, root, "snapshots")
    cols = layout(load(spark, root, "column_map"))
    if part == "gauges":
        repaired = repaired_snapshots(snaps, materialize(dc.gauge_history(load(spark, root, "payloads"))), cols, tz)
    elif part == "weather":
        filled = fill_from_archive(snaps, load(spark, root, "forecasts"), cols, tz)
        flags = [c.name + "__filled" for c, _, _ in weather_columns(cols, set(snaps.columns))]
        repaired = filled.withColumn("changes", sum((F.col(f).cast("int") for f in flags), F.lit(0))).drop(*flags)
    else:
        raise ValueError(f"unknown part {part!r}")
    repaired = materialize(repaired)
    if target is None:
        target = files.scratch_folder(spark, "snapshots")
        snaps.write.parquet(target)
    report = files.publish(repaired.drop("changes"), repaired.agg(F.sum("changes")).first()[0] or 0, target, mode)
    return spark.createDataFrame(
        [(report["mode"], report["target"], report["changes"], report["written"])],
        "mode string, target string, changed_cells long, written string")


CSV_SCHEMA = StructType([
    StructField("row_id", LongType()), StructField("sensor", StringType()), StructField("time", StringType()),
    StructField("percent", DoubleType()), StructField("temp_c", DoubleType()), StructField("source", StringType()),
])


# White space at the edges of cells belongs to the data.
KEEP_SPACES = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def write_sensor_csv(log: DataFrame, path: str) -> None:
    """sensor_log as headed, quoted CSV, one file per sensor in ``<path>/<sensor>``."""
    (log.select("row_id", "sensor", "time", "percent", "temp_c", "source")
     .withColumn("_file", F.col("sensor")).repartition("_file")
     .write.mode("overwrite").partitionBy("_file").option("header", True).option("quoteAll", True)
     .option("escape", '"').options(**KEEP_SPACES).csv(path))


def read_sensor_csv(spark: SparkSession, path: str, sensors: list[str] | None = None,
                    tz: str = BERLIN) -> tuple[DataFrame, DataFrame]:
    """Read sensor CSV files with an explicit schema: (kept rows, skipped count).

    Empty cells read as NULL; rows whose time does not parse are skipped and
    counted. A sensor without a file gives no rows.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    paths = []
    names = sensors
    if names is None:
        base = jvm.org.apache.hadoop.fs.Path(path)
        fs = base.getFileSystem(conf)
        names = [st.getPath().getName().split("=", 1)[1] for st in fs.listStatus(base)
                 if st.isDirectory() and st.getPath().getName().startswith("_file=")]
    for name in names:
        p = jvm.org.apache.hadoop.fs.Path(os.path.join(path, f"_file={name}"))
        if p.getFileSystem(conf).exists(p):
            paths.append(os.path.join(path, f"_file={name}"))
    if not paths:
        empty = spark.createDataFrame([], CSV_SCHEMA)
        return empty, spark.createDataFrame([(0,)], "skipped long")
    raw = spark.read.schema(CSV_SCHEMA).option("header", True).option("escape", '"').options(**KEEP_SPACES).csv(paths)
    parsed = raw.withColumn("_ok", canonical_minute("time", tz).isNotNull())
    kept = parsed.where("_ok").drop("_ok")
    skipped = parsed.agg(F.count_if(~F.col("_ok")).alias("skipped"))
    return kept, skipped


def scan_csv(spark: SparkSession, root: str, out: str | None = None, tz: str = BERLIN) -> DataFrame:
    """sensor_log exported as per-sensor CSV files and read back by name."""
    use_utc(spark)
    out = out or files.scratch_folder(spark, "sensor-csv")
    log = load(spark, root, "sensor_log")
    write_sensor_csv(log, out)
    kept, _ = read_sensor_csv(spark, out, None, tz)
    return kept


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """A folder of saved documents as (payload_id, kind, body): the id from the
    file name, the kind from the folder, the body byte for byte (UTF-8). An
    empty file gives an empty body."""
    raw = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("path", "content")
    # The binary file source skips empty files.
    raw = raw.unionByName(files.empty_files(spark, path).withColumn("content", F.lit("").cast("binary")))
    name = F.element_at(F.split("path", "/"), -1)
    kind = F.element_at(F.split("path", "/"), -2)
    return raw.select(F.regexp_extract(name, r"^(\d+)\.", 1).cast("long").alias("payload_id"), kind.alias("kind"),
                      F.decode("content", "UTF-8").alias("body"))


def scan_payloads(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Payload documents saved as files and read back whole."""
    use_utc(spark)
    out = out or files.scratch_folder(spark, "documents")
    files.land_documents(load(spark, root, "payloads"), out)
    return read_documents(spark, out)
