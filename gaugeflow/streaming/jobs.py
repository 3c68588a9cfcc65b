"""Structured Streaming versions of ingest, live merge and usable sessions.

Each stream writes to a sink folder with a checkpoint, so a stop and restart
processes every landed file exactly once. The batch jobs define the results;
after the whole input has arrived the streams hold the same rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gaugeflow.functions.clock import BERLIN, canonical_minute, instant_to_local
from gaugeflow.operators import despike, sensor
from gaugeflow.session import materialize
from gaugeflow.sinks.files import read_if_there
from gaugeflow.sources import documents as dc

# Landed files that one micro-batch takes at most, in bytes; it takes one file at least.
BATCH_BYTES = 10 * 2**30

def land_in_batches(df: DataFrame, path: str, order_col: str, n_batches: int = 8) -> None:
    """Write a table as ``n_batches`` appends, one after another in ``order_col`` ranges, as documents land over
    time. A stream reads files in the order of their times; a range has as many of them as its size asks for."""
    order = F.coalesce(F.col(order_col).cast("double"), F.lit(float("-inf")))
    shares = [i / n_batches for i in range(1, n_batches)]
    ends = sorted(set(df.select(order.alias("at")).approxQuantile("at", shares, 0.001)))
    mode = "overwrite"
    for low, high in zip([None, *ends], [*ends, None]):
        part = df if low is None else df.where(order > low)
        part = part if high is None else part.where(order <= high)
        part.repartitionByRange(order_col).sortWithinPartitions(order_col).write.mode(mode).parquet(path)
        mode = "append"


def _read_stream(spark: SparkSession, path: str, schema, batch_bytes: int) -> DataFrame:
    return spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes).parquet(path)


def ingest_history(spark: SparkSession, landing: str, sink: str, checkpoint: str, schema,
                   available_now: bool = True, batch_bytes: int = BATCH_BYTES) -> StreamingQuery:
    """Stream landed payloads; every gauge page yields its typed history rows,
    written to ``sink`` (Parquet). A batch has a folder of its own there, so one
    that runs again after a failure replaces its rows instead of adding them.
    Bad or foreign documents yield nothing."""
    def per_batch(batch: DataFrame, batch_id: int) -> None:
        rows = dc.gauge_history(batch).select(
            "payload_id", F.regexp_replace("source", "^gauge/", "").alias("series"), "ts", "value", "fetched_at",
            "rejects")
        rows.write.mode("overwrite").parquet(f"{sink}/batch={batch_id}")

    stream = _read_stream(spark, landing, schema, batch_bytes)
    w = stream.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="15 minutes")
    return w.start()


def read_ingested(spark: SparkSession, sink: str) -> DataFrame:
    return spark.read.parquet(sink).select("payload_id", "series", "ts", "value", "fetched_at")


def ingest_rejects(spark: SparkSession, landing: str, sink: str, checkpoint: str, schema,
                   available_now: bool = True, batch_bytes: int = BATCH_BYTES) -> StreamingQuery:
    """Stream landed payloads; every gauge page with a measurement table adds a row to the table at ``sink``:
    (payload_id, series, fetched_at, rejects).

    Spark's file sink logs which files belong to finished batches, and readers of the folder follow that log. A
    batch that runs again after a failure therefore counts no page twice.
    """
    stream = _read_stream(spark, landing, schema, batch_bytes)
    w = dc.page_rejects(stream).writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="15 minutes")
    return w.start(sink)


LEVELS = "sensor string, ts timestamp, percent double"
LIVE = f"{LEVELS}, temp_c double, row_id bigint, fetched_at timestamp, payload_id bigint, pos int, origin string, day date"


def upsert_live_pages(spark: SparkSession, landing: str, raw_path: str, clean_path: str, checkpoint: str, schema,
                      stored: DataFrame, as_of: str, window_days: float = 14, tz: str = BERLIN,
                      available_now: bool = True, batch_bytes: int = BATCH_BYTES) -> StreamingQuery:
    """Stream chart pages into the live series at ``raw_path``, and keep its cleaned copy at ``clean_path`` current.

    Both are Parquet tables by local date that start from the ``stored`` levels. A micro-batch merges its points
    with the dates it touches and overwrites only these, then cleans them and the dates beside them anew: a block
    can end after midnight. A batch that runs again writes the same rows. :func:`read_clean` reads the result.
    """
    from gaugeflow.plans.io_jobs import live_pages

    only_after = F.timestamp_seconds(F.unix_seconds(F.lit(as_of).cast("timestamp")) - int(window_days * 86400))
    day = instant_to_local("ts", tz).cast("date").alias("day")

    def around(days: DataFrame, n: int) -> DataFrame:
        return days.select(F.explode(F.sequence(F.date_sub("day", n), F.date_add("day", n))).alias("day")).distinct()

    def clean(series: DataFrame) -> DataFrame:
        removed = despike.despike_blocks(series.select("sensor", "ts", "percent"), only_after=only_after)
        return despike.remove_blocks(series.select("sensor", "ts", "percent", "day"), removed)

    if read_if_there(spark, clean_path) is None:
        levels = stored.select("sensor", "ts", "percent", "temp_c", "row_id", F.lit(None).cast("timestamp").alias("fetched_at"),
                               F.lit(None).cast("long").alias("payload_id"), F.lit(None).cast("int").alias("pos"), F.lit("existing").alias("origin"), day)
        _overwrite_days(_newest(levels), raw_path)
        _overwrite_days(clean(spark.read.schema(LIVE).parquet(raw_path)), clean_path)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        pages = live_pages(batch, tz).select("sensor", "ts", "percent", "temp_c", F.lit(None).cast("long").alias("row_id"),
                                             "fetched_at", "payload_id", "pos", F.lit("incoming").alias("origin"), day)
        pages = materialize(pages)
        touched = materialize(pages.select("day").distinct())
        earlier = session.read.schema(LIVE).parquet(raw_path).join(touched, "day", "left_semi")
        _overwrite_days(_newest(earlier.unionByName(pages)), raw_path)
        # One more day on either side shows the blocks that reach into the days to clean.
        series = materialize(session.read.schema(LIVE).parquet(raw_path).join(around(touched, 2), "day", "left_semi"))
        days = materialize(around(touched, 1).join(series.select("day"), "day", "left_semi"))
        kept = materialize(clean(series).join(days, "day", "left_semi"))
        # A day that lost all its points keeps a row without an instant, which replaces what it held before.
        emptied = days.join(kept.select("day"), "day", "left_anti")
        _overwrite_days(kept.unionByName(emptied, allowMissingColumns=True), clean_path)

    stream = _read_stream(spark, landing, schema, batch_bytes)
    w = stream.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="15 minutes")
    return w.start()


def _newest(rows: DataFrame) -> DataFrame:
    """One row per sensor and minute: any page's level before stored ones, then the latest fetch, the largest
    payload id, the last position in its page and the smallest row id. Rows keep where they came from, so later batches can merge them again."""
    rank = [(F.col("origin") == "incoming").alias("_page"), F.unix_micros("fetched_at").alias("_at"),
            F.col("payload_id").alias("_payload"), F.col("pos").alias("_pos"), (-F.col("row_id")).alias("_row")]
    rest = ["percent", "temp_c", "row_id", "fetched_at", "payload_id", "pos", "origin"]
    best = rows.groupBy("sensor", "ts", "day").agg(F.max(F.struct(*rank, *rest)).alias("_b"))
    return best.select("sensor", "ts", *[F.col("_b")[c].alias(c) for c in rest], "day")


def _overwrite_days(rows: DataFrame, path: str) -> None:
    """Replace the dates that ``rows`` hold; they are computed first, as they may come from the same table."""
    (materialize(rows).hint("rebalance", "day").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path))


def read_clean(spark: SparkSession, path: str) -> DataFrame:
    """The cleaned live series: (sensor, ts, percent)."""
    return spark.read.schema(LEVELS).parquet(path).where(F.col("ts").isNotNull()).select("sensor", "ts", "percent")


POINTS = "sensor string, ts timestamp, percent double, row_id bigint, day date, batch bigint"
DAYS = "sensor string, day date, newest timestamp, runs array<struct<start:timestamp,end:timestamp,peak:double>>, batch bigint"


def usable_sessions(spark: SparkSession, landing: str, sink: str, checkpoint: str, schema, tz: str = BERLIN,
                    min_minutes: float = 30, available_now: bool = True,
                    batch_bytes: int = BATCH_BYTES) -> StreamingQuery:
    """Keep the usable runs of every sensor current from a stream of its rows.

    A run lies within one local day. Each micro-batch stores its points by day and derives the runs of the days
    it touches anew from all their points, so rows may come any time late. It writes to folders of its own: one
    that runs again after a failure replaces what it wrote. :func:`read_sessions` takes the newest runs of a day.
    """
    def per_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        day = instant_to_local("ts", tz).cast("date")
        points = sensor.keyed_levels(batch, tz).select("sensor", "ts", "percent", "row_id", day.alias("day"))
        points.repartition("day").write.mode("overwrite").partitionBy("day").parquet(f"{sink}/points/batch={batch_id}")
        stored = session.read.schema(POINTS).parquet(f"{sink}/points")
        touched = stored.where(F.col("batch") == batch_id).select("sensor", "day").distinct()
        series = stored.join(touched, ["sensor", "day"], "left_semi").groupBy("sensor", "day", "ts").agg(
            F.min(F.struct("row_id", "percent"))["percent"].alias("percent"))
        newest = series.groupBy("sensor", "day").agg(F.max("ts").alias("newest"))
        runs = sensor.usable_runs(sensor.filter_usable(series, tz=tz), min_minutes=min_minutes, tz=tz)
        runs = runs.groupBy("sensor", instant_to_local("start", tz).cast("date").alias("day")).agg(
            F.collect_list(F.struct("start", "end", "peak")).alias("runs"))
        newest.join(runs, ["sensor", "day"], "left").write.mode("overwrite").parquet(f"{sink}/days/batch={batch_id}")

    stream = _read_stream(spark, landing, schema, batch_bytes)
    w = stream.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="15 minutes")
    return w.start()


def read_sessions(spark: SparkSession, sink: str, settle_hours: float | None = 72) -> DataFrame:
    """The usable runs that :func:`usable_sessions` has found: (sensor, start, end, peak).

    A run is settled, and shown, once its sensor has levels ``settle_hours`` past its end. With None every run
    counts as settled, as it does when the input has ended.
    """
    days = spark.read.schema(DAYS).parquet(f"{sink}/days")
    last = days.groupBy("sensor", "day").agg(F.max_by(F.struct("newest", "runs"), "batch").alias("_d"))
    runs = last.select("sensor", F.inline("_d.runs"))
    if settle_hours is None:
        return runs
    newest = last.groupBy("sensor").agg(F.max("_d.newest").alias("newest"))
    settled = F.unix_seconds("end") + settle_hours * 3600 <= F.unix_seconds("newest")
    return runs.join(newest, "sensor").where(settled).select("sensor", "start", "end", "peak")


def sink_folder(base: str, name: str) -> tuple[str, str]:
    return os.path.join(base, name), os.path.join(base, name + "-checkpoint")
