"""The streaming jobs run end to end over landed copies of the tables: the
input is landed as files in time order, the stream processes them with a
checkpoint (available-now trigger), and the job returns the sink's rows."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.functions.clock import BERLIN
from gaugeflow.operators import sensor
from gaugeflow.session import use_utc
from gaugeflow.sinks.files import scratch_folder
from gaugeflow.sources.tables import load
from gaugeflow.streaming import jobs as sj

STATUS_AS_OF = "2026-05-01T00:00:00Z"


def stream_ingest(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Landed payloads streamed once each into typed gauge history rows."""
    use_utc(spark)
    base = base or scratch_folder(spark, "stream-ingest")
    payloads = load(spark, root, "payloads")
    landing = os.path.join(base, "landing")
    sj.land_in_batches(payloads, landing, "fetched_at")
    sink, ckpt = sj.sink_folder(base, "history")
    sj.ingest_history(spark, landing, sink, ckpt, payloads.schema).awaitTermination()
    return sj.read_ingested(spark, sink)


def stream_ingest_rejects(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Rejected cells of each gauge page, counted once while the landed payloads stream in."""
    use_utc(spark)
    base = base or scratch_folder(spark, "stream-rejects")
    payloads = load(spark, root, "payloads")
    landing = os.path.join(base, "landing")
    sj.land_in_batches(payloads, landing, "fetched_at")
    sink, ckpt = sj.sink_folder(base, "rejects")
    sj.ingest_rejects(spark, landing, sink, ckpt, payloads.schema).awaitTermination()
    return spark.read.parquet(sink)


def stream_upsert_despike(spark: SparkSession, root: str, as_of: str = STATUS_AS_OF, base: str | None = None,
                          tz: str = BERLIN, batch_bytes: int = sj.BATCH_BYTES) -> DataFrame:
    """Chart pages streamed into the live series, of which every batch keeps a clean copy current."""
    use_utc(spark)
    base = base or scratch_folder(spark, "stream-live")
    payloads = load(spark, root, "payloads").where(F.col("kind") == "chart_page")
    landing = os.path.join(base, "landing")
    sj.land_in_batches(payloads, landing, "fetched_at")
    stored = sensor.keyed_levels(load(spark, root, "sensor_log").where(F.col("source") == "live"), tz)
    raw, ckpt = sj.sink_folder(base, "raw")
    clean = os.path.join(base, "clean")
    sj.upsert_live_pages(spark, landing, raw, clean, ckpt, payloads.schema, stored, as_of, tz=tz,
                         batch_bytes=batch_bytes).awaitTermination()
    return sj.read_clean(spark, clean)


def stream_usable_sessions(spark: SparkSession, root: str, base: str | None = None, tz: str = BERLIN,
                           min_minutes: float = 30, batch_bytes: int = sj.BATCH_BYTES) -> DataFrame:
    """Sensor rows streamed into usable runs; all are settled, as the input has ended."""
    use_utc(spark)
    base = base or scratch_folder(spark, "stream-sessions")
    log = load(spark, root, "sensor_log")
    landing = os.path.join(base, "landing")
    sj.land_in_batches(log, landing, "row_id")
    sink, ckpt = sj.sink_folder(base, "runs")
    sj.usable_sessions(spark, landing, sink, ckpt, log.schema, tz, min_minutes, batch_bytes=batch_bytes).awaitTermination()
    return sj.read_sessions(spark, sink, settle_hours=None)
