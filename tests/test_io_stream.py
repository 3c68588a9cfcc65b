import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from gaugeflow.operators import sensor
from gaugeflow.plans import io_jobs, stream_jobs
from gaugeflow.session import use_utc
from gaugeflow.sinks import files
from gaugeflow.sources import documents as dc
from gaugeflow.sources.tables import load
from gaugeflow.streaming import jobs as sj


def test_append_evolving_prefix_rule(spark, tmp_path):
    path = str(tmp_path / "table")
    files.append_evolving(spark.createDataFrame([(1, 2)], "a int, b int"), path)
    files.append_evolving(spark.createDataFrame([(3, 4, 5)], "a int, b int, c int"), path)
    rows = sorted(tuple(r) for r in files.read_evolving(spark, path).select("a", "b", "c").collect())
    assert rows == [(1, 2, None), (3, 4, 5)]
    with pytest.raises(files.SchemaChangeError):
        files.append_evolving(spark.createDataFrame([(6, 7)], "b int, a int"), path)
    with pytest.raises(files.SchemaChangeError):
        files.append_evolving(spark.createDataFrame([(6, 7, 8)], "a int, b int, d int"), path)


def test_upsert_rules(spark):
    use_utc(spark)
    rows = [(1, "S", "2026-05-03T10:15:00", 1.0, None, "live"), (2, "S", "2026-05-03T10:15:20", 2.0, None, "live"),
            (3, "T", "2026-05-03T10:15:00", 1.0, None, "live"), (4, "T", "2026-05-03T10:15:00", 2.0, None, "live"),
            (5, "T", "2026-05-03T10:14:50", 3.0, None, "upload:a"), (6, "T", "2026-05-03T10:15:00", 4.0, None, "upload:b")]
    log = spark.createDataFrame(rows, "row_id long, sensor string, time string, percent double, temp_c double, source string")
    got = {(r.sensor, r.percent, r.origin) for r in sensor.upsert_sensor_log(log).collect()}
    assert got == {("S", 1.0, "existing"), ("T", 4.0, "incoming")}


def test_documents_round_trip(spark, tmp_path):
    # Made-up documents for the test, with non-ASCII text, line breaks and an empty body.
    rows = [(1, "gauge/x/q", "gauge_page", dt.datetime(2026, 1, 1), "<p>Gewässer\r\nÜber &amp; unter</p>"),
            (2, "sensor/s/swell_json", "swell_json", dt.datetime(2026, 1, 1), '[{"time": "2026-01-01T10:00", "percent": 1}]'),
            (3, "gauge/x/q", "junk", dt.datetime(2026, 1, 1), ""),
            (4, "gauge/x/q", "junk", dt.datetime(2026, 1, 1), None)]
    p = spark.createDataFrame(rows, "payload_id long, source string, kind string, fetched_at timestamp, body string")
    out = str(tmp_path / "docs")
    assert files.land_documents(p, out) == 3
    back = {r.payload_id: (r.kind, r.body) for r in io_jobs.read_documents(spark, out).collect()}
    assert back == {1: ("gauge_page", rows[0][4]), 2: ("swell_json", rows[1][4]), 3: ("junk", "")}


def test_sensor_csv_round_trip(spark, tmp_path):
    use_utc(spark)
    rows = [(1, "S", "2026-05-03T10:15:00", 50.5, None, "upload:a,b.html"), (2, "S", "n/a", 1.0, 2.0, "live"),
            (3, "T", "2026-05-03T10:20:00+02:00", None, 3.0, "live")]
    log = spark.createDataFrame(rows, io_jobs.CSV_SCHEMA)
    out = str(tmp_path / "csv")
    io_jobs.write_sensor_csv(log, out)
    kept, skipped = io_jobs.read_sensor_csv(spark, out, ["S", "T", "missing"])
    assert sorted(tuple(r) for r in kept.collect()) == [tuple(rows[0]), tuple(rows[2])]
    assert skipped.first()[0] == 1
    none, _ = io_jobs.read_sensor_csv(spark, out, ["missing"])
    assert none.count() == 0


def test_stream_ingest_restart_equals_batch(spark, data_root, tmp_path):
    use_utc(spark)
    payloads = load(spark, f"{data_root}/sf0.01", "payloads")
    cut = payloads.approxQuantile("payload_id", [0.5], 0.0)[0]
    landing = str(tmp_path / "landing")
    sink, ckpt = sj.sink_folder(str(tmp_path), "history")
    sj.land_in_batches(payloads.where(F.col("payload_id") <= cut), os.path.join(landing, "a"), "fetched_at", 3)
    # the stream reads the landing folder; the second half lands after a stop
    src = landing + "/*"
    sj.ingest_history(spark, src, sink, ckpt, payloads.schema, batch_bytes=1).awaitTermination()
    first = sj.read_ingested(spark, sink).count()
    sj.land_in_batches(payloads.where(F.col("payload_id") > cut), os.path.join(landing, "b"), "fetched_at", 3)
    sj.ingest_history(spark, src, sink, ckpt, payloads.schema, batch_bytes=1).awaitTermination()
    sj.ingest_history(spark, src, sink, ckpt, payloads.schema, batch_bytes=1).awaitTermination()
    got = sj.read_ingested(spark, sink)
    want = dc.gauge_history(payloads).select(
        "payload_id", F.regexp_replace("source", "^gauge/", "").alias("series"), "ts", "value", "fetched_at")
    assert 0 < first < got.count()
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_stream_live_merge_equals_batch(spark, data_root, tmp_path):
    root = f"{data_root}/sf0.01"
    got = stream_jobs.stream_upsert_despike(spark, root, base=str(tmp_path), batch_bytes=1)
    want = io_jobs.sensor_live_merge(spark, root)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_stream_sessions_equal_batch(spark, data_root, tmp_path):
    from gaugeflow.plans import sensor_jobs
    root = f"{data_root}/sf0.01"
    got = stream_jobs.stream_usable_sessions(spark, root, base=str(tmp_path), batch_bytes=1)
    want = sensor_jobs.usable_runs(spark, root)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_late_rows_and_repeated_batches_leave_the_same_runs(spark, tmp_path):
    use_utc(spark)
    # Two hours of made-up usable levels, then one from a week later; the first hour comes last.
    times = [f"2026-03-02T{10 + i // 12}:{i % 12 * 5:02d}:00" for i in range(24)] + ["2026-03-09T10:00:00"]
    rows = [((i + 13) % 25, "S", time, 60.0 + i, None, "live") for i, time in enumerate(times)]
    log = spark.createDataFrame(rows, io_jobs.CSV_SCHEMA)
    landing, (sink, ckpt) = str(tmp_path / "landing"), sj.sink_folder(str(tmp_path), "runs")
    sj.land_in_batches(log, landing, "row_id", 5)
    for checkpoint in (ckpt, ckpt + "-again"):  # a new checkpoint runs every batch once more
        sj.usable_sessions(spark, landing, sink, checkpoint, log.schema, batch_bytes=1).awaitTermination()
        got = [tuple(r) for r in sj.read_sessions(spark, sink).selectExpr("sensor", "string(start)", "string(end)", "peak").collect()]
        assert got == [("S", "2026-03-02 09:00:00", "2026-03-02 10:55:00", 83.0)]
    assert sj.read_sessions(spark, sink, settle_hours=24 * 30).count() == 0


def test_tasks_find_empty_files_in_every_folder(spark, tmp_path):
    for name, text in (("a/1.html", ""), ("a/2.html", "x"), ("b/3.json", ""), ("c/4.json", "[]")):
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(text)
    found = [r.path for r in files.empty_files(spark, str(tmp_path)).collect()]
    assert sorted(found) == [f"{tmp_path}/a/1.html", f"{tmp_path}/b/3.json"]
