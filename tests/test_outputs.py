"""What jobs write beside the rows that they return."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from gaugeflow.functions.clock import BERLIN, format_local_with_offset
from gaugeflow.operators import sensor
from gaugeflow.plans import io_jobs, snapshot_jobs
from gaugeflow.plans.sensor_jobs import numbered_lines
from gaugeflow.session import use_utc
from gaugeflow.sinks import files
from gaugeflow.sources import documents as dc


def tuples(df):
    return sorted(tuple(r) for r in df.collect())


def test_publish_modes(spark, tmp_path):
    old = spark.createDataFrame([(1, None), (2, 5.0)], "id int, v double")
    new = spark.createDataFrame([(1, 4.0), (2, 5.0), (3, None)], "id int, v double")
    target = str(tmp_path / "table")
    old.write.parquet(target)
    for mode, changes in [("dry_run", 2), ("side", 0), ("in_place", 0)]:
        assert files.publish(new, changes, target, mode)["written"] is None
    assert os.listdir(tmp_path) == ["table"]
    assert tuples(spark.read.parquet(files.publish(new, 2, target)["written"])) == tuples(new)
    assert tuples(spark.read.parquet(target)) == tuples(old)
    report = files.publish(new, 2, target, "in_place")
    assert tuples(files.read_published(spark, target)) == tuples(new)
    assert tuples(spark.read.parquet(report["backup"])) == tuples(old)
    second = files.publish(old, 1, target, "in_place")
    assert second["backup"] == report["written"] and tuples(files.read_published(spark, target)) == tuples(old)
    with pytest.raises(ValueError):
        files.publish(new, 2, target, "elsewhere")


def test_readers_find_a_whole_table_wherever_publishing_stops(spark, tmp_path, monkeypatch):
    target = str(tmp_path / "table")
    spark.range(3).write.parquet(target)

    def stop(*_):
        raise KeyboardInterrupt

    seen = []
    with monkeypatch.context() as m:
        m.setattr(files, "_make_current", stop)  # the new version is written, but not yet the current one
        with pytest.raises(KeyboardInterrupt):
            files.publish(spark.range(5), 1, target, "in_place")
        seen.append(files.read_published(spark, target).count())
    broken = spark.range(5).select(F.raise_error(F.lit("made up for the test")).alias("id"))
    with pytest.raises(Exception, match="made up for the test"):
        files.publish(broken, 1, target, "in_place")
    seen.append(files.read_published(spark, target).count())
    reader = files.read_published(spark, target)  # began before the next version and goes on with its own
    files.publish(spark.range(7), 1, target, "in_place")
    assert [*seen, reader.count(), files.read_published(spark, target).count()] == [3, 3, 3, 7]


def test_runs_are_appended_once(spark, tmp_path):
    path = str(tmp_path / "runs")
    hours = [dt.datetime(2026, 1, 1, h) for h in range(3)]
    first = spark.createDataFrame([(hours[0], 1.0), (hours[1], 2.0)], "run timestamp, a double")
    assert snapshot_jobs.append_runs(first, path).count() == 2
    more = spark.createDataFrame([(hours[1], 9.0, 9.0), (hours[2], 3.0, 4.0)], "run timestamp, a double, b double")
    got = snapshot_jobs.append_runs(more, path).orderBy("run").select("a", "b")
    assert [tuple(r) for r in got.collect()] == [(1.0, None), (2.0, None), (3.0, 4.0)]


def test_lines_are_numbered_across_weeks(spark):
    use_utc(spark)
    start = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(s, start + dt.timedelta(hours=7 * i), float(i)) for s, n in [("007", 200), ("b", 1), (None, 60)] for i in range(n)]
    points = spark.createDataFrame(rows, "sensor string, ts timestamp, percent double").repartition(5)
    got = numbered_lines(points).select(F.coalesce("sensor", F.lit("-")), "line_no", "percent")
    assert tuples(got) == sorted((s or "-", int(v) + 1, v) for s, _, v in rows)


PAYLOADS = "payload_id long, source string, kind string, fetched_at timestamp, body string"


def chart_page(labels, level, temp=None):
    """A chart script made up for the test."""
    heat = f"{{ label: 'Temperatur (°C)', data: {json.dumps(temp)} }}" if temp else ""
    return f"<script>labels: {json.dumps(labels)}, datasets: [{{ label: 'Swellhöhe', borderDash: [5, 5], data: {json.dumps(level)} }}, {heat}]</script>"


def test_chart_pages_of_every_form_keep_their_points(spark):
    use_utc(spark)
    labels = ["05.01. 10:00", "05.01. 10:05", "05.01. 10:05"]
    bodies = [chart_page(labels, [1.0, 70.0, 20.0]), chart_page(labels, [1.0, 2.0, 3.0], [4.0, None, 5.0]),
              chart_page(labels, [1.0, 2.0, 3.0], [4.0]), chart_page(labels, [1.0]),
              "<script>labels: [\"05.01. 10:00\"], datasets: [{label: 'Swell'}, {label: 'Temperatur', data: [9]}]</script>"]
    rows = [(i, "sensor/s/chart", "chart_page", dt.datetime(2026, 1, 5, 12 + i), b) for i, b in enumerate(bodies)]
    pages = spark.createDataFrame(rows, PAYLOADS)
    got = [tuple(r) for r in dc.chart_series(pages).orderBy("payload_id", "pos").select("payload_id", "percent", "temp_c").collect()]
    assert got == [(0, 1.0, None), (0, 70.0, None), (0, 20.0, None), (1, 1.0, 4.0), (1, 2.0, None), (1, 3.0, 5.0),
                   (2, 1.0, None), (2, 2.0, None), (2, 3.0, None)]
    assert {r.form for r in dc.any_format_points(pages.where("payload_id < 3")).collect()} == {3}
    # The last of a repeated minute wins, in the merge as in the stream.
    none = spark.createDataFrame([], io_jobs.CSV_SCHEMA)
    merged, _ = io_jobs.sensor_live_merge_frames(pages.where("payload_id = 0"), none)
    assert [r.percent for r in merged.orderBy("ts").collect()] == [1.0, 20.0]


def test_merge_report_counts_levels_and_temperatures(spark):
    use_utc(spark)
    log = [(1, "S", "2026-01-05T10:00:00", 50.0, None, "live"), (2, "S", "2026-01-05T10:00:10", 51.0, 3.0, "live"),
           (3, "S", "2026-01-05T09:00:00", None, 3.0, "live"), (4, "T", "n/a", 1.0, 1.0, "live"), (5, "U", "2026-01-05T09:00:00", 1.0, 1.0, "upload:a")]
    pages = [(1, "sensor/S/chart", "chart_page", dt.datetime(2026, 1, 5, 12), chart_page(["05.01. 10:00", "05.01. 10:05"], [52.0, 53.0], [None, 4.0]))]
    at = [dt.datetime(2026, 1, 5, 9, 5), dt.datetime(2025, 1, 1)]
    gone = spark.createDataFrame([("S", x) for x in at], "sensor string, ts timestamp")
    got = io_jobs.merge_report(spark.createDataFrame(log, io_jobs.CSV_SCHEMA), spark.createDataFrame(pages, PAYLOADS), gone, "2026-01-06T00:00:00Z")
    assert tuples(got) == [("S", "percent", 1, 2, 1, 1, 1, 2, 1), ("S", "temp_c", 2, 1, 1, 0, 0, 0, 3)]


def test_live_merge_report_agrees_with_the_merge(spark, data_root):
    report = io_jobs.live_merge_report(spark, f"{data_root}/sf0.01").where("measure = 'percent'")
    left = io_jobs.sensor_live_merge(spark, f"{data_root}/sf0.01").groupBy("sensor").count()
    assert tuples(report.select("sensor", "n_left")) == tuples(left)
    assert report.where("n_removed > n_removed_full").isEmpty() and not report.where("n_removed_full > 0").isEmpty()


def test_import_report_credits_each_minute_to_the_first_upload(spark, tmp_path):
    use_utc(spark)

    def upload(*points):
        """An upload made up for the test."""
        return json.dumps([{"time": f"2026-01-01T10:{m:02d}", "percent": v} for m, v in points])

    bodies = [upload((0, 1), (5, 2), (10, 90), (15, 2)), "<p>nothing</p>", "[]", upload((5, 3), (20, 4), (25, None)), upload((5, 3), (20, 4), (25, None)), None]
    rows = [(i, "upload/s/x", "swell_json", dt.datetime(2026, 1, 2, 20 - i), b) for i, b in enumerate(bodies)]
    log = [(1, "s", "2026-01-01T10:00:00", 5.0, None, "upload:a"), (2, "s", "2026-01-01T10:20:00", 5.0, None, "live")]
    spark.createDataFrame(rows, PAYLOADS).write.parquet(f"{tmp_path}/payloads.parquet")
    spark.createDataFrame(log, io_jobs.CSV_SCHEMA).write.parquet(f"{tmp_path}/sensor_log.parquet")
    got = tuples(io_jobs.file_import_report(spark, str(tmp_path)))
    assert got == [(0, "s", 1, None, 4, 0, 1, 1, 2), (1, "s", None, "no data", 0, 0, 0, 0, 0), (2, "s", 1, None, 0, 0, 0, 0, 0),
                   (3, "s", 1, None, 3, 1, 0, 0, 2), (4, "s", 1, None, 3, 1, 0, 2, 0), (5, "s", None, "no data", 0, 0, 0, 0, 0)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stored_and_added_minutes_make_the_imported_series(spark, data_root, tmp_path, folder):
    merged = io_jobs.sensor_file_import(spark, f"{data_root}/{folder}", out=str(tmp_path / "out"))
    report = spark.read.parquet(str(tmp_path / "out" / "report"))
    log = spark.read.parquet(f"{data_root}/{folder}/sensor_log.parquet").where("source like 'upload:%'")
    stored = sensor.keyed_levels(log).select("sensor", "ts").distinct().groupBy("sensor").count()
    added = report.groupBy("sensor").agg(F.sum("n_added").alias("count"))
    both = stored.unionByName(added).groupBy("sensor").agg(F.sum("count").alias("n")).where("n > 0")
    assert tuples(both) == tuples(merged.groupBy("sensor").count())
    assert report.count() == spark.read.parquet(f"{data_root}/{folder}/payloads.parquet").where("kind in ('swell_json', 'swell_script', 'chart_page')").count()


def test_live_merge_writes_series_slots_and_report(spark, data_root, tmp_path):
    out = str(tmp_path / "merge")
    got = io_jobs.sensor_live_merge(spark, f"{data_root}/sf0.001", out=out)
    lines = spark.read.option("header", True).schema("line_no long, time string, percent double, sensor string").csv(f"{out}/series")
    want = got.select("sensor", format_local_with_offset("ts", BERLIN).alias("time"), "percent")
    assert tuples(lines.select("sensor", "time", "percent")) == tuples(want)
    for name in ("last_usable_slot", "report"):
        texts = [r.value for r in spark.read.text(f"{out}/{name}").collect()]
        assert {json.loads(x)["sensor"] for x in texts} <= {r.sensor for r in got.select("sensor").distinct().collect()}
        assert texts


def test_gauge_repair_in_place_needs_no_second_run(spark, data_root, tmp_path):
    root, target = f"{data_root}/sf0.01", str(tmp_path / "snapshots.parquet")
    before = spark.read.parquet(f"{root}/snapshots.parquet")
    before.write.parquet(target)
    report = io_jobs.publish_repair(spark, root, "in_place", target, part="gauges").first()
    audit = snapshot_jobs.change_audit(spark, root).where("column_name = '*'").first()
    assert report.changed_cells == audit.filled + audit.inserted > 0
    after = files.read_published(spark, target)
    assert after.columns == before.columns and after.count() == before.count() + audit.inserted
    for name in ("payloads", "column_map"):
        spark.read.parquet(f"{root}/{name}.parquet").write.parquet(str(tmp_path / f"{name}.parquet"))
    again = io_jobs.publish_repair(spark, str(tmp_path), "dry_run", target, part="gauges").first()
    assert again.changed_cells == 0


@pytest.mark.parametrize("query", [io_jobs.sensor_file_import, io_jobs.file_import_report])
def test_uploads_are_decoded_once(spark, data_root, tmp_path, monkeypatch, query):
    plain, calls = dc.decoded_uploads, []
    monkeypatch.setattr(dc, "decoded_uploads", lambda *args: calls.append(args) or plain(*args))
    assert query(spark, f"{data_root}/sf0.001", out=str(tmp_path / "out")).count() > 0
    assert len(calls) == 1


def test_fetch_time_is_converted_once_for_a_document(spark):
    docs = spark.createDataFrame([(1, "swell/A", "chart_page", None, "")], "payload_id long, source string, kind string, fetched_at timestamp, body string")
    assert dc.decoded_uploads(docs)._jdf.queryExecution().optimizedPlan().toString().count("convert_timezone(") == 1
