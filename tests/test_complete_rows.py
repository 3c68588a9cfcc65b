"""Rows that must be there without data behind them, and cell text that must survive files."""

from pyspark.sql import functions as F

from gaugeflow.operators.calibrate import best_lag
from gaugeflow.operators.forecast import forecast_anchor, lagged_peak_forecast
from gaugeflow.plans.io_jobs import read_sensor_csv, write_sensor_csv
from gaugeflow.sources.documents import any_format_points


def test_river_without_readings_has_every_tick(spark):
    upstream = spark.createDataFrame([("a", 5.0)], "river string, value double").withColumn("ts", F.timestamp_seconds(F.lit(1_760_000_000)))
    rivers = spark.createDataFrame([("a",), ("b",)], "river string")
    near = lagged_peak_forecast(upstream, [(0.0, 0.0), (10.0, 10.0)], "2025-10-09 12:00:00", keys=rivers)
    ticks = {r.river: r.n for r in near.groupBy("river").agg(F.count("*").alias("n")).collect()}
    assert ticks["a"] == ticks["b"] > 0
    assert forecast_anchor(near, "2025-10-09 12:00:00").count() == 2


def test_every_canal_and_lag_has_a_row_and_one_lag_is_best(spark):
    pairs = spark.createDataFrame([("a", 0.0, float(i), float(i)) for i in range(5)] + [("a", 0.25, float(i), float(2 * i)) for i in range(5)],
                                  "canal string, lag_h double, x double, q double")
    canals = spark.createDataFrame([("a",), ("b",), ("a",)], "canal string")
    rows = best_lag(pairs, canals, [0.0, 0.25, 0.5]).collect()
    assert len(rows) == 6
    assert [r.canal for r in rows if r.best] == ["a"]
    assert all(r.n == 0 and r.r is None for r in rows if r.canal == "b")


def test_cell_spaces_survive_csv(spark, tmp_path):
    log = spark.createDataFrame([(1, "007", " 2026-01-05T10:15:00 ", 5.0, None, "live ")],
                                "row_id long, sensor string, time string, percent double, temp_c double, source string")
    write_sensor_csv(log, str(tmp_path / "csv"))
    raw = spark.read.option("header", True).option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
    assert raw.csv(str(tmp_path / "csv")).first().time == " 2026-01-05T10:15:00 "
    kept, _ = read_sensor_csv(spark, str(tmp_path / "csv"))
    assert [r.source for r in kept.collect()] in (["live "], [])


def test_upload_after_line_break_is_a_bare_array(spark):
    body = '\n [{"time": "2026-01-05T10:15:00", "percent": 4.5}]\n'
    row = [(1, "sensor/a/swell_json", "swell_json", body)]
    pages = spark.createDataFrame(row, "payload_id long, source string, kind string, body string").withColumn("fetched_at", F.current_timestamp())
    assert [r.form for r in any_format_points(pages).collect()] == [1]
