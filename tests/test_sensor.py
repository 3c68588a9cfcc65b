import datetime as dt

import pytest
from pyspark.sql import functions as F

from gaugeflow.operators import despike, sensor
from gaugeflow.plans import sensor_jobs
from gaugeflow.session import use_utc
from tests.models import blocks_model, runs_model

UTC = dt.timezone.utc


def _ts(s):
    return dt.datetime.fromisoformat(s).replace(tzinfo=UTC)


def _series(spark, values, start="2026-05-03T10:00:00", step_min=5, sensor_name="S"):
    t0 = _ts(start)
    rows = [(sensor_name, t0 + dt.timedelta(minutes=step_min * i), float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "sensor string, ts timestamp, percent double")


def test_canonical_minute_forms(spark):
    use_utc(spark)
    rows = [(1, "2026-07-14T16:36:07.321415+02:00"), (2, "2026-07-14T16:36:00"), (3, "2026-07-14T16:36:30"),
            (4, "n/a"), (5, "31.02.2026 10:00"), (6, " 2026-01-05T10:15:00 "), (7, "2026-10-25T02:30:00"),
            (8, "2026-03-29T02:30:00"), (9, "2026-07-14T14:36:00Z"), (10, "")]
    df = spark.createDataFrame(rows, "row_id long, time string")
    from gaugeflow.functions.clock import canonical_minute
    got = {r.row_id: r.ts for r in df.select("row_id", canonical_minute("time").alias("ts")).collect()}
    assert got[1] == got[2] == got[9] == dt.datetime(2026, 7, 14, 14, 36)
    assert got[3] == dt.datetime(2026, 7, 14, 14, 37)
    assert got[4] is None and got[5] is None and got[10] is None
    assert got[6] == dt.datetime(2026, 1, 5, 9, 15)
    assert got[7] == dt.datetime(2026, 10, 25, 0, 30)
    assert got[8] == dt.datetime(2026, 3, 29, 1, 30)


@pytest.mark.parametrize("values,step,expected", [
    ([21.7, 84.7, 84.7, 84.7, 83.4, 17.6], 5, [1, 2, 3, 4]),
    ([20, 80, 20, 80, 20], 5, [1, 3]),
    ([20, 80, 20], 15, []),
])
def test_despike_blocks_examples(spark, values, step, expected):
    use_utc(spark)
    s = _series(spark, values, step_min=step)
    got = sorted(r.ts for r in despike.despike_blocks(s).collect())
    t0 = dt.datetime(2026, 5, 3, 10, 0)
    assert got == [t0 + dt.timedelta(minutes=step * i) for i in expected]


def test_despike_points_examples(spark):
    rows = [(i, "S", float(v)) for i, v in enumerate([7, 29, 7, 7, 22, 7, 7, 40, 12])]
    df = spark.createDataFrame(rows, "row_id long, sensor string, percent double")
    kept = [r.row_id for r in despike.despike_points(df, ["sensor"]).orderBy("row_id").collect()]
    assert kept == [0, 2, 3, 4, 5, 6, 7, 8]


def test_usable_runs_examples(spark):
    use_utc(spark)
    # 10:00 to 10:30 local in January (+01:00) is 09:00 to 09:30 UTC
    vals = [60, 60, 60, 10, 60, 60, 60]
    s = _series(spark, vals, start="2026-01-05T09:00:00")
    runs = sensor.usable_runs(sensor.filter_usable(s)).collect()
    assert [(r.start, r.end) for r in runs] == [(dt.datetime(2026, 1, 5, 9, 0), dt.datetime(2026, 1, 5, 9, 30))]
    late = _series(spark, [60] * 7, start="2026-01-05T18:30:00")
    assert sensor.usable_runs(sensor.filter_usable(late)).count() == 0


def test_blocks_and_runs_match_models_on_table(spark, data_root):
    root = f"{data_root}/sf0.01"
    series = sensor_jobs._series(spark, root)
    pts = {}
    for r in series.select("sensor", F.unix_seconds("ts").alias("s"), "percent").collect():
        pts.setdefault(r.sensor, []).append((r.s, r.percent))
    want_removed, want_runs = set(), set()
    for name, p in pts.items():
        p.sort()
        want_removed |= {(name, p[i][0]) for i in blocks_model(p)}
    got_removed = {(r.sensor, r.s) for r in despike.despike_blocks(series)
                   .select("sensor", F.unix_seconds("ts").alias("s")).collect()}
    assert got_removed == want_removed
    usable = sensor.filter_usable(series).select("sensor", F.unix_seconds("ts").alias("s"), "percent").collect()
    up = {}
    for r in usable:
        up.setdefault(r.sensor, []).append((r.s, r.percent))
    for name, p in up.items():
        p.sort()
        want_runs |= {(name, a, b, c) for a, b, c in runs_model(p)}
    got_runs = {(r.sensor, r.a, r.b, r.peak) for r in sensor_jobs.usable_runs(spark, root)
                .select("sensor", F.unix_seconds("start").alias("a"), F.unix_seconds("end").alias("b"), "peak").collect()}
    assert got_runs == want_runs
