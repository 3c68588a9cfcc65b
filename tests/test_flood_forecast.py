import datetime as dt
import statistics

import pytest
from pyspark.sql import functions as F
from gaugeflow.operators import episodes, forecast, resample, waves
from gaugeflow.plans import flood_jobs
from gaugeflow.session import use_utc
from tests.models import resample_model

T0 = dt.datetime(2026, 1, 5, 0, 0)


def _pts(spark, items, key="S"):
    rows = [(key, T0 + dt.timedelta(minutes=m), float(v)) for m, v in items]
    return spark.createDataFrame(rows, "series string, ts timestamp, value double")


def test_resample_example(spark):
    use_utc(spark)
    g = resample.resample_interpolate(_pts(spark, [(0, 0), (120, 8)])).orderBy("ts").collect()
    assert [r.value for r in g] == [0, 1, 2, 3, 4, None, None, None, 8]


def test_resample_matches_model_on_table(spark, data_root):
    root = f"{data_root}/sf0.01"
    from gaugeflow.operators.readings import clean_readings
    from gaugeflow.sources.tables import load
    use_utc(spark)
    clean = clean_readings(load(spark, root, "readings"), load(spark, root, "gauges"))
    pts = {}
    for r in clean.select("series", F.unix_seconds("ts").alias("s"), "value").collect():
        pts.setdefault(r.series, []).append((r.s, r.value))
    got = {(r.series, r.s): r.value for r in resample.resample_interpolate(clean)
           .select("series", F.unix_seconds("ts").alias("s"), "value").collect()}
    want = {}
    for name, p in pts.items():
        p.sort()
        for t, v in resample_model(p).items():
            want[(name, t)] = v
    assert got.keys() == want.keys()
    for k, v in want.items():
        assert (got[k] is None) == (v is None) and (v is None or abs(got[k] - v) < 1e-9), k


def test_grid_is_never_broadcast(spark):
    use_utc(spark)
    pts = spark.range(2).select(F.lit("S").alias("series"), F.timestamp_seconds(F.col("id") * 7200).alias("ts"), (F.col("id") + 1.0).alias("value"))
    ratios = resample.ratio_ahead(resample.resample_interpolate(pts), [1])
    assert "BroadcastHashJoin [ts" not in ratios._jdf.queryExecution().executedPlan().toString()
    assert [r.ratio for r in ratios.orderBy("ts").collect()] == [1.5, pytest.approx(4 / 3)]


def test_rolling_median_example(spark):
    use_utc(spark)
    g = _pts(spark, [(0, 1), (15, 2), (30, 9), (45, 10)])
    b = resample.rolling_baseline(g).orderBy("ts").collect()
    assert [r.base for r in b] == [None, None, 2.0, 5.5]


def test_rolling_median_over_chunk_edges_without_a_window_aggregate(spark):
    use_utc(spark)
    values = [None if i % 7 == 0 else float(i * 37 % 101) for i in range(300)]
    rows = [("S", T0 + dt.timedelta(minutes=15 * i), v) for i, v in enumerate(values)]
    based = resample.rolling_baseline(spark.createDataFrame(rows, "series string, ts timestamp, value double"), chunk_seconds=86_400)
    assert "percentile" not in based._jdf.queryExecution().optimizedPlan().toString()
    frames = [[v for v in values[max(0, i - 95): i + 1] if v is not None] for i in range(300)]
    assert [r.base for r in based.orderBy("ts").collect()] == [statistics.median(f) if len(f) > 2 else None for f in frames]


@pytest.mark.parametrize("second,expected", [(180, 1), (195, 0)])
def test_episode_gap_rule(spark, second, expected):
    use_utc(spark)
    rows = [("S", T0 + dt.timedelta(minutes=m), 10.0 if m in (0, second) else 1.0, 1.0)
            for m in range(0, second + 15, 15)]
    based = spark.createDataFrame(rows, "series string, ts timestamp, value double, base double")
    assert episodes.detect_episodes(based).count() == expected


def test_chain_waves_greedy_example(spark):
    use_utc(spark)
    gauges = spark.createDataFrame([("R", "A", 1), ("R", "B", 2), ("R", "C", 3)], "river string, series string, ord int")
    peaks = spark.createDataFrame(
        [(s, T0 + dt.timedelta(hours=h), 1.0) for s, h in [("A", 0), ("A", 1), ("B", 2), ("C", 3), ("C", 4)]],
        "series string, peak_ts timestamp, peak double")
    w = waves.chain_waves(peaks, gauges).collect()
    got = sorted((r.wave, r.series, int((r.peak_ts - T0).total_seconds() // 3600)) for r in w)
    assert got == [(1, "A", 0), (1, "B", 2), (1, "C", 3), (2, "A", 1), (2, "C", 4)]


@pytest.mark.parametrize("hours,n_waves", [(30, 1), (30.25, 0)])
def test_chain_waves_limit(spark, hours, n_waves):
    use_utc(spark)
    gauges = spark.createDataFrame([("R", "A", 1), ("R", "B", 2)], "river string, series string, ord int")
    peaks = spark.createDataFrame([("A", T0, 1.0), ("B", T0 + dt.timedelta(hours=hours), 1.0)],
                                  "series string, peak_ts timestamp, peak double")
    w = waves.chain_waves(peaks, gauges)
    assert w.select("wave").distinct().count() == n_waves
    if n_waves:
        legs = waves.wave_legs(w).collect()
        assert legs[0].suspicious and legs[0].lag_h == 30


def test_outlook_band_example(spark):
    df = spark.createDataFrame([(10.0, 28.0, 24.0), (None, 28.0, 24.0)], "base double, idx double, h double")
    r = df.select(forecast.outlook_band("base", "idx", "h").alias("b")).collect()
    assert (r[0].b.center, r[0].b.lo, r[0].b.hi, r[0].b.chance) == pytest.approx((12.97, 8.188, 19.566, 0.5))
    assert r[1].b.center is None and r[1].b.chance is None


def test_lagged_peak_example(spark):
    use_utc(spark)
    up = spark.createDataFrame([("R", dt.datetime(2026, 1, 20, 0, 0), 10.0)], "river string, ts timestamp, value double")
    knots = [(0, 2.4), (2, 3.5), (4, 5.1), (6, 7.4), (9, 11.0), (12, 14.9)]
    f = forecast.lagged_peak_forecast(up, knots, "2026-01-20T12:00:00Z").where(F.col("fore").isNotNull()).collect()
    ticks = sorted(r.tick for r in f)
    assert len(ticks) == 17 and ticks[0] == dt.datetime(2026, 1, 20, 2, 30) and ticks[-1] == dt.datetime(2026, 1, 20, 6, 30)
    assert {r.fore for r in f} == {12.3}


def test_rain_arrival_example(spark):
    use_utc(spark)
    rain = spark.createDataFrame([("p", dt.datetime(2026, 1, 20, 0, 0), 16.0)], "point string, hour timestamp, amount double")
    catch = spark.createDataFrame([("b", "p", 10.5, 1.0)], "basin string, point string, lag_h double, weight double")
    start, stop = F.lit("2026-01-20T00:00:00Z").cast("timestamp"), F.lit("2026-01-21T00:00:00Z").cast("timestamp")
    idx = forecast.rain_arrival_index(rain, catch, start, stop).where(F.col("idx").isNotNull()).orderBy("hour").collect()
    assert [(r.hour.hour, r.idx) for r in idx] == [(8, 1), (9, 2), (10, 3), (11, 4), (12, 3), (13, 2), (14, 1)]


def test_flood_report_runs_on_odd_rows(spark, data_root):
    out = flood_jobs.flood_wave_report(spark, f"{data_root}/odd").collect()
    seen = [(r.river, r.series, r.peak_ts) for r in out]
    assert len(seen) == len(set(seen))


def test_chain_waves_match_plain_greedy_on_table(spark, data_root):
    from tests.models import chain_model
    from gaugeflow.sources.tables import load
    root = f"{data_root}/sf0.01"
    peaks = flood_jobs.episode_peaks(spark, root)
    gauges = load(spark, root, "gauges").select("river", "series", "ord").distinct()
    rows = peaks.join(gauges, "series").select(
        "river", "ord", "series", (F.unix_seconds("peak_ts") / 3600.0).alias("t"), "peak").collect()
    want = chain_model([(r.river, r.ord, r.series, r.t, r.peak) for r in rows])
    got = {(r.river, r.wave, r.series, r.t) for r in waves.chain_waves(peaks, gauges)
           .select("river", "wave", "series", (F.unix_seconds("peak_ts") / 3600.0).alias("t")).collect()}
    assert want and got == want
