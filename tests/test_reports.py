"""Reports against plain Python over the same rows."""

import datetime as dt
import math
import random
import re
import statistics
from collections import defaultdict
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql import functions as F

from gaugeflow.operators import sensor
from gaugeflow.operators.canal import canal_observations
from gaugeflow.operators.health import document_health
from gaugeflow.operators.readings import clean_readings
from gaugeflow.plans import report_jobs, sensor_jobs, snapshot_jobs, stream_jobs
from gaugeflow.session import use_utc
from gaugeflow.sources import documents as dc

UTC, BERLIN = dt.timezone.utc, ZoneInfo("Europe/Berlin")


def table(spark, root, name):
    return spark.read.parquet(f"{root}/{name}.parquet")


def same(got, want):
    got, want = sorted(map(tuple, got), key=str), sorted(map(tuple, want), key=str)
    assert len(got) == len(want)
    for a, b in zip(got, want):
        assert all(x == y or isinstance(y, float) and x is not None and math.isclose(x, y, rel_tol=1e-6, abs_tol=1e-9) for x, y in zip(a, b)), (a, b)


def health_model(rows):
    """Each source's documents one after another."""
    by = defaultdict(list)
    for source, at, key, ok, reading in rows:
        by[source].append((at, key, ok, reading))
    for source, docs in by.items():
        failed = streak = longest = stale = 0
        last = gap = before = None
        for at, _, ok, reading in sorted(docs, key=lambda d: d[:2]):
            streak = 0 if ok else streak + 1
            longest, failed = max(longest, streak), failed + (not ok)
            if ok:
                if last:
                    gap = max(gap or 0, (at - last).total_seconds() / 3600)
                stale += reading is not None and reading == before
                last, before = at, reading or before
        yield source, len(docs), failed, longest, last, gap, stale


def test_health_equals_a_plain_walk(spark):
    use_utc(spark)
    rng = random.Random(1)
    start = dt.datetime(2026, 1, 1)
    rows = [(f"s{s}", start + dt.timedelta(hours=rng.randrange(200)), i * 10 + s, rng.random() > p, start + dt.timedelta(hours=rng.randrange(4)))
            for s, p in enumerate([0.5, 0.97, 1.1, 0, 0.8]) for i in range(90)]
    docs = spark.createDataFrame(rows, "source string, fetched_at timestamp, payload_id int, ok boolean, reading timestamp_ntz").repartition(4)
    same(document_health(docs).collect(), health_model(rows))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_source_health_counts_documents_without_values(spark, data_root, folder):
    use_utc(spark)
    root = f"{data_root}/{folder}"
    payloads = table(spark, root, "payloads")
    readings = {r.payload_id: r.ts for df in (dc.gauge_latest(payloads), dc.groundwater_latest(payloads)) for r in df.collect()}
    good = set(readings)
    for df, columns in ((dc.chart_series(payloads), ["percent"]), (dc.any_format_points(payloads.where("kind like 'swell%'")), ["percent"]),
                        (dc.weather_current(payloads), ["rain_mm", "temp_c"]), (dc.weather_series(payloads), ["value"])):
        good |= {r.payload_id for r in df.dropna("all", subset=columns).select("payload_id").distinct().collect()}
    rows = [(r.source, r.fetched_at, r.payload_id, r.payload_id in good, readings.get(r.payload_id)) for r in payloads.drop("body", "kind").collect()]
    same(report_jobs.source_health(spark, root).collect(), health_model(rows))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_weather_fill_report_counts_cells(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    after = snapshot_jobs.weather_history_repair(spark, root)
    before = table(spark, root, "snapshots")
    names = after.columns[2:]
    empty = [df.agg(*[F.count_if(F.col(f"`{c}`").isNull()) for c in names]).first() for df in (before, after)]
    want = [(c, a - b, b) for c, a, b in zip(names, *empty)]
    same(report_jobs.weather_fill_report(spark, root).collect(), [*want, ("*", sum(r[1] for r in want), sum(r[2] for r in want))])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_forecast_verification_equals_plain_pairs(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    got = report_jobs.forecast_verification(spark, root).collect()
    rows = table(spark, root, "forecasts").collect()
    seen = {}
    for r in rows:
        if r.origin == "archive":
            seen[r.point, r.variable, r.ts] = max(seen.get((r.point, r.variable, r.ts), (r.issued_at, -1, None)), (r.issued_at, r.pos, r.value), key=lambda x: x[:2])
    groups = defaultdict(list)
    for r in rows:
        issue = r.issued_at.replace(tzinfo=UTC).astimezone(BERLIN).replace(tzinfo=None, minute=0, second=0, microsecond=0)
        if r.origin == "forecast" and r.variable != "precipitation_sum" and r.ts >= issue:
            value, other = r.value, seen.get((r.point, r.variable, r.ts), (0, 0, None))[2]
            pair = [(value, other)] if None not in (value, other) and not math.isnan(value + other) else []
            groups[r.point, r.variable, (r.ts - issue).days] += pair
    want = []
    for key, pairs in groups.items():
        rain, total = key[1] == "precipitation" and pairs, sum(o for _, o in pairs)
        want.append((*key, len(pairs), *([statistics.fmean(f - o for f, o in pairs), statistics.fmean(abs(f - o) for f, o in pairs)] if pairs else [None] * 2),
                     sum(f for f, _ in pairs) / total if rain and total else None, statistics.fmean((f > 0) == (o > 0) for f, o in pairs) if rain else None))
    same(got, want)


def test_notes_and_their_conflicts(spark):
    notes = [("2026-01-01", "gut Surfbar"), ("2026-01-01T10:00:00+01:00", "SURFBAR"), ("2026-01-02", "nicht \n surfbar"), ("2026-01-03", "surfbar"),
             ("2026-01-03", "leider nicht surfbar"), ("2026-01-04", None), ("2026-01-05", "Regen"), ("n/a", "surfbar")]
    got = report_jobs.noted_days(spark.createDataFrame(notes, "time string, note string")).collect()
    same(got, [(dt.date(2026, 1, 1), True), (dt.date(2026, 1, 2), False)])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_usable_calendar_equals_runs_by_day(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    noted = {r.day: r.noted for r in report_jobs.noted_days(table(spark, root, "annotations")).collect()}
    points, runs = defaultdict(int), defaultdict(list)
    for r in sensor.sensor_series(table(spark, root, "sensor_log")).collect():
        local = r.ts.replace(tzinfo=UTC).astimezone(BERLIN)
        points[r.sensor, local.date()] += 8 <= local.hour < 20
    for r in sensor_jobs.usable_runs(spark, root).collect():
        runs[r.sensor, r.start.replace(tzinfo=UTC).astimezone(BERLIN).date()].append(r)
    want = []
    for key, n in points.items():
        own = runs.get(key, [])
        minutes = [(r.end - r.start).total_seconds() / 60 for r in own]
        says = noted.get(key[1])
        ends = (min(r.start for r in own), max(r.end for r in own), max(r.peak for r in own)) if own else (None,) * 3
        if n:
            want.append((*key, n, len(own), sum(minutes, 0.0), max(minutes, default=0.0), *ends, says, None if says is None else says == bool(own)))
    same(report_jobs.usable_calendar(spark, root).collect(), want)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_wave_drivers_equal_a_plain_search(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    got = {r.candidate: r for r in report_jobs.wave_driver_ranking(spark, root).collect()}
    hours = defaultdict(lambda: defaultdict(list))
    for r in clean_readings(table(spark, root, "readings")).where("series like '%:q' or series = 'WEIR-01:cm'").collect():
        hours[r.series][int(r.ts.replace(tzinfo=UTC).timestamp() // 3600)].append(r.value)
    for r in canal_observations(table(spark, root, "canal").where("not isnan(q_m3s)")).collect():
        hours[f"canal/{r.canal}"][int(r.ts.replace(tzinfo=UTC).timestamp() // 3600)].append(r.q)
    hours = {k: {h: statistics.fmean(v) for h, v in x.items()} for k, x in hours.items()}
    wave = hours.pop("WEIR-01:cm", {})
    best = {}
    for k, x in hours.items():
        found = []
        for delay in range(49):
            pairs = [(v, wave[h + delay]) for h, v in x.items() if h + delay in wave]
            if len(pairs) >= 24 and all(len(set(side)) > 1 for side in zip(*pairs)):
                found.append((statistics.correlation(*zip(*pairs)), -delay, len(pairs)))
        best[k] = max(found, default=None)
    assert set(best) <= set(got)
    for k, row in got.items():
        if b := best.get(k):
            assert abs(row.r - b[0]) < 1e-6 and (row.delay_h, row.n) == (-b[1], b[2])
            assert row["rank"] == 1 + sum(o is not None and o[0] > b[0] + 1e-12 for o in best.values())
        else:
            assert (row.delay_h, row.n, row.r, row["rank"]) == (None, 0, None, None)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rolling_limits_have_the_promised_rank(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    steps = defaultdict(list)
    series = sensor.sensor_series(table(spark, root, "sensor_log")).selectExpr("sensor", "ts", "percent")
    weir = clean_readings(table(spark, root, "readings")).where("series = 'WEIR-01:cm'").select("series", "ts", "value")
    last = {}
    for name, ts, value in sorted(map(tuple, series.union(weir).collect())):
        if name in last:
            steps[name, ts.replace(tzinfo=UTC).astimezone(BERLIN).date()].append(abs(value - last[name]))
        last[name] = value
    got = sensor_jobs.rolling_step_limits(spark, root).collect()
    assert {(r.series, r.day) for r in got} == set(steps) and len(got) == len(steps)
    for r in got:
        own = sorted(x for i in range(14) for x in steps.get((r.series, r.day - dt.timedelta(days=i)), []))
        assert r.n == len(own) and r.p999 in own
        low, high = own.index(r.p999) + 1, len(own) - own[::-1].index(r.p999)
        assert low - max(1, 0.001 * r.n) <= 0.999 * r.n <= high + max(1, 0.001 * r.n)


def test_later_days_need_only_the_summaries_of_earlier_ones(spark):
    use_utc(spark)
    rng, start = random.Random(4), dt.datetime(2026, 3, 1)
    rows = [(s, start + dt.timedelta(hours=5 * i), rng.random()) for s in "ab" for i in range(200) if rng.random() > 0.3]
    points = spark.createDataFrame(rows, "series string, ts timestamp, value double")
    whole = sensor.step_summaries(points, tz="UTC")
    early, late = (points.where(f"ts {sign} timestamp '2026-03-20 00:00:00'") for sign in ("<", ">="))
    first = sensor.step_summaries(early, tz="UTC")
    parts = first.unionByName(sensor.step_summaries(late, first, "UTC"))
    same(sensor.rolling_limits(parts).collect(), sensor.rolling_limits(whole).collect())
    kept = sensor.rolling_limits(first).collect()
    assert set(map(tuple, kept)) <= set(map(tuple, sensor.rolling_limits(parts).collect()))


def test_rejects_are_counted_once_while_streaming(spark, data_root, tmp_path):
    root = f"{data_root}/sf0.01"
    got = stream_jobs.stream_ingest_rejects(spark, root, str(tmp_path)).collect()
    again = stream_jobs.sj.ingest_rejects(spark, str(tmp_path / "landing"), str(tmp_path / "rejects"), str(tmp_path / "rejects-checkpoint"),
                                          table(spark, root, "payloads").schema)
    again.awaitTermination()
    assert spark.read.parquet(str(tmp_path / "rejects")).count() == len(got)
    pages = {r.payload_id: r for r in table(spark, root, "payloads").where("kind = 'gauge_page'").collect()}
    want = defaultdict(int)
    for r in dc.table_rows(table(spark, root, "payloads").where("kind = 'gauge_page'")).collect():
        timed = re.fullmatch(r"\d{2}\.\d{2}\.\d{4} \d{2}:\d{2}", r.c1)
        want[r.payload_id] += bool(timed and r.c2 and not re.fullmatch(r"-?[0-9]+(,[0-9]+)?", r.c2))
    same(got, [(k, pages[k].source.removeprefix("gauge/"), pages[k].fetched_at, n) for k, n in want.items()])
