"""The replayed forecast and the feature table against plain recomputation for single moments."""

import datetime as dt
import os

from gaugeflow.operators import hindsight
from gaugeflow.session import use_utc

TABLES = ("canal", "gauges", "catchment", "curves")


def test_a_later_correction_counts_from_its_arrival(spark):
    use_utc(spark)
    t = dt.datetime(2026, 1, 5)
    hours = lambda h: t + dt.timedelta(hours=h)
    rows = [(1, "A", t, 5.0, hours(1)), (2, "A", t, 9.0, hours(3)), (3, "A", hours(-1), 7.0, hours(4)), (4, "A", t, None, hours(5)),
            (6, "B", t, 4.0, hours(1)), (5, "B", t, 3.0, hours(2))]
    readings = spark.createDataFrame(rows, "seq long, series string, ts timestamp, value double, fetched_at timestamp")
    spans = hindsight.known_spans(readings, readings)
    got = {(r.series, r.seq): (r.known_from, r.known_until) for r in spans.collect()}
    assert got == {("A", 1): (hours(1), hours(3)), ("A", 2): (hours(3), None), ("A", 3): (hours(4), None), ("B", 6): (hours(1), None)}
    ticks = spark.createDataFrame([("A", hours(h), hours(4)) for h in (0, 1, 2, 3, 4)], "series string, as_of timestamp, tick timestamp")
    peaks = {r.as_of: r.peak for r in hindsight.known_peaks(spans, ticks).collect()}
    assert peaks == {hours(1): 5.0, hours(2): 5.0, hours(3): 9.0, hours(4): 9.0}


def test_greatest_until_looks_back_over_days(spark):
    use_utc(spark)
    t = dt.datetime(2026, 1, 5, 12)
    day = lambda d: t + dt.timedelta(days=d)
    events = spark.createDataFrame([("A", day(0), 5), ("A", day(2), 3), ("A", day(3), 8)], "series string, at timestamp, best int")
    moments = spark.createDataFrame([(s, day(d)) for s in "AB" for d in (-1, 0, 2, 3, 9)], "series string, at timestamp")
    got = {(r.series, r.at): r.best for r in hindsight.greatest_until(events, moments, ["series"]).collect()}
    assert got == {("A", day(d)): x for d, x in ((-1, None), (0, 5), (2, 5), (3, 8), (9, 8))} | {("B", day(d)): None for d in (-1, 0, 2, 3, 9)}


def test_scores_by_lead_day(spark):
    use_utc(spark)
    t = dt.datetime(2026, 1, 5)
    at = lambda h: t + dt.timedelta(hours=h)
    made = [(t, "C", "outlook", at(23), 16.0, 10.0, 20.0), (t, "C", "outlook", at(24), 10.0, 9.0, 11.0), (at(1), "C", "outlook", at(24), 14.0, 9.0, 14.5),
            (t, "C", "near", at(1), 3.0, None, None)]
    forecast = spark.createDataFrame(made, "as_of timestamp, canal string, kind string, ts timestamp, center double, lo double, hi double")
    observed = spark.createDataFrame([("C", at(23), 14.0), ("C", at(24), 15.0), ("C", at(1), 4.0)], "canal string, ts timestamp, q double")
    got = {(r.kind, r.lead_day): tuple(r)[3:] for r in hindsight.lead_scores(forecast, observed).collect()}
    assert got == {("outlook", 0): (2, 2, 0.5, 1.5, 0.0, 0.5), ("outlook", 1): (1, 1, -5.0, 5.0, 0.0, 0.0), ("near", 0): (1, 1, -1.0, 1.0, 1.0, None)}
