"""Travel times between gauges: legs of a wave, their statistics, and the fit against a planted law."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from gaugeflow.operators import waves
from gaugeflow.session import use_utc

T0 = dt.datetime(2026, 1, 5)


def test_planted_travel_time_is_found_and_applied(spark):
    use_utc(spark)
    flows = [4.0, 10.0, 25.0, 60.0]
    legs = [("A", "B", 6.0 * (q / 10) ** -0.4, q) for q in flows]
    legs += [("B", "C", 3.0, 8.0), ("B", "C", 5.0, 8.0), ("C", "D", 2.0, 8.0), ("A", "B", -1.0, 9.0)]
    df = spark.createDataFrame(legs, "up string, down string, lag_h double, up_peak double")
    fits = waves.flow_travel_time(df)
    got = {(r.up, r.down): (r.n, r.t10_h, r.b) for r in fits.collect()}
    assert got[("A", "B")] == (4, pytest.approx(6.0), pytest.approx(0.4))
    assert got[("B", "C")] == (2, None, None)  # equal flows tell nothing
    assert ("C", "D") not in got
    readings = spark.createDataFrame([("A", T0, 10.0), ("A", T0, 0.0), ("B", T0, 10.0)], "series string, ts timestamp, value double")
    (row,) = waves.shift_by_travel_time(readings, fits).collect()
    assert (row.series, row.down) == ("A", "B") and abs(row.arrival_ts - (T0 + dt.timedelta(hours=6))) < dt.timedelta(seconds=1)


def test_endless_travel_times_have_no_arrival(spark):
    use_utc(spark)
    fits = spark.createDataFrame([("A", "B", 6.0, 30.0), ("A", "C", 6.0, 0.0), ("A", "D", 6.0, 7.5), ("A", "E", 6.0, 400.0)],
                                 "up string, down string, t10_h double, b double")
    readings = spark.createDataFrame([("A", T0, 1.0)], "series string, ts timestamp, value double")
    got = {r.down: r.arrival_ts for r in waves.shift_by_travel_time(readings, fits).collect()}
    assert got == {"B": None, "C": T0 + dt.timedelta(hours=6), "D": None, "E": None}


def test_legs_of_a_wave_and_their_statistics(spark):
    use_utc(spark)
    rows = [("R", w, i + 1, s, T0 + dt.timedelta(days=10 * w, hours=h), 20.0 + i)
            for w, hours in ((1, (0, 3, 8)), (2, (0, 5, 9)), (3, (0, 4, 14))) for i, (s, h) in enumerate(zip("ABC", hours))]
    chained = spark.createDataFrame(rows, "river string, wave int, ord int, series string, peak_ts timestamp, peak double")
    legs = waves.wave_legs(chained)
    got = {(r.wave, r.up, r.down): (r.lag_h, r.span_h, r.up_peak) for r in legs.collect()}
    assert got == {(1, "A", "B"): (3, 8, 20), (1, "B", "C"): (5, 8, 21), (2, "A", "B"): (5, 9, 20), (2, "B", "C"): (4, 9, 21),
                   (3, "A", "B"): (4, 14, 20), (3, "B", "C"): (10, 14, 21)}
    stats = {(r.up, r.down): (r.median_h, r.min_h, r.max_h, r.n) for r in waves.travel_time_stats(legs).collect()}
    assert stats == {("A", "B"): (4, 3, 5, 3), ("B", "C"): (5, 4, 10, 3)}


def test_many_bursts_are_chained_without_a_call_for_each(spark):
    use_utc(spark)
    peaks = spark.range(2000).select(F.explode(F.array(F.lit(0), F.lit(1))).alias("i"), "id").select(
        F.format_string("S%d", "i").alias("series"), F.timestamp_seconds(F.col("id") * 864_000 + F.col("i") * 3600).alias("peak_ts"), F.lit(9.0).alias("peak"))
    gauges = spark.createDataFrame([("R", "S0", 1), ("R", "S1", 2)], "river string, series string, ord int")
    chained = waves.chain_waves(peaks, gauges)
    assert "FlatMapGroupsInPandas" not in chained._jdf.queryExecution().executedPlan().toString()
    legs = waves.wave_legs(chained).groupBy("lag_h").count().collect()
    assert [tuple(r) for r in legs] == [(1.0, 2000)]
