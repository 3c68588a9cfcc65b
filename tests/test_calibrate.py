"""Pairs of canal flow and earlier upstream flow, and what is learned from them."""

import datetime as dt

from pyspark.sql import functions as F

from gaugeflow.operators import calibrate
from gaugeflow.plans import forecast_jobs
from gaugeflow.session import materialize, use_utc

T0 = dt.datetime(2026, 1, 5)


def _flows(spark, n, value):
    """Values of n quarters of an hour, generated from one row, as grids are from their bounds."""
    rows = spark.range(1).select(F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("i"))
    at = F.timestamp_seconds(F.unix_seconds(F.lit(T0)) + F.col("i") * 900)
    return rows.select(F.lit("C").alias("canal"), at.alias("ts"), (F.col("i") * 7 % 23).cast("double").alias(value))


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_pairs_equal_a_plain_search_without_a_broadcast(spark):
    use_utc(spark)
    values = [(7 * i) % 23 for i in range(200)]
    lags = [0, 0.25, 4.5, 12]
    pairs = calibrate.lagged_pairs(_flows(spark, 200, "q"), _flows(spark, 200, "value"), lags)
    assert "BroadcastHashJoin" not in _plan(pairs)
    want = {(lag, i, float(values[i - int(lag * 4)]), float(values[i])) for lag in lags for i in range(200) if i >= lag * 4}
    got = [(r.lag_h, (r.ts - T0) // dt.timedelta(minutes=15), r.x, r.q) for r in pairs.collect()]
    assert len(got) == len(want) and set(got) == want


def test_only_pairs_at_the_best_lag_are_written(spark, data_root, monkeypatch):
    written = []

    def recorded(df):
        out = materialize(df)
        written.append((set(out.columns), out.count()))
        return out

    monkeypatch.setattr(forecast_jobs, "materialize", recorded)
    root = f"{data_root}/sf0.01"
    best = {r.canal: (r.lag_h, r.n) for r in forecast_jobs.best_lag(spark, root).where("best").collect()}
    model = {r.canal: r for r in forecast_jobs.calibrate_canal_model(spark, root).collect()}
    assert {c: m.lag_h for c, m in model.items()} == {c: lag for c, (lag, _) in best.items()} and model
    assert [n for columns, n in written if {"x", "q"} <= columns] == [sum(n for _, n in best.values())]


def test_learned_curves_are_those_of_the_model(spark, data_root, tmp_path, monkeypatch):
    broadcast = []
    plain = calibrate.lagged_pairs

    def planned(*args):
        pairs = plain(*args)
        broadcast.append("BroadcastHashJoin [canal" in _plan(pairs))
        return pairs

    monkeypatch.setattr(calibrate, "lagged_pairs", planned)
    root = f"{data_root}/sf0.01"
    model = {f"{r.canal}_learned": r.knots for r in forecast_jobs.calibrate_canal_model(spark, root).collect()}
    stored = forecast_jobs.learned_curves(spark, root, str(tmp_path / "curves"))
    assert {r.curve: r.knots for r in stored.collect()} == model and model
    assert broadcast == [False, False]
