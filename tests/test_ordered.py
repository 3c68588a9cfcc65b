"""The chunked ordered scans equal plain windows whatever the chunk length."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from gaugeflow.operators.ordered import carry_last, carry_next, exact_percentiles, neighbours, nearest_within
from gaugeflow.plans import sensor_jobs


@pytest.mark.parametrize("chunk_seconds", [600, 3600, 86400 * 7])
def test_chunked_scans_equal_plain_windows(spark, data_root, chunk_seconds):
    pts = sensor_jobs._series(spark, f"{data_root}/sf0.01").select("sensor", "ts", "percent")
    marks = pts.withColumn("mark", F.when(F.col("percent") > 60, F.col("ts")))
    w = Window.partitionBy("sensor").orderBy("ts")
    want = marks.select(
        "sensor", "ts", F.lag("ts").over(w).alias("p"), F.lead("percent").over(w).alias("n"),
        F.last("mark", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("cl"),
        F.first("mark", ignorenulls=True).over(w.rowsBetween(0, Window.unboundedFollowing)).alias("cn"))
    got = neighbours(marks, ["sensor"], ["ts"], ["percent"], chunk_seconds=chunk_seconds)
    got = carry_last(got, ["sensor"], ["ts"], "mark", "cl", chunk_seconds=chunk_seconds)
    got = carry_next(got, ["sensor"], ["ts"], "mark", "cn", chunk_seconds=chunk_seconds)
    got = got.select("sensor", "ts", F.col("prev_ts").alias("p"), F.col("next_percent").alias("n"), "cl", "cn")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_nearest_within_equals_brute_force(spark, data_root):
    pts = sensor_jobs._series(spark, f"{data_root}/sf0.01").select("sensor", "ts", "percent")
    left = pts.select("sensor", F.timestamp_seconds(F.unix_seconds("ts") + 150).alias("t")).distinct()
    right = pts.select("sensor", F.col("ts").alias("rt"), "percent")
    got = {(r.sensor, r.t): (r.rt, r.percent) for r in
           nearest_within(left, right, ["sensor"], "t", "rt", 480, ["percent"]).collect()}
    rows = right.collect()
    by = {}
    for r in rows:
        by.setdefault(r.sensor, []).append((r.rt, r.percent))
    for (sensor, t), (rt, v) in got.items():
        cands = [(abs((x - t).total_seconds()), -x.timestamp(), x, p) for x, p in by[sensor]
                 if abs((x - t).total_seconds()) <= 480]
        best = min(cands) if cands else None
        assert (rt, v) == ((best[2], best[3]) if best else (None, None))


def test_percentiles_equal_the_built_in_ones(spark):
    rng = random.Random(3)
    rows = [(k, rng.choice([-1.0, 0.0, 0.5, rng.gauss(0, 3)])) for k, n in [("a", 999), ("b", 2), ("c", 1), (None, 10)] for _ in range(n)]
    df = spark.createDataFrame([*rows, ("a", None)], "k string, v double")
    wanted = [0.0, 0.1, 0.5, 0.999, 1.0]
    got = exact_percentiles(df, ["k"], "v", wanted, width=0.7)
    want = df.groupBy("k").agg(F.count("v").alias("n"), F.percentile("v", F.array(*map(F.lit, wanted))).alias("p"))
    assert {r.k: (r.n, pytest.approx(r.percentiles)) for r in got.collect()} == {r.k: (r.n, r.p) for r in want.collect()}


def test_chunk_edges_are_not_collected_by_the_driver(spark):
    rows = spark.createDataFrame([("A", 1, 2.0), ("A", 2, 3.0)], "series string, n long, value double")
    near = neighbours(rows, ["series"], ["n"], ["value"], chunk=F.col("n"))
    last = carry_last(rows, ["series"], ["n"], "value", "last", chunk=F.col("n"))
    for df in (near, last):
        assert df.count() == 2
        assert "BroadcastHashJoin" not in df._jdf.queryExecution().executedPlan().toString()
