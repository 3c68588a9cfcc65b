"""Canal and weather jobs: canal files, transfer curves, the near forecast, the
rain-driven outlook, and learning and scoring the canal model.

Canals are named after the river that feeds them; a canal's upstream gauge is
the most downstream gauge (largest ``ord``) of that river.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gaugeflow.functions.clock import BERLIN, instant_to_local
from gaugeflow.functions.curve import apply_curve, knots_literal
from gaugeflow.operators import calibrate as cb
from gaugeflow.operators import canal as cn
from gaugeflow.operators import forecast as fc
from gaugeflow.operators import readings as rd
from gaugeflow.operators import resample as rs
from gaugeflow.operators.ordered import nearest_within
from gaugeflow.session import materialize, use_utc
from gaugeflow.sinks.files import scratch_folder
from gaugeflow.sources.tables import load, small

FORECAST_AS_OF = "2026-01-20T12:00:00Z"
STATUS_AS_OF = "2026-05-01T00:00:00Z"


def curve_knots(spark: SparkSession, root: str, name: str) -> list[tuple[float, float]]:
    """The knots of one named curve (a small, fixed dimension row)."""
    row = load(spark, root, "curves").where(F.col("curve") == name).select("knots").first()
    if row is None:
        raise KeyError(f"curve {name!r} not found")
    return [(k["x"], k["y"]) for k in row["knots"]]


def _upstream_series(spark: SparkSession, root: str) -> DataFrame:
    """(river, series): the most downstream gauge of each river."""
    g = load(spark, root, "gauges").where("river is not null").select("river", "series", "ord").distinct()
    return g.withColumn("_top", F.max("ord").over(Window.partitionBy("river"))).where("ord = _top").select("river", "series")


def upstream_readings(spark: SparkSession, root: str) -> DataFrame:
    """(river, ts, value): clean readings of each river's upstream gauge."""
    use_utc(spark)
    up = _upstream_series(spark, root)
    clean = rd.clean_readings(load(spark, root, "readings"), up)
    return clean.join(up, "series").select("river", "ts", "value")


def union_vintages(spark: SparkSession, root: str) -> DataFrame:
    """The canal's yearly files stacked, rows without time or flow dropped."""
    use_utc(spark)
    return cn.union_vintages(load(spark, root, "canal"))


def localize_slots(spark: SparkSession, root: str, tz: str = BERLIN) -> DataFrame:
    """Every canal row's local time as a UTC instant."""
    use_utc(spark)
    return cn.localize_slots(load(spark, root, "canal"), tz)


def latest_with_age(spark: SparkSession, root: str, as_of: str = STATUS_AS_OF) -> DataFrame:
    """Latest value, age and stale flag per gauge series and per canal."""
    use_utc(spark)
    return cn.latest_with_age(load(spark, root, "readings"), load(spark, root, "canal"), as_of)


def apply_curve_job(spark: SparkSession, root: str) -> DataFrame:
    """Every discharge reading through every transfer curve."""
    use_utc(spark)
    r = load(spark, root, "readings").where(F.col("series").endswith(":q")).select("seq", "value")
    j = r.crossJoin(small(load(spark, root, "curves").select("curve", "knots")))
    return j.select("seq", "curve", apply_curve(F.col("value"), F.col("knots")).alias("y"))


def outlook_band(spark: SparkSession, root: str) -> DataFrame:
    """The outlook band over observed canal flows as anchors, a range of rain
    indices and hours ahead."""
    use_utc(spark)
    bases = load(spark, root, "canal").where(F.col("q_m3s").isNotNull()).select(F.col("q_m3s").alias("base")).distinct()
    idx = F.array(*[F.lit(float(i)) for i in range(0, 61, 4)])
    hs = F.array(*[F.lit(float(h)) for h in (0, 6, 24, 48, 72, 96)])
    g = bases.select("base", F.explode(idx).alias("idx")).select("base", "idx", F.explode(hs).alias("h"))
    b = fc.outlook_band("base", "idx", "h")
    return g.select("base", "idx", "h", b["center"].alias("center"), b["lo"].alias("lo"), b["hi"].alias("hi"),
                    b["chance"].alias("chance"))


def lagged_peak_forecast(spark: SparkSession, root: str, as_of: str = FORECAST_AS_OF,
                         curve: str = "canal_default") -> DataFrame:
    """Near forecast per river and 15-minute tick from the upstream gauge."""
    knots = curve_knots(spark, root, curve)
    return fc.lagged_peak_forecast(upstream_readings(spark, root), knots, as_of, keys=load(spark, root, "gauges"))


def forecast_anchor(spark: SparkSession, root: str, as_of: str = FORECAST_AS_OF,
                    curve: str = "canal_default") -> DataFrame:
    """Per river, the last near forecast at or before the handover."""
    return fc.forecast_anchor(lagged_peak_forecast(spark, root, as_of, curve), as_of)


def _rain_window(as_of: str, back_days: float = 15, ahead_days: float = 7):
    now = fc.hour_floor(as_of)
    return (F.timestamp_seconds(F.unix_seconds(now) - int(back_days * 86400)),
            F.timestamp_seconds(F.unix_seconds(now) + int(ahead_days * 86400)))


def rain_arrival_index(spark: SparkSession, root: str, as_of: str = FORECAST_AS_OF) -> DataFrame:
    """Rain arrival index per basin and hour from the latest forecast issues."""
    use_utc(spark)
    rain = fc.latest_issue_rain(load(spark, root, "forecasts"), as_of)
    start, stop = _rain_window(as_of)
    return fc.rain_arrival_index(rain, load(spark, root, "catchment"), start, stop)


def horizon_sums(spark: SparkSession, root: str) -> DataFrame:
    """6 h and 24 h forecast rain sums per point and issue."""
    use_utc(spark)
    return fc.horizon_sums(load(spark, root, "forecasts"))


def area_weighted_rain(spark: SparkSession, root: str, basin: str = "middle") -> DataFrame:
    """Area-weighted daily basin rain per issue for eight days."""
    use_utc(spark)
    return fc.area_weighted_rain(load(spark, root, "forecasts"), load(spark, root, "catchment"), basin)


def value_at_hour(spark: SparkSession, root: str) -> DataFrame:
    """Soil moisture layers at each issue's local hour."""
    use_utc(spark)
    return fc.value_at_hour(load(spark, root, "forecasts"))


def canal_forecast(spark: SparkSession, root: str, as_of: str = FORECAST_AS_OF, curve: str = "canal_default",
                   basin: str = "upper", handover_h: float = 6.5) -> DataFrame:
    """Per canal: 15-minute near rows from the upstream gauge, then hourly
    outlook rows after the handover with the rain-driven band."""
    use_utc(spark)
    canals = load(spark, root, "canal").select("canal").distinct()
    near = fc.lagged_peak_forecast(upstream_readings(spark, root), curve_knots(spark, root, curve), as_of,
                                   keys=load(spark, root, "gauges"))
    near = materialize(near.join(canals, near["river"] == canals["canal"]).select("canal", "tick", "fore"))
    anchor = fc.forecast_anchor(near, as_of, handover_h, key="canal")
    now = fc.hour_floor(as_of)
    handover = F.timestamp_seconds(F.unix_seconds(now) + int(handover_h * 3600))
    first_hour = F.timestamp_seconds(F.unix_seconds(now) + int(handover_h * 3600 // 3600 + 1) * 3600)
    last_hour = F.timestamp_seconds(F.unix_seconds(now) + 7 * 86400)
    rain = fc.latest_issue_rain(load(spark, root, "forecasts"), as_of)
    idx = fc.rain_arrival_index(rain, load(spark, root, "catchment"), first_hour, last_hour) \
        .where(F.col("basin") == basin).select("hour", "idx")
    hours = anchor.select("canal", "anchor", F.explode(F.sequence(
        F.unix_seconds(first_hour), F.unix_seconds(last_hour), F.lit(3600).cast("long"))).alias("_s"))
    hours = hours.select("canal", "anchor", F.timestamp_seconds("_s").alias("hour"))
    h = (F.unix_seconds("hour") - F.unix_seconds(handover)) / 3600.0
    o = hours.join(idx, "hour", "left")
    band = fc.outlook_band(F.col("anchor"), F.col("idx"), h)
    outlook = o.select("canal", F.lit("outlook").alias("kind"), F.col("hour").alias("ts"),
                       band["center"].alias("center"), band["lo"].alias("lo"), band["hi"].alias("hi"),
                       band["chance"].alias("chance"))
    null = F.lit(None).cast("double")
    near_rows = near.select("canal", F.lit("near").alias("kind"), F.col("tick").alias("ts"),
                            F.col("fore").alias("center"), null.alias("lo"), null.alias("hi"), null.alias("chance"))
    return near_rows.unionByName(outlook)


def forecast_headline(spark: SparkSession, root: str, as_of: str = FORECAST_AS_OF, horizon_h: float = 6.5,
                      signal: float = 0.02) -> DataFrame:
    """Per canal: the highest near forecast in the next hours, the outlook hour
    with the highest rain chance, and a signal flag."""
    rows = materialize(canal_forecast(spark, root, as_of))
    t = F.lit(as_of).cast("timestamp")
    end = F.timestamp_seconds(F.unix_seconds(t) + int(horizon_h * 3600))
    near = rows.where((F.col("kind") == "near") & (F.col("ts") > t) & (F.col("ts") <= end)) \
        .groupBy("canal").agg(F.max("center").alias("fore_max"))
    best = rows.where((F.col("kind") == "outlook") & F.col("chance").isNotNull()).groupBy("canal").agg(
        F.max(F.struct(F.col("chance"), (-F.unix_micros("ts")).alias("_nt"), F.col("ts"))).alias("_b"))
    canals = rows.select("canal").distinct()
    return canals.join(near, "canal", "left").join(best, "canal", "left").select(
        "canal", "fore_max", F.col("_b.ts").alias("best_ts"), F.col("_b.chance").alias("best_chance"),
        (F.col("_b.chance") > signal).alias("signal"))


def outlook_days(spark: SparkSession, root: str, as_of: str = FORECAST_AS_OF, days: int = 7,
                 hours=(8, 20), threshold: float = 0.02, tz: str = BERLIN) -> DataFrame:
    """Per canal: earliest possible and most likely usable day in the next
    week, from the daytime maximum of the outlook's rain chance."""
    rows = materialize(canal_forecast(spark, root, as_of))
    local = instant_to_local("ts", tz)
    today = instant_to_local(F.lit(as_of).cast("timestamp"), tz).cast("date")
    o = rows.where((F.col("kind") == "outlook") & (F.hour(local) >= hours[0]) & (F.hour(local) < hours[1])
                   & (local.cast("date") > today) & (local.cast("date") <= F.date_add(today, days)))
    per_day = o.groupBy("canal", local.cast("date").alias("day")).agg(F.max("chance").alias("chance"))
    agg = per_day.groupBy("canal").agg(
        F.min(F.when(F.col("chance") > threshold, F.col("day"))).alias("earliest_day"),
        F.max(F.when(F.col("chance").isNotNull(),
                     F.struct(F.col("chance"), (-F.unix_date("day")).alias("_nd"), F.col("day")))).alias("_b"))
    canals = rows.select("canal").distinct()
    return canals.join(agg, "canal", "left").select(
        "canal", "earliest_day", F.col("_b.day").alias("likely_day"), F.col("_b.chance").alias("likely_chance"))


def _flow_and_upstream(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Each canal's observed flow (canal, ts, q) and the grid of its upstream gauge (canal, ts, value)."""
    use_utc(spark)
    canal = load(spark, root, "canal")
    obs = cn.canal_observations(canal)
    # Written once: the gauges and the clean readings are read in several branches. Only gauges of canals are put on a grid.
    up = _upstream_series(spark, root).select(F.col("river").alias("canal"), "series")
    up = materialize(up.join(canal.select("canal").distinct().hint("merge"), "canal", "left_semi"))
    clean = materialize(rd.clean_readings(load(spark, root, "readings"), up))
    return obs, rs.resample_interpolate(clean).join(up, "series").select("canal", "ts", "value")


def _calibration_pairs(spark: SparkSession, root: str, lags_h) -> DataFrame:
    return cb.lagged_pairs(*_flow_and_upstream(spark, root), lags_h)


LAGS_H = [i * 0.25 for i in range(0, 49)]


def best_lag(spark: SparkSession, root: str) -> DataFrame:
    """Correlation of canal flow with its upstream gauge at each lead time."""
    return cb.best_lag(_calibration_pairs(spark, root, LAGS_H), load(spark, root, "canal"), LAGS_H)


def fit_curve(spark: SparkSession, root: str, lag_h: float = 4.5) -> DataFrame:
    """Transfer-curve knots fitted as bin means at a fixed lead time."""
    return cb.fit_curve(_calibration_pairs(spark, root, [lag_h]))


def fit_quality(spark: SparkSession, root: str, lag_h: float = 4.5, curve: str = "canal_default") -> DataFrame:
    """Scores of a stored transfer curve against each canal."""
    pairs = cb.with_prediction(_calibration_pairs(spark, root, [lag_h]), curve_knots(spark, root, curve))
    return cb.fit_scores(pairs)


def calibrate_canal_model(spark: SparkSession, root: str) -> DataFrame:
    """Learn each canal's lead time and curve and report the fit of the learned
    curve on its own pairs."""
    # The flows are written once, and of their pairs only those at the best lag: all lags' would be 49 times as many.
    obs, grid = (materialize(df) for df in _flow_and_upstream(spark, root))
    pairs = cb.lagged_pairs(obs, grid, LAGS_H)
    lags = materialize(cb.best_lag(pairs).where("best").select("canal", "lag_h"))
    chosen = materialize(pairs.join(lags, ["canal", "lag_h"]))
    knots = cb.fit_curve(chosen).select("canal", "knots")
    scored = cb.fit_scores(chosen.join(knots, "canal").withColumn("pred", apply_curve(F.col("x"), F.col("knots"))))
    return lags.join(knots, "canal").join(scored, "canal").select("canal", "lag_h", "knots", "r2", "mae", "resid_sd")


def learned_curves(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The learned curves as rows of the curves table (``<canal>_learned``), stored as Parquet at ``out``."""
    out = out or scratch_folder(spark, "learned-curves")
    m = calibrate_canal_model(spark, root)
    m.select(F.concat(F.col("canal"), F.lit("_learned")).alias("curve"), "knots").write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def _pred_obs(spark: SparkSession, root: str, as_of: str, curve: str) -> tuple[DataFrame, DataFrame]:
    canal = load(spark, root, "canal")
    canals = canal.select("canal").distinct()
    near = fc.lagged_peak_forecast(upstream_readings(spark, root), curve_knots(spark, root, curve), as_of,
                                   keys=load(spark, root, "gauges"))
    pred = near.join(canals, near["river"] == canals["canal"]).select("canal", "tick", F.col("fore").alias("pred"))
    return materialize(pred), cn.canal_observations(canal)


def self_calibrate(spark: SparkSession, root: str, as_of: str = FORECAST_AS_OF, curve: str = "canal_default",
                   windows_s=(3600, 6 * 3600, 3 * 86400)) -> DataFrame:
    """Near forecast corrected by the mean of its trailing mean residuals over
    the last hour, six hours and three days."""
    pred, obs = _pred_obs(spark, root, as_of, curve)
    j = pred.join(obs.select("canal", F.col("ts").alias("tick"), "q"), ["canal", "tick"], "left")
    j = j.withColumn("_res", F.col("q") - F.col("pred"))
    ms = []
    for i, w in enumerate(windows_s):
        win = Window.partitionBy("canal").orderBy(F.unix_seconds("tick")).rangeBetween(-int(w), -1)
        ms.append(F.avg("_res").over(win).alias(f"_m{i}"))
    j = j.select("canal", "tick", "pred", *ms)
    cols = [F.col(f"_m{i}") for i in range(len(windows_s))]
    n = sum((F.when(c.isNotNull(), 1).otherwise(0) for c in cols), F.lit(0))
    total = sum((F.coalesce(c, F.lit(0.0)) for c in cols), F.lit(0.0))
    corr = F.when(n > 0, total / n)
    return j.where(F.col("pred").isNotNull()).select(
        "canal", "tick", "pred", corr.alias("correction"), (F.col("pred") + corr).alias("corrected"))


def forecast_skill(spark: SparkSession, root: str, as_of: str = FORECAST_AS_OF, curve: str = "canal_default",
                   past_h: float = 168, threshold: float = 15.0, tol_s: float = 480) -> DataFrame:
    """Bias, mean absolute error and decision hit rate of the near forecast
    against observed canal flow in the past week."""
    pred, obs = _pred_obs(spark, root, as_of, curve)
    t = F.lit(as_of).cast("timestamp")
    lo = F.timestamp_seconds(F.unix_seconds(t) - int(past_h * 3600))
    p = pred.where((F.col("tick") >= lo) & (F.col("tick") <= t) & F.col("pred").isNotNull())
    m = nearest_within(p.select("canal", "tick"), obs, ["canal"], "tick", "ts", tol_s, ["q"])
    j = m.join(p, ["canal", "tick"]).where(F.col("q").isNotNull())
    hit = (F.col("pred") >= threshold) == (F.col("q") >= threshold)
    return j.groupBy("canal").agg(
        F.count("*").alias("n"), F.avg(F.col("pred") - F.col("q")).alias("bias"),
        F.avg(F.abs(F.col("pred") - F.col("q"))).alias("mae"), F.avg(hit.cast("double")).alias("hit_rate"))


def cascade_forecast(spark: SparkSession, root: str, flow_curve: str = "canal_default",
                     wave_curve: str = "wave_height", lead_h: float = 4.5, b: float = 0.3) -> DataFrame:
    """Two-stage forecast over all upstream readings: gauge flow to canal flow
    through the transfer curve, then canal flow to wave height, each reading
    shifted by a flow-dependent travel time lead_h * (Q / 10) ** -b."""
    up = upstream_readings(spark, root).where(F.col("value") > 0)
    canals = load(spark, root, "canal").select("canal").distinct()
    up = up.join(canals, up["river"] == canals["canal"]).select("canal", "ts", "value")
    travel = F.lit(lead_h) * F.pow(F.col("value") / 10.0, F.lit(-b))
    canal_q = apply_curve(F.col("value"), knots_literal(curve_knots(spark, root, flow_curve)))
    wave = apply_curve(canal_q, knots_literal(curve_knots(spark, root, wave_curve)))
    return up.select(
        "canal", F.col("ts").alias("upstream_ts"), F.col("value").alias("upstream_q"), travel.alias("travel_h"),
        F.timestamp_micros(F.unix_micros("ts") + (travel * 3.6e9).cast("long")).alias("ts"),
        canal_q.alias("canal_q"), wave.alias("wave_cm"))
