"""Replaying the canal forecast with what was known at the time, and the table to fit new ones from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.operators import hindsight as hs
from gaugeflow.operators.canal import canal_observations
from gaugeflow.plans.forecast_jobs import curve_knots
from gaugeflow.session import materialize, use_utc
from gaugeflow.sources.tables import load


def _observed(canal: DataFrame) -> DataFrame:
    """(canal, ts, q): the flow of each canal; NaN counts as missing."""
    return materialize(canal_observations(canal.where(~F.isnan("q_m3s"))))


def canal_gauges(canal: DataFrame, gauges: DataFrame) -> DataFrame:
    """(canal, near, far): the gauges of the river named like each canal that lie nearest to it and farthest upstream."""
    ends = gauges.groupBy(F.col("river").alias("canal")).agg(
        F.min(F.struct(-F.col("ord"), "series"))["series"].alias("near"), F.min(F.struct("ord", "series"))["series"].alias("far"))
    return canal.select("canal").distinct().join(ends, "canal")


def replayed_canal_forecast(spark: SparkSession, root: str, curve: str = "canal_default") -> DataFrame:
    """The canal forecast at every past weather issue, from the readings and the rain forecasts that were known then."""
    use_utc(spark)
    upstream = materialize(canal_gauges(load(spark, root, "canal"), load(spark, root, "gauges")).select("canal", F.col("near").alias("series")))
    issues = load(spark, root, "rain_issues")
    spans = materialize(hs.known_spans(load(spark, root, "readings"), upstream))
    return hs.replayed_forecast(spans, upstream, issues.select(F.col("issued_at").alias("as_of")), materialize(hs.issued_rain(issues)),
                                load(spark, root, "catchment"), curve_knots(spark, root, curve))


def forecast_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Scores of the replayed canal forecast per canal, kind and days ahead."""
    forecast = replayed_canal_forecast(spark, root)
    return hs.lead_scores(forecast, _observed(load(spark, root, "canal"))).select(
        "canal", "kind", "lead_day", "n_issues", "n", "bias", "mae", "hit_rate", "inside")


def forecast_features(spark: SparkSession, root: str) -> DataFrame:
    """Per canal and hour, the gauge flows and the rain outlook known at that hour, and the flow that followed."""
    use_utc(spark)
    canal = load(spark, root, "canal")
    ends = materialize(canal_gauges(canal, load(spark, root, "gauges")))
    spans = materialize(hs.known_spans(load(spark, root, "readings"), ends.select(F.explode(F.array("near", "far")).alias("series"))))
    return hs.hourly_features(spans, ends, _observed(canal), materialize(hs.issued_rain(load(spark, root, "rain_issues"))), load(spark, root, "catchment"))
