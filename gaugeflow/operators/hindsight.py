"""What was known at a past moment: readings by their arrival, forecasts by their issue.

A value that arrives late or is corrected later must not help a forecast that is replayed. Each reading therefore
has a span of time in which it was the known one, and questions about a moment are joins with these spans.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeflow.functions.clock import BERLIN, ceil_to, col_of, floor_to, local_to_instant
from gaugeflow.functions.curve import apply_curve
from gaugeflow.operators import forecast as fc
from gaugeflow.operators.readings import valid_values
from gaugeflow.session import materialize
from gaugeflow.sources.tables import small

PEAK_FIRST, PEAK_LAST = 2.5, 6.5  # upstream water reaches the canal between these hours later
PEAK_BUCKET = 4 * 3600


def later(time: Column | str, hours: float) -> Column:
    """The instant so many hours after a time, or before it if negative."""
    return F.timestamp_micros(F.unix_micros(col_of(time)) + int(hours * 3_600_000_000))


def known_spans(readings: DataFrame, series: DataFrame) -> DataFrame:
    """(series, ts, seq, value, known_from, known_until): when each valid reading was the known value of its time.

    Of the readings of one series and time that have arrived, the one with the largest ``seq`` counts. Readings that
    never counted are left out; ``known_until`` is NULL for those that still do.
    """
    own = valid_values(readings).where(F.col("fetched_at").isNotNull()).join(small(series.select("series").distinct()), "series")
    newer = Window.partitionBy("series", "ts").orderBy(F.desc("seq")).rowsBetween(Window.unboundedPreceding, -1)
    spans = own.select("series", "ts", "seq", "value", F.col("fetched_at").alias("known_from"),
                       F.min("fetched_at").over(newer).alias("known_until"))
    return spans.where(_holds("known_from", "known_until", "known_from"))


def _holds(start: str, end: str, at: str) -> Column:
    """Whether a moment lies in a span that includes its start only; a span without an end goes on."""
    return (F.col(at) >= F.col(start)) & (F.col(end).isNull() | (F.col(at) < F.col(end)))


def greatest_until(events: DataFrame, moments: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The moments (keys, ``at``) with the greatest ``best`` of the events (keys, ``at``, ``best``) up to then, NULL if none.

    The events of one day are put in order together; of earlier days only the greatest value is needed.
    """
    day = F.unix_date(F.col("at").cast("date"))
    rows = events.select(*keys, "at", "best", F.lit(False).alias("asked")).unionByName(
        moments.select(*keys, "at").distinct().withColumn("asked", F.lit(True)), allowMissingColumns=True).withColumn("day", day)
    before = Window.partitionBy(*keys).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = rows.groupBy(*keys, "day").agg(F.max("best").alias("best")).select(*keys, "day", F.max("best").over(before).alias("earlier"))
    within = F.max("best").over(Window.partitionBy(*keys, "day").orderBy("at"))
    return rows.withColumn("best", within).where("asked").join(days, [*keys, "day"]).select(
        *keys, "at", F.greatest("best", "earlier").alias("best"))


def known_peaks(spans: DataFrame, ticks: DataFrame) -> DataFrame:
    """The ticks (series, as_of, tick) with the highest value of 6.5 to 2.5 hours before that was known at ``as_of``.

    Ticks without such a value are left out. Readings and ticks meet in buckets of four hours.
    """
    number = [F.floor(F.unix_seconds(later("tick", -x)) / PEAK_BUCKET) for x in (PEAK_LAST, PEAK_FIRST)]
    asked = ticks.withColumn("bucket", F.explode(F.sequence(*number)))
    held = spans.withColumn("bucket", F.floor(F.unix_seconds("ts") / PEAK_BUCKET))
    inside = F.col("ts").between(later("tick", -PEAK_LAST), later("tick", -PEAK_FIRST))
    both = asked.join(held, ["series", "bucket"]).where(inside & _holds("known_from", "known_until", "as_of"))
    return both.groupBy("series", "as_of", "tick").agg(F.max("value").alias("peak"))


def issued_rain(forecasts: DataFrame, tz: str = BERLIN) -> DataFrame:
    """(point, issued_at, replaced_at, hour, amount) of every rain forecast; copies of a row count once."""
    rain = forecasts.where("variable = 'precipitation' and origin = 'forecast'").dropDuplicates(["point", "issued_at", "pos"])
    rain = rain.select("point", "issued_at", local_to_instant(F.col("ts"), tz).alias("hour"), F.col("value").alias("amount"))
    following = F.lead("issued_at").over(Window.partitionBy("point").orderBy("issued_at")).alias("replaced_at")
    return rain.join(rain.select("point", "issued_at").distinct().select("*", following), ["point", "issued_at"])


def replayed_forecast(spans: DataFrame, upstream: DataFrame, moments: DataFrame, rain: DataFrame, catchment: DataFrame,
                      knots: list[tuple[float, float]], basin: str = "upper") -> DataFrame:
    """The canal forecast as each moment (``as_of``) would have given it: (as_of, canal, kind, ts, center, lo, hi).

    ``upstream`` has the gauge (``series``) of each canal, ``spans`` its readings from ``known_spans``. Only rows after
    ``as_of`` that have a center are returned.
    """
    # Every canal is forecast at every moment, so this is as large as what is asked for.
    asked = materialize(moments.select("as_of").distinct().crossJoin(small(upstream.select("series").distinct())))
    now = F.date_trunc("hour", "as_of")
    handover, last = later(now, PEAK_LAST), later(now, 7 * 24)

    def reaches(known_from: Column) -> DataFrame:
        """The last quarter of an hour that a reading known at each moment has an effect on."""
        events = spans.select("series", known_from.alias("at"), F.col("ts").alias("best"))
        found = greatest_until(events, asked.withColumnRenamed("as_of", "at"), ["series"]).where("best is not null")
        return found.select("series", F.col("at").alias("as_of"), floor_to(later("best", PEAK_LAST), 900).alias("reach"))

    ticks = reaches(F.col("known_from")).select(
        "series", "as_of", later(floor_to("as_of", 900), 0.25).alias("first"), F.least("reach", last).alias("last"))
    ticks = ticks.where("first <= last").select("series", "as_of", F.explode(F.expr("sequence(first, last, INTERVAL '15' MINUTE)")).alias("tick"))
    # The anchor is the last tick with a value up to the handover, so readings of later than four hours ahead don't count yet.
    anchors = reaches(F.greatest("known_from", ceil_to(later("ts", PEAK_FIRST - PEAK_LAST), 3600)))
    anchors = materialize(anchors.select("series", "as_of", F.least("reach", handover).alias("tick")).where(F.col("tick") >= later(now, -15 * 24)))
    peaks = known_peaks(spans, ticks.union(anchors).distinct())
    near = materialize(peaks.select("series", "as_of", "tick", F.round(apply_curve(F.col("peak"), knots), 1).alias("center")))

    own = catchment.where(F.col("basin") == basin)
    points = moments.select(F.col("as_of").alias("at")).distinct().crossJoin(small(own.select("point").distinct()))
    issues = rain.select("point", F.col("issued_at").alias("at"), F.col("issued_at").alias("best")).distinct()
    current = greatest_until(issues, points, ["point"]).select("point", F.col("at").alias("as_of"), F.col("best").alias("issued_at"))
    index = fc.arriving_rain(rain.join(current, ["point", "issued_at"]), own).where((F.col("hour") > handover) & (F.col("hour") <= last))
    index = index.groupBy("as_of", "hour").agg(F.sum("x").alias("idx"))
    band = fc.outlook_band("center", "idx", (F.unix_seconds("hour") - F.unix_seconds(handover)) / 3600.0)
    outlook = near.join(anchors, ["series", "as_of", "tick"]).join(index, "as_of").withColumn("band", band).select(
        "as_of", "series", F.lit("outlook").alias("kind"), F.col("hour").alias("ts"), "band.center", "band.lo", "band.hi")
    rows = near.where("tick > as_of").select("as_of", "series", F.lit("near").alias("kind"), F.col("tick").alias("ts"), "center")
    rows = rows.unionByName(outlook, allowMissingColumns=True).where("center is not null and ts > as_of")
    return rows.join(small(upstream.select("canal", "series")), "series").drop("series")


def lead_scores(forecast: DataFrame, observed: DataFrame, enough: float = 15.0) -> DataFrame:
    """How a replayed forecast did per canal, kind and whole days ahead, against the flow observed at the same time."""
    both = forecast.join(observed.select("canal", "ts", "q"), ["canal", "ts"])
    lead = F.floor((F.unix_micros("ts") - F.unix_micros("as_of")) / 86_400_000_000).cast("int")
    off = F.col("center") - F.col("q")
    inside = F.when(F.col("kind") == "outlook", F.col("q").between(F.col("lo"), F.col("hi")).cast("double"))
    return both.groupBy("canal", "kind", lead.alias("lead_day")).agg(
        F.count_distinct("as_of").alias("n_issues"), F.count("*").alias("n"), F.avg(off).alias("bias"), F.avg(F.abs(off)).alias("mae"),
        F.avg(((F.col("center") >= enough) == (F.col("q") >= enough)).cast("double")).alias("hit_rate"), F.avg(inside).alias("inside"))


def hourly_features(spans: DataFrame, ends: DataFrame, observed: DataFrame, rain: DataFrame, catchment: DataFrame, basin: str = "upper") -> DataFrame:
    """Per canal and whole hour ``t``: what its gauges and the rain forecast told then, and the flow 6 and 24 hours later.

    ``ends`` has the gauges ``near`` and ``far`` of each canal, NULL if it has none; ``observed`` its flow (canal, ts, q).
    """
    reach = observed.groupBy("canal").agg(ceil_to(F.min("ts"), 3600).alias("first"), floor_to(F.max("ts"), 3600).alias("last"))
    hours = reach.where("first <= last").select("canal", F.explode(F.expr("sequence(first, last, INTERVAL '1' HOUR)")).alias("t"))
    hours = materialize(hours.join(small(ends), "canal", "left"))

    moments = hours.select(F.explode(F.array("near", "far")).alias("series"), F.col("t").alias("at")).where("series is not null")
    events = spans.select("series", F.col("known_from").alias("at"), F.struct("ts", "seq", "value").alias("best"))
    last = materialize(greatest_until(events, moments, ["series"]))
    near, far = (last.select(F.col("series").alias(x), F.col("at").alias("t"), F.col("best").alias(f"{x}_last")) for x in ("near", "far"))

    within = F.sequence(ceil_to(later("ts", PEAK_FIRST), 3600), floor_to(later("ts", PEAK_LAST), 3600), F.expr("INTERVAL '1' HOUR"))
    peaks = spans.withColumn("t", F.explode(within)).where(_holds("known_from", "known_until", "t"))
    peaks = peaks.groupBy(F.col("series").alias("near"), "t").agg(F.max("value").alias("near_peak"))

    index = fc.arriving_rain(rain, catchment.where(F.col("basin") == basin)).withColumn("t", later("hour", -24))
    index = index.where(_holds("issued_at", "replaced_at", "t")).groupBy("t").agg(F.sum("x").alias("rain_idx"))

    out = hours.join(near, ["near", "t"], "left").join(far, ["far", "t"], "left").join(peaks, ["near", "t"], "left").join(index, "t", "left")
    for h in (6, 24):
        out = out.join(observed.select("canal", later("ts", -h).alias("t"), F.col("q").alias(f"flow_{h}h")), ["canal", "t"], "left")
    age = (F.unix_micros("t") - F.unix_micros("near_last.ts")) / 3_600_000_000
    return out.select("canal", "t", F.col("near_last.value").alias("near_q"), age.alias("near_age_h"), "near_peak",
                      F.col("far_last.value").alias("far_q"), "rain_idx", "flow_6h", "flow_24h")
