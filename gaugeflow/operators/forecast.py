"""Canal forecast: lagged upstream peaks through a transfer curve, a rain
arrival index over the catchment, and the outlook band around an anchor.

Everything is bounded by the forecast horizon (days around ``as_of``), so the
per-river windows here scan a fixed span of ticks, not whole histories.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeflow.functions.clock import BERLIN, col_of, floor_to, instant_to_local, local_to_instant
from gaugeflow.functions.curve import apply_curve
from gaugeflow.operators.ordered import with_context
from gaugeflow.sources.tables import small

# Outlook band: flow decay per day, rain-index gain, the
# low and high spread factors at 0, 24 and 72 hours, and the band limits.
DECAY_PER_DAY = 0.961
RAIN_GAIN = 0.12
LOW_FACTORS = [(0, 1.0), (24, 0.718), (72, 0.574)]
HIGH_FACTORS = [(0, 1.0), (24, 1.419), (72, 1.898)]
CENTER_MAX, LOW_MIN, LOW_MAX, HIGH_MAX = 23.2, 0.5, 23.2, 23.7
LOW_RAIN_SHARE, HIGH_RAIN_SHARE = 0.3, 1.6
CHANCE_OFFSET, CHANCE_SPAN = 8.0, 40.0
# Rain arrival kernel: weights for shifts -3..3 hours, and their sum.
ARRIVAL_KERNEL = [1, 2, 3, 4, 3, 2, 1]
ARRIVAL_NORM = 16.0

H = 3600
QUARTER = 900
DAY_S = 86_400


def hour_floor(as_of: str) -> Column:
    return floor_to(F.lit(as_of).cast("timestamp"), H)


def tick_grid(keys: DataFrame, key: str, start: Column, stop: Column, step_seconds: int) -> DataFrame:
    """Every ``step_seconds`` from ``start`` to ``stop`` (inclusive) per key."""
    s = F.sequence(F.unix_seconds(start), F.unix_seconds(stop), F.lit(step_seconds).cast("long"))
    return keys.select(key, F.explode(s).alias("_s")).select(key, F.timestamp_seconds("_s").alias("tick"))


def lagged_peak_forecast(upstream: DataFrame, knots, as_of: str, back_days: float = 15, ahead_days: float = 7,
                         lag_lo_h: float = 6.5, lag_hi_h: float = 2.5, key: str = "river",
                         keys: DataFrame | None = None) -> DataFrame:
    """For each 15-minute tick, the upstream maximum over [tick - 6.5 h,
    tick - 2.5 h] (both ends included) through the curve, rounded half up to
    0.1; an empty window gives NULL.

    ``upstream`` holds (key, ts, value) clean readings; ``keys`` lists the rivers to forecast, those
    without readings included (default: those with readings). Ticks run from the
    as-of hour minus ``back_days`` to plus ``ahead_days``. Readings and ticks
    are unioned and a range frame takes the maximum, so each tick costs the
    readings in its window, never a pairwise join.
    """
    now = hour_floor(as_of)
    start = F.timestamp_seconds(F.unix_seconds(now) - int(back_days * 86400))
    stop = F.timestamp_seconds(F.unix_seconds(now) + int(ahead_days * 86400))
    lo_s, hi_s = int(lag_lo_h * H), int(lag_hi_h * H)
    ticks = tick_grid((upstream if keys is None else keys).select(key).distinct(), key, start, stop, QUARTER)
    r_lo = F.timestamp_seconds(F.unix_seconds(start) - lo_s)
    near = upstream.where((F.col("ts") >= r_lo) & (F.col("ts") <= stop)).select(
        key, F.col("ts").alias("tick"), F.col("value"), F.lit(False).alias("_is_tick"))
    u = ticks.select(key, "tick", F.lit(None).cast("double").alias("value"), F.lit(True).alias("_is_tick")) \
        .unionByName(near)
    # Per (key, day) with the readings of the previous 6.5 h copied in, so a
    # dense upstream series is spread over one task per day.
    u = with_context(u, "tick", DAY_S, before_seconds=lo_s)
    u = u.where(F.col("_ctx_home") | ~F.col("_is_tick"))
    w = Window.partitionBy(key, "_ctx_chunk").orderBy(F.unix_seconds("tick")).rangeBetween(-lo_s, -hi_s)
    peak = F.max("value").over(w)
    out = u.withColumn("_peak", peak).where(F.col("_is_tick") & F.col("_ctx_home"))
    return out.select(key, "tick", F.round(apply_curve(F.col("_peak"), knots), 1).alias("fore"))


def forecast_anchor(near: DataFrame, as_of: str, handover_h: float = 6.5, key: str = "river") -> DataFrame:
    """Last non-NULL near forecast at or before the handover (as-of hour + 6.5 h)."""
    handover = F.timestamp_seconds(F.unix_seconds(hour_floor(as_of)) + int(handover_h * H))
    keys = near.select(key).distinct()
    last = near.where(F.col("fore").isNotNull() & (F.col("tick") <= handover)).groupBy(key).agg(
        F.max(F.struct("tick", "fore")).alias("_b"))
    return keys.join(last, key, "left").select(
        key, handover.alias("handover"), F.col("_b.tick").alias("anchor_tick"), F.col("_b.fore").alias("anchor"))


def latest_issue_rain(forecasts: DataFrame, as_of: str, variable: str = "precipitation",
                      origin: str = "forecast", tz: str = BERLIN) -> DataFrame:
    """Per point, the array of the latest issue at or before ``as_of``, one row
    per hour: (point, hour instant, amount). Copies of a row count once."""
    t = F.lit(as_of).cast("timestamp")
    f = forecasts.where((F.col("variable") == variable) & (F.col("origin") == origin) & (F.col("issued_at") <= t))
    f = f.dropDuplicates(["point", "issued_at", "variable", "pos"])
    latest = f.groupBy("point").agg(F.max("issued_at").alias("issued_at"))
    rows = f.join(latest, ["point", "issued_at"])
    return rows.select("point", local_to_instant(F.col("ts"), tz).alias("hour"), F.col("value").alias("amount"))


def arriving_rain(rain: DataFrame, catchment: DataFrame) -> DataFrame:
    """The rain rows (point, hour, amount and any other columns) by the basin and ``hour`` they arrive at, with their share ``x``.

    Rain at hour r lands on H = r + ceil(lag) - d with the weight of shift d, so each row is spread over seven hours.
    """
    c = catchment.select("basin", "point", "lag_h", "weight").dropDuplicates(["basin", "point"])
    kernel = F.array(*[F.struct(F.lit(d).alias("d"), F.lit(float(k)).alias("k"))
                       for d, k in zip(range(-3, 4), ARRIVAL_KERNEL)])
    spread = rain.join(small(c), "point").withColumn("_k", F.explode(kernel))
    target = F.timestamp_seconds(F.unix_seconds("hour") + (F.ceil("lag_h").cast("long") - F.col("_k.d")) * H)
    share = F.col("weight") * F.col("_k.k") * F.coalesce(F.col("amount"), F.lit(0.0)) / ARRIVAL_NORM
    return spread.withColumns({"hour": target, "x": share}).drop("_k", "lag_h", "weight", "amount")


def rain_arrival_index(rain: DataFrame, catchment: DataFrame, start: Column, stop: Column) -> DataFrame:
    """Per basin and whole hour H in [start, stop]: the sum over points and
    shifts d of weight * K[d] * rain[floor(H - lag + d)] / 16.

    A NULL amount counts 0 but the hour exists; the index is NULL only when no
    point has any of its hours.
    """
    sums = arriving_rain(rain, catchment).groupBy("basin", "hour").agg(F.sum("x").alias("idx"))
    hours = tick_grid(catchment.select("basin").distinct(), "basin", start, stop, H).withColumnRenamed("tick", "hour")
    return hours.join(sums, ["basin", "hour"], "left")


def _interp(h: Column, pts) -> Column:
    from gaugeflow.functions.curve import knots_literal

    return apply_curve(h, knots_literal(pts))


def outlook_band(base, idx, h) -> Column:
    """Outlook centre, low, high and rain chance as a struct; NULL base or index
    gives NULL fields."""
    base, idx, h = col_of(base), col_of(idx), col_of(h)
    add = RAIN_GAIN * idx
    lo_f, hi_f = _interp(h, LOW_FACTORS), _interp(h, HIGH_FACTORS)
    center = F.least(F.lit(CENTER_MAX), base * F.pow(F.lit(DECAY_PER_DAY), h / 24.0) + add)
    lo = F.greatest(F.lit(LOW_MIN), F.least(F.lit(LOW_MAX), base * lo_f + LOW_RAIN_SHARE * add))
    hi = F.least(F.lit(HIGH_MAX), base * hi_f + HIGH_RAIN_SHARE * add)
    chance = F.least(F.lit(1.0), F.greatest(F.lit(0.0), (idx - CHANCE_OFFSET) / CHANCE_SPAN))
    ok = base.isNotNull() & idx.isNotNull() & h.isNotNull()
    null = F.lit(None).cast("double")
    return F.struct(F.when(ok, center).otherwise(null).alias("center"), F.when(ok, lo).otherwise(null).alias("lo"),
                    F.when(ok, hi).otherwise(null).alias("hi"), F.when(ok, chance).otherwise(null).alias("chance"))


def horizon_sums(forecasts: DataFrame, horizons=(6, 24), tz: str = BERLIN) -> DataFrame:
    """Per point and issue: sums of the next 6 and 24 positions from the
    issue's local hour, or from position 0 if that hour is absent; NULLs are
    skipped and an empty range gives 0."""
    f = forecasts.where((F.col("origin") == "forecast") & (F.col("variable") == "precipitation")) \
        .dropDuplicates(["point", "issued_at", "variable", "pos"])
    hour = F.date_trunc("hour", instant_to_local("issued_at", tz))
    starts = f.groupBy("point", "issued_at").agg(
        F.coalesce(F.min(F.when(F.col("ts") == hour, F.col("pos"))), F.lit(0)).alias("_start"))
    j = f.join(starts, ["point", "issued_at"])
    aggs = [F.coalesce(F.sum(F.when((F.col("pos") >= F.col("_start")) & (F.col("pos") < F.col("_start") + n),
                                    F.col("value"))), F.lit(0.0)).alias(f"sum_{n}h") for n in horizons]
    return j.groupBy("point", "issued_at").agg(*aggs)


def area_weighted_rain(forecasts: DataFrame, catchment: DataFrame, basin: str = "middle", days: int = 8) -> DataFrame:
    """Per issue and day position: the weighted mean daily rain over the basin
    points that returned a series, NULL days counting 0; two decimals."""
    w = catchment.where(F.col("basin") == basin).select("point", "weight").dropDuplicates(["point"])
    f = forecasts.where((F.col("origin") == "forecast") & (F.col("variable") == "precipitation_sum")) \
        .dropDuplicates(["point", "issued_at", "variable", "pos"]).join(small(w), "point")
    surv = f.groupBy("issued_at", "point").agg(F.first("weight").alias("weight"))
    totals = surv.groupBy("issued_at").agg(F.sum("weight").alias("_wt"), F.min("point").alias("_first"))
    sums = f.where(F.col("pos") < days).groupBy("issued_at", F.col("pos").alias("day")).agg(
        F.sum(F.col("weight") * F.coalesce(F.col("value"), F.lit(0.0))).alias("_ws"))
    first_ts = f.where(F.col("pos") == 0).select("issued_at", F.col("point").alias("_first"),
                                                 F.col("ts").cast("date").alias("start_date")) \
        .groupBy("issued_at", "_first").agg(F.min("start_date").alias("start_date"))
    grid = totals.select("issued_at", "_wt", "_first", F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("day"))
    out = grid.join(sums, ["issued_at", "day"], "left").join(first_ts, ["issued_at", "_first"], "left")
    return out.select("issued_at", F.col("day").cast("int").alias("day"), "start_date",
                      F.round(F.coalesce("_ws", F.lit(0.0)) / F.col("_wt"), 2).alias("rain_mm"))


SOIL_LAYERS = ["0_to_7cm", "7_to_28cm", "28_to_100cm", "100_to_255cm"]


def value_at_hour(forecasts: DataFrame, tz: str = BERLIN, layers=SOIL_LAYERS) -> DataFrame:
    """Per point and issue, each soil layer at the issue's local hour, or at the
    first position if that hour is absent; soil_time is the chosen time of the
    top layer."""
    f = forecasts.where((F.col("origin") == "forecast") & F.col("variable").startswith("soil_moisture_"))
    hour = F.date_trunc("hour", instant_to_local("issued_at", tz))
    f = f.select("point", "issued_at", F.regexp_replace("variable", "^soil_moisture_", "").alias("layer"),
                 "pos", "ts", "value", (F.col("ts") != hour).alias("_off"))
    pick = f.groupBy("point", "issued_at", "layer").agg(F.min(F.struct("_off", "pos", "value", "ts")).alias("_b"))
    wide = pick.groupBy("point", "issued_at").pivot("layer", list(layers)).agg(F.first("_b"))
    return wide.select(
        "point", "issued_at", F.col(f"`{layers[0]}`.ts").alias("soil_time"),
        *[F.col(f"`{lyr}`.value").alias(f"m_{lyr}") for lyr in layers])
