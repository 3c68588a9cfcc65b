"""Which series drives another one, and after how many hours.

Hourly values are held as one array per series and day. All delays of up to two days pair a
day's array with those of three days of the driven series, so a value is never copied for
each delay; only sums per day and delay are added up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeflow.sources.tables import small

HOURS = 24
LONGEST = 48  # hours of delay; three days hold every pair


def hourly_days(points: DataFrame, key: str) -> DataFrame:
    """(key, day, values): the mean per UTC hour of ``points`` (key, ts, value), less the mean of all hours of the key."""
    hour = F.floor(F.unix_seconds("ts") / 3600)
    means = points.groupBy(key, hour.alias("hour")).agg(F.avg("value").alias("value"))
    level = F.avg("value").over(Window.partitionBy(key))  # keeps sums of squares small
    days = means.withColumn("value", F.col("value") - level).groupBy(key, F.floor(F.col("hour") / HOURS).alias("day")).agg(
        F.map_from_entries(F.collect_list(F.struct(F.pmod("hour", F.lit(HOURS)), "value"))).alias("hours"))
    every = F.sequence(F.lit(0).cast("bigint"), F.lit(HOURS - 1).cast("bigint"))
    return days.select(key, "day", F.transform(every, lambda h: F.try_element_at("hours", h)).alias("values"))


def _sums(x: Column, y: Column, delay: Column) -> Column:
    """What the correlation needs of a day's values and those ``delay`` hours later."""
    pairs = F.filter(F.arrays_zip(x.alias("x"), F.slice(y, delay + 1, HOURS).alias("y")), lambda p: p["x"].isNotNull() & p["y"].isNotNull())

    def total(of) -> Column:
        return F.aggregate(pairs, F.lit(0.0), lambda made, p: made + of(p))

    ends = [f(F.transform(pairs, lambda p: p[c])).alias(f"{n}_{c}") for c in "xy" for n, f in (("min", F.array_min), ("max", F.array_max))]
    return F.struct(delay.alias("delay"), F.size(pairs).cast("bigint").alias("n"), *ends, *[
        total(of).alias(name) for name, of in (("sx", lambda p: p["x"]), ("sy", lambda p: p["y"]), ("sxx", lambda p: p["x"] * p["x"]),
                                               ("syy", lambda p: p["y"] * p["y"]), ("sxy", lambda p: p["x"] * p["y"]))])


def delayed_correlation(candidates: DataFrame, driven: DataFrame, least: int = 24) -> DataFrame:
    """Pearson correlation of each candidate with the driven series for every delay of 0 to 48 hours: (candidate, delay, n, r).

    Both come as points (candidate, ts, value) and (name, ts, value), the latter of one series. Delays with fewer than
    ``least`` pairs or a constant side are left out.
    """
    later = hourly_days(driven, "name").select(F.explode(F.sequence(F.lit(0), F.lit(LONGEST // HOURS))).alias("after"), "day", "values")
    parts = [F.coalesce(F.max(F.when(F.col("after") == i, F.col("values"))), F.array_repeat(F.lit(None).cast("double"), HOURS))
             for i in range(LONGEST // HOURS + 1)]
    three = later.groupBy((F.col("day") - F.col("after")).alias("day")).agg(F.concat(*parts).alias("following"))
    delays = F.sequence(F.lit(0), F.lit(LONGEST))
    sums = hourly_days(candidates, "candidate").join(small(three), "day").select(
        "candidate", F.inline(F.transform(delays, lambda d: _sums(F.col("values"), F.col("following"), d))))
    ends = [f(c).alias(c) for f, some in ((F.min, ("min_x", "min_y")), (F.max, ("max_x", "max_y"))) for c in some]
    s = sums.where("n > 0").groupBy("candidate", "delay").agg(*[F.sum(c).alias(c) for c in ("n", "sx", "sy", "sxx", "syy", "sxy")], *ends)
    n = F.col("n")
    spread = F.sqrt((n * F.col("sxx") - F.col("sx") ** 2) * (n * F.col("syy") - F.col("sy") ** 2))
    r = F.try_divide(n * F.col("sxy") - F.col("sx") * F.col("sy"), spread)
    defined = (n >= least) & (F.col("min_x") < F.col("max_x")) & (F.col("min_y") < F.col("max_y"))
    return s.where(defined).select("candidate", "delay", "n", r.alias("r"))


def ranked_drivers(candidates: DataFrame, driven: DataFrame, names: DataFrame) -> DataFrame:
    """Every one of ``names`` at its best delay, the smallest of equally good ones: (candidate, delay_h, n, r, rank)."""
    best = delayed_correlation(candidates, driven).groupBy("candidate").agg(F.max(F.struct("r", -F.col("delay"), "n")).alias("b"))
    best = best.select("candidate", (-F.col("b")["col2"]).cast("int").alias("delay_h"), F.col("b.n").alias("n"), F.col("b.r").alias("r"))
    best = best.withColumn("rank", F.rank().over(Window.orderBy(F.desc("r"))))  # one row per series
    return names.join(best, "candidate", "left").select("candidate", "delay_h", F.coalesce("n", F.lit(0)).alias("n"), "r", "rank")
