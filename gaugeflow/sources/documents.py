"""Readings from landed documents (``payloads``): gauge tables, chart pages,
uploaded sensor files and weather responses.

Every extractor works on one document per row with array expressions and
explodes the result, so parsing scales with the number of documents and
never shuffles. Bad documents yield no rows (or a row with a reason); they
never fail the job.
"""

from __future__ import annotations

import json
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from gaugeflow.functions.clock import BERLIN, GAUGE_TIME, instant_to_local, parse_gauge_time
from gaugeflow.functions.text import STRICT_NUMBER, decimal_comma, html_tables

TS_SHARE_MIN = 0.95

# The bracket matcher below ships by value, so executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _once(value: Column) -> Column:
    """The same value, which filters on it don't compute again: they are not moved before a generator."""
    return F.explode_outer(F.array(value))


def _source_part(i: int) -> Column:
    return F.get(F.split(F.col("source"), "/"), i)


def table_profiles(payloads: DataFrame) -> DataFrame:
    """Per gauge or groundwater page and table: rows with exactly n cells
    (2 for gauge pages, 3 for groundwater pages), their timestamp share,
    malformed values and the first and last three rows. Nested tables are
    reported with NULL figures; tables without such rows are left out."""
    p = payloads.where(F.col("kind").isin("gauge_page", "groundwater_page") & F.col("body").isNotNull())
    n = F.when(F.col("kind") == "groundwater_page", 3).otherwise(2)
    t = p.select("payload_id", n.alias("_n"), F.explode(html_tables("body")).alias("_t"))
    counted = F.filter(F.col("_t.rows"), lambda r: F.size(r) == F.col("_n"))
    t = t.select("payload_id", F.col("_t.table_no").alias("table_no"), F.col("_t.flat").alias("flat"),
                 counted.alias("_rows"))
    k = F.size("_rows")
    joined = F.transform("_rows", lambda r: F.array_join(r, " | "))
    flat = F.col("flat")
    return t.where(~flat | (k > 0)).select(
        "payload_id", F.col("table_no").cast("int").alias("table_no"),
        F.when(flat, k).cast("int").alias("n_rows"),
        F.when(flat, F.size(F.filter("_rows", lambda r: F.get(r, 0).rlike(GAUGE_TIME))) / k).alias("ts_share"),
        F.when(flat, F.size(F.filter("_rows", lambda r: (F.get(r, 1) != "") & ~F.get(r, 1).rlike(STRICT_NUMBER))))
        .cast("int").alias("n_bad"),
        F.when(flat, F.slice(joined, 1, 3)).alias("head"),
        F.when(flat, F.slice(joined, F.greatest(k - 2, F.lit(1)), 3)).alias("tail"),
    )


def chosen_table(payloads: DataFrame, kinds=("gauge_page", "groundwater_page")) -> DataFrame:
    """Per page, the rows of its measurement table: among flat tables whose
    n-cell rows have a timestamp share of at least 0.95, the one with most
    such rows (the earlier on ties). Adds ``_rows`` (array of cell arrays) and
    keeps all payload columns; pages without a candidate get an empty array."""
    p = payloads.where(F.col("kind").isin(*kinds) & F.col("body").isNotNull())
    n = F.when(F.col("kind") == "groundwater_page", 3).otherwise(2)
    p = p.withColumn("_tabs", F.transform(html_tables("body"), lambda t: F.struct(
        t["table_no"].alias("table_no"), t["flat"].alias("flat"),
        F.filter(t["rows"], lambda r: F.size(r) == n).alias("rows"))))
    p = p.withColumn("_cands", F.filter("_tabs", lambda t: t["flat"] & (F.size(t["rows"]) > 0) & (
        F.size(F.filter(t["rows"], lambda r: F.get(r, 0).rlike(GAUGE_TIME))) / F.size(t["rows"]) >= TS_SHARE_MIN)))
    p = p.withColumn("_key", F.array_max(F.transform("_cands", lambda t: F.struct(
        F.size(t["rows"]).alias("n"), (-t["table_no"]).alias("nt")))))
    best = F.get(F.filter("_cands", lambda t: (F.size(t["rows"]) == F.col("_key.n"))
                          & (-t["table_no"] == F.col("_key.nt"))), 0)
    return p.select(*payloads.columns, _once(F.coalesce(best["rows"], F.array().cast("array<array<string>>"))).alias("_rows"))


def table_rows(payloads: DataFrame) -> DataFrame:
    """The chosen table's cleaned cells per page with row positions:
    (payload_id, pos, c1, c2, c3); c3 is NULL on two-cell pages."""
    t = chosen_table(payloads)
    r = t.select("payload_id", "kind", F.posexplode_outer("_rows").alias("pos", "_r")).where(F.col("_r").isNotNull())
    return r.select("payload_id", F.col("pos").cast("int").alias("pos"), F.get("_r", 0).alias("c1"),
                    F.get("_r", 1).alias("c2"),
                    F.when(F.col("kind") == "groundwater_page", F.get("_r", 2)).alias("c3"))


def _rejects() -> Column:
    """How many rows of a page's chosen table have a time and a non-blank cell that is no value."""
    timed = F.filter("_rows", lambda r: F.get(r, 0).rlike(GAUGE_TIME))
    return F.size(F.filter(timed, lambda r: (F.get(r, 1) != "") & ~F.get(r, 1).rlike(STRICT_NUMBER)))


def page_rejects(payloads: DataFrame) -> DataFrame:
    """Rejected cells of every gauge page with a measurement table, 0 included: (payload_id, series, fetched_at, rejects)."""
    t = chosen_table(payloads, ("gauge_page",)).where(F.size("_rows") > 0)
    series = F.regexp_replace("source", "^gauge/", "").alias("series")
    return t.select("payload_id", series, "fetched_at", _rejects().cast("long").alias("rejects"))


def gauge_history(payloads: DataFrame) -> DataFrame:
    """Typed history rows of gauge pages: (payload_id, station, measure, ts,
    value, rejects, fetched_at, source).

    A row counts when its time cell matches ``dd.MM.yyyy HH:mm``; its value
    must be a strict decimal-comma number, otherwise a non-blank value is a
    reject and a blank one a silent gap. Invalid dates are dropped. Within a
    page, the last row of a repeated time wins.
    """
    # Rejects are counted per page before exploding: next to the generator they
    # would be counted once per exploded row.
    t = chosen_table(payloads, ("gauge_page",)).withColumn("rejects", _rejects().cast("int"))
    r = t.select("payload_id", "source", "fetched_at", "rejects",
                 F.posexplode_outer("_rows").alias("pos", "_r")).where(F.col("_r").isNotNull())
    r = r.select("payload_id", "source", "fetched_at", "rejects", "pos",
                 parse_gauge_time(F.get("_r", 0)).alias("ts"), decimal_comma(F.get("_r", 1)).alias("value"))
    r = r.where(F.col("ts").isNotNull() & F.col("value").isNotNull())
    last = r.groupBy("payload_id", "ts").agg(
        F.max(F.struct("pos", "value", "rejects", "source", "fetched_at")).alias("_b"))
    return last.select(
        "payload_id", F.get(F.split(F.col("_b.source"), "/"), 1).alias("station"),
        F.get(F.split(F.col("_b.source"), "/"), 2).alias("measure"), "ts", F.col("_b.value").alias("value"),
        F.col("_b.rejects").alias("rejects"), F.col("_b.fetched_at").alias("fetched_at"),
        F.col("_b.source").alias("source"))


def gauge_latest(payloads: DataFrame) -> DataFrame:
    """Each gauge page's first table row as its newest reading; an invalid
    first row gives nothing. Raw values (station rain stays in tenths)."""
    t = chosen_table(payloads, ("gauge_page",))
    first = F.get("_rows", 0)
    r = t.select("payload_id", "source", "fetched_at", parse_gauge_time(F.get(first, 0)).alias("ts"),
                 decimal_comma(F.get(first, 1)).alias("value"))
    return r.where(F.col("ts").isNotNull() & F.col("value").isNotNull()).select(
        "payload_id", _source_part(1).alias("station"), _source_part(2).alias("measure"), "ts", "value",
        "fetched_at", "source")


def groundwater_latest(payloads: DataFrame) -> DataFrame:
    """Each groundwater page's newest row: level required, depth optional."""
    t = chosen_table(payloads, ("groundwater_page",))
    first = F.get("_rows", 0)
    r = t.select("payload_id", "source", "fetched_at", parse_gauge_time(F.get(first, 0)).alias("ts"),
                 decimal_comma(F.get(first, 1)).alias("level_m"), decimal_comma(F.get(first, 2)).alias("depth_m"))
    return r.where(F.col("ts").isNotNull() & F.col("level_m").isNotNull()).select(
        "payload_id", _source_part(1).alias("station"), "ts", "level_m", "depth_m", "fetched_at", "source")


LABEL_RE = r"^\d{2}\.\d{2}\. \d{2}:\d{2}$"


def label_time(label, as_of_local) -> Column:
    """Date a ``DD.MM. HH:MM`` chart label in the year of ``as_of_local``, or
    the year before when that lands more than one day after it. Labels that
    do not match or name no real date give NULL."""
    lab = F.col(label) if isinstance(label, str) else label
    asof = F.col(as_of_local) if isinstance(as_of_local, str) else as_of_local
    ok = lab.rlike(LABEL_RE)

    def part(at):
        return F.substring(lab, at, 2).cast("int")

    def make(year):
        return F.try_make_timestamp_ntz(year, part(4), part(1), part(8), part(11), F.lit(0))

    this_year = make(F.year(asof))
    limit = asof + F.expr("INTERVAL 1 DAY")
    return F.when(ok, F.when(this_year > limit, make(F.year(asof) - 1)).otherwise(this_year))


# A chart script lists the labels once.
CHART_LABELS = r"\blabels[\"']?\s*:\s*(\[[^\]]*\])"


def _chart_dataset(name: str) -> Column:
    """The values of the first dataset whose label starts with ``name``; other options may stand before them."""
    datasets = F.split("body", r"\blabel[\"']?\s*:")
    own = F.get(F.filter(datasets, lambda d: d.rlike(rf"^\s*[\"']{name}")), 0)
    return F.from_json(F.regexp_extract(own, r"\bdata[\"']?\s*:\s*(\[[^\]]*\])", 1), "array<double>")


def chart_arrays(payloads: DataFrame, tz: str = BERLIN) -> DataFrame:
    """Chart pages with their parsed arrays: ``_labels``, ``_level``, ``_temp``
    and ``_asof`` (fetch time in local time)."""
    p = payloads.where((F.col("kind") == "chart_page") & F.col("body").isNotNull())
    labels = F.from_json(F.regexp_extract("body", CHART_LABELS, 1), "array<string>")
    arrays = F.struct(labels.alias("_labels"), _chart_dataset("Swell").alias("_level"), _chart_dataset("Temperatur").alias("_temp"))
    return p.select("*", _once(arrays).alias("_a")).select(*payloads.columns, "_a.*", instant_to_local("fetched_at", tz).alias("_asof"))


def label_years(payloads: DataFrame, tz: str = BERLIN) -> DataFrame:
    """Every valid label of each chart page dated: (payload_id, pos, label, ts)."""
    c = chart_arrays(payloads, tz).where(F.col("_labels").isNotNull())
    r = c.select("payload_id", "_asof", F.posexplode("_labels").alias("pos", "label"))
    r = r.select("payload_id", F.col("pos").cast("int").alias("pos"), "label",
                 label_time(F.col("label"), F.col("_asof")).alias("ts"))
    return r.where(F.col("ts").isNotNull())


def chart_series(payloads: DataFrame, tz: str = BERLIN) -> DataFrame:
    """Chart pages as points: (payload_id, sensor, pos, ts, percent, temp_c,
    fetched_at). A level array whose length differs from the labels rejects
    the page; a temperature array that differs only blanks the temperature."""
    c = chart_arrays(payloads, tz)
    n = F.size("_labels")
    c = c.where(F.col("_labels").isNotNull() & F.col("_level").isNotNull() & (F.size("_level") == n))
    temp_ok = F.col("_temp").isNotNull() & (F.size("_temp") == n)
    z = c.select("payload_id", "source", "fetched_at", "_asof", temp_ok.alias("_tok"),
                 F.posexplode(F.arrays_zip("_labels", "_level", F.coalesce("_temp", F.array()).alias("_temp"))).alias("pos", "_z"))
    ts = label_time(F.col("_z._labels"), F.col("_asof"))
    return z.where(ts.isNotNull()).select(
        "payload_id", _source_part(1).alias("sensor"), F.col("pos").cast("int").alias("pos"), ts.alias("ts"),
        F.col("_z._level").alias("percent"), F.when(F.col("_tok"), F.col("_z._temp")).alias("temp_c"),
        "fetched_at")


POINTS_SCHEMA = "array<struct<time:string,percent:double>>"
HISTORY_SCRIPT = r"(?is)\bid\s*=\s*[\"']?historical-swell-data\b[^>]*>\s*(\[.*?)</script"


def _array_around_percent(text: str | None) -> str | None:
    """The JSON array whose opening bracket is the last one before the first "percent" key."""
    before, key, _ = (text or "").partition('"percent"')
    start = before.rfind("[")
    if not key or start < 0:
        return None
    try:
        _, end = json.JSONDecoder().raw_decode(text, start)
    except ValueError:
        return None
    return text[start:end]


@F.pandas_udf(StringType())
def balanced_array_around_percent(bodies: pd.Series) -> pd.Series:
    """The array around the first "percent" key of each document in a batch."""
    return bodies.map(_array_around_percent)


def decoded_uploads(payloads: DataFrame, tz: str = BERLIN) -> DataFrame:
    """Decode uploaded sensor documents by trying, in order: a bare JSON array
    of {time, percent}; the array inside the history script tag; chart
    arrays (labels dated from the fetch time); the array around the first
    "percent" key. The first form that parses wins.

    One row per document: (payload_id, fetched_at, source, _c), ``_c`` being its
    form and points, or NULL if no form fits.
    """
    p = payloads.where(F.col("kind").isin("swell_json", "swell_script", "chart_page"))
    trimmed = F.regexp_replace("body", r"^\s+|\s+$", "")
    script = F.nullif(F.regexp_extract("body", HISTORY_SCRIPT, 1), F.lit(""))
    dated = F.transform(F.arrays_zip(F.col("_labels").alias("l"), F.col("_level").alias("v")), lambda e: F.struct(
        F.date_format(label_time(e["l"], F.col("_asof")), "yyyy-MM-dd'T'HH:mm:ss").alias("time"), e["v"].alias("percent")))
    # Each form is tried in a step of its own, and only on documents that no form before it fits.
    # The fetch time is converted once for each document, not for each of its labels.
    d = p.select("payload_id", "fetched_at", "source", "body", _once(instant_to_local("fetched_at", tz)).alias("_asof"))
    d = d.select("*", F.when(trimmed.startswith("["), F.from_json(trimmed, POINTS_SCHEMA)).alias("_f1"))
    d = d.withColumn("_f2", F.when(F.col("_f1").isNull(), F.from_json(script, POINTS_SCHEMA)))
    untried = F.col("_f1").isNull() & F.col("_f2").isNull()
    d = d.withColumn("_labels", F.when(untried, F.from_json(F.regexp_extract("body", CHART_LABELS, 1), "array<string>")))
    d = d.withColumn("_level", F.when(F.col("_labels").isNotNull(), _chart_dataset("Swell")))
    d = d.withColumn("_f3", F.when(F.col("_level").isNotNull() & (F.size("_labels") == F.size("_level")), dated))
    none = untried & F.col("_f3").isNull()
    d = d.withColumn("_f4", F.from_json(balanced_array_around_percent(F.when(none, F.col("body"))), POINTS_SCHEMA))
    forms = [F.when(F.col(f"_f{i}").isNotNull(), F.struct(F.lit(i).alias("form"), F.col(f"_f{i}").alias("pts"))) for i in (1, 2, 3, 4)]
    return d.select("payload_id", "fetched_at", "source", _once(F.coalesce(*forms)).alias("_c"))


def any_format_points(payloads: DataFrame, tz: str = BERLIN) -> DataFrame:
    """The points of uploaded sensor documents, see :func:`decoded_uploads`:
    (payload_id, pos, form, time, percent, reason, fetched_at, source);
    a document with no usable form gives one row with reason 'no data'.
    """
    return decoded_points(decoded_uploads(payloads, tz))


def decoded_points(d: DataFrame) -> DataFrame:
    """The points of documents that :func:`decoded_uploads` gave, as in :func:`any_format_points`."""
    ok = d.where(F.col("_c").isNotNull()).select(
        "payload_id", "fetched_at", "source", F.col("_c.form").alias("form"),
        F.posexplode_outer("_c.pts").alias("pos", "_e"))
    ok = ok.where(F.col("_e").isNotNull() & ~((F.col("form") == 3) & F.col("_e.time").isNull())).select(
        "payload_id", F.col("pos").cast("int").alias("pos"), F.col("form").cast("int").alias("form"),
        F.col("_e.time").alias("time"), F.col("_e.percent").alias("percent"),
        F.lit(None).cast("string").alias("reason"), "fetched_at", "source")
    bad = d.where(F.col("_c").isNull()).select(
        "payload_id", F.lit(None).cast("int").alias("pos"), F.lit(None).cast("int").alias("form"),
        F.lit(None).cast("string").alias("time"), F.lit(None).cast("double").alias("percent"),
        F.lit("no data").alias("reason"), "fetched_at", "source")
    return ok.unionByName(bad)


def weather_current(payloads: DataFrame) -> DataFrame:
    """Current-weather responses: (payload_id, point, obs_time, rain_mm, temp_c);
    a failed response keeps its row with NULLs."""
    p = payloads.where(F.col("kind") == "weather_current")
    j = F.from_json(F.col("body"), "struct<current:struct<time:string,precipitation:double,temperature_2m:double>>")
    return p.select(
        "payload_id", F.element_at(F.split(F.col("source"), "/"), -1).alias("point"),
        F.col("fetched_at"),
        j["current"]["time"].try_cast("timestamp_ntz").alias("obs_time"),
        j["current"]["precipitation"].alias("rain_mm"), j["current"]["temperature_2m"].alias("temp_c"),
    ).select("payload_id", "point", "obs_time", "rain_mm", "temp_c", "fetched_at")


SOIL_VARIABLES = ["soil_moisture_0_to_7cm", "soil_moisture_7_to_28cm", "soil_moisture_28_to_100cm",
                  "soil_moisture_100_to_255cm"]
HOURLY_VARIABLES = ["precipitation"] + SOIL_VARIABLES
DAILY_VARIABLES = ["precipitation_sum"]


def weather_series(payloads: DataFrame) -> DataFrame:
    """Hourly and daily responses exploded to (payload_id, point, variable,
    pos, ts, value, fetched_at). Location i belongs to the i-th listed point;
    a lone object counts as an array of one; empty locations give nothing;
    arrays of different length pair on their common positions."""
    p = payloads.where(F.col("kind").isin("weather_hourly", "weather_daily") & F.col("body").isNotNull())
    hourly = ",".join(f"{v}:array<double>" for v in HOURLY_VARIABLES)
    daily = ",".join(f"{v}:array<double>" for v in DAILY_VARIABLES)
    schema = f"array<struct<hourly:struct<time:array<string>,{hourly}>,daily:struct<time:array<string>,{daily}>>>"
    points = F.split(F.element_at(F.split(F.col("source"), "/"), -1), ",")
    locs = p.select("payload_id", "kind", "fetched_at", points.alias("_pts"),
                    F.posexplode(F.from_json("body", schema)).alias("_i", "_loc"))
    locs = locs.where(F.col("_i") < F.size("_pts")).withColumn("point", F.get("_pts", F.col("_i")))
    hourly_block = F.col("_loc.hourly")
    daily_block = F.col("_loc.daily")

    def variables(block, names):
        return [F.struct(F.lit(v).alias("variable"), block["time"].alias("t"), block[v].alias("v")) for v in names]

    vs = F.when(F.col("kind") == "weather_hourly", F.array(*variables(hourly_block, HOURLY_VARIABLES))) \
        .otherwise(F.array(*variables(daily_block, DAILY_VARIABLES)))
    per_var = locs.select("payload_id", "point", "kind", "fetched_at", F.explode(vs).alias("_v"))
    per_var = per_var.where(F.col("_v.t").isNotNull() & F.col("_v.v").isNotNull())
    n = F.least(F.size("_v.t"), F.size("_v.v"))
    z = per_var.select("payload_id", "point", "kind", "fetched_at", F.col("_v.variable").alias("variable"),
                       F.posexplode(F.slice(F.arrays_zip(F.col("_v.t").alias("t"), F.col("_v.v").alias("v")), 1, n))
                       .alias("pos", "_e"))
    ts = F.when(F.col("kind") == "weather_hourly", F.col("_e.t").try_cast("timestamp_ntz")) \
        .otherwise(F.col("_e.t").try_cast("date").cast("timestamp_ntz"))
    return z.select("payload_id", "point", "variable", F.col("pos").cast("int").alias("pos"), ts.alias("ts"),
                    F.col("_e.v").alias("value"), "fetched_at")
