import pytest
from pyspark.sql import functions as F

from gaugeflow.session import use_utc
from gaugeflow.sources import documents as dc
from gaugeflow.sources.tables import load
from tests.models import chosen_rows_model


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_table_rows_match_html_parser(spark, data_root, scale):
    payloads = load(spark, f"{data_root}/{scale}", "payloads")
    pages = payloads.where(F.col("kind").isin("gauge_page", "groundwater_page") & F.col("body").isNotNull()) \
        .select("payload_id", "kind", "body").collect()
    want = {}
    for p in pages:
        n = 3 if p.kind == "groundwater_page" else 2
        for pos, r in enumerate(chosen_rows_model(p.body, n)):
            want[(p.payload_id, pos)] = (r[0], r[1], r[2] if n == 3 else None)
    got = {(r.payload_id, r.pos): (r.c1, r.c2, r.c3) for r in dc.table_rows(payloads).collect()}
    assert got == want


def test_gauge_cell_rules(spark):
    # Made-up gauge page for the test: decimal commas, a thousands separator, a gap,
    # a repeated time and an invalid date.
    rows = "".join(f"<tr><td>{t}</td><td>{v}</td></tr>" for t, v in [
        ("03.05.2026 10:15", "0,60"), ("03.05.2026 10:00", "-3"), ("03.05.2026 09:45", "1.234,5"),
        ("03.05.2026 09:30", "--"), ("03.05.2026 09:15", " "), ("03.05.2026 10:00", "7"),
        ("31.02.2026 10:00", "5")])
    body = f"<table><tr><td>a</td><td>b</td></tr></table><table>{rows}</table>"
    df = spark.createDataFrame([(1, "gauge/x/q", "gauge_page", None, body)],
                               "payload_id long, source string, kind string, fetched_at timestamp, body string")
    got = sorted((r.ts.strftime("%H:%M"), r.value, r.rejects) for r in dc.gauge_history(df).collect())
    assert got == [("10:00", 7.0, 2), ("10:15", 0.6, 2)]
    latest = dc.gauge_latest(df).collect()
    assert [(r.value, r.station, r.measure) for r in latest] == [(0.6, "x", "q")]
    bad_first = body.replace("0,60", "--")
    df2 = spark.createDataFrame([(2, "gauge/x/q", "gauge_page", None, bad_first)],
                                "payload_id long, source string, kind string, fetched_at timestamp, body string")
    assert dc.gauge_latest(df2).count() == 0


def _norm(t):
    import datetime as dt
    return tuple(v.replace(tzinfo=None) if isinstance(v, dt.datetime) else v for v in t)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_weather_extractors_match_json_model(spark, data_root, scale):
    from gaugeflow.session import use_utc
    from tests.models import weather_current_model, weather_series_model
    use_utc(spark)
    payloads = load(spark, f"{data_root}/{scale}", "payloads")
    cur_rows = payloads.where(F.col("kind") == "weather_current").select("payload_id", "source", "body").collect()
    want = weather_current_model([tuple(r) for r in cur_rows])
    got = {r.payload_id: (r.point, r.obs_time, r.rain_mm, r.temp_c) for r in dc.weather_current(payloads).collect()}
    assert got == want
    ser_rows = payloads.where(F.col("kind").isin("weather_hourly", "weather_daily")) \
        .select("payload_id", "source", "kind", "body").collect()
    want_s = weather_series_model([tuple(r) for r in ser_rows])
    got_s = {_norm(tuple(r)) for r in dc.weather_series(payloads)
             .select("payload_id", "point", "variable", "pos", "ts", "value").collect()}
    assert want_s and got_s == want_s


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_chart_series_match_regex_json_model(spark, data_root, scale):
    from gaugeflow.session import use_utc
    from tests.models import chart_series_model
    use_utc(spark)
    payloads = load(spark, f"{data_root}/{scale}", "payloads")
    rows = payloads.where(F.col("kind") == "chart_page").select("payload_id", "source", "fetched_at", "body").collect()
    want = chart_series_model([(r.payload_id, r.source, r.fetched_at, r.body) for r in rows])
    got = {_norm(tuple(r)) for r in dc.chart_series(payloads)
           .select("payload_id", "sensor", "pos", "ts", "percent", "temp_c").collect()}
    assert want and got == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_any_format_matches_model(spark, data_root, scale):
    from gaugeflow.session import use_utc
    from tests.models import any_format_model
    use_utc(spark)
    payloads = load(spark, f"{data_root}/{scale}", "payloads")
    rows = payloads.where(F.col("kind").isin("swell_json", "swell_script", "chart_page")) \
        .select("payload_id", "fetched_at", "body").collect()
    want = any_format_model([tuple(r) for r in rows])
    got = {tuple(r) for r in dc.any_format_points(payloads)
           .select("payload_id", "pos", "form", "time", "percent", "reason").collect()}
    assert want and got == want


def test_character_references_are_decoded(spark):
    from html import unescape

    from gaugeflow.functions.text import decode_references
    texts = ["1&#44;5", "&euro; &minus;3", "&#x20AC;&#8364;&#150;", "a & b &unknown; &amp;lt;", "&#0;&#55296;", "", "none",
             "M&uuml;nchen&nbsp;S&uuml;d", "&NotEqualTilde;", "&#128512;"]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select("t", decode_references("t").alias("d")).collect()
    assert {r.t: r.d for r in got} == {t: unescape(t) for t in texts}


def test_filters_do_not_parse_a_page_again(spark, data_root):
    use_utc(spark)
    payloads = spark.read.parquet(f"{data_root}/sf0.001/payloads.parquet")
    plan = dc.gauge_latest(payloads).where("value is not null")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("(?is)<td") == 1
