import re

from gaugeflow.llm.urls import address_verdicts

RULES = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block"), ("net/fr/", "block")]


def expected(url):
    m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda c: c[0].lower(), m[1]), m[2]) if m else ("", "")
    fits = []
    for text, says in RULES:
        name, _, rest = text.partition("/")
        if (host == name or host.endswith("." + name)) and path.startswith("/" + rest):
            fits.append((len(text), text, says))
    return (host, path, *max(fits)[1:]) if fits else (host, path, None, None)


def test_rules_and_parts(spark):
    urls = [
        "https://www.Example.com/en/1", "http://example.com/en/x?a=http://q.net/es/", "http://m.example.com/en/", "http://example.com/de/1",
        "https://a.net/es/1#top", "https://a.net/esx", "http://notexample.com/en/1", "http://netcom/en/", "//a.com/en/", "no address", "",
        None, "http://a.com", "http://a.com?x=1", "ftp://B.ORG/ü/ß", "x://y://z.com/en/", "http://a.net\n/fr/1", "http://" + "a" * 3000 + ".com/",
    ]
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)] + [(0, urls[0], "old")], "page_id int, url string, host string")
    rows = address_verdicts(pages).collect()
    assert len(rows) == len(urls) + 1
    for r in rows:
        host, path, rule, verdict = expected(urls[r.page_id])
        assert (r.host, r.path, r.rule) == (host, path, rule), r.url
        assert r.verdict == verdict if verdict else r.verdict in ("allow", "block")
    assert next(r for r in rows if r.url is None).verdict == "block"


def test_models_tell_other_addresses_apart(spark):
    good = [(i, f"https://news{i % 7}.com/article/garden-{i}") for i in range(200)]
    bad = [(i, f"https://x{i % 7}.net/es/casino-bonus-{i}") for i in range(200, 400)]
    new = [(1000, "https://other.org/article/garden-7000"), (1001, "https://other.org/casino-bonus-7000")]
    found = address_verdicts(spark.createDataFrame(good + bad + new, "page_id bigint, url string"))
    assert {r.page_id: r.verdict for r in found.where("page_id >= 1000").collect()} == {1000: "allow", 1001: "block"}


def test_no_pages_and_no_judged_pages(spark):
    assert address_verdicts(spark.createDataFrame([], "page_id bigint, url string")).count() == 0
    one = spark.createDataFrame([(1, "https://a.org/x")], "page_id bigint, url string")
    assert address_verdicts(one).count() == 1
