import hashlib
import random

import pytest

from gaugeflow.llm.warc import ANSWER, VERSION, read_archives, write_archives


def expected(pages):
    rows = []
    for page, _, html in pages:
        payload = (html or "").encode()
        same = [p for p, _, h in pages if (h or "").encode() == payload and p is not None]
        first = min(same, default=None) if len(payload) >= 100 else page
        again = len(payload) >= 100 and first != page
        rows.append((page, len(payload), hashlib.sha256(payload).hexdigest(), "revisit" if again else "response", first if again else None))
    return sorted(rows, key=str)


@pytest.mark.parametrize("block", ["134217728", "700"])
def test_round_trip(spark, tmp_path, block):
    """The pages are made up for the test; some hold version lines and whole records as text."""
    rng = random.Random(4)
    record = f"{VERSION}WARC-Type: response\r\nWARC-Record-ID: <urn:page:99>\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    parts = ["<p>", "é", VERSION, record, "\r\n\r\n", "\n", "x" * 40, "WARC/1.1", f"{VERSION}WARC-Type: a\r\nContent-Length: 900\r\n\r\n", ANSWER]
    pages = [(i, f"http://a.org/{i}", "".join(rng.choices(parts, k=rng.randint(0, 12)))) for i in range(80)]
    pages += [(100 + i, None, pages[i][2]) for i in range(20)] + [(200, "http://b.org/ \n", None), (201, "", "z" * 9000)]
    folder = str(tmp_path / "archives")
    write_archives(spark.createDataFrame(pages, "page_id bigint, url string, html string").repartition(3), folder)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes"), spark.conf.get("spark.sql.files.openCostInBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", block)
        spark.conf.set("spark.sql.files.openCostInBytes", "0")
        found = read_archives(spark, folder).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before[0])
        spark.conf.set("spark.sql.files.openCostInBytes", before[1])
    names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    assert sorted((tuple(r[x] for x in names) for r in found), key=str) == expected(pages)


def test_no_pages(spark, tmp_path):
    folder = str(tmp_path / "archives")
    write_archives(spark.createDataFrame([], "page_id bigint, url string, html string"), folder)
    assert read_archives(spark, folder).count() == 0
