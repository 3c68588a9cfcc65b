"""Writing pages to web archives (WARC) and reading such archives back in parallel.

A large archive is read in blocks, and a block may begin anywhere. Records do begin
with a version line, but a page can hold that line, or a whole archive record, as text.
So every version line is only a candidate. Its header says where the next record
would begin; following these pointers from the start of the file reaches the real
records and no others. Each block first follows its own pointers, so that one pointer
per candidate leads out of it. Across blocks these are followed by pointer jumping,
which doubles its reach in every round.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gaugeflow.session import checkpoint_dir, materialize
from gaugeflow.sources.tables import small

VERSION = "WARC/1.1\r\n"
LINE, BLANK = "\r\n", "\r\n\r\n"
ID = "urn:page:"
ANSWER = f"HTTP/1.1 200 OK{LINE}Content-Type: text/html; charset=utf-8{BLANK}"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
LEAST = 100  # bytes; copies of shorter payloads cost less than a reference to them


def with_originals(pages: DataFrame, least: int = LEAST) -> DataFrame:
    """Adds ``digest`` and ``bytes`` of the payload, and ``original``: the smallest page_id with the same long payload."""
    payload = F.coalesce("html", F.lit(""))
    sized = pages.withColumns({"digest": F.sha2(payload, 256), "bytes": F.octet_length(payload).cast("bigint")})
    copies = (
        sized.where(F.col("bytes") >= least)
        .groupBy("digest")
        .agg(F.min("page_id").alias("original"), F.count("*").alias("n"))
        .where("n > 1")
        .drop("n")
    )
    return sized.join(small(materialize(copies)), "digest", "left")


def write_archives(pages: DataFrame, folder: str, date: str = "2024-01-01T00:00:00Z") -> None:
    """Write one record per row (page_id, url, html) to archive files in a new folder.

    Of pages with equal payloads of ``LEAST`` bytes or more, the one with the smallest page_id is a
    response, the others are revisits that refer to it. Rows that repeat its page_id are responses too.
    A null page_id, url or html is left empty. Spark commits the files, so repeated tasks leave no halves.
    """
    again = F.coalesce(F.col("original") != F.col("page_id"), F.col("original").isNotNull())

    def field(name: str, value: Column | str) -> Column:
        return F.concat(F.lit(f"{name}: "), value if isinstance(value, Column) else F.lit(value), F.lit(LINE))

    def page(key: str) -> Column:
        return F.concat(F.lit(f"<{ID}"), F.coalesce(F.col(key).cast("string"), F.lit("")), F.lit(">"))

    # Payloads are copied once, into the record; their length is known.
    record = F.concat(
        F.lit(VERSION),
        field("WARC-Type", F.when(again, "revisit").otherwise("response")),
        field("WARC-Record-ID", page("page_id")),
        field("WARC-Date", date),
        field("WARC-Target-URI", F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x20\x7f]", "%20")),
        field("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
        field("WARC-Payload-Length", F.col("bytes").cast("string")),
        F.when(again, F.concat(field("WARC-Refers-To", page("original")), field("WARC-Profile", PROFILE))).otherwise(""),
        field("Content-Type", "application/http; msgtype=response"),
        field("Content-Length", F.when(again, 0).otherwise(F.col("bytes") + len(ANSWER)).cast("string")),
        F.lit(LINE),
        F.when(again, "").otherwise(ANSWER),
        F.when(again, "").otherwise(F.coalesce("html", F.lit(""))),
    )
    with_originals(pages).select(record.alias("value")).write.option("lineSep", BLANK).text(folder)


FIELDS = "page_id bigint, url string, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint"
LINES = f"file string, block bigint, line bigint, at bigint, size bigint, next bigint, whole boolean, {FIELDS}"


def _page(text: str | None) -> int | None:
    number = (text or "").removeprefix(f"<{ID}").removesuffix(">")
    return int(number) if number.lstrip("-").isdigit() else None


def _header(text: bytes) -> tuple[dict[str, str], int, int] | None:
    """Fields of a record's header, its length, and that of the block after it; None if this is no header."""
    end = text.find(BLANK.encode())
    if end < 0:
        return None
    fields = dict(x.split(": ", 1) for x in text[:end].decode(errors="replace").split(LINE) if ": " in x)
    length = fields.get("Content-Length", "")
    return (fields, end + len(BLANK), int(length)) if length.isdecimal() and "WARC-Type" in fields else None


def _record(fields: dict[str, str], body: bytes) -> dict[str, object]:
    """What a record tells of its page. Length and digest are those of the payload itself, for revisits those noted."""
    found = {
        "page_id": _page(fields.get("WARC-Record-ID")),
        "url": fields.get("WARC-Target-URI"),
        "record_type": fields["WARC-Type"],
        "refers_to": _page(fields.get("WARC-Refers-To")),
    }
    if fields["WARC-Type"] == "revisit":
        noted = fields.get("WARC-Payload-Length", "")
        digest = fields.get("WARC-Payload-Digest", "").removeprefix("sha256:")
        return found | {"payload_bytes": int(noted) if noted.isdecimal() else None, "payload_digest": digest}
    payload = body[body.find(BLANK.encode()) + len(BLANK) :] if body.startswith(b"HTTP/") else body
    return found | {"payload_bytes": len(payload), "payload_digest": hashlib.sha256(payload).hexdigest()}


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    """The archives' text, cut at every version line; the lines of a block come in order."""
    text = spark.read.option("lineSep", VERSION).text(folder)
    return text.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), "value")


def _in_order(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, int, int, int, bytes]]:
    """File, block, number, offset from the block's first line, and text of every line."""
    last, line, at = None, 0, 0
    for b in batches:
        texts = b.column(2).cast(pa.binary())
        for file, block, text in zip(b.column(0).to_pylist(), b.column(1).to_pylist(), texts):
            if (file, block) != last:
                last, line, at = (file, block), 0, 0
            text = text.as_py() or b""
            yield file, block, line, at, text
            line, at = line + 1, at + len(text) + len(VERSION)


def _batches(rows: Iterator[dict[str, object]], schema: pa.Schema, size: int = 2000) -> Iterator[pa.RecordBatch]:
    held = []
    for r in rows:
        held.append(r)
        if len(held) == size:
            yield pa.RecordBatch.from_pylist(held, schema)
            held = []
    yield pa.RecordBatch.from_pylist(held, schema)


def _arrow(ddl: str) -> pa.Schema:
    kinds = {"bigint": pa.int64(), "string": pa.string(), "boolean": pa.bool_()}
    return pa.schema([(name, kinds[kind]) for name, kind in (x.split() for x in ddl.split(", "))])


def _candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows() -> Iterator[dict[str, object]]:
        for file, block, line, at, text in _in_order(batches):
            row = {"file": file, "block": block, "line": line, "at": at, "size": len(text) + len(VERSION), "whole": False}
            if found := _header(text):
                fields, begin, length = found
                row["next"] = at + len(VERSION) + begin + length + len(BLANK)
                if begin + length + len(BLANK) == len(text):
                    row |= {"whole": True} | _record(fields, text[begin : begin + length])
            yield row

    return _batches(rows(), _arrow(LINES))


def _ways_out(lines: pa.Table) -> pa.Table:
    """For each candidate of one block, where its pointers leave the block; candidates that lead nowhere go."""
    lines = lines.sort_by("at")
    at, to = np.asarray(lines["at"]), np.asarray(lines["next"]).copy()
    limit = int(lines["until"][0].as_py())
    place = np.searchsorted(at, to)
    for i in range(len(at) - 1, -1, -1):
        if to[i] < limit:
            j = place[i]
            to[i] = to[j] if j < len(at) and at[j] == to[i] else -1
    return pa.table({"file": lines["file"], "at": at, "next": to}).filter(pa.array(to >= 0))


def _followed(lines: pa.Table) -> pa.Table:
    """The candidates of one block that its first real record leads to."""
    lines = lines.sort_by("at")
    at, to = np.asarray(lines["at"]), np.asarray(lines["next"])
    real, i = [], int(np.searchsorted(at, lines["entry"][0].as_py()))
    while i < len(at):
        real.append(i)
        j = int(np.searchsorted(at, to[i]))
        if j < len(at) and at[j] != to[i]:
            break
        i = j
    return lines.select(["file", "at"]).take(pa.array(real, pa.int64()))


def _real(lines: DataFrame) -> DataFrame:
    """File and offset of the records that pointers reach from the start of each file."""
    blocks = lines.groupBy("file", "block").agg(F.min("at").alias("from"), F.max(F.col("at") + F.col("size")).alias("until"))
    known = lines.where("next is not null").select("file", "block", "at", "next").join(blocks, ["file", "block"])
    jumps = materialize(known.groupBy("file", "block").applyInArrow(_ways_out, "file string, at bigint, next bigint"))
    reached = jumps.where("at = 0").select("file", "at")
    longest = blocks.groupBy("file").count().agg(F.max("count")).first()[0] or 0
    reach = 1
    while reach < longest:
        onward = reached.join(jumps, ["file", "at"]).select("file", F.col("next").alias("at"))
        reached = materialize(reached.union(onward).distinct())
        far = jumps.select("file", F.col("at").alias("next"), F.col("next").alias("far"))
        jumps = materialize(jumps.join(far, ["file", "next"]).select("file", "at", F.col("far").alias("next")))
        reach *= 2
    entries = known.join(reached, ["file", "at"]).groupBy("file", "block").agg(F.min("at").alias("entry"))
    return known.join(entries, ["file", "block"]).groupBy("file", "block").applyInArrow(_followed, "file string, at bigint")


def _stitched(spark: SparkSession, folder: str, parts: DataFrame) -> DataFrame:
    """Records whose text holds version lines, put together from the lines ``parts`` (file, block, line, at, record)."""

    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.schema([("file", pa.string()), ("block", pa.int64()), ("line", pa.int64()), ("value", pa.binary())])
        rows = ({"file": f, "block": b, "line": n, "value": text} for f, b, n, _, text in _in_order(batches))
        return _batches(rows, kind, 200)

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[dict[str, object]]:
            for b in batches:
                for own in b.column("own"):
                    text = VERSION.encode().join(x["value"] for x in own.as_py())
                    fields, begin, length = _header(text)
                    yield _record(fields, text[begin : begin + length])

        return _batches(rows(), _arrow(FIELDS), 200)

    lines = _lines(spark, folder).mapInArrow(numbered, "file string, block bigint, line bigint, value binary")
    own = F.array_sort(F.collect_list(F.struct("at", "value"))).alias("own")
    return lines.join(small(parts), ["file", "block", "line"]).groupBy("file", "record").agg(own).select("own").mapInArrow(parsed, FIELDS)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record of the archives in a folder: page_id, url, length and digest of the payload, type, reference.

    Version lines inside payloads don't count as records. Text after a broken record is left out, since
    nothing tells where the next one begins.
    """
    lines = materialize(_lines(spark, folder).mapInArrow(_candidates, LINES))
    order = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    sizes = lines.groupBy("file", "block").agg(F.sum("size").alias("n"))
    # The first line of a file is empty, and what follows it begins with the version line before.
    shift = sizes.select("file", "block", (F.coalesce(F.sum("n").over(order), F.lit(0)) - len(VERSION)).alias("shift"))
    placed = lines.join(shift, ["file", "block"]).withColumns({"at": F.col("at") + F.col("shift"), "next": F.col("next") + F.col("shift")})
    real = materialize(_real(placed).withColumn("real", F.lit(True)))
    names = [x.split()[0] for x in FIELDS.split(", ")]
    found = placed.join(real, ["file", "at"], "left")
    whole = found.where("real and whole").select(*names)
    odd = found.where("not whole or real is null").select("file", "block", "line", "at", F.when(F.col("real"), F.col("at")).alias("record"))
    before = Window.partitionBy("file").orderBy("at")
    parts = odd.where("at >= 0").withColumn("record", F.last("record", True).over(before)).where("record is not null")
    parts = materialize(parts)
    return whole if parts.isEmpty() else whole.unionByName(_stitched(spark, folder, parts))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to archives in a new folder beside the checkpoints, and return what the archives hold."""
    target = f"{checkpoint_dir(spark)}/archives-{uuid.uuid4().hex}"
    write_archives(spark.read.parquet(f"{folder}/pages.parquet"), target)
    return read_archives(spark, target).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
