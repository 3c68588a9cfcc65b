"""Runs of failures and gaps in long histories, from summaries that can be put together.

A summary describes a stretch of documents: how many failed, how many failures stand at its
start and end, the longest run of failures, and its first and last successes. Two summaries
of stretches that follow each other give that of both. A source is therefore folded day by
day, and then over its days, and its whole history never stands in one window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NOTHING = ("struct<length:bigint,failed:bigint,head:bigint,tail:bigint,longest:bigint,first_ok:timestamp,last_ok:timestamp,"
           "gap:bigint,first_reading:timestamp_ntz,last_reading:timestamp_ntz,stale:bigint>")


def _one(ok: Column, at: Column, reading: Column) -> Column:
    """The summary of one document."""
    failed, good = F.when(ok, 0).otherwise(1).cast("bigint"), F.when(ok, at)
    return F.struct(F.lit(1).cast("bigint").alias("length"), *[failed.alias(c) for c in ("failed", "head", "tail", "longest")],
                    good.alias("first_ok"), good.alias("last_ok"), F.lit(None).cast("bigint").alias("gap"),
                    F.when(ok, reading).alias("first_reading"), F.when(ok, reading).alias("last_reading"), F.lit(0).cast("bigint").alias("stale"))


def _both(a: Column, b: Column) -> Column:
    """The summary of two stretches that follow each other."""
    between = F.unix_micros(b["first_ok"]) - F.unix_micros(a["last_ok"])
    again = F.when(a["last_reading"] == b["first_reading"], 1).otherwise(0)
    return F.struct(
        (a["length"] + b["length"]).alias("length"), (a["failed"] + b["failed"]).alias("failed"),
        F.when(a["head"] < a["length"], a["head"]).otherwise(a["length"] + b["head"]).alias("head"),
        F.when(b["tail"] < b["length"], b["tail"]).otherwise(b["length"] + a["tail"]).alias("tail"),
        F.greatest(a["longest"], b["longest"], a["tail"] + b["head"]).alias("longest"),
        F.coalesce(a["first_ok"], b["first_ok"]).alias("first_ok"), F.coalesce(b["last_ok"], a["last_ok"]).alias("last_ok"),
        F.greatest(a["gap"], b["gap"], between).alias("gap"),
        F.coalesce(a["first_reading"], b["first_reading"]).alias("first_reading"),
        F.coalesce(b["last_reading"], a["last_reading"]).alias("last_reading"), (a["stale"] + b["stale"] + again).alias("stale"))


def _folded(*order: str) -> Column:
    """The summary of a group's rows in the given order."""
    rows = F.array_sort(F.collect_list(F.struct(*order, "summary")))
    start = F.from_json(F.lit('{"length":0,"failed":0,"head":0,"tail":0,"longest":0,"stale":0}'), NOTHING)
    return F.aggregate(rows, start, lambda made, row: _both(made, row["summary"]))


def document_health(documents: DataFrame) -> DataFrame:
    """Per ``source``: (n_docs, n_failed, longest_streak, last_ok, longest_gap_h, n_stale).

    ``documents`` is (source, fetched_at, payload_id, ok, reading): whether a document gave data, and the time of its
    reading where it has one. A reading is stale if the source's last successful document had the same time.
    """
    rows = documents.select("source", "fetched_at", "payload_id", _one(F.col("ok"), F.col("fetched_at"), F.col("reading")).alias("summary"))
    days = rows.groupBy("source", F.col("fetched_at").cast("date").alias("day")).agg(_folded("fetched_at", "payload_id").alias("summary"))
    whole = days.groupBy("source").agg(_folded("day").alias("s"))
    return whole.select(
        "source", F.col("s.length").alias("n_docs"), F.col("s.failed").alias("n_failed"), F.col("s.longest").alias("longest_streak"),
        F.col("s.last_ok").alias("last_ok"), (F.col("s.gap") / 3.6e9).alias("longest_gap_h"), F.col("s.stale").alias("n_stale"))
