"""Groups of documents with nearly the same text.

Texts are compared as bags of five-word shingles: their likeness is the weighted
Jaccard similarity, in which repeated shingles count as often as they occur. A
signature estimates it. Every shingle and every unit of its weight is a source of
random points, drawn in rising order and alike in all texts; each place of the
signature keeps the lowest point that falls on it (BagMinHash). Units are taken
together in intervals that double, so heavy shingles cost little.

Texts with an equal band of places are compared. A group of thousands of copies would
give millions of pairs, so each band first compares its texts with its most copied one.
Only texts that this leaves in different groups are compared with each other, and only
where their signatures are alike enough. Every link is checked on the texts themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.llm.links import groups
from gaugeflow.llm.words import LOWER, Texts, column, mix, per_text, pieces, shingles, within, words
from gaugeflow.session import materialize
from gaugeflow.sources.tables import small

PLACES = 256
BANDS, ROWS = 25, 5
BITS = 2  # of each place kept for estimates
MAP = 2048  # bits of the map of a text's shingles
SHINGLE = 5
PART = 10_000  # texts of a band that one task compares with others


def bags(texts: Texts, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, code and number of each distinct shingle; a text of fewer words is one shingle."""
    w = words(Texts(LOWER[texts.data], texts.offsets))
    first, code = shingles(w, size)
    row = w.row[first]
    for short in range(1, size):
        count = np.bincount(w.row, minlength=len(texts))
        at, whole = shingles(w, short)
        own = count[w.row[at]] == short
        row, code = np.append(row, w.row[at[own]]), np.append(code, mix(whole[own] + np.uint64(short)))
    order = np.argsort(key := within(row, code))
    new = np.flatnonzero(np.append(True, key[order][1:] != key[order][:-1])[: len(order)])
    return row[order[new]], code[order[new]], np.diff(np.append(new, len(order)))


def signatures(row: np.ndarray, code: np.ndarray, weight: np.ndarray, n: int, places: int = PLACES) -> np.ndarray:
    """The lowest point on each place for each of ``n`` bags; texts without shingles have infinite ones."""
    level = np.ceil(np.log2(np.maximum(weight, 1))).astype(np.int64) + 1
    entry = np.repeat(np.arange(len(row)), level)
    step = np.arange(len(entry)) - np.repeat(np.cumsum(level) - level, level)
    low = np.where(step == 0, 0, 2.0 ** (step - 1))  # the intervals of weight are 0-1, 1-2, 2-4, 4-8 and so on
    length = np.maximum(low, 1)
    row, top = row[entry], weight[entry]
    seed = mix(code[entry] + step.astype(np.uint64) * np.uint64(0xA24BAED4963EE407))
    points = np.full(n * places, np.inf)
    total = np.bincount(row, length, n)
    limit = (np.log(places) + 1) / np.maximum(total, 1)
    at, drawn, open_ = np.zeros(len(row)), 0, np.arange(len(row))
    waiting: list[tuple[np.ndarray, np.ndarray, int]] = []
    while len(open_):
        many = max(1, min(32, 100_000 // len(open_)))
        number = np.arange(drawn, drawn + many, dtype=np.uint64) * np.uint64(0x9FB21C651E98DF25)
        one = mix(seed[open_][:, None] + number)
        gap = -np.log(((one >> np.uint64(11)).astype(float) + 0.5) * 2.0**-53) / (places * length[open_][:, None])
        x = at[open_][:, None] + np.cumsum(gap, axis=1)
        two = mix(one)
        y = low[open_][:, None] + (two >> np.uint64(32)).astype(float) * 2.0**-32 * length[open_][:, None]
        good = (x <= limit[row[open_]][:, None]) & (y < top[open_][:, None])
        slot = row[open_][:, None] * places + (two % np.uint64(places)).astype(np.int64)
        np.minimum.at(points, slot[good], x[good])
        at[open_] = x[:, -1]
        drawn += many
        open_ = open_[x[:, -1] <= limit[row[open_]]]
        if not len(open_):
            # Rows with an empty place start again with a higher limit; what was drawn comes out the same.
            empty = np.isinf(points.reshape(n, places)).any(axis=1) & (total > 0)
            limit = np.where(empty, limit * 2, 0)
            open_ = np.flatnonzero(empty[row])
            at[open_], drawn = 0, 0
    return points.reshape(n, places)


def _signed(texts: Texts, _: pa.RecordBatch) -> dict[str, object]:
    n = len(texts)
    row, code, weight = bags(texts)
    places = mix(signatures(row, code, weight, n).view(np.uint64))
    band = np.zeros((n, BANDS), dtype=np.uint64)
    for i in range(ROWS):
        band = mix(band + places[:, i : BANDS * ROWS : ROWS])
    band = mix(band + np.arange(BANDS, dtype=np.uint64))
    each = 64 // BITS
    shift = np.arange(each, dtype=np.uint64) * np.uint64(BITS)
    sketch = ((places & np.uint64(2**BITS - 1)).reshape(n, -1, each) << shift).sum(axis=2, dtype=np.uint64)
    there = np.zeros((n, MAP), dtype=bool)
    there[row, (code % np.uint64(MAP)).astype(np.int64)] = True
    sketch = np.hstack([sketch, np.packbits(there, axis=1).view(np.uint64)])
    return {
        "total": np.bincount(row, weight, n).astype(np.int64),
        "bands": pa.array(list(band.view(np.int64))),
        "sketch": pa.array(list(sketch.view(np.int64))),
    }


def perhaps_alike(a: str, b: str, least: float) -> Column:
    """Whether two texts (their ``sketch`` and ``total`` with the suffixes a and b) can be alike enough.

    The signatures' estimate may be 0.15 too low, five standard deviations. The maps give a
    strict bound: every bit in which they differ is a shingle that only one text has.
    """
    x, y = F.col(f"sketch {a}"), F.col(f"sketch {b}")
    places, lows = PLACES * BITS // 64, F.lit(int("01" * 32, 2))
    unlike = differ = F.lit(0)
    for i in range(places):
        bits = x[i].bitwiseXOR(y[i])
        unlike = unlike + F.bit_count((bits.bitwiseOR(F.shiftrightunsigned(bits, 1))).bitwiseAND(lows))
    for i in range(places, places + MAP // 64):
        differ = differ + F.bit_count(x[i].bitwiseXOR(y[i]))
    estimate = (1 - unlike / PLACES - 2.0**-BITS) / (1 - 2.0**-BITS)
    both = F.col(f"total {a}") + F.col(f"total {b}")
    return (estimate >= least - 0.15) & (both - differ >= least * (both + differ))


def overlap(batches: Iterator[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    """The links (a, b) whose texts (columns 2 and 3) are alike enough."""
    for b in batches:
        for part, left in pieces(b, 2, 1_000_000):
            right = next(pieces(part, 3, 2**62))[1]
            n = len(left)
            sides = [bags(left), bags(right)]
            key = np.concatenate([within(r, c) for r, c, _ in sides])
            row = np.concatenate([r for r, _, _ in sides])
            weight = np.concatenate([w for _, _, w in sides])
            order = np.argsort(key)
            pair = np.flatnonzero(key[order][1:] == key[order][:-1])
            common = np.bincount(row[order[pair]], np.minimum(weight[order[pair]], weight[order[pair + 1]]), n)
            total = np.bincount(row, weight, n) - common
            alike = common >= least * np.maximum(total, 1)
            yield pa.RecordBatch.from_arrays(part.columns[:2], names=["a", "b"]).filter(pa.array(alike))


def opposite(placed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Two sides (a, b) of texts to compare by band and part, so that each two with different roots in a band meet.

    One of two such texts is always outside the band's largest root. Side a has only those texts,
    so the many that are linked already are not compared with each other.
    """
    sizes = placed.groupBy("band", "root").agg(F.count("*").alias("n"))
    mixed = sizes.groupBy("band").agg(F.max(F.struct("n", "root")).alias("most"), F.sum("n").alias("n"), F.count("*").alias("roots"))
    mixed = mixed.where("roots > 1").select("band", F.col("most.root").alias("main"), F.ceil(F.col("n") / PART).alias("parts"))
    rest = placed.join(mixed, "band")
    outside = rest.where("root != main").withColumn("part", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)))
    return outside.drop("parts", "main"), rest.withColumn("part", F.pmod(F.xxhash64("node"), "parts")).drop("parts")


def near_duplicates(docs: DataFrame, similarity: float = 0.8, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row per distinct text: ``digest``, the smallest ``doc_id`` that has it, and its ``class_id``.

    Texts that are alike, or linked by a chain of alike texts, form a class, named by the smallest key in
    it. Words consist of digits, letters and characters beyond ASCII, without regard to A-Z's case. A
    null text counts as empty, and texts without words only equal their exact copies.
    """
    own = docs.select(column(key).alias("doc_id"), F.coalesce(column(text), F.lit("")).alias("text")).withColumn("digest", F.unhex(F.md5("text")))
    signed = per_text(own, "text", ["doc_id", "digest"], "total bigint, bands array<bigint>, sketch array<bigint>", lambda: _signed)
    texts = signed.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"), *[F.any_value(c).alias(c) for c in ("total", "bands", "sketch")]
    )
    texts = materialize(texts.withColumn("node", F.monotonically_increasing_id()))

    buckets = texts.where("total > 0").select("node", "copies", F.explode("bands").alias("band"))
    leaders = buckets.groupBy("band").agg(F.max(F.struct("copies", (-F.col("node")).alias("node"))).alias("first"), F.count("*").alias("n"))
    shared = materialize(buckets.join(leaders.where("n > 1"), "band").select("band", "node", (-F.col("first.node")).alias("leader")))

    def checked(pairs: DataFrame) -> DataFrame:
        """The pairs (a, b) of nodes whose whole texts are alike."""
        ids = texts.select("node", "digest", "doc_id")
        wanted = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct().join(ids, "node")
        bodies = materialize(own.join(small(materialize(wanted)), ["digest", "doc_id"]).select("node", "text"))
        left, right = (bodies.withColumnsRenamed({"node": x, "text": f"text {x}"}) for x in "ab")
        both = pairs.join(left, "a").join(right, "b").select("a", "b", "text a", "text b")
        return materialize(both.mapInArrow(lambda batches: overlap(batches, similarity), "a bigint, b bigint"))

    sketches = texts.select("node", "sketch", "total")
    sketch_a, sketch_b = (sketches.select(*[F.col(c).alias(f"{c} {x}") for c in sketches.columns]) for x in "ab")
    starred = shared.where("node != leader").select(F.col("node").alias("node a"), F.col("leader").alias("node b")).distinct()
    starred = starred.join(sketch_a, "node a").join(sketch_b, "node b").where(perhaps_alike("a", "b", similarity))
    links = checked(materialize(starred.select(F.col("node a").alias("a"), F.col("node b").alias("b"))))

    # Texts that are linked already need no further look at each other; near roots find most of them.
    led = groups(links, rounds=1)
    placed = shared.select("band", "node").join(led, "node", "left").withColumn("root", F.coalesce("root", "node"))
    left, right = (
        materialize(side.join(sketches, "node")).withColumnsRenamed({c: f"{c} {x}" for c in ("node", "root", "sketch", "total")})
        for side, x in zip(opposite(placed), "ab")
    )
    once = (F.col("root b") == F.col("main")) | (F.col("root a") < F.col("root b"))
    apart = left.join(right, ["band", "part"]).where(once & perhaps_alike("a", "b", similarity))
    more = checked(materialize(apart.select(F.col("node a").alias("a"), F.col("node b").alias("b")).distinct()))

    roots = groups(links.union(more))
    classed = texts.select("node", "digest", "doc_id").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    names = classed.groupBy("root").agg(F.min("doc_id").alias("class_id"))
    return classed.join(names, "root").select("digest", "doc_id", "class_id")


def one_of_each(docs: DataFrame, similarity: float = 0.8, text: str = "text", key: str = "doc_id") -> DataFrame:
    """The documents without near copies: of each class the one with the smallest key stays, as it is."""
    found = near_duplicates(docs, similarity, text, key)
    stay = materialize(found.where("doc_id <=> class_id").groupBy("class_id").agg(F.min("digest").alias("own digest")))
    marked = docs.select(
        F.struct(*[column(c) for c in docs.columns]).alias("row"),
        F.unhex(F.md5(F.coalesce(column(text), F.lit("")))).alias("own digest"),
        column(key).alias("class_id"),
    )
    same = F.col("stay.own digest").eqNullSafe(F.col("docs.own digest")) & F.col("stay.class_id").eqNullSafe(F.col("docs.class_id"))
    left = marked.alias("docs").join(stay.alias("stay"), same, "left_semi").dropDuplicates(["own digest", "class_id"])
    return left.select("row.*")


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the class of near copies it belongs to; ``kept`` marks one document of each."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = near_duplicates(docs).select("digest", "class_id")
    own = docs.select("doc_id", F.unhex(F.md5(F.coalesce("text", F.lit("")))).alias("digest"))
    return own.join(found, "digest").select("doc_id", "class_id", (F.col("doc_id") == F.col("class_id")).alias("kept"))
