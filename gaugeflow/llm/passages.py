"""Passages that documents share, exact or with small changes.

Every document gives seeds: codes of a few words in a row, of which the lowest in each
stretch is taken, so a shared run of ``SEED + STRETCH - 1`` words always shares a seed.
Each seed is matched with the first document that has it, not with all others, so a
passage in thousands of documents costs as many matches, not their square. The seeds of
a frequent line lead to documents with that line alone. A seed is therefore also matched
together with the next one, and with all of the ``LONG`` words from it on, each time with
the first document that has both.

Comparing the words of both documents shows how far each match reaches. Matches that
follow each other in both are chained. A chain's score is the text it covers less the
gaps it leaps; of those that end close before a match in both documents, it continues
the best, which a Fenwick tree over the places of the source finds.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.llm.words import LOWER, SPANS, Texts, column, lists, mix, packed, per_text, shingles, unpacked, without_spans, words
from gaugeflow.session import materialize
from gaugeflow.sources.tables import small

SEED, STRETCH = 6, 12
LEAST = 50  # words of a passage
LONG = LEAST - STRETCH + 1  # words from the first seed of a passage on that always lie in it
LEAP = 25  # words that a chain may leap
GAP_COST = 0.5

PAIRS = "doc bigint, source bigint, parts array<struct<at: int, source_at: int, length: int>>"


def _lowest(code: np.ndarray, row: np.ndarray) -> np.ndarray:
    """Which codes are the lowest of some ``STRETCH`` codes in a row in one text."""
    n = len(code) - STRETCH + 1
    if n <= 0:
        return np.zeros(len(code), dtype=bool)
    low = code[:n].copy()
    for i in range(1, STRETCH):
        np.minimum(low, code[i : i + n], out=low)
    low[row[:n] != row[STRETCH - 1 :]] = 0
    high = np.zeros(len(code), dtype=code.dtype)
    for i in range(STRETCH):
        np.maximum(high[i : i + n], low, out=high[i : i + n])
    return high == code


def _seeds(texts: Texts, _: pa.RecordBatch) -> dict[str, object]:
    w = words(Texts(LOWER[texts.data], texts.offsets))
    first, code = shingles(w, SEED)
    taken = _lowest(code, w.row[first])
    first, code = first[taken], code[taken]
    row = w.row[first]
    place = first - np.searchsorted(w.row, row)
    # Codes of what follows a seed; 0 where the text ends before.
    following, long = np.zeros((2, len(code)), dtype=np.int32)
    following[:-1] = np.where(row[1:] == row[:-1], (code[1:] >> np.uint64(32)).astype(np.uint32).view(np.int32), 0)
    whole = np.flatnonzero(np.append(w.row, np.full(LONG, -1))[first + LONG - 1] == row)
    run = np.zeros(len(whole), dtype=np.uint64)
    for i in range(LONG):
        run = mix(run + w.code[first[whole] + i])
    long[whole] = (run >> np.uint64(32)).astype(np.uint32).view(np.int32)
    # Of a seed that a text repeats with all that follows, as in a line of equal words, the first place is enough.
    fresh = np.ones(len(code), dtype=bool)
    fresh[1:] = np.any([x[1:] != x[:-1] for x in (code, row, following, long)], axis=0)
    parts = [pa.array(x[fresh]) for x in (code.view(np.int64), place.astype(np.int32), following, long)]
    return {"seeds": lists(row[fresh], len(texts), pa.StructArray.from_arrays(parts, names=["code", "at", "following", "long"]))}


class _Ends:
    """A Fenwick tree over places of the source, for the best chain that ends in a range of them.

    Every node holds the chains that end in its places, by rising end in the document and falling value: one that
    ends earlier and is no better is never needed again. Ends that fall too far behind leave at the front.
    """

    def __init__(self, places: list[int]):
        self.places = sorted(set(places))
        self.nodes: list[deque[tuple[int, float, int]]] = [deque() for _ in range(len(self.places) + 1)]
        self.single: list[deque[tuple[int, float, int]]] = [deque() for _ in self.nodes]

    def add(self, place: int, end: int, value: float, part: int) -> None:
        at = leaf = bisect_right(self.places, place)
        while at < len(self.nodes):
            for held in (self.nodes[at], self.single[at]) if at == leaf else (self.nodes[at],):
                while held and held[-1][1] <= value:
                    held.pop()
                held.append((end, value, part))
            at += at & -at

    def best(self, low: int, high: int, since: int) -> tuple[float, int] | None:
        """Value and part of the best chain that ends at ``low`` to ``high``, and in the document at ``since`` or later."""
        first, at, found = bisect_left(self.places, low), bisect_right(self.places, high), None
        while at > first:
            below = at - (at & -at)
            held = self.nodes[at] if below >= first else self.single[at]
            while held and held[0][0] < since:
                held.popleft()
            if held and (found is None or held[0][1:] > found):
                found = held[0][1:]
            at = below if below >= first else at - 1
        return found


def chain(parts: list[tuple[int, int, int]]) -> list[list[tuple[int, int, int]]]:
    """Put parts (place, place in the source, length), sorted by place, into chains that rise in both documents."""
    ends = _Ends([source + length for _, source, length in parts])
    score, before = [0.0] * len(parts), [-1] * len(parts)
    waiting = sorted(range(len(parts)), key=lambda i: parts[i][0] + parts[i][2])
    done = 0
    for i, (at, source, length) in enumerate(parts):
        while done < len(waiting) and (j := waiting[done]) < i and parts[j][0] + parts[j][2] <= at:
            end, other = parts[j][0] + parts[j][2], parts[j][1] + parts[j][2]
            ends.add(other, end, score[j] + GAP_COST * (end + other), j)
            done += 1
        alone = (GAP_COST * (at + source), -1)
        value, before[i] = max(alone, ends.best(source - LEAP, source, at - LEAP) or alone)
        score[i] = length + value - GAP_COST * (at + source)
    chains: dict[int, list[tuple[int, int, int]]] = {}
    head = list(range(len(parts)))
    for i, part in enumerate(parts):
        if before[i] >= 0:
            head[i] = head[before[i]]
        chains.setdefault(head[i], []).append(part)
    return list(chains.values())


def _gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The parts that two documents share, from matches (doc, source, at, source_at) sorted by distance and place."""
    held: pa.Table | None = None

    def finished(t: pa.Table) -> pa.RecordBatch:
        doc, source, at, other = (np.asarray(t.column(i)).astype(np.int64) for i in range(4))
        new = np.ones(len(doc), dtype=bool)
        new[1:] = (doc[1:] != doc[:-1]) | (source[1:] != source[:-1])
        # Matches at an equal distance in both documents form one part.
        part = new.copy()
        part[1:] |= (at[1:] - at[:-1] != other[1:] - other[:-1]) | (at[1:] - at[:-1] > LEAP)
        begin = np.flatnonzero(part)
        last = np.append(begin[1:], len(doc)) - 1
        places = [pa.array(x.astype(np.int32)) for x in (at[begin], other[begin], at[last] + SEED - at[begin])]
        pair = np.cumsum(new)[begin] - 1
        parts = lists(pair, int(new.sum()), pa.StructArray.from_arrays(places, names=["at", "source_at", "length"]))
        return pa.RecordBatch.from_arrays([pa.array(doc[new]), pa.array(source[new]), parts], names=["doc", "source", "parts"])

    for b in batches:
        t = pa.table(b) if held is None else pa.concat_tables([held, pa.table(b)])
        doc = np.asarray(t.column(0))
        cut = int(np.searchsorted(doc, doc[-1])) if len(doc) else 0
        if cut:
            yield finished(t.slice(0, cut))
        held = t.slice(cut)
    if held is not None and held.num_rows:
        yield finished(held)


def _reach(a: np.ndarray, b: np.ndarray) -> int:
    """Over how many words two texts go on alike, a changed word before five alike ones allowed."""
    n, size = min(len(a), len(b)), 4 * STRETCH
    while True:
        size = min(size, n)
        unlike = np.append(np.flatnonzero(a[:size] != b[:size]), size)
        stop = np.flatnonzero(np.diff(unlike) < 6)
        reach = int(unlike[stop[0]]) if len(stop) else size
        if size == n or reach + 6 <= size:
            return reach
        size *= 8


def shared_spans(own: np.ndarray, other: np.ndarray, parts: list[tuple[int, int, int]], least: int) -> list[tuple[int, int]]:
    """Spans of at least ``least`` words of a document that another has too, from parts sorted by distance and place."""
    whole: list[tuple[int, int, int]] = []
    for at, source, length in parts:
        if whole and whole[-1][0] - whole[-1][1] == at - source and at + length <= whole[-1][0] + whole[-1][2]:
            continue
        back = _reach(own[:at][::-1], other[:source][::-1])
        ahead = _reach(own[at + length :], other[source + length :])
        whole.append((at - back, source - back, back + length + ahead))
    if max(x + n for x, _, n in whole) - min(x for x, _, _ in whole) < least:
        return []
    if len(whole) == 1:
        return [(whole[0][0], whole[0][0] + whole[0][2])]
    # Parts may overlap where words repeat, so a chain can change from one to another at every few words.
    steps = sorted({(x + i, y + i, min(STRETCH, n - i)) for x, y, n in whole for i in range(0, n, STRETCH)})
    spans = [(c[0][0], max(x + n for x, _, n in c)) for c in chain(steps)]
    return [(a, b) for a, b in spans if b - a >= least]


def _packed_codes(code: np.ndarray) -> np.ndarray:
    """The highest three bytes of each word's code. Whole documents of them are shuffled, so every byte counts."""
    return (code >> np.uint64(40)).astype("<u4").view(np.uint8).reshape(-1, 4)[:, :3]


def _word_codes(packed_codes: bytes) -> np.ndarray:
    three = np.frombuffer(packed_codes, dtype=np.uint8).reshape(-1, 3)
    return np.pad(three, ((0, 0), (0, 1))).view("<u4").ravel()


def _compared(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """The passages of pairs of documents, by the words of both."""
    for batch in batches:
        found = []
        # One pair at a time, as the words of long documents would otherwise be copied for the whole batch.
        for r in (batch.slice(i, 1).to_pylist()[0] for i in range(batch.num_rows)):
            own, other = (_word_codes(r[k]) for k in ("own words", "source words"))
            parts = [(p["at"], p["source_at"], p["length"]) for p in r["parts"]]
            found += [(r["doc"], r["source"], a, b) for a, b in shared_spans(own, other, parts, least)]
        columns = zip(*found) if found else [[]] * 4
        types = (pa.int64(), pa.int64(), pa.int32(), pa.int32())
        yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, types)], names=["doc", "source", "start", "end"])


def _joined(spans: Column) -> Column:
    """Sorted spans, with those that touch put together."""

    def add(made: Column, x: Column) -> Column:
        last = F.element_at(made, -1)
        grown = F.struct(last["start"].alias("start"), F.greatest(last["end"], x["end"]).alias("end"))
        touches = (F.size(made) > 0) & (x["start"] <= F.try_element_at(made, F.lit(-1))["end"] + 1)
        return F.when(touches, F.concat(F.slice(made, 1, F.greatest(F.size(made) - 1, F.lit(0))), F.array(grown))).otherwise(
            F.concat(made, F.array(x))
        )

    return F.aggregate(F.array_sort(spans), F.array().cast(SPANS), add)


def _settled(df: DataFrame) -> DataFrame:
    """``df`` written out, after which Spark gives back the disk of the shuffles that led to it."""
    conf, name = df.sparkSession.conf, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = conf.get(name, "false")
    conf.set(name, "true")
    try:
        return materialize(df.select("*"))
    finally:
        conf.set(name, before)


def repeated_passages(docs: DataFrame, least: int = LEAST, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``doc_id``, ``passages`` (spans of words) and ``sources`` of each document with passages of earlier ones.

    A passage of ``least`` words or more counts if a document with a smaller key has it too; that one
    is its source and keeps it. Words consist of digits, letters and characters beyond ASCII, without
    regard to A-Z's case. Keys should be unique: rows that share one are taken for one document, and
    rows without a key or text have no passages.
    """
    own = docs.select(column(key).cast("bigint").alias("doc"), column(text).alias("text")).where("doc is not null")
    fields = "seeds array<struct<code: bigint, at: int, following: int, long: int>>"
    seeds = per_text(own, "text", ["doc"], fields, lambda: _seeds).select("doc", F.explode("seeds").alias("seed")).select("doc", "seed.*")

    def with_first(seeds: DataFrame, code: list[str]) -> DataFrame:
        """The seeds that several documents have, each with the first of these."""
        first = seeds.groupBy(*code).agg(F.min(F.struct("doc", "at")).alias("first"), F.max("doc").alias("last")).where("last > first.doc")
        return seeds.join(first.select(*code, "first"), code)

    shared = _settled(with_first(seeds, ["code"]))
    longer = shared.select("doc", "at", "code", F.explode(F.array("following", "long")).alias("rest")).where("rest != 0")
    matches = shared.select("doc", "at", "first").union(with_first(longer, ["code", "rest"]).select("doc", "at", "first"))
    matches = matches.where("doc != first.doc").select("doc", F.col("first.doc").alias("source"), "at", F.col("first.at").alias("source_at"))
    ordered = matches.repartition("doc").sortWithinPartitions("doc", "source", F.col("at") - F.col("source_at"), "at")
    pairs = _settled(ordered.mapInArrow(_gathered, PAIRS))

    def coded(texts: Texts, _: pa.RecordBatch) -> dict[str, object]:
        w = words(Texts(LOWER[texts.data], texts.offsets))
        code = _packed_codes(w.code)
        ends = np.searchsorted(w.row, np.arange(len(texts) + 1))
        return {"words": pa.array([code[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:])], pa.binary())}

    needed = materialize(pairs.select(F.explode(F.array("doc", "source")).alias("doc")).distinct())
    # Words take less room than texts, so texts become words before they are shuffled. Both joins below read one
    # shuffle of the bodies, so these are neither made nor kept twice.
    bodies = per_text(own, "text", ["doc"], "words binary", lambda: coded).join(small(needed), "doc").dropDuplicates(["doc"])
    both = pairs.join(bodies.select("doc", F.col("words").alias("own words")), "doc").join(
        bodies.select(F.col("doc").alias("source"), F.col("words").alias("source words")), "source"
    )
    spans = both.select("doc", "source", "parts", "own words", "source words").mapInArrow(
        lambda batches: _compared(batches, least), "doc bigint, source bigint, start int, end int"
    )
    found = spans.groupBy("doc").agg(_joined(F.collect_list(F.struct("start", "end"))).alias("passages"), F.array_sort(F.collect_set("source")).alias("sources"))
    return found.select(F.col("doc").alias("doc_id"), "passages", "sources")


def without_repeats(docs: DataFrame, least: int = LEAST, text: str = "text", key: str = "doc_id") -> DataFrame:
    """The documents with passages of earlier ones cut out; those of which no word is left go."""
    found = _settled(repeated_passages(docs, least, text, key))
    whole = packed(docs, text).withColumn("doc_id", F.col("row").getField(key).cast("bigint"))
    joined = whole.join(small(found.select("doc_id", "passages")), "doc_id", "left")
    cut = without_spans(joined, "passages", text)
    return unpacked(cut.where(F.col("passages").isNull() | F.col(text).rlike(r"[0-9A-Za-z\x{80}-\x{10ffff}]")), docs, text)


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """The passages of each document that an earlier one has too, and those earlier documents."""
    return repeated_passages(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
