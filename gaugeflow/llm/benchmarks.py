"""Finding and removing passages of benchmark items in training documents.

All items together form one suffix automaton over their words. A document's
words run through it once; the automaton's state tells at every word how much of
some item has just been read, so a passage is found wherever it begins in an item.

Benchmarks are test sets, small beside any corpus. They are still read in blocks
of bounded size, each with its own automaton, so no task holds more than one block.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.llm.words import (
    LOWER,
    SPANS,
    TEXT,
    Texts,
    covered,
    marked,
    mix,
    packed,
    per_text,
    span_lists,
    spans,
    texts_of,
    unpacked,
    without_words,
    words,
)
from gaugeflow.session import materialize

BLOCK_CHARS = 4_000_000


class Automaton:
    """Suffix automaton of several word sequences, with the items that hold each window of ``window`` words.

    Every state stands for passages that end at the same places. ``link`` leads to the state of the
    longest ending of them with more places. An item shorter than a window is a window of its own.
    """

    def __init__(self, items: Iterable[tuple[str, np.ndarray]], window: int):
        self.window = window
        self.step: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        held: list[set[str]] = [set()]
        self.whole: list[set[str]] = [set()]
        pairs, single, self.shortest = [], [], window
        for item, codes in items:
            if not len(codes):
                continue
            state = 0
            for code in codes.tolist():
                state = self._add(state, code, held)
                if len(codes) >= window:
                    held[state].add(item)
            if len(codes) < window:
                self.whole[state].add(item)
                self.shortest = min(self.shortest, len(codes))
            single.append(codes)
            pairs.append(mix(codes[:-1]) + codes[1:])
        self.known = np.unique(np.concatenate([*single, np.zeros(0, np.uint64)]))
        self.pairs = np.unique(np.concatenate([*pairs, np.zeros(0, np.uint64)]))
        # Items of a passage are items of its endings too; states below the window's length need none.
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__, reverse=True):
            if self.length[up := self.link[state]] >= window:
                held[up] |= held[state]
        self.held = [held[s] if self.length[s] >= window else set() for s in range(len(held))]

    def _copy(self, state: int, length: int, held: list[set[str]]) -> int:
        self.step.append(dict(self.step[state]) if state else {})
        self.link.append(self.link[state] if state else 0)
        self.length.append(length)
        held.append(set())
        self.whole.append(set())
        return len(self.link) - 1

    def _split(self, source: int, code: int, target: int, held: list[set[str]]) -> int:
        """The state of exactly the passage ``source`` followed by ``code``, taken out of ``target`` if need be."""
        if self.length[target] == self.length[source] + 1:
            return target
        part = self._copy(target, self.length[source] + 1, held)
        self.link[target] = part
        while source >= 0 and self.step[source].get(code) == target:
            self.step[source][code] = part
            source = self.link[source]
        return part

    def _add(self, last: int, code: int, held: list[set[str]]) -> int:
        if (known := self.step[last].get(code)) is not None:
            return self._split(last, code, known, held)
        new, at = self._copy(0, self.length[last] + 1, held), last
        while at >= 0 and code not in self.step[at]:
            self.step[at][code] = new
            at = self.link[at]
        self.link[new] = self._split(at, code, self.step[at][code], held) if at >= 0 else 0
        return new

    def read(self, codes: list[int]) -> Iterable[tuple[int, int, set[str]]]:
        """The windows in a run of words: first word, word after the last, and the items that hold it."""
        state = matched = 0
        for at, code in enumerate(codes):
            while state and code not in self.step[state]:
                state = self.link[state]
                matched = self.length[state]
            if code not in self.step[state]:
                continue
            state, matched = self.step[state][code], matched + 1
            ending = state
            if matched >= self.window:
                while self.length[self.link[ending]] >= self.window:
                    ending = self.link[ending]
                yield at + 1 - self.window, at + 1, self.held[ending]
            if self.shortest < self.window:
                ending = state if matched == self.length[state] else self.link[state]
                while ending > 0:
                    if self.whole[ending]:
                        yield at + 1 - self.length[ending], at + 1, self.whole[ending]
                    ending = self.link[ending]


def _member(codes: np.ndarray, among: np.ndarray) -> np.ndarray:
    if not len(among):
        return np.zeros(len(codes), dtype=bool)
    return among[np.minimum(np.searchsorted(among, codes), len(among) - 1)] == codes


def _runs(row: np.ndarray, codes: np.ndarray, automaton: Automaton) -> tuple[np.ndarray, np.ndarray]:
    """Runs of words of one text that could hold a window: every two neighbours are neighbours in an item too."""
    known = np.append(_member(codes, automaton.known), False)
    joined = np.flatnonzero(known[:-2] & known[1:-1] & (row[1:] == row[:-1])) if len(codes) > 1 else np.zeros(0, np.int64)
    joined = joined[_member(mix(codes[joined]) + codes[joined + 1], automaton.pairs)]
    if automaton.shortest == 1:
        begin = np.flatnonzero(known[:-1] & ~np.isin(np.arange(len(codes)), joined + 1))
        end = np.flatnonzero(known[:-1] & ~np.isin(np.arange(len(codes)), joined)) + 1
        return begin, end
    if not len(joined):
        return joined, joined
    cut = np.flatnonzero(np.diff(joined) > 1)
    begin, end = joined[np.append(0, cut + 1)], joined[np.append(cut, len(joined) - 1)] + 2
    long = end - begin >= automaton.shortest
    return begin[long], end[long]


class Limits(NamedTuple):
    """Which found passages are removed, in words, and when the whole document goes."""

    passage_words: int = 1
    covered_percent: int = 80


def _search(docs: DataFrame, text: str, automaton: Automaton, cut_from: int | None) -> DataFrame:
    """Adds what one block of items has to the columns n_words, hits and item_ids.

    With ``cut_from``, all hits of at least so many words are cut out of the text as well.
    """
    rest = [c for c in docs.columns if c != text]
    shared = docs.sparkSession.sparkContext.broadcast(automaton)

    def prepare():
        found = shared.value

        def search(texts: Texts, part: pa.RecordBatch) -> dict[str, object]:
            n = len(texts)
            w = words(Texts(LOWER[texts.data], texts.offsets))
            hit = marked(part.column("hits"), w, n)
            items = [set(x) for x in part.column("item_ids").to_pylist()]
            for begin, end in zip(*(x.tolist() for x in _runs(w.row, w.code, found))):
                for first, last, ids in found.read(w.code[begin:end].tolist()):
                    hit[begin + first : begin + last] = True
                    items[w.row[begin]] |= ids
            start, end = spans(hit, np.searchsorted(w.row, np.arange(n + 1)))
            flat = [sorted(x) for x in items]
            left = part.column(TEXT)
            if cut_from is not None and (long := end - start >= cut_from).any():
                left = without_words(texts, w, covered(start[long], end[long], len(w.code)), left)
            return {
                "n_words": np.bincount(w.row, minlength=n),
                "hits": span_lists(w.row[start], n, start - (first := np.searchsorted(w.row, w.row[start])), end - first),
                "item_ids": pa.array(flat, pa.list_(pa.string())),
                text: left,
            }

        return search

    return per_text(docs, text, rest, f"n_words bigint, hits {SPANS}, item_ids array<string>, `{text}` string", prepare)


def overlaps(docs: DataFrame, items: DataFrame, window: int = 10, text: str = "text", block_chars: int = BLOCK_CHARS) -> DataFrame:
    """The documents with ``n_words``, ``hits`` (spans of words inside item passages) and ``item_ids``.

    ``items`` has the columns item_id and text. Texts are lower-cased in A-Z; words consist of digits,
    a-z and characters beyond ASCII. A passage counts from ``window`` words of an item, or the whole
    item if it has fewer. Null texts have no words; rows repeat as in the input; existing columns with
    the names of results are replaced. Items with a null id count under the id ``null``.
    """
    return _overlaps(docs, items, window, text, block_chars)


def _overlaps(docs: DataFrame, items: DataFrame, window: int, text: str, block_chars: int, cut_from: int | None = None) -> DataFrame:
    """``overlaps``; with ``cut_from``, hits of at least so many words are cut out of the text once all items are searched."""
    rows = items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("null")).alias("item"), F.col("text")).where("text is not null").distinct()
    size = rows.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + size // block_chars
    found = docs.withColumns(
        {"n_words": F.lit(0).cast("bigint"), "hits": F.array().cast(SPANS), "item_ids": F.array().cast("array<string>")}
    )
    for block in range(blocks):
        own = rows.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        texts = texts_of(pa.array([r.text for r in own], pa.string()))
        w = words(Texts(LOWER[texts.data], texts.offsets))
        cut = np.searchsorted(w.row, np.arange(len(own) + 1))
        automaton = Automaton([(r.item, w.code[a:b]) for r, a, b in zip(own, cut[:-1], cut[1:])], window)
        found = _search(found, text, automaton, cut_from if block == blocks - 1 else None)
        if blocks > 1:
            found = materialize(found)
    return found


def _hit_words() -> F.Column:
    return F.aggregate("hits", F.lit(0).cast("bigint"), lambda n, x: n + x["end"] - x["start"])


def decontaminated(
    docs: DataFrame, items: DataFrame, window: int = 10, text: str = "text", limits: Limits = Limits(), block_chars: int = BLOCK_CHARS
) -> DataFrame:
    """The documents without passages of benchmark items; the columns stay as they are.

    Found passages of ``limits.passage_words`` words or more are cut out. Documents of which passages
    cover more than ``limits.covered_percent`` are left out. Passages are cut where they are found, so
    each text goes to a Python worker once and an executor holds one worker for each running task.
    """
    found = _overlaps(packed(docs, text), items, window, text, block_chars, limits.passage_words)
    found = found.where(100 * _hit_words() <= limits.covered_percent * F.col("n_words"))
    return unpacked(found, docs, text)


def benchmark_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document stands in passages of benchmark items, and which items these are."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = overlaps(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.select(
        "doc_id",
        "n_words",
        _hit_words().alias("n_hit"),
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
        "hits",
    )
