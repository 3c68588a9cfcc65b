"""Quality rules on repetition inside a document.

A suffix array over the words of a text puts equal passages side by side; the
common prefixes of neighbours then are its maximal repeated passages. The rules
limit the part of a text that long repeats cover and the length of the longest.

Suffixes are sorted by doubling: three-word windows first, then windows twice
as long, looking only at those that are still tied. Ordinary prose has few
tied windows, so the cost is close to one sort of the words.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.llm.words import SPACED, Texts, Words, covered, per_text, rows_of, span_codes, spans, within, words

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))

FIELDS = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint,"
    " n_covered_words bigint, longest_repeat bigint"
)


class Limits(NamedTuple):
    """What a kept text must satisfy, beside the base rules on its length and its three-word windows."""

    repeat_words: int = 10  # shorter repeats are ordinary phrases and don't count as covered
    covered_percent: int = 30
    longest_repeat: int = 200
    least_words: int = 50
    window_percent: int = 50


def longest_repeats(w: Words) -> tuple[np.ndarray, np.ndarray]:
    """For each word where a repeated passage of three words or more begins: its index, and the length
    in words of the longest passage there that the same text holds again."""
    n = len(w.code)
    if not n:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    number = np.zeros(n + 2, dtype=np.uint64)  # of a word in its text; 0 beyond the text's end
    order = np.argsort(key := within(w.row, w.code))
    number[order] = np.cumsum(np.append(True, key[order][1:] != key[order][:-1]))
    last = np.append(w.row[1:] != w.row[:-1], True)
    second, third = np.where(last, 0, number[1 : n + 1]), np.where(last | np.append(last[1:], True), 0, number[2:])
    if number.max() < 2**21:
        key = (number[:n] << np.uint64(42)) | (second << np.uint64(21)) | third
        order = np.argsort(key)
        new = np.append(True, key[order][1:] != key[order][:-1])
    else:
        order = np.lexsort((third, second, number[:n]))
        new = np.append(True, np.any([x[order][1:] != x[order][:-1] for x in (number[:n], second, third)], axis=0))
    begin = np.flatnonzero(new)
    sizes = np.diff(np.append(begin, n))
    # A rank is the place of the first suffix that is tied with this one.
    rank = np.full(n + 1, -1)
    rank[order] = np.repeat(begin, sizes)
    slots = np.flatnonzero(np.repeat(sizes > 1, sizes))
    array, suffixes = order.copy(), order[slots]
    row = np.append(w.row, -1)
    levels, width, active = [(3, rank.copy())], 3, suffixes
    while len(active):
        later = np.minimum(active + width, n)
        a, b = rank[active], np.where(row[later] == row[active], rank[later], -1)
        by = np.lexsort((b, a))
        active, a, b = active[by], a[by], b[by]
        group = np.ones(len(a), dtype=bool)
        group[1:] = a[1:] != a[:-1]
        part = group.copy()
        part[1:] |= b[1:] != b[:-1]
        at = np.arange(len(a))
        place = a + at - np.maximum.accumulate(np.where(group, at, 0))
        array[place] = active
        begin = np.flatnonzero(part)
        sizes = np.diff(np.append(begin, len(a)))
        rank[active] = np.repeat(place[begin], sizes)
        active = active[np.repeat(sizes > 1, sizes)]
        width *= 2
        levels.append((width, rank.copy()))
    left, right = array[slots[:-1]], array[slots[1:]]
    common = np.zeros(len(left), dtype=np.int64)
    together = np.flatnonzero((levels[0][1][left] == levels[0][1][right]))
    i, j = left[together], right[together]
    for size, ranks in reversed(levels):
        same = ranks[np.minimum(i, n)] == ranks[np.minimum(j, n)]
        i, j = i + same * size, j + same * size
    for _ in range(2):  # windows of three words leave up to two words of a common prefix
        inside = np.maximum(i, j) < n
        x, y = np.minimum(i, n - 1), np.minimum(j, n - 1)
        same = inside & (w.code[x] == w.code[y]) & (w.row[x] == w.row[y]) & (w.row[x] == w.row[left[together]])
        i, j = i + same, j + same
        if not same.any():
            break
    common[together] = i - left[together]
    length = np.maximum(np.append(0, common), np.append(common, 0)) if len(slots) else np.zeros(0, dtype=np.int64)
    return array[slots], length


def measure(texts: Texts, repeat_words: int) -> dict[str, np.ndarray]:
    """Counts of each text; see ``repetition`` for their meaning."""
    n, data, offsets = len(texts), texts.data, texts.offsets
    w = words(texts, SPACED)

    def per_row(flags: np.ndarray) -> np.ndarray:
        total = np.zeros(len(data) + 1, dtype=np.int64)
        np.cumsum(flags, out=total[1:])
        return total[offsets[1:]] - total[offsets[:-1]]

    spaced = SPACED[data]
    start, end = spans(data != 10, offsets)
    filled = np.zeros(len(data) + 1, dtype=np.int64)
    np.cumsum(spaced, out=filled[1:])
    full = filled[end] > filled[start]
    start, end = start[full], end[full]
    row = rows_of(offsets, start)
    key = within(row, span_codes(data, start, end))
    order = np.argsort(key)
    again = np.zeros(len(key), dtype=bool)
    again[1:] = key[order[1:]] == key[order[:-1]]

    at, length = longest_repeats(w)
    windows = covered(at, at + 3, len(w.code))
    long = length >= repeat_words
    inside = covered(at[long], at[long] + length[long], len(w.code))
    longest = np.zeros(n, dtype=np.int64)
    np.maximum.at(longest, w.row[at], length)
    return {
        "n_words": np.bincount(w.row, minlength=n),
        "word_chars": per_row(spaced & ((data & 0xC0) != 0x80)),
        "n_symbols": per_row(SYMBOLS[data]),
        "n_dup_lines": np.bincount(row[order[again]], minlength=n),
        "n_repeat_words": np.bincount(w.row[windows], minlength=n),
        "n_covered_words": np.bincount(w.row[inside], minlength=n),
        "longest_repeat": longest,
    }


def repetition(docs: DataFrame, keep: list[str], text: str = "text", limits: Limits = Limits()) -> DataFrame:
    """Repetition counts and the verdict of the rules for each whole text, beside the columns ``keep``.

    Words stand between ASCII white space. ``n_dup_lines`` counts lines with a word that equal an
    earlier line, ``n_repeat_words`` words in three-word windows found twice or more,
    ``n_covered_words`` words in repeated passages of ``limits.repeat_words`` words or more, and
    ``longest_repeat`` the words of the longest repeated passage. ``base_failed`` marks short texts and
    those that mostly repeat three-word windows; ``kept`` also asks for few and short long repeats.
    A null text has no words. Every input row gives one output row, repeated rows included; a kept
    column with the name of a result is replaced.
    """
    counted = per_text(docs, text, keep, FIELDS, lambda: lambda texts, _: measure(texts, limits.repeat_words))
    base = (F.col("n_words") < limits.least_words) | (
        100 * F.col("n_repeat_words") > limits.window_percent * F.col("n_words")
    )
    long = (100 * F.col("n_covered_words") > limits.covered_percent * F.col("n_words")) | (
        F.col("longest_repeat") > limits.longest_repeat
    )
    return counted.withColumn("base_failed", base).withColumn("kept", ~base & ~long)


def repetition_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition counts and verdict of every document."""
    found = repetition(spark.read.parquet(f"{folder}/documents.parquet"), ["doc_id"])
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return found.select(*first, "n_covered_words", "longest_repeat")
