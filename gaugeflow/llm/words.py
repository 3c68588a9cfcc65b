"""Words of many texts at once, as numpy arrays over their UTF-8 bytes.

A task receives texts in Arrow batches. These helpers look at the bytes of a
whole slice of texts together instead of looping over words in Python: words
become positions and 64-bit codes, on which counting, sorting and matching are
array operations. Slices are bounded by bytes, so a batch of long documents
needs no more memory than one of short ones.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SLICE_BYTES = 1_000_000
SLICE_ROWS = 4_000

#: Name of the text among the columns that a function given to ``per_text`` sees.
TEXT = "the text"

_rng = np.random.default_rng(20_240_229)
_BYTE_CODES = _rng.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
_powers: dict[str, np.ndarray] = {}

#: Lower-cases A-Z and leaves other bytes as they are.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Bytes of a word of letters and digits (after lower-casing): 0-9, a-z and all of non-ASCII characters.
PLAIN = np.zeros(256, dtype=bool)
PLAIN[48:58] = PLAIN[97:123] = PLAIN[128:] = True

#: Bytes of a word between ASCII white space.
SPACED = np.ones(256, dtype=bool)
SPACED[9:14] = SPACED[32] = False


class Texts(NamedTuple):
    """Texts side by side: text i is data[offsets[i]:offsets[i + 1]]; a null text is empty."""

    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


class Words(NamedTuple):
    """One entry per word, in text order: its text, first byte, byte after its end, and 64-bit code."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    code: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values so that any of their bits can be used as a hash."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _power_table(base: np.uint64, n: int) -> np.ndarray:
    table = _powers.get(str(base))
    if table is None or len(table) < n:
        steps = np.full(max(n, SLICE_BYTES + 1), base, dtype=np.uint64)
        steps[0] = 1
        table = np.multiply.accumulate(steps)
        if n <= SLICE_BYTES + 1:  # tables for longer texts are not kept
            _powers[str(base)] = table
    return table[:n]


def span_codes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit code of the bytes of each span; equal bytes have equal codes wherever they stand."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_CODES[data] * _power_table(_BASE, len(data)), out=sums[1:])
    return mix((sums[end] - sums[start]) * _power_table(_BASE_INVERSE, len(data) + 1)[start])


def spans(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of True in ``inside``, none reaching over a text's edge."""
    n = len(inside)
    if not n:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    edge = np.zeros(n + 1, dtype=bool)
    edge[offsets] = True
    before, after = np.zeros(n, dtype=bool), np.zeros(n, dtype=bool)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    return np.flatnonzero(inside & (~before | edge[:-1])), np.flatnonzero(inside & (~after | edge[1:])) + 1


def rows_of(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """The text that each byte position lies in."""
    return np.searchsorted(offsets, positions, "right") - 1


def words(texts: Texts, kind: np.ndarray = PLAIN) -> Words:
    """The words of each text; ``kind`` marks the bytes that words consist of."""
    start, end = spans(kind[texts.data], texts.offsets)
    return Words(rows_of(texts.offsets, start), start, end, span_codes(texts.data, start, end))


def within(row: np.ndarray, code: np.ndarray) -> np.ndarray:
    """Codes that are equal only inside one text."""
    return mix(code + row.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))


def shingles(w: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Each window of ``n`` words of one text: index of its first word, and its code."""
    count = len(w.code) - n + 1
    if count <= 0:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64)
    code = np.zeros(count, dtype=np.uint64)
    for i in range(n):
        code = code * _BASE + w.code[i : i + count]
    first = np.flatnonzero(w.row[:count] == w.row[n - 1 :])
    return first, mix(code[first])


def texts_of(column: pa.Array) -> Texts:
    """The bytes of a string column, without copying them."""
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    whole = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8)
    return Texts(whole[at[0] : at[-1]], at - at[0])


def pieces(batch: pa.RecordBatch, text: int, limit: int = SLICE_BYTES, rows: int = SLICE_ROWS) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Cut a batch into runs of at most ``rows`` rows with at most ``limit`` bytes of text, but at least one row."""
    if not batch.num_rows:
        return
    ends = texts_of(batch.column(text)).offsets
    row = 0
    while row < batch.num_rows:
        to = max(row + 1, min(row + rows, int(np.searchsorted(ends, ends[row] + limit, "right")) - 1))
        part = batch.slice(row, to - row)
        yield part, texts_of(part.column(text))
        row = to


def column(name: str) -> Column:
    """The column of this very name, dots included."""
    return F.col("`" + name.replace("`", "``") + "`")


def packed(df: DataFrame, text: str = "text") -> DataFrame:
    """The text beside one column ``row`` with all others, so that no name clashes with those of results."""
    rest = [column(c) for c in df.columns if c != text]
    return df.select(F.struct(F.lit(0).alias(""), *rest).alias("row"), column(text))


def unpacked(df: DataFrame, like: DataFrame, text: str = "text") -> DataFrame:
    """The columns of ``like`` again, from a result computed over ``packed`` rows."""
    return df.select(*[column(c) if c == text else F.col("row").getField(c).alias(c) for c in like.columns])


def per_text(
    df: DataFrame,
    text: str,
    keep: list[str],
    fields: str,
    prepare: Callable[[], Callable[[Texts, pa.RecordBatch], dict[str, object]]],
) -> DataFrame:
    """Columns computed from each whole text, beside the columns ``keep``.

    ``fields`` is the DDL of the new columns; one with the name of a kept column
    replaces it. ``prepare`` runs once per task and returns the function that
    turns a slice of texts, given with the kept columns of its rows, into one
    array per new column.
    """
    new = StructType.fromDDL(fields)
    source = df.select(*[column(c) for c in keep], column(text).cast("string").alias(TEXT))
    left = [i for i, c in enumerate(keep) if c not in new.names]
    schema = StructType([source.schema[i] for i in left] + new.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = prepare()
        for batch in batches:
            for part, texts in pieces(batch, len(keep)):
                made = compute(texts, part)
                arrays = [x if isinstance(x := made[name], pa.Array) else pa.array(x) for name in new.names]
                yield pa.RecordBatch.from_arrays([*(part.column(i) for i in left), *arrays], names=schema.names)

    return source.mapInArrow(run, schema)


def lists(row: np.ndarray, n: int, values: pa.Array) -> pa.Array:
    """One list per text of the values that belong to it; ``row`` is in order."""
    ends = np.append(0, np.cumsum(np.bincount(row, minlength=n))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), values)


SPANS = "array<struct<start: int, end: int>>"


def span_lists(row: np.ndarray, n: int, start: np.ndarray, end: np.ndarray) -> pa.Array:
    """Word spans of each text as a column of type SPANS."""
    parts = [pa.array(start.astype(np.int32)), pa.array(end.astype(np.int32))]
    return lists(row, n, pa.StructArray.from_arrays(parts, names=["start", "end"]))


def covered(start: np.ndarray, end: np.ndarray, n: int) -> np.ndarray:
    """Marks every one of ``n`` positions that lies in a span."""
    steps = np.bincount(start, minlength=n + 1) - np.bincount(end, minlength=n + 1)
    return np.cumsum(steps[:n]) > 0


def marked(column: pa.Array, w: Words, n: int) -> np.ndarray:
    """The words that lie in the spans of a column of type SPANS."""
    first = np.searchsorted(w.row, np.arange(n + 1))
    row = np.repeat(np.arange(n), column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
    flat = column.flatten()
    at = [np.minimum(first[row] + flat.field(i).to_numpy(zero_copy_only=False), first[row + 1]) for i in (0, 1)]
    return covered(at[0], at[1], len(w.code))


def without_words(texts: Texts, w: Words, gone: np.ndarray, whole: pa.Array) -> pa.Array:
    """The column ``whole``, whose bytes are ``texts``, without the marked words and what stands between them."""
    joined = gone[:-1] & gone[1:] & (w.row[1:] == w.row[:-1])
    first, last = gone.copy(), gone.copy()
    first[1:] &= ~joined
    last[:-1] &= ~joined
    keep = ~covered(w.start[first], w.end[last], len(texts.data))
    sizes = np.append(0, np.cumsum(keep))[texts.offsets]
    left = pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(texts), [None, pa.py_buffer(sizes.astype(np.int64)), pa.py_buffer(texts.data[keep])]
    )
    return pc.if_else(pc.is_null(whole), whole, left.cast(pa.large_string()).cast(whole.type))


def without_spans(df: DataFrame, spans_column: str, text: str = "text") -> DataFrame:
    """The same rows and columns, with the given spans of plain words cut out of the text.

    A span goes with what stands between its words. Texts without spans, null texts
    included, stay as they are.
    """
    rest = [c for c in df.columns if c != text]

    def prepare():
        def cut(part_texts: Texts, part: pa.RecordBatch) -> dict[str, object]:
            spans_of, whole = part.column(spans_column), part.column(TEXT)
            if not len(spans_of.flatten()):
                return {text: whole}
            w = words(Texts(LOWER[part_texts.data], part_texts.offsets))
            return {text: without_words(part_texts, w, marked(spans_of, w, len(part_texts)), whole)}

        return cut

    cut = per_text(df, text, rest, f"`{text}` string", prepare)
    return cut.select(*[column(c) for c in df.columns])
