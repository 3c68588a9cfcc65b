"""Packing tokenised documents into training sequences of one length.

How many sequences of which make-up are needed depends only on how many pieces there
are of each length, and that histogram is small for any corpus. Patterns of two or
three lengths that fill a sequence exactly are enumerated, and non-negative least
squares finds how often to repeat each so that together they use up the histogram.
Rounding leaves some pieces over; they go, longest first, where they fit best.

The plan is made from the histogram. Each piece then gets its place from its rank
among the pieces of its length, counted in blocks so that no length, however common,
comes together in one task.
"""

from __future__ import annotations

import os
from array import array
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from gaugeflow.llm.words import TEXT, Texts, per_text
from gaugeflow.session import materialize

SIZE = 2048
END = 0
KEPT_WORDS = 200_000  # of which a task remembers the ids


def _byte_letters() -> dict[int, str]:
    """How byte-level vocabularies write the letters from U+00AA to U+00FF: a visible character for each UTF-8 byte."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    sign = {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}
    return {i: "".join(sign[b] for b in chr(i).encode()) for i in range(170, 256)}


class _WordIds(dict):
    """Token ids of what stands between spaces, as bytes; a text's ids are those of its words, side by side.

    Most words are plain letters, perhaps with marks after them. These are tokens' own stretches, so
    the vocabulary's merges apply to them directly; everything else takes the tokenizer's full way.
    """

    LETTERS = _byte_letters()
    MARKS = ".,;:!?*$%&#-|()"

    def __init__(self, file: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(file)
        self.merged = self.tokenizer.model.tokenize
        probe = "Aé b"
        whole = self.tokenizer.encode(probe, add_special_tokens=False).ids
        self.direct = whole == [t.id for w in probe.lower().split() for t in self.merged(w.translate(self.LETTERS))]

    def __missing__(self, word: str) -> bytes:
        bare = word.rstrip(self.MARKS)
        if self.direct and bare.isalpha() and (bare.isascii() or max(bare) <= "\u00ff"):
            if bare is not word and bare != word:
                ids = self[bare] + self[word[len(bare) :]]
            else:
                ids = array("I", [t.id for t in self.merged(bare.lower().translate(self.LETTERS))]).tobytes()
        else:
            ids = array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        if len(word) <= 40:
            if len(self) >= KEPT_WORDS:
                self.clear()
            self[word] = ids
        return ids


def pieces_of(docs: DataFrame, keep: list[str], tokenizer: str, size: int = SIZE, text: str = "text", ids: bool = False) -> DataFrame:
    """The token ids of each text and an end mark, cut every ``size`` ids, one row per piece.

    ``tokenizer`` is a file of the tokenizers library whose tokens don't span white space. Columns:
    ``keep``, then piece (from 0), start (ids before it), length, ids_crc32 (of the ids as unsigned
    little-endian 32-bit numbers), and ``ids`` if asked for. A null or empty text is an end mark only.
    """

    def prepare():
        words = _WordIds(tokenizer)
        end = np.array([END], dtype="<u4").tobytes()

        def cut(texts: Texts, part: pa.RecordBatch) -> dict[str, object]:
            rows = []
            for text in part.column(TEXT).to_pylist():
                whole = b"".join(map(words.__getitem__, (text or "").replace("\n", " ").split(" "))) + end
                rows.append(
                    [
                        {"start": i // 4, "length": len(own) // 4, "ids_crc32": crc32(own)}
                        | ({"ids": np.frombuffer(own, dtype="<u4").astype(np.int32)} if ids else {})
                        for i in range(0, len(whole), 4 * size)
                        for own in [whole[i : i + 4 * size]]
                    ]
                )
            return {"pieces": pa.array(rows, kind)}

        return cut

    more = ", ids: array<int>" if ids else ""
    fields = [("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())] + [("ids", pa.list_(pa.int32()))] * ids
    kind = pa.list_(pa.struct(fields))
    found = per_text(docs, text, keep, f"pieces array<struct<start: bigint, length: bigint, ids_crc32: bigint{more}>>", prepare)
    kept = [c for c in keep if c != "pieces"]
    return found.select(*kept, F.posexplode("pieces").alias("piece", "own")).select(*kept, "piece", "own.*")


def patterns(present: np.ndarray, size: int) -> np.ndarray:
    """All rising triples of present lengths that add up to ``size``; a pair begins with 0."""
    there = np.zeros(size + 1, dtype=bool)
    there[present] = True
    there[0] = True
    low, middle = np.meshgrid(np.flatnonzero(there), np.flatnonzero(there), indexing="ij")
    high = size - low - middle
    fits = (low <= middle) & (middle <= high) & (middle > 0)
    low, middle, high = low[fits], middle[fits], high[fits]
    return np.column_stack([low, middle, high])[there[high]]


def repeats(counts: np.ndarray, columns: np.ndarray, rounds: int = 150) -> np.ndarray:
    """Non-negative least squares: how often to repeat each pattern so that they use up ``counts``.

    Short pieces weigh little, since they fit into gaps anyway. Multiplicative steps keep all
    repeat counts at zero or above.
    """
    size = len(counts) - 1
    weight = np.minimum(1.0, 0.05 + np.arange(size + 1) / (size / 4))
    weight[0] = 0

    def gather(x: np.ndarray) -> np.ndarray:
        return x[columns[:, 0]] + x[columns[:, 1]] + x[columns[:, 2]]

    def used(x: np.ndarray) -> np.ndarray:
        return sum(np.bincount(columns[:, i], x, size + 1) for i in range(3))

    target = gather(weight * counts)
    x = target / max(gather(weight * used(target)).max(), 1e-9) * target.max()
    for _ in range(rounds):
        x *= target / np.maximum(gather(weight * used(x)), 1e-12)
    return x


class Run(NamedTuple):
    """``count`` pieces of one length, at ``offset`` in as many sequences from ``sequence`` on."""

    length: int
    count: int
    sequence: int
    offset: int


def plan(counts: dict[int, int], size: int = SIZE, seed: int = 11) -> list[Run]:
    """Places for ``counts[length]`` pieces of each length in as few sequences as patterns and best fit find."""
    left = np.zeros(size + 1, dtype=np.int64)
    for length, n in counts.items():
        left[length] = n
    made: list[tuple[tuple[int, ...], int]] = [((size,), int(left[size]))] if left[size] else []
    left[size] = 0
    columns = patterns(np.flatnonzero(left), size)
    if len(columns):
        x = repeats(left.astype(float), columns)
        often = np.floor(x + np.random.default_rng(seed).random(len(x))).astype(np.int64)
        for i in np.argsort(-x, kind="stable")[: np.count_nonzero(x > 1e-6)].tolist():
            if often[i]:
                lengths = [n for n in columns[i].tolist() if n]
                n = min(int(often[i]), *(int(left[a]) // lengths.count(a) for a in lengths))
                if n > 0:
                    for a in lengths:
                        left[a] -= n
                    made.append((tuple(lengths), n))
    gaps: dict[int, list[tuple[tuple[int, ...], int]]] = defaultdict(list)
    room = np.zeros(size + 1, dtype=bool)

    def put(lengths: tuple[int, ...], n: int) -> None:
        if n:
            gap = size - sum(lengths)
            gaps[gap].append((lengths, n))
            room[gap] = True

    for length in np.flatnonzero(left)[::-1].tolist():
        n = int(left[length])
        while n:
            fit = length + int(room[length:].argmax())
            if not room[fit]:
                each = size // length
                put((length,) * each, n // each)
                put((length,) * (n % each), int(n % each > 0))
                break
            lengths, there = gaps[fit].pop()
            room[fit] = bool(gaps[fit])
            take = min(n, there)
            put(lengths, there - take)
            put((*lengths, length), take)
            n -= take
    made += [x for group in gaps.values() for x in group]
    runs, sequence = [], 0
    for lengths, n in made:
        offset = 0
        for length in lengths:
            runs.append(Run(length, n, sequence, offset))
            offset += length
        sequence += n
    return runs


def packed_pieces(pieces: DataFrame, size: int = SIZE) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to pieces with a ``length`` of 1 to ``size``.

    Sequences are filled without gaps from offset 0. Repeated rows are pieces of their own.
    """
    pieces = materialize(pieces)
    total = pieces.count()
    blocks = int(total**0.5) + 1  # so that neither a block of one length nor the list of blocks grows faster than the root
    key = F.xxhash64(*pieces.columns)
    dealt = pieces.withColumns({"block": F.pmod(key, F.lit(blocks)), "place": key})
    earlier = Window.partitionBy("length").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    sizes = dealt.groupBy("length", "block").agg(F.count("*").alias("n"))
    before = sizes.select("length", "block", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    counts = {r.length: r.n for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    runs = sorted(plan(counts, size), key=lambda r: r.length)
    table = np.array(runs, dtype=np.int64).reshape(-1, 4)
    rank = np.cumsum(table[:, 1]) - table[:, 1]
    first = {int(a): int(r) for a, r in zip(table[::-1, 0], rank[::-1])}  # of each length
    starts = (table[:, 0] << 44) + rank - np.array([first[a] for a in table[:, 0].tolist()], dtype=np.int64)
    shared = pieces.sparkSession.sparkContext.broadcast((starts, table))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        starts, table = shared.value
        for b in batches:
            key = (np.asarray(b.column("length")) << 44) + np.asarray(b.column("rank"))
            run = np.searchsorted(starts, key, "right") - 1
            made = [pa.array(table[run, 2] + key - starts[run]), pa.array(table[run, 3])]
            yield pa.RecordBatch.from_arrays([*b.columns[:-1], *made], names=schema.names)

    own = F.row_number().over(Window.partitionBy("length", "block").orderBy("place"))
    ranked = dealt.withColumn("own", own).join(before, ["length", "block"])
    ranked = ranked.select(*pieces.columns, (F.col("before") + F.col("own") - 1).alias("rank"))
    schema = StructType([*pieces.schema.fields, StructField("sequence_id", LongType()), StructField("offset", LongType())])
    return ranked.mapInArrow(place, schema)


def packed_documents(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """The pieces of all documents (doc_id, text) with their places in sequences of 2048 tokens.

    The tokenizer's file defaults to the word-level byte-pair vocabulary in the folder TOKENIZER_DIR.
    """
    file = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packed_pieces(pieces_of(docs, ["doc_id"], file))


def document_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document stands in the training sequences."""
    return packed_documents(spark.read.parquet(f"{folder}/documents.parquet"))
