"""Short fingerprints of texts whose likeness tells how much of the texts is alike.

A text is a bag of two-word runs, weighted by how often they occur. For each place of the
fingerprint, consistent weighted sampling draws one run of the bag: a run of weight S gets
the level t = floor(ln S / r + b) and the value c * exp(r * (b - t - 1)), with r and c from
gamma distributions and b uniform, all fixed for the run and the place. The run of the least
value is drawn, together with its level. Two texts draw the same at a place with a chance
that equals the generalised Jaccard similarity of their bags: the sum of the smaller weights
over that of the larger ones.

Each place keeps one byte of what was drawn. Bytes are also equal by chance once in 256
places, which ``likeness`` allows for.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeflow.llm.near_duplicates import bags
from gaugeflow.llm.words import Texts, column, mix, packed, per_text, span_codes

PLACES = 128
RUN = 2  # words of a run
SLOTS = 1 << 12  # runs share the random numbers of so many slots
ENTRIES = 2_000  # runs handled at once


@cache
def _draws(places: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """r, b and ln c - r of every slot and place, and the values of runs with a weight of 1."""
    rng = np.random.default_rng(41)
    r, c = rng.gamma(2, 1, (2, SLOTS, places)).astype(np.float32)
    b = rng.random((SLOTS, places), dtype=np.float32)
    base = np.log(c) - r
    return r, b, base, _upper(np.exp(base + r * b))


def _upper(value: np.ndarray) -> np.ndarray:
    """Floats above 0, which sort like their bits, as the upper halves of 64-bit numbers."""
    return value.view(np.uint32).astype(np.uint64) << np.uint64(32)


def _drawn(code: np.ndarray, weight: np.ndarray, places: int, space: np.ndarray) -> np.ndarray:
    """At each place the run of least value: its value (upper half) and its name with its level (lower half)."""
    r, b, base, single = _draws(places)
    slot, name = (code % np.uint64(SLOTS)).astype(np.int64), (code >> np.uint64(32))[:, None]
    offers = np.take(single, slot, axis=0, out=space[: len(slot)], mode="clip")
    if len(many := np.flatnonzero(weight > 1)):
        at = slot[many]
        level = np.floor(np.log(weight[many]).astype(np.float32)[:, None] / r[at] + b[at])
        # Level 0, that of all weights of 1, leaves the name as it is.
        offers[many] = _upper(np.exp(base[at] + r[at] * (b[at] - level))) | (mix(level.astype(np.uint64)) >> np.uint64(32))
    offers ^= name
    return offers.min(axis=0)


def signatures(texts: Texts, places: int = PLACES) -> np.ndarray:
    """One row of bytes for each text; a text without words is a single run of all its bytes."""
    row, code, weight = bags(texts, RUN)
    wordless = np.setdiff1d(np.arange(len(texts)), row)
    row = np.append(row, wordless)
    code = np.append(code, mix(span_codes(texts.data, texts.offsets[wordless], texts.offsets[wordless + 1])))
    weight = np.append(weight, np.ones(len(wordless), dtype=weight.dtype))
    order = np.argsort(row, kind="stable")
    code, weight, ends = code[order], weight[order], np.cumsum(np.bincount(row, minlength=len(texts))).tolist()
    least = np.full((len(texts), places), np.iinfo(np.uint64).max)
    space = np.empty((ENTRIES, places), dtype=np.uint64)
    for i, (start, end) in enumerate(zip([0, *ends], ends)):
        for at in range(start, end, ENTRIES):
            part = slice(at, min(at + ENTRIES, end))
            np.minimum(least[i], _drawn(code[part], weight[part], places, space), out=least[i])
    # With the place mixed in, two names that share a byte at one place don't share it at all others.
    drawn = (least & np.uint64(0xFFFFFFFF)) + (np.arange(places, dtype=np.uint64) << np.uint64(32))
    return (mix(drawn) >> np.uint64(56)).astype(np.uint8)


def with_fingerprint(docs: DataFrame, text: str = "text", name: str = "fingerprint", places: int = PLACES) -> DataFrame:
    """The same rows and columns with the fingerprint of the text, hexadecimal; a column of that name is replaced.

    Words consist of digits, letters and characters beyond ASCII, without regard to A-Z's case. Equal texts have
    equal fingerprints. A null text counts as empty, and texts without words are only like their exact copies.
    """

    def run(texts: Texts, _: pa.RecordBatch) -> dict[str, object]:
        return {"made": pa.array([s.tobytes().hex() for s in signatures(texts, places)], pa.string())}

    whole = packed(docs, text).withColumn("kept", column(text))
    made = per_text(whole, text, ["row", "kept"], "made string", lambda: run)
    own = [F.col("kept").alias(c) if c == text else F.col("row").getField(c).alias(c) for c in docs.columns if c != name]
    return made.select(*own, F.col("made").alias(name))


def likeness(a: Column | str, b: Column | str) -> Column:
    """How alike two texts are by their fingerprints, from 0 to 1; null if a fingerprint is."""
    x, y = (F.col(c) if isinstance(c, str) else c for c in (a, b))
    two = F.lit(2)
    places = F.sequence(F.lit(1), F.length(x) - 1, two)
    same = F.size(F.filter(places, lambda i: F.substring(x, i, two) == F.substring(y, i, two)))
    share = same / (F.length(x) / 2)
    return F.when(x.isNotNull() & y.isNotNull(), F.greatest(F.lit(0.0), (share - 1 / 256) / (1 - 1 / 256)))
