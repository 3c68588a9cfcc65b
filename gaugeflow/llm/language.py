"""The language of a text, learned from texts of known language.

Languages are told apart in two steps. Those with similar spelling form families;
linear support vector machines first choose the family, then the language within
it, one machine for each pair. Texts are seen as shares of hashed groups of two to
four bytes, which separates even short texts in related languages.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.llm.words import Texts, per_text

WIDTH = 2048


class Machine(NamedTuple):
    """Tells labels ``yes`` (positive side) and ``no`` apart."""

    yes: int
    no: int
    weights: np.ndarray
    slope: float


class Model(NamedTuple):
    languages: list[str]
    families: list[list[int]]
    between: list[Machine]
    inside: list[list[Machine]]


def profile(texts: Texts) -> np.ndarray:
    """The root of the share of each hashed byte group in each text; rows have length one, or zero for empty texts."""
    n, data, offsets = len(texts), texts.data.astype(np.uint32), texts.offsets
    row = np.repeat(np.arange(n, dtype=np.int64) * WIDTH, np.diff(offsets))
    total = np.zeros(n * WIDTH, dtype=np.int64)
    code = data.copy()
    for size in (2, 3, 4):
        if len(data) < size:
            break
        code = code[:-1] * np.uint32(0x01000193) + data[size - 1 :]
        inside = row[: len(code)] == row[size - 1 :]
        slot = row[: len(code)] + ((code * np.uint32(0x9E3779B1)) >> np.uint32(21))
        total += np.bincount(slot[inside], minlength=n * WIDTH)
    x = np.sqrt(total.reshape(n, WIDTH).astype(np.float32))
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)


def _machine(x: np.ndarray, yes: np.ndarray, labels: tuple[int, int], cost: float = 50.0, rounds: int = 150) -> Machine:
    """A linear support vector machine with squared hinge loss, fitted by accelerated gradient steps."""
    x = np.column_stack([x, np.ones(len(x), dtype=np.float32)])
    y = np.where(yes, 1.0, -1.0).astype(np.float32)
    weight = np.where(yes, 0.5 / max(yes.sum(), 1), 0.5 / max((~yes).sum(), 1)).astype(np.float32) * cost
    w = v = np.zeros(x.shape[1], dtype=np.float32)
    step = 1 / (1 + 4 * cost)
    for i in range(rounds):
        slack = np.maximum(0, 1 - y * (x @ v))
        new = v - step * (v - 2 * x.T @ (weight * y * slack))
        v, w = new + i / (i + 3) * (new - w), new
    margin = y * (x @ w)
    slope = 3 / max(float(np.median(np.abs(margin))), 1e-3)
    return Machine(*labels, w, slope)


def _families(centres: np.ndarray) -> list[list[int]]:
    """Put the closest groups of languages together until there are about as many as the root of their number."""
    groups = [[i] for i in range(len(centres))]
    near = centres @ centres.T
    while len(groups) > max(1, round(len(centres) ** 0.5)):
        a, b = max(combinations(range(len(groups)), 2), key=lambda p: near[np.ix_(groups[p[0]], groups[p[1]])].mean())
        groups[a] += groups.pop(b)
    return groups


def fit(texts: DataFrame, sample: int = 6000) -> Model | None:
    """Learn from the columns text and lang; None if no text has a language.

    About ``sample`` different texts, equally many of each language and chosen by a hash of the
    text, are enough for machines of this size. They are all that reaches the driver; copies of a
    text count once.
    """
    known = texts.where("text is not null and lang is not null").select("text", "lang", F.xxhash64("text").alias("code"))
    counts = {r.lang: r["count"] for r in known.select("lang", "code").distinct().groupBy("lang").count().collect()}
    if not counts:
        return None
    names = sorted(counts)
    each = sample / len(names)
    share = F.create_map(*[F.lit(x) for k in names for x in (k, min(1.0, each / counts[k]))])
    chosen = known.where(F.pmod("code", F.lit(1_000_000)) < 1_000_000 * share[F.col("lang")]).dropDuplicates(["lang", "code"])

    def seen(t: Texts, _: pa.RecordBatch) -> dict[str, object]:
        return {"profile": pa.array([r.tobytes() for r in profile(t).astype(np.float16)], pa.binary())}

    rows = per_text(chosen.withColumn("text", F.lower("text")), "text", ["lang"], "profile binary", lambda: seen).collect()
    names = sorted({r.lang for r in rows})
    if not rows:
        return None
    x = np.frombuffer(b"".join(r.profile for r in rows), dtype=np.float16).reshape(len(rows), WIDTH).astype(np.float32)
    y = np.array([names.index(r.lang) for r in rows])
    families = _families(np.array([x[y == i].mean(axis=0) for i in range(len(names))]))
    family = np.array([next(k for k, f in enumerate(families) if i in f) for i in range(len(names))])[y]

    def machines(of: np.ndarray, labels: list[int]) -> list[Machine]:
        return [_machine(x[near], of[near] == a, (a, b)) for a, b in combinations(labels, 2) for near in [(of == a) | (of == b)]]

    return Model(names, families, machines(family, list(range(len(families)))), [machines(y, f) for f in families])


def _vote(x: np.ndarray, labels: list[int], machines: list[Machine]) -> tuple[np.ndarray, np.ndarray]:
    """The label that wins most pairs, and its mean certainty in them."""
    won, sure = np.zeros((2, len(x), len(labels)))
    for m in machines:
        p = 1 / (1 + np.exp(-np.clip(m.slope * (x @ m.weights[:-1] + m.weights[-1]), -30, 30)))
        for label, chance, wins in ((m.yes, p, p > 0.5), (m.no, 1 - p, p <= 0.5)):
            won[:, labels.index(label)] += wins
            sure[:, labels.index(label)] += chance
    # No certainty adds up to more than the number of pairs, so it only settles ties between equally many wins.
    best = (won * len(labels) + sure).argmax(axis=1)
    return np.array(labels)[best], sure[np.arange(len(x)), best] / (len(labels) - 1) if machines else np.ones(len(x))


def predict(x: np.ndarray, model: Model) -> tuple[np.ndarray, np.ndarray]:
    """Index of the language and certainty (0 to 1) for each profile."""
    family, sure = _vote(x, list(range(len(model.families))), model.between)
    language = np.zeros(len(x), dtype=np.int64)
    for k, members in enumerate(model.families):
        own = family == k
        language[own], inner = _vote(x[own], members, model.inside[k])
        sure[own] = sure[own] * inner
    return language, np.clip(sure, 0, 1)


def with_language(docs: DataFrame, model: Model | None, keep: list[str], text: str = "text") -> DataFrame:
    """``lang_pred`` and ``score`` for each whole text, beside the columns ``keep``.

    Null texts, texts without a letter, and all texts if there is no model, get ``und`` and 0.
    Kept columns with the names of results are replaced.
    """

    def run(t: Texts, _: pa.RecordBatch) -> dict[str, object]:
        if model is None or not len(t):
            return {"lang_pred": pa.nulls(len(t), pa.string()), "score": np.zeros(len(t))}
        language, sure = predict(profile(t), model)
        return {"lang_pred": pa.array(model.languages).take(pa.array(language)), "score": sure}

    readable = F.when(F.col(text).rlike(r"\p{L}"), F.lower(text))
    found = per_text(
        docs.withColumn(text, readable).withColumn("readable", F.col(text).isNotNull()),
        text,
        [*(c for c in keep if c != "readable"), "readable"],
        "lang_pred string, score double",
        lambda: run,
    )
    sure = F.col("readable") & F.col("lang_pred").isNotNull()
    return found.select(
        *[c for c in keep if c not in ("lang_pred", "score")],
        F.when(sure, F.col("lang_pred")).otherwise("und").alias("lang_pred"),
        F.when(sure, F.col("score")).otherwise(0.0).alias("score"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, with the fold that nothing was learned from."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang")
    part = F.crc32(F.col("doc_id").cast("string")) % 4
    model = fit(docs.where(F.coalesce(part, F.lit(0)) != 2).select("text", "lang"))
    return with_language(docs, model, ["doc_id"]).select(
        "doc_id", (part == 2).alias("held_out"), "lang_pred", "score"
    )
