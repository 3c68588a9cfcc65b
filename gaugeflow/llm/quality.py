"""A quality score for documents, learned from labelled ones.

A few statistics describe the look of a text. Random Fourier features turn them
into a linear model's view of a Gaussian kernel, so the fit is a ridge regression:
every task adds up its own normal equations, the sums meet in one small matrix, and
its size depends on the number of features only. Isotonic regression on labelled
documents left out of the fit turns the raw score into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.llm.words import SPACED, TEXT, Texts, packed, per_text, rows_of, span_codes, spans, unpacked, within, words
from gaugeflow.session import materialize

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>{}=_~^\\@"))
MARKS = np.isin(np.arange(256), list(b".,;:!?'\"()-"))
CAPITALS = np.isin(np.arange(256), np.arange(65, 91))
SMALL = np.isin(np.arange(256), np.arange(97, 123))
DIGITS = np.isin(np.arange(256), np.arange(48, 58))


class Model(NamedTuple):
    """Everything that a score needs; its size doesn't depend on the data."""

    mean: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    levels: np.ndarray  # raw scores, rising
    chances: np.ndarray  # the calibrated score at each level


def statistics(texts: Texts) -> np.ndarray:
    """One row of statistics for each text: length, word shape, kinds of characters, repeated words and lines."""
    n, data, offsets = len(texts), texts.data, texts.offsets
    w = words(texts, SPACED)
    size = np.maximum(np.diff(offsets), 1)
    count = np.bincount(w.row, minlength=n)

    def share(kind: np.ndarray) -> np.ndarray:
        total = np.append(0, np.cumsum(kind[data]))
        return (total[offsets[1:]] - total[offsets[:-1]]) / size

    again = np.append(False, (w.code[1:] == w.code[:-1]) & (w.row[1:] == w.row[:-1]))[: len(w.code)]
    length = w.end - w.start
    start, end = spans(data != 10, offsets)
    row = rows_of(offsets, start)
    key = within(row, span_codes(data, start, end))
    order = np.argsort(key)
    repeated = order[1:][key[order[1:]] == key[order[:-1]]]
    lines, filled = np.bincount(row, minlength=n), np.maximum(count, 1)
    return np.column_stack(
        [
            np.log1p(count),
            np.bincount(w.row, length, n) / filled,
            np.sqrt(np.bincount(w.row, length.astype(float) ** 2, n) / filled),
            share(SYMBOLS),
            share(MARKS),
            share(CAPITALS),
            share(SMALL),
            share(DIGITS),
            np.bincount(w.row[again], minlength=n) / filled,
            np.bincount(row[repeated], minlength=n) / np.maximum(lines, 1),
            np.log1p(count / np.maximum(lines, 1)),
        ]
    )


def _features(x: np.ndarray, m: Model) -> np.ndarray:
    z = np.cos(np.clip((x - m.mean) / m.scale, -8, 8) @ m.directions + m.phases) * np.sqrt(2 / len(m.phases))
    return np.column_stack([z, np.ones(len(z))])


def _matrix(column: pa.Array) -> np.ndarray:
    return np.asarray(column.flatten()).reshape(len(column), -1)


def _equations(rows: DataFrame, model: Model) -> np.ndarray:
    """The sum of z'z and z'y over all rows, as one matrix."""

    def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for b in batches:
            if b.num_rows:
                z = _features(_matrix(b.column("stats")), model)
                part = z.T @ np.column_stack([z, np.asarray(b.column("label"))])
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total))), pa.array(list(total))], names=["i", "sums"])

    def meet(group: pa.Table) -> pa.Table:
        total = _matrix(group.column("sums").combine_chunks()).sum(axis=0)
        return pa.table({"i": group.column("i")[:1], "sums": pa.array([total])})

    sums = rows.mapInArrow(own, "i bigint, sums array<double>").groupBy("i").applyInArrow(meet, "i bigint, sums array<double>")
    size = len(model.phases) + 1
    total = np.zeros((size, size + 1))
    for r in sums.collect():
        total[r.i] = r.sums
    return total


def _rising(level: np.ndarray, count: np.ndarray, good: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Isotonic regression: neighbours whose shares fall are put together until all rise."""
    blocks: list[list[float]] = []
    for x, n, g in zip(level.tolist(), count.tolist(), good.tolist()):
        blocks.append([x, x, n, g])
        while len(blocks) > 1 and blocks[-2][3] * blocks[-1][2] >= blocks[-1][3] * blocks[-2][2]:
            _, last, n, g = blocks.pop()
            blocks[-1][1:] = [last, blocks[-1][2] + n, blocks[-1][3] + g]
    return np.array([x for b in blocks for x in b[:2]]), np.array([(b[3]) / b[2] for b in blocks for _ in (0, 1)])


def _raw(x: np.ndarray, m: Model) -> np.ndarray:
    return _features(x, m) @ m.weights


def fit(rows: DataFrame, features: int = 200, ridge: float = 1e-3, bins: int = 500, seed: int = 7) -> Model | None:
    """Learn from rows with ``stats``, ``label`` (0 to 1) and ``calibrate``; None if there are none to fit.

    Rows with ``calibrate`` set only calibrate the score; if there are none, the fitted ones do.
    """
    width = len(statistics(Texts(np.zeros(0, np.uint8), np.zeros(2, np.int64)))[0])
    own = rows.where(~F.col("calibrate"))
    moments = own.agg(F.count("*"), *[f(F.col("stats")[i]) for f in (F.avg, F.stddev_pop) for i in range(width)]).first()
    if not moments[0]:
        return None
    rng = np.random.default_rng(seed)
    scale = np.array(moments[1 + width :])
    model = Model(
        np.array(moments[1 : 1 + width]),
        np.where(scale > 1e-9, scale, 1.0),
        rng.normal(0, 1 / np.sqrt(width), (width, features)),
        rng.uniform(0, 2 * np.pi, features),
        np.zeros(features + 1),
        np.zeros(1),
        np.zeros(1),
    )
    total = _equations(own, model)
    model = model._replace(weights=np.linalg.solve(total[:, :-1] + ridge * moments[0] / features * np.eye(len(total)), total[:, -1]))

    def binned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if b.num_rows:
                level = np.clip(np.rint(_raw(_matrix(b.column("stats")), model) * bins), -bins, 2 * bins).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(level), b.column("label"), b.column("calibrate")], names=["level", "label", "calibrate"])

    counts = (
        rows.select("stats", "label", "calibrate")
        .mapInArrow(binned, "level bigint, label double, calibrate boolean")
        .groupBy("calibrate", "level")
        .agg(F.count("*").alias("n"), F.sum("label").alias("good"))
        .orderBy("level")
        .collect()
    )
    held = [r for r in counts if r.calibrate] or counts
    levels, chances = _rising(*(np.array([r[k] for r in held], dtype=float) for k in ("level", "n", "good")))
    return model._replace(levels=levels / bins, chances=chances)


def labelled(docs: DataFrame, labels: DataFrame, text: str = "text") -> DataFrame:
    """Rows to learn from: doc_id, ``stats`` of the text and ``label``, the mean quality of the labels of that id."""
    found = per_text(docs, text, ["doc_id"], "stats array<double>", lambda: lambda t, _: {"stats": pa.array(list(statistics(t)))})
    quality = labels.where("quality is not null").groupBy("doc_id").agg(F.avg("quality").alias("label"))
    return found.join(quality, "doc_id")


def learned(docs: DataFrame, labels: DataFrame, text: str = "text") -> Model | None:
    """Learn from labelled documents outside the held-out fifth; a quarter of them calibrates."""
    part = F.crc32(F.col("doc_id").cast("string")) % 5
    return fit(materialize(labelled(docs, labels, text).where(part != 0).withColumn("calibrate", part == 4)))


def _scores(texts: Texts, model: Model | None) -> np.ndarray:
    if model is None:
        return np.full(len(texts), 0.5)
    return np.clip(np.interp(_raw(statistics(texts), model), model.levels, model.chances), 0, 1)


def scored(docs: DataFrame, model: Model | None, keep: list[str], text: str = "text") -> DataFrame:
    """``score`` (0 to 1, higher for better texts) for each whole text, beside the columns ``keep``.

    Null texts count as empty. Without a model all score 0.5. A kept column named score is replaced.
    """
    return per_text(docs, text, keep, "score double", lambda: lambda texts, _: {"score": _scores(texts, model)})


def good_documents(docs: DataFrame, labels: DataFrame, least: float = 0.3, text: str = "text") -> DataFrame:
    """The documents that score at least ``least``, with their columns as they are."""
    model = learned(docs, labels, text)

    def run(texts: Texts, part: pa.RecordBatch) -> dict[str, object]:
        return {"score": _scores(texts, model), "kept text": part.column(TEXT)}  # hands the text back, so it is sent once

    found = per_text(packed(docs, text), text, ["row"], "score double, `kept text` string", lambda: run)
    return unpacked(found.where(F.col("score") >= least).withColumnRenamed("kept text", text), docs, text)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document, with the fold that no label was learned from."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    model = learned(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return scored(docs, model, ["doc_id"]).select(
        "doc_id",
        (F.crc32(F.col("doc_id").cast("string")) % 5 == 0).alias("held_out"),
        "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"),
    )
