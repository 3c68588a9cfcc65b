"""Draws documents so that the drawn ones resemble a target collection.

Runs of one or two words are hashed into buckets, counted over the whole corpus and over
the target. A bucket that is commoner in the target has a positive gain, one that is rarer
a negative one, and a document weighs what its runs gain on average. Adding Gumbel noise to
the weights and taking the highest sums draws without replacement, in proportion to the
importance of each document. The noise comes from the key, so a draw can be repeated.

Words are found by one byte translation and a split, and a run's hash continues that of
the run before its last word. Every task adds up its own counts, so only one number per
bucket and task is shuffled.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gaugeflow.llm.words import TEXT, Texts, column, per_text, pieces
from gaugeflow.session import materialize
from gaugeflow.sources.tables import small

BUCKETS, LONGEST = 10_000, 2
LEAST_WORDS = 20
BLOCK = 1_000_000  # bytes of a text that are split at once

#: Lower-cases A-Z, keeps digits, letters and the bytes of other characters, blanks all else.
CLEAN = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def hashed_runs(text: bytes, longest: int = LONGEST) -> Iterator[tuple[int, np.ndarray]]:
    """Number of words, and the CRC-32 of every run of up to ``longest`` words joined by spaces, for each block of a text."""
    text, at, before = text.translate(CLEAN), 0, []
    while at < len(text):
        end = text.find(b" ", at + BLOCK)
        end = len(text) if end < 0 else end
        new = text[at:end].split()
        words = before + new
        codes = list(map(crc32, words))
        found = codes[len(before) :]
        spaced = [b" " + w for w in words[1:]] if longest > 1 else []
        for n in range(2, longest + 1):
            codes = list(map(crc32, spaced[n - 2 :], codes))
            found += codes[max(len(before) - n + 1, 0) :]
        yield len(new), np.array(found, dtype=np.uint32)
        at, before = end, words[max(len(words) - longest + 1, 0) :]


def _of_each(texts: Texts, longest: int) -> Iterator[Iterator[tuple[int, np.ndarray]]]:
    data = texts.data.tobytes()
    for start, end in zip(texts.offsets[:-1].tolist(), texts.offsets[1:].tolist()):
        yield hashed_runs(data[start:end], longest)


def bucket_counts(docs: DataFrame, text: str = "text", buckets: int = BUCKETS, longest: int = LONGEST) -> np.ndarray:
    """How many runs of words of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter[int] = Counter()
        for batch in batches:
            for _, texts in pieces(batch, 0):
                for blocks in _of_each(texts, longest):
                    for _, codes in blocks:
                        total.update((codes % np.uint32(buckets)).tolist())
        yield pa.RecordBatch.from_arrays([pa.array(list(x), pa.int64()) for x in (total.keys(), total.values())], names=["bucket", "n"])

    own = docs.select(column(text).cast("string").alias(TEXT)).mapInArrow(count, "bucket bigint, n bigint")
    counts = np.zeros(buckets, dtype=np.int64)
    for r in own.groupBy("bucket").agg(F.sum("n").alias("n")).collect():  # one row per bucket at most
        counts[r.bucket] = r.n
    return counts


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target to that in the corpus, one count added."""
    own, wanted, buckets = corpus.astype(float), target.astype(float), len(corpus)
    ratio = (wanted + 1) * (own.sum() + buckets) / ((own + 1) * (wanted.sum() + buckets))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def importance(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 25,
    least_words: int = LEAST_WORDS,
    seed: int = 7,
    text: str = "text",
    key: str = "doc_id",
    buckets: int = BUCKETS,
    longest: int = LONGEST,
) -> DataFrame:
    """``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` of every row of ``docs``.

    Of the rows with at least ``least_words`` words, ``percent`` of a hundred are drawn; they are ranked
    from 1 by falling score, then by rising key, and ``rank`` is null for all others. A text without
    words, null included, weighs 0. Equal keys get equal noise, and a null key counts as an empty one.
    """
    gain = gains(bucket_counts(docs, text, buckets, longest), bucket_counts(target, text, buckets, longest))

    def weigh(texts: Texts, _: pa.RecordBatch) -> dict[str, object]:
        made = np.zeros((3, len(texts)), dtype=np.int64)
        for i, blocks in enumerate(_of_each(texts, longest)):
            for words, codes in blocks:
                made[:, i] += words, len(codes), gain[codes % np.uint32(buckets)].sum()
        made[2] //= np.maximum(made[1], 1)
        return dict(zip(("n_words", "n_features", "weight"), made))

    own = docs.select(column(key).alias("doc_id"), column(text).alias("text"))
    weighed = per_text(own, "text", ["doc_id"], "n_words bigint, n_features bigint, weight bigint", lambda: weigh)
    drawn_from = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    chance = (F.conv(F.substring(F.sha2(drawn_from, 256), 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    scored = materialize(weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(chance)))))

    # Scores are whole numbers of a narrow range, so counts per score tell where each rank lies,
    # and only rows of equal score, thinly spread by the noise, are put in order together.
    levels = scored.where(F.col("n_words") >= least_words).groupBy("score").agg(F.count("*").alias("n"))
    above = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    levels = levels.select("score", F.coalesce(F.sum("n").over(above), F.lit(0)).alias("above"), F.sum("n").over(Window.partitionBy()).alias("all"))
    levels = levels.withColumn("wanted", F.floor(F.col("all") * percent / 100)).where("above < wanted").drop("all")
    placed = materialize(scored.join(small(materialize(levels)), "score", "left"))
    inside = F.col("above").isNotNull() & (F.col("n_words") >= least_words)
    place = F.col("above") + F.row_number().over(Window.partitionBy("score").orderBy("doc_id", "weight", "n_features"))
    ranked = placed.where(inside).withColumn("rank", place).withColumn("rank", F.when(F.col("rank") <= F.col("wanted"), F.col("rank")))
    left = placed.where(~inside).withColumn("rank", F.lit(None).cast("bigint"))
    return ranked.unionByName(left).select("doc_id", "n_features", "weight", "score", "rank")


def resampled(docs: DataFrame, target: DataFrame, percent: int = 25, text: str = "text", key: str = "doc_id") -> DataFrame:
    """The drawn documents with their columns as they are; keys should be unique."""
    drawn = importance(docs, target, percent, text=text, key=key).where("rank is not null").select(F.col("doc_id").alias("the drawn key"))
    return docs.join(drawn, column(key).eqNullSafe(F.col("the drawn key")), "left_semi")


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A quarter of the documents, drawn to resemble the benchmark; all others have no rank."""
    docs, target = (spark.read.parquet(f"{folder}/{name}.parquet").select(*cols) for name, cols in (("documents", ["doc_id", "text"]), ("benchmark", ["text"])))
    return importance(docs, target)
