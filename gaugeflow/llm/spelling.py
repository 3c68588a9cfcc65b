"""Groups the spelling variants of a corpus: rare words one letter away from a much commoner one.

All words lie in two tries, one over their letters from the front and one from the back. A
word with a letter skipped is a pair of nodes: the one reached before that letter and, from
the back, the one reached after it. A word with a gap between two letters is such a pair,
too. Two words differ in one letter if they skip one at the same pair, and one has an
additional letter if skipping it gives a gap of the other. So near words meet by equal pairs
of integers, exactly, without comparing any two words.

Each pair of nodes collects at most one word per letter of the alphabet, and tells each of
its words only how many others there are and which is the commonest. No list of near words
is written out.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.llm.words import TEXT, column, pieces, texts_of
from gaugeflow.session import materialize

HELD = 200_000  # distinct words that a task counts before it passes the counts on
SHALLOW = 7  # nodes down to this depth are numbered by their letters, one byte each
GAP, SKIP, FIRST = 0, 1, 2  # what lies between a pair of nodes: nothing, a letter, or the first of equal letters in a row

#: For texts in Latin-1: lower-cases A-Z, keeps a-z and the letters from U+00C0 on, blanks all else.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 192 else 32 for b in range(256))


def letter_words(text: str) -> list[bytes]:
    """The runs of Latin letters (A-Z, a-z, U+00C0 to U+00FF) of a text in Latin-1, with A-Z lower-cased."""
    return text.encode("latin-1", "replace").translate(LETTERS).split()


def word_counts(docs: DataFrame, text: str = "text", least_letters: int = 7) -> DataFrame:
    """``word`` and its number ``n`` in all texts, for words of at least ``least_letters`` letters."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[bytes] = Counter()

        def passed_on() -> pa.RecordBatch:
            names = [w.decode("latin-1") for w in held]
            made = pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array(list(held.values()), pa.int64())], names=["word", "n"])
            held.clear()
            return made

        for batch in batches:
            for part, _ in pieces(batch, 0):
                for x in part.column(0).to_pylist():
                    held.update(w for w in letter_words(x or "") if len(w) >= least_letters)
                if len(held) > HELD:
                    yield passed_on()
        yield passed_on()

    own = docs.select(column(text).cast("string").alias(TEXT))
    return own.mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def _deep_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Numbers the nodes below the shallow ones on the way to each word of a sorted list, as new letters open them."""
    free = (1 << 8 * SHALLOW) + (TaskContext.get().partitionId() << 36)
    last, way = b"", []
    for batch in batches:
        ways = []
        for word in batch.column(1).cast(pa.binary()).to_pylist():
            same = SHALLOW if word[:SHALLOW] == last[:SHALLOW] else 0
            while same and same < len(word) and word[same : same + 1] == last[same : same + 1]:
                same += 1
            fresh = len(word) - max(same, SHALLOW)
            way = way[: max(same - SHALLOW, 0)] + list(range(free, free + fresh))
            free, last = free + max(fresh, 0), word
            ways.append(way)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ways, pa.list_(pa.int64()))], names=["id", "nodes"])


def trie_nodes(words: DataFrame, letters: str) -> DataFrame:
    """``id`` and ``nodes`` of each word: the nodes deeper than the shallow ones, down to the whole word.

    ``letters`` is the column with the word's letters, one byte each, from the front or from the back. Words with
    equal shallow nodes meet in one task, in order, so it sees every deeper node once, and streams through them.
    """
    way = words.select("id", letters).repartition(F.substring(letters, 1, SHALLOW)).sortWithinPartitions(letters)
    return materialize(way.mapInArrow(_deep_nodes, "id bigint, nodes array<bigint>"))


def _nodes(letters: pa.Array, deep: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The letters of all words, where each word begins, and all nodes on the way to each, from the root on."""
    data, begin = texts_of(letters)
    size = np.diff(begin)
    first = begin[:-1] + np.arange(len(size))  # a word has one node more than letters
    nodes = np.zeros(len(data) + len(size), dtype=np.int64)
    for depth in range(1, SHALLOW + 1):
        at = size >= depth
        nodes[first[at] + depth] = nodes[first[at] + depth - 1] * 256 + data[begin[:-1][at] + depth - 1]
    depth = np.arange(len(nodes)) - np.repeat(first, size + 1)
    nodes[depth > SHALLOW] = np.asarray(deep.flatten())
    return data, begin, nodes


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs of nodes around every letter of each word (id, n, letters and nodes both ways) and around every gap."""
    for whole in batches:
        for batch, _ in pieces(whole, 2, 200_000):
            data, begin, ahead = _nodes(batch.column(2), batch.column(4))
            back = _nodes(batch.column(3), batch.column(5))[2]
            size = np.diff(begin)
            word = np.repeat(np.arange(len(size)), size + 1)
            node = np.arange(len(ahead))
            first = begin[:-1] + np.arange(len(size))
            mirrored = first[word] + size[word] - (node - first[word])
            skip = node != first[word] + size[word]  # the last node has no letter after it
            # Skipping any of equal letters in a row gives the same word, so only the first of them meets gaps.
            new = np.ones(len(data), dtype=np.int64)
            new[1:] += data[1:] != data[:-1]
            new[begin[:-1]] = FIRST
            parts = [
                np.concatenate([ahead, ahead[skip]]),
                np.concatenate([back[mirrored], back[mirrored[skip] - 1]]),
                np.concatenate([np.full(len(node), GAP), new]),
                np.concatenate([word, word[skip]]),
            ]
            own = pa.array(parts.pop())
            columns = [*map(pa.array, parts), batch.column(0).take(own), batch.column(1).take(own)]
            yield pa.RecordBatch.from_arrays(columns, names=["before", "after", "kind", "id", "n"])


def _met(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What each word learns at each pair of nodes, from rows (before, after, kind, id, n) in the order of the pairs."""
    held = np.zeros((5, 0), dtype=np.int64)

    def told(x: np.ndarray) -> pa.RecordBatch:
        x = x[:, np.lexsort((x[3], -x[4], x[1], x[0]))]
        new = np.append(True, np.any(x[:2, 1:] != x[:2, :-1], axis=0))[: x.shape[1]]
        group, start = np.cumsum(new) - 1, np.flatnonzero(new)
        kind, place = x[2], np.arange(x.shape[1])
        many = {k: np.bincount(group[some], minlength=len(start)) for k, some in ((GAP, kind == GAP), (SKIP, kind != GAP), (FIRST, kind == FIRST))}
        # Rows of a pair stand by falling number, then by order of words, so the first of a kind is its best.
        best = {k: np.full(len(start), len(place)) for k in many}
        for k, some in ((GAP, kind == GAP), (SKIP, kind != GAP), (FIRST, kind == FIRST)):
            np.minimum.at(best[k], group[some], place[some])
        near = np.where(kind == GAP, many[FIRST][group], many[SKIP][group] - 1 + np.where(kind == FIRST, many[GAP][group], 0))
        top = np.where(kind == GAP, best[FIRST][group], np.where(kind == FIRST, np.minimum(best[SKIP], best[GAP])[group], best[SKIP][group]))
        some = near > 0
        columns = [x[3][some], near[some], -x[4][top[some]], x[3][top[some]]]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["id", "n_near", "less", "best"])

    for batch in batches:
        held = np.concatenate([held, np.stack([np.asarray(c).astype(np.int64) for c in batch.columns])], axis=1)
        if held.shape[1]:
            cut = int(np.argmax(np.all(held[:2] == held[:2, -1:], axis=0)))  # the last pair may go on
            yield told(held[:, :cut])
            held = held[:, cut:]
    yield told(held)


def near_words(words: DataFrame) -> DataFrame:
    """``id``, ``n_near`` and ``best`` of each of the ``words`` (id, word, n) with near ones; ids rise with the words.

    Near words differ by one replaced, inserted or deleted letter. ``best`` tells the commonest of them (fields
    ``less``, its number negated, and ``best``, its id), the first in order if several are; or else the word itself
    or any other that is no commoner.
    """
    letters = words.select("id", "n", F.encode("word", "ISO-8859-1").alias("ahead"), F.encode(F.reverse("word"), "ISO-8859-1").alias("back"))
    for way in ("ahead", "back"):
        letters = letters.join(trie_nodes(letters, way).withColumnRenamed("nodes", f"nodes {way}"), "id")
    rows = letters.select("id", "n", "ahead", "back", "nodes ahead", "nodes back")
    pairs = rows.mapInArrow(_pairs, "before bigint, after bigint, kind bigint, id bigint, n bigint")
    ordered = pairs.repartition("before", "after").sortWithinPartitions("before", "after")
    told = ordered.mapInArrow(_met, "id bigint, n_near bigint, less bigint, best bigint")
    return told.groupBy("id").agg(F.sum("n_near").alias("n_near"), F.min(F.struct("less", "best")).alias("best"))


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the last word reached by following ``form`` from word to word, for rows that have a form.

    Every round doubles the steps taken. A form is several times as common as its word, so there are few steps.
    """
    roots = materialize(forms.where("form is not null").select("word", F.col("form").alias("root")))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        new = materialize(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"), "further"))
        if new.where("further is not null").isEmpty():
            return roots
        roots = new.drop("further")


def spelling_variants(docs: DataFrame, text: str = "text", least_letters: int = 7, least_count: int = 2, times: int = 10) -> DataFrame:
    """``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` of each word of the texts.

    Words are runs of Latin letters (A-Z, a-z, U+00C0 to U+00FF) without regard to A-Z's case, of at least
    ``least_letters`` letters and with ``least_count`` occurrences in all texts. The form of a word is the
    commonest word one letter away, if it is at least ``times`` as common (``times`` must exceed 1); of equally
    common ones, the first in the order of code points. The root is where following the forms ends. Null
    texts have no words.
    """
    words = word_counts(docs, text, least_letters).where(F.col("n") >= least_count)
    words = materialize(words.orderBy("word").withColumn("id", F.monotonically_increasing_id()))
    found = words.join(near_words(words), "id", "left").select("*", F.when(-F.col("best.less") >= times * F.col("n"), F.col("best.best")).alias("form id"))
    named = words.select(F.col("id").alias("form id"), F.col("word").alias("form"), F.col("n").alias("form_n"))
    forms = materialize(found.join(named, "form id", "left").select("word", "form", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n"))
    return forms.join(_roots(forms), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def document_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """The spelling variants among the words of all documents."""
    return spelling_variants(spark.read.parquet(f"{folder}/documents.parquet").select("text"))
