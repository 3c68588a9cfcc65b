import random
import re
from collections import Counter

import pytest

from gaugeflow.llm.repetition import Limits, repetition

LETTERS = ["a", "b", "é", "#c", "dd", "e", "f", "<g"]


def by_search(text, least):
    """Compares every two places of the text."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    n = len(words)
    windows = Counter(tuple(words[i : i + 3]) for i in range(n - 2))
    repeated = {j for i in range(n - 2) if windows[tuple(words[i : i + 3])] > 1 for j in range(i, i + 3)}
    longest, covered = 0, set()
    for i in range(n):
        length = 0
        for j in (j for j in range(n) if j != i):
            k = 0
            while max(i, j) + k < n and words[i + k] == words[j + k]:
                k += 1
            length = max(length, k)
        if length >= 3:
            longest = max(longest, length)
        if length >= least:
            covered |= set(range(i, i + length))
    lines = [x for x in (text or "").split("\n") if x.strip("\t\v\f\r ")]
    symbols = sum(x in "#*$%&|<>" for x in text or "")
    return n, sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated), len(covered), longest


@pytest.mark.parametrize("seed", [1, 2])
def test_counts_equal_search(spark, seed):
    rng = random.Random(seed)
    texts = [
        "".join(rng.choice(LETTERS[: rng.choice([1, 2, 8])]) + rng.choice([" ", " ", "\n", "\t"]) for _ in range(rng.randint(0, 40)))
        for _ in range(150)
    ]
    texts += [None, "", "\n \n", "x" * 5000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(3)
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_covered_words", "longest_repeat"]
    found = repetition(docs, ["doc_id"], limits=Limits(repeat_words=4)).collect()
    assert len(found) == len(texts)
    for r in found:
        assert tuple(r[x] for x in names) == by_search(texts[r.doc_id], 4), texts[r.doc_id]


def test_verdicts(spark):
    plain = " ".join(f"word{i}" for i in range(100))
    long = " ".join(f"part{i}" for i in range(45))
    texts = {"plain": plain, "short": "only four words here", "loop": "over and over " * 40, "twice": f"{long} {plain} {long}"}
    docs = spark.createDataFrame(list(texts.items()), "kept string, text string")
    found = repetition(docs.withColumnRenamed("kept", "name"), ["name"]).collect()
    assert {r.name: (r.base_failed, r.kept) for r in found} == {
        "plain": (False, True),
        "short": (True, False),
        "loop": (True, False),
        "twice": (False, False),
    }
    assert repetition(docs, ["kept"]).select("kept").dtypes == [("kept", "boolean")]
    assert repetition(docs.limit(0), []).count() == 0
