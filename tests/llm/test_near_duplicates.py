import random
from collections import Counter

import numpy as np
import pyarrow as pa

from gaugeflow.llm.near_duplicates import BITS, MAP, PLACES, bags, near_duplicates, one_of_each, opposite, perhaps_alike, signatures
from gaugeflow.llm.words import texts_of


def likeness(a, b):
    x, y = (Counter(tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))) for w in (a.lower().split(), b.lower().split()))
    return sum((x & y).values()) / sum((x | y).values())


def changed(rng, text, n):
    words = text.split()
    for i in rng.sample(range(len(words)), n):
        words[i] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def test_signatures_estimate_weighted_similarity():
    rng = random.Random(2)
    texts = []
    for _ in range(150):
        a = [rng.choice("abc") for _ in range(60)] + [f"w{rng.randrange(10**6)}" for _ in range(rng.randint(0, 150))]
        b = list(a)
        for i in rng.sample(range(len(b)), rng.randint(0, len(b) // 6)):
            b[i] = "z"
        texts += [" ".join(a), " ".join(b) + " a b c" * rng.randint(0, 9)]
    found = signatures(*bags(texts_of(pa.array(texts))), len(texts))
    errors = [np.mean(found[i] == found[i + 1]) - likeness(texts[i], texts[i + 1]) for i in range(0, len(texts), 2)]
    assert abs(np.mean(errors)) < 4 * 0.5 / np.sqrt(PLACES * len(errors))
    assert np.std(errors) < 0.04


def test_classes_equal_links_between_all_pairs(spark):
    """The documents are made up for the test: a hub with copies unlike each other, chains, repeated rows."""
    rng = random.Random(8)
    texts = []
    for _ in range(12):
        base = " ".join(f"w{rng.randrange(10**6)}" for _ in range(rng.randint(60, 220)))
        texts += [base, base.upper(), *(changed(rng, base, rng.randint(1, 7)) for _ in range(12))]
    step = " ".join(f"c{i}" for i in range(200))
    for _ in range(8):
        texts.append(step)
        step = changed(rng, step, 3)
    texts += ["a b", "a b", "A b", "one two three", "", "", None, ".", "x " * 30_000, "x " * 29_000]
    rows = list(enumerate(texts)) + [(0, texts[0])]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)

    root = list(range(len(texts)))

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(texts):
        for j in range(i):
            b = texts[j]
            same = (a or "") == (b or "") or (bool((a or "").strip(".")) and bool((b or "").strip(".")) and likeness(a, b) >= 0.8)
            if same:
                x, y = sorted((top(i), top(j)))
                root[y] = x
    found = near_duplicates(docs).collect()
    assert {r.doc_id: r.class_id for r in found} == {r.doc_id: top(r.doc_id) for r in found}
    kept = one_of_each(docs.withColumnRenamed("doc_id", "digest"), key="digest")
    assert sorted(r.digest for r in kept.collect()) == sorted({top(i) for i in range(len(texts))})
    assert kept.columns == ["digest", "text"]
    assert one_of_each(docs.limit(0)).count() == 0


def test_a_low_estimate_does_not_rule_out_alike_texts(spark):
    """Signatures with 62 of 256 places unlike stand for a similarity of 0.68."""
    same = [0] * ((PLACES * BITS + MAP) // 64)
    unlike = [(4**31 - 1) // 3] * 2 + same[2:]
    row = spark.createDataFrame([(same, 100, unlike, 100)], "`sketch a` array<bigint>, `total a` int, `sketch b` array<bigint>, `total b` int")
    assert row.where(perhaps_alike("a", "b", 0.8)).count() == 1


def test_linked_texts_of_a_band_are_not_compared_again(spark):
    placed = spark.range(30_000).selectExpr("7L as band", "id as node", "greatest(id, 29997) as root")
    left, right = opposite(placed)
    assert {r.node for r in left.collect()} == {29_998, 29_999}
    assert left.join(right, ["band", "part"]).count() == 2 * 30_000
