import random
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from gaugeflow.llm.fingerprints import likeness, signatures, with_fingerprint
from gaugeflow.llm.words import texts_of


def similarity(a, b):
    """The generalised Jaccard similarity of the pairs of words of two texts."""
    x, y = (Counter(zip(w, w[1:])) for w in (a.split(), b.split()))
    return sum((x & y).values()) / max(sum((x | y).values()), 1)


def test_collision_rate_is_the_weighted_similarity():
    """The texts are made up for the test: some pairs of words occur many times."""
    rng = random.Random(2)
    for _ in range(12):
        words = [f"w{i}" for i in range(rng.choice([4, 30, 400]))]
        a = rng.choices(words, k=rng.randint(20, 600))
        cut = rng.randint(0, len(a))
        b = a[:cut] + rng.choices(words, k=rng.randint(1, 300)) + a[:cut] * rng.randint(0, 2)
        a, b = " ".join(a), " ".join(b)
        x, y = signatures(texts_of(pa.array([a, b])), places=3000)
        rate = (np.mean(x == y) - 1 / 256) / (1 - 1 / 256)
        assert abs(rate - similarity(a, b)) < 0.04, (rate, similarity(a, b))


def test_odd_texts_in_a_table(spark):
    texts = [None, "", "!!!", "???", "one", "One!", "one two", "long text " * 50_000, "Äpfel und Öl", "Äpfel und Öl"]
    rows = [(i, t, "kept", "old") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, `a.b` string, fingerprint string").repartition(3)
    made = with_fingerprint(docs)
    assert made.columns == ["doc_id", "text", "a.b", "fingerprint"]
    found = {r.doc_id: r.fingerprint for r in made.collect()}
    assert {len(f) for f in found.values()} == {256}
    assert found[0] == found[1] and found[4] == found[5] and found[8] == found[9]
    assert len(set(found.values())) == 7
    pairs = spark.createDataFrame([(found[0], found[1]), (found[2], found[3]), (found[6], found[7]), (None, found[1])], "a string, b string")
    near = [r.near for r in pairs.select(likeness(F.col("a"), F.col("b")).alias("near")).collect()]
    assert near[0] == 1 and near[1] < 0.05 and near[2] < 0.05 and near[3] is None
    assert with_fingerprint(docs.limit(0)).count() == 0


def test_likeness_needs_no_python_worker(spark):
    """The fingerprints are made up for the test: three of four places are equal."""
    near = spark.createDataFrame([("0a1b2c3d", "0a1b2cff")], "a string, b string").select(likeness("a", "b").alias("near"))
    assert "EvalPython" not in near._jdf.queryExecution().executedPlan().toString()
    assert near.first().near == (3 / 4 - 1 / 256) / (1 - 1 / 256)
