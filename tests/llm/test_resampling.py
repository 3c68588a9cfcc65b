import hashlib
import math
import random
import re
from zlib import crc32

from gaugeflow.llm import resampling
from gaugeflow.llm.resampling import hashed_runs, importance, resampled, resampled_documents

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = WORD.findall(lower)
    return words, words + [" ".join(x) for x in zip(words, words[1:])]


def model(docs, target, percent=25, buckets=10_000):
    """Plain Python over all rows (key, text)."""

    def counted(texts):
        held = [0] * buckets
        for t in texts:
            for f in features(t)[1]:
                held[crc32(f.encode()) % buckets] += 1
        return held, sum(held)

    (s, all_s), (t, all_t) = counted(x for _, x in docs), counted(target)
    gain = [math.floor(1000 * math.log((b + 1) * (all_s + buckets) / ((a + 1) * (all_t + buckets)))) for a, b in zip(s, t)]
    rows = []
    for key, text in docs:
        words, found = features(text)
        weight = sum(gain[crc32(f.encode()) % buckets] for f in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"7:{key}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append([key, len(found), weight, score, None, len(words)])
    able = sorted((r for r in rows if r[5] >= 20), key=lambda r: (-r[3], r[0]))
    for i, r in enumerate(able[: percent * len(able) // 100]):
        r[4] = i + 1
    return sorted(tuple(r[:5]) for r in rows)


def test_equals_plain_model_on_odd_texts(spark):
    """The texts are made up for the test."""
    rng = random.Random(3)
    vocabulary = ["Wehr", "Übung", "été", "x1", "don't", "A-B", "水位", "naïve\x00", "END.", "ÄÖ"] + [f"w{i}" for i in range(60)]
    docs = [(i, " ".join(rng.choices(vocabulary, k=rng.randint(0, 60)))) for i in range(400)]
    docs += [(500, None), (501, ""), (502, "!!!"), (503, "lang " * 30_000), (504, docs[3][1]), (505, docs[3][1])]
    target = ["Wehr Wehr w1 w2 w3", None, "w1 w2 Übung"]
    table = spark.createDataFrame(docs, "doc_id bigint, text string").repartition(5)
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    assert sorted(map(tuple, importance(table, wanted).collect())) == model(docs, target)


def test_long_texts_are_hashed_in_blocks(monkeypatch):
    text = " ".join(f"w{i}" for i in range(500)).encode()
    for n in (1, 2, 3):
        monkeypatch.undo()
        ((count, codes),) = hashed_runs(text, n)
        monkeypatch.setattr(resampling, "BLOCK", 7)
        blocks = list(hashed_runs(text, n))
        assert len(blocks) > 100 and sum(x for x, _ in blocks) == count == 500
        assert sorted(x for _, some in blocks for x in some) == sorted(codes)
        assert len(codes) == sum(501 - k for k in range(1, n + 1))


def test_whole_table_equals_plain_model(spark, data_root):
    folder = f"{data_root}/sf0.01"
    docs = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
    target = [r.text for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()]
    assert sorted(map(tuple, resampled_documents(spark, folder).collect())) == model(docs, target)


def test_equal_scores_go_to_smaller_keys_and_tables_may_be_empty(spark):
    rows = [(7, "a b " * 10, 1), (7, "a b " * 10, 2), (None, "a b " * 10, 3), (8, "short", 4)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, score int")
    got = importance(docs, docs.limit(0), percent=100).collect()
    assert sorted(r["rank"] or 0 for r in got) == [0, 1, 2, 3] and {r.weight for r in got if r["rank"]} != {0}
    assert importance(docs.limit(0), docs).count() == 0
    assert resampled(docs, docs, percent=100).columns == docs.columns
    assert resampled(docs, docs, percent=100).count() == 3
