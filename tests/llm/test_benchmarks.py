import random
import re

from pyspark.sql import functions as F

from gaugeflow.llm.benchmarks import Limits, decontaminated, overlaps

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def tokens(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def by_search(text, items, window):
    """Compares every window of every item with every place of the text."""
    words, hit, ids = tokens(text), set(), set()
    for item, body in items:
        own = tokens(body)
        size = min(window, len(own))
        for i in range(len(own) - size + 1 if own else 0):
            for j in range(len(words) - size + 1):
                if words[j : j + size] == own[i : i + size]:
                    hit |= set(range(j, j + size))
                    ids.add("null" if item is None else str(item))
    return len(words), sorted(hit), sorted(ids)


def check(spark, docs, items, window, **more):
    found = overlaps(
        spark.createDataFrame(docs, "doc_id bigint, text string").repartition(3),
        spark.createDataFrame(items, "item_id bigint, text string"),
        window,
        **more,
    ).collect()
    assert len(found) == len(docs)
    texts = dict(docs)
    for r in found:
        hit = [i for s in r.hits for i in range(s.start, s.end)]
        assert (r.n_words, hit, r.item_ids) == by_search(texts[r.doc_id], items, window), texts[r.doc_id]


def test_equals_search_for_every_window(spark):
    rng = random.Random(5)

    def text(n, letters="abcÉd"):
        return "".join(rng.choice(letters) + rng.choice([" ", " ", ", ", "\n"]) for _ in range(n))

    items = [(i, text(rng.randint(3, 14))) for i in range(12)] + [(3, text(9)), (None, "a b c d a b"), (40, None), (41, "--")]
    docs = [(i, text(rng.randint(0, 60), "abcÉdD")) for i in range(150)] + [(900, None), (901, ""), (902, "., !")]
    docs += [(903, f"x {items[0][1]} y {items[1][1].upper()}")]
    check(spark, docs, items, 5)
    check(spark, docs, items, 5, block_chars=60)


def test_items_of_one_word_and_no_items(spark):
    docs = [(1, "one two one"), (2, "two"), (3, None)]
    check(spark, docs, [(7, "one"), (8, "one two")], 10)
    check(spark, docs, [], 10)


def test_removal_keeps_columns_and_clean_rows(spark):
    passage = " ".join(f"w{i}" for i in range(12))
    docs = spark.createDataFrame(
        [(1, "keep this.", 5), (1, "keep this.", 5), (2, f"before and so on {passage}. after", 6), (3, passage, 7), (4, None, None)],
        "doc_id int, text string, n_words int",
    )
    items = spark.createDataFrame([(1, f"zz {passage}")], "item_id bigint, text string")
    left = decontaminated(docs, items)
    assert left.schema.simpleString() == docs.schema.simpleString()
    rows = sorted((r.doc_id, r.text, r.n_words) for r in left.collect())
    assert rows == [(1, "keep this.", 5), (1, "keep this.", 5), (2, "before and so on . after", 6), (4, None, None)]
    assert decontaminated(docs.where(F.lit(False)), items).count() == 0


def test_removal_reads_each_text_once(spark):
    """Passages of all blocks of items are cut by the worker that finds the last ones; short hits stay."""
    first, second = (" ".join(f"{letter}{i}" for i in range(12)) for letter in "vw")
    rest = " ".join(f"own{i}" for i in range(9))
    docs = spark.createDataFrame([(1, f"{first}, {rest}; {second}! Then short item."), (2, None), (3, "short item")], "doc_id int, text string")
    items = spark.createDataFrame([(1, first), (2, second), (3, "short item")], "item_id int, text string")
    for block_chars in (10, 1_000_000):
        left = decontaminated(docs, items, limits=Limits(3, 80), block_chars=block_chars)
        assert sorted(map(tuple, left.collect())) == [(1, f", {rest}; ! Then short item."), (2, None)]
    assert left._jdf.queryExecution().executedPlan().toString().count("MapInArrow") == 1
