import random
import re
from collections import Counter

from gaugeflow.llm.spelling import document_spellings, spelling_variants

LETTERS = re.compile("[A-Za-zÀ-ÿ]+")


def model(texts, least_letters=7, least_count=2, times=10):
    """All words that one changed, missing or additional letter makes of a word, looked up one by one."""
    runs = (w for t in texts for w in LETTERS.findall(t or ""))
    count = Counter("".join(c.lower() if "A" <= c <= "Z" else c for c in w) for w in runs)
    count = {w: n for w, n in count.items() if n >= least_count and len(w) >= least_letters}
    skipped = {}
    for w in count:
        for i in range(len(w)):
            skipped.setdefault((w[:i], w[i + 1 :]), set()).add(w)
    near = {w: set() for w in count}
    for (a, b), some in skipped.items():
        some = some | ({a + b} & count.keys())
        for w in some:
            near[w] |= some - {w} if w != a + b else some - {w}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda x: (-count[x], x), default=None)
        form[w] = best if best and count[best] >= times * count[w] else None
    rows = []
    for w in count:
        root = w
        while form[root]:
            root = form[root]
        rows.append((w, form[w], root, count[w], len(near[w]), count.get(form[w])))
    return sorted(rows)


def rows_of(df):
    return sorted(map(tuple, df.collect()))


def test_equals_a_plain_search_on_close_words(spark):
    """The words are made up for the test: few letters, so that many are near each other."""
    rng = random.Random(8)
    words = ["".join(rng.choices("abÄé", k=rng.randint(6, 10))) for _ in range(900)]
    words += [w[:i] + c + w[i:] for w in words[:200] for i in (0, 4, len(w)) for c in "aé"]
    texts = [" ".join(rng.choices(words, [1 / (1 + i % 97) ** 2 for i in range(len(words))], k=60)) for _ in range(700)]
    texts += [None, "", "Ä×÷ Ābcdefgh x" * 2, "aaaaaaaa,aaaaaaaa aaaaaaa'aaaaaaa " * 15, "long" * 3000 + " " + "long" * 3000 + " " + "long" * 3000 + "g " * 2]
    table = spark.createDataFrame([(t, 1) for t in texts], "text string, n int").repartition(4)
    got = rows_of(spelling_variants(table, times=3))
    assert got == model(texts, times=3)
    assert any(r[1] and r[2] != r[1] for r in got)
    assert rows_of(spelling_variants(table.limit(0))) == []


def test_whole_table_equals_a_plain_search(spark, data_root):
    folder = f"{data_root}/sf0.01"
    texts = [r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
    assert rows_of(document_spellings(spark, folder)) == model(texts)
