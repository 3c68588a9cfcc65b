import random
import re

from gaugeflow.llm.passages import GAP_COST, LEAP, chain, repeated_passages, without_repeats


def prose(rng, n):
    return [f"w{rng.randrange(10**7)}" for _ in range(n)]


def test_finds_exact_and_changed_passages_with_their_ends(spark):
    """The documents are made up for the test."""
    rng = random.Random(6)
    shared = [prose(rng, 60), prose(rng, 90), prose(rng, 40)]
    changed = shared[1][:30] + ["new"] + shared[1][31:55] + ["two", "more"] + shared[1][55:]
    docs, spans = {}, {}
    for i in range(40):
        passage = [shared[0], shared[1], changed, shared[2]][i % 4]
        before, after = prose(rng, rng.randint(0, 80)), prose(rng, rng.randint(0, 80))
        docs[i] = " ".join(before) + "\n" + " ".join(passage).upper() + ". " + " ".join(after)
        if i > 2 and i % 4 != 3 or i == 2:
            spans[i] = [(len(before), len(before) + len(passage))]
    docs[50], docs[51], docs[52], docs[53] = docs[3], "", None, "same " * 40_000
    spans[50] = [(0, len(docs[3].split()))]
    rows = [*docs.items(), (5, docs[5])]
    table = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)
    found = {r.doc_id: [(s.start, s.end) for s in r.passages] for r in repeated_passages(table).collect()}
    assert found == spans

    left = {r.doc_id: r.text for r in without_repeats(table).collect()}
    assert set(left) == set(docs) - {50}
    for i, text in left.items():
        if i in spans:
            (a, b), own = spans[i][0], docs[i].replace(".", "").split()
            assert text.replace(".", "").split() == own[:a] + own[b:]
        else:
            assert text == docs[i]
    assert without_repeats(table.limit(0)).count() == 0


def test_chains_rise_in_both_documents():
    parts = [(0, 100, 10), (12, 5, 10), (14, 113, 10), (30, 128, 10), (90, 190, 10)]
    assert chain(parts) == [[parts[0], parts[2], parts[3]], [parts[1]], [parts[4]]]


def test_a_far_long_part_does_not_hide_a_near_one():
    parts = [(0, 0, 1000), (1100, 1100, 20), (1122, 1120, 20), (1144, 1140, 20)]
    assert chain(parts) == [parts[:1], parts[1:]]


def test_chains_have_the_best_scores():
    """Every part continues the best chain that a plain search over all earlier parts finds."""
    rng = random.Random(9)
    for _ in range(300):
        span = rng.choice([30, 100, 400])
        parts = sorted((rng.randrange(span), rng.randrange(span), rng.randint(1, 15)) for _ in range(rng.randint(1, 40)))
        score = []
        for i, (at, source, length) in enumerate(parts):
            gaps = [(score[j], at - x - n + source - y - n) for j, (x, y, n) in enumerate(parts[:i]) if 0 <= at - x - n <= LEAP and 0 <= source - y - n <= LEAP]
            score.append(length + max([0, *(s - GAP_COST * g for s, g in gaps)]))
        chains = chain(parts)
        assert sorted(p for c in chains for p in c) == parts
        best = 0
        for c in chains:
            # A chain may fork; its best branch scores no less than any plain one.
            at = {}
            for x, y, n in c:
                ways = [v - GAP_COST * (x - a + y - b) for (a, b), v in at.items() if 0 <= x - a <= LEAP and 0 <= y - b <= LEAP]
                at[x + n, y + n] = max(at.get((x + n, y + n), 0), n + max([0, *ways]))
            best = max(best, *at.values())
        assert best == max(score)


def test_exact_passages_equal_a_plain_search(spark, data_root):
    """Every document that shares 50 words in a row with an earlier one has them in its passages."""
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "text")
    passages = {r.doc_id: [(s.start, s.end) for s in r.passages] for r in repeated_passages(docs).collect()}
    seen = {}
    for r in docs.orderBy("doc_id").collect():
        words = re.findall("[0-9a-z\x80-\U0010ffff]+", re.sub("[A-Z]+", lambda m: m[0].lower(), r.text or ""))
        for i in range(len(words) - 49):
            if seen.setdefault(hash(tuple(words[i : i + 50])), r.doc_id) != r.doc_id:
                assert any(a <= i and i + 50 <= b for a, b in passages.get(r.doc_id, [])), (r.doc_id, i)


def test_finds_passages_of_frequent_lines(spark):
    """The documents are made up for the test."""
    rng = random.Random(4)
    docs, spans = {}, {}
    for _ in range(60):
        line = prose(rng, rng.randint(3, 12))
        many = -(-60 // len(line))
        for times in (1, 2, many, many):
            before = prose(rng, 30)
            docs[len(docs)] = before + line * times + prose(rng, 30)
        spans[len(docs) - 1] = [(30, 30 + many * len(line))]
    for _ in range(60):
        lines = [prose(rng, 10) for _ in range(6)]
        for some in (*([x] for x in lines), lines, lines):
            docs[len(docs)] = prose(rng, 30) + sum(some, []) + prose(rng, 30)
        spans[len(docs) - 1] = [(30, 90)]
    table = spark.createDataFrame([(i, " ".join(x)) for i, x in docs.items()], "doc_id bigint, text string")
    found = {r.doc_id: ([(s.start, s.end) for s in r.passages], r.sources) for r in repeated_passages(table).collect()}
    assert found == {i: (x, [i - 1]) for i, x in spans.items()}


def test_short_repeats_of_several_documents_are_no_passage(spark):
    """The documents are made up for the test."""
    rng = random.Random(5)
    a, b = prose(rng, 30), prose(rng, 30)
    docs = [a + prose(rng, 30), b + prose(rng, 30), a + b, b + prose(rng, 40) + a]
    table = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(docs)], "doc_id bigint, text string")
    assert repeated_passages(table).count() == 0
    assert without_repeats(table).count() == 4
