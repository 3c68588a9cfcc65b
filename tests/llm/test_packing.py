import os
import random
from collections import defaultdict
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from gaugeflow.llm.packing import packed_pieces, pieces_of, plan


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_pieces_hold_the_tokenizer_s_ids(spark, tokenizer):
    """The texts are made up for the test."""
    texts = ["It's ÉTÉ, naïve--and  so\ton.\n\nµ ª ½ x²", "<|endoftext|> a <|startoftext|>b", None, "", "  ", "ß ÿ Ÿ İ é ǅ 中文字", "a\x1cb\x85c", "word " * 5000, "x" * 3000, "!!! ... (a) *b* c$$$ 's 't"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    own = Tokenizer.from_file(tokenizer)
    ids = defaultdict(list)
    for r in pieces_of(docs, ["doc_id"], tokenizer, 100, ids=True).orderBy("doc_id", "piece").collect():
        assert (r.start, r.length, len(r.ids)) == (len(ids[r.doc_id]), len(r.ids), r.length)
        assert r.ids_crc32 == crc32(np.array(r.ids, dtype="<u4").tobytes())
        assert r.length <= 100 and r.piece == r.start // 100
        ids[r.doc_id] += r.ids
    for i, text in enumerate(texts):
        assert ids[i] == [*own.encode(text or "", add_special_tokens=False).ids, 0], text


def best_fit(lengths, size):
    """How many sequences it takes to put each piece, longest first, where it fits best."""
    gaps = []
    for n in sorted(lengths, reverse=True):
        fit = min((g for g in gaps if g >= n), default=None)
        if fit is not None:
            gaps.remove(fit)
        gaps.append((size if fit is None else fit) - n)
    return len(gaps)


def test_places_have_no_gaps_and_few_sequences(spark):
    rng = random.Random(1)
    lengths = [rng.choice([64, 64, rng.randint(1, 64), rng.randint(1, 20), 40]) for _ in range(3000)]
    rows = [(i // 2, n) for i, n in enumerate(lengths)] + [(7, 40)] * 50
    found = packed_pieces(spark.createDataFrame(rows, "doc_id int, length bigint").repartition(5), 64).collect()
    assert sorted((r.doc_id, r.length) for r in found) == sorted(rows)
    sequences = defaultdict(list)
    for r in found:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 64
    assert len(sequences) <= 1.01 * best_fit([n for _, n in rows], 64)
    assert packed_pieces(spark.createDataFrame([], "doc_id int, length bigint")).count() == 0


def test_plan_places_every_piece():
    counts = {2048: 5, 2047: 3, 1: 2, 1024: 7, 700: 100_000, 648: 99_000, 10: 4}
    placed = defaultdict(int)
    for r in plan(counts):
        placed[r.length] += r.count
    assert placed == counts
