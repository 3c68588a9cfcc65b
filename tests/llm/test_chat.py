import hashlib
import random

from gaugeflow.llm.chat import conversation_digests, formatted


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_turns_and_learned_text_come_back(spark):
    """The turns are made up for the test, of pieces that look like marks."""
    rng = random.Random(3)
    pieces = ["[INST]", "[/INST]", "<s>", "</s>", "<<SYS>>", "[ROLE]", "[SAYS]", "\\", "<", "[", "é", "\n", "$1", " a ", "<\\", "]"]
    rows = []
    for conv in range(60):
        for turn in range(rng.randint(1, 7)):
            role = rng.choice(["user", "assistant", "system", "tool", "", "[ROLE]\\x", "a[SAYS]b", None])
            rows.append((conv, turn, role, rng.choice([None, "", "".join(rng.choices(pieces, k=rng.randint(1, 12)))])))
    found = {r.conv_id: r for r in conversation_digests(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")).collect()}
    assert len(found) == 60
    for conv, r in found.items():
        own = [(role or "", text or "") for c, _, role, text in rows if c == conv]
        learned = "".join(text for role, text in own if role == "assistant")
        assert r.n_turns == len(own)
        assert r.turns_sha256 == digest("".join(f"{role}\n{text}\n" for role, text in own))
        assert (r.loss_chars, r.loss_sha256) == (len(learned), digest(learned))


def test_segments_and_order(spark):
    """The turns are made up for the test."""
    talks = {
        1: ["system", "user", "assistant"],
        2: ["user", "assistant", "user", "assistant"],
        3: ["user", "user", "assistant"],
        4: ["assistant"],
        5: ["user"],
    }
    rows = [(k, i, role, f"t{i}", "x") for k, roles in talks.items() for i, role in enumerate(roles)]
    turns = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string, segments string")
    found = {r.conv_id: r for r in formatted(turns).collect()}
    assert {k: r.in_order for k, r in found.items()} == {1: True, 2: True, 3: False, 4: False, 5: False}
    assert found[1].text == "<<SYS>>t0<</SYS>>[INST]t1[/INST]<s>t2</s>"
    assert [s.text for s in found[2].segments if s.loss] == ["t1", "t3"]
    assert formatted(turns.limit(0)).count() == 0


def test_long_text_and_repeated_rows(spark):
    long = "word [x] " * 60_000
    turns = spark.createDataFrame([(None, 0, "user", long), (None, 0, "user", long)], "conv_id int, turn int, role string, text string")
    (r,) = conversation_digests(turns).collect()
    assert (r.n_turns, r.turns_sha256) == (2, digest(f"user\n{long}\n" * 2))
