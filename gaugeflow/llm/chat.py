"""Formatting conversations for training.

A declarative template names the marks around each role's turns and whether the
model learns them. A small state machine over the roles checks the order of turns.
The output is a list of text segments, each with its loss flag; joined, they are the
training text, from which ``turns_back`` reads the turns again.

A mark begins with ``<`` or ``[``. Inside texts, a backslash follows each of these
characters and each backslash, so no text can hold a mark, and taking these
backslashes out restores it.
"""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Turn(NamedTuple):
    """The marks around a role's text, and whether the text counts in the loss."""

    before: str
    after: str
    learn: bool


class Template(NamedTuple):
    """``other`` marks turns of unknown roles; their text follows the role's name and ``named``."""

    roles: dict[str, Turn]
    other: Turn
    named: str
    order: dict[str, list[str]]  # the roles that may follow each role; "" is the beginning


INSTRUCTIONS = Template(
    roles={
        "system": Turn("<<SYS>>", "<</SYS>>", False),
        "user": Turn("[INST]", "[/INST]", False),
        "assistant": Turn("<s>", "</s>", True),
    },
    other=Turn("[ROLE]", "[/ROLE]", False),
    named="[SAYS]",
    order={"": ["system", "user"], "system": ["user"], "user": ["assistant"], "assistant": ["user"]},
)


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[\\])", r"$1\\")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[\\])\\", "$1")


def _by_role(role: Column, template: Template, field: str) -> Column:
    """A field of the role's marks."""
    choice = F.lit(getattr(template.other, field))
    for name, turn in template.roles.items():
        choice = F.when(role == name, F.lit(getattr(turn, field))).otherwise(choice)
    return choice


def formatted(turns: DataFrame, template: Template = INSTRUCTIONS) -> DataFrame:
    """One row per conv_id with ``segments`` (text, loss), their joined ``text``, and ``in_order``.

    Turns stand by ``turn``, those with equal numbers by role and text; repeated rows are turns of
    their own. A null text or role is empty. ``in_order`` is false where roles follow each other
    otherwise than the template says or no turn is learned; such conversations are formatted all
    the same. Turns without a conv_id form one conversation. Other columns are ignored.
    """
    said = turns.select(
        "conv_id",
        F.struct(
            "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
        ).alias("said"),
    )
    talks = said.groupBy("conv_id").agg(F.array_sort(F.collect_list("said")).alias("turns"))
    moves = F.array(*[F.lit(f"{a}>{b}") for a, after in template.order.items() for b in after])
    last = F.aggregate(
        "turns",
        F.lit(""),
        lambda state, t: F.when(F.array_contains(moves, F.concat(state, F.lit(">"), t["role"])), t["role"]).otherwise("?"),
    )

    def parts(t: Column) -> Column:
        known = t["role"].isin(*template.roles)
        name = F.when(known, F.lit("")).otherwise(F.concat(escaped(t["role"]), F.lit(template.named)))
        return F.array(
            F.struct(F.concat(_by_role(t["role"], template, "before"), name).alias("text"), F.lit(False).alias("loss")),
            F.struct(escaped(t["text"]).alias("text"), _by_role(t["role"], template, "learn").alias("loss")),
            F.struct(_by_role(t["role"], template, "after").alias("text"), F.lit(False).alias("loss")),
        )

    learned = [name for name, turn in template.roles.items() if turn.learn]
    return talks.select(
        "conv_id", F.flatten(F.transform("turns", parts)).alias("segments"), last.isin(*learned).alias("in_order")
    ).select("conv_id", "segments", F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("text"), "in_order")


def turns_back(text: Column, template: Template = INSTRUCTIONS) -> Column:
    """The turns (role, text) of a formatted conversation."""
    marks = [*template.roles.values(), template.other]
    before, after = ("|".join(re.escape(getattr(m, side)) for m in marks) for side in ("before", "after"))
    # In escaped text a backslash follows every character that could begin a mark.
    turn = F.lit(rf"({before})((?:[^<\[]++|[<\[]\\|{re.escape(template.named)})*+)(?:{after})")
    found = F.arrays_zip(
        F.regexp_extract_all(text, turn, F.lit(1)).alias("mark"), F.regexp_extract_all(text, turn, F.lit(2)).alias("body")
    )

    def read(t: Column) -> Column:
        cut = F.instr(t["body"], template.named)
        role = unescaped(F.substring_index(t["body"], template.named, 1))
        for name, marks_of in template.roles.items():
            role = F.when(t["mark"] == marks_of.before, F.lit(name)).otherwise(role)
        other = t["mark"] == template.other.before
        said = F.when(other, F.substr(t["body"], cut + len(template.named))).otherwise(t["body"])
        return F.struct(role.alias("role"), unescaped(said).alias("text"))

    return F.transform(found, read)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Formats conversations and returns digests of the turns and of the learned text, read back from the result."""
    talks = formatted(turns).withColumn("turns", turns_back(F.col("text")))
    learned = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescaped(s["text"]))
    said = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return talks.withColumn("learned", F.array_join(learned, "")).select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(said, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("bigint").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("text").cast("bigint").alias("formatted_chars"),
        "in_order",
    )
