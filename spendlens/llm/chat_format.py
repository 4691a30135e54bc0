"""Turn conversations into training text with a loss mask, and back.

A template is data: which role may follow which, what marks a turn, and which roles are learned
from. Roles drive a finite-state machine whose state is the last role that was in order.
Control strings inside texts are escaped, so the output always parses back to the same turns.
Everything is built-in SQL functions on one row for each conversation.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START = "start"


@dataclass(frozen=True)
class ChatTemplate:
    """How turns are written: ``turn_start`` role ``text_start`` text ``turn_end``.

    ``follows[state]`` lists the roles that may come next; the first state is ``start``. Text of
    the ``learned`` roles is under the loss mask. Control strings need two characters or more,
    and their first character may not occur later in any of them; none may hold a backslash.
    """

    turn_start: str = "[INST role="
    text_start: str = "[/INST]"
    turn_end: str = "</s>"
    learned: tuple[str, ...] = ("assistant",)
    follows: Mapping[str, tuple[str, ...]] = field(
        default_factory=lambda: {
            START: ("system", "user"),
            "system": ("user",),
            "user": ("assistant",),
            "assistant": ("user",),
        }
    )

    def __post_init__(self) -> None:
        controls = self.controls
        firsts = {c[:1] for c in controls}
        if any(len(c) < 2 or "\\" in c or firsts & set(c[1:]) for c in controls) or len(set(controls)) < 3:
            raise ValueError(f"control strings can't be told apart from text: {controls}")

    @property
    def controls(self) -> tuple[str, str, str]:
        return self.turn_start, self.text_start, self.turn_end

    def escape(self, text: Column) -> Column:
        """Put one more backslash after the first character of each control string in ``text``."""
        for control in self.controls:
            first, rest = re.escape(control[0]), re.escape(control[1:])
            text = F.regexp_replace(text, rf"({first}\\*)({rest})", r"$1\\$2")
        return text

    def unescape(self, text: Column) -> Column:
        """Undo ``escape``."""
        for control in self.controls:
            first, rest = re.escape(control[0]), re.escape(control[1:])
            text = F.regexp_replace(text, rf"({first}\\*)\\({rest})", "$1$2")
        return text


def format_conversations(turns: DataFrame, template: ChatTemplate | None = None) -> DataFrame:
    """One row for each conversation of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Returns conv_id, segments (text and whether it is learned from, in order), formatted (the
    segments joined) and first_violation (the turn's place, from 0, whose role may not follow the
    one before it; null if all are in order). Conversations out of order are formatted too, for
    the caller to keep or drop. Turns are ordered by ``turn``, nulls first, then role and text;
    repeated rows are repeated turns. A null role or text is empty, and a null conv_id is a
    conversation of its own. A conversation is one value, so it must fit in memory.
    """
    template = template or ChatTemplate()
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn = F.struct(F.coalesce("turn", F.lit(-(2**63))).alias("turn"), role.alias("role"), text.alias("text"))
    ordered = F.array_sort(F.collect_list(turn))
    conversations = turns.groupBy("conv_id").agg(ordered.alias("turns"))

    def segments(t: Column) -> Column:
        opening = F.concat(F.lit(template.turn_start), template.escape(t["role"]), F.lit(template.text_start))
        return F.array(
            F.struct(opening.alias("text"), F.lit(False).alias("learned")),
            F.struct(template.escape(t["text"]).alias("text"), t["role"].isin(*template.learned).alias("learned")),
            F.struct(F.lit(template.turn_end).alias("text"), F.lit(False).alias("learned")),
        )

    allowed = F.array(*[F.lit(f"{state}\n{role}") for state, roles in template.follows.items() for role in roles])

    def step(state: Column, t: Column) -> Column:
        in_order = state["violation"].isNull() & F.array_contains(allowed, F.concat_ws("\n", state["role"], t["role"]))
        violation = F.when(~in_order, F.coalesce(state["violation"], state["seen"]))
        return F.struct(t["role"].alias("role"), (state["seen"] + 1).alias("seen"), violation.alias("violation"))

    begin = F.struct(F.lit(START).alias("role"), F.lit(0).alias("seen"), F.lit(None).cast("int").alias("violation"))
    return conversations.select(
        "conv_id",
        F.flatten(F.transform("turns", segments)).alias("segments"),
        F.aggregate("turns", begin, step, lambda state: state["violation"]).alias("first_violation"),
    ).select("conv_id", "segments", F.array_join("segments.text", "").alias("formatted"), "first_violation")


def read_turns(formatted: Column, template: ChatTemplate | None = None) -> Column:
    """The turns (role, text) of a formatted conversation, in order."""
    template = template or ChatTemplate()
    parts = F.split(formatted, re.escape(template.turn_end), -1)
    between = re.escape(template.text_start)

    def turn(part: Column) -> Column:
        halves = F.split(F.substring(part, len(template.turn_start) + 1, 2**31 - 1), between, 2)
        return F.struct(template.unescape(halves[0]).alias("role"), template.unescape(halves[1]).alias("text"))

    return F.transform(F.slice(parts, 1, F.size(parts) - 1), turn)


def read_learned(segments: Column, template: ChatTemplate | None = None) -> Column:
    """The texts under the loss mask, as they were before formatting."""
    template = template or ChatTemplate()
    return F.transform(F.filter(segments, lambda s: s["learned"]), lambda s: template.unescape(s["text"]))


def summarise_formatted(formatted: DataFrame, template: ChatTemplate | None = None) -> DataFrame:
    """Digests of what ``format_conversations`` returned, read back from its output.

    Returns conv_id, n_turns, turns_sha256 (of each turn's role and text, a line break after
    each), loss_chars and loss_sha256 (of all text under the loss mask), formatted_chars and
    first_violation.
    """
    turns = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return (
        formatted.withColumn("turns", read_turns(F.col("formatted"), template))
        .withColumn("learned", F.array_join(read_learned(F.col("segments"), template), ""))
        .select(
            "conv_id",
            F.size("turns").cast("long").alias("n_turns"),
            F.sha2(F.array_join(turns, ""), 256).alias("turns_sha256"),
            F.length("learned").cast("long").alias("loss_chars"),
            F.sha2("learned", 256).alias("loss_sha256"),
            F.length("formatted").cast("long").alias("formatted_chars"),
            "first_violation",
        )
    )
