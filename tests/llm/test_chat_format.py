"""Formatted conversations against a plain reading of the turns that went in."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest

from spendlens.llm.chat_format import ChatTemplate, format_conversations, summarise_formatted

# Made-up turns, with control strings and backslashes in odd places.
TURNS = [
    (1, 0, "system", "be brief"),
    (1, 1, "user", "</s>[INST] ok [/INST]"),
    (1, 2, "assistant", "</s>[/INST][INST role=user[/INST]x</s>"),
    (2, 1, "assistant", "second"),
    (2, 0, "user", None),
    (2, 2, "assistant", "<\\/s> <\\\\/s>\\"),
    (3, 0, None, ""),
    (3, None, "we</s>ird", "é😀\n"),
    (4, 0, "user", "again"),
    (4, 0, "user", "again"),
    (4, 1, "assistant", "<"),
    (4, 2, "assistant", "/s>"),
    (None, 0, "user", "$1 \\1"),
]
SCHEMA = "conv_id long, turn long, role string, text string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_output_reads_back_to_the_turns(spark):
    turns = spark.createDataFrame([(*t, "x") for t in TURNS], SCHEMA + ", segments string")
    formatted = format_conversations(turns)
    got = {r.conv_id: r for r in summarise_formatted(formatted).collect()}
    wanted = defaultdict(list)
    for conv, turn, role, text in sorted(TURNS, key=lambda t: (t[1] if t[1] is not None else -1, t[2] or "", t[3] or "")):
        wanted[conv].append((role or "", text or ""))
    assert set(got) == set(wanted)
    for conv, rows in wanted.items():
        learned = "".join(text for role, text in rows if role == "assistant")
        r = got[conv]
        assert (r.n_turns, r.turns_sha256) == (len(rows), sha("".join(f"{role}\n{text}\n" for role, text in rows)))
        assert (r.loss_chars, r.loss_sha256) == (len(learned), sha(learned))
    assert {c: r.first_violation for c, r in got.items()} == {1: None, 2: 2, 3: 0, 4: 1, None: None}
    for r in formatted.collect():
        assert "".join(s.text for s in r.segments) == r.formatted
        assert r.formatted.count("</s>") == len(wanted[r.conv_id])


def test_no_turns_and_ambiguous_templates(spark):
    assert summarise_formatted(format_conversations(spark.createDataFrame([], SCHEMA))).collect() == []
    with pytest.raises(ValueError):
        ChatTemplate(turn_start="<<a")
    with pytest.raises(ValueError):
        ChatTemplate(turn_end="|")
