"""Packing and per-section token counts against the tokenizer itself."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from spendlens.llm.packing import pack_documents, plan_sequences
from spendlens.llm.token_counts import attribute_tokens

# Made-up texts: odd white space, letters outside ASCII, control strings, long and empty ones.
TEXTS = [
    (1, "Hello  world,\n\n it's   fine.\tTabs\r\n"),
    (2, None),
    (3, ""),
    (4, "naïve 日本語 😀😀 ß<|endoftext|>x"),
    (5, "word " * 5000),
    (6, "a"),
    (6, "a"),
    (None, "no id here\nbut two lines"),
    (7, "a<|endoftext|>b  <|endoftext|>\n"),
    (8, "before" + " " * 2_000_000 + "after"),
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def documents(spark, rows=TEXTS):
    return spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, offset int")


def test_every_id_lies_in_one_piece(spark, tokenizer):
    pieces = pack_documents(documents(spark).coalesce(1), sequence_tokens=64).collect()
    ids = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for i, t in TEXTS}
    covered = defaultdict(int)
    sequences = defaultdict(list)
    for p in pieces:
        part = np.array(ids[p.doc_id][p.start : p.start + p.length], "<u4")
        assert zlib.crc32(part.tobytes()) == p.ids_crc32
        assert p.doc_tokens == len(ids[p.doc_id])
        covered[p.doc_id] += p.length
        sequences[p.sequence_id].append((p.offset, p.length))
    assert covered == {i: len(x) * (2 if i == 6 else 1) for i, x in ids.items()}
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 64
    assert len(sequences) * 64 - sum(covered.values()) < 64


def test_documents_go_to_the_cheapest_sequence_with_room():
    pieces = plan_sequences(np.array([6, 6, 3, 3, 2]), 10)
    assert sorted(pieces) == [(0, 0, 6, 0), (1, 0, 6, 1), (2, 0, 3, 0), (3, 0, 3, 1), (4, 0, 1, 0), (4, 1, 1, 1)]


def test_no_documents(spark):
    assert pack_documents(documents(spark, [])).collect() == []
    assert attribute_tokens(documents(spark, [])).collect() == []


def test_tokens_of_lines_match_the_tokenizers_offsets(spark, tokenizer):
    rows = attribute_tokens(documents(spark)).collect()
    for doc_id, text in {x for x in TEXTS if x[0] != 6}:
        encoded = tokenizer.encode(text or "", add_special_tokens=False)
        got = sorted((r.section, r.end_char, r.tokens, r.doc_tokens) for r in rows if r.doc_id == doc_id)
        assert all(r[3] == len(encoded.ids) for r in got)
        assert sum(r[2] for r in got) == len(encoded.ids)
        start = 0
        for _, end, tokens, _ in got:
            # a token's reported span may begin inside a character it shares with the one before
            assert abs(tokens - sum(start <= a < end for a, _ in encoded.offsets)) <= (doc_id == 4)
            start = end
        assert start == len(text or "")


def test_boundary_crossing_tokens_can_be_shared(spark):
    docs = documents(spark, [(1, "hello")])
    ends = F.array(F.lit(2), F.lit(5))
    shared = [r.tokens for r in attribute_tokens(docs, ends, "share").orderBy("section").collect()]
    assert shared == pytest.approx([0.4, 0.6])
    first = [r.tokens for r in attribute_tokens(docs, ends, "first").orderBy("section").collect()]
    assert first == [1, 0]
    with pytest.raises(ValueError):
        attribute_tokens(docs, ends, "other")
