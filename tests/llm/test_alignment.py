"""Token alignment against a plain comparison of byte ranges, on made-up texts."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from spendlens.llm.alignment import align_documents, pair_counts, rate_links

TEXTS = {
    1: "Hello world, hello worlds!  Tabs\tand\r\nlines",
    2: None,
    3: "",
    4: "naïve 日本語 😀 ß<|endoftext|>x </s>",
    5: "the same words " * 3000,
    6: " ",
    7: "a character that stands for a space: ▁",
    8: "unspacedletters" * 2000,
}


def tokens(folder):
    """Per text the ids and bytes of both tokenizers, read from their own vocabularies."""
    byte_level = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    byte_level.encode_special_tokens = True
    letters = {c: b for b, c in enumerate(bytes_to_letters())}
    pieces = SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))

    def piece_bytes(i):
        piece = pieces.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if pieces.is_byte(i) else piece.replace("▁", " ").encode()

    def both(text):
        a = byte_level.encode(" " + text, add_special_tokens=False)
        b = pieces.encode(text)
        return [(i, bytes(letters[c] for c in t)) for i, t in zip(a.ids, a.tokens)], [(i, piece_bytes(i)) for i in b]

    return both


def bytes_to_letters():
    """The letter that byte-level vocabularies write for each byte: itself if printable, else from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


def brute_force(both, text):
    a, b = both(text) if text else ([], [])
    data = (" " + (text or "")).encode()
    if not text or b"".join(x for _, x in b) != data or b"".join(x for _, x in a) != data:
        return [], [], [], ""

    def ends(side):
        at, out = 0, {}
        for i, x in side:
            at += len(x)
            out[at] = i
        return out

    a_ends, b_ends = ends(a), ends(b)
    shared = sorted(set(a_ends) & set(b_ends))
    groups = [
        "|".join(",".join(str(i) for end, i in side.items() if low < end <= high) for side in (a_ends, b_ends))
        for low, high in zip([0, *shared], shared)
    ]
    return a, b, [(a_ends[e], b_ends[e]) for e in shared], hashlib.sha256(";".join(groups).encode()).hexdigest()


@pytest.fixture(scope="module")
def both():
    return tokens(os.environ["TOKENIZER_DIR"])


def test_groups_links_and_counts(spark, both):
    rows = [*TEXTS.items(), (1, TEXTS[1]), (None, "no id")]
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, pairs int")
    aligned = align_documents(docs.repartition(3)).cache()
    got = rate_links(aligned, pair_counts(aligned)).collect()
    want = [(i, brute_force(both, t)) for i, t in rows]
    counts = Counter(link for _, (_, _, links, _) in want for link in links)
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    expected = [
        (i or 0, len(a), len(b), len(links), len(links), sum(counts[x] == most[x[1]] for x in links),
         sum(counts[x] for x in links), digest)
        for i, (a, b, links, digest) in want
    ]
    columns = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    assert sorted((r.doc_id or 0, *(r[c] for c in columns)) for r in got) == sorted(expected)
    assert {r.doc_id for r in got if r.n_a == 0} == {2, 3, 7}


def test_no_documents(spark):
    aligned = align_documents(spark.createDataFrame([], "doc_id long, text string"))
    assert rate_links(aligned, pair_counts(aligned)).agg(F.count("*")).first()[0] == 0
