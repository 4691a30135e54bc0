"""Where the tokens of two tokenizers meet, and which tokens stand for each other.

Both tokenizers encode the same bytes, so a token is a range of bytes. ``merge_asof`` finds for
the start of each token the other side's token that covers it; the pairs of both directions
are all pairs that overlap. Where two tokens end together, one can pass from one tokenization to
the other: these ends cut a text into groups, and their tokens are linked.

Linked tokens end together, so the bytes of one end with all bytes of the other. The different
linked pairs are thus bounded by the vocabularies and never grow with the corpus, so that their
counts can be sent to every task.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from spendlens.llm.tokens import encoder
from spendlens.session import scratch_path, table_path

PIECE_FILE = "piece_bpe_32k.model"
# Texts are aligned together until they have so many characters.
BLOCK_CHARS = 1_000_000
# A pair of ids as one number: the first id times this, plus the second.
PAIR = 1 << 32

ALIGNED_SCHEMA = (
    "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
    "pairs array<long>, times array<int>"
)


class PieceEncoder:
    """Token ids of a sentencepiece model, and the bytes that each of them stands for."""

    def __init__(self, path: str) -> None:
        self._model = SentencePieceProcessor(model_file=path)
        self.tokens = {i: self._bytes(i) for i in range(self._model.get_piece_size())}
        self.token_bytes = np.array([len(token) for token in self.tokens.values()])

    def _bytes(self, i: int) -> bytes:
        piece = self._model.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self._model.is_byte(i) else piece.replace("▁", " ").encode()

    def ids(self, text: str) -> np.ndarray:
        return np.array(self._model.encode(text), dtype="<u4")


@lru_cache(maxsize=2)
def piece_encoder(tokenizer_dir: str | None = None) -> PieceEncoder:
    """The worker's encoder, read once from ``tokenizer_dir`` (default: TOKENIZER_DIR)."""
    return PieceEncoder(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], PIECE_FILE))


def overlaps(a_start: np.ndarray, b_start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places in A and in B of all pairs of tokens that share bytes.

    Starts ascend and no token is empty. Documents follow each other without a gap, each covered
    by both sides, so that a start also names its document.
    """
    a = pd.DataFrame({"start": a_start, "a": np.arange(len(a_start))})
    b = pd.DataFrame({"start": b_start, "b": np.arange(len(b_start))})
    by_a, by_b = pd.merge_asof(a, b, on="start"), pd.merge_asof(b, a, on="start")
    by_b = by_b[a_start[by_b["a"]] != b_start]  # equal starts are in ``by_a`` too
    return np.concatenate([by_a["a"], by_b["a"]]), np.concatenate([by_a["b"], by_b["b"]])


def _ids_text(ids: int) -> np.ndarray:
    """The text of each id followed by a comma, then of each by a bar, then of each by a semicolon."""
    return np.array([f"{i}{mark}" for mark in ",|;" for i in range(ids)], dtype=object)


class _Side:
    """The tokens of one tokenizer in a block of documents that follow each other."""

    def __init__(self, tokens: list[np.ndarray], token_bytes: np.ndarray) -> None:
        self.ids = np.concatenate(tokens).astype(np.int64)
        self.end = np.cumsum(token_bytes[self.ids])
        self.start = np.append(0, self.end[:-1])
        self.cuts = np.append(0, np.cumsum([len(t) for t in tokens]))


def _align(a: _Side, b: _Side, text_of: np.ndarray) -> list[tuple]:
    """Per document: n_groups, n_links, digest of its groups, linked pairs and how often each."""
    a_row, b_row = overlaps(a.start, b.start)
    meet = a.end[a_row] == b.end[b_row]
    a_last, b_last = np.sort(a_row[meet]), np.sort(b_row[meet])
    codes = a.ids[a_last] * PAIR + b.ids[b_last]
    # each group's tokens of A, then those of B
    a_sizes, b_sizes = np.diff(a_last, prepend=-1), np.diff(b_last, prepend=-1)
    a_place = np.arange(len(a.ids)) + np.repeat(b_last + 1 - b_sizes, a_sizes)
    b_place = np.arange(len(b.ids)) + np.repeat(a_last + 1, b_sizes)
    ids = len(text_of) // 3
    written = np.empty(len(a.ids) + len(b.ids), dtype=np.int64)
    written[a_place], written[b_place] = a.ids, b.ids
    written[a_place[a_last]] += ids
    written[b_place[b_last]] += 2 * ids
    written = text_of[written]
    links = np.searchsorted(a_last, a.cuts)
    out = []
    for i in range(len(a.cuts) - 1):
        text = "".join(written[a.cuts[i] + b.cuts[i] : a.cuts[i + 1] + b.cuts[i + 1]].tolist())[:-1]
        pair, times = np.unique(codes[links[i] : links[i + 1]], return_counts=True)
        n = int(links[i + 1] - links[i])
        out.append((n, n, hashlib.sha256(text.encode()).hexdigest(), pair, times))
    return out


def align_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """One row for each document (``doc_id``, ``text``): its tokens, groups and linked pairs.

    A is the byte-level tokenizer, applied to a space and the text; B is the piece tokenizer,
    which adds that space itself. n_a and n_b count tokens. ``pairs`` holds the different linked
    pairs of ids, A's times ``PAIR`` plus B's, and ``times`` how often each is linked. A null or
    empty text has no tokens, nor has one that a tokenizer changes: zeros, empty arrays and ''.
    Control strings inside texts are ordinary text. Repeated rows are aligned each.
    """

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        byte_level, pieces = encoder(tokenizer_dir), piece_encoder(tokenizer_dir)
        text_of = _ids_text(max(len(byte_level.token_bytes), len(pieces.token_bytes)))

        def block(doc_ids: list, texts: list[str | None]) -> pa.RecordBatch:
            kept, a_tokens, b_tokens = [], [], []
            for i, text in enumerate(texts):
                if not text:
                    continue
                data = b" " + text.encode()
                a, b = byte_level.ids(" " + text, control=False), pieces.ids(text)
                # byte-level tokens always spell the text, pieces may not
                if b"".join(map(pieces.tokens.get, b.tolist())) == data:
                    kept.append(i)
                    a_tokens.append(a)
                    b_tokens.append(b)
            rows = [(0, 0, 0, 0, "", [], [])] * len(texts)
            if kept:
                sides = _Side(a_tokens, byte_level.token_bytes), _Side(b_tokens, pieces.token_bytes)
                aligned = _align(*sides, text_of)
                for i, a, b, row in zip(kept, a_tokens, b_tokens, aligned, strict=True):
                    rows[i] = (len(a), len(b), *row)
            n_a, n_b, n_groups, n_links, digest, pair, times = zip(*rows, strict=True)
            counts = [pa.array(x, pa.int64()) for x in (doc_ids, n_a, n_b, n_groups, n_links)]
            lists = [pa.array(pair, pa.list_(pa.int64())), pa.array(times, pa.list_(pa.int32()))]
            names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "times"]
            return pa.record_batch([*counts, pa.array(digest, pa.string()), *lists], names=names)

        doc_ids, texts, held = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1), strict=True):
                doc_ids.append(doc_id.as_py())
                texts.append(text.as_py())
                held += len(texts[-1] or "")
                if held >= BLOCK_CHARS:
                    yield block(doc_ids, texts)
                    doc_ids, texts, held = [], [], 0
        if texts:
            yield block(doc_ids, texts)

    return docs.select("doc_id", "text").mapInArrow(align, ALIGNED_SCHEMA)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """Each linked ``pair`` of the corpus: how many links hold it, and whether it is its B id's ``best``."""
    each = aligned.select(F.explode(F.arrays_zip("pairs", "times")).alias("x"))
    counts = each.groupBy(F.col("x.pairs").alias("pair")).agg(F.sum("x.times").alias("links"))
    highest = counts.groupBy((F.col("pair") % PAIR).alias("b")).agg(F.max("links").alias("most"))
    joined = counts.join(highest, F.col("pair") % PAIR == F.col("b"))
    return joined.select("pair", "links", (F.col("links") == F.col("most")).alias("best"))


def rate_links(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """``aligned`` with ``n_best`` and ``count_sum``, without its arrays.

    n_best: links whose pair is the most frequent one of its B id, ties included. count_sum: the
    corpus-wide counts of the pairs, added over all links of the document.
    """
    # bounded by the vocabularies, see above: a few hundred thousand pairs for any corpus
    table = counts.orderBy("pair").toPandas()
    shared = aligned.sparkSession.sparkContext.broadcast(
        (table["pair"].to_numpy(np.int64), table["links"].to_numpy(np.int64), table["best"].to_numpy(bool))
    )

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, links, best = shared.value
        for batch in batches:
            pairs, times = batch.column("pairs"), batch.column("times").flatten().to_numpy()
            place = np.searchsorted(pair, pairs.flatten().to_numpy())
            ends = np.cumsum(pairs.value_lengths().to_numpy())
            sums = []
            for each in (times * best[place], times * links[place]):
                upto = np.append(0, np.cumsum(each, dtype=np.int64))
                sums.append(pa.array(np.diff(upto[ends], prepend=0)))
            kept = [name for name in batch.schema.names if name not in ("pairs", "times")]
            columns = [batch.column(name) for name in kept]
            yield pa.record_batch([*columns, *sums], names=[*kept, "n_best", "count_sum"])

    kept = aligned.drop("pairs", "times").schema
    return aligned.mapInArrow(rate, kept.add("n_best", "long").add("count_sum", "long"))


def aligned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How the two tokenizations of each document of the whole ``documents`` table agree.

    The alignment is written to the shared scratch folder, so texts are tokenized once.
    """
    path = scratch_path(spark, "aligned-tokens")
    docs = spark.read.parquet(table_path(folder, "documents"))
    align_documents(docs).write.option("compression", "zstd").parquet(path)
    aligned = spark.read.parquet(path)
    rated = rate_links(aligned, pair_counts(aligned))
    return rated.select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )
