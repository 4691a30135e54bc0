"""Pack tokenised documents into training sequences of equal cost.

A piece of n tokens costs ``LINEAR * n + QUADRATIC * n * n``: the dense layers grow with the
tokens, attention with their square. Documents are taken in descending length, each going to
the cheapest sequence that still has room for it. One that fits nowhere is cut over the
cheapest sequences with room, so a block of documents leaves less than one sequence of padding.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from spendlens.llm.tokens import encoder
from spendlens.session import table_path

LINEAR = 1.0
QUADRATIC = 1.0 / 2048
# Documents are packed together until they hold so many sequences' worth of tokens.
BLOCK_SEQUENCES = 512

PIECE_SCHEMA = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, cost double"
)


def plan_sequences(lengths: np.ndarray, capacity: int) -> list[tuple[int, int, int, int]]:
    """(document, start, length, sequence) of each piece of documents with these lengths.

    Whole sequences are cut off long documents first; what is left is balanced by cost.
    """
    pieces = []
    sequence = 0
    rest = lengths % capacity
    for doc in np.flatnonzero(lengths >= capacity):
        for start in range(0, int(lengths[doc] - rest[doc]), capacity):
            pieces.append((int(doc), start, capacity, sequence))
            sequence += 1
    open_sequences = -(-int(rest.sum()) // capacity)
    room = np.full(open_sequences, capacity)
    cost = np.zeros(open_sequences)
    for doc in np.argsort(-rest, kind="stable"):
        left = int(rest[doc])
        start = int(lengths[doc]) - left
        while left:
            fits = room >= left
            target = int(np.argmin(np.where(fits if fits.any() else room > 0, cost, np.inf)))
            n = min(left, int(room[target]))
            pieces.append((int(doc), start, n, sequence + target))
            room[target] -= n
            cost[target] += LINEAR * n + QUADRATIC * n * n
            start, left = start + n, left - n
    return pieces


def pack_documents(
    docs: DataFrame,
    sequence_tokens: int = 2048,
    end_id: int = 1,
    tokenizer_dir: str | None = None,
    apart_by: str | None = None,
) -> DataFrame:
    """One row for each piece of each document (``doc_id``, ``text``), with its place.

    Every document's ids end with ``end_id``; a null or empty text is that id alone. Each id
    lies in exactly one piece. ``start`` counts the document's ids before the piece, ``offset``
    the ids before it in its sequence. Rows with a null or repeated doc_id are packed like any
    other; their pieces can then not be told apart by doc_id. Documents are packed in the task
    that reads them, so nothing is shuffled and memory is bounded by one block.

    Documents that differ in the text column ``apart_by`` share no sequence; the pieces have it too.
    """
    block_tokens = BLOCK_SEQUENCES * sequence_tokens
    groups = [apart_by] if apart_by else []

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[str | None], list[int | None], list[np.ndarray]]]:
        encode = encoder(tokenizer_dir).ids
        ids: list[np.ndarray] = []
        doc_ids: list[int | None] = []
        held, group = 0, []
        for batch in batches:
            for doc_id, text, *values in zip(*batch.columns, strict=True):
                values = [value.as_py() for value in values]
                if ids and (held >= block_tokens or values != group):
                    yield group, doc_ids, ids
                    ids, doc_ids, held = [], [], 0
                group = values
                ids.append(np.append(encode(text.as_py() or ""), np.array([end_id], "<u4")))
                doc_ids.append(doc_id.as_py())
                held += len(ids[-1])
        if ids:
            yield group, doc_ids, ids

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_sequence = TaskContext.get().partitionId() << 33
        for group, doc_ids, ids in blocks(batches):
            packed, used = _place(doc_ids, ids, sequence_tokens, next_sequence)
            for name, value in zip(groups, group, strict=True):
                packed = packed.append_column(name, pa.array([value] * packed.num_rows, pa.string()))
            yield packed
            next_sequence += used

    rows = docs.select("doc_id", "text", *groups)
    if groups:
        rows = rows.sortWithinPartitions(*groups)
    return rows.mapInArrow(pack, ", ".join([PIECE_SCHEMA, *[f"`{name}` string" for name in groups]]))


def _place(
    doc_ids: list[int | None], ids: list[np.ndarray], capacity: int, first_sequence: int
) -> tuple[pa.RecordBatch, int]:
    """The rows of one block, and how many sequences it fills."""
    lengths = np.array([len(x) for x in ids])
    pieces = plan_sequences(lengths, capacity)
    doc, start, length, sequence = np.array(pieces).T
    order = np.argsort(sequence, kind="stable")
    before = np.cumsum(length[order]) - length[order]
    opens = np.append(True, np.diff(sequence[order]) != 0)
    offset = np.empty_like(length)
    offset[order] = before - np.repeat(before[opens], np.diff(np.flatnonzero(opens), append=len(order)))
    crc = [zlib.crc32(ids[d][s : s + n].tobytes()) for d, s, n, _ in pieces]
    columns = [
        pa.array([doc_ids[d] for d in doc], pa.int64()),
        pa.array(start),
        pa.array(length),
        pa.array(crc, pa.int64()),
        pa.array(lengths[doc]),
        pa.array(sequence + first_sequence),
        pa.array(offset),
        pa.array(LINEAR * length + QUADRATIC * length * length),
    ]
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "cost"]
    return pa.record_batch(columns, names=names), int(sequence.max()) + 1


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """``pack_documents`` over the whole ``documents`` table."""
    return pack_documents(spark.read.parquet(table_path(folder, "documents")))
