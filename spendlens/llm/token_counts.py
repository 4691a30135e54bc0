"""How many tokens each section of a document takes.

A document is encoded once, as a whole, since encoding its sections one by one would split
tokens differently. Each token's span of characters follows from the bytes of the tokens
before it, and is joined with the sections' spans. A token that crosses a boundary counts for
the section that holds its first character (``rule="first"``), or for each section in
proportion to the token's bytes in it (``rule="share"``).
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm.tokens import Encoder, encoder
from spendlens.session import table_path

RULES = ("first", "share")


def line_ends(text: str) -> np.ndarray:
    """Where each line break of ``text`` ends, in characters."""
    return np.array([match.end() for match in re.finditer("\n", text)], dtype=np.int64)


def count_spans(encode: Encoder, text: str, ends: np.ndarray, rule: str) -> np.ndarray:
    """Tokens of the sections of ``text`` that end at these characters, each from where the last ended."""
    data = np.frombuffer(text.encode(), dtype=np.uint8)
    characters = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
    section_ends = characters[np.minimum(ends, len(characters) - 1)]
    token_ends = np.cumsum(encode.token_bytes[encode.ids(text)])
    if rule == "share":
        upto = np.interp(section_ends, np.append(0, token_ends), np.arange(len(token_ends) + 1))
    else:
        token_starts = np.append(0, token_ends[:-1]) if len(token_ends) else token_ends
        upto = np.searchsorted(token_starts, section_ends, side="left").astype(float)
    return np.diff(upto, prepend=0.0)


def attribute_tokens(
    docs: DataFrame, ends: Column | None = None, rule: str = "first", tokenizer_dir: str | None = None
) -> DataFrame:
    """One row for each section of each document (``doc_id``, ``text``).

    ``ends``: an ascending array of the characters at which sections end; by default every line
    is a section. Returns doc_id, section (from 0), end_char, tokens, doc_tokens. A null text
    counts as empty and has one section without tokens. Text after the last end, or a null
    ``ends``, forms a last section, so that sections always add up to the document.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}, not {rule!r}")

    by_line = ends is None

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_dir)
        for batch in batches:
            rows = []
            for text, given in zip(batch.column(1), batch.column(2), strict=True):
                text = text.as_py() or ""
                stops = line_ends(text) if by_line else np.array(given.as_py() or [], dtype=np.int64)
                stops = np.minimum(stops, len(text))
                if not len(stops) or stops[-1] < len(text):
                    stops = np.append(stops, len(text))
                rows.append((stops, count_spans(encode, text, stops, rule)))
            sections = [len(stops) for stops, _ in rows]
            tokens = np.concatenate([t for _, t in rows]) if rows else np.zeros(0)
            yield pa.record_batch(
                [
                    batch.column(0).take(pa.array(np.repeat(np.arange(len(rows)), sections))),
                    pa.array(np.concatenate([np.arange(n) for n in sections]) if rows else [], pa.int64()),
                    pa.array(np.concatenate([stops for stops, _ in rows]) if rows else [], pa.int64()),
                    pa.array(tokens, pa.float64()),
                    pa.array(np.repeat([t.sum() for _, t in rows], sections).round(), pa.float64()).cast(pa.int64()),
                ],
                names=["doc_id", "section", "end_char", "tokens", "doc_tokens"],
            )

    given = F.lit(None) if by_line else ends
    rows = docs.select("doc_id", "text", given.cast("array<long>").alias("ends"))
    return rows.mapInArrow(count, "doc_id long, section long, end_char long, tokens double, doc_tokens long")


def tokens_by_line(spark: SparkSession, folder: str) -> DataFrame:
    """``attribute_tokens`` for each line of the whole ``documents`` table."""
    return attribute_tokens(spark.read.parquet(table_path(folder, "documents")))
