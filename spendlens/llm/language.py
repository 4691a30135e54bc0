"""Which languages a document is written in, and in what proportions.

Each language is a table of how often runs of three letters occur in it. A document is a
mixture: every word was written in one language, and expectation-maximisation finds the
proportions that make its words likeliest. Languages whose removal costs less likelihood than
a parameter is worth (the Bayesian information criterion) are dropped, so that a document in
one language isn't given traces of others.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm.expressions import in_share
from spendlens.session import table_path

# Letter runs are hashed into this many rows of the model.
GRAM_ROWS = 1 << 18
# Each language is learned from about this many documents, picked by a hash of the id.
MAX_TRAINING_DOCS = 5_000
# Values of ``lang`` that are learned at most. The model takes 1 MB for each.
MAX_LANGUAGES = 50
UNDETERMINED = "und"

_BLOCK_CHARACTERS = 1 << 19
_BATCH_ROWS = 1000
_ROUNDS = 5
_SMOOTHING = 0.1


@dataclass(frozen=True)
class LanguageModel:
    """log_rates[g, k]: logarithm of the share of letter run g in languages[k]."""

    languages: list[str]
    log_rates: np.ndarray


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(sys.maxunicode + 1)])


def _words(texts: list[str | None]) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """(first text, texts, hashed letter runs, index of each word's first run, text of each word), in blocks."""
    first = 0
    while first < len(texts):
        lowered, size = [], 0
        while first + len(lowered) < len(texts) and size < _BLOCK_CHARACTERS:
            lowered.append((texts[first + len(lowered)] or "").lower())
            size += len(lowered[-1]) + 1
        # a break follows every text, so no run reaches into the next one
        codes = np.frombuffer(("\n".join(lowered) + "\n").encode("utf-32-le"), dtype=np.uint32)
        is_letter = _letters()[codes]
        codes = np.where(is_letter, codes, 0).astype(np.uint32)
        before, after = np.roll(codes, 1), np.roll(codes, -1)
        before[0] = 0
        runs = before * np.uint32(0x9E3779B1) + codes * np.uint32(0x85EBCA77) + after * np.uint32(0xC2B2AE3D)
        runs = (runs ^ (runs >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
        runs = runs[is_letter] >> np.uint32(32 - GRAM_ROWS.bit_length() + 1)
        opens = before[is_letter] == 0
        text_ends = np.cumsum([len(t) + 1 for t in lowered])
        owner = np.searchsorted(text_ends, np.flatnonzero(is_letter)[opens], side="right")
        yield first, len(lowered), runs, np.flatnonzero(opens), owner
        first += len(lowered)


def train_languages(
    docs: DataFrame, max_docs: int = MAX_TRAINING_DOCS, max_languages: int = MAX_LANGUAGES
) -> LanguageModel:
    """Learn the values of ``lang`` from documents (``doc_id``, ``text``, ``lang``) that have one.

    Each language is learned from about ``max_docs`` documents, or all if it has fewer, so that a
    rare one is not lost in a large corpus. If there are more than ``max_languages``, the most
    frequent ones are learned.
    """
    labelled = docs.where("lang is not null").select("doc_id", "text", "lang")
    sizes = labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("size"))
    shares = sizes.orderBy(F.desc("size"), "lang").limit(max_languages).select("lang", (max_docs / F.col("size")).alias("share"))
    picked = labelled.join(F.broadcast(shares), "lang").where(in_share(F.col("doc_id"), F.col("share")))
    picked = picked.select("doc_id", "text", "lang")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages = batch.column(2).to_pylist()
            for language in sorted(set(languages)):
                texts = batch.column(1).filter(pa.array([x == language for x in languages])).to_pylist()
                seen = np.zeros(GRAM_ROWS, np.int64)
                for _, _, runs, _, _ in _words(texts):
                    seen += np.bincount(runs, minlength=GRAM_ROWS)
                rows = np.flatnonzero(seen)
                names = pa.array([language] * len(rows), pa.string())
                yield pa.record_batch([names, rows, seen[rows]], names=["lang", "run", "seen"])

    counts = (
        picked.mapInArrow(count, "lang string, run long, seen long")
        .groupBy("lang", "run")
        .agg(F.sum("seen").alias("seen"))
        .toPandas()
    )
    languages = sorted(counts["lang"].unique())
    table = np.full((GRAM_ROWS, len(languages)), _SMOOTHING)
    for k, language in enumerate(languages):
        of = counts[counts["lang"] == language]
        table[of["run"], k] += of["seen"]
    return LanguageModel(languages, np.log(table / table.sum(axis=0)).astype(np.float32))


def _fit_mixture(
    likelihood: np.ndarray, bounds: np.ndarray, active: np.ndarray, shares: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Each text's language shares, limited to ``active``, and the logarithm of its likelihood."""
    words = np.diff(bounds)
    shares = np.where(active, np.maximum(shares, 1e-3), 0)
    shares /= shares.sum(axis=1, keepdims=True)
    for _ in range(_ROUNDS):
        joint = likelihood * np.repeat(shares.astype(np.float32), words, axis=0)
        total = joint.sum(axis=1, keepdims=True) + 1e-30
        shares = np.add.reduceat(joint / total, bounds[:-1]) / words[:, None]
    return shares, np.add.reduceat(np.log(total[:, 0]), bounds[:-1])


def infer_shares(model: LanguageModel, texts: list[str | None]) -> np.ndarray:
    """The share of each language in each text; all zero where a text has no letters."""
    result = np.zeros((len(texts), len(model.languages)), np.float32)
    if not model.languages:
        return result
    for first, _, runs, opens, owner in _words(texts):
        if not len(opens):
            continue
        scores = np.stack([np.add.reduceat(rates[runs], opens) for rates in model.log_rates.T], axis=1)
        likelihood = np.exp(scores - scores.max(axis=1, keepdims=True))
        rows, begins = np.unique(owner, return_index=True)
        bounds = np.append(begins, len(owner))
        active = np.ones((len(rows), len(model.languages)), bool)
        each = likelihood / likelihood.sum(axis=1, keepdims=True)
        begin = np.add.reduceat(each, begins) / np.diff(bounds)[:, None]
        shares, fit = _fit_mixture(likelihood, bounds, active, begin)
        open_rows = np.arange(len(rows))
        for _ in range(len(model.languages) - 1):
            # try each text without its smallest language; texts that need it are done
            words = np.diff(bounds)
            fewer = active[open_rows].copy()
            smallest = np.argmin(np.where(fewer, shares[open_rows], np.inf), axis=1)
            fewer[np.arange(len(open_rows)), smallest] = False
            new_shares, new_fit = _fit_mixture(likelihood, bounds, fewer, shares[open_rows])
            drop = fit[open_rows] - new_fit <= 0.5 * np.log(words + 1)
            changed = open_rows[drop]
            active[changed], shares[changed], fit[changed] = fewer[drop], new_shares[drop], new_fit[drop]
            if not drop.any():
                break
            likelihood = likelihood[np.repeat(drop, words)]
            bounds = np.append(0, np.cumsum(words[drop]))
            open_rows = changed
        result[first + rows] = shares
    return result


def language_of(text: Column, model: LanguageModel) -> Column:
    """A struct for each text: lang_pred, score (its share of the words), languages (all it has).

    A null text, or one without letters, is ``und`` with score 0 and no languages.
    """
    session = SparkSession.getActiveSession()
    shared = session.sparkContext.broadcast(model)

    @F.arrow_udf("lang_pred string, score double, languages array<string>")
    def infer(texts: pa.Array) -> pa.Array:
        model = shared.value
        names = np.array([*model.languages, UNDETERMINED], dtype=object)
        parts = [texts.slice(i, _BATCH_ROWS).to_pylist() for i in range(0, len(texts), _BATCH_ROWS)]
        shares = np.concatenate([infer_shares(model, part) for part in [*parts, []]])
        shares = np.append(shares, shares.sum(axis=1, keepdims=True) == 0, axis=1)
        best = shares.argmax(axis=1)
        has = shares[:, :-1] > 0
        return pa.StructArray.from_arrays(
            [
                pa.array(names[best], pa.string()),
                pa.array(np.where(has.any(axis=1), shares.max(axis=1), 0.0).clip(0, 1), pa.float64()),
                pa.ListArray.from_arrays(
                    pa.array(np.append(0, has.sum(axis=1).cumsum()), pa.int32()),
                    pa.array(names[np.nonzero(has)[1]], pa.string()),
                ),
            ],
            names=["lang_pred", "score", "languages"],
        )

    # else a filter on the result is pushed below it, and every text is worked on twice
    return infer.asNondeterministic()(text)


def is_held_out(doc_id: Column) -> Column:
    """A third of the documents, by id, that no language is learned from."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % 3 == 1


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from two thirds of those that state one."""
    docs = spark.read.parquet(table_path(folder, "documents")).select("doc_id", "text", "lang")
    model = train_languages(docs.where(~is_held_out(F.col("doc_id"))))
    found = language_of(F.col("text"), model)
    return docs.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", "found.*"
    )
