"""Toxicity categories predicted one after another by a chain of linear models.

Each category has a logistic regression on the words of a text and on the probabilities that
the chain gave the categories before it. While training, those probabilities come from models
that have not seen the document (out-of-fold), as they will when the chain is applied.

A chain is fitted on a bounded sample; few words keep a weight, so that it is applied to a
corpus as a short SQL expression.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm.expressions import in_share, let
from spendlens.session import table_path

# The chain is trained on about this many labelled documents, picked by a hash of the id.
MAX_TRAINING_DOCS = 6_000
# Words must occur in so many training documents to count.
MIN_WORD_DOCS = 3
# Letters that the stems of a word keep. Stems and whole words are all features.
STEMS = (4, 6)
# Letters of scripts without spaces between words: Thai, Lao, Burmese, Khmer, Kana and Han. Each two
# of them in a row are a feature.
UNSPACED = r"\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}"
FOLDS = 3
# Above this probability of the last category a document counts as toxic.
TOXIC = 0.5

_STEPS = 80
_RIDGE = 0.002


@dataclass(frozen=True)
class LinearModel:
    """Log-odds: intercept, plus the weight of each word present, plus earlier probabilities times theirs."""

    intercept: float
    earlier: tuple[float, ...]
    words: dict[str, float]


@dataclass(frozen=True)
class ToxicityChain:
    """One model for each category, in order."""

    categories: tuple[str, ...]
    models: tuple[LinearModel, ...]


@dataclass(frozen=True)
class _Words:
    """Which words each text has: ``word`` holds word numbers, ``row`` their texts."""

    word: np.ndarray
    row: np.ndarray
    names: np.ndarray

    def of(self, rows: np.ndarray) -> _Words:
        """The texts where ``rows`` is true, renumbered."""
        kept = rows[self.row]
        return _Words(self.word[kept], (np.cumsum(rows) - 1)[self.row[kept]], self.names)


def _descend(
    words: _Words, dense: np.ndarray, labels: np.ndarray, allowed: np.ndarray, lasso: float
) -> tuple[np.ndarray, np.ndarray]:
    """Weights of words and of ``dense`` columns, by accelerated proximal gradient steps.

    Words are scaled to unit variance, so that rare ones converge as fast as common ones.
    """
    n = len(labels)
    kept = allowed[words.word]
    words = _Words(words.word[kept], words.row[kept], words.names)
    share = np.bincount(words.word, minlength=len(words.names)) / n
    scale = np.where(allowed, 1 / np.sqrt(share * (1 - share) + 1 / n), 0)
    spread = np.sqrt((dense**2).mean(axis=0)) + 1e-9

    def apply(w: np.ndarray, d: np.ndarray) -> np.ndarray:
        return np.bincount(words.row, (w * scale)[words.word], n) + dense @ (d / spread)

    def gradient(r: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return np.bincount(words.word, r[words.row], len(scale)) * scale / n, dense.T @ r / spread / n

    w, d = np.ones(len(scale)), np.ones(dense.shape[1])
    for _ in range(15):  # the largest curvature bounds the step
        w, d = gradient(apply(w, d))
        curvature = np.sqrt(w @ w + d @ d) + 1e-12
        w, d = w / curvature, d / curvature
    step = 3.5 / (curvature + _RIDGE)
    w, d = np.zeros(len(scale)), np.zeros(dense.shape[1])
    ahead_w, ahead_d, pace = w, d, 1.0
    for _ in range(_STEPS):
        error = 1 / (1 + np.exp(-np.clip(apply(ahead_w, ahead_d), -30, 30))) - labels
        grad_w, grad_d = gradient(error)
        new_w = ahead_w - step * (grad_w + _RIDGE * ahead_w)
        new_w = np.sign(new_w) * np.maximum(np.abs(new_w) - step * lasso, 0)
        new_d = ahead_d - step * (grad_d + _RIDGE * ahead_d)
        faster = (1 + np.sqrt(1 + 4 * pace * pace)) / 2
        ahead_w = new_w + (pace - 1) / faster * (new_w - w)
        ahead_d = new_d + (pace - 1) / faster * (new_d - d)
        w, d, pace = new_w, new_d, faster
    return w * scale, d / spread


def _fit(words: _Words, earlier: np.ndarray, labels: np.ndarray) -> LinearModel:
    """Pick words with a lasso, then weigh only those anew, without its shrinkage."""
    known = ~np.isnan(labels)
    words, earlier, labels = words.of(known), earlier[known], labels[known]
    if not len(labels):
        return LinearModel(0.0, (0.0,) * earlier.shape[1], {})
    dense = np.column_stack([np.ones(len(labels)), earlier])
    enough = np.bincount(words.word, minlength=len(words.names)) >= MIN_WORD_DOCS
    noise = labels.std() * np.sqrt(2.5 * np.log(enough.sum() + 2) / len(labels))
    picked, _ = _descend(words, dense, labels, enough, noise)
    weights, others = _descend(words, dense, labels, picked != 0, 0.0)
    kept = np.flatnonzero(weights)
    return LinearModel(
        float(others[0]), tuple(others[1:].tolist()), dict(zip(words.names[kept].tolist(), weights[kept].tolist(), strict=True))
    )


def _predict(model: LinearModel, words: _Words, earlier: np.ndarray) -> np.ndarray:
    weights = np.array([model.words.get(name, 0.0) for name in words.names])
    odds = np.bincount(words.row, weights[words.word], len(earlier)) + earlier @ np.array(model.earlier) + model.intercept
    return 1 / (1 + np.exp(-odds))


def _distinct_words(text: Column) -> Column:
    """The words of a text, and their stems so that inflected forms have something in common."""
    lowered = F.lower(F.coalesce(text, F.lit("")))
    pairs = F.regexp_extract_all(lowered, F.lit(f"(?=([{UNSPACED}]{{2}}))"), F.lit(1))
    unspaced = F.when(lowered.rlike(f"[{UNSPACED}]"), pairs).otherwise(F.array().cast("array<string>"))

    def features(words: Column) -> Column:
        stems = [F.transform(words, lambda w, n=n: F.left(w, F.lit(n))) for n in STEMS]
        return F.array_remove(F.array_distinct(F.concat(words, *stems, unspaced)), "")

    return let(F.array_distinct(F.split(lowered, r"[^\p{L}\p{N}']+")), features)


def train_chain(labelled: DataFrame, categories: Sequence[str], max_docs: int = MAX_TRAINING_DOCS) -> ToxicityChain:
    """Learn ``categories`` (0/1 columns, in chain order) from ``labelled`` (``doc_id``, ``text``).

    A null label leaves the document out of that category's training. A category without any
    label gets the probability one half.
    """
    share = max_docs / max(1, labelled.count())
    sample = (
        labelled.where(in_share(F.col("doc_id"), share))
        .select(_distinct_words(F.col("text")).alias("_words"), *[F.col(c).cast("double") for c in categories])
        .toArrow()
        .combine_chunks()
    )
    lists = sample["_words"].combine_chunks()
    lists = pa.concat_arrays(lists.chunks) if isinstance(lists, pa.ChunkedArray) else lists
    coded = lists.flatten().dictionary_encode()
    row = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy(zero_copy_only=False))
    words = _Words(coded.indices.to_numpy(), row, np.array(coded.dictionary.to_pylist(), dtype=object))
    fold = np.random.default_rng(7).permutation(len(lists)) % FOLDS  # rows may come ordered by label
    earlier = np.zeros((len(lists), 0))
    models = []
    for category in categories:
        labels = sample[category].to_numpy().astype(float)
        models.append(_fit(words, earlier, labels))
        unseen = np.zeros(len(lists))
        for k in range(FOLDS if category != categories[-1] else 0):
            inside = fold == k
            model = _fit(words.of(~inside), earlier[~inside], labels[~inside])
            unseen[inside] = _predict(model, words.of(inside), earlier[inside])
        earlier = np.column_stack([earlier, unseen])
    return ToxicityChain(tuple(categories), tuple(models))


def toxicity_of(text: Column, chain: ToxicityChain) -> Column:
    """A struct with the probability of each category, 0 for a text without letters and digits.

    Texts are read whole, and how often a word occurs doesn't matter.
    """
    has_words = F.coalesce(text.rlike(r"[\p{L}\p{N}]"), F.lit(False))
    used = sorted({word for model in chain.models for word in model.words})
    present = F.array_intersect(_distinct_words(text), F.lit(used) if used else F.array().cast("array<string>"))
    state = F.struct(present.alias("words"), F.array().cast("array<double>").alias("done"))
    for model in chain.models:
        state = let(state, _next_category(model))
    fields = [(i, category) for i, category in enumerate(chain.categories)]
    probability = lambda s, i: F.when(has_words, s["done"][i]).otherwise(0.0)
    return let(state, lambda s: F.struct(*[probability(s, i).alias(category) for i, category in fields]))


def _next_category(model: LinearModel) -> Callable[[Column], Column]:
    """Append the probability that ``model`` gives to the state (words, done)."""

    def weight(word: Column) -> Column:
        weights = F.map_from_arrays(F.lit(list(model.words)), F.lit(list(model.words.values())))
        return F.coalesce(F.try_element_at(weights, word), F.lit(0.0))

    def extend(state: Column) -> Column:
        odds = F.lit(model.intercept)
        if model.words:
            odds = odds + F.aggregate(state["words"], F.lit(0.0), lambda total, word: total + weight(word))
        for i, factor in enumerate(model.earlier):
            odds = odds + state["done"][i] * factor
        return F.struct(state["words"], F.concat(state["done"], F.array(1 / (1 + F.exp(-odds)))).alias("done"))

    return extend


def corpus_chain(docs: DataFrame, labels: DataFrame) -> ToxicityChain:
    """The chain low_quality, toxic, learned from ``labels`` (``doc_id``, ``quality``, ``toxic``)."""
    marks = labels.select("doc_id", (1 - F.col("quality")).alias("low_quality"), "toxic")
    return train_chain(docs.select("doc_id", "text").join(marks, "doc_id"), ("low_quality", "toxic"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Category probabilities of every document, and whether it counts as toxic."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    chain = corpus_chain(docs, spark.read.parquet(table_path(folder, "labels")))
    scored = docs.select("doc_id", toxicity_of(F.col("text"), chain).alias("toxicity"))
    return scored.select("doc_id", "toxicity.*", (F.col("toxicity.toxic") > TOXIC).alias("is_toxic"))
