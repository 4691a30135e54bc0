"""From raw documents to packed training sequences.

Each stage takes what the one before it kept, reads it from Parquet and returns the columns of
``documents``; the last returns the pieces of the sequences. Between stages everything is written,
so a lost executor or a restart costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm.decontaminate import find_passages
from spendlens.llm.expressions import WIDTH
from spendlens.llm.language import UNDETERMINED, language_of, train_languages
from spendlens.llm.packing import pack_documents
from spendlens.llm.similar_sets import link_similar
from spendlens.llm.toxicity import TOXIC, corpus_chain, toxicity_of
from spendlens.operators.joins import broadcast_if_small
from spendlens.session import checkpoint_dir, scratch_path, table_path


def without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` but for those whose doc_id is in ``ids``; rows without a doc_id stay."""
    checkpoint_dir(docs.sparkSession)
    return docs.join(broadcast_if_small(ids.select("doc_id").distinct().checkpoint()), "doc_id", "left_anti")


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the classifier chain finds toxic; null and empty texts stay.

    If no document has a toxic label, every text gets the probability ``TOXIC`` and all stay.
    """
    chain = corpus_chain(docs, spark.read.parquet(table_path(folder, "labels")))
    return docs.where(toxicity_of(F.col("text"), chain)["toxic"] <= TOXIC)


def keep_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents in no language at all (null, or without letters); set ``lang`` to that of the text.

    A stated language gives way to the one that the text is mostly in, unless it is too rare to have
    been learned. If no document states its language, there is none to learn and ``lang`` stays null.
    """
    model = train_languages(docs)
    found = language_of(F.col("text"), model)["lang_pred"]
    named = docs.where(F.col("text").rlike(r"\p{L}")).withColumn("_language", found)
    learned = F.col("lang").isNull() | F.col("lang").isin(model.languages)
    known = F.when(learned & (F.col("_language") != UNDETERMINED), F.col("_language"))
    return named.withColumn("lang", F.coalesce(known, "lang")).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest doc_id of those that near copies connect.

    Rows that repeat a doc_id are one document.
    """
    return without(docs, link_similar(docs, count_links=False).where("doc_id != component_id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark; an item too short for a shingle is no leak."""
    found = find_passages(docs, spark.read.parquet(table_path(folder, "benchmark")))
    return without(docs, found.where(F.col("n_words") >= WIDTH))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences of equal cost, each in one language."""
    return pack_documents(docs, apart_by="lang")


STAGES = [
    ("toxicity", drop_toxic),
    ("language", keep_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; the result is read from the last one's files."""
    written = scratch_path(spark, "corpus")
    docs = spark.read.parquet(table_path(folder, "documents"))
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{written}/{name}")
        docs = spark.read.parquet(f"{written}/{name}")
    return docs
