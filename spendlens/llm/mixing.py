"""Mix the sources of a corpus to target weights by repeating whole documents.

The words of each source are added up first. A source's target divided by its size is its
repetition rate: each of its documents is taken as often as the rate's whole part says, and once
more with a probability equal to the rest. That draw comes from a hash of the document, so a
rerun takes the same documents however the rows are dealt out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.operators.joins import attach_rows
from spendlens.operators.ordering import with_positions
from spendlens.session import checkpoint_dir, table_path

# Weights given to the sources in turn, in the order of their names.
TURN_WEIGHTS = (5, 2, 1)
# How much of the corpus the mix holds, and how often a source may be repeated at most.
SHARE = 1.5
MOST_REPEATS = 2.0

_WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """How many words a text has, split at ASCII white space; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(_WORD)), F.lit(0)).cast("long")


def in_turn(sources: DataFrame, weights: Sequence[float] = TURN_WEIGHTS) -> DataFrame:
    """``sources`` with a ``weight``: those given, repeated in the order of ``source``, null last."""
    placed = with_positions(sources, [F.col("source").isNull(), F.col("source")], "_place")
    turn = F.pmod(F.col("_place") - 1, F.lit(len(weights))).cast("int")
    return placed.withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), turn)).drop("_place")


def target_sizes(sources: DataFrame, total: float, most_repeats: float = MOST_REPEATS) -> DataFrame:
    """``sources`` (``source_size``, ``weight``) with a ``target``, together ``total`` where possible.

    Targets are in proportion to the weights, but at most ``most_repeats`` times a source's size.
    What a source can't take is shared among the others by weight, again and again until no
    target is above its limit. Each pass is one aggregation that returns a single row.
    """
    checkpoint_dir(sources.sparkSession)
    sources = sources.checkpoint()
    limit = F.col("source_size") * F.lit(float(most_repeats))
    level, full = 0.0, -1
    while True:
        at_limit = F.col("weight") * F.lit(level) >= limit
        sums = sources.agg(
            F.count_if(at_limit).alias("full"),
            F.sum(F.when(at_limit, limit).otherwise(0.0)).alias("taken"),
            F.sum(F.when(at_limit, 0.0).otherwise(F.col("weight"))).alias("weight"),
        ).first()
        if sums.full == full or not sums.weight:
            break
        full, level = sums.full, (total - sums.taken) / sums.weight
    return sources.withColumn("target", F.least(F.col("weight") * F.lit(level), limit))


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = TURN_WEIGHTS,
    share: float = SHARE,
    most_repeats: float = MOST_REPEATS,
    seed: int = 0,
) -> DataFrame:
    """``docs`` (``doc_id``, ``text``, ``source``) with ``copies``, how often the mix takes each.

    Also adds size (the document's words), source_size and target (its source's words, and how
    many of them the mix should take). A null source is a source, a null or empty text has size 0
    and is drawn like any other. Rows that agree in doc_id and text are drawn alike. Other columns
    stay, except ones of these names, which are replaced. ``repeat_documents`` gives the mix itself.
    """
    checkpoint_dir(docs.sparkSession)
    docs = docs.drop("size", "source_size", "target", "copies", "_source")
    # a name that is never null, since null keys don't join
    named = docs.withColumns(
        {"size": word_count(F.col("text")), "_source": F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))}
    )
    sizes = named.groupBy("_source").agg(F.first("source").alias("source"), F.sum("size").alias("source_size"))
    sizes = sizes.checkpoint()
    total = sizes.agg(F.sum("source_size")).first()[0] or 0
    targets = target_sizes(in_turn(sizes, weights), share * total, most_repeats)
    targets = targets.select("_source", "source_size", "target").checkpoint()
    mixed = attach_rows(named, targets, "_source", on_missing="keep")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 11) / F.lit(float(1 << 53))
    copies = F.floor(rate) + F.when(draw < rate - F.floor(rate), 1).otherwise(0)
    return mixed.withColumn("copies", copies).select(*docs.columns, "size", "source_size", "target", "copies")


def repeat_documents(mixed: DataFrame) -> DataFrame:
    """The mix: each row as often as its ``copies`` says, numbered from 1 in ``copy``."""
    numbers = F.when(F.col("copies") > 0, F.sequence(F.lit(1), F.col("copies").cast("int")))
    return mixed.withColumn("copy", F.explode(numbers)).drop("copies")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document of the whole ``documents`` table the mix takes."""
    mixed = mix_sources(spark.read.parquet(table_path(folder, "documents")).select("doc_id", "text", "source"))
    taken = (F.col("size") * F.col("copies")).alias("taken")
    return mixed.select("doc_id", "size", "source_size", "target", taken, "source", "copies")
