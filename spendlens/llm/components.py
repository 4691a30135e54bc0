"""Connected components of a large graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) of every node in ``edges`` (a, b); a component is its smallest node.

    Each round hangs a node's larger neighbours, then its smaller ones, on the smallest node
    it knows, until every component is a star. Paths shrink fast, so rounds grow with the
    logarithm of the longest path, and rows never outnumber the edges. Lineage is cut each
    round with ``checkpoint``.
    """
    current = edges.where("a != b").select("a", "b").distinct()
    before = None
    while True:
        both = current.union(current.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        current = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()

        down = current.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        lowest = down.groupBy("a").agg(F.min("b").alias("low"))
        moved = down.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a != b")
        current = moved.union(lowest).distinct().checkpoint()

        state = current.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
