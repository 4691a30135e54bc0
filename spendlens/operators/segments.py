"""Segments of buyers with similar behaviour: how often they buy and how much they spend each time."""

from __future__ import annotations

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.operators.joins import attach
from spendlens.session import checkpoint_dir

# Points are summed up in square cells, so many to a standard deviation.
CELLS_PER_DEVIATION = 50
# k-means runs from so many random starts; the cheapest result is taken.
STARTS = 10


def buying_behaviour(customers: DataFrame, txns: DataFrame) -> DataFrame:
    """Per known buyer with an amount: ``num_trans`` and the mean amount ``avg_total``."""
    spent = txns.groupBy("cust_id").agg(
        F.count(F.lit(1)).alias("num_trans"),
        F.sum("trans_total").alias("_sum"),
        F.count("trans_total").alias("_amounts"),
    )
    known = attach(spent.where("_amounts > 0"), customers.select("cust_id").distinct(), "cust_id", "drop")
    return known.select("cust_id", "num_trans", (F.col("_sum").cast("double") / F.col("_amounts")).alias("avg_total"))


def _scaled(points: DataFrame) -> DataFrame:
    """``x`` and ``y`` scaled to mean 0 and deviation 1; a coordinate that never varies becomes 0."""
    spread = [f(c).alias(f"{name}_{c}") for c in ("x", "y") for name, f in (("mean", F.avg), ("dev", F.stddev_pop))]
    least = [F.min(c).alias(f"min_{c}") for c in ("x", "y")] + [F.max(c).alias(f"max_{c}") for c in ("x", "y")]
    s = points.agg(*spread, *least).first()
    scaled = lambda c: (F.col(c) - s[f"mean_{c}"]) / s[f"dev_{c}"] if s[f"min_{c}"] != s[f"max_{c}"] else F.lit(0.0)
    return points.withColumns({c: scaled(c) for c in ("x", "y")})


def cluster_centres(points: DataFrame, k: int, starts: int = STARTS, seed: int = 0) -> np.ndarray:
    """Centres of at most ``k`` clusters of the scaled points ``x``, ``y``.

    All points of a small cell are taken as their mean, weighted by their number. What that changes
    in a cluster's cost is far below a thousandth, while each run reads a table whose size does not
    grow with the number of buyers.
    """
    different = points.select("x", "y").distinct().limit(k + 1).collect()
    if len(different) <= k:
        return np.array(different, dtype=float).reshape(-1, 2)
    cell = [F.floor(F.col(c) * CELLS_PER_DEVIATION) for c in ("x", "y")]
    cells = points.groupBy(*cell).agg(F.avg("x").alias("x"), F.avg("y").alias("y"), F.count(F.lit(1)).alias("points"))
    cells = cells.select(array_to_vector(F.array("x", "y")).alias("features"), F.col("points").cast("double"))
    cells = cells.coalesce(8).checkpoint()
    runs = [KMeans(k=k, seed=seed + i, maxIter=50, weightCol="points").fit(cells) for i in range(starts)]
    best = min(runs, key=lambda model: model.summary.trainingCost)
    return np.array(best.clusterCenters())


def customer_segments(customers: DataFrame, txns: DataFrame, k: int = 5, starts: int = STARTS) -> DataFrame:
    """Known buyers with their ``num_trans``, ``avg_total`` and ``segment``, from 1 to ``k``.

    Buyers are compared by the logarithms of both figures, each scaled over all buyers. The numbers
    of the segments carry no meaning. With at most ``k`` different buyers, each is its own segment.
    """
    checkpoint_dir(txns.sparkSession)
    spend = F.greatest(F.col("avg_total"), F.lit(0.0))
    points = buying_behaviour(customers, txns).withColumns({"x": F.log("num_trans"), "y": F.log1p(spend)})
    points = _scaled(points.checkpoint())
    centres = cluster_centres(points, k, starts)
    if not len(centres):
        return points.select("cust_id", "num_trans", "avg_total", F.lit(1).alias("segment"))
    near = [
        F.struct((F.pow(F.col("x") - float(x), 2) + F.pow(F.col("y") - float(y), 2)).alias("far"), F.lit(i).alias("i"))
        for i, (x, y) in enumerate(centres, start=1)
    ]
    return points.select("cust_id", "num_trans", "avg_total", F.array_min(F.array(*near))["i"].alias("segment"))
