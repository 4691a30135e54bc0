"""Hard negatives: rows of another label that score almost as high as an anchor's positives.

Vectors are stored along a Hilbert curve, in blocks of neighbours. A zone map holds the least and
greatest value of each dimension in a block. With them, interval arithmetic bounds every score
that an anchor can have in the block, so that only blocks that can hold a wanted row are read:

1. Within its own block, each anchor finds positives whose scores are a floor for the final ones.
2. Blocks whose bound reaches that floor are read for the anchor's positives.
3. Blocks whose bounds meet the windows below these positives are read for the negatives.

Anchors are taken in slices of bounded size, each sent to every task. A task keeps the best rows
for each anchor of the slice, whatever the number of blocks it reads.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlens.session import scratch_path

# A positive's negatives score at least so many hundredths of its score, and no more than it.
LOW_PERCENT = 80
# Rows of a block, as a power of two.
BLOCK_BITS = 10
# Anchors sent to every task at once: 10 MB at 64 dimensions.
SLICE_ANCHORS = 20_000
# The Hilbert curve runs through the dimensions that vary most, in so many steps each.
CURVE_DIMS, CURVE_BITS = 12, 5

_LEAST = -np.inf


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """The place on the Hilbert curve of each row of ``cells``, whose values lie below 2**bits."""
    x = cells.astype(np.int64).T.copy()
    # from the coarsest step down, undo the turns and reflections of the cell that holds the point
    for bit in range(bits - 1, 0, -1):
        below = (1 << bit) - 1
        for axis in range(len(x)):
            reflected = (x[axis] >> bit & 1).astype(bool)
            swapped = np.where(reflected, 0, (x[0] ^ x[axis]) & below)
            x[0] ^= np.where(reflected, below, swapped)
            x[axis] ^= swapped
    for axis in range(1, len(x)):
        x[axis] ^= x[axis - 1]
    turns = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        turns ^= np.where(x[-1] >> bit & 1, (1 << bit) - 1, 0)
    x ^= turns
    place = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for axis in range(len(x)):
            place = place << 1 | (x[axis] >> bit & 1)
    return place


def _along_curve(rows: DataFrame, dims: int) -> DataFrame:
    """``rows`` with their place on the curve, measured in deviations from each dimension's mean."""
    spread = [f(F.get("values", F.lit(i))) for f in (F.avg, F.stddev_pop) for i in range(dims)]
    mean, deviation = np.array(rows.agg(F.array(*spread)).first()[0] or [0.0] * 2 * dims, dtype=float).reshape(2, -1)
    widest = np.argsort(-deviation, kind="stable")[:CURVE_DIMS]
    cells = 1 << CURVE_BITS

    @F.pandas_udf("long")
    def place(values: pd.Series) -> pd.Series:
        at = np.stack(values.to_numpy())[:, widest] - mean[widest]
        steps = np.floor((at / np.maximum(deviation[widest], 1e-300) + 3) * (cells / 6))
        return pd.Series(hilbert_index(np.clip(steps, 0, cells - 1), CURVE_BITS))

    return rows.withColumn("place", place("values"))


def store_blocks(vectors: DataFrame, anchors: Column, path: str) -> int:
    """Write ``vectors`` to ``path`` along the curve, with their ``block``; returns their dimensions.

    Each component x becomes floor(256 * x). Shorter vectors are filled up with zeros.
    """
    x = F.col("embedding")
    whole = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    used = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & whole)
    dims = used.agg(F.max(F.size(x))).first()[0] or 0
    if not dims:
        return 0
    scaled = F.transform(x, lambda v: F.floor(v.cast("double") * 256).cast("double"))
    filled = F.concat(scaled, F.array_repeat(F.lit(0.0), F.lit(dims) - F.size(x)))
    rows = used.select("vec_id", F.col("label").cast("long"), filled.alias("values"), anchors.alias("anchor")).distinct()
    ordered = _along_curve(rows, dims).repartitionByRange("place", "vec_id").sortWithinPartitions("place", "vec_id")
    block = F.shiftright(F.monotonically_increasing_id(), BLOCK_BITS)
    ordered.select(block.alias("block"), "vec_id", "label", "anchor", "values").write.parquet(path)
    return dims


def _matrix(lists: pa.Array, dims: int) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of one block at a time; a block that two batches share comes in two parts."""
    for batch in batches:
        block = batch.column("block").to_numpy()
        cuts = np.flatnonzero(np.diff(block)) + 1
        for start, end in zip([0, *cuts], [*cuts, len(block)]):
            if end > start:
                yield batch.slice(start, end - start)


def zone_maps(blocks: DataFrame, dims: int) -> DataFrame:
    """Per block (or part of one) the ``low`` and ``high`` value of each dimension and its labels."""

    def zones(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _blocks(batches):
            values = _matrix(part.column("values"), dims)
            row = {
                "block": part.column("block")[:1].to_pylist(),
                "low": [values.min(axis=0)],
                "high": [values.max(axis=0)],
                "labels": [np.unique(part.column("label").to_numpy())],
            }
            yield pa.RecordBatch.from_pydict(row)

    fields = "block long, low array<double>, high array<double>, labels array<long>"
    return blocks.select("block", "label", "values").mapInArrow(zones, fields)


def score_bounds(anchors: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The least and greatest score that each anchor can have with a vector between low and high."""
    up, down = np.maximum(anchors, 0), np.minimum(anchors, 0)
    return up @ low + down @ high, up @ high + down @ low


def _highest(score: np.ndarray, ids: np.ndarray, below: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Per row of ``score`` and limit in ``below``: the first ``n`` scores up to the limit, and their ids.

    Columns are in the order of ``ids``, which breaks ties. What is missing scores -inf.
    """
    order = np.argsort(-score, axis=1, kind="stable")
    ranked = np.take_along_axis(score, order, axis=1)
    ranked = np.pad(ranked, ((0, 0), (0, n)), constant_values=_LEAST)
    named = np.pad(ids[order], ((0, 0), (0, n)))
    first = np.stack([(score > limit[:, None]).sum(axis=1) for limit in below.T], axis=1)
    at = (first[:, :, None] + np.arange(n)).reshape(len(score), -1)
    shape = (*first.shape, n)
    return np.take_along_axis(ranked, at, axis=1).reshape(shape), np.take_along_axis(named, at, axis=1).reshape(shape)


class _Best:
    """The best ``n`` rows for each anchor and limit, over all blocks seen so far."""

    def __init__(self, anchors: int, limits: int, n: int) -> None:
        self.score = np.full((anchors, limits, n), _LEAST)
        self.ids = np.zeros((anchors, limits, n), dtype=np.int64)

    def add(self, rows: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        n = self.score.shape[2]
        score = np.concatenate([self.score[rows], score], axis=2)
        ids = np.concatenate([self.ids[rows], ids], axis=2)
        best = np.lexsort((ids, -score), axis=2)[:, :, :n]
        self.score[rows] = np.take_along_axis(score, best, axis=2)
        self.ids[rows] = np.take_along_axis(ids, best, axis=2)


def _with_floor(blocks: DataFrame, dims: int, positives: int) -> DataFrame:
    """The anchors, each with the score of its last positive if it had to stay in its own block."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _blocks(batches):
            rows = np.flatnonzero(part.column("anchor").to_numpy(zero_copy_only=False))
            if not len(rows):
                continue
            ids, label = part.column("vec_id").to_numpy(), part.column("label").to_numpy()
            values = _matrix(part.column("values"), dims)
            other = (label[rows][:, None] == label) & (ids[rows][:, None] != ids)
            score = np.sort(np.where(other, values[rows] @ values.T, _LEAST), axis=1)
            floor = score[:, -positives] if score.shape[1] >= positives else np.full(len(rows), _LEAST)
            taken = part.take(pa.array(rows))
            columns = [taken.column(name) for name in ("vec_id", "label", "values")]
            yield pa.record_batch([*columns, pa.array(floor)], names=["vec_id", "label", "values", "floor"])

    return blocks.mapInArrow(find, "vec_id long, label long, values array<double>, floor double")


def _search(
    blocks: DataFrame, zones: DataFrame, anchors: dict, dims: int, same_label: bool, n: int
) -> DataFrame:
    """For each anchor and limit: the ``n`` best rows with the anchor's label, or with others.

    ``anchors`` holds arrays: id, label, values, ``below`` (limits of the score from above) and
    ``least`` (from below). Returns anchor (its row), limit (its column), vec_id, score and rank.
    """
    shared = blocks.sparkSession.sparkContext.broadcast(anchors)

    def wanted(low: np.ndarray, high: np.ndarray, labels: np.ndarray) -> np.ndarray:
        a = shared.value
        least, greatest = score_bounds(a["values"], low, high)
        has_label = np.isin(a["label"], labels) if same_label else len(labels) > 1 or a["label"] != labels[0]
        return has_label & (greatest >= a["least"].min(axis=1)) & (least <= a["below"].max(axis=1))

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            zone = zip(*(batch.column(c).to_pylist() for c in ("low", "high", "labels")), strict=True)
            keep = [bool(wanted(*map(np.array, z)).any()) for z in zone]
            yield batch.select(["block"]).filter(pa.array(keep, pa.bool_()))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a = shared.value
        best = _Best(*a["below"].shape, n)
        for part in _blocks(batches):
            part = part.sort_by("vec_id")
            ids, label = part.column("vec_id").to_numpy(), part.column("label").to_numpy()
            values = _matrix(part.column("values"), dims)
            chosen = np.flatnonzero(wanted(values.min(axis=0), values.max(axis=0), np.unique(label)))
            for rows in np.array_split(chosen, -(-len(chosen) // 1024) or 1):
                alike = a["label"][rows][:, None] == label
                usable = alike & (a["id"][rows][:, None] != ids) if same_label else ~alike
                score = np.where(usable, a["values"][rows] @ values.T, _LEAST)
                score, found = _highest(score, ids, a["below"][rows], n)
                best.add(rows, np.where(score >= a["least"][rows][:, :, None], score, _LEAST), found)
        anchor, limit, place = np.nonzero(best.score > _LEAST)
        found = best.ids[anchor, limit, place], best.score[anchor, limit, place].clip(-(2.0**62), 2.0**62)
        columns = [pa.array(x.astype(np.int64)) for x in (anchor, limit, *found)]
        yield pa.record_batch(columns, names=["anchor", "limit", "vec_id", "score"])

    needed = zones.mapInArrow(choose, "block long").distinct()
    found = blocks.join(needed, "block", "left_semi").select("block", "vec_id", "label", "values")
    found = found.mapInArrow(read, "anchor long, limit long, vec_id long, score long")
    order = Window.partitionBy("anchor", "limit").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)


RESULT_SCHEMA = (
    "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
)


def _mine_slice(blocks: DataFrame, zones: DataFrame, anchors: dict, dims: int, positives: int, negatives: int) -> DataFrame:
    spark = blocks.sparkSession
    found = _search(blocks, zones, anchors, dims, True, positives).toPandas()
    # one limit per positive; without a positive a window is empty
    ids = np.zeros((len(anchors["id"]), positives), dtype=np.int64)
    below = np.full(ids.shape, _LEAST)
    at = found["anchor"].to_numpy(np.int64), found["rank"].to_numpy(np.int64) - 1
    ids[at], below[at] = found["vec_id"], found["score"]
    least = np.where(below >= 0, np.ceil(below * LOW_PERCENT / 100), np.inf)
    windows = anchors | {"below": below, "least": least}
    result = _search(blocks, zones, windows, dims, False, negatives)
    places = pd.DataFrame({"anchor": at[0], "limit": at[1], "anchor_id": anchors["id"][at[0]],
                           "positive_id": ids[at], "positive_score": below[at].astype(np.int64)})
    fields = "anchor long, limit long, anchor_id long, positive_id long, positive_score long"
    named = result.join(F.broadcast(spark.createDataFrame(places, fields)), ["anchor", "limit"])
    return named.select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"),
    )


def mine_hard_negatives(
    vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5, slice_anchors: int = SLICE_ANCHORS
) -> DataFrame:
    """For each anchor and each of its positives, the ``negatives`` best rows in the window below.

    ``vectors`` has vec_id, label and embedding; ``anchors`` tells which rows are anchors. A score
    is the inner product of the components floor(256 * x), exact below 2**53. An anchor's positives
    are its best other rows of the same label. Rows of other labels lie in a positive's window if
    they score from ``LOW_PERCENT`` hundredths of its score up to that score. Ties go to the smaller
    vec_id. Rows with a null id or label, a null vector or any null or non-finite component take no
    part, and exactly repeated rows count once. Anchors without positives, and positives with an
    empty window, have no rows.
    """
    spark = vectors.sparkSession
    path = scratch_path(spark, "hard-negatives")
    dims = store_blocks(vectors, anchors, f"{path}/blocks")
    if not dims:
        return spark.createDataFrame([], RESULT_SCHEMA)
    blocks = spark.read.parquet(f"{path}/blocks")
    zone_maps(blocks, dims).write.parquet(f"{path}/zones")
    _with_floor(blocks, dims, positives).write.parquet(f"{path}/anchors")
    zones, known = spark.read.parquet(f"{path}/zones"), spark.read.parquet(f"{path}/anchors")
    count = known.count()
    slices = -(-count // slice_anchors)
    for i in range(slices):
        part = known.where(F.pmod(F.xxhash64("vec_id"), F.lit(slices)) == i).toPandas()
        if part.empty:
            continue
        held = {
            "id": part["vec_id"].to_numpy(),
            "label": part["label"].to_numpy(),
            "values": np.stack(part["values"].to_numpy()),
            "least": part["floor"].to_numpy()[:, None],
            "below": np.full((len(part), 1), np.inf),
        }
        mined = _mine_slice(blocks, zones, held, dims, positives, negatives)
        mined.write.mode("append").parquet(f"{path}/result")
    if not slices:
        return spark.createDataFrame([], RESULT_SCHEMA)
    return spark.read.schema(RESULT_SCHEMA).parquet(f"{path}/result")
