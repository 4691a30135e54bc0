"""Hard negatives against a comparison of all pairs, on made-up vectors."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from spendlens.llm.hard_negatives import hilbert_index, mine_hard_negatives, score_bounds

SCHEMA = "vec_id long, label int, embedding array<float>, score string"


def brute_force(rows):
    used = {
        (i, label, tuple(math.floor(256 * x) for x in vector))
        for i, label, vector, _ in rows
        if None not in (i, label, vector) and all(x is not None and math.isfinite(x) for x in vector)
    }
    score = lambda a, b: sum(x * y for x, y in zip(a[2], b[2]))
    out = set()
    for a in (r for r in used if r[0] % 10 == 0):
        ranked = sorted((-score(a, b), b[0], b[1]) for b in used if b[0] != a[0])
        for p, positive, _ in [r for r in ranked if r[2] == a[1]][:5]:
            window = [r for r in ranked if r[2] != a[1] and 80 * -p <= 100 * -r[0] <= 100 * -p]
            out |= {(a[0], positive, k + 1, i, -p, -s) for k, (s, i, _) in enumerate(window[:5])}
    return out


def mined(spark, rows, **options):
    rows = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0, **options)
    return sorted(map(tuple, rows.collect()))


def clusters(rng, n):
    centres = rng.normal(size=(8, 6))
    vectors = centres[rng.integers(0, 8, n)] + rng.normal(scale=0.05, size=(n, 6))
    return [(i, int(rng.integers(0, 4)), [float(np.float32(x)) for x in v], "kept out") for i, v in enumerate(vectors)]


def test_equals_all_pairs(spark):
    rows = clusters(np.random.default_rng(1), 1500)
    assert mined(spark, rows) == sorted(brute_force(rows))
    assert mined(spark, rows, slice_anchors=40) == sorted(brute_force(rows))


def test_odd_rows(spark):
    same = [0.5, 0.25, -0.5]
    rows = [(i, i % 3, same, None) for i in range(1, 60)]  # ties everywhere
    rows += [(60, 0, same, "x"), (60, 0, same, "y"), (61, None, same, ""), (None, 1, same, ""), (62, 1, None, "")]
    rows += [(70, 1, [0.5, None, 1.0], ""), (80, 1, [float("nan"), 0.0, 1.0], ""), (90, 2, [float("inf"), 0.0, 1.0], "")]
    rows += [(100, 7, same, ""), (110, 0, [0.0, 0.0, 0.0], ""), (120, 0, [-0.5, -0.25, 0.5], "")]
    assert mined(spark, rows) == sorted(brute_force(rows))
    assert mined(spark, []) == mined(spark, rows[-3:-2]) == []


def test_neighbours_on_the_curve_touch():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), axis=-1).reshape(-1, 3)
    place = hilbert_index(cells, 3)
    assert sorted(place) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(place)], axis=0)).sum(axis=1) == 1).all()


def test_bounds_hold_for_every_vector_of_a_block():
    rng = np.random.default_rng(2)
    anchors, block = rng.normal(size=(20, 5)), rng.normal(size=(30, 5))
    least, greatest = score_bounds(anchors, block.min(axis=0), block.max(axis=0))
    scores = anchors @ block.T
    assert (least[:, None] <= scores + 1e-9).all() and (scores <= greatest[:, None] + 1e-9).all()
