"""The mix of sources on small made-up documents."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from spendlens.llm.mixing import in_turn, mix_sources, repeat_documents, target_sizes

SCHEMA = "doc_id long, text string, source string, size string"


def documents(spark, rows):
    return spark.createDataFrame([(*row, "replaced") for row in rows], SCHEMA)


def fill_by_weight(sizes, weights, total, most):
    """Targets by sharing the excess again and again, in plain Python."""
    targets = {name: 0.0 for name in sizes}
    open_names = set(sizes)
    while open_names:
        left = total - sum(targets[n] for n in sizes if n not in open_names)
        share = {n: left * weights[n] / sum(weights[m] for m in open_names) for n in open_names}
        above = {n for n in open_names if share[n] > most * sizes[n]}
        targets |= {n: most * sizes[n] if n in above else share[n] for n in open_names}
        if not above:
            break
        open_names -= above
    return targets


def test_targets_stop_at_the_limit_and_share_the_rest(spark):
    sizes = {"a": 10, "b": 500, "c": 3, "d": 90, "é": 0, "Z": 70, None: 200}
    rows = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    got = {r.source: r for r in target_sizes(in_turn(rows), 1.5 * 873).collect()}
    weights = dict(zip(["Z", "a", "b", "c", "d", "é", None], [5, 2, 1, 5, 2, 1, 5]))
    assert {name: r.weight for name, r in got.items()} == weights
    want = fill_by_weight(sizes, weights, 1.5 * 873, 2)
    assert {name: r.target for name, r in got.items()} == pytest.approx(want)
    assert sum(want.values()) == pytest.approx(1.5 * 873)


def test_each_source_comes_near_its_target(spark):
    rows = [(i, "w " * (1 + i % 7), f"s{i % 3}" if i % 10 else None) for i in range(6000)]
    mixed = mix_sources(documents(spark, rows)).cache()
    for r in mixed.groupBy("source").agg(F.first("target").alias("t"), F.sum(F.col("size") * F.col("copies")).alias("n")).collect():
        assert r.n == pytest.approx(r.t, rel=0.06)
    assert mixed.agg(F.max("copies")).first()[0] == 2
    again = mix_sources(documents(spark, rows).repartition(7)).select("doc_id", "copies")
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, mixed.select("doc_id", "copies").collect()))
    taken = Counter(r.doc_id for r in repeat_documents(mixed).collect())
    assert taken == {r.doc_id: r.copies for r in mixed.collect() if r.copies}


def test_odd_rows(spark):
    rows = [(1, None, None), (2, "", "a"), (3, "a b c\x0bd", "a"), (3, "a b c\x0bd", "a"), (None, "x " * 300_000, "b")]
    got = mix_sources(documents(spark, rows)).collect()
    assert sorted((r.doc_id or 0, r.size, r.source_size) for r in got) == [
        (0, 300_000, 300_000), (1, 0, 0), (2, 0, 6), (3, 3, 6), (3, 3, 6)
    ]
    assert all(0 <= r.target <= 2 * r.source_size and 0 <= r.copies <= 2 for r in got)
    assert mix_sources(documents(spark, [])).collect() == []
    assert [r.copies for r in mix_sources(documents(spark, [(1, None, "a")])).collect()] == [0]
