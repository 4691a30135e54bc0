"""Buyer segments against k-means from many random starts in plain numpy."""

from __future__ import annotations

import numpy as np
import pytest
from conftest import make_customers, make_txns

from spendlens.operators.segments import customer_segments
from spendlens.sources.tables import Tables


def cost(points, segment):
    return sum(((points[segment == i] - points[segment == i].mean(axis=0)) ** 2).sum() for i in np.unique(segment))


def least_cost(points, k=5, starts=20):
    rng = np.random.default_rng(0)
    found = []
    for _ in range(starts):
        centres = points[rng.choice(len(points), k, replace=False)]
        for _ in range(100):
            nearest = ((points[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
            centres = np.array([points[nearest == i].mean(axis=0) if (nearest == i).any() else centres[i] for i in range(k)])
        found.append(cost(points, nearest))
    return min(found)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_cost_is_near_the_best_of_many_starts(spark, data_dir, folder):
    tables = Tables(spark, f"{data_dir}/{folder}")
    got = customer_segments(tables.customers, tables.txns, starts=5).toPandas()
    points = np.column_stack([np.log(got["num_trans"]), np.log1p(got["avg_total"].clip(lower=0))])
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert cost(points, got["segment"].to_numpy()) <= 1.05 * least_cost(points)
    assert set(got["segment"]) == {1, 2, 3, 4, 5}
    txns, known = tables.txns.toPandas(), set(tables.customers.toPandas()["cust_id"])
    by_buyer = txns[txns["cust_id"].isin(known)].groupby("cust_id")
    spent = {i: (len(g), g["trans_total"].dropna()) for i, g in by_buyer if g["trans_total"].count()}
    assert dict(zip(got["cust_id"], got["num_trans"])) == {i: n for i, (n, _) in spent.items()}
    means = {i: float(totals.sum()) / len(totals) for i, (_, totals) in spent.items()}
    assert dict(zip(got["cust_id"], got["avg_total"])) == pytest.approx(means)


def test_few_different_buyers_have_a_segment_each(spark):
    spent = [(1, "10.0"), (2, "10.0"), (3, "-5.0"), (4, "0.0"), (5, "300.0"), (6, None), (99, "1.0")]
    txns = make_txns(spark, [(i, cust_id, total, 1, "x") for i, (cust_id, total) in enumerate(spent)])
    segment = {r.cust_id: r.segment for r in customer_segments(make_customers(spark), txns).collect()}
    assert set(segment) == {1, 2, 3, 4, 5}
    assert segment[1] == segment[2] and segment[3] == segment[4] and len(set(segment.values())) == 3
    assert customer_segments(make_customers(spark), make_txns(spark, [])).collect() == []
