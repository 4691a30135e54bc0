"""The shareable copy of the transactions against its steps in plain Python."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest
from conftest import make_customers, make_txns, rows_of
from pyspark.sql import functions as F

from spendlens.operators.anonymity import ATTRIBUTES, buyer_attributes, generalise, shareable_transactions
from spendlens.sources.tables import Tables
from spendlens.sources.versions import publish_table, read_published


def plain_generalise(buyers, k):
    """The combination of each buyer after all steps."""
    now = dict(buyers)
    for position in (2, 1, 0):
        sizes = Counter(now.values())
        for buyer, combination in now.items():
            if sizes[combination] < k:
                now[buyer] = combination[:position] + (None,) + combination[position + 1 :]
    sizes = Counter(now.values())
    return {buyer: combination for buyer, combination in now.items() if sizes[combination] >= k}


@pytest.mark.parametrize("seed", range(3))
def test_steps(spark, seed):
    rng = random.Random(seed)
    pick = lambda *values: rng.choice(values)
    buyers = {
        i: (pick("[20-30)", "[20-30)", "[30-40)", None), pick("male", "male", "female", ""), pick(1, 1, 1, 2, 3, None))
        for i in range(120)
    }
    df = spark.createDataFrame(
        [(i, *c) for i, c in buyers.items()], "cust_id long, age_range string, gender string, country_code int"
    )
    got = {r.cust_id: (r.age_range, r.gender, r.country_code) for r in generalise(df, 9).collect()}
    assert got == plain_generalise(buyers, 9) and 0 < len(set(got.values()))


def test_attributes_on_which_rows_differ_are_null(spark):
    customers = make_customers(
        spark,
        [(1, "a", 21, "male", 1, 1.0), (1, "b", 29, None, 1, 1.0), (2, "c", 21, "male", 1, 1.0), (2, "c", 31, "Male", 1, 1.0), (3, "d", 1, "male", 1, 1.0)],
    )
    txns = make_txns(spark, [(1, 1, "1.0", 1, ""), (2, 2, "1.0", 1, ""), (3, 2, "1.0", 1, ""), (4, 9, "1.0", 1, "")])
    assert rows_of(buyer_attributes(customers, txns)) == [(1, "[20-30)", None, 1), (2, None, None, 1)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_every_combination_is_shared(spark, data_dir, folder):
    t = Tables(spark, f"{data_dir}/{folder}")
    copy = shareable_transactions(t.customers, t.txns, secret="made up for this test").checkpoint()
    assert all(r.n >= 20 for r in copy.groupBy(*ATTRIBUTES).agg(F.count_distinct("buyer").alias("n")).collect())
    # each buyer keeps all of its transactions, under one name
    buyers = {r.cust_id: tuple(r[a] for a in ATTRIBUTES) for r in buyer_attributes(t.customers, t.txns).collect()}
    kept = plain_generalise(buyers, 20)
    baskets = defaultdict(list)
    for r in t.txns.collect():
        if r.cust_id in kept:
            baskets[r.cust_id].append((*kept[r.cust_id], r.trans_total, r.trans_num_items))
    named = defaultdict(list)
    for buyer, *row in copy.collect():
        named[buyer].append(tuple(row))
    in_order = lambda groups: sorted((sorted(rows, key=repr) for rows in groups.values()), key=repr)
    assert in_order(named) == in_order(baskets)


def test_names_depend_on_the_secret(spark, customers, txns):
    names = lambda secret: {r.buyer for r in shareable_transactions(customers, txns, 1, secret).collect()}
    assert names("one") == names("one") and len(names("one")) == 6
    assert not names("one") & names("two") and not names(None) & names(None)


def test_a_new_copy_replaces_the_last(spark, txns, out_dir):
    with pytest.raises(FileNotFoundError):
        read_published(spark, out_dir)
    assert publish_table(txns, out_dir).count() == 11
    publish_table(txns.where("trans_id < 4"), out_dir)
    assert read_published(spark, out_dir).count() == 3
