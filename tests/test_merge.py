"""Ingest once per source line, last-wins de-duplication, upserts and partial totals."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from conftest import GOLDEN_CUSTOMERS, make_customers, make_lines, make_txns, rows_of
from spendlens.operators import merge
from spendlens.sources.lines import CUSTOMER_LAYOUT

DAY1 = dt.datetime(2026, 3, 1, 8, 0)
DAY2 = dt.datetime(2026, 3, 2, 8, 0)
DAY3 = dt.datetime(2026, 3, 5, 8, 0)

# Landed customer files, made up for the tests: file a lands twice, line 2 of a is
# repeated exactly, file b restates customer 2 later, file c lands late but is newest.
CUSTOMER_LANDINGS = [
    ("a", 1, "2,Bobby,21,male,1,10.0", DAY1),
    ("a", 2, "11,New,30,female,4,20.0", DAY1),
    ("a", 2, "11,New,30,female,4,20.0", DAY1),
    ("a", 3, "x,bad,1,m,1,1.0", DAY1),
    ("a", 1, "2,Bobby,21,male,1,10.0", DAY2),
    ("a", 2, "11,New,30,female,4,20.0", DAY2),
    ("a", 3, "x,bad,1,m,1,1.0", DAY2),
    ("b", 1, "2,Robert,22,male,1,11.0", DAY2),
    ("c", 7, "11,Newer,31,female,4,21.0", DAY3),
]


def test_dedupe_last_wins(spark):
    got = rows_of(merge.dedupe_customers_last_wins(make_lines(spark, CUSTOMER_LANDINGS)))
    assert got == sorted(
        [
            (2, "Robert", 22, "male", 1, 11.0, DAY2, "b", 1),
            (11, "Newer", 31, "female", 4, 21.0, DAY3, "c", 7),
        ],
        key=repr,
    )


def test_dedupe_ties_on_landing_time_break_by_file_then_line(spark):
    rows = [("f1", 9, "5,A,1,m,1,1.0", DAY1), ("f2", 1, "5,B,1,m,1,1.0", DAY1), ("f2", 3, "5,C,1,m,1,1.0", DAY1)]
    got = merge.dedupe_customers_last_wins(make_lines(spark, rows)).collect()
    assert [r.name for r in got] == ["C"]


def test_upsert_customers(spark):
    published = make_customers(spark, GOLDEN_CUSTOMERS + [GOLDEN_CUSTOMERS[2], (4, "Dee", 51, "female", 2, 1.0)])
    lines = make_lines(spark, CUSTOMER_LANDINGS)
    merged = merge.upsert_customers(published, lines)
    got = rows_of(merged)
    assert (2, "Robert", 22, "male", 1, 11.0) in got and not [r for r in got if r[0] == 2 and r[1] != "Robert"]
    assert (11, "Newer", 31, "female", 4, 21.0) in got
    assert [r for r in got if r[0] == 3] == [(3, "Cy", 50, "male", 2, 1234.5677)]
    assert len([r for r in got if r[0] == 4]) == 2
    assert rows_of(merge.upsert_customers(merged, lines)) == got


def test_upsert_transactions(spark):
    txns = make_txns(
        spark,
        [(1, 1, "10.0", 1, "a"), (1, 1, "10.0", 1, "a"), (2, 1, "5.0", 1, "b"), (None, 2, "1.0", 1, "c"),
         (3, 3, "7.0", 1, "d")],
    )
    lines = make_lines(
        spark,
        [("t1", 1, "1,1,12.5,2,fix", DAY1), ("t2", 1, "1,1,13.0,2,later fix", DAY2), ("t2", 2, "9,2,1.0,1,new", DAY2),
         ("t2", 3, "bad", DAY2)],
    )
    merged = merge.upsert_transactions(txns, lines)
    got = rows_of(merged)
    assert got == sorted(
        [(1, 1, Decimal("13.00"), 2, "later fix"), (2, 1, Decimal("5.00"), 1, "b"), (None, 2, Decimal("1.00"), 1, "c"),
         (3, 3, Decimal("7.00"), 1, "d"), (9, 2, Decimal("1.00"), 1, "new")],
        key=repr,
    )
    assert rows_of(merge.upsert_transactions(merged, lines)) == got


def test_merge_partial_totals_equals_totals_of_the_union(spark):
    a = make_txns(spark, [(1, 1, "10.0", 1, "a"), (2, None, "5.0", 1, "b"), (3, 2, None, 1, "c")])
    b = make_txns(spark, [(4, 1, "2.5", 1, "d"), (5, 3, "1.0", 1, "e")])
    merged = merge.merge_partial_totals(merge.spend_subtotals(a), merge.spend_subtotals(b))
    direct = merge.merge_partial_totals(merge.spend_subtotals(a.unionByName(b)))
    assert rows_of(merged) == rows_of(direct) == sorted(
        [(1, 2, 12.5), (None, 1, 5.0), (2, 1, None), (3, 1, 1.0)], key=repr
    )
