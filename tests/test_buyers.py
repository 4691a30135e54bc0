"""Statements, retention and leading customers, also where one buyer or one amount is very frequent."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest
from conftest import make_customers, make_lines, make_txns, rows_of

from spendlens.plans.buyers import buyer_retention, customer_statements, top_customers_by_country

LANDED = datetime(2026, 3, 20)


def landed(spark, rows):
    """Made-up lines from (folder, trans_id, cust_id, amount)."""
    lines = [(f"in/{folder}/t.csv", i, f"{t},{c},{amount},1,x", LANDED) for i, (folder, t, c, amount) in enumerate(rows)]
    return make_lines(spark, lines)


@pytest.fixture()
def many_blocks(spark):
    """Keeps small shuffles in several partitions."""
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    yield
    spark.conf.set(name, before)


def test_statement_of_a_buyer_in_many_blocks(spark, many_blocks):
    folders = ["undated", "2026-03-02", "2026-03-01"]
    rows = [(folders[i % 3], 1000 - i, 1 if i % 5 else i, f"{i % 7 - 2}.25") for i in range(400)]
    txns = make_txns(spark, [(1, 1, "10.5", 1, "a"), (None, 1, "10.5", 1, "a"), (1000, 1, "99.0", 1, "again"), (2, 1, None, 1, "")])
    got = customer_statements(txns, landed(spark, rows)).where("cust_id = 1").orderBy("entry_no").collect()
    mine = sorted(("" if f == "undated" else f, t, Decimal(a)) for f, t, c, a in rows if c == 1)
    total, want = Decimal("21.0"), []
    for number, (folder, trans_id, amount) in enumerate(mine, start=1):
        total += amount
        want.append((1, number, date.fromisoformat(folder) if folder else None, trans_id, amount, float(total)))
    assert [tuple(r) for r in got] == want


def test_cohorts(spark):
    rows = [
        ("2026-03-02", 1, 1, "1.0"),  # a Monday
        ("2026-03-08", 2, 1, "2.0"),  # the Sunday after
        ("2026-03-09", 3, 1, "4.0"),
        ("2026-03-09", 4, 2, "8.0"),
        ("2026-03-09", 5, 3, "16.0"),
        ("undated", 6, 4, "32.0"),
    ]
    txns = make_txns(spark, [(5, 3, "1.0", 1, "landed again"), (90, 2, "1.0", 1, "older"), (91, 7, "1.0", 1, "older"), (92, None, "1.0", 1, "")])
    monday, next_monday = date(2026, 3, 2), date(2026, 3, 9)
    assert rows_of(buyer_retention(txns, landed(spark, rows))) == sorted(
        [
            (monday, monday, 1, 1, 3.0),
            (monday, next_monday, 1, 1, 4.0),
            (next_monday, next_monday, 1, 1, 16.0),
            (None, next_monday, 2, 1, 8.0),
        ],
        key=repr,
    )


def test_ties_share_a_rank_and_are_all_listed(spark):
    person = lambda i, country: (i, "Ann", 30, "female", country, 1.0)
    customers = [person(i, 1) for i in range(1, 8)] + [person(1, 1), person(7, None), person(8, 2), person(9, 2)]
    amounts = {1: "5.0", 2: "9.0", 3: "5.0", 4: "5.0", 5: "1.0", 7: "0.5", 8: "-3.0", 9: "3.0", 77: "100.0", None: "100.0"}
    txns = make_txns(spark, [(i, cust_id, amount, 1, "") for i, (cust_id, amount) in enumerate(amounts.items())] + [(99, 6, None, 1, "")])
    got = rows_of(top_customers_by_country(make_customers(spark, customers), txns, n=2))
    sales = 25.5
    assert got == sorted(
        [(1, 1, 2, 9.0, 9 / sales)]
        + [(1, 2, i, 5.0, 5 / sales) for i in (1, 3, 4)]
        + [(None, 1, 7, 0.5, 1.0), (2, 1, 9, 3.0, None), (2, 2, 8, -3.0, None)],
        key=repr,
    )


def test_empty_tables(spark):
    txns, lines = make_txns(spark, []), make_lines(spark, [])
    assert rows_of(customer_statements(txns, lines)) == rows_of(buyer_retention(txns, lines)) == []
    assert rows_of(top_customers_by_country(make_customers(spark, []), txns)) == []
