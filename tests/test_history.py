"""Customer periods and daily sales against a replay of the landings in plain Python."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from conftest import make_customers, make_lines, rows_of

from spendlens.operators.history import customer_history
from spendlens.operators.merge import upsert_customers
from spendlens.plans.sales import daily_country_sales

START = datetime(2026, 3, 1)


def made_up_feed(seed):
    """Published customers, and customer and transaction lines landing over some days; all invented."""
    rng = random.Random(seed)
    person = lambda i: (i, rng.choice(["Ann", "Bo", None]), rng.choice([30, None]), "male", rng.choice([1, 2, None]), 10.5)
    published = [person(i) for i in range(1, 8)]
    published += [person(2), person(2), published[3]]  # differing copies of an id, and a repeated row
    text = lambda row: ",".join("" if v is None else str(v) for v in row)
    customer_lines, txn_lines = [], []
    for landing in range(12):
        at = START + timedelta(days=landing // 2)
        folder = f"in/{(at - timedelta(days=rng.choice([0, 0, 3]))).date()}" if landing else "in/undated"
        for line in range(6):
            i = rng.choice([1, 1, 1, 2, 3, 4, 9, 10])
            row = (i, rng.choice(["Ann", "Bo"]), 30, "male", rng.choice([1, 2]), 10.5)
            line_text = text(row) if rng.random() < 0.9 else "bad line"
            customer_lines.append((f"{folder}/c{landing % 9}.csv", line, line_text, at))
        for line in range(10):
            row = (rng.randrange(60), rng.choice([1, 1, 1, 1, 2, 5, 9, 77]), rng.choice(["5.0", "-2.5"]), 1, "x")
            txn_lines.append((f"{folder}/t{landing}.csv", line, text(row), at))
    return published, customer_lines + customer_lines[:5], txn_lines + txn_lines[:5]


def customer_fields(line):
    parts = line.split(",")
    if len(parts) != 6:
        return None
    return int(parts[0]), parts[1], int(parts[2]), parts[3], int(parts[4]), float(parts[5])


def table_at(published, customer_lines, upto):
    """The records of each customer after all landings up to a time."""
    last = {}
    for name, number, line, at in customer_lines:
        row = customer_fields(line)
        if row and (upto is not None and at <= upto):
            last[row[0]] = max(last.get(row[0], ((START - timedelta(days=9), "", 0), None)), ((at, name, number), row))
    table = defaultdict(set)
    for row in published:
        table[row[0]].add(row)
    return table | {i: {row} for i, (_, row) in last.items()}


def periods(published, customer_lines):
    open_since = {row: None for rows in table_at(published, [], None).values() for row in rows}
    out = []
    for at in sorted({line[3] for line in customer_lines}):
        held = {row for rows in table_at(published, customer_lines, at).values() for row in rows}
        out += [(*row, open_since.pop(row), at) for row in set(open_since) - held]
        open_since |= {row: at for row in held - set(open_since)}
    return out + [(*row, since, None) for row, since in open_since.items()]


@pytest.mark.parametrize("seed", range(4))
def test_history_equals_a_replay(spark, seed):
    published, lines, _ = made_up_feed(seed)
    customers, landed = make_customers(spark, published), make_lines(spark, lines)
    got = rows_of(customer_history(customers, landed))
    assert got == sorted(periods(published, lines), key=repr)
    now = [row[:6] for row in got if row[7] is None]
    assert sorted(now, key=repr) == rows_of(upsert_customers(customers, landed))


@pytest.mark.parametrize("seed", range(4))
def test_sales_count_where_the_buyer_was(spark, seed):
    published, lines, txns = made_up_feed(seed)
    winners = {}
    for name, number, line, at in txns:
        trans_id, cust_id, total, *_ = line.split(",")
        winners[trans_id] = max(winners.get(trans_id, ()), (at, name, number, int(cust_id), Decimal(total)))
    groups = defaultdict(list)
    for at, name, _, cust_id, total in winners.values():
        folder = name.split("/")[1]
        day = None if folder == "undated" else datetime.fromisoformat(folder).date()
        for country in {row[4] for row in table_at(published, lines, at).get(cust_id, [(None,) * 6])}:
            groups[day, country].append((cust_id, total))
    want = [(*key, len(x), len({i for i, _ in x}), float(sum(t for _, t in x))) for key, x in groups.items()]
    got = daily_country_sales(make_customers(spark, published), make_lines(spark, lines), make_lines(spark, txns))
    assert rows_of(got) == sorted(want, key=repr)


def test_nothing_landed(spark):
    empty = make_lines(spark, [])
    assert rows_of(customer_history(make_customers(spark), empty)) == [
        (*row, None, None) for row in rows_of(make_customers(spark))
    ]
    assert rows_of(daily_country_sales(make_customers(spark), empty, empty)) == []
