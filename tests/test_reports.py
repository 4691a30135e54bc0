"""The nine reports on hand-built rows, including unknown, repeated and odd keys."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from conftest import GOLDEN_CUSTOMERS, GOLDEN_TXNS, make_customers, make_txns, rows_of
from spendlens.functions.expressions import age_range
from spendlens.plans import reports

Q3_ROWS = [
    (1, "Ann", 100.5, 2, 40.0, 1),
    (2, "Bob", 2000.0, 3, 601.0, 2),
    (3, "Cy", 1234.5677, 1, 1000.0, 5),
    (4, "Di", 9999.0, 2, 100.0, 6),
    (5, "Ed", 500.25, 1, 70.0, 9),
    (10, "Bob", 4000.0, 2, 60.0, 2),
]
Q5_ROWS = [
    ("[10-20)", "female", 10.0, 30.0, 20.0),
    ("[20-30)", "male", 20.0, 301.0, 132.2),
    ("[50-60)", "female", 45.0, 55.0, 50.0),
    ("[50-60)", "male", 1000.0, 1000.0, 1000.0),
    ("[60-70)", "male", 70.0, 70.0, 70.0),
]


def approx_rows(rows, places=9):
    return sorted(
        (tuple(round(v, places) if isinstance(v, float) else v for v in r) for r in rows), key=repr
    )


def test_customers_by_age(customers):
    assert rows_of(reports.customers_by_age(customers)) == sorted(
        [("Bob", 20), ("Bob", 20), ("Cy", 50), ("Flo", 35)], key=repr
    )


def test_customers_by_age_bounds_and_nulls(spark):
    c = make_customers(spark, [(1, "A", None, "m", 1, 1.0), (2, None, 20, "m", 1, 1.0), (3, " x ", 50, "m", 1, 1.0)])
    assert rows_of(reports.customers_by_age(c)) == sorted([(None, 20), (" x ", 50)], key=repr)
    assert rows_of(reports.customers_by_age(c, 21, 49)) == []


def test_customer_totals(customers, txns):
    assert rows_of(reports.customer_totals(customers, txns)) == sorted(
        [(1, "Ann", 2, 40.0), (2, "Bob", 3, 601.0), (3, "Cy", 1, 1000.0), (4, "Di", 2, 100.0),
         (5, "Ed", 1, 70.0), (10, "Bob", 2, 60.0)],
        key=repr,
    )


def test_customer_summary(customers, txns):
    assert rows_of(reports.customer_summary(customers, txns)) == sorted(Q3_ROWS, key=repr)


def test_country_summary(customers, txns):
    assert rows_of(reports.country_summary(customers, txns)) == sorted(
        [(1, 3, 10.0, 301.0), (2, 3, 45.0, 1000.0), (10, 1, 20.0, 40.0)], key=repr
    )


def test_age_gender_stats(customers, txns):
    assert approx_rows(rows_of(reports.age_gender_stats(customers, txns))) == approx_rows(Q5_ROWS)
    assert approx_rows(rows_of(reports.age_gender_stats_matched(customers, txns))) == approx_rows(Q5_ROWS)


def test_least_active_customers(customers, txns):
    assert rows_of(reports.least_active_customers(customers, txns)) == [(3, "Cy", 1), (5, "Ed", 1)]


def test_customer_summary_sorted_keeps_id_order(customers, txns):
    assert rows_of(reports.customer_summary_sorted(customers, txns), order=False) == Q3_ROWS


def test_outlier_countries_bounds(customers):
    def codes(df):
        return sorted(r.country_code for r in df.collect())

    assert codes(reports.outlier_countries(customers)) == [1, 2, 3, 10]
    assert codes(reports.outlier_countries(customers, 1, 2)) == [1, 2]
    assert codes(reports.outlier_countries(customers, 2, 3)) == [3, 10]
    assert codes(reports.outlier_countries(customers, 1, 3)) == []


def test_first_and_last_n(spark, customers, txns):
    first = reports.first_n_customer_totals(customers, txns, n=3)
    assert rows_of(first, order=False) == [(1, 1, "Ann", 2, 40.0), (2, 2, "Bob", 3, 601.0), (3, 3, "Cy", 1, 1000.0)]
    last = reports.last_n_outlier_countries(customers, n=2)
    assert rows_of(last, order=False) == [(3,), (10,)]


# --- unknown customers ------------------------------------------------------------------

ORPHAN = (12, 99, "15.0", 1, "x")


def test_orphan_is_kept_dropped_or_fatal(spark, customers):
    t = make_txns(spark, GOLDEN_TXNS + [ORPHAN])
    assert (99, None, 1, 15.0) in rows_of(reports.customer_totals(customers, t))
    assert (99, None, None, 1, 15.0, 1) in rows_of(reports.customer_summary(customers, t))
    assert rows_of(reports.customer_summary_sorted(customers, t)) == sorted(Q3_ROWS, key=repr)
    assert rows_of(reports.least_active_customers(customers, t)) == [(3, "Cy", 1), (5, "Ed", 1)]
    assert approx_rows(rows_of(reports.age_gender_stats_matched(customers, t))) == approx_rows(Q5_ROWS)
    for report in (reports.country_summary, reports.age_gender_stats):
        with pytest.raises(PySparkException, match="cust_id=99"):
            report(customers, t).collect()
        assert report(customers, t, on_missing="drop").count() > 0


def test_null_customer_fails_strict_report_even_after_a_filter(spark, customers):
    t = make_txns(spark, GOLDEN_TXNS + [(13, None, "5.0", 1, "x")])
    narrowed = reports.country_summary(customers, t).where("country_code = 10").select("num_customers")
    with pytest.raises(PySparkException, match="cust_id=null"):
        narrowed.collect()


# --- repeated customer ids, odd ages, null ids -----------------------------------------------


def test_repeated_customer_id_fans_out(spark, txns):
    c = make_customers(spark, GOLDEN_CUSTOMERS + [(3, "Cyrus", 25, "male", 3, 1.0)])
    totals = rows_of(reports.customer_totals(c, txns))
    assert (3, "Cy", 1, 1000.0) in totals and (3, "Cyrus", 1, 1000.0) in totals
    summary = rows_of(reports.country_summary(c, txns))
    assert (3, 2, 1000.0, 1000.0) in summary and (2, 3, 45.0, 1000.0) in summary


def test_exact_repeat_of_a_customer_doubles_the_count(spark, txns):
    c = make_customers(spark, GOLDEN_CUSTOMERS + [GOLDEN_CUSTOMERS[0]])
    assert (1, "Ann", 4, 80.0) in rows_of(reports.customer_totals(c, txns))


def test_age_labels(spark):
    ages = [9, 10, 19, 20, 59, 60, 70, 85, 0, -1, -15, None]
    expected = ["[60-70)", "[10-20)", "[10-20)", "[20-30)", "[50-60)", "[60-70)", "[60-70)", "[60-70)",
                "[60-70)", "[60-70)", "[60-70)", None]
    c = make_customers(spark, [(i, "n", a, "g", 1, 1.0) for i, a in enumerate(ages)])
    labels = {r.cust_id: r.label for r in c.select("cust_id", age_range(F.col("age")).alias("label")).collect()}
    assert [labels[i] for i in range(len(ages))] == expected
    t = make_txns(spark, [(i, i, "1.0", 1, "d") for i in range(len(ages))])
    got = {(r.age_range, r.gender) for r in reports.age_gender_stats(c, t).collect()}
    assert got == {(label, "g") for label in expected}


def test_null_trans_id_counts_only_where_all_rows_count(spark, customers):
    t = make_txns(spark, GOLDEN_TXNS + [(None, 3, "5.0", 1, "x")])
    assert (3, "Cy", 1234.5677, 2, 1005.0, 1) in rows_of(reports.customer_summary(customers, t))
    assert (3, "Cy", 1234.5677, 1, 1005.0, 1) in rows_of(reports.customer_summary_sorted(customers, t))


def test_no_transactions(spark, customers):
    t = make_txns(spark, [])
    assert reports.customer_totals(customers, t).count() == 0
    assert reports.age_gender_stats(customers, t).count() == 0
    assert reports.least_active_customers(customers, t).count() == 0
    assert reports.customers_by_age(customers).count() == 4


def test_null_amounts(spark, customers):
    t = make_txns(spark, [(1, 1, None, None, "a")])
    assert rows_of(reports.customer_summary(customers, t)) == [(1, "Ann", 100.5, 1, None, None)]
    assert rows_of(reports.age_gender_stats(customers, t)) == [("[10-20)", "female", None, None, None)]
