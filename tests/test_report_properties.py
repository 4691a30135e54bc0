"""Random small tables: the reports and checks agree with their SQL statements on DuckDB."""

from __future__ import annotations

import math
from decimal import Decimal

import duckdb
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from conftest import make_customers, make_txns
from spendlens.operators import approx, joins, quality
from spendlens.operators.joins import attach
from spendlens.plans import reports

# Made-up rows: few ids so that repeats, unknown buyers and null keys are common.
IDS = st.one_of(st.none(), st.integers(min_value=1, max_value=6))
CUSTOMER = st.tuples(
    st.integers(min_value=1, max_value=6),
    st.one_of(st.none(), st.sampled_from(["Ann", "Bob", " Bob", "Zoë"])),
    st.one_of(st.none(), st.integers(min_value=-15, max_value=85)),
    st.one_of(st.none(), st.sampled_from(["male", "female", "Male"])),
    st.one_of(st.none(), st.integers(min_value=0, max_value=3)),
    st.one_of(st.none(), st.sampled_from([0.0, 100.5, 1234.5677, 9999.0])),
)
TXN = st.tuples(
    st.one_of(st.none(), st.integers(min_value=1, max_value=8)),
    IDS,
    st.one_of(st.none(), st.sampled_from(["-5.25", "0.00", "10.00", "999.99", "250000.00"])),
    st.one_of(st.none(), st.integers(min_value=0, max_value=10)),
    st.one_of(st.none(), st.sampled_from(["a", "b c", ""])),
)

CUSTOMER_ARROW = pa.schema(
    [("cust_id", pa.int64()), ("name", pa.string()), ("age", pa.int32()), ("gender", pa.string()),
     ("country_code", pa.int32()), ("salary", pa.float64())]
)
TXN_ARROW = pa.schema(
    [("trans_id", pa.int64()), ("cust_id", pa.int64()), ("trans_total", pa.decimal128(18, 2)),
     ("trans_num_items", pa.int32()), ("trans_desc", pa.string())]
)


def duck(customers, txns):
    con = duckdb.connect()
    c = pa.Table.from_pylist([dict(zip(CUSTOMER_ARROW.names, r)) for r in customers], schema=CUSTOMER_ARROW)
    t = pa.Table.from_pylist(
        [dict(zip(TXN_ARROW.names, (a, b, None if x is None else Decimal(x), d, e))) for a, b, x, d, e in txns],
        schema=TXN_ARROW,
    )
    con.register("customers", c)
    con.register("txns", t)
    return con


def norm(rows):
    return sorted(
        (tuple(round(v, 6) if isinstance(v, float) and not math.isnan(v) else v for v in r) for r in rows), key=repr
    )


CHECKS = [
    (lambda c, t: reports.customers_by_age(c), reports.CUSTOMERS_BY_AGE_SQL),
    (reports.customer_totals, reports.CUSTOMER_TOTALS_SQL),
    (reports.customer_summary, reports.CUSTOMER_SUMMARY_SQL),
    (reports.least_active_customers, reports.LEAST_ACTIVE_CUSTOMERS_SQL),
    (reports.customer_summary_sorted, reports.CUSTOMER_SUMMARY_SORTED_SQL),
    (lambda c, t: reports.outlier_countries(c), reports.OUTLIER_COUNTRIES_SQL),
    (reports.age_gender_stats_matched, reports.AGE_GENDER_STATS_MATCHED_SQL),
    (lambda c, t: reports.country_summary(c, t, "drop"), reports.country_summary_matched_sql()),
    (lambda c, t: reports.first_n_customer_totals(c, t, 10), reports.FIRST_N_CUSTOMER_TOTALS_SQL),
    (approx.approx_buyers_by_country, approx.BUYERS_BY_COUNTRY_SQL),
    (approx.approx_buyers_by_age_gender, approx.BUYERS_BY_AGE_GENDER_SQL),
    (lambda c, t: attach(t, c, "cust_id", "keep").select(
        "trans_id", "cust_id", "trans_total", "trans_num_items", "trans_desc",
        "name", "age", "gender", "country_code", "salary"), joins.JOIN_LEFT_SQL),
    (lambda c, t: quality.repeated_ids(t, "trans_id"), quality.DUPLICATE_TRANSACTION_IDS_SQL),
    (lambda c, t: quality.repeated_ids(c, "cust_id"), quality.DUPLICATE_CUSTOMER_IDS_SQL),
    (lambda c, t: quality.orphans(t, c, "cust_id"), quality.ORPHAN_TRANSACTIONS_SQL),
]


@settings(max_examples=12, deadline=None)
@given(st.lists(CUSTOMER, min_size=0, max_size=8), st.lists(TXN, min_size=0, max_size=14))
def test_reports_agree_with_sql_on_random_tables(spark, customers, txns):
    c, t = make_customers(spark, customers), make_txns(spark, txns)
    con = duck(customers, txns)
    for job, sql in CHECKS:
        assert norm(tuple(r) for r in job(c, t).collect()) == norm(con.execute(sql).fetchall()), sql
