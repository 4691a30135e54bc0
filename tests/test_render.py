"""Text layouts of the reports, including nulls, negatives and number formats."""

from __future__ import annotations

from pyspark.sql import functions as F

from conftest import GOLDEN_TXNS, make_customers, make_txns
from spendlens.functions.expressions import double_text, fixed6
from spendlens.plans import render, reports


def lines(df):
    return sorted(r.line for r in df.collect())


def test_golden_lines(customers, txns):
    assert "Cy\t50" in lines(render.customers_by_age_lines(reports.customers_by_age(customers)))
    assert "2,Bob\t3 601.0" in lines(render.customer_totals_lines(reports.customer_totals(customers, txns)))
    assert "1,Ann,100.5\t2,40.000000,1.000000" in lines(
        render.customer_summary_lines(reports.customer_summary(customers, txns))
    )
    assert "1,3\t10.000000,301.000000" in lines(
        render.country_summary_lines(reports.country_summary(customers, txns))
    )
    assert "[10-20),female\t10.000000,30.000000,20.000000" in lines(
        render.age_gender_stats_lines(reports.age_gender_stats(customers, txns))
    )
    assert lines(render.least_active_lines(reports.least_active_customers(customers, txns))) == [
        "(3,Cy)\t1",
        "(5,Ed)\t1",
    ]
    assert "([10-20),female)\t10.0\t30.0\t20.0" in lines(
        render.age_gender_stats_matched_lines(reports.age_gender_stats_matched(customers, txns))
    )


def test_sorted_lines_come_out_in_id_order(customers, txns):
    out = [r.line for r in render.customer_summary_sorted_lines(reports.customer_summary_sorted(customers, txns)).collect()]
    assert out[0] == "1\tAnn\t100.5\t2\t40.0\t1"
    assert [int(line.split("\t")[0]) for line in out] == [1, 2, 3, 4, 5, 10]


def test_unknown_customer_lines(spark, customers):
    t = make_txns(spark, GOLDEN_TXNS + [(12, 99, "15.0", 1, "x"), (13, None, "1.5", None, "y")])
    assert {"99,null\t1 15.0", "null,null\t1 1.5"} <= set(
        lines(render.customer_totals_lines(reports.customer_totals(customers, t)))
    )
    summary = set(lines(render.customer_summary_lines(reports.customer_summary(customers, t))))
    assert {"99,null\t1,15.000000,1.000000", "null,null\t1,1.500000,null"} <= summary


def test_null_fields_in_tuple_and_tab_layouts(spark):
    c = make_customers(spark, [(1, None, 25, None, 1, None)])
    t = make_txns(spark, [(1, 1, None, 3, "d")])
    assert lines(render.least_active_lines(reports.least_active_customers(c, t))) == ["(1,)\t1"]
    assert lines(render.age_gender_stats_matched_lines(reports.age_gender_stats_matched(c, t))) == [
        "([20-30),)\t\t\t"
    ]
    assert lines(render.customer_summary_sorted_lines(reports.customer_summary_sorted(c, t))) == ["1\t\t\t1\t\t3"]
    assert lines(render.age_gender_stats_lines(reports.age_gender_stats(c, t))) == ["[20-30),null\tnull,null,null"]


def test_number_formats(spark):
    values = [601.0, 1.0e7, 9999999.0, 0.001, 2.5e-4, -12.5, 1234.5677, 0.0, 12345678.91]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r.t for r in df.select(double_text(F.col("x")).alias("t")).collect()]
    assert got == ["601.0", "1.0E7", "9999999.0", "0.001", "2.5E-4", "-12.5", "1234.5677", "0.0", "1.234567891E7"]
    six = [r.t for r in df.select(fixed6(F.col("x")).alias("t")).collect()]
    assert six[0] == "601.000000" and six[1] == "10000000.000000" and six[5] == "-12.500000"
    halves = spark.createDataFrame([(0.0000005,), (-0.0000015,), (2.0000025,)], "x double")
    assert [r.t for r in halves.select(fixed6(F.col("x")).alias("t")).collect()] == [
        "0.000001",
        "-0.000002",
        "2.000003",
    ]
