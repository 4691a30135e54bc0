"""Global positions and the numeric line sort, checked against a brute-force sort."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import functions as F

from conftest import make_lines
from spendlens.operators.ordering import sort_lines_numeric, with_positions

T0 = dt.datetime(2026, 3, 1)


def numeric_sort_key(line: str):
    match = re.match(r" *([0-9]+)", line)
    return (int(match.group(1)) if match else 0, line)


def test_positions_are_a_dense_global_order(spark):
    df = spark.range(0, 5000, numPartitions=7).select((F.col("id") * 7919 % 5003).alias("v"))
    got = with_positions(df, [F.col("v")]).collect()
    assert sorted(r.position for r in got) == list(range(1, 5001))
    by_position = [r.v for r in sorted(got, key=lambda r: r.position)]
    assert by_position == sorted(by_position)


def test_a_hot_value_spreads_and_still_numbers_densely(spark):
    hot = spark.range(0, 3000, numPartitions=4).select(F.lit(1).alias("v"))
    rest = spark.range(0, 2000, numPartitions=4).select((F.col("id") + 2).alias("v"))
    got = with_positions(hot.unionByName(rest), [F.col("v")]).collect()
    ordered = [r.v for r in sorted(got, key=lambda r: r.position)]
    assert ordered[:3000] == [1] * 3000 and ordered[3000:] == list(range(2, 2002))
    assert sorted(r.position for r in got) == list(range(1, 5001))


def test_sort_lines_numeric_matches_brute_force(spark):
    # Made-up landed lines with the odd shapes a numeric sort must handle.
    raw = ["10,a", "9,b", "  7,c", "007,d", "", "ID,Name", "x", "0,z", "123456789012345678901234567890,big",
           "9,b", "9,a", " 9,a", "18446744073709551616,huge", "3.5,f", "-4,neg"]
    df = make_lines(spark, [("f", i, line, T0) for i, line in enumerate(raw)])
    got = [(r.position, r.line) for r in sort_lines_numeric(df).collect()]
    assert sorted(p for p, _ in got) == list(range(1, len(raw) + 1))
    assert [line for _, line in sorted(got)] == sorted(raw, key=numeric_sort_key)


def test_positions_of_empty_and_single_row_inputs(spark):
    empty = spark.range(0).select(F.col("id").alias("v"))
    assert with_positions(empty, [F.col("v")]).count() == 0
    one = spark.range(1).select(F.lit("x").alias("v"))
    assert [tuple(r) for r in with_positions(one, [F.col("v")]).collect()] == [(1, "x")]
