"""Delimited text round trips, the report runner and the table generator."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from conftest import  make_txns
from spendlens.plans import run
from spendlens.sources import generate
from spendlens.sources.lines import TXN_LAYOUT


def test_run_report_writes_lines_and_replaces_output(spark, customers, txns, out_dir):
    target = f"{out_dir}/customer_totals"
    run.run_report("customer_totals", customers, txns, target)
    run.run_report("customer_totals", customers, txns, target)
    written = sorted(r.value for r in spark.read.text(target).collect())
    assert len(written) == 6 and "2,Bob\t3 601.0" in written
    rows = run.REPORTS["customer_totals"].compute(customers, run.shared_subtotals(txns))
    preview = [r.line for r in run.screen_lines("customer_totals", rows, 2).collect()]
    assert preview == ["1,Ann\t2 40.0", "2,Bob\t3 601.0"]


def test_generator_is_deterministic_and_in_domain(spark):
    a = generate.generate_customers(spark, 2000, seed=7, partitions=3)
    b = generate.generate_customers(spark, 2000, seed=7, partitions=11)
    assert a.exceptAll(b).count() == 0
    stats = a.agg(
        F.min("age"), F.max("age"), F.min("country_code"), F.max("country_code"), F.min("salary"), F.max("salary"),
        F.min(F.length("name")), F.max(F.length("name")), F.countDistinct("cust_id"),
        F.count_if(~F.col("gender").isin("male", "female")),
    ).first()
    assert tuple(stats) == (10, 70, 1, 10, stats[4], stats[5], 10, 20, 2000, 0)
    assert 100.0 <= stats[4] and stats[5] <= 10000.0
    t = generate.generate_transactions(spark, 5000, 2000, seed=7)
    s = t.agg(F.min("cust_id"), F.max("cust_id"), F.min("trans_total"), F.max("trans_total"),
              F.min("trans_num_items"), F.max("trans_num_items"), F.min(F.length("trans_desc")),
              F.max(F.length("trans_desc"))).first()
    assert 1 <= s[0] and s[1] <= 2000 and 10 <= s[2] and s[3] <= 1000 and 20 <= s[6] and s[7] <= 50
    assert (s[4], s[5]) == (1, 10)
    assert t.where(F.col("trans_total") != F.round("trans_total")).count() == 0


def test_strict_report_writes_nothing_when_a_buyer_is_unknown(spark, customers, out_dir):
    import glob

    from conftest import GOLDEN_TXNS

    orphaned = make_txns(spark, GOLDEN_TXNS + [(12, 99, "15.0", 1, "x")])
    target = f"{out_dir}/country_summary"
    with pytest.raises(PySparkException, match="cust_id=99"):
        run.run_report("country_summary", customers, orphaned, target)
    assert not glob.glob(f"{target}/part-*")
    rows = run.run_report("country_summary", customers, orphaned, target, {"on_missing": "drop"})
    assert rows.count() == 3 and glob.glob(f"{target}/part-*")
