"""The nightly refresh: one version of tables and reports at a time, whatever fails."""

from __future__ import annotations

from datetime import datetime

import pytest
from conftest import make_lines, rows_of

from spendlens.operators.merge import upsert_customers, upsert_transactions
from spendlens.plans import jobs, run
from spendlens.sources.versions import published_folder, read_published

LANDED = datetime(2026, 3, 2)


def landed_lines(spark):
    """Made-up lines: a moved customer, a new one, an unknown buyer and two bad lines."""
    customers = ["2,Bob,21,male,3,2100.0", "11,Kim,30,female,10,10.0", "x,bad,1,male,1,1.0"]
    txns = ["5,2,1.0,1,corrected", "12,11,77.5,2,new", "13,999,5.0,1,unknown buyer", "14,1"]
    numbered = lambda name, lines: [(f"in/2026-03-02/{name}.csv", i, line, LANDED) for i, line in enumerate(lines)]
    return make_lines(spark, numbered("c", customers)), make_lines(spark, numbered("t", txns))


def test_jobs_replace_what_they_published(spark, customers, txns, out_dir):
    customer_lines, txn_lines = landed_lines(spark)
    folder, root = f"{out_dir}/tables", f"{out_dir}/published"
    for name, table in {"customers": customers, "txns": txns, "customer_lines": customer_lines, "txn_lines": txn_lines}.items():
        table.write.parquet(f"{folder}/{name}.parquet")
    for _ in range(2):
        merged = jobs.upsert_transactions(spark, folder, f"{root}/txns")
        assert rows_of(merged) == rows_of(read_published(spark, f"{root}/txns")) == rows_of(upsert_transactions(txns, txn_lines))
        rejected = jobs.quarantine_bad_transaction_lines(spark, folder, f"{root}/rejected")
        assert [r.reason for r in rejected.collect()] == ["field_count"]
        shown = jobs.customer_summary_sorted_lines(spark, folder, f"{root}/sorted").collect()
        latest = published_folder(spark, f"{root}/sorted")
        written = [r.value for r in spark.read.text(f"{latest}/lines").collect()]
        assert sorted(written) == sorted(r.line for r in shown) and len(written) == 6
    assert published_folder(spark, f"{root}/txns").endswith("version=2")
