"""Physical plans: pushed filters, pruned scans, where the shuffles are, no Python."""

from __future__ import annotations

import contextlib
import inspect
import io

import pytest

from spendlens.plans import jobs, run

# Jobs that write or stream when called; their plans are covered by the others.
EAGER = {
    "ingest_customer_lines",
    "ingest_transaction_lines",
    "upsert_customers",
    "upsert_transactions",
    "sink_csv_customers",
    "generate_tables",
    "run_reports",
    "sort_lines_numeric",
    "orphan_transactions",
    "stream_ingest_transactions",
    "stream_upsert_customers",
    "stream_customer_totals",
    "stream_country_spans",
    "stream_age_gender_stats",
}
LAZY_JOBS = sorted(
    name
    for name, fn in vars(jobs).items()
    if inspect.isfunction(fn)
    and not name.startswith("_")
    and fn.__module__ == jobs.__name__
    and list(inspect.signature(fn).parameters)[:2] == ["spark", "folder"]
    and name not in EAGER
)


def plan_of(df, mode="simple") -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain(mode)
    return buffer.getvalue()


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.01"


def test_age_filter_reaches_the_scan_without_a_shuffle(spark, folder):
    plan = plan_of(jobs.customers_by_age(spark, folder))
    assert "Exchange" not in plan
    assert "PushedFilters: [IsNotNull(age), GreaterThanOrEqual(age,20), LessThanOrEqual(age,50)]" in plan
    assert "ReadSchema: struct<name:string,age:int>" in plan


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_no_python_evaluation(spark, folder, name):
    plan = plan_of(getattr(jobs, name)(spark, folder))
    assert not [node for node in PYTHON_NODES if node in plan]


@pytest.mark.parametrize("name", sorted(run.REPORTS))
def test_no_python_evaluation_in_report_lines(spark, folder, name):
    plan = plan_of(run.REPORTS[name].render(getattr(jobs, name)(spark, folder)))
    assert "Scan parquet" in plan or "FileScan parquet" in plan
    assert not [node for node in PYTHON_NODES if node in plan]


def test_reports_aggregate_transactions_before_the_join(spark, folder):
    plan = plan_of(jobs.customer_summary(spark, folder))
    txns_scan = [line for line in plan.splitlines() if "txns.parquet" in line][0]
    assert "ReadSchema: struct<cust_id:bigint,trans_total:decimal(18,2),trans_num_items:int>" in txns_scan
    assert "partial_count(1)" in plan and "partial_sum(trans_total" in plan
    join_at = plan.index("Join")
    assert "HashAggregate(keys=[cust_id" in plan[join_at:]


def test_group_sizes_and_orphans_leave_the_large_side_unshuffled(spark, folder):
    plan = plan_of(jobs.customers_with_country_size(spark, folder))
    assert "BroadcastHashJoin" in plan
    assert "Exchange hashpartitioning(coalesce(country_code" not in plan
    orphan_plan = plan_of(jobs.orphan_transactions(spark, folder))
    assert "Exchange hashpartitioning(cust_id" not in orphan_plan
    assert "LeftSemi" in orphan_plan


def test_numbered_sort_has_no_single_partition_sort_of_rows(spark, folder):
    plan = plan_of(jobs.sort_lines_numeric(spark, folder))
    before_offsets = plan.split("BroadcastExchange")[0]
    assert "SinglePartition" not in before_offsets
