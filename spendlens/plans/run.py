"""Command-line runner for the nine reports.

Example::

    python -m spendlens.plans.run customer_totals \\
        --customers /data/customers.parquet --txns /data/txns.parquet --out /reports

Each report reads the two tables (Parquet, or headerless comma-delimited text with
``--text``), writes its text lines to ``<out>/<report>`` replacing earlier output, and
prints what the report shows on screen (the ten lowest ids of customer_totals, the last
ten outlier countries). Parameters are ``--param name=value``.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.plans import render, reports
from spendlens.session import build_session, checkpoint_dir
from spendlens.sources.lines import CUSTOMER_LAYOUT, TXN_LAYOUT, scan_strict, scan_typed
from spendlens.sources.sinks import read_text_lines, write_lines
from spendlens.sources.tables import CUSTOMERS_SCHEMA, TXNS_SCHEMA, conform, read_customers, read_txns


@dataclass(frozen=True)
class Report:
    """A report: rows from customers (and per-buyer subtotals), and their text layout."""

    compute: Callable[..., DataFrame]
    render: Callable[[DataFrame], DataFrame]
    needs_txns: bool = True


REPORTS: dict[str, Report] = {
    "customers_by_age": Report(
        lambda c, lo=20, hi=50: reports.customers_by_age(c, int(lo), int(hi)),
        render.customers_by_age_lines,
        needs_txns=False,
    ),
    "customer_totals": Report(
        lambda c, sub, on_missing="keep": reports.customer_totals_from(sub, c, on_missing),
        render.customer_totals_lines,
    ),
    "customer_summary": Report(
        lambda c, sub, on_missing="keep": reports.customer_summary_from(sub, c, on_missing),
        render.customer_summary_lines,
    ),
    "country_summary": Report(
        lambda c, sub, on_missing="error": reports.country_summary_from(sub, c, on_missing),
        render.country_summary_lines,
    ),
    "age_gender_stats": Report(
        lambda c, sub, on_missing="error": reports.age_gender_stats_from(sub, c, on_missing),
        render.age_gender_stats_lines,
    ),
    "least_active_customers": Report(lambda c, sub: reports.least_active_from(sub, c), render.least_active_lines),
    "customer_summary_sorted": Report(
        lambda c, sub: reports.customer_summary_sorted_from(sub, c), render.customer_summary_sorted_lines
    ),
    "outlier_countries": Report(
        lambda c, low=2000, high=5000: reports.outlier_countries(c, int(low), int(high)),
        render.outlier_countries_lines,
        needs_txns=False,
    ),
    "age_gender_stats_matched": Report(
        lambda c, sub: reports.age_gender_stats_from(sub, c, "drop"), render.age_gender_stats_matched_lines
    ),
}


def shared_subtotals(txns: DataFrame) -> DataFrame:
    """Per-buyer subtotals computed once and checkpointed, for running several reports.

    Every report that reads transactions starts from these subtotals, so a run of all
    reports scans the transactions once instead of once per report.
    """
    checkpoint_dir(txns.sparkSession)
    return reports.buyer_subtotals(txns).checkpoint(eager=True)


def read_input(spark: SparkSession, path: str, kind: str, text: bool, strict: bool) -> DataFrame:
    """A typed table from Parquet, or from delimited text (strict or lenient rules)."""
    if not text:
        return read_customers(spark, path) if kind == "customers" else read_txns(spark, path)
    layout, schema = (CUSTOMER_LAYOUT, CUSTOMERS_SCHEMA) if kind == "customers" else (TXN_LAYOUT, TXNS_SCHEMA)
    scan = scan_strict if strict else scan_typed
    return conform(scan(read_text_lines(spark, path), layout), schema)


def run_report(
    name: str,
    customers: DataFrame,
    txns: DataFrame | None,
    out: str,
    params: dict | None = None,
    subtotals: DataFrame | None = None,
) -> DataFrame:
    """Compute one report, write its lines to ``out`` (replacing it) and return the computed rows.

    Pass ``subtotals`` (from ``shared_subtotals``) to reuse one pass over the transactions.
    """
    report = REPORTS[name]
    if report.needs_txns:
        if subtotals is None:
            subtotals = reports.buyer_subtotals(txns)
        rows = report.compute(customers, subtotals, **(params or {}))
    else:
        rows = report.compute(customers, **(params or {}))
    # computed in full before the earlier output is replaced, so a failing report leaves it alone
    checkpoint_dir(rows.sparkSession)
    rows = rows.checkpoint()
    write_lines(report.render(rows), out)
    return rows


def screen_lines(name: str, rows: DataFrame, n: int = 10) -> DataFrame:
    """What a report shows after it runs: a bounded preview of its lines."""
    if name == "customer_totals":
        order = [F.col("cust_id").asc_nulls_first(), F.col("name").asc_nulls_first()]
        return render.customer_totals_lines(rows.orderBy(*order).limit(n))
    if name == "outlier_countries":
        return render.outlier_countries_lines(reports.last_n(rows, "country_code", n))
    return REPORTS[name].render(rows).limit(n)


def _parse_params(pairs: list[str]) -> dict:
    params = {}
    for pair in pairs:
        key, _, value = pair.partition("=")
        params[key] = value
    return params


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Run customer and transaction reports.")
    parser.add_argument("reports", nargs="+", choices=sorted(REPORTS) + ["all"])
    parser.add_argument("--customers", required=True)
    parser.add_argument("--txns", required=True)
    parser.add_argument("--out", required=True, help="folder; each report writes <out>/<report>")
    parser.add_argument("--text", action="store_true", help="inputs are headerless comma-delimited text")
    parser.add_argument("--strict", action="store_true", help="with --text, fail on any malformed line")
    parser.add_argument("--param", action="append", default=[], help="name=value, e.g. lo=30")
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    spark = build_session("spendlens-reports", master=args.master)
    customers = read_input(spark, args.customers, "customers", args.text, args.strict)
    txns = read_input(spark, args.txns, "txns", args.text, args.strict)
    params = _parse_params(args.param)
    names = sorted(REPORTS) if "all" in args.reports else args.reports
    several = sum(REPORTS[name].needs_txns for name in names) > 1
    subtotals = shared_subtotals(txns) if several else None
    failed = []
    for name in names:
        accepted = REPORTS[name].compute.__code__.co_varnames
        print(f"== {name}")
        try:
            rows = run_report(name, customers, txns, f"{args.out.rstrip('/')}/{name}",
                              {k: v for k, v in params.items() if k in accepted}, subtotals)
        except PySparkException as error:
            failed.append(name)
            print(f"failed: {str(error).splitlines()[0]}")
            continue
        for row in screen_lines(name, rows).collect():
            print(row.line)
    if failed:
        raise SystemExit(f"reports failed: {', '.join(failed)}")


if __name__ == "__main__":
    main()
