"""Command-line runner for the streaming jobs.

Examples::

    python -m spendlens.streaming.run ingest --lines /landing/transactions \\
        --table /tables/txns_landed --quarantine /tables/txns_rejected --checkpoint /ckpt/ingest
    python -m spendlens.streaming.run upsert --lines /landing/customers --customers /data/customers.parquet \\
        --table /state/customers --quarantine /tables/customers_rejected --checkpoint /ckpt/upsert
    python -m spendlens.streaming.run report country_spans customer_totals --lines /landing/transactions \\
        --customers /data/customers.parquet --table /tables/txns_landed --quarantine /tables/txns_rejected \\
        --state /reports --checkpoint /ckpt/reports

``--every 1m`` keeps a job running on a timer; without it the job processes what has
landed and stops. Progress lives in ``--checkpoint``, so a stopped job resumes where it
left off.
"""

from __future__ import annotations

import argparse

from spendlens.session import build_session
from spendlens.sources.lines import CUSTOMER_LAYOUT, TXN_LAYOUT
from spendlens.sources.tables import read_customers
from spendlens.streaming import ingest, reports


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Run a streaming ingest, upsert or report job.")
    parser.add_argument("job", choices=["ingest", "ingest-customers", "upsert", "report"])
    parser.add_argument("report", nargs="*", help=f"reports to keep current: {', '.join(reports.STREAM_REPORTS)}")
    parser.add_argument("--lines", required=True, help="landing folder of line files")
    parser.add_argument("--pattern", default="*.parquet", help="file name pattern inside the landing folder")
    parser.add_argument("--customers", help="customers table (Parquet), for upsert and report")
    parser.add_argument("--table", required=True, help="output table folder")
    parser.add_argument("--quarantine", required=True, help="folder for rejected lines")
    parser.add_argument("--state", help="folder of the reports")
    parser.add_argument("--checkpoint", required=True)
    parser.add_argument("--every", help="processing-time trigger such as '1 minute'; default: run once")
    parser.add_argument("--max-files", type=int, default=None, help="files per micro-batch")
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    unknown = set(args.report) - set(reports.STREAM_REPORTS)
    if args.job == "report" and (unknown or not args.report or not args.state):
        parser.error("name the reports to keep current, and their folder with --state")
    if args.job in ("upsert", "report") and not args.customers:
        parser.error("--customers is required for this job")

    spark = build_session("spendlens-stream", master=args.master)
    lines = ingest.read_lines_stream(spark, args.lines, args.pattern, args.max_files)
    timing = {"available_now": args.every is None, "processing_time": args.every}
    if args.job in ("ingest", "ingest-customers"):
        layout = TXN_LAYOUT if args.job == "ingest" else CUSTOMER_LAYOUT
        query = ingest.start_ingest(lines, layout, args.table, args.quarantine, args.checkpoint, **timing)
    elif args.job == "upsert":
        customers = read_customers(spark, args.customers)
        query = ingest.start_customer_upsert(
            lines, customers, args.table, args.quarantine, args.checkpoint, **timing
        )
    else:
        customers = read_customers(spark, args.customers)
        query = reports.start_report_stream(
            lines, customers, args.report, args.table, args.quarantine, args.state, args.checkpoint, **timing
        )
    reports.run_until_caught_up(query)


if __name__ == "__main__":
    main()
