"""Command line for every batch job over a folder of tables.

Example::

    python -m spendlens.plans.cli upsert_transactions --folder /data --out /tables/txns_merged
    python -m spendlens.plans.cli --list

Runs the named job of ``spendlens.plans.jobs`` on the folder (``customers.parquet``,
``txns.parquet``, ``customer_lines.parquet``, ``txn_lines.parquet``) and writes its
result as Parquet to ``--out``, replacing earlier output.
"""

from __future__ import annotations

import argparse
import inspect

from spendlens.plans import jobs
from spendlens.session import build_session


def available_jobs() -> dict:
    """The public jobs taking ``(spark, folder)``, by name."""
    found = {}
    for name, fn in vars(jobs).items():
        if inspect.isfunction(fn) and not name.startswith("_") and fn.__module__ == jobs.__name__:
            if list(inspect.signature(fn).parameters)[:2] == ["spark", "folder"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    known = available_jobs()
    parser = argparse.ArgumentParser(description="Run a batch job over a folder of tables.")
    parser.add_argument("job", nargs="?", choices=sorted(known))
    parser.add_argument("--folder", help="folder holding the four tables")
    parser.add_argument("--out", help="output folder for the result (Parquet)")
    parser.add_argument("--list", action="store_true", help="list the jobs and what they do")
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    if args.list or not args.job:
        for name in sorted(known):
            print(f"{name}: {(known[name].__doc__ or '').strip().splitlines()[0]}")
        return
    if not (args.folder and args.out):
        parser.error("--folder and --out are required to run a job")
    spark = build_session(f"spendlens-{args.job}", master=args.master)
    result = known[args.job](spark, args.folder)
    result.write.mode("overwrite").parquet(args.out)
    print(f"{args.job}: {spark.read.parquet(args.out).count()} rows written to {args.out}")


if __name__ == "__main__":
    main()
