"""Monitoring of landed files: how late and how often they land, and what gets rejected.

Both views aggregate the landed-line tables by file (or by day and reason), so they are
one partial aggregation and one small shuffle whatever the number of lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.sources.lines import (
    BATCH_DAY_SQL,
    QUARANTINE_CUSTOMER_LINES_SQL,
    QUARANTINE_TRANSACTION_LINES_SQL,
    Layout,
    batch_day,
    quarantine,
)

def utc_date(ts) -> F.Column:
    """The calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def landing_lag(lines: DataFrame, table_name: str) -> DataFrame:
    """One row per landed file: its batch day, first and last landing, how many times it
    landed, its distinct line count, and how many days after its batch day it first landed
    (landing dates are taken in UTC).
    """
    per_file = lines.groupBy("file_name").agg(
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
        F.count_distinct("landed_at").alias("landings"),
        F.count_distinct("line_no").alias("num_lines"),
    )
    day = batch_day(F.col("file_name"))
    return per_file.select(
        F.lit(table_name).alias("table_name"),
        "file_name",
        day.alias("batch_day"),
        "first_landed_at",
        "last_landed_at",
        "landings",
        "num_lines",
        F.date_diff(utc_date(F.col("first_landed_at")), day).alias("days_late"),
    )


_LANDING_LAG_SELECT = """
SELECT '{table}' AS table_name, file_name,
       {day} AS batch_day, MIN(landed_at) AT TIME ZONE 'UTC' AS first_landed_at, MAX(landed_at) AT TIME ZONE 'UTC' AS last_landed_at,
       COUNT(DISTINCT landed_at) AS landings, COUNT(DISTINCT line_no) AS num_lines,
       CAST(CAST(MIN(landed_at) AT TIME ZONE 'UTC' AS DATE) - {day} AS INTEGER) AS days_late
FROM {table} GROUP BY file_name"""

# Landing lag of both landed-line tables in plain SQL, used as a test.
LANDING_LAG_SQL = " UNION ALL ".join(
    _LANDING_LAG_SELECT.format(table=t, day=BATCH_DAY_SQL) for t in ("customer_lines", "txn_lines")
)


def quarantine_summary(lines: DataFrame, layout: Layout, table_name: str) -> DataFrame:
    """Rejected landed lines per batch day and reason: line count (repeats kept) and files."""
    rejected = quarantine(lines, layout)
    return rejected.groupBy(batch_day(F.col("file_name")).alias("batch_day"), "reason").agg(
        F.count(F.lit(1)).alias("num_lines"), F.count_distinct("file_name").alias("num_files")
    ).select(F.lit(table_name).alias("table_name"), "batch_day", "reason", "num_lines", "num_files")


_QUARANTINE_SUMMARY_SELECT = """
SELECT '{table}' AS table_name,
       {day} AS batch_day, reason, COUNT(*) AS num_lines, COUNT(DISTINCT file_name) AS num_files
FROM ({rejected}) GROUP BY batch_day, reason"""

# Rejected lines per batch day and reason in plain SQL, used as a test.
QUARANTINE_SUMMARY_SQL = " UNION ALL ".join(
    _QUARANTINE_SUMMARY_SELECT.format(table=table, rejected=rejected, day=BATCH_DAY_SQL)
    for table, rejected in (
        ("customer_lines", QUARANTINE_CUSTOMER_LINES_SQL),
        ("txn_lines", QUARANTINE_TRANSACTION_LINES_SQL),
    )
)
