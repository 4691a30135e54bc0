"""Runnable jobs: each takes a session and a folder of Parquet tables and returns a DataFrame.

The folder holds ``customers``, ``txns``, ``customer_lines`` and ``txn_lines`` (one
``<name>.parquet`` each). Jobs that publish a table or text lines return what they wrote. They take the
``root`` of the output, whose last version they replace (see ``sources.versions``); by default that is
a fresh folder under the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.functions.expressions import age_range
from spendlens.operators import anonymity, approx, history, merge, ordering, outliers, quality, segments
from spendlens.operators.filters import outside_band
from spendlens.operators.joins import attach_group_size, attach_rows
from spendlens.plans import buyers, monitoring, reconciliation, refresh, render, reports, run, sales
from spendlens.session import scratch_path, table_path
from spendlens.sources import generate, ingest, lines, sinks
from spendlens.sources.files import is_folder
from spendlens.sources.lines import CUSTOMER_LAYOUT, TXN_LAYOUT
from spendlens.sources.tables import CUSTOMER_ATTRIBUTES, CUSTOMER_COLUMNS, TXN_COLUMNS, Tables
from spendlens.sources.versions import publish_lines, publish_table
from spendlens.streaming import ingest as stream_ingest
from spendlens.streaming import rejected
from spendlens.streaming import reports as stream_reports


def _tables(spark: SparkSession, folder: str) -> Tables:
    return Tables(spark, folder)


# --- the nine reports -------------------------------------------------------------


def customers_by_age(spark: SparkSession, folder: str) -> DataFrame:
    """Name and age of every customer aged 20 to 50, both ends included."""
    return reports.customers_by_age(_tables(spark, folder).customers)


def customer_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per buyer: transaction count and exact spend; unknown buyers kept under a null name."""
    t = _tables(spark, folder)
    return reports.customer_totals(t.customers, t.txns)


def customer_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per buyer: salary, count, exact spend and smallest basket; unknown buyers kept."""
    t = _tables(spark, folder)
    return reports.customer_summary(t.customers, t.txns)


def country_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per country: all its customers, smallest and largest amount; fails on an unknown buyer."""
    t = _tables(spark, folder)
    return reports.country_summary(t.customers, t.txns)


def age_gender_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per age decade and gender: min, max and mean amount; fails on an unknown buyer."""
    t = _tables(spark, folder)
    return reports.age_gender_stats(t.customers, t.txns)


def least_active_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Every matched buyer tied for the fewest transactions with an id."""
    t = _tables(spark, folder)
    return reports.least_active_customers(t.customers, t.txns)


def customer_summary_sorted(spark: SparkSession, folder: str) -> DataFrame:
    """Per matched buyer: salary, count, spend, smallest basket, in customer id order."""
    t = _tables(spark, folder)
    return reports.customer_summary_sorted(t.customers, t.txns)


def outlier_countries(spark: SparkSession, folder: str) -> DataFrame:
    """Country codes with more than 5,000 or fewer than 2,000 customer rows."""
    return reports.outlier_countries(_tables(spark, folder).customers)


def age_gender_stats_matched(spark: SparkSession, folder: str) -> DataFrame:
    """Per age decade and gender: min, max and mean amount of matched transactions."""
    t = _tables(spark, folder)
    return reports.age_gender_stats_matched(t.customers, t.txns)


def first_n_customer_totals(spark: SparkSession, folder: str) -> DataFrame:
    """The ten customer_totals rows with the lowest ids, ranked."""
    t = _tables(spark, folder)
    return reports.first_n_customer_totals(t.customers, t.txns)


def last_n_outlier_countries(spark: SparkSession, folder: str) -> DataFrame:
    """The last ten outlier countries in ascending code order."""
    return reports.last_n_outlier_countries(_tables(spark, folder).customers)


def customer_counts_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Customer rows per country code, null being one code."""
    return reports.country_counts(_tables(spark, folder).customers)


# --- report text lines --------------------------------------------------------------


def customers_by_age_lines(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Publish customers_by_age as name<TAB>age lines."""
    lines = render.customers_by_age_lines(customers_by_age(spark, folder))
    return publish_lines(lines, root or scratch_path(spark, "customers-by-age-lines"))


def customer_totals_lines(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Publish customer_totals as id,name<TAB>count sum lines."""
    lines = render.customer_totals_lines(customer_totals(spark, folder))
    return publish_lines(lines, root or scratch_path(spark, "customer-totals-lines"))


def customer_summary_lines(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Publish customer_summary as id,name,salary<TAB>count,sum,min lines, six decimals."""
    lines = render.customer_summary_lines(customer_summary(spark, folder))
    return publish_lines(lines, root or scratch_path(spark, "customer-summary-lines"))


def country_summary_lines(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Publish country_summary (unknown buyers dropped) as country,count<TAB>min,max lines."""
    t = _tables(spark, folder)
    lines = render.country_summary_lines(reports.country_summary(t.customers, t.txns, on_missing="drop"))
    return publish_lines(lines, root or scratch_path(spark, "country-summary-lines"))


def age_gender_stats_lines(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Publish age_gender_stats (unknown buyers dropped) as label,gender<TAB>min,max,avg lines."""
    t = _tables(spark, folder)
    lines = render.age_gender_stats_lines(reports.age_gender_stats(t.customers, t.txns, on_missing="drop"))
    return publish_lines(lines, root or scratch_path(spark, "age-gender-stats-lines"))


def least_active_lines(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Publish least_active_customers as (id,name)<TAB>count lines."""
    lines = render.least_active_lines(least_active_customers(spark, folder))
    return publish_lines(lines, root or scratch_path(spark, "least-active-lines"))


def customer_summary_sorted_lines(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Publish customer_summary_sorted as tab-separated lines in id order."""
    lines = render.customer_summary_sorted_lines(customer_summary_sorted(spark, folder))
    return publish_lines(lines, root or scratch_path(spark, "customer-summary-sorted-lines"))


def age_gender_stats_matched_lines(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Publish age_gender_stats_matched as (label,gender)<TAB>min<TAB>max<TAB>avg lines."""
    lines = render.age_gender_stats_matched_lines(age_gender_stats_matched(spark, folder))
    return publish_lines(lines, root or scratch_path(spark, "age-gender-stats-matched-lines"))


# --- joins ---------------------------------------------------------------------------

_JOINED_COLUMNS = TXN_COLUMNS + CUSTOMER_ATTRIBUTES


def _join(spark: SparkSession, folder: str, on_missing: str) -> DataFrame:
    t = _tables(spark, folder)
    joined = attach_rows(t.txns, t.customers, "cust_id", on_missing, name_in_error=["trans_id"])
    return joined.select(*_JOINED_COLUMNS)


def join_broadcast_inner(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions with their customers' attributes; unknown buyers dropped."""
    return _join(spark, folder, "drop")


def join_lookup_left(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions with their customers' attributes; unknown buyers kept with nulls."""
    return _join(spark, folder, "keep")


def join_lookup_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions with their customers' attributes; fails on any unknown buyer."""
    return _join(spark, folder, "error")


def customers_with_country_size(spark: SparkSession, folder: str) -> DataFrame:
    """Every customer row with the number of customer rows in its country."""
    customers = _tables(spark, folder).customers
    return attach_group_size(customers, customers, "country_code").select(*CUSTOMER_COLUMNS, "num_customers")


def customers_with_age_range(spark: SparkSession, folder: str) -> DataFrame:
    """Every customer row with its age-decade label."""
    customers = _tables(spark, folder).customers
    return customers.select(*CUSTOMER_COLUMNS, age_range(F.col("age")).alias("age_range"))


# --- quality -------------------------------------------------------------------------


def dedupe_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """The transactions table without exactly repeated rows."""
    return quality.dedupe_rows(_tables(spark, folder).txns)


def duplicate_customer_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Customer ids on several rows, with row and distinct-version counts."""
    return quality.repeated_ids(_tables(spark, folder).customers, "cust_id")


def duplicate_transaction_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Transaction ids on several rows, with row and distinct-version counts."""
    return quality.repeated_ids(_tables(spark, folder).txns, "trans_id")


def orphan_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions naming no known customer, with the reason."""
    t = _tables(spark, folder)
    return quality.orphans(t.txns, t.customers, "cust_id")


def column_null_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row and null counts of every column of both published tables."""
    t = _tables(spark, folder)
    return quality.null_counts(t.customers, "customers").unionByName(quality.null_counts(t.txns, "txns"))


def approx_buyers_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct buying customers per country."""
    t = _tables(spark, folder)
    return approx.approx_buyers_by_country(t.customers, t.txns)


def approx_buyers_by_age_gender(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct buying customers per age decade and gender."""
    t = _tables(spark, folder)
    return approx.approx_buyers_by_age_gender(t.customers, t.txns)


# --- landed lines --------------------------------------------------------------------


def scan_strict_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Landed customer lines parsed strictly; fails naming a bad line."""
    return lines.scan_strict(_tables(spark, folder).customer_lines, CUSTOMER_LAYOUT)


def scan_strict_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Landed transaction lines parsed strictly; fails naming a bad line."""
    return lines.scan_strict(_tables(spark, folder).txn_lines, TXN_LAYOUT)


def scan_typed_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Landed customer lines with unparsable fields as null."""
    return lines.scan_typed(_tables(spark, folder).customer_lines, CUSTOMER_LAYOUT)


def scan_typed_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Landed transaction lines with unparsable fields as null."""
    return lines.scan_typed(_tables(spark, folder).txn_lines, TXN_LAYOUT)


def scan_untyped_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Landed customer lines as six text fields, unconverted."""
    return lines.scan_untyped(_tables(spark, folder).customer_lines, CUSTOMER_LAYOUT)


def scan_untyped_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Landed transaction lines as five text fields, unconverted."""
    return lines.scan_untyped(_tables(spark, folder).txn_lines, TXN_LAYOUT)


def quarantine_bad_customer_lines(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Publish the landed customer lines that the strict rules reject, with the reason."""
    rejected_lines = lines.quarantine(_tables(spark, folder).customer_lines, CUSTOMER_LAYOUT)
    return publish_table(rejected_lines, root or scratch_path(spark, "rejected-customers"))


def quarantine_bad_transaction_lines(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Publish the landed transaction lines that the strict rules reject, with the reason."""
    rejected_lines = lines.quarantine(_tables(spark, folder).txn_lines, TXN_LAYOUT)
    return publish_table(rejected_lines, root or scratch_path(spark, "rejected-transactions"))


def split_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Landed transaction lines split into their comma-separated fields."""
    return lines.split_fields(_tables(spark, folder).txn_lines)


def outlier_countries_raw(
    spark: SparkSession, folder: str, low: int = 2000, high: int = 5000, root: str | None = None
) -> DataFrame:
    """Publish the outlier countries of the raw landed lines, the country field taken as text, one a line."""
    raw = lines.scan_untyped(_tables(spark, folder).customer_lines, CUSTOMER_LAYOUT)
    counts = raw.groupBy("country_code").agg(F.count("id").alias("_n"))
    codes = counts.where(outside_band(F.col("_n"), low, high)).select(F.col("country_code").alias("line"))
    written = publish_lines(codes, root or scratch_path(spark, "outlier-countries-raw"))
    return written.select(F.col("line").alias("country_code"))


OUTLIER_COUNTRIES_RAW_SQL = f"""
SELECT country_code FROM ({lines.SCAN_UNTYPED_CUSTOMERS_SQL})
GROUP BY country_code HAVING COUNT(id) > 5000 OR COUNT(id) < 2000
"""


def sort_lines_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Landed customer lines numbered in numeric-line-sort order."""
    return ordering.sort_lines_numeric(_tables(spark, folder).customer_lines)


def _publish_ingest(spark: SparkSession, source: DataFrame, layout, name: str) -> DataFrame:
    table = scratch_path(spark, name)
    ingest.publish_ingest(source, layout, table, scratch_path(spark, f"{name}-quarantine"))
    return spark.read.parquet(table)


def ingest_customer_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Valid landed customer lines published once per source line; returns the table."""
    return _publish_ingest(spark, _tables(spark, folder).customer_lines, CUSTOMER_LAYOUT, "customers-ingest")


def ingest_transaction_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Valid landed transaction lines published once per source line; returns the table."""
    return _publish_ingest(spark, _tables(spark, folder).txn_lines, TXN_LAYOUT, "transactions-ingest")


def dedupe_customers_last_wins(spark: SparkSession, folder: str) -> DataFrame:
    """The last valid landed line of every customer id."""
    return merge.dedupe_customers_last_wins(_tables(spark, folder).customer_lines)


def upsert_customers(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Publish the customers with landed restatements and new customers merged in."""
    t = _tables(spark, folder)
    merged = merge.upsert_customers(t.customers, t.customer_lines)
    return publish_table(merged, root or scratch_path(spark, "customers-upsert"))


def upsert_transactions(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Publish the transactions with landed replays and corrections merged in."""
    t = _tables(spark, folder)
    merged = merge.upsert_transactions(t.txns, t.txn_lines)
    return publish_table(merged, root or scratch_path(spark, "transactions-upsert"))


def merge_partial_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per-customer count and spend of published plus landed transactions."""
    t = _tables(spark, folder)
    landed = ingest.landed_amounts(t.txn_lines)
    return merge.merge_partial_totals(merge.spend_subtotals(t.txns), merge.spend_subtotals(landed))


# --- sinks, generator and the report runner ------------------------------------------


def sink_csv_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Write customers as headerless delimited text and return the files read back."""
    customers = _tables(spark, folder).customers
    return sinks.sink_csv_customers(customers, scratch_path(spark, "customers-csv"))


def generate_tables(spark: SparkSession, folder: str, seed: int = 0) -> DataFrame:
    """Generate tables as large as the folder's, publish, reload and profile them.

    The generated tables are written as headerless text, loaded strictly into Parquet
    tables, and profiled."""
    t = _tables(spark, folder)
    n_customers, n_txns = t.customers.count(), t.txns.count()
    root = scratch_path(spark, "generated")
    customers_path, txns_path = f"{root}/customers", f"{root}/transactions"
    generate.publish_generated(spark, n_customers, n_txns, customers_path, txns_path, seed)
    customers, txns = ingest.publish_text_tables(spark, customers_path, txns_path, f"{root}/tables")
    return generate.profile(customers, "customers", "cust_id").unionByName(
        generate.profile(txns, "txns", "trans_id")
    )


def run_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Run all nine reports with their default parameters into fresh output folders.

    The transactions are reduced to per-buyer subtotals once, for all reports. Returns
    one row per report: its status and the number of lines it wrote, counted from the
    written folders. A report whose default is to fail on unknown customers
    reports that failure instead of stopping the others.
    """
    t = _tables(spark, folder)
    root = scratch_path(spark, "reports")
    subtotals = run.shared_subtotals(t.txns)
    statuses = []
    for name in run.REPORTS:
        try:
            run.run_report(name, t.customers, t.txns, f"{root}/{name}", subtotals=subtotals)
            statuses.append((name, "written"))
        except PySparkException as error:
            statuses.append((name, "failed: " + str(error)))
    summary = spark.createDataFrame(statuses, "report string, status string")
    written = spark.read.text(f"{root}/*").select(
        F.regexp_extract(F.col("_metadata.file_path"), r"/([^/]+)/[^/]+$", 1).alias("report")
    )
    counts = written.groupBy("report").agg(F.count(F.lit(1)).alias("num_lines"))
    return summary.join(counts, "report", "left").select(
        "report", "status", F.coalesce("num_lines", F.lit(0)).alias("num_lines")
    )


# --- streaming -----------------------------------------------------------------------


# A backlog is taken in batches of so many landed files.
FILES_PER_BATCH = 1000


def _landed_stream(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """The landed lines of ``table`` as a stream, whether the table is one file or a folder of files."""
    path = table_path(folder, table)
    source, pattern = (path, "*") if is_folder(spark, path) else (folder, f"{table}.parquet")
    return stream_ingest.read_lines_stream(spark, source, pattern, max_files_per_trigger=FILES_PER_BATCH)


def stream_ingest_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the landed transaction lines into a typed table; return the table."""
    root = scratch_path(spark, "stream-ingest-transactions")
    query = stream_ingest.start_ingest(
        _landed_stream(spark, folder, "txn_lines"),
        TXN_LAYOUT,
        f"{root}/table",
        f"{root}/quarantine",
        f"{root}/checkpoint",
    )
    stream_reports.run_until_caught_up(query)
    table = spark.read.schema(stream_ingest.ingest_table_schema(TXN_LAYOUT)).parquet(f"{root}/table")
    return table.select(*lines.FILE_COLUMNS, *TXN_LAYOUT.names)


def stream_upsert_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the landed customer lines into the customers table; return the table."""
    root = scratch_path(spark, "stream-upsert-customers")
    query = stream_ingest.start_customer_upsert(
        _landed_stream(spark, folder, "customer_lines"),
        _tables(spark, folder).customers,
        f"{root}/table",
        f"{root}/quarantine",
        f"{root}/checkpoint",
    )
    stream_reports.run_until_caught_up(query)
    return stream_ingest.current_customers(spark, f"{root}/table").select(*CUSTOMER_COLUMNS)


def _stream_report(spark: SparkSession, folder: str, report: str) -> DataFrame:
    root = scratch_path(spark, f"stream-{report}")
    query = stream_reports.start_report_stream(
        _landed_stream(spark, folder, "txn_lines"),
        _tables(spark, folder).customers,
        [report],
        f"{root}/table",
        f"{root}/quarantine",
        f"{root}/reports",
        f"{root}/checkpoint",
    )
    stream_reports.run_until_caught_up(query)
    return stream_reports.read_report(spark, f"{root}/reports", report)


def stream_customer_totals(spark: SparkSession, folder: str) -> DataFrame:
    """customer_totals kept current by a stream of landed transaction lines."""
    return _stream_report(spark, folder, "customer_totals")


def stream_country_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Country spans kept current by a stream of landed transaction lines."""
    return _stream_report(spark, folder, "country_spans")


def stream_age_gender_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Age/gender statistics kept current by a stream of landed transaction lines."""
    return _stream_report(spark, folder, "age_gender_stats")


def stream_quarantine_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected lines of both feeds per batch day and reason, kept current by a stream."""
    root = scratch_path(spark, "stream-rejected")
    query = rejected.start_rejected_counts(
        _landed_stream(spark, folder, "customer_lines"),
        _landed_stream(spark, folder, "txn_lines"),
        f"{root}/state",
        f"{root}/checkpoint",
    )
    stream_reports.run_until_caught_up(query)
    return rejected.rejected_counts(spark, f"{root}/state")


# --- landing monitoring ----------------------------------------------------------------


def landing_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed file of both line tables: batch day, landings and days late."""
    t = _tables(spark, folder)
    return monitoring.landing_lag(t.customer_lines, "customer_lines").unionByName(
        monitoring.landing_lag(t.txn_lines, "txn_lines")
    )


def quarantine_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected landed lines of both line tables per batch day and reason."""
    t = _tables(spark, folder)
    return monitoring.quarantine_summary(t.customer_lines, CUSTOMER_LAYOUT, "customer_lines").unionByName(
        monitoring.quarantine_summary(t.txn_lines, TXN_LAYOUT, "txn_lines")
    )


# --- reports over the merged tables -------------------------------------------------


def customer_totals_current(spark: SparkSession, folder: str) -> DataFrame:
    """customer_totals over the tables as they stand after merging the landed lines.

    Published transactions get their replays and corrections, and customers their
    restatements and new customers, before the totals are taken."""
    t = _tables(spark, folder)
    customers = merge.upsert_customers(t.customers, t.customer_lines)
    txns = merge.upsert_transactions(t.txns, t.txn_lines)
    return reports.customer_totals(customers, txns)


CUSTOMER_TOTALS_CURRENT_SQL = f"""
WITH current_customers AS ({merge.UPSERT_CUSTOMERS_SQL}),
current_txns AS ({merge.UPSERT_TRANSACTIONS_SQL})
SELECT t.cust_id, c.name, COUNT(*) AS num_trans, CAST(SUM(t.trans_total) AS DOUBLE) AS total_sum
FROM current_txns t LEFT JOIN current_customers c ON t.cust_id = c.cust_id
GROUP BY t.cust_id, c.name
"""


def unusual_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Landed transactions far outside what the same buyer has spent before, for review."""
    t = _tables(spark, folder)
    return outliers.unusual_transactions(t.txns, t.txn_lines)


def country_summary_current(spark: SparkSession, folder: str) -> DataFrame:
    """country_summary (unknown buyers dropped) over the tables after merging the landed lines.

    The report is also written as country,count<TAB>min,max lines."""
    t = _tables(spark, folder)
    customers = merge.upsert_customers(t.customers, t.customer_lines)
    txns = merge.upsert_transactions(t.txns, t.txn_lines)
    output = scratch_path(spark, "country-summary-current")
    summary = reports.country_summary(customers, txns, on_missing="drop").checkpoint()
    sinks.write_lines(render.country_summary_lines(summary), output)
    return summary


COUNTRY_SUMMARY_CURRENT_SQL = f"""
WITH current_customers AS ({merge.UPSERT_CUSTOMERS_SQL}),
current_txns AS ({merge.UPSERT_TRANSACTIONS_SQL}),
sizes AS (SELECT country_code, COUNT(*) AS num_customers FROM current_customers GROUP BY country_code)
SELECT c.country_code, z.num_customers, CAST(MIN(t.trans_total) AS DOUBLE) AS min_total,
       CAST(MAX(t.trans_total) AS DOUBLE) AS max_total
FROM current_txns t JOIN current_customers c ON t.cust_id = c.cust_id
JOIN sizes z ON c.country_code IS NOT DISTINCT FROM z.country_code
GROUP BY c.country_code, z.num_customers
"""


# --- customers over time, and the nightly refresh ---------------------------------------


def customer_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every record that each customer had, with the landings between which it held."""
    t = _tables(spark, folder)
    return history.customer_history(t.customers, t.customer_lines)


def daily_country_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Landed sales per batch day and the country that the buyer had when they landed."""
    t = _tables(spark, folder)
    return sales.daily_country_sales(t.customers, t.customer_lines, t.txn_lines)


def nightly_refresh(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Merge the landed lines, publish both tables and all nine reports as one version.

    Versions are kept under ``root``, a new folder by default. Returns the lines of all reports."""
    return refresh.refresh_folder(spark, folder, root or scratch_path(spark, "published"))


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Known buyers in five segments, by how often they buy and how much they spend each time."""
    t = _tables(spark, folder)
    return segments.customer_segments(t.customers, t.txns)


# --- single buyers, sharing and reconciliation ------------------------------------------


def landing_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Per landing of both feeds: lines that added, changed or confirmed a record, or did not count."""
    t = _tables(spark, folder)
    return reconciliation.landing_reconciliation(t.customers, t.txns, t.customer_lines, t.txn_lines)


def shareable_transactions(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Publish transactions in which each buyer shares its attributes with at least 19 others.

    The copy replaces the one published under ``root``, a new folder by default."""
    t = _tables(spark, folder)
    copy = anonymity.shareable_transactions(t.customers, t.txns)
    return publish_table(copy, root or scratch_path(spark, "shareable-transactions"))


def customer_statements(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Publish every buyer's landed transactions in order, with the running total of its spend.

    The statements replace those published under ``root``, a new folder by default."""
    t = _tables(spark, folder)
    statements = buyers.customer_statements(t.txns, t.txn_lines)
    return publish_table(statements, root or scratch_path(spark, "customer-statements"))


def buyer_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Buyers by the week of their first purchase, and how many of them bought in each later week."""
    t = _tables(spark, folder)
    return buyers.buyer_retention(t.txns, t.txn_lines)


def top_customers_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """The ten customers of each country that spent most, with their share of its sales."""
    t = _tables(spark, folder)
    return buyers.top_customers_by_country(t.customers, t.txns)
