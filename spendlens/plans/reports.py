"""The nine customer and transaction reports, as functions of the two typed tables.

Design: every report that joins transactions to customers first aggregates the
transactions per ``cust_id``. That pass is map-side combined, so a customer who owns a
large share of all transactions costs one row per map task, and the join then sees one
row per buyer instead of one per transaction. Counts, sums, minima and maxima compose
exactly over that split, and a customer id repeated in ``customers`` still fans out: each
copy contributes the buyer's whole subtotal, which is what joining every transaction to
every copy would give.

Each ``*_SQL`` constant states the same result in plain SQL over tables named
``customers`` and ``txns``; the tests run it on DuckDB as an independent check.
Reports whose default is to fail on unknown customers have no SQL: SQL cannot say "fail".
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlens.functions.expressions import age_range
from spendlens.operators.filters import outside_band, ties_for_minimum
from spendlens.operators.joins import attach, null_safe_join


def customers_by_age(customers: DataFrame, lo: int = 20, hi: int = 50) -> DataFrame:
    """Name and age of every customer row with ``lo <= age <= hi`` (bag semantics).

    A filter and a projection only: no shuffle, and the filter reaches the Parquet scan.
    """
    return customers.where(F.col("age").between(lo, hi)).select("name", "age")


CUSTOMERS_BY_AGE_SQL = "SELECT name, age FROM customers WHERE age BETWEEN 20 AND 50"


def buyer_subtotals(txns: DataFrame) -> DataFrame:
    """Per cust_id (null is a value): every measure the reports need, in one pass.

    Unused measures are pruned by the optimizer, so each report computes only its own.
    All of them merge exactly: counts and sums add, minima and maxima compose.
    """
    return txns.groupBy("cust_id").agg(
        F.count(F.lit(1)).alias("num_rows"),
        F.count("trans_id").alias("num_ids"),
        F.sum("trans_total").alias("sum_total"),
        F.count("trans_total").alias("num_totals"),
        F.min("trans_total").alias("min_total"),
        F.max("trans_total").alias("max_total"),
        F.min("trans_num_items").alias("min_items"),
    )


def buyer_total_partials(subtotals: DataFrame, customers: DataFrame, on_missing: str = "keep") -> DataFrame:
    """Per (cust_id, name): number of transactions and spend, still an exact decimal.

    Partials of disjoint sets of transactions merge with ``merge_buyer_totals``.
    """
    joined = attach(subtotals, customers.select("cust_id", "name"), "cust_id", on_missing)
    return merge_buyer_totals(joined.withColumnsRenamed({"num_rows": "num_trans", "sum_total": "total_sum"}))


def merge_buyer_totals(partials: DataFrame) -> DataFrame:
    """Combine (cust_id, name) partials: counts and sums add up."""
    return partials.groupBy("cust_id", "name").agg(
        F.sum("num_trans").alias("num_trans"), F.sum("total_sum").alias("total_sum")
    )


def finish_buyer_totals(partials: DataFrame) -> DataFrame:
    """The exact sum as double."""
    return partials.withColumn("total_sum", F.col("total_sum").cast("double"))


def customer_totals_from(subtotals: DataFrame, customers: DataFrame, on_missing: str = "keep") -> DataFrame:
    return finish_buyer_totals(buyer_total_partials(subtotals, customers, on_missing))


def customer_totals(customers: DataFrame, txns: DataFrame, on_missing: str = "keep") -> DataFrame:
    """Per buyer (cust_id, name): number of transactions and exact total spend.

    Transactions with an unknown or null customer are kept under a null name by default.
    """
    return customer_totals_from(buyer_subtotals(txns), customers, on_missing)


def customer_totals_sql(txns: str = "txns") -> str:
    """``customer_totals`` in SQL over the transactions relation named ``txns``."""
    return f"""
SELECT t.cust_id, c.name, COUNT(*) AS num_trans, CAST(SUM(t.trans_total) AS DOUBLE) AS total_sum
FROM {txns} t LEFT JOIN customers c ON t.cust_id = c.cust_id
GROUP BY t.cust_id, c.name
"""


CUSTOMER_TOTALS_SQL = customer_totals_sql()


def customer_summary(customers: DataFrame, txns: DataFrame, on_missing: str = "keep") -> DataFrame:
    """Per buyer (cust_id, name, salary): count, exact spend and smallest basket.

    Unknown customers are kept with null name and salary by default.
    """
    return customer_summary_from(buyer_subtotals(txns), customers, on_missing)


def customer_summary_from(subtotals: DataFrame, customers: DataFrame, on_missing: str = "keep") -> DataFrame:
    joined = attach(subtotals, customers.select("cust_id", "name", "salary"), "cust_id", on_missing)
    return joined.groupBy("cust_id", "name", "salary").agg(
        F.sum("num_rows").alias("num_trans"),
        F.sum("sum_total").cast("double").alias("total_sum"),
        F.min("min_items").alias("min_items"),
    )


CUSTOMER_SUMMARY_SQL = """
SELECT t.cust_id, c.name, c.salary, COUNT(*) AS num_trans,
       CAST(SUM(t.trans_total) AS DOUBLE) AS total_sum, MIN(t.trans_num_items) AS min_items
FROM txns t LEFT JOIN customers c ON t.cust_id = c.cust_id
GROUP BY t.cust_id, c.name, c.salary
"""


def _strict_or_drop(on_missing: str) -> str:
    if on_missing not in ("error", "drop"):
        raise ValueError(f"on_missing must be 'error' or 'drop', got {on_missing!r}")
    return on_missing


def country_spans(subtotals: DataFrame, customers: DataFrame, on_missing: str = "error") -> DataFrame:
    """Per country of matched buyers: smallest and largest amount, still exact decimals.

    Spans of disjoint sets of transactions merge with ``merge_spans``.
    """
    policy = _strict_or_drop(on_missing)
    matched = attach(subtotals, customers.select("cust_id", "country_code"), "cust_id", policy)
    return merge_spans(matched)


def merge_spans(partials: DataFrame) -> DataFrame:
    """Combine per-country spans: the least minimum and the greatest maximum."""
    return partials.groupBy("country_code").agg(
        F.min("min_total").alias("min_total"), F.max("max_total").alias("max_total")
    )


def finish_country_summary(spans: DataFrame, customers: DataFrame) -> DataFrame:
    """Attach every country's customer count to its spans; amounts as double."""
    return with_country_sizes(spans, country_counts(customers))


def with_country_sizes(spans: DataFrame, sizes: DataFrame) -> DataFrame:
    """Spans joined to precomputed per-country customer counts; amounts as double."""
    return null_safe_join(spans, sizes, ["country_code"]).select(
        "country_code",
        "num_customers",
        F.col("min_total").cast("double").alias("min_total"),
        F.col("max_total").cast("double").alias("max_total"),
    )


def country_summary_from(subtotals: DataFrame, customers: DataFrame, on_missing: str = "error") -> DataFrame:
    return finish_country_summary(country_spans(subtotals, customers, on_missing), customers)


def country_summary(customers: DataFrame, txns: DataFrame, on_missing: str = "error") -> DataFrame:
    """Per country of matched buyers: all its customer rows, smallest and largest amount.

    ``num_customers`` counts every customers row of the country, buyers or not; it is
    aggregated from the customers table alone before being attached. By default a
    transaction without a known customer fails the job.
    """
    return country_summary_from(buyer_subtotals(txns), customers, on_missing)


def age_gender_partials(subtotals: DataFrame, customers: DataFrame, on_missing: str = "error") -> DataFrame:
    """Per (age decade, gender): exact min, max, sum and count of amounts, unfinished.

    Partials of disjoint sets of transactions merge with ``merge_age_gender``.
    """
    policy = _strict_or_drop(on_missing)
    labelled = customers.select("cust_id", age_range(F.col("age")).alias("age_range"), "gender")
    return merge_age_gender(attach(subtotals, labelled, "cust_id", policy))


def merge_age_gender(partials: DataFrame) -> DataFrame:
    """Combine (age decade, gender) partials: extremes of extremes, sums of sums."""
    return partials.groupBy("age_range", "gender").agg(
        F.min("min_total").alias("min_total"),
        F.max("max_total").alias("max_total"),
        F.sum("sum_total").alias("sum_total"),
        F.sum("num_totals").alias("num_totals"),
    )


def finish_age_gender(partials: DataFrame) -> DataFrame:
    """Amounts as double; mean = exact sum / count, null without amounts."""
    total = F.col("sum_total").cast("double")
    return partials.select(
        "age_range",
        "gender",
        F.col("min_total").cast("double").alias("min_total"),
        F.col("max_total").cast("double").alias("max_total"),
        F.when(F.col("num_totals") > 0, total / F.col("num_totals")).alias("avg_total"),
    )


def age_gender_stats_from(subtotals: DataFrame, customers: DataFrame, on_missing: str = "error") -> DataFrame:
    return finish_age_gender(age_gender_partials(subtotals, customers, on_missing))


def age_gender_stats(customers: DataFrame, txns: DataFrame, on_missing: str = "error") -> DataFrame:
    """Per (age decade, gender): min, max and exact mean transaction amount.

    The age label is computed once per customer, before the join. By default a
    transaction without a known customer fails the job; ``drop`` ignores it.
    """
    return age_gender_stats_from(buyer_subtotals(txns), customers, on_missing)


def age_gender_stats_matched(customers: DataFrame, txns: DataFrame) -> DataFrame:
    """``age_gender_stats`` over matched transactions only; unknown buyers are dropped."""
    return age_gender_stats(customers, txns, on_missing="drop")


def age_gender_stats_matched_sql(txns: str = "txns") -> str:
    """``age_gender_stats_matched`` in SQL over the transactions relation named ``txns``."""
    return f"""
WITH labelled AS (
  SELECT cust_id, gender,
         CASE WHEN age BETWEEN 10 AND 19 THEN '[10-20)' WHEN age BETWEEN 20 AND 29 THEN '[20-30)'
              WHEN age BETWEEN 30 AND 39 THEN '[30-40)' WHEN age BETWEEN 40 AND 49 THEN '[40-50)'
              WHEN age BETWEEN 50 AND 59 THEN '[50-60)' WHEN age IS NOT NULL THEN '[60-70)'
         END AS age_range
  FROM customers)
SELECT l.age_range, l.gender,
       CAST(MIN(t.trans_total) AS DOUBLE) AS min_total,
       CAST(MAX(t.trans_total) AS DOUBLE) AS max_total,
       CAST(SUM(t.trans_total) AS DOUBLE) / COUNT(t.trans_total) AS avg_total
FROM {txns} t JOIN labelled l ON t.cust_id = l.cust_id
GROUP BY l.age_range, l.gender
"""


AGE_GENDER_STATS_MATCHED_SQL = age_gender_stats_matched_sql()


def country_summary_matched_sql(txns: str = "txns") -> str:
    """``country_summary`` with unknown buyers dropped, in SQL over ``txns``."""
    return f"""
WITH sizes AS (SELECT country_code, COUNT(*) AS num_customers FROM customers GROUP BY country_code),
spans AS (
  SELECT c.country_code, CAST(MIN(t.trans_total) AS DOUBLE) AS min_total,
         CAST(MAX(t.trans_total) AS DOUBLE) AS max_total
  FROM {txns} t JOIN customers c ON t.cust_id = c.cust_id GROUP BY c.country_code)
SELECT s.country_code, z.num_customers, s.min_total, s.max_total
FROM spans s JOIN sizes z ON s.country_code IS NOT DISTINCT FROM z.country_code
"""


def _matched_counts(subtotals: DataFrame, customers: DataFrame) -> DataFrame:
    joined = attach(subtotals, customers.select("cust_id", "name"), "cust_id", "drop")
    return joined.groupBy("cust_id", "name").agg(F.sum("num_ids").alias("num_trans"))


def least_active_customers(customers: DataFrame, txns: DataFrame) -> DataFrame:
    """Every matched buyer (cust_id, name) tied for the fewest transactions with an id.

    The minimum is an uncorrelated scalar subquery over the same counts, so all ties
    survive and the counts are computed once (the exchange is reused).
    """
    return least_active_from(buyer_subtotals(txns), customers)


def least_active_from(subtotals: DataFrame, customers: DataFrame) -> DataFrame:
    return ties_for_minimum(_matched_counts(subtotals, customers), "num_trans")


LEAST_ACTIVE_CUSTOMERS_SQL = """
WITH counts AS (
  SELECT t.cust_id, c.name, COUNT(t.trans_id) AS num_trans
  FROM txns t JOIN customers c ON t.cust_id = c.cust_id
  GROUP BY t.cust_id, c.name)
SELECT cust_id, name, num_trans FROM counts WHERE num_trans = (SELECT MIN(num_trans) FROM counts)
"""


def customer_summary_sorted(customers: DataFrame, txns: DataFrame) -> DataFrame:
    """Per matched buyer: salary, transactions with an id, spend, smallest basket; by id."""
    return customer_summary_sorted_from(buyer_subtotals(txns), customers)


def customer_summary_sorted_from(subtotals: DataFrame, customers: DataFrame) -> DataFrame:
    joined = attach(subtotals, customers.select("cust_id", "name", "salary"), "cust_id", "drop")
    summary = joined.groupBy("cust_id", "name", "salary").agg(
        F.sum("num_ids").alias("num_trans"),
        F.sum("sum_total").cast("double").alias("total_sum"),
        F.min("min_items").alias("min_items"),
    )
    return summary.orderBy("cust_id")


CUSTOMER_SUMMARY_SORTED_SQL = """
SELECT t.cust_id, c.name, c.salary, COUNT(t.trans_id) AS num_trans,
       CAST(SUM(t.trans_total) AS DOUBLE) AS total_sum, MIN(t.trans_num_items) AS min_items
FROM txns t JOIN customers c ON t.cust_id = c.cust_id
GROUP BY t.cust_id, c.name, c.salary
ORDER BY t.cust_id
"""


def country_counts(customers: DataFrame) -> DataFrame:
    """Number of customers rows per country_code (null is one value)."""
    return customers.groupBy("country_code").agg(F.count(F.lit(1)).alias("num_customers"))


CUSTOMER_COUNTS_BY_COUNTRY_SQL = (
    "SELECT country_code, COUNT(*) AS num_customers FROM customers GROUP BY country_code"
)


def outlier_countries(customers: DataFrame, low: int = 2000, high: int = 5000) -> DataFrame:
    """Country codes with strictly more than ``high`` or fewer than ``low`` customer rows."""
    counts = country_counts(customers)
    return counts.where(outside_band(F.col("num_customers"), low, high)).select("country_code")


OUTLIER_COUNTRIES_SQL = """
SELECT country_code FROM customers GROUP BY country_code
HAVING COUNT(*) > 5000 OR COUNT(*) < 2000
"""


FIRST_N_CUSTOMER_TOTALS_SQL = """
WITH totals AS (
  SELECT t.cust_id, c.name, COUNT(*) AS num_trans, CAST(SUM(t.trans_total) AS DOUBLE) AS total_sum
  FROM txns t LEFT JOIN customers c ON t.cust_id = c.cust_id
  GROUP BY t.cust_id, c.name),
ranked AS (
  SELECT CAST(ROW_NUMBER() OVER (ORDER BY cust_id ASC NULLS FIRST, name ASC NULLS FIRST) AS INTEGER) AS rank,
         cust_id, name, num_trans, total_sum
  FROM totals)
SELECT * FROM ranked WHERE rank <= 10 ORDER BY rank
"""

LAST_N_OUTLIER_COUNTRIES_SQL = """
SELECT country_code FROM (
  SELECT country_code FROM customers GROUP BY country_code
  HAVING COUNT(*) > 5000 OR COUNT(*) < 2000
  ORDER BY country_code DESC NULLS LAST LIMIT 10)
ORDER BY country_code ASC NULLS FIRST
"""

CUSTOMERS_WITH_AGE_RANGE_SQL = """
SELECT cust_id, name, age, gender, country_code, salary,
       CASE WHEN age BETWEEN 10 AND 19 THEN '[10-20)' WHEN age BETWEEN 20 AND 29 THEN '[20-30)'
            WHEN age BETWEEN 30 AND 39 THEN '[30-40)' WHEN age BETWEEN 40 AND 49 THEN '[40-50)'
            WHEN age BETWEEN 50 AND 59 THEN '[50-60)' WHEN age IS NOT NULL THEN '[60-70)'
       END AS age_range
FROM customers
"""


def first_n(df: DataFrame, order: list, n: int = 10, rank: str = "rank") -> DataFrame:
    """The first ``n`` rows in ``order``, numbered 1..n. Planned as a top-k, not a full sort."""
    top = df.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias(rank), *df.columns)


def last_n(df: DataFrame, column: str, n: int = 10) -> DataFrame:
    """The last ``n`` rows by ascending ``column`` (nulls first), still ascending."""
    tail = df.orderBy(F.col(column).desc_nulls_last()).limit(n)
    return tail.orderBy(F.col(column).asc_nulls_first())


def first_n_customer_totals(customers: DataFrame, txns: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` customer_totals rows with the lowest ids (then names), ranked 1..n."""
    totals = customer_totals(customers, txns)
    order = [F.col("cust_id").asc_nulls_first(), F.col("name").asc_nulls_first()]
    return first_n(totals, order, n)


def last_n_outlier_countries(customers: DataFrame, n: int = 10, low: int = 2000, high: int = 5000) -> DataFrame:
    """The last ``n`` outlier countries in ascending code order."""
    return last_n(outlier_countries(customers, low, high), "country_code", n)
