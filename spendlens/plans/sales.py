"""Sales of the landed transactions per batch day and country."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.operators.history import countries_as_of
from spendlens.operators.merge import TRANSACTION_WINNERS_SQL, UPSERTED_CUSTOMER_LANDINGS_SQL, last_wins
from spendlens.sources.lines import BATCH_DAY_SQL, FILE_COLUMNS, TXN_LAYOUT, batch_day, valid_lines


def landed_sales(txn_lines: DataFrame) -> DataFrame:
    """The last landed version of each transaction: ids, amount, landing time and batch day."""
    parsed = valid_lines(txn_lines, TXN_LAYOUT).select("trans_id", "cust_id", "trans_total", *FILE_COLUMNS)
    return last_wins(parsed, "trans_id").select(
        "trans_id", "cust_id", "trans_total", "landed_at", batch_day(F.col("file_name")).alias("batch_day")
    )


def daily_country_sales(customers: DataFrame, customer_lines: DataFrame, txn_lines: DataFrame) -> DataFrame:
    """Transactions, distinct buyers and exact sum per batch day and country.

    A sale counts for the country that its buyer had when it landed, however the buyer's record
    changed later; files that land late count on their batch day. Sales are first added up per
    buyer and landing, so that a buyer with very many sales brings few rows to the lookup.
    """
    per_landing = landed_sales(txn_lines).groupBy("cust_id", "landed_at", "batch_day").agg(
        F.count(F.lit(1)).alias("num_trans"), F.sum("trans_total").alias("total_sum")
    )
    located = countries_as_of(customers, customer_lines, per_landing)
    per_buyer = located.groupBy("batch_day", "country_code", "cust_id").agg(
        F.sum("num_trans").alias("num_trans"), F.sum("total_sum").alias("total_sum")
    )
    return per_buyer.groupBy("batch_day", "country_code").agg(
        F.sum("num_trans").alias("num_trans"),
        F.count("cust_id").alias("buyers"),
        F.sum("total_sum").cast("double").alias("total_sum"),
    )


# The same in plain SQL, used as a test: each sale looks up its buyer's last landing before it.
DAILY_COUNTRY_SALES_SQL = f"""
WITH sales AS (SELECT *, {BATCH_DAY_SQL} AS batch_day FROM ({TRANSACTION_WINNERS_SQL})),
landings AS ({UPSERTED_CUSTOMER_LANDINGS_SQL}),
placed AS (
  SELECT s.*, l.cust_id IS NOT NULL AS landed, l.country_code AS landed_code
  FROM sales s ASOF LEFT JOIN landings l ON s.cust_id = l.cust_id AND s.landed_at >= l.landed_at),
published AS (SELECT DISTINCT cust_id, country_code FROM customers)
SELECT batch_day, CASE WHEN landed THEN landed_code ELSE p.country_code END AS country_code,
       COUNT(*) AS num_trans, COUNT(DISTINCT placed.cust_id) AS buyers, CAST(SUM(trans_total) AS DOUBLE) AS total_sum
FROM placed LEFT JOIN published p ON p.cust_id = placed.cust_id AND NOT landed
GROUP BY ALL
"""
