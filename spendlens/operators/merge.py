"""Last-wins de-duplication and upserts of landed records into published tables.

"Last" is the greatest ``(landed_at, file_name, line_no)``: landing order, with the file
and line as tie-breakers, so the winner of an id is unique. The winner is found with one
``max_by`` aggregation per id; it is combined map-side, so an id restated very often (a
hot customer) costs one partial row per map task rather than one task holding every copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.operators.joins import without_keys
from spendlens.session import checkpoint_dir
from spendlens.sources.ingest import INGEST_TRANSACTION_LINES_SQL
from spendlens.sources.lines import (
    CUSTOMER_LAYOUT,
    FILE_COLUMNS,
    TXN_LAYOUT,
    VALID_CUSTOMER_LINES_SQL,
    VALID_TRANSACTION_LINES_SQL,
    Layout,
    valid_lines,
)
from spendlens.sources.tables import CUSTOMER_COLUMNS, TXN_COLUMNS

LANDING_ORDER = ("landed_at", "file_name", "line_no")


def last_wins(records: DataFrame, key: str, order=LANDING_ORDER) -> DataFrame:
    """One row per non-null ``key``: the row greatest by ``order``, with all its columns."""
    columns = records.columns
    winners = (
        records.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.max_by(F.struct(*columns), F.struct(*order)).alias("_winner"))
    )
    return winners.select(*[F.col(f"_winner.{c}").alias(c) for c in columns])


def landed_winners(lines: DataFrame, layout: Layout, key: str) -> DataFrame:
    """The last valid landed line per ``key``, parsed, with its file columns."""
    parsed = valid_lines(lines, layout)
    return last_wins(parsed, key).select(*layout.names, *FILE_COLUMNS)


def dedupe_customers_last_wins(customer_lines: DataFrame) -> DataFrame:
    """One landed record per customer id: its last valid line."""
    return landed_winners(customer_lines, CUSTOMER_LAYOUT, "cust_id").select(
        *CUSTOMER_COLUMNS, "landed_at", "file_name", "line_no"
    )


def upsert_customers(customers: DataFrame, customer_lines: DataFrame) -> DataFrame:
    """Published customers with every landed id replaced by its last landed record.

    Ids without a landed record keep each distinct published row (exact repeats collapse;
    differing copies stay, since nothing orders them). Applying the same lines to the
    output again gives the same table.
    """
    checkpoint_dir(customers.sparkSession)
    landed = dedupe_customers_last_wins(customer_lines).select(*CUSTOMER_COLUMNS).checkpoint()
    kept = without_keys(customers.select(*CUSTOMER_COLUMNS), landed.select("cust_id"), "cust_id").distinct()
    return kept.unionByName(landed)


def upsert_transactions(txns: DataFrame, txn_lines: DataFrame) -> DataFrame:
    """Published transactions with every landed trans_id replaced by its last landed record.

    Other rows pass unchanged, repeats and null trans_id included (a null key never
    matches). Each landed trans_id appears exactly once. The anti join splits out null
    and hot ids, so a repeated id holding many rows never lands on one reducer. The landed
    winners are checkpointed, so the lines are parsed once.
    """
    checkpoint_dir(txns.sparkSession)
    landed = landed_winners(txn_lines, TXN_LAYOUT, "trans_id").select(*TXN_COLUMNS).checkpoint()
    kept = without_keys(txns.select(*TXN_COLUMNS), landed.select("trans_id"), "trans_id")
    return kept.unionByName(landed)


def merge_partial_totals(*partials: DataFrame) -> DataFrame:
    """Merge per-customer ``(num_trans, total_sum)`` subtotals into one total per cust_id."""
    stacked = partials[0]
    for p in partials[1:]:
        stacked = stacked.unionByName(p)
    return stacked.groupBy("cust_id").agg(
        F.sum("num_trans").alias("num_trans"), F.sum("total_sum").cast("double").alias("total_sum")
    )


def spend_subtotals(txns: DataFrame) -> DataFrame:
    """Per cust_id (null is a value): row count and exact sum of amounts."""
    return txns.groupBy("cust_id").agg(
        F.count(F.lit(1)).alias("num_trans"), F.sum("trans_total").alias("total_sum")
    )


# The merges in plain SQL over the published and landed tables, used as tests.
_CUSTOMER_WINNERS_SQL = f"""
SELECT * FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY cust_id ORDER BY landed_at DESC, file_name DESC, line_no DESC) AS pick
  FROM ({VALID_CUSTOMER_LINES_SQL})) WHERE pick = 1
"""

# The record that each landing leaves a customer with.
UPSERTED_CUSTOMER_LANDINGS_SQL = f"""
SELECT * FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY cust_id, landed_at ORDER BY file_name DESC, line_no DESC) AS pick
  FROM ({VALID_CUSTOMER_LINES_SQL})) WHERE pick = 1
"""

DEDUPE_CUSTOMERS_LAST_WINS_SQL = f"""
SELECT cust_id, name, age, gender, country_code, salary, landed_at, file_name, line_no
FROM ({_CUSTOMER_WINNERS_SQL})
"""

UPSERT_CUSTOMERS_SQL = f"""
WITH winners AS ({_CUSTOMER_WINNERS_SQL})
SELECT DISTINCT cust_id, name, age, gender, country_code, salary FROM customers c
WHERE NOT EXISTS (SELECT 1 FROM winners w WHERE w.cust_id = c.cust_id)
UNION ALL
SELECT cust_id, name, age, gender, country_code, salary FROM winners
"""

# The last landed record of each transaction.
TRANSACTION_WINNERS_SQL = f"""
SELECT * FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY trans_id ORDER BY landed_at DESC, file_name DESC, line_no DESC) AS pick
  FROM ({VALID_TRANSACTION_LINES_SQL})) WHERE pick = 1
"""

UPSERT_TRANSACTIONS_SQL = f"""
WITH winners AS ({TRANSACTION_WINNERS_SQL})
SELECT trans_id, cust_id, trans_total, trans_num_items, trans_desc FROM txns t
WHERE t.trans_id IS NULL OR NOT EXISTS (SELECT 1 FROM winners w WHERE w.trans_id = t.trans_id)
UNION ALL
SELECT trans_id, cust_id, trans_total, trans_num_items, trans_desc FROM winners
"""

MERGE_PARTIAL_TOTALS_SQL = f"""
WITH landed AS ({INGEST_TRANSACTION_LINES_SQL}),
everything AS (SELECT cust_id, trans_total FROM txns UNION ALL SELECT cust_id, trans_total FROM landed)
SELECT cust_id, COUNT(*) AS num_trans, CAST(SUM(trans_total) AS DOUBLE) AS total_sum
FROM everything GROUP BY cust_id
"""
