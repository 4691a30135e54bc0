"""Data-quality checks of the published tables: repeats, repeated ids, nulls, orphans."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.operators.joins import BROADCAST_ROW_LIMIT, with_keys
from spendlens.session import checkpoint_dir


def dedupe_rows(df: DataFrame) -> DataFrame:
    """Each distinct row once (nulls equal nulls); rows that differ in any column stay."""
    return df.distinct()


def repeated_ids(df: DataFrame, key: str, max_broadcast_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Per non-null ``key`` on two or more rows: ``num_rows`` and ``num_versions``.

    ``num_versions`` counts distinct whole rows. Repeated keys are found on the key column
    alone; only their rows are then collapsed to distinct versions (combined map-side, so
    mass repeats stay cheap) and counted.
    """
    checkpoint_dir(df.sparkSession)
    rows = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("num_rows"))
    repeated = rows.where(F.col("num_rows") >= 2).select(key).checkpoint()
    versions = (
        with_keys(df, repeated, key, max_broadcast_rows).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    )
    return versions.groupBy(key).agg(F.sum("_copies").alias("num_rows"), F.count(F.lit(1)).alias("num_versions"))


def null_counts(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: table, lower-case column name, row count and null count.

    One global aggregate (partial per task, a single tiny final row) then an unpivot.
    """
    columns = df.columns
    totals = df.agg(
        F.count(F.lit(1)).alias("num_rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(columns)],
    )
    stacked = totals.select(
        F.lit(table_name).alias("table_name"),
        "num_rows",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c.lower()).alias("column_name"), F.col(f"_n{i}").alias("num_nulls"))
                    for i, c in enumerate(columns)
                ]
            )
        ).alias("_col"),
    )
    return stacked.select("table_name", "_col.column_name", "num_rows", "_col.num_nulls")


def orphans(
    fact: DataFrame, dim: DataFrame, key: str, max_broadcast_rows: int = BROADCAST_ROW_LIMIT
) -> DataFrame:
    """Fact rows whose ``key`` is null or absent from ``dim``, with a ``reason``.

    The unknown keys are found on distinct keys first (combined map-side, so a hot key
    costs one row per task), then checkpointed and counted. When few they are broadcast to
    pick the fact rows without shuffling the fact table; otherwise the rows of hot keys
    stay out of the shuffle. Null keys never match a dimension row, so they are selected
    directly.
    """
    keys = fact.where(F.col(key).isNotNull()).select(key).distinct()
    unknown = keys.join(dim.select(key).distinct(), key, "left_anti")
    checkpoint_dir(fact.sparkSession)
    named = with_keys(fact, unknown.checkpoint(), key, max_broadcast_rows)
    rows = named.unionByName(fact.where(F.col(key).isNull()).select(*fact.columns))
    reason = F.when(F.col(key).isNull(), F.lit(f"null_{_noun(key)}")).otherwise(F.lit(f"unknown_{_noun(key)}"))
    return rows.select(*fact.columns, reason.alias("reason"))


def _noun(key: str) -> str:
    return {"cust_id": "customer"}.get(key, key)


# The checks above stated in plain SQL over ``customers`` and ``txns``, used as tests.
DEDUPE_TRANSACTIONS_SQL = "SELECT DISTINCT trans_id, cust_id, trans_total, trans_num_items, trans_desc FROM txns"

DUPLICATE_CUSTOMER_IDS_SQL = """
WITH versions AS (
  SELECT cust_id, name, age, gender, country_code, salary, COUNT(*) AS copies
  FROM customers GROUP BY cust_id, name, age, gender, country_code, salary)
SELECT cust_id, CAST(SUM(copies) AS BIGINT) AS num_rows, COUNT(*) AS num_versions
FROM versions GROUP BY cust_id HAVING SUM(copies) >= 2
"""

DUPLICATE_TRANSACTION_IDS_SQL = """
WITH versions AS (
  SELECT trans_id, cust_id, trans_total, trans_num_items, trans_desc, COUNT(*) AS copies
  FROM txns WHERE trans_id IS NOT NULL
  GROUP BY trans_id, cust_id, trans_total, trans_num_items, trans_desc)
SELECT trans_id, CAST(SUM(copies) AS BIGINT) AS num_rows, COUNT(*) AS num_versions
FROM versions GROUP BY trans_id HAVING SUM(copies) >= 2
"""

ORPHAN_TRANSACTIONS_SQL = """
SELECT t.trans_id, t.cust_id, t.trans_total, t.trans_num_items, t.trans_desc,
       CASE WHEN t.cust_id IS NULL THEN 'null_customer' ELSE 'unknown_customer' END AS reason
FROM txns t
WHERE t.cust_id IS NULL OR NOT EXISTS (SELECT 1 FROM customers c WHERE c.cust_id = t.cust_id)
"""

COLUMN_NULL_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{column}' AS column_name, COUNT(*) AS num_rows, "
    f"COUNT(*) - COUNT({column}) AS num_nulls FROM {table}"
    for table, columns in (
        ("customers", ("cust_id", "name", "age", "gender", "country_code", "salary")),
        ("txns", ("trans_id", "cust_id", "trans_total", "trans_num_items", "trans_desc")),
    )
    for column in columns
)
