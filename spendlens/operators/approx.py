"""Distinct buyers per group, exact or as a HyperLogLog++ estimate.

Buyers are first reduced to one row per ``cust_id`` (combined map-side, so a customer
with a huge share of transactions costs one row per task) and joined to the customer's
group. The joined rows come out clustered by ``cust_id`` - the reduction's shuffle, or
the join's, put all rows of a customer in one partition - so the distinct
(group, customer) pairs need no further shuffle, and counting them per group ships one
partial count per task. Counting exactly therefore costs the same as sketching here,
and the default is exact (error 0, within any stated bound). Pass ``rsd`` to sketch
instead, for inputs that are not clustered by the counted item.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.functions.expressions import age_range


def distinct_per_group(
    rows: DataFrame, group: Sequence[str], item: str, rsd: float | None = None, name: str = "buyers"
) -> DataFrame:
    """Per ``group`` (nulls are a value): the number of distinct non-null ``item`` values.

    With ``rsd`` the count is a HyperLogLog++ estimate with that relative standard error.
    """
    group = list(group)
    present = rows.where(F.col(item).isNotNull())
    if rsd is not None:
        return present.groupBy(*group).agg(F.approx_count_distinct(item, rsd).alias(name))
    pairs = present.select(*group, item).distinct()
    return pairs.groupBy(*group).agg(F.count(F.lit(1)).alias(name))


def _buyer_groups(customers: DataFrame, txns: DataFrame, group_columns) -> DataFrame:
    buyers = txns.where(F.col("cust_id").isNotNull()).select("cust_id").distinct()
    return buyers.join(customers.select("cust_id", *group_columns), "cust_id", "inner")


def approx_buyers_by_country(customers: DataFrame, txns: DataFrame, rsd: float | None = None) -> DataFrame:
    """Distinct buying customers per country_code of the matched customers."""
    rows = _buyer_groups(customers, txns, ["country_code"])
    return distinct_per_group(rows, ["country_code"], "cust_id", rsd)


def approx_buyers_by_age_gender(customers: DataFrame, txns: DataFrame, rsd: float | None = None) -> DataFrame:
    """Distinct buying customers per (age decade, gender)."""
    labelled = customers.select("cust_id", age_range(F.col("age")).alias("age_range"), "gender")
    rows = _buyer_groups(labelled, txns, ["age_range", "gender"])
    return distinct_per_group(rows, ["age_range", "gender"], "cust_id", rsd)


# The exact distinct-buyer counts in plain SQL over ``customers`` and ``txns``, used as tests.
BUYERS_BY_COUNTRY_SQL = """
SELECT c.country_code, COUNT(DISTINCT t.cust_id) AS buyers
FROM txns t JOIN customers c ON t.cust_id = c.cust_id
GROUP BY c.country_code
"""

BUYERS_BY_AGE_GENDER_SQL = """
WITH labelled AS (
  SELECT cust_id, gender,
         CASE WHEN age BETWEEN 10 AND 19 THEN '[10-20)' WHEN age BETWEEN 20 AND 29 THEN '[20-30)'
              WHEN age BETWEEN 30 AND 39 THEN '[30-40)' WHEN age BETWEEN 40 AND 49 THEN '[40-50)'
              WHEN age BETWEEN 50 AND 59 THEN '[50-60)' WHEN age IS NOT NULL THEN '[60-70)'
         END AS age_range
  FROM customers)
SELECT l.age_range, l.gender, COUNT(DISTINCT t.cust_id) AS buyers
FROM txns t JOIN labelled l ON t.cust_id = l.cust_id
GROUP BY l.age_range, l.gender
"""
