"""Landed transactions far outside what the same buyer has spent before."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.operators.joins import attach_rows
from spendlens.operators.merge import landed_winners
from spendlens.session import checkpoint_dir
from spendlens.sources.lines import TXN_LAYOUT, VALID_TRANSACTION_LINES_SQL


def spend_bands(txns: DataFrame, k: float = 3, min_history: int = 10) -> DataFrame:
    """Per buyer with enough amounts: num_history and the band ``low`` to ``high``.

    The band reaches ``k`` interquartile ranges beyond the exact quartiles. Equal amounts of a
    buyer are counted first, so a buyer with very many rows costs one row per distinct amount.
    """
    amounts = (
        txns.where("cust_id IS NOT NULL AND trans_total IS NOT NULL")
        .groupBy("cust_id", "trans_total")
        .agg(F.count(F.lit(1)).alias("times"))
    )
    quartiles = amounts.groupBy("cust_id").agg(
        F.sum("times").alias("num_history"),
        F.percentile(F.col("trans_total").cast("double"), [0.25, 0.75], F.col("times")).alias("q"),
    )
    q1, q3 = F.col("q")[0], F.col("q")[1]
    return quartiles.where(F.col("num_history") >= min_history).select(
        "cust_id", "num_history", (q1 - k * (q3 - q1)).alias("low"), (q3 + k * (q3 - q1)).alias("high")
    )


def unusual_transactions(txns: DataFrame, txn_lines: DataFrame, k: float = 3, min_history: int = 10) -> DataFrame:
    """The last landed version of each transaction whose amount lies outside its buyer's band.

    Buyers with fewer than ``min_history`` published amounts are not judged.
    """
    checkpoint_dir(txns.sparkSession)
    landed = landed_winners(txn_lines, TXN_LAYOUT, "trans_id").select("trans_id", "cust_id", "trans_total").checkpoint()
    bands = spend_bands(txns, k, min_history).checkpoint()
    return (
        attach_rows(landed, bands, "cust_id", on_missing="drop")
        .where((F.col("trans_total") < F.col("low")) | (F.col("trans_total") > F.col("high")))
        .select("trans_id", "cust_id", "trans_total", "num_history", "low", "high")
    )


# The same in plain SQL, used as a test.
UNUSUAL_TRANSACTIONS_SQL = f"""
WITH landed AS (
  SELECT * FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY trans_id ORDER BY landed_at DESC, file_name DESC, line_no DESC) AS pick
    FROM ({VALID_TRANSACTION_LINES_SQL})) WHERE pick = 1),
quartiles AS (
  SELECT cust_id, COUNT(trans_total) AS num_history,
         quantile_cont(CAST(trans_total AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(trans_total AS DOUBLE), 0.75) AS q3
  FROM txns GROUP BY cust_id),
bands AS (
  SELECT cust_id, num_history, q1 - 3 * (q3 - q1) AS low, q3 + 3 * (q3 - q1) AS high
  FROM quartiles WHERE num_history >= 10)
SELECT trans_id, cust_id, trans_total, num_history, low, high
FROM landed JOIN bands USING (cust_id)
WHERE CAST(trans_total AS DOUBLE) < low OR CAST(trans_total AS DOUBLE) > high
"""
