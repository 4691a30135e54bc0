"""Reports on single buyers: their statements, whether they come back, and who spends most."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlens.operators.joins import attach, broadcast_if_small, null_safe_join, without_keys
from spendlens.operators.merge import TRANSACTION_WINNERS_SQL
from spendlens.plans.sales import landed_sales
from spendlens.session import checkpoint_dir
from spendlens.sources.lines import BATCH_DAY_SQL


def customer_statements(txns: DataFrame, txn_lines: DataFrame) -> DataFrame:
    """Each landed transaction with its number and the running total on its buyer's statement.

    Entries are in order of batch day (undated ones first) and ``trans_id``. The total starts from what
    the buyer spent in published transactions that did not land again.

    All entries are sorted into blocks of about equal size, across buyers. A buyer with very many
    entries fills several blocks, each numbered and summed up by itself and then moved on by what the
    buyer has in the blocks before.
    """
    checkpoint_dir(txns.sparkSession)
    landed = landed_sales(txn_lines).select("cust_id", "batch_day", "trans_id", "trans_total").checkpoint()
    earlier = without_keys(txns.select("trans_id", "cust_id", "trans_total"), landed.select("trans_id"), "trans_id")
    earlier = earlier.groupBy("cust_id").agg(F.sum("trans_total").alias("_earlier"))
    blocks = landed.repartitionByRange("cust_id", "batch_day", "trans_id")
    blocks = blocks.withColumn("_block", F.spark_partition_id()).checkpoint()

    sizes = blocks.groupBy("cust_id", "_block").agg(
        F.count(F.lit(1)).alias("_rows"), F.sum("trans_total").alias("_spent")
    )
    before = Window.partitionBy("cust_id").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(
        "cust_id",
        "_block",
        F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_rows_before"),
        F.coalesce(F.sum("_spent").over(before), F.lit(0)).alias("_spent_before"),
    )
    starts = attach(starts, earlier, "cust_id").fillna(0, ["_earlier"])

    upto = Window.partitionBy("cust_id", "_block").orderBy("batch_day", "trans_id")
    running = F.sum("trans_total").over(upto.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return blocks.join(starts, ["cust_id", "_block"]).select(
        "cust_id",
        (F.col("_rows_before") + F.row_number().over(upto)).alias("entry_no"),
        "batch_day",
        "trans_id",
        "trans_total",
        (F.col("_earlier") + F.col("_spent_before") + running).cast("double").alias("running_total"),
    )


def buyer_retention(txns: DataFrame, txn_lines: DataFrame) -> DataFrame:
    """How many buyers of each cohort bought in each week, and for how much.

    A cohort is the buyers whose first sale was in the same week, Monday to Sunday, by the batch day of the
    landed file. Buyers with a published transaction that did not land again have bought at an
    unknown time before; they form the cohort of null. Landed sales without a batch day are left out.
    """
    checkpoint_dir(txns.sparkSession)
    landed = landed_sales(txn_lines).checkpoint()
    week = F.trunc("batch_day", "week").alias("week")
    dated = landed.where("cust_id IS NOT NULL AND batch_day IS NOT NULL").groupBy("cust_id", week)
    dated = dated.agg(F.sum("trans_total").alias("_sum"))
    older = without_keys(txns.select("trans_id", "cust_id"), landed.select("trans_id"), "trans_id")
    older = older.where("cust_id IS NOT NULL").select("cust_id").distinct()
    older = older.select("cust_id", F.lit(None).cast("date").alias("week"), F.lit(None).cast("decimal(28,2)").alias("_sum"))

    # one row per buyer and week at most, so a buyer's window stays small; null sorts first
    first_week = F.first("week").over(Window.partitionBy("cust_id").orderBy(F.col("week").asc_nulls_first()))
    active = dated.unionByName(older).withColumn("cohort_week", first_week).groupBy("cohort_week", "week")
    active = active.agg(F.count(F.lit(1)).alias("buyers"), F.sum("_sum").cast("double").alias("total_sum"))
    # every buyer has exactly one row in the week of its cohort
    joined_then = F.when(F.col("week").eqNullSafe(F.col("cohort_week")), F.col("buyers"))
    sized = active.withColumn("cohort_size", F.max(joined_then).over(Window.partitionBy("cohort_week")))
    return sized.where("week IS NOT NULL").select("cohort_week", "week", "cohort_size", "buyers", "total_sum")


def top_customers_by_country(customers: DataFrame, txns: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` customers of each country that spent most, with their share of its sales.

    Customers who spent the same share a rank and are all listed. A customer published in several
    countries is ranked in each. The places are given to amounts, of which each task hands on its
    ``n`` greatest per country, so neither a large country nor many equal amounts meet in one task.
    """
    checkpoint_dir(txns.sparkSession)
    spent = txns.where("cust_id IS NOT NULL AND trans_total IS NOT NULL").groupBy("cust_id")
    spent = spent.agg(F.sum("trans_total").alias("_sum"))
    ranked = attach(spent, customers.select("cust_id", "country_code").distinct(), "cust_id", "drop").checkpoint()

    amounts = ranked.groupBy("country_code", "_sum").agg(F.count(F.lit(1)).alias("_customers"))
    by_amount = Window.partitionBy("country_code").orderBy(F.desc("_sum"))
    leading = amounts.withColumn("_place", F.row_number().over(by_amount)).where(F.col("_place") <= n)
    upto = by_amount.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rank = (F.sum("_customers").over(upto) - F.col("_customers") + 1).cast("int")
    leading = leading.select("country_code", "_sum", rank.alias("rank")).where(F.col("rank") <= n)
    sales = ranked.groupBy("country_code").agg(F.sum("_sum").cast("double").alias("_sales"))
    leading = null_safe_join(leading, sales, ["country_code"])

    listed = null_safe_join(ranked, broadcast_if_small(leading), ["country_code", "_sum"])
    total = F.col("_sum").cast("double")
    share = F.when(F.col("_sales") != 0, total / F.col("_sales"))
    return listed.select("country_code", "rank", "cust_id", total.alias("total_sum"), share.alias("share"))


# The same in plain SQL, used as tests.
_SALES_SQL = f"SELECT *, {BATCH_DAY_SQL} AS batch_day FROM ({TRANSACTION_WINNERS_SQL})"
_OLDER_SALES_SQL = "SELECT * FROM txns WHERE trans_id IS NULL OR trans_id NOT IN (SELECT trans_id FROM sales)"

CUSTOMER_STATEMENTS_SQL = f"""
WITH sales AS ({_SALES_SQL}), older AS ({_OLDER_SALES_SQL}),
earlier AS (SELECT cust_id, SUM(trans_total) AS total FROM older GROUP BY cust_id)
SELECT cust_id, ROW_NUMBER() OVER entries AS entry_no, batch_day, trans_id, trans_total,
       CAST(COALESCE(total, 0) + SUM(trans_total) OVER entries AS DOUBLE) AS running_total
FROM sales LEFT JOIN earlier USING (cust_id)
WINDOW entries AS (PARTITION BY cust_id ORDER BY batch_day NULLS FIRST, trans_id)
"""

BUYER_RETENTION_SQL = f"""
WITH sales AS ({_SALES_SQL}), older AS ({_OLDER_SALES_SQL}),
dated AS (SELECT cust_id, trans_total, CAST(date_trunc('week', batch_day) AS DATE) AS week
          FROM sales WHERE batch_day IS NOT NULL),
buyers AS (
  SELECT cust_id, CASE WHEN cust_id NOT IN (SELECT cust_id FROM older WHERE cust_id IS NOT NULL) THEN MIN(week) END AS cohort_week
  FROM (SELECT cust_id, week FROM dated UNION ALL SELECT cust_id, NULL FROM older)
  WHERE cust_id IS NOT NULL GROUP BY cust_id),
sizes AS (SELECT cohort_week, COUNT(*) AS cohort_size FROM buyers GROUP BY cohort_week)
SELECT b.cohort_week, week, cohort_size, COUNT(DISTINCT b.cust_id) AS buyers, CAST(SUM(trans_total) AS DOUBLE) AS total_sum
FROM dated JOIN buyers b USING (cust_id) JOIN sizes s ON s.cohort_week IS NOT DISTINCT FROM b.cohort_week
GROUP BY b.cohort_week, week, cohort_size
"""

TOP_CUSTOMERS_BY_COUNTRY_SQL = """
WITH spent AS (SELECT cust_id, SUM(trans_total) AS total FROM txns WHERE trans_total IS NOT NULL GROUP BY cust_id),
placed AS (SELECT DISTINCT cust_id, country_code FROM customers),
ranked AS (
  SELECT country_code, RANK() OVER (PARTITION BY country_code ORDER BY total DESC) AS rank, cust_id, total,
         SUM(total) OVER (PARTITION BY country_code) AS sales
  FROM spent JOIN placed USING (cust_id))
SELECT country_code, rank, cust_id, CAST(total AS DOUBLE) AS total_sum,
       CASE WHEN sales <> 0 THEN CAST(total AS DOUBLE) / CAST(sales AS DOUBLE) END AS share
FROM ranked WHERE rank <= 10
"""
