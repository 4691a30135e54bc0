"""What became of every landed line: new, changed or confirmed record, superseded, or rejected."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.operators.joins import with_keys
from spendlens.operators.merge import landed_winners
from spendlens.session import checkpoint_dir
from spendlens.sources.lines import CUSTOMER_LAYOUT, TXN_LAYOUT, Layout, classify_lines, parsed_lines_sql

FATES = ["added", "changed", "unchanged"]


def record_fates(published: DataFrame, lines: DataFrame, layout: Layout, key: str) -> DataFrame:
    """The last valid landed line of each ``key`` with its ``fate`` against the ``published`` rows.

    ``added`` if the key has no published row, ``unchanged`` if all of them equal the landed record,
    ``changed`` otherwise. Of a key's published rows only the least and the greatest are kept: where
    both equal the record, so do all between them. So a key with very many rows is combined map-side.
    """
    checkpoint_dir(lines.sparkSession)
    last = landed_winners(lines, layout, key).checkpoint()
    record = F.struct(*layout.names)
    known = with_keys(published.select(*layout.names), last.select(key), key)
    known = known.groupBy(key).agg(F.min(record).alias("_least"), F.max(record).alias("_most"))
    same = record.eqNullSafe(F.col("_least")) & record.eqNullSafe(F.col("_most"))
    fate = F.when(F.col("_least").isNull(), "added").when(same, "unchanged").otherwise("changed")
    return last.join(known, key, "left").select("file_name", "landed_at", "line_no", key, fate.alias("fate"))


def reconcile_landings(published: DataFrame, lines: DataFrame, layout: Layout, key: str) -> DataFrame:
    """Per landing of a file, its number of lines and how many met each fate.

    A valid line is superseded if a later one has the same ``key``. Those are counted as the valid lines
    that are not their key's last, so that lines are not compared with each other. A line that is in
    the input several times counts once.
    """
    valid = F.col("problem").isNull().cast("long")
    landing = ["file_name", "landed_at"]
    once = classify_lines(lines, layout).groupBy(*landing, "line_no").agg(F.max(valid).alias("_valid"))
    counts = once.groupBy(*landing).agg(F.count(F.lit(1)).alias("num_lines"), F.sum("_valid").alias("_valid"))
    fates = record_fates(published, lines, layout, key).groupBy(*landing)
    fates = fates.agg(*[F.count_if(F.col("fate") == fate).alias(fate) for fate in FATES])
    joined = counts.join(fates, landing, "left").fillna(0, FATES)
    superseded = F.col("_valid") - F.col("added") - F.col("changed") - F.col("unchanged")
    rejected = F.col("num_lines") - F.col("_valid")
    return joined.select(*landing, "num_lines", *FATES, superseded.alias("superseded"), rejected.alias("rejected"))


def landing_reconciliation(
    customers: DataFrame, txns: DataFrame, customer_lines: DataFrame, txn_lines: DataFrame
) -> DataFrame:
    """``reconcile_landings`` of both feeds, named in ``feed``."""
    feeds = {
        "customers": reconcile_landings(customers, customer_lines, CUSTOMER_LAYOUT, "cust_id"),
        "transactions": reconcile_landings(txns, txn_lines, TXN_LAYOUT, "trans_id"),
    }
    named = [df.select(F.lit(feed).alias("feed"), *df.columns) for feed, df in feeds.items()]
    return named[0].unionByName(named[1])


# The same in plain SQL, used as a test: each line is compared with the published rows one by one.
def _reconciliation_sql(layout: Layout, feed: str, table: str, lines: str, key: str) -> str:
    same = " AND ".join(f"p.{name} IS NOT DISTINCT FROM l.{name}" for name in layout.names)
    return f"""
SELECT '{feed}' AS feed, file_name, landed_at, COUNT(*) AS num_lines,
       COUNT(*) FILTER (fate = 'added') AS added, COUNT(*) FILTER (fate = 'changed') AS changed,
       COUNT(*) FILTER (fate = 'unchanged') AS unchanged, COUNT(*) FILTER (fate = 'superseded') AS superseded,
       COUNT(*) FILTER (fate = 'rejected') AS rejected
FROM (
  SELECT l.file_name, l.landed_at, l.line_no,
         CASE WHEN any_value(l.reason) IS NOT NULL THEN 'rejected' WHEN any_value(l.pick) > 1 THEN 'superseded'
              WHEN COUNT(p.found) = 0 THEN 'added' WHEN bool_and({same}) THEN 'unchanged' ELSE 'changed' END AS fate
  FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY reason IS NULL, {key}
                                 ORDER BY landed_at DESC, file_name DESC, line_no DESC) AS pick
    FROM (SELECT DISTINCT * FROM ({parsed_lines_sql(layout, lines, 'strict')}))) l
  LEFT JOIN (SELECT *, 1 AS found FROM {table}) p ON p.{key} = l.{key}
  GROUP BY l.file_name, l.landed_at, l.line_no)
GROUP BY file_name, landed_at"""


LANDING_RECONCILIATION_SQL = (
    _reconciliation_sql(CUSTOMER_LAYOUT, "customers", "customers", "customer_lines", "cust_id")
    + "\nUNION ALL"
    + _reconciliation_sql(TXN_LAYOUT, "transactions", "txns", "txn_lines", "trans_id")
)
