"""Numbers of rejected lines per batch day and reason, kept current as both feeds land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from spendlens.sources.lines import (
    BATCH_DAY_SQL,
    CUSTOMER_LAYOUT,
    QUARANTINE_CUSTOMER_LINES_SQL,
    QUARANTINE_TRANSACTION_LINES_SQL,
    TXN_LAYOUT,
    batch_day,
    quarantine,
)
from spendlens.streaming.ingest import start_batches
from spendlens.streaming.tables import LANDED_PARTITIONS, LandedTable, Partials, batch_number, touched_partitions

KEYS = ["feed", "file_name", "line_no", "reason"]
_KEY_TYPES = [T.StringType(), T.StringType(), T.LongType(), T.StringType(), T.StringType(), T.IntegerType()]
KEYS_SCHEMA = T.StructType([T.StructField(*field) for field in zip([*KEYS, *LANDED_PARTITIONS], _KEY_TYPES)])
COUNTS = {"bad_customer_lines": "customers", "bad_txn_lines": "transactions"}


def merge_counts(parts: DataFrame) -> DataFrame:
    """Add up counts per batch day and reason."""
    return parts.groupBy("batch_day", "reason").agg(*[F.sum(name).alias(name) for name in COUNTS])


def rejected_lines(customer_lines: DataFrame, txn_lines: DataFrame) -> DataFrame:
    """The rejected lines of both feeds, batch or stream, with their ``feed``."""
    customers = quarantine(customer_lines, CUSTOMER_LAYOUT).withColumn("feed", F.lit("customers"))
    return customers.unionByName(quarantine(txn_lines, TXN_LAYOUT).withColumn("feed", F.lit("transactions")))


class CountRejected:
    """``foreachBatch`` handler counting each source line once for each reason it was rejected for.

    The lines already counted are kept by batch day, so a batch is compared with the days it touches
    only. Its counts are stored before its lines are, so a batch that runs again counts nothing twice.
    """

    def __init__(self, state_path: str, compact_every: int = 100):
        self.counted = LandedTable(f"{state_path.rstrip('/')}/lines", KEYS_SCHEMA)
        self.counts = _counts(state_path, compact_every)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        number = batch_number(spark, f"{self.counts.path}/parts", batch_id)
        arrived = self.counted.partitioned(batch.select(*KEYS).distinct()).persist()
        try:
            stored = self.counted.stored(spark, touched_partitions(arrived, LANDED_PARTITIONS))
            fresh = arrived if stored is None else arrived.join(stored.select(*KEYS), KEYS, "left_anti")
            ones = [F.when(F.col("feed") == feed, 1).otherwise(0).alias(name) for name, feed in COUNTS.items()]
            each = fresh.select(batch_day(F.col("file_name")).alias("batch_day"), "reason", *ones)
            self.counts.add(merge_counts(each), number)
            self.counted.append(fresh)
        finally:
            arrived.unpersist()


def _counts(state_path: str, compact_every: int = 100) -> Partials:
    return Partials(f"{state_path.rstrip('/')}/counts", merge_counts, compact_every)


def start_rejected_counts(
    customer_lines: DataFrame,
    txn_lines: DataFrame,
    state_path: str,
    checkpoint_location: str,
    available_now: bool = True,
    processing_time: str | None = None,
    compact_every: int = 100,
) -> StreamingQuery:
    """Start counting the rejected lines of both streams; read them with ``rejected_counts``."""
    handler = CountRejected(state_path, compact_every)
    rejected = rejected_lines(customer_lines, txn_lines)
    return start_batches(rejected, handler, checkpoint_location, available_now, processing_time)


def rejected_counts(spark: SparkSession, state_path: str) -> DataFrame:
    """Rejected source lines of each feed per batch day and reason, after the last batch."""
    return _counts(state_path).current(spark).select("batch_day", "reason", *COUNTS)


# The same over all landed lines in plain SQL, used as a test.
REJECTED_COUNTS_SQL = f"""
WITH bad AS (
  SELECT DISTINCT 'c' AS feed, file_name, line_no, reason FROM ({QUARANTINE_CUSTOMER_LINES_SQL})
  UNION ALL SELECT DISTINCT 't', file_name, line_no, reason FROM ({QUARANTINE_TRANSACTION_LINES_SQL}))
SELECT {BATCH_DAY_SQL} AS batch_day, reason, COUNT(*) FILTER (feed = 'c') AS bad_customer_lines,
       COUNT(*) FILTER (feed = 't') AS bad_txn_lines
FROM bad GROUP BY ALL
"""
