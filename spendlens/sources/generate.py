"""Distributed, seeded synthesis of the customers and transactions tables.

Rows come from ``spark.range`` and every random draw is a hash of (seed, column tag,
row id[, position]), so the tables are identical whatever the partition count, and the
work spreads over all executors with no driver-side loop. Domains follow the original
feed: see the constants below.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Rows per generated partition when no partition count is given: tasks stay short and
# each writes a bounded file, whatever the table size.
ROWS_PER_PARTITION = 2_000_000

from spendlens.sources.sinks import write_delimited

# Domains of the generated tables.
NAME_ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789 "
NAME_LENGTH = (10, 20)
AGE_RANGE = (10, 70)
GENDERS = ("male", "female")
COUNTRY_CODES = (1, 10)
SALARY_RANGE = (100.0, 10000.0)
TOTAL_RANGE = (10, 1000)
ITEMS_RANGE = (1, 10)
DESC_LENGTH = (20, 50)


def _ids(spark: SparkSession, n: int, partitions: int | None) -> DataFrame:
    if partitions is None:
        partitions = max(spark.sparkContext.defaultParallelism, -(-n // ROWS_PER_PARTITION))
    return spark.range(1, n + 1, numPartitions=partitions)


def _hash(seed: int, tag: str, *cols: Column) -> Column:
    return F.xxhash64(F.lit(seed), F.lit(tag), *cols)


def random_int(seed: int, tag: str, row: Column, lo: int, hi: int) -> Column:
    """Uniform integer in ``[lo, hi]``, both ends included."""
    return F.lit(lo) + F.pmod(_hash(seed, tag, row), F.lit(hi - lo + 1))


def random_real(seed: int, tag: str, row: Column, lo: float, hi: float) -> Column:
    """Uniform real in ``[lo, hi)`` from the hash's top 53 bits."""
    unit = F.shiftrightunsigned(_hash(seed, tag, row), 11) / F.lit(float(1 << 53))
    return F.lit(lo) + unit * F.lit(hi - lo)


def random_choice(seed: int, tag: str, row: Column, values) -> Column:
    """Uniform pick from ``values``."""
    return F.get(F.array(*[F.lit(v) for v in values]), random_int(seed, tag, row, 0, len(values) - 1).cast("int"))


def random_string(seed: int, tag: str, row: Column, min_len: int, max_len: int, alphabet: str) -> Column:
    """Uniform length in ``[min_len, max_len]``, each character uniform over ``alphabet``."""
    length = random_int(seed, f"{tag}.len", row, min_len, max_len)
    size = len(alphabet)
    chars = F.transform(
        F.sequence(F.lit(1), length.cast("int")),
        lambda i: F.substring(
            F.lit(alphabet), (F.pmod(_hash(seed, f"{tag}.chr", row, i), F.lit(size)) + 1).cast("int"), 1
        ),
    )
    return F.array_join(chars, "")


def generate_customers(spark: SparkSession, n: int, seed: int = 0, partitions: int | None = None) -> DataFrame:
    """``n`` customers with ids 1..n."""
    ids = _ids(spark, n, partitions)
    row = F.col("id")
    return ids.select(
        row.alias("cust_id"),
        random_string(seed, "name", row, *NAME_LENGTH, NAME_ALPHABET).alias("name"),
        random_int(seed, "age", row, *AGE_RANGE).cast("int").alias("age"),
        random_choice(seed, "gender", row, GENDERS).alias("gender"),
        random_int(seed, "country", row, *COUNTRY_CODES).cast("int").alias("country_code"),
        random_real(seed, "salary", row, *SALARY_RANGE).cast("float").cast("double").alias("salary"),
    )


def generate_transactions(
    spark: SparkSession, n: int, n_customers: int, seed: int = 0, partitions: int | None = None
) -> DataFrame:
    """``n`` transactions with ids 1..n, each naming a customer in 1..n_customers."""
    ids = _ids(spark, n, partitions)
    row = F.col("id")
    return ids.select(
        row.alias("trans_id"),
        random_int(seed, "cust", row, 1, n_customers).alias("cust_id"),
        random_int(seed, "total", row, *TOTAL_RANGE).cast("decimal(18,2)").alias("trans_total"),
        random_int(seed, "items", row, *ITEMS_RANGE).cast("int").alias("trans_num_items"),
        random_string(seed, "desc", row, *DESC_LENGTH, NAME_ALPHABET).alias("trans_desc"),
    )


def publish_generated(
    spark: SparkSession, n_customers: int, n_txns: int, customers_path: str, txns_path: str, seed: int = 0
) -> None:
    """Generate both tables and write them as headerless comma-delimited text folders,
    replacing the previous load."""
    write_delimited(generate_customers(spark, n_customers, seed), customers_path)
    write_delimited(generate_transactions(spark, n_txns, n_customers, seed), txns_path)


def profile(table: DataFrame, table_name: str, key: str) -> DataFrame:
    """Row count, distinct and extreme ids, and rows with any empty field, of one table."""
    incomplete = F.lit(False)
    for c in table.columns:
        incomplete = incomplete | F.col(c).isNull()
    return table.agg(
        F.lit(table_name).alias("table_name"),
        F.count(F.lit(1)).alias("num_rows"),
        F.countDistinct(key).alias("num_ids"),
        F.min(key).alias("min_id"),
        F.max(key).alias("max_id"),
        F.count_if(incomplete).alias("incomplete_rows"),
    )
