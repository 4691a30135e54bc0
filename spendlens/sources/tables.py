"""Schemas and readers of the published tables and the landed-line tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendlens.session import table_path

CUSTOMERS_SCHEMA = T.StructType(
    [
        T.StructField("cust_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("gender", T.StringType()),
        T.StructField("country_code", T.IntegerType()),
        T.StructField("salary", T.DoubleType()),
    ]
)

TXNS_SCHEMA = T.StructType(
    [
        T.StructField("trans_id", T.LongType()),
        T.StructField("cust_id", T.LongType()),
        T.StructField("trans_total", T.DecimalType(18, 2)),
        T.StructField("trans_num_items", T.IntegerType()),
        T.StructField("trans_desc", T.StringType()),
    ]
)

LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
)

CUSTOMER_COLUMNS = [f.name for f in CUSTOMERS_SCHEMA.fields]
TXN_COLUMNS = [f.name for f in TXNS_SCHEMA.fields]
CUSTOMER_ATTRIBUTES = ["name", "age", "gender", "country_code", "salary"]


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns in order, cast to its types (a no-op when they match)."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a Parquet table with the declared ``schema``; only used columns are scanned.

    Declaring the schema skips the footer-reading job that schema inference would run
    on every read.
    """
    return spark.read.schema(schema).parquet(path)


def read_customers(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, CUSTOMERS_SCHEMA)


def read_txns(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, TXNS_SCHEMA)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, LINES_SCHEMA)


@dataclass(frozen=True)
class Tables:
    """The four tables of one folder, read lazily."""

    spark: SparkSession
    folder: str

    @property
    def customers(self) -> DataFrame:
        return read_customers(self.spark, table_path(self.folder, "customers"))

    @property
    def txns(self) -> DataFrame:
        return read_txns(self.spark, table_path(self.folder, "txns"))

    @property
    def customer_lines(self) -> DataFrame:
        return read_lines(self.spark, table_path(self.folder, "customer_lines"))

    @property
    def txn_lines(self) -> DataFrame:
        return read_lines(self.spark, table_path(self.folder, "txn_lines"))
