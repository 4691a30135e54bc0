"""Shared fixtures: one local Spark session and small hand-built tables."""

from __future__ import annotations

import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import SparkSession

from spendlens.session import build_session
from spendlens.sources.tables import CUSTOMERS_SCHEMA, LINES_SCHEMA, TXNS_SCHEMA


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session("spendlens-tests", master="local[4]", shuffle_partitions=4)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="spendlens-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    """The folder holding sf0.001, sf0.01 and sf0.1."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def out_dir() -> str:
    return tempfile.mkdtemp(prefix="spendlens-test-out-")


# Hand-built rows covering age edges (19, 20, 50, 51, 70), a repeated name and age,
# customers without transactions (6, 7), a country without buyers (3), a tie for the
# fewest transactions, and an id (10) that sorts differently as text.
GOLDEN_CUSTOMERS = [
    (1, "Ann", 19, "female", 1, 100.5),
    (2, "Bob", 20, "male", 1, 2000.0),
    (3, "Cy", 50, "male", 2, 1234.5677),
    (4, "Di", 51, "female", 2, 9999.0),
    (5, "Ed", 70, "male", 2, 500.25),
    (6, "Flo", 35, "female", 1, 750.0),
    (7, "Gus", 60, "male", 3, 300.0),
    (10, "Bob", 20, "male", 10, 4000.0),
]

GOLDEN_TXNS = [
    (1, 1, "10.0", 1, "a"),
    (2, 1, "30.0", 4, "b"),
    (3, 2, "100.0", 2, "c"),
    (4, 2, "200.0", 10, "d"),
    (5, 2, "301.0", 3, "e"),
    (6, 3, "1000.0", 5, "f"),
    (7, 4, "55.0", 7, "g"),
    (8, 4, "45.0", 6, "h"),
    (9, 5, "70.0", 9, "i"),
    (10, 10, "20.0", 8, "j"),
    (11, 10, "40.0", 2, "k"),
]


def make_customers(spark: SparkSession, rows=None):
    return spark.createDataFrame(GOLDEN_CUSTOMERS if rows is None else rows, CUSTOMERS_SCHEMA)


def make_txns(spark: SparkSession, rows=None):
    rows = GOLDEN_TXNS if rows is None else rows
    typed = [(a, b, None if c is None else Decimal(c), d, e) for a, b, c, d, e in rows]
    return spark.createDataFrame(typed, TXNS_SCHEMA)


def make_lines(spark: SparkSession, rows):
    """Landed lines from (file_name, line_no, line, landed_at) tuples."""
    return spark.createDataFrame(rows, LINES_SCHEMA)


@pytest.fixture()
def customers(spark):
    return make_customers(spark)


@pytest.fixture()
def txns(spark):
    return make_txns(spark)


def rows_of(df, order=None):
    """Rows as sorted tuples (or in the given order when ``order`` is False)."""
    rows = [tuple(r) for r in df.collect()]
    return rows if order is False else sorted(rows, key=repr)
