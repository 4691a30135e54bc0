"""A copy of the transactions that can be given away: every buyer looks like many others."""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlens.functions.expressions import age_range
from spendlens.operators.joins import attach_rows, broadcast_if_small, null_safe_join
from spendlens.session import checkpoint_dir

# What is known of a buyer. Attributes are removed from the last to the first.
ATTRIBUTES = ["age_range", "gender", "country_code"]


def _agreed(value: Column) -> Column:
    """The value that all rows of a group have, or null if they differ (null is a value)."""
    same = (F.min(value) == F.max(value)) & (F.count(value) == F.count(F.lit(1)))
    return F.when(same, F.min(value))


def buyer_attributes(customers: DataFrame, txns: DataFrame) -> DataFrame:
    """One row per customer with a transaction; attributes on which its rows differ are null."""
    labelled = customers.withColumn("age_range", age_range(F.col("age")))
    known = labelled.groupBy("cust_id").agg(*[_agreed(F.col(name)).alias(name) for name in ATTRIBUTES])
    return known.join(txns.select("cust_id").distinct(), "cust_id", "left_semi")


def generalise(buyers: DataFrame, k: int, attributes: list[str] = ATTRIBUTES) -> DataFrame:
    """``buyers`` with attributes removed until each combination is shared by at least ``k`` of them.

    One attribute after the other, the last first, becomes null for all buyers whose combination is
    shared by fewer. Buyers for whom even that is not enough are left out. The steps work on the
    numbers of buyers per combination, a table that does not grow with the number of buyers.
    """
    original = [f"_{name}" for name in attributes]
    groups = buyers.groupBy(*attributes).agg(F.count(F.lit(1)).alias("_buyers"))
    groups = groups.select("*", *[F.col(name).alias(copy) for name, copy in zip(attributes, original)])
    alike = F.sum("_buyers").over(Window.partitionBy(*attributes))
    for name in reversed(attributes):
        groups = groups.withColumn("_alike", alike).withColumn(name, F.when(F.col("_alike") >= k, F.col(name)))
    groups = groups.withColumn("_alike", alike).where(F.col("_alike") >= k).select(*attributes, *original)
    renamed = buyers.withColumnsRenamed(dict(zip(attributes, original)))
    checkpoint_dir(buyers.sparkSession)
    found = null_safe_join(renamed, broadcast_if_small(groups.checkpoint()), original)
    return found.drop(*original)


def pseudonym(value: Column, secret: str) -> Column:
    """A name for ``value`` that cannot be computed from it without ``secret``."""
    keyed = F.sha2(F.concat(F.lit(secret), F.lit(":"), value.cast("string")), 256)
    return F.sha2(F.concat(F.lit(secret), F.lit(":"), keyed), 256)


def shareable_transactions(customers: DataFrame, txns: DataFrame, k: int = 20, secret: str | None = None) -> DataFrame:
    """Amounts and item counts of known buyers' transactions, with attributes that ``k`` buyers share.

    ``buyer`` is a pseudonym. With the same ``secret`` a buyer has the same one in every copy; by default
    each copy has a new secret, which is not kept. It is part of the query plan, so whoever may read Spark's
    event logs can name the buyers.
    """
    checkpoint_dir(txns.sparkSession)
    buyers = generalise(buyer_attributes(customers, txns).checkpoint(), k)
    named = buyers.withColumn("buyer", pseudonym(F.col("cust_id"), secret or secrets.token_hex(32))).checkpoint()
    amounts = txns.select("cust_id", "trans_total", "trans_num_items")
    return attach_rows(amounts, named, "cust_id", on_missing="drop").select(
        "buyer", *ATTRIBUTES, "trans_total", "trans_num_items"
    )
