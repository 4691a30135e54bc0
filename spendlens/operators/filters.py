"""Row filters that are more than one Spark call: bands and ties for an extreme."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def outside_band(col: Column, low, high) -> Column:
    """True when ``col`` is strictly above ``high`` or strictly below ``low``."""
    return (col > F.lit(high)) | (col < F.lit(low))


def ties_for_minimum(df: DataFrame, column: str) -> DataFrame:
    """Every row whose ``column`` equals the minimum over ``df`` - all ties survive.

    The minimum is an uncorrelated scalar subquery: it aggregates partially per task,
    finishes as one value, and the filter runs where the rows are, so no task ever holds
    the rows of a group. The subquery and the rows share their exchanges.
    """
    return df.where(F.col(column) == df.agg(F.min(column)).scalar())
