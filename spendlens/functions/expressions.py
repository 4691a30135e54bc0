"""Column expressions: age labels, integer division, guards and report number formats."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Age-decade labels of the reports: truncated decade 1..5 maps to these, any other
# non-null age (under 10, negative, 60 and over) to the catch-all label.
AGE_DECADE_LABELS = {1: "[10-20)", 2: "[20-30)", 3: "[30-40)", 4: "[40-50)", 5: "[50-60)"}
AGE_OTHER_LABEL = "[60-70)"


def truncating_divide(col: Column, divisor: int) -> Column:
    """Integer division rounded toward zero (``-19 -> -1``), as Java and Pig divide ints."""
    return ((col - col % F.lit(divisor)) / F.lit(divisor)).cast("long")


def age_range(age: Column) -> Column:
    """Label an age with its decade; null stays null."""
    decade = truncating_divide(age, 10)
    label = None
    for value, text in AGE_DECADE_LABELS.items():
        label = F.when(decade == value, F.lit(text)) if label is None else label.when(decade == value, F.lit(text))
    return label.when(age.isNotNull(), F.lit(AGE_OTHER_LABEL))


def fail_when(condition: Column, message: Column) -> Column:
    """True on every row, except that a row where ``condition`` holds raises ``message``.

    Used as a filter so the check runs on every input row and cannot be pruned away.
    """
    return F.when(condition, F.raise_error(message)).otherwise(F.lit(True))


def guarded(value: Column, condition: Column, message: Column) -> Column:
    """``value``, except that a row where ``condition`` holds raises ``message``.

    Wrapping output columns as well as filtering keeps the check alive when a later step
    would let the optimizer drop or reorder a bare filter.
    """
    return F.when(condition, F.raise_error(message)).otherwise(value)


def text_or(col: Column, null_text: str) -> Column:
    """The value as text, with ``null_text`` for null."""
    return F.coalesce(col.cast("string"), F.lit(null_text))


def fixed6(col: Column) -> Column:
    """A number with exactly six decimals, half-up, no grouping (``%.6f`` of a double)."""
    return F.format_string("%.6f", col.cast("double"))


def double_text(col: Column) -> Column:
    """A double as the JVM prints it: shortest round-trip digits, at least one decimal,
    plain from 0.001 up to 10^7, otherwise ``d.dddE±n`` (``601.0``, ``1.0E7``, ``2.5E-4``)."""
    return col.cast("double").cast("string")


def tuple_text(*cols: Column) -> Column:
    """A group key written as ``(a,b)``; nulls are empty text."""
    parts = [F.coalesce(c.cast("string"), F.lit("")) for c in cols]
    return F.concat(F.lit("("), F.concat_ws(",", *parts), F.lit(")"))
