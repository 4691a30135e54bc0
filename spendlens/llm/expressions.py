"""SQL expressions over the words of a text."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WIDTH = 5


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` evaluated once, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def word_list(text: Column) -> Column:
    """The lower-cased words of a text, split at ASCII white space; a null text has none."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x20\x09-\x0D]+"), "")


def hash_runs(words: Column, width: int = WIDTH) -> Column:
    """A 64-bit hash of each run of ``width`` words, in order; of all words if there are fewer."""

    def runs(hashes: Column) -> Column:
        n = F.size(hashes)
        each = F.transform(F.sequence(F.lit(1), n - (width - 1)), lambda i: F.xxhash64(F.slice(hashes, i, width)))
        return F.when(n >= width, each).when(n > 0, F.array(F.xxhash64(hashes))).otherwise(F.array().cast("array<bigint>"))

    return let(F.transform(words, lambda w: F.xxhash64(w)), runs)


def in_share(key: Column, share: Column | float) -> Column:
    """Whether a row belongs to a sample of this share of all rows, told by a hash of ``key``.

    The share may be as small as the largest corpus needs; it is not rounded.
    """
    return F.shiftrightunsigned(F.xxhash64(key), 11) / F.lit(float(1 << 53)) < share
