"""Document fingerprints that keep a fixed fraction of all shingle hashes.

A fingerprint holds every shingle hash below the same threshold, so its size follows the
document's. Fingerprints of parts merge into that of the whole, and how much of a short text
lies in a very long one can be estimated from the two fingerprints alone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from spendlens.llm.expressions import hash_runs, let, word_list

# One in so many shingles is kept.
SCALE = 8
_HASH_BITS = 48


def sketch(text: Column, scale: int = SCALE) -> Column:
    """The kept shingle hashes of a text, ascending and distinct.

    A text whose hashes all lie above the threshold keeps its smallest one, so that only texts
    without words (or null ones) have an empty fingerprint.
    """
    hashes = F.transform(hash_runs(word_list(text)), lambda h: F.shiftrightunsigned(h, 64 - _HASH_BITS))
    return let(hashes, lambda h: _kept(h, scale))


def _kept(hashes: Column, scale: int) -> Column:
    low = F.filter(hashes, lambda h: h < (1 << _HASH_BITS) // scale)
    return F.when((F.size(low) > 0) | (F.size(hashes) == 0), F.array_sort(F.array_distinct(low))).otherwise(
        F.array(F.array_min(hashes))
    )


def merge(a: Column, b: Column, scale: int = SCALE) -> Column:
    """The fingerprint of all shingles of two documents, from their fingerprints of the same ``scale``.

    The hash that a short text kept above the threshold goes if the other text has one below.
    """
    return let(F.concat(a, b), lambda hashes: _kept(hashes, scale))


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of all shingles of two documents that both have; 1 if neither has any."""
    shared = F.size(F.array_intersect(a, b))
    return let(shared, lambda n: F.coalesce(F.try_divide(n, F.size(a) + F.size(b) - n), F.lit(1.0)))


def containment(a: Column, b: Column) -> Column:
    """Estimated share of the first document's shingles that the second has; 1 if it has none."""
    return F.coalesce(F.try_divide(F.size(F.array_intersect(a, b)), F.size(a)), F.lit(1.0))


def as_text(fingerprint: Column) -> Column:
    """A fingerprint as hexadecimal text, twelve digits for each hash."""
    digits = _HASH_BITS // 4
    return F.array_join(F.transform(fingerprint, lambda h: F.lower(F.lpad(F.hex(h), digits, "0"))), "")
