"""Global ordering with exact 1-based positions, and the numeric line sort.

Numbering rows in a global order without funnelling them through one task:

1. range-partition on the sort key plus a unique tie-breaker (so even one value held by
   a third of all rows is spread over several partitions) and sort within partitions;
2. stamp each row with ``monotonically_increasing_id``, which packs the partition index
   into the upper 31 bits and the row's index within the partition into the lower 33;
3. checkpoint to the shared checkpoint folder so the stamps are fixed (this also cuts
   the lineage, and a lost executor re-reads the checkpoint instead of re-sorting);
4. count rows per partition - one small row per partition - and turn the counts into
   offsets; that table is bounded by the partition count, not by the data, so it is
   broadcast;
5. position = offset of the row's partition + index within it + 1.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlens.session import checkpoint_dir

_LOW_BITS = (1 << 33) - 1
# Rows per range partition when no partition count is given, so a sorted partition fits
# in a task's memory however large the input.
ROWS_PER_PARTITION = 5_000_000


def _range_partitions(df: DataFrame) -> int | None:
    """A partition count when the configured one would make partitions too large, else None
    (then the configured count applies and adaptive execution may coalesce it)."""
    setting = df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")
    configured = int(setting) if setting.isdigit() else 200
    needed = -(-df.count() // ROWS_PER_PARTITION)
    return needed if needed > configured else None


def with_positions(
    df: DataFrame, order: Sequence[Column], name: str = "position", partitions: int | None = None
) -> DataFrame:
    """``df`` plus a bigint column ``name`` numbering rows 1..N in ascending ``order``.

    Rows equal in ``order`` get consecutive positions in an unspecified order. Without
    ``partitions``, the input is counted and, if needed, split into more range partitions
    than configured so that none holds more than ``ROWS_PER_PARTITION`` rows.
    """
    checkpoint_dir(df.sparkSession)
    partitions = partitions or _range_partitions(df)
    partition_count = [partitions] if partitions else []
    keys = [F.col(f"_k{i}") for i in range(len(order))]
    keyed = df.select(
        *df.columns, *[c.alias(f"_k{i}") for i, c in enumerate(order)], F.monotonically_increasing_id().alias("_tie")
    )
    ranged = keyed.repartitionByRange(*partition_count, *keys, F.col("_tie"))
    ranged = ranged.sortWithinPartitions(*keys, F.col("_tie"))
    stamped = ranged.withColumn("_rid", F.monotonically_increasing_id()).checkpoint(eager=True)
    part = F.shiftright(F.col("_rid"), 33)
    counts = stamped.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    offsets = counts.select(
        "_part",
        F.coalesce(
            F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    numbered = stamped.join(F.broadcast(offsets), part == F.col("_part"))
    position = F.col("_offset") + F.col("_rid").bitwiseAND(F.lit(_LOW_BITS)) + F.lit(1)
    return numbered.select(position.alias(name), *df.columns)


def leading_number_key(line: Column) -> list[Column]:
    """Sort key of a numeric line sort: the unsigned integer at the start of the line.

    Leading spaces are skipped; a line that does not start with digits counts as 0. The
    number is compared exactly, at any length: by digit count after stripping leading
    zeros, then by digits.
    """
    digits = F.regexp_extract(line, r"^ *([0-9]+)", 1)
    significant = F.regexp_replace(digits, r"^0+", "")
    return [F.length(significant), significant]


def sort_lines_numeric(lines: DataFrame) -> DataFrame:
    """Every line with its position in numeric-line-sort order (then code-point order)."""
    text = lines.select("line")
    order = leading_number_key(F.col("line")) + [F.col("line")]
    return with_positions(text, order).select("position", "line")


# The numeric line sort in plain SQL over ``customer_lines``, used as a test.
SORT_LINES_NUMERIC_SQL = """
WITH keyed AS (
  SELECT line, regexp_replace(regexp_extract(line, '^ *([0-9]+)', 1), '^0+', '') AS digits
  FROM customer_lines)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY length(digits), digits, line) AS BIGINT) AS position, line
FROM keyed
"""
