"""Fact-to-dimension joins with an explicit policy for facts whose key has no match.

``on_missing`` decides what happens to a fact row whose key is null or absent from the
dimension:

* ``keep``  - left outer join; the dimension columns are null
* ``drop``  - inner join
* ``error`` - the job fails and names the key; otherwise the result equals ``drop``

A key repeated in the dimension fans out: the fact row pairs with every copy.

``attach`` suits facts with few rows per key (per-customer subtotals): the strategy is
left to Spark, which broadcasts a side estimated or measured below its threshold and
shuffles otherwise. ``attach_rows`` is for raw fact rows, where one key (a hot customer,
or null) may hold a third of the table: it routes null keys around the join, joins the
rows of hot keys against a broadcast of their few dimension rows, and shuffles only the
rest, so no reducer receives a hot key's rows. Broadcasts happen only after a count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.functions.expressions import fail_when, guarded
from spendlens.session import checkpoint_dir

ON_MISSING = ("keep", "drop", "error")
_MATCHED = "_dim_matched"

# Largest row count of a join side that is broadcast after counting it.
BROADCAST_ROW_LIMIT = 1_000_000


def is_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> bool:
    """Whether counting shows ``df`` has at most ``max_rows`` rows (each task sends one number)."""
    return df.count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``df`` marked for broadcast if counting shows at most ``max_rows`` rows.

    For a side whose size the schema cannot bound (say, one row per country code) but
    which is cheap to count: a proven-small side is broadcast at plan time, so the large
    side is never shuffled; otherwise the join is left to Spark's own choice.
    """
    return F.broadcast(df) if is_small(df, max_rows) else df


def _check_policy(on_missing: str) -> None:
    if on_missing not in ON_MISSING:
        raise ValueError(f"on_missing must be one of {ON_MISSING}, got {on_missing!r}")


def missing_key_message(key: str, what: str, extra: Sequence[str] = ()) -> Column:
    """Error text naming the unmatched key (and optional extra columns) of a row."""
    parts = [F.lit(f"no {what} for {key}="), F.coalesce(F.col(key).cast("string"), F.lit("null"))]
    for name in extra:
        parts += [F.lit(f", {name}="), F.coalesce(F.col(name).cast("string"), F.lit("null"))]
    return F.concat(*parts)


def attach(
    fact: DataFrame,
    dim: DataFrame,
    key: str,
    on_missing: str = "keep",
    what: str = "customer",
    name_in_error: Sequence[str] = (),
) -> DataFrame:
    """Join ``dim``'s columns onto ``fact`` by ``key`` under the ``on_missing`` policy.

    Output columns: ``key``, the other fact columns, then the other dimension columns.
    """
    _check_policy(on_missing)
    if on_missing == "drop":
        return fact.join(dim, key, "inner")
    if on_missing == "keep":
        return fact.join(dim, key, "left")
    marked = dim.withColumn(_MATCHED, F.lit(True))
    joined = fact.join(marked, key, "left")
    unmatched = F.col(_MATCHED).isNull()
    message = missing_key_message(key, what, name_in_error)
    dim_columns = {c for c in dim.columns if c != key}
    checked = joined.where(fail_when(unmatched, message))
    return checked.select(
        *[
            guarded(F.col(c), unmatched, message).alias(c) if c in dim_columns else F.col(c)
            for c in joined.columns
            if c != _MATCHED
        ]
    )


def null_safe_join(left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``on`` where null equals null; the key columns are taken from ``left``."""
    renamed = right
    for c in on:
        renamed = renamed.withColumnRenamed(c, f"_r_{c}")
    condition = None
    for c in on:
        eq = left[c].eqNullSafe(renamed[f"_r_{c}"])
        condition = eq if condition is None else condition & eq
    joined = left.join(renamed, condition, how)
    return joined.drop(*[f"_r_{c}" for c in on])


def attach_group_size(df: DataFrame, dim: DataFrame, group: str, name: str = "num_customers") -> DataFrame:
    """Append the number of ``dim`` rows sharing each row's ``group`` value (null is a value).

    The sizes are aggregated first (partial aggregation makes a hot group cheap), so the
    join's build side has one row per group; when counting proves it small it is
    broadcast, and ``df`` - where one group may hold a third of the rows - is never
    shuffled by group.
    """
    sizes = dim.groupBy(group).agg(F.count(F.lit(1)).alias(name))
    return null_safe_join(df, broadcast_if_small(sizes), [group], "inner")


# Transactions with customer attributes, stated in plain SQL over ``customers`` and
# ``txns``; used as tests of ``attach``.
JOIN_INNER_SQL = """
SELECT t.trans_id, t.cust_id, t.trans_total, t.trans_num_items, t.trans_desc,
       c.name, c.age, c.gender, c.country_code, c.salary
FROM txns t JOIN customers c ON t.cust_id = c.cust_id
"""

JOIN_LEFT_SQL = """
SELECT t.trans_id, t.cust_id, t.trans_total, t.trans_num_items, t.trans_desc,
       c.name, c.age, c.gender, c.country_code, c.salary
FROM txns t LEFT JOIN customers c ON t.cust_id = c.cust_id
"""

CUSTOMERS_WITH_COUNTRY_SIZE_SQL = """
SELECT c.cust_id, c.name, c.age, c.gender, c.country_code, c.salary, s.num_customers
FROM customers c
JOIN (SELECT country_code, COUNT(*) AS num_customers FROM customers GROUP BY country_code) s
  ON c.country_code IS NOT DISTINCT FROM s.country_code
"""


def hot_keys(fact: DataFrame, key: str) -> DataFrame:
    """Non-null keys holding more rows than an average shuffle partition, checkpointed.

    Fewer such keys than there are shuffle partitions can exist, so the result is
    bounded by a setting, not by the data. Counting is one partial aggregation of the key
    column.
    """
    spark = fact.sparkSession
    setting = spark.conf.get("spark.sql.shuffle.partitions", "200")
    partitions = int(setting) if setting.isdigit() else 200
    threshold = max(1, fact.count() // partitions)
    counts = fact.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    checkpoint_dir(spark)
    return counts.where(F.col("_rows") > threshold).select(key).checkpoint(eager=True)


def _null_key_rows(fact: DataFrame, dim: DataFrame, key: str, on_missing: str, what: str, extra) -> DataFrame:
    """The fact rows with a null key under ``on_missing``: they can never match."""
    rows = fact.where(F.col(key).isNull())
    if on_missing == "error":
        rows = rows.where(fail_when(F.lit(True), missing_key_message(key, what, extra)))
    elif on_missing == "drop":
        rows = rows.where(F.lit(False))
    nulls = [F.lit(None).cast(f.dataType).alias(f.name) for f in dim.schema.fields if f.name != key]
    return rows.select(key, *[c for c in fact.columns if c != key], *nulls)


def attach_rows(
    fact: DataFrame,
    dim: DataFrame,
    key: str,
    on_missing: str = "keep",
    what: str = "customer",
    name_in_error: Sequence[str] = (),
    max_broadcast_rows: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """``attach`` for raw fact rows, safe when one key holds a large share of them.

    A dimension proven small by counting is simply broadcast: the fact is never
    shuffled, so no key can be hot. Otherwise rows split three ways: null keys (never
    joined), keys hotter than a shuffle partition (joined to a broadcast of their
    dimension rows - no shuffle), and the rest (an ordinary join without the hot keys).
    The result equals ``attach``.
    """
    _check_policy(on_missing)
    if is_small(dim, max_broadcast_rows):
        return attach(fact, F.broadcast(dim), key, on_missing, what, name_in_error)
    hot = F.broadcast(hot_keys(fact, key))
    keyed = fact.where(F.col(key).isNotNull())
    hot_dim = broadcast_if_small(dim.join(hot, key, "left_semi"), max(max_broadcast_rows, 1))
    parts = [
        attach(keyed.join(hot, key, "left_semi"), hot_dim, key, on_missing, what, name_in_error),
        attach(
            keyed.join(hot, key, "left_anti"), dim.join(hot, key, "left_anti"), key, on_missing, what, name_in_error
        ),
        _null_key_rows(fact, dim, key, on_missing, what, name_in_error),
    ]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def without_keys(
    fact: DataFrame, keys: DataFrame, key: str, max_broadcast_rows: int = BROADCAST_ROW_LIMIT
) -> DataFrame:
    """Fact rows whose ``key`` is null or absent from the distinct ``keys`` (an anti join).

    Hot-key-safe like ``attach_rows``: ``keys`` proven small are broadcast; otherwise
    null keys skip the join, hot keys are checked against a broadcast of the few of them
    present in ``keys``, and only the remaining rows are shuffled against the remaining
    keys.
    """
    if is_small(keys, max_broadcast_rows):
        return fact.join(F.broadcast(keys), key, "left_anti").select(*fact.columns)
    hot = F.broadcast(hot_keys(fact, key))
    keyed = fact.where(F.col(key).isNotNull())
    hot_rows = keyed.join(hot, key, "left_semi").join(
        F.broadcast(keys.join(hot, key, "left_semi")), key, "left_anti"
    )
    cold_rows = keyed.join(hot, key, "left_anti").join(keys.join(hot, key, "left_anti"), key, "left_anti")
    null_rows = fact.where(F.col(key).isNull())
    return hot_rows.select(*fact.columns).unionByName(cold_rows.select(*fact.columns)).unionByName(null_rows)


def with_keys(
    fact: DataFrame, keys: DataFrame, key: str, max_broadcast_rows: int = BROADCAST_ROW_LIMIT
) -> DataFrame:
    """Fact rows whose ``key`` is among the distinct ``keys`` (a semi join).

    Hot-key-safe in the same way as ``without_keys``; a null key never matches.
    """
    if is_small(keys, max_broadcast_rows):
        return fact.join(F.broadcast(keys), key, "left_semi").select(*fact.columns)
    hot = F.broadcast(hot_keys(fact, key))
    keyed = fact.where(F.col(key).isNotNull())
    hot_rows = keyed.join(F.broadcast(keys.join(hot, key, "left_semi")), key, "left_semi")
    cold_rows = keyed.join(hot, key, "left_anti").join(keys.join(hot, key, "left_anti"), key, "left_semi")
    return hot_rows.select(*fact.columns).unionByName(cold_rows.select(*fact.columns))
