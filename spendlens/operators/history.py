"""What the customers table held at any time: its records' periods, and lookups as of a time.

The table changes when customer lines land. All lines of one landing share its time, so a
customer has one new record per landing at most, however often it is restated in it. That keeps
the windows below small for a customer named in every file: they sort landings, not lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlens.operators.joins import attach_rows, without_keys
from spendlens.operators.merge import UPSERTED_CUSTOMER_LANDINGS_SQL
from spendlens.session import checkpoint_dir
from spendlens.sources.lines import CUSTOMER_LAYOUT, valid_lines
from spendlens.sources.tables import CUSTOMER_ATTRIBUTES, CUSTOMER_COLUMNS


def landed_records(customer_lines: DataFrame) -> DataFrame:
    """``cust_id``, ``landed_at`` and the ``record`` that the customer has from that landing on."""
    parsed = valid_lines(customer_lines, CUSTOMER_LAYOUT)
    last = F.max_by(F.struct(*CUSTOMER_ATTRIBUTES), F.struct("file_name", "line_no"))
    return parsed.groupBy("cust_id", "landed_at").agg(last.alias("record"))


def customer_changes(customer_lines: DataFrame) -> DataFrame:
    """The landings that gave a customer another record than the landing before.

    ``ends`` is the time of the customer's next change, null if there is none; ``first`` marks a
    customer's first landing.
    """
    by_time = Window.partitionBy("cust_id").orderBy("landed_at")
    before = landed_records(customer_lines).withColumn("_before", F.lag("record").over(by_time))
    changed = before.where(~F.col("record").eqNullSafe(F.col("_before")))
    return changed.select(
        "cust_id",
        "landed_at",
        "record",
        F.lead("landed_at").over(by_time).alias("ends"),
        F.col("_before").isNull().alias("first"),
    )


def customer_history(customers: DataFrame, customer_lines: DataFrame) -> DataFrame:
    """Each record that the customers table held, from ``valid_from`` up to ``valid_to``.

    ``valid_from`` is null for a record that was there before any landing, ``valid_to`` for one
    that still holds: those are the rows of ``upsert_customers``. Published copies of an id that
    differ have a row each. A landing that restates the record at hand begins no new period.
    """
    checkpoint_dir(customers.sparkSession)
    changes = customer_changes(customer_lines).checkpoint()
    first = changes.where("first").select(
        "cust_id", F.col("record").alias("_landed"), F.col("landed_at").alias("_since"), F.col("ends").alias("_until")
    )
    published = customers.select("cust_id", F.struct(*CUSTOMER_ATTRIBUTES).alias("record")).distinct()
    confirmed = F.col("record").eqNullSafe(F.col("_landed"))
    published = attach_rows(published, first, "cust_id", on_missing="keep").withColumn("_confirmed", confirmed)
    published = published.checkpoint()
    # a first landing that only confirms a published record goes on with that record's period
    confirmed_ids = published.where("_confirmed").select("cust_id")
    landed = changes.where("NOT first").unionByName(without_keys(changes.where("first"), confirmed_ids, "cust_id"))
    periods = published.select(
        "cust_id",
        "record",
        F.lit(None).cast("timestamp").alias("valid_from"),
        F.when(F.col("_confirmed"), F.col("_until")).otherwise(F.col("_since")).alias("valid_to"),
    ).unionByName(
        landed.select("cust_id", "record", F.col("landed_at").alias("valid_from"), F.col("ends").alias("valid_to"))
    )
    return periods.select("cust_id", "record.*", "valid_from", "valid_to")


def countries_as_of(customers: DataFrame, customer_lines: DataFrame, events: DataFrame) -> DataFrame:
    """``events`` (``cust_id``, ``landed_at``) with the ``country_code`` their customer had then.

    Both sides are sorted together by customer and time, and each event takes the last countries
    before it, so no event is compared with more than one record. An unknown customer has a null
    country. If published copies of a customer name several countries, the event is repeated for each.
    """
    fields = [name for name in events.columns if name not in ("cust_id", "landed_at")]
    nothing = [F.lit(None).cast(events.schema[name].dataType).alias(name) for name in fields]
    published = customers.groupBy("cust_id").agg(F.collect_set(F.struct("country_code")).alias("_countries"))
    landed = landed_records(customer_lines).select(
        "cust_id", "landed_at", F.array(F.struct(F.col("record.country_code").alias("country_code"))).alias("_countries")
    )
    known = published.withColumn("landed_at", F.lit(None).cast("timestamp")).unionByName(landed)
    known = known.select("cust_id", "landed_at", "_countries", F.lit(False).alias("_event"), *nothing)
    asked = events.select(
        "cust_id", "landed_at", F.lit(None).cast(known.schema["_countries"].dataType).alias("_countries"),
        F.lit(True).alias("_event"), *fields,
    )
    by_time = Window.partitionBy("cust_id").orderBy(F.col("landed_at").asc_nulls_first(), "_event")
    upto = by_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    held = known.unionByName(asked).withColumn("_held", F.last("_countries", ignorenulls=True).over(upto))
    found = held.where("_event").withColumn("_country", F.explode_outer("_held"))
    return found.select("cust_id", "landed_at", *fields, "_country.country_code")


# The periods in plain SQL, used as a test: each record against the changes of its customer.
CUSTOMER_HISTORY_SQL = f"""
WITH landings AS ({UPSERTED_CUSTOMER_LANDINGS_SQL}),
compared AS (
  SELECT *, (name, age, gender, country_code, salary) AS record,
         LAG((name, age, gender, country_code, salary)) OVER (PARTITION BY cust_id ORDER BY landed_at) AS before
  FROM landings),
changes AS (
  SELECT *, LEAD(landed_at) OVER (PARTITION BY cust_id ORDER BY landed_at) AS ends, before IS NULL AS first
  FROM compared WHERE before IS NULL OR record IS DISTINCT FROM before),
published AS (SELECT DISTINCT {', '.join(CUSTOMER_COLUMNS)} FROM customers),
starts AS (
  SELECT p.*, c.landed_at, c.ends,
         c.record IS NOT DISTINCT FROM (p.name, p.age, p.gender, p.country_code, p.salary) AS confirmed
  FROM published p LEFT JOIN changes c ON c.cust_id = p.cust_id AND c.first)
SELECT {', '.join(CUSTOMER_COLUMNS)}, NULL AS valid_from, CASE WHEN confirmed THEN ends ELSE landed_at END AS valid_to
FROM starts
UNION ALL
SELECT {', '.join(CUSTOMER_COLUMNS)}, landed_at, ends FROM changes
WHERE NOT (first AND cust_id IN (SELECT cust_id FROM starts WHERE confirmed))
"""
