"""Text renderings of the reports: one ``line`` column per result row.

Two families of layout exist. Key/value reports write ``key<TAB>value``, each side's
fields joined by a separator, nulls as the text ``null`` and amounts either as JVM double
text or with six decimals. Tuple-keyed reports write ``(a,b)<TAB>...`` with nulls as
empty text. Lines keep the row order of their input, so a sorted report renders sorted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.functions.expressions import double_text, fixed6, text_or, tuple_text
from spendlens.plans.reports import LEAST_ACTIVE_CUSTOMERS_SQL, country_summary_matched_sql

TAB = "\t"


def key_value_line(
    key: Sequence[Column], value: Sequence[Column], key_sep: str = ",", value_sep: str = ",", null: str = "null"
) -> Column:
    """``key<TAB>value``; each side's fields joined by its separator, null as ``null``."""
    left = F.concat_ws(key_sep, *[text_or(c, null) for c in key])
    right = F.concat_ws(value_sep, *[text_or(c, null) for c in value])
    return F.concat(left, F.lit(TAB), right)


def tab_fields(*cols: Column) -> Column:
    """Fields separated by tabs, null as empty text."""
    return F.concat_ws(TAB, *[F.coalesce(c.cast("string"), F.lit("")) for c in cols])


def customers_by_age_lines(rows: DataFrame) -> DataFrame:
    """``name<TAB>age``."""
    return rows.select(key_value_line([F.col("name")], [F.col("age")]).alias("line"))


def customer_totals_lines(rows: DataFrame) -> DataFrame:
    """``id,name<TAB>count sum``; an unknown customer reads ``id,null``."""
    line = key_value_line(
        [F.col("cust_id"), F.col("name")], [F.col("num_trans"), double_text(F.col("total_sum"))], value_sep=" "
    )
    return rows.select(line.alias("line"))


def customer_summary_lines(rows: DataFrame) -> DataFrame:
    """``id,name,salary<TAB>count,sum,min_items`` with six-decimal sum and minimum.

    An unknown customer (null name and salary) has the key ``id,null`` - one field fewer.
    """
    value = [F.col("num_trans"), fixed6(F.col("total_sum")), fixed6(F.col("min_items"))]
    known = key_value_line([F.col("cust_id"), F.col("name"), double_text(F.col("salary"))], value)
    unknown = key_value_line([F.col("cust_id"), F.lit(None).cast("string")], value)
    line = F.when(F.col("name").isNull() & F.col("salary").isNull(), unknown).otherwise(known)
    return rows.select(line.alias("line"))


def country_summary_lines(rows: DataFrame) -> DataFrame:
    """``country,num_customers<TAB>min,max`` with six-decimal amounts."""
    line = key_value_line(
        [F.col("country_code"), F.col("num_customers")], [fixed6(F.col("min_total")), fixed6(F.col("max_total"))]
    )
    return rows.select(line.alias("line"))


def age_gender_stats_lines(rows: DataFrame) -> DataFrame:
    """``age_range,gender<TAB>min,max,avg`` with six-decimal amounts."""
    amounts = [fixed6(F.col(c)) for c in ("min_total", "max_total", "avg_total")]
    return rows.select(key_value_line([F.col("age_range"), F.col("gender")], amounts).alias("line"))


def least_active_lines(rows: DataFrame) -> DataFrame:
    """``(id,name)<TAB>count``; nulls are empty text."""
    return rows.select(tab_fields(tuple_text(F.col("cust_id"), F.col("name")), F.col("num_trans")).alias("line"))


def customer_summary_sorted_lines(rows: DataFrame) -> DataFrame:
    """Six tab-separated fields, doubles as JVM double text, nulls empty; order is kept."""
    line = tab_fields(
        F.col("cust_id"),
        F.col("name"),
        double_text(F.col("salary")),
        F.col("num_trans"),
        double_text(F.col("total_sum")),
        F.col("min_items"),
    )
    return rows.select(line.alias("line"))


def age_gender_stats_matched_lines(rows: DataFrame) -> DataFrame:
    """``(age_range,gender)<TAB>min<TAB>max<TAB>avg``, JVM double text, nulls empty."""
    amounts = [double_text(F.col(c)) for c in ("min_total", "max_total", "avg_total")]
    return rows.select(tab_fields(tuple_text(F.col("age_range"), F.col("gender")), *amounts).alias("line"))


def outlier_countries_lines(rows: DataFrame) -> DataFrame:
    """One country code per line."""
    return rows.select(tab_fields(F.col("country_code")).alias("line"))


# Two of the layouts in plain SQL over ``customers`` and ``txns``, used as tests.
CUSTOMERS_BY_AGE_LINES_SQL = (
    "SELECT COALESCE(name, 'null') || chr(9) || CAST(age AS VARCHAR) AS line "
    "FROM customers WHERE age BETWEEN 20 AND 50"
)
LEAST_ACTIVE_LINES_SQL = (
    "SELECT '(' || COALESCE(CAST(cust_id AS VARCHAR), '') || ',' || COALESCE(name, '') || ')' || chr(9) "
    f"|| CAST(num_trans AS VARCHAR) AS line FROM ({LEAST_ACTIVE_CUSTOMERS_SQL})"
)
COUNTRY_SUMMARY_LINES_SQL = (
    "SELECT COALESCE(CAST(country_code AS VARCHAR), 'null') || ',' || CAST(num_customers AS VARCHAR) || chr(9) "
    "|| COALESCE(printf('%.6f', min_total), 'null') || ',' || COALESCE(printf('%.6f', max_total), 'null') AS line "
    f"FROM ({country_summary_matched_sql()})"
)
