"""Parsing of landed comma-delimited lines: untyped, typed (lenient) and strict scans.

A landed line has no header, quoting or escaping. After one trailing carriage return is
removed it is split at every comma. The layouts below give each position a name and a
kind; the kinds' rules are:

* integer kinds (``long``, ``int``): an optional minus sign and ASCII digits (leading zeros
  allowed, no spaces) that fit the type
* ``double``: after trimming spaces, optional sign, digits, optional fraction and optional
  exponent
* ``money``: as ``double``, rounded half away from zero to two decimals, fitting
  decimal(18,2)
* ``text``: kept exactly

The three scans differ only in what they do with a field or line that breaks the rules:
the strict scan fails the job naming the line, the typed scan turns the field into null,
and the untyped scan converts nothing. Everything is built-in column expressions, so a
scan is one narrow stage fused into whole-stage code generation.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendlens.functions.expressions import fail_when, guarded

# ``\z`` anchors at the very end: ``$`` would also accept a trailing line break.
INTEGER_PATTERN = r"^-?[0-9]+\z"
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"

KIND_TYPES = {
    "long": "bigint",
    "int": "int",
    "double": "double",
    "money": "decimal(18,2)",
    "text": "string",
}

KIND_SPARK_TYPES = {
    "long": T.LongType(),
    "int": T.IntegerType(),
    "double": T.DoubleType(),
    "money": T.DecimalType(18, 2),
    "text": T.StringType(),
}

FILE_COLUMNS = ["file_name", "line_no", "landed_at"]

# A folder of a landed file's path that names its batch day.
BATCH_DAY_PATTERN = r"(?:^|/)([0-9]{4}-[0-9]{2}-[0-9]{2})/"
BATCH_DAY_SQL = f"TRY_CAST(NULLIF(regexp_extract(file_name, '{BATCH_DAY_PATTERN}', 1), '') AS DATE)"


def batch_day(file_name: Column) -> Column:
    """The batch day named by a folder of a landed file's path, or null if it has none."""
    day = F.regexp_extract(file_name, BATCH_DAY_PATTERN, 1)
    return F.when(day != "", day.try_cast("date"))


@dataclass(frozen=True)
class Field:
    name: str  # typed column name
    raw_name: str  # column name in the untyped scan
    kind: str


@dataclass(frozen=True)
class Layout:
    what: str
    fields: tuple[Field, ...]

    @property
    def names(self) -> list[str]:
        return [f.name for f in self.fields]

    @property
    def schema(self) -> T.StructType:
        """The typed fields as a schema."""
        return T.StructType([T.StructField(f.name, KIND_SPARK_TYPES[f.kind]) for f in self.fields])


CUSTOMER_LAYOUT = Layout(
    "customer",
    (
        Field("cust_id", "id", "long"),
        Field("name", "name", "text"),
        Field("age", "age", "int"),
        Field("gender", "gender", "text"),
        Field("country_code", "country_code", "int"),
        Field("salary", "salary", "double"),
    ),
)

TXN_LAYOUT = Layout(
    "transaction",
    (
        Field("trans_id", "trans_id", "long"),
        Field("cust_id", "cust_id", "long"),
        Field("trans_total", "trans_total", "money"),
        Field("trans_num_items", "trans_num_items", "int"),
        Field("trans_desc", "trans_desc", "text"),
    ),
)


def strip_cr(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(line, r"\r\z", "")


def split_line(line: Column) -> Column:
    """All comma-separated fields, empty and trailing ones included (no quoting)."""
    return F.split(strip_cr(line), ",", -1)


def parse_field(raw: Column, kind: str) -> Column:
    """The field converted to its kind's type, or null when it breaks the kind's rules."""
    target = KIND_TYPES[kind]
    if kind in ("long", "int"):
        return F.when(raw.rlike(INTEGER_PATTERN), raw.try_cast(target))
    if kind in ("double", "money"):
        trimmed = F.trim(raw)
        return F.when(trimmed.rlike(DECIMAL_PATTERN), trimmed.try_cast(target))
    return raw


def _with_parts(lines: DataFrame) -> DataFrame:
    """The input with its line split into ``_parts``.

    The split comes out of a one-element ``explode``: a filter on the fields cannot be
    pushed below a generator, so it reads the array once instead of the optimizer
    substituting ``split(line)`` into every field reference of the predicate. The
    generator fuses into the same code-generated stage.
    """
    return lines.select(*lines.columns, F.explode(F.array(split_line(F.col("line")))).alias("_parts"))


def _raw(i: int) -> Column:
    return F.get(F.col("_parts"), i)


def line_problem(layout: Layout) -> Column:
    """``field_count``, ``bad_number`` or null (valid) for the line split into ``_parts``."""
    numbers_ok = F.lit(True)
    for i, field in enumerate(layout.fields):
        if field.kind != "text":
            numbers_ok = numbers_ok & parse_field(_raw(i), field.kind).isNotNull()
    return F.when(F.size("_parts") != len(layout.fields), F.lit("field_count")).when(
        ~numbers_ok, F.lit("bad_number")
    )


def scan_untyped(lines: DataFrame, layout: Layout) -> DataFrame:
    """Every line as text fields, exactly as written; missing or empty fields are null."""
    parts = _with_parts(lines)
    fields = [F.when(_raw(i) != "", _raw(i)).alias(f.raw_name) for i, f in enumerate(layout.fields)]
    return parts.select(*FILE_COLUMNS, *fields)


def scan_typed(lines: DataFrame, layout: Layout) -> DataFrame:
    """Every line with typed fields; a missing, empty or unparsable field is null."""
    parts = _with_parts(lines)
    fields = []
    for i, f in enumerate(layout.fields):
        raw = _raw(i)
        value = F.when(raw != "", raw) if f.kind == "text" else parse_field(raw, f.kind)
        fields.append(value.alias(f.name))
    return parts.select(*FILE_COLUMNS, *fields)


def _strict_fields(layout: Layout) -> list[Column]:
    return [parse_field(_raw(i), f.kind).alias(f.name) for i, f in enumerate(layout.fields)]


def classify_lines(lines: DataFrame, layout: Layout) -> DataFrame:
    """Input columns plus strict-typed fields and ``problem`` (null for a valid line)."""
    parts = _with_parts(lines)
    return parts.select(*lines.columns, *_strict_fields(layout), line_problem(layout).alias("problem"))


def valid_lines(lines: DataFrame, layout: Layout) -> DataFrame:
    """The lines valid under the strict rules, parsed; invalid ones are skipped."""
    classified = classify_lines(lines, layout)
    return classified.where(F.col("problem").isNull()).select(*FILE_COLUMNS, *layout.names)


def scan_strict(lines: DataFrame, layout: Layout) -> DataFrame:
    """Every line parsed by the strict rules; any invalid line fails the job.

    The error names the file and, where it is known, the line number, and shows the line. The check is a filter over every input
    row and also wraps each output column, so no later projection or filter can skip it.
    """
    classified = classify_lines(lines, layout)
    bad = F.col("problem").isNotNull()
    message = F.concat(
        F.lit(f"malformed {layout.what} line "),
        F.coalesce(F.col("file_name"), F.lit("in an unnamed file")),
        F.coalesce(F.concat(F.lit(":"), F.col("line_no").cast("string")), F.lit("")),
        F.lit(" ("),
        F.coalesce(F.col("problem"), F.lit("")),
        F.lit("): "),
        F.coalesce("line", F.lit("null")),
    )
    checked = classified.where(fail_when(bad, message))
    return checked.select(
        *FILE_COLUMNS, *[guarded(F.col(name), bad, message).alias(name) for name in layout.names]
    )


def quarantine(lines: DataFrame, layout: Layout) -> DataFrame:
    """Every line the strict rules reject, unchanged, with ``reason``; repeats kept."""
    classified = classify_lines(lines, layout)
    return classified.where(F.col("problem").isNotNull()).select(
        *FILE_COLUMNS, "line", F.col("problem").alias("reason")
    )


def split_fields(lines: DataFrame) -> DataFrame:
    """Every line's comma-separated fields by position, with their count."""
    parts = _with_parts(lines)
    return parts.select(
        *FILE_COLUMNS, F.col("_parts").alias("fields"), F.size("_parts").cast("int").alias("field_count")
    )


# The scans stated in plain SQL over a landed-line table, used as tests. Each field is
# parsed by the same rules; ``landed_at`` is given in UTC.
def parsed_lines_sql(layout: Layout, table: str, mode: str) -> str:
    stripped = "CASE WHEN right(line, 1) = chr(13) THEN left(line, length(line) - 1) ELSE line END"
    checks, fields = [], []
    for i, f in enumerate(layout.fields, start=1):
        raw = f"parts[{i}]"
        if f.kind in ("long", "int"):
            sql_type = "BIGINT" if f.kind == "long" else "INTEGER"
            value = f"CASE WHEN regexp_full_match({raw}, '-?[0-9]+') THEN TRY_CAST({raw} AS {sql_type}) END"
        elif f.kind in ("double", "money"):
            sql_type = "DOUBLE" if f.kind == "double" else "DECIMAL(18,2)"
            text = f"trim({raw}, ' ')"
            pattern = "[+-]?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)?"
            value = f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN TRY_CAST({text} AS {sql_type}) END"
        else:
            value = raw if mode == "strict" else f"NULLIF({raw}, '')"
        if f.kind != "text":
            checks.append(f"({value}) IS NOT NULL")
        if mode == "untyped":
            value = f"NULLIF({raw}, '')"
        fields.append(f"{value} AS {f.raw_name if mode == 'untyped' else f.name}")
    reason = (
        f"CASE WHEN len(parts) <> {len(layout.fields)} THEN 'field_count' "
        f"WHEN NOT ({' AND '.join(checks)}) THEN 'bad_number' END"
    )
    return (
        f"WITH split AS (SELECT file_name, line_no, landed_at AT TIME ZONE 'UTC' AS landed_at, line, "
        f"string_split({stripped}, ',') AS parts FROM {table}) "
        f"SELECT file_name, line_no, landed_at, line, {', '.join(fields)}, {reason} AS reason FROM split"
    )


def _columns(layout: Layout, raw: bool = False) -> str:
    return ", ".join(f.raw_name if raw else f.name for f in layout.fields)


SCAN_UNTYPED_CUSTOMERS_SQL = (
    f"SELECT file_name, line_no, landed_at, {_columns(CUSTOMER_LAYOUT, True)} "
    f"FROM ({parsed_lines_sql(CUSTOMER_LAYOUT, 'customer_lines', 'untyped')})"
)
SCAN_UNTYPED_TRANSACTIONS_SQL = (
    f"SELECT file_name, line_no, landed_at, {_columns(TXN_LAYOUT, True)} "
    f"FROM ({parsed_lines_sql(TXN_LAYOUT, 'txn_lines', 'untyped')})"
)
SCAN_TYPED_CUSTOMERS_SQL = (
    f"SELECT file_name, line_no, landed_at, {_columns(CUSTOMER_LAYOUT)} "
    f"FROM ({parsed_lines_sql(CUSTOMER_LAYOUT, 'customer_lines', 'typed')})"
)
SCAN_TYPED_TRANSACTIONS_SQL = (
    f"SELECT file_name, line_no, landed_at, {_columns(TXN_LAYOUT)} "
    f"FROM ({parsed_lines_sql(TXN_LAYOUT, 'txn_lines', 'typed')})"
)
QUARANTINE_CUSTOMER_LINES_SQL = (
    f"SELECT file_name, line_no, landed_at, line, reason "
    f"FROM ({parsed_lines_sql(CUSTOMER_LAYOUT, 'customer_lines', 'strict')}) WHERE reason IS NOT NULL"
)
QUARANTINE_TRANSACTION_LINES_SQL = (
    f"SELECT file_name, line_no, landed_at, line, reason "
    f"FROM ({parsed_lines_sql(TXN_LAYOUT, 'txn_lines', 'strict')}) WHERE reason IS NOT NULL"
)
VALID_CUSTOMER_LINES_SQL = (
    f"SELECT file_name, line_no, landed_at, {_columns(CUSTOMER_LAYOUT)} "
    f"FROM ({parsed_lines_sql(CUSTOMER_LAYOUT, 'customer_lines', 'strict')}) WHERE reason IS NULL"
)
VALID_TRANSACTION_LINES_SQL = (
    f"SELECT file_name, line_no, landed_at, {_columns(TXN_LAYOUT)} "
    f"FROM ({parsed_lines_sql(TXN_LAYOUT, 'txn_lines', 'strict')}) WHERE reason IS NULL"
)

SPLIT_FIELDS_SQL = (
    "SELECT file_name, line_no, landed_at AT TIME ZONE 'UTC' AS landed_at, parts AS fields, "
    "CAST(len(parts) AS INTEGER) AS field_count FROM (SELECT *, string_split(CASE WHEN right(line, 1) = chr(13) "
    "THEN left(line, length(line) - 1) ELSE line END, ',') AS parts FROM txn_lines)"
)
