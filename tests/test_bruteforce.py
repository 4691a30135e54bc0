"""Line parsing and report text checked against plain-Python versions on the shared tables."""

from __future__ import annotations

import re
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest

from spendlens.plans import jobs, render, reports
from spendlens.sources import lines as L
from spendlens.sources.tables import Tables

FOLDERS = ["sf0.01", "odd"]
INTEGER = re.compile(r"-?[0-9]+\Z")
NUMBER = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\Z")
BITS = {"long": 64, "int": 32}


def parse(raw: str | None, kind: str):
    if raw is None:
        return None
    if kind in BITS:
        if not INTEGER.match(raw):
            return None
        value = int(raw)
        limit = 1 << (BITS[kind] - 1)
        return value if -limit <= value < limit else None
    if kind in ("double", "money"):
        text = raw.strip(" ")
        if not NUMBER.match(text):
            return None
        if kind == "double":
            return float(text)
        with localcontext() as exact:
            exact.prec = 400
            value = Decimal(text)
            if abs(value) >= Decimal(10) ** 17:
                return None
            value = value.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        return value if abs(value) < Decimal(10) ** 16 else None
    return raw


def split(line: str) -> list[str]:
    return (line[:-1] if line.endswith("\r") else line).split(",")


def python_scans(rows, layout):
    typed, reasons = {}, {}
    for r in rows:
        parts = split(r.line)
        fields = [parts[i] if i < len(parts) else None for i in range(len(layout.fields))]
        values = []
        for raw, f in zip(fields, layout.fields):
            if f.kind == "text":
                values.append(raw if raw else None)
            else:
                values.append(parse(raw, f.kind))
        typed.setdefault((r.file_name, r.line_no, r.landed_at), []).append(tuple(values))
        key = (r.file_name, r.line_no, r.landed_at, r.line)
        if len(parts) != len(layout.fields):
            reasons.setdefault(key, []).append("field_count")
        elif any(parse(raw, f.kind) is None for raw, f in zip(parts, layout.fields) if f.kind != "text"):
            reasons.setdefault(key, []).append("bad_number")
    return typed, reasons


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("which", ["customer", "transaction"])
def test_scans_match_python(spark, data_dir, folder, which):
    t = Tables(spark, f"{data_dir}/{folder}")
    source, layout = (t.customer_lines, L.CUSTOMER_LAYOUT) if which == "customer" else (t.txn_lines, L.TXN_LAYOUT)
    rows = source.collect()
    typed, reasons = python_scans(rows, layout)
    got_typed = {}
    for r in L.scan_typed(source, layout).collect():
        got_typed.setdefault((r.file_name, r.line_no, r.landed_at), []).append(tuple(r[name] for name in layout.names))
    assert {k: sorted(v, key=repr) for k, v in got_typed.items()} == {k: sorted(v, key=repr) for k, v in typed.items()}
    got_reasons = {}
    for r in L.quarantine(source, layout).collect():
        got_reasons.setdefault((r.file_name, r.line_no, r.landed_at, r.line), []).append(r.reason)
    assert got_reasons == reasons


def java_double(x: float | None) -> str | None:
    """A double as the JVM prints it, from Python's shortest round-trip digits."""
    if x is None:
        return None
    if x == 0:
        return "-0.0" if str(x).startswith("-") else "0.0"
    digits, exponent = Decimal(repr(x)).normalize().as_tuple()[1:]
    sign = "-" if x < 0 else ""
    text = "".join(map(str, digits))
    point = len(text) + exponent
    if 1e-3 <= abs(x) < 1e7:
        if point <= 0:
            return f"{sign}0.{'0' * -point}{text}"
        if point >= len(text):
            return f"{sign}{text}{'0' * (point - len(text))}.0"
        return f"{sign}{text[:point]}.{text[point:]}"
    return f"{sign}{text[0]}.{text[1:] or '0'}E{point - 1}"


def six(x) -> str:
    if x is None:
        return "null"
    return str(Decimal(repr(float(x))).quantize(Decimal("0.000001"), rounding=ROUND_HALF_UP))


def nul(v, text="null") -> str:
    return text if v is None else str(v)


@pytest.mark.parametrize("folder", FOLDERS)
def test_report_lines_match_python(spark, data_dir, folder):
    t = Tables(spark, f"{data_dir}/{folder}")
    c, x = t.customers, t.txns

    def lines(df):
        return sorted(r.line for r in df.collect())

    totals = reports.customer_totals(c, x).collect()
    assert lines(render.customer_totals_lines(reports.customer_totals(c, x))) == sorted(
        f"{nul(r.cust_id)},{nul(r.name)}\t{r.num_trans} {nul(java_double(r.total_sum))}" for r in totals
    )
    summary = reports.customer_summary(c, x).collect()
    expected = []
    for r in summary:
        key = (f"{nul(r.cust_id)},null" if r.name is None and r.salary is None
               else f"{nul(r.cust_id)},{nul(r.name)},{nul(java_double(r.salary))}")
        expected.append(f"{key}\t{r.num_trans},{six(r.total_sum)},{six(r.min_items)}")
    assert lines(render.customer_summary_lines(reports.customer_summary(c, x))) == sorted(expected)
    stats = reports.age_gender_stats(c, x, on_missing="drop")
    assert lines(render.age_gender_stats_lines(stats)) == sorted(
        f"{nul(r.age_range)},{nul(r.gender)}\t{six(r.min_total)},{six(r.max_total)},{six(r.avg_total)}"
        for r in stats.collect()
    )
    assert lines(render.age_gender_stats_matched_lines(stats)) == sorted(
        f"({r.age_range or ''},{r.gender or ''})\t" + "\t".join(java_double(v) or "" for v in r[2:])
        for r in stats.collect()
    )
    sorted_rows = reports.customer_summary_sorted(c, x)
    got = [r.line for r in render.customer_summary_sorted_lines(sorted_rows).collect()]
    assert sorted(got) == sorted(
        "\t".join(["" if v is None else (java_double(v) if isinstance(v, float) else str(v)) for v in r])
        for r in sorted_rows.collect()
    )
    assert [int(line.split("\t")[0]) for line in got] == sorted(int(line.split("\t")[0]) for line in got)


@pytest.mark.parametrize("folder", FOLDERS)
def test_outlier_countries_raw_matches_python(spark, data_dir, folder):
    path = f"{data_dir}/{folder}"
    rows = Tables(spark, path).customer_lines.collect()
    counts: dict = {}
    for r in rows:
        parts = split(r.line)
        code = parts[4] if len(parts) > 4 and parts[4] != "" else None
        counts.setdefault(code, 0)
        counts[code] += 1 if parts[0] != "" else 0
    for low, high in ((2000, 5000), (3, 40)):
        expected = sorted((k for k, n in counts.items() if n > high or n < low), key=repr)
        got = jobs.outlier_countries_raw(spark, path, low, high).collect()
        assert sorted((r.country_code for r in got), key=repr) == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_quarantine_summary_matches_python(spark, data_dir, folder):
    import datetime as dt

    path = f"{data_dir}/{folder}"
    t = Tables(spark, path)
    expected = {}
    for table, source, layout in (("customer_lines", t.customer_lines, L.CUSTOMER_LAYOUT),
                                  ("txn_lines", t.txn_lines, L.TXN_LAYOUT)):
        _, reasons = python_scans(source.collect(), layout)
        for (file_name, _, _, _), found in reasons.items():
            match = re.search(r"(\d{4}-\d{2}-\d{2})", file_name)
            day = dt.date.fromisoformat(match.group(1)) if match else None
            for reason in found:
                lines, files = expected.setdefault((table, day, reason), (0, set()))
                files.add(file_name)
                expected[(table, day, reason)] = (lines + 1, files)
    got = {(r.table_name, r.batch_day, r.reason): (r.num_lines, r.num_files)
           for r in jobs.quarantine_summary(spark, path).collect()}
    assert got == {k: (n, len(files)) for k, (n, files) in expected.items()}


def strict_fields(line: str, layout):
    """Parsed fields of a valid line, or None when the strict rules reject it."""
    parts = split(line)
    if len(parts) != len(layout.fields):
        return None
    values = []
    for raw, f in zip(parts, layout.fields):
        value = raw if f.kind == "text" else parse(raw, f.kind)
        if value is None:
            return None
        values.append(value)
    return tuple(values)
