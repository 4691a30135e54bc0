"""Random landed lines: the scans agree with a plain-Python reading of the same rules."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from conftest import make_lines
from spendlens.sources import lines as L
from test_bruteforce import python_scans

T0 = dt.datetime(2026, 3, 1)

# Made-up field text built from the characters that matter to the number rules.
FIELD = st.one_of(
    st.text(alphabet="0123456789", min_size=0, max_size=22),
    st.text(alphabet="0123456789 +-.eE", min_size=0, max_size=8),
    st.sampled_from(["-0", "+5", ".5", "5.", "1e", "1e+5", "12.0", " 7 ", "0003", "9223372036854775808",
                     "-9223372036854775808", "2147483648", "99999999999999999.995", "1.005", "x", ""]),
)


def line_of(fields: list[str], carriage_returns: int) -> str:
    return ",".join(fields) + "\r" * carriage_returns


@settings(max_examples=25, deadline=None)
@given(
    st.lists(
        st.tuples(st.lists(FIELD, min_size=0, max_size=8), st.integers(min_value=0, max_value=2)),
        min_size=1,
        max_size=40,
    )
)
def test_scans_agree_with_python_on_random_lines(spark, rows):
    for layout in (L.CUSTOMER_LAYOUT, L.TXN_LAYOUT):
        texts = [line_of(fields, crs) for fields, crs in rows]
        source = make_lines(spark, [("f", i, text, T0) for i, text in enumerate(texts)])
        typed, reasons = python_scans(source.collect(), layout)
        got_typed = {}
        for r in L.scan_typed(source, layout).collect():
            got_typed.setdefault((r.file_name, r.line_no, r.landed_at), []).append(
                tuple(r[name] for name in layout.names)
            )
        assert got_typed == typed
        got_reasons = {}
        for r in L.quarantine(source, layout).collect():
            got_reasons.setdefault((r.file_name, r.line_no, r.landed_at, r.line), []).append(r.reason)
        assert got_reasons == reasons
