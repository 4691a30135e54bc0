"""Archives read back against hashlib and the rows that went in."""

from __future__ import annotations

import base64
import hashlib

import pytest
from pyspark.errors import PySparkException

from spendlens.llm.archive import read_archive, write_archive

SCHEMA = "page_id long, url string, html string, digest string"
ROWS = [
    (1, "http://a", "same é", "x"),
    (5, "http://b", "same é", "x"),
    (3, None, "same é", None),
    (2, "http://c\r\nX: y", None, None),
    (9, "http://d", "", None),
    (4, "http://e", "alone" * 1000, None),
    (None, "http://f", "no id", None),
    (7, "http://g", "twice", None),
    (7, "http://g", "twice", None),
]


@pytest.mark.parametrize("records_per_copy", [1, 2, 1000])
def test_round_trip(spark, out_dir, records_per_copy):
    folder = f"{out_dir}/archive"
    write_archive(spark.createDataFrame(ROWS, SCHEMA), folder)
    assert spark.read.parquet(f"{folder}/payloads").count() == 5
    records = read_archive(spark, folder, records_per_copy).collect()
    assert len(records) == len(ROWS)
    got = {(r.page_id, r.record_type, r.refers_to): r for r in records}
    assert set(got) == {
        (1, "revisit", 5),
        (5, "response", None),
        (3, "revisit", 5),
        (2, "revisit", 9),
        (9, "response", None),
        (4, "response", None),
        (None, "response", None),
        (7, "response", None),
    }
    html = {r[0]: (r[2] or "").encode() for r in ROWS}
    for (page_id, kind, _), r in got.items():
        assert bytes(r.payload) == html[page_id]
        assert r.payload_bytes == len(html[page_id])
        assert r.payload_digest == base64.b32encode(hashlib.sha1(html[page_id]).digest()).decode()
        header, body = bytes(r.record).split(b"\r\n\r\n", 1)
        assert body == (html[page_id] if kind == "response" else b"") + b"\r\n\r\n"
        assert b"\r\nX:" not in header


def test_small_payloads_are_all_responses(spark, out_dir):
    folder = f"{out_dir}/archive"
    write_archive(spark.createDataFrame(ROWS, SCHEMA), folder, min_revisit_bytes=8)
    kinds = {r.record_type for r in read_archive(spark, folder).collect()}
    assert kinds == {"response"}


def test_damage_is_found(spark, out_dir):
    write_archive(spark.createDataFrame(ROWS, SCHEMA), f"{out_dir}/a")
    payloads = spark.read.parquet(f"{out_dir}/a/payloads")
    payloads.selectExpr("digest", "cast('other' as binary) payload").write.parquet(f"{out_dir}/b/payloads")
    spark.read.parquet(f"{out_dir}/a/headers").write.parquet(f"{out_dir}/b/headers")
    with pytest.raises(PySparkException, match="damaged payload"):
        read_archive(spark, f"{out_dir}/b").collect()


def test_no_captures(spark, out_dir):
    write_archive(spark.createDataFrame([], SCHEMA), f"{out_dir}/none")
    assert read_archive(spark, f"{out_dir}/none").collect() == []
