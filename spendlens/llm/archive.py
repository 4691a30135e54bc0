"""Content-addressed archive of web captures in WARC form.

A folder holds two tables: ``payloads`` has the bytes of each distinct payload once, under
their SHA-256, and ``headers`` has the exact header block of every record. Joining them on the
digest gives every original record back. Copies of a payload are revisit records, whose headers
name the record that counts as the response.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.operators.joins import attach_rows, broadcast_if_small
from spendlens.session import checkpoint_dir, scratch_path, table_path

_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_NEW_LINE = "\r\n"
# A payload is joined to at most about so many records in one task.
RECORDS_PER_COPY = 100_000


def sha1_base32(payload: Column) -> Column:
    """The SHA-1 of binary ``payload`` in upper-case base32, as WARC digests are written."""
    digest = F.sha1(payload)
    fifths = [F.lpad(F.conv(F.substring(digest, i, 10), 16, 32), 8, "0") for i in (1, 11, 21, 31)]
    return F.translate(F.upper(F.concat(*fifths)), _DIGITS, _BASE32)


def _record_id(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:capture:"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(">"))


def _field(name: str, value: Column) -> Column:
    """A header line, or nothing where the value is null; line breaks in a value would end the line."""
    clean = F.regexp_replace(value, r"[\r\n]+", " ")
    return F.coalesce(F.concat(F.lit(f"{name}: "), clean, F.lit(_NEW_LINE)), F.lit(""))


def write_archive(
    captures: DataFrame, folder: str, min_revisit_bytes: int = 0, captured_at: str = "1970-01-01T00:00:00Z"
) -> None:
    """Write one record for each row of ``captures`` (page_id, url, html) to a new folder.

    Payloads are the html in UTF-8; null is empty. Of records with equal payloads of at least
    ``min_revisit_bytes``, those with the largest page_id are responses and the others revisit
    it; smaller payloads are always responses. A null page_id is smaller than any other and
    leaves the id in the record's name empty. Rows that repeat a page_id are kept. ``captured_at``
    is the date in every header. Only digests and ids are grouped; a payload shared by a large
    part of all records is reduced to one row in each task before it is moved.
    """
    payload = F.coalesce(F.encode("html", "UTF-8"), F.lit(b""))
    records = captures.select("page_id", "url", payload.alias("payload"))
    records = records.withColumn("digest", F.sha2("payload", 256))
    payloads = records.groupBy("digest").agg(F.first("payload").alias("payload"))
    payloads.write.option("compression", "zstd").parquet(f"{folder}/payloads")

    facts = records.select(
        "page_id", "url", "digest", F.octet_length("payload").alias("bytes"), sha1_base32(F.col("payload")).alias("sha1")
    )
    checkpoint_dir(captures.sparkSession)
    facts = facts.checkpoint()
    newest = facts.groupBy("digest").agg(F.max("page_id").alias("newest"))
    facts = attach_rows(facts, newest, "digest", on_missing="drop").withColumn(
        "revisit", (F.col("bytes") >= min_revisit_bytes) & ~F.col("page_id").eqNullSafe(F.col("newest"))
    )
    header = F.concat(
        F.lit(f"WARC/1.1{_NEW_LINE}"),
        _field("WARC-Type", F.when(F.col("revisit"), "revisit").otherwise("response")),
        _field("WARC-Record-ID", _record_id(F.col("page_id"))),
        _field("WARC-Target-URI", F.col("url")),
        _field("WARC-Date", F.lit(captured_at)),
        _field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "sha1")),
        _field("WARC-Profile", F.when(F.col("revisit"), _REVISIT_PROFILE)),
        _field("WARC-Refers-To", F.when(F.col("revisit"), _record_id(F.col("newest")))),
        _field("Content-Length", F.when(F.col("revisit"), 0).otherwise(F.col("bytes")).cast("string")),
    )
    headers = facts.select("digest", F.encode(header, "UTF-8").alias("header"))
    headers.write.option("compression", "zstd").parquet(f"{folder}/headers")


def _join_payloads(headers: DataFrame, payloads: DataFrame, records_per_copy: int) -> DataFrame:
    """``headers`` with their payloads. One that very many records share, such as an empty page, is
    copied, and its records are dealt out to the copies."""
    checkpoint_dir(headers.sparkSession)
    copies = F.ceil(F.count(F.lit(1)) / records_per_copy).cast("int")
    shared = headers.groupBy("digest").agg(copies.alias("copies")).where("copies > 1").checkpoint()
    shared = broadcast_if_small(shared)
    dealt = F.coalesce(F.pmod(F.xxhash64("header"), "copies"), F.lit(0)).cast("int")
    numbers = F.sequence(F.lit(0), F.coalesce("copies", F.lit(1)) - 1)
    headers = headers.join(shared, "digest", "left").withColumn("copy", dealt).drop("copies")
    payloads = payloads.join(shared, "digest", "left").withColumn("copy", F.explode(numbers)).drop("copies")
    return headers.join(payloads, ["digest", "copy"])


def read_archive(spark: SparkSession, folder: str, records_per_copy: int = RECORDS_PER_COPY) -> DataFrame:
    """Every record of an archive, put together again.

    Returns page_id, record_type, refers_to (the response's page_id; null for responses), url,
    payload_bytes and payload_digest (both measured on the stored payload), payload, and record
    (the exact bytes of the WARC record). A stored payload that no longer has its digest fails
    the read. Columns that are not used, such as the payload itself, are not moved by the join.
    """
    stored = F.sha2("payload", 256)
    payloads = spark.read.parquet(f"{folder}/payloads").select(
        F.when(stored == F.col("digest"), F.col("digest"))
        .otherwise(F.raise_error(F.concat(F.lit("damaged payload "), "digest")))
        .alias("digest"),
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        sha1_base32(F.col("payload")).alias("payload_digest"),
        "payload",
    )
    text = F.decode("header", "UTF-8")

    def value(name: str, pattern: str = "([^\r\n]*)") -> Column:
        return F.nullif(F.regexp_extract(text, f"\r\n{name}: {pattern}\r\n", 1), F.lit(""))

    end = F.lit(_NEW_LINE.encode())
    record_type = value("WARC-Type")
    body = F.when(record_type == "response", F.col("payload")).otherwise(F.lit(b""))
    headers = spark.read.parquet(f"{folder}/headers")
    return _join_payloads(headers, payloads, records_per_copy).select(
        value("WARC-Record-ID", "<urn:capture:(-?[0-9]*)>").cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        record_type.alias("record_type"),
        value("WARC-Refers-To", "<urn:capture:(-?[0-9]*)>").cast("long").alias("refers_to"),
        value("WARC-Target-URI").alias("url"),
        "payload",
        F.concat("header", end, body, end, end).alias("record"),
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the whole ``pages`` table and list its records as read back, with each record's SHA-256."""
    archive = scratch_path(spark, "archive")
    write_archive(spark.read.parquet(table_path(folder, "pages")), archive)
    records = read_archive(spark, archive).withColumn("record_sha256", F.sha2("record", 256))
    return records.drop("payload", "record")
