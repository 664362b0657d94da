"""A content-addressed WARC archive: each payload is stored once, record headers apart.

The archive is a folder with two Parquet tables. ``payloads`` has one row per distinct
payload, under its SHA-256; ``records`` has the exact header text of every WARC/1.1 record and
the digest of its payload. Joining them rebuilds the records. Payloads are hashed again when
read, so damaged bytes are an error and never a wrong page.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CRLF = "\r\n"
CAPTURED = "2025-01-01T00:00:00Z"
"""WARC-Date of the records when the pages don't say when they were fetched."""
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def base32_sha1(payload: Column) -> Column:
    """The SHA-1 of bytes or text as WARC headers write it: 32 characters of base 32."""
    digits = F.sha1(payload)
    parts = []
    for start in range(1, 41, 5):  # five hexadecimal digits are four of base 32
        bits = F.conv(F.substring(digits, start, 5), 16, 10).cast("int")
        for shift in (15, 10, 5, 0):
            index = F.shiftright(bits, shift).bitwiseAND(31)
            parts.append(F.substring(F.lit(_BASE32), index + 1, F.lit(1)))
    return F.concat(*parts)


def _header(record_type: Column) -> Column:
    record_id = lambda page: F.concat(F.lit("<urn:page:"), page.cast("string"), F.lit(">"))
    url = F.regexp_replace(F.regexp_replace("url", "\r", "%0D"), "\n", "%0A")
    revisit = record_type == "revisit"
    lines = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), record_type),
        F.concat(F.lit("WARC-Record-ID: "), record_id(F.col("page_id"))),
        F.lit(f"WARC-Date: {CAPTURED}"),
        F.concat(F.lit("WARC-Target-URI: "), url),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("sha1")),
        F.when(revisit, F.lit(f"WARC-Profile: {REVISIT_PROFILE}")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), record_id(F.col("first_page")))),
        F.lit("Content-Type: text/html; charset=utf-8"),
        F.concat(F.lit("Content-Length: "), F.when(revisit, F.lit(0)).otherwise(F.col("bytes")).cast("string")),
    ]
    return F.concat(F.concat_ws(CRLF, *lines), F.lit(CRLF + CRLF))


def write_archive(pages: DataFrame, folder: str, revisit_from: int = 0) -> None:
    """Archive web pages in a new folder.

    ``pages`` needs page_id, url and html; other columns are ignored. A NULL html is an empty
    payload and a NULL url leaves its header out. Of records with equal payloads of at least
    ``revisit_from`` bytes, those with the smallest page_id are responses and the others
    revisits of it; smaller ones are all responses. Each row of a repeated page_id gives a
    record. An empty table gives an empty archive.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit(""))
    hashed = pages.select(
        F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), payload.alias("payload")
    ).withColumn("sha256", F.sha2(F.encode("payload", "UTF-8"), 256))
    stored = hashed.groupBy("sha256").agg(F.first("payload").alias("payload"))
    stored.write.parquet(f"{folder}/payloads")

    described = hashed.select(
        "page_id", "url", "sha256", F.octet_length("payload").cast("long").alias("bytes"), base32_sha1(F.col("payload")).alias("sha1")
    )
    first = described.groupBy("sha256").agg(F.min("page_id").alias("first_page"))
    again = (F.col("bytes") >= revisit_from) & (F.col("page_id") != F.col("first_page"))
    record_type = F.when(again, "revisit").otherwise("response")
    described.join(first, "sha256").select("page_id", "sha256", _header(record_type).alias("header")).write.parquet(
        f"{folder}/records"
    )


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """The archive's records with their payloads, verified.

    Returns page_id, header (exact text), payload, payload_bytes and payload_digest (both of
    the payload as read), record_type and refers_to (of a revisit). A payload whose bytes don't
    match its digest raises an error.
    """
    payloads = spark.read.schema("sha256 string, payload string").parquet(f"{folder}/payloads")
    actual = F.sha2(F.encode("payload", "UTF-8"), 256)
    payloads = payloads.select(
        F.when(actual == F.col("sha256"), F.col("sha256"))
        .otherwise(F.raise_error(F.concat(F.lit("damaged payload "), F.col("sha256")))).alias("sha256"),
        "payload",
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        base32_sha1(F.col("payload")).alias("payload_digest"),
    )
    records = spark.read.schema("page_id long, sha256 string, header string").parquet(f"{folder}/records")
    refers_to = F.regexp_extract("header", r"\r\nWARC-Refers-To: <urn:page:(-?\d+)>\r\n", 1)
    return records.join(payloads, "sha256").select(
        "page_id", "header", "payload", "payload_bytes", "payload_digest",
        F.regexp_extract("header", r"\r\nWARC-Type: (\w+)\r\n", 1).alias("record_type"),
        F.when(refers_to != "", refers_to).cast("long").alias("refers_to"),
    )


def export_warc(records: DataFrame, folder: str) -> None:
    """Write records as gzipped WARC files, for tools that read the standard format."""
    body = F.when(F.col("record_type") == "revisit", F.lit("")).otherwise(F.col("payload"))
    text = records.select(F.concat("header", body).alias("record"))
    text.write.option("lineSep", CRLF + CRLF).option("compression", "gzip").text(folder)
