"""A content-addressed archive of web records.

Crawls fetch the same bytes again and again. The archive therefore stores each payload once,
under its SHA-256 digest, and keeps the exact WARC header block of every record in a table of
its own. A record is put together again by joining the two on the digest; each payload is
checked against its digest as it is read.

    <folder>/payloads.parquet   sha256, payload, first_id
    <folder>/headers.parquet    record_id, sha256, header
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loomstar.sources.snapshots import work_root

CRLF = "\r\n"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def base32_sha1(payload: Column) -> Column:
    """SHA-1 in upper-case base 32: every five hexadecimal digits become four letters or digits."""
    digest = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digest, at, 5), 16, 32), 4, "0") for at in range(1, 41, 5)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archive(pages: DataFrame, folder: str, min_revisit_bytes: int = 0) -> None:
    """Archive `pages` (page_id, url, html) under `folder`.

    The record with the smallest page_id among those with equal payloads is the response, the
    others revisit it; payloads under `min_revisit_bytes` are always responses. A null html is
    an empty payload and a null url an empty target. Repeated rows give repeated records. All
    records are dated with the time of this call.
    """
    spark = pages.sparkSession
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").alias("record_id"), F.coalesce("url", F.lit("")).alias("url"),
                        payload.alias("payload")).withColumn("sha256", F.sha2("payload", 256))
    rows.groupBy("sha256").agg(F.first("payload").alias("payload"), F.min("record_id").alias("first_id")) \
        .withColumn("sha1", base32_sha1(F.col("payload"))) \
        .write.parquet(f"{folder}/payloads.parquet")
    stored = spark.read.parquet(f"{folder}/payloads.parquet") \
        .select("sha256", "first_id", "sha1", F.octet_length("payload").alias("payload_bytes"))
    revisit = (F.col("record_id") != F.col("first_id")) & (F.col("payload_bytes") >= min_revisit_bytes)
    name = lambda record: F.concat(F.lit("<urn:page:"), record.cast("string"), F.lit(">"))
    lines = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), name(F.col("record_id"))),
        F.lit(f"WARC-Date: {datetime.now(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", r"[\r\n]", "")),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("sha1")),
        F.when(revisit, f"WARC-Profile: {SAME_PAYLOAD}"),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), name(F.col("first_id")))),
        F.concat(F.lit("Content-Length: "), F.when(revisit, 0).otherwise(F.col("payload_bytes")).cast("string")),
    ]
    rows.select("record_id", "url", "sha256").join(stored, "sha256") \
        .select("record_id", "sha256", F.concat(F.concat_ws(CRLF, *lines), F.lit(CRLF + CRLF)).alias("header")) \
        .write.parquet(f"{folder}/headers.parquet")


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the archive with its full payload, also for revisits.

    Columns: record_id, header, payload, payload_bytes, payload_digest, record_type, refers_to
    and record (the exact bytes of the WARC record). A payload that no longer matches its
    digest stops the job. Columns that the caller doesn't select are not read or moved.
    """
    intact = F.when(F.sha2("payload", 256) == F.col("sha256"), F.col("payload")) \
        .otherwise(F.raise_error(F.concat(F.lit("damaged payload "), F.col("sha256"))).cast("binary"))
    payloads = spark.read.parquet(f"{folder}/payloads.parquet").select("sha256", intact.alias("payload")) \
        .select("sha256", "payload", F.octet_length("payload").cast("long").alias("payload_bytes"),
                base32_sha1(F.col("payload")).alias("payload_digest"))
    field = lambda pattern: F.regexp_extract("header", pattern, 1)
    refers_to = field(r"\r\nWARC-Refers-To: <urn:page:(-?\d+)>\r\n")
    body = F.when(F.col("record_type") == "response", F.col("payload")).otherwise(F.lit(b""))
    return spark.read.parquet(f"{folder}/headers.parquet").join(payloads, "sha256").select(
        "record_id", "header", "payload", "payload_bytes", "payload_digest",
        field(r"\r\nWARC-Type: (\w+)\r\n").alias("record_type"),
        F.when(refers_to != "", refers_to.cast("long")).alias("refers_to"),
    ).withColumn("record", F.concat(F.col("header").cast("binary"), body, F.lit((CRLF + CRLF).encode())))


def pages_archived(spark: SparkSession, root: str) -> DataFrame:
    """Archive every page and report each record as the archive returns it."""
    folder = f"{work_root(spark)}/warc-{uuid.uuid4().hex}"
    write_archive(spark.read.parquet(f"{root}/pages.parquet"), folder)
    return read_records(spark, folder).select(
        F.col("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")
