"""Content-addressed archive of web captures in WARC form.

An archive folder holds two tables. `payloads` stores the bytes of each
distinct payload once, under its SHA-256 digest. `records` stores one row
per capture with the exact WARC header bytes and the digest of its payload.
Joining them on the digest gives back every record byte for byte.

Of captures with equal payloads of at least `MIN_REVISIT_BYTES` bytes, the
one with the smallest page id is a `response` and the others are `revisit`
records that refer to it; smaller payloads are always responses. Should a
page id occur in several rows, all rows with the smallest id are responses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MIN_REVISIT_BYTES = 100
CAPTURE_DATE = "2024-01-01T00:00:00Z"
_NEW_LINE = "\r\n"
_PAYLOADS = "digest string, payload binary"
_RECORDS = "page_id bigint, payload_digest string, header binary"


def _record_id(page_id: Column) -> Column:
    """A UUID URN that is a function of the page id."""
    h = F.md5(F.concat(F.lit("page:"), page_id.cast("string")))
    parts = [F.substring(h, a, n) for a, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *parts), F.lit(">"))


def _header(kind: Column, first: Column) -> Column:
    """The WARC header block of a capture. Control characters in a URL are
    percent-encoded, so that a header field stays on one line."""
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit(_NEW_LINE))
    url = F.regexp_replace(F.regexp_replace(F.col("url"), "\r", "%0D"), "\n", "%0A")
    revisit = kind == "revisit"
    return F.concat(
        F.lit(f"WARC/1.1{_NEW_LINE}"),
        line("WARC-Type", kind),
        line("WARC-Record-ID", _record_id(F.col("page_id"))),
        line("WARC-Date", F.lit(CAPTURE_DATE)),
        F.coalesce(line("WARC-Target-URI", url), F.lit("")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
        F.when(revisit, line("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))).otherwise(F.lit("")),
        F.when(revisit, line("WARC-Refers-To", _record_id(first))).otherwise(F.lit("")),
        F.when(revisit, line("X-Refers-To-Page", first.cast("string"))).otherwise(F.lit("")),
        line("Content-Type", F.lit("text/html")),
        line("Content-Length", F.when(revisit, F.lit(0)).otherwise(F.col("n_bytes")).cast("string")),
        F.lit(_NEW_LINE),
    )


def write_archive(pages: DataFrame, folder: str) -> None:
    """Archive captures (`page_id`, `url`, `html`) in a new folder.

    The payload is the html in UTF-8, empty for NULL.
    """
    payload = F.encode(F.coalesce(F.col("html"), F.lit("")), "UTF-8")
    keyed = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    named = keyed.select("page_id", "url", "digest", F.octet_length("payload").alias("n_bytes"))
    first = named.groupBy("digest").agg(F.min("page_id").alias("first_page"))
    again = (F.col("n_bytes") >= MIN_REVISIT_BYTES) & (F.col("page_id") > F.col("first_page"))
    records = named.join(first, "digest").withColumn("kind", F.when(again, "revisit").otherwise("response"))
    records.select(
        "page_id", F.col("digest").alias("payload_digest"), F.encode(_header(F.col("kind"), F.col("first_page")), "UTF-8").alias("header")
    ).write.option("compression", "zstd").parquet(f"{folder}/records")
    # `first` picks any of the equal payloads; partial aggregation drops
    # copies before the shuffle.
    keyed.select("digest", "payload").dropDuplicates(["digest"]).write.option("compression", "zstd").parquet(f"{folder}/payloads")


def read_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """The stored payloads with `verified_digest` and `n_bytes`, both
    computed from the bytes read."""
    stored = spark.read.schema(_PAYLOADS).parquet(f"{folder}/payloads")
    return stored.withColumn("verified_digest", F.sha2("payload", 256)).withColumn("n_bytes", F.octet_length("payload").cast("long"))


def field(header: Column, name: str) -> Column:
    """The value of a header field, NULL where it is absent."""
    found = F.regexp_extract(F.decode(header, "UTF-8"), rf"\r\n{name}: ([^\r\n]*)\r\n", 1)
    return F.when(found != "", found)


def read_headers(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record: `page_id`, exact `header` bytes and its fields."""
    records = spark.read.schema(_RECORDS).parquet(f"{folder}/records")
    return records.select(
        "page_id",
        "header",
        field(F.col("header"), "WARC-Type").alias("record_type"),
        F.regexp_replace(field(F.col("header"), "WARC-Payload-Digest"), "^sha256:", "").alias("payload_digest"),
        field(F.col("header"), "X-Refers-To-Page").cast("long").alias("refers_to"),
    )


def join_payloads(headers: DataFrame, payloads: DataFrame) -> DataFrame:
    """Attach each record's payload columns through the digest. A record
    whose payload is missing or doesn't match its digest raises an error."""
    checked = payloads.withColumn("digest", F.when(F.col("digest") == F.col("verified_digest"), F.col("digest")).otherwise(
        F.raise_error(F.concat(F.lit("stored payload is damaged: "), F.col("digest")))
    ))
    joined = headers.join(checked, headers["payload_digest"] == checked["digest"], "left").drop("digest")
    return joined.withColumn("payload_digest", F.when(F.col("n_bytes").isNotNull(), F.col("verified_digest")).otherwise(
        F.raise_error(F.concat(F.lit("no stored payload: "), F.col("payload_digest")))
    )).drop("verified_digest")


def restore_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every record as written to a WARC file (`record` bytes: header, the
    payload of responses, closing line ends) beside its full payload."""
    full = join_payloads(read_headers(spark, folder), read_payloads(spark, folder))
    body = F.when(F.col("record_type") == "response", F.col("payload")).otherwise(F.lit(b""))
    return full.withColumn("record", F.concat("header", body, F.lit((_NEW_LINE * 2).encode())))
