"""A web archive that stores each payload once, whatever the number of captures.

An archive is two tables: ``payloads`` holds the bytes of each distinct
payload under its SHA-256 digest, ``records`` the exact header of each WARC
record with the digest of its payload.  Reading joins them again and checks
every payload against its digest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_CRLF = "\r\n"


def base32_sha1(data: Column) -> Column:
    """SHA-1 digest in base 32, as WARC headers state it.

    Five hexadecimal digits make four digits of base 32, which only need
    other letters.
    """
    digest = F.sha1(data)
    parts = [F.lpad(F.conv(F.substring(digest, at, 5), 16, 32), 4, "0") for at in range(1, 41, 5)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _line(name: str, value: Column) -> Column:
    """A header line, or nothing for a null value."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit(_CRLF)), F.lit(""))


def _record_id(number: Column) -> Column:
    return F.concat(F.lit("<urn:capture:"), number.cast("string"), F.lit(">"))


def write_archive(
    captures: DataFrame,
    folder: str,
    id_col: str,
    uri_col: str,
    payload: Column,
    captured_at: str = "1970-01-01T00:00:00Z",
    least_bytes: int = 0,
) -> None:
    """Write one WARC record per capture to a new archive in ``folder``.

    Of the captures with equal payloads of at least ``least_bytes`` bytes, that
    with the smallest id is a response and the others revisit it.  Smaller
    payloads are all responses.  A null payload is an empty one, and a null
    URI has no header line.  Rows that repeat an id and a payload give equal
    records.  A capture without an id is a response with a random record id.
    """
    captures = captures.select(
        F.col(id_col).cast("long").alias("id"),
        F.regexp_replace(F.col(uri_col), r"[\r\n]", "").alias("uri"),
        F.coalesce(payload, F.lit(b"")).alias("payload"),
    )
    described = captures.select(
        "id",
        "uri",
        F.sha2("payload", 256).alias("digest"),
        base32_sha1(F.col("payload")).alias("sha1"),
        F.octet_length("payload").cast("long").alias("size"),
    )
    described.write.parquet(f"{folder}/described")
    described = captures.sparkSession.read.parquet(f"{folder}/described")
    first = described.groupBy("digest").agg(F.min("id").alias("first_id"))
    first.write.parquet(f"{folder}/first")
    first = captures.sparkSession.read.parquet(f"{folder}/first")

    stored = captures.select("id", F.sha2("payload", 256).alias("digest"), "payload")
    named = (
        stored.join(first.withColumnRenamed("first_id", "id"), ["id", "digest"])
        .dropDuplicates(["id", "digest"])
        .select("digest", "payload")
    )
    # Payloads that no capture with an id has.
    unnamed = (
        stored.where("id is null")
        .select("digest", "payload")
        .dropDuplicates(["digest"])
        .join(first.where("first_id is null"), "digest", "left_semi")
    )
    named.unionByName(unnamed).write.parquet(f"{folder}/payloads")

    revisits = (F.col("size") >= least_bytes) & (F.col("id") != F.col("first_id"))
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{_CRLF}Content-Type: text/html; charset=utf-8{_CRLF}"),
        _line("Content-Length", F.col("size").cast("string")),
        F.lit(_CRLF),
    )
    refers_to = F.when(revisits, _record_id(F.col("first_id")))
    random_id = F.concat(F.lit("<urn:uuid:"), F.expr("uuid()"), F.lit(">"))
    warc = F.concat(
        F.lit(f"WARC/1.1{_CRLF}"),
        _line("WARC-Type", F.when(revisits, "revisit").otherwise("response")),
        _line("WARC-Record-ID", F.coalesce(_record_id(F.col("id")), random_id)),
        _line("WARC-Date", F.lit(captured_at)),
        _line("WARC-Target-URI", F.col("uri")),
        _line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("sha1"))),
        _line("WARC-Refers-To", refers_to),
        _line(
            "WARC-Profile",
            F.when(revisits, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        ),
        _line("Content-Type", F.lit("application/http; msgtype=response")),
        _line("Content-Length", (F.length("http") + F.when(revisits, 0).otherwise(F.col("size"))).cast("string")),
        F.lit(_CRLF),
    )
    described.join(first, "digest").withColumn("http", http).select(
        warc.alias("warc_header"), F.col("http").alias("http_header"), "digest"
    ).write.parquet(f"{folder}/records")


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Read all records of an archive back, one row each.

    ``record`` holds the bytes of the whole WARC record, ``payload`` the full
    payload, for a revisit that of the response it refers to.  The other
    columns are taken from the record's header (``id``, ``uri``,
    ``record_type``, ``refers_to``) and from the stored bytes
    (``payload_bytes``, ``payload_digest``).  A payload that does not match its
    digest is an error.
    """
    payloads = spark.read.parquet(f"{folder}/payloads").select(
        "digest",
        "payload",
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        base32_sha1(F.col("payload")).alias("payload_digest"),
        F.when(F.sha2("payload", 256) == F.col("digest"), True)
        .otherwise(F.raise_error(F.concat(F.lit("damaged payload "), F.col("digest"))).cast("boolean"))
        .alias("intact"),
    )

    def header(name: str) -> Column:
        value = F.regexp_extract("warc_header", f"{_CRLF}{name}: ([^\r\n]*)", 1)
        return F.when(value != "", value)

    def number(name: str) -> Column:
        return F.regexp_extract(header(name), "<urn:capture:([0-9-]+)>", 1).try_cast("long")

    kept = F.when(F.col("record_type") == "response", F.col("payload")).otherwise(F.lit(b""))
    return (
        spark.read.parquet(f"{folder}/records")
        .withColumns(
            {
                "id": number("WARC-Record-ID"),
                "uri": header("WARC-Target-URI"),
                "record_type": header("WARC-Type"),
                "refers_to": number("WARC-Refers-To"),
            }
        )
        .join(payloads, "digest")
        .where("intact")
        .select(
            "id",
            "uri",
            "record_type",
            "refers_to",
            "payload_bytes",
            "payload_digest",
            "payload",
            F.concat(
                F.col("warc_header").cast("binary"),
                F.col("http_header").cast("binary"),
                kept,
                F.lit((_CRLF * 2).encode()),
            ).alias("record"),
        )
    )
