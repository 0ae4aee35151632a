"""A content-addressed web archive.

Payload bytes are stored once per distinct content under their SHA-256 digest; the exact
WARC headers of every record are kept in a table of their own.  Joining the two gives the
original records back.  The largest record id of equal payloads is the ``response``; the
others are ``revisit`` records that refer to it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

HEX_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def base32_sha1(payload: Column) -> Column:
    """SHA-1 digest in upper-case base 32, as WARC headers write it."""
    digest = F.sha1(payload)
    quads = [F.lpad(F.conv(F.substring(digest, 1 + 5 * i, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*quads), HEX_DIGITS, BASE32_DIGITS)


def write_archive(
    pages: DataFrame, path: str, record_id: str, uri: str, payload: str, date: str = "1970-01-01T00:00:00Z", min_revisit_bytes: int = 0
) -> None:
    """Archive ``pages`` under ``path`` as the tables ``headers`` and ``payloads``.

    Null payloads are archived as empty ones and null URIs as empty text.  Equal payloads
    shorter than ``min_revisit_bytes`` are all responses.  Repeated rows give repeated
    records.  Payloads of one digest are checked to agree in length and in a second digest
    before one of them is stored for all."""
    body = F.coalesce(F.col(payload).cast("binary"), F.lit(b""))
    keyed = pages.select(
        F.col(record_id).alias("record_id"),
        F.coalesce(F.col(uri), F.lit("")).alias("uri"),
        F.sha2(body, 256).alias("address"),
        base32_sha1(body).alias("sha1"),
        F.octet_length(body).cast("long").alias("n_bytes"),
        body.alias("payload"),
    )
    same = (F.min("sha1") == F.max("sha1")) & (F.min("n_bytes") == F.max("n_bytes"))
    owners = (
        keyed.groupBy("address")
        .agg(F.max("record_id").alias("owner_id"), same.alias("same"))
        .select("address", "owner_id", F.assert_true("same", F.lit("different payloads share a digest")).alias("checked"))
        .where(F.col("checked").isNull())
        .drop("checked")
    )
    # Joined and made distinct on the same two columns, so that payloads are shuffled once.
    name = lambda column: F.coalesce(F.col(column).cast("string"), F.lit("\0")).alias("name")
    (
        keyed.select("address", name("record_id"), "payload")
        .join(owners.select("address", name("owner_id")), ["address", "name"], "left_semi")
        .dropDuplicates(["address", "name"])
        .select("address", "payload")
        .write.option("compression", "zstd")
        .parquet(f"{path}/payloads")
    )

    urn = lambda column: F.concat(F.lit("<urn:record:"), F.coalesce(F.col(column).cast("string"), F.lit("")), F.lit(">"))
    revisit = ~F.col("record_id").eqNullSafe(F.col("owner_id")) & (F.col("n_bytes") >= min_revisit_bytes)
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    header = F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.col("record_type")),
        line("WARC-Record-ID", urn("record_id")),
        line("WARC-Date", F.lit(date)),
        line("WARC-Target-URI", F.regexp_replace("uri", r"[\r\n]", " ")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("sha1"))),
        F.when(
            F.col("record_type") == "revisit",
            F.concat(
                line("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
                line("WARC-Refers-To", urn("owner_id")),
            ),
        ).otherwise(F.lit("")),
        line("Content-Type", F.lit("text/html; charset=utf-8")),
        line("Content-Length", F.when(F.col("record_type") == "revisit", F.lit(0)).otherwise(F.col("n_bytes")).cast("string")),
        F.lit("\r\n"),
    )
    (
        keyed.drop("payload")
        .join(owners, "address")
        .withColumn("record_type", F.when(revisit, "revisit").otherwise("response"))
        .select(
            "record_id",
            "record_type",
            F.when(F.col("record_type") == "revisit", F.col("owner_id")).alias("refers_to"),
            "address",
            header.alias("header"),
        )
        .write.option("compression", "zstd")
        .parquet(f"{path}/headers")
    )


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Every archived record: its exact ``header``, its ``payload`` (that of the response it
    refers to, for a revisit), the payload's length and digest taken from the stored bytes,
    and ``record``, the record as a WARC file holds it.  Stored bytes that no longer match
    their address stop the read."""
    intact = F.sha2("payload", 256) == F.col("address")
    payloads = (
        spark.read.parquet(f"{path}/payloads")
        .where(F.assert_true(intact, F.lit("stored payload does not match its digest")).isNull())
        .select(
            "address",
            "payload",
            F.octet_length("payload").cast("long").alias("payload_bytes"),
            base32_sha1(F.col("payload")).alias("payload_digest"),
        )
    )
    block = F.when(F.col("record_type") == "revisit", F.lit(b"")).otherwise(F.col("payload"))
    return (
        spark.read.parquet(f"{path}/headers")
        .join(payloads, "address")
        .withColumn("record", F.concat(F.col("header").cast("binary"), block, F.lit(b"\r\n\r\n")))
    )
