"""Feed records from landed JSON files: one response body per file.

Files are read whole (``wholetext``), one row per file, so a body is never split across
tasks, and decoded with the declared feed schema exactly like recorded responses.  The
fetch id comes from the file's location: a ``fetch_id=<n>`` folder or a file named
``<n>.json``.  Files that are empty, not valid JSON or not an array of objects give no
records and are listed, with the reason, as quarantined.  Spark's file scans skip
zero-byte files, so those are found by comparing with a manifest of expected ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsload.sources.feed import decode_bodies, explode_records, gate_reason

_ID_FROM_PATH = r"(?:fetch_id=|/)([0-9]+)(?:\.json)?(?:/[^/]*)?$"


def read_landed_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per landed file: ``fetch_id``, ``path``, ``body``."""
    files = spark.read.option("wholetext", True).option("recursiveFileLookup", True).text(folder)
    path = F.col("_metadata.file_path")
    return files.select(
        F.regexp_extract(path, _ID_FROM_PATH, 1).cast("long").alias("fetch_id"),
        path.alias("path"),
        F.col("value").alias("body"),
    )


def landed_records(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Decode landed files: (records, quarantine).

    records: fetch_id, src_seq (position from 1), the 11 declared fields.
    quarantine: fetch_id, path, reason, for files that cannot be read."""
    records = explode_records(decode_bodies(files, F.lit(200), ["fetch_id"]), ["fetch_id"])
    quarantine = (
        files.withColumn("reason", gate_reason(F.lit(200), F.col("body")))
        .where(F.col("reason").isNotNull())
        .select("fetch_id", "path", "reason")
    )
    return records, quarantine


def load_landed_json(
    spark: SparkSession,
    folder: str,
    quarantine_location: str | None = None,
    expected: DataFrame | None = None,
) -> DataFrame:
    """Records of every readable landed file; unreadable files are appended to the
    quarantine table at ``quarantine_location`` when given.

    Spark's file scans skip zero-byte files, so an empty file is only noticed against a
    manifest: with ``expected`` (a ``fetch_id`` column), ids with no file that could be
    read are quarantined as ``empty_body``."""
    files = read_landed_files(spark, folder)
    records, quarantine = landed_records(files)
    if expected is not None:
        unseen = expected.select("fetch_id").distinct().join(files.select("fetch_id"), "fetch_id", "left_anti")
        quarantine = quarantine.unionByName(
            unseen.select("fetch_id", F.lit(None).cast("string").alias("path"), F.lit("empty_body").alias("reason"))
        )
    if quarantine_location is not None:
        quarantine.write.mode("append").parquet(quarantine_location)
    return records
