"""The operators of this package applied to a folder of tables, with production parameters.

Every job is a function of ``(spark, tables_dir)`` over the whole ``documents``, ``pages`` or
``embeddings`` table and returns a compact record of its result: ids, counts, spans and digests.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from obsload.llm import (
    encoding,
    exact_dedup,
    language_id,
    packing,
    quality,
    ranked_search,
    secret_scan,
    sharding,
    simhash,
    token_counts,
    toxicity,
    vector_codes,
    warc,
)
from obsload.session import new_work_dir
from obsload.sources.tables import table_path

SHARDS = 40
MAX_TOKENS = 512
FOLDS = 5


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "documents"))


def is_held_out(id_col: str = "doc_id") -> Column:
    """Whether a row belongs to the fifth that no model learns from."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit(""))) % FOLDS == 0


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents as token pieces packed into sequences of 1024, with each piece's place."""
    pieces = packing.cut_pieces(read_documents(spark, tables_dir)).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.pack(pieces)


def find_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of every document."""
    return simhash.near_duplicates(read_documents(spark, tables_dir))


def judge_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts of every document, and whether it is kept."""
    labels = spark.read.parquet(table_path(tables_dir, "labels"))
    return quality.filter_quality(read_documents(spark, tables_dir), labels)


def scan_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document holds secrets, by kind."""
    found = secret_scan.find_secrets(read_documents(spark, tables_dir))
    count = lambda kind: F.size(F.filter("base", lambda span: span["kind"] == secret_scan.KINDS.index(kind))).cast("long")
    return found.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")),
        F.sha2(secret_scan.span_list(F.col("base")), 256).alias("base_sha256"),
        secret_scan.span_list(F.col("spans")).alias("spans"),
    )


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages under the session's work folder, and what the archive gives back."""
    path = new_work_dir(spark, "archive")
    warc.write_archive(spark.read.parquet(table_path(tables_dir, "pages")), path, "page_id", "url", "html")
    return warc.read_archive(spark, path).select(
        F.col("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def predict_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from four fifths of them."""
    found = language_id.identify_languages(read_documents(spark, tables_dir), ~is_held_out())
    return found.select("doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "shares")


def mark_exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document stays of those with equal texts, for every document."""
    return exact_dedup.mark_duplicates(read_documents(spark, tables_dir))


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's shard of 40 by its id, its slot there, and its shard if one is added."""
    text = F.coalesce(F.col("text"), F.lit(""))
    records = read_documents(spark, tables_dir).select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.lit("key").alias("law")
    )
    return sharding.assign_shards(records, "doc_id", "text_crc32", [1.0] * SHARDS)


def count_document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 512 tokens."""
    counted = token_counts.count_tokens(read_documents(spark, tables_dir))
    return counted.withColumn("over_limit", F.col("n_tokens") > MAX_TOKENS)


def round_trip_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and digest of every document's token ids, and digest of the text they spell."""
    decoded = encoding.decode_texts(encoding.encode_texts(read_documents(spark, tables_dir)))
    return decoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def score_toxic_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How toxic every document is, learned from the labels of four fifths of them."""
    labels = spark.read.parquet(table_path(tables_dir, "labels")).where(~is_held_out())
    scored = toxicity.score_toxicity(read_documents(spark, tables_dir), labels)
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", "predicted")


def encode_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The code of every usable embedding, what it loses, and a digest of the codebooks."""
    coded, books = vector_codes.encode_vectors(spark.read.parquet(table_path(tables_dir, "embeddings")))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return vector_codes.add_label_error(coded).select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def search_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents closest to every benchmark item."""
    return ranked_search.rank_documents(read_documents(spark, tables_dir), spark.read.parquet(table_path(tables_dir, "benchmark")))
