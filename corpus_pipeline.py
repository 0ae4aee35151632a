"""From raw documents to packed training sequences.

The stages run in order, each on what the one before it kept: documents without a language
go, one of each set of equal texts stays, then one of each set of near copies, secrets are
blotted out, and the texts are tokenized and packed.  Each stage's rows are written before
the next one reads them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsload.llm.exact_dedup import drop_duplicates
from obsload.llm.jobs import read_documents
from obsload.llm.language_id import UNKNOWN, identify_languages
from obsload.llm.packing import cut_pieces, pack
from obsload.llm.secret_scan import redact_secrets
from obsload.llm.simhash import drop_near_duplicates
from obsload.llm.staging import staged


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose text is in a language that the corpus names, or, if it names none, all
    that have letters."""
    has_letters = F.col("text").rlike(r"\p{L}")
    if docs.where(has_letters & F.col("lang").isNotNull()).isEmpty():
        return docs.where(has_letters)
    found = identify_languages(docs, F.lit(True), carry=True)
    return found.where(F.col("lang_pred") != UNKNOWN).select("row.*")


def drop_equal_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each distinct text."""
    return drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def blot_out_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with asterisks for secrets."""
    return redact_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token pieces with their ids and their places in sequences of 1024."""
    return pack(cut_pieces(docs))


STAGES = [
    ("language identification", keep_known_languages),
    ("exact deduplication", drop_equal_texts),
    ("near deduplication", drop_near_copies),
    ("secret scan", blot_out_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The packed pieces of the ``documents`` table."""
    docs = read_documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
