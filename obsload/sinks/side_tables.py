"""Append-only side tables: run status, alerts and quarantined rows."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from obsload import spec

RUNS_SCHEMA = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("process_date", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("n_loaded", T.LongType()),
        T.StructField("subject", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)

ALERTS_SCHEMA = T.StructType(
    [
        T.StructField("process_date", T.StringType()),
        T.StructField("rule", T.StringType()),
        T.StructField("threshold", T.StringType()),
        T.StructField("n_records", T.LongType()),
        T.StructField("subject", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)


def is_missing_path(e: AnalysisException) -> bool:
    return "PATH_NOT_FOUND" in str(e) or "Path does not exist" in str(e)


def append_rows(df: DataFrame, location: str, schema: T.StructType | None = None) -> None:
    """Append ``df`` (columns matched by name to ``schema``) to the Parquet folder ``location``."""
    if schema is not None:
        df = df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
    df.write.mode("append").parquet(location)


def read_rows(spark: SparkSession, location: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(location)


def status_texts(ok: Column) -> tuple[Column, Column]:
    """Subject and body of a run status row, from a boolean column."""
    subject = F.when(ok, F.lit(spec.STATUS_OK_SUBJECT)).otherwise(F.lit(spec.STATUS_ERROR_SUBJECT))
    return subject, F.concat(F.lit(spec.STATUS_BODY_PREFIX), subject)
