"""Read the landed tables with their declared schemas, never an inferred one.

Every table lives in one folder as ``<name>.parquet``.  Passing the schema keeps column
types fixed (timestamps stay ``timestamp_ntz``) and lets Spark prune columns and push
filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from obsload import spec

SCHEMAS = {
    "cme_analyses": spec.ANALYSES_SCHEMA,
    "feed_responses": spec.RESPONSES_SCHEMA,
    "cme_loaded": spec.TARGET_SCHEMA,
    "run_requests": spec.RUN_REQUESTS_SCHEMA,
    "threshold_rules": spec.THRESHOLD_RULES_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one landed table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def stream_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A stream of one landed table, whether it is a single file or a folder of files.

    A streamed path must name a folder unless it is a pattern, hence the braces.  A pattern
    may match nothing, so the table is also looked up as in a batch: a missing one is an error."""
    schema = read_table(spark, tables_dir, name).schema
    return spark.readStream.schema(schema).parquet(table_path(tables_dir, f"{{{name}}}"))


def read_analyses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "cme_analyses")


def read_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "feed_responses")


def read_loaded(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "cme_loaded")


def read_run_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "run_requests")


def read_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "threshold_rules")
