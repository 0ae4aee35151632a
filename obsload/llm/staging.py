"""Write an intermediate table once, so that later steps read it instead of recomputing it."""

from __future__ import annotations

from pyspark.sql import DataFrame

from obsload.session import new_work_dir


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet under the session's shared checkpoint folder and read back.

    The written rows survive lost executors, and every later reader sees the same ones."""
    path = new_work_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
