"""Keep one row per key.

The survivor is the row with the lowest ``src_seq``.  The plan is a ``row_number``
filter, which Spark runs as a partial top-1 per key on the map side, then one shuffle
on the key, then the final top-1: a key that holds a large share of the rows reaches
the shuffle as one row per map task, never as one oversized group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_first(df: DataFrame, keys: list[str], order_by: str | list[Column] = "src_seq") -> DataFrame:
    """One row per ``keys`` (nulls group together), the one first in ``order_by``
    (a column name, ascending, or a list of sort expressions)."""
    order = [F.col(order_by).asc()] if isinstance(order_by, str) else list(order_by)
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def dedup_by_key(df: DataFrame, key: str = "time21_5", order_by: str = "src_seq") -> DataFrame:
    """One row per exact ``key`` text across the whole input, lowest ``src_seq`` kept."""
    return keep_first(df, [key], order_by)
