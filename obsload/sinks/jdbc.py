"""Append a clean batch to a relational table over JDBC.

Columns are matched by name (Spark lists them in the INSERT), so the database's own
column order does not matter and a database-generated ``id`` is simply left out.  The
number of write partitions bounds the number of open connections.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from obsload import spec

NON_ID_COLUMNS = [c for c in spec.TARGET_COLUMNS if c != "id"]


def jdbc_append(
    rows: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    max_connections: int = 8,
    batch_size: int = 1000,
) -> None:
    """Append the 14 non-id target columns of ``rows`` to ``table`` at ``url``."""
    writer = (
        rows.select(*NON_ID_COLUMNS)
        .write.format("jdbc")
        .mode("append")
        .option("url", url)
        .option("dbtable", table)
        .option("numPartitions", int(max_connections))
        .option("batchsize", int(batch_size))
    )
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()


def read_jdbc_table(spark, url: str, table: str, properties: dict[str, str] | None = None) -> DataFrame:
    """The table read back in target column order, through one connection."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    df = reader.load()
    by_lower = {c.lower(): c for c in df.columns}
    return df.select(*[df[by_lower[c.lower()]].alias(c) for c in spec.TARGET_COLUMNS])
