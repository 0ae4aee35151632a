"""Keep chosen rows of a table, whatever other columns it has."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def keep_rows(docs: DataFrame, chosen: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """One row of ``docs`` for every row of ``chosen``, whose ``keep_id`` and ``digest`` (the
    text's SHA-256) name it.  Rows that repeat an id and its text count as one."""
    # Joining on the id as well as the digest spreads the copies of one text over all tasks.
    name = lambda column: F.coalesce(F.col(column).cast("string"), F.lit("\0"))
    rows = docs.select(
        F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256).alias("digest"), name(id_col).alias("name"), F.struct("*").alias("row")
    )
    once = F.row_number().over(Window.partitionBy("digest", "name").orderBy(F.lit(0)))
    chosen = chosen.select("digest", name("keep_id").alias("name"))
    return rows.join(chosen, ["digest", "name"], "left_semi").withColumn("once", once).where("once = 1").select("row.*")
