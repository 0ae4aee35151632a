"""Dense surrogate ids in a global order, without a single-task global sort.

A ``row_number`` over the whole table would run in one task.  Instead the rows are
range-partitioned on the order columns (Spark samples the key range, so one hot batch
is split over many partitions), sorted within each partition and checkpointed.  The row
count of every partition, at most one row per partition, gives each partition its
offset; a row's id is ``base + offset + position in partition + 1``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from obsload.session import scratch_root

_POSITION_BITS = 33  # monotonically_increasing_id keeps the partition index above bit 33


def assign_dense_ids(
    df: DataFrame,
    order_cols: list[str],
    base: int | Column = 0,
    id_col: str = "id",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``id_col`` numbering the rows ``base+1 .. base+n`` in order of ``order_cols``.

    The order columns must identify a row uniquely for the numbering to be repeatable."""
    spark = df.sparkSession
    scratch_root(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (
        df.repartitionByRange(n, *order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumn("_ids_mid", F.monotonically_increasing_id())
    )
    # Fix each row's partition and position before they are used twice.
    ordered = ordered.checkpoint(eager=True)
    ordered = ordered.withColumns(
        {
            "_ids_part": F.shiftright(F.col("_ids_mid"), _POSITION_BITS),
            "_ids_pos": F.col("_ids_mid").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1)),
        }
    )
    sizes = ordered.groupBy("_ids_part").agg(F.count(F.lit(1)).alias("_ids_n"))
    # One row per partition: a bounded table, so a single-partition running sum and a
    # broadcast are safe.
    offsets = sizes.select(
        "_ids_part",
        F.coalesce(
            F.sum("_ids_n").over(Window.orderBy("_ids_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_ids_offset"),
    )
    base_col = base if isinstance(base, Column) else F.lit(base)
    return (
        ordered.join(F.broadcast(offsets), "_ids_part")
        .withColumn(id_col, (base_col + F.col("_ids_offset") + F.col("_ids_pos") + F.lit(1)).cast("long"))
        .drop("_ids_mid", "_ids_part", "_ids_pos", "_ids_offset")
    )



def running_aggregate(
    df: DataFrame,
    order_cols: list[str],
    value_col: str,
    out_col: str,
    how: str = "sum",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``out_col``: the ``how`` (``sum`` or ``max``) of ``value_col`` over all rows
    strictly before this one in order of ``order_cols`` (which must be unique).

    Uses the partition-offset plan of :func:`assign_dense_ids`: one bounded row per
    range partition carries the aggregate of the partitions before it, instead of a
    single-task window over the whole input.  ``sum`` starts at 0, ``max`` at NULL."""
    agg = {"sum": F.sum, "max": F.max}[how]
    spark = df.sparkSession
    scratch_root(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (
        df.repartitionByRange(n, *order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumn("_part", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    per_part = ordered.groupBy("_part").agg(agg(value_col).alias("_s"))
    offsets = per_part.select(
        "_part", agg("_s").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)).alias("_offset")
    )
    within = Window.partitionBy("_part").orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, -1)
    combined = agg(value_col).over(within)
    if how == "sum":
        result = F.coalesce(F.col("_offset"), F.lit(0)) + F.coalesce(F.col("_before"), F.lit(0))
    else:
        result = F.greatest(F.col("_offset"), F.col("_before"))
    return (
        ordered.withColumn("_before", combined)
        .join(F.broadcast(offsets), "_part")
        .withColumn(out_col, result)
        .drop("_part", "_before", "_offset")
    )


def running_total(df: DataFrame, order_cols: list[str], value_col: str, out_col: str = "running_total") -> DataFrame:
    """Sum of ``value_col`` over the rows strictly before each row (0 for the first)."""
    return running_aggregate(df, order_cols, value_col, out_col, "sum").withColumn(out_col, F.col(out_col).cast("long"))
