"""Spread records over weighted shards by rendezvous hashing of their stable keys.

Every record gets a pseudo-random score in every shard and goes to the shard with its
highest score, so a new shard takes only the records that score highest there and no
record moves between old shards.  Built from SQL functions alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def rendezvous_shard(place: Column, weights: list[float]) -> Column:
    """The shard, 0 to ``len(weights) - 1``, that wins the 64-bit hash ``place``.  A shard
    wins a share of all records in proportion to its weight."""
    if not weights or min(weights) <= 0:
        raise ValueError("every shard needs a weight above zero")
    weight = F.lit([float(w) for w in weights])

    def score(shard: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(place, shard), 11) + F.lit(0.5)) / F.lit(2.0**53)
        return F.struct((-F.element_at(weight, shard + 1) / F.ln(uniform)).alias("score"), shard.alias("shard"))

    return F.array_max(F.transform(F.sequence(F.lit(0), F.lit(len(weights) - 1)), score))["shard"]


def assign_shards(records: DataFrame, key: str, fallback: str, weights: list[float], slices: int = 256) -> DataFrame:
    """``records`` with ``shard``, ``grown_shard`` and ``slot``.

    ``shard`` depends on ``key`` and the weights alone.  ``grown_shard`` is the shard after
    adding one more of mean weight.  ``slot`` numbers the records of a shard from 0 without
    gaps; each shard is numbered in ``slices`` parts, so that no task sorts a whole shard.
    Records with a null key are spread by ``fallback`` instead; both null share one place.
    Repeated rows go to one shard and get slots of their own."""
    place = F.when(F.col(key).isNull(), F.xxhash64(F.lit("no key"), F.col(fallback))).otherwise(F.xxhash64(key))
    grown = [*weights, sum(weights) / len(weights)]
    placed = records.withColumn("_place", place).withColumns(
        {
            "shard": rendezvous_shard(F.col("_place"), weights),
            "grown_shard": rendezvous_shard(F.col("_place"), grown),
            "_slice": F.pmod(F.xxhash64("_place", F.lit("slice")), F.lit(slices)).cast("int"),
        }
    )
    # At most shards x slices rows, whatever the input.
    starts = (
        placed.groupBy("shard", "_slice")
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_start", F.sum("_n").over(Window.partitionBy("shard").orderBy("_slice")) - F.col("_n"))
        .drop("_n")
    )
    number = F.row_number().over(Window.partitionBy("shard", "_slice").orderBy("_place")) - 1
    return (
        placed.withColumn("_number", number)
        .join(F.broadcast(starts), ["shard", "_slice"])
        .withColumn("slot", (F.col("_start") + F.col("_number")).cast("long"))
        .drop("_place", "_slice", "_number", "_start")
    )
