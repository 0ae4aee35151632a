"""Connected components of a graph given as a table of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsload.llm.staging import staged


def local_roots(root: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Smallest position connected to each one, given roots so far and linked positions."""
    while True:
        while (root[root] != root).any():
            root = root[root]
        low, high = np.minimum(root[left], root[right]), np.maximum(root[left], root[right])
        apart = low < high
        if not apart.any():
            return root
        root = root.copy()
        np.minimum.at(root, high[apart], low[apart])


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for every linked node but
    the roots themselves.  ``links`` has columns ``a`` and ``b`` of one orderable type.

    Each step points every neighbour of a node at the smallest node seen from there, first
    over all neighbours and then over the smaller ones, until every component is a star.
    A node's neighbours are only ever reduced to their minimum, never gathered."""
    bigger, smaller = F.greatest("a", "b"), F.least("a", "b")
    stars = staged(links.where("a <> b").select(bigger.alias("node"), smaller.alias("root")).distinct(), "links")
    sign = _signature(stars)
    while True:
        both = stars.unionByName(stars.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.min("root").alias("least")).select("node", F.least("node", "least").alias("least"))
        # Larger neighbours of each node move to the smallest node it sees.
        stars = stars.join(least.withColumnRenamed("node", "root"), "root").select("node", F.col("least").alias("root")).distinct()
        # Then each node and its smaller neighbours meet at the smallest of them.
        least = stars.groupBy("node").agg(F.min("root").alias("least"))
        moved = stars.join(least, "node").where("root <> least").select(F.col("root").alias("node"), F.col("least").alias("root"))
        stars = staged(moved.unionByName(least.withColumnRenamed("least", "root")).distinct(), "links")
        before, sign = sign, _signature(stars)
        if sign == before:
            return stars


def _signature(stars: DataFrame) -> tuple:
    """Differs between two sets of links, but for a chance of about 2^-60."""
    hashed = F.xxhash64("node", "root").cast("decimal(20,0)")
    return tuple(stars.agg(F.count(F.lit(1)), F.sum(hashed)).first())
