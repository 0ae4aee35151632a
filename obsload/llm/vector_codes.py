"""Short codes for vectors: each of a vector's parts becomes the number of a codebook entry.

The codebooks are fitted by Lloyd's rounds.  Every partition keeps its vectors' parts in cover
trees, built once: a node stands for all parts within its radius, and running sums over the
parts in tree order give the sum below any node.  A node goes to an entry as a whole when the
triangle inequality rules out all others; only the nodes in doubt are opened, down to parts
that are compared one by one.  All arithmetic that decides is on integers, so results do not
depend on how the table is partitioned.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsload.llm.staging import staged

PARTS = 16
ENTRIES = 64
ROUNDS = 2
SCALE = 256
# Larger components count as this, so that squared distances stay within 64 bits.
LARGEST = 1 << 25
# Components of the vectors that share a set of trees.
TREE_CELLS = 1 << 20
# A node of so few points is not divided further.
LEAF_POINTS = 8
SALTS = 32


class CoverTree(NamedTuple):
    """Nodes are numbered from the root down, the children of a node in a row, and each node's
    points are a run of ``points``.  ``order`` says where each input point went."""

    points: np.ndarray
    order: np.ndarray
    centre: np.ndarray
    radius: np.ndarray
    first: np.ndarray
    last: np.ndarray
    children: np.ndarray
    n_children: np.ndarray


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return ((a - b) ** 2).sum(axis=-1)


def build_tree(values: np.ndarray) -> CoverTree:
    """A cover tree over integer points.  From level to level the distance that a node covers
    halves: its points are dealt to children that lie further apart than that."""
    points, order = np.unique(values, axis=0, return_inverse=True)
    perm = np.arange(len(points))
    centre, first, last = [np.zeros(1, np.int64)], [np.zeros(1, np.int64)], [np.full(1, len(points))]
    away = np.sqrt(squared_distances(points, points[0]).astype(float))
    radius, children, n_children = [np.array([away.max()])], [], []
    made, cover = 1, radius[0][0]
    while True:
        open_nodes = (last[-1] - first[-1] > LEAF_POINTS) & (radius[-1] > 0)
        kids = np.zeros(len(open_nodes), np.int64)
        if not open_nodes.any():
            n_children.append(kids), children.append(kids)
            break
        cover /= 2
        # Positions of the points below open nodes, and the node of each.
        sizes = np.where(open_nodes, last[-1] - first[-1], 0)
        node = np.repeat(np.arange(len(sizes)), sizes)
        place = np.repeat(first[-1] - np.cumsum(sizes) + sizes, sizes) + np.arange(len(node))
        child, gap, chosen = np.full(len(node), -1), np.zeros(len(node)), []
        waiting = np.arange(len(node))
        seed = centre[-1]  # a node is its own first child
        while len(waiting):
            at = node[waiting]
            distance = np.sqrt(squared_distances(points[perm[place[waiting]]], points[seed[at]]).astype(float))
            near = distance <= cover
            child[waiting[near]], gap[waiting[near]] = kids[at[near]], distance[near]
            with_child = np.unique(at)
            chosen.append((with_child, kids[with_child], seed[with_child]))
            kids[with_child] += 1
            waiting = waiting[~near]
            # The next child is the first point that no child covers yet.
            starts, at_first = np.unique(node[waiting], return_index=True)
            seed = seed.copy()
            seed[starts] = perm[place[waiting[at_first]]]
        begins = np.cumsum(kids) - kids
        number = begins[node] + child
        sort = np.argsort(number, kind="stable")
        perm[place] = perm[place[sort]]
        counts = np.bincount(number, minlength=kids.sum())
        new_first = place[np.cumsum(counts) - counts]
        new_radius = np.zeros(len(counts))
        np.maximum.at(new_radius, number, gap)
        new_centre = np.zeros(len(counts), np.int64)
        for nodes, numbers, seeds in chosen:
            new_centre[begins[nodes] + numbers] = seeds
        children.append(made + begins), n_children.append(kids)
        centre.append(new_centre), first.append(new_first), last.append(new_first + counts), radius.append(new_radius)
        made += len(counts)
    rank = np.empty(len(perm), np.int64)
    rank[perm] = np.arange(len(perm))
    joined = [np.concatenate(x) for x in (centre, radius, first, last, children, n_children)]
    return CoverTree(points[perm], rank[order.ravel()], points[joined[0]], *joined[1:])


def nearest_entries(tree: CoverTree, entries: np.ndarray) -> np.ndarray:
    """The nearest of ``entries`` for every point of the tree, of equally near ones the first."""
    found = np.empty(len(tree.points), np.int64)
    nodes = np.zeros(1, np.int64)
    while len(nodes):
        distance = np.sqrt(squared_distances(tree.centre[nodes][:, None], entries[None]).astype(float))
        best = distance.argmin(axis=1)
        # An entry further off than this is not nearest to any point below; some slack for rounding.
        reach = (distance.min(axis=1) + 2 * tree.radius[nodes]) * (1 + 1e-9) + 1e-6
        sure = (distance <= reach[:, None]).sum(axis=1) == 1
        leaf = ~sure & (tree.n_children[nodes] == 0)
        starts, sizes = tree.first[nodes], tree.last[nodes] - tree.first[nodes]
        found[runs(starts[sure], sizes[sure])] = np.repeat(best[sure], sizes[sure])
        single = runs(starts[leaf], sizes[leaf])
        found[single] = squared_distances(tree.points[single][:, None], entries[None]).argmin(axis=1)
        down = nodes[~sure & ~leaf]
        nodes = runs(tree.children[down], tree.n_children[down])
    return found


def runs(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All numbers ``starts[i]``, ``starts[i] + 1``, ... of ``sizes[i]`` numbers each."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def entry_sums(tree: CoverTree, entries: np.ndarray) -> np.ndarray:
    """Per entry, the number of points nearest to it and their sum."""
    nearest = nearest_entries(tree, entries)
    times = np.bincount(tree.order, minlength=len(tree.points))
    running = np.concatenate([np.zeros((1, tree.points.shape[1] + 1), np.int64), np.cumsum(np.column_stack([times, tree.points * times[:, None]]), axis=0)])
    # Neighbours in tree order mostly share an entry: one difference of running sums for each run.
    edges = np.flatnonzero(np.diff(nearest, prepend=-1, append=-1))
    sums = np.zeros((len(entries), running.shape[1]), np.int64)
    np.add.at(sums, nearest[edges[:-1]], running[edges[1:]] - running[edges[:-1]])
    return sums


def to_parts(vectors: np.ndarray, parts: int) -> np.ndarray:
    """Vectors as integers, one row per vector and part."""
    whole = np.clip(np.floor(SCALE * vectors.astype(np.float64)), -LARGEST, LARGEST).astype(np.int64)
    return whole.reshape(len(vectors), parts, -1)


def encode_vectors(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    parts: int = PARTS,
    n_entries: int = ENTRIES,
    rounds: int = ROUNDS,
) -> tuple[DataFrame, np.ndarray]:
    """``vec_id``, ``label``, ``code`` (two hexadecimal digits per part) and ``error`` (the squared
    distance to the entries) of every usable vector, and the codebooks as an array over part,
    entry and component.

    A codebook starts as the parts of the vectors with the smallest ids.  Unusable are null
    vectors, those with null, NaN or infinite components, and those whose length is not that of
    the vector with the smallest id.  Repeated rows are coded each.  Components are compared as
    ``floor(256 * x)``, and beyond 131072 all alike.  Without usable vectors the result is empty."""
    named = vectors.select(F.col(id_col).alias("vec_id"), F.col(label_col).alias("label"), F.col(vector_col).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = named.where(finite & (F.size("vector") > 0))
    schema = named.select("vec_id", "label").schema.add("code", "string").add("error", "long")
    begin = [row["vector"] for row in usable.orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(n_entries).collect()]
    if not begin:
        return vectors.sparkSession.createDataFrame([], schema), np.zeros((parts, 0, 0), np.int64)
    width = len(begin[0])
    if width % parts:
        raise ValueError(f"vectors of {width} components cannot be cut into {parts} equal parts")
    # Entries come from vectors of the same length only.
    books = to_parts(np.array([v for v in begin if len(v) == width]), parts).transpose(1, 0, 2)

    def plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = max(1, TREE_CELLS // width)
        for batch in batches:
            for start in range(0, batch.num_rows, size):
                some = batch.slice(start, size)
                values = to_parts(some.column("vector").flatten().to_numpy().reshape(-1, width), parts)
                trees = [build_tree(values[:, part]) for part in range(parts)]
                columns = [pa.ListArray.from_arrays([0, some.num_rows], some.column(name)) for name in ("vec_id", "label")]
                yield pa.RecordBatch.from_arrays([*columns, pa.array([pickle.dumps(trees)], pa.binary())], ["vec_id", "label", "trees"])

    ids, labels = (named.schema[name].dataType.simpleString() for name in ("vec_id", "label"))
    grown = staged(
        usable.where(F.size("vector") == width).mapInArrow(plant, f"vec_id array<{ids}>, label array<{labels}>, trees binary"), "cover-trees"
    )

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((parts, books.shape[1], width // parts + 1), np.int64)
        for batch in batches:
            for trees in batch.column("trees"):
                sums += [entry_sums(tree, book) for tree, book in zip(pickle.loads(trees.as_py()), books)]
        flat = sums.ravel()
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(flat), dtype=np.int32)), pa.array(flat)], ["cell", "total"])

    for _ in range(rounds):
        # As many rows as the codebooks have components, whatever the input.
        cells = grown.select("trees").mapInArrow(add_up, "cell int, total long").groupBy("cell").agg(F.sum("total").alias("total")).toArrow()
        sums = np.zeros((parts, books.shape[1], width // parts + 1), np.int64)
        sums.ravel()[cells["cell"].to_numpy()] = cells["total"].to_numpy()
        count = sums[..., :1]
        books = np.where(count > 0, sums[..., 1:] // np.maximum(count, 1), books)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digits = np.array([f"{entry:02x}" for entry in range(books.shape[1])], object)
        for batch in batches:
            for row, trees in enumerate(batch.column("trees")):
                code, error = "", 0
                for tree, book in zip(pickle.loads(trees.as_py()), books):
                    nearest = nearest_entries(tree, book)
                    code = code + digits[nearest[tree.order]]
                    error = error + squared_distances(tree.points, book[nearest])[tree.order]
                columns = [batch.column(name)[row].values for name in ("vec_id", "label")]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(code, pa.string()), pa.array(error)], schema.names)

    return grown.mapInArrow(encode, schema), books


def add_label_error(coded: DataFrame) -> DataFrame:
    """``coded`` with ``label_error``, the sum of ``error`` over all rows of the same label; null
    is a label, too."""
    sums = coded.groupBy("label").agg(F.sum("error").alias("label_error")).withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    # Salted, so that a label with very many rows is dealt to many tasks.
    salted = coded.withColumn("salt", F.pmod(F.xxhash64("vec_id"), F.lit(SALTS)).cast("int"))
    same = salted["label"].eqNullSafe(sums["label"]) & (salted["salt"] == sums["salt"])
    return salted.join(sums, same).select(*(salted[name] for name in coded.columns), "label_error")
