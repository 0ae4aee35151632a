"""Exact deduplication through an extendible-hash index kept on shared files.

The index maps a 64-bit hash of a text to a bucket through a directory of 2^g pointers.
A bucket that holds more than its capacity is split in two by its next hash bit; when it
already uses all g bits, the directory doubles first.  Each bucket is one range of hashes
and belongs to one task, which chains entries whose hashes collide and tells them apart by
comparing their bytes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.window import Window

from obsload.llm.batches import text_slices
from obsload.llm.rows import keep_rows
from obsload.llm.staging import staged

BUCKET_BYTES = 32 << 20
# Bits by which hashes are first counted beyond one cell per bucket, and those by which an
# overfull cell is counted again.
CELL_BITS, REFINED_BITS = 2, 6


def grow_directory(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """The directory for entries of ``sizes[p]`` bytes under hash prefix p.

    ``sizes`` has 2^d entries.  The result has 2^g pointers, g at most d, each to the bucket
    of the hashes that start with those g bits; buckets are numbered in hash order.  A
    bucket that d bits cannot split, such as one very long text, stays over capacity."""
    depth = int(math.log2(len(sizes)))
    total = np.concatenate([[0], np.cumsum(sizes)])
    pointers, bits = np.zeros(1, np.int64), 0
    local, buckets, queue = {0: 0}, 1, [(0, 0)]  # bits used by each bucket; buckets to look at, with their prefix
    while queue:
        bucket, prefix = queue.pop()
        width = depth - local[bucket]
        if width == 0 or total[(prefix + 1) << width] - total[prefix << width] <= capacity:
            continue
        if local[bucket] == bits:
            pointers, bits = np.repeat(pointers, 2), bits + 1
        local[bucket] += 1
        upper = (2 * prefix + 1) << (bits - local[bucket])
        pointers[upper : upper + (1 << (bits - local[bucket]))] = buckets
        local[buckets] = local[bucket]
        queue += [(bucket, 2 * prefix), (buckets, 2 * prefix + 1)]
        buckets += 1
    return np.concatenate([[0], np.cumsum(np.diff(pointers) != 0)])


def bucket_borders(sizes: DataFrame, capacity: int) -> np.ndarray:
    """The first hash of every bucket, given the distinct hashes (``key``) and their ``n_bytes``.

    Hashes are counted by their first bits, in some four cells per bucket; only a cell that
    holds more than a bucket may is counted again by more bits.  So the driver gets a few rows
    per bucket, and tasks get the directory as the places where its pointers change."""
    total = sizes.agg(F.sum("n_bytes")).first()[0] or 0
    known, depth = 0, math.ceil(math.log2(total / capacity + 1)) + CELL_BITS
    parents, borders = [0], [np.zeros(1, np.uint64)]
    while parents and depth < 64:
        inside = sizes.where(F.shiftrightunsigned("key", 64 - known).isin(parents)) if known else sizes
        cells = inside.groupBy(F.shiftrightunsigned("key", 64 - depth).alias("cell")).agg(F.sum("n_bytes").alias("n_bytes"), F.count(F.lit(1)).alias("n")).toArrow()
        cell, n_bytes, n_keys = (cells[name].to_numpy() for name in ("cell", "n_bytes", "n"))
        parent_of = cell >> (depth - known)
        for parent in parents:
            mine = parent_of == parent
            counted = np.zeros(1 << (depth - known), np.int64)
            counted[cell[mine] - (parent << (depth - known))] = n_bytes[mine]
            directory = grow_directory(counted, capacity)
            starts = np.flatnonzero(np.diff(directory, prepend=-1)) * (len(counted) // len(directory)) + (parent << (depth - known))
            borders.append(starts.astype(np.uint64) << np.uint64(64 - depth))
        parents = cell[(n_bytes > capacity) & (n_keys > 1)].tolist()
        known, depth = depth, depth + REFINED_BITS
    return np.unique(np.concatenate(borders))


def _collapse_copies(borders: np.ndarray, id_type: pa.DataType):
    """Give each text its bucket, and merge the copies that arrive together: a text with
    very many copies then sends one entry per slice, not one per copy."""
    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            first: dict[str, int] = {}
            keep: list = []
            copies: list[int] = []
            rows: list[int] = []
            for i, (text, doc_id) in enumerate(zip(batch.column("text").to_pylist(), batch.column("id").to_pylist())):
                at = first.setdefault(text, len(rows))
                if at == len(rows):
                    rows.append(i), keep.append(doc_id), copies.append(1)
                else:
                    copies[at] += 1
                    if keep[at] is None or (doc_id is not None and doc_id > keep[at]):
                        keep[at] = doc_id
            kept = batch.take(pa.array(rows, pa.int64()))
            key = kept.column("key").to_numpy().view(np.uint64)
            bucket = np.searchsorted(borders, key, side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(bucket.astype(np.int32)), kept.column("key"), kept.column("digest"), kept.column("text"), pa.array(keep, id_type), pa.array(copies, pa.int64())],
                ["bucket", "key", "digest", "text", "keep_id", "copies"],
            )

    return collapse


def _chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge a bucket's entries, sorted by key, into one per distinct text.  Entries of one
    key form a chain; an entry joins the one whose bytes equal its own, or extends the chain."""
    key, chain = None, []
    for batch in batches:
        done = []
        for row in batch.to_pylist():
            if row["key"] != key:
                done += chain
                key, chain = row["key"], []
            for entry in chain:
                if entry["text"] == row["text"]:
                    entry["copies"] += row["copies"]
                    entry["keep_id"] = max((x for x in (entry["keep_id"], row["keep_id"]) if x is not None), default=None)
                    break
            else:
                chain.append(row)
        yield pa.RecordBatch.from_pylist(done, batch.schema)
        schema = batch.schema
    if chain:
        yield pa.RecordBatch.from_pylist(chain, schema)


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """The index of all distinct texts: ``bucket``, ``key``, ``digest`` (SHA-256), ``text``,
    ``keep_id`` (the largest id of its copies) and ``copies``, written to shared files."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    keyed = docs.select(F.col(id_col).alias("id"), text.alias("text")).withColumns(
        {"key": F.xxhash64("text"), "digest": F.sha2("text", 256)}
    )
    sizes = keyed.groupBy("key").agg(F.max(F.octet_length("text") + 64).alias("n_bytes"))
    borders = bucket_borders(sizes, bucket_bytes)
    id_type = keyed.schema["id"].dataType
    schema = f"bucket int, key long, digest string, text string, keep_id {id_type.simpleString()}, copies long"
    entries = keyed.mapInArrow(_collapse_copies(borders, to_arrow_type(id_type)), schema)
    owned = entries.repartitionById(len(borders), "bucket").sortWithinPartitions("bucket", "key")
    return staged(owned.mapInArrow(_chain, schema), "text-index")


def mark_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, ``text_sha256``, ``keep_id``, ``group_size`` and ``kept``.

    Texts are equal when their bytes are; null counts as empty.  Of equal texts the row with
    the largest id stays, one of them if that id repeats.  Null ids rank lowest."""
    index = build_index(docs, id_col, text_col).select(F.col("digest").alias("text_sha256"), "keep_id", F.col("copies").alias("group_size"))
    rows = docs.select(id_col, F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256).alias("text_sha256"))
    # Tells rows apart that repeat both id and text.
    rows = rows.withColumn("again", F.row_number().over(Window.partitionBy("text_sha256", id_col).orderBy(F.lit(0))))
    kept = F.col(id_col).eqNullSafe(F.col("keep_id")) & (F.col("again") == 1)
    return rows.join(index, "text_sha256").withColumn("kept", kept).drop("again")


def drop_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that :func:`mark_duplicates` keeps, with all their columns."""
    return keep_rows(docs, build_index(docs, id_col, text_col), id_col, text_col)
