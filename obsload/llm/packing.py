"""Pack tokenized documents into sequences of fixed length, with few of them and little waste.

Packing looks only at how many pieces have each length, a table of at most ``capacity``
rows however large the corpus.  Pieces above a third of the capacity fit at most twice into
a sequence and are matched greedily, the largest with the largest that fits beside it; then
the smaller ones, from large to small, each go into the smallest gap that holds them.  The
resulting plan is applied to the pieces in parallel: the n-th piece of a length takes the
n-th place that the plan has for it.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from obsload.llm.batches import strings, text_slices
from obsload.llm.bpe import byte_bpe, tokenizer_path
from obsload.llm.staging import staged

CAPACITY = 1024
END_ID = 2
KEEP_PLAN_ROWS = 200_000
# Text whose pieces are made, and held, together.
SLICE_BYTES = 2 << 20


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, tuple[tuple[int, int], ...]]]:
    """How to pack ``counts[length]`` pieces of each length: kinds of sequences, each as the
    number of such sequences and its content, pairs of a length and how many pieces of it."""
    left = {length: n for length, n in counts.items() if n}
    gaps: dict[int, list] = defaultdict(list)  # kinds of sequences, by the room left in them
    large = sorted((length for length in left if 3 * length > capacity), reverse=True)
    for length in large:
        for partner in (p for p in large if p <= length and p + length <= capacity):
            pairs = min(left[length], left[partner]) if partner != length else left[length] // 2
            if pairs:
                gaps[capacity - length - partner].append((pairs, ((length, 2),) if partner == length else ((length, 1), (partner, 1))))
                left[length] -= pairs
                left[partner] -= pairs
        if left[length]:
            gaps[capacity - length].append((left[length], ((length, 1),)))
            left[length] = 0
    for length in sorted((length for length in left if 3 * length <= capacity), reverse=True):
        todo = left[length]
        while todo:
            gap = min((g for g, kinds in gaps.items() if g >= length and kinds), default=capacity)
            n, content = gaps[gap].pop() if gaps.get(gap) else (todo, ())
            fit = min(gap // length, todo)
            used = min(n, todo // fit)
            if used < n and content:
                gaps[gap].append((n - used, content))
            gaps[gap - fit * length].append((used, (*content, (length, fit))))
            todo -= used * fit
    return [kind for kinds in gaps.values() for kind in kinds]


def lay_out(plan: list[tuple[int, tuple[tuple[int, int], ...]]], capacity: int) -> np.ndarray:
    """The plan as places for pieces: rows of length, first piece number, first sequence id,
    offset in the sequence and pieces per sequence, ordered by length and piece number."""
    rows, taken, sequence = [], defaultdict(int), 0
    for n, content in plan:
        offset = 0
        for length, times in content:
            rows.append((length, taken[length], sequence, offset, times))
            taken[length] += n * times
            offset += length * times
        sequence += n
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def cut_pieces(docs: DataFrame, path: str | None = None, id_col: str = "doc_id", text_col: str = "text", capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Tokenize whole texts, end each with ``end_id`` and cut those that are longer than
    ``capacity`` into pieces: ``doc_id``, ``piece``, ``start`` (ids before it), ``length`` and
    ``ids`` (little-endian unsigned 32-bit).  All but the first piece are full.  A null text
    is an empty one, whose only id is ``end_id``."""
    path = path or tokenizer_path()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = byte_bpe(path)
        for batch in text_slices(batches, SLICE_BYTES):
            rows, pieces, starts, lengths, data = [], [], [], [], []
            for row, text in enumerate(strings(batch)):
                ids = np.append(bpe.encode(text), np.uint32(end_id)).astype("<u4")
                edges = [0, *range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)]
                for piece, (start, end) in enumerate(zip(edges, edges[1:])):
                    rows.append(row), pieces.append(piece), starts.append(start), lengths.append(end - start)
                    data.append(ids[start:end].tobytes())
            ids = batch.column("doc_id").take(pa.array(rows, pa.int64()))
            columns = [ids, pa.array(pieces, pa.int32()), pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()), pa.array(data, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids"])

    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(cut, f"doc_id {kind}, piece int, start long, length long, ids binary")


def _number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the pieces of each length within this task."""
    from pyspark import TaskContext

    task = TaskContext.get().partitionId()
    seen: dict[int, int] = defaultdict(int)
    for batch in batches:
        lengths = batch.column("length").to_numpy()
        order = np.argsort(lengths, kind="stable")
        values, firsts, counts = np.unique(lengths[order], return_index=True, return_counts=True)
        numbers = np.empty(len(lengths), np.int64)
        numbers[order] = np.arange(len(lengths)) - np.repeat(firsts, counts) + np.repeat([seen[v] for v in values.tolist()], counts)
        for value, count in zip(values.tolist(), counts.tolist()):
            seen[value] += count
        columns = [*batch.columns, pa.array(np.full(len(lengths), task, np.int32)), pa.array(numbers)]
        yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "_task", "_number"])


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``.  ``length`` must be from 1 to
    ``capacity``; the pieces of a sequence follow each other without gaps from offset 0."""
    names = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    numbered = staged(pieces.mapInArrow(_number, f"{names}, _task int, _number long"), "pieces")
    per_task = numbered.groupBy("length", "_task").agg((F.max("_number") + 1).alias("_n"))
    before = F.sum("_n").over(Window.partitionBy("length").orderBy("_task")) - F.col("_n")
    starts = staged(per_task.select("length", "_task", before.alias("_before"), "_n"), "piece-numbers")
    counts = {row["length"]: row["n"] for row in starts.groupBy("length").agg(F.sum("_n").alias("n")).collect()}
    places = lay_out(plan_sequences(counts, capacity), capacity)
    keys, kept_names = places[:, 0] << 48 | places[:, 1], pieces.columns

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            number = batch.column("_number").to_numpy() + batch.column("_before").to_numpy()
            length, first, sequence, offset, times = places[np.searchsorted(keys, batch.column("length").to_numpy() << 48 | number, side="right") - 1].T
            number = number - first
            kept = batch.select(kept_names)
            columns = [*kept.columns, pa.array(sequence + number // times), pa.array(offset + number % times * length)]
            yield pa.RecordBatch.from_arrays(columns, [*kept.schema.names, "sequence_id", "offset"])

    starts_side = starts.drop("_n")
    if starts.count() <= KEEP_PLAN_ROWS:  # a few megabytes; beyond that Spark shuffles both sides
        starts_side = F.broadcast(starts_side)
    return numbered.join(starts_side, ["length", "_task"]).mapInArrow(place, f"{names}, sequence_id long, offset long")
