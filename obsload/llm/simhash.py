"""Near-duplicate detection on 64-bit SimHash fingerprints.

Two fingerprints are linked when at most ``max_distance`` bits differ.  Candidates come from
the general pigeonhole principle: the 64 bits are grouped into parts and each part i gets a
threshold t_i, with the t_i summing to ``max_distance - parts + 1``; linked fingerprints
then differ by at most t_i bits in some part i.  Bits that vary together share a part, so
that the parts tell texts apart independently, and the thresholds are those for which
dynamic programming expects the fewest candidates on the fingerprints at hand.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from obsload.llm.batches import strings, text_slices
from obsload.llm.components import connected_components, local_roots
from obsload.llm.rows import keep_rows
from obsload.llm.staging import staged

BITS = 64
PARTS = 4
HOT_BUCKET = 4096
HASHES_AT_ONCE = 1 << 16


def fingerprint(text: str, shingle_words: int = 3) -> int:
    """SimHash of the XXH64 hashes (seed 42) of all word shingles, repeats included.

    Words are runs of anything but ASCII white space, with A-Z in lower case.  A text of
    fewer words is one shingle; a text without words has fingerprint zero."""
    words = text.encode().lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [words]
    hashes = np.fromiter((xxh64_intdigest(b" ".join(s), 42) for s in shingles), np.uint64)
    ones = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), HASHES_AT_ONCE):
        some = hashes[start : start + HASHES_AT_ONCE]
        ones += np.unpackbits(some.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3) -> DataFrame:
    """``doc_id``, the text's SHA-256 ``digest`` and its ``fingerprint`` as a signed long."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            found = np.array([fingerprint(text, shingle_words) for text in strings(batch)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("digest"), pa.array(found.view(np.int64))], ["doc_id", "digest", "fingerprint"])

    texts = docs.select(F.col(id_col).alias("doc_id"), F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256).alias("digest"), F.col(text_col).alias("text"))
    return texts.mapInArrow(compute, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, digest string, fingerprint long")


def _bit_matrix(values: np.ndarray) -> np.ndarray:
    return np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float32)


def group_bits(distinct: DataFrame, parts: int = PARTS) -> list[list[int]]:
    """Bits in ``parts`` groups of equal size, correlated bits together."""

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = np.zeros((BITS, BITS))
        n = 0
        for batch in batches:
            bits = _bit_matrix(batch.column(0).to_numpy())
            both += bits.T @ bits
            n += len(bits)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BITS * BITS + 1)), pa.array(np.append(both.ravel(), n))], ["cell", "value"])

    cells = distinct.select("fingerprint").mapInArrow(moments, "cell long, value double").groupBy("cell").agg(F.sum("value")).collect()
    values = np.zeros(BITS * BITS + 1)
    for cell, value in cells:
        values[cell] = value
    n, both = max(values[-1], 1.0), values[:-1].reshape(BITS, BITS)
    mean = np.diag(both) / n
    spread = np.sqrt(np.maximum(mean * (1 - mean), 1e-9))
    correlation = np.abs(both / n - np.outer(mean, mean)) / np.outer(spread, spread)
    left, groups = list(range(BITS)), []
    for _ in range(parts):
        group = [left.pop(0)]
        while len(group) < BITS // parts:
            nearest = max(left, key=lambda bit: correlation[bit, group].sum())
            left.remove(nearest)
            group.append(nearest)
        groups.append(sorted(group))
    return groups


def part_values(values: np.ndarray, bits: list[int]) -> np.ndarray:
    """The chosen bits of each fingerprint, packed into one integer."""
    out = np.zeros(len(values), np.int64)
    for place, bit in enumerate(bits):
        out |= ((values >> np.uint64(bit)) & np.uint64(1)).astype(np.int64) << place
    return out


def flips(width: int, most: int) -> np.ndarray:
    """All masks of ``width`` bits with at most ``most`` of them set."""
    return np.array([sum(1 << b for b in chosen) for k in range(most + 1) for chosen in combinations(range(width), k)], np.int64)


def allocate_thresholds(histograms: list[np.ndarray], max_distance: int) -> list[int]:
    """The threshold of each part, -1 for none, with the fewest expected candidates.

    ``histograms[i][v]`` counts the fingerprints whose part i has value v."""
    parts, width = len(histograms), int(np.log2(len(histograms[0])))
    budget = max_distance - parts + 1
    values = np.arange(1 << width)
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}  # by the sum of thresholds so far
    for counts in histograms:
        cost, costs = 0.0, {-1: 0.0}
        for t in range(budget + parts):
            probes = flips(width, t)[len(flips(width, t - 1)) if t else 0 :]
            cost += sum(float(counts @ counts[values ^ mask]) for mask in probes) + float(counts.sum()) * len(probes)
            costs[t] = cost
        step: dict[int, tuple[float, list[int]]] = {}
        for used, (so_far, chosen) in best.items():
            for t, extra in costs.items():
                if used + t not in step or so_far + extra < step[used + t][0]:
                    step[used + t] = (so_far + extra, [*chosen, t])
        best = step
    return best[budget][1]


def _links(values: np.ndarray, home: np.ndarray, max_distance: int) -> np.ndarray:
    """For the fingerprints of one bucket, the position of one that each is linked to,
    directly or through others.  Finds every link but returns a single one per fingerprint,
    so that a bucket of near copies does not put out all its pairs."""
    root = np.arange(len(values))
    rest = np.arange(len(values))
    while len(rest):
        first, rest = rest[0], rest[1:]
        reached = [first]
        while reached and len(rest):
            at = reached.pop()
            near = np.bitwise_count(values[rest] ^ values[at]) <= max_distance
            near &= home[rest] | home[at]
            root[rest[near]] = first
            reached.extend(rest[near])
            rest = rest[~near]
    return root


def _verify_buckets(max_distance: int):
    """Compare the fingerprints of each bucket; buckets arrive sorted and whole, one after another."""

    def verify(key: np.ndarray, values: np.ndarray, home: np.ndarray) -> pa.RecordBatch:
        starts = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
        sizes = np.diff(np.append(starts, len(key)))
        root = np.arange(len(key))
        for start, size in zip(starts[sizes > 32], sizes[sizes > 32]):
            root[start : start + size] = start + _links(values[start : start + size], home[start : start + size], max_distance)
        # The many small buckets are compared all at once, at each distance between positions.
        left, right = [], []
        here = np.flatnonzero(np.repeat(sizes <= 32, sizes))
        end = np.repeat(starts + sizes, sizes)
        for gap in range(1, 32):
            here = here[here + gap < end[here]]
            near = (np.bitwise_count(values[here] ^ values[here + gap]) <= max_distance) & (home[here] | home[here + gap])
            left.append(here[near]), right.append(here[near] + gap)
        root = local_roots(root, np.concatenate(left), np.concatenate(right))
        linked = values != values[root]
        return pa.RecordBatch.from_arrays([pa.array(values[linked].view(np.int64)), pa.array(values[root[linked]].view(np.int64))], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, bool)]
        for batch in batches:
            new = [batch.column("key").to_numpy(), batch.column("fingerprint").to_numpy().view(np.uint64), batch.column("home").to_numpy(zero_copy_only=False)]
            held = [np.concatenate(pair) for pair in zip(held, new)]
            whole = np.searchsorted(held[0], held[0][-1]) if len(held[0]) else 0
            if whole:
                yield verify(*(column[:whole] for column in held))
                held = [column[whole:] for column in held]
        if len(held[0]):
            yield verify(*held)

    return run


def near_pairs(distinct: DataFrame, max_distance: int = 3, parts: int = PARTS) -> DataFrame:
    """Links (``a``, ``b``) between distinct fingerprints that connect every two fingerprints
    at most ``max_distance`` bits apart, directly or through other links."""
    groups = group_bits(distinct, parts)
    width = BITS // parts

    def values_by_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = batch.column(0).to_numpy().view(np.uint64)
            for part, bits in enumerate(groups):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found), part)), pa.array(part_values(found, bits))], ["part", "value"])

    histograms = [np.zeros(1 << width, np.int64) for _ in groups]
    counted = distinct.select("fingerprint").mapInArrow(values_by_part, "part long, value long").groupBy("part", "value").count()
    counted = counted.toArrow()  # at most parts x 2^(64 / parts) rows
    for part, counts in enumerate(histograms):
        rows = counted.filter(pc.equal(counted["part"], part))
        counts[rows["value"].to_numpy()] = rows["count"].to_numpy()
    thresholds = allocate_thresholds(histograms, max_distance)
    hot = [np.flatnonzero(counts > HOT_BUCKET) for counts in histograms]

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each fingerprint under its own value of every part, and as a visitor under the
        values near it.  In a hot bucket, linked fingerprints also agree on one of
        ``max_distance + 1`` groups of the other bits, which splits the bucket further."""
        for batch in batches:
            found = batch.column(0).to_numpy().view(np.uint64)
            for part, bits in enumerate(groups):
                others = [bit for bit in range(BITS) if bit not in bits]
                for mask in flips(width, thresholds[part]) if thresholds[part] >= 0 else []:
                    value = part_values(found, bits) ^ mask
                    key = (np.int64(part) << width | value) << 28
                    crowded = np.isin(value, hot[part])
                    keys, rows = [key[~crowded]], [found[~crowded]]
                    for i in range(max_distance + 1):
                        finer = part_values(found[crowded], others[i :: max_distance + 1][:24])
                        keys.append(key[crowded] | (i + 1) << 24 | finer)
                        rows.append(found[crowded])
                    key, row = np.concatenate(keys), np.concatenate(rows)
                    yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(row.view(np.int64)), pa.array(np.full(len(key), mask == 0))], ["key", "fingerprint", "home"])

    probes = distinct.select("fingerprint").mapInArrow(probe, "key long, fingerprint long, home boolean")
    return probes.repartition("key").sortWithinPartitions("key").mapInArrow(_verify_buckets(max_distance), "a long, b long")


def label_components(docs: DataFrame, id_col: str, text_col: str, shingle_words: int, max_distance: int) -> DataFrame:
    """``doc_id``, ``digest``, ``fingerprint``, ``root`` (a fingerprint that names the
    component) and ``component_id`` of every row."""
    prints = staged(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    distinct = staged(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least")), "distinct-fingerprints")
    members = connected_components(near_pairs(distinct, max_distance))
    rooted = distinct.join(members, distinct["fingerprint"] == members["node"], "left").select(
        "fingerprint", "least", F.coalesce("root", "fingerprint").alias("root")
    )
    ids = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    return prints.join(rooted.select("fingerprint", "root").join(ids, "root"), "fingerprint")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest id reachable over links, its own included.

    A null text has fingerprint zero, as has any text without words, and is linked like any
    other.  Null ids are never the smallest unless a component has no other."""
    found = label_components(docs, id_col, text_col, shingle_words, max_distance)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """``docs`` with one row of each component of near duplicates, that of its smallest id."""
    found = label_components(docs, id_col, text_col, shingle_words, max_distance)
    least = F.min(F.struct(F.col("doc_id").isNull(), F.col("doc_id").alias("keep_id"), "digest")).alias("least")
    return keep_rows(docs, found.groupBy("root").agg(least).select("least.keep_id", "least.digest"), id_col, text_col)
