"""Exact and near deduplication against comparisons of all pairs."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
import xxhash

from obsload.llm import exact_dedup, simhash
from obsload.llm.components import connected_components


def roots(nodes, linked):
    """Smallest member of each node's component, by repeated search."""
    root = {}
    for node in sorted(nodes):
        if node not in root:
            queue = [node]
            while queue:
                at = queue.pop()
                if at not in root:
                    root[at] = node
                    queue += [other for other in nodes if other not in root and linked(at, other)]
    return root


def plain_fingerprint(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "")
    words = [w for w in "".join(" " if c in "\t\n\v\f\r" else c for c in words).split(" ") if w]
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def texts(n, seed=1):
    """Made-up texts: some long ones with copies that differ in a word."""
    chance = random.Random(seed)
    out = [None, "", " \n", "One", "one", "a b", "É É x É"]
    for _ in range(n):
        words = [f"w{chance.randint(0, 400)}" for _ in range(chance.randint(80, 400))]
        out.append(" ".join(words))
        for _ in range(chance.randint(0, 3)):
            changed = words[:]
            changed[chance.randrange(len(words))] = "other"
            out.append(" ".join(changed))
    return out


def test_near_duplicates_match_all_pairs(documents):
    rows = [*enumerate(texts(60), start=10), (11, ""), (None, "One"), (None, "nobody else")]
    prints = [plain_fingerprint(text) for _, text in rows]
    root = roots(set(prints), lambda a, b: (a ^ b).bit_count() <= 3)
    ids = defaultdict(list)
    for (i, _), value in zip(rows, prints):
        ids[root[value]].append(i)
    wanted = [(i, f"{value:016x}", min((x for x in ids[root[value]] if x is not None), default=None)) for (i, _), value in zip(rows, prints)]
    assert len(ids) < len(set(prints))
    table = documents(rows)
    assert sorted(map(repr, map(tuple, simhash.near_duplicates(table).collect()))) == sorted(map(repr, wanted))
    kept = simhash.drop_near_duplicates(table)
    assert kept.columns == table.columns and kept.count() == len(ids)
    assert sorted(str(r["doc_id"]) for r in kept.collect()) == sorted(str(min((x for x in some if x is not None), default=None)) for some in ids.values())


@pytest.mark.parametrize("hot_bucket", [4096, 4])
def test_links_connect_all_close_fingerprints(spark, monkeypatch, hot_bucket):
    monkeypatch.setattr(simhash, "HOT_BUCKET", hot_bucket)
    chance = random.Random(3)
    values = {chance.getrandbits(64) for _ in range(60)}
    values |= {value ^ 1 << chance.randrange(64) ^ 1 << chance.randrange(64) for value in list(values)[:30] for _ in range(6)}
    # One crowd that shares its lower half.
    values |= {0xABCDEF12 | chance.getrandbits(32) << 32 for _ in range(150)}
    signed = [(int(np.uint64(v).astype(np.int64)),) for v in values]
    links = simhash.near_pairs(spark.createDataFrame(signed, "fingerprint long"))
    found = {row["node"]: row["root"] for row in connected_components(links).collect()}
    wanted = roots({v for v, in signed}, lambda a, b: ((a ^ b) & (1 << 64) - 1).bit_count() <= 3)
    assert {v: found.get(v, v) for v, in signed} == wanted


def test_components_of_long_chains(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 90), (90, 95), (7, 7)]
    found = {row["node"]: row["root"] for row in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(1, 41)} | {95: 90, 100: 90}


def test_exact_duplicates(documents):
    rows = [(1, "a"), (2, "a"), (9, "A"), (3, None), (4, ""), (5, "é"), (6, "é"), (2, "a"), (None, "a"), (None, "n"), (None, "n"), (8, "long " * 9999)]
    table = documents(rows)
    groups = defaultdict(list)
    for i, text in rows:
        groups[text or ""].append(i)
    found = exact_dedup.mark_duplicates(table).collect()
    assert sum(row["kept"] for row in found) == len(groups)
    keep = {text: max((i for i in some if i is not None), default=None) for text, some in groups.items()}
    wanted = [(i, keep[t or ""], len(groups[t or ""]), hashlib.sha256((t or "").encode()).hexdigest()) for i, t in rows]
    assert sorted(repr((r["doc_id"], r["keep_id"], r["group_size"], r["text_sha256"])) for r in found) == sorted(map(repr, wanted))
    assert all(row["doc_id"] == row["keep_id"] for row in found if row["kept"])
    kept = exact_dedup.drop_duplicates(table)
    assert kept.columns == table.columns
    assert sorted(r["text"] or "" for r in kept.collect()) == sorted(groups)


def test_small_buckets_give_the_same_index(documents):
    table = documents([(i, f"text {i % 70}") for i in range(300)])
    index = exact_dedup.build_index(table, bucket_bytes=500).collect()
    assert len({row["bucket"] for row in index}) > 5
    assert sorted((r["text"], r["keep_id"], r["copies"]) for r in index) == sorted((f"text {k}", max(range(k, 300, 70)), len(range(k, 300, 70))) for k in range(70))


def test_directory_splits_overfull_buckets():
    sizes = np.array([1, 1, 1, 1, 50, 1, 1, 1])
    assert exact_dedup.grow_directory(sizes, 100).tolist() == [0]
    assert exact_dedup.grow_directory(sizes, 10).tolist() == [0, 0, 0, 0, 1, 2, 3, 3]


def test_crowded_hashes_are_counted_by_more_bits(spark):
    """Hashes that share their first bits still end up in buckets of bounded size."""
    keys = [k << 40 for k in range(200)] + [-(k << 57) for k in range(1, 60)] + [7, 8]
    sizes = spark.createDataFrame([(k, 1000 if k == 7 else 10) for k in keys], "key long, n_bytes long")
    borders = exact_dedup.bucket_borders(sizes, 100)
    hashes = np.array(keys).view(np.uint64)
    bucket = np.searchsorted(borders, hashes, side="right") - 1
    filled = np.bincount(bucket, weights=[1000 if k == 7 else 10 for k in keys])
    assert borders[0] == 0 and len(borders) < 200
    assert (np.delete(filled, bucket[keys.index(7)]) <= 100).all()


def test_colliding_keys_are_told_apart():
    import pyarrow as pa

    rows = [{"bucket": 0, "key": 5, "digest": t, "text": t, "keep_id": i, "copies": 1} for i, t in enumerate(["a", "b", "a"])]
    out = [row for batch in exact_dedup._chain(iter([pa.RecordBatch.from_pylist(rows[:2]), pa.RecordBatch.from_pylist(rows[2:])])) for row in batch.to_pylist()]
    assert [(row["text"], row["keep_id"], row["copies"]) for row in out] == [("a", 2, 2), ("b", 1, 1)]


def test_empty_tables(documents):
    none = documents([])
    assert simhash.near_duplicates(none).count() == simhash.drop_near_duplicates(none).count() == 0
    assert exact_dedup.mark_duplicates(none).count() == exact_dedup.drop_duplicates(none).count() == 0
