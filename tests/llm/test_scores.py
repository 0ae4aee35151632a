"""Toxicity scores, vector codes and ranked search."""

import math
import re
from collections import Counter
from random import Random

import numpy as np
import pytest

from obsload.llm import ranked_search, toxicity, vector_codes

WORDS = "river stone cloud forest window letter garden winter summer bridge market candle".split()


def test_toxic_texts_are_found(spark, documents):
    # Made-up prose; the two invented insults stand for toxic language.
    chance = Random(4)
    prose = lambda n: [chance.choice(WORDS) for _ in range(n)]
    toxic = lambda: " ".join(chance.sample(prose(40) + [chance.choice(["grumbolt", "Snarfling!"])] * 2, 42))
    rows = [(i, toxic() if i % 10 == 0 else " ".join(prose(40))) for i in range(3000)]
    odd = [(9000, None), (9001, ""), (9002, toxic()), (9002, rows[1][1]), (None, toxic())]
    labels = spark.createDataFrame([(i, int(i % 10 == 0)) for i in range(1500)] + [(None, 1), (7, None)], "doc_id long, toxic int")
    found = toxicity.score_toxicity(documents(rows + odd), labels).collect()
    assert len(found) == 3005 and all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.5) for r in found)
    unseen = [r for r in found if r["doc_id"] is not None and 1500 <= r["doc_id"] < 3000]
    assert all(r["predicted"] == (r["doc_id"] % 10 == 0) for r in unseen)
    rest = {i: sorted(r["predicted"] for r in found if r["doc_id"] == i) for i in (9000, 9001, 9002, None)}
    assert rest == {9000: [0], 9001: [0], 9002: [0, 1], None: [1]}


@pytest.mark.parametrize("rows", [[], [(1, "some text"), (None, None)]])
def test_toxicity_without_labels(spark, documents, rows):
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert [r["score"] for r in toxicity.score_toxicity(documents(rows), labels).collect()] == [0.0] * len(rows)


def plain_codes(vectors, parts, n_entries, rounds):
    """Codes, errors and codebooks, each as its definition says."""
    cut = np.floor(256 * np.array([v for _, v in vectors], float)).astype(int).reshape(len(vectors), parts, -1)
    books = cut[np.argsort([i for i, _ in vectors], kind="stable")[:n_entries]].transpose(1, 0, 2).copy()
    away = lambda: ((cut[:, :, None] - books[None]) ** 2).sum(-1)
    for _ in range(rounds):
        nearest = away().argmin(-1)
        for part in range(parts):
            for entry in set(nearest[:, part]):
                mine = cut[nearest[:, part] == entry, part]
                books[part, entry] = mine.sum(0) // len(mine)
    return ["".join(f"{e:02x}" for e in row) for row in away().argmin(-1)], away().min(-1).sum(-1).tolist(), books


def test_vector_codes(spark):
    chance = np.random.default_rng(3)
    usable = [(i, [float(x) for x in chance.normal(size=8) * 0.1]) for i in range(400)] + [(i, [0.25] * 8) for i in range(400, 600)]
    unusable = [(-5, None), (-4, [float("nan")] * 8), (-3, [None] + [0.0] * 7), (-2, [float("inf")] * 8), (700, [0.5] * 3), (701, [])]
    rows = [(i, v, None if i % 3 == 0 else i % 3, "x", 1) for i, v in usable + unusable]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, code string, error int").repartition(5)
    coded, books = vector_codes.encode_vectors(table, parts=4, n_entries=16)
    found = {r["vec_id"]: r for r in vector_codes.add_label_error(coded).collect()}
    codes, errors, wanted_books = plain_codes([(i, np.float32(v)) for i, v in usable], 4, 16, 2)
    assert (books == wanted_books).all()
    assert {i: (r["code"], r["error"]) for i, r in found.items()} == {i: pair for (i, _), pair in zip(usable, zip(codes, errors))}
    by_label = Counter()
    for (i, _), error in zip(usable, errors):
        by_label[i % 3] += error
    assert all(r["label_error"] == by_label[i % 3] for i, r in found.items())
    none, no_books = vector_codes.encode_vectors(table.where("vec_id < 0"))
    assert none.count() == 0 and no_books.size == 0


def test_cover_tree_halves_what_a_node_covers():
    points = np.random.default_rng(1).integers(-300, 300, (3000, 3))
    tree = vector_codes.build_tree(points)
    assert (tree.points[tree.order] == points).all()
    for node, (first, last) in enumerate(zip(tree.first, tree.last)):
        away = np.sqrt(((tree.points[first:last] - tree.centre[node]) ** 2).sum(1))
        assert away.max() <= tree.radius[node] + 1e-9
        kids = slice(tree.children[node], tree.children[node] + tree.n_children[node])
        assert not tree.n_children[node] or (tree.first[kids][0], tree.last[kids][-1]) == (first, last)


def plain_ranking(documents, queries):
    """The ten best documents of each query, by scoring them all."""
    lower = lambda text: re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    terms = lambda text: Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower(text)))
    held = [(i, terms(text)) for i, text in documents if terms(text)]
    n_terms, n_holders = sum(sum(t.values()) for _, t in held), Counter(term for _, t in held for term in t)
    weight = lambda term: math.floor(1000 * math.log((2 * len(held) + 2) / (2 * n_holders[term] + 1)))
    rows = []
    for item, text in queries:
        scored = []
        for i, t in held:
            m = 25 + 75 * sum(t.values()) * len(held) // n_terms
            score = sum(times * weight(term) * (10**9 * t[term] // (1000 * t[term] + 8 * m)) for term, times in terms(text).items())
            scored += [(-score, i)] if score > 0 else []
        rows += [(item, rank + 1, i, -score) for rank, (score, i) in enumerate(sorted(scored)[:10])]
    return sorted(rows)


def test_ranked_search(spark, documents, monkeypatch):
    chance = Random(6)
    words = [*WORDS, "Été", "x1", "東京", "STONE"]
    rows = [(i, chance.choice(", ").join(chance.choices(words, k=chance.randint(1, 12)))) for i in range(600)]
    rows += [(i, "river river stone") for i in range(600, 900)] + [(900, None), (901, ""), (902, "!?"), (903, "rare_term " * 500)]
    queries = [(1, "River stone"), (2, "rare term, rare"), (3, None), (4, "absent"), (5, " ".join(words)), (6, "été Été")]
    asked = spark.createDataFrame([(i, t, 0) for i, t in queries], "item_id long, text string, score int")
    table = documents(rows).repartition(3)
    assert sorted(map(tuple, ranked_search.rank_documents(table, asked).collect())) == plain_ranking(rows, queries)
    monkeypatch.setattr(ranked_search, "QUERY_CHARS", 10)  # several blocks of queries
    assert sorted(map(tuple, ranked_search.rank_documents(table, asked).collect())) == plain_ranking(rows, queries)
    assert ranked_search.rank_documents(table, asked.limit(0)).count() == 0
    assert ranked_search.rank_documents(table.limit(0), asked).count() == 0
