"""The best documents for each of a set of queries, ranked by BM25 in integers.

A document is reduced to the terms that any query holds, rarest first.  Each task keeps such
vectors in prefix trees, where documents share the path of the terms they begin with.  What is
below a node is bounded by its largest frequency of each term and its shortest document, so a
query descends depth first into the most promising nodes and leaves out those that cannot reach
the documents already found.  Term and document counts cover all documents.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.window import Window

from obsload.llm.batches import strings, text_slices
from obsload.llm.staging import staged

TOP = 10
# Text of the queries that are searched for together; more of them take more passes.
QUERY_CHARS = 8 << 20
# Documents that share a prefix tree, and those of a node that is not divided further.
TREE_DOCUMENTS = 1 << 14
LEAF_DOCUMENTS = 64

# ASCII letters in lower case, digits and all bytes of longer characters stay; the rest divides.
TERM_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


class Sparse(NamedTuple):
    """Rows of (``column``, ``value``) pairs; row i has those from ``starts[i]`` to ``starts[i + 1]``."""

    starts: np.ndarray
    column: np.ndarray
    value: np.ndarray

    def rows(self, wanted: np.ndarray) -> "Sparse":
        sizes = np.diff(self.starts)[wanted]
        ends = np.cumsum(sizes)
        at = np.repeat(self.starts[wanted] - ends + sizes, sizes) + np.arange(sizes.sum())
        return Sparse(np.append(0, ends), self.column[at], self.value[at])


class PrefixTree(NamedTuple):
    """Documents in the order of the tree's leaves.  A node has a run of documents and a run of
    children; ``peak`` holds, for each term, the nodes below which it occurs and how often a
    document there has it at most."""

    order: np.ndarray
    documents: Sparse
    norm: np.ndarray
    first: list[int]
    last: list[int]
    children: list[range]
    least_norm: np.ndarray
    peak: Sparse


def terms_of(text: str) -> list[bytes]:
    """All terms of a text in order."""
    return text.encode().translate(TERM_BYTES).split()


def divide(term: np.ndarray) -> list[int]:
    """Where to cut documents sorted by ``term``: each frequent term gets a node of its own, and
    neighbouring rare ones share a leaf."""
    edges = np.flatnonzero(np.diff(term, prepend=-2, append=-2)).tolist()
    cuts = [0]
    for start, stop in zip(edges[:-1], edges[1:]):
        if stop - cuts[-1] > LEAF_DOCUMENTS and start > cuts[-1]:
            cuts.append(start)
    return [*cuts, len(term)]


def build_tree(documents: Sparse, norm: np.ndarray, n_terms: int) -> PrefixTree:
    """The prefix tree of documents whose terms are numbered, and listed, rarest first."""
    starts, terms, _ = documents
    sizes = np.diff(starts)
    order = np.arange(len(norm))
    first, last, depth, children = [0], [len(order)], [0], []
    for node in range(2 * len(order) + 1):  # nodes are added while they are gone through
        if node == len(first):
            break
        begin, end, level, cuts = first[node], last[node], depth[node], []
        while end - begin > LEAF_DOCUMENTS and len(cuts) < 3:
            mine = order[begin:end]
            longer = sizes[mine] > level
            if not longer.any():
                break  # equal vectors: nothing divides them
            term = np.full(len(mine), -1)
            term[longer] = terms[starts[mine[longer]] + level]
            sort = np.argsort(term, kind="stable")
            order[begin:end] = mine[sort]
            cuts, level = divide(term[sort]), level + 1  # a term that all share only lengthens the path
        cuts = cuts if len(cuts) > 2 else []
        children.append(range(len(first), len(first) + max(0, len(cuts) - 1)))
        first += [begin + cut for cut in cuts[:-1]]
        last += [begin + cut for cut in cuts[1:]]
        depth += [level] * len(children[-1])
    ordered = documents.rows(order)
    peaks: list = [None] * len(first)
    for node in reversed(range(len(first))):
        if children[node]:
            column, value = (np.concatenate(some) for some in zip(*(peaks[child] for child in children[node])))
        else:
            own = slice(ordered.starts[first[node]], ordered.starts[last[node]])
            column, value = ordered.column[own], ordered.value[own]
        sort = np.argsort(column, kind="stable")
        edges = np.flatnonzero(np.diff(column[sort], prepend=-1))
        peaks[node] = column[sort][edges], np.maximum.reduceat(value[sort], edges) if len(edges) else value
    # From terms by node to nodes by term, which is how queries ask.
    node_of = np.repeat(np.arange(len(first)), [len(column) for column, _ in peaks])
    column, value = (np.concatenate(some) for some in zip(*peaks))
    sort = np.argsort(column, kind="stable")
    by_term = Sparse(np.searchsorted(column[sort], np.arange(n_terms + 1)), node_of[sort], value[sort])
    norm = norm[order]
    return PrefixTree(order, ordered, norm, first, last, children, np.array([norm[a:b].min() for a, b in zip(first, last)]), by_term)


def term_scores(weight: np.ndarray, count: np.ndarray, norm: np.ndarray) -> np.ndarray:
    """What terms add to a score; it grows with ``count`` and falls with ``norm``."""
    return weight * (1_000_000_000 * count // (1000 * count + 8 * norm))


def search(tree: PrefixTree, terms: np.ndarray, weights: np.ndarray, weight_of: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents of the tree, by their position before it was built, and their scores: at least
    those among the best ``TOP`` that score ``least`` or more, ties included.

    ``weight_of`` has a place for every term and holds zeros before and after."""
    some = tree.peak.rows(terms)
    bound = np.zeros(len(tree.first), np.int64)
    np.add.at(bound, some.column, term_scores(np.repeat(weights, np.diff(some.starts)), some.value, tree.least_norm[some.column]))
    weight_of[terms] = weights
    found, scores, stack = [], [], [0]
    best: list[int] = []
    while stack:
        node = stack.pop()
        if bound[node] < least or not bound[node]:
            continue
        if tree.children[node]:
            stack += sorted(tree.children[node], key=bound.__getitem__)  # the most promising one last, to go there next
            continue
        a, b = tree.first[node], tree.last[node]
        start, stop = tree.documents.starts[a], tree.documents.starts[b]
        weight = weight_of[tree.documents.column[start:stop]]
        at = np.flatnonzero(weight)
        row = np.searchsorted(tree.documents.starts[a : b + 1], start + at, side="right") - 1
        total = np.zeros(b - a, np.int64)
        np.add.at(total, row, term_scores(weight[at], tree.documents.value[start + at], tree.norm[a + row]))
        good = np.flatnonzero((total >= least) & (total > 0))
        found.append(tree.order[a + good]), scores.append(total[good])
        best = heapq.nlargest(TOP, best + heapq.nlargest(TOP, total[good].tolist()))
        least = max(least, best[-1]) if len(best) == TOP else least
    weight_of[terms] = 0
    return np.concatenate([np.zeros(0, np.int64), *found]), np.concatenate([np.zeros(0, np.int64), *scores])


def count_terms(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """``doc_id``, ``n_terms`` and the ``terms`` of the vocabulary with their ``counts``, for every
    document that has a term at all."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            lists = [terms_of(text) for text in strings(batch)]
            sizes = np.array([len(terms) for terms in lists], np.int64)
            code = np.concatenate([np.fromiter(map(vocabulary.get, terms, repeat(-1)), np.int64, len(terms)) for terms in lists])
            place = np.repeat(np.arange(len(lists)), sizes)[code >= 0]
            pairs, times = np.unique(place << 32 | code[code >= 0], return_counts=True)
            ends = np.searchsorted(pairs >> 32, np.arange(len(lists) + 1)).astype(np.int32)
            as_lists = lambda values: pa.ListArray.from_arrays(pa.array(ends), pa.array(values.astype(np.int32)))
            columns = [batch.column("doc_id"), pa.array(sizes), as_lists(pairs & 0xFFFFFFFF), as_lists(times)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_terms", "terms", "counts"]).filter(pa.array(sizes > 0))

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(count, f"doc_id {kind}, n_terms long, terms array<int>, counts array<int>")


def search_block(docs: DataFrame, queries: list[tuple]) -> DataFrame:
    """``query`` (the position in ``queries``), ``doc_id`` and ``score``: the best documents that
    each task found, the best of all among them.  ``queries`` are (id, text) pairs."""
    texts = [Counter(terms_of(text or "")) for _, text in queries]
    vocabulary = {term: i for i, term in enumerate(dict.fromkeys(term for terms in texts for term in terms))}
    counted = staged(count_terms(docs, vocabulary), "query-terms")
    n_docs, n_terms = counted.agg(F.count(F.lit(1)), F.sum("n_terms")).first()
    holders = counted.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("n")).toArrow()
    holding = np.zeros(len(vocabulary), np.int64)  # as many places as the queries have terms
    holding[holders["term"].to_numpy()] = holders["n"].to_numpy()
    rank = np.empty(len(vocabulary), np.int64)
    rank[np.argsort(holding, kind="stable")] = np.arange(len(vocabulary))
    wanted = []
    for terms in texts:
        ids = np.array([vocabulary[term] for term in terms], np.int64)
        weight = [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) * times for n, times in zip(holding[ids].tolist(), terms.values())]
        wanted.append((rank[ids], np.array(weight, np.int64)))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weight_of = np.zeros(len(vocabulary), np.int64)
        best: list[list] = [[] for _ in wanted]
        order = lambda hit: (-hit[0], hit[1] is None, hit[1])
        for batch in batches:
            for begin in range(0, batch.num_rows, TREE_DOCUMENTS):
                some = batch.slice(begin, TREE_DOCUMENTS)
                sizes = some.column("terms").value_lengths().to_numpy()
                place = np.repeat(np.arange(len(sizes)), sizes)
                term, count = rank[some.column("terms").flatten().to_numpy()], some.column("counts").flatten().to_numpy().astype(np.int64)
                sort = np.argsort(place << 32 | term)
                norm = np.array([25 + 75 * n * n_docs // n_terms for n in some.column("n_terms").to_pylist()], np.int64)
                tree = build_tree(Sparse(np.append(0, np.cumsum(sizes)), term[sort], count[sort]), norm, len(vocabulary))
                for query, (terms, weights) in enumerate(wanted):
                    hits = best[query]
                    found, scores = search(tree, terms, weights, weight_of, hits[-1][0] if len(hits) == TOP else 1)
                    if len(found):
                        ids = some.column("doc_id").take(pa.array(found)).to_pylist()
                        best[query] = heapq.nsmallest(TOP, [*hits, *zip(scores.tolist(), ids)], key=order)
        rows = [(query, doc_id, score) for query, hits in enumerate(best) for score, doc_id in hits]
        columns = list(zip(*rows)) or [(), (), ()]
        yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int32()), pa.array(columns[1], id_type), pa.array(columns[2], pa.int64())], ["query", "doc_id", "score"])

    kind = docs.schema["doc_id"].dataType
    id_type = to_arrow_type(kind)
    return counted.mapInArrow(find, f"query int, doc_id {kind.simpleString()}, score long")


def rank_documents(
    docs: DataFrame, queries: DataFrame, id_col: str = "doc_id", text_col: str = "text", query_id_col: str = "item_id", query_text_col: str = "text"
) -> DataFrame:
    """``item_id``, ``rank`` (from 1), ``doc_id`` and ``score`` of the ten best documents of each
    query, fewer if fewer share a term with it; equal scores rank by ascending id.

    Every row of ``queries`` is a query and every row of ``docs`` a document, repeated ones, too.
    Null and empty texts have no terms.  Null ids rank last.  The queries are worked off in
    blocks of bounded size, each against all documents."""
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    asked = queries.select(F.col(query_id_col).alias("item_id"), F.col(query_text_col).alias("text"))
    found, block, size = [], [], 0

    def work_off() -> None:
        hits = search_block(texts, block)
        names = docs.sparkSession.createDataFrame([(i, item) for i, (item, _) in enumerate(block)], f"query int, item_id {asked.schema['item_id'].dataType.simpleString()}")
        place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id")))
        top = hits.withColumn("rank", place).where(F.col("rank") <= TOP)
        found.append(staged(top.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score"), "ranked"))

    for row in asked.toLocalIterator():
        block.append((row["item_id"], row["text"]))
        size += len(row["text"] or "")
        if size >= QUERY_CHARS:
            work_off()
            block, size = [], 0
    if block or not found:
        work_off()
    return reduce(DataFrame.unionByName, found)
