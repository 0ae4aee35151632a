"""Toxicity scores learned from confirmed toxic texts and unlabelled ones.

Nobody can label a whole corpus, but a few toxic texts are always known.  A linear model over
byte n-grams is fitted by non-negative positive-unlabelled learning: the risk on unlabelled
texts, less the share of it that the toxic ones among them cause, stands for the risk on clean
texts.  That difference cannot truly be negative, so while it is, the fit steps back from it
instead of learning the unlabelled texts by heart.

The n-grams are chosen by how much more often toxic texts hold them than all texts do, counted
over the whole corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsload.llm.batches import text_slices, utf8_bytes

BUCKETS = 1 << 20
GRAM = 5
# Sorting a text's n-grams takes some ten times its bytes.
SLICE_BYTES = 4 << 20
MAX_FEATURES = 4096
# Least log-likelihood ratio, in nats, of the two counts of an n-gram that is looked at.
MIN_EVIDENCE = 10.0
# Bounds of the two samples that the model is fitted on.
MAX_EXAMPLES = 10_000
# Share of toxic texts, if no reviewed text is clean and tells it.
PRIOR = 0.05
STEPS, RATE, DECAY = 400, 0.1, 1e-4

# Letters in lower case and other ASCII characters as spaces; bytes of longer characters stay.
PLAIN = np.array([b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)], np.uint8)


def text_grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct hashed n-grams: the text's position and the n-gram's bucket."""
    space, none = pa.scalar(" ", pa.large_string()), pa.scalar("", pa.large_string())
    padded = pc.binary_join_element_wise(space, pc.utf8_lower(pc.fill_null(texts, "").cast(pa.large_string())), space, none)
    flat, offsets = utf8_bytes(padded)
    flat = PLAIN[flat]
    code = np.zeros(max(0, len(flat) - GRAM + 1), np.uint64)
    for i in range(GRAM):
        code = (code + flat[i : i + len(code)]) * np.uint64(0x9E3779B97F4A7C15)  # 2^64 over the golden ratio
    text = np.repeat(np.arange(len(padded), dtype=np.int64), np.diff(offsets))[: len(code)]
    inside = np.arange(len(code)) + GRAM <= offsets[1:][text]
    pairs = (text << 32 | (code >> np.uint64(64 - BUCKETS.bit_length() + 1)).astype(np.int64))[inside]
    pairs.sort()
    pairs = pairs[np.append(True, np.diff(pairs) > 0)] if len(pairs) else pairs
    return pairs >> 32, pairs & 0xFFFFFFFF


def gram_counts(texts: DataFrame, wanted: np.ndarray) -> np.ndarray:
    """How many of the texts hold each ``wanted`` n-gram, by bucket, and last the number of texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(BUCKETS + 1, np.int64)
        for batch in text_slices(batches, SLICE_BYTES):
            seen += np.bincount(text_grams(batch.column("text"))[1], minlength=BUCKETS + 1)
            seen[BUCKETS] += batch.num_rows
        at = np.flatnonzero(seen * np.append(np.unpackbits(packed, count=BUCKETS), 1))
        yield pa.RecordBatch.from_arrays([pa.array(at.astype(np.int32)), pa.array(seen[at])], ["bucket", "n"])

    packed = np.packbits(wanted)
    sums = texts.select("text").mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(BUCKETS + 1, np.int64)
    counts[sums["bucket"].to_numpy()] = sums["n"].to_numpy()
    return counts


def choose_features(texts: DataFrame) -> tuple[np.ndarray, int]:
    """The buckets that ``toxic`` texts hold more often than all ``texts`` do, strongest
    evidence first, and the number of texts."""
    in_toxic = gram_counts(texts.where("toxic"), np.ones(BUCKETS, bool))
    in_all = gram_counts(texts, in_toxic[:BUCKETS] > 1)
    expected = np.maximum(in_all * (in_toxic[-1] / max(1, in_all[-1])), 1e-9)[:BUCKETS]
    found = in_toxic[:BUCKETS]
    evidence = np.where((found > expected) & (found > 1), found * np.log(np.maximum(found, 1) / expected) - found + expected, 0)
    best = np.argsort(-evidence, kind="stable")[:MAX_FEATURES]
    return best[evidence[best] > MIN_EVIDENCE], int(in_all[-1])


def held_features(texts: pa.Array, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The positions in ``features`` of the n-grams that each text holds, with the text's."""
    place = np.full(BUCKETS, -1, np.int64)
    place[features] = np.arange(len(features))
    text, gram = text_grams(texts)
    found = place[gram]
    return text[found >= 0], found[found >= 0]


def fit_risk(toxic: list[np.ndarray], unlabelled: list[np.ndarray], n_features: int, prior: float) -> np.ndarray:
    """Weights, the last one constant, that minimise the non-negative risk of the logistic loss.
    Each text is given as the features that it holds."""

    def sparse(texts: list[np.ndarray]):
        return np.repeat(np.arange(len(texts)), [len(held) for held in texts]), np.concatenate([np.zeros(0, np.int64), *texts]).astype(np.int64), len(texts)

    def chances(data, weights: np.ndarray) -> np.ndarray:
        rows, held, n = data
        return 1 / (1 + np.exp(-np.clip(weights[-1] + np.bincount(rows, weights[held], n), -30, 30)))

    def slope(data, by_text: np.ndarray) -> np.ndarray:
        rows, held, n = data
        return np.append(np.bincount(held, by_text[rows], n_features), by_text.sum()) / n

    known, rest = sparse(toxic), sparse(unlabelled)
    weights = np.zeros(n_features + 1)
    weights[-1] = np.log(prior / (1 - prior))
    mean, spread = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, STEPS + 1):
        p_known, p_rest = chances(known, weights), chances(rest, weights)
        clean_risk = -np.log1p(-p_rest).mean() + prior * np.log1p(-p_known).mean()
        clean_slope = slope(rest, p_rest) - prior * slope(known, p_known)
        gradient = prior * slope(known, p_known - 1) + clean_slope if clean_risk >= 0 else -clean_slope
        gradient[:-1] += DECAY * weights[:-1]
        # Adam's steps, which suit rare and frequent features alike.
        mean, spread = 0.9 * mean + 0.1 * gradient, 0.999 * spread + 0.001 * gradient**2
        weights -= RATE * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.999**step)) + 1e-8)
    return weights


def score_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", max_examples: int = MAX_EXAMPLES) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 from a score of 0.5 on) of every row.

    ``labels`` has ``doc_id`` and ``toxic``, 1 for confirmed toxic texts; an id with both labels
    is toxic.  Texts labelled 0 are used like unlabelled ones, except that the share of 1 among
    all labels tells how common toxic texts are.  The model is fitted on at most
    ``max_examples`` toxic texts and about as many of all texts, both chosen by the hashes of
    their ids; which n-grams it looks at is counted over all texts.

    Null and empty texts get the score of a text without any telling n-gram.  Repeated rows are
    scored each.  Without a toxic text to learn from, every score is 0."""
    known = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = known.agg(F.avg("toxic")).first()[0] or 0.0
    prior = share if 0 < share < 1 else PRIOR
    examples = known.where("toxic = 1").orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples).select(F.col("doc_id").alias("toxic_id"))
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    marked = texts.join(F.broadcast(examples), F.col("doc_id") == F.col("toxic_id"), "left").select("doc_id", "text", F.col("toxic_id").isNotNull().alias("toxic"))
    features, n_texts = choose_features(marked)

    def example(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, SLICE_BYTES):
            text, held = held_features(batch.column("text"), features)
            ends = np.searchsorted(text, np.arange(batch.num_rows + 1)).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(held.astype(np.int32)))
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), batch.column("chosen"), lists], ["toxic", "chosen", "held"])

    weights = np.zeros(1)
    if len(features):
        chosen = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 32)) < int(min(1.0, max_examples / n_texts) * (1 << 32))
        sample = marked.withColumn("chosen", chosen).where("toxic or chosen").mapInArrow(example, "toxic boolean, chosen boolean, held array<int>").toArrow()
        toxic, unlabelled = (sample.filter(sample[kind])["held"].to_numpy().tolist() for kind in ("toxic", "chosen"))
        if unlabelled:
            weights = fit_risk(toxic, unlabelled, len(features), prior)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, SLICE_BYTES):
            scores = np.zeros(batch.num_rows)
            if len(weights) > 1:
                text, held = held_features(batch.column("text"), features)
                scores = 1 / (1 + np.exp(-np.clip(weights[-1] + np.bincount(text, weights[held], batch.num_rows), -30, 30)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores)], ["doc_id", "score"])

    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(score, f"doc_id {kind}, score double").withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
