"""Quality rules and a learned filter for documents.

Plain counts reject texts that are too short or repeat themselves.  The others are scored by
how much more likely their hashed byte n-grams are in a trusted sample than in the whole
corpus, per n-gram, and kept from a threshold on that separates the labelled good documents
from the labelled bad ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsload.llm.batches import strings, sums_between, text_slices, utf8_bytes
from obsload.llm.grams import GRAM_BYTES, hashed_grams
from obsload.llm.staging import staged

BUCKETS = 1 << 16
MAX_LABELS = 100_000
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
WINDOW_WORDS = 8
SPACE = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
SCORE_STEP = 0.01
UNIT = 1 << 24


def repeated_words(words: np.ndarray, texts: np.ndarray, n_texts: int, window: int = WINDOW_WORDS) -> np.ndarray:
    """Per text, how many words lie in a window of ``window`` words that the text holds twice
    or more.  ``words`` numbers the words of all texts end to end and ``texts`` their text;
    ``window`` is a power of two."""
    ids, width = words.astype(np.int64), 1
    while width < window:  # number the windows of twice the width by their two halves
        if len(ids) <= width:
            return np.zeros(n_texts, np.int64)
        ids = pd.factorize(ids[:-width] * (ids.max() + 1) + ids[width:])[0]
        width *= 2
    start = texts[: len(ids)]
    whole = start == texts[window - 1 : window - 1 + len(ids)]
    at = np.flatnonzero(whole)
    groups = pd.factorize(start[at] * (ids.max() + 1) + ids[at])[0]
    twice = at[np.bincount(groups)[groups] > 1] if len(at) else at
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, twice, 1)
    np.add.at(edges, twice + window, -1)
    return np.bincount(texts[np.cumsum(edges)[:-1] > 0], minlength=n_texts)


def text_counts(texts: list[str]) -> dict[str, np.ndarray]:
    """The counts that the rules use, for each text.  Words are runs of anything but ASCII
    white space."""
    lists = [text.encode().split() for text in texts]
    n_words = np.array([len(words) for words in lists], np.int64)
    flat = np.empty(n_words.sum(), object)
    flat[:] = [word for words in lists for word in words]
    lines = [[line for line in text.split("\n") if line.strip(SPACE)] for text in texts]
    return {
        "n_words": n_words,
        "word_chars": np.array([len(text) - sum(map(text.count, SPACE)) for text in texts], np.int64),
        "n_symbols": np.array([sum(map(text.count, SYMBOLS)) for text in texts], np.int64),
        "n_dup_lines": np.array([len(some) - len(set(some)) for some in lines], np.int64),
        "n_repeat_words": repeated_words(pd.factorize(flat)[0], np.repeat(np.arange(len(texts)), n_words), len(texts)),
    }


def log_ratios(texts: DataFrame) -> np.ndarray:
    """Log of each n-gram bucket's probability in the ``trusted`` texts over that in all, as a
    multiple of 1 / ``UNIT``: whole numbers add up alike in any order."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((2, BUCKETS), np.int64)
        for batch in text_slices(batches):
            for kind, some in enumerate((batch, batch.filter(batch.column("trusted")))):
                flat, offsets = utf8_bytes(some.column("text"))
                grams = hashed_grams(flat, BUCKETS)
                # Without those that reach over a text's end, counts do not depend on the order of texts.
                inside = np.ones(len(flat) + GRAM_BYTES, bool)
                for back in range(1, GRAM_BYTES):
                    inside[offsets[1:] - back] = False
                seen[kind] += np.bincount(grams[inside[: len(grams)]], minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(seen[0]), pa.array(seen[1])], ["bucket", "corpus", "target"])

    counted = texts.select("text", "trusted").mapInArrow(count, "bucket long, corpus long, target long")
    sums = counted.groupBy("bucket").agg(F.sum("corpus").alias("corpus"), F.sum("target").alias("target")).toArrow()
    corpus, target = np.ones(BUCKETS), np.ones(BUCKETS)
    corpus[sums["bucket"].to_numpy()] += sums["corpus"].to_numpy()
    target[sums["bucket"].to_numpy()] += sums["target"].to_numpy()
    ratios = np.log(target / target.sum()) - np.log(corpus / corpus.sum())
    return np.rint(ratios * UNIT).astype(np.int64)


def choose_threshold(scores: DataFrame) -> float:
    """The score from which on to keep, given labelled documents (``good``, ``score``): the
    lowest one with the best mean of kept good and rejected bad ones.  0 without both kinds."""
    cell = F.floor(F.col("score") / SCORE_STEP).alias("cell")
    rows = scores.where("good is not null").groupBy(cell).agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad")).collect()
    rows = sorted(rows, key=lambda row: row["cell"])
    n_good, n_bad = sum(row["good"] for row in rows), sum(row["bad"] for row in rows)
    if not n_good or not n_bad:
        return 0.0
    best, threshold, lost, caught = 1.0, rows[0]["cell"] * SCORE_STEP, 0, 0
    for row in rows:
        lost, caught = lost + row["good"], caught + row["bad"]
        if (value := 1 - lost / n_good + caught / n_bad) > best:
            best, threshold = value, (row["cell"] + 1) * SCORE_STEP
    return threshold


def filter_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", max_labels: int = MAX_LABELS) -> DataFrame:
    """``doc_id``, the rule counts, ``base_failed``, ``score`` and ``kept`` of every row.

    ``labels`` (``doc_id`` and ``quality``, 1 good or 0 bad) names the trusted documents; of
    more than ``max_labels`` labelled ids those with the lowest hashes are used.  An id with
    both labels counts as bad.  A null text is empty and fails the rules, as does any text of
    fewer than 20 words or with over 30 % of its words in repeated passages.  Repeated rows are
    judged each, and count as often as they occur in the corpus's n-grams."""
    labelled = (
        labels.where("doc_id is not null and quality is not null")
        .groupBy("doc_id")
        .agg((F.min("quality") == 1).alias("good"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_labels)
        .select(F.col("doc_id").alias("labelled_id"), "good")
    )
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    texts = texts.join(F.broadcast(labelled), F.col("doc_id") == F.col("labelled_id"), "left").drop("labelled_id")
    texts = texts.withColumn("trusted", F.coalesce("good", F.lit(False)))
    ratios = log_ratios(texts)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            flat, offsets = utf8_bytes(batch.column("text"))
            ends = np.maximum(offsets[1:] - GRAM_BYTES + 1, offsets[:-1])
            values = np.append(ratios[hashed_grams(flat, BUCKETS)], np.zeros(GRAM_BYTES, np.int64))
            total = np.concatenate([[0], np.cumsum(values)])
            mean = (total[ends] - total[offsets[:-1]]) / np.maximum(ends - offsets[:-1], 1) / UNIT
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "good": batch.column("good"), **text_counts(strings(batch)), "score": mean})

    kind = texts.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, good boolean, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, score double"
    scored = staged(texts.select("doc_id", "good", "text").mapInArrow(score, schema), "quality-scores")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    scored = scored.withColumn("base_failed", failed)
    threshold = choose_threshold(scored.where(~F.col("base_failed")))
    return scored.drop("good").withColumn("kept", ~F.col("base_failed") & (F.col("score") >= threshold))
