"""Language identification of texts that may mix languages.

Every word has a likelihood in each language, from the language's byte trigrams.  A text is
a mixture: expectation-maximisation estimates which share of its words each language wrote.
The set of languages starts with the single best one and takes in another only while that
raises the likelihood by more than a penalty per language (the Bayesian information
criterion), so that stray words do not add languages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from obsload.llm.batches import strings, sums_between, text_slices, utf8_bytes
from obsload.llm.grams import hashed_grams

BUCKETS = 1 << 16
# Every word use takes some hundred bytes per language while shares are estimated.
SLICE_BYTES = 1 << 20
TRIGRAM = 3
ROUNDS = 8
# Languages tried each time that a text may take in another one.
TRIES = 3
UNKNOWN = "und"
WORD = regex.compile(r"\p{L}[\p{L}\p{M}]*")


def word_grams(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed trigrams of all words, each between spaces, and where each word's begin."""
    flat, offsets = utf8_bytes(pa.array([f" {word} " for word in words], pa.string()))
    grams = hashed_grams(flat, BUCKETS, TRIGRAM)
    # Leave out the trigrams that reach from one word into the next.
    inside = np.ones(len(flat), bool)
    inside[offsets[1:] - 1] = inside[offsets[1:] - 2] = False
    return grams[inside[: len(grams)]], np.concatenate([[0], np.cumsum(np.diff(offsets) - 2)])


def distinct_words(texts: list[str]) -> tuple[list[str], np.ndarray, np.ndarray, np.ndarray]:
    """The distinct lower-case words of some texts, and for each use (text, word, times)."""
    lists = [WORD.findall(text.lower()) for text in texts]
    flat = np.empty(sum(map(len, lists)), object)
    flat[:] = [word for some in lists for word in some]
    codes, words = pd.factorize(flat)
    texts_of = np.repeat(np.arange(len(lists)), [len(some) for some in lists])
    pairs, times = np.unique(texts_of << 32 | codes, return_counts=True)
    return list(words), pairs >> 32, pairs & 0xFFFFFFFF, times


def train(docs: DataFrame, text_col: str, lang_col: str) -> tuple[list[str], np.ndarray]:
    """Language names and the log-probability of every trigram bucket in each, counted over
    all rows whose text and language are not null."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in text_slices(batches, SLICE_BYTES):
            names = np.array(batch.column("lang").to_pylist(), object)
            words, text, word, times = distinct_words(strings(batch))
            if not words:
                continue
            grams, offsets = word_grams(words)
            for name in set(names):
                mine = names[text] == name
                uses = np.bincount(word[mine], weights=times[mine], minlength=len(words))
                seen = np.bincount(grams, weights=np.repeat(uses, np.diff(offsets)), minlength=BUCKETS)
                totals[name] = totals.get(name, 0) + seen
        for name, seen in totals.items():
            bucket = np.flatnonzero(seen)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(bucket), pa.string()), pa.array(bucket), pa.array(seen[bucket])], ["lang", "bucket", "n"])

    labelled = docs.select(F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang")).dropna()
    counted = labelled.mapInArrow(count, "lang string, bucket long, n double").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    table = counted.toArrow().to_pandas()  # at most languages x buckets rows
    names = sorted(table["lang"].unique())
    counts = np.full((len(names), BUCKETS), 0.1)
    for i, name in enumerate(names):
        mine = table[table["lang"] == name]
        counts[i, mine["bucket"]] += mine["n"]
    return names, np.log(counts / counts.sum(axis=1, keepdims=True)).T.astype(np.float32)


def fit_shares(likelihood: np.ndarray, times: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shares of some languages in each text, and the log-likelihood of each word use under them.

    ``likelihood`` holds each word use's log-likelihood per language; text i has the uses
    from ``starts[i]`` to ``starts[i + 1]``, each counting ``times``."""
    text = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    top = likelihood.max(axis=1, keepdims=True)
    scaled = np.exp(likelihood - top)
    n = sums_between(times.astype(float), starts)[:, None]
    shares = np.full((len(starts) - 1, likelihood.shape[1]), 1 / likelihood.shape[1])
    for _ in range(ROUNDS):
        joint = scaled * shares[text]
        shares = np.maximum(sums_between(joint * (times / joint.sum(axis=1))[:, None], starts) / n, 1e-6)
        shares /= shares.sum(axis=1, keepdims=True)
    return shares, np.log((scaled * shares[text]).sum(axis=1)) + top[:, 0]


def infer_mixture(likelihood: np.ndarray, times: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Language shares of each text, each of at least one word, over the set of languages
    with the best penalised likelihood.

    A set grows by one language at a time.  Only the few that explain best what the set explains
    badly are tried, and none when they could not make up for the penalty, so that the many
    texts in one language cost little however many languages there are."""
    single = sums_between(likelihood * times[:, None], starts)
    n_texts, n_langs = single.shape
    sets, best = single.argmax(axis=1)[:, None], single.max(axis=1)
    shares = np.zeros((n_texts, n_langs))
    shares[np.arange(n_texts), sets[:, 0]] = 1
    penalty = 0.5 * np.log(np.maximum(2, sums_between(times.astype(float), starts)))
    growing, explained = np.arange(n_texts), likelihood[np.arange(len(likelihood)), np.repeat(sets[:, 0], np.diff(starts))]
    while len(growing) and sets.shape[1] < n_langs:
        more = likelihood - explained[:, None]
        hope = sums_between(np.maximum(more, 0) * times[:, None], starts)
        # As the likelihood is concave in the shares, no language gains more than its slope at share 0.
        slope = sums_between(np.expm1(np.minimum(more, 50)) * times[:, None], starts)
        hope[slope <= penalty[growing, None]] = 0
        np.put_along_axis(hope, sets, 0, axis=1)
        ranked = np.argsort(-hope, axis=1, kind="stable")[:, :TRIES]
        worth = np.flatnonzero(hope.max(axis=1) > penalty[growing])
        likelihood, times, starts, _ = some_texts(worth, likelihood, times, starts, explained)
        growing, sets, ranked = growing[worth], sets[worth], ranked[worth]
        text = np.repeat(np.arange(len(growing)), np.diff(starts))
        gain, choice = np.zeros(len(growing)), np.full(len(growing), -1)
        explained, new_shares = np.zeros(len(likelihood)), np.zeros((len(growing), sets.shape[1] + 1))
        for lang in ranked.T:
            tried = np.column_stack([sets, lang])
            found, fit = fit_shares(np.take_along_axis(likelihood, tried[text], axis=1), times, starts)
            value = sums_between(fit * times, starts) - best[growing] - penalty[growing]
            better = (value > gain) & (lang != sets.T).all(axis=0)
            gain[better], choice[better], new_shares[better] = value[better], lang[better], found[better]
            explained = np.where(better[text], fit, explained)
        grown = np.flatnonzero(choice >= 0)
        best[growing[grown]] += gain[grown] + penalty[growing[grown]]
        likelihood, times, starts, explained = some_texts(grown, likelihood, times, starts, explained)
        growing, sets = growing[grown], np.column_stack([sets, choice])[grown]
        shares[growing] = 0
        shares[growing[:, None], sets] = new_shares[grown]
    return shares


def some_texts(texts: np.ndarray, likelihood: np.ndarray, times: np.ndarray, starts: np.ndarray, explained: np.ndarray) -> tuple:
    """The word uses of the given texts alone."""
    sizes = np.diff(starts)[texts]
    ends = np.cumsum(sizes)
    uses = np.repeat(starts[texts] - ends + sizes, sizes) + np.arange(sizes.sum())
    return likelihood[uses], times[uses], np.append(0, ends), explained[uses]


def identify_languages(docs: DataFrame, labelled: Column, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", carry: bool = False) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` and ``shares`` of every row of ``docs``.

    The languages are learned from the rows for which ``labelled`` holds and whose text and
    language are not null.  ``lang_pred`` is the language with the largest share of a text's
    words and ``score`` that share; ``shares`` lists all languages found.  Texts that are
    null or without letters are ``und`` with score 0, as are all when there is no labelled
    row.  Repeated rows are learned from and predicted each.  With ``carry``, ``row`` holds the
    whole input row, whatever its columns are called."""
    names, table = train(docs.where(labelled), text_col, lang_col)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, SLICE_BYTES):
            words, text, word, times = distinct_words(strings(batch))
            predicted, scores, shares_of = [UNKNOWN] * batch.num_rows, np.zeros(batch.num_rows), [[] for _ in range(batch.num_rows)]
            if words and names:
                grams, offsets = word_grams(words)
                likelihood = sums_between(table[grams], offsets)[word]
                present, starts = np.unique(text, return_index=True)
                shares = infer_mixture(likelihood, times, np.append(starts, len(text)))
                scores[present] = np.minimum(shares.max(axis=1), 1.0)
                for row, mix in zip(present.tolist(), shares):
                    predicted[row] = names[int(mix.argmax())]
                    shares_of[row] = [{"lang": names[i], "share": float(mix[i])} for i in np.flatnonzero(mix).tolist()]
            columns = [pa.array(predicted, pa.string()), pa.array(scores), pa.array(shares_of, pa.list_(pa.struct([("lang", pa.string()), ("share", pa.float64())])))]
            yield pa.RecordBatch.from_arrays([*batch.drop_columns(["text"]).columns, *columns], [*batch.drop_columns(["text"]).schema.names, "lang_pred", "score", "shares"])

    texts = docs.select(F.col(id_col).alias("doc_id"), *([F.struct("*").alias("row")] if carry else []), F.col(text_col).alias("text"))
    found = T.StructType.fromDDL("lang_pred string, score double, shares array<struct<lang: string, share: double>>")
    return texts.mapInArrow(predict, T.StructType([*texts.drop("text").schema.fields, *found.fields]))
