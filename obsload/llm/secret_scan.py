"""Find credentials in texts with patterns and a character model, in SQL functions alone.

Three patterns find assigned passwords and tokens, access key ids and long hexadecimal
strings.  Other strings are compared under two first-order Markov models of characters, one
trained on the values that the patterns caught and one on the corpus's words; a string that
looks much more like the former is reported as ``random``.
Capitals count as small letters, so that prose tells what is usual in names of any style.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN_HEAD = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
VALUE = r"[A-Za-z0-9+/_.=-]+"
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"
# Words, alone or inside identifiers.  Keys hardly ever hold so many small letters in a row.
ORDINARY = "[A-Za-z][a-z]{4,}"
# The look-behind only saves the search from trying again within a run.
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}"
MIN_ASSIGNED = 8
KINDS = ["assign", "access", "hex", "random"]

ALPHABET = "abcdefghijklmnopqrstuvwxyz0123456789+/_.=-"
WIDTH = len(ALPHABET) + 1
# Least mean log-likelihood ratio per pair of characters, in nats, for a random string.
MIN_RATIO = 0.75

# Observations that a model's prior counts for.
PRIOR = 50.0
# Shares of the two models that are uniform.  They bound what a pair that no sample shows can
# add, however many samples there are.
EVEN_SECRET, EVEN_ORDINARY = 0.5, 0.01

# Code points of a text in which secrets are blotted out together, and blocks that first share
# a selection of the secrets there.
BLOCK, REGION = 4096, 64
# Matches whose positions are counted up together.
CHUNK = 64

MARK, OTHER = "\x01", "\x02"
SPANS = "array<struct<start: int, kind: int, end: int, value: string>>"


def pattern_spans(text: Column, kind: str, head: str, body: str, min_body: int = 0) -> Column:
    """Spans of all matches of ``head`` followed by ``body``, from left to right without
    overlap, whose body has ``min_body`` characters at least.  Positions count code points
    and ``value`` is what matched ``body``."""
    # Marks go around both parts of each match.  The text's own marks first give way to
    # another character that no pattern matches.  Splitting at the marks then leaves, for
    # each match, the text before it, its head and its body.
    marked = F.regexp_replace(F.translate(text, MARK, OTHER), f"({head})({body})", f"{MARK}$1{MARK}$2{MARK}")
    none = F.array().cast(SPANS)

    def ends(lengths: Column, begin: Column) -> Column:
        """``begin`` and the sums of it and the first one, two, ... lengths."""
        return F.aggregate(lengths, F.array(begin), lambda sums, n: F.array_append(sums, F.element_at(sums, -1) + n))

    def spans_of(parts: Column) -> Column:
        # Appending copies a list, so positions are counted up in chunks of bounded length.
        chunks = F.transform(F.sequence(F.lit(0), F.floor((F.size(parts) - 1) / (3 * CHUNK)).cast("int")), lambda i: F.slice(parts, i * 3 * CHUNK + 1, 3 * CHUNK))
        return bound(chunks, lambda chunks: F.flatten(F.zip_with(chunks, ends(F.transform(chunks, total), F.lit(0)), spans_in)))

    def total(chunk: Column) -> Column:
        return F.aggregate(chunk, F.lit(0), lambda n, part: n + F.length(part))

    def spans_in(chunk: Column, begin: Column) -> Column:
        def of_match(at: Column, i: Column) -> Column:
            return F.struct(
                F.element_at(at, 3 * i + 2).alias("start"),
                F.lit(KINDS.index(kind)).alias("kind"),
                F.element_at(at, 3 * i + 4).alias("end"),
                F.element_at(chunk, 3 * i + 3).alias("value"),
            )

        matches = F.sequence(F.lit(0), F.floor(F.size(chunk) / 3).cast("int") - 1, F.lit(1))
        found = lambda at: F.when(F.size(chunk) >= 3, F.transform(matches, lambda i: of_match(at, i))).otherwise(none)
        # The list of chunk ends is one longer than that of chunks.
        return F.when(chunk.isNotNull(), bound(ends(F.transform(chunk, F.length), begin), found)).otherwise(none)

    long_enough = lambda span: F.length(span["value"]) >= min_body
    return F.when(text.rlike(head + body), F.filter(bound(F.split(marked, MARK), spans_of), long_enough)).otherwise(none)


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def base_spans(text: Column) -> Column:
    """What the three patterns find, by start and then in the order of ``KINDS``."""
    found = [
        pattern_spans(text, "assign", ASSIGN_HEAD, VALUE, MIN_ASSIGNED),
        pattern_spans(text, "access", "", ACCESS),
        pattern_spans(text, "hex", "", HEX),
    ]
    return F.sort_array(F.concat(*found))


def hide_spans(text: Column, spans: Column) -> Column:
    """``text`` with as many asterisks in place of the characters of all ``spans``."""

    def between(some: Column, first: Column, size: int) -> Column:
        return F.filter(some, lambda span: (span["start"] < first + size) & (span["end"] > first))

    def hide(block: Column, first: Column, near: Column) -> Column:
        def blot(rest: Column, span: Column) -> Column:
            start, end = F.greatest(span["start"] - first, F.lit(0)), F.least(span["end"] - first, F.length(rest))
            return F.overlay(rest, F.repeat(F.lit("*"), end - start), start + 1)

        return F.aggregate(between(near, first, BLOCK), block, blot)

    def hide_region(blocks: Column, number: Column) -> Column:
        start = number * (BLOCK * REGION)
        hidden = lambda near: F.array_join(F.transform(blocks, lambda block, i: hide(block, start + i * BLOCK, near)), "")
        return bound(between(spans, start, BLOCK * REGION), hidden)

    def hide_all(blocks: Column) -> Column:
        numbers = F.sequence(F.lit(0), F.floor((F.size(blocks) - 1) / REGION).cast("int"))
        return F.array_join(F.transform(numbers, lambda i: hide_region(F.slice(blocks, i * REGION + 1, REGION), i)), "")

    # Block by block, as every blot copies what it is made in.
    blocks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0))
    return F.when(F.size(spans) > 0, bound(blocks, hide_all)).otherwise(text)


def character_pairs(value: Column) -> Column:
    """Every two neighbouring characters of a string, as small letters."""
    return F.regexp_extract_all(F.lower(value), F.lit("(?s)(?=(..))"), F.lit(1))


def character_ratios(texts: DataFrame) -> list[float]:
    """Log-likelihood ratio of every pair of characters, random over ordinary.

    ``texts`` has ``text`` and its ``base`` spans.  The labelled samples are the values that
    the patterns caught, and the words in the text around them."""
    without = F.regexp_replace("text", f"{ASSIGN_HEAD}{VALUE}|{ACCESS}|{HEX}", " ")
    around = F.when(F.size("base") > 0, without).otherwise(F.col("text"))
    secret = F.transform("base", lambda span: F.struct(F.lit(True).alias("secret"), span["value"].alias("value")))
    ordinary = F.transform(F.regexp_extract_all(around, F.lit(ORDINARY), F.lit(0)), lambda word: F.struct(F.lit(False).alias("secret"), word.alias("value")))
    samples = texts.select(F.explode(F.concat(secret, ordinary)).alias("sample")).select("sample.*").where(F.length("value") > 1)
    pairs = samples.select("secret", F.explode(character_pairs(F.col("value"))).alias("pair"))
    counts = np.zeros((2, WIDTH, WIDTH))
    for row in pairs.groupBy("secret", "pair").count().collect():  # at most 2 x 43^2 rows
        counts[int(row["secret"]), ALPHABET.find(row["pair"][0]) + 1, ALPHABET.find(row["pair"][1]) + 1] += row["count"]
    return ratios_of(*counts).ravel().tolist()


def ratios_of(ordinary_pairs: np.ndarray, secret_pairs: np.ndarray) -> np.ndarray:
    """Log-likelihood ratios from the counts of each pair in both kinds of samples.

    A random string may use any alphabet, so half of its model is uniform.  Pairs that
    identifiers rarely show are about as likely there as their second character.  Two digits, or
    a pair with a separator, say nothing: names hold numbers and several words, too.  Without
    samples every ratio is 0."""
    single = (ordinary_pairs.sum(axis=0) + 1) / (ordinary_pairs.sum() + WIDTH)
    after_ordinary = (ordinary_pairs + PRIOR * single) / (ordinary_pairs.sum(axis=1, keepdims=True) + PRIOR)
    after_secret = (secret_pairs + PRIOR / WIDTH) / (secret_pairs.sum(axis=1, keepdims=True) + PRIOR)
    in_ordinary = EVEN_ORDINARY / WIDTH + (1 - EVEN_ORDINARY) * after_ordinary
    in_secrets = EVEN_SECRET / WIDTH + (1 - EVEN_SECRET) * after_secret
    letter, digit = (np.array([False, *map(test, ALPHABET)]) for test in (str.isalpha, str.isdigit))
    telling = np.outer(letter, letter) | np.outer(letter, digit) | np.outer(digit, letter)
    return np.where(telling, np.log(in_secrets / in_ordinary), 0)


def mean_ratio(value: Column, ratios: list[float]) -> Column:
    """Mean log-likelihood ratio over the character pairs of a string of two or more."""
    # One literal, which Spark evaluates once, not thousands of expressions.
    table = F.split(F.lit(",".join(map(str, ratios))), ",").cast("array<double>")
    place = lambda pair, i: F.instr(F.lit(ALPHABET), F.substring(pair, i, 1))
    add = lambda total, pair: total + F.element_at(table, place(pair, 1) * WIDTH + place(pair, 2) + 1)
    return F.aggregate(character_pairs(value), F.lit(0.0), add) / (F.length(value) - 1)


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``base`` (spans of the three patterns), ``spans`` (those and the random
    strings that overlap none of them) and ``row``, the whole input row, for every row.

    Positions count code points, ``end`` exclusive.  A null text has no spans."""
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"), F.struct("*").alias("row"))
    texts = texts.withColumn("base", base_spans(F.col("text")))
    ratios = character_ratios(texts)
    # No candidate reaches over an asterisk, so what stands beside a base span is judged alone.
    texts = texts.withColumn("rest", hide_spans(F.col("text"), F.col("base")))
    candidates = pattern_spans(F.col("rest"), "random", "", CANDIDATE)
    # Strings without letters are numbers and dates.
    is_random = lambda span: span["value"].rlike("[A-Za-z]") & (mean_ratio(span["value"], ratios) >= MIN_RATIO)
    return texts.withColumn("random", F.filter(candidates, is_random)).select(
        "doc_id", "base", F.sort_array(F.concat("base", "random")).alias("spans"), "row"
    )


def span_list(spans: Column) -> Column:
    """Spans as text, ``kind:start:end`` with commas between."""
    kind = lambda span: F.element_at(F.lit(KINDS), span["kind"] + 1)
    return F.array_join(F.transform(spans, lambda span: F.concat_ws(":", kind(span), span["start"], span["end"])), ",")


def redact_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with every secret's characters replaced by as many asterisks."""
    found = find_secrets(docs, id_col, text_col)
    clean = hide_spans(F.col(f"row.{text_col}"), F.col("spans"))
    return found.select(*(clean.alias(name) if name == text_col else F.col(f"row.`{name}`") for name in docs.columns))
