"""Count the tokens of every text without tokenizing every text.

A byte-level BPE splits text into pre-tokens and merges each on its own.  The same pre-tokens
come up again and again, so each distinct one is tokenized once, its number of pieces is
joined to how often every text uses it, and the products are summed; no ids are kept.

The frequencies are kept in blocks of texts.  A block lists each of its pre-tokens once, so
that the join moves one short row per block and pre-token instead of one per text.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from obsload.llm.batches import strings, text_slices
from obsload.llm.bpe import tokenizer_path
from obsload.llm.staging import staged

PRE_TOKEN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
BLOCK_WORDS = 500_000
# A text's pre-tokens take some thirty times its bytes while they are counted.
SLICE_BYTES = 2 << 20


@cache
def load(path: str) -> Tokenizer:
    """The vocabulary at ``path``, without the truncation and padding it may ask for."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def pre_tokens(text: str, special: list[str]) -> list[str]:
    """The pre-tokens of a text; special tokens' strings are pre-tokens of their own."""
    if not any(content in text for content in special):
        return PRE_TOKEN.findall(text)
    parts = re.split("(" + "|".join(map(re.escape, special)) + ")", text)
    return [token for i, part in enumerate(parts) for token in ([part] if i % 2 else PRE_TOKEN.findall(part))]


def _frequencies(special: list[str]):
    """Rows of two kinds.  For each text its ``doc_id`` and ``n_bytes``, in order of ``row``;
    the first text of a slice carries ``uses``, the packed (row, word number, times) of all
    texts in the slice.  For each distinct pre-token of a block, ``word`` and its number."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, numbers, row = uuid.uuid4().int >> 65, {}, 0

        def words() -> pa.RecordBatch:
            n = len(numbers)
            columns = {"block": np.full(n, block), "row": pa.nulls(n, pa.int64()), "doc_id": pa.nulls(n, id_type), "n_bytes": pa.nulls(n, pa.int64())}
            columns |= {"uses": pa.nulls(n, pa.binary()), "word": pa.array(numbers, pa.string()), "number": pa.array(range(n), pa.int32())}
            return pa.RecordBatch.from_pydict(columns)

        for batch in text_slices(batches, SLICE_BYTES):
            id_type = batch.schema.field("doc_id").type
            lists = [pre_tokens(text, special) for text in strings(batch)]
            flat = np.empty(sum(map(len, lists)), object)
            flat[:] = [word for some in lists for word in some]
            codes, distinct = pd.factorize(flat)
            known = np.array([numbers.setdefault(word, len(numbers)) for word in distinct], np.int64)
            rows = np.repeat(np.arange(row, row + len(lists)), [len(some) for some in lists])
            uses, times = np.unique(rows << 32 | known[codes], return_counts=True) if len(flat) else (np.zeros(0, np.int64),) * 2
            n = len(lists)
            yield pa.RecordBatch.from_pydict(
                {
                    "block": np.full(n, block),
                    "row": np.arange(row, row + n),
                    "doc_id": batch.column("doc_id"),
                    "n_bytes": batch.column("n_bytes"),
                    "uses": pa.array([pack_numbers(uses, times)] + [None] * (n - 1), pa.binary()),
                    "word": pa.nulls(n, pa.string()),
                    "number": pa.nulls(n, pa.int32()),
                }
            )
            row += n
            if len(numbers) >= BLOCK_WORDS:
                yield words()
                block, numbers, row = uuid.uuid4().int >> 65, {}, 0
        if numbers:
            yield words()

    return count


def pack_numbers(rising: np.ndarray, small: np.ndarray) -> bytes:
    """Two integer columns of one length, the first in rising order, in few bytes."""
    steps = np.diff(rising, prepend=0).astype("<i8").view(np.uint8).reshape(-1, 8).T
    planes = np.concatenate([np.ascontiguousarray(steps).ravel(), np.ascontiguousarray(small.astype("<i4").view(np.uint8).reshape(-1, 4).T).ravel()])
    return len(rising).to_bytes(8, "little") + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def unpack_numbers(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    n = int.from_bytes(data[:8], "little")
    planes = np.frombuffer(pa.decompress(data[8:], 12 * n, "zstd", asbytes=True), np.uint8)
    steps, small = planes[: 8 * n].reshape(8, n), planes[8 * n :].reshape(4, n)
    return np.cumsum(np.ascontiguousarray(steps.T).view("<i8").ravel()), np.ascontiguousarray(small.T).view("<i4").ravel()


def _count_pieces(path: str):
    """Tokenize each distinct word once; its rows, one per block, arrive one after another."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load(path)
        last, last_pieces = None, 0
        for batch in batches:
            codes, distinct = pd.factorize(batch.column("word").to_numpy(zero_copy_only=False))
            new = [word for word in distinct if word != last]
            found = dict(zip(new, (len(e.ids) for e in tokenizer.encode_batch_fast(new, add_special_tokens=False)))) | {last: last_pieces}
            pieces = np.array([found[word] for word in distinct], np.int64)
            if len(codes):
                last, last_pieces = distinct[codes[-1]], int(pieces[codes[-1]])
            yield pa.RecordBatch.from_arrays([batch.column("block"), batch.column("number"), pa.array(pieces[codes])], ["block", "number", "pieces"])

    return count


def _sum_block(texts: pa.Table, words: pa.Table) -> pa.Table:
    """Tokens of each text of one block: the sum of uses times pieces."""
    texts = texts.sort_by("row")
    pieces = np.zeros(words.num_rows, np.int64)
    pieces[words["number"].to_numpy()] = words["pieces"].to_numpy()
    totals = np.zeros(texts.num_rows, np.int64)
    for data in texts["uses"].drop_null().to_pylist():
        uses, times = unpack_numbers(data)
        if len(uses):
            first = uses[0] >> 32
            sums = np.bincount((uses >> 32) - first, weights=times * pieces[uses & 0xFFFFFFFF])
            totals[first : first + len(sums)] += sums.astype(np.int64)
    return pa.table({"doc_id": texts["doc_id"], "n_bytes": texts["n_bytes"], "n_tokens": totals})


def count_tokens(docs: DataFrame, path: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_bytes`` and ``n_tokens`` of every whole text, one row per row of ``docs``.

    ``path`` names the JSON file of a byte-level BPE.  A null text counts as empty, with no
    bytes and no tokens; special tokens' strings in a text count as those tokens."""
    path = path or tokenizer_path()
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    texts = texts.withColumn("n_bytes", F.octet_length("text").cast("long"))
    special = [token.content for token in load(path).get_added_tokens_decoder().values()]
    kind = texts.schema["doc_id"].dataType.simpleString()
    schema = f"block long, row long, doc_id {kind}, n_bytes long, uses binary, word string, number int"
    both = staged(texts.mapInArrow(_frequencies(special), schema), "pre-tokens")
    words = both.where("word is not null").select("block", "word", "number")
    pieces = words.repartition("word").sortWithinPartitions("word").mapInArrow(_count_pieces(path), "block long, number int, pieces long")
    counted = both.where("word is null").select("block", "row", "doc_id", "n_bytes", "uses")
    return counted.groupBy("block").cogroup(pieces.groupBy("block")).applyInArrow(_sum_block, f"doc_id {kind}, n_bytes long, n_tokens long")
