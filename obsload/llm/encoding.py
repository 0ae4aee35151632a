"""BPE encoding and decoding of whole texts, long ones by tree concatenation.

A long text is cut into halves until each part is short.  The parts are encoded in parallel
as rows of their own and joined again pairwise.  Around each join a window of tokens is
encoded anew and grows until its first and last token are the ones both sides already had;
the tokens outside it are then those of the whole text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsload.llm.batches import strings, text_slices
from obsload.llm.bpe import ByteBpe, byte_bpe, tokenizer_path

PART_CHARS = 16_384
WINDOW = 16


def join_ids(bpe: ByteBpe, left: np.ndarray, right: np.ndarray, window: int = WINDOW) -> np.ndarray:
    """The ids of two texts' concatenation, from the ids of each.

    BPE ids are right when every two neighbours are what their own text encodes to.  A window
    whose first and last ids are those that the two sides had in these places therefore fits
    to the ids outside it.  Otherwise the window grows, at most to both whole sides."""
    if not len(left) or not len(right):
        return np.concatenate([left, right])
    while True:
        i, j = max(0, len(left) - window), min(len(right), window)
        window *= 2
        around = bpe.decode_bytes(np.concatenate([left[i:], right[:j]]))
        try:
            new = bpe.encode_plain(around.decode("utf-8"))
        except UnicodeDecodeError:  # it starts or ends within a character
            if i == 0 and j == len(right):
                raise
            continue
        if (i == 0 or new[0] == left[i]) and (j == len(right) or new[-1] == right[j - 1]):
            return np.concatenate([left[:i], new, right[j:]])


def join_all(bpe: ByteBpe, parts: list[np.ndarray]) -> np.ndarray:
    """Join the ids of consecutive parts two by two, as a tree."""
    while len(parts) > 1:
        parts = [join_ids(bpe, *parts[i : i + 2]) if i + 1 < len(parts) else parts[i] for i in range(0, len(parts), 2)]
    return parts[0] if parts else np.zeros(0, np.uint32)


def halves(text: str, limit: int = PART_CHARS) -> list[str]:
    """The text cut in half again and again until no part is longer than ``limit``."""
    if len(text) <= limit:
        return [text]
    return halves(text[: len(text) // 2], limit) + halves(text[len(text) // 2 :], limit)


def stretches(bpe: ByteBpe, text: str) -> list[str]:
    """The text cut around special tokens' strings, which stand alone at odd places."""
    return re.split("(" + "|".join(map(re.escape, bpe.special)) + ")", text) if bpe.special else [text]


def _encode_whole(path: str):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = byte_bpe(path)
        for batch in text_slices(batches):
            ids = pa.array([bpe.encode(text).tobytes() for text in strings(batch)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), ids], ["doc_id", "ids"])

    return encode


def _cut(path: str, part_chars: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = byte_bpe(path)
        for batch in text_slices(batches):
            rows, places, parts = [], [], []
            for row, text in enumerate(strings(batch)):
                for stretch, piece in enumerate(stretches(bpe, text)):
                    for place, part in enumerate(halves(piece, part_chars)):
                        rows.append(row), places.append((stretch << 40) + place), parts.append(part)
            keys = batch.select(["doc_id", "digest"]).take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays([*keys.columns, pa.array(places, pa.int64()), pa.array(parts, pa.string())], ["doc_id", "digest", "place", "text"])

    return cut


def _encode_parts(path: str):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = byte_bpe(path)
        for batch in text_slices(batches):
            special = [place >> 40 & 1 for place in batch.column("place").to_pylist()]
            ids = [(bpe.encode if alone else bpe.encode_plain)(text).tobytes() for text, alone in zip(strings(batch), special)]
            yield pa.RecordBatch.from_arrays([*batch.select(["doc_id", "digest", "place"]).columns, pa.array(ids, pa.binary())], ["doc_id", "digest", "place", "ids"])

    return encode


def _join_parts(path: str):
    """Join the parts of each text, which arrive in order.  A repeated row repeats its parts."""

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = byte_bpe(path)
        text, parts, copies = None, {}, 0

        def whole() -> pa.RecordBatch:
            by_stretch: dict[int, list[np.ndarray]] = {}
            for place, ids in parts.items():
                by_stretch.setdefault(place >> 40, []).append(np.frombuffer(ids, np.uint32))
            ids = np.concatenate([join_all(bpe, some) for some in by_stretch.values()]).tobytes()
            return pa.RecordBatch.from_arrays([pa.array([text[0]] * copies, id_type), pa.array([ids] * copies, pa.binary())], ["doc_id", "ids"])

        for batch in batches:
            id_type = batch.schema.field("doc_id").type
            for row in batch.to_pylist():
                if (row["doc_id"], row["digest"]) != text:
                    if text:
                        yield whole()
                    text, parts, copies = (row["doc_id"], row["digest"]), {}, 0
                copies += not parts or row["place"] == next(iter(parts))
                parts[row["place"]] = row["ids"]
        if text:
            yield whole()

    return join


def encode_texts(docs: DataFrame, path: str | None = None, id_col: str = "doc_id", text_col: str = "text", part_chars: int = PART_CHARS) -> DataFrame:
    """``doc_id`` and ``ids``, little-endian unsigned 32-bit token ids, of every whole text.

    ``path`` names the vocabulary file.  A null text has no ids.  Repeated rows stay."""
    path = path or tokenizer_path()
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    kind = texts.schema["doc_id"].dataType.simpleString()
    is_long = F.length("text") > part_chars
    short = texts.where(~is_long).mapInArrow(_encode_whole(path), f"doc_id {kind}, ids binary")
    parts = texts.where(is_long).withColumn("digest", F.sha2("text", 256)).mapInArrow(_cut(path, part_chars), f"doc_id {kind}, digest string, place long, text string")
    encoded = parts.repartition("doc_id", "digest", "place").mapInArrow(_encode_parts(path), f"doc_id {kind}, digest string, place long, ids binary")
    whole = encoded.repartition("doc_id", "digest").sortWithinPartitions("doc_id", "digest", "place").mapInArrow(_join_parts(path), f"doc_id {kind}, ids binary")
    return short.unionByName(whole)


def decode_texts(encoded: DataFrame, path: str | None = None) -> DataFrame:
    """``encoded`` (``doc_id`` and ``ids``) with ``text``, what the ids spell.  Null ids give
    an empty text, and bytes that are not UTF-8 give U+FFFD."""
    path = path or tokenizer_path()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = byte_bpe(path)
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                some = batch.slice(start, 1000)
                texts = [bpe.decode(np.frombuffer(ids or b"", np.uint32)) for ids in some.column("ids").to_pylist()]
                yield pa.RecordBatch.from_arrays([some.column("doc_id"), some.column("ids"), pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(decode, f"doc_id {kind}, ids binary, text string")
