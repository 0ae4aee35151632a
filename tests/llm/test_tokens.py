"""Encoding, token counts and packing against the tokenizers library."""

import random
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from obsload.llm import encoding, packing, token_counts
from obsload.llm.bpe import byte_bpe, tokenizer_path

ODD_TEXTS = [
    None,
    "",
    " ",
    "  \n\n  x",
    "it's we'll I'D 'sa ..'s\x1c\x1d \x85  ᠎ ​½²Ⅷ á",
    "a <|endoftext|>b<|endoftext|><|endof",
    "naïve 東京は日本の首都です。" * 40,
    "ab" * 3000,
    "x" * 5000 + " " * 3000 + "y",
    "0123456789" * 900,
    "\n" * 999 + "end",
    "The quick brown fox jumps over the lazy dog. " * 300,
]


@pytest.fixture(scope="module")
def library():
    return token_counts.load(tokenizer_path())


def expected(library, text):
    return library.encode(text or "", add_special_tokens=False).ids


def test_encoding_and_decoding_match_the_library(documents, library):
    rows = [*enumerate(ODD_TEXTS), (7, ODD_TEXTS[7]), (None, ODD_TEXTS[11]), (None, None)]
    encoded = encoding.encode_texts(documents(rows), part_chars=100)
    found = defaultdict(list)
    for row in encoding.decode_texts(encoded).collect():
        found[row["doc_id"]].append((np.frombuffer(row["ids"], "<u4").tolist(), row["text"]))
    wanted = defaultdict(list)
    for i, text in rows:
        ids = expected(library, text)
        wanted[i].append((ids, library.decode(ids, skip_special_tokens=False)))
    assert {i: sorted(some) for i, some in found.items()} == {i: sorted(some) for i, some in wanted.items()}


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet="ab's lré1 \n.東\t", max_size=80), st.integers(1, 12), st.integers(1, 4))
def test_joined_halves_equal_the_whole(text, limit, window):
    bpe = byte_bpe(tokenizer_path())
    parts = [bpe.encode_plain(part) for part in encoding.halves(text, limit)]
    while len(parts) > 1:
        parts = [encoding.join_ids(bpe, *parts[i : i + 2], window=window) if i + 1 < len(parts) else parts[i] for i in range(0, len(parts), 2)]
    assert parts[0].tolist() == bpe.encode_plain(text).tolist()


def test_token_counts_match_the_library(documents, library):
    rows = [*enumerate(ODD_TEXTS), (3, ODD_TEXTS[3]), (None, "a b")]
    found = sorted((row["doc_id"] or -1, row["n_bytes"], row["n_tokens"]) for row in token_counts.count_tokens(documents(rows)).collect())
    assert found == sorted((i or -1, len((text or "").encode()), len(expected(library, text))) for i, text in rows)


def check_places(rows, capacity):
    sequences = defaultdict(list)
    for row in rows:
        sequences[row["sequence_id"]].append((row["offset"], row["length"]))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= capacity
    return len(sequences)


def test_pieces_hold_all_ids_and_fill_sequences(documents, library):
    rows = [*enumerate(ODD_TEXTS), (None, "x"), (7, ODD_TEXTS[7])]
    packed = packing.pack(packing.cut_pieces(documents(rows), capacity=64), capacity=64).collect()
    assert check_places(packed, 64) <= 1.1 * sum(row["length"] for row in packed) / 64 + 1
    for i, text in enumerate(ODD_TEXTS):
        ids = [*expected(library, text), 2]
        pieces = {row["piece"]: row for row in packed if row["doc_id"] == i}
        assert b"".join(pieces[k]["ids"] for k in sorted(pieces)) == np.array(ids, "<u4").tobytes()
        assert all(pieces[k]["length"] == 64 for k in pieces if k)
        assert [pieces[k]["start"] for k in sorted(pieces)] == np.cumsum([0, *(pieces[k]["length"] for k in sorted(pieces))])[:-1].tolist()


@pytest.mark.parametrize("seed", range(5))
def test_plan_places_every_piece_in_few_sequences(seed):
    chance = random.Random(seed)
    counts = {chance.randint(1, 1024): chance.randint(1, 500) for _ in range(200)}
    plan = packing.plan_sequences(counts, 1024)
    placed = defaultdict(int)
    for n, content in plan:
        assert n > 0 and sum(length * times for length, times in content) <= 1024
        assert sum(times for length, times in content if 3 * length > 1024) <= 2
        for length, times in content:
            placed[length] += n * times
    assert placed == counts
    # No packing needs fewer than one sequence per piece of over half the capacity.
    least = max(sum(k * n for k, n in counts.items()) / 1024, sum(n for k, n in counts.items() if k > 512))
    assert sum(n for n, _ in plan) <= 1.12 * least + 1


def test_empty_tables(documents):
    none = documents([])
    assert encoding.decode_texts(encoding.encode_texts(none)).count() == 0
    assert token_counts.count_tokens(none).count() == 0
    assert packing.pack(packing.cut_pieces(none)).count() == 0
