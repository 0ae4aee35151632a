"""Byte-level BPE as a ``tokenizers`` JSON file defines it.

The merges run in the tiktoken library, which gives the same ids several times faster when
a vocabulary's ids follow its merge order; other files are refused.
"""

from __future__ import annotations

import json
import os
import re
from functools import cache, cached_property

import numpy as np
import tiktoken

TOKENIZER = "byte_bpe_50k.json"
# Splits text into pieces that are merged on their own: contractions, words, numbers and
# punctuation with one leading space, and white space.
SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
# The same for text without two white-space characters in a row, where no look-ahead is needed.
SPLIT_PLAIN = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+"""
SPACES = re.compile(r"\s\s")


def tokenizer_path(name: str = TOKENIZER) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_letters() -> dict[str, int]:
    """The characters that stand for the 256 bytes in byte-level vocabularies: printable
    Latin-1 bytes for themselves, the others for code points from 256 on, in order."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {chr(256 + i): byte for i, byte in enumerate(others)}


class ByteBpe:
    """Encodes and decodes texts with one vocabulary file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        split, model = spec["pre_tokenizer"] or {}, spec["model"]
        if spec["normalizer"] or split.get("type") != "ByteLevel" or split["add_prefix_space"] or not split.get("use_regex", True) or model["type"] != "BPE":
            raise ValueError(f"{path} is not a plain byte-level BPE vocabulary")
        letters = byte_letters()
        self.special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self.ranks = {bytes(letters[c] for c in token): i for token, i in model["vocab"].items() if token not in self.special}
        merged = [model["vocab"]["".join(pair if isinstance(pair, list) else pair.split(" "))] for pair in model["merges"]]
        if merged != sorted(merged):
            raise ValueError(f"{path}: ids do not follow the merge order")
        self._split = tiktoken.Encoding("split", pat_str=SPLIT, mergeable_ranks=self.ranks, special_tokens=self.special)
        self._plain = tiktoken.Encoding("plain", pat_str=SPLIT_PLAIN, mergeable_ranks=self.ranks, special_tokens=self.special)

    def encode(self, text: str) -> np.ndarray:
        """Ids of a whole text.  Special tokens' strings in it become those tokens."""
        encoding = self._split if SPACES.search(text) else self._plain
        return encoding.encode_to_numpy(text, allowed_special="all")

    def encode_plain(self, text: str) -> np.ndarray:
        """Ids of a text in which special tokens' strings have no meaning."""
        encoding = self._split if SPACES.search(text) else self._plain
        return encoding.encode_to_numpy(text, disallowed_special=())

    @cached_property
    def pieces(self) -> list[bytes]:
        """The bytes of every id."""
        table = [b""] * (1 + max([*self.ranks.values(), *self.special.values()]))
        for piece, i in self.ranks.items():
            table[i] = piece
        for content, i in self.special.items():
            table[i] = content.encode()
        return table

    def decode_bytes(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.pieces.__getitem__, ids.tolist()))

    def decode(self, ids: np.ndarray) -> str:
        """The text of some ids, special tokens included; broken UTF-8 becomes U+FFFD."""
        return self.decode_bytes(ids).decode("utf-8", errors="replace")


@cache
def byte_bpe(path: str) -> ByteBpe:
    """The vocabulary at ``path``, loaded once per process."""
    return ByteBpe(path)
