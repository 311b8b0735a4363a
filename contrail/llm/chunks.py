"""Token ids of whole texts, worked out once per distinct word.

The split pattern of byte-level vocabularies never joins the text before a single space to the
text after it: a space that stands before a non-space always begins a match.  So a text can be cut
at its spaces, and the ids of each " word" looked up in a table that fills as words are met.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Callable

SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

# Longer words are encoded each time, and a full table is emptied: both bound a worker's memory.
LONGEST_KEPT = 48
MOST_KEPT = 1_000_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes to rank, from a file of base64 tokens and ranks."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def tokenizer_path(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class WordIds(dict):
    """``ids(text)`` gives a text's token ids as unsigned 32-bit integers, given what encodes a string."""

    def __init__(self, encode: Callable[[str], list[int]], most_kept: int = MOST_KEPT):
        super().__init__()
        self._most_kept = most_kept
        self._encode = lambda text: array("I", encode(text)).tobytes()

    def __missing__(self, word: str) -> bytes | None:
        if not word or word[0].isspace():
            return None  # part of a run of white space, which must be matched as a whole
        if word[-1] in ".," and word[-2:-1].isalpha():
            ids = self[word[:-1]] + self._encode(word[-1])  # punctuation is a match of its own
        else:
            ids = self._encode(" " + word)
        if len(word) <= LONGEST_KEPT:
            if len(self) >= self._most_kept:
                self.clear()
            self[word] = ids
        return ids

    def ids(self, text: str) -> bytes:
        first, *words = text.split(" ")
        parts = list(map(self.__getitem__, words))
        if None in parts:
            return self._encode(text)
        return self._encode(first) + b"".join(parts)
