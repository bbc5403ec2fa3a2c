"""Byte-level BPE vocabularies: the file, and the split of a text into the
pieces that are encoded independently of each other."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Sequence
from itertools import compress, repeat
from operator import is_

import regex

# The split pattern of byte-level BPE vocabularies.
PIECE = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def _latin_pattern() -> re.Pattern:
    """The same split for texts of Latin-1 characters only, in half the time:
    the character classes are spelled out for the standard library."""
    letter, number, space = ("".join(re.escape(chr(c)) for c in range(256) if regex.match(kind, chr(c)))
                             for kind in (r"\p{L}", r"\p{N}", r"\s"))
    return re.compile(rf" ?[{letter}]+|'(?:s|t|re|ve|m|ll|d)| ?[{number}]+| ?[^{space}{letter}{number}]+"
                      rf"|[{space}]+(?![^{space}])|[{space}]+")


LATIN_PIECE = _latin_pattern()
# Encoded pieces remembered per Python worker (about 200 MB).
REMEMBERED_PIECES = 1_000_000


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def read_vocabulary(path: str) -> str:
    """The tokenizer file's content, a few MB at most, to send to the tasks."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def byte_of_character() -> dict[str, int]:
    """Byte-level vocabularies write printable Latin-1 bytes as themselves and
    the others as the characters from U+0100 on, in ascending order."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class PieceSplitter:
    """Splits texts into pieces; strings of added tokens are pieces of their own."""

    def __init__(self, vocabulary: str):
        added = json.loads(vocabulary)["added_tokens"]
        if any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in added):
            raise ValueError("added tokens that absorb their surroundings are not supported")
        self.added = {t["content"]: t["id"] for t in added}
        longest_first = sorted(self.added, key=len, reverse=True)
        self._marks = regex.compile("(" + "|".join(map(regex.escape, longest_first)) + ")") if added else None

    def __call__(self, text: str) -> list[str]:
        if not any(mark in text for mark in self.added):
            try:
                text.encode("latin-1")
            except UnicodeEncodeError:
                return PIECE.findall(text)
            return LATIN_PIECE.findall(text)
        pieces: list[str] = []
        for part in self._marks.split(text):
            pieces += [part] if part in self.added else PIECE.findall(part)
        return pieces


class PieceEncoder:
    """Encodes texts piece by piece and remembers the pieces.

    `encode_new` gives the ids of pieces that are not known yet, as
    little-endian unsigned 32-bit integers; texts are returned in that form.
    """

    def __init__(self, split: PieceSplitter, encode_new: Callable[[Sequence[str]], Sequence[bytes]]):
        self.split, self.encode_new = split, encode_new
        self.known: dict[str, bytes] = {}

    def __call__(self, texts: Sequence[str]) -> list[bytes]:
        if len(self.known) > REMEMBERED_PIECES:
            self.known.clear()
        found, waiting, new = [], [], set()
        for text in texts:
            pieces = self.split(text)
            ids = list(map(self.known.get, pieces))
            gaps = list(compress(range(len(ids)), map(is_, ids, repeat(None))))
            missing = [pieces[i] for i in gaps]
            new.update(missing)
            found.append(ids)
            waiting.append((gaps, missing))
        ordered = list(new)
        self.known.update(zip(ordered, self.encode_new(ordered)))
        for ids, (gaps, missing) in zip(found, waiting):
            for i, piece in zip(gaps, missing):
                ids[i] = self.known[piece]
        return [b"".join(ids) for ids in found]
