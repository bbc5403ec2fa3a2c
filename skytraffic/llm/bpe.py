"""Exact byte-pair encoding in linear time, and decoding by an offset table.

Encoding walks over a piece of text from left to right. An Aho-Corasick
automaton gives the longest vocabulary entry that starts at each position; an
entry is taken if it is compatible with the token before it, that is, if
merging the two tokens' bytes would give back just these two tokens. Otherwise
shorter entries are tried, and where none fits the last token is taken back.
A token sequence whose neighbours are all compatible is the one that merging
pair by pair would produce, so the result is exact.

Decoding copies each token's bytes out of one long byte string, in which a
table of offsets says where every token begins.
"""

from __future__ import annotations

import json
import struct
from collections.abc import Sequence
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from skytraffic.llm.batches import add_columns, texts_of
from skytraffic.llm.pieces import (PieceEncoder, PieceSplitter, byte_of_character, default_vocabulary,
                                   read_vocabulary)

# Entries of the compatibility table kept per Python worker (about 60 MB).
REMEMBERED_PAIRS = 400_000


class BytePairCodec:
    """Tables of one vocabulary. Byte strings are held as Latin-1 text."""

    def __init__(self, vocabulary: str):
        model = json.loads(vocabulary)["model"]
        as_byte = byte_of_character()
        plain = {name: "".join(chr(as_byte[c]) for c in name) for name in model["vocab"]
                 if all(c in as_byte for c in name)}
        self.split = PieceSplitter(vocabulary)
        self.ids = {plain[name]: i for name, i in model["vocab"].items() if name in plain}
        self.text_of = {i: text for text, i in self.ids.items()}
        self.merged_at: dict[tuple[int, int], int] = {}
        self.halves: dict[int, tuple[int, int, int]] = {}
        for rank, merge in enumerate(model["merges"]):
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            pair = self.ids[plain[left]], self.ids[plain[right]]
            self.merged_at.setdefault(pair, rank)
            self.halves.setdefault(self.ids[plain[left] + plain[right]], (rank, *pair))
        self.compatible: dict[tuple[int, int], bool] = {}
        self.shorter: dict[int, int | None] = {}
        # Entries that merging never produces from their own bytes are left out.
        self.usable = {text: i for text, i in self.ids.items()
                       if i not in self.halves and len(text) == 1
                       or i in self.halves and self._stay_apart(*self.halves[i][1:], self.halves[i][0])}
        self.backwards = ahocorasick.Automaton()
        for text, i in self.usable.items():
            self.backwards.add_word(text[::-1], i)
        self.backwards.make_automaton()
        self.encode = PieceEncoder(self.split, self._encode_new)
        self._decoding_table()

    def _stay_apart(self, left: int, right: int, before: int | None = None) -> bool:
        """Whether merging the bytes of both tokens leaves a border between
        them, looking only at merges earlier than `before` if that is given.

        The tokens' own merges are undone from the last to the first. The
        border falls if a merge across it comes earlier than one undone; of
        equal merges the leftmost comes first.
        """
        limit = len(self.merged_at) if before is None else before
        while True:
            if self.merged_at.get((left, right), limit) < limit:
                return False
            undo_left, undo_right = self.halves.get(left), self.halves.get(right)
            if undo_left is None and undo_right is None:
                return True
            if undo_right is None or undo_left is not None and undo_left[0] > undo_right[0]:
                limit, left = min(limit, undo_left[0]), undo_left[2]
            else:
                limit, right = min(limit, undo_right[0] + 1), undo_right[1]

    def _fits(self, left: int, right: int) -> bool:
        known = self.compatible.get((left, right))
        if known is None:
            known = self.compatible[left, right] = self._stay_apart(left, right)
        return known

    def _next_shorter(self, token: int) -> int | None:
        if token not in self.shorter:
            text = self.text_of[token]
            starts = (self.usable.get(text[:n]) for n in range(len(text) - 1, 0, -1))
            self.shorter[token] = next((i for i in starts if i is not None), None)
        return self.shorter[token]

    def encode_bytes(self, text: str) -> list[int]:
        """Tokens of one piece, given as Latin-1 text of its UTF-8 bytes."""
        whole = self.usable.get(text)
        if whole is not None:
            return [whole]
        size = len(text)
        longest: list[int | None] = [None] * size
        for end, token in self.backwards.iter(text[::-1]):
            if longest[size - 1 - end] is None:  # the longest entry comes first
                longest[size - 1 - end] = token
        tokens: list[int] = []
        dead_ends: set[int] = set()
        at, token = 0, longest[0]
        while at < size:
            if token is None:
                dead_ends.add(at)
                token = tokens.pop()
                at -= len(self.text_of[token])
            end = at + len(self.text_of[token])
            if end not in dead_ends and (not tokens or self._fits(tokens[-1], token)):
                tokens.append(token)
                at = end
                token = longest[at] if at < size else None
            else:
                token = self._next_shorter(token)
        return tokens

    def _encode_new(self, pieces: Sequence[str]) -> list[bytes]:
        if len(self.compatible) > REMEMBERED_PAIRS:
            self.compatible.clear()
        tokens = ([self.split.added[piece]] if piece in self.split.added
                  else self.encode_bytes(piece.encode().decode("latin-1")) for piece in pieces)
        return [struct.pack(f"<{len(ids)}I", *ids) for ids in tokens]

    def _decoding_table(self) -> None:
        texts = {i: text.encode("latin-1") for i, text in self.text_of.items()}
        texts |= {i: text.encode() for text, i in self.split.added.items()}
        ordered = [texts.get(i, b"") for i in range(max(texts) + 1)]
        self.offsets = np.concatenate([[0], np.cumsum([len(t) for t in ordered])])
        self.bytes = np.frombuffer(b"".join(ordered), np.uint8)

    def decode(self, ids: bytes) -> str:
        tokens = np.frombuffer(ids, "<u4")
        sizes = self.offsets[tokens + 1] - self.offsets[tokens]
        ends = np.cumsum(sizes)
        if not len(ends):
            return ""
        places = np.repeat(self.offsets[tokens] - ends + sizes, sizes) + np.arange(ends[-1])
        return self.bytes[places].tobytes().decode("utf-8", errors="replace")


@lru_cache(maxsize=2)
def codec(vocabulary: str) -> BytePairCodec:
    """Python workers are reused between tasks and keep the tables they built."""
    return BytePairCodec(vocabulary)


def encode_texts(documents: DataFrame, text: str = "text", ids: str = "token_ids",
                 vocabulary_path: str | None = None) -> DataFrame:
    """Add column `ids`: the whole text's tokens as little-endian unsigned
    32-bit integers in one binary value.

    NULL counts as the empty text, which has no tokens (an empty value). Every
    row stays, repeated ones too; a column named as `ids` is replaced.
    """
    vocabulary = documents.sparkSession.sparkContext.broadcast(
        read_vocabulary(vocabulary_path or default_vocabulary()))

    def prepare():
        encode = codec(vocabulary.value).encode
        return lambda rows: [pa.array(encode(texts_of(rows, text)), pa.binary())]

    return add_columns(documents, text, f"`{ids}` binary", prepare)


def decode_tokens(encoded: DataFrame, ids: str = "token_ids", text: str = "decoded_text",
                  vocabulary_path: str | None = None) -> DataFrame:
    """Add column `text`: the text that the tokens in column `ids` stand for.

    Added tokens appear as their strings. NULL and empty values give the empty
    text; bytes that are not UTF-8 become U+FFFD.
    """
    vocabulary = encoded.sparkSession.sparkContext.broadcast(
        read_vocabulary(vocabulary_path or default_vocabulary()))

    def prepare():
        decode = codec(vocabulary.value).decode
        return lambda rows: [pa.array([decode(v or b"") for v in rows.column(ids).to_pylist()], pa.string())]

    return add_columns(encoded, ids, f"`{text}` string", prepare)
