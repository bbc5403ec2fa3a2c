"""Words of many texts at once, as NumPy arrays."""

from __future__ import annotations

import numpy as np

# Letters a-z, digits and all bytes of non-ASCII characters make up words.
IS_WORD = np.zeros(256, bool)
IS_WORD[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _powers(count: int) -> np.ndarray:
    return np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(count, FACTOR)]), dtype=np.uint64)


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hash of every word of all texts in order, and each text's count.

    ASCII letters count as lower case. The hash is a polynomial in the word's
    bytes, so equal words have equal hashes.
    """
    data = np.frombuffer(b"\n".join([*texts, b""]).lower(), np.uint8)
    inside = IS_WORD[data]
    edges = np.flatnonzero(np.diff(inside, prepend=False))
    starts, ends = edges[::2], edges[1::2]
    text_ends = np.cumsum([len(t) + 1 for t in texts], dtype=np.int64)
    counts = np.diff(np.searchsorted(starts, text_ends), prepend=0)
    if not len(starts):
        return np.zeros(0, np.uint64), counts
    lengths = ends - starts
    firsts = np.cumsum(lengths) - lengths
    place = np.arange(lengths.sum()) - np.repeat(firsts, lengths)
    terms = (data[inside].astype(np.uint64) + np.uint64(1)) * _powers(int(lengths.max()))[place]
    mixed = np.add.reduceat(terms, firsts)
    return (mixed ^ (mixed >> np.uint64(29))) * FACTOR, counts
