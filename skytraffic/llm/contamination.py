"""Find test passages in training documents with suffix arrays.

Every slice of the training documents gets an array of its suffixes (the word
sequences that start at each word) in sorted order. The suffixes of all test
items are looked up in it by binary search, so every verbatim match of a
window of words is found, with its place. Neighbouring matches join to the
longest verbatim match of each item in each document.

Suffixes are ordered by their first `window` words, which is all that a lookup
compares. A suffix whose next words are not even pairwise neighbours in a test
item cannot match and is left out of the array.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytraffic.llm.batches import add_columns, free_name
from skytraffic.llm.words import word_hashes
from skytraffic.session import landed

WINDOW = 13
# Test text searched for at once, in bytes; a larger test set goes in blocks.
BLOCK_BYTES = 4 << 20
MATCHES = "array<struct<item_id: string, length: bigint, document_word: bigint, item_word: bigint>>"
MATCH_TYPE = pa.list_(pa.struct([("item_id", pa.string()), ("length", pa.int64()), ("document_word", pa.int64()),
                                 ("item_word", pa.int64())]))


@dataclass
class TestWindows:
    """The distinct word windows of a block of test items."""

    item_ids: list[str | None]
    vocabulary: np.ndarray  # sorted word hashes; word i has the number i + 1
    pairs: np.ndarray       # sorted codes of neighbouring words
    shortest: int           # words in the shortest window
    keys: np.ndarray        # each distinct window's words, padded with zeros
    lengths: np.ndarray     # words in each distinct window
    first_place: np.ndarray  # where a window's places begin in the two arrays below
    item: np.ndarray
    item_word: np.ndarray


def _key(words: np.ndarray) -> np.ndarray:
    """Rows of word numbers as byte strings that sort like the rows."""
    rows = np.ascontiguousarray(words, dtype=">u4")
    return rows.view(f"S{4 * words.shape[1]}").ravel()


def test_windows(items: list[tuple[str | None, str | None]], window: int = WINDOW) -> TestWindows | None:
    """Windows of `window` words of every item; an item with fewer words is one
    window. Returns None if no item has a word."""
    hashes, counts = word_hashes([(text or "").encode() for _, text in items])
    if not len(hashes):
        return None
    vocabulary, numbers = np.unique(hashes, return_inverse=True)
    numbers = numbers.astype(np.int64) + 1
    ends = np.cumsum(counts)
    item_of = np.repeat(np.arange(len(items)), counts)
    place = np.arange(len(numbers)) - np.repeat(ends - counts, counts)
    left = np.repeat(ends, counts) - np.arange(len(numbers))
    starts = np.flatnonzero((left >= window) | (place == 0))
    lengths = np.minimum(left[starts], window)
    padded = np.concatenate([numbers, np.zeros(window, np.int64)])
    words = padded[starts[:, None] + np.arange(window)]
    words[np.arange(window) >= lengths[:, None]] = 0
    keys, first, which = np.unique(_key(words), return_index=True, return_inverse=True)
    order = np.argsort(which, kind="stable")
    same_item = item_of[:-1] == item_of[1:]
    return TestWindows(
        [None if i is None else str(i) for i, _ in items], vocabulary,
        np.unique(numbers[:-1][same_item] * (len(vocabulary) + 1) + numbers[1:][same_item]),
        int(lengths.min()), keys, lengths[first],
        np.concatenate([[0], np.cumsum(np.bincount(which))]), item_of[starts][order], place[starts][order])


def _members(values: np.ndarray, among: np.ndarray) -> np.ndarray:
    """1 + the place of each value in the sorted array `among`, 0 if absent."""
    if not len(among):
        return np.zeros(len(values), np.int64)
    place = np.minimum(np.searchsorted(among, values), len(among) - 1)
    return np.where(among[place] == values, place + 1, 0)


def _spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers starts[i] ... starts[i] + counts[i] - 1 of every i in a row."""
    firsts = np.cumsum(counts) - counts
    return np.repeat(starts - firsts, counts) + np.arange(counts.sum())


def find_windows(tests: TestWindows, texts: list[bytes], window: int = WINDOW):
    """Look up all test windows in the suffix array of some documents.

    Returns each document's word count, and for every occurrence the window's
    number and the place of its first word, counted over all documents.
    """
    hashes, counts = word_hashes(texts)
    numbers = _members(hashes, tests.vocabulary)
    ends = np.cumsum(counts)
    none = np.zeros(0, np.int64)
    if not numbers.any():
        return counts, none, none
    # How many words from each one on are pairwise neighbours in a test item.
    both = np.flatnonzero((numbers[:-1] > 0) & (numbers[1:] > 0))
    linked = np.zeros(len(numbers), bool)
    codes = numbers[both] * (len(tests.vocabulary) + 1) + numbers[both + 1]
    linked[both] = _members(codes, tests.pairs) > 0
    linked[ends[counts > 0] - 1] = False
    breaks = np.flatnonzero(~linked)
    run = np.repeat(breaks, np.diff(breaks, prepend=-1)) - np.arange(len(numbers)) + 1
    places = np.flatnonzero((numbers > 0) & (run >= tests.shortest))
    if not len(places):
        return counts, none, none
    padded = np.concatenate([numbers, np.zeros(window, np.int64)])
    words = padded[places[:, None] + np.arange(window)]
    words[np.arange(window) >= run[places, None]] = 0
    suffixes = _key(words)
    order = np.argsort(suffixes, kind="stable")
    suffixes, places = suffixes[order], places[order]
    low = np.searchsorted(suffixes, tests.keys)
    high = np.searchsorted(suffixes, tests.keys, side="right")
    for i in np.flatnonzero(tests.lengths < window):  # a short item matches as a prefix
        prefix = tests.keys[i].ljust(4 * int(tests.lengths[i]), b"\0")
        high[i] = np.searchsorted(suffixes, np.array(prefix.ljust(4 * window, b"\xff"), suffixes.dtype), side="right")
    found = np.maximum(high - low, 0)
    return counts, np.repeat(np.arange(len(found)), found), places[_spread(low, found)]


def longest_matches(tests: TestWindows, counts: np.ndarray, windows: np.ndarray, places: np.ndarray):
    """Per document and item the longest verbatim match, as rows of (document,
    item, length, first word in the document, first word in the item)."""
    ends = np.cumsum(counts)
    copies = np.diff(tests.first_place)[windows]
    at = _spread(tests.first_place[windows], copies)
    item, item_word = tests.item[at], tests.item_word[at]
    place, size = np.repeat(places, copies), np.repeat(tests.lengths[windows], copies)
    document = np.searchsorted(ends, place, side="right")
    # Windows that follow each other in both texts lie on one diagonal.
    order = np.lexsort((place, place - item_word, item, document))
    document, item, item_word, place, size = (x[order] for x in (document, item, item_word, place, size))
    if not len(place):
        return np.zeros((0, 5), np.int64)
    follows = (np.diff(document) == 0) & (np.diff(item) == 0) & (np.diff(place) == 1) & (np.diff(item_word) == 1)
    first = np.flatnonzero(np.concatenate([[True], ~follows]))
    last = np.concatenate([first[1:], [len(place)]]) - 1
    length = place[last] + size[last] - place[first]
    runs = np.stack([document[first], item[first], length, place[first] - (ends - counts)[document[first]],
                     item_word[first]], axis=1)
    runs = runs[np.lexsort((runs[:, 4], runs[:, 3], -runs[:, 2], runs[:, 1], runs[:, 0]))]
    keep = np.concatenate([[True], (np.diff(runs[:, 0]) != 0) | (np.diff(runs[:, 1]) != 0)])
    return runs[keep]


def _search(tests: TestWindows | None, rows: pa.RecordBatch, text: str, hit_before: str, window: int) -> list[pa.Array]:
    texts = rows.column(text).cast(pa.binary()).fill_null(b"").to_pylist()
    masks = rows.column(hit_before).to_pylist()
    matches: list[list[dict]] = [[] for _ in texts]
    if tests is None:
        counts = word_hashes(texts)[1]
    else:
        counts, windows, places = find_windows(tests, texts, window)
        ends = np.cumsum(counts)
        change = np.zeros(int(ends[-1]) + 1, np.int64)
        np.add.at(change, places, 1)
        np.add.at(change, places + tests.lengths[windows], -1)
        inside = np.cumsum(change) > 0
        for d in np.unique(np.searchsorted(ends, places, side="right")):
            own = inside[ends[d] - counts[d]:ends[d]]
            if masks[d] is not None:
                own = own | np.frombuffer(masks[d], bool)
            masks[d] = own.tobytes()
        for d, item, length, at, item_word in longest_matches(tests, counts, windows, places).tolist():
            matches[d].append({"item_id": tests.item_ids[item], "length": length,
                               "document_word": at, "item_word": item_word})
    hits = [0 if m is None else m.count(1) for m in masks]
    return [pa.array(counts, pa.int64()), pa.array(hits, pa.int64()), pa.array(masks, pa.binary()),
            pa.array(matches, MATCH_TYPE)]


def _blocks(items: DataFrame, item_id: str, text: str) -> Iterator[list[tuple]]:
    """The distinct test items, in blocks of bounded size."""
    block, size = [], 0
    for row in items.select(F.col(item_id).cast("string"), text).distinct().toLocalIterator():
        block.append((row[0], row[1]))
        size += len(row[1] or "")
        if size >= BLOCK_BYTES:
            yield block
            block, size = [], 0
    yield block


def find_contamination(documents: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id",
                       item_text: str = "text", window: int = WINDOW, one_in: int = 20) -> DataFrame:
    """Mark documents that contain passages of test items word for word.

    Adds n_words (the document's words), n_hit (words inside an occurrence of
    a window), matches (per item with an occurring window its longest verbatim
    match, with both places counted in words from 0) and contaminated (at least
    one word, and at least one in `one_in` words, is hit). Words are runs of
    letters, digits and non-ASCII characters, with A-Z in lower case.

    NULL and texts without words have no words and no matches. Items without
    words match nothing; repeated items are searched for once. Every document
    row stays; columns named as the added ones are replaced. The test items
    are sent to the tasks in blocks of bounded size, one block at a time.
    """
    context = documents.sparkSession.sparkContext
    before, hit, new = (free_name(documents, name) for name in ("hit_before", "hit_words", "new_matches"))
    found = documents.withColumns({"matches": F.array().cast(MATCHES), before: F.lit(None).cast("binary")})
    for number, block in enumerate(_blocks(items, item_id, item_text)):
        if number:
            found = landed(found, "contamination")
        tests = context.broadcast(test_windows(block, window))

        def prepare(tests=tests):
            return lambda rows: _search(tests.value, rows, text, before, window)

        found = add_columns(found, text, f"n_words bigint, n_hit bigint, {hit} binary, {new} {MATCHES}", prepare)
        found = found.withColumns({"matches": F.concat("matches", new), before: F.col(hit)})
        found = found.drop(hit, new)
    contaminated = (F.col("n_hit") > 0) & (F.col("n_hit") * one_in >= F.col("n_words"))
    return found.drop(before).withColumn("contaminated", contaminated)
