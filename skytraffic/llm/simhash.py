"""Near-duplicate groups by SimHash fingerprints.

A text's fingerprint holds, for each of 64 bits, the value that most of its
shingles' hashes have there. Texts whose fingerprints differ in few bits are
linked, and linked texts form groups.

Links are found with a hierarchical index in Gray order. Its top nodes are
masked bit patterns: the 64 bits are cut into blocks, and two fingerprints
within the allowed distance agree on all but as many blocks as bits may
differ. Each choice of agreeing blocks gives every distinct fingerprint one top
node. Below it, fingerprints are sorted by their rank in the Gray code, in
which neighbours share long runs of bits, and halved again and again; every
node keeps the bits that all its members share. Pairs of nodes are compared
from the top, and a pair is dropped with all its members as soon as the shared
bits differ too often.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytraffic.llm.batches import add_columns
from skytraffic.operators.components import component_roots
from skytraffic.session import landed

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
# With two differing bits, four of six blocks agree: 42 to 44 bits. A top node
# then has at most 2^22 distinct fingerprints, which fit in one task.
BLOCKS = 6
SEED = 42
# Node pairs compared at once, and fingerprints gathered before a comparison.
PAIRS_AT_ONCE = 1 << 20
ROWS_AT_ONCE = 1 << 18

BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The unsigned 64-bit fingerprint of one UTF-8 text.

    Words are separated by ASCII white space, A-Z counts as a-z. A text with
    fewer words than a shingle is one shingle; one without words gives 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))) \
        if len(words) >= shingle_words else [b" ".join(words)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
    octets = hashes.astype("<u8").view(np.uint8).reshape(-1, 8) + np.arange(0, 2048, 256)
    counts = np.einsum("kv,vb->kb", np.bincount(octets.ravel(), minlength=2048).reshape(8, 256), BITS).ravel()
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def add_fingerprints(documents: DataFrame, text: str = "text", fingerprint: str = "simhash",
                     shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add the fingerprint of every whole text as a (signed) bigint column."""

    def prepare():
        def compute(rows: pa.RecordBatch) -> list[pa.Array]:
            texts = rows.column(text).cast(pa.binary()).fill_null(b"").to_pylist()
            prints = np.fromiter((simhash(t, shingle_words) for t in texts), np.uint64, len(texts))
            return [pa.array(prints.view(np.int64))]
        return compute

    return add_columns(documents, text, f"`{fingerprint}` bigint", prepare)


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """The place of each 64-bit pattern in the Gray code."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def close_pairs(nodes: np.ndarray, prints: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs i < j with equal nodes[i] and nodes[j] whose fingerprints
    differ in at most `distance` bits. Rows must be sorted by node."""
    size = 1 << max(1, (len(prints) - 1).bit_length())
    fill = (0, size - len(prints))
    levels = [(np.pad(prints, fill, "edge"), np.pad(prints, fill, "edge"),
               np.pad(nodes, fill, "edge"), np.pad(nodes, fill, "edge"))]
    while len(levels[-1][0]) > 1:
        ones, some, first, last = levels[-1]
        levels.append((ones[::2] & ones[1::2], some[::2] | some[1::2], first[::2], last[1::2]))
    waiting = [(len(levels) - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while waiting:
        level, left, right = waiting.pop()
        if len(left) > PAIRS_AT_ONCE:
            half = len(left) // 2
            waiting += [(level, left[:half], right[:half]), (level, left[half:], right[half:])]
            continue
        ones, some, first, last = levels[level]
        # Bits that are 1 in all members of one node and 0 in all of the other.
        apart = np.bitwise_count((ones[left] & ~some[right]) | (ones[right] & ~some[left]))
        keep = (apart <= distance) & (last[left] >= first[right])
        left, right = left[keep], right[keep]
        if not level:
            real = (left < right) & (right < len(prints))
            yield left[real], right[real]
        elif len(left):
            children = [(2 * left + i, 2 * right + j) for i in (0, 1) for j in (0, 1)]
            left, right = (np.concatenate(x) for x in zip(*children))
            ordered = left <= right
            waiting.append((level - 1, left[ordered], right[ordered]))


def spanning_links(count: int, pairs: Iterator[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """The first member of each row's group, where the pairs link the rows."""
    root = np.arange(count)
    for left, right in pairs:
        while True:
            a, b = root[left], root[right]
            open_ = a != b
            if not open_.any():
                break
            left, right, a, b = left[open_], right[open_], a[open_], b[open_]
            np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
            while (root != root[root]).any():
                root = root[root]
    return root


def _links_in_nodes(distance: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nodes, prints = np.zeros(0, np.int64), np.zeros(0, np.uint64)

        def links(nodes: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
            order = np.lexsort((gray_rank(prints), nodes))
            nodes, prints = nodes[order], prints[order].view(np.int64)
            shared = np.flatnonzero(np.diff(nodes, prepend=nodes[0] - 1) == 0)
            several = np.union1d(shared, shared - 1)  # alone in its node: no link
            nodes, prints = nodes[several], prints[several]
            if not len(nodes):
                return pa.RecordBatch.from_arrays([pa.array([], pa.int64())] * 2, names=["a", "b"])
            root = spanning_links(len(nodes), close_pairs(nodes, prints.view(np.uint64), distance))
            linked = root != np.arange(len(root))
            return pa.RecordBatch.from_arrays([pa.array(prints[linked]), pa.array(prints[root[linked]])], names=["a", "b"])

        for batch in batches:
            if not batch.num_rows:
                continue
            nodes = np.concatenate([nodes, batch.column("node").to_numpy()])
            prints = np.concatenate([prints, batch.column("print").to_numpy().view(np.uint64)])
            if len(nodes) >= ROWS_AT_ONCE:
                whole = int(np.searchsorted(nodes, nodes[-1]))  # the last node may go on
                if whole:
                    yield links(nodes[:whole], prints[:whole])
                    nodes, prints = nodes[whole:], prints[whole:]
        if len(nodes):
            yield links(nodes, prints)
    return run


def fingerprint_groups(prints: DataFrame, distance: int = MAX_DISTANCE, blocks: int = BLOCKS) -> DataFrame:
    """Link distinct fingerprints (column `print`) within `distance` bits.

    Returns (print, root) for every fingerprint that has a link to another
    one; equal roots mean the same group.
    """
    edges = np.linspace(0, 64, blocks + 1).astype(int)
    masks = [sum(((1 << int(edges[b + 1])) - (1 << int(edges[b]))) for b in chosen)
             for chosen in combinations(range(blocks), blocks - distance)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    nodes = F.explode(F.array(*(F.xxhash64(F.lit(i), F.col("print").bitwiseAND(F.lit(m)))
                                for i, m in enumerate(signed))))
    placed = prints.select("print", nodes.alias("node")).repartition("node").sortWithinPartitions("node")
    links = placed.mapInArrow(_links_in_nodes(distance), "a bigint, b bigint")
    return component_roots(links).select(F.col("node").alias("print"), "root")


def near_duplicate_groups(documents: DataFrame, text: str = "text", doc_id: str = "doc_id",
                          shingle_words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or in steps.

    Returns one row per document row: its doc_id, simhash (bigint),
    component_id (the group's smallest doc_id) and component_text (the smallest
    hash of a text with that doc_id in the group; with component_id it names
    the one document that stands for the group). NULL, empty and blank
    texts have fingerprint 0 and are linked like any other. A NULL doc_id is
    the group's id only if the group has no other. An empty table gives an
    empty result.
    """
    rows = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.xxhash64(text).alias("text_hash"))
    marked = landed(add_fingerprints(rows, "text", "simhash", shingle_words).drop("text"), "simhash")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", "text_hash")).alias("first")
    prints = landed(marked.groupBy(F.col("simhash").alias("print")).agg(first), "prints")
    grouped = prints.join(fingerprint_groups(prints, distance), "print", "left").select(
        "print", "first", F.coalesce("root", "print").alias("root"))
    chosen = grouped.groupBy("root").agg(F.min("first").alias("first"))
    groups = grouped.select("print", "root").join(chosen, "root").select(
        F.col("print").alias("simhash"), F.col("first.doc_id").alias("component_id"),
        F.col("first.text_hash").alias("component_text"))
    return marked.join(groups, "simhash").select("doc_id", "simhash", "component_id", "component_text")


def drop_near_duplicates(documents: DataFrame, text: str = "text", doc_id: str = "doc_id",
                         shingle_words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """Keep one document of each group: the one with the smallest doc_id.

    Of several rows with that doc_id and the same text one stays. Columns are
    those of `documents`.
    """
    groups = near_duplicate_groups(documents, text, doc_id, shingle_words, distance)
    own = F.col("doc_id").eqNullSafe(F.col("component_id"))
    kept = landed(groups.groupBy("component_id", "component_text").agg(F.count_if(own).alias("n")), "kept")
    marked = documents.select(F.struct("*").alias("row"), F.col(doc_id).alias("id"), F.xxhash64(text).alias("hash"))
    same = marked["id"].eqNullSafe(kept["component_id"]) & (marked["hash"] == kept["component_text"])
    # Only rows with a repeated id have to be compared, so other texts move once at most.
    single = marked.join(kept.where("n = 1"), same, "left_semi")
    repeated = marked.join(kept.where("n > 1"), same, "left_semi").dropDuplicates(["id", "hash"])
    return single.unionByName(repeated).select("row.*")
