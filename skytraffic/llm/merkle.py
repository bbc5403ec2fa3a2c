"""A Merkle manifest: proof for every row that it belongs to a dataset.

Rows are leaves of a tree per group, and the groups' roots are leaves of one
more tree, whose root stands for the whole dataset. A row's witness lists the
digests beside its path to that root, so the row can be checked alone.

Leaves are appended in order. A node that joins an unfinished run of siblings
gives its leaves a part of their witness once the run is complete, and the run
then joins the level above as a node itself. Tasks append blocks of leaves that
end where a subtree ends; the roots of these blocks are appended in the same
way, until each tree has one block. No tree has to fit in one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skytraffic.session import landed

# Nodes that have one parent, and levels of the tree that a task builds at once.
FANOUT = 8
LEVELS = 3
BLOCK = FANOUT ** LEVELS
WITNESS = "array<struct<left: string, right: string>>"
_SIBLINGS = pa.struct([("left", pa.string()), ("right", pa.string())])


def leaf_digest(*columns: Column | str) -> Column:
    """SHA-256 of the columns' values, each with its length in bytes before it;
    NULL is a dash. Different rows give different input."""
    parts = []
    for column in columns:
        value = (F.col(column) if isinstance(column, str) else column).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


class Append:
    """Appends nodes in order and collects the witness of each.

    `levels` is the height of the finished subtree; without it the tree is as
    high as its nodes need.
    """

    def __init__(self, levels: int | None = None):
        self.levels, self.size = levels, 0
        self.open: list[list[tuple[str, range]]] = [[]]
        self.witnesses: list[list[tuple[str, str]]] = []

    def add(self, digest: str) -> None:
        self.witnesses.append([])
        self._join(0, digest, range(self.size, self.size + 1))
        self.size += 1

    def _join(self, level: int, digest: str, leaves: range) -> None:
        if level == len(self.open):
            self.open.append([])
        self.open[level].append((digest, leaves))
        if len(self.open[level]) == FANOUT:
            self._complete(level)

    def _complete(self, level: int) -> None:
        """Give the siblings of a run to the leaves below it, and move it up."""
        run, self.open[level] = self.open[level], []
        digests = [digest for digest, _ in run]
        for place, (_, leaves) in enumerate(run):
            part = "".join(digests[:place]), "".join(digests[place + 1:])
            for leaf in leaves:
                self.witnesses[leaf].append(part)
        self._join(level + 1, sha256("".join(digests).encode()).hexdigest(), range(run[0][1].start, run[-1][1].stop))

    def close(self) -> str:
        """Complete what is open, from the leaves up, and return the root."""
        level = 0
        while True:
            is_top = len(self.open) == level + 1 and len(self.open[level]) == 1
            if level == self.levels or self.levels is None and is_top:
                return self.open[level][0][0]
            if self.open[level]:
                self._complete(level)
            level += 1


def _append(block: pa.Table) -> tuple[pa.Table, str, list[list[tuple[str, str]]]]:
    """The block in order, its root and its witnesses."""
    block = block.sort_by("position")
    whole_tree = not block.num_rows or block["size"][0].as_py() <= BLOCK
    tree = Append(None if whole_tree else LEVELS)
    for digest in block["digest"].to_pylist():
        tree.add(digest)
    return block, tree.close(), tree.witnesses


def _block_root(block: pa.Table) -> pa.Table:
    block, root, _ = _append(block)
    return pa.table({"tree": block["tree"].slice(0, 1), "position": [block["position"][0].as_py() // BLOCK],
                     "size": [-(-block["size"][0].as_py() // BLOCK)], "digest": [root]})


def _extend(block: pa.Table, above: pa.Table) -> pa.Table:
    """Each node of the block with its witness, which the block's own goes on."""
    block, _, witnesses = _append(block)
    rest = [(step["left"], step["right"]) for step in above["witness"][0].as_py()]
    steps = [step for own in witnesses for step in own + rest]
    ends = np.cumsum([0, *(len(own) + len(rest) for own in witnesses)], dtype=np.int32)
    pairs = pa.StructArray.from_arrays([pa.array([s[i] for s in steps], pa.string()) for i in (0, 1)], fields=list(_SIBLINGS))
    count = block.num_rows
    return pa.table({
        "row": block["row"], "subroot": pa.repeat(above["subroot"][0], count), "root": pa.repeat(above["root"][0], count),
        "witness": pa.ListArray.from_arrays(pa.array(ends), pairs)})


def _placed(nodes: DataFrame) -> DataFrame:
    """Add each node's position in its tree, by `key`, and the tree's size.

    Nodes are sorted over all tasks; a node's position is its place in its task
    and the number of nodes of its tree in earlier tasks.
    """
    ordered = nodes.repartitionByRange("tree", "key").sortWithinPartitions("tree", "key")
    ordered = landed(ordered.withColumn("place", F.monotonically_increasing_id()), "manifest_order")
    part = F.shiftright("place", 33).alias("part")
    counts = ordered.groupBy("tree", part).agg(F.count("*").alias("n"), F.min("place").alias("first"))
    tree = Window.partitionBy("tree")
    before = F.coalesce(F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    shifts = counts.select(F.col("tree").alias("of"), "part", (before - F.col("first")).alias("shift"),
                           F.sum("n").over(tree).alias("size"))
    same = ordered["tree"].eqNullSafe(F.col("of")) & (F.shiftright("place", 33) == F.col("part"))
    return ordered.join(shifts, same).select(
        "row", "tree", (F.col("place") + F.col("shift")).alias("position"), "size", "digest")


def _climb(nodes: DataFrame, last: bool = False) -> DataFrame:
    """Every node's row with its tree's root, the root above all trees and its
    witness. `last` says that the nodes make up the tree above all others."""
    nodes = nodes.withColumn("block", F.floor(F.col("position") / BLOCK))
    tree, row = nodes.schema["tree"], nodes.schema["row"]
    sizes = StructType.fromDDL("position bigint, size bigint, digest string")
    blocks = landed(nodes.drop("row").groupBy("tree", "block").applyInArrow(
        _block_root, StructType([tree, *sizes])), "manifest_blocks")
    own = F.struct("tree", "position", "digest").alias("row")
    if not blocks.where("size > 1").isEmpty():
        above = _climb(blocks.withColumn("row", own), last)
    elif not last:
        roots = blocks.select(own, F.col("tree").alias("key"), F.lit(None).cast(tree.dataType).alias("tree"), "digest")
        above = _climb(_placed(roots), last=True).withColumn("subroot", F.col("row.digest"))
    else:
        above = blocks.select(own, F.col("digest").alias("subroot"), F.col("digest").alias("root"),
                              F.array().cast(WITNESS).alias("witness"))
    above = above.select("row.tree", F.col("row.position").alias("block"), "subroot", "root", "witness")
    found = StructType.fromDDL(f"subroot string, root string, witness {WITNESS}")
    return nodes.groupBy("tree", "block").cogroup(above.groupBy("tree", "block")).applyInArrow(
        _extend, StructType([row, *found]))


def add_witnesses(rows: DataFrame, digest: str, tree: str, order: Sequence[str]) -> DataFrame:
    """Put the rows' digests into one Merkle tree per value of `tree`, in the
    order of `order` and then of the digest, and the trees' roots, in the order of
    `tree`, into one more. NULL comes first in both and is a tree of its own.

    Adds `subroot`, `root` and `witness`: from the leaf up, the digests left and
    right of the path. Columns of those names are replaced; every row stays, equal
    ones too. An empty table gives an empty result.
    """
    kept = rows.drop("subroot", "root", "witness")
    nodes = kept.select(F.struct("*").alias("row"), F.col(tree).alias("tree"),
                        F.struct(*order, digest).alias("key"), F.col(digest).alias("digest"))
    return _climb(_placed(nodes)).select("row.*", "subroot", "root", "witness")


def root_of(digest: Column | str, witness: Column | str = "witness") -> Column:
    """The root that a leaf's digest and witness lead to. It equals the
    manifest's root only if the row is the one that the manifest was made of."""
    leaf = F.col(digest) if isinstance(digest, str) else digest
    return F.aggregate(witness, leaf, lambda below, step: F.sha2(F.concat(step["left"], below, step["right"]), 256))


def proof_digest(witness: Column | str = "witness") -> Column:
    """SHA-256 of all digests of a witness, in order."""
    return F.sha2(F.array_join(F.transform(witness, lambda step: F.concat(step["left"], step["right"])), ""), 256)
