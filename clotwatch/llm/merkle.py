"""Hash-tree manifest of a dataset: a root digest per group, one over all groups, and a proof for every row.

Rows are leaves. In each group, two neighbours at a time are hashed into one
node of the next level (a last single one by itself) until one is left.

Only every ``every``-th level is written. A stored node stands for an aligned
subtree of up to 2**every nodes of the stored level below.
Proofs are handed down from the top: each subtree recomputes the levels that
were not stored from its lowest nodes, gives every one of these its siblings,
and forgets the levels again. No task holds more than one subtree at a time.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clotwatch.llm.tables import numbered, written

_PROOF = "subroot string, root string, path array<string>"


def digest_of(values: Sequence[Column]) -> Column:
    """Digest of a row: SHA-256 over its values in order.

    A null enters as ``-``, any other value as its UTF-8 byte count, a colon and
    its text, so no two different rows run together to the same input.
    """
    texts = [v.cast("string") for v in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def manifest(leaves: DataFrame, group: str, order: str, digest: str, every: int = 8) -> DataFrame:
    """Prove every leaf: its group's root digest, the whole dataset's, and its path of siblings.

    Leaves of a group are taken in ascending ``order``, groups in ascending
    byte order of their text; nulls come first in both, and ties, such as
    repeated rows, go by digest. ``path`` has one entry per level from the leaf
    to the dataset's root: the sibling's digest after ``<`` or ``>``, the side
    on which it lies, or an empty text for a node without one.

    Returns the columns of ``leaves`` with subroot, root and path; columns of
    these names are replaced. An empty table gives an empty result.
    """
    row = [leaves[c] for c in leaves.columns if c.lower() not in ("subroot", "root", "path")]
    placed = numbered(leaves.select(
        # Marked, so that a null group and one with an empty name differ and sort in this order.
        F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("tree"),
        F.col(order).alias("by"), F.col(digest).alias("digest"), F.struct(*row).alias("row"),
    ), "tree", ["by", "digest"])
    levels = _stored_levels(placed, every)
    tops = levels[-1].select(F.lit("").alias("tree"), F.col("tree").alias("by"), "digest")
    groups = numbered(tops, "tree", ["by", "digest"])
    over = _stored_levels(groups, every)
    proofs = over[-1].select(
        "tree", "place", F.lit("").alias("subroot"), F.col("digest").alias("root"), F.array().cast("array<string>").alias("path")
    )
    for level in reversed(over[:-1]):
        proofs = _handed_down(level, proofs, every)
    proofs = groups.join(proofs.select("place", "root", "path"), "place").select(
        F.col("by").alias("tree"), F.lit(0).cast("long").alias("place"), F.col("digest").alias("subroot"), "root", "path"
    )
    for level in reversed(levels[:-1]):
        proofs = _handed_down(level, proofs, every)
    if len(levels) == 1:
        proofs = placed.join(proofs, ["tree", "place"])
    return proofs.select("row.*", "subroot", "root", "path")


def folded(leaf: Column, path: Column) -> Column:
    """The root digest to which a leaf's digest and its path lead."""

    def step(node: Column, sibling: Column) -> Column:
        other = F.substring(sibling, 2, 64)
        return F.sha2(F.when(sibling.startswith("<"), F.concat(other, node)).otherwise(F.concat(node, other)), 256)

    return F.aggregate(path, leaf, step)


def siblings(path: Column) -> Column:
    """The sibling digests of a path run together, from the leaf's level upwards."""
    return F.array_join(F.transform(path, lambda s: F.substring(s, 2, 64)), "")


def _stored_levels(leaves: DataFrame, every: int) -> list[DataFrame]:
    """The levels that are kept, from the leaves up to one node per tree."""
    levels = [leaves]
    while levels[-1].filter("place > 0").limit(1).count():
        blocks = levels[-1].select("tree", F.shiftright("place", every).alias("block"), "place", "digest")
        tops = blocks.groupBy("tree", "block").applyInArrow(
            lambda t: _top(t, every), "tree string, place long, digest string"
        )
        levels.append(written(tops, "level"))
    return levels


def _handed_down(level: DataFrame, proofs: DataFrame, every: int) -> DataFrame:
    """Proofs of a stored level's nodes from those of the stored level above it."""
    nodes = level.withColumn("block", F.shiftright("place", every))
    kept = [f for f in level.schema if f.name in ("tree", "place", "row")]
    schema = StructType(kept + StructType.fromDDL(_PROOF).fields)
    above = proofs.select("tree", F.col("place").alias("block"), "subroot", "root", "path")
    return nodes.groupBy("tree", "block").cogroup(above.groupBy("tree", "block")).applyInArrow(
        lambda below, parent: _proved(below, parent, [f.name for f in kept], every), schema
    )


def _levels(block: int, nodes: list[str], every: int) -> list[list[str]]:
    """A subtree's levels from its lowest nodes to its top.

    The only subtree of a tree ends where one node is left; others reach the next stored level.
    """
    levels = [nodes]
    while len(levels[-1]) > 1 or (block and len(levels) <= every):
        last = levels[-1]
        levels.append([sha256("".join(last[i : i + 2]).encode()).hexdigest() for i in range(0, len(last), 2)])
    return levels


def _top(subtree: pa.Table, every: int) -> pa.Table:
    subtree = subtree.sort_by("place")
    block = subtree["block"][0].as_py()
    top = _levels(block, subtree["digest"].to_pylist(), every)[-1]
    return pa.table({"tree": subtree["tree"][:1], "place": pa.array([block], pa.int64()), "digest": top})


def _proved(subtree: pa.Table, parent: pa.Table, kept: list[str], every: int) -> pa.Table:
    subtree = subtree.sort_by("place")
    levels = _levels(subtree["block"][0].as_py(), subtree["digest"].to_pylist(), every)
    paths = [parent["path"][0].as_py()]
    for nodes in reversed(levels[:-1]):
        sides = [(">" if i % 2 == 0 else "<") + nodes[i ^ 1] if i ^ 1 < len(nodes) else "" for i in range(len(nodes))]
        paths = [[side, *paths[i // 2]] for i, side in enumerate(sides)]
    same = {c: pa.repeat(parent[c][0], len(subtree)) for c in ("subroot", "root")}
    return pa.table({c: subtree[c] for c in kept} | same | {"path": pa.array(paths, pa.list_(pa.string()))})
