"""Merkle manifest of a dataset: one root digest for all rows, and what changes in it when a row does.

Rows become leaves, sorted within groups. Every two neighbours are hashed into
a parent until a group has one digest left; the groups' digests are joined the
same way. The tree is cut into aligned blocks of 12 levels, each built
in one task from at most 4,096 nodes, so no task sees a whole group;
the tops of the blocks are the nodes of the next, much smaller stage.

The tree is persistent: a changed leaf makes a new version, which copies only
the leaf's ancestors and shares all other nodes with the original. Within its
block a version ends in a new top; above it, the version goes on along the
block's own path, which all versions of the block share.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.operators.keys import assign_surrogate_key
from starloom.session import checkpoint_root, ship_library

#: Levels of a block.
HEIGHT = 12
#: What is known of a row's way up: the digests left and right of it and of its ancestors, and the top it ends in.
WAY = "left array<string>, right array<string>, top string"
TEXTS = pa.list_(pa.string())


def leaf_digest(*columns: str | Column) -> Column:
    """SHA-256 over the values of a row: each as its length in bytes, a colon and its text; a null as a dash."""
    def written(c: Column) -> Column:
        return F.coalesce(F.concat(F.octet_length(c), F.lit(":"), c), F.lit("-"))

    return F.sha2(F.concat(*[written((F.col(c) if isinstance(c, str) else c).cast("string")) for c in columns]), 256)


def _digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


class Block:
    """An aligned part of the tree. Its nodes never change; ``version`` makes new ones beside them."""

    def __init__(self, nodes: list[str], size: int, height: int = HEIGHT):
        """``size`` is the number of nodes of the whole group: the block ends where the group has one node left, or after ``height`` levels."""
        self.levels = [nodes]
        while size > 1 and len(self.levels) <= height:
            below = self.levels[-1]
            self.levels.append([_digest("".join(below[i : i + 2])) for i in range(0, len(below), 2)])
            size = (size + 1) // 2

    @property
    def top(self) -> str:
        return self.levels[-1][0]

    def path(self, at: int) -> tuple[list[str], list[str]]:
        """What stands left and right of the node and of each of its ancestors in the pair that makes the next one; empty if nothing does."""
        left, right = [], []
        for level in self.levels[:-1]:
            left.append(level[at - 1] if at % 2 else "")
            right.append("" if at % 2 or at + 1 == len(level) else level[at + 1])
            at //= 2
        return left, right


def version(node: str, left: list[str], right: list[str]) -> str:
    """The top of the version in which a node is ``node``: only its ancestors are made anew."""
    for a, b in zip(left, right):
        node = _digest(a + node + b)
    return node


def _in_blocks(nodes: DataFrame, height: int) -> DataFrame:
    """Adds the block of each node from its place ``at`` in the group."""
    return nodes.withColumn("block", F.shiftright("at", height))


def _load(nodes: pa.Table, height: int) -> tuple[Block, pa.Table]:
    nodes = nodes.sort_by("at")
    return Block(nodes["digest"].to_pylist(), nodes["size"][0].as_py(), height), nodes


def _above(size: int, height: int) -> int:
    """How many blocks hold ``size`` nodes."""
    return (size + (1 << height) - 1) >> height


def _tops(nodes: DataFrame, height: int) -> DataFrame:
    """The tops of all blocks, as nodes of the next stage."""
    def top(nodes: pa.Table) -> pa.Table:
        block, nodes = _load(nodes, height)
        above = _above(nodes["size"][0].as_py(), height)
        return pa.table({"grp": nodes["grp"][:1], "at": nodes["block"][:1], "size": [above], "digest": [block.top]})

    rows = nodes.select("grp", "block", "at", "size", "digest")
    return rows.groupBy("grp", "block").applyInArrow(top, "grp bigint, at bigint, size bigint, digest string")


def _onwards(nodes: pa.Table, above: pa.Table, height: int) -> tuple[pa.Table, list[list[str]], list[list[str]], str]:
    """The nodes of a block in order, with their ways through the block and on above it."""
    block, nodes = _load(nodes, height)
    left, right = above["left"][0].as_py(), above["right"][0].as_py()
    ways = [block.path(i) for i in range(len(nodes))]
    return nodes, [a + left for a, _ in ways], [b + right for _, b in ways], above["top"][0].as_py()


def _ways(nodes: DataFrame, largest: int, height: int) -> DataFrame:
    """(grp, at, left, right, top) of each node (grp, at, size, digest): its way up to the top of its group.

    ``largest`` is the size of the largest group. Each stage has about 4,000 times fewer nodes than the one below.
    """
    if largest <= 1:
        none = F.array().cast("array<string>")
        return nodes.select("grp", "at", none.alias("left"), none.alias("right"), F.col("digest").alias("top"))
    nodes = _in_blocks(nodes, height)
    above = _ways(_tops(nodes, height).checkpoint(), _above(largest, height), height).withColumnRenamed("at", "block")

    def join(nodes: pa.Table, above: pa.Table) -> pa.Table:
        nodes, left, right, top = _onwards(nodes, above, height)
        return pa.table({"grp": nodes["grp"], "at": nodes["at"], "left": pa.array(left, TEXTS), "right": pa.array(right, TEXTS), "top": [top] * len(nodes)})

    return nodes.groupBy("grp", "block").cogroup(above.groupBy("grp", "block")).applyInArrow(join, f"grp bigint, at bigint, {WAY}")


def manifest(docs: DataFrame, leaf: Column, current: Column | None = None, id_col: str = "doc_id", group_col: str = "lang",
             height: int = HEIGHT) -> DataFrame:
    """The Merkle tree over all rows, and whether each row as it is now still belongs to it.

    ``leaf`` is the digest of a row when the manifest is made, ``current`` its digest now (see ``leaf_digest``; the same
    if not given). Leaves are sorted by id within their group, equal ids by digest; groups are sorted by name, null first.

    Returns one row per row of ``docs``: (id_col, leaf, subroot, root, left, right, folded_root, verified). ``left`` and
    ``right`` are the proof: what stands beside the leaf and each ancestor, an empty text where nothing does.
    ``folded_root`` is the root of the version with the current leaf. Null ids sort first; an empty table gives no rows.
    """
    checkpoint_root(docs.sparkSession)
    ship_library(docs.sparkSession)
    changed = F.lit(None).cast("string") if current is None else F.nullif(current, leaf)
    rows = docs.select(F.col(id_col).alias("id"), F.col(group_col).alias("name"), leaf.alias("digest"), changed.alias("changed"))
    numbered = assign_surrogate_key(rows, "n", ["name", "id", "digest", "changed"])
    groups = numbered.groupBy("name").agg(F.min("n").alias("grp"), F.count(F.lit(1)).alias("size")).checkpoint()
    n_groups, largest = groups.agg(F.count(F.lit(1)), F.max("size")).first()
    g = groups.withColumnRenamed("name", "_name")
    leaves = _in_blocks(numbered.join(g, F.col("name").eqNullSafe(F.col("_name"))).withColumn("at", F.col("n") - F.col("grp")), height)

    above = _ways(_tops(leaves, height).checkpoint(), _above(largest or 0, height), height).checkpoint()
    subroots = assign_surrogate_key(above.where("at = 0").select("grp", F.col("top").alias("digest")), "n", ["grp"])
    subroots = subroots.select(F.lit(0).cast("bigint").alias("grp"), (F.col("n") - 1).alias("at"), F.lit(n_groups).alias("size"), "digest", F.col("grp").alias("part"))
    to_root = _ways(subroots.drop("part"), n_groups, height).select("at", F.col("left").alias("l"), F.col("right").alias("r"), F.col("top").alias("root"))
    to_root = subroots.select("at", F.col("part").alias("grp")).join(to_root, "at").drop("at")
    above = above.join(to_root, "grp").select(
        "grp", F.col("at").alias("block"), F.concat("left", "l").alias("left"), F.concat("right", "r").alias("right"), F.struct("top", "root").alias("top"))

    def verify(leaves: pa.Table, above: pa.Table) -> pa.Table:
        leaves, left, right, top = _onwards(leaves, above, height)
        now = [b or a for a, b in zip(leaves["digest"].to_pylist(), leaves["changed"].to_pylist())]
        folded, n = list(map(version, now, left, right)), len(leaves)
        return pa.table({"id": leaves["id"], "leaf": leaves["digest"], "subroot": [top["top"]] * n, "root": [top["root"]] * n,
                         "left": pa.array(left, TEXTS), "right": pa.array(right, TEXTS), "folded_root": folded, "verified": [x == top["root"] for x in folded]})

    out = leaves.groupBy("grp", "block").cogroup(above.groupBy("grp", "block")).applyInArrow(
        verify, f"id {docs.schema[id_col].dataType.simpleString()}, leaf string, subroot string, root string, "
        "left array<string>, right array<string>, folded_root string, verified boolean")
    return out.withColumnRenamed("id", id_col)
