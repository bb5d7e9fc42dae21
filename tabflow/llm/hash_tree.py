"""Merkle manifest of a corpus: one root for all documents, and a proof for each.

Every document is hashed to a leaf.  The leaves of one source, in key order, form a tree in
which up to sixteen neighbours share a parent, and the roots of the sources form one more such
tree.  Whoever keeps the last root can check any document against it with the siblings on its
way up, without reading the rest of the corpus.

Trees are cut into blocks of a few levels, so a source with any number of documents is built
by many tasks: first the blocks over the leaves, then those over their roots, until one is left.
The nodes of a block are stored in van Emde Boas order: the upper half of the levels first, then
each subtree below it, each again stored this way.  A way up then touches few memory pages,
whatever their size, and the place of a node follows from its level and number alone.
"""

from __future__ import annotations

from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabflow.llm.storage import saved
from tabflow.operators.ranking import numbered

FAN_BITS = 4              # sixteen children to a node
BLOCK_HEIGHT = 3          # levels of parents in a block: 4096 leaves
DIGEST = 32

BLOCKS = "tree string, block long, size long, nodes binary, root string"
#: The way up from a node: its place among its siblings, and their digests in order.
PATH = "array<struct<place: int, siblings: string>>"


def hash_text(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def tree_size(levels: int) -> int:
    """Number of nodes in a full tree of so many levels."""
    return ((1 << FAN_BITS * levels) - 1) // ((1 << FAN_BITS) - 1)


def address(level: int, number: np.ndarray, levels: int) -> np.ndarray:
    """Place of the given nodes of one level (0 is the root) in a tree stored by halves."""
    if levels == 1:
        return np.zeros_like(number)
    upper = levels // 2
    if level < upper:
        return address(level, number, upper)
    bits = FAN_BITS * (level - upper)
    inside = address(level - upper, number & ((1 << bits) - 1), levels - upper)
    return tree_size(upper) + (number >> bits) * tree_size(levels - upper) + inside


def build_block(leaves: list[str], height: int) -> bytes:
    """All nodes over the leaves up to the given height, in van Emde Boas order."""
    nodes = np.zeros((tree_size(height + 1), DIGEST), np.uint8)
    row = leaves
    for level in range(height, -1, -1):
        places = address(level, np.arange(len(row)), height + 1)
        nodes[places] = np.frombuffer(bytes.fromhex("".join(row)), np.uint8).reshape(-1, DIGEST)
        row = [hash_text("".join(row[k:k + 16])) for k in range(0, len(row), 16)]
    return nodes.tobytes()


def block_rows(nodes: bytes, leaves: int, height: int) -> list[list[str]]:
    """The digests of a block, level by level from its leaves to its root."""
    table, rows = np.frombuffer(nodes, np.uint8).reshape(-1, DIGEST), []
    for level in range(height, -1, -1):
        text = table[address(level, np.arange(leaves), height + 1)].tobytes().hex()
        rows.append([text[k:k + 64] for k in range(0, len(text), 64)])
        leaves = -(-leaves // 16)
    return rows


def way_up(rows: list[list[str]], number: int) -> list[dict]:
    """Siblings of a leaf and of each node above it within a block."""
    path = []
    for row in rows[:-1]:
        place = number % 16
        run = row[number - place:number - place + 16]
        path.append({"place": place, "siblings": "".join(run[:place] + run[place + 1:])})
        number //= 16
    return path


def fold(leaf: str, path: list[dict]) -> str:
    """The root that a leaf leads to with the given siblings."""
    for step in path:
        cut, siblings = 64 * step["place"], step["siblings"]
        leaf = hash_text(siblings[:cut] + leaf + siblings[cut:])
    return leaf


def shape(size: int, block: int, height: int) -> tuple[int, int]:
    """Leaves in a block of a tree with so many leaves, and the height up to the block's root."""
    width = 1 << FAN_BITS * height
    if size > width:
        return min(width, size - block * width), height
    return size, next(h for h in range(height + 1) if size <= 1 << FAN_BITS * h)


def build_tiers(leaves: DataFrame, height: int) -> list[DataFrame]:
    """Blocks over the leaves, then over the roots of those blocks, up to each tree's root.

    ``leaves`` holds ``tree``, ``position``, ``size`` and ``digest``.
    """
    width = 1 << FAN_BITS * height

    def build(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("position")
        tree, size, block = (rows[c][0].as_py() for c in ("tree", "size", "block"))
        digests = rows["digest"].to_pylist()
        nodes = build_block(digests, shape(size, block, height)[1])
        return pa.table({"tree": [tree], "block": [block], "size": [size], "nodes": [nodes],
                         "root": [nodes[:DIGEST].hex()]})

    tiers = []
    while True:
        tiers.append(saved(leaves.select(
            "tree", "position", "size", "digest", F.expr(f"position div {width}").alias("block"))
            .groupBy("tree", "block").applyInArrow(build, BLOCKS), "hash-blocks"))
        above = tiers[-1].where(F.col("size") > width)
        if above.isEmpty():
            return tiers
        leaves = above.select("tree", F.col("block").alias("position"), F.col("root").alias("digest"),
                              F.expr(f"(size + {width - 1}) div {width}").alias("size"))


def roots(tiers: list[DataFrame], height: int) -> DataFrame:
    """``tree`` and ``root`` of every tree."""
    done = [t.where(F.col("size") <= 1 << FAN_BITS * height).select("tree", "root") for t in tiers]
    out = done[0]
    for more in done[1:]:
        out = out.unionByName(more)
    return out


def paths_to_blocks(tiers: list[DataFrame], tops: DataFrame, height: int) -> DataFrame:
    """The lowest blocks with the way from each one's root to the last root.

    ``tops`` holds for every ``tree`` the ``path`` above its root, and further columns that
    are handed down.
    """
    width = 1 << FAN_BITS * height
    handed = [c for c in tops.columns if c not in ("tree", "path")]
    above = None
    for tier, blocks in reversed(list(enumerate(tiers))):
        found = blocks.where(F.col("size") <= width).join(tops, "tree")
        if above is not None:
            found = found.unionByName(blocks.where(F.col("size") > width).join(
                above, ["tree", "block"]))
        if tier:
            above = found.select("tree", F.explode(slot_paths(height)(
                "nodes", "size", "block")).alias("slot"), "path", *handed).select(
                "tree", F.col("slot.position").alias("block"),
                F.concat("slot.path", "path").alias("path"), *handed)
    return found


def slot_paths(height: int):
    """Function of a block's nodes, tree size and number: each leaf's position and way up."""
    path = pa.list_(pa.struct([("place", pa.int32()), ("siblings", pa.string())]))
    slot = pa.list_(pa.struct([("position", pa.int64()), ("path", path)]))

    @F.arrow_udf(f"array<struct<position: long, path: {PATH}>>")
    def slots(nodes: pa.Array, size: pa.Array, block: pa.Array) -> pa.Array:
        out = []
        for data, leaves, number in zip(nodes.to_pylist(), size.to_pylist(), block.to_pylist()):
            count, levels = shape(leaves, number, height)
            rows = block_rows(data, count, levels)
            out.append([{"position": (number << FAN_BITS * height) + k, "path": way_up(rows, k)}
                        for k in range(count)])
        return pa.array(out, slot)

    return slots


@dataclass
class Manifest:
    """The stored blocks of all trees, and the digests of the documents as they were hashed."""

    leaves: DataFrame            # tree, position, size, key, digest, and columns kept beside them
    sources: list[DataFrame]     # blocks of the trees of the sources, from the leaves up
    subroots: DataFrame          # the roots of those trees, in order: position, key, digest
    top: list[DataFrame]         # blocks of the tree over their roots
    height: int


def field(value: Column) -> Column:
    """A value as hashed: its length in bytes, a colon and its text; a dash if it is null."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def leaf_digest(*values: Column) -> Column:
    return F.sha2(F.concat(*[field(v) for v in values]), 256)


def build_manifest(leaves: DataFrame, height: int = BLOCK_HEIGHT) -> Manifest:
    """Hash all leaves up to one root.

    ``leaves`` holds ``source``, ``key``, ``digest`` and any columns to keep.  Sources follow each
    other by their bytes, a null source first; leaves by key, a null key first.  Rows with the same
    key are ordered by digest and each is a leaf.  Without any rows there is no root.
    """
    tree = F.coalesce(F.concat(F.lit("="), "source"), F.lit("-"))
    leaves = saved(numbered(saved(leaves.withColumn("tree", tree).drop("source"), "leaves"),
                            "tree", ["key", "digest"]), "numbered-leaves")
    sources = build_tiers(leaves, height)
    subroots = saved(numbered(roots(sources, height).select(
        F.lit("").alias("tree"), F.col("tree").alias("key"), F.col("root").alias("digest")),
        "tree", ["key"]), "subroots")
    return Manifest(leaves, sources, subroots, build_tiers(subroots, height), height)


def prove(manifest: Manifest, claim: Column) -> DataFrame:
    """Check a claimed digest of every leaf, given by its columns, against the root.

    Returns ``key``, ``leaf``, ``subroot``, ``root``, ``proof_sha256`` (the digest of all siblings on
    the way up), ``folded_root`` (where the claimed digest leads with them) and ``verified``.
    """
    height, width = manifest.height, 1 << FAN_BITS * manifest.height
    last = roots(manifest.top, height).withColumn("path", F.array().cast(PATH))
    lowest = paths_to_blocks(manifest.top, last.withColumnRenamed("root", "last"), height)
    tops = lowest.select(F.explode(slot_paths(height)("nodes", "size", "block")).alias("slot"),
                         "path", "last").select(
        F.col("slot.position").alias("position"), F.concat("slot.path", "path").alias("path"), "last")
    subroots = manifest.subroots.select("position", F.col("key").alias("tree"),
                                        F.col("digest").alias("subroot"))
    tops = saved(subroots.join(tops, "position").drop("position"), "subroot-paths")
    blocks = paths_to_blocks(manifest.sources, tops, height)
    key_type = manifest.leaves.schema["key"].dataType.simpleString()

    def check(leaves: pa.Table, found: pa.Table) -> pa.Table:
        block = found.to_pylist()[0]
        count, levels = shape(block["size"], block["block"], height)
        rows = block_rows(block["nodes"], count, levels)
        proofs, folded = [], []
        for position, claimed in zip(leaves["position"].to_pylist(), leaves["claim"].to_pylist()):
            path = way_up(rows, position % width) + block["path"]
            proofs.append(hash_text("".join(step["siblings"] for step in path)))
            folded.append(fold(claimed, path))
        n = len(proofs)
        return pa.table({"key": leaves["key"], "leaf": leaves["digest"],
                         "subroot": [block["subroot"]] * n, "root": [block["last"]] * n,
                         "proof_sha256": proofs, "folded_root": folded,
                         "verified": [root == block["last"] for root in folded]})

    leaves = manifest.leaves.select("tree", "position", "key", "digest", claim.alias("claim"),
                                    F.expr(f"position div {width}").alias("block"))
    return leaves.groupBy("tree", "block").cogroup(blocks.groupBy("tree", "block")).applyInArrow(
        check, f"key {key_type}, leaf string, subroot string, root string, proof_sha256 string, "
               "folded_root string, verified boolean")
