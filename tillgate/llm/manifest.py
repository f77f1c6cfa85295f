"""Merkle manifest of a table: one digest for all rows, and a proof for each of them.

The rows of a group are the leaves of a binary tree, and the tops of these trees are
the leaves of one more.  Proofs come from pointer jumping: at first every node knows
its sibling and its parent.  Joining the nodes with themselves then doubles the
distance of the ancestor that each one knows, and appends the siblings on the way.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillgate.llm.tables import stored

#: Levels of a tree that one task builds at a time, from at most 2**LEVELS nodes.
LEVELS = 10
#: Ancestors up to this size together are sent to all tasks; more of them are shuffled.
BROADCAST_BYTES = 8 << 20

_NODE = "tree long, level int, place long, size long, step binary, digest string"
_LEFT, _RIGHT, _ALONE = b"<", b">", b"="


def row_digest(values: Sequence[Column]) -> Column:
    """SHA-256 of a row's values, each as its byte count, a colon and its text, or ``-`` if null."""
    texts = [v.cast("string") for v in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def _digest(text: bytes) -> bytes:
    return hashlib.sha256(text).hexdigest().encode()


def fold(digest: str, path: bytes) -> str:
    """The top digest that a leaf's ``digest`` leads to along ``path``.

    Each step is ``<`` or ``>``, for a sibling to the left or right, and its 32 bytes, or
    ``=`` where a node has no sibling.
    """
    found, at = digest.encode(), 0
    while at < len(path):
        side = path[at : at + 1]
        if side == _ALONE:
            found, at = _digest(found), at + 1
            continue
        other = path[at + 1 : at + 33].hex().encode()
        found, at = _digest(other + found if side == _LEFT else found + other), at + 33
    return found.decode()


def siblings_digest(path: bytes) -> str:
    """SHA-256 of the siblings of ``path`` in a row, as hexadecimal text."""
    found, at = [], 0
    while at < len(path):
        alone = path[at : at + 1] == _ALONE
        found.append("" if alone else path[at + 1 : at + 33].hex())
        at += 1 if alone else 33
    return hashlib.sha256("".join(found).encode()).hexdigest()


def numbered(rows: DataFrame, group: str, order: Sequence[str]) -> DataFrame:
    """``rows`` with their ``place`` in the group from 0, its ``size``, and its number ``tree`` from 1.

    Groups and rows ascend, null first.  Rows are sorted in ranges, and only the ranges
    are counted up, so that a large group is spread over tasks.
    """
    keys = [F.col(c).asc_nulls_first() for c in (group, *order)]
    ranged = rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
    ranged = stored(ranged.withColumn("_at", F.monotonically_increasing_id()), "manifest-rows")
    part = F.shiftright("_at", 33)
    # One row for each task and group in it.
    parts = ranged.groupBy(F.col(group).alias("_group"), part.alias("_part")).agg(F.min("_at").alias("_first"), F.count("*").alias("_n"))
    trees = Window.orderBy(F.col("_group").asc_nulls_first())
    of_tree = Window.partitionBy("tree")
    parts = parts.withColumn("tree", F.dense_rank().over(trees).cast("long")).select(
        "*", F.sum("_n").over(of_tree).alias("size"), (F.sum("_n").over(of_tree.orderBy("_part")) - F.col("_n")).alias("_before")
    )
    joined = ranged.join(parts, ranged[group].eqNullSafe(parts["_group"]) & (part == F.col("_part")))
    return joined.select(*rows.columns, "tree", (F.col("_at") - F.col("_first") + F.col("_before")).alias("place"), "size")


def _build(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
    """Up to ``LEVELS`` levels above the nodes of a block: each node's step, and the block's top."""
    tree, block = (k.as_py() for k in key)
    table = table.sort_by("place")
    level, size = table["level"][0].as_py(), table["size"][0].as_py()
    nodes, first = [d.encode() for d in table["digest"].to_pylist()], table["place"][0].as_py()
    rows = []
    for _ in range(LEVELS):
        if size == 1:
            break
        above = []
        for i in range(0, len(nodes), 2):
            pair = nodes[i : i + 2]
            steps = [_RIGHT + bytes.fromhex(pair[1].decode()), _LEFT + bytes.fromhex(pair[0].decode())] if len(pair) > 1 else [_ALONE]
            rows += [(tree, level, first + i + j, None, step, None) for j, step in enumerate(steps)]
            above.append(_digest(b"".join(pair)))
        nodes, first, level, size = above, first // 2, level + 1, -(-size // 2)
    rows.append((tree, level, first, size, None, nodes[0].decode()))
    types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.string())
    names = ("tree", "level", "place", "size", "step", "digest")
    return pa.table([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)


def build_trees(leaves: DataFrame, largest: int) -> tuple[DataFrame, DataFrame]:
    """(nodes, tops) of the trees over ``leaves``, of which none has more than ``largest``.

    ``leaves`` has ``tree``, ``place``, ``size`` (leaves in the tree) and ``digest``.  Nodes
    have the ``step`` to their parent; a top has its ``level`` and ``digest``.
    """
    level = leaves.select("tree", F.lit(0).alias("level"), "place", "size", F.lit(None).cast("binary").alias("step"), "digest")
    tops, nodes = level.where("size = 1"), level.limit(0)
    while largest > 1:
        blocks = level.where("size > 1").groupBy("tree", F.shiftright("place", LEVELS).alias("block"))
        level = stored(blocks.applyInArrow(_build, _NODE), "manifest-nodes")
        nodes = nodes.unionByName(level.where("step is not null"))
        level = level.where("step is null")
        tops = tops.unionByName(level.where("size = 1"))
        largest = -(-largest // (1 << LEVELS))
    return nodes, tops


def paths_to_root(nodes: DataFrame, edges: int) -> DataFrame:
    """(tree, place, path) of every leaf of ``nodes`` that has a parent, at most ``edges`` below the root.

    ``nodes`` has ``path``, the step to the node ``up``, for all nodes but the root.
    Round by round, only nodes on the way of some leaf stay: those a multiple of the
    distance above the leaves, and the few of tree 0, which joins the others.
    """
    sizes = {(r["top"], r["level"]): r["count"] for r in nodes.groupBy((F.col("tree") == 0).alias("top"), "level").count().collect()}
    reach = 1
    while reach < edges:
        at = F.col("level") % (2 * reach)
        above = nodes.where((at == reach) | (F.col("tree") == 0))
        above = above.select(F.struct("tree", "level", "place").alias("up"), F.col("path").alias("_rest"), F.col("up").alias("_next"))
        n = sum(c for (top, level), c in sizes.items() if top or level % (2 * reach) == reach)
        if n * (33 * reach + 100) <= BROADCAST_BYTES:
            above = F.broadcast(above)
        jumped = nodes.where((at == 0) | (F.col("tree") == 0)).join(above, "up", "left")
        path = F.concat("path", F.coalesce("_rest", F.lit(b"")))
        # A node without a parent in the table is the root.
        nodes = stored(jumped.select("tree", "level", "place", path.alias("path"), F.col("_next").alias("up")), "manifest-paths")
        reach *= 2
    return nodes.where("tree > 0 and level = 0").select("tree", "place", "path")


def prove(rows: DataFrame, group: str, order: Sequence[str]) -> DataFrame:
    """``rows`` with ``subroot``, ``root`` and the ``path`` that proves their ``leaf`` digest.

    The leaves of each ``group`` ascend by ``order``, ties by digest, and two neighbours at a
    time are hashed together until one node is left, the group's subroot.  Subroots in
    the order of their groups lead to the root likewise.  Null groups and values come
    first.  Repeated rows are leaves each, and an empty table has no root.
    """
    leaves = numbered(rows, group, [*order, "leaf"])
    largest, groups = leaves.agg(F.max("size"), F.max("tree")).first()
    if not groups:
        return rows.select("*", *[F.lit(None).cast(t).alias(c) for c, t in (("subroot", "string"), ("root", "string"), ("path", "binary"))])
    nodes, tops = build_trees(leaves.select("tree", "place", "size", F.col("leaf").alias("digest")), largest)
    tops = stored(tops.select("tree", "level", "digest"), "manifest-tops")
    joined, root = build_trees(
        tops.select(F.lit(0).cast("long").alias("tree"), (F.col("tree") - 1).alias("place"), F.lit(groups).alias("size"), "digest"), groups
    )
    parent = F.struct("tree", (F.col("level") + 1).alias("level"), F.shiftright("place", 1).alias("place"))
    steps = nodes.unionByName(joined).select("tree", "level", "place", F.col("step").alias("path"), parent.alias("up"))
    # The top of a group's tree is a leaf of the last one.
    leaf = F.struct(F.lit(0).cast("long").alias("tree"), F.lit(0).alias("level"), (F.col("tree") - 1).alias("place"))
    bridges = tops.select("tree", "level", F.lit(0).cast("long").alias("place"), F.lit(b"").alias("path"), leaf.alias("up"))
    edges = (largest - 1).bit_length() + 1 + (groups - 1).bit_length()
    paths = paths_to_root(stored(steps.unionByName(bridges), "manifest-steps"), edges)
    return (
        leaves.join(paths, ["tree", "place"])
        .join(tops.select("tree", F.col("digest").alias("subroot")), "tree")
        .select(*rows.columns, "subroot", F.lit(root.first()["digest"]).alias("root"), "path")
    )


def check_proofs(proven: DataFrame, claimed: str) -> DataFrame:
    """``proven`` with the digest of its siblings, and the root that the ``claimed`` leaf leads to.

    Adds ``proof_sha256``, ``folded_root`` and whether that is the root, ``verified``.
    """
    kept = [c for c in proven.columns if c != "path"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths, leaves = (batch.column(batch.schema.get_field_index(c)).to_pylist() for c in ("path", claimed))
            added = [[siblings_digest(p) for p in paths], [fold(d, p) for d, p in zip(leaves, paths)]]
            old = [batch.column(batch.schema.get_field_index(c)) for c in kept]
            yield pa.RecordBatch.from_arrays([*old, *(pa.array(a, pa.string()) for a in added)], names=[*kept, "proof_sha256", "folded_root"])

    schema = proven.select(*kept, F.lit("").alias("proof_sha256"), F.lit("").alias("folded_root")).schema
    return proven.mapInArrow(run, schema).withColumn("verified", F.col("folded_root") == F.col("root"))
