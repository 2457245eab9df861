"""A hash tree over a dataset: one root digest, and a short proof for every document.

Each document is a leaf. The leaves of a group (a language) follow each other
by document id, and every two neighbours are hashed into their parent until
one node is left, the group's subroot. The subroots, in the order of their
groups, are hashed into the root in the same way.

The tree is kept in blocks of neighbouring nodes. A block is hashed by one
task, and the blocks' top nodes are the nodes of the next level of blocks, so
no task ever holds more than one block. The tree never changes: a document
received with other content starts a new version, which holds copies of the
nodes above that leaf and shares everything else. The copies are made within
the leaf's block and carried on through the blocks above, whose siblings
every block is given on the way down.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bizlens.llm.runs import key_runs
from bizlens.llm.stages import stage
from bizlens.operators.ordering import numbered

#: A block holds two to this power nodes of one level.
BLOCK_LEVELS = 10
#: One entry of a proof.
SIBLING = r"\.|[<>][0-9a-f]+"
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(parts: Sequence[str]) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf_digest(values: Sequence[Column]) -> Column:
    """Digest of a row: each value as its UTF-8 length, a colon and its text, or ``-`` if it is null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


class Block:
    """Neighbouring nodes and the levels above them, up to their common top."""

    def __init__(self, nodes: list[str], levels: int):
        self.levels = [nodes]
        for _ in range(levels):
            below = self.levels[-1]
            self.levels.append([digest(below[k : k + 2]) for k in range(0, len(below), 2)])

    @property
    def top(self) -> str:
        return self.levels[-1][0]

    def siblings(self, k: int) -> list[str]:
        """Per level, the node hashed together with the one above node ``k``.

        It is marked ``<`` if it comes first and ``>`` if it comes second; a
        node that is hashed alone has ``.``.
        """
        out = []
        for level in self.levels[:-1]:
            other = k ^ 1
            out.append("." if other >= len(level) else ("<" if other < k else ">") + level[other])
            k >>= 1
        return out


def copied_nodes(leaf: str, siblings: Sequence[str]) -> list[str]:
    """The nodes that a version with another leaf holds itself, from that leaf to the root."""
    nodes = [leaf]
    for other in siblings:
        own = nodes[-1]
        nodes.append(digest([own] if other == "." else [other[1:], own] if other[0] == "<" else [own, other[1:]]))
    return nodes


def root_from_proof(leaf: str, proof: str) -> str:
    """The root that a leaf and its proof lead to; equal to the known root if neither was changed."""
    return copied_nodes(leaf, re.findall(SIBLING, proof))[-1]


def _levels(size: int, most: int) -> int:
    return min(most, (size - 1).bit_length())


def _tops(most: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in key_runs(batches, ["tree", "block"]):
            tree, block, size = (rows.column(c)[0].as_py() for c in ("tree", "block", "size"))
            top = Block(rows.column("node").to_pylist(), _levels(size, most)).top
            yield pa.RecordBatch.from_pylist([{"tree": tree, "pos": block, "size": -(-size >> most), "node": top}])

    return run


def _blocks_above(nodes: DataFrame, most: int) -> DataFrame:
    """The top node of every block, as the nodes of the next level."""
    dealt = nodes.select("tree", F.shiftright("pos", most).alias("block"), "pos", "size", "node")
    tops = dealt.repartition("tree", "block").sortWithinPartitions("tree", "block", "pos")
    return stage(tops.mapInArrow(_tops(most), "tree long, pos long, size long, node string"), "tree-nodes")


def _with_paths(most: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in key_runs(batches, ["tree", "block"]):
            above = re.findall(SIBLING, rows.column("path")[0].as_py())
            own = rows.slice(1)
            nodes = own.column("node").to_pylist()
            block = Block(nodes, _levels(own.column("size")[0].as_py(), most))
            paths = [block.siblings(k) + above for k in range(len(nodes))]
            offered = own.column("offered").to_pylist()
            folded = [None if leaf is None else copied_nodes(leaf, path)[-1] for leaf, path in zip(offered, paths)]
            out = own.select(["tree", "pos", "node", "row"]).append_column("path", pa.array(["".join(p) for p in paths]))
            yield from out.append_column("folded", pa.array(folded, pa.string())).combine_chunks().to_batches()

    return run


def _paths(nodes: DataFrame, above: DataFrame, most: int) -> DataFrame:
    """Each node with the siblings on its way to the root, given those of the nodes one level of blocks above.

    The path of a block travels once, as the first row of the block.
    """
    row = nodes.schema["row"].dataType if "row" in nodes.columns else "long"
    own = lambda name, kind: F.col(name) if name in nodes.columns else F.lit(None).cast(kind)
    below = nodes.select("tree", F.shiftright("pos", most).alias("block"), "pos", "size", "node", F.lit(None).cast("string").alias("path"), own("offered", "string").alias("offered"), own("row", row).alias("row"))
    heads = above.select("tree", F.col("pos").alias("block"), F.lit(-1).cast("long").alias("pos"), F.lit(0).cast("long").alias("size"), F.lit(None).cast("string").alias("node"), "path", F.lit(None).cast("string").alias("offered"), F.lit(None).cast(row).alias("row"))
    dealt = below.unionByName(heads).repartition("tree", "block").sortWithinPartitions("tree", "block", "pos")
    kind = row if isinstance(row, str) else row.simpleString()
    return dealt.mapInArrow(_with_paths(most), f"tree long, pos long, node string, row {kind}, path string, folded string")


def _grow(nodes: DataFrame, size: int, most: int) -> list[DataFrame]:
    """All levels of blocks over ``nodes``, whose largest tree has ``size`` of them; the last one holds the tops."""
    levels = [nodes]
    while size > 1:
        levels.append(_blocks_above(levels[-1], most))
        size = -(-size >> most)
    return levels


def dataset_manifest(docs: DataFrame, id_column: str = "doc_id", group_column: str = "lang", fields: Sequence[str] = FIELDS, received: Mapping[str, str] | None = None, block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """Per document: its leaf digest, the roots, its proof, and whether what was received agrees.

    ``fields`` are the columns that a leaf covers. ``received`` maps fields
    to columns that hold their values as received elsewhere; without it the
    documents are checked against themselves. ``folded_root`` is the root of
    the version with the received leaf, and ``verified`` says whether it is
    the dataset's root. Columns: the id, ``leaf``, ``subroot``, ``root``,
    ``proof`` (see :func:`root_from_proof`), ``folded_root``, ``verified``.

    Null values have a digest of their own, null ids and groups come first,
    repeated rows are leaves of their own, and other columns are ignored. An
    empty table gives no rows.
    """
    received = received or {}
    changed = leaf_digest([F.col(received.get(c, c)) for c in fields])
    same = F.lit(True)
    for field, column in received.items():
        same = same & F.col(field).eqNullSafe(F.col(column))
    leaf = leaf_digest([F.col(c) for c in fields])
    leaves = docs.select(F.col(id_column).alias("row"), F.col(group_column).alias("group"), leaf.alias("node"), F.when(~same, changed).alias("other"))
    leaves = numbered(stage(leaves, "leaves"), "group", ["row", "node"])
    groups = leaves.groupBy("group").agg(F.first("size").alias("_size")).withColumn("all", F.lit(0))
    groups = stage(numbered(groups, "all", ["group"]).select(F.col("group").alias("_group"), F.col("pos").alias("tree"), F.col("size").alias("trees"), "_size"), "groups")
    largest, trees = groups.agg(F.max("_size"), F.max("trees")).first()
    nodes = leaves.join(groups, leaves["group"].eqNullSafe(groups["_group"])).select("tree", "pos", "size", "node", F.coalesce("other", "node").alias("offered"), "row")
    levels = _grow(nodes, largest or 0, block_levels)

    subroots = levels[-1].select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("pos"), F.lit(trees or 0).cast("long").alias("size"), "node")
    upper = _grow(subroots, trees or 0, block_levels)
    paths = upper[-1].select("tree", "pos", F.lit("").alias("path"))
    for level in reversed(upper[:-1]):
        paths = _paths(level, paths, block_levels)
    paths = paths.select(F.col("pos").alias("tree"), F.lit(0).cast("long").alias("pos"), "path")
    for level in reversed(levels[1:-1]):
        paths = _paths(level, paths, block_levels)
    found = _paths(levels[0], paths, block_levels)

    ends = levels[-1].select(F.col("tree").alias("_tree"), F.col("node").alias("subroot"))
    root = upper[-1].select(F.col("node").alias("root"))
    out = found.join(ends, F.col("tree") == F.col("_tree")).crossJoin(F.broadcast(root))
    return out.select(F.col("row").alias(id_column), F.col("node").alias("leaf"), "subroot", "root", F.col("path").alias("proof"), F.col("folded").alias("folded_root"), (F.col("folded") == F.col("root")).alias("verified"))
