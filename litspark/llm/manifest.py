"""A Merkle manifest of a dataset: one root for all rows, and for every row the way up to it.

Every row is a leaf, the hash of its fields.  The leaves of a group (a source, say) stand in order; runs of
``FANOUT`` neighbours hash into a parent until one node, the group's root, is left.  The group roots,
ordered by group, form the upper tree in the same way.

Nodes are handled in aligned blocks of ``BLOCK``.  A block keeps each of its levels as one string of hexadecimal
digests, so a parent is the hash of a fixed-width substring, and the siblings of a node are the substrings on
both sides of it.  The roots of all blocks are the nodes of the next round, so a group of any size takes a
few rounds of small tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from litspark.llm.tables import stored
from litspark.operators.ranking import rank_rows

FANOUT = 16
BLOCK = FANOUT**2
_HEX = 64  # characters of a digest
_PATH = "array<struct<before:string,after:string>>"


def leaf_digest(columns: Sequence[str | Column]) -> Column:
    """Lower-case hex SHA-256 of a row's fields: ``-`` for null, else the value's UTF-8 length, ``:`` and the value."""
    def field(value: str | Column) -> Column:
        text = (F.col(value) if isinstance(value, str) else value).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(field, columns)), 256)


def _parents(level: Column) -> Column:
    """The level above: the hash of each run of ``FANOUT`` digests, as one string again."""
    width = FANOUT * _HEX
    runs = F.sequence(F.lit(0), F.floor((F.length(level) - 1) / width).cast("int"))
    return F.array_join(F.transform(runs, lambda k: F.sha2(F.substr(level, k * width + 1, F.lit(width)), 256)), "")


def _siblings(level: Column, place: Column) -> Column:
    """The digests before and after a node within its run."""
    first = F.floor(place / FANOUT).cast("int") * FANOUT
    return F.struct(
        F.substr(level, first * _HEX + 1, (place - first) * _HEX).alias("before"),
        F.substr(level, (place + 1) * _HEX + 1, (first + FANOUT - 1 - place) * _HEX).alias("after"))


def _climb(nodes: DataFrame) -> DataFrame:
    """Blocks of nodes ``(tree, n, place, digest, item)`` with the root of their tree and the way up to it.

    ``n`` is the number of nodes of the tree and ``place`` the node's position, from 0.  A block has its
    ``nodes``, its levels, ``above`` (the siblings from the block's own root up) and ``top``, the tree's root.
    """
    blocks = (nodes.groupBy("tree", "n", F.floor(F.col("place") / BLOCK).alias("block"))
              .agg(F.array_sort(F.collect_list(F.struct("place", "digest", "item"))).alias("nodes"))
              .withColumn("level_0", F.array_join("nodes.digest", ""))
              .withColumn("level_1", F.when(F.col("n") > 1, _parents(F.col("level_0"))))
              .withColumn("level_2", F.when(F.col("n") > FANOUT, _parents(F.col("level_1"))))
              .withColumn("summit", F.coalesce("level_2", "level_1", "level_0")))
    blocks = stored(blocks, "manifest-blocks")
    if blocks.filter(F.col("n") > BLOCK).isEmpty():
        return blocks.withColumn("above", F.array().cast(_PATH)).withColumn("top", F.col("summit"))
    roots = blocks.select("tree", F.ceil(F.col("n") / BLOCK).alias("n"), F.col("block").alias("place"),
                          F.col("summit").alias("digest"), F.col("block").alias("item"))
    upper = _unfold(_climb(roots)).select("tree", F.col("item").alias("block"), F.col("path").alias("above"), "top")
    return blocks.join(upper, ["tree", "block"])


def _unfold(blocks: DataFrame, *more: str) -> DataFrame:
    """``(tree, item, digest, path, top, *more)`` for every node of some blocks."""
    place = F.pmod(F.col("node.place"), F.lit(BLOCK)).cast("int")
    first = _siblings(F.col("level_0"), place)
    second = _siblings(F.col("level_1"), F.floor(place / FANOUT).cast("int"))
    own = (F.when(F.col("n") > FANOUT, F.array(first, second)).when(F.col("n") > 1, F.array(first))
           .otherwise(F.array().cast(_PATH)))
    return (blocks.withColumn("node", F.explode("nodes"))
            .select("tree", "node.item", "node.digest", F.concat(own, "above").alias("path"), "top", *more))


def build_manifest(docs: DataFrame, columns: Sequence[str], id_col: str = "doc_id", group_col: str = "source",
                   keep: Sequence[str] = ()) -> DataFrame:
    """``(id, *keep, leaf, subroot, root, path)`` for every row: the manifest of the table.

    A leaf covers ``columns`` in the given order.  Leaves of a group ascend by id (null first) and then by
    digest, so rows that repeat an id have their places too.  Groups are ordered by the bytes of their name, null
    first.  ``path`` holds, from the leaf up to the root, the siblings before and after the row's node; see
    :func:`fold_path`.  ``keep`` names further columns to carry along.  An empty table has an empty manifest.
    """
    group = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit(""))  # null sorts first
    leaves = stored(docs.select(group.alias("tree"), F.col(id_col).alias("_id"), leaf_digest(columns).alias("digest"),
                                F.struct(F.col(id_col).alias("_id"), *keep).alias("item")), "manifest-leaves")
    trees = leaves.groupBy("tree").agg(F.count(F.lit(1)).alias("n"))
    placed = rank_rows(leaves, [F.asc_nulls_first("_id"), F.asc("digest")], group=["tree"], rank_col="place",
                       rank_type="long")
    blocks = _climb(placed.join(trees, "tree").withColumn("place", F.col("place") - 1))
    subroots = stored(blocks.select("tree", F.col("top").alias("digest")).distinct(), "manifest-subroots")
    upper = rank_rows(subroots, [F.asc("tree")], rank_col="place", rank_type="long").select(
        F.lit("").alias("tree"), F.lit(subroots.count()).cast("long").alias("n"), (F.col("place") - 1).alias("place"),
        "digest", F.col("tree").alias("item"))
    upper = stored(_unfold(_climb(upper)).select(F.col("item").alias("tree"), F.col("path").alias("beyond"),
                                                 F.col("top").alias("root")), "manifest-groups")
    return _unfold(blocks.join(upper, "tree"), "beyond", "root").select(
        F.col("item._id").alias(id_col), *[F.col(f"item.`{c}`").alias(c) for c in keep],
        F.col("digest").alias("leaf"), F.col("top").alias("subroot"), "root", F.concat("path", "beyond").alias("path"))


def fold_path(leaf: Column | str, path: Column | str = "path") -> Column:
    """The root that a leaf leads to: hashed with its siblings level by level."""
    return F.aggregate(path, F.col(leaf) if isinstance(leaf, str) else leaf,
                       lambda node, s: F.sha2(F.concat(s["before"], node, s["after"]), 256))


def path_digest(path: Column | str = "path") -> Column:
    """One hash over all siblings of a path, from the leaf's run up to the root's."""
    return F.sha2(F.array_join(F.transform(path, lambda s: F.concat(s["before"], s["after"])), ""), 256)
