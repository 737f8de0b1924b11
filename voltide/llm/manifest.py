"""A hash tree over a dataset: one root for all rows, and for each row a proof that it belongs to the root.

Rows are leaves.  Those of one tree (a source) are put in order, every three consecutive nodes become one, and so on
until one is left; the trees' roots then form a tree of their own.  An aligned block of leaves keeps each of its levels
as one string of digests, so a parent is the digest of a substring, and a node's siblings are the substrings beside it.
Blocks' roots are the leaves of the next blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltide.llm.corpus import written

FAN_OUT = 3
#: Levels of one block: 243 leaves, whose strings take 23 kB.
LEVELS = 5
BLOCK = FAN_OUT**LEVELS
#: Characters of a digest.
WIDTH = 64
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
PATH = "array<struct<left:string,right:string>>"


def row_digest(columns: Sequence[str | Column] = COLUMNS) -> Column:
    """SHA-256 of a row's values, each after its length in bytes; a missing value is ``-``."""

    def field(c: str | Column) -> Column:
        text = (F.col(c) if isinstance(c, str) else c).cast("string")
        return F.coalesce(F.concat(F.octet_length(text), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*[field(c) for c in columns]), 256)


def _piece(level: Column, first: Column, n: Column | int) -> Column:
    """``n`` digests of a level from the ``first`` on; fewer where it ends."""
    return F.substring(level, (first * WIDTH + 1).cast("int"), (F.lit(n) * WIDTH).cast("int"))


def _parents(level: Column) -> Column:
    last = F.ceil(F.length(level) / (FAN_OUT * WIDTH)).cast("int") - 1
    return F.array_join(F.transform(F.sequence(F.lit(0), last), lambda i: F.sha2(_piece(level, i * FAN_OUT, FAN_OUT), 256)), "")


def _siblings(level: Column, at: Column) -> Column:
    """The digests to the left and right of a node within its run."""
    first = at - F.pmod(at, F.lit(FAN_OUT))
    return F.struct(_piece(level, first, at - first).alias("left"), _piece(level, at + 1, first + FAN_OUT - 1 - at).alias("right"))


def _alone(roots: DataFrame) -> DataFrame:
    """Roots that have nothing above them."""
    return roots.select("tree", "position", "item", F.array().cast(PATH).alias("path"), F.col("digest").alias("top"))


def _joined(roots: DataFrame) -> DataFrame:
    """Roots of trees, one row each, made the leaves of a last tree in the order of the trees' names."""
    names = roots.select(F.lit(0).alias("tree"), F.col("tree").alias("order"), "digest", F.struct("tree").alias("item"))
    above = _proven(_placed(names, ["order"]), _alone).select(F.col("item.tree").alias("_tree"), "path", F.col("top").alias("root"))
    found = roots.join(above, F.col("tree").eqNullSafe(F.col("_tree")))
    return found.select("tree", "position", "item", "path", F.struct(F.col("digest").alias("subroot"), "root").alias("top"))


def _proven(nodes: DataFrame, finish: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``tree``, ``position``, ``item``, ``path`` and ``top`` of nodes given by ``tree``, ``position`` from 0, the tree's
    ``size``, ``digest`` and ``item``.  ``finish`` adds what lies above the trees' roots.
    """
    if (nodes.agg(F.max("size")).first()[0] or 0) <= 1:
        return finish(nodes)
    members = F.array_sort(F.collect_list(F.struct("position", "digest", "item")))
    blocks = nodes.groupBy("tree", "size", F.floor(F.col("position") / BLOCK).alias("block")).agg(members.alias("members"))
    # A tree of a few nodes has one block with fewer levels.
    height = F.size(F.filter(F.array(*[F.lit(FAN_OUT**i) for i in range(LEVELS)]), lambda n: n < F.col("size")))
    grown = F.aggregate(
        F.slice(F.array(*[F.lit(i) for i in range(LEVELS)]), F.lit(1), height),
        F.array(F.array_join("members.digest", "")),
        lambda levels, _: F.concat(levels, F.array(_parents(F.element_at(levels, -1)))),
    )
    blocks = written(blocks.withColumn("levels", grown), "manifest-blocks")
    roots = blocks.select(
        "tree", F.col("block").alias("position"), F.ceil(F.col("size") / BLOCK).alias("size"), F.element_at("levels", -1).alias("digest"), F.lit(None).cast("string").alias("item"))
    above = _proven(roots, finish).select(F.col("tree").alias("_tree"), F.col("position").alias("_block"), F.col("path").alias("above"), "top")
    found = blocks.join(above, F.col("tree").eqNullSafe(F.col("_tree")) & (F.col("block") == F.col("_block")))

    def proof(node: Column) -> Column:
        inside = F.transform(F.slice("levels", F.lit(1), F.size("levels") - 1), lambda level, i: _siblings(level, F.floor(F.pmod(node["position"], F.lit(BLOCK)) / F.pow(F.lit(FAN_OUT), i))))
        return F.struct(node["position"].alias("position"), node["item"].alias("item"), F.concat(inside, F.col("above")).cast(PATH).alias("path"))

    return found.select("tree", "top", F.explode(F.transform("members", proof)).alias("p")).select("tree", "p.position", "p.item", "p.path", "top")


def _placed(leaves: DataFrame, order: Sequence[str]) -> DataFrame:
    """Leaves with their ``position`` in their ``tree`` and its ``size``, without one task that holds a whole tree."""
    # The rows are written before and after they are dealt out, so digests are computed once and every use sees the same places.
    keys = ["tree", *order]
    dealt = written(leaves, "manifest-leaves").repartitionByRange(*keys).sortWithinPartitions(*keys)
    dealt = written(dealt.withColumn("at", F.monotonically_increasing_id()), "manifest-order")
    part = F.shiftright("at", 33)
    runs = dealt.groupBy("tree", part.alias("part")).agg(F.count("*").alias("n"), F.min("at").alias("first"))
    tree = Window.partitionBy("tree")
    runs = runs.select(F.col("tree").alias("_tree"), F.col("part").alias("_part"), "first", (F.sum("n").over(tree.orderBy("part")) - F.col("n")).alias("before"), F.sum("n").over(tree).alias("size"))
    found = dealt.join(runs, F.col("tree").eqNullSafe(F.col("_tree")) & (part == F.col("_part")))
    return found.select("tree", (F.col("at") - F.col("first") + F.col("before")).alias("position"), "size", "digest", "item")


def prove(rows: DataFrame, tree: str, order: str, digest: str) -> DataFrame:
    """Each row with its ``path`` of siblings up to the ``root``, and the ``subroot`` of its tree.

    Rows with the same value of ``tree`` (missing values too) form one, in ascending order of ``order`` (missing ones
    first), equal ones by their digest.  The result has the columns of ``rows`` in the struct ``row``.
    """
    whole = F.struct(*[F.col(f"`{c}`") for c in rows.columns])
    leaves = rows.select(F.col(tree).alias("tree"), F.col(order).alias("order"), F.col(digest).alias("digest"), whole.alias("item"))
    found = _proven(_placed(leaves, ["order", "digest"]), _joined)
    return found.select(F.col("item").alias("row"), "path", "top.subroot", "top.root")


def folded(digest: Column, path: Column) -> Column:
    """The root that follows from a row's digest and the siblings on its path."""
    return F.aggregate(path, digest, lambda node, s: F.sha2(F.concat(s["left"], node, s["right"]), 256))


def path_digest(path: Column) -> Column:
    """One digest of all siblings of a path, from the row up and from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda s: F.concat(s["left"], s["right"])), ""), 256)
