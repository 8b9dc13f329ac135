"""A Merkle tree over a dataset, with a proof for every row.

The rows of each group (a source, say) are the leaves of a tree, in the order of their ids;
the roots of these trees, in the order of the groups, are the leaves of the tree above.  A
node's digest is the SHA-256 of the digests of up to ``ARITY`` nodes next to each other, so a
changed row changes every digest above it and no other.

Nodes are labelled with the interval of leaf ranks that they cover.  A node's parent is the
one node of the next level whose interval contains its own; a level's intervals all have one
width but for the last, so the two meet in a bucket of that width and are joined by it.  Of
the intervals in the parent's, those before and behind a node's own are its siblings.
Paths grow from the root downwards: each node takes over its parent's and adds its siblings.

Ranks come from a distributed sort, nodes hold ``ARITY`` digests at most, and no task gets a
whole group, however large.  Null groups come first, then groups in the order of their
UTF-8 bytes.  Rows with equal ids are ordered by their digests.  An empty table has no tree.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from procura.session import materialize

ARITY = 3
#: Digests on both sides of a node in its parent, from the leaf's level to the root.
PATH = "array<struct<before:string,after:string>>"


def digest(*values: Column) -> Column:
    """SHA-256 of the values as text, each behind its number of bytes; null is ``-``."""

    def part(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(part, values)), 256)


def joined(digests: Column) -> Column:
    return F.array_join(digests, "")


def fold(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and its path."""
    return F.aggregate(path, leaf, lambda below, level: F.sha2(F.concat(level["before"], below, level["after"]), 256))


def proof(path: Column) -> Column:
    """SHA-256 of all digests of a path."""
    return F.sha2(joined(F.transform(path, lambda level: F.concat(level["before"], level["after"]))), 256)


def ranked(rows: DataFrame, tree: str, *order: str) -> DataFrame:
    """The rows with ``low``, their rank in the tree from 0, and ``size``, the tree's number of rows."""
    placed = materialize(rows.orderBy(tree, *order).withColumn("at", F.monotonically_increasing_id()))
    # Numbers go on by one within a part of the sorted table.
    part = F.shiftright("at", 33).alias("part")
    parts = placed.groupBy(tree, part).agg(F.min("at").alias("first"), F.count("*").alias("rows"))
    whole = Window.partitionBy(tree)
    before = F.sum("rows").over(whole.orderBy("part")) - F.col("rows") - F.col("first")
    parts = parts.select(tree, "part", before.alias("shift"), F.sum("rows").over(whole).alias("size"))
    return placed.withColumn("part", part).join(parts, [tree, "part"]).withColumn("low", F.col("at") + F.col("shift")).drop("at", "part", "shift")


def parents(nodes: DataFrame, width: int) -> DataFrame:
    """The nodes of the next level, whose intervals are ``width`` wide; trees that have come to one node are done."""
    within = F.array_sort(F.collect_list(F.struct("low", "high", "digest")))
    grouped = nodes.where("size > 1").groupBy("tree", F.expr(f"low div {width}").alias("bucket")).agg(within.alias("within"), F.first("size").alias("size"))
    return grouped.select(
        "tree",
        F.expr(f"(size + {ARITY - 1}) div {ARITY}").alias("size"),
        F.col("within")[0]["low"].alias("low"),
        F.array_max("within.high").alias("high"),
        F.sha2(joined(F.col("within.digest")), 256).alias("digest"),
        "within",
    )


def levels(leaves: DataFrame) -> list[DataFrame]:
    """The nodes of each level, from ``(tree, size, low, high, digest)`` upwards."""
    found, width = [leaves], ARITY
    while not (above := materialize(parents(found[-1], width))).isEmpty():
        found.append(above)
        width *= ARITY
    return found


def siblings(within: Column, low: Column, high: Column) -> Column:
    """The digests before and behind an interval in its parent's."""
    return F.struct(
        joined(F.filter(within, lambda n: n["high"] <= low)["digest"]).alias("before"),
        joined(F.filter(within, lambda n: n["low"] >= high)["digest"]).alias("after"),
    )


def with_paths(nodes: list[DataFrame], above: DataFrame) -> DataFrame:
    """The lowest level with each node's path; ``above`` has ``(tree, path, ...)`` of each tree's root."""
    carried = [c for c in above.columns if c not in ("tree", "path")]

    def below(upper: DataFrame | None, level: int) -> DataFrame:
        tops = nodes[level].where("size = 1").join(above, "tree")
        if upper is None:
            return tops
        width = ARITY ** (level + 1)
        over = upper.select("tree", F.expr(f"low div {width}").alias("bucket"), F.struct("low", "high").alias("over"), F.col("within").alias("around"), "path", *carried)
        own = nodes[level].where("size > 1").withColumn("bucket", F.expr(f"low div {width}"))
        inside = own.join(over, ["tree", "bucket"]).where("low >= over.low and high <= over.high")
        path = F.concat(F.array(siblings(F.col("around"), F.col("low"), F.col("high"))), "path")
        return tops.unionByName(inside.withColumn("path", path).select(tops.columns))

    return reduce(below, reversed(range(len(nodes))), None)


def tree(rows: DataFrame, *order: str) -> list[DataFrame]:
    """The levels over rows with ``tree`` and ``digest``."""
    return levels(ranked(rows, "tree", *order).withColumn("high", F.col("low") + 1))


def prove(rows: DataFrame, group: str, order: str, leaf: str) -> DataFrame:
    """The rows' paths: ``(group, order, leaf, subroot, root, path)`` and any further columns.

    ``leaf`` holds the rows' digests.
    """
    # A text that sorts as the group does, null first.
    rows = rows.withColumns({"tree": F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")), "digest": F.col(leaf)})
    trees = tree(rows, order, "digest")
    tops = reduce(DataFrame.unionByName, (n.where("size = 1").select("tree", "digest") for n in trees))
    upper = tree(tops.select(F.lit("").alias("tree"), F.col("tree").alias("of"), "digest"), "of")
    root = upper[-1].select("tree", F.col("digest").alias("root"), F.array().cast(PATH).alias("path"))
    above = with_paths(upper, root).select(F.col("of").alias("tree"), F.col("digest").alias("subroot"), "root", "path")
    return with_paths(trees, materialize(above)).drop("tree", "size", "low", "high", "digest")
