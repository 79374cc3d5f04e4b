"""Merkle manifest of a dataset: a digest for every row, for every group and for the whole table.

The rows of a group are the leaves of a tree in which every ``FANOUT`` consecutive nodes have
one parent, and the groups' roots are the leaves of one more tree.  A level is built by a pivot:
conditional aggregates spread the children of each parent into one column for each slot, the
concatenated columns give the parent's digest, and without a child's own column they are its
siblings.

With its siblings on the way to the root, anyone can check a single row against the published
root, without the other rows.  Each level has an eighth of the rows of the one below, so the
whole tree costs little more than its first level.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riverbed.llm.storage import stored

FANOUT = 8
SLOTS = [f"slot{k}" for k in range(FANOUT)]
PATH = "array<struct<before:string,behind:string>>"


def row_digest(*values: Column) -> Column:
    """SHA-256 of a row's values: each as its length in UTF-8 bytes, a colon and the value, or ``-``
    for null.  So no two different rows are written alike."""
    written = [F.coalesce(F.concat(F.octet_length(v.cast("string")), F.lit(":"), v.cast("string")), F.lit("-")) for v in values]
    return F.sha2(F.concat(*written), 256)


def with_positions(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Add ``position``, counted from 0 within each group, and ``size``, the group's number of rows.

    The rows are sorted in ranges of all groups together, so a large group is spread over many
    tasks.  Only one count for each range and group is then summed up.
    """
    placed = stored(rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
                    .withColumn("at", F.monotonically_increasing_id()), "sorted-rows")
    part = F.shiftright("at", 33)
    runs = placed.groupBy(F.col(group).alias("its_group"), part.alias("part")).agg(
        F.min("at").alias("first"), F.count("*").alias("n"))
    of_group = Window.partitionBy("its_group")
    starts = runs.select(
        "its_group", "part", (F.col("first") - F.sum("n").over(of_group.orderBy("part")) + F.col("n")).alias("offset"),
        F.sum("n").over(of_group).alias("size"))
    return (placed.join(starts, (part == F.col("part")) & F.col(group).eqNullSafe(F.col("its_group")))
            .select(*rows.columns, (F.col("at") - F.col("offset")).alias("position"), "size"))


def _parents(nodes: DataFrame) -> DataFrame:
    """The level above ``tree, position, size, digest``, with each parent's ``children``."""
    child = lambda k: F.max(F.when(F.col("position") % FANOUT == k, F.col("digest")))
    pivoted = nodes.groupBy("tree", F.expr(f"position div {FANOUT}").alias("position")).agg(
        F.ceil(F.max("size") / FANOUT).alias("size"), *[child(k).alias(slot) for k, slot in enumerate(SLOTS)])
    return pivoted.select("tree", "position", "size", F.sha2(F.concat_ws("", *SLOTS), 256).alias("digest"),
                          F.array(*SLOTS).alias("children"))


def _with_paths(nodes: DataFrame, above: DataFrame | None) -> DataFrame:
    """Add ``path`` to nodes: the siblings at each level up to the top of their tree.  ``above`` is
    the level of their parents with paths; a node without a parent there is the top."""
    top = F.array().cast(PATH)
    if above is None:
        return nodes.withColumn("path", top)
    parents = above.select(F.col("tree").alias("its_tree"), F.col("position").alias("parent"),
                           F.col("children").alias("around"), F.col("path").alias("further"))
    slot = (F.col("position") % FANOUT).cast("int")
    siblings = F.struct(F.array_join(F.slice("around", F.lit(1), slot), "").alias("before"),
                        F.array_join(F.slice("around", slot + 2, F.lit(FANOUT)), "").alias("behind"))
    path = F.when(F.col("parent").isNull(), top).otherwise(F.concat(F.array(siblings), F.col("further")))
    return nodes.join(parents, (F.col("tree") == F.col("its_tree")) & (F.expr(f"position div {FANOUT}") == F.col("parent")),
                      "left").select(*nodes.columns, path.alias("path"))


def build_trees(leaves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Build all trees over ``tree, position, size, digest``, with any further columns.

    Returns the roots (``tree, root``) and the leaves with their ``path``.  The number of levels
    follows the logarithm of the largest tree.
    """
    levels = [leaves]
    node = ["tree", "position", "size", "digest"]
    largest = leaves.agg(F.max("size")).first()[0] or 0
    while largest > 1:
        levels.append(stored(_parents(levels[-1].select(node).where("size > 1")), "tree-level"))
        largest = -(-largest // FANOUT)
    roots = levels[0].where("size = 1").select("tree", F.col("digest").alias("root"))
    for level in levels[1:]:
        roots = roots.unionByName(level.where("size = 1").select("tree", F.col("digest").alias("root")))
    above = None
    for level in reversed(levels[1:]):
        above = stored(_with_paths(level, above), "tree-paths")
    return roots, _with_paths(leaves, above)


def folded(digest: Column, path: Column) -> Column:
    """The root that follows from a leaf's digest and its siblings."""
    return F.aggregate(path, digest, lambda below, step: F.sha2(F.concat(step["before"], below, step["behind"]), 256))


def path_digest(path: Column) -> Column:
    """SHA-256 of all siblings on a path, level by level and from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["behind"])), ""), 256)


@dataclass(frozen=True)
class Manifest:
    """``rows`` has the given columns with ``subroot`` and ``path``, ``groups`` each group's
    ``subroot``, and ``root`` is the digest of the whole table (null without rows)."""

    rows: DataFrame
    groups: DataFrame
    root: str | None


def merkle_manifest(rows: DataFrame, group: str, order: str, digest: str) -> Manifest:
    """Manifest of rows that have a ``digest``, in ascending order of ``order`` within each group.

    Groups stand in ascending order; null comes first, among groups and among rows, and is a
    group like any other.  Rows that repeat a value of ``order`` stand in the order of their
    digests.  All columns of ``rows`` are kept, but for any named ``subroot`` or ``path``.
    """
    kept = [F.col(f"`{c}`") for c in rows.columns if c.lower() not in ("subroot", "path")]
    packed = rows.select(F.struct(*kept).alias("row"), F.col(f"`{group}`").alias("its"),
                         F.col(f"`{order}`").alias("key"), F.col(f"`{digest}`").alias("digest"))
    leaves = stored(with_positions(packed, "its", ["key", "digest"]), "tree-leaves")
    groups = leaves.groupBy("its").agg(F.count("*").alias("n")).withColumn("all", F.lit(0))
    trees = stored(with_positions(groups, "all", ["its"]).select(
        F.col("its").alias("its_group"), F.col("position").alias("tree"), F.col("size").alias("trees")), "trees")
    numbered = leaves.join(trees, F.col("its").eqNullSafe(F.col("its_group"))).select(
        "row", "tree", "position", "size", "digest")
    subroots, placed = build_trees(numbered)
    subroots = stored(subroots, "subroots")
    tops = trees.join(subroots, "tree").select(
        F.lit(0).alias("tree"), F.col("tree").alias("position"), F.col("trees").alias("size"), F.col("root").alias("digest"), "its_group")
    root, tops = build_trees(tops)
    found = root.first()
    tops = stored(tops, "tree-tops")
    further = tops.select(F.col("position").alias("its_tree"), F.col("digest").alias("subroot"), F.col("path").alias("further"))
    whole = placed.join(further, F.col("tree") == F.col("its_tree")).select(
        "row.*", "subroot", F.concat("path", "further").alias("path"))
    return Manifest(whole, tops.select(F.col("its_group").alias(group), F.col("digest").alias("subroot")), found and found["root"])
