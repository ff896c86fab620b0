"""Merkle manifest of a dataset: one hash that changes with any row, and a proof per row.

Rows are the leaves of one tree per group, in order of a column, and
the groups' top nodes are the leaves of a last tree. A node's digest is the
SHA-256 of its two children's digests as hex text; a last child without a
neighbour is hashed alone.

Every node carries the interval of leaf ranks that it covers. Trees are built in
bands of ``BAND`` levels: nodes below one node of the next band share a bucket,
and all levels between are worked out from that bucket's few digests. Going back
down, a node finds its ancestors by joining the band above on the bucket and
keeping the intervals that contain it. What an ancestor's interval has beyond
that of its child is the sibling, whose digest joins the proof.

Null fields have a form of their own, so a null never looks like an empty text.
Rows may repeat: each is a leaf. A null in the order column counts as smallest,
and equal places are ordered by leaf digest. A null group is a group and comes
first. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm.common import stage

# Levels per band: a bucket holds at most 2^BAND digests.
BAND = 5


def node_digest(*parts: Column) -> Column:
    """SHA-256 of the joined texts, as lowercase hex."""
    return F.sha2(F.concat(*parts), 256)


def leaf_digest(*fields: Column) -> Column:
    """Digest of a row's fields: each ``-`` if null, else its length in bytes, ``:`` and its text."""
    texts = [field.cast("string") for field in fields]
    return node_digest(*(F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t)) for t in texts))


def _pairs(row: Column) -> Column:
    """The level above ``row``: each node with where its children's intervals meet, and their digests."""

    def join(i: Column) -> Column:
        left, right = F.get(row, 2 * i), F.get(row, 2 * i + 1)
        other = F.coalesce(right["digest"], F.lit(""))
        return F.struct(
            left["lo"].alias("lo"), left["hi"].alias("mid"), F.coalesce(right["hi"], left["hi"]).alias("hi"),
            left["digest"].alias("left"), other.alias("right"), node_digest(left["digest"], other).alias("digest"),
        )

    return F.transform(F.sequence(F.lit(0), ((F.size(row) - 1) / 2).cast("int")), join)


def _bucket(level: int) -> Column:
    """Number of the node ``BAND`` levels above ``level`` that covers the node starting at ``lo``."""
    return F.shiftright("lo", level + BAND)


def _band(nodes: DataFrame, level: int) -> DataFrame:
    """One row per bucket of ``nodes``: its ``ancestors`` in order of level, and the ``top`` node.

    A tree that ends within this band is one bucket, and stops at its single node.
    """
    node = F.struct("lo", "hi", "digest")
    rows = nodes.groupBy("tree", "leaves", _bucket(level).alias("bucket")).agg(F.sort_array(F.collect_list(node)).alias("row"))
    more = (F.size("row") > 1) | (F.col("leaves") > (1 << (level + BAND)))
    levels = []
    for step in range(BAND):
        levels.append(f"level_{step}")
        rows = rows.withColumn(levels[-1], F.when(more, _pairs(F.col("row"))))
        above = F.transform(levels[-1], lambda n: F.struct(n["lo"].alias("lo"), n["hi"].alias("hi"), n["digest"].alias("digest")))
        rows = rows.withColumn("row", F.coalesce(above, "row"))
    ancestors = F.flatten(F.array_compact(F.array(*levels)))
    return rows.select("tree", "leaves", "bucket", ancestors.alias("ancestors"), F.get("row", F.lit(0)).alias("top"))


def _siblings(ancestors: Column, at: Column) -> Column:
    """What stands before and after the node starting at ``at`` and its ancestors, level by level."""
    own = F.filter(ancestors, lambda n: (n["lo"] <= at) & (at < n["hi"]))
    none = F.lit("")
    return F.transform(
        own, lambda n: F.struct(F.when(at < n["mid"], none).otherwise(n["left"]).alias("before"), F.when(at < n["mid"], n["right"]).otherwise(none).alias("after"))
    )


def _build(nodes: DataFrame) -> list[DataFrame]:
    """Bands from the leaves up to the band in which every tree has a single node."""
    most = nodes.agg(F.max("leaves")).first()[0] or 0
    bands, level = [], 0
    while not bands or most > 1 << level:
        bands.append(stage(_band(nodes, level), "manifest-band"))
        nodes = bands[-1].select("tree", "leaves", "top.*")
        level += BAND
    return bands


def _descend(bands: list[DataFrame], roots: DataFrame) -> DataFrame:
    """The lowest band with ``above``: the siblings from its top nodes up to the last root.

    ``roots`` holds ``tree, subroot, root`` and ``above`` for the top node of each tree.
    """
    upper = bands[-1].select("tree", "bucket", "ancestors").join(roots, "tree")
    for level in range(BAND * (len(bands) - 2), -1, -BAND):
        lower = bands[level // BAND].withColumn("lo", F.col("top.lo"))
        lower = lower.withColumn("parent", _bucket(level + BAND)).drop("leaves")
        known = upper.select("tree", F.col("bucket").alias("parent"), F.col("ancestors").alias("over"), "above", "subroot", "root")
        joined = lower.join(known, ["tree", "parent"])
        upper = joined.select("tree", "bucket", "ancestors", "subroot", "root", F.concat(_siblings(F.col("over"), F.col("lo")), "above").alias("above"))
    return upper


def _ranked(rows: DataFrame) -> DataFrame:
    """Give each row the interval ``lo`` to ``hi`` of its rank within its tree, and the tree's number of ``leaves``.

    Rows are sorted by range, so that a large tree spreads over many tasks; the
    few counts per task and tree say how many rows stand before it.
    """
    order = ["tree", F.col("place").asc_nulls_first(), "digest", "row"]
    placed = stage(
        rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id())
        .withColumn("task", F.shiftright("at", 33)).drop("place", "row"), "manifest-order",
    )
    tree = Window.partitionBy("tree")
    parts = placed.groupBy("tree", "task").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("rows"))
    parts = parts.select(
        "tree", "task", F.sum("rows").over(tree).alias("leaves"),
        (F.coalesce(F.sum("rows").over(tree.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) - F.col("first")).alias("shift"),
    )
    ranked = placed.join(parts, ["tree", "task"]).withColumn("lo", F.col("at") + F.col("shift"))
    return ranked.withColumn("hi", F.col("lo") + 1).drop("at", "task", "shift")


def prove(leaves: DataFrame, group: str, order: str, leaf: str = "leaf") -> DataFrame:
    """Add ``subroot``, ``root`` and ``proof`` to rows with a leaf digest.

    ``proof`` lists what stands ``before`` and ``after`` the row's branch on every
    level; ``fold`` takes it. Columns of these three names are replaced.
    """
    kept = leaves.drop("subroot", "root", "proof")
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    rows = kept.select(
        tree.alias("tree"), F.col(order).alias("place"), F.col(leaf).alias("digest"), F.monotonically_increasing_id().alias("row"),
        F.struct(*kept.columns).alias("given"),
    )
    ranked = stage(_ranked(stage(rows, "manifest-leaves")), "manifest-ranks")

    bands = _build(ranked.select("tree", "leaves", "lo", "hi", "digest"))
    # One row per group from here on.
    tops = bands[-1].select(F.col("tree").alias("group"), F.col("top.digest").alias("digest"))
    everything = Window.partitionBy(F.lit(0))
    tops = tops.select(
        F.lit("").alias("tree"), F.count(F.lit(1)).over(everything).alias("leaves"), "group", "digest",
        F.row_number().over(everything.orderBy("group")).cast("bigint").alias("hi"),
    )
    tops = stage(tops.withColumn("lo", F.col("hi") - 1), "manifest-groups")
    last = _build(tops.select("tree", "leaves", "lo", "hi", "digest"))
    root = last[-1].select("tree", F.lit(None).cast("string").alias("subroot"), F.col("top.digest").alias("root"), F.array().cast(PROOF).alias("above"))
    roots = _attach(tops.select("tree", "lo", F.col("group"), F.col("digest").alias("top")), _descend(last, root))
    roots = roots.select(F.col("group").alias("tree"), F.col("top").alias("subroot"), "root", F.col("proof").alias("above"))

    proven = _attach(ranked.select("tree", "lo", "given"), _descend(bands, roots))
    return proven.select("given.*", "subroot", "root", "proof")


PROOF = "array<struct<before: string, after: string>>"


def _attach(nodes: DataFrame, band: DataFrame) -> DataFrame:
    """Nodes at the bottom of ``band`` with the siblings on their way to the last root as ``proof``."""
    joined = nodes.withColumn("bucket", _bucket(0)).join(band, ["tree", "bucket"])
    return joined.withColumn("proof", F.concat(_siblings(F.col("ancestors"), F.col("lo")), "above")).drop("bucket", "ancestors", "above")


def fold(leaf: Column, proof: Column) -> Column:
    """The root that ``leaf`` leads to; another one than the manifest's if the row has changed."""
    return F.aggregate(proof, leaf, lambda digest, level: node_digest(level["before"], digest, level["after"]))


def proof_digest(proof: Column) -> Column:
    """One digest for all siblings of a proof, from the leaf up."""
    return F.sha2(F.array_join(F.transform(proof, lambda level: F.concat(level["before"], level["after"])), ""), 256)
