"""Merkle manifests: one digest for a dataset, and a proof for each row.

Rows of a group become the leaves of a tree, in a given order.  On each level,
``fanout`` consecutive nodes form a run and become the digest of their digests'
hexadecimal texts; the last run may be shorter.  The groups' roots, in order,
are the leaves of one more tree, so a group can also be checked by itself.

Each level is one self-join.  A node's siblings follow from its own place: the
last bit flipped in a binary tree, shifted slots otherwise.  Its digest is sent
to their places and joined there, and then the nodes in slot zero emit the
parents.  No task ever holds a whole group: rows are dealt by range, and places
count on from the ranges before.

Rows without a group form one of their own, before all others.  Rows with
equal order keys are ordered by their leaves; equal rows get neighbouring
places.  An empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stovetop.session import Scratch

FANOUT = 16


def leaf_digest(*fields: Column) -> Column:
    """The digest of a row: each field as its UTF-8 length, a colon and its text; null is ``-``."""
    texts = [x.cast("string") for x in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(x), F.lit(":"), x), F.lit("-")) for x in texts)), 256)


def _text(digests: Column) -> Column:
    """Digests are kept as bytes, which take half the room of the text that is hashed."""
    return F.lower(F.hex(digests))


def folded(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and the siblings on its ``path``."""
    return F.aggregate(path, leaf, lambda digest, step: F.sha2(F.concat(_text(step["left"]), digest, _text(step["right"])), 256))


def proof(path: Column) -> Column:
    """The siblings' digests on a ``path``, level by level and left to right, as one text."""
    return F.array_join(F.transform(path, lambda step: _text(F.concat(step["left"], step["right"]))), "")


def _numbered(dealt: DataFrame) -> DataFrame:
    """Rows dealt by range, with their ``place`` in their ``tree``, from 0, and the tree's number of ``nodes``."""
    own = Window.partitionBy("tree")
    counts = dealt.groupBy("tree", "range").count().select(
        "tree", "range", F.sum("count").over(own).alias("nodes"), (F.sum("count").over(own.orderBy("range")) - F.col("count")).alias("before")
    )
    within = F.row_number().over(Window.partitionBy("tree", "range").orderBy("order", "digest")) - 1
    placed = dealt.withColumn("within", within).join(counts, ["tree", "range"])
    return placed.withColumn("place", F.col("before") + F.col("within")).drop("range", "before", "within", "order")


def _siblings(place: Column, nodes: Column, fanout: int) -> Column:
    """The places of the other nodes in a node's run."""
    if fanout == 2:
        places = F.array(place.bitwiseXOR(F.lit(1).cast("long")))
    else:
        places = F.transform(F.sequence(F.lit(1), F.lit(fanout - 1)), lambda shift: place - place % fanout + (place + shift) % fanout)
    return F.filter(places, lambda x: x < nodes)


def _joined(level: DataFrame, fanout: int) -> DataFrame:
    """``level`` with the digests of each node's siblings before (``left``) and behind it (``right``)."""
    sent = level.select("tree", F.explode(_siblings(F.col("place"), F.col("nodes"), fanout)).alias("place"), F.col("place").alias("sender"), "digest")
    arrived = sent.groupBy("tree", "place").agg(F.sort_array(F.collect_list(F.struct("sender", "digest"))).alias("siblings"))

    def side(keep) -> Column:
        kept = F.filter("siblings", lambda s: keep(s["sender"], F.col("place")))
        return F.aggregate(kept, F.lit(b""), lambda digests, s: F.concat(digests, s["digest"]))

    both = level.join(arrived, ["tree", "place"], "left")
    return both.withColumns(
        {name: F.coalesce(side(keep), F.lit(b"")) for name, keep in (("left", lambda a, b: a < b), ("right", lambda a, b: a > b))}
    ).drop("siblings")


def _grown(leaves: DataFrame, fanout: int, scratch: Scratch) -> list[DataFrame]:
    """The levels of all trees, leaves first; a tree ends on the level where it has one node."""
    read = scratch.save(leaves, "merkle-leaves")  # dealing by range looks at all rows twice
    dealt = scratch.save(read.repartitionByRange("tree", "order", "digest").withColumn("range", F.spark_partition_id()), "merkle-ranges")
    scratch.drop(read)
    level, levels = _numbered(dealt), []
    while True:
        levels.append(scratch.save(_joined(level, fanout), "merkle-level"))
        scratch.drop(dealt)
        if (levels[-1].agg(F.max("nodes")).first()[0] or 0) <= 1:
            return levels
        level = levels[-1].where((F.col("nodes") > 1) & (F.col("place") % fanout == 0)).select(
            "tree", F.floor(F.col("place") / fanout).alias("place"), F.ceil(F.col("nodes") / fanout).alias("nodes"),
            F.unhex(F.sha2(_text(F.concat("left", "digest", "right")), 256)).alias("digest"),
        )


def _roots(levels: list[DataFrame]) -> DataFrame:
    """``tree`` and ``digest`` of every tree's root."""
    roots = [x.where("nodes = 1").select("tree", "digest") for x in levels]
    found = roots[0]
    for more in roots[1:]:
        found = found.unionByName(more)
    return found


def _with_paths(levels: list[DataFrame], above: DataFrame, fanout: int) -> DataFrame:
    """The leaves with the ``path`` from each up to its tree's root and on along that of ``above``,
    which has one row a tree."""
    found = None
    for level in reversed(levels):
        ends = level.where("nodes = 1").join(above, "tree")
        if found is not None:
            parents = found.select("tree", F.col("place").alias("parent"), *above.drop("tree").columns)
            inner = level.where("nodes > 1").withColumn("parent", F.floor(F.col("place") / fanout)).join(parents, ["tree", "parent"])
            step = F.array(F.struct("left", "right"))
            ends = ends.unionByName(inner.withColumn("path", F.concat(step, "path")).drop("parent"))
        found = ends
    return found.drop("place", "nodes", "left", "right")


def manifest(rows: DataFrame, group: str, order: str, leaf: str, fanout: int = FANOUT) -> DataFrame:
    """``rows`` with the root of their group (``subroot``), that of all groups (``root``) and the
    ``path`` between leaf and root: the texts of the siblings to the ``left`` and ``right`` per level.

    ``leaf`` names the column that holds each row's digest as hexadecimal text; groups are told apart and ordered by their
    texts.  The new columns replace others of their names.
    """
    scratch = Scratch(rows.sparkSession)
    # Null sorts first, and a text in UTF-8 order behind it.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    kept = [c for c in rows.columns if c not in ("subroot", "root", "path")]
    own = F.struct(F.lit(0).alias("_"), *(F.col(f"`{c}`") for c in kept if c != leaf))
    leaves = rows.select(tree.alias("tree"), F.col(order).alias("order"), F.unhex(leaf).alias("digest"), own.alias("row"))
    levels = _grown(leaves, fanout, scratch)

    groups = _roots(levels).select(F.lit("").alias("tree"), F.col("tree").alias("group"), F.col("tree").alias("order"), "digest")
    upper = _grown(groups, fanout, scratch)
    root = _roots(upper).select(_text(F.col("digest"))).first()
    top = rows.sparkSession.createDataFrame([("", [])], "tree string, path array<struct<left: binary, right: binary>>")
    above = _with_paths(upper, top, fanout).select(F.col("group").alias("tree"), _text(F.col("digest")).alias("subroot"), "path")
    found = _with_paths(levels, above, fanout)
    columns = [(_text(F.col("digest")) if c == leaf else F.col(f"row.`{c}`")).alias(c) for c in kept]
    return found.select(*columns, "subroot", F.lit(root[0] if root else None).cast("string").alias("root"), "path")
