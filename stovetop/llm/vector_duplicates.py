"""Near-duplicate embeddings by a dual traversal of cover trees.

Vectors of one label are linked when their cosine is at least 0.98, which on
the unit sphere means a distance of at most 0.2.  All such pairs are found:

1. *Copies.*  Equal vectors of a label become one point that knows their number.
2. *Blocks.*  Points go to the nearest of a few pivots, and each pivot's points
   to blocks of bounded size.  Two blocks are compared only if their covering
   radii let them hold a close pair.
3. *Trees.*  A block becomes a cover tree: nested levels whose radii halve,
   each point within the radius of its parent.  Two trees are traversed
   together.  A pair of nodes is dropped when their covering radii keep their
   points too far apart, taken whole when they keep them close enough, and
   opened otherwise.

A task reports for each point how many vectors it links to and one link that
holds its group together, so a dense group costs a row per point, not per pair.

Vectors that are null, zero, or hold null or non-finite components, and those
without a label, link with nothing; neither do vectors of different lengths.
Repeated rows count as further vectors and get the same result.  Rows without
an id are kept.  Other columns are not read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stovetop.operators.components import connected_components
from stovetop.session import scratch_path

LEAST_COSINE = 0.98
BLOCK = 2_000
MAX_PIVOTS = 128
CENTERS = 16
# More than distances near zero can be off: they are roots of differences of about 1e-16.
SLACK = 1e-7


class Node:
    """A point (``center``), the points below it with their distances' maximum, and child nodes."""

    __slots__ = ("center", "children", "points", "radius")

    def __init__(self, center: int, points: np.ndarray, radius: float, children: list[Node]) -> None:
        self.center, self.points, self.radius, self.children = center, points, radius, children


def distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0.0, 2.0 - 2.0 * (x @ y.T)))


def cover_tree(unit: np.ndarray, points: np.ndarray | None = None, scale: float = 2.0) -> Node:
    """A tree over the rows of ``unit``; the first point of each node is its center.

    Distances are computed only from points that may become centers, a few at a time.  Points are
    taken in a random order, so that these few seldom lie together.
    """
    points = np.random.default_rng(0).permutation(len(unit)) if points is None else points
    radius = float(distances(unit[points[:1]], unit[points]).max())
    if radius <= SLACK or len(points) == 1:
        return Node(int(points[0]), points, radius, [])
    while scale >= radius:
        scale /= 2
    left, children = points, []
    while len(left):
        apart, free = distances(unit[left[:CENTERS]], unit[left]), np.ones(len(left), bool)
        for i, row in enumerate(apart):
            if free[i]:
                near = free & (row <= scale)
                near[i] = True
                free &= ~near
                own = left[near]
                children.append(Node(int(own[0]), own, 0.0, []) if len(own) == 1 else cover_tree(unit, own, scale))
        left = left[free]
    return Node(int(points[0]), points, radius, children)


def close_pairs(x: np.ndarray, y: np.ndarray, same: bool, least_cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Groups of row numbers of ``x`` and ``y``, in which every pair across is close enough.

    With ``same`` the two are one block, and pairs turn up in both directions, points with themselves too.
    """
    reach = float(np.sqrt(2 - 2 * least_cosine))
    tree = cover_tree(x)
    open_pairs = [(tree, tree if same else cover_tree(y))]
    while open_pairs:
        a, b = open_pairs.pop()
        ours, theirs = a.children or [a], b.children or [b]
        cosines = x[[n.center for n in ours]] @ y[[n.center for n in theirs]].T
        apart = np.sqrt(np.maximum(0.0, 2.0 - 2.0 * cosines))
        radii = np.array([n.radius for n in ours])[:, None] + np.array([n.radius for n in theirs])
        for i, j in zip(*np.nonzero(apart <= reach + radii + SLACK), strict=True):
            one, two = ours[i], theirs[j]
            if len(one.points) == len(two.points) == 1:
                if cosines[i, j] >= least_cosine:
                    yield one.points, two.points
            elif apart[i, j] + radii[i, j] <= reach - SLACK:
                yield one.points, two.points
            elif one.children or two.children:
                open_pairs.append((one, two))
            else:  # points closer to their centers than distances can tell
                for p in one.points:
                    near = two.points[y[two.points] @ x[p] >= least_cosine]
                    if len(near):
                        yield np.array([p]), near


def _unit(rows: pa.Array) -> np.ndarray:
    values = rows.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(rows), -1)
    values /= np.abs(values).max(axis=1, keepdims=True)  # so that squares neither vanish nor overflow
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def _compare(batches: Iterator[pa.RecordBatch], least_cosine: float) -> Iterator[pa.RecordBatch]:
    """Links between the two blocks of each row, by point: how many, and a fellow of its group."""
    for batch in batches:
        for k in range(batch.num_rows):
            blocks = [batch.column(c)[k].values for c in ("one", "two")]
            ids, copies = ([b.field(f).to_numpy(zero_copy_only=False) for b in blocks] for f in ("id", "copies"))
            same = batch.column("same")[k].as_py()
            unit = [_unit(b.field("v")) for b in blocks]
            links = [np.zeros(len(x), np.int64) for x in ids]
            held: list[tuple[np.ndarray, np.ndarray]] = []
            for a, b in close_pairs(*unit, same, least_cosine):
                links[0][a] += copies[1][b].sum()
                links[1][b] += copies[0][a].sum()
                # One of each side holds the group together.
                held += [(ids[0][a], np.full(len(a), ids[1][b[0]])), (ids[1][b], np.full(len(b), ids[0][a[0]]))]
            root: dict[int, int] = {}

            def top(i: int, root: dict[int, int] = root) -> int:
                while (up := root.setdefault(i, i)) != i:
                    root[i] = i = root[up]
                return i

            for own, fellow in held:
                for i, j in zip(own.tolist(), fellow.tolist(), strict=True):
                    i, j = top(i), top(j)
                    root[max(i, j)] = min(i, j)
            found = [(int(i), int(n)) for side in ((0,) if same else (0, 1)) for i, n in zip(ids[side], links[side], strict=True) if n]
            yield pa.RecordBatch.from_arrays(
                [pa.array([x[0] for x in found], pa.int64()), pa.array([x[1] for x in found], pa.int64()), pa.array([top(x[0]) for x in found], pa.int64())],
                ["id", "links", "fellow"],
            )


def near_duplicate_vectors(vectors: DataFrame, least_cosine: float = LEAST_COSINE) -> DataFrame:
    """One row per input row: ``vec_id``, ``n_links`` (other vectors linked directly),
    ``component_id`` (the smallest ``vec_id`` reachable by links) and ``kept`` (whether that is its own)."""
    spark = vectors.sparkSession
    rows = vectors.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("v"))
    fine = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0)
    able = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(fine, F.lit(False)))
    path = scratch_path(spark, "points")
    able.groupBy("label", "v").agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies")).write.parquet(path)
    points = spark.read.parquet(path)

    count = points.count()
    pivots = [r["v"] for r in points.orderBy(F.xxhash64("id"), "id").select("v").limit(min(MAX_PIVOTS, count // (10 * BLOCK) + 1)).collect()]
    centers = {n: [np.array(p) / np.linalg.norm(p) for p in pivots if len(p) == n] for n in set(map(len, pivots))}

    @F.arrow_udf("pivot int, far double")
    def nearest(column: pa.Array) -> pa.Array:
        pivot, far = np.zeros(len(column), np.int32), np.full(len(column), 2.0)
        sizes = np.array([len(x) for x in column])
        for size in set(sizes.tolist()) & set(centers):
            own = np.flatnonzero(sizes == size)
            apart = distances(_unit(column.take(pa.array(own))), np.array(centers[size]))
            pivot[own], far[own] = apart.argmin(1), apart.min(1)
        return pa.StructArray.from_arrays([pa.array(pivot), pa.array(far)], ["pivot", "far"])

    placed = points.select("*", F.size("v").alias("size"), nearest("v").alias("near")).select("*", "near.*").drop("near")
    cells = placed.groupBy("label", "size", "pivot").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("parts"))
    path = scratch_path(spark, "blocks")
    placed.join(cells, ["label", "size", "pivot"]).withColumn("part", F.pmod(F.xxhash64("id"), "parts")).groupBy(
        "label", "size", "pivot", "part"
    ).agg(F.max("far").alias("radius"), F.collect_list(F.struct("id", "copies", "v")).alias("points")).write.parquet(path)
    blocks = spark.read.parquet(path).withColumn("block", F.struct("pivot", "part"))

    between = [
        (size, i, j, float(distances(a[None], b[None])[0, 0])) for size, own in centers.items() for i, a in enumerate(own) for j, b in enumerate(own)
    ]
    gaps = spark.createDataFrame(between, "size int, p int, q int, gap double")
    one, two = (blocks.select("label", "size", F.col("pivot").alias(p), F.col("radius").alias(r), F.col("block").alias(b)) for p, r, b in (("p", "r", "a"), ("q", "s", "b")))
    reach = float(np.sqrt(2 - 2 * least_cosine)) + SLACK
    near = one.join(two, ["label", "size"]).where("a <= b").join(F.broadcast(gaps), ["size", "p", "q"], "left")
    near = near.where((F.col("a") == F.col("b")) | F.col("gap").isNull() | (F.col("gap") <= F.col("r") + F.col("s") + reach))
    pairs = near.select("label", "size", "a", "b").join(
        blocks.select("label", "size", F.col("block").alias("a"), F.col("points").alias("one")), ["label", "size", "a"]
    ).join(blocks.select("label", "size", F.col("block").alias("b"), F.col("points").alias("two")), ["label", "size", "b"])

    path = scratch_path(spark, "vector-links")
    pairs.select((F.col("a") == F.col("b")).alias("same"), "one", "two").mapInArrow(
        lambda batches: _compare(batches, least_cosine), "id long, links long, fellow long"
    ).write.parquet(path)
    links = spark.read.parquet(path)
    components = connected_components(links.select("id", "fellow")).withColumnRenamed("node", "id")
    found = (
        points.join(links.groupBy("id").agg(F.sum("links").alias("links")), "id", "left").join(components, "id", "left")
        .select("label", "v", (F.col("links") - 1).alias("links"), F.coalesce("component", "id").alias("component"))
    )
    joined = rows.join(found, ["label", "v"], "left")
    component = F.when(F.col("vec_id").isNotNull(), F.coalesce("component", "vec_id"))
    return joined.select(
        "vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        (F.col("vec_id").isNull() | (component == F.col("vec_id"))).alias("kept"),
    )
