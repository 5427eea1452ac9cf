"""Exact k-means by shallot search.

Vectors become integers, so that sums, centroids and distances are exact and
ties have one answer.  Each vector remembers its centroid, the second-nearest
one, an upper bound on the distance to the first and a lower bound on that to
all others.  When centroids move, the bounds move with them, and a vector
whose bounds still keep the two apart is not looked at again.  For the rest,

1. the exact distances to the two remembered centroids are taken, and the
   closer one becomes the start;
2. the start's neighbours are scanned from near to far.  Only centroids within
   a ball around the start, of the radius of both distances together, can
   matter, and each closer find shrinks the ball;
3. survivors are compared by their squared distances in integers.

The state of all vectors is written after every round; the driver only ever
sees the centroids and their sums.

Kept are vectors with ``size`` components, none null or non-finite, of a
magnitude of at most ``LARGEST`` (so that squared distances fit 64 bits);
others have no row.  Equal vectors get equal results.  With fewer vectors than
centroids, each starts one; an empty table stays empty.  Vectors without an id
are assigned like others, but start a centroid only where ids run out.  A sum
of distances that does not fit 64 bits is null.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stovetop.session import Scratch

SIZE = 64
CENTROIDS = 16
ROUNDS = 3
SCALE = 64
LARGEST = float(1 << 21)
# Bounds are doubles and give way by this share, which covers all rounding.
SLACK = 1e-9
STATE = "cluster int, second int, upper double, lower double"


def whole_vectors(vectors: DataFrame, size: int = SIZE, scale: int = SCALE) -> DataFrame:
    """``vec_id`` and the vector in whole steps of ``1 / scale`` (``v``), for vectors that can be used."""
    v = F.col("embedding").cast("array<double>")
    fine = (F.size(v) == size) & F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) <= LARGEST))
    return vectors.where(F.coalesce(fine, F.lit(False))).select("vec_id", F.transform(v, lambda x: F.floor(x * scale).cast("int")).alias("v"))


def squared(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    return ((x - y) ** 2).sum(-1)


def roots(squares: np.ndarray) -> np.ndarray:
    return np.sqrt(squares.astype(float))


def nearest_two(x: np.ndarray, centroids: np.ndarray, first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The nearest and second-nearest centroid of each row of ``x`` and the squared distances to them.

    The search starts from the two given; equal distances go to the smaller number.
    """
    a, b = squared(x, centroids[first]), squared(x, centroids[second])
    swap = (b < a) | ((b == a) & (second < first))
    start = np.where(swap, second, first)
    best, near = start.copy(), np.where(swap, b, a)
    other, far = np.where(swap, first, second), np.where(swap, a, b)
    if len(centroids) == 1:
        return best, near, other, far
    gaps = roots(squared(centroids[:, None], centroids[None]))
    for c in np.unique(start):
        rows = np.flatnonzero(start == c)
        reach = roots(near[rows])  # the distance to the start stays the ball's inner part
        for n in np.argsort(gaps[c], kind="stable"):
            inside = gaps[c, n] <= (reach + roots(far[rows])) * (1 + SLACK)
            rows, reach = rows[inside], reach[inside]
            if not len(rows):
                break
            own = rows[(best[rows] != n) & (other[rows] != n)]
            found = squared(x[own], centroids[n])
            closer = (found < near[own]) | ((found == near[own]) & (n < best[own]))
            up, next_ = own[closer], own[~closer & ((found < far[own]) | ((found == far[own]) & (n < other[own])))]
            far[up], other[up] = near[up], best[up]
            near[up], best[up] = found[closer], n
            far[next_], other[next_] = squared(x[next_], centroids[n]), n
    return best, near, other, far


def _assigned(centroids: np.ndarray, moved: np.ndarray) -> Column:
    """The new state of each vector after every centroid moved by a distance of ``moved``."""
    most = int(moved.argmax())
    rest = np.delete(moved, most).max(initial=0.0)

    @F.arrow_udf(STATE)
    def assign(vectors: pa.Array, cluster: pa.Array, second: pa.Array, upper: pa.Array, lower: pa.Array) -> pa.Array:
        x = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(vectors), centroids.shape[1])
        first, other, up, low = (c.to_numpy(zero_copy_only=False).copy() for c in (cluster, second, upper, lower))
        shift = np.where(first == most, rest, moved[most])
        up = (up + moved[first]) * (1 + SLACK)
        low = low - shift - (low + shift) * SLACK
        rows = np.flatnonzero(up >= low)
        up[rows] = roots(squared(x[rows], centroids[first[rows]])) * (1 + SLACK)
        rows = rows[up[rows] >= low[rows]]
        first[rows], near, other[rows], far = nearest_two(x[rows], centroids, first[rows], other[rows])
        up[rows], low[rows] = roots(near) * (1 + SLACK), roots(far) * (1 - SLACK)
        return pa.StructArray.from_arrays([pa.array(first, pa.int32()), pa.array(other, pa.int32()), pa.array(up), pa.array(low)], names)

    names = ["cluster", "second", "upper", "lower"]
    return assign("v", *names)


def _starts(rows: DataFrame, count: int) -> np.ndarray:
    """The vectors whose ids have the smallest digests."""
    digest = F.sha2(F.concat(F.lit("1:"), F.col("vec_id").cast("string")), 256)
    return np.array([r["v"] for r in rows.orderBy(digest.asc_nulls_last(), "v").select("v").limit(count).collect()], np.int64)


def _means(state: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid's vectors' mean, rounded down; a centroid without vectors stays."""
    sums = [F.sum(F.get("v", i).cast("long")) for i in range(centroids.shape[1])]
    after = centroids.copy()
    for r in state.groupBy("cluster").agg(F.count(F.lit(1)).alias("n"), F.array(*sums).alias("sums")).collect():
        after[r["cluster"]] = [s // r["n"] for s in r["sums"]]
    return after


def clustered(vectors: DataFrame, count: int = CENTROIDS, rounds: int = ROUNDS, size: int = SIZE, scale: int = SCALE) -> DataFrame:
    """One row per usable vector: ``vec_id``, ``cluster``, the squared ``distance`` to its centroid, the
    sums of these over the cluster (``cluster_inertia``) and over all (``inertia``), and ``centroid_sha256``."""
    spark = vectors.sparkSession
    scratch = Scratch(spark)
    state = scratch.save(whole_vectors(vectors, size, scale), "vectors")
    centroids = _starts(state, count)
    found = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"
    if not len(centroids):
        return spark.createDataFrame([], found)
    zero, inf = F.lit(0), F.lit(float("inf"))
    unseen = state.select("vec_id", "v", zero.alias("cluster"), F.lit(min(1, len(centroids) - 1)).alias("second"), inf.alias("upper"), F.lit(0.0).alias("lower"))
    before, moved = state, np.zeros(len(centroids))
    rows = unseen
    for step in range(rounds + 1):
        state = scratch.save(rows.select("vec_id", "v", _assigned(centroids, moved).alias("s")).select("vec_id", "v", "s.*"), "assigned")
        scratch.drop(before)
        if step < rounds:
            after = _means(state, centroids)
            moved, centroids, before, rows = roots(squared(after, centroids)), after, state, state
    values = [",".join(map(str, c)) for c in centroids.tolist()]
    table = spark.createDataFrame(
        [(i, c, hashlib.sha256(t.encode()).hexdigest()) for i, (c, t) in enumerate(zip(centroids.tolist(), values, strict=True))],
        "cluster int, centroid array<int>, centroid_sha256 string",
    )
    apart = F.aggregate(F.zip_with("v", "centroid", lambda a, b: (a - b).cast("long")), F.lit(0).cast("long"), lambda s, d: s + d * d)
    near = state.join(F.broadcast(table), "cluster").select("vec_id", "cluster", apart.alias("distance"), "centroid_sha256")
    sums = near.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(20,0)")).cast("decimal(38,0)").alias("sum")).collect()
    total = sum(int(r["sum"]) for r in sums)
    fitting = [(r["cluster"], *(x if x < 1 << 63 else None for x in (int(r["sum"]), total))) for r in sums]
    totals = spark.createDataFrame(fitting, "cluster int, cluster_inertia long, inertia long")
    return near.join(F.broadcast(totals), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
