"""Exact centroid clustering of integer vectors, with distances bounded in rotated coordinates.

All vectors are turned to their principal axes. The leading coordinates and the length of the
rest bound the distance to a centroid from below; only centroids that this bound allows to be
the nearest are compared, in integers.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vesseltrack.llm.tables import saved

LEADING = 12
#: Components are integers below this in size, so that 64-bit sums of squares can't overflow.
LIMIT = 1 << 26


def integer_vectors(vectors: DataFrame, vector: str, scale: int, size: int | None = None) -> DataFrame:
    """Add ``x``, the floor of ``scale`` times each component (read as double), and keep the rows
    that have it.

    Vectors are left out if they are null, hold null or non-finite components, have another
    ``size`` where one is given, or a component whose integer is not below ``LIMIT`` in size."""
    v = F.col(vector).cast("array<double>")
    good = F.forall(v, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < LIMIT / scale))
    if size is not None:
        good &= F.size(v) == size
    return vectors.where(F.coalesce(good, F.lit(False))).withColumn("x", F.transform(v, lambda c: F.floor(c * scale).cast("long")))


def matrix(column: pa.Array) -> np.ndarray:
    """Rows of a list column whose lists have one length."""
    return column.flatten().to_numpy().reshape(len(column), -1)


def principal_axes(rows: DataFrame, size: int) -> np.ndarray:
    """Axes of most spread first, as columns, from sums over all vectors ``x``."""
    def products(batches):
        total = None
        for b in batches:
            x = matrix(b.column(0))
            x = np.concatenate([x, np.ones((len(x), 1), np.int64)], 1).astype(np.float64)
            total = x.T @ x if total is None else total + x.T @ x
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["at", "total"])

    found = rows.select("x").mapInArrow(products, "at bigint, total double").groupBy("at").agg(F.sum("total").alias("total")).toArrow()
    total = np.zeros((size + 1) ** 2)
    total[found.column("at").to_numpy()] = found.column("total").to_numpy()
    total = total.reshape(size + 1, size + 1)
    mean = total[-1, :-1] / max(1, total[-1, -1])
    return np.linalg.eigh(total[:-1, :-1] / max(1, total[-1, -1]) - np.outer(mean, mean))[1][:, ::-1]


def rotated(x: np.ndarray, axes: np.ndarray, leading: int = LEADING) -> np.ndarray:
    """Leading coordinates of each row of ``x``, then the length of the rest."""
    turned = x @ axes
    return np.concatenate([turned[:, :leading], np.sqrt((turned[:, leading:] ** 2).sum(1, keepdims=True))], 1)


def nearest(x: np.ndarray, short: np.ndarray, centroids: np.ndarray, short_centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Number of the nearest centroid of each row (the smaller of equals), the squared distance,
    and how many distances were computed in full.

    ``short`` forms, made by ``rotated``, give lower bounds. The centroid of the least bound is
    measured first; others are measured where their bound isn't above its distance."""
    bound = (short ** 2).sum(1)[:, None] + (short_centroids ** 2).sum(1) - 2 * short @ short_centroids.T
    # Rounding errors are far below this share of the squared lengths.
    bound -= 1e-9 * ((short ** 2).sum(1)[:, None] + (short_centroids ** 2).sum(1)) + 1e-6
    rows, first = np.arange(len(x)), bound.argmin(1)
    distance = np.full(bound.shape, np.iinfo(np.int64).max)
    distance[rows, first] = ((x - centroids[first]) ** 2).sum(1)
    open_ = bound <= distance[rows, first][:, None]
    open_[rows, first] = False
    i, k = np.nonzero(open_)
    for lo in range(0, len(i), 4096):
        a, c = i[lo:lo + 4096], k[lo:lo + 4096]
        distance[a, c] = ((x[a] - centroids[c]) ** 2).sum(1)
    best = distance.argmin(1)
    return best, distance[rows, best], len(x) + len(i)


def cluster_vectors(rows: DataFrame, clusters: int, rounds: int, vec_id: str = "vec_id", seed: int = 1) -> DataFrame:
    """Cluster integer vectors ``x`` of one length: ``vec_id, cluster, distance, cluster_inertia,
    inertia, centroid_sha256``.

    The first centroids are the vectors with the smallest SHA-256 of ``<seed>:<vec_id>`` (null ids
    count as empty, equal hashes go by vector), fewer if there are fewer vectors. Each round
    assigns every vector to the nearest centroid, the smaller number of equals, and moves
    centroids to the floor of their vectors' mean; those without vectors stay. Distances are
    squared; a sum of them beyond 64 bits is null. Only the centroids and sums over all
    vectors reach the driver."""
    named = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(vec_id).cast("string"), F.lit(""))), 256)
    starts = rows.select(named.alias("h"), "x").orderBy("h", "x").limit(clusters).collect()
    schema = f"vec_id {rows.schema[vec_id].dataType.simpleString()}, cluster int, distance bigint, cluster_inertia bigint, inertia bigint, centroid_sha256 string"
    if not starts:
        return rows.sparkSession.createDataFrame([], schema)
    centroids = np.array([r["x"] for r in starts], np.int64)
    size = centroids.shape[1]
    axes = principal_axes(rows, size)

    def shorten(batches):
        for b in batches:
            short = rotated(matrix(b.column(1)), axes)
            yield pa.RecordBatch.from_arrays([*b.columns, pa.FixedSizeListArray.from_arrays(pa.array(short.ravel()), short.shape[1]).cast(pa.list_(pa.float64()))],
                                             names=["vec_id", "x", "short"])

    known = saved(rows.select(F.col(vec_id).alias("vec_id"), "x").mapInArrow(
        shorten, f"vec_id {rows.schema[vec_id].dataType.simpleString()}, x array<bigint>, short array<double>"), "rotated-vectors")

    def member_sums(centroids: np.ndarray):
        short_centroids = rotated(centroids, axes)

        def run(batches):
            sums = np.zeros((len(centroids), size + 1), np.int64)
            for b in batches:
                x = matrix(b.column(0))
                best = nearest(x, matrix(b.column(1)), centroids, short_centroids)[0]
                for k in np.unique(best):
                    sums[k, :-1] += x[best == k].sum(0)
                    sums[k, -1] += (best == k).sum()
            at = np.flatnonzero(sums)
            yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(sums.ravel()[at])], names=["at", "total"])
        return run

    for _ in range(rounds):
        totals = [0] * (len(centroids) * (size + 1))
        for r in known.select("x", "short").mapInArrow(member_sums(centroids), "at bigint, total bigint").groupBy("at").agg(
                F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect():
            totals[r["at"]] = int(r["total"])
        moved = centroids.copy()
        for k in range(len(centroids)):
            *own, n = totals[k * (size + 1):(k + 1) * (size + 1)]
            if n:
                moved[k] = [t // n for t in own]
        centroids = moved
    short_centroids = rotated(centroids, axes)

    def assign(batches):
        for b in batches:
            best, distance, _ = nearest(matrix(b.column(1)), matrix(b.column(2)), centroids, short_centroids)
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(best.astype(np.int32)), pa.array(distance)], names=["vec_id", "cluster", "distance"])

    assigned = saved(known.mapInArrow(assign, ", ".join(schema.split(", ")[:3])), "assigned-vectors")
    inertia = {r["cluster"]: int(r["s"]) for r in assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("s")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in centroids]

    def total(n: int):
        return F.lit(n if n < 1 << 63 else None).cast("long")

    each = F.array(*[total(inertia.get(k, 0)) for k in range(len(centroids))])
    return assigned.select("vec_id", "cluster", "distance", each[F.col("cluster")].alias("cluster_inertia"),
                           total(sum(inertia.values())).alias("inertia"),
                           F.array(*map(F.lit, digests))[F.col("cluster")].alias("centroid_sha256"))
