"""Clustering vectors around centroids, with a table of distances to fixed pivots.

Each vector's distances to a few pivots are computed and stored once.  In every round, the
difference between a vector's and a centroid's distance to a pivot is a lower bound of the
distance between the two.  Only centroids whose bound can still win are compared with the
vector itself, in whole numbers, so that results are exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetally.functions.sums import checked_sum
from pagetally.llm.storage import stored

# With components below this, squared distances of vectors with up to 128 components fit into 64 bits.
LARGEST = 2**27
CLUSTERED = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"


def whole_vectors(vectors: DataFrame, width: int, scale: int) -> DataFrame:
    """(vec_id, parts): floor(scale * component) of every vector of this width.

    Leaves out null vectors and those with null, non-finite or huge components.
    """
    fits = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LARGEST / scale)
    return (
        vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("parts"))
        .where((F.size("parts") == width) & F.forall("parts", fits))
        .select("vec_id", F.transform("parts", lambda x: F.floor(x * scale).cast("long")).alias("parts"))
    )


def rows_of(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def squared_distances(rows: np.ndarray, others: np.ndarray) -> np.ndarray:
    return ((rows[:, None, :] - others[None, :, :]) ** 2).sum(axis=2)


def spread_pivots(rows: np.ndarray, count: int) -> np.ndarray:
    """Up to `count` different rows, each the farthest from those before it."""
    chosen = rows[:1]
    while len(chosen) < count:
        gaps = squared_distances(rows, chosen).min(axis=1)
        if not gaps.any():
            break
        chosen = np.concatenate([chosen, rows[[gaps.argmax()]]])
    return chosen


def nearest_centroids(
    rows: np.ndarray, to_pivots: np.ndarray, centroids: np.ndarray, pivots: np.ndarray
) -> tuple[np.ndarray, np.ndarray, int]:
    """Each row's nearest centroid (the first of equally near ones) and squared distance.

    Also returns how many distances had to be computed.
    """
    of_centroids = np.sqrt(squared_distances(centroids, pivots))
    bounds = np.zeros((len(rows), len(centroids)))
    for own, other in zip(to_pivots.T, of_centroids.T, strict=True):
        np.maximum(bounds, np.abs(own[:, None] - other[None, :]), out=bounds)
    # A little less than computed, so that rounding drops no centroid.
    bounds = np.maximum(bounds * (1 - 1e-9) - 1e-6, 0) ** 2
    line = np.arange(len(rows))
    first = bounds.argmin(axis=1)
    exact = np.full(bounds.shape, np.iinfo(np.int64).max)
    exact[line, first] = ((rows - centroids[first]) ** 2).sum(axis=1)
    open_ = bounds <= exact[line, first][:, None]
    open_[line, first] = False
    for k in range(len(centroids)):
        left = np.flatnonzero(open_[:, k])
        exact[left, k] = ((rows[left] - centroids[k]) ** 2).sum(axis=1)
    nearest = exact.argmin(axis=1)
    return nearest, exact[line, nearest], len(rows) + int(open_.sum())


def cluster_sums(table: DataFrame, centroids: np.ndarray, pivots: np.ndarray) -> dict[int, np.ndarray]:
    """Each non-empty cluster's number of vectors, followed by their componentwise sums."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(centroids), centroids.shape[1] + 1), object)
        for batch in batches:
            rows = rows_of(batch["parts"], centroids.shape[1])
            nearest, *_ = nearest_centroids(rows, rows_of(batch["to_pivots"], len(pivots)), centroids, pivots)
            for k in np.unique(nearest):
                own = rows[nearest == k]
                sums[k] += np.array([len(own), *own.sum(axis=0).tolist()], object)
        clusters, places = np.nonzero(sums)
        yield pa.RecordBatch.from_arrays(
            [pa.array(clusters), pa.array(places), pa.array(sums[clusters, places].tolist(), pa.int64())],
            names=["cluster", "place", "total"],
        )

    totals = table.select("parts", "to_pivots").mapInArrow(partial, "cluster long, place long, total long")
    found: dict[int, np.ndarray] = {}
    wide = F.sum(F.col("total").cast("decimal(38,0)")).alias("total")
    # One row for each cluster and component, whatever the number of vectors.
    for cluster, place, total in totals.groupBy("cluster", "place").agg(wide).collect():
        found.setdefault(cluster, np.zeros(centroids.shape[1] + 1, object))[place] = int(total)
    return found


def clustered_vectors(
    vectors: DataFrame,
    clusters: int = 16,
    rounds: int = 3,
    width: int = 64,
    scale: int = 64,
    pivots: int = 8,
    seed: str = "1",
) -> DataFrame:
    """Each vector's cluster, its squared distance to the centroid, and sums of these distances.

    vectors has vec_id and embedding, whose components become floor(scale * component).  The
    first centroids are the vectors whose "<seed>:<vec_id>" has the smallest SHA-256.  In each
    round every vector goes to its nearest centroid, ties to the smaller number, and
    centroids with vectors move to the floor of their mean.  A last assignment follows.

    Vectors of another width, null ones and those with null, non-finite or huge components
    (2^27 / scale or more) are left out.  Equal rows and ids each count; rows without an id are
    clustered but start no cluster unless others are lacking.  With fewer vectors than
    `clusters`, each starts one.
    """
    spark = vectors.sparkSession
    known = whole_vectors(vectors, width, scale)
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    drawn = known.orderBy(order.asc_nulls_last(), "parts").limit(max(clusters, 8 * pivots)).collect()
    if not drawn:
        return spark.createDataFrame([], CLUSTERED)
    drawn = np.array([x["parts"] for x in drawn], np.int64)
    centroids, fixed = drawn[:clusters], spread_pivots(drawn, pivots)

    def distances(parts: pa.Array) -> pa.Array:
        found = np.sqrt(squared_distances(rows_of(parts, width), fixed))
        return pa.array(list(found), pa.list_(pa.float64()))

    table = stored(known.withColumn("to_pivots", F.arrow_udf(distances, "array<double>")("parts")), "pivot-distances")
    for _ in range(rounds):
        centroids = centroids.copy()
        for k, (count, *sums) in cluster_sums(table, centroids, fixed).items():
            centroids[k] = [x // count for x in sums]

    def assign(parts: pa.Array, to_pivots: pa.Array) -> pa.Array:
        nearest, squared, _ = nearest_centroids(
            rows_of(parts, width), rows_of(to_pivots, len(fixed)), centroids, fixed
        )
        return pa.StructArray.from_arrays(
            [pa.array(nearest, pa.int32()), pa.array(squared, pa.int64())], names=["cluster", "distance"]
        )

    assigned = stored(
        table.select(
            "vec_id", F.arrow_udf(assign, "cluster int, distance long")("parts", "to_pivots").alias("found")
        ).select("vec_id", "found.*"),
        "clusters",
    )
    names = [hashlib.sha256(",".join(map(str, x)).encode()).hexdigest() for x in centroids.tolist()]
    inertia = assigned.groupBy("cluster").agg(checked_sum("distance").alias("cluster_inertia"))
    # At most one row for each centroid.
    facts = inertia.withColumns(
        {
            "inertia": inertia.agg(checked_sum("cluster_inertia")).scalar(),
            "centroid_sha256": F.get(F.array(*map(F.lit, names)), "cluster"),
        }
    )
    return assigned.join(F.broadcast(facts), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
