"""Exact k-means that rescans only the vectors whose bounds have expired.

A vector's gap is the distance to its second nearest centroid less the one to its
own. While centroids move, a gap shrinks by no more than its own centroid's step plus
the longest step of any other; these sums add up to the cluster's drift. Until the
drift has used up the gap, the vector stays where it is and need not be looked at.

Each cluster therefore keeps a heap of its vectors by expiry, which is the gap plus
the drift at the time when it was measured. Heaps are Parquet files sorted by cluster
and expiry: popping what has expired is a filter that reads only the front of each
cluster's rows. Popped vectors are compared with all centroids again and written to
new files; what is left in the old files stays valid, so no vector that keeps its
place is read, shuffled or rewritten. Centroids follow from running sums, to which a
vector counts only when it changes its cluster.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.sources.warehouse import cut_lineage

# Squared distances of components below this fit 64-bit integers.
COMPONENT_LIMIT = 1 << 27
# Relative and absolute room for rounding when distances are taken as floats.
MARGIN = 1e-9

Batches = Iterator[pa.RecordBatch]


def _matrix(vectors: pa.ListArray, size: int) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _vectors(table: DataFrame, id_column: str, vector_column: str, size: int, scale: float) -> DataFrame:
    """(id, vector) of the vectors that can be clustered, as integers."""

    def whole(batches: Batches) -> Batches:
        for batch in batches:
            full = batch.filter(pa.array(batch.column("vector").value_lengths().fill_null(-1).to_numpy(zero_copy_only=False) == size))
            cells = np.floor(scale * _matrix(full.column("vector"), size).astype(float))
            kept = (np.abs(cells) < COMPONENT_LIMIT).all(axis=1)  # false for NaN, which also stands for NULL
            cells = cells[kept].astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(cells) + 1, dtype=np.int32) * size), pa.array(cells.ravel()))
            yield pa.record_batch({"id": full.column("id").filter(pa.array(kept)), "vector": lists})

    named = table.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
    return named.mapInArrow(whole, "id long, vector array<int>")


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances of integer vectors (rows) to integer centroids."""
    largest = max(np.abs(vectors).max(initial=0), np.abs(centroids).max(initial=0))
    # Sums of products below 2**53 are exact in floats, which multiply faster.
    kind = np.float64 if 4 * vectors.shape[1] * int(largest) ** 2 < 1 << 53 else np.int64
    v, c = vectors.astype(kind), centroids.astype(kind)
    return ((v * v).sum(axis=1)[:, None] - 2 * (v @ c.T) + (c * c).sum(axis=1)).astype(np.int64)


def _nearest(centroids: np.ndarray, drift: np.ndarray) -> Callable[[Batches], Batches]:
    """Assigns each vector to its nearest centroid, of equals the first, and works
    out when that expires."""

    def assign(batches: Batches) -> Batches:
        for batch in batches:
            if not batch.num_rows:
                continue
            squares = squared_distances(_matrix(batch.column("vector"), centroids.shape[1]), centroids)
            cluster, at = squares.argmin(axis=1), np.arange(len(squares))
            own = np.sqrt(squares[at, cluster].astype(float))
            others = squares.astype(float)
            others[at, cluster] = np.inf
            second = np.sqrt(others.min(axis=1))
            gap = np.maximum(second * (1 - MARGIN) - own * (1 + MARGIN) - MARGIN, 0)
            yield pa.record_batch({
                "cluster": pa.array(cluster, pa.int32()), "expiry": drift[cluster] + gap, "id": batch.column("id"),
                "vector": batch.column("vector"), "old": batch.column("old"),
            })

    return assign


def _between(low: np.ndarray | None, high: np.ndarray | None) -> Column:
    """Rows whose expiry lies above `low` and at most at `high` of their cluster."""
    def one(cluster: int) -> Column:
        within = F.col("cluster") == cluster
        if low is not None:
            within &= F.col("expiry") > float(low[cluster])
        return within if high is None else within & (F.col("expiry") <= float(high[cluster]))

    return reduce(lambda a, b: a | b, [one(c) for c in range(len(low if low is not None else high))])


def _moved_sums(run: DataFrame, size: int) -> list:
    """What each cluster has gained and lost: (cluster, vectors, sum per component)."""
    sides = F.array(F.struct(F.col("cluster").alias("c"), F.lit(1).alias("sign")), F.struct(F.col("old").alias("c"), F.lit(-1).alias("sign")))
    sums = [F.sum((F.col("sign") * F.col("vector")[i]).cast("long")) for i in range(size)]
    return run.where("cluster != old").select("vector", F.inline(sides)).where("c >= 0").groupBy("c").agg(F.sum("sign"), *sums).collect()


def cluster_vectors(
    table: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
    clusters: int = 16, rounds: int = 3, size: int = 64, scale: float = 64, seed: int = 1,
) -> DataFrame:
    """(id, cluster, distance, cluster_inertia, inertia, centroid) for every vector.

    Vectors of exactly `size` components become integers, floor(`scale` * x). The
    first centroids are the `clusters` vectors with the smallest SHA-256 of
    '`seed`:id'. Each of `rounds` assigns every vector to its nearest centroid, of
    equally near ones to the first, and moves centroids to the floor of their vectors'
    mean; a centroid without vectors stays. A last assignment follows. distance is
    squared, and the inertias are its sums over the cluster and over all.

    Vectors that are NULL, of another size, hold NULL or non-finite components, or
    components of 2**27 or more after scaling are left out. Repeated rows count as
    often as they occur. With fewer vectors than `clusters` there are as many
    centroids as vectors, and without any the result is empty. Other columns are
    not read. Only centroids and sums per cluster reach the driver.
    """
    spark, vectors = table.sparkSession, _vectors(table, id_column, vector_column, size, scale)
    rank = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    first = vectors.orderBy(rank, "id", "vector").limit(clusters).collect()
    centroids = np.array([x.vector for x in first], np.int64).reshape(-1, size)
    count, sums = np.zeros(len(first), np.int64), np.zeros((len(first), size), np.int64)
    drift, popped, runs = np.zeros(len(first)), None, []
    expired = vectors.withColumn("old", F.lit(-1))
    for step in range(rounds + 1 if first else 0):
        run = cut_lineage(expired.mapInArrow(_nearest(centroids, drift), "cluster int, expiry double, id long, vector array<int>, old int").sortWithinPartitions("cluster", "expiry"))
        # Of earlier files, what has not expired by now is still valid.
        popped, runs = drift.copy(), [*runs, run]
        if step == rounds:
            break
        for row in _moved_sums(run, size):
            count[row[0]] += row[1]
            sums[row[0]] += np.array(row[2:], np.int64)
        moved = np.where(count[:, None] > 0, sums // np.maximum(count, 1)[:, None], centroids)
        steps = np.sqrt(((moved - centroids).astype(float) ** 2).sum(axis=1)) * (1 + MARGIN)
        if not steps.any():
            break
        longest = np.array([np.delete(steps, c).max(initial=0) for c in range(len(steps))])
        centroids, drift = moved, drift + steps + longest
        due = [old.where(_between(popped, drift)) for old in runs[:-1]] + [run.where(_between(None, drift))]
        expired = reduce(DataFrame.union, due).select("id", "vector", F.col("cluster").alias("old"))

    def measure(batches: Batches) -> Batches:
        for batch in batches:
            own = centroids[batch.column("cluster").to_numpy()]
            off = _matrix(batch.column("vector"), size) - own
            yield pa.record_batch({"id": batch.column("id"), "cluster": batch.column("cluster"), "distance": (off * off).sum(axis=1)})

    schema = "id long, cluster int, distance long"
    if not runs:
        placed = spark.createDataFrame([], schema)
    else:
        live = [old.where(_between(popped, None)) for old in runs[:-1]] + runs[-1:]
        placed = cut_lineage(reduce(DataFrame.union, live).select("id", "cluster", "vector").mapInArrow(measure, schema))
    inertia = {row[0]: row[1] for row in placed.groupBy("cluster").agg(F.try_sum("distance")).collect()}
    total = None if None in inertia.values() else sum(inertia.values())
    about = [(c, n, total, [int(x) for x in centroids[c]]) for c, n in inertia.items()]
    about = spark.createDataFrame(about, "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return placed.join(F.broadcast(about), "cluster").select(F.col("id").alias(id_column), "cluster", "distance", "cluster_inertia", "inertia", "centroid")


def fingerprint(centroid: str = "centroid") -> Column:
    """SHA-256 of a centroid's components, as decimals joined by commas."""
    return F.sha2(F.array_join(F.col(centroid).cast("array<string>"), ",").cast("binary"), 256)
