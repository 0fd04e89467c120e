"""Cluster vectors around centroids (Lloyd's algorithm), with the dimensions dealt out to shards.

Vectors are stored in packs, each pack cut into blocks of columns. A task that reads a block needs only that
slice of the centroids, and computes the block's share of each squared distance. The shares of a pack are added
by its key, which gives whole distances and so the nearest centroid of each vector. Then every block adds up its
own columns per cluster, which gives its slice of the new centroids. All numbers are integers, so results are
exact and don't depend on how the vectors are spread over tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.llm.frames import stored

PACK_VECTORS = 4096
BLOCK_COLUMNS = 32

#: Larger numbers count as this one, so that squared distances of up to 128 components fit into 64 bits.
LARGEST = 1 << 27


def _to_bytes(numbers: np.ndarray) -> bytes:
    """Integers in the narrowest type that holds them all, after a letter for that type."""
    kind = np.result_type(np.min_scalar_type(numbers.min()), np.min_scalar_type(numbers.max()))
    return kind.char.encode() + numbers.astype(kind).tobytes()


def _from_bytes(data: bytes) -> np.ndarray:
    return np.frombuffer(data, chr(data[0]), offset=1).astype(np.int64)


def whole_numbers(vectors: DataFrame, dimensions: int, scale: int) -> DataFrame:
    """``vec_id`` and ``point`` (``floor(scale * x)`` of each component) of all complete vectors."""
    component = F.col("embedding")
    complete = (F.size(component) == dimensions) & F.forall(
        component, lambda x: F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False))
    )

    def whole(x: Column) -> Column:
        scaled = F.floor(F.greatest(F.least(x.cast("double") * scale, F.lit(float(LARGEST))), F.lit(float(-LARGEST))))
        return scaled.cast("long")

    return vectors.where(complete).select(F.col("vec_id").cast("long"), F.transform(component, whole).alias("point"))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut vectors into packs, and each pack into blocks of columns. Only the first block carries the ids."""
    pack = TaskContext.get().partitionId() << 32
    for batch in batches:
        for start in range(0, batch.num_rows, PACK_VECTORS):
            part = batch.slice(start, PACK_VECTORS)
            points = part.column("point").flatten().to_numpy().reshape(part.num_rows, -1)
            cuts = range(0, points.shape[1], BLOCK_COLUMNS)
            rows = {
                "pack": [pack] * len(cuts),
                "first": list(cuts),
                "ids": [part.column("vec_id").to_pylist(), *[None] * (len(cuts) - 1)],
                "numbers": [_to_bytes(points[:, c : c + BLOCK_COLUMNS]) for c in cuts],
            }
            kinds = [pa.int64(), pa.int32(), pa.list_(pa.int64()), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(rows.values(), kinds, strict=True)], list(rows))
            pack += 1


def _nearest(blocks: DataFrame, centroids: np.ndarray) -> DataFrame:
    """For each pack, the nearest centroid of each vector (ties: the first) and the squared distance."""

    def shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for first, numbers in zip(batch.column("first").to_pylist(), batch.column("numbers").to_pylist(), strict=True):
                part = centroids[:, first : first + BLOCK_COLUMNS]
                points = _from_bytes(numbers).reshape(-1, part.shape[1])
                found.append(_to_bytes(np.stack([((points - c) ** 2).sum(1) for c in part], axis=1)))
            yield pa.RecordBatch.from_arrays([batch.column("pack"), pa.array(found, pa.binary())], ["pack", "shares"])

    def add(pack: pa.Table) -> pa.Table:
        distances = sum(_from_bytes(s) for s in pack["shares"].to_pylist()).reshape(-1, len(centroids))
        cluster = distances.argmin(1)
        own = distances[np.arange(len(cluster)), cluster]
        rows = [[pack["pack"][0].as_py()], [_to_bytes(cluster)], [_to_bytes(own)]]
        return pa.table(dict(zip(("pack", "clusters", "distances"), rows, strict=True)))

    partial = blocks.select("pack", "first", "numbers").mapInArrow(shares, "pack long, shares binary")
    return partial.groupBy("pack").applyInArrow(add, "pack long, clusters binary, distances binary")


def _moved(blocks: DataFrame, nearest: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """New centroids: the floor of the mean of each cluster's vectors; empty clusters keep theirs."""
    k, dimensions = centroids.shape

    def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((k, dimensions), np.int64), np.zeros((k, dimensions), np.int64)
        for batch in batches:
            for row in batch.to_pylist():
                own = slice(row["first"], row["first"] + BLOCK_COLUMNS)
                cluster = _from_bytes(row["clusters"])
                points = _from_bytes(row["numbers"]).reshape(len(cluster), -1)
                for c in np.unique(cluster):
                    sums[c, own] += points[cluster == c].sum(0)
                    counts[c, own] += (cluster == c).sum()
        place = np.flatnonzero(counts)
        columns = [pa.array(place), pa.array(sums.ravel()[place]), pa.array(counts.ravel()[place])]
        yield pa.RecordBatch.from_arrays(columns, ["place", "total", "n"])

    joined = blocks.select("pack", "first", "numbers").join(nearest.select("pack", "clusters"), "pack")
    sums = joined.mapInArrow(slices, "place long, total long, n long")
    # one row per cluster and dimension
    sums = sums.groupBy("place").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).toArrow()
    moved = centroids.copy()
    moved.ravel()[sums["place"].to_numpy()] = sums["total"].to_numpy() // sums["n"].to_numpy()
    return moved


def _listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            columns = [row["ids"], _from_bytes(row["clusters"]), _from_bytes(row["distances"])]
            kinds = [pa.int64(), pa.int32(), pa.int64()]
            arrays = [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)]
            yield pa.RecordBatch.from_arrays(arrays, ["vec_id", "cluster", "distance"])


def cluster_vectors(
    vectors: DataFrame, clusters: int = 16, rounds: int = 3, dimensions: int = 64, scale: int = 64, seed: int = 1
) -> DataFrame:
    """The cluster of each vector after ``rounds`` moves of the centroids, one row per complete vector.

    ``vectors`` has ``vec_id`` and ``embedding`` (numbers); other columns are ignored. Vectors that are NULL, have
    another number of components than ``dimensions``, or hold a NULL, NaN or infinite one, are left out. Components
    become ``floor(scale * x)``. The first centroids are the vectors whose ids have the smallest hashes with
    ``seed``; with fewer vectors than ``clusters`` there are as many clusters as vectors.

    Returns ``vec_id``, ``cluster``, ``distance`` (squared), ``cluster_inertia`` and ``inertia`` (distances summed
    over the cluster and over all vectors) and ``centroid``. Ties go to the cluster of the smaller number. Repeated
    rows and rows without an id are vectors of their own. An empty table gives an empty table.
    """
    spark = vectors.sparkSession
    points = whole_numbers(vectors, dimensions, scale)
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = points.orderBy(draw, "point").limit(clusters).collect()
    centroids = np.array([r.point for r in first], np.int64).reshape(-1, dimensions)
    blocks = stored(points.mapInArrow(_blocks, "pack long, first int, ids array<long>, numbers binary"), "column-blocks")

    for _ in range(rounds if len(first) else 0):
        centroids = _moved(blocks, _nearest(blocks, centroids), centroids)
    ids = blocks.where("first = 0").select("pack", "ids")
    listed = _nearest(blocks, centroids).join(ids, "pack").mapInArrow(_listed, "vec_id long, cluster int, distance long")
    listed = stored(listed, "clusters")

    inertia = {r.cluster: r.inertia for r in listed.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    known = [(c, n, sum(inertia.values()), centroids[c].tolist()) for c, n in inertia.items()]
    schema = "cluster int, cluster_inertia long, inertia long, centroid array<long>"
    return listed.join(F.broadcast(spark.createDataFrame(known, schema)), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid"
    )
