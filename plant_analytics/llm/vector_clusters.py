"""K-means over vectors whose dimensions are dealt over tasks.

Vectors become integers and are cut into blocks of columns. A task works on one
block of many vectors and needs only the centroids' slice of those columns. It
computes exact partial distances; adding a vector's blocks gives its distances,
whose least names the cluster. The clusters then go back to the blocks, and each
block computes the new values of its own slice. Neither a task nor the driver
ever holds whole vectors and all centroids together.

All sums are whole numbers, so the result does not depend on how the data are
partitioned, on lost executors or on the order of additions.

Edge cases: vectors of another length, with a NULL or non-finite component or
NULL themselves are left out. Repeated rows count each. Of equally near centroids
the one with the smaller number wins. With fewer vectors than clusters, each
vector starts a cluster; an empty table gives no rows. Scaled components are
held within ``LARGEST``, so that distances fit 64 bits. Columns other than the
id and the vector are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plant_analytics.llm.storage import kept, read_table

LARGEST = 1 << 27
#: Partial distances that a task holds at a time.
CELLS = 4_000_000
#: Centroid slices up to this many bytes are sent to all tasks; larger ones are joined by shuffle.
BROADCAST_BYTES = 64_000_000


def packed(values: np.ndarray) -> bytes:
    """Whole numbers in as few bytes each as the largest needs, which the first byte tells."""
    top = int(np.abs(values).max(initial=0))
    size = next(s for s in (1, 2, 4, 8) if top < 1 << (8 * s - 1))
    return bytes([size]) + values.astype(f"<i{size}").tobytes()


def unpacked(data: bytes, columns: int) -> np.ndarray:
    return np.frombuffer(data, f"<i{data[0]}", offset=1).astype(np.int64).reshape(-1, columns)


def whole_vectors(vectors: DataFrame, dimensions: int, scale: int, name: str, vector: str) -> DataFrame:
    """``id`` and ``x``, the components times ``scale`` rounded down, of each complete vector."""
    whole = F.transform(vector, lambda v: F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), F.floor(v.cast("double") * scale))).cast("long"))
    complete = (F.size(vector) == dimensions) & F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return vectors.where(complete).select(F.col(name).cast("long").alias("id"), whole.alias("x"))


@dataclass(frozen=True)
class Blocks:
    """How vectors are cut into blocks of columns, and the work that tasks do on blocks."""

    dimensions: int
    clusters: int
    width: int

    def columns(self, block: int) -> int:
        return min(self.width, self.dimensions - block * self.width)

    def cut(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Chunks of vectors, one row per block of columns. The first block carries the ids."""
        chunk = TaskContext.get().partitionId() << 32
        rows = max(1, CELLS // self.clusters)
        for batch in batches:
            for start in range(0, batch.num_rows, rows):
                part = batch.slice(start, rows)
                x = part.column("x").flatten().to_numpy().reshape(-1, self.dimensions)
                pieces = [packed(x[:, k:k + self.width]) for k in range(0, self.dimensions, self.width)]
                yield pa.RecordBatch.from_pydict({
                    "chunk": pa.array([chunk] * len(pieces), pa.int64()), "block": pa.array(range(len(pieces)), pa.int32()),
                    "ids": pa.array([part.column("id").to_pylist()] + [None] * (len(pieces) - 1), pa.list_(pa.int64())),
                    "data": pa.array(pieces, pa.binary())})
                chunk += 1

    def partial_distances(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each block's share of the distances between its vectors and all centroids."""
        for batch in batches:
            for row in range(batch.num_rows):
                columns = self.columns(batch.column("block")[row].as_py())
                x = unpacked(batch.column("data")[row].as_py(), columns)
                c = batch.column("centroids")[row].values.to_numpy().reshape(-1, columns)
                apart = (x * x).sum(axis=1)[:, None] - 2 * (x @ c.T) + (c * c).sum(axis=1)
                yield pa.RecordBatch.from_pydict({"chunk": batch.column("chunk").slice(row, 1), "count": pa.array([len(c)], pa.int32()),
                                                  "apart": pa.array([packed(apart)], pa.binary())})

    def sums(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Per value of a centroid the sum and the number of the vectors assigned to it, added up within the task."""
        found: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, data, cluster in zip(batch.column("block").to_pylist(), batch.column("data"), batch.column("cluster")):
                x, own = unpacked(data.as_py(), self.columns(block)), cluster.values.to_numpy()
                order = np.argsort(own, kind="stable")
                there, first, count = np.unique(own[order], return_index=True, return_counts=True)
                total = found.setdefault(block, np.zeros((self.clusters, x.shape[1], 2), np.int64))
                total[there, :, 0] += np.add.reduceat(x[order], first, axis=0)
                total[there, :, 1] += count[:, None]
        for block, total in found.items():
            cells = np.flatnonzero(total[:, :, 1].ravel())
            yield pa.RecordBatch.from_pydict({
                "block": pa.array(np.full(len(cells), block, np.int32)), "cell": pa.array(cells),
                "total": pa.array(total[:, :, 0].ravel()[cells]), "n": pa.array(total[:, :, 1].ravel()[cells])})


def add_blocks(blocks: pa.Table) -> pa.Table:
    """The whole distances of a chunk's vectors, and the nearest centroid of each."""
    total = sum(unpacked(b.as_py(), blocks["count"][0].as_py()) for b in blocks["apart"])
    best = total.argmin(axis=1)
    return pa.table({"chunk": blocks["chunk"].slice(0, 1), "cluster": pa.array([best], pa.list_(pa.int32())),
                     "distance": pa.array([total[np.arange(len(best)), best]], pa.list_(pa.int64()))})


class Lloyd:
    """The rounds of the algorithm over a table of column blocks."""

    def __init__(self, vectors: DataFrame, layout: Blocks):
        self.layout = layout
        self.blocks = kept(vectors.mapInArrow(layout.cut, "chunk long, block int, ids array<long>, data binary"))

    def columns(self, block: Column) -> Column:
        return F.least(F.lit(self.layout.width), self.layout.dimensions - block * self.layout.width)

    def slices(self, cells: DataFrame) -> DataFrame:
        """Per block the centroids' values in order, from one row per value (``block``, ``cell``, ``value``)."""
        ordered = F.array_sort(F.collect_list(F.struct("cell", "value")))
        return kept(cells.groupBy("block").agg(F.transform(ordered, lambda c: c["value"]).alias("centroids")))

    def start(self, chosen: DataFrame) -> DataFrame:
        """Slices of the first centroids, from ``cluster`` and ``x``."""
        block = F.floor(F.col("place") / self.layout.width).cast("int")
        cell = F.col("cluster") * self.columns(block) + F.col("place") % self.layout.width
        return self.slices(chosen.select("cluster", F.posexplode("x").alias("place", "value")).select(block.alias("block"), cell.alias("cell"), "value"))

    def nearest(self, slices: DataFrame) -> DataFrame:
        """Per chunk each vector's ``cluster`` and ``distance``."""
        small = self.layout.clusters * self.layout.dimensions * 8 <= BROADCAST_BYTES
        return self.blocks.select("chunk", "block", "data").join(F.broadcast(slices) if small else slices, "block") \
            .mapInArrow(self.layout.partial_distances, "chunk long, count int, apart binary") \
            .groupBy("chunk").applyInArrow(add_blocks, "chunk long, cluster array<int>, distance array<long>")

    def moved(self, slices: DataFrame) -> DataFrame:
        """Slices of the next centroids: the means of their vectors, rounded down. Empty clusters stay."""
        assigned = self.nearest(slices).select("chunk", "cluster")
        totals = self.blocks.select("chunk", "block", "data").join(assigned, "chunk") \
            .mapInArrow(self.layout.sums, "block int, cell long, total long, n long") \
            .groupBy("block", "cell").agg(F.sum("total").alias("total"), F.sum("n").alias("n"))
        before = slices.select("block", F.posexplode("centroids").alias("cell", "old"))
        mean = F.expr("total div n - if(total % n < 0, 1, 0)")  # exact, unlike a division of doubles
        return self.slices(before.join(totals, ["block", "cell"], "left").select("block", "cell", F.coalesce(mean, "old").alias("value")))

    def digests(self, slices: DataFrame) -> DataFrame:
        """Per ``cluster`` the SHA-256 of its centroid's components, written as decimals with commas."""
        cells = slices.select("block", self.columns(F.col("block")).alias("columns"), F.posexplode("centroids").alias("cell", "value"))
        parts = F.array_sort(F.collect_list(F.struct("block", "cell", "value")))
        return cells.groupBy(F.floor(F.col("cell") / F.col("columns")).cast("int").alias("cluster")) \
            .agg(F.sha2(F.concat_ws(",", F.transform(parts, lambda c: c["value"].cast("string"))), 256).alias("centroid_sha256"))


def cluster_vectors(vectors: DataFrame, dimensions: int = 64, clusters: int = 16, rounds: int = 3, scale: int = 64, seed: int = 1,
                    width: int = 16, name: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Each complete vector's ``cluster`` and squared ``distance``, with the inertia of the cluster and of all, and
    its centroid's digest.

    The first centroids are the vectors whose ids, after ``seed`` and a colon, have the smallest SHA-256.
    ``width`` is the number of columns in a block.
    """
    whole = whole_vectors(vectors, dimensions, scale, name, vector)
    lot = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    # As many rows as clusters, so one window may number them.
    first = whole.withColumn("lot", lot).orderBy("lot", "x").limit(clusters) \
        .withColumn("cluster", F.row_number().over(Window.orderBy("lot", "x")) - 1)
    lloyd = Lloyd(whole, Blocks(dimensions, clusters, width))
    slices = lloyd.start(first)
    for _ in range(rounds):
        slices = lloyd.moved(slices)
    nearest = kept(lloyd.nearest(slices))
    rows = nearest.join(lloyd.blocks.where("block = 0").select("chunk", "ids"), "chunk") \
        .select(F.inline(F.arrays_zip("ids", "cluster", "distance"))).withColumnRenamed("ids", name)
    sizes = nearest.select(F.inline(F.arrays_zip("cluster", "distance"))).groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    described = sizes.join(lloyd.digests(slices), "cluster").crossJoin(sizes.agg(F.sum("cluster_inertia").alias("inertia")))
    return rows.join(described, "cluster").select(name, "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def clustered_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """All complete embeddings in sixteen clusters."""
    return cluster_vectors(read_table(spark, folder, "embeddings"))
