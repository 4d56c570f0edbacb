"""Sharding by a K-d tree over document metadata.

Documents lie in a space of four dimensions: language, source, length and
``doc_id``. The tree starts with all documents. Each node is split along the
dimension in which it is widest, relative to the whole corpus, at the weighted
median of the documents' bytes, until every leaf has the target bytes. Where a
node's number of shards is odd, the split is at the share of bytes that the lower
half's shards make up. So neighbours in metadata share a shard.

One pass over the metadata adds up the bytes in each cell of a grid. The grid's
size is fixed, so the tree over its cells takes no further pass, however many
shards there are. The leaves, from left to right, put the documents in order, and
an exact running sum over that order gives every shard its bytes: shards differ by
about one document, even where a single cell is larger than a shard. Texts are
read once, for their size and checksum.

Within a shard documents stand in random order. So a part of each shard makes a
block that looks like the whole corpus, which ``shard_documents`` uses to keep a
mixture of sources intact in training.

Edge cases: a NULL text has no bytes and the checksum 0; NULL metadata counts as
empty text or 0. Repeated rows are placed one by one. With fewer documents than
shards some shards stay empty, and an empty table gives no rows. A text is never
cut, so one longer than a shard's bytes makes that shard larger.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plant_analytics.functions.prefix import sum_before
from plant_analytics.llm.storage import beside, kept, read_table

#: Bytes added per document for its identifiers and separators.
ROW_BYTES = 16
#: Places of the grid along each dimension.
LANGUAGES, SOURCES, LENGTHS, IDS = 16, 64, 32, 16
DIMENSIONS = ("d_lang", "d_source", "d_length", "d_id")


def _among_largest(rows: DataFrame, name: str, places: int) -> Column:
    """The number of a value among those with most bytes; all smaller ones share the number 0."""
    largest = rows.groupBy(name).agg(F.sum("size").alias("bytes")).orderBy(F.desc("bytes"), name).limit(places - 1)
    names = [r[name] for r in largest.collect()]
    return F.array_position(F.array(*map(F.lit, names)), F.col(name)).cast("int") if names else F.lit(0)


def tree_order(cells: np.ndarray, size: np.ndarray, leaves: int) -> np.ndarray:
    """The place of each cell in the leaves of the tree from left to right. ``cells`` has a row per cell."""
    order = np.zeros(len(cells), np.int64)
    spans = np.maximum(np.ptp(cells, axis=0), 1) if len(cells) else np.ones(cells.shape[1])
    nodes, at = [(np.arange(len(cells)), leaves)], 0
    while nodes:
        own, leaves = nodes.pop()
        width = np.ptp(cells[own], axis=0) / spans if len(own) else np.zeros(1)
        if leaves == 1 or not width.any():
            order[own] = at + np.arange(len(own))
            at += len(own)
            continue
        along = cells[own, width.argmax()]
        places = np.unique(along)
        upto = np.cumsum(np.bincount(np.searchsorted(places, along), size[own]))
        # The cut goes between two places, as near as can be to the median.
        cut = places[np.abs(upto[:-1] - upto[-1] * (leaves // 2) / leaves).argmin()]
        nodes += [(own[along > cut], leaves - leaves // 2), (own[along <= cut], leaves // 2)]
    return order


def placed_rows(rows: DataFrame, shards: int | None, target_bytes: int) -> DataFrame:
    """``rows`` with ``shard``, ``slot`` and ``rows``, the number of documents in the shard.

    ``rows`` needs ``size``, ``lang``, ``source``, ``id`` and a unique ``row``.
    """
    total = rows.agg(F.sum("size")).first()[0] or 0
    leaves = shards or max(1, -(-total // target_bytes))
    cuts = rows.approxQuantile("id", [k / IDS for k in range(1, IDS)], 0.01)
    gridded = rows.select(
        "*", _among_largest(rows, "lang", LANGUAGES).alias("d_lang"), _among_largest(rows, "source", SOURCES).alias("d_source"),
        F.least(F.floor(F.log2("size")), F.lit(LENGTHS - 1)).cast("int").alias("d_length"),
        sum((F.when(F.col("id") > cut, 1).otherwise(0) for cut in sorted(set(cuts))), F.lit(0)).alias("d_id"))
    # At most one row per cell of the grid.
    cells = gridded.groupBy(*DIMENSIONS).agg(F.sum("size").alias("bytes")).orderBy(*DIMENSIONS).toArrow()
    grid = np.stack([cells[d].to_numpy() for d in DIMENSIONS], axis=1)
    order = tree_order(grid, cells["bytes"].to_numpy().astype(float), int(leaves))
    leaf = rows.sparkSession.createDataFrame(cells.select(DIMENSIONS).append_column("leaf", pa.array(order)))
    ordered = sum_before(gridded.join(F.broadcast(leaf), list(DIMENSIONS)).drop(*DIMENSIONS), [],
                         [F.col("leaf"), F.col("lang"), F.col("source"), F.col("id"), F.col("row")], "size")
    # A row belongs to the shard in which the middle of its bytes lies.
    shard = F.floor((F.col("_before") + F.col("size") / 2) * leaves / F.col("_group_total")).cast("int")
    sharded = ordered.select("*", F.least(shard, F.lit(int(leaves) - 1)).alias("shard"), F.lit(1).alias("one")).drop("_before", "_group_total")
    return sum_before(sharded, ["shard"], [F.xxhash64("row"), F.col("row")], "one") \
        .withColumn("slot", F.col("_before").cast("long")).withColumn("rows", F.col("_group_total").cast("long"))


def _metadata() -> dict[str, Column]:
    text = F.encode(F.coalesce(F.col("text").cast("string"), F.lit("")), "UTF-8")
    return {
        "doc_id": F.col("doc_id").cast("long"), "size": F.octet_length(text).cast("long") + ROW_BYTES, "text_crc32": F.crc32(text),
        "lang": F.coalesce(F.col("lang").cast("string"), F.lit("")), "source": F.coalesce(F.col("source").cast("string"), F.lit("")),
        "id": F.coalesce(F.col("doc_id").cast("long"), F.lit(0)), "row": F.monotonically_increasing_id(),
    }


def kd_shards(docs: DataFrame, shards: int | None = None, target_bytes: int = 256_000_000) -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` (position in the shard, without gaps) per document.

    ``shards`` fixes the number of leaves; otherwise it follows from ``target_bytes``.
    """
    rows = kept(docs.select(*[value.alias(name) for name, value in _metadata().items()]))
    return placed_rows(rows, shards, target_bytes).select("doc_id", "size", "text_crc32", "shard", "slot")


def shard_documents(docs: DataFrame, target_bytes: int = 256_000_000, block_bytes: int = 64_000_000) -> DataFrame:
    """``docs``, texts included, with the ``shard`` and ``slot`` of each row, and the ``block`` in which training reads it.

    A block takes an equal part of every shard, so its sources have the weights that they have in all of ``docs``.
    A column of ``docs`` that has one of the new names keeps it; the new one then gets an underscore at its end.
    ``docs`` is read twice, so it should be a stored table, whose rows come in the same order both times.
    """
    metadata = {k: v for k, v in _metadata().items() if k not in ("doc_id", "text_crc32")}
    rows = kept(docs.select(*[value.alias(name) for name, value in metadata.items()]))
    blocks = max(1, -(-(rows.agg(F.sum("size")).first()[0] or 0) // block_bytes))
    places = placed_rows(rows, None, target_bytes).select("row", "shard", "slot", F.floor(F.col("slot") * blocks / F.col("rows")).cast("int").alias("block"))
    free = {name: name if name not in docs.columns else name + "_" for name in ("shard", "slot", "block")}
    return beside(docs, row=F.monotonically_increasing_id()).join(places, "row") \
        .select("doc.*", *[F.col(name).alias(new) for name, new in free.items()])


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 40 shards of nearly equal bytes."""
    return kd_shards(read_table(spark, folder, "documents"), shards=40).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
