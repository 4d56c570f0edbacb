"""Finding benchmark items inside documents by size-partitioned MinHash.

A short item inside a long document has almost no Jaccard similarity with it,
so signatures of whole documents cannot find it. Items are therefore
partitioned by size, and for each size class every document is read as
overlapping windows fit for it: windows of two runs of n shingles, n being the
class's upper bound, which hold any passage of up to n shingles whole. An item
then has a similarity of at least about 0.19 with some window, and 64 minimum
hashes miss it with a chance of about one in a million. Any equal minimum hash
makes a candidate; its containment, the share of the item's distinct shingles
that the document has, is then counted on all shingles.

Items of fewer than eight shingles are too small for the windows and are found
by their shingles instead. A document that contains an item lacks at most m of
its shingles, so it has one of any m + 1. The m + 1 that the fewest items share
are looked up in every document, and no item is missed.

Only documents that may hold an item are passed on, with those of their
shingles that some item has. Tasks know the items' keys from bitmaps of fixed
size, so a large benchmark costs no more memory than a small one.

Edge cases: NULL and empty texts and items match nothing. An item or document
with fewer words than a shingle is one shingle of all its words, so such an
item is found only in a document of exactly these words. Equal texts are
searched once, and each row gets the result. Repeated items each count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plant_analytics.llm.minhash import MinHash, bitmap, marked, slots
from plant_analytics.llm.storage import kept, read_table, row_key, without
from plant_analytics.llm.words import distinct, mixed, rolling, slices, word_hashes, words_of

SIGNATURE = 64
#: The smallest size class holds items of up to this many shingles; each further one twice as many.
SMALLEST = 16
#: The class of items of less than half of that, which are found by shingles instead of minimum hashes.
TINY = -1


def size_class(n_shingles: int) -> int:
    """The number of the class for items of so many shingles."""
    return TINY if 2 * n_shingles < SMALLEST else max(0, int(np.ceil(np.log2(n_shingles / SMALLEST))))


def keys_of(least: np.ndarray, level: int) -> np.ndarray:
    """One 64-bit key per minimum hash, its number in the signature and the size class."""
    number = (np.arange(SIGNATURE, dtype=np.uint64) + np.uint64(SIGNATURE * level)) << np.uint64(32)
    return mixed(number | least.astype(np.uint64))


def texts_in_shingles(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """For each text the hashes of its shingles in order, repeats included."""
    words, starts = words_of(texts)
    codes, by_code, _ = word_hashes(words)
    hashes = by_code[codes]
    rolled = rolling(hashes, width)
    for a, b in zip(starts[:-1], starts[1:]):
        yield rolled[a:b - width + 1] if b - a >= width else rolling(hashes[a:b], b - a) if b > a else hashes[:0]


def signed_items(items: DataFrame, width: int) -> DataFrame:
    """Per item its size class, distinct shingles and signature keys, of which tiny items have none."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashing = MinHash(SIGNATURE, seed=23)
        for batch in slices(batches):
            rows = []
            for item, found in zip(batch.column("item_id").to_pylist(), texts_in_shingles(batch.column("text"), width)):
                if len(found):
                    found = distinct(found)
                    level = size_class(len(found))
                    keys = found[:0] if level == TINY else keys_of(hashing.of(found), level)
                    rows.append((item, level, found.view(np.int64), keys.view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[k] for r in rows], kind) for k, kind in
                 enumerate((pa.int64(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64())))],
                ["item_id", "level", "shingles", "keys"])

    return items.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        sign, "item_id long, level int, shingles array<long>, keys array<long>")


def tiny_keys(signed: DataFrame, percent: int) -> DataFrame:
    """``item_id`` and ``key`` for so many shingles of each tiny item that a document with ``percent`` of them has one."""
    tiny = signed.where(F.col("level") == TINY).select("item_id", "shingles").distinct()
    each = tiny.select("item_id", "shingles", F.explode("shingles").alias("key"))
    shared = each.groupBy("key").agg(F.count(F.lit(1)).alias("n"))
    rarest = each.join(shared, "key").groupBy("item_id", "shingles").agg(F.sort_array(F.collect_list(F.struct("n", "key"))).alias("keys"))
    lacking = F.floor(F.size("keys") * (100 - percent) / 100).cast("int")
    return rarest.select("item_id", F.explode(F.slice("keys", F.lit(1), lacking + 1)).alias("k")).select("item_id", "k.key")


def suspects(docs: DataFrame, levels: list[int], keys: np.ndarray, tiny: np.ndarray | None, item_shingles: np.ndarray,
             width: int) -> DataFrame:
    """Documents that have a key of a tiny item or a window that shares a minimum hash with another item: the
    keys hit, and the document's shingles that some item may have. ``text_key`` tells texts apart."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashing = MinHash(SIGNATURE, seed=23)
        for batch in slices(batches):
            rows = []
            texts = batch.column("text")
            for k, found in enumerate(texts_in_shingles(texts, width)):
                if not len(found):
                    continue
                hits = [found[:0] if tiny is None else found[marked(tiny, slots(found))]]
                run, runs = SMALLEST, hashing.of_runs(found, SMALLEST) if max(levels) > TINY else None
                for level in range(max(levels) + 1):
                    if level:
                        run *= 2
                        runs = np.minimum(runs[::2], np.concatenate([runs[1::2], runs[-1:]])[:len(runs[::2])])
                    if level in levels:
                        windows = np.minimum(runs[:-1], runs[1:]) if len(runs) > 1 else runs
                        own = keys_of(windows, level)
                        hits.append(own[marked(keys, slots(own))])
                hit = np.concatenate(hits)
                if len(hit):
                    own = distinct(found)
                    text_key = np.uint64(xxhash.xxh3_64_intdigest(found.tobytes())).astype(np.int64)
                    rows.append((k, text_key, distinct(hit).view(np.int64), own[marked(item_shingles, slots(own))].view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array([r[0] for r in rows], pa.int64()))] + [
                    pa.array([r[k] for r in rows], kind) for k, kind in
                    ((1, pa.int64()), (2, pa.list_(pa.int64())), (3, pa.list_(pa.int64())))],
                ["doc_id", "text_key", "hits", "shared"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        search, "doc_id long, text_key long, hits array<long>, shared array<long>")


def contained_items(docs: DataFrame, items: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``item_id`` and ``containment`` of every item of which a document has at least
    ``percent`` of the distinct shingles."""
    signed = kept(signed_items(items, width))
    levels = sorted(r[0] for r in signed.select("level").distinct().collect())
    if not levels:
        return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.lit(None).cast("long").alias("item_id"),
                           F.lit(None).cast("double").alias("containment")).where("false")
    item_keys = signed.select("item_id", F.explode("keys").alias("key"))
    bits, tiny_bits = bitmap(item_keys, "key"), None
    if TINY in levels:
        tiny = kept(tiny_keys(signed, percent))
        tiny_bits = bitmap(tiny, "key")
        item_keys = item_keys.union(tiny)
    shingle_bits = bitmap(signed.select(F.explode("shingles").alias("key")), "key")
    found = kept(suspects(docs, levels, bits, tiny_bits, shingle_bits, width))
    texts = found.groupBy("text_key").agg(F.first("hits").alias("hits"), F.first("shared").alias("shared"))
    pairs = texts.select("text_key", F.explode("hits").alias("key")).join(item_keys, "key").select("text_key", "item_id").distinct()
    counted = (
        pairs.join(texts.select("text_key", "shared"), "text_key")
        .join(signed.select("item_id", "shingles").distinct(), "item_id")
        .select("text_key", "item_id", F.size(F.array_intersect("shingles", "shared")).alias("common"), F.size("shingles").alias("all"))
        .where(100 * F.col("common") >= percent * F.col("all"))
        .select("text_key", "item_id", (F.col("common") / F.col("all")).alias("containment"))
    )
    return found.select("doc_id", "text_key").join(counted, "text_key").select("doc_id", "item_id", "containment")


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without those that contain an item."""
    return without(docs, contained_items(docs.withColumn("doc_id", row_key()), items).select("doc_id"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in a document."""
    return contained_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
