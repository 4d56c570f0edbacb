"""Choosing documents that look like a target: importance resampling over hashed n-grams.

Each n-gram falls into a bucket by its checksum. A bucket's gain is the log ratio
of its share among the target texts to its share in the whole corpus, and a
document's weight is the sum over its n-grams. Adding a random draw to the
weights and taking the highest sums samples documents without replacement, in
proportion to the exponential of their weights.

Texts are read as bytes, a window at a time. Within a window every distinct
n-gram is stored once, in an open-addressed numpy table: the xxhash64 of its
bytes says where to look, the bytes themselves settle whether it is the same.
A slot holds the n-gram's bucket and count, and each occurrence remembers its
slot, so that checksums and gains are looked up once per distinct n-gram.

Words are runs of ASCII letters and digits and of all characters beyond ASCII,
with A-Z in lower case.

Edge cases: NULL, empty and wordless texts have no features, the weight 0 and,
being short, no rank. Ties in the score go to the smaller ``doc_id``, a missing
one last. Repeated rows are counted, scored and drawn each. Without target texts
all gains follow from the smoothing. Other columns are ignored.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plant_analytics.functions.prefix import sum_before
from plant_analytics.llm.storage import kept, read_table

#: Bytes of text that are cut into words at a time.
WINDOW = 1_000_000
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
_IN_WORD = np.array([b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 for b in range(256)])
_BETWEEN = re.compile(rb"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]")


def words(texts: pa.Array) -> Iterator[tuple[np.ndarray, list[bytes]]]:
    """The words of all texts in order, by windows, and the number of the text that each is in."""
    texts = pa.array(texts.cast(pa.large_binary()).fill_null(b""))
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = memoryview(texts.buffers()[2] or b"")
    start, last = int(bounds[0]), int(bounds[-1])
    while start < last:
        # A window ends between two words, so it is longer only where a single word is.
        end = _BETWEEN.search(data, min(start + WINDOW, last), last)
        stop = end.start() if end else last
        low = _LOWER[np.frombuffer(data[start:stop], np.uint8)]
        inside = np.concatenate([[False], _IN_WORD[low], [False]])
        cuts = np.zeros(len(low) + 1, bool)
        cuts[bounds[(bounds >= start) & (bounds <= stop)] - start] = True
        first = np.flatnonzero(inside[1:-1] & (~inside[:-2] | cuts[:-1]))
        after = np.flatnonzero(inside[1:-1] & (~inside[2:] | cuts[1:])) + 1
        raw = low.tobytes()
        yield np.searchsorted(bounds, first + start, side="right") - 1, [raw[a:b] for a, b in zip(first.tolist(), after.tolist())]
        start = stop


def ngrams(texts: pa.Array, longest: int) -> Iterator[tuple[np.ndarray, list[bytes], int]]:
    """All runs of one to ``longest`` words within a text, their texts' numbers, and how many are single words."""
    owners, before = np.zeros(0, np.int64), []
    for owner, found in words(texts):
        old, single = len(before), len(found)
        owner, found = np.concatenate([owners, owner]), before + found
        grams, of = found[old:], [owner[old:]]
        for n in range(2, longest + 1):
            # A run that began in the last window ends in this one.
            begin = np.arange(max(0, old - n + 1), len(found) - n + 1)
            begin = begin[owner[begin] == owner[begin + n - 1]]
            grams += [b" ".join(found[k:k + n]) for k in begin.tolist()]
            of.append(owner[begin])
        yield np.concatenate(of), grams, single
        keep = max(0, len(found) - longest + 1)
        owners, before = owner[keep:], found[keep:]


class GramTable:
    """The distinct n-grams of a window, found by open addressing."""

    def __init__(self, grams: list[bytes], buckets: int):
        size = 1 << max(4, (2 * len(grams)).bit_length())
        keys = np.fromiter(map(xxhash.xxh64_intdigest, grams), np.uint64, len(grams))
        #: The first occurrence held by each slot, or -1.
        self.holder = np.full(size, -1)
        #: The slot of each occurrence.
        self.slots = np.zeros(len(grams), np.int64)
        place = (keys & np.uint64(size - 1)).astype(np.int64)
        left = np.arange(len(grams))
        while len(left):
            at = place[left]
            free = self.holder[at] < 0
            self.holder[at[free]] = left[free]
            held = self.holder[at]
            same = keys[held] == keys[left]
            same[same] = np.fromiter((grams[a] == grams[b] for a, b in zip(held[same].tolist(), left[same].tolist())), bool, int(same.sum()))
            self.slots[left[same]] = at[same]
            left = left[~same]
            place[left] = (place[left] + 1) % size
        used = np.flatnonzero(self.holder >= 0)
        self.bucket = np.zeros(size, np.int64)
        self.bucket[used] = [zlib.crc32(grams[k]) % buckets for k in self.holder[used].tolist()]
        self.count = np.bincount(self.slots, minlength=size)


def bucket_counts(texts: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """How many n-grams of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, grams, _ in ngrams(batch.column(0), longest):
                table = GramTable(grams, buckets)
                np.add.at(total, table.bucket, table.count)
        there = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(there), pa.array(total[there])], ["bucket", "n"])

    found = np.zeros(buckets, np.int64)
    # One row per bucket at most.
    for row in texts.select(F.col("text").cast("string")).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        found[row["bucket"]] = row["n"]
    return found


def gains(target: np.ndarray, corpus: np.ndarray) -> np.ndarray:
    """A thousand times the log ratio of each bucket's smoothed shares, rounded down."""
    t, s, buckets = int(target.sum()), int(corpus.sum()), len(corpus)
    return np.array([math.floor(1000 * math.log(((a + 1) * (s + buckets)) / ((b + 1) * (t + buckets))))
                     for a, b in zip(target.tolist(), corpus.tolist())], np.int64)


def weighted(docs: DataFrame, gain: np.ndarray, longest: int) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` and ``weight`` of every document."""
    buckets = len(gain)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = np.zeros((3, batch.num_rows), np.int64)
            for owner, grams, single in ngrams(batch.column("text"), longest):
                table = GramTable(grams, buckets)
                np.add.at(sums[0], owner[:single], 1)
                np.add.at(sums[1], owner, 1)
                np.add.at(sums[2], owner, gain[table.bucket[table.slots]])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, sums)], ["doc_id", "n_words", "n_features", "weight"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long")


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, longest: int = 1, buckets: int = 10_000, least_words: int = 20,
             seed: int = 2024) -> DataFrame:
    """Each document's ``n_features``, ``weight``, ``score`` and ``rank``; the rank is NULL for documents not drawn.

    ``percent`` of the documents with at least ``least_words`` words are drawn.
    """
    gain = gains(bucket_counts(target, longest, buckets), bucket_counts(docs, longest, buckets))
    lot = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    luck = F.floor(-1000 * F.log(-F.log((lot.cast("double") + 0.5) / 4294967296.0)))
    scored = kept(weighted(docs, gain, longest).withColumn("score", F.col("weight") + luck))
    long_enough = F.col("n_words") >= least_words
    drawn = scored.where(long_enough).count() * percent // 100
    # A running count over ranges of scores: no task sorts all documents.
    order = [F.col("score").desc(), F.col("doc_id").asc_nulls_last(), F.col("weight")]
    ranked = sum_before(scored.where(long_enough).withColumn("one", F.lit(1).cast("long")), [], order, "one")
    place = F.col("_before") + 1
    return ranked.select("doc_id", "n_features", "weight", "score", F.when(place <= drawn, place).alias("rank"), "n_words").union(
        scored.where(~long_enough).select("doc_id", "n_features", "weight", "score", F.lit(None).cast("long"), "n_words"))


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents, drawn for their likeness to the benchmark's texts."""
    return resample(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
