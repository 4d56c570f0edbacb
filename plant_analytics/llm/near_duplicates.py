"""Near-duplicate documents: MinHash bands propose, a Bayesian test on signatures prunes, full sets decide.

1. One pass over the texts gives each document the hash of its whole shingle
   set (copies share it), and 48 band keys of 8 minimum hashes each. Two sets
   of similarity 0.8 share no band with a chance of about 1 in 7,000; more
   alike ones almost surely share one.
2. Sets that share bands, directly or through others, form a family. Families
   come from minima per band, so no list of pairs is ever made.
3. The texts of families are read again and each family's sets meet in one
   task. There, signatures are compared 32 hashes at a time; a pair is given up
   as soon as its chance of reaching the similarity falls below ``miss``.
   Survivors are confirmed on their full sets, unless links found before
   already connect them. A family too large for one task is dealt over blocks,
   and every pair of blocks gets a task of its own.
4. Components of the confirmed links are the groups of near-duplicates.

Edge cases: NULL and empty texts have no shingles and are linked with nothing.
A text with fewer words than a shingle is one shingle of all its words.
Repeated rows and equal texts are one set. Rows without ``doc_id`` take part,
but a group is named after the smallest ``doc_id`` that it has (NULL if none).
Columns other than ``doc_id`` and ``text`` are ignored. Sets are told apart by
64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plant_analytics.llm.components import connected_components
from plant_analytics.llm.minhash import MinHash, bitmap, marked, slot
from plant_analytics.llm.storage import beside, kept, read_table, row_key, without
from plant_analytics.llm.words import mixed, shingles, slices

#: Shingle bytes of a family that meet in one task; larger families are dealt over blocks of half this size.
FAMILY_BYTES = 24_000_000
BATCH = 32
BATCHES = 4


def set_key(found: np.ndarray) -> int:
    """A signed 64-bit hash of a whole shingle set."""
    return int(np.uint64(xxhash.xxh3_64_intdigest(found.tobytes())).astype(np.int64))


def band_keys(docs: DataFrame, width: int, bands: int, rows: int) -> DataFrame:
    """Per document: ``n_shingles``, ``node`` (hash of its set, NULL if it has no shingle) and its band keys."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashing = MinHash(bands * rows, seed=7)
        number = np.arange(bands, dtype=np.uint64) << np.uint64(32)
        for batch in slices(batches):
            sizes, nodes, keys = [], [], []
            for found in shingles(batch.column("text"), width):
                sizes.append(len(found))
                if not len(found):
                    nodes.append(None)
                    continue
                nodes.append(set_key(found))
                least = hashing.of(found).reshape(bands, rows).astype(np.uint64)
                key = mixed(number)
                for k in range(rows):
                    key = mixed(key ^ least[:, k])
                keys.append(key.view(np.int64))
            lengths = np.array([0 if n is None else bands for n in nodes])
            flat = np.concatenate(keys) if keys else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()),
                pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32()), pa.array(flat)),
            ], ["doc_id", "n_shingles", "node", "bands"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        sign, "doc_id long, n_shingles long, node long, bands array<long>")


def families(signed: DataFrame) -> DataFrame:
    """``node`` and ``family`` of the sets that share a band with another set, directly or through others."""
    keys = signed.where("node is not null").select(F.explode("bands").alias("band"), "node")
    shared = keys.groupBy("band").agg(F.min("node").alias("a"), F.max("node").alias("z")).where("a < z").select("band", "a")
    edges = keys.join(shared, "band").where("a <> node").select("a", F.col("node").alias("b"))
    return connected_components(edges).withColumnRenamed("component", "family")


def least_matches(similarity: float, miss: float) -> list[int]:
    """For 32, 64, ... compared hashes: the fewest matches with which the similarity is still likely enough.

    With a uniform prior, the chance that the similarity is at least s after m
    matches in n is the chance of at most m successes in n + 1 trials at s.
    """
    found = []
    for n in range(BATCH, BATCH * BATCHES + 1, BATCH):
        below, m = 0.0, -1
        while below < miss:
            m += 1
            below += comb(n + 1, m) * similarity**m * (1 - similarity) ** (n + 1 - m)
        found.append(m)
    return found


def linked_sets(sets: list[np.ndarray], sides: np.ndarray, percent: int, needed: list[int]) -> list[tuple[int, int]]:
    """Confirmed links that connect the sets as all links would. With two sides, only pairs across them are compared."""
    order = sorted(range(len(sets)), key=lambda k: len(sets[k]))
    sizes = np.array([len(sets[k]) for k in order])
    side = sides[order]
    across = side.min() != side.max()
    hashing = MinHash(BATCH * BATCHES, seed=11)
    signs = np.stack([hashing.of(sets[k]) for k in order])
    group = np.arange(len(order))
    links = []
    for i in range(len(order) - 1):
        end = np.searchsorted(sizes, sizes[i] * 100 // percent, side="right")
        near = np.arange(i + 1, end)
        near = near[group[near] != group[i]]
        if across:
            near = near[side[near] != side[i]]
        matches = np.zeros(len(near), np.int64)
        for b, least in enumerate(needed):
            part = slice(b * BATCH, (b + 1) * BATCH)
            matches += (signs[near, part] == signs[i, part]).sum(axis=1)
            keep = matches >= least
            near, matches = near[keep], matches[keep]
        for j in near[np.argsort(-matches, kind="stable")]:
            if group[i] == group[j]:
                continue
            a, b = sets[order[i]], sets[order[j]]
            both = np.concatenate([a, b])
            both.sort()
            common = int((both[1:] == both[:-1]).sum())
            if 100 * common >= percent * (len(a) + len(b) - common):
                links.append((order[i], order[j]))
                group[group == group[j]] = group[i]
    return links


def confirmed_links(docs: DataFrame, signed: DataFrame, related: DataFrame, width: int, percent: int,
                    miss: float) -> DataFrame:
    """Links (``a``, ``b``) between sets of the same family whose similarity reaches ``percent``."""
    related = kept(related)
    members = kept(
        signed.where("node is not null").select("doc_id", "node", "n_shingles").join(related, "node")
        .groupBy("node", "family").agg(F.min("doc_id").alias("doc_id"), F.max("n_shingles").alias("n"))
    )
    blocks = members.groupBy("family").agg(F.sum("n").alias("n")).select(
        "family", F.when(F.col("n") * 8 <= FAMILY_BYTES, 1).otherwise(F.ceil(F.col("n") * 16 / FAMILY_BYTES)).cast("int").alias("blocks"))
    # Only one text of each set is read again. A row without a doc_id is always read.
    wanted = bitmap(members.select(F.xxhash64("doc_id").alias("key")), "key")

    def sets_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = batch.column("place").to_numpy(zero_copy_only=False)
            few = batch.filter(pa.array(marked(wanted, places)))
            for part in slices(iter([few])):
                found = [x for x in shingles(part.column("text"), width) if len(x)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([set_key(x) for x in found], pa.int64()), pa.array([x.tobytes() for x in found], pa.binary())],
                    ["node", "shingles"])

    texts = docs.select(F.col("text").cast("string").alias("text"), slot(F.xxhash64(F.col("doc_id").cast("long"))).alias("place"))
    sets = texts.mapInArrow(sets_of, "node long, shingles binary").join(related, "node").join(blocks, "family")
    mine = F.pmod(F.xxhash64("node", F.lit(1)), F.col("blocks")).cast("int")
    dealt = sets.select("family", "node", "shingles", mine.alias("side"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    units = dealt.select("family", "node", "shingles", "side",
                         F.least("side", "other").alias("low"), F.greatest("side", "other").alias("high"))
    needed = least_matches(percent / 100, miss)

    def link(table: pa.Table) -> pa.Table:
        nodes, first = np.unique(table.column("node").to_numpy(), return_index=True)
        table = table.take(pa.array(first))
        sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in table.column("shingles")]
        found = linked_sets(sets, table.column("side").to_numpy(), percent, needed) if len(sets) > 1 else []
        return pa.table({"a": pa.array([int(nodes[i]) for i, _ in found], pa.int64()),
                         "b": pa.array([int(nodes[j]) for _, j in found], pa.int64())})

    return units.groupBy("family", "low", "high").applyInArrow(link, "a long, b long")


def near_duplicate_groups(docs: DataFrame, width: int = 5, percent: int = 80, bands: int = 48, rows: int = 8,
                          miss: float = 1e-5) -> DataFrame:
    """One row per document: ``n_shingles``, ``component_id`` (the smallest ``doc_id`` of its group) and
    ``kept`` (whether it is that document)."""
    signed = kept(band_keys(docs, width, bands, rows))
    links = confirmed_links(docs, signed, families(signed), width, percent, miss)
    groups = connected_components(links)
    placed = signed.select("doc_id", "n_shingles", "node").join(groups, "node", "left") \
        .select("doc_id", "n_shingles", F.coalesce("component", "node").alias("group"))
    least = placed.where("group is not null").groupBy("group").agg(F.min("doc_id").alias("least"))
    return placed.join(least, "group", "left").select(
        "doc_id", "n_shingles", F.when(F.col("group").isNull(), F.col("doc_id")).otherwise(F.col("least")).alias("component_id"),
    ).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.col("component_id").isNull()))


def drop_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates, the one with the smallest ``doc_id``.

    A row without a ``doc_id`` stays only if no row of its group has one. Of equal rows one stays.
    """
    groups = kept(near_duplicate_groups(docs.select(row_key().alias("doc_id"), "text"), width, percent)
                  .select(F.col("doc_id").alias("_row"), F.col("component_id").alias("group"), "kept"))
    # A group is named after one of its rows, so the others and that one are all.
    others = groups.where(~F.col("kept")).select("_row", "group")
    members = others.union(others.select("group", "group")).distinct()
    named = kept(docs.select(row_key().alias("_row"), "doc_id").join(members, "_row"))
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row")
    first = named.groupBy("group").agg(F.min(order).alias("first")).select("first._row")
    left = without(docs, members.select("_row").join(first, "_row", "left_anti"))
    repeated = groups.groupBy("_row").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(F.col("_row").alias("row"))
    if repeated.isEmpty():
        return left
    keyed = beside(left, row=row_key())
    return keyed.join(repeated, "row", "left_anti").select("doc.*").union(
        keyed.join(repeated, "row", "left_semi").dropDuplicates(["row"]).select("doc.*"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 80 percent of their four-word shingles."""
    return near_duplicate_groups(read_table(spark, folder, "documents"), width=4)
