"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Texts above this many bytes are scored like others but not learned from, which bounds the driver's memory.
LONGEST = 100_000


def held_out(doc_id: Column, parts: int = 5, part: int = 0) -> Column:
    """Whether a document is kept from learning: crc32 of its id as text leaves the remainder ``part`` by ``parts``."""
    return F.coalesce(F.crc32(F.encode(doc_id.cast("string"), "UTF-8")) % parts == part, F.lit(False))


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, per_class: dict[int, int]) -> list[tuple[str, int]]:
    """At most ``per_class`` texts of each label (chosen by hash) that are not held out, with their label."""
    known = labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull() & ~held_out(F.col("doc_id"))) \
        .groupBy("doc_id").agg(F.max(label).cast("int").alias("y"))
    chosen = reduce(DataFrame.union, [known.where(F.col("y") == y).orderBy(F.xxhash64("doc_id"), "doc_id").limit(n)
                                      for y, n in per_class.items()])
    # The sample is bounded by its limits, so it may go to every task.
    rows = docs.select("doc_id", "text").where(F.octet_length(F.col("text")) <= LONGEST).join(F.broadcast(chosen), "doc_id") \
        .groupBy("doc_id").agg(F.first("text").alias("text"), F.first("y").alias("y")).orderBy("doc_id")
    return [(r["text"], r["y"]) for r in rows.collect()]
