"""Mixing sources to target weights by temperature.

A source with T tokens gets a weight proportional to T to the power of an
exponent: 1 keeps the natural shares, 0 makes all sources equal. The exponent
is found by bisection, as the largest at which the mixture has the entropy
asked for, but never so small that a source is read more often than
``max_passes`` times. Without a budget the mixture is as large as it must be to
use every document at least once: the largest source is read once, smaller
ones up to ``max_passes`` times. A token budget scales all sources alike.

Whole passes read all of a source; a last partial pass reads a random part of
it. Each pass is a permutation of its own, spread evenly over the blocks of the
mixture, so every block has the target weights, and every prefix of the
mixture too. All choices are hashes of the row, cut where a histogram of the
source's tokens meets the budget (to within 1/4096 of the source). So no source
is sorted, gathered or held by one task.

Edge cases: NULL and empty sources count as one unnamed source. Texts without
words have no tokens and are mixed like others; a source of such texts only is
read once. Equal rows are kept and chosen alike. An empty table gives an empty
mixture.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plant_analytics.llm.storage import beside, kept, read_table

PARTS = 4096
_SPACES = " \t\n\x0b\x0c\r"


def _source() -> Column:
    return F.coalesce(F.col("source").cast("string"), F.lit(""))


def _draw(*of: Column) -> Column:
    """A number in [0, 1) that depends on the given values only."""
    return F.pmod(F.xxhash64(*of), F.lit(1 << 40)) / F.lit(float(1 << 40))


def _luck() -> Column:
    return _draw(F.lit("row"), F.col("doc_id"), F.col("text"))


def token_count(text: Column) -> Column:
    """The number of words separated by ASCII white space."""
    plain = F.btrim(F.coalesce(text, F.lit("")), F.lit(_SPACES))
    return F.when(plain == "", 0).otherwise(F.size(F.split(plain, r"[\x20\x09-\x0D]+"))).cast("long")


def mixing_exponent(totals: DataFrame, entropy_share: float, max_passes: float) -> float:
    """The largest exponent in [0, 1] at which the weights have ``entropy_share`` of the highest
    possible entropy, raised where needed so that no source is read more than ``max_passes`` times.

    Each job sums the table of sources at fifteen exponents, which halves the interval four times.
    """
    some = kept(totals.where("tokens > 0").select(F.log("tokens").alias("l")))
    least, most, n = some.agg(F.min("l"), F.max("l"), F.count("l")).first()
    if not n or n == 1 or least == most:
        return 1.0
    low, high = 0.0, 1.0

    def fits(exponent: float, z: float, zl: float) -> bool:
        # Sums are taken relative to the largest source, so that they cannot overflow.
        return math.log(z) - exponent * zl / z >= entropy_share * math.log(n)

    while high - low > 1e-6:
        tries = [low + (high - low) * k / 16 for k in range(1, 16)]
        x = F.col("l") - F.lit(most)
        sums = some.agg(*[f for a in tries for f in (F.sum(F.exp(x * a)), F.sum(F.exp(x * a) * x))]).first()
        good = [a for k, a in enumerate(tries) if fits(a, sums[2 * k], sums[2 * k + 1])]
        step = (high - low) / 16
        low = max(good, default=low)
        high = low + step
    return min(1.0, max(low, 1 - math.log(max_passes) / (most - least)))


def mixture_plan(rows: DataFrame, entropy_share: float, max_passes: float, budget: int | None) -> DataFrame:
    """Per source: ``tokens``, target ``weight``, ``passes``, and ``cut``, the part of the last partial pass to read.

    ``rows`` has ``source``, ``tokens`` and ``luck`` per document.
    """
    parts = kept(rows.groupBy("source", F.floor(F.col("luck") * PARTS).cast("int").alias("part"))
                 .agg(F.sum("tokens").alias("n")))
    totals = parts.groupBy("source").agg(F.sum("n").alias("tokens"))
    exponent = mixing_exponent(totals, entropy_share, max_passes)
    largest, = totals.agg(F.max("tokens")).first()
    # Relative to the largest source, which is read once.
    passes = F.when(F.col("tokens") == 0, 1.0).otherwise(F.pow(F.lit(float(largest or 1)) / F.col("tokens"), F.lit(1 - exponent)))
    plan = totals.select("source", "tokens", passes.alias("passes"))
    size = plan.agg(F.sum(F.col("passes") * F.col("tokens"))).first()[0] or 1.0
    scale = budget / size if budget else 1.0
    plan = plan.select("source", "tokens", (F.col("passes") * F.col("tokens") / size).alias("weight"),
                       (F.col("passes") * scale).alias("passes"))
    before = F.sum("n").over(Window.partitionBy("source").orderBy("part"))
    last = F.col("passes") - F.floor("passes")
    cut = (
        parts.select("source", "part", before.alias("upto")).join(plan, "source")
        .where(F.col("upto") <= last * F.col("tokens")).groupBy("source").agg(((F.max("part") + 1) / PARTS).alias("cut"))
    )
    return kept(plan.join(cut, "source", "left").select("source", "tokens", "weight", "passes",
                                                        F.when(last < 1e-9, 0.0).otherwise(F.coalesce("cut", F.lit(0.0))).alias("cut")))


def _mixed(rows: DataFrame, plan: DataFrame, block_tokens: int) -> DataFrame:
    """``doc``, ``copy``, ``block`` and ``order`` of each document's copies in the mixture, from ``doc``, ``source`` and ``luck``."""
    size = plan.agg(F.sum(F.col("passes") * F.col("tokens"))).first()[0] or 0.0
    blocks = max(1, math.ceil(size / block_tokens))
    copies = (F.floor("passes") + (F.col("luck") < F.col("cut")).cast("int")).cast("int")
    each = rows.join(plan.select("source", "passes", "cut"), "source").where(copies > 0).withColumn("copy", F.explode(F.sequence(F.lit(0), copies - 1)))
    turn = _draw(F.lit("turn"), F.col("luck"), F.col("copy"))
    # A whole pass takes one share of the mixture's length, the partial one what is left.
    place = (F.col("copy") + turn * F.least(F.lit(1.0), F.col("passes") - F.col("copy"))) / F.col("passes")
    return each.select("doc", "copy", F.least(F.floor(place * blocks), F.lit(blocks - 1)).cast("int").alias("block"),
                       _draw(F.lit("order"), F.col("luck"), F.col("copy")).alias("order"))


def mixture(docs: DataFrame, entropy_share: float = 0.98, max_passes: float = 2.0, budget: int | None = None,
            block_tokens: int = 4_000_000) -> DataFrame:
    """The mixture as an ordering: per copy of a document its ``block`` and ``position`` in the block."""
    rows = kept(docs.select(F.col("doc_id").cast("long").alias("doc_id"), _source().alias("source"),
                            token_count(F.col("text")).alias("tokens"), _luck().alias("luck")))
    plan = mixture_plan(rows, entropy_share, max_passes, budget)
    placed = _mixed(beside(rows, source=F.col("source"), luck=F.col("luck")), plan, block_tokens) \
        .select("doc.doc_id", "doc.source", "doc.tokens", "copy", "block", "order")
    # A block has a few million tokens, whatever the size of the corpus.
    position = F.row_number().over(Window.partitionBy("block").orderBy("order", "doc_id")) - 1
    return placed.select("doc_id", "source", "tokens", "copy", "block", position.alias("position"))


def mix_documents(docs: DataFrame, entropy_share: float = 0.98, max_passes: float = 2.0, budget: int | None = None,
                  block_tokens: int = 4_000_000) -> DataFrame:
    """The documents of the mixture themselves, repeated as planned and in the order of the blocks."""
    rows = docs.select(_source().alias("source"), token_count(F.col("text")).alias("tokens"), _luck().alias("luck"))
    plan = mixture_plan(rows, entropy_share, max_passes, budget)
    placed = _mixed(beside(docs, source=_source(), luck=_luck()), plan, block_tokens)
    return placed.repartitionByRange("block", "order").sortWithinPartitions("block", "order").select("doc.*")


def mixture_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The training order of a mixture in which no source dominates and every document appears."""
    return mixture(read_table(spark, folder, "documents"))
