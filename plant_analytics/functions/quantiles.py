"""Exact quantiles without holding a column in one task.

``percentile`` keeps every distinct value of a column in a single final
aggregation buffer, which does not survive a column of billions of distinct
values. Here the column is reduced to (value, count) pairs, range-partitioned
by value, and each partition's rank offset comes from a prefix sum over the
per-partition totals, a table with one row per partition (``sum_before``). Each value then
knows the interval of ranks it covers, and the order statistics at the wanted
ranks are picked with one aggregation. Quartiles interpolate linearly between
the order statistics at ``q * (n - 1)``, as pandas does.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plant_analytics.functions.prefix import sum_before


def rank_intervals(values: DataFrame, column: str, partitions: int | None = None,
                   by: Sequence[str] = ()) -> DataFrame:
    """Distinct non-NULL values of ``column`` per ``by`` group, with ``_start`` (0-based first rank),
    ``_n`` (copies of the value) and ``_total`` (values in the group).

    The offsets table has one row per (range partition, group), so broadcasting
    it is bounded by the partition count times the number of groups. Without
    ``partitions`` adaptive execution sizes the range partitions.
    """
    keys = list(by)
    counts = values.where(F.col(column).isNotNull()).groupBy(*keys, column).agg(F.count(F.lit(1)).alias("_n"))
    ranked = sum_before(counts, keys, [F.col(column)], "_n", partitions, broadcast_offsets=True)
    return ranked.select(*keys, column, "_n", F.col("_before").alias("_start"), F.col("_group_total").alias("_total"))


def _value_at(rank: Column, column: str) -> Column:
    hit = (F.col("_start") <= rank) & (rank < F.col("_start") + F.col("_n"))
    return F.max(F.when(hit, F.col(column)))


def exact_quantile_columns(column: str, qs: Sequence[float]) -> list[Column]:
    """Aggregate expressions over ``rank_intervals`` output giving each interpolated quantile as double."""
    out = []
    for i, q in enumerate(qs):
        p = F.lit(q) * (F.col("_total") - 1)
        lo = F.floor(p)
        hi = F.ceil(p)
        frac = p - lo
        v_lo = _value_at(lo, column).cast("double")
        v_hi = _value_at(hi, column).cast("double")
        # frac is the same on every row, so max() just carries it through the aggregation.
        f = F.max(frac)
        out.append((v_lo + (v_hi - v_lo) * f).alias(f"_q{i}"))
    return out


def exact_quantiles(values: DataFrame, column: str, qs: Sequence[float], partitions: int | None = None,
                    by: Sequence[str] = ()) -> DataFrame:
    """Per ``by`` group, columns ``_q0 .. _qk``: linearly interpolated exact quantiles of ``column``."""
    intervals = rank_intervals(values, column, partitions, by)
    return intervals.groupBy(*by).agg(*exact_quantile_columns(column, qs))
