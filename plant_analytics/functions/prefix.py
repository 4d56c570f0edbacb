"""Running sums within groups that stay distributed however large one group is.

A window ``PARTITION BY group ORDER BY ...`` puts every row of a group in one
task, so a group holding a third of a table becomes one task sorting a third
of the table. Here the rows are range-partitioned by (group, order), which
splits a large group over several consecutive partitions. Each task sums its
own slice with a window over (group, partition id), and the sum of the
slices before it comes from a table with one row per (group, partition) that
it touches, which has at most groups + partitions rows.

The range-partitioned rows are checkpointed to the session's checkpoint
directory (shared storage on a cluster) so that both uses read one copy.
Calling ``sum_before`` therefore runs that one job right away.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sum_before(df: DataFrame, group: Sequence[str], order: Sequence[Column], value: str,
               partitions: int | None = None, broadcast_offsets: bool = False) -> DataFrame:
    """``df`` with ``_before`` (sum of ``value`` over the earlier rows of the same group in ``order``)
    and ``_group_total`` (sum over the whole group).

    ``order`` must be a total order within each group (end it with a unique
    column), or tied rows split across partitions would get arbitrary sums.
    Set ``broadcast_offsets`` only when the number of groups is bounded.
    Without ``partitions`` the range exchange starts from the session's
    shuffle partition count and adaptive execution merges neighbouring small
    ranges, which keeps the slices contiguous while a small input does not
    write thousands of tiny files.
    """
    keys = list(group)
    # The slice ids are checkpointed: the per-slice sums and the rows must see the same
    # range bounds, and bounds sampled again on recomputation could differ.
    by = [*[F.col(k) for k in keys], *order]
    ranged = df.repartitionByRange(partitions, *by) if partitions else df.repartitionByRange(*by)
    ranged = ranged.withColumn("_pid", F.spark_partition_id()).checkpoint(eager=True)
    slices = ranged.groupBy(*keys, "_pid").agg(F.sum(value).alias("_slice"))
    whole = Window.partitionBy(*keys)
    offsets = slices.select(
        *keys, "_pid",
        (F.sum("_slice").over(whole.orderBy("_pid")) - F.col("_slice")).alias("_offset"),
        F.sum("_slice").over(whole).alias("_group_total"),
    )
    within = Window.partitionBy(*keys, "_pid").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    part = ranged.withColumn("_in_slice", F.sum(value).over(within) - F.col(value))
    # Group keys match NULL to NULL, so rows of a NULL group keep their sums.
    renamed = [f"_offset_key{i}" for i in range(len(keys))]
    offsets = offsets.select(*[F.col(k).alias(r) for k, r in zip(keys, renamed)],
                             F.col("_pid").alias("_offset_pid"), "_offset", "_group_total")
    match = [F.col(k).eqNullSafe(F.col(r)) for k, r in zip(keys, renamed)] + [F.col("_pid") == F.col("_offset_pid")]
    joined = part.join(F.broadcast(offsets) if broadcast_offsets else offsets, match)
    return joined.withColumn("_before", F.col("_offset") + F.col("_in_slice")) \
        .drop("_pid", "_offset", "_in_slice", "_offset_pid", *renamed)
