"""Range-sliced running sums against a direct per-group cumulative sum."""

from __future__ import annotations

from pyspark.sql import functions as F

from plant_analytics.functions.prefix import sum_before


def test_sum_before_matches_cumulative_sum_with_a_hot_group(spark):
    rows = [("hot", i, (i * 7) % 11) for i in range(4000)]
    rows += [(f"g{k}", i, i + k) for k in range(20) for i in range(k + 1)]
    rows += [(None, i, 1) for i in range(5)]
    df = spark.createDataFrame(rows, "g string, pos int, v int")
    out = sum_before(df, ["g"], [F.col("pos").desc()], "v", 16)
    got = {(r["g"], r["pos"]): (r["_before"], r["_group_total"]) for r in out.collect()}
    assert len(got) == len(rows)
    by_group = {}
    for g, pos, v in rows:
        by_group.setdefault(g, []).append((pos, v))
    for g, items in by_group.items():
        total = sum(v for _, v in items)
        before = 0
        for pos, v in sorted(items, reverse=True):
            assert got[(g, pos)] == (before, total), (g, pos)
            before += v
    slices = sum_before(df, ["g"], [F.col("pos").desc()], "v", 16).withColumn("_p", F.spark_partition_id())
    spread = df.repartitionByRange(16, "g", F.col("pos").desc()).where(F.col("g") == "hot") \
        .select(F.spark_partition_id().alias("p")).distinct().count()
    assert spread > 1
    assert slices.count() == len(rows)


def test_sum_before_with_adaptive_partition_count(spark):
    rows = [("hot", i, i % 5 - 1) for i in range(3000)] + [("cold", i, 2) for i in range(7)]
    df = spark.createDataFrame(rows, "g string, pos int, v int")
    got = {(r["g"], r["pos"]): r["_before"] for r in sum_before(df, ["g"], [F.col("pos")], "v").collect()}
    for g in ("hot", "cold"):
        before = 0
        for _, pos, v in sorted(r for r in rows if r[0] == g):
            assert got[(g, pos)] == before, (g, pos)
            before += v
