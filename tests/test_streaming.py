"""Streaming jobs: landing files arrive in several runs on one checkpoint; results equal the batch reports."""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import functions as F
from plant_analytics.sources.store import read_current
from plant_analytics.sources.tables import scan_table
from plant_analytics.streaming import reports as streams
from tests.frames import normalized, spark_rows


def _land(df, landing: str, name: str, cuts: list[str], column: str) -> list:
    """Split ``df`` by ``column`` at ``cuts`` into files ``<name>-<i>.parquet`` written one after another."""
    bounds = [None, *cuts, None]
    parts = []
    for i in range(len(bounds) - 1):
        part = df
        if bounds[i]:
            part = part.where(F.col(column) >= F.lit(bounds[i]).cast("timestamp"))
        if bounds[i + 1]:
            part = part.where(F.col(column) < F.lit(bounds[i + 1]).cast("timestamp"))
        parts.append((f"{landing}/stage-{name}-{i}", f"{name}-{i}.parquet", part))
    return parts


def _deliver(spark, staged) -> None:
    stage, name, part = staged
    part.coalesce(1).write.parquet(stage)
    files = [f for f in os.listdir(stage) if f.endswith(".parquet")]
    os.rename(os.path.join(stage, files[0]), os.path.join(os.path.dirname(stage), name))


def _same(a, b) -> None:
    assert normalized(spark_rows(a)) == normalized(spark_rows(b))


def test_daily_output_splits_late_rows(spark, data_dir, scratch):
    raw = scan_table(spark, f"{data_dir}/odd", "production_data")
    base = os.path.join(scratch, f"stream-{uuid.uuid4().hex[:8]}")
    landing, ckpt, out = f"{base}/landing", f"{base}/ckpt", f"{base}/out"
    os.makedirs(landing)
    for s in _land(raw, landing, "production_data", ["2024-06-01"], "Entry_Time"):
        _deliver(spark, s)
        for q in streams.stream_daily_line_output(spark, landing, ckpt, out):
            q.awaitTermination()
    got = {(r[0], r[1], r[2]): tuple(r[3:]) for r in read_current(spark, out, "daily_line_output").collect()}
    want = {}
    late_total = 0
    for r in raw.collect():
        cutoff = dt.datetime.combine(r["Production_Date"] + dt.timedelta(days=3), dt.time())
        late = r["Entry_Time"].replace(tzinfo=None) >= cutoff
        key = (r["Production_Date"], r["Factory_ID"], r["Line_ID"])
        qty, on, lt = want.get(key, (None, 0, 0))
        if late:
            lt += 1
            late_total += 1
        else:
            on += 1
            if r["Actual_Qty"] is not None:
                qty = (qty or 0) + r["Actual_Qty"]
        want[key] = (qty, on, lt)
    assert got == want
    assert spark.read.parquet(f"{out}/late_entries").count() == late_total > 0
