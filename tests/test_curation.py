"""Incremental loading, current-version merges and quarantine, against direct computations."""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import functions as F

from plant_analytics.operators.current import current_orders, current_production_runs
from plant_analytics.plans import curation, runs
from plant_analytics.sources.store import commits
from plant_analytics.sources.tables import scan_table


def _folder(scratch: str) -> str:
    return os.path.join(scratch, f"curation-{uuid.uuid4().hex[:8]}")


def test_incremental_load_in_batches_with_rerun(spark, data_dir, scratch):
    raw = scan_table(spark, f"{data_dir}/odd", "production_data")
    root = _folder(scratch)
    cuts = ["2023-07-01", "2024-03-01", "2025-01-01"]
    previous = None
    for cut in [*cuts, None]:
        batch = raw if cut is None else raw.where(F.col("Entry_Time") < F.lit(cut).cast("timestamp"))
        if previous is not None:
            batch = batch.where(F.col("Entry_Time") >= F.lit(previous).cast("timestamp"))
        curation.load_new_entries(batch, root)
        previous = cut
    # A rerun over the whole sheet, as after a stop, adds nothing.
    assert curation.load_new_entries(raw, root) == 0
    loaded = curation.curated_production(spark, root)
    assert loaded.count() == raw.distinct().count()
    assert loaded.exceptAll(raw.distinct()).count() == 0


def test_incremental_load_keeps_new_rows_at_the_mark(spark, data_dir, scratch):
    raw = scan_table(spark, f"{data_dir}/sf0.001", "production_data")
    mark = raw.agg(F.max("Entry_Time")).first()[0]
    root = _folder(scratch)
    first = raw.where(F.col("Entry_Time") < F.lit(mark)).unionByName(raw.where(F.col("Entry_Time") == F.lit(mark)).limit(1))
    curation.load_new_entries(first, root)
    curation.load_new_entries(raw, root)
    assert curation.curated_production(spark, root).count() == raw.distinct().count()


def test_uncommitted_run_is_invisible(spark, data_dir, scratch):
    raw = scan_table(spark, f"{data_dir}/sf0.001", "production_data")
    root = _folder(scratch)
    # A run that wrote its files but stopped before committing leaves a folder nobody reads.
    raw.limit(5).write.parquet(f"{root}/{curation.CURATED}/v-stopped-run")
    curation.load_new_entries(raw, root)
    assert curation.curated_production(spark, root).count() == raw.distinct().count()


def test_latest_version_wins_in_any_order(spark, data_dir, scratch):
    raw = scan_table(spark, f"{data_dir}/odd", "production_data")
    want = current_production_runs(raw)
    late_half = raw.where(F.col("Entry_Time") >= F.lit("2024-06-01").cast("timestamp"))
    early_half = raw.where(F.col("Entry_Time") < F.lit("2024-06-01").cast("timestamp"))
    root = _folder(scratch)
    curation.merge_current(late_half, root, "runs", "Run_ID", "Entry_Time")
    curation.merge_current(early_half, root, "runs", "Run_ID", "Entry_Time")
    got = curation.merge_current(early_half, root, "runs", "Run_ID", "Entry_Time")
    assert got.count() == raw.select("Run_ID").distinct().count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    pdf = raw.select("Run_ID", "Entry_Time").toPandas()
    newest = pdf.groupby("Run_ID")["Entry_Time"].max()
    got_times = got.select("Run_ID", "Entry_Time").toPandas().set_index("Run_ID")["Entry_Time"]
    assert (got_times.sort_index() == newest.sort_index()).all()


def test_merge_rewrites_only_parts_with_new_keys(spark, data_dir, scratch):
    raw = scan_table(spark, f"{data_dir}/odd", "production_data")
    root, first = _folder(scratch), raw.agg(F.min("Run_ID")).first()[0]
    merge = lambda rows: curation.merge_current(rows, root, "runs", "Run_ID", "Entry_Time", keys_per_part=5_000)
    parts = lambda: {r["path"] for r in commits(spark, root, "runs").collect()}
    merge(raw)
    before = parts()
    # A made-up correction of the first run, and a run that no part has yet.
    changed = raw.orderBy("Run_ID").limit(1).withColumn("Entry_Time", F.lit("2090-01-01").cast("timestamp")) \
        .withColumn("Actual_Qty", F.lit(-7).cast("long"))
    new = changed.withColumn("Run_ID", F.lit(first + 10_000_000))
    got = merge(changed.unionByName(new))
    assert len(before) == 6 and len(parts() - before) == 2
    assert got.where("Actual_Qty = -7").count() == 2
    want = current_production_runs(raw.unionByName(changed).unionByName(new))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    # Merging nothing changes nothing.
    assert merge(raw.limit(0)).count() == want.count() and len(parts() - before) == 2


def test_jobs_carry_on_in_a_lasting_folder(spark, data_dir, scratch):
    raw = scan_table(spark, f"{data_dir}/odd", "production_data")
    sheets, out = _folder(scratch), _folder(scratch)
    early = F.col("Entry_Time") < F.lit("2024-06-01").cast("timestamp")
    for rows in (raw.where(early), raw.where(~early)):
        rows.write.mode("append").parquet(f"{sheets}/production_data.parquet")
        loaded = runs.incremental_production_load(spark, sheets, f"{out}/load")
        totals = runs.stream_production_line_totals(spark, sheets, f"{out}/stream")
        latest = runs.current_production_runs(spark, sheets, f"{out}/current")
    assert loaded.count() == raw.distinct().count()
    increments = commits(spark, f"{out}/load", curation.CURATED).orderBy("committed_at").collect()
    assert [r["row_count"] for r in increments] == [raw.where(early).distinct().count(), raw.where(~early).distinct().count()]
    assert totals.agg(F.sum("total_production_qty")).first()[0] == raw.agg(F.sum("Actual_Qty")).first()[0]
    assert latest.count() == raw.select("Run_ID").distinct().count()


def test_current_orders_one_row_per_order(spark, data_dir):
    om = scan_table(spark, f"{data_dir}/odd", "order_master")
    cur = current_orders(om)
    assert cur.count() == om.select("Order_ID").distinct().count()
    latest = om.groupBy("Order_ID").agg(F.max("Last_Updated").alias("Last_Updated"))
    assert cur.join(latest, ["Order_ID", "Last_Updated"], "left_anti").count() == 0


def _reason(r, lines, orders):
    qty = [r["Target_Qty"], r["Plan_Qty"], r["Actual_Qty"], r["Reject_Qty"], r["Alter_Qty"]]
    if r["Target_Qty"] is None or r["Actual_Qty"] is None:
        return "missing_quantity"
    if any(q is not None and q < 0 for q in qty):
        return "negative_quantity"
    if (r["Factory_ID"], r["Line_ID"]) not in lines:
        return "unknown_line"
    if r["Order_ID"] not in orders:
        return "unknown_order"
    return None


def test_quarantine_reasons_match_rules(spark, data_dir, scratch):
    root = f"{data_dir}/odd"
    prod = scan_table(spark, root, "production_data")
    lines_df = scan_table(spark, root, "line_master")
    orders_df = scan_table(spark, root, "order_master")
    lines = {(r[0], r[1]) for r in lines_df.select("Factory_ID", "Line_ID").collect()}
    orders = {r[0] for r in orders_df.select("Order_ID").collect()}
    want = {}
    for r in prod.collect():
        reason = _reason(r, lines, orders)
        if reason:
            want[(r["Run_ID"], r["Entry_Time"])] = reason
    out = _folder(scratch)
    got = {(r["Run_ID"], r["Entry_Time"]): r["reason"]
           for r in curation.quarantine_production(prod, lines_df, orders_df, out).collect()}
    assert got == want
    assert set(want.values()) >= {"missing_quantity", "unknown_line", "unknown_order"}
    from plant_analytics.sources.store import read_current
    clean = read_current(spark, out, "production_clean")
    assert clean.count() == prod.distinct().count() - len(want)
