"""Reports against figures worked out in pandas, and sheets stored as several files."""

from __future__ import annotations

import os
import tempfile

import numpy as np
import pandas as pd
import pytest

from plant_analytics.operators import profiling
from plant_analytics.plans import jobs, runs
from plant_analytics.sources.tables import preview, scan_table
from tests.frames import normalized, spark_rows


def sheet(data_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/odd/{name}.parquet")


def got(spark, data_dir: str, name: str, *key: str) -> dict:
    rows = getattr(jobs, name)(spark, f"{data_dir}/odd").collect()
    return {tuple(r[k] for k in key): r for r in rows}


def test_underperforming_lines(spark, data_dir):
    p = sheet(data_dir, "production_data")
    missed = {k for k, g in p.groupby(["Factory_ID", "Line_ID"], dropna=False) if (g.Actual_Qty < g.Target_Qty).all()}
    assert {tuple(None if x != x else x for x in k) for k in missed} == set(got(spark, data_dir, "underperforming_lines", "Factory_ID", "Line_ID"))


def test_supplier_reports(spark, data_dir):
    both = sheet(data_dir, "supplier_master").merge(sheet(data_dir, "purchase_data").dropna(subset=["Supplier_ID"]), on="Supplier_ID")
    late = both.Purchase_Status.fillna("").str.contains("Late", regex=False) | (
        pd.to_datetime(both.Received_Date) > pd.to_datetime(both.Expected_Date))
    counts = both[late & both.Purchase_ID.notna()].groupby(["Supplier_ID", "Supplier_Name"]).size().to_dict()
    assert {k: r.total_delayed_orders for k, r in got(spark, data_dir, "supplier_delays", "Supplier_ID", "Supplier_Name").items() if None not in k} == counts
    sums = both.assign(short=both.Order_Qty - both.Received_Qty).groupby(["Supplier_ID", "Supplier_Name"])[["Order_Qty", "Received_Qty", "short"]].sum()
    short = got(spark, data_dir, "supplier_shortages", "Supplier_ID", "Supplier_Name")
    assert {k: r.total_short_or_rejected_qty for k, r in short.items() if None not in k} == sums.short[sums.short > 0].to_dict()
    for key, row in got(spark, data_dir, "supplier_fulfillment", "Supplier_ID", "Supplier_Name").items():
        if None not in key and row.fulfillment_rate_pct is not None:
            assert abs(float(row.fulfillment_rate_pct) - 100 * sums.Received_Qty[key] / sums.Order_Qty[key]) < 0.0051
    watched = got(spark, data_dir, "supplier_watchlist", "Supplier_ID", "Supplier_Name")
    assert set(counts) <= set(watched) and all(r.delayed_orders_count > 0 or r.fulfillment_rate_pct < 95 for r in watched.values())


def test_item_reports(spark, data_dir):
    items, moves = sheet(data_dir, "inventory_item_master"), sheet(data_dir, "inventory_transaction")
    names = items[["Item_ID", "Item_Name"]].dropna()
    issued = moves[(moves.Transaction_Status == "Posted") & (moves.Transaction_Type == "Issue")]
    want = names.merge(issued, on="Item_ID").groupby(["Item_ID", "Item_Name"]).Quantity.apply(lambda q: abs(sum(x for x in q if x is not None))).to_dict()
    consumed = got(spark, data_dir, "item_consumption", "Item_ID", "Item_Name")
    assert {k: r.total_consumed_qty or 0 for k, r in consumed.items() if None not in k} == want
    last = names.merge(moves.groupby("Item_ID").Transaction_Date.max(), on="Item_ID", how="left").groupby(["Item_ID", "Item_Name"]).Transaction_Date.max()
    limit = pd.Timestamp("2026-01-01") - pd.Timedelta(days=90)
    slow = {k for k, day in last.items() if pd.isna(day) or pd.Timestamp(day) < limit}
    assert {k for k in got(spark, data_dir, "slow_moving_items", "Item_ID", "Item_Name") if None not in k} == slow


def test_urgent_reorders(spark, data_dir):
    items, moves = sheet(data_dir, "inventory_item_master"), sheet(data_dir, "inventory_transaction")
    stock: dict = {}
    for m in moves.itertuples():
        if m.Transaction_Status == "Posted" and m.Item_ID is not None and m.Quantity is not None:
            stock[m.Item_ID] = stock.get(m.Item_ID, 0) + m.Quantity
    want: dict = {}
    for i in items.itertuples():
        if i.Active_Status == "Active" and None not in (i.Item_ID, i.Item_Name, i.Supplier_ID) and i.Minimum_Stock == i.Minimum_Stock:
            key = (i.Item_ID, i.Item_Name, int(i.Minimum_Stock), i.Supplier_ID)
            want[key] = want.get(key, 0) + stock.get(i.Item_ID, 0)  # an item entered twice counts its stock twice
    want = {key: (have, key[2] - have) for key, have in want.items() if have <= key[2]}
    rows = got(spark, data_dir, "urgent_reorders", "Item_ID", "Item_Name", "Minimum_Stock", "Supplier_ID")
    assert {k: (r.current_stock_qty, r.required_reorder_qty) for k, r in rows.items() if None not in k} == want


def test_staff_reports(spark, data_dir):
    staff = sheet(data_dir, "employee_master").dropna(subset=["Employee_ID"])
    mix = got(spark, data_dir, "employment_status_mix", "Employment_Status")
    assert {k[0]: r.total_employees for k, r in mix.items() if k[0]} == staff.Employment_Status.value_counts().to_dict()
    heads = staff[staff.Employment_Status == "Active"].Factory_ID.value_counts()
    plants = sheet(data_dir, "factory_master").dropna(subset=["Factory_ID", "Factory_Name"])
    short = got(spark, data_dir, "workforce_shortages", "Factory_Name")
    for f in plants.drop_duplicates("Factory_Name", keep=False).itertuples():
        if f.Production_Line_Count == f.Production_Line_Count:
            assert short[f.Factory_Name,].workforce_shortage == 50 * f.Production_Line_Count - heads.get(f.Factory_ID, 0)


def test_volume_quality_correlation(spark, data_dir):
    p = sheet(data_dir, "production_data").sort_values("Entry_Time").drop_duplicates("Run_ID", keep="last").dropna(subset=["Actual_Qty"])
    q = sheet(data_dir, "quality_data").drop_duplicates("Inspection_ID").dropna(subset=["Inspection_Qty", "Defect_Qty"])
    line = ["Factory_ID", "Line_ID"]
    made = p.groupby([*line, "Production_Date"]).Actual_Qty.sum().rename_axis([*line, "day"])
    seen = q.groupby([*line, "Inspection_Date"])[["Inspection_Qty", "Defect_Qty"]].sum().rename_axis([*line, "day"])
    seen = seen[seen.Inspection_Qty > 0]
    days = pd.concat([made, seen.Defect_Qty / seen.Inspection_Qty], axis=1, join="inner").astype(float)
    rows = got(spark, data_dir, "volume_quality_correlation", *line)
    for key, g in days.groupby(line):
        r, want = rows[key], np.corrcoef(g.T.values)[0, 1] if len(g) > 1 and (g.nunique() > 1).all() else None
        assert r.compared_days == len(g) and (r.correlation is None if want is None else abs(r.correlation - want) < 1e-9)


@pytest.mark.parametrize("job, batch, table", [
    ("stream_production_line_totals", "prod_qty_by_factory_line", "production_data"),
    ("stream_stock_on_hand", "stock_on_hand", "inventory_transaction"),
])
def test_streams_read_folders_of_part_files(spark, data_dir, job, batch, table):
    folder = tempfile.mkdtemp(prefix="parts-")
    for name in (table, "inventory_item_master"):
        spark.read.parquet(f"{data_dir}/odd/{name}.parquet").repartition(3).write.parquet(os.path.join(folder, f"{name}.parquet"))
    want = getattr(jobs, batch)(spark, f"{data_dir}/odd")
    for root in (folder, f"{data_dir}/odd"):
        assert normalized(spark_rows(getattr(runs, job)(spark, root).select(want.columns))) == normalized(spark_rows(want))


def test_profiles_cover_columns_without_values(spark):
    df = spark.createDataFrame([(1, None, None), (3, None, None)], "a int, b double, c date")
    for describe in (profiling.describe_numeric, profiling.describe_numeric_approx):
        assert {r.column_name: r["count"] for r in describe(df).collect()} == {"a": 2, "b": 0}
    assert [(r.column_name, r["count"]) for r in profiling.describe_dates(df).collect()] == [("c", 0)]


def test_only_iso_dates_pass(spark):
    df = spark.createDataFrame([(x,) for x in ("2024-02-29", "2023-02-29", "2024", "2024-2-9", "2024-02-29 junk", None)], "d string")
    row = profiling.date_type_check(df, "d").first()
    assert (row.non_null_count, row.invalid_count) == (5, 4)


def test_shape_missing_rows_and_preview(spark, data_dir):
    orders = scan_table(spark, f"{data_dir}/odd", "order_master")
    plain = sheet(data_dir, "order_master")
    assert tuple(profiling.table_shape({"o": orders}).first()) == ("o", *plain.shape)
    assert profiling.rows_with_null(orders, "Ex_Factory_Date", ["Order_ID"]).count() == plain.Ex_Factory_Date.isna().sum()
    assert preview(orders, 5).count() == 5
