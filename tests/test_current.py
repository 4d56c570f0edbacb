"""Latest versions per key against a direct pick of the newest row in Python."""

from __future__ import annotations

from plant_analytics.operators.current import latest_rows
from plant_analytics.sources.tables import scan_table


def _newest(rows, key, stamp, cols):
    best = {}
    for r in rows:
        k = r[key]
        if k not in best or r[stamp] > best[k][stamp]:
            best[k] = r
    return {k: tuple(r[c] for c in cols) for k, r in best.items()}


def test_latest_rows_fixed_width_and_text_columns(spark, data_dir):
    prod = scan_table(spark, f"{data_dir}/odd", "production_data")
    rows = [r.asDict() for r in prod.collect()]
    fixed = ["Run_ID", "Entry_Time", "Order_ID", "Actual_Qty", "Production_Date", "Working_Hours"]
    text = ["Run_ID", "Entry_Time", "Factory_ID", "Line_ID", "Actual_Qty", "Remarks"]
    for cols in (fixed, text):
        got = {r["Run_ID"]: tuple(r[c] for c in cols) for r in latest_rows(prod, "Run_ID", "Entry_Time", cols).collect()}
        assert got == _newest(rows, "Run_ID", "Entry_Time", cols)


def test_latest_order_versions(spark, data_dir):
    orders = scan_table(spark, f"{data_dir}/odd", "order_master")
    rows = [r.asDict() for r in orders.collect()]
    cols = ["Order_ID", "Last_Updated", "Order_Qty", "Ex_Factory_Date", "Unit_Price_USD"]
    got = {r["Order_ID"]: tuple(r[c] for c in cols)
           for r in latest_rows(orders, "Order_ID", "Last_Updated", cols).collect()}
    assert got == _newest(rows, "Order_ID", "Last_Updated", cols)
