"""Hand-made inputs for the traps of each report: tie rounding, NULLs, repeated master rows, limits."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from plant_analytics.operators import factories, orders, quality
from tests.frames import make

D = Decimal


def _prod(spark, rows):
    base = {"Factory_ID": "F1", "Line_ID": "L1", "Production_Date": dt.date(2024, 1, 1)}
    return make(spark, "production_data", [{**base, **r} for r in rows])


def test_defect_limit_is_strict_on_unrounded_rate(spark):
    q = make(spark, "quality_data", [
        {"Line_ID": "A", "Defect_Qty": 5_004, "Inspection_Qty": 100_000},
        {"Line_ID": "B", "Defect_Qty": 5_000, "Inspection_Qty": 100_000},
    ])
    rows = quality.repeated_quality_problems(q).collect()
    assert [(r["Line_ID"], r["defect_rate_pct"]) for r in rows] == [("A", D("5.00"))]


def test_order_without_production_and_delayed_over_produced(spark):
    om = make(spark, "order_master", [
        {"Order_ID": 1, "Style_ID": "S", "Order_Qty": 100, "Order_Status": "In Production"},
        {"Order_ID": 2, "Style_ID": "S", "Order_Qty": 100, "Order_Status": "Delayed"},
    ])
    p = make(spark, "production_data", [{"Order_ID": 2, "Actual_Qty": 120}])
    produced = {r["Order_ID"]: (r["total_produced_qty"], r["variance_qty"])
                for r in orders.order_vs_produced(om, p).collect()}
    assert produced == {1: (0, -100), 2: (120, 20)}
    risk = {r["Order_ID"]: r["remaining_qty"] for r in orders.orders_at_risk_of_delay(om, p).collect()}
    assert risk == {1: 100, 2: -20}


def test_repeated_order_row_doubles_production(spark):
    om = make(spark, "order_master", [{"Order_ID": 1, "Style_ID": "S", "Order_Qty": 100}] * 2)
    p = make(spark, "production_data", [{"Order_ID": 1, "Actual_Qty": 40}])
    rows = orders.order_vs_produced(om, p).collect()
    assert len(rows) == 1 and rows[0]["total_produced_qty"] == 80


def _items(spark, rows):
    return make(spark, "inventory_item_master", rows)


def _suppliers(spark):
    return make(spark, "supplier_master", [{"Supplier_ID": "S", "Supplier_Name": "Mill", "Supplier_Status": "Active"}])


def test_mean_rounding_is_exact(spark):
    df = _prod(spark, [{"Manpower": 1, "Working_Hours": D("8.04")}, {"Manpower": 2, "Working_Hours": D("8.06")}])
    row = factories.factory_operations(df).first()
    assert row["avg_manpower_per_run"] == D("2") and row["avg_working_hours"] == D("8.1")


def test_defect_pareto_merges_label_variants(spark):
    q = make(spark, "quality_data", [
        {"Defect_Type": "Broken Stitch", "Defect_Qty": 50}, {"Defect_Type": " broken stitch ", "Defect_Qty": 30},
        {"Defect_Type": "Stain", "Defect_Qty": 20}, {"Defect_Type": None, "Defect_Qty": 99},
    ])
    rows = [tuple(r) for r in quality.defect_pareto(q).collect()]
    assert rows == [("broken stitch", 80, 1, D("80.00"), D("80.00"), True),
                    ("stain", 20, 2, D("20.00"), D("100.00"), False)]
