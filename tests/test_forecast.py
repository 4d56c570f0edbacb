"""Held-out accuracy of the daily output forecast."""

from __future__ import annotations

import datetime as dt

import pytest

from plant_analytics.operators.forecast import daily_output_forecast, forecast_accuracy
from plant_analytics.sources.tables import scan_table


@pytest.mark.parametrize("as_of", ["2024-06-01", "2025-03-01", "2025-10-01"])
def test_no_worse_than_a_flat_mean(spark, sf001, as_of):
    row = forecast_accuracy(scan_table(spark, sf001, "production_data"), as_of).first()
    assert row["wape"] <= row["flat_wape"] * 1.01
    assert abs(row["forecast_qty"] - row["actual_qty"]) <= 0.15 * row["actual_qty"]


def test_every_line_is_forecast_every_day(spark, sf001):
    prod = scan_table(spark, sf001, "production_data")
    forecast = daily_output_forecast(prod, horizon_days=14)
    assert forecast.count() == 14 * prod.select("Factory_ID", "Line_ID").distinct().count()
    assert forecast.where("forecast_qty < 0 OR forecast_qty IS NULL").count() == 0
    assert daily_output_forecast(prod.limit(0)).count() == 0 and forecast_accuracy(prod.limit(0)).first()["wape"] is None


def test_weekly_pattern_is_found(spark, sf001):
    """A made-up line that stands still at weekends."""
    schema = scan_table(spark, sf001, "production_data").schema
    first = dt.date(2025, 1, 6)
    rows = []
    for k in range(140):
        day = first + dt.timedelta(days=k)
        row = dict.fromkeys(schema.fieldNames()) | {"Run_ID": k, "Factory_ID": "F", "Line_ID": "L", "Production_Date": day}
        rows.append(row | {"Actual_Qty": 0 if day.weekday() > 4 else 700, "Entry_Time": dt.datetime(day.year, day.month, day.day, 12)})
    row = forecast_accuracy(spark.createDataFrame([tuple(r.values()) for r in rows], schema)).first()
    assert row["wape"] < 0.05 < row["flat_wape"]
