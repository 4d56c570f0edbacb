"""Ready-to-run jobs: each takes a Spark session and the folder of raw sheets and returns a DataFrame.

These are the entry points a scheduler or notebook calls. Report jobs use the
report's default parameters; the slow-moving report is pinned to the pack's
as-of date so that reruns agree.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from plant_analytics.operators import profiling
from plant_analytics.plans.reports import run_report
from plant_analytics.sources.tables import preview, scan_table


def report_job(name: str) -> Callable[[SparkSession, str], DataFrame]:
    """The job that runs report ``name`` over a folder of sheets."""

    def job(spark: SparkSession, root: str) -> DataFrame:
        return run_report(spark, root, name)

    job.__name__ = name
    return job


prod_qty_by_factory_line = report_job("prod_qty_by_factory_line")
prod_qty_by_date = report_job("prod_qty_by_date")
lines_achieving_targets = report_job("lines_achieving_targets")
prod_achievement_percentage = report_job("prod_achievement_percentage")
underperforming_lines = report_job("underperforming_lines")
prod_volume_by_style = report_job("prod_volume_by_style")
prod_actual_vs_plan_variance = report_job("prod_actual_vs_plan_variance")
productivity_bottlenecks = report_job("productivity_bottlenecks")
overall_defect_rate = report_job("overall_defect_rate")
line_style_defect_rates = report_job("line_style_defect_rates")
common_defect_types = report_job("common_defect_types")
repeated_quality_problems = report_job("repeated_quality_problems")
rejected_share = report_job("rejected_share")
volume_vs_quality = report_job("volume_vs_quality")
orders_by_status = report_job("orders_by_status")
order_vs_produced = report_job("order_vs_produced")
orders_at_risk_of_delay = report_job("orders_at_risk_of_delay")
order_completion = report_job("order_completion")
stock_on_hand = report_job("stock_on_hand")
overstocked_items = report_job("overstocked_items")
understocked_items = report_job("understocked_items")
item_consumption = report_job("item_consumption")
slow_moving_items = report_job("slow_moving_items")
urgent_reorders = report_job("urgent_reorders")
supplier_purchase_volume = report_job("supplier_purchase_volume")
purchase_vs_received = report_job("purchase_vs_received")
supplier_delays = report_job("supplier_delays")
supplier_shortages = report_job("supplier_shortages")
supplier_fulfillment = report_job("supplier_fulfillment")
supplier_watchlist = report_job("supplier_watchlist")
total_headcount = report_job("total_headcount")
employment_status_mix = report_job("employment_status_mix")
department_headcount = report_job("department_headcount")
workforce_shortages = report_job("workforce_shortages")
factory_scorecard = report_job("factory_scorecard")
low_achievement_lines = report_job("low_achievement_lines")
most_efficient_factory = report_job("most_efficient_factory")
highest_defect_factory = report_job("highest_defect_factory")
best_target_factory = report_job("best_target_factory")
factory_operations = report_job("factory_operations")
monthly_line_attainment = report_job("monthly_line_attainment")
line_efficiency_ranking = report_job("line_efficiency_ranking")
labor_productivity_by_line = report_job("labor_productivity_by_line")
overtime_by_factory_month = report_job("overtime_by_factory_month")
line_style_defect_breakdown = report_job("line_style_defect_breakdown")
volume_quality_correlation = report_job("volume_quality_correlation")
defect_pareto = report_job("defect_pareto")
orders_due_not_produced = report_job("orders_due_not_produced")
order_production_timeline = report_job("order_production_timeline")
order_status_history = report_job("order_status_history")
reorder_with_supplier = report_job("reorder_with_supplier")
daily_stock_balance = report_job("daily_stock_balance")
stock_value_by_category = report_job("stock_value_by_category")
fifo_stock_valuation = report_job("fifo_stock_valuation")
supplier_scorecard = report_job("supplier_scorecard")
purchase_lead_time_by_supplier = report_job("purchase_lead_time_by_supplier")
workforce_vs_output = report_job("workforce_vs_output")
daily_output_forecast = report_job("daily_output_forecast")
forecast_accuracy = report_job("forecast_accuracy")
style_smv_efficiency = report_job("style_smv_efficiency")
line_capacity_utilisation = report_job("line_capacity_utilisation")
buyer_order_book = report_job("buyer_order_book")
inspection_stage_yield = report_job("inspection_stage_yield")
orphan_references = report_job("orphan_references")
line_defect_control_chart = report_job("line_defect_control_chart")
cutting_performance = report_job("cutting_performance")
order_cut_to_sew_balance = report_job("order_cut_to_sew_balance")
daily_line_figures = report_job("daily_line_figures")
absenteeism_by_department = report_job("absenteeism_by_department")
long_absences = report_job("long_absences")
cut_to_sew_time = report_job("cut_to_sew_time")
buyer_on_time_rate = report_job("buyer_on_time_rate")
staff_retention = report_job("staff_retention")
line_output_shifts = report_job("line_output_shifts")
like_for_like_defect_rates = report_job("like_for_like_defect_rates")
duplicate_companies = report_job("duplicate_companies")
stock_movement_price_check = report_job("stock_movement_price_check")
monthly_factory_review = report_job("monthly_factory_review")

PROFILED_SHEETS = ("line_master", "buyer_master", "style_master", "order_master")
SHEET_KEYS = {"line_master": "Line_ID", "buyer_master": "Buyer_ID", "style_master": "Style_ID",
              "order_master": "Order_ID"}


def table_shape(spark: SparkSession, root: str) -> DataFrame:
    """Rows and columns of the four profiled master sheets."""
    return profiling.table_shape({name: scan_table(spark, root, name) for name in PROFILED_SHEETS})


def column_info(spark: SparkSession, root: str) -> DataFrame:
    """Column positions, types and filled counts of the order sheet."""
    return profiling.column_info(scan_table(spark, root, "order_master"))


def null_counts(spark: SparkSession, root: str) -> DataFrame:
    """Missing values per column of the style sheet."""
    return profiling.null_counts(scan_table(spark, root, "style_master"))


def rows_with_null(spark: SparkSession, root: str) -> DataFrame:
    """Styles without a sleeve type, with their garment and neck type."""
    return profiling.rows_with_null(
        scan_table(spark, root, "style_master"), "Sleeve_Type", ["Style_ID", "Garment_Type", "Sleeve_Type", "Neck_Type"]
    )


def flag_duplicate_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every line sheet row with a flag on repeats of an identical row."""
    return profiling.flag_duplicate_rows(scan_table(spark, root, "line_master"))


def duplicate_key_count(spark: SparkSession, root: str) -> DataFrame:
    """Repeated keys of the buyer, style and order sheets."""
    return profiling.duplicate_key_count({
        name: (scan_table(spark, root, name), [SHEET_KEYS[name]])
        for name in ("buyer_master", "style_master", "order_master")
    })


def date_type_check(spark: SparkSession, root: str) -> DataFrame:
    """Whether the ex-factory date column of the order sheet holds only dates."""
    return profiling.date_type_check(scan_table(spark, root, "order_master"), "Ex_Factory_Date")


def describe_numeric(spark: SparkSession, root: str) -> DataFrame:
    """Exact summary statistics of the order sheet's numeric columns."""
    return profiling.describe_numeric(scan_table(spark, root, "order_master").select(
        "Order_ID", "Order_Qty", "Unit_Price_USD"))


def describe_dates(spark: SparkSession, root: str) -> DataFrame:
    """Summary statistics of the order sheet's date and timestamp columns."""
    return profiling.describe_dates(scan_table(spark, root, "order_master"))


def describe_numeric_approx(spark: SparkSession, root: str) -> DataFrame:
    """Summary statistics of the production sheet's numeric columns with sketch quartiles."""
    return profiling.describe_numeric_approx(scan_table(spark, root, "production_data"))


def approx_line_output_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of run output per line."""
    return profiling.approx_line_output_quantiles(scan_table(spark, root, "production_data"))


def approx_distinct_styles_by_factory_month(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct styles per factory and month."""
    return profiling.approx_distinct_styles_by_factory_month(scan_table(spark, root, "production_data"))


def profile_master_sheets(spark: SparkSession, root: str) -> DataFrame:
    """Column-level profile of the line, buyer, style and order sheets."""
    return profiling.profile_tables({name: (scan_table(spark, root, name), SHEET_KEYS[name]) for name in PROFILED_SHEETS})


def preview_table(spark: SparkSession, root: str) -> DataFrame:
    """The first ten rows of the production sheet."""
    return preview(scan_table(spark, root, "production_data"), 10)
