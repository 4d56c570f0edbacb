"""Every report with reference SQL gives the same rows as DuckDB, on clean and on dirty sheets."""

from __future__ import annotations

import pytest

from plant_analytics.operators import (
    attendance, cutting, efficiency, factories, integrity, orders, prices, quality,
    reviews,
)
from plant_analytics.plans import jobs
from tests.frames import assert_same_rows, duckdb_over

DUCKDB_SQL = {
    "buyer_on_time_rate": orders.BUYER_ON_TIME_RATE_SQL,
    "stock_movement_price_check": prices.STOCK_MOVEMENT_PRICE_CHECK_SQL,
    "monthly_factory_review": reviews.MONTHLY_FACTORY_REVIEW_SQL,
    "absenteeism_by_department": attendance.ABSENTEEISM_BY_DEPARTMENT_SQL,
    "long_absences": attendance.LONG_ABSENCES_SQL,
    "cutting_performance": cutting.CUTTING_PERFORMANCE_SQL,
    "order_cut_to_sew_balance": cutting.ORDER_CUT_TO_SEW_BALANCE_SQL,
    "daily_line_figures": cutting.DAILY_LINE_FIGURES_SQL,
    "line_defect_control_chart": quality.LINE_DEFECT_CONTROL_CHART_SQL,
    "factory_scorecard": factories.FACTORY_SCORECARD_SQL,
    "most_efficient_factory": factories.MOST_EFFICIENT_FACTORY_SQL,
    "highest_defect_factory": factories.HIGHEST_DEFECT_FACTORY_SQL,
    "best_target_factory": factories.BEST_TARGET_FACTORY_SQL,
    "factory_operations": factories.FACTORY_OPERATIONS_SQL,
    "overall_defect_rate": quality.OVERALL_DEFECT_RATE_SQL,
    "line_style_defect_rates": quality.LINE_STYLE_DEFECT_RATES_SQL,
    "common_defect_types": quality.COMMON_DEFECT_TYPES_SQL,
    "repeated_quality_problems": quality.REPEATED_QUALITY_PROBLEMS_SQL,
    "rejected_share": quality.REJECTED_SHARE_SQL,
    "volume_vs_quality": quality.VOLUME_VS_QUALITY_SQL,
    "line_style_defect_breakdown": quality.LINE_STYLE_DEFECT_BREAKDOWN_SQL,
    "defect_pareto": quality.DEFECT_PARETO_SQL,
    "orders_by_status": orders.ORDERS_BY_STATUS_SQL,
    "order_vs_produced": orders.ORDER_VS_PRODUCED_SQL,
    "orders_at_risk_of_delay": orders.ORDERS_AT_RISK_OF_DELAY_SQL,
    "order_completion": orders.ORDER_COMPLETION_SQL,
    "orders_due_not_produced": orders.ORDERS_DUE_NOT_PRODUCED_SQL,
    "order_production_timeline": orders.ORDER_PRODUCTION_TIMELINE_SQL,
    "order_status_history": orders.ORDER_STATUS_HISTORY_SQL,
    "style_smv_efficiency": efficiency.STYLE_SMV_EFFICIENCY_SQL,
    "line_capacity_utilisation": efficiency.LINE_CAPACITY_UTILISATION_SQL,
    "buyer_order_book": orders.BUYER_ORDER_BOOK_SQL,
    "inspection_stage_yield": quality.INSPECTION_STAGE_YIELD_SQL,
    "orphan_references": integrity.ORPHAN_REFERENCES_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(DUCKDB_SQL))
def test_report_matches_duckdb_sql(spark, data_dir, folder, name):
    root = f"{data_dir}/{folder}"
    con = duckdb_over(root)
    assert_same_rows(getattr(jobs, name)(spark, root), con, DUCKDB_SQL[name])
