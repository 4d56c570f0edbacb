"""The management report pack: every report by name, with its input tables and parameters.

``run_report`` is how jobs, the command line and the view publisher call a
report: it checks the name and parameters before reading any data, reads the
input tables from a folder, and returns the report's lazy DataFrame.
"""

from __future__ import annotations

import datetime as dt
import inspect
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from plant_analytics.operators import (
    attendance, companies, cutting, efficiency, factories, forecast, integrity, inventory, levels, like_for_like, orders, prices,
    production, quality, reviews, suppliers, workforce,
)
from plant_analytics.sources.tables import scan_table

TableReader = Callable[[SparkSession, str, str], DataFrame]


@dataclass(frozen=True)
class Report:
    """A report function, the tables it reads (in argument order) and its tunable parameters."""

    name: str
    fn: Callable[..., DataFrame]
    inputs: tuple[str, ...]
    group: str
    params: Mapping[str, object] = field(default_factory=dict)

    def defaults(self) -> dict[str, object]:
        sig = inspect.signature(self.fn)
        out = {k: p.default for k, p in sig.parameters.items() if p.default is not inspect.Parameter.empty}
        out.update(self.params)
        return out


def _r(fn: Callable[..., DataFrame], inputs: tuple[str, ...], group: str, **params: object) -> Report:
    return Report(fn.__name__, fn, inputs, group, params)


P = ("production_data",)
Q = ("quality_data",)
OP = ("order_master", "production_data")
IT = ("inventory_item_master", "inventory_transaction")
SP = ("supplier_master", "purchase_data")
E = ("employee_master",)

# As-of date the slow-moving report uses in the published pack, so that a
# re-run on another day gives the same rows.
PACK_AS_OF = dt.date(2026, 1, 1)

PACK_DATED = ("slow_moving_items",)

# The forty management reports, in the order of the pack.
CLASSIC: tuple[Report, ...] = (
    _r(production.prod_qty_by_factory_line, P, "production"),
    _r(production.prod_qty_by_date, P, "production"),
    _r(production.lines_achieving_targets, P, "production"),
    _r(production.prod_achievement_percentage, P, "production"),
    _r(production.underperforming_lines, P, "production"),
    _r(production.prod_volume_by_style, P, "production"),
    _r(production.prod_actual_vs_plan_variance, P, "production"),
    _r(production.productivity_bottlenecks, P, "production"),
    _r(quality.overall_defect_rate, Q, "quality"),
    _r(quality.line_style_defect_rates, Q, "quality"),
    _r(quality.common_defect_types, Q, "quality"),
    _r(quality.repeated_quality_problems, Q, "quality"),
    _r(quality.rejected_share, Q, "quality"),
    _r(quality.volume_vs_quality, Q, "quality"),
    _r(orders.orders_by_status, ("order_master",), "orders"),
    _r(orders.order_vs_produced, OP, "orders"),
    _r(orders.orders_at_risk_of_delay, OP, "orders"),
    _r(orders.order_completion, OP, "orders"),
    _r(inventory.stock_on_hand, IT, "inventory"),
    _r(inventory.overstocked_items, IT, "inventory"),
    _r(inventory.understocked_items, IT, "inventory"),
    _r(inventory.item_consumption, IT, "inventory"),
    _r(inventory.slow_moving_items, IT, "inventory", as_of=PACK_AS_OF),
    _r(inventory.urgent_reorders, IT, "inventory"),
    _r(suppliers.supplier_purchase_volume, SP, "suppliers"),
    _r(suppliers.purchase_vs_received, SP, "suppliers"),
    _r(suppliers.supplier_delays, SP, "suppliers"),
    _r(suppliers.supplier_shortages, SP, "suppliers"),
    _r(suppliers.supplier_fulfillment, SP, "suppliers"),
    _r(suppliers.supplier_watchlist, SP, "suppliers"),
    _r(workforce.total_headcount, E, "workforce"),
    _r(workforce.employment_status_mix, E, "workforce"),
    _r(workforce.department_headcount, E, "workforce"),
    _r(workforce.workforce_shortages, ("factory_master", "employee_master"), "workforce"),
    _r(factories.factory_scorecard, P, "factories"),
    _r(production.low_achievement_lines, P, "factories"),
    _r(factories.most_efficient_factory, P, "factories"),
    _r(factories.highest_defect_factory, P, "factories"),
    _r(factories.best_target_factory, P, "factories"),
    _r(factories.factory_operations, P, "factories"),
)

# Further analyses built on the same sheets.
EXTENDED: tuple[Report, ...] = (
    _r(production.monthly_line_attainment, P, "production"),
    _r(production.line_efficiency_ranking, P, "production"),
    _r(production.labor_productivity_by_line, P, "production"),
    _r(production.overtime_by_factory_month, P, "production"),
    _r(quality.line_style_defect_breakdown, Q, "quality"),
    _r(quality.defect_pareto, Q, "quality"),
    _r(quality.volume_quality_correlation, ("production_data", "quality_data"), "quality"),
    _r(orders.orders_due_not_produced, OP, "orders"),
    _r(orders.order_production_timeline, OP, "orders"),
    _r(orders.order_status_history, ("order_master",), "orders"),
    _r(inventory.reorder_with_supplier, (*IT, "supplier_master"), "inventory"),
    _r(inventory.daily_stock_balance, ("inventory_transaction",), "inventory"),
    _r(inventory.stock_value_by_category, IT, "inventory"),
    _r(inventory.fifo_stock_valuation, ("inventory_transaction",), "inventory"),
    _r(suppliers.supplier_scorecard, SP, "suppliers"),
    _r(suppliers.purchase_lead_time_by_supplier, SP, "suppliers"),
    _r(workforce.workforce_vs_output, ("factory_master", "employee_master", "production_data"), "workforce"),
    _r(forecast.daily_output_forecast, P, "production"),
    _r(forecast.forecast_accuracy, P, "production"),
    _r(efficiency.style_smv_efficiency, ("production_data", "style_master"), "production"),
    _r(efficiency.line_capacity_utilisation, ("production_data", "line_master"), "production"),
    _r(orders.buyer_order_book, ("order_master",), "orders"),
    _r(quality.inspection_stage_yield, Q, "quality"),
    _r(quality.line_defect_control_chart, Q, "quality"),
    _r(cutting.cutting_performance, ("cutting_data",), "production"),
    _r(cutting.order_cut_to_sew_balance, ("order_master", "cutting_data", "production_data"), "orders"),
    _r(cutting.daily_line_figures, ("production_data", "quality_data", "cutting_data"), "production"),
    _r(attendance.absenteeism_by_department, ("attendance_data",), "workforce"),
    _r(attendance.long_absences, ("attendance_data",), "workforce"),
    _r(cutting.cut_to_sew_time, ("cutting_data", "production_data"), "orders"),
    _r(orders.buyer_on_time_rate, OP, "orders"),
    _r(workforce.staff_retention, E, "workforce"),
    _r(levels.line_output_shifts, P, "production"),
    _r(like_for_like.like_for_like_defect_rates, Q, "quality"),
    _r(companies.duplicate_companies, ("supplier_master", "buyer_master"), "integrity"),
    _r(prices.stock_movement_price_check, ("inventory_transaction", "purchase_data"), "inventory"),
    _r(reviews.monthly_factory_review, ("production_data", "quality_data", "attendance_data"), "factories"),
    _r(integrity.orphan_references, (
        "production_data", "quality_data", "order_master", "style_master", "inventory_transaction",
        "purchase_data", "employee_master", "line_master", "factory_master", "inventory_item_master",
        "supplier_master", "buyer_master"), "integrity"),
)

REPORTS: dict[str, Report] = {r.name: r for r in (*CLASSIC, *EXTENDED)}

# The reports published as dashboard views, each as ``v_`` plus its name.
VIEW_REPORTS: tuple[str, ...] = (
    "prod_qty_by_factory_line", "prod_qty_by_date", "lines_achieving_targets", "prod_achievement_percentage",
    "underperforming_lines", "prod_volume_by_style", "prod_actual_vs_plan_variance", "productivity_bottlenecks",
    "line_style_defect_rates", "repeated_quality_problems", "orders_at_risk_of_delay",
)


class UnknownReport(KeyError):
    """A report name or parameter that the pack does not know."""


def resolve(name: str, params: Mapping[str, object] | None = None) -> tuple[Report, dict[str, object]]:
    """The report and its full parameter set; raises before any data is read."""
    report = REPORTS.get(name)
    if report is None:
        raise UnknownReport(f"unknown report {name!r}")
    merged = report.defaults()
    for key, value in (params or {}).items():
        if key not in merged:
            raise UnknownReport(f"report {name!r} has no parameter {key!r}; it takes {sorted(merged) or 'none'}")
        merged[key] = value
    return report, merged


def run_report(spark: SparkSession, root: str, name: str, params: Mapping[str, object] | None = None,
               reader: TableReader = scan_table) -> DataFrame:
    """Report ``name`` over the tables under ``root``, with ``params`` overriding its defaults."""
    report, merged = resolve(name, params)
    frames = [reader(spark, root, table) for table in report.inputs]
    return report.fn(*frames, **merged)
