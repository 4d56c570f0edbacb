"""Relations that must hold between reports, and plans that must stay distributed and JVM-side."""

from __future__ import annotations

from plant_analytics.operators import factories, quality
from plant_analytics.plans import jobs
from plant_analytics.sources.tables import scan_table


def _total(df, col):
    return df.agg({col: "sum"}).first()[0]


def test_rejected_share_equals_overall_rate(spark, sf001):
    q = scan_table(spark, sf001, "quality_data")
    assert tuple(quality.rejected_share(q).first()) == tuple(quality.overall_defect_rate(q).first())


def test_same_best_factory(spark, sf001):
    p = scan_table(spark, sf001, "production_data")
    assert factories.most_efficient_factory(p).first()[0] == factories.best_target_factory(p).first()[0]


def test_sorted_reports_come_out_sorted(spark, sf001):
    rows = [r["achievement_percentage"] for r in jobs.prod_achievement_percentage(spark, sf001).collect()]
    nulls = [r for r in rows if r is None]
    assert rows[: len(nulls)] == nulls and rows[len(nulls):] == sorted(rows[len(nulls):], reverse=True)
    dates = [r["Production_Date"] for r in jobs.prod_qty_by_date(spark, sf001).collect()]
    assert dates == sorted(dates)
    wl = [(-r["delayed_orders_count"], r["fulfillment_rate_pct"]) for r in jobs.supplier_watchlist(spark, sf001).collect()]
    assert wl == sorted(wl, key=lambda t: (t[0], t[1] is None, t[1]))


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


REPORT_JOBS = [
    "prod_achievement_percentage", "order_completion", "stock_on_hand", "supplier_watchlist",
    "workforce_shortages", "defect_pareto", "fifo_stock_valuation", "daily_output_forecast",
    "line_efficiency_ranking", "orders_due_not_produced",
]


def test_plans_have_no_python_or_cartesian(spark, sf001):
    for name in REPORT_JOBS:
        plan = _plan(getattr(jobs, name)(spark, sf001))
        for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert bad not in plan, (name, bad)


def test_filters_and_columns_reach_the_scan(spark, sf001):
    plan = _plan(jobs.stock_on_hand(spark, sf001))
    assert "PushedFilters: [IsNotNull(Transaction_Status), EqualTo(Transaction_Status,Posted)" in plan
    assert "ReadSchema: struct<Item_ID:string,Transaction_Status:string,Quantity:decimal(18,4)," in plan
