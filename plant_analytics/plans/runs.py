"""Ready-to-run writing jobs: each takes a Spark session and the folder of raw sheets.

Every job returns its result table as a DataFrame read back from what it
wrote. Without ``out`` a call writes into its own new run folder under
``spark.checkpoint.dir``. Scheduled jobs pass a lasting folder as ``out``: the
loads, merges and streams then go on where their last run or a stopped one
left off, and the other jobs publish a new version of their tables.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

from plant_analytics.plans import checks, curation, dashboard, publishing
from plant_analytics.plans.reports import run_report
from plant_analytics.sources.store import publish, read_current, shared_root
from plant_analytics.sources.tables import scan_table
from plant_analytics.streaming import reports as streams


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared checkpoint directory."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return shared_root(spark, "runs", f"{job}-{stamp}-{uuid.uuid4().hex[:8]}")


def load_mis_tables(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Load the twelve raw sheets with declared types; one row per loaded table."""
    return publishing.load_mis_tables(spark, root, out or run_folder(spark, "load"))


def publish_report_views(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Create the eleven dashboard views and write their rows; one row per view."""
    return publishing.publish_report_views(spark, root, out or run_folder(spark, "views"))


def run_report_pack(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the forty management reports; one row per report with its row count."""
    return publishing.run_report_pack(spark, root, out or run_folder(spark, "pack"))


def run_report_by_name(spark: SparkSession, root: str, name: str = "repeated_quality_problems",
                       params: dict | None = None) -> DataFrame:
    """Write one named report (by default the problem lines above 5 percent defects)."""
    return publishing.run_report_by_name(
        spark, root, name, params if params is not None else {"above_pct": 5}, run_folder(spark, "report")
    )


def run_check_by_name(spark: SparkSession, root: str, name: str = "null_counts", **options) -> DataFrame:
    """Write one preview or profiling check (by default the missing values) over all or some tables."""
    return checks.run_check(spark, root, run_folder(spark, "check"), name, **options)


def daily_line_mart(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the dashboard's table of daily cutting, sewing and inspection figures per line, and return it."""
    out = out or run_folder(spark, "mart")
    publish(run_report(spark, root, "daily_line_figures"), out, "daily_line_mart")
    return read_current(spark, out, "daily_line_mart")


def dashboard_model(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the dashboard's linked tables; one row per table."""
    return dashboard.dashboard_model(spark, root, out or run_folder(spark, "dashboard"))


def incremental_production_load(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Append the production sheet's new entries to a curated table and return the curated rows."""
    out = out or run_folder(spark, "curated")
    curation.load_new_entries(scan_table(spark, root, "production_data"), out)
    return curation.curated_production(spark, out)


def current_production_runs(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Merge the production sheet into a current table with the latest entry of each run."""
    return curation.merge_current(scan_table(spark, root, "production_data"), out or run_folder(spark, "current"),
                                  "production_current", "Run_ID", "Entry_Time")


def current_orders(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Merge the order sheet into a current table with the latest version of each order."""
    return curation.merge_current(scan_table(spark, root, "order_master"), out or run_folder(spark, "current"),
                                  "orders_current", "Order_ID", "Last_Updated")


def quarantine_production_rows(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Split production rows into clean and quarantined tables; return the quarantine."""
    return curation.quarantine_production(
        scan_table(spark, root, "production_data"), scan_table(spark, root, "line_master"),
        scan_table(spark, root, "order_master"), out or run_folder(spark, "quarantine"),
    )


def _stream_run(spark: SparkSession, job: str, out: str | None) -> tuple[str, str]:
    folder = out.rstrip("/") if out else run_folder(spark, job)
    return f"{folder}/checkpoints", f"{folder}/out"


def stream_production_line_totals(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Stream the production sheet through the running line totals and return the final totals."""
    checkpoint, out = _stream_run(spark, "stream-line-totals", out)
    streams.stream_production_line_totals(spark, root, checkpoint, out) \
        .awaitTermination()
    return read_current(spark, out, "line_totals")


def stream_daily_line_output(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Stream the production sheet through the daily on-time output and return the final figures."""
    checkpoint, out = _stream_run(spark, "stream-daily-output", out)
    for query in streams.stream_daily_line_output(spark, root, checkpoint, out):
        query.awaitTermination()
    return read_current(spark, out, "daily_line_output")


def stream_line_defect_rates(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Stream the inspection sheet through the line defect rates and return the final rates."""
    checkpoint, out = _stream_run(spark, "stream-defect-rates", out)
    streams.stream_line_defect_rates(spark, root, checkpoint, out) \
        .awaitTermination()
    return read_current(spark, out, "line_defect_rates")


def stream_stock_on_hand(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Stream the stock ledger through the posted stock per item and return the final stock."""
    checkpoint, out = _stream_run(spark, "stream-stock", out)
    streams.stream_stock_on_hand(spark, root, root, checkpoint, out) \
        .awaitTermination()
    return read_current(spark, out, "stock_on_hand")


#: Jobs that carry on from their last run when called again with the same output folder.
RESUMING = {
    "incremental_production_load": incremental_production_load,
    "current_production_runs": current_production_runs,
    "current_orders": current_orders,
    "stream_production_line_totals": stream_production_line_totals,
    "stream_daily_line_output": stream_daily_line_output,
    "stream_line_defect_rates": stream_line_defect_rates,
    "stream_stock_on_hand": stream_stock_on_hand,
}
