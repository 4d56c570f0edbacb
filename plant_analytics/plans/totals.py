"""Totals shared by many reports, so that a run of all reports reads each large sheet once or twice.

Most management reports add up the same few columns per line, style, order, item or
supplier. ``SharedTotals`` adds them up in one pass over each sheet, stores the
totals, and hands them to the reports in place of the rows. Sums of sums are the same
sums, so a report's rows do not change; what changes is that forty reports no longer
scan the production sheet twenty times.

Totals by line and day grow with days and lines, those by order with orders, and
none with the number of runs.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plant_analytics.functions.measures import flag
from plant_analytics.operators.suppliers import purchase_totals
from plant_analytics.sources.tables import scan_table

#: What each part of the production totals is grouped by.
PRODUCTION_PARTS = {"line": ("Factory_ID", "Line_ID", "Production_Date"), "style": ("Style_ID",), "order": ("Order_ID",)}
#: Reports that need another part of the production totals than the one by line and day.
PART_OF = {"prod_volume_by_style": "style", "order_vs_produced": "order", "orders_at_risk_of_delay": "order", "order_completion": "order"}
#: Reports that list single rows of a sheet, which no total can give.
ROW_REPORTS = {"purchase_vs_received"}


def production_totals(production: DataFrame) -> DataFrame:
    """Output, targets, staffing and misses per line and day, per style and per order, told apart by ``part``."""
    keys = [k for part in PRODUCTION_PARTS.values() for k in part]
    sums = ("Actual_Qty", "Target_Qty", "Plan_Qty", "Reject_Qty", "Alter_Qty", "Manpower", "Working_Hours", "Overtime_Hours")
    # In the grouping id a key's bit is set where a part does not group by it.
    number = {part: sum(1 << (len(keys) - 1 - i) for i, k in enumerate(keys) if k not in own) for part, own in PRODUCTION_PARTS.items()}
    part = F.coalesce(*[F.when(F.grouping_id() == n, F.lit(name)) for name, n in number.items()])
    return production.groupingSets([[F.col(k) for k in own] for own in PRODUCTION_PARTS.values()], *[F.col(k) for k in keys]).agg(
        part.alias("part"), *[F.sum(c).alias(c) for c in sums],
        F.count(F.lit(1)).alias("Runs"), F.sum(flag(F.col("Actual_Qty") < F.col("Target_Qty"))).alias("Missed_Runs"),
        F.count("Manpower").alias("Manned_Runs"), F.count("Working_Hours").alias("Timed_Runs"))


def quality_totals(quality: DataFrame) -> DataFrame:
    """Inspected, defective and rejected pieces per line code and defect type."""
    return quality.groupBy("Line_ID", "Defect_Type").agg(
        *[F.sum(c).alias(c) for c in ("Inspection_Qty", "Defect_Qty", "Reject_Qty")], F.count(F.lit(1)).alias("Inspections"))


def ledger_totals(txns: DataFrame) -> DataFrame:
    """Quantity, value and last date of movements per item, status and type."""
    return txns.groupBy("Item_ID", "Transaction_Status", "Transaction_Type").agg(
        F.sum("Quantity").alias("Quantity"), F.sum(F.col("Quantity") * F.col("Unit_Cost_USD")).alias("Movement_Value"),
        F.max("Transaction_Date").alias("Transaction_Date"))


TOTALS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "production_data": production_totals, "quality_data": quality_totals, "inventory_transaction": ledger_totals, "purchase_data": purchase_totals,
}


class SharedTotals:
    """Stored totals of the large sheets under ``tables_root``, and readers that give them to reports."""

    def __init__(self, spark: SparkSession, tables_root: str, out_root: str, run_all: Callable[[Iterable[Callable]], list],
                 sheets: Iterable[str] = tuple(TOTALS), reader=scan_table):
        self.reader = reader

        # A new folder for each run, so reports never mix the totals of two runs.
        folder = f"{out_root.rstrip('/')}/_totals/{uuid.uuid4().hex}"

        def add_up(sheet: str) -> Callable[[], tuple[str, DataFrame]]:
            def job() -> tuple[str, DataFrame]:
                totals = TOTALS[sheet](reader(spark, tables_root, sheet))
                totals.write.parquet(f"{folder}/{sheet}")
                return sheet, spark.read.schema(totals.schema).parquet(f"{folder}/{sheet}")
            return job

        self.totals = dict(run_all([add_up(sheet) for sheet in sheets]))

    def reader_for(self, report: str):
        """A table reader for ``report`` that gives totals where there are some, and the sheet's rows elsewhere."""

        def read(spark: SparkSession, root: str, table: str) -> DataFrame:
            if report in ROW_REPORTS or table not in self.totals:
                return self.reader(spark, root, table)
            totals = self.totals[table]
            return totals.where(F.col("part") == PART_OF.get(report, "line")) if table == "production_data" else totals

        return read
