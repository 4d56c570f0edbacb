"""Cutting reports, and figures that follow pieces from the cutting table to the sewing lines.

A lay (``Cutting_ID``) and a sewing run (``Run_ID``) count once, at their latest
entry. Cut pieces include the rejected ones, so good pieces are the difference.
Every sheet is reduced to the report's groups before it meets another one, so a
blanket order or busy line with very many rows costs no more than others.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plant_analytics.functions import asc, once_per_key, pct
from plant_analytics.functions.sql import pct_sql
from plant_analytics.operators.current import current_orders, latest_rows
from plant_analytics.operators.orders import counted_runs

_LAYS = "SELECT * FROM cutting_data QUALIFY row_number() OVER (PARTITION BY Cutting_ID ORDER BY Entry_Time DESC) = 1"
_RUNS = "SELECT * FROM production_data QUALIFY row_number() OVER (PARTITION BY Run_ID ORDER BY Entry_Time DESC) = 1"

CUTTING_PERFORMANCE_SQL = f"""
WITH lays AS ({_LAYS})
SELECT Factory_ID, Line_ID, count(*) AS lay_count, CAST(sum(Plan_Cut_Qty) AS BIGINT) AS total_plan_qty,
       CAST(sum(Cut_Qty) AS BIGINT) AS total_cut_qty, CAST(sum(Reject_Qty) AS BIGINT) AS total_reject_qty,
       {pct_sql("sum(Cut_Qty)", "sum(Plan_Cut_Qty)")} AS achievement_pct,
       {pct_sql("sum(Reject_Qty)", "sum(Cut_Qty)")} AS reject_rate_pct,
       CAST(sum(Plan_Fabric_Yards) FILTER (Plan_Cut_Qty IS NOT NULL) AS DOUBLE)
           / nullif(sum(Plan_Cut_Qty) FILTER (Plan_Fabric_Yards IS NOT NULL), 0) AS planned_yards_per_piece,
       CAST(sum(Used_Fabric_Yards) FILTER (Cut_Qty IS NOT NULL) AS DOUBLE)
           / nullif(sum(Cut_Qty) FILTER (Used_Fabric_Yards IS NOT NULL), 0) AS used_yards_per_piece
FROM lays GROUP BY Factory_ID, Line_ID
"""

ORDER_CUT_TO_SEW_BALANCE_SQL = f"""
WITH lays AS ({_LAYS}), runs AS ({_RUNS}), current AS (
    SELECT * FROM order_master QUALIFY row_number() OVER (PARTITION BY Order_ID ORDER BY Last_Updated DESC) = 1
), figures AS (
    SELECT Order_ID, Order_Status, Order_Qty,
           CAST(coalesce((SELECT sum(coalesce(Cut_Qty, 0) - coalesce(Reject_Qty, 0)) FROM lays l
                          WHERE l.Order_ID = o.Order_ID), 0) AS BIGINT) AS good_cut_qty,
           CAST(coalesce((SELECT sum(Actual_Qty) FROM runs r WHERE r.Order_ID = o.Order_ID), 0) AS BIGINT) AS sewn_qty
    FROM current o
)
SELECT *, good_cut_qty - sewn_qty AS waiting_qty, Order_Qty - good_cut_qty AS left_to_cut_qty FROM figures
"""

DAILY_LINE_FIGURES_SQL = f"""
WITH lays AS ({_LAYS}), runs AS ({_RUNS}), inspections AS (
    SELECT * FROM quality_data QUALIFY row_number() OVER (PARTITION BY Inspection_ID) = 1
), rows AS (
    SELECT Production_Date AS activity_date, Factory_ID, Line_ID, 1 AS run, Target_Qty, Plan_Qty, Actual_Qty, Reject_Qty,
           Alter_Qty, 0 AS lay, NULL AS Cut_Qty, 0 AS inspection, NULL AS Inspection_Qty, NULL AS Defect_Qty FROM runs
    UNION ALL
    SELECT Cutting_Date, Factory_ID, Line_ID, 0, NULL, NULL, NULL, NULL, NULL, 1, Cut_Qty, 0, NULL, NULL FROM lays
    UNION ALL
    SELECT Inspection_Date, Factory_ID, Line_ID, 0, NULL, NULL, NULL, NULL, NULL, 0, NULL, 1, Inspection_Qty, Defect_Qty
    FROM inspections
)
SELECT activity_date, Factory_ID, Line_ID, CAST(sum(run) AS BIGINT) AS run_count, CAST(sum(Target_Qty) AS BIGINT) AS target_qty,
       CAST(sum(Plan_Qty) AS BIGINT) AS plan_qty, CAST(sum(Actual_Qty) AS BIGINT) AS actual_qty,
       CAST(sum(Reject_Qty) AS BIGINT) AS sewing_reject_qty, CAST(sum(Alter_Qty) AS BIGINT) AS alter_qty,
       CAST(sum(lay) AS BIGINT) AS lay_count, CAST(sum(Cut_Qty) AS BIGINT) AS cut_qty,
       CAST(sum(inspection) AS BIGINT) AS inspection_count, CAST(sum(Inspection_Qty) AS BIGINT) AS inspection_qty,
       CAST(sum(Defect_Qty) AS BIGINT) AS defect_qty
FROM rows GROUP BY activity_date, Factory_ID, Line_ID
"""


def counted_lays(cutting: DataFrame, columns: list[str]) -> DataFrame:
    """Cutting with each ``Cutting_ID`` once, at its latest entry."""
    return latest_rows(cutting, "Cutting_ID", "Entry_Time", ["Cutting_ID", "Entry_Time", *columns])


def _yards_per_piece(yards: str, pieces: str) -> Column:
    """Fabric per piece over the lays that have both figures."""
    both = F.col(yards).isNotNull() & F.col(pieces).isNotNull()
    return F.try_divide(F.sum(F.when(both, F.col(yards))).cast("double"), F.sum(F.when(both, F.col(pieces))).cast("double"))


def cutting_performance(cutting: DataFrame) -> DataFrame:
    """Planned against cut pieces, rejects and fabric per piece, per factory and cutting line."""
    return (
        counted_lays(cutting, ["Factory_ID", "Line_ID", "Plan_Cut_Qty", "Cut_Qty", "Reject_Qty", "Plan_Fabric_Yards",
                               "Used_Fabric_Yards"])
        .groupBy("Factory_ID", "Line_ID")
        .agg(
            F.count(F.lit(1)).alias("lay_count"), F.sum("Plan_Cut_Qty").alias("total_plan_qty"),
            F.sum("Cut_Qty").alias("total_cut_qty"), F.sum("Reject_Qty").alias("total_reject_qty"),
            _yards_per_piece("Plan_Fabric_Yards", "Plan_Cut_Qty").alias("planned_yards_per_piece"),
            _yards_per_piece("Used_Fabric_Yards", "Cut_Qty").alias("used_yards_per_piece"),
        )
        .select(
            "Factory_ID", "Line_ID", "lay_count", "total_plan_qty", "total_cut_qty", "total_reject_qty",
            pct("total_cut_qty", "total_plan_qty").alias("achievement_pct"),
            pct("total_reject_qty", "total_cut_qty").alias("reject_rate_pct"),
            "planned_yards_per_piece", "used_yards_per_piece",
        )
        .orderBy(asc("Factory_ID"), asc("Line_ID"))
    )


def order_cut_to_sew_balance(orders: DataFrame, cutting: DataFrame, production: DataFrame) -> DataFrame:
    """Ordered, cut and sewn pieces per current order, with the cut pieces still waiting to be sewn."""
    good = F.coalesce("Cut_Qty", F.lit(0)) - F.coalesce("Reject_Qty", F.lit(0))
    cut = counted_lays(cutting, ["Order_ID", "Cut_Qty", "Reject_Qty"]).groupBy("Order_ID").agg(F.sum(good).alias("_cut"))
    sewn = counted_runs(production, ["Run_ID", "Entry_Time", "Order_ID", "Actual_Qty"]).groupBy("Order_ID") \
        .agg(F.sum("Actual_Qty").alias("_sewn"))
    return (
        current_orders(orders, ["Order_ID", "Order_Status", "Order_Qty"])
        .join(cut, "Order_ID", "left").join(sewn, "Order_ID", "left")
        .select("Order_ID", "Order_Status", "Order_Qty", F.coalesce("_cut", F.lit(0)).alias("good_cut_qty"),
                F.coalesce("_sewn", F.lit(0)).alias("sewn_qty"))
        .withColumn("waiting_qty", F.col("good_cut_qty") - F.col("sewn_qty"))
        .withColumn("left_to_cut_qty", F.col("Order_Qty") - F.col("good_cut_qty"))
    )


def daily_line_figures(production: DataFrame, quality: DataFrame, cutting: DataFrame) -> DataFrame:
    """Cutting, sewing and inspection figures side by side per date, factory and line."""
    sources = (
        (counted_runs(production, ["Run_ID", "Entry_Time", "Production_Date", "Factory_ID", "Line_ID", "Target_Qty", "Plan_Qty",
                                   "Actual_Qty", "Reject_Qty", "Alter_Qty"]),
         "Production_Date", "run_count", {"target_qty": "Target_Qty", "plan_qty": "Plan_Qty", "actual_qty": "Actual_Qty",
                                          "sewing_reject_qty": "Reject_Qty", "alter_qty": "Alter_Qty"}),
        (counted_lays(cutting, ["Cutting_Date", "Factory_ID", "Line_ID", "Cut_Qty"]),
         "Cutting_Date", "lay_count", {"cut_qty": "Cut_Qty"}),
        (once_per_key(quality, ["Inspection_ID"], ["Inspection_Date", "Factory_ID", "Line_ID", "Inspection_Qty", "Defect_Qty"]),
         "Inspection_Date", "inspection_count", {"inspection_qty": "Inspection_Qty", "defect_qty": "Defect_Qty"}),
    )
    daily = [
        df.groupBy(F.col(date).alias("activity_date"), "Factory_ID", "Line_ID")
        .agg(F.count(F.lit(1)).alias(counted), *[F.sum(column).alias(name) for name, column in sums.items()])
        for df, date, counted, sums in sources
    ]
    # Stacked and summed rather than joined, so that missing dates and codes meet as well.
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), daily)
    return stacked.groupBy("activity_date", "Factory_ID", "Line_ID").agg(*[
        F.coalesce(F.sum(name), F.lit(0)).alias(name) if name.endswith("_count") else F.sum(name).alias(name)
        for name in stacked.columns[3:]
    ])


def _upto(pieces: DataFrame, day: str) -> DataFrame:
    """How many pieces of each order (``upto``) were there by the end of each date with pieces."""
    days = pieces.where("pieces > 0").groupBy("Order_ID", F.col(day).alias("day")).agg(F.sum("pieces").alias("pieces"))
    return days.select("Order_ID", "day", F.sum("pieces").over(Window.partitionBy("Order_ID").orderBy("day")).alias("upto"))


def cut_to_sew_time(cutting: DataFrame, production: DataFrame) -> DataFrame:
    """Days that the pieces of each order wait between cutting and sewing, first cut being first sewn.

    An order's pieces are numbered in the order in which they were cut, and in that in which they were
    sewn. The last numbers of all dates divide them into runs of pieces that share both dates. So an
    order has at most two rows per date here, however many pieces it has.
    """
    good = F.col("Cut_Qty") - F.coalesce("Reject_Qty", F.lit(0))
    cut = _upto(counted_lays(cutting, ["Order_ID", "Cutting_Date", "Cut_Qty", "Reject_Qty"]).withColumn("pieces", good), "Cutting_Date")
    sewn = _upto(counted_runs(production, ["Order_ID", "Production_Date", "Actual_Qty"]).withColumn("pieces", F.col("Actual_Qty")), "Production_Date")
    none = F.lit(None).cast("date")
    ends = cut.select("Order_ID", "upto", F.col("day").alias("cut"), none.alias("sewn")).union(sewn.select("Order_ID", "upto", none, "day")) \
        .groupBy("Order_ID", "upto").agg(F.min("cut").alias("cut"), F.min("sewn").alias("sewn"))
    order = Window.partitionBy("Order_ID").orderBy("upto")
    later = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    wait = F.datediff(F.first("sewn", True).over(later), F.first("cut", True).over(later))
    # Beyond the smaller total one of the dates is missing.
    runs = ends.select("Order_ID", (F.col("upto") - F.lag("upto", 1, 0).over(order)).alias("pieces"), wait.alias("wait")).where("wait is not null")
    return runs.groupBy("Order_ID").agg(
        F.sum("pieces").alias("matched_qty"), (F.sum(F.col("pieces") * F.col("wait")) / F.sum("pieces")).alias("avg_wait_days"),
        F.max("wait").alias("max_wait_days"), F.sum(F.when(F.col("wait") < 0, F.col("pieces")).otherwise(0)).alias("early_qty"))
