"""Order reports: status counts, ordered against produced quantity, orders at risk.

The classic reports join every order row (versions and copies included) to the
production of its ``Order_ID``. Production is first reduced to one row per
order and only then joined, so the blanket order, which holds a large share of
all production rows, reaches the join as a single row and no task receives
its raw rows. A second aggregation over the joined rows keeps the classic
reports' rule that k identical order rows count the production k times.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plant_analytics.functions import asc, clean_label, desc, once_per_key, pct
from plant_analytics.functions.sql import pct_sql
from plant_analytics.operators.current import current_orders, latest_rows

ORDER_KEYS = ["Order_ID", "Style_ID", "Order_Qty"]


def orders_by_status(orders: DataFrame) -> DataFrame:
    """Number of order rows for every status label as stored."""
    return orders.groupBy("Order_Status").agg(F.count(F.lit(1)).alias("total_orders"))


def produced_by_order(production: DataFrame) -> DataFrame:
    """Sum of ``Actual_Qty`` per ``Order_ID`` (NULL when every value is NULL)."""
    return production.groupBy("Order_ID").agg(F.sum("Actual_Qty").alias("_made"))


def _orders_with_made(orders: DataFrame, production: DataFrame, keys: list[str]) -> DataFrame:
    joined = orders.select(*keys).join(produced_by_order(production), "Order_ID", "left")
    return joined.groupBy(*keys).agg(F.coalesce(F.sum("_made"), F.lit(0)).alias("total_produced_qty"))


def order_vs_produced(orders: DataFrame, production: DataFrame) -> DataFrame:
    """Ordered against produced quantity for every order row group."""
    return (
        _orders_with_made(orders, production, ORDER_KEYS)
        .withColumn("variance_qty", F.col("total_produced_qty") - F.col("Order_Qty"))
        .orderBy(asc("Order_ID"))
    )


def orders_at_risk_of_delay(orders: DataFrame, production: DataFrame) -> DataFrame:
    """Delayed orders, and orders in production or partly shipped that are not fully produced."""
    keys = [*ORDER_KEYS, "Shipment_Date", "Order_Status"]
    made = _orders_with_made(orders, production, keys)
    status = F.col("Order_Status")
    at_risk = (status == "Delayed") | (
        status.isin("In Production", "Partially Shipped") & (F.col("total_produced_qty") < F.col("Order_Qty"))
    )
    return made.where(at_risk).select(
        *ORDER_KEYS, "total_produced_qty",
        (F.col("Order_Qty") - F.col("total_produced_qty")).alias("remaining_qty"),
        "Shipment_Date", "Order_Status",
    )


def order_completion(orders: DataFrame, production: DataFrame) -> DataFrame:
    """Completion percentage of each order row group, not capped at 100."""
    return (
        _orders_with_made(orders, production, ORDER_KEYS)
        .withColumn("completion_percentage", pct("total_produced_qty", "Order_Qty"))
        .orderBy(desc("completion_percentage"))
    )


def counted_runs(production: DataFrame, columns: list[str]) -> DataFrame:
    """Production with each ``Run_ID`` once, at its latest entry (copies collapse, corrections replace)."""
    return latest_rows(production, "Run_ID", "Entry_Time", columns)


def orders_due_not_produced(orders: DataFrame, production: DataFrame, as_of: dt.date | str = "2025-12-01",
                            horizon_days: int = 30) -> DataFrame:
    """Open current orders shipping within ``horizon_days`` of ``as_of`` whose production is short."""
    start = F.to_date(F.lit(str(as_of)))
    current = current_orders(
        orders, ["Order_ID", "Style_ID", "Order_Qty", "Shipment_Date", "Order_Status"]
    ).where(
        (F.col("Shipment_Date") >= start)
        & (F.col("Shipment_Date") <= F.date_add(start, horizon_days))
        & ~clean_label("Order_Status").isin("shipped", "cancelled")
    )
    made = (
        counted_runs(production, ["Run_ID", "Entry_Time", "Order_ID", "Actual_Qty"])
        .groupBy("Order_ID")
        .agg(F.sum("Actual_Qty").alias("_made"))
    )
    return (
        current.join(made, "Order_ID", "left")
        .withColumn("made_qty", F.coalesce(F.col("_made"), F.lit(0)))
        .where(F.col("made_qty") < F.col("Order_Qty"))
        .select(
            "Order_ID", "Style_ID", "Order_Qty", "Shipment_Date", "Order_Status", "made_qty",
            (F.col("Order_Qty") - F.col("made_qty")).alias("remaining_qty"),
            F.datediff("Shipment_Date", start).alias("days_to_shipment"),
        )
        .orderBy(asc("Shipment_Date"), asc("Order_ID"))
    )


def order_production_timeline(orders: DataFrame, production: DataFrame) -> DataFrame:
    """First and last production date of each current order against its ex-factory date."""
    runs = (
        counted_runs(production, ["Run_ID", "Entry_Time", "Order_ID", "Production_Date", "Actual_Qty"])
        .groupBy("Order_ID")
        .agg(
            F.min("Production_Date").alias("first_production_date"),
            F.max("Production_Date").alias("last_production_date"),
            F.count_distinct("Production_Date").alias("production_days"),
            F.count(F.lit(1)).alias("run_count"),
            F.sum("Actual_Qty").alias("made_qty"),
        )
    )
    current = current_orders(orders, ["Order_ID", "Ex_Factory_Date"])
    return (
        current.join(runs, "Order_ID", "inner")
        .select(
            "Order_ID", "first_production_date", "last_production_date", "production_days", "run_count",
            "made_qty", "Ex_Factory_Date",
            F.datediff("last_production_date", "Ex_Factory_Date").alias("days_past_ex_factory"),
        )
        .orderBy(asc("Order_ID"))
    )


def order_status_history(orders: DataFrame) -> DataFrame:
    """Per order: versions, first and current status, and whether the status changed."""
    # Rows sharing (Order_ID, Last_Updated) are copies, so after dropping them each row is one version.
    versions = once_per_key(orders, ["Order_ID", "Last_Updated"], ["Order_Status"])
    history = versions.groupBy("Order_ID").agg(
        F.count(F.lit(1)).alias("version_count"),
        F.min("Last_Updated").alias("first_updated"),
        F.max("Last_Updated").alias("last_updated"),
        F.min_by("Order_Status", "Last_Updated").alias("first_status"),
        F.max_by("Order_Status", "Last_Updated").alias("current_status"),
    )
    return history.withColumn(
        "status_changed", ~clean_label("first_status").eqNullSafe(clean_label("current_status"))
    ).orderBy(asc("Order_ID"))


def buyer_order_book(orders: DataFrame) -> DataFrame:
    """Open order book per buyer and shipment month over current order versions.

    Open means not shipped and not cancelled after trimming and case-folding
    the status. ``open_value_usd`` is quantity times unit price, rounded to
    cents halves away from zero.
    """
    current = current_orders(
        orders, ["Order_ID", "Buyer_ID", "Shipment_Date", "Order_Status", "Order_Qty", "Unit_Price_USD"]
    ).where(~clean_label("Order_Status").isin("shipped", "cancelled"))
    return (
        current.groupBy("Buyer_ID", F.trunc("Shipment_Date", "month").alias("shipment_month"))
        .agg(
            F.count(F.lit(1)).alias("open_orders"),
            F.sum("Order_Qty").alias("open_qty"),
            F.round(F.sum(F.col("Order_Qty") * F.col("Unit_Price_USD")), 2).cast("decimal(38,2)")
            .alias("open_value_usd"),
        )
        .orderBy(asc("Buyer_ID"), asc("shipment_month"))
    )


# DuckDB SQL over the raw tables stating what each report returns; the tests compare against it.

def buyer_on_time_rate(orders: DataFrame, production: DataFrame, as_of: dt.date | str = "2026-01-01") -> DataFrame:
    """Share of each buyer's orders that were fully sewn by their shipment date, per month in which they were due."""
    end = F.to_date(F.lit(str(as_of)))
    due = current_orders(orders, ["Order_ID", "Buyer_ID", "Order_Qty", "Shipment_Date", "Order_Status"]) \
        .where((clean_label("Order_Status") != "cancelled") & (F.col("Order_Qty") > 0) & (F.col("Shipment_Date") < end))
    daily = counted_runs(production, ["Order_ID", "Production_Date", "Actual_Qty"]).where(F.col("Production_Date") < end) \
        .groupBy("Order_ID", "Production_Date").agg(F.coalesce(F.sum("Actual_Qty"), F.lit(0)).alias("made"))
    so_far = daily.select("Order_ID", "Production_Date", F.sum("made").over(Window.partitionBy("Order_ID").orderBy("Production_Date")).alias("so_far"))
    finished = so_far.join(due.select("Order_ID", "Order_Qty"), "Order_ID").where("so_far >= Order_Qty") \
        .groupBy("Order_ID").agg(F.min("Production_Date").alias("finished"))
    late = F.datediff("finished", "Shipment_Date")
    return due.join(finished, "Order_ID", "left").groupBy("Buyer_ID", F.trunc("Shipment_Date", "month").alias("due_month")).agg(
        F.count(F.lit(1)).alias("due_orders"), F.count_if(late <= 0).alias("on_time_orders"), F.count_if(late > 0).alias("late_orders"),
        F.count_if(F.col("finished").isNull()).alias("unfinished_orders"), pct(F.count_if(late <= 0), F.count(F.lit(1))).alias("on_time_pct"),
        F.avg(F.when(late > 0, late)).alias("avg_days_late"))


BUYER_ON_TIME_RATE_SQL = """
WITH due AS (
    SELECT * FROM (SELECT * FROM order_master QUALIFY row_number() OVER (PARTITION BY Order_ID ORDER BY Last_Updated DESC) = 1)
    WHERE lower(trim(Order_Status)) <> 'cancelled' AND Order_Qty > 0 AND Shipment_Date < DATE '2026-01-01'
), run AS (
    SELECT * FROM production_data QUALIFY row_number() OVER (PARTITION BY Run_ID ORDER BY Entry_Time DESC) = 1
), progress AS (
    SELECT Order_ID, Production_Date, sum(Actual_Qty) OVER (PARTITION BY Order_ID ORDER BY Production_Date) AS so_far
    FROM run WHERE Production_Date < DATE '2026-01-01'
), outcome AS (
    SELECT Order_ID, Buyer_ID, Shipment_Date, min(Production_Date) - Shipment_Date AS late
    FROM due JOIN progress USING (Order_ID) WHERE so_far >= Order_Qty GROUP BY Order_ID, Buyer_ID, Shipment_Date
)
SELECT Buyer_ID, CAST(date_trunc('month', Shipment_Date) AS DATE) AS due_month, count(*) AS due_orders, count(*) FILTER (late <= 0) AS on_time_orders,
       count(*) FILTER (late > 0) AS late_orders, count(*) FILTER (late IS NULL) AS unfinished_orders,
       CAST((count(*) FILTER (late <= 0) * 20000 + count(*)) // (2 * count(*)) AS DECIMAL(38,0)) * 0.01 AS on_time_pct,
       avg(late) FILTER (late > 0) AS avg_days_late
FROM due LEFT JOIN outcome USING (Order_ID, Buyer_ID, Shipment_Date) GROUP BY 1, 2
"""

_MADE_SQL = """
  SELECT o.{keys}, COALESCE(SUM(p.made), 0) AS total_produced_qty
  FROM order_master o LEFT JOIN (
    SELECT Order_ID, SUM(Actual_Qty) AS made FROM production_data GROUP BY Order_ID
  ) p ON o.Order_ID = p.Order_ID
  GROUP BY o.{keys}
"""

ORDERS_BY_STATUS_SQL = """
SELECT Order_Status, COUNT(*) AS total_orders FROM order_master GROUP BY Order_Status
"""

ORDER_VS_PRODUCED_SQL = f"""
WITH m AS ({_MADE_SQL.format(keys="Order_ID, o.Style_ID, o.Order_Qty")})
SELECT Order_ID, Style_ID, Order_Qty, CAST(total_produced_qty AS BIGINT) AS total_produced_qty,
       CAST(total_produced_qty - Order_Qty AS BIGINT) AS variance_qty
FROM m ORDER BY Order_ID
"""

ORDERS_AT_RISK_OF_DELAY_SQL = f"""
WITH m AS ({_MADE_SQL.format(keys="Order_ID, o.Style_ID, o.Order_Qty, o.Shipment_Date, o.Order_Status")})
SELECT Order_ID, Style_ID, Order_Qty, CAST(total_produced_qty AS BIGINT) AS total_produced_qty,
       CAST(Order_Qty - total_produced_qty AS BIGINT) AS remaining_qty, Shipment_Date, Order_Status
FROM m
WHERE Order_Status = 'Delayed'
   OR (Order_Status IN ('In Production', 'Partially Shipped') AND total_produced_qty < Order_Qty)
"""

ORDER_COMPLETION_SQL = f"""
WITH m AS ({_MADE_SQL.format(keys="Order_ID, o.Style_ID, o.Order_Qty")})
SELECT Order_ID, Style_ID, Order_Qty, CAST(total_produced_qty AS BIGINT) AS total_produced_qty,
       {pct_sql("total_produced_qty", "Order_Qty")} AS completion_percentage
FROM m ORDER BY completion_percentage DESC NULLS FIRST
"""

_CURRENT_ORDERS_SQL = """
  SELECT * FROM order_master
  QUALIFY row_number() OVER (PARTITION BY Order_ID ORDER BY Last_Updated DESC) = 1
"""

_COUNTED_RUNS_SQL = """
  SELECT * FROM production_data
  QUALIFY row_number() OVER (PARTITION BY Run_ID ORDER BY Entry_Time DESC) = 1
"""

ORDERS_DUE_NOT_PRODUCED_SQL = f"""
WITH o AS ({_CURRENT_ORDERS_SQL}), r AS ({_COUNTED_RUNS_SQL}),
m AS (SELECT Order_ID, SUM(Actual_Qty) AS made FROM r GROUP BY Order_ID)
SELECT o.Order_ID, o.Style_ID, o.Order_Qty, o.Shipment_Date, o.Order_Status,
       CAST(COALESCE(m.made, 0) AS BIGINT) AS made_qty,
       CAST(o.Order_Qty - COALESCE(m.made, 0) AS BIGINT) AS remaining_qty,
       CAST(o.Shipment_Date - DATE '2025-12-01' AS INTEGER) AS days_to_shipment
FROM o LEFT JOIN m ON o.Order_ID = m.Order_ID
WHERE o.Shipment_Date BETWEEN DATE '2025-12-01' AND DATE '2025-12-01' + 30
  AND lower(trim(o.Order_Status, ' ')) NOT IN ('shipped', 'cancelled')
  AND COALESCE(m.made, 0) < o.Order_Qty
"""

ORDER_PRODUCTION_TIMELINE_SQL = f"""
WITH o AS ({_CURRENT_ORDERS_SQL}), r AS ({_COUNTED_RUNS_SQL}),
m AS (
  SELECT Order_ID, MIN(Production_Date) AS first_production_date, MAX(Production_Date) AS last_production_date,
         COUNT(DISTINCT Production_Date) AS production_days, COUNT(DISTINCT Run_ID) AS run_count,
         CAST(SUM(Actual_Qty) AS BIGINT) AS made_qty
  FROM r GROUP BY Order_ID
)
SELECT o.Order_ID, first_production_date, last_production_date, production_days, run_count, made_qty,
       o.Ex_Factory_Date, CAST(last_production_date - o.Ex_Factory_Date AS INTEGER) AS days_past_ex_factory
FROM o JOIN m ON o.Order_ID = m.Order_ID
"""

ORDER_STATUS_HISTORY_SQL = """
SELECT Order_ID, COUNT(DISTINCT Last_Updated) AS version_count, MIN(Last_Updated) AS first_updated,
       MAX(Last_Updated) AS last_updated, arg_min(Order_Status, Last_Updated) AS first_status,
       arg_max(Order_Status, Last_Updated) AS current_status,
       lower(trim(arg_min(Order_Status, Last_Updated), ' ')) IS DISTINCT FROM
       lower(trim(arg_max(Order_Status, Last_Updated), ' ')) AS status_changed
FROM order_master GROUP BY Order_ID
"""

BUYER_ORDER_BOOK_SQL = f"""
WITH o AS ({_CURRENT_ORDERS_SQL})
SELECT Buyer_ID, CAST(date_trunc('month', Shipment_Date) AS DATE) AS shipment_month, COUNT(*) AS open_orders,
       CAST(SUM(Order_Qty) AS BIGINT) AS open_qty,
       CAST(round(SUM(Order_Qty * Unit_Price_USD), 2) AS DECIMAL(38,2)) AS open_value_usd
FROM o WHERE lower(trim(Order_Status, ' ')) NOT IN ('shipped', 'cancelled')
GROUP BY 1, 2
"""
