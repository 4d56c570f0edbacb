"""Sewing efficiency and capacity use per line: earned minutes and rated capacity against hours worked.

* ``style_smv_efficiency``: earned minutes (pieces times the style's standard
  minute value) over the labour minutes worked, per line and month, the usual
  efficiency figure of a sewing floor.
* ``line_capacity_utilisation``: output against the line's rated capacity per
  hour times the hours the line ran.

Each run counts once at its latest entry. A style's SMV, or a line's rated
capacity, is used only when the master holds exactly one distinct value for it;
runs without a usable value drop out of the ratio rather than skewing it.
Production is reduced per (line, month, style) before it meets the style
master, so the join never sees raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plant_analytics.functions import asc, pct
from plant_analytics.functions.sql import pct_sql
from plant_analytics.operators.orders import counted_runs

LINE = ["Factory_ID", "Line_ID"]


def _single_value(df: DataFrame, keys: list[str], column: str, alias: str) -> DataFrame:
    # One known value exactly when the smallest and largest non-NULL values agree.
    return df.groupBy(*keys).agg(
        F.when(F.min(column) == F.max(column), F.max(column)).alias(alias)
    ).where(F.col(alias).isNotNull())


def _narrow(name: str) -> F.Column:
    """A minutes or pieces total as decimal(20,2): wide decimals would leave the division only six
    places before the final rounding, narrow ones keep fourteen."""
    return F.col(name).cast(T.DecimalType(20, 2))


def _run_hours() -> F.Column:
    return F.col("Working_Hours") + F.coalesce(F.col("Overtime_Hours"), F.lit(0))


def style_smv_efficiency(production: DataFrame, styles: DataFrame) -> DataFrame:
    """Earned over worked minutes per factory, line and month, for runs with a known style SMV."""
    runs = counted_runs(production, [
        "Run_ID", "Entry_Time", *LINE, "Production_Date", "Style_ID", "Actual_Qty", "Manpower",
        "Working_Hours", "Overtime_Hours",
    ]).where(F.col("Actual_Qty").isNotNull() & F.col("Manpower").isNotNull() & F.col("Working_Hours").isNotNull())
    per_style = runs.groupBy(
        *LINE, F.trunc("Production_Date", "month").alias("production_month"), "Style_ID"
    ).agg(
        F.sum("Actual_Qty").alias("_pieces"),
        F.sum(F.col("Manpower") * _run_hours() * F.lit(60)).alias("_minutes"),
    )
    smv = _single_value(styles, ["Style_ID"], "SMV", "_smv")
    return (
        per_style.join(smv, "Style_ID", "inner")
        .groupBy("production_month", *LINE)
        .agg(
            F.sum("_pieces").alias("pieces"),
            F.sum(F.col("_pieces") * F.col("_smv")).cast(T.DecimalType(38, 2)).alias("earned_minutes"),
            F.sum("_minutes").cast(T.DecimalType(38, 2)).alias("worked_minutes"),
        )
        .withColumn("efficiency_pct", pct(_narrow("earned_minutes"), _narrow("worked_minutes")))
        .orderBy(asc("production_month"), asc("Factory_ID"), asc("Line_ID"))
    )


def line_capacity_utilisation(production: DataFrame, lines: DataFrame) -> DataFrame:
    """Output against rated capacity (capacity per hour times run hours) per factory and line."""
    runs = counted_runs(production, [
        "Run_ID", "Entry_Time", *LINE, "Actual_Qty", "Working_Hours", "Overtime_Hours",
    ]).where(F.col("Actual_Qty").isNotNull() & F.col("Working_Hours").isNotNull())
    per_line = runs.groupBy(*LINE).agg(
        F.count(F.lit(1)).alias("runs"),
        F.sum("Actual_Qty").alias("total_actual_qty"),
        F.sum(_run_hours()).alias("_hours"),
    )
    capacity = _single_value(lines, LINE, "Capacity_Per_Hour", "capacity_per_hour")
    return (
        per_line.join(capacity, LINE, "inner")
        .select(
            *LINE, "runs", "total_actual_qty", "capacity_per_hour",
            F.col("_hours").cast(T.DecimalType(38, 2)).alias("run_hours"),
            (F.col("_hours") * F.col("capacity_per_hour")).cast(T.DecimalType(38, 2)).alias("capacity_qty"),
        )
        .withColumn("utilisation_pct", pct("total_actual_qty", _narrow("capacity_qty")))
        .orderBy(asc("Factory_ID"), asc("Line_ID"))
    )


# DuckDB SQL over the raw tables stating what each report returns; the tests compare against it.

_RUNS_SQL = """
  SELECT * FROM production_data
  QUALIFY row_number() OVER (PARTITION BY Run_ID ORDER BY Entry_Time DESC) = 1
"""

STYLE_SMV_EFFICIENCY_SQL = f"""
WITH r AS ({_RUNS_SQL}),
s AS (SELECT Style_ID, MAX(SMV) AS smv FROM style_master GROUP BY Style_ID HAVING COUNT(DISTINCT SMV) = 1),
t AS (
  SELECT CAST(date_trunc('month', r.Production_Date) AS DATE) AS production_month, r.Factory_ID, r.Line_ID,
         CAST(SUM(r.Actual_Qty) AS BIGINT) AS pieces,
         CAST(SUM(r.Actual_Qty * s.smv) AS DECIMAL(38,2)) AS earned_minutes,
         CAST(SUM(r.Manpower * (r.Working_Hours + coalesce(r.Overtime_Hours, 0)) * 60) AS DECIMAL(38,2))
           AS worked_minutes
  FROM r JOIN s ON r.Style_ID = s.Style_ID
  WHERE r.Actual_Qty IS NOT NULL AND r.Manpower IS NOT NULL AND r.Working_Hours IS NOT NULL
  GROUP BY 1, 2, 3
)
SELECT *, {pct_sql("earned_minutes", "worked_minutes", scale=2)} AS efficiency_pct FROM t
"""

LINE_CAPACITY_UTILISATION_SQL = f"""
WITH r AS ({_RUNS_SQL}),
c AS (SELECT Factory_ID, Line_ID, MAX(Capacity_Per_Hour) AS capacity_per_hour FROM line_master
      GROUP BY Factory_ID, Line_ID HAVING COUNT(DISTINCT Capacity_Per_Hour) = 1),
t AS (
  SELECT r.Factory_ID, r.Line_ID, COUNT(*) AS runs, CAST(SUM(r.Actual_Qty) AS BIGINT) AS total_actual_qty,
         c.capacity_per_hour,
         CAST(SUM(r.Working_Hours + coalesce(r.Overtime_Hours, 0)) AS DECIMAL(38,2)) AS run_hours,
         CAST(SUM(r.Working_Hours + coalesce(r.Overtime_Hours, 0)) * c.capacity_per_hour AS DECIMAL(38,2))
           AS capacity_qty
  FROM r JOIN c ON r.Factory_ID = c.Factory_ID AND r.Line_ID = c.Line_ID
  WHERE r.Actual_Qty IS NOT NULL AND r.Working_Hours IS NOT NULL
  GROUP BY r.Factory_ID, r.Line_ID, c.capacity_per_hour
)
SELECT *, {pct_sql("total_actual_qty", "capacity_qty", scale=2)} AS utilisation_pct FROM t
"""
