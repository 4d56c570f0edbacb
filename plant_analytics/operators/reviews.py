"""The monthly management review: each factory's key figures beside earlier months."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plant_analytics.functions import clean_label, pct
from plant_analytics.functions.sql import pct_sql
from plant_analytics.operators.current import latest_rows

_LATEST = "(SELECT * FROM {0} QUALIFY row_number() OVER (PARTITION BY {1} ORDER BY Entry_Time DESC) = 1)"
MONTHLY_FACTORY_REVIEW_SQL = f"""
WITH made AS (
    SELECT date_trunc('month', Production_Date) AS m, Factory_ID, sum(Actual_Qty) AS a, sum(Target_Qty) AS t, sum(Reject_Qty) AS r
    FROM {_LATEST.format("production_data", "Run_ID")} GROUP BY ALL
), seen AS (
    SELECT date_trunc('month', Inspection_Date) AS m, Factory_ID, sum(Defect_Qty) AS d, sum(Inspection_Qty) AS i
    FROM {_LATEST.format("quality_data", "Inspection_ID")} GROUP BY ALL
), staffed AS (
    SELECT date_trunc('month', Attendance_Date) AS m, Factory_ID, count(*) FILTER (lower(trim(Attendance_Status)) = 'absent') AS absent, count(*) AS n
    FROM {_LATEST.format("attendance_data", "Attendance_ID")} GROUP BY ALL
), figures AS (
    SELECT m, Factory_ID, 'output_qty' AS figure, CAST(a AS DECIMAL(38,2)) AS value FROM made
    UNION ALL SELECT m, Factory_ID, 'achievement_pct', {pct_sql("a", "t")} FROM made
    UNION ALL SELECT m, Factory_ID, 'reject_rate_pct', {pct_sql("r", "a")} FROM made
    UNION ALL SELECT m, Factory_ID, 'defect_rate_pct', {pct_sql("d", "i")} FROM seen
    UNION ALL SELECT m, Factory_ID, 'absence_pct', {pct_sql("absent", "n")} FROM staffed
)
SELECT CAST(f.m AS DATE) AS review_month, f.Factory_ID, f.figure, f.value, p.value AS previous_value, y.value AS year_ago_value
FROM figures f
LEFT JOIN figures p ON p.figure = f.figure AND p.Factory_ID IS NOT DISTINCT FROM f.Factory_ID AND p.m = f.m - INTERVAL 1 MONTH
LEFT JOIN figures y ON y.figure = f.figure AND y.Factory_ID IS NOT DISTINCT FROM f.Factory_ID AND y.m = f.m - INTERVAL 12 MONTH
WHERE f.value IS NOT NULL
"""


def _monthly(rows: DataFrame, day: str, figures: dict[str, Column]) -> DataFrame:
    """One row per month, factory and figure."""
    wide = rows.groupBy(F.trunc(day, "month").alias("month"), "Factory_ID").agg(*[f.cast("decimal(38,2)").alias(n) for n, f in figures.items()])
    return wide.unpivot(["month", "Factory_ID"], list(figures), "figure", "value")


def monthly_factory_review(production: DataFrame, quality: DataFrame, attendance: DataFrame) -> DataFrame:
    """Output, achievement, reject, defect and absence figures of each factory and month, with those of the month
    before and of the same month a year ago.

    Each figure also counts towards the two later months that it is compared with, so one grouping of a small table
    brings them together, and a factory without a code finds its own earlier months too.
    """
    runs = latest_rows(production, "Run_ID", "Entry_Time", ["Factory_ID", "Production_Date", "Actual_Qty", "Target_Qty", "Reject_Qty"])
    seen = latest_rows(quality, "Inspection_ID", "Entry_Time", ["Factory_ID", "Inspection_Date", "Defect_Qty", "Inspection_Qty"])
    days = latest_rows(attendance, "Attendance_ID", "Entry_Time", ["Factory_ID", "Attendance_Date", "Attendance_Status"])
    figures = reduce(DataFrame.union, [
        _monthly(runs, "Production_Date", {
            "output_qty": F.sum("Actual_Qty"), "achievement_pct": pct(F.sum("Actual_Qty"), F.sum("Target_Qty")),
            "reject_rate_pct": pct(F.sum("Reject_Qty"), F.sum("Actual_Qty"))}),
        _monthly(seen, "Inspection_Date", {"defect_rate_pct": pct(F.sum("Defect_Qty"), F.sum("Inspection_Qty"))}),
        _monthly(days, "Attendance_Date", {"absence_pct": pct(F.count_if(clean_label("Attendance_Status") == "absent"), F.count(F.lit(1)))}),
    ])
    compared = figures.withColumn("ago", F.explode(F.array(F.lit(0), F.lit(1), F.lit(12))))
    value = {ago: F.max(F.when(F.col("ago") == ago, F.col("value"))) for ago in (0, 1, 12)}
    return compared.groupBy(F.add_months("month", F.col("ago")).alias("review_month"), "Factory_ID", "figure") \
        .agg(value[0].alias("value"), value[1].alias("previous_value"), value[12].alias("year_ago_value")).where("value is not null")
