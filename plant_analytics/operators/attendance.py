"""Attendance reports: absence per department and month, and people absent several days running.

A correction repeats an ``Attendance_ID`` with a later ``Entry_Time`` and
replaces the earlier entry, so each rostered day of a person counts once, as
last keyed. Status labels are compared trimmed and without regard to case.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plant_analytics.functions import asc, clean_label, pct
from plant_analytics.functions.sql import pct_sql
from plant_analytics.operators.current import latest_rows

ABSENTEEISM_BY_DEPARTMENT_SQL = f"""
WITH counted AS (
    SELECT Factory_ID, Department, lower(trim(Attendance_Status)) AS status,
           CAST(date_trunc('month', Attendance_Date) AS DATE) AS attendance_month
    FROM attendance_data
    QUALIFY row_number() OVER (PARTITION BY Attendance_ID ORDER BY Entry_Time DESC) = 1
), days AS (
    SELECT attendance_month, Factory_ID, Department, count(*) AS rostered_days,
           count(*) FILTER (status = 'absent') AS absent_days,
           count(*) FILTER (status = 'on leave') AS leave_days,
           count(*) FILTER (status = 'late') AS late_days
    FROM counted GROUP BY ALL
)
SELECT *, {pct_sql("absent_days", "rostered_days")} AS absence_pct FROM days
"""

LONG_ABSENCES_SQL = """
WITH counted AS (
    SELECT Employee_ID, Attendance_Date AS day, lower(trim(Attendance_Status)) = 'absent' AS absent
    FROM attendance_data
    QUALIFY row_number() OVER (PARTITION BY Attendance_ID ORDER BY Entry_Time DESC) = 1
), days AS (
    SELECT Employee_ID, day, bool_and(absent) AS absent FROM counted GROUP BY ALL
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY Employee_ID ORDER BY day)
              - row_number() OVER (PARTITION BY Employee_ID, absent ORDER BY day) AS series,
           max(day) OVER (PARTITION BY Employee_ID) AS last_day
    FROM days
)
SELECT Employee_ID, min(day) AS first_absent_date, max(day) AS last_absent_date, count(*) AS absent_days,
       max(day) = max(last_day) AS still_absent
FROM numbered WHERE absent GROUP BY Employee_ID, series HAVING count(*) >= 3
"""


def absenteeism_by_department(attendance: DataFrame) -> DataFrame:
    """Rostered, absent, leave and late days per month, factory and department."""
    columns = ["Attendance_ID", "Entry_Time", "Attendance_Date", "Factory_ID", "Department", "Attendance_Status"]
    status = clean_label("Attendance_Status")
    return (
        latest_rows(attendance, "Attendance_ID", "Entry_Time", columns)
        .groupBy(F.trunc("Attendance_Date", "month").alias("attendance_month"), "Factory_ID", "Department")
        .agg(
            F.count(F.lit(1)).alias("rostered_days"),
            F.count_if(status == "absent").alias("absent_days"),
            F.count_if(status == "on leave").alias("leave_days"),
            F.count_if(status == "late").alias("late_days"),
        )
        .withColumn("absence_pct", pct("absent_days", "rostered_days"))
        .orderBy(asc("attendance_month"), asc("Factory_ID"), asc("Department"))
    )


def long_absences(attendance: DataFrame, min_days: int = 3) -> DataFrame:
    """Absences of at least ``min_days`` rostered days in a row, and whether they still last.

    Free days have no row and neither end nor lengthen an absence. Someone
    with several entries on a day was absent only if all of them say so.
    """
    absent = F.coalesce(clean_label("Attendance_Status") == "absent", F.lit(False))
    # Reduced to a flag first, so that the latest entries are found by a hash aggregation.
    flagged = attendance.select("Attendance_ID", "Entry_Time", "Employee_ID", "Attendance_Date", absent.alias("_absent"))
    days = latest_rows(flagged, "Attendance_ID", "Entry_Time").groupBy("Employee_ID", "Attendance_Date") \
        .agg(F.every("_absent").alias("_absent"))
    # The windows hold one row per day of one person.
    person = Window.partitionBy("Employee_ID")
    present_before = F.count_if(~F.col("_absent")).over(person.orderBy("Attendance_Date"))
    return (
        days.select("*", present_before.alias("_series"), F.max("Attendance_Date").over(person).alias("_last_day"))
        .where("_absent")
        .groupBy("Employee_ID", "_series")
        .agg(
            F.min("Attendance_Date").alias("first_absent_date"), F.max("Attendance_Date").alias("last_absent_date"),
            F.count(F.lit(1)).alias("absent_days"),
            (F.max("Attendance_Date") == F.max("_last_day")).alias("still_absent"),
        )
        .where(F.col("absent_days") >= min_days)
        .drop("_series")
        .orderBy(asc("Employee_ID"), asc("first_absent_date"))
    )
