"""Factory comparison: attainment, reject and alteration rates and the leading factories.

Here ``defect_rate_pct`` means rejects over output, not the inspection defect
rate of the quality reports. Top-k picks rank a NULL ratio first, as a SQL
database's descending sort does, and break ties by ``Factory_ID``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plant_analytics.functions import asc, desc, exact_quotient, pct, round_money
from plant_analytics.functions.measures import flag, measure
from plant_analytics.functions.sql import pct_sql, quotient_sql


def factory_scorecard(production: DataFrame) -> DataFrame:
    """Target attainment, reject rate and alteration rate per factory."""
    return (
        production.groupBy("Factory_ID")
        .agg(
            pct(F.sum("Actual_Qty"), F.sum("Target_Qty")).alias("target_achievement_pct"),
            pct(F.sum("Reject_Qty"), F.sum("Actual_Qty")).alias("defect_rate_pct"),
            pct(F.sum("Alter_Qty"), F.sum("Actual_Qty")).alias("alter_rate_pct"),
        )
        .orderBy(desc("target_achievement_pct"), asc("defect_rate_pct"))
    )


def _top(df: DataFrame, ratio: str, k: int) -> DataFrame:
    # orderBy + limit plans as TakeOrderedAndProject: each task keeps its own
    # k best rows and only those reach the final merge.
    return df.orderBy(desc(ratio), asc("Factory_ID")).limit(k)


def most_efficient_factory(production: DataFrame, k: int = 1) -> DataFrame:
    """The ``k`` factories with the best total target attainment."""
    ranked = production.groupBy("Factory_ID").agg(
        pct(F.sum("Actual_Qty"), F.sum("Target_Qty")).alias("efficiency_pct")
    )
    return _top(ranked, "efficiency_pct", k)


def highest_defect_factory(production: DataFrame, k: int = 1) -> DataFrame:
    """The ``k`` factories with the highest reject rate over their output."""
    ranked = (
        production.groupBy("Factory_ID")
        .agg(F.sum("Actual_Qty").alias("total_produced"), F.sum("Reject_Qty").alias("total_rejected"))
        .withColumn("defect_rate_pct", pct("total_rejected", "total_produced"))
    )
    return _top(ranked, "defect_rate_pct", k)


def best_target_factory(production: DataFrame, k: int = 1) -> DataFrame:
    """The ``k`` factories with the best target attainment, with their totals."""
    ranked = (
        production.groupBy("Factory_ID")
        .agg(F.sum("Target_Qty").alias("total_target"), F.sum("Actual_Qty").alias("total_actual"))
        .withColumn("target_achievement_pct", pct("total_actual", "total_target"))
    )
    return _top(ranked, "target_achievement_pct", k)


def factory_operations(production: DataFrame) -> DataFrame:
    """Operating profile per factory: output, mean manpower and hours, overtime, reject and alteration rates."""
    manned = measure(production, "Manned_Runs", flag(F.col("Manpower").isNotNull()))
    timed = measure(production, "Timed_Runs", flag(F.col("Working_Hours").isNotNull()))
    return (
        production.groupBy("Factory_ID")
        .agg(
            F.sum("Actual_Qty").alias("total_produced_qty"),
            exact_quotient(F.sum("Manpower"), F.sum(manned), 0).alias("avg_manpower_per_run"),
            exact_quotient(F.sum("Working_Hours"), F.sum(timed), 1).alias("avg_working_hours"),
            round_money(F.sum("Overtime_Hours"), 1).alias("total_overtime_hours"),
            pct(F.sum("Reject_Qty"), F.sum("Actual_Qty")).alias("defect_rate_pct"),
            pct(F.sum("Alter_Qty"), F.sum("Actual_Qty")).alias("alter_rate_pct"),
        )
        .orderBy(asc("Factory_ID"))
    )


# DuckDB SQL over the raw tables stating what each report returns; the tests compare against it.

FACTORY_SCORECARD_SQL = f"""
SELECT Factory_ID,
       {pct_sql("SUM(Actual_Qty)", "SUM(Target_Qty)")} AS target_achievement_pct,
       {pct_sql("SUM(Reject_Qty)", "SUM(Actual_Qty)")} AS defect_rate_pct,
       {pct_sql("SUM(Alter_Qty)", "SUM(Actual_Qty)")} AS alter_rate_pct
FROM production_data GROUP BY Factory_ID
ORDER BY target_achievement_pct DESC NULLS FIRST, defect_rate_pct ASC NULLS LAST
"""

MOST_EFFICIENT_FACTORY_SQL = f"""
SELECT Factory_ID, {pct_sql("SUM(Actual_Qty)", "SUM(Target_Qty)")} AS efficiency_pct
FROM production_data GROUP BY Factory_ID
ORDER BY efficiency_pct DESC NULLS FIRST, Factory_ID ASC NULLS LAST LIMIT 1
"""

HIGHEST_DEFECT_FACTORY_SQL = f"""
SELECT Factory_ID, CAST(SUM(Actual_Qty) AS BIGINT) AS total_produced, CAST(SUM(Reject_Qty) AS BIGINT) AS total_rejected,
       {pct_sql("SUM(Reject_Qty)", "SUM(Actual_Qty)")} AS defect_rate_pct
FROM production_data GROUP BY Factory_ID
ORDER BY defect_rate_pct DESC NULLS FIRST, Factory_ID ASC NULLS LAST LIMIT 1
"""

BEST_TARGET_FACTORY_SQL = f"""
SELECT Factory_ID, CAST(SUM(Target_Qty) AS BIGINT) AS total_target, CAST(SUM(Actual_Qty) AS BIGINT) AS total_actual,
       {pct_sql("SUM(Actual_Qty)", "SUM(Target_Qty)")} AS target_achievement_pct
FROM production_data GROUP BY Factory_ID
ORDER BY target_achievement_pct DESC NULLS FIRST, Factory_ID ASC NULLS LAST LIMIT 1
"""

FACTORY_OPERATIONS_SQL = f"""
SELECT Factory_ID, CAST(SUM(Actual_Qty) AS BIGINT) AS total_produced_qty,
       {quotient_sql("SUM(Manpower)", "COUNT(Manpower)", 0)} AS avg_manpower_per_run,
       {quotient_sql("SUM(Working_Hours * 100)", "COUNT(Working_Hours) * 100", 1)} AS avg_working_hours,
       CAST(round(SUM(Overtime_Hours), 1) AS DECIMAL(38,1)) AS total_overtime_hours,
       {pct_sql("SUM(Reject_Qty)", "SUM(Actual_Qty)")} AS defect_rate_pct,
       {pct_sql("SUM(Alter_Qty)", "SUM(Actual_Qty)")} AS alter_rate_pct
FROM production_data GROUP BY Factory_ID ORDER BY Factory_ID
"""
