"""Quality reports over inspections: defect rates, defect types and problem lines.

Here ``defect_rate_pct`` is defective over inspected pieces. The classic
reports group by the line code alone, so ``L01`` of every factory is one row;
``line_style_defect_breakdown`` keeps factories and styles apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plant_analytics.functions import asc, clean_label, desc, limit_value, once_per_key, pct, raw_pct
from plant_analytics.functions.measures import measure
from plant_analytics.functions.sql import pct_compare_sql, pct_sql
from plant_analytics.operators.current import latest_rows

LINE_DEFECT_CONTROL_CHART_SQL = """
WITH days AS (
    SELECT Inspection_Date, Factory_ID, Line_ID, CAST(sum(Inspection_Qty) AS BIGINT) AS inspection_qty,
           CAST(sum(Defect_Qty) AS BIGINT) AS defect_qty
    FROM (SELECT * FROM quality_data QUALIFY row_number() OVER (PARTITION BY Inspection_ID) = 1)
    WHERE Inspection_Qty IS NOT NULL AND Defect_Qty IS NOT NULL
    GROUP BY ALL HAVING sum(Inspection_Qty) > 0
), rates AS (
    SELECT *, defect_qty / inspection_qty AS defect_rate,
           sum(defect_qty) OVER line / sum(inspection_qty) OVER line AS center_rate
    FROM days WINDOW line AS (PARTITION BY Factory_ID, Line_ID)
), limits AS (
    SELECT *, CASE WHEN center_rate BETWEEN 0 AND 1
                   THEN center_rate + 3 * sqrt(center_rate * (1 - center_rate) / inspection_qty) END AS upper_limit
    FROM rates
)
SELECT *, defect_rate > upper_limit AS above_limit FROM limits
"""


def overall_defect_rate(quality: DataFrame) -> DataFrame:
    """One row: total defects, total inspected pieces and the defect rate."""
    return quality.agg(
        F.sum("Defect_Qty").alias("total_defect_qty"),
        F.sum("Inspection_Qty").alias("total_inspection_qty"),
    ).withColumn("overall_defect_rate_pct", pct("total_defect_qty", "total_inspection_qty"))


def _line_code_rates(quality: DataFrame) -> DataFrame:
    return quality.groupBy("Line_ID").agg(
        F.sum("Defect_Qty").alias("total_defect_qty"),
        F.sum("Inspection_Qty").alias("total_inspection_qty"),
    ).withColumn("defect_rate_pct", pct("total_defect_qty", "total_inspection_qty"))


def line_style_defect_rates(quality: DataFrame) -> DataFrame:
    """Defect rate per line code, merged across factories and styles."""
    return _line_code_rates(quality).orderBy(desc("defect_rate_pct"))


def common_defect_types(quality: DataFrame) -> DataFrame:
    """Defect type labels as stored, ranked by defective pieces, with how often each was recorded."""
    return (
        quality.groupBy("Defect_Type")
        .agg(F.sum("Defect_Qty").alias("total_defect_qty"), F.sum(measure(quality, "Inspections", F.lit(1))).alias("total_occurrences"))
        .orderBy(desc("total_defect_qty"))
    )


def repeated_quality_problems(quality: DataFrame, above_pct: float = 5) -> DataFrame:
    """Line codes whose unrounded defect rate exceeds ``above_pct``."""
    return (
        quality.groupBy("Line_ID")
        .agg(
            F.sum(measure(quality, "Inspections", F.lit(1))).alias("total_inspections"),
            F.sum("Defect_Qty").alias("total_defect_qty"),
            F.sum("Inspection_Qty").alias("total_inspection_qty"),
        )
        .where(raw_pct("total_defect_qty", "total_inspection_qty") > limit_value(above_pct))
        .withColumn("defect_rate_pct", pct("total_defect_qty", "total_inspection_qty"))
        .orderBy(desc("defect_rate_pct"))
    )


def rejected_share(quality: DataFrame) -> DataFrame:
    """One row: the share of inspected pieces recorded as defective, under rejection names."""
    return quality.agg(
        F.sum("Defect_Qty").alias("total_rejected_qty"),
        F.sum("Inspection_Qty").alias("total_inspection_qty"),
    ).withColumn("rejected_percentage", pct("total_rejected_qty", "total_inspection_qty"))


def volume_vs_quality(quality: DataFrame) -> DataFrame:
    """Inspected volume beside defects and rejects per line code, largest volume first."""
    return (
        quality.groupBy("Line_ID")
        .agg(
            F.sum("Inspection_Qty").alias("total_volume"),
            F.sum("Defect_Qty").alias("total_defects"),
            F.sum("Reject_Qty").alias("total_rejects"),
        )
        .withColumn("defect_rate_pct", pct("total_defects", "total_volume"))
        .orderBy(desc("total_volume"))
    )


def line_style_defect_breakdown(quality: DataFrame) -> DataFrame:
    """Defect and reject rates per factory, line and style."""
    return (
        quality.groupBy("Factory_ID", "Line_ID", "Style_ID")
        .agg(
            F.sum("Inspection_Qty").alias("total_inspection_qty"),
            F.sum("Defect_Qty").alias("total_defect_qty"),
            F.sum("Reject_Qty").alias("total_reject_qty"),
        )
        .withColumn("defect_rate_pct", pct("total_defect_qty", "total_inspection_qty"))
        .withColumn("reject_rate_pct", pct("total_reject_qty", "total_inspection_qty"))
        .orderBy(asc("Factory_ID"), asc("Line_ID"), asc("Style_ID"))
    )


def defect_pareto(quality: DataFrame, vital_share_pct: float = 80) -> DataFrame:
    """Defect types by share of defective pieces, with the cumulative share and the vital few.

    Labels are trimmed and case-folded first, so ``'Broken Stitch '`` and
    ``'broken stitch'`` are one type. The ranking window runs over one row
    per cleaned label, after the aggregation, so it stays small.
    """
    totals = (
        quality.where(F.col("Defect_Type").isNotNull())
        .groupBy(clean_label("Defect_Type").alias("defect_type"))
        .agg(F.sum(F.coalesce(F.col("Defect_Qty"), F.lit(0))).alias("total_defect_qty"))
    )
    order = Window.orderBy(F.col("total_defect_qty").desc(), F.col("defect_type").asc())
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    everything = Window.partitionBy()
    ranked = (
        totals.withColumn("pareto_rank", F.row_number().over(order))
        .withColumn("_cum", F.sum("total_defect_qty").over(running))
        .withColumn("_grand", F.sum("total_defect_qty").over(everything))
    )
    return (
        ranked.select(
            "defect_type", "total_defect_qty", "pareto_rank",
            pct("total_defect_qty", "_grand").alias("share_pct"),
            pct("_cum", "_grand").alias("cumulative_pct"),
            F.coalesce(
                raw_pct(F.col("_cum") - F.col("total_defect_qty"), F.col("_grand")) < limit_value(vital_share_pct),
                F.lit(False),
            ).alias("vital_few"),
        )
        .orderBy("pareto_rank")
    )


def inspection_stage_yield(quality: DataFrame) -> DataFrame:
    """Defect and reject rates per factory and inspection stage, each inspection once.

    Re-sent inspections (same ``Inspection_ID``) are identical copies and are
    counted once here, unlike the classic line reports.
    """
    once = once_per_key(
        quality, ["Inspection_ID"], ["Factory_ID", "Inspection_Stage", "Inspection_Qty", "Defect_Qty", "Reject_Qty"]
    )
    return (
        once.groupBy("Factory_ID", "Inspection_Stage")
        .agg(
            F.count(F.lit(1)).alias("inspections"),
            F.sum("Inspection_Qty").alias("inspected_qty"),
            F.sum("Defect_Qty").alias("defect_qty"),
            F.sum("Reject_Qty").alias("reject_qty"),
        )
        .withColumn("defect_rate_pct", pct("defect_qty", "inspected_qty"))
        .withColumn("reject_rate_pct", pct("reject_qty", "inspected_qty"))
        .orderBy(asc("Factory_ID"), asc("Inspection_Stage"))
    )


def line_defect_control_chart(quality: DataFrame) -> DataFrame:
    """Daily defect rate per factory and line against the line's own upper control limit.

    The limit lies three standard deviations of a share above the line's
    overall rate, so it is wider on days with few inspected pieces. Each
    inspection counts once, and only if it has both quantities.
    """
    once = once_per_key(quality, ["Inspection_ID"], ["Inspection_Date", "Factory_ID", "Line_ID", "Inspection_Qty", "Defect_Qty"])
    days = (
        once.where(F.col("Inspection_Qty").isNotNull() & F.col("Defect_Qty").isNotNull())
        .groupBy("Inspection_Date", "Factory_ID", "Line_ID")
        .agg(F.sum("Inspection_Qty").alias("inspection_qty"), F.sum("Defect_Qty").alias("defect_qty"))
        .where("inspection_qty > 0")
    )
    line = Window.partitionBy("Factory_ID", "Line_ID")  # one row per day
    n, p = F.col("inspection_qty"), F.col("center_rate")
    return (
        days.withColumn("defect_rate", F.col("defect_qty") / n)
        .withColumn("center_rate", F.sum("defect_qty").over(line) / F.sum("inspection_qty").over(line))
        .withColumn("upper_limit", F.when(p.between(0, 1), p + 3 * F.sqrt(p * (1 - p) / n)))
        .withColumn("above_limit", F.col("defect_rate") > F.col("upper_limit"))
    )


def volume_quality_correlation(production: DataFrame, quality: DataFrame) -> DataFrame:
    """Whether busy days bring more defects: per line the correlation of daily output and defect rate.

    Runs count once at their latest entry and inspections once; rows without
    quantities are left out. NULL where a line has one day only or no variation.
    """
    line = ["Factory_ID", "Line_ID"]
    made = latest_rows(production, "Run_ID", "Entry_Time", ["Run_ID", "Entry_Time", *line, "Production_Date", "Actual_Qty"]) \
        .where(F.col("Actual_Qty").isNotNull()).groupBy(*line, F.col("Production_Date").alias("day")).agg(F.sum("Actual_Qty").cast("double").alias("output"))
    seen = once_per_key(quality, ["Inspection_ID"], ["Inspection_ID", *line, "Inspection_Date", "Inspection_Qty", "Defect_Qty"]) \
        .where(F.col("Inspection_Qty").isNotNull() & F.col("Defect_Qty").isNotNull()) \
        .groupBy(*line, F.col("Inspection_Date").alias("day")).agg(F.sum("Inspection_Qty").alias("_seen"), F.sum("Defect_Qty").alias("_bad")) \
        .where("_seen > 0").select(*[F.col(c).alias(f"_{c}") for c in (*line, "day")], (F.col("_bad") / F.col("_seen")).alias("rate"))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in (*line, "day")]
    varied = (F.min("output") < F.max("output")) & (F.min("rate") < F.max("rate"))
    return made.join(seen, same).groupBy(*line).agg(
        F.count(F.lit(1)).alias("compared_days"), F.when(varied, F.corr("output", "rate")).alias("correlation"))



# DuckDB SQL over the raw tables stating what each report returns; the tests compare against it.

OVERALL_DEFECT_RATE_SQL = f"""
SELECT CAST(SUM(Defect_Qty) AS BIGINT) AS total_defect_qty, CAST(SUM(Inspection_Qty) AS BIGINT) AS total_inspection_qty,
       {pct_sql("SUM(Defect_Qty)", "SUM(Inspection_Qty)")} AS overall_defect_rate_pct
FROM quality_data
"""

LINE_STYLE_DEFECT_RATES_SQL = f"""
SELECT Line_ID, CAST(SUM(Defect_Qty) AS BIGINT) AS total_defect_qty,
       CAST(SUM(Inspection_Qty) AS BIGINT) AS total_inspection_qty,
       {pct_sql("SUM(Defect_Qty)", "SUM(Inspection_Qty)")} AS defect_rate_pct
FROM quality_data GROUP BY Line_ID ORDER BY defect_rate_pct DESC NULLS FIRST
"""

COMMON_DEFECT_TYPES_SQL = """
SELECT Defect_Type, CAST(SUM(Defect_Qty) AS BIGINT) AS total_defect_qty, COUNT(*) AS total_occurrences
FROM quality_data GROUP BY Defect_Type ORDER BY total_defect_qty DESC NULLS FIRST
"""

REPEATED_QUALITY_PROBLEMS_SQL = f"""
SELECT Line_ID, COUNT(*) AS total_inspections, CAST(SUM(Defect_Qty) AS BIGINT) AS total_defect_qty,
       CAST(SUM(Inspection_Qty) AS BIGINT) AS total_inspection_qty,
       {pct_sql("SUM(Defect_Qty)", "SUM(Inspection_Qty)")} AS defect_rate_pct
FROM quality_data GROUP BY Line_ID
HAVING {pct_compare_sql("SUM(Defect_Qty)", "SUM(Inspection_Qty)", ">", 5)}
ORDER BY defect_rate_pct DESC NULLS FIRST
"""

REJECTED_SHARE_SQL = f"""
SELECT CAST(SUM(Defect_Qty) AS BIGINT) AS total_rejected_qty, CAST(SUM(Inspection_Qty) AS BIGINT) AS total_inspection_qty,
       {pct_sql("SUM(Defect_Qty)", "SUM(Inspection_Qty)")} AS rejected_percentage
FROM quality_data
"""

VOLUME_VS_QUALITY_SQL = f"""
SELECT Line_ID, CAST(SUM(Inspection_Qty) AS BIGINT) AS total_volume, CAST(SUM(Defect_Qty) AS BIGINT) AS total_defects,
       CAST(SUM(Reject_Qty) AS BIGINT) AS total_rejects,
       {pct_sql("SUM(Defect_Qty)", "SUM(Inspection_Qty)")} AS defect_rate_pct
FROM quality_data GROUP BY Line_ID ORDER BY total_volume DESC NULLS FIRST
"""

LINE_STYLE_DEFECT_BREAKDOWN_SQL = f"""
SELECT Factory_ID, Line_ID, Style_ID, CAST(SUM(Inspection_Qty) AS BIGINT) AS total_inspection_qty,
       CAST(SUM(Defect_Qty) AS BIGINT) AS total_defect_qty, CAST(SUM(Reject_Qty) AS BIGINT) AS total_reject_qty,
       {pct_sql("SUM(Defect_Qty)", "SUM(Inspection_Qty)")} AS defect_rate_pct,
       {pct_sql("SUM(Reject_Qty)", "SUM(Inspection_Qty)")} AS reject_rate_pct
FROM quality_data GROUP BY Factory_ID, Line_ID, Style_ID
"""

DEFECT_PARETO_SQL = f"""
WITH t AS (
  SELECT lower(trim(Defect_Type, ' ')) AS defect_type, CAST(SUM(coalesce(Defect_Qty, 0)) AS BIGINT) AS total_defect_qty
  FROM quality_data WHERE Defect_Type IS NOT NULL GROUP BY 1
), r AS (
  SELECT *, CAST(row_number() OVER (ORDER BY total_defect_qty DESC, defect_type ASC) AS INTEGER) AS pareto_rank,
         SUM(total_defect_qty) OVER (ORDER BY total_defect_qty DESC, defect_type ASC
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
         SUM(total_defect_qty) OVER () AS grand
  FROM t
)
SELECT defect_type, total_defect_qty, pareto_rank, {pct_sql("total_defect_qty", "grand")} AS share_pct,
       {pct_sql("cum", "grand")} AS cumulative_pct,
       coalesce({pct_compare_sql("cum - total_defect_qty", "grand", "<", 80)}, false) AS vital_few
FROM r
"""

INSPECTION_STAGE_YIELD_SQL = f"""
WITH q AS (SELECT * FROM quality_data QUALIFY row_number() OVER (PARTITION BY Inspection_ID ORDER BY Entry_Time) = 1)
SELECT Factory_ID, Inspection_Stage, COUNT(*) AS inspections, CAST(SUM(Inspection_Qty) AS BIGINT) AS inspected_qty,
       CAST(SUM(Defect_Qty) AS BIGINT) AS defect_qty, CAST(SUM(Reject_Qty) AS BIGINT) AS reject_qty,
       {pct_sql("SUM(Defect_Qty)", "SUM(Inspection_Qty)")} AS defect_rate_pct,
       {pct_sql("SUM(Reject_Qty)", "SUM(Inspection_Qty)")} AS reject_rate_pct
FROM q GROUP BY Factory_ID, Inspection_Stage
"""
