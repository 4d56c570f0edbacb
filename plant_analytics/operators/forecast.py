"""Forecast of each line's daily output for the coming weeks.

A line's level is its mean output per calendar day over the whole history,
where a day counts half as much as one ``half_life_days`` later; days without
production count as zero. The level is multiplied by the weekday pattern of all
lines together, since single lines run too seldom to show one of their own.
Every line with any history gets a forecast. The steps are grouped aggregations
over daily totals per line, a table bounded by lines times calendar days.

Production is counted once per run at its latest entry, so re-sent copies and
corrections do not inflate the history. Entries keyed after the forecast date
are left out, as a forecast made on that date could not know them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plant_analytics.functions import asc
from plant_analytics.operators.orders import counted_runs

LINE = ["Factory_ID", "Line_ID"]


def daily_line_output(production: DataFrame) -> DataFrame:
    """Total output per line and production date, each run once at its latest entry."""
    runs = counted_runs(production, ["Run_ID", "Entry_Time", *LINE, "Production_Date", "Actual_Qty"])
    return runs.groupBy(*LINE, "Production_Date").agg(F.sum("Actual_Qty").alias("day_qty"))


def _first_unseen_day(production: DataFrame) -> dt.date:
    last = production.agg(F.max("Production_Date")).first()[0]
    return last + dt.timedelta(days=1) if last else dt.date(1970, 1, 1)


def _known_at(start: Column) -> Column:
    """Whether a production row was keyed before 00:00 UTC of ``start``."""
    return F.unix_micros("Entry_Time") < F.unix_date(start).cast("bigint") * F.lit(86_400_000_000)


def daily_output_forecast(production: DataFrame, as_of: dt.date | str | None = None, horizon_days: int = 28,
                          half_life_days: int = 20) -> DataFrame:
    """Forecast output per line for each of the ``horizon_days`` days from ``as_of``.

    ``as_of`` defaults to the day after the last production date, and all
    entries then count. Columns: ``Factory_ID, Line_ID, forecast_date,
    forecast_qty`` and the ``level_qty`` and ``weekday_factor`` it is made of.
    An empty sheet gives no rows.
    """
    start = F.to_date(F.lit(str(as_of or _first_unseen_day(production))))
    known = production if as_of is None else production.where(_known_at(start))
    daily = daily_line_output(known).where(F.col("Production_Date") < start)
    weight = F.pow(F.lit(0.5), F.datediff(start, "Production_Date") / half_life_days)
    days = daily.agg(F.min("Production_Date").alias("first")).where("first is not null").select(
        F.explode(F.sequence(F.col("first"), F.date_sub(start, 1))).alias("Production_Date"))
    whole = days.join(daily.groupBy("Production_Date").agg(F.sum("day_qty").alias("qty")), "Production_Date", "left")
    pattern = whole.groupBy(F.dayofweek("Production_Date").alias("_dow")).agg(
        F.avg(F.coalesce("qty", F.lit(0))).alias("_dow_mean"),
        (F.var_samp(F.coalesce("qty", F.lit(0))) / F.count(F.lit(1))).alias("_noise"))
    weights, mean = whole.agg(F.sum(weight), F.avg(F.coalesce("qty", F.lit(0)).cast("double"))).first()
    levels = daily.groupBy(*LINE).agg(F.coalesce(F.sum(F.col("day_qty") * weight) / F.lit(weights or 1.0), F.lit(0.0)).alias("level_qty"))
    horizon = levels.withColumn("forecast_date", F.explode(F.sequence(start, F.date_add(start, horizon_days - 1)))) \
        .withColumn("_dow", F.dayofweek("forecast_date"))
    # A weekday's departure from the mean counts only as far as it exceeds what chance would bring.
    apart = F.col("_dow_mean") - F.lit(mean)
    sure = F.greatest(F.lit(0.0), 1 - F.coalesce("_noise", F.lit(0.0)) / F.nullif(apart * apart, F.lit(0.0)))
    factor = F.coalesce(1 + sure * apart / F.lit(mean), F.lit(1.0)) if mean else F.lit(1.0)
    return (
        horizon.join(F.broadcast(pattern), "_dow", "left")
        .withColumn("weekday_factor", factor)
        .select(*LINE, "forecast_date", (F.col("level_qty") * F.col("weekday_factor")).alias("forecast_qty"),
                "level_qty", "weekday_factor")
        .orderBy(asc("Factory_ID"), asc("Line_ID"), asc("forecast_date"))
    )


def forecast_accuracy(production: DataFrame, as_of: dt.date | str | None = None, horizon_days: int = 28,
                      half_life_days: int = 20) -> DataFrame:
    """Held-out check: forecast from what was known before ``as_of`` against all that was then produced.

    ``as_of`` defaults to ``horizon_days`` before the day after the last
    production date, so the held-out span is the latest stretch of history.

    One row: ``actual_qty``, ``forecast_qty`` and ``wape`` (sum of absolute
    errors over total actual output) over every line and day, and the same
    error for each line's level alone (``flat_wape``). Output of a line
    without a forecast counts as missed.
    """
    if as_of is None:
        as_of = _first_unseen_day(production) - dt.timedelta(days=horizon_days)
    start = F.to_date(F.lit(str(as_of)))
    forecast = daily_output_forecast(production, as_of, horizon_days, half_life_days)
    made = daily_line_output(production).where(
        (F.col("Production_Date") >= start) & (F.col("Production_Date") < F.date_add(start, horizon_days))
    ).withColumnRenamed("Production_Date", "forecast_date")
    # Stacked rather than joined, so that lines with a NULL code meet as well.
    both = forecast.select(*LINE, "forecast_date", "forecast_qty", "level_qty", F.lit(0).cast("double").alias("_actual")).union(
        made.select(*LINE, "forecast_date", F.lit(0.0), F.lit(0.0), F.coalesce("day_qty", F.lit(0)).cast("double"))
    ).groupBy(*LINE, "forecast_date").agg(*[F.sum(c).alias(c) for c in ("forecast_qty", "level_qty", "_actual")])
    total = F.sum("_actual")

    def error(of: str) -> Column:
        return F.when(total > 0, F.sum(F.abs(F.col("_actual") - F.col(of))) / total)

    return both.agg(total.alias("actual_qty"), F.sum("forecast_qty").alias("forecast_qty"),
                    error("forecast_qty").alias("wape"), error("level_qty").alias("flat_wape"))
