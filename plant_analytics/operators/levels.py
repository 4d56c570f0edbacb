"""Lasting shifts in a line's daily output.

Each line's days are cut into periods of steady output so that the squared
deviations within periods, plus a price for every further period, are least. The
price follows from how much output varies from one day to the next, so a noisy line
needs a clearer shift. The search is exact (dynamic programming over cut points). It
runs per line over daily totals, of which a line has one per date at most.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plant_analytics.operators.orders import counted_runs


def steady_periods(output: np.ndarray, min_days: int, strictness: float) -> list[int]:
    """Where the periods of the series start, with the series' length at the end."""
    n = len(output)
    if n < 2 * min_days:
        return [0, n]
    x = output - output.mean()
    sums, squares = (np.concatenate([[0.0], np.cumsum(v)]) for v in (x, x * x))
    price = strictness * np.mean(np.diff(x) ** 2) / 2 * np.log(n)
    least, periods, begin = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.zeros(n + 1, int)
    least[0] = -price
    for end in range(min_days, n + 1):
        start = np.arange(end - min_days + 1)
        total = least[start] + price + squares[end] - squares[start] - (sums[end] - sums[start]) ** 2 / (end - start)
        # Totals that differ only by rounding are equal; then the fewest periods hold.
        equal = np.flatnonzero(total <= total.min() + 1e-11 * squares[n])
        begin[end] = equal[periods[equal].argmin()]
        least[end], periods[end] = total[begin[end]], periods[begin[end]] + 1
    cuts = [n]
    while cuts[-1]:
        cuts.append(int(begin[cuts[-1]]))
    return cuts[::-1]


def line_output_shifts(production: DataFrame, min_days: int = 7, strictness: float = 3) -> DataFrame:
    """The periods of steady daily output of each line, with the change from one to the next."""
    runs = counted_runs(production, ["Factory_ID", "Line_ID", "Production_Date", "Actual_Qty"]).where("Actual_Qty is not null")
    daily = runs.groupBy("Factory_ID", "Line_ID", "Production_Date").agg(F.sum("Actual_Qty").alias("output"))

    def split(line: pd.DataFrame) -> pd.DataFrame:
        line = line.sort_values("Production_Date", ignore_index=True)
        cuts = steady_periods(line["output"].to_numpy(float), min_days, strictness)
        dates, means = line["Production_Date"], [int(line["output"][a:b].sum()) / (b - a) for a, b in zip(cuts, cuts[1:])]
        return pd.DataFrame({
            "Factory_ID": line["Factory_ID"][0], "Line_ID": line["Line_ID"][0],
            "period_start": [dates[a] for a in cuts[:-1]], "period_end": [dates[b - 1] for b in cuts[1:]],
            "day_count": np.diff(cuts), "mean_output": means, "change": [None, *np.diff(means)]})

    # Few rows but much work per row: a fixed number of partitions keeps Spark from merging all lines into one task.
    spread = daily.repartition(int(production.sparkSession.conf.get("spark.sql.shuffle.partitions")), "Factory_ID", "Line_ID")
    return spread.groupBy("Factory_ID", "Line_ID").applyInPandas(
        split, "Factory_ID string, Line_ID string, period_start date, period_end date, day_count long, mean_output double, change double")
