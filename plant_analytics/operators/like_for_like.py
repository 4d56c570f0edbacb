"""Defect rates of lines as if all made the same styles, inspected at the same stages.

A line that sews difficult styles has more defects without being worse. So the chance
of a defect is modelled by line, style and stage together (a logistic regression), and
a line is judged by its own effect. A penalty on the effects keeps lines with few
inspections near the average.

The inspections are first added up per line, style and stage. Lines and stages are as
few as the plant has, styles are many, so the two are fitted differently: given the
effects of lines and stages, the effect of each style follows from its own counts
alone, inside the task that holds them. Each round Spark adds up what all styles say
about the few other effects, and the driver takes one Newton step in those.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plant_analytics.functions import once_per_key


def _chance(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def style_effects(known: np.ndarray, pieces: np.ndarray, defects: np.ndarray, owner: np.ndarray, free: np.ndarray) -> np.ndarray:
    """The best effect of each style, given the log odds ``known`` without it. Styles that are not ``free`` have the effect 0.

    The slope in an effect only rises, so halving an interval finds its zero; Newton steps within the interval are faster.
    """
    bound = np.bincount(owner, pieces, len(free)) + 1
    low, high, effect = -bound, bound.copy(), np.zeros(len(free))
    for _ in range(200):
        p = _chance(known + effect[owner])
        slope = np.bincount(owner, pieces * p - defects, len(free)) + effect
        bend = np.bincount(owner, pieces * p * (1 - p), len(free)) + 1
        low, high = np.where(slope < 0, effect, low), np.where(slope > 0, effect, high)
        step = effect - slope / bend
        step = np.where(free, np.where((step > low) & (step < high), step, np.where(slope == 0, effect, (low + high) / 2)), 0.0)
        moved = np.abs(step - effect).max(initial=0)
        effect = step
        if moved < 1e-13:
            break
    return effect


def _terms(batches: Iterator[pd.DataFrame], theta: np.ndarray, lines: int) -> Iterator[pd.DataFrame]:
    """Slope and curvature of the misfit in the common effects, with every style's own effect at its best, added up over the task."""
    size = len(theta)
    slope, bend = np.zeros(size), np.zeros((size, size))
    for batch in batches:
        owner = np.repeat(np.arange(len(batch)), batch["line"].map(len))
        line, stage, pieces, defects = (np.concatenate(batch[c].to_list()) for c in ("line", "stage", "pieces", "defects"))
        line, stage, every = line + 1, stage + 1 + lines, np.zeros(len(owner), int)
        known, free = theta[0] + theta[line] + theta[stage], batch["named"].to_numpy(bool)
        p = _chance(known + style_effects(known, pieces, defects, owner, free)[owner])
        weight = pieces * p * (1 - p)
        shared = np.zeros((len(batch), size))
        for a in (every, line, stage):
            np.add.at(slope, a, pieces * p - defects)
            np.add.at(shared, (owner, a), weight)
            for b in (every, line, stage):
                np.add.at(bend, (a, b), weight)
        # A style's effect gives way when the common ones move, which flattens the misfit.
        bend -= (shared * (free / (np.bincount(owner, weight, len(batch)) + 1))[:, None]).T @ shared
    values = np.concatenate([slope, bend.ravel()])
    yield pd.DataFrame({"place": np.arange(len(values)), "value": values})


def like_for_like_defect_rates(quality: DataFrame) -> DataFrame:
    """Each line's inspected pieces, defect rate, and odds of a defect against those of an average line at the same work."""
    seen = once_per_key(quality, ["Inspection_ID"], ["Factory_ID", "Line_ID", "Style_ID", "Inspection_Stage", "Inspection_Qty", "Defect_Qty"]) \
        .where("Inspection_Qty > 0 and Defect_Qty between 0 and Inspection_Qty")
    counts = seen.groupBy("Factory_ID", "Line_ID", "Style_ID", "Inspection_Stage") \
        .agg(F.sum("Inspection_Qty").alias("pieces"), F.sum("Defect_Qty").alias("defects")).checkpoint()
    # The lines and stages of the plant.
    by_line = counts.groupBy("Factory_ID", "Line_ID").agg(F.sum("pieces").alias("pieces"), F.sum("defects").alias("defects")) \
        .orderBy("Factory_ID", "Line_ID").collect()
    stages = [r[0] for r in counts.select("Inspection_Stage").distinct().orderBy("Inspection_Stage").collect()]
    pieces, defects = (sum(r[c] for r in by_line) for c in ("pieces", "defects"))
    theta = np.zeros(1 + len(by_line) + len(stages))
    if 0 < defects < pieces:
        spark = quality.sparkSession
        line = spark.createDataFrame([(r["Factory_ID"], r["Line_ID"], k) for k, r in enumerate(by_line)], "f string, l string, line int")
        stage = spark.createDataFrame(list(zip(stages, range(len(stages)))), "s string, stage int")
        styles = counts.join(F.broadcast(line), F.col("Factory_ID").eqNullSafe(F.col("f")) & F.col("Line_ID").eqNullSafe(F.col("l"))) \
            .join(F.broadcast(stage), F.col("Inspection_Stage").eqNullSafe(F.col("s"))) \
            .groupBy("Style_ID").agg(F.collect_list(F.struct("line", "stage", "pieces", "defects")).alias("cells")) \
            .select(F.col("Style_ID").isNotNull().alias("named"), "cells.line", "cells.stage", "cells.pieces", "cells.defects").checkpoint()
        theta[0] = np.log(defects / (pieces - defects))
        ridge = np.ones(len(theta))
        ridge[0] = 0
        for _ in range(100):
            sums = np.zeros(len(theta) * (len(theta) + 1))
            terms = styles.mapInPandas(lambda batches, t=theta: _terms(batches, t, len(by_line)), "place int, value double")
            for row in terms.groupBy("place").agg(F.sum("value").alias("value")).collect():
                sums[row["place"]] = row["value"]
            step = np.linalg.solve(sums[len(theta):].reshape(len(theta), -1) + np.diag(ridge), sums[:len(theta)] + ridge * theta)
            # Long steps are shortened, as the misfit is not quadratic far from its least value.
            theta = theta - step * min(1.0, 2 / max(np.abs(step).max(), 1e-300))
            if np.abs(step).max() < 1e-10:
                break
    rows = [(r["Factory_ID"], r["Line_ID"], r["pieces"], r["defects"] / r["pieces"], float(np.exp(theta[k + 1]))) for k, r in enumerate(by_line)]
    return quality.sparkSession.createDataFrame(rows, "Factory_ID string, Line_ID string, inspection_qty long, defect_rate double, odds_ratio double")
