"""Curating the production and order sheets: incremental loads, current versions and validation.

* ``load_new_entries`` appends production entries newer than what the curated
  table holds, in ``Entry_Time`` order, skipping re-sent copies. Its progress
  is the commit log itself: a run that stops before committing leaves nothing
  behind that a reader sees, and the next run picks up from the last commit.
* ``merge_current`` upserts rows into a current table keyed by a business key,
  keeping the newest version stamp, whatever order the rows arrive in.
* ``quarantine_production`` validates production rows and splits them into a
  clean table and a quarantine with one reason per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plant_analytics.functions import once_per_key
from plant_analytics.operators.current import latest_rows, merge_latest
from plant_analytics.schemas import PRODUCTION_DATA
from plant_analytics.sources.store import (
    append_increment, commits, high_mark, publish, publish_parts, read_increments,
)

CURATED = "production_curated"


def curated_production(spark: SparkSession, root: str) -> DataFrame:
    """Every committed increment of the curated production table."""
    return read_increments(spark, root, CURATED, PRODUCTION_DATA)


def load_new_entries(raw: DataFrame, root: str) -> int:
    """Append to the curated table the raw rows not yet loaded; return the number of rows appended.

    New rows are those with ``Entry_Time`` at or after the newest loaded
    entry; among them, rows whose (``Run_ID``, ``Entry_Time``) is already
    loaded, or repeated in the batch, are copies and are skipped. Corrections
    (same run, later entry) are new rows and kept.
    """
    spark = raw.sparkSession
    # The high-water mark comes from the commit log, not from a scan of the curated table.
    mark = high_mark(spark, root, CURATED)
    fresh = raw.select(*PRODUCTION_DATA.fieldNames())
    if mark is not None:
        fresh = fresh.where(F.col("Entry_Time") >= F.lit(mark))
        at_mark = curated_production(spark, root).where(F.col("Entry_Time") >= F.lit(mark))
        fresh = fresh.join(at_mark.select("Run_ID", "Entry_Time"), ["Run_ID", "Entry_Time"], "left_anti")
    fresh = once_per_key(fresh, ["Run_ID", "Entry_Time"], fresh.columns)
    _, rows = append_increment(fresh.orderBy("Entry_Time", "Run_ID"), root, CURATED, mark_column="Entry_Time")
    return rows


def merge_current(incoming: DataFrame, root: str, name: str, key: str, stamp: str,
                  keys_per_part: int = 2_000_000) -> DataFrame:
    """Upsert ``incoming`` into the current table ``name`` under ``root`` and return the whole table.

    Per key the row with the newest ``stamp`` wins; an older row never
    replaces a newer one and merging the same rows again changes nothing.

    Keys are serial numbers. The table is stored in parts of ``keys_per_part``
    consecutive keys, and a merge reads and rewrites only the parts that
    ``incoming`` has keys of: new entries go to the last parts, and a
    correction touches its own. Another ``keys_per_part`` needs a new table.
    """
    spark, schema = incoming.sparkSession, incoming.schema
    part = F.coalesce(F.floor(F.col(key) / keys_per_part), F.lit(-1)).cast("long")
    merged = latest_rows(incoming, key, stamp).select(*incoming.columns)
    if not commits(spark, root, name).isEmpty():
        touched = [str(r[0]) for r in incoming.select(part).distinct().collect()]
        merged = merge_latest(read_increments(spark, root, name, schema, touched), incoming, key, stamp)
    publish_parts(merged.withColumn("key_part", part), root, name, "key_part")
    return read_increments(spark, root, name, schema)


# Validation rules in the order they are checked; the first failure is the reason.
QUARANTINE_RULES = ("missing_quantity", "negative_quantity", "unknown_line", "unknown_order")


def classify_production(production: DataFrame, lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Production rows (copies collapsed) with ``reason``: the first failed rule, or NULL when valid."""
    known_lines = lines.select("Factory_ID", "Line_ID").distinct().withColumn("_line_ok", F.lit(True))
    rows = once_per_key(production, ["Run_ID", "Entry_Time"], production.columns)
    checked = rows.join(known_lines, ["Factory_ID", "Line_ID"], "left")
    quantities = ["Target_Qty", "Plan_Qty", "Actual_Qty", "Reject_Qty", "Alter_Qty"]
    negative = F.lit(False)
    for q in quantities:
        negative = negative | F.coalesce(F.col(q) < 0, F.lit(False))
    reason = (
        F.when(F.col("Target_Qty").isNull() | F.col("Actual_Qty").isNull(), F.lit("missing_quantity"))
        .when(negative, F.lit("negative_quantity"))
        .when(F.col("_line_ok").isNull(), F.lit("unknown_line"))
    )
    judged = checked.withColumn("reason", reason).select(*production.columns, "reason")
    # Semi and anti joins against the plain order sheet let adaptive execution split the rows of a very large order.
    valid, known = judged.where(F.col("reason").isNull()), orders.select("Order_ID")
    return (
        judged.where(F.col("reason").isNotNull())
        .unionByName(valid.join(known, "Order_ID", "left_semi"))
        .unionByName(valid.join(known, "Order_ID", "left_anti").withColumn("reason", F.lit("unknown_order")))
    )


def quarantine_production(production: DataFrame, lines: DataFrame, orders: DataFrame, root: str) -> DataFrame:
    """Write valid rows to ``production_clean`` and failing rows to ``production_quarantine``.

    Returns the quarantine rows as written. The classified rows are written
    once and both tables are cut from that copy, so the joins run once.
    """
    spark = production.sparkSession
    path, _ = publish(classify_production(production, lines, orders), root, "production_classified")
    classified = spark.read.parquet(path)
    publish(classified.where(F.col("reason").isNull()).drop("reason"), root, "production_clean")
    bad = classified.where(F.col("reason").isNotNull()).select(
        "Run_ID", "Entry_Time", "Production_Date", "Factory_ID", "Line_ID", "Order_ID", "reason"
    )
    qpath, _ = publish(bad, root, "production_quarantine")
    return spark.read.parquet(qpath)
