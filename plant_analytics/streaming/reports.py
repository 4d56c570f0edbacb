"""Streaming versions of the running reports: line totals, daily line output, defect rates, stock.

Sheets are read as a stream of Parquet files landing in a folder. Each job is
a Structured Streaming aggregation whose state lives in its checkpoint, so a
stopped job resumes from the last committed micro-batch: no input file is
counted twice or skipped. After every micro-batch the complete result (one
row per group, a table bounded by the number of lines, days or items, not by
the number of rows) is published as a new version of the output table; a
micro-batch replayed after a failure publishes the same rows again under the
same batch id, so readers never see a double count.

The jobs return the started ``StreamingQuery``. With ``available_now`` the
query processes everything that has landed and stops, which is how a
scheduled catch-up run works; without it the query keeps running.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from plant_analytics.functions import pct, round_money
from plant_analytics.schemas import schema_of
from plant_analytics.sources.store import publish
from plant_analytics.sources.tables import scan_table


def sheet_stream(spark: SparkSession, folder: str, name: str, pattern: str | None = None,
                 files_per_batch: int | None = None) -> DataFrame:
    """Files of sheet ``name`` landing in ``folder`` as a stream.

    ``pattern`` (``<name>*.parquet`` by default) names files, or folders of part files, as larger sheets are stored.
    """
    reader = spark.readStream.schema(schema_of(name))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{folder.rstrip('/')}/{pattern or f'{name}*.parquet'}")


def _publish_each_batch(out_root: str, name: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        publish(batch, out_root, name, tag=str(batch_id))
    return write


def _start(result: DataFrame, checkpoint: str, out_root: str, name: str, available_now: bool) -> StreamingQuery:
    writer = (
        result.writeStream.outputMode("complete")
        .option("checkpointLocation", f"{checkpoint.rstrip('/')}/{name}")
        .foreachBatch(_publish_each_batch(out_root, name))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stream_production_line_totals(spark: SparkSession, landing: str, checkpoint: str, out_root: str,
                                  available_now: bool = True, pattern: str | None = None,
                                  files_per_batch: int | None = None) -> StreamingQuery:
    """Running output per factory and line over every production entry, copies and corrections included."""
    rows = sheet_stream(spark, landing, "production_data", pattern, files_per_batch)
    totals = rows.groupBy("Factory_ID", "Line_ID").agg(F.sum("Actual_Qty").alias("total_production_qty"))
    return _start(totals, checkpoint, out_root, "line_totals", available_now)


def is_late_entry(allowed_days: int = 2) -> Column:
    """An entry keyed at or after 00:00 UTC of ``Production_Date + allowed_days + 1``.

    Computed from the row itself (epoch days and microseconds, free of the
    session time zone), so whether a row is late never depends on which
    micro-batch carried it or on what else arrived before it.
    """
    cutoff_micros = (F.unix_date("Production_Date").cast("bigint") + allowed_days + 1) * F.lit(86_400_000_000)
    return F.unix_micros("Entry_Time") >= cutoff_micros


def stream_daily_line_output(spark: SparkSession, landing: str, checkpoint: str, out_root: str,
                             allowed_days: int = 2, available_now: bool = True, pattern: str | None = None,
                             files_per_batch: int | None = None) -> tuple[StreamingQuery, StreamingQuery]:
    """Daily on-time output per line by production date, with entries keyed too late reported apart.

    Two queries share the landing folder: the daily aggregation, and the late
    rows, appended to ``<out_root>/late_entries`` through Spark's file sink,
    whose own commit log makes the side table exactly-once.

    The engine's watermark would drop rows against the largest event time
    seen so far, which depends on how the rows were batched; the lateness
    rule here is a per-row test instead, so results do not.
    """
    rows = sheet_stream(spark, landing, "production_data", pattern, files_per_batch)
    late = is_late_entry(allowed_days)
    daily = rows.groupBy("Production_Date", "Factory_ID", "Line_ID").agg(
        F.sum(F.when(~late, F.col("Actual_Qty"))).alias("on_time_qty"),
        F.count_if(~late).alias("on_time_rows"),
        F.count_if(late).alias("late_rows"),
    )
    agg_query = _start(daily, checkpoint, out_root, "daily_line_output", available_now)
    side = (
        rows.where(late).writeStream.format("parquet").outputMode("append")
        .option("path", f"{out_root.rstrip('/')}/late_entries")
        .option("checkpointLocation", f"{checkpoint.rstrip('/')}/late_entries")
    )
    side = side.trigger(availableNow=True) if available_now else side.trigger(processingTime="1 minute")
    return agg_query, side.start()


def stream_line_defect_rates(spark: SparkSession, landing: str, checkpoint: str, out_root: str,
                             available_now: bool = True, pattern: str | None = None,
                             files_per_batch: int | None = None) -> StreamingQuery:
    """Defect rate per line code, kept current while inspections arrive."""
    rows = sheet_stream(spark, landing, "quality_data", pattern, files_per_batch)
    rates = rows.groupBy("Line_ID").agg(
        F.sum("Defect_Qty").alias("total_defect_qty"), F.sum("Inspection_Qty").alias("total_inspection_qty")
    ).withColumn("defect_rate_pct", pct("total_defect_qty", "total_inspection_qty"))
    return _start(rates, checkpoint, out_root, "line_defect_rates", available_now)


def stream_stock_on_hand(spark: SparkSession, landing: str, items_root: str, checkpoint: str, out_root: str,
                         available_now: bool = True, pattern: str | None = None,
                         files_per_batch: int | None = None) -> StreamingQuery:
    """Posted stock and its value per item while ledger movements arrive.

    The streaming state holds one row per ``Item_ID`` (net quantity and value,
    partially aggregated before each shuffle), so the main thread item's many
    movements never meet the item master row by row. After each micro-batch
    that per-item table is joined to the item master and published; an item
    entered twice in the master counts its movements twice, as the batch
    report does.
    """
    items = scan_table(spark, items_root, "inventory_item_master").select("Item_ID", "Item_Name")
    moves = sheet_stream(spark, landing, "inventory_transaction", pattern, files_per_batch)
    per_item = (
        moves.where(F.col("Transaction_Status") == "Posted")
        .groupBy("Item_ID")
        .agg(F.sum("Quantity").alias("_qty"), F.sum(F.col("Quantity") * F.col("Unit_Cost_USD")).alias("_value"))
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        stock = (
            batch.join(items, "Item_ID", "inner")
            .groupBy("Item_ID", "Item_Name")
            .agg(
                F.sum("_qty").cast("decimal(38,4)").alias("current_stock_qty"),
                round_money(F.sum("_value"), 2).alias("total_stock_value"),
            )
        )
        publish(stock, out_root, "stock_on_hand", tag=str(batch_id))

    writer = (
        per_item.writeStream.outputMode("complete")
        .option("checkpointLocation", f"{checkpoint.rstrip('/')}/stock_on_hand")
        .foreachBatch(write)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
