"""Jobs that write: load the raw sheets, publish the dashboard views, run the report pack.

Each table or report is published as a new committed version (see
``plant_analytics.sources.store``), so rerunning a job replaces its outputs
whole and a job stopped midway leaves the previous versions current.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from plant_analytics.plans.reports import CLASSIC, PACK_DATED, VIEW_REPORTS, resolve, run_report
from plant_analytics.plans.totals import SharedTotals
from plant_analytics.schemas import TABLES, schema_of
from plant_analytics.sources.store import publish, read_current, shared_root
from plant_analytics.sources.tables import SchemaMismatch, conform, scan_table

_COUNTS = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("column_count", T.LongType()),
])


class LoadFailed(RuntimeError):
    """Some tables failed their schema check; the others were loaded."""

    def __init__(self, failures: Mapping[str, str], loaded: DataFrame):
        super().__init__("; ".join(f"{k}: {v}" for k, v in failures.items()))
        self.failures = dict(failures)
        self.loaded = loaded


def loaded_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a table published by ``load_mis_tables`` under ``root``."""
    return conform(read_current(spark, root, name), schema_of(name), name)


def _concurrently(tasks: Iterable[Callable[[], tuple]], workers: int) -> list[tuple]:
    """Run independent Spark jobs from a thread pool so small reports share the cluster."""
    with ThreadPoolExecutor(max_workers=workers) as pool:
        return [f.result() for f in [pool.submit(t) for t in tasks]]


def load_mis_tables(spark: SparkSession, source_root: str, out_root: str,
                    tables: Iterable[str] = tuple(TABLES), fmt: str = "parquet", workers: int = 8) -> DataFrame:
    """Check and load each raw sheet with its declared types into a named table under ``out_root``.

    Rows are copied unchanged (repeats, NULLs and odd labels included); a
    table whose declared columns are missing or would lose data in the cast
    is not written. Returns one row per loaded table; raises
    :class:`LoadFailed` after loading the rest if any table failed.
    """
    checked, failures = [], {}
    for name in tables:
        try:
            checked.append((name, scan_table(spark, source_root, name, fmt)))
        except (SchemaMismatch, AnalysisException) as exc:
            failures[name] = str(exc)

    def write(name: str, df: DataFrame) -> Callable[[], tuple]:
        return lambda: (name, publish(df, out_root, name)[1], len(schema_of(name)))

    results = _concurrently([write(name, df) for name, df in checked], workers)
    loaded = spark.createDataFrame(results, _COUNTS)
    if failures:
        raise LoadFailed(failures, loaded)
    return loaded


def publish_report_views(spark: SparkSession, tables_root: str, out_root: str,
                         reader=scan_table, workers: int = 8) -> DataFrame:
    """Create or replace the dashboard views ``v_<report>`` and write each one's rows as a table.

    The views stay lazy: reading one recomputes it over the current tables. The rows that are written
    come from totals that the reports share, so each sheet is read once.
    """
    for name in VIEW_REPORTS:
        run_report(spark, tables_root, name, reader=reader).createOrReplaceTempView(f"v_{name}")

    shared = SharedTotals(spark, tables_root, out_root, lambda tasks: _concurrently(tasks, workers),
                          ("production_data", "quality_data"), reader)

    def write(name: str) -> Callable[[], tuple]:
        rows = run_report(spark, tables_root, name, reader=shared.reader_for(name))
        return lambda: (f"v_{name}", publish(rows, out_root, f"v_{name}")[1])

    results = _concurrently([write(name) for name in VIEW_REPORTS], workers)
    return spark.createDataFrame(results, "view_name string, row_count bigint")


def run_report_pack(spark: SparkSession, tables_root: str, out_root: str, reader=scan_table,
                    workers: int = 8) -> DataFrame:
    """Run the forty management reports and write each one's rows into its own table.

    The large sheets are added up first, once for all reports. The reports are then
    independent of each other, so they are submitted from ``workers`` threads at once.
    """
    shared = SharedTotals(spark, tables_root, out_root, lambda tasks: _concurrently(tasks, workers), reader=reader)

    def write(name: str) -> Callable[[], tuple]:
        return lambda: (name, publish(run_report(spark, tables_root, name, reader=shared.reader_for(name)), out_root, name)[1])

    results = _concurrently([write(r.name) for r in CLASSIC], workers)
    return spark.createDataFrame(results, "report_name string, row_count bigint")


def run_report_by_name(spark: SparkSession, tables_root: str, name: str, params: Mapping[str, object] | None = None,
                       out_root: str | None = None, reader=scan_table) -> DataFrame:
    """Run one report with optional parameters and write its rows; unknown names fail before any read."""
    # The pack fixes the date of its reports; a report run by itself is as of today unless told otherwise.
    if "as_of" in resolve(name, params)[1] and name in PACK_DATED:
        params = {"as_of": None, **(params or {})}
    target = out_root or shared_root(spark, "reports")
    path, rows = publish(run_report(spark, tables_root, name, params, reader=reader), target, name)
    return spark.createDataFrame([(name, rows, path)], "report_name string, row_count bigint, output_path string")
