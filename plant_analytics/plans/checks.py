"""Preview and profiling checks by name, over any of the loaded tables.

``run_check`` validates the check, its tables, parameters and column names
before it writes anything, and then publishes each table's rows on their own.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from plant_analytics.operators import profiling
from plant_analytics.schemas import ALL_TABLES
from plant_analytics.sources.store import publish
from plant_analytics.sources.tables import preview, scan_table


def _chosen(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.select(*columns) if columns else df


# Each check takes a table's name, the table and the check's own parameters.
CHECKS: dict[str, Callable[..., DataFrame]] = {
    "preview_table": lambda name, df, rows=10, order_by=(): preview(df, rows, list(order_by)),
    "table_shape": lambda name, df: profiling.table_shape({name: df}),
    "column_info": lambda name, df, columns=(): profiling.column_info(_chosen(df, columns)),
    "null_counts": lambda name, df, columns=(): profiling.null_counts(_chosen(df, columns)),
    "rows_with_null": lambda name, df, column, columns=(): profiling.rows_with_null(df, column, columns or df.columns),
    "flag_duplicate_rows": lambda name, df, order_by=(): profiling.flag_duplicate_rows(df, order_by),
    "duplicate_key_count": lambda name, df, columns: profiling.duplicate_key_count({name: (df, columns)}),
    "date_type_check": lambda name, df, column: profiling.date_type_check(df, column),
    "describe_numeric": lambda name, df, columns=(): profiling.describe_numeric(_chosen(df, columns)),
    "describe_dates": lambda name, df, columns=(): profiling.describe_dates(_chosen(df, columns)),
}
COLUMN_LISTS = ("columns", "order_by")


class InvalidCheck(ValueError):
    """An unknown check, table, column or parameter, or a parameter that is missing."""


def resolve_check(name: str, tables: Sequence[str], params: Mapping[str, object] | None = None) -> dict[str, object]:
    """The parameters of a check, with single column names turned into lists; raises before any table is read."""
    if name not in CHECKS:
        raise InvalidCheck(f"unknown check {name!r}; known: {', '.join(CHECKS)}")
    unknown = [t for t in tables if t not in ALL_TABLES]
    if unknown or not tables:
        raise InvalidCheck(f"unknown tables {unknown}; known: {', '.join(ALL_TABLES)}" if unknown else "no table to check")
    takes = dict(list(inspect.signature(CHECKS[name]).parameters.items())[2:])
    given = {k: [v] if k in COLUMN_LISTS and isinstance(v, str) else v for k, v in (params or {}).items()}
    extra = sorted(set(given) - set(takes))
    missing = [k for k, p in takes.items() if p.default is inspect.Parameter.empty and not given.get(k)]
    if extra or missing:
        raise InvalidCheck(f"check {name!r} takes {sorted(takes) or 'no parameters'}; unknown: {extra}, missing: {missing}")
    return given


def run_check(spark: SparkSession, root: str, out_root: str, name: str = "null_counts",
              tables: Sequence[str] = tuple(ALL_TABLES), params: Mapping[str, object] | None = None,
              reader=scan_table) -> DataFrame:
    """Run one check over each of ``tables`` and write its rows; one row per table with the count and the folder."""
    tables = list(dict.fromkeys(tables))
    given = resolve_check(name, tables, params)
    frames = {table: reader(spark, root, table) for table in tables}
    named = [c for k in COLUMN_LISTS for c in given.get(k, ())] + ([given["column"]] if "column" in given else [])
    for table, df in frames.items():
        unknown = [c for c in named if c not in df.columns]
        if unknown:
            raise InvalidCheck(f"table {table!r} has no columns {unknown}")
    # All plans are made before the first write, so a check that cannot run on some table writes nothing.
    results = {table: CHECKS[name](table, df, **given) for table, df in frames.items()}
    written = []
    for table, df in results.items():
        path, rows = publish(df, out_root, f"{name}_{table}")
        written.append((name, table, rows, path))
    return spark.createDataFrame(written, "check_name string, table_name string, row_count bigint, output_path string")
