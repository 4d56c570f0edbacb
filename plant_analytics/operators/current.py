"""Current versions of re-keyed sheets: the latest row per business key.

The production sheet repeats a ``Run_ID`` when a run is corrected (a later
``Entry_Time``), and the order sheet keeps older versions of an order (an
earlier ``Last_Updated``). Rows sharing the key and the version stamp are exact
copies, so "the row with the greatest stamp" is well defined.

``latest_rows`` is one grouped aggregation with a map-side pass, so each task
pre-reduces its rows to one per key before the shuffle. When every wanted
column has a fixed width (numbers, dates, timestamps, flags), it takes one
``max_by`` per column, which Spark runs as a hash aggregation; all of them
follow the same ordering and tie rule, so they pick their values from the
same row. Text columns cannot live in a hash aggregation buffer, so then a
single ``max_by`` over a struct of the columns is taken, which Spark runs as
a sort-based aggregation that spills instead of failing. Merging the same
rows twice, or older rows after newer ones, gives the same result, which
makes it safe to re-run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_FIXED_WIDTH = (T.NumericType, T.DateType, T.TimestampType, T.TimestampNTZType, T.BooleanType)


def latest_rows(df: DataFrame, key: str, stamp: str, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per ``key``: the row with the greatest ``stamp`` (all columns, or ``columns``)."""
    wanted = list(columns) if columns is not None else df.columns
    payload = [c for c in wanted if c not in (key, stamp)]
    ordered = [c for c in wanted]
    if key not in ordered:
        ordered = [key, *ordered]
    if stamp not in ordered:
        ordered.append(stamp)
    types = {f.name: f.dataType for f in df.schema.fields}
    if all(isinstance(types[c], _FIXED_WIDTH) for c in payload):
        latest = df.groupBy(key).agg(
            F.max(stamp).alias(stamp), *[F.max_by(c, stamp).alias(c) for c in payload]
        )
        return latest.select(*ordered)
    latest = df.groupBy(key).agg(
        F.max_by(F.struct(F.col(stamp), *[F.col(c) for c in payload]), F.col(stamp)).alias("_latest")
    )
    return latest.select(*[F.col(key) if c == key else F.col(f"_latest.{c}").alias(c) for c in ordered])


def current_production_runs(production: DataFrame) -> DataFrame:
    """The latest entry of every production run, all columns unchanged."""
    return latest_rows(production, "Run_ID", "Entry_Time").select(*production.columns)


def current_orders(orders: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """The latest version of every order by ``Last_Updated``: all columns unchanged, or only ``columns``."""
    if columns is not None:
        return latest_rows(orders, "Order_ID", "Last_Updated", columns)
    return latest_rows(orders, "Order_ID", "Last_Updated").select(*orders.columns)


def merge_latest(current: DataFrame, incoming: DataFrame, key: str, stamp: str) -> DataFrame:
    """Upsert ``incoming`` into ``current``: per key the newest stamp wins, whatever the arrival order."""
    return latest_rows(current.unionByName(incoming), key, stamp).select(*current.columns)
