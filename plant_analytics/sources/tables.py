"""Reading the MIS sheets as typed DataFrames.

A raw sheet lives at ``<root>/<name>.parquet`` (a file or a folder of part
files). Reading checks that every declared column exists with a type that
converts to the declared one without loss, and casts it; extra columns are
kept. The read is lazy, so Catalyst still prunes columns and pushes filters
into the Parquet scan of each report.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plant_analytics.schemas import schema_of


class SchemaMismatch(ValueError):
    """A table lacks a declared column or holds it in a type that would lose data."""


_INTEGRAL_DIGITS = {
    T.ByteType: 3,
    T.ShortType: 5,
    T.IntegerType: 10,
    T.LongType: 19,
}


def casts_without_loss(source: T.DataType, target: T.DataType) -> bool:
    """True when every value of ``source`` converts to ``target`` unchanged."""
    if source == target:
        return True
    if isinstance(source, T.NullType):
        return True
    digits = _INTEGRAL_DIGITS.get(type(source))
    if isinstance(target, T.LongType):
        return digits is not None
    if isinstance(target, T.DecimalType):
        if digits is not None:
            return target.precision - target.scale >= digits
        if isinstance(source, T.DecimalType):
            return (target.scale >= source.scale
                    and target.precision - target.scale >= source.precision - source.scale)
        return False
    if isinstance(target, T.TimestampType):
        return isinstance(source, (T.TimestampNTZType, T.DateType))
    if isinstance(target, T.StringType):
        return isinstance(source, (T.StringType, T.CharType, T.VarcharType))
    return False


def conform(df: DataFrame, schema: T.StructType, table: str = "table") -> DataFrame:
    """Cast the declared columns of ``df`` to ``schema``; keep extra columns after them.

    Raises :class:`SchemaMismatch` naming every missing or lossy column.
    """
    have = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in schema.fields:
        if field.name not in have:
            problems.append(f"missing column {field.name}")
        elif not casts_without_loss(have[field.name], field.dataType):
            problems.append(
                f"column {field.name} is {have[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{table}: " + "; ".join(problems))
    declared = {f.name for f in schema.fields}
    cols = [
        F.col(f.name) if have[f.name] == f.dataType else F.col(f.name).cast(f.dataType).alias(f.name)
        for f in schema.fields
    ]
    cols += [F.col(name) for name in df.columns if name not in declared]
    return df.select(*cols)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def scan_table(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read sheet ``name`` under ``root`` and conform it to its declared schema."""
    path = table_path(root, name) if fmt == "parquet" else f"{root.rstrip('/')}/{name}"
    return conform(spark.read.format(fmt).load(path), schema_of(name), name)


def scan_tables(spark: SparkSession, root: str, names: Iterable[str]) -> dict[str, DataFrame]:
    """Several sheets at once, by name."""
    return {name: scan_table(spark, root, name) for name in names}


def preview(df: DataFrame, n: int = 10, order_by: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows with all columns: any ``n`` rows, or the first in ``order_by`` order."""
    if order_by:
        return df.orderBy(*[F.col(c).asc_nulls_last() for c in order_by]).limit(n)
    return df.limit(n)
