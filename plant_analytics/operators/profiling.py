"""Data-quality profiling of any table: shape, column types, missing values, repeats, statistics.

These are the checks an analyst runs on a freshly loaded sheet, written as
distributed aggregations. Each figure comes from one pass of grouped
aggregation; nothing is pulled to the driver except the schema, which Spark
keeps there anyway. A NaN in a float column counts as missing, like NULL.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plant_analytics.functions.quantiles import exact_quantile_columns, rank_intervals

_FLOATS = (T.FloatType, T.DoubleType)
_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)
#: Identical rows are written out again in parts of so many.
_COPIES = 10_000
_TEMPORAL = (T.DateType, T.TimestampType, T.TimestampNTZType)


def _present(field: T.StructField) -> Column:
    """The column with NaN turned into NULL, so one ``count`` skips both."""
    c = F.col(f"`{field.name}`")
    if isinstance(field.dataType, _FLOATS):
        return F.when(~F.isnan(c), c)
    return c


def table_shape(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Row and column count of each named table, one row per table."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count", F.lit(len(df.columns)).cast("bigint").alias("column_count")
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def column_info(df: DataFrame) -> DataFrame:
    """Per column: 1-based position, name, Spark type name and non-missing count."""
    fields = df.schema.fields
    counts = df.agg(*[F.count(_present(f)).alias(f"_c{i}") for i, f in enumerate(fields)])
    rows = F.array(*[
        F.struct(
            F.lit(i + 1).cast("bigint").alias("position"), F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"), F.col(f"_c{i}").alias("non_null_count"),
        )
        for i, f in enumerate(fields)
    ])
    return counts.select(F.inline(rows))


def null_counts(df: DataFrame) -> DataFrame:
    """Per column: the number of missing values (NULL, or NaN in a float column)."""
    fields = df.schema.fields
    counts = df.agg(*[F.count_if(_present(f).isNull()).alias(f"_c{i}") for i, f in enumerate(fields)])
    rows = F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.col(f"_c{i}").alias("null_count"))
        for i, f in enumerate(fields)
    ])
    return counts.select(F.inline(rows))


def rows_with_null(df: DataFrame, column: str, select: Sequence[str]) -> DataFrame:
    """The chosen columns of the rows where ``column`` is missing; an empty string is not missing."""
    return df.where(F.col(column).isNull()).select(*select)


def flag_duplicate_rows(df: DataFrame, order_by: Sequence[str] = ()) -> DataFrame:
    """Every row plus ``is_duplicate``: false for the first of each set of identical rows.

    Rows are identical when all columns except ``order_by`` are equal (NULL
    equal to NULL); ``order_by`` says which copy counts as first, otherwise one
    arbitrary copy stays unflagged.

    A sheet can carry one row re-sent millions of times, so no set is held by
    one task. Without ``order_by`` identical rows are counted and written out
    again as often, in parts that are dealt over all tasks. With it, each row gets a
    tag, the first tag of each set is found by a grouped ``min_by`` (partially
    aggregated before the shuffle, so a huge set costs no more than a small
    one), and rows are matched back on the tag, which is unique.

    The tag is ``monotonically_increasing_id``, read twice, so ``df`` must
    yield its rows in a reproducible order: a table scan does. Checkpoint a
    frame that comes straight out of a shuffle before flagging it.
    """
    if not order_by:
        counted = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        # The number is stated so that adaptive execution doesn't merge these few rows, each of which becomes many.
        parts = counted.withColumn("_part", F.explode(F.sequence(F.lit(0), F.expr(f"(_n - 1) div {_COPIES}")))) \
            .repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
        within = F.explode(F.sequence(F.lit(1), F.least(F.lit(_COPIES), F.col("_n") - F.col("_part") * _COPIES)))
        return parts.withColumn("_copy", within) \
            .select(*df.columns, ((F.col("_part") > 0) | (F.col("_copy") > 1)).alias("is_duplicate"))
    compared = [c for c in df.columns if c not in set(order_by)]
    tagged = df.withColumn("_tag", F.monotonically_increasing_id())
    rank = F.struct(*[F.col(c) for c in order_by], F.col("_tag"))
    firsts = tagged.groupBy(*compared).agg(F.min_by("_tag", rank).alias("_first"))
    return (
        tagged.join(firsts.select(F.col("_first").alias("_tag"), F.lit(False).alias("_is_first")), "_tag", "left")
        .select(*df.columns, F.col("_is_first").isNull().alias("is_duplicate"))
    )


def duplicate_key_count(tables: Mapping[str, tuple[DataFrame, Sequence[str]]]) -> DataFrame:
    """Rows beyond the first per key, NULL counting as one key value, per (table, key columns)."""
    parts = []
    for name, (df, keys) in tables.items():
        per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(per_key.agg((F.sum("_n") - F.count(F.lit(1))).alias("duplicate_count")).select(
            F.lit(name).alias("table_name"), F.lit(", ".join(keys)).alias("key_column"),
            F.coalesce(F.col("duplicate_count"), F.lit(0)).alias("duplicate_count"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def date_type_check(df: DataFrame, column: str) -> DataFrame:
    """Type of ``column``, its filled count and the values that are not valid ISO dates."""
    dtype = df.schema[column].dataType
    c = F.col(column)
    if isinstance(dtype, _TEMPORAL):
        invalid = F.lit(0).cast("bigint")
    else:
        text = c.cast("string")
        invalid = F.count_if(c.isNotNull() & ~(text.rlike(r"^\d{4}-\d{2}-\d{2}$") & text.try_cast("date").isNotNull()))
    return df.agg(
        F.lit(column).alias("column_name"), F.lit(dtype.simpleString()).alias("data_type"),
        F.count(c).alias("non_null_count"), invalid.alias("invalid_count"),
    )


def _describe(df: DataFrame, fields: Sequence[T.StructField], value: callable, exact: bool, accuracy: int) -> DataFrame:
    """A row per column, also for columns without values.

    All figures but the exact quartiles come from one aggregation over the columns as they stand.
    """
    if not fields:
        return df.sparkSession.createDataFrame([], ", ".join(
            ["column_name string", "count long", *(f"{c} double" for c in ("mean", "std", "min", "max", "_q0", "_q1", "_q2"))]))
    quarters = [0.25, 0.5, 0.75]
    stats = []
    for i, f in enumerate(fields):
        v = value(f)
        stats += [F.count(v).alias(f"_n{i}"), F.avg(v).alias(f"_mean{i}"), F.stddev_samp(v).alias(f"_std{i}"),
                  F.min(v).alias(f"_min{i}"), F.max(v).alias(f"_max{i}")]
        if not exact:
            stats.append(F.percentile_approx(v, quarters, accuracy).alias(f"_q{i}"))
    rows = [F.struct(
        F.lit(f.name).alias("column_name"), F.col(f"_n{i}").alias("count"), F.col(f"_mean{i}").alias("mean"),
        F.col(f"_std{i}").alias("std"), F.col(f"_min{i}").alias("min"), F.col(f"_max{i}").alias("max"),
        *([] if exact else [F.col(f"_q{i}")[k].alias(f"_q{k}") for k in range(3)]),
    ) for i, f in enumerate(fields)]
    described = df.agg(*stats).select(F.inline(F.array(*rows)))
    if not exact:
        return described
    cells = F.array(*[F.struct(F.lit(f.name).alias("column_name"), value(f).alias("v")) for f in fields])
    long = df.select(F.inline(cells)).where(F.col("v").isNotNull())
    quartiles = rank_intervals(long, "v", by=["column_name"]).groupBy("column_name").agg(*exact_quantile_columns("v", quarters))
    return described.join(quartiles, "column_name", "left")


def describe_numeric(df: DataFrame, exact: bool = True, accuracy: int = 10000) -> DataFrame:
    """count, mean, sample std, min, quartiles and max of every numeric column, as double.

    With ``exact`` the quartiles interpolate linearly between order statistics
    at ``q * (n - 1)``; otherwise they are values within about ``1/accuracy``
    of the right rank.
    """
    fields = [f for f in df.schema.fields if isinstance(f.dataType, _NUMERIC)]
    described = _describe(df, fields, lambda f: _present(f).cast("double"), exact, accuracy)
    names = [f.name for f in fields]
    return described.select(
        "column_name", "count", "mean", "std", "min",
        F.col("_q0").alias("p25"), F.col("_q1").alias("p50"), F.col("_q2").alias("p75"), "max",
    ).orderBy(F.array_position(F.array(F.lit(""), *[F.lit(n) for n in names]), F.col("column_name")))


def _micros(field: T.StructField) -> Column:
    c = F.col(f"`{field.name}`")
    if isinstance(field.dataType, T.DateType):
        # Days since the epoch times a day's microseconds: midnight UTC, whatever the session time zone.
        return (F.unix_date(c).cast("bigint") * F.lit(86_400_000_000)).cast("double")
    return F.unix_micros(c.cast("timestamp")).cast("double")


def _to_timestamp(c: Column, round_to_second: bool) -> Column:
    if round_to_second:
        return F.timestamp_seconds(F.round(c / F.lit(1_000_000.0)).cast("bigint"))
    return F.timestamp_micros(c.cast("bigint"))


def describe_dates(df: DataFrame, exact: bool = True, accuracy: int = 10000) -> DataFrame:
    """count, mean, min, quartiles and max of every date and timestamp column, as UTC timestamps.

    Mean and quartiles are rounded to the whole second; dates count as midnight UTC.
    """
    fields = [f for f in df.schema.fields if isinstance(f.dataType, _TEMPORAL)]
    described = _describe(df, fields, _micros, exact, accuracy)
    names = [f.name for f in fields]
    return described.select(
        "column_name", "count",
        _to_timestamp(F.col("mean"), True).alias("mean"),
        _to_timestamp(F.col("min"), False).alias("min"),
        _to_timestamp(F.col("_q0"), True).alias("p25"),
        _to_timestamp(F.col("_q1"), True).alias("p50"),
        _to_timestamp(F.col("_q2"), True).alias("p75"),
        _to_timestamp(F.col("max"), False).alias("max"),
    ).orderBy(F.array_position(F.array(F.lit(""), *[F.lit(n) for n in names]), F.col("column_name")))


def profile_table(name: str, df: DataFrame, key: str) -> DataFrame:
    """Per column of one table: position, type, row, filled and missing counts, plus the table's
    repeated-row and repeated-key counts on every row.

    One aggregation over the distinct rows (with their multiplicity) gives all
    figures: row count, distinct rows, distinct keys and per-column fills.
    """
    fields = df.schema.fields
    distinct_rows = df.groupBy(*[f"`{c}`" for c in df.columns]).agg(F.count(F.lit(1)).alias("_k"))
    totals = distinct_rows.agg(
        F.sum("_k").alias("_rows"),
        F.count(F.lit(1)).alias("_distinct"),
        F.count_distinct(F.struct(F.col(f"`{key}`"))).alias("_keys"),
        *[F.sum(F.when(_present(f).isNotNull(), F.col("_k")).otherwise(0)).alias(f"_c{i}")
          for i, f in enumerate(fields)],
    )
    rows = F.array(*[
        F.struct(
            F.lit(f.name).alias("column_name"), F.lit(i + 1).cast("bigint").alias("position"),
            F.lit(f.dataType.simpleString()).alias("data_type"), F.col(f"_c{i}").alias("non_null_count"),
        )
        for i, f in enumerate(fields)
    ])
    rows_total = F.coalesce(F.col("_rows"), F.lit(0)).cast("bigint")
    return totals.select(
        rows_total.alias("row_count"),
        (rows_total - F.col("_distinct")).alias("duplicate_rows"),
        (rows_total - F.col("_keys")).alias("key_duplicates"),
        F.inline(rows),
    ).select(
        F.lit(name).alias("table_name"), "column_name", "position", "data_type", "row_count",
        F.col("non_null_count").cast("bigint").alias("non_null_count"),
        (F.col("row_count") - F.col("non_null_count")).cast("bigint").alias("null_count"),
        "duplicate_rows", "key_duplicates",
    )


def profile_tables(tables: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """``profile_table`` for several tables, unioned: one row per (table, column)."""
    parts = [profile_table(name, df, key) for name, (df, key) in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def approx_line_output_quantiles(production: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of run output per factory and line.

    ``percentile_approx`` merges fixed-size sketches, so a hot line costs no
    more memory than a quiet one; rank error is about ``1/accuracy`` of the runs.
    """
    return (
        production.where(F.col("Actual_Qty").isNotNull())
        .groupBy("Factory_ID", "Line_ID")
        .agg(
            F.count(F.lit(1)).alias("run_count"),
            F.percentile_approx("Actual_Qty", [0.5, 0.9], accuracy).alias("_q"),
        )
        .select("Factory_ID", "Line_ID", "run_count",
                F.col("_q")[0].alias("p50_actual_qty"), F.col("_q")[1].alias("p90_actual_qty"))
    )


def approx_distinct_styles_by_factory_month(production: DataFrame, log_buckets: int = 14) -> DataFrame:
    """Runs and approximate distinct styles per factory and calendar month.

    The sketch has 2 to the power of ``log_buckets`` buckets and is exact for small counts.
    """
    return (
        production.withColumn("production_month", F.trunc("Production_Date", "month"))
        .groupBy("production_month", "Factory_ID")
        .agg(F.count(F.lit(1)).alias("runs"), 
             F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("Style_ID", log_buckets)), F.lit(0)).alias("distinct_styles"))
    )


def describe_numeric_approx(df: DataFrame, accuracy: int = 10000) -> DataFrame:
    """``describe_numeric`` with sketch-based quartiles for large tables."""
    return describe_numeric(df, exact=False, accuracy=accuracy)
