"""Profiling operators against pandas on small frames, and against the sheets."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd
import pytest

from plant_analytics.operators import profiling
from plant_analytics.sources.tables import scan_table


def test_repeated_null_keys_count_as_one_value(spark):
    df = spark.createDataFrame([(1,), (None,), (None,), (1,), (1,)], "k long")
    assert profiling.duplicate_key_count({"t": (df, ["k"])}).first()["duplicate_count"] == 3


def test_flags_mark_all_but_the_first_copy(spark):
    df = spark.createDataFrame([(0, 1), (1, None), (2, None), (3, 1), (4, 1)], "pos long, k long")
    flags = [r["is_duplicate"] for r in profiling.flag_duplicate_rows(df, order_by=["pos"]).orderBy("pos").collect()]
    assert flags == [False, False, True, True, True]


def test_flags_without_order_leave_one_per_set(spark, sf001):
    lines = scan_table(spark, sf001, "line_master")
    flagged = profiling.flag_duplicate_rows(lines)
    assert flagged.count() == lines.count()
    firsts = flagged.where("NOT is_duplicate").drop("is_duplicate")
    assert firsts.count() == lines.distinct().count()
    assert firsts.exceptAll(lines.distinct()).count() == 0


def test_quartiles_interpolate_like_pandas(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (4,)], "x long")
    row = profiling.describe_numeric(df).first()
    assert (row["p25"], row["p50"], row["p75"]) == (1.75, 2.5, 3.25)
    assert math.isclose(row["std"], 1.290994, rel_tol=1e-6)


def test_single_value_has_null_std(spark):
    row = profiling.describe_numeric(spark.createDataFrame([(7,)], "x long")).first()
    assert row["std"] is None and row["p50"] == 7.0


@pytest.mark.parametrize("table", ["order_master", "production_data"])
def test_describe_numeric_matches_pandas(spark, data_dir, table):
    sdf = scan_table(spark, f"{data_dir}/odd", table)
    numeric = [f.name for f in sdf.schema.fields if f.dataType.typeName() in ("long", "decimal")]
    pdf = sdf.select(*numeric).toPandas().astype("float64")
    want = pdf.describe()
    got = {r["column_name"]: r for r in profiling.describe_numeric(sdf).collect()}
    assert list(got) == numeric
    for c in numeric:
        for stat, key in [("count", "count"), ("mean", "mean"), ("std", "std"), ("min", "min"),
                          ("25%", "p25"), ("50%", "p50"), ("75%", "p75"), ("max", "max")]:
            # Deviations of values near 1e12 carry double rounding noise of about 1e-9 relative.
            tol = 1e-7 if stat == "std" else 1e-9
            assert math.isclose(float(want.loc[stat, c]), float(got[c][key]), rel_tol=tol, abs_tol=1e-6), (c, stat)


def test_describe_dates_matches_pandas(spark, data_dir):
    sdf = scan_table(spark, f"{data_dir}/odd", "order_master")
    cols = ["Order_Date", "Shipment_Date", "Ex_Factory_Date", "Last_Updated"]
    pdf = sdf.select(*cols).toPandas()
    got = {r["column_name"]: r for r in profiling.describe_dates(sdf).collect()}
    for c in cols:
        s = pd.to_datetime(pdf[c], utc=True).dt.tz_localize(None).dropna()
        assert got[c]["count"] == len(s)
        assert got[c]["min"] == s.min().to_pydatetime() and got[c]["max"] == s.max().to_pydatetime()
        for q, key in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75")]:
            want = s.quantile(q)
            assert abs((got[c][key] - want.to_pydatetime()).total_seconds()) <= 1, (c, key)
        assert abs((got[c]["mean"] - s.mean().to_pydatetime()).total_seconds()) <= 1


def test_column_info_and_null_counts_match_pandas(spark, data_dir):
    sdf = scan_table(spark, f"{data_dir}/odd", "style_master")
    pdf = sdf.toPandas()
    info = profiling.column_info(sdf).orderBy("position").collect()
    assert [r["column_name"] for r in info] == list(pdf.columns)
    assert [r["non_null_count"] for r in info] == [int(pdf[c].notna().sum()) for c in pdf.columns]
    nulls = {r["column_name"]: r["null_count"] for r in profiling.null_counts(sdf).collect()}
    assert nulls == {c: int(pdf[c].isna().sum()) for c in pdf.columns}


def test_nan_counts_as_missing(spark):
    df = spark.createDataFrame([(1.0,), (float("nan"),), (None,)], "x double")
    assert profiling.null_counts(df).first()["null_count"] == 2
    assert profiling.column_info(df).first()["non_null_count"] == 1


def test_date_type_check_on_text(spark):
    df = spark.createDataFrame([("2024-02-29",), ("2023-02-29",), ("soon",), (None,)], "d string")
    row = profiling.date_type_check(df, "d").first()
    assert (row["data_type"], row["non_null_count"], row["invalid_count"]) == ("string", 3, 2)


def test_profile_tables_matches_pandas(spark, data_dir):
    sdf = scan_table(spark, f"{data_dir}/odd", "buyer_master")
    pdf = sdf.toPandas()
    rows = profiling.profile_tables({"buyer_master": (sdf, "Buyer_ID")}).collect()
    for r in rows:
        assert r["row_count"] == len(pdf)
        assert r["non_null_count"] + r["null_count"] == r["row_count"]
        assert r["non_null_count"] == int(pdf[r["column_name"]].notna().sum())
        assert r["duplicate_rows"] == int(pdf.duplicated().sum())
        assert r["key_duplicates"] == int(pdf["Buyer_ID"].duplicated().sum())


def test_approx_quantiles_within_rank_error(spark, sf001):
    prod = scan_table(spark, sf001, "production_data")
    got = {(r["Factory_ID"], r["Line_ID"]): r for r in profiling.approx_line_output_quantiles(prod).collect()}
    pdf = prod.where("Actual_Qty IS NOT NULL").select("Factory_ID", "Line_ID", "Actual_Qty").toPandas()
    for key, g in pdf.groupby(["Factory_ID", "Line_ID"]):
        values = sorted(g["Actual_Qty"])
        n = len(values)
        row = got[key]
        assert row["run_count"] == n
        for q, col in [(0.5, "p50_actual_qty"), (0.9, "p90_actual_qty")]:
            v = row[col]
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1, (key, q)


def test_approx_distinct_styles_within_five_percent(spark, sf001):
    prod = scan_table(spark, sf001, "production_data")
    got = {(r["production_month"], r["Factory_ID"]): r["distinct_styles"]
           for r in profiling.approx_distinct_styles_by_factory_month(prod).collect()}
    pdf = prod.select("Production_Date", "Factory_ID", "Style_ID").toPandas()
    pdf["m"] = pdf["Production_Date"].map(lambda d: dt.date(d.year, d.month, 1))
    for (m, f), g in pdf.groupby(["m", "Factory_ID"]):
        exact = g["Style_ID"].dropna().nunique()
        assert abs(got[(m, f)] - exact) <= max(0.05 * exact, 0 if exact < 20 else 1), (m, f)
