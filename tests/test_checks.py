"""Checks run by name over loaded tables."""

from __future__ import annotations

import os

import pytest

from plant_analytics.operators import profiling
from plant_analytics.plans import checks
from plant_analytics.schemas import ALL_TABLES, schema_of

NEEDED = {"rows_with_null": {"column": "Entry_Time"}, "date_type_check": {"column": "Entry_Time"},
          "duplicate_key_count": {"columns": ["Entry_Time"]}}


@pytest.mark.parametrize("name", sorted(checks.CHECKS))
def test_every_check_runs_on_filled_and_empty_tables(spark, data_dir, scratch, name):
    def reader(spark, root, table):
        return spark.createDataFrame([], schema_of(table)) if table == "cutting_data" else checks.scan_table(spark, root, table)

    rows = checks.run_check(spark, f"{data_dir}/odd", f"{scratch}/checks", name, ["attendance_data", "cutting_data"],
                            NEEDED.get(name), reader).collect()
    assert [r.table_name for r in rows] == ["attendance_data", "cutting_data"]
    for r in rows:
        assert spark.read.parquet(r.output_path).count() == r.row_count


def test_missing_values_of_all_tables(spark, data_dir, scratch):
    rows = checks.run_check(spark, f"{data_dir}/odd", f"{scratch}/nulls").collect()
    assert {r.table_name: r.row_count for r in rows} == {t: len(s) for t, s in ALL_TABLES.items()}


@pytest.mark.parametrize("name, tables, params", [
    ("no_such_check", ["line_master"], {}), ("null_counts", ["no_such_table"], {}), ("null_counts", ["line_master"], {"depth": 1}),
    ("null_counts", ["style_master", "line_master"], {"columns": ["Style_ID"]}), ("date_type_check", ["line_master"], {}),
])
def test_mistakes_write_nothing(spark, data_dir, scratch, name, tables, params):
    out = f"{scratch}/rejected"
    with pytest.raises(checks.InvalidCheck):
        checks.run_check(spark, f"{data_dir}/odd", out, name, tables, params)
    assert not os.path.exists(out)


def test_tables_without_numbers_have_no_statistics(spark):
    assert profiling.describe_numeric(spark.createDataFrame([("a",)], "x string")).count() == 0


def test_a_row_sent_very_often_is_flagged_but_once(spark):
    df = spark.range(25_000).selectExpr("1 AS a", "CAST(NULL AS STRING) AS b")
    flags = {r[0]: r[1] for r in profiling.flag_duplicate_rows(df).groupBy("is_duplicate").count().collect()}
    assert flags == {False: 1, True: 24_999}
