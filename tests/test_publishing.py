"""Loading, the report pack, views and running one report by name."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import functions as F

from plant_analytics.plans import publishing
from plant_analytics.plans.reports import CLASSIC, UnknownReport, run_report
from plant_analytics.plans.totals import SharedTotals
from plant_analytics.sources.store import read_current
from plant_analytics.sources.tables import SchemaMismatch, scan_table
from tests.frames import normalized, spark_rows


def _folder(scratch: str) -> str:
    return os.path.join(scratch, f"publish-{uuid.uuid4().hex[:8]}")


def test_load_then_pack_over_loaded_tables(spark, sf0001, scratch):
    tables = _folder(scratch)
    loaded = {r["table_name"]: r for r in publishing.load_mis_tables(spark, sf0001, tables).collect()}
    assert len(loaded) == 12
    for name, r in loaded.items():
        assert r["row_count"] == scan_table(spark, sf0001, name).count()
    # A second load replaces every table whole.
    publishing.load_mis_tables(spark, sf0001, tables)
    assert read_current(spark, tables, "production_data").count() == loaded["production_data"]["row_count"]
    out = _folder(scratch)
    counts = {r["report_name"]: r["row_count"]
              for r in publishing.run_report_pack(spark, tables, out, reader=publishing.loaded_table).collect()}
    assert list(counts) == [r.name for r in CLASSIC]
    for name in ("prod_qty_by_factory_line", "purchase_vs_received", "slow_moving_items"):
        assert counts[name] == run_report(spark, sf0001, name).count()


def test_totals_give_the_same_reports_as_rows(spark, data_dir, scratch):
    root = f"{data_dir}/odd"
    shared = SharedTotals(spark, root, _folder(scratch), lambda tasks: [t() for t in tasks])
    for report in CLASSIC:
        rows, totals = (run_report(spark, root, report.name, reader=reader) for reader in (scan_table, shared.reader_for(report.name)))
        assert totals.dtypes == rows.dtypes, report.name
        assert normalized(spark_rows(totals)) == normalized(spark_rows(rows)), report.name


def test_bad_sheet_fails_alone(spark, sf0001, scratch):
    src = _folder(scratch)
    for name in ("factory_master", "employee_master"):
        df = scan_table(spark, sf0001, name)
        if name == "employee_master":
            df = df.withColumn("Employee_ID", F.col("Employee_ID").cast("double"))
        df.write.parquet(f"{src}/{name}.parquet")
    out = _folder(scratch)
    with pytest.raises(publishing.LoadFailed) as failed:
        publishing.load_mis_tables(spark, src, out, tables=("factory_master", "employee_master"))
    assert list(failed.value.failures) == ["employee_master"]
    assert [r["table_name"] for r in failed.value.loaded.collect()] == ["factory_master"]
    assert not os.path.exists(f"{out}/employee_master")
    with pytest.raises(SchemaMismatch):
        scan_table(spark, src, "employee_master")


def test_views_are_replaced_and_written(spark, sf0001, scratch):
    out = _folder(scratch)
    first = {r["view_name"]: r["row_count"] for r in publishing.publish_report_views(spark, sf0001, out).collect()}
    again = {r["view_name"]: r["row_count"] for r in publishing.publish_report_views(spark, sf0001, out).collect()}
    assert first == again and len(first) == 11
    assert spark.table("v_orders_at_risk_of_delay").count() == first["v_orders_at_risk_of_delay"]
    assert read_current(spark, out, "v_prod_qty_by_date").count() == first["v_prod_qty_by_date"]


def test_report_by_name_checks_before_reading(spark, scratch):
    missing = os.path.join(scratch, "no-such-folder")
    with pytest.raises(UnknownReport):
        publishing.run_report_by_name(spark, missing, "no_such_report", out_root=_folder(scratch))
    with pytest.raises(UnknownReport):
        publishing.run_report_by_name(spark, missing, "line_efficiency_ranking", {"limit": 3},
                                      out_root=_folder(scratch))
    assert not os.path.exists(missing)


def test_report_by_name_with_parameters(spark, sf0001, scratch):
    row = publishing.run_report_by_name(spark, sf0001, "low_achievement_lines", {"below_pct": 90},
                                        out_root=_folder(scratch)).first()
    assert row["row_count"] == run_report(spark, sf0001, "low_achievement_lines", {"below_pct": 90}).count()
    assert spark.read.parquet(row["output_path"]).count() == row["row_count"]
