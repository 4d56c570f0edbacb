"""The dashboard's linked tables: masters with unique keys, and facts whose every code finds its master row.

Raw sheets name lines, styles and orders that no master sheet lists, and list others
twice. A dashboard that joins them would lose or double figures. Here each master
table has exactly one row per code that occurs anywhere, made up of the code alone
where the sheets know nothing else about it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plant_analytics.operators.current import latest_rows
from plant_analytics.sources.store import publish
from plant_analytics.sources.tables import scan_table

MASTERS = {
    "factory": ("factory_master", ("Factory_ID",)), "line": ("line_master", ("Factory_ID", "Line_ID")),
    "buyer": ("buyer_master", ("Buyer_ID",)), "style": ("style_master", ("Style_ID",)), "order": ("order_master", ("Order_ID",)),
}
FACTS = {"production": ("production_data", "Run_ID"), "quality": ("quality_data", "Inspection_ID"), "cutting": ("cutting_data", "Cutting_ID")}


def _codes(sheet: DataFrame) -> DataFrame:
    """The combinations of codes that occur in a sheet, found in one pass."""
    own = {k for _, keys in MASTERS.values() for k in keys}
    return sheet.select(*[c for c in sheet.columns if c in own]).distinct().checkpoint()


def _one_per_key(sheet: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """One whole row per key: an order's latest version, of other repeated rows the one that sorts last."""
    filled = sheet.where(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys]))
    if "Last_Updated" in sheet.columns:
        return latest_rows(filled, keys[0], "Last_Updated").select(*sheet.columns)
    row = F.max(F.struct(*[c for c in sheet.columns if c not in keys])).alias("row")
    return filled.groupBy(*keys).agg(row).select(*keys, "row.*").select(*sheet.columns)


def dashboard_model(spark: SparkSession, tables_root: str, out_root: str, reader=scan_table) -> DataFrame:
    """Publish the five master and three fact tables. Returns each table's name, rows and the rows added for codes without a master row."""
    sheets = {name: reader(spark, tables_root, name) for name, _ in (*MASTERS.values(), *FACTS.values())}
    codes = [_codes(sheet) for sheet in sheets.values()]
    written = []
    for table, (sheet, keys) in MASTERS.items():
        known = _one_per_key(sheets[sheet], keys).checkpoint()
        every = reduce(DataFrame.union, [c.select(*keys) for c in codes if set(keys) <= set(c.columns)]).dropna().distinct()
        rows = publish(every.join(known, list(keys), "left").select(*sheets[sheet].columns), out_root, table)[1]
        written.append((table, rows, rows - known.count()))
    for table, (sheet, key) in FACTS.items():
        rows = publish(latest_rows(sheets[sheet], key, "Entry_Time").select(*sheets[sheet].columns), out_root, table)[1]
        written.append((table, rows, 0))
    return spark.createDataFrame(written, "table_name string, row_count bigint, added_rows bigint")
