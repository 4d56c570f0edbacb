"""Reading Excel workbooks (.xlsx) at scale: list their sheets and load one sheet from every file.

Spark has no Excel source, so the files are read with the ``binaryFile``
source and each workbook is decoded inside an executor task (``mapInPandas``)
with the standard library's ``zipfile`` and ``xml.etree``. A workbook cannot
be split, so parallelism is across files: a folder of many workbooks loads in
parallel, and rows leave each task in bounded batches while the sheet XML is
parsed incrementally.

Cells come out as text; the casts to the declared schema happen in Spark. A cell
that does not fit its column's type, such as 1.75 among whole numbers, becomes NULL
in the table and is kept with its file, row and text among the rejected cells.
Numbers in date columns are Excel day serials (day 0 is 1899-12-30), so
``45000`` is 2023-03-15. The missing-value strings are those a pandas
``read_excel`` call treats as missing by default.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plant_analytics.sources.store import publish
from plant_analytics.sources.tables import conform

# Cell texts read as missing, as in pandas' default ``na_values`` (plus the empty string).
MISSING_TEXTS = frozenset({
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
})

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"
_CELL_REF = re.compile(r"([A-Z]+)(\d+)")
_BATCH_ROWS = 10_000


def _sheet_targets(book: zipfile.ZipFile) -> list[tuple[str, str]]:
    """(sheet name, member path) of every sheet, in workbook order."""
    workbook = ET.fromstring(book.read("xl/workbook.xml"))
    rels = ET.fromstring(book.read("xl/_rels/workbook.xml.rels"))
    target = {r.get("Id"): r.get("Target") for r in rels.iter(f"{_PKG_REL}Relationship")}
    out = []
    for sheet in workbook.iter(f"{_MAIN}sheet"):
        path = target[sheet.get(f"{_REL}id")]
        path = path.lstrip("/") if path.startswith("/") else posixpath.normpath(posixpath.join("xl", path))
        out.append((sheet.get("name"), path))
    return out


def _shared_strings(book: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in book.namelist():
        return []
    root = ET.fromstring(book.read("xl/sharedStrings.xml"))
    return ["".join(t.text or "" for t in si.iter(f"{_MAIN}t")) for si in root.iter(f"{_MAIN}si")]


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _cell_text(cell: ET.Element, shared: list[str]) -> str | None:
    kind = cell.get("t")
    if kind == "inlineStr":
        return "".join(t.text or "" for t in cell.iter(f"{_MAIN}t"))
    v = cell.find(f"{_MAIN}v")
    if v is None or v.text is None:
        return None
    if kind == "s":
        return shared[int(v.text)]
    if kind == "b":
        return "True" if v.text == "1" else "False"
    return v.text


def _rows(book: zipfile.ZipFile, member: str, shared: list[str]) -> Iterator[tuple[int, list[str | None]]]:
    """(1-based sheet row, cell texts by column) for every row of a sheet, parsed incrementally."""
    number = 0
    with book.open(member) as xml:
        for _, elem in ET.iterparse(xml, events=("end",)):
            if elem.tag != f"{_MAIN}row":
                continue
            cells: list[str | None] = []
            for cell in elem.iter(f"{_MAIN}c"):
                ref = _CELL_REF.match(cell.get("r", ""))
                col = _column_index(ref.group(1)) if ref else len(cells)
                if col >= len(cells):
                    cells.extend([None] * (col - len(cells) + 1))
                cells[col] = _cell_text(cell, shared)
            # A row without a number follows the one before it.
            number = int(elem.get("r") or number + 1)
            yield number, cells
            elem.clear()


def _list_sheets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        rows = []
        for path, content in zip(pdf["path"], pdf["content"]):
            with zipfile.ZipFile(io.BytesIO(content)) as book:
                rows += [(path, i, name) for i, (name, _) in enumerate(_sheet_targets(book))]
        yield pd.DataFrame(rows, columns=["path", "sheet_index", "sheet_name"])


def _files(spark: SparkSession, path_glob: str) -> DataFrame:
    return spark.read.format("binaryFile").load(path_glob).select("path", "content")


def workbook_sheets(spark: SparkSession, path_glob: str) -> DataFrame:
    """Every sheet of every workbook matching ``path_glob``: ``path, sheet_index, sheet_name``."""
    return _files(spark, path_glob).mapInPandas(
        _list_sheets, "path string, sheet_index int, sheet_name string"
    )


def _sheet_cells(sheet: str, columns: list[str]):
    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out_cols = ["_file", "_row", *columns]
        for pdf in batches:
            for path, content in zip(pdf["path"], pdf["content"]):
                name = posixpath.basename(path)
                with zipfile.ZipFile(io.BytesIO(content)) as book:
                    members = dict(_sheet_targets(book))
                    if sheet not in members:
                        continue
                    shared = _shared_strings(book)
                    rows = _rows(book, members[sheet], shared)
                    header_row = next(rows, None)
                    if header_row is None:
                        continue
                    header = {str(h).strip(): i for i, h in enumerate(header_row[1]) if h is not None}
                    missing = [c for c in columns if c not in header]
                    if missing:
                        raise ValueError(f"{name}: sheet {sheet!r} lacks columns {missing}")
                    picks = [header[c] for c in columns]
                    batch = []
                    for number, cells in rows:
                        values = [cells[i] if i < len(cells) else None for i in picks]
                        values = [None if v is None or v in MISSING_TEXTS else v for v in values]
                        if all(v is None for v in values):
                            continue
                        batch.append((name, number, *values))
                        if len(batch) >= _BATCH_ROWS:
                            yield pd.DataFrame(batch, columns=out_cols)
                            batch = []
                    if batch:
                        yield pd.DataFrame(batch, columns=out_cols)
    return parse


def _typed(text: Column, dtype: T.DataType) -> Column:
    """The cell as ``dtype``, or NULL if that would change its value."""
    number = text.try_cast(T.DecimalType(38, 10))
    if isinstance(dtype, T.DateType):
        # Day serials up to the end of the year 9999.
        serial = F.when((number == F.floor(number)) & number.between(0, 2_958_465), number.cast("int"))
        day = text.try_cast("date")
        return F.when(number.isNotNull(), F.date_add(F.lit("1899-12-30").cast("date"), serial)) \
            .when(text.try_cast("timestamp") == day.cast("timestamp"), day)
    if isinstance(dtype, T.TimestampType):
        micros = F.when(number.between(0, 2_958_466), F.round((number - F.lit(25569)) * F.lit(86_400_000_000)).cast("bigint"))
        return F.when(number.isNotNull(), F.timestamp_micros(micros)).otherwise(text.try_cast("timestamp"))
    if isinstance(dtype, (T.IntegralType, T.DecimalType)):
        value = number.try_cast(dtype)
        return F.when(value == number, value)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        value = text.try_cast(dtype)
        # A number too large for the type would turn into infinity.
        return F.when((F.abs(value) < float("inf")) | text.rlike("(?i)inf|nan"), value)
    if isinstance(dtype, T.BooleanType):
        return text.try_cast(dtype)
    return text


def checked_sheet(spark: SparkSession, path_glob: str, sheet: str, schema: T.StructType) -> DataFrame:
    """Sheet ``sheet`` of every workbook with its declared columns, ``_file``, ``_row`` and ``_rejected``,
    the columns and texts of the cells that do not fit their type.

    The first row is the header. Files without the sheet add no rows; a file
    whose sheet lacks a declared column fails the load.
    """
    columns = schema.fieldNames()
    cells_schema = T.StructType(
        [T.StructField("_file", T.StringType()), T.StructField("_row", T.LongType())]
        + [T.StructField(c, T.StringType()) for c in columns]
    )
    cells = _files(spark, path_glob).mapInPandas(_sheet_cells(sheet, columns), cells_schema)
    misfits = F.array(*[
        F.when(F.col(f.name).isNotNull() & _typed(F.col(f.name), f.dataType).isNull(),
               F.struct(F.lit(f.name).alias("column"), F.col(f.name).alias("text")))
        for f in schema.fields
    ])
    return cells.select(
        *[_typed(F.col(f.name), f.dataType).alias(f.name) for f in schema.fields], "_file", "_row",
        F.filter(misfits, lambda m: m.isNotNull()).alias("_rejected"),
    )


def ingest_sheet(spark: SparkSession, path_glob: str, sheet: str, schema: T.StructType) -> DataFrame:
    """Load sheet ``sheet`` from every workbook matching ``path_glob`` into one typed table.

    Output: the declared columns plus ``_file`` (file name) and ``_row`` (1-based
    sheet row). Cells that do not fit their type are NULL; ``load_sheet`` also
    keeps them.
    """
    return conform(checked_sheet(spark, path_glob, sheet, schema).drop("_rejected"), schema, sheet)


def rejected_cells(checked: DataFrame) -> DataFrame:
    """One row per cell of a checked sheet that did not fit its type: ``_file``, ``_row``, ``column`` and ``text``."""
    return checked.select("_file", "_row", F.inline("_rejected"))


def load_sheet(spark: SparkSession, path_glob: str, sheet: str, schema: T.StructType, out_root: str, name: str) -> DataFrame:
    """Publish a sheet of all workbooks as table ``name`` and its rejected cells as ``<name>_rejected``.

    The workbooks are decoded once. Returns one row per table with its name and
    number of rows.
    """
    path, _ = publish(checked_sheet(spark, path_glob, sheet, schema), out_root, f"{name}_checked")
    checked = spark.read.parquet(path)
    rows = [(table, publish(df, out_root, table)[1]) for table, df in (
        (name, conform(checked.drop("_rejected"), schema, sheet)), (f"{name}_rejected", rejected_cells(checked)))]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")
