"""Command line: load the sheets, run the report pack, one report or check by name, or carry on a load or stream.

    python -m plant_analytics load   --sheets DIR --out DIR
    python -m plant_analytics pack   --tables DIR --out DIR [--loaded]
    python -m plant_analytics report NAME --tables DIR [--out DIR] [--loaded] [--param key=value ...]
    python -m plant_analytics check NAME --tables DIR --out DIR [--loaded] [--table NAME ...] [--param key=value ...]
    python -m plant_analytics resume JOB --sheets DIR --out DIR
    python -m plant_analytics list

``resume`` runs an incremental load, merge or stream again with the ``--out`` of
its earlier runs. Loads and streams take up what has arrived in ``--sheets``
since; merges take in all rows there, which may be new ones only.
``--loaded`` reads tables published by ``load`` instead of raw sheet files.
Parameter values are read as integers, decimals or ISO dates when they look
like one; a check's lists of columns are separated by commas. Unknown report names and parameters fail before any data is read.
Spark settings come from ``spark-submit`` or the environment as usual.
"""

from __future__ import annotations

import argparse
import datetime as dt
import re
import sys

from plant_analytics.plans import runs
from plant_analytics.plans.checks import COLUMN_LISTS, resolve_check, run_check
from plant_analytics.plans.reports import REPORTS, resolve
from plant_analytics.schemas import ALL_TABLES


def _value(text: str) -> object:
    if re.fullmatch(r"-?\d+", text):
        return int(text)
    if re.fullmatch(r"-?\d+\.\d*", text):
        return float(text)
    if re.fullmatch(r"\d{4}-\d{2}-\d{2}", text):
        return dt.date.fromisoformat(text)
    return text


def _params(pairs: list[str]) -> dict[str, object]:
    out = {}
    for pair in pairs:
        key, sep, value = pair.partition("=")
        if not sep:
            raise SystemExit(f"--param wants key=value, got {pair!r}")
        out[key] = _value(value)
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="plant_analytics")
    sub = parser.add_subparsers(dest="command", required=True)
    load = sub.add_parser("load")
    load.add_argument("--sheets", required=True)
    load.add_argument("--out", required=True)
    pack = sub.add_parser("pack")
    pack.add_argument("--tables", required=True)
    pack.add_argument("--out", required=True)
    pack.add_argument("--loaded", action="store_true")
    report = sub.add_parser("report")
    report.add_argument("name")
    report.add_argument("--tables", required=True)
    report.add_argument("--out")
    report.add_argument("--loaded", action="store_true")
    report.add_argument("--param", action="append", default=[])
    check = sub.add_parser("check")
    check.add_argument("name")
    check.add_argument("--tables", required=True)
    check.add_argument("--out", required=True)
    check.add_argument("--loaded", action="store_true")
    check.add_argument("--table", action="append")
    check.add_argument("--param", action="append", default=[])
    resume = sub.add_parser("resume")
    resume.add_argument("name", choices=runs.RESUMING)
    resume.add_argument("--sheets", required=True)
    resume.add_argument("--out", required=True)
    sub.add_parser("list")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name, r in REPORTS.items():
            print(f"{name}\t{r.group}\t{', '.join(r.inputs)}")
        return 0
    if args.command == "report":
        resolve(args.name, _params(args.param))
    if args.command == "check":
        tables = args.table or list(ALL_TABLES)
        params = {k: v.split(",") if k in COLUMN_LISTS else v for k, v in _params(args.param).items()}
        resolve_check(args.name, tables, params)

    from pyspark.sql import SparkSession

    from plant_analytics.plans import publishing
    from plant_analytics.sources.tables import scan_table

    spark = SparkSession.builder.appName(f"plant_analytics {args.command}").getOrCreate()
    reader = publishing.loaded_table if getattr(args, "loaded", False) else scan_table
    if args.command == "load":
        result = publishing.load_mis_tables(spark, args.sheets, args.out)
    elif args.command == "resume":
        result = runs.RESUMING[args.name](spark, args.sheets, args.out)
    elif args.command == "pack":
        result = publishing.run_report_pack(spark, args.tables, args.out, reader=reader)
    elif args.command == "check":
        result = run_check(spark, args.tables, args.out, args.name, tables, params, reader)
    else:
        result = publishing.run_report_by_name(spark, args.tables, args.name, _params(args.param), args.out,
                                               reader=reader)
    result.show(100, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
