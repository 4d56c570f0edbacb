"""Referential integrity of the MIS sheets: references that point at no master row.

A production run booked against an order the order sheet does not hold, or a
purchase from a supplier missing from the supplier sheet, silently drops out
of every joined report. ``orphan_references`` counts such rows per reference.

Each check first reduces the referencing table to one row per distinct
reference with its row count, and the master table to its distinct keys, so
the anti join meets two key sets: a reference used by a third of all rows is a
single row by then, and map-side partial aggregation absorbs its weight.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ReferenceCheck:
    """Rows of ``child`` whose ``child_cols`` match no row of ``parent`` on ``parent_cols``."""

    name: str
    child: DataFrame
    child_cols: tuple[str, ...]
    parent: DataFrame
    parent_cols: tuple[str, ...]


def orphan_counts(checks: Sequence[ReferenceCheck]) -> DataFrame:
    """One row per check: ``orphan_rows`` (copies count) and ``orphan_keys`` (distinct references).

    A reference with any NULL part is not an orphan; codes match exactly.
    """
    parts = []
    for check in checks:
        keys = [f"_k{i}" for i in range(len(check.child_cols))]
        used = (
            check.child.select(*[F.col(c).alias(k) for c, k in zip(check.child_cols, keys)])
            .where(reduce(and_, [F.col(k).isNotNull() for k in keys]))
            .groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
        )
        known = check.parent.select(*[F.col(c).alias(k) for c, k in zip(check.parent_cols, keys)]).distinct()
        parts.append(
            used.join(known, keys, "left_anti").agg(
                F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("orphan_rows"),
                F.count(F.lit(1)).cast("bigint").alias("orphan_keys"),
            ).select(F.lit(check.name).alias("check_name"), "orphan_rows", "orphan_keys")
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def orphan_references(production: DataFrame, quality: DataFrame, orders: DataFrame, styles: DataFrame,
                      txns: DataFrame, purchases: DataFrame, employees: DataFrame, lines: DataFrame,
                      factories: DataFrame, items: DataFrame, suppliers: DataFrame,
                      buyers: DataFrame) -> DataFrame:
    """Orphaned references across the MIS sheets, one row per ``table.column`` check."""
    def check(name, child, child_cols, parent, parent_cols=None):
        return ReferenceCheck(name, child, tuple(child_cols), parent, tuple(parent_cols or child_cols))

    return orphan_counts([
        check("production_data.Order_ID", production, ["Order_ID"], orders),
        check("quality_data.Order_ID", quality, ["Order_ID"], orders),
        check("production_data.Line_ID", production, ["Factory_ID", "Line_ID"], lines),
        check("order_master.Style_ID", orders, ["Style_ID"], styles),
        check("style_master.Buyer_ID", styles, ["Buyer_ID"], buyers),
        check("inventory_transaction.Item_ID", txns, ["Item_ID"], items),
        check("purchase_data.Item_ID", purchases, ["Item_ID"], items),
        check("purchase_data.Supplier_ID", purchases, ["Supplier_ID"], suppliers),
        check("employee_master.Factory_ID", employees, ["Factory_ID"], factories),
    ])


def _orphan_sql(name: str, child: str, child_cols: Sequence[str], parent: str,
                parent_cols: Sequence[str] | None = None) -> str:
    parent_cols = parent_cols or child_cols
    present = " AND ".join(f"c.{c} IS NOT NULL" for c in child_cols)
    match = " AND ".join(f"p.{pc} = c.{cc}" for cc, pc in zip(child_cols, parent_cols))
    key = ", ".join(f"c.{c}" for c in child_cols)
    return (
        f"SELECT '{name}' AS check_name, CAST(COUNT(*) AS BIGINT) AS orphan_rows,\n"
        f"       CAST(COUNT(DISTINCT ({key})) AS BIGINT) AS orphan_keys\n"
        f"FROM {child} c WHERE {present} AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE {match})"
    )


# DuckDB SQL over the raw tables stating what the report returns; the tests compare against it.
ORPHAN_REFERENCES_SQL = "\nUNION ALL\n".join([
    _orphan_sql("production_data.Order_ID", "production_data", ["Order_ID"], "order_master"),
    _orphan_sql("quality_data.Order_ID", "quality_data", ["Order_ID"], "order_master"),
    _orphan_sql("production_data.Line_ID", "production_data", ["Factory_ID", "Line_ID"], "line_master"),
    _orphan_sql("order_master.Style_ID", "order_master", ["Style_ID"], "style_master"),
    _orphan_sql("style_master.Buyer_ID", "style_master", ["Buyer_ID"], "buyer_master"),
    _orphan_sql("inventory_transaction.Item_ID", "inventory_transaction", ["Item_ID"], "inventory_item_master"),
    _orphan_sql("purchase_data.Item_ID", "purchase_data", ["Item_ID"], "inventory_item_master"),
    _orphan_sql("purchase_data.Supplier_ID", "purchase_data", ["Supplier_ID"], "supplier_master"),
    _orphan_sql("employee_master.Factory_ID", "employee_master", ["Factory_ID"], "factory_master"),
])
