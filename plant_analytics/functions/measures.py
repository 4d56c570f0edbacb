"""Figures that a report adds up, taken from sheet rows or from totals of them.

Totals keep the names of the summed columns, so a report that only adds up runs on
either. Figures that a sheet has no column for, such as the number of rows, get a
column of their own in the totals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def measure(df: DataFrame, name: str, of_row: Column) -> Column:
    """The column ``name`` where ``df`` holds totals, and ``of_row`` where it holds single rows."""
    return F.col(name) if name in df.columns else of_row


def flag(condition: Column) -> Column:
    """1 where ``condition`` holds, else 0."""
    return F.when(condition, 1).otherwise(0)
