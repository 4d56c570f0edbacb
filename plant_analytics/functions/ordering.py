"""Sort keys with the NULL placement of a SQL database.

A database sorts NULL as the largest value: last when ascending, first when
descending. Spark's defaults are the opposite, so every report states its
NULL order through these helpers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def desc(name: str) -> Column:
    """Descending, NULL first."""
    return F.col(name).desc_nulls_first()


def asc(name: str) -> Column:
    """Ascending, NULL last."""
    return F.col(name).asc_nulls_last()
