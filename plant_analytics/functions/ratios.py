"""Exact ratios, means and roundings shared by the reports.

Percentages are computed in decimal, never in double, and rounded with halves
away from zero, the way a SQL database rounds numerics. Spark's ``round`` on a
decimal is HALF_UP, which is exactly "away from zero" for both signs.

With ``bigint`` sums as operands the quotient keeps 14 decimal places, so
``201 * 100 / 20000`` is exactly ``1.005`` and rounds to ``1.01``. Widening the
operands to a large decimal first would cut the quotient to 6 places and round
twice, which is why the helpers keep the operands at their natural width.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

ColumnLike = Column | str

_HUNDRED = Decimal("100.0")


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _exact(c: Column) -> Column:
    """The column as an exact decimal: integers widen to decimal, decimals stay.

    Spark divides integers in double, so every operand of a division passes
    through here. Adding a decimal zero promotes a bigint to decimal(21,0)
    and leaves a decimal's scale unchanged.
    """
    return c + F.lit(Decimal("0"))


def raw_pct(a: ColumnLike, b: ColumnLike) -> Column:
    """``a * 100 / b`` in exact decimal, NULL when ``b`` is 0 or NULL."""
    return F.try_divide(_col(a) * F.lit(_HUNDRED), _col(b))


def pct(a: ColumnLike, b: ColumnLike, places: int = 2) -> Column:
    """``raw_pct`` rounded to ``places`` with halves away from zero, as decimal(38, places)."""
    return F.round(raw_pct(a, b), places).cast(T.DecimalType(38, places))


def exact_quotient(a: ColumnLike, b: ColumnLike, places: int) -> Column:
    """``a / b`` in exact decimal, rounded to ``places`` halves away from zero; NULL for b 0 or NULL."""
    return F.round(F.try_divide(_exact(_col(a)), _exact(_col(b))), places).cast(T.DecimalType(38, places))


def exact_mean(c: ColumnLike, places: int) -> Column:
    """Mean of the non-NULL values, exact in decimal, rounded to ``places``.

    Spark's ``avg`` of a bigint is a double and of a decimal keeps only four
    more places, so a mean close to a rounding tie could round the wrong
    way; sum over count in decimal avoids both.
    """
    col = _col(c)
    return exact_quotient(F.sum(_exact(col)), F.count(col), places)


def round_money(c: ColumnLike, places: int = 2) -> Column:
    """Round a decimal amount with halves away from zero, as decimal(38, places)."""
    return F.round(_col(c), places).cast(T.DecimalType(38, places))


def limit_value(value: float | int | Decimal) -> Column:
    """A threshold as an exact decimal literal, so ratio tests never go through double."""
    return F.lit(Decimal(str(value)))
