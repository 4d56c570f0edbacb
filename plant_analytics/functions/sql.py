"""SQL fragments for the DuckDB queries kept beside each report as its test oracle.

DuckDB divides in double, so exact percentages are written in integer
arithmetic: ``round(a * 100 / b, 2)`` with halves away from zero is
``sign(a) * sign(b) * floor((|a| * 20000 + |b|) / (2 |b|))`` hundredths.
"""

from __future__ import annotations


def pct_sql(a: str, b: str, scale: int = 0) -> str:
    """Exact ``round(a * 100 / b, 2)`` as DECIMAL(38,2); NULL when b is 0 or NULL.

    ``scale`` is the number of decimal places of the operands (2 for hours),
    which are first turned into integers; the ratio does not change.
    """
    mult = f" * {10 ** scale}" if scale else ""
    x = f"CAST(({a}){mult} AS HUGEINT)"
    y = f"CAST(({b}){mult} AS HUGEINT)"
    return (
        f"(CAST(sign({x}) * sign({y}) * ((abs({x}) * 20000 + abs({y})) // (2 * nullif(abs({y}), 0)))"
        f" AS DECIMAL(38,0)) * 0.01)"
    )


def pct_compare_sql(a: str, b: str, op: str, limit: int) -> str:
    """Exact test of the unrounded ``a * 100 / b  <op>  limit``; NULL when b is 0 or NULL."""
    x = f"CAST(({a}) AS HUGEINT) * 100"
    y = f"CAST(({b}) AS HUGEINT)"
    flipped = {"<": ">", ">": "<", "<=": ">=", ">=": "<="}[op]
    return (
        f"(CASE WHEN {y} > 0 THEN {x} {op} {limit} * {y} "
        f"WHEN {y} < 0 THEN {x} {flipped} {limit} * {y} END)"
    )


def quotient_sql(a: str, b: str, places: int, scale: int = 0) -> str:
    """Exact ``round(a / b, places)`` halves away from zero, as DECIMAL(38, places)."""
    f = 10 ** places
    mult = f" * {10 ** scale}" if scale else ""
    x = f"CAST(({a}){mult} AS HUGEINT)"
    y = f"CAST(({b}){mult} AS HUGEINT)"
    unit = "1" if places == 0 else "0." + "0" * (places - 1) + "1"
    return (
        f"(CAST(sign({x}) * sign({y}) * ((abs({x}) * {2 * f} + abs({y})) // (2 * nullif(abs({y}), 0)))"
        f" AS DECIMAL(38,0)) * {unit})"
    )
