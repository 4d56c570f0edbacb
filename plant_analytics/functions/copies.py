"""Dropping re-sent copies from fact sheets whose rows sharing a key are exact copies.

Because such copies agree in every column, a distinct over the key and the
columns a report reads leaves exactly one row per key. Spark plans it as a
hash aggregation with a map-side pass that removes most copies before the
shuffle; ``dropDuplicates(key)`` instead carries ``first()`` over every
other column, which for text columns falls back to a sort-based aggregation
over the whole sheet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def once_per_key(df: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """The ``keys`` and ``columns`` of ``df``, one row per key (copies share every column)."""
    return df.select(*keys, *[c for c in columns if c not in keys]).distinct()
