"""Small documents made up for the tests, odd rows included, and plain-Python versions of what operators count."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, item_id string, block int, copy int"


def frame(spark: SparkSession, texts: list, source=lambda k: f"s{k % 3}") -> DataFrame:
    """Documents numbered from 0; the last columns only clash with names that operators use themselves."""
    rows = [(k, t, "en" if k % 2 else None, source(k), None if t is None else len(t), "x", 1, 2) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def odd(spark: SparkSession) -> DataFrame:
    """NULLs in every column, empty and blank texts, repeated rows and one long text."""
    long_text = " ".join(f"w{k % 977}" for k in range(30_000))
    rows = [(None, "a b c", None, None, None, None, None, None), (1, None, None, None, None, None, None, None),
            (2, "", "", "", 0, "", 0, 0), (3, " \t\n", "en", "s", 3, "", 0, 0), (4, long_text, "en", "s", 1, "", 0, 0)]
    return spark.createDataFrame(rows + [(5, "one two three four five six", "en", "s", 1, "", 0, 0)] * 2, SCHEMA)


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdeilnorst") for _ in range(rng.randint(2, 7))) for _ in range(words))


def split(text) -> list[str]:
    """Words between ASCII white space."""
    return [w.decode() for w in (text or "").encode().split()]


def lower(text) -> list[str]:
    return [w.decode() for w in (text or "").encode().lower().split()]


def shingle_set(text, width: int) -> set:
    words = lower(text)
    return {tuple(words[k:k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()
