"""Reading the corpus tables and finding the folder that all executors share."""

from __future__ import annotations

import tempfile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which executors and driver share.

    Only a local session, whose executors live in the driver's process, may
    leave it unset: it then gets a new temporary folder.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    current = spark.sparkContext.getCheckpointDir()
    if not folder:
        folder = current
    if not folder:
        if not spark.sparkContext.master.startswith("local") or "cluster" in spark.sparkContext.master:
            raise RuntimeError("spark.checkpoint.dir is not set; point it at storage that all executors share")
        folder = tempfile.mkdtemp(prefix="plant-analytics-llm-")
    if not current:
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def kept(df: DataFrame) -> DataFrame:
    """``df`` computed once and written to the shared folder, so later steps and retries read it from there."""
    shared_folder(df.sparkSession)
    return df.checkpoint(eager=True)


def row_key() -> Column:
    """A 64-bit hash of ``doc_id`` and ``text``, which tells rows apart where ids are missing or repeated."""
    return F.xxhash64("doc_id", "text")


def beside(docs: DataFrame, **columns: Column) -> DataFrame:
    """``columns`` beside ``doc``, which holds each whole input row, so that no column of the input can clash with a new one.
    ``select("doc.*")`` gives the rows back."""
    return docs.select(F.struct("*").alias("doc"), *[value.alias(name) for name, value in columns.items()])


def without(docs: DataFrame, gone: DataFrame) -> DataFrame:
    """``docs`` without the rows whose ``row_key`` is in the only column of ``gone``."""
    return beside(docs, row=row_key()).join(gone.toDF("row").distinct(), "row", "left_anti").select("doc.*")
