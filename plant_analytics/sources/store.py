"""Publishing tables so that a rerun replaces them whole and a stopped run leaves nothing half-written.

A published table is a sequence of versions. Each write goes to a fresh
folder ``<root>/<name>/v-<stamp>-<id>`` and, only once Spark has committed all
of its files, one row naming that folder is appended to the commit log
``<root>/_commits/<name>``. Readers take the newest committed version, so a
run that stops midway leaves at most an uncommitted folder that nobody reads,
and a rerun simply commits a newer version. Nothing is ever deleted: earlier
versions stay readable until an operator's retention policy removes them.

Appended increments (``append_increment``) work the same way, except that
readers union every committed increment instead of taking the newest. A table
kept in parts (``publish_parts``) is a set of increments tagged by part, of
which the newest per part counts, so a writer replaces only parts it changed.

Outputs default to a folder under the session's ``spark.checkpoint.dir``,
which on a cluster names shared storage that every executor can reach.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_COMMIT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("committed_at", T.TimestampType()),
    T.StructField("tag", T.StringType()),
    T.StructField("high_mark", T.TimestampType()),
])


class NothingPublished(LookupError):
    """No committed version of the table exists yet."""


def shared_root(spark: SparkSession, *parts: str) -> str:
    """A folder under ``spark.checkpoint.dir`` for this library's outputs."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage or pass an output folder")
    return "/".join([base.rstrip("/"), "plant_analytics", *[p.strip("/") for p in parts if p]])


def _new_folder(root: str, name: str) -> str:
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{root.rstrip('/')}/{name}/v-{stamp}-{uuid.uuid4().hex[:8]}"


def _write_counted(df: DataFrame, path: str, mark_column: str | None = None) -> tuple[int, object]:
    """Write ``df`` to a new folder; return its row count and the max of ``mark_column``,
    both observed during the write itself rather than by another pass."""
    seen = Observation()
    metrics = [F.count(F.lit(1)).alias("rows")]
    if mark_column:
        metrics.append(F.max(mark_column).alias("mark"))
    df.observe(seen, *metrics).write.mode("errorifexists").parquet(path)
    got = seen.get
    return int(got["rows"]), got.get("mark")


def _commit_all(spark: SparkSession, root: str, name: str, entries: list[tuple]) -> None:
    """Append (path, rows, tag, mark) entries to the log in one file, so readers see all of them or none."""
    now = dt.datetime.now(dt.timezone.utc)
    log = spark.createDataFrame([(name, path, rows, now, tag, mark) for path, rows, tag, mark in entries], _COMMIT_SCHEMA)
    log.coalesce(1).write.mode("append").parquet(f"{root.rstrip('/')}/_commits/{name}")


def _commit(spark: SparkSession, root: str, name: str, path: str, rows: int, tag: str | None,
            mark: object = None) -> int:
    _commit_all(spark, root, name, [(path, rows, tag, mark)])
    return rows


def publish(df: DataFrame, root: str, name: str, tag: str | None = None) -> tuple[str, int]:
    """Write ``df`` as the new current version of table ``name``; return its folder and row count.

    The row count is observed while the rows are written, so it is the number
    of rows stored without a second pass over them.
    """
    path = _new_folder(root, name)
    rows, _ = _write_counted(df, path)
    return path, _commit(df.sparkSession, root, name, path, rows, tag)


def _exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked of the Hadoop file system that serves it.

    Checking first keeps a missing log from failing a query, which Spark would
    otherwise report through its query listeners."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path)


def commits(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The commit log of table ``name`` (one row per committed version or increment)."""
    log = f"{root.rstrip('/')}/_commits/{name}"
    if not _exists(spark, log):
        return spark.createDataFrame([], _COMMIT_SCHEMA)
    try:
        return spark.read.schema(_COMMIT_SCHEMA).parquet(log)
    except Exception as exc:  # the log folder vanished between the check and the read
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], _COMMIT_SCHEMA)
        raise


def current_path(spark: SparkSession, root: str, name: str) -> str:
    """Folder of the newest committed version of ``name``."""
    latest = commits(spark, root, name).orderBy(F.col("committed_at").desc(), F.col("path").desc()).limit(1).collect()
    if not latest:
        raise NothingPublished(f"no committed version of {name!r} under {root}")
    return latest[0]["path"]


def read_current(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The newest committed version of table ``name``."""
    return spark.read.parquet(current_path(spark, root, name))


def append_increment(df: DataFrame, root: str, name: str, tag: str | None = None,
                     mark_column: str | None = None) -> tuple[str, int]:
    """Commit ``df`` as one more increment of the append-only table ``name``.

    With ``mark_column`` the increment's largest value of that column is kept
    in the commit log, so a loader finds its high-water mark without scanning
    the table (see ``high_mark``).
    """
    path = _new_folder(root, name)
    rows, mark = _write_counted(df, path, mark_column)
    return path, _commit(df.sparkSession, root, name, path, rows, tag, mark)


def publish_parts(df: DataFrame, root: str, name: str, part: str) -> None:
    """Replace the parts of table ``name`` that ``df`` has rows of; other parts stay as they are.

    ``part`` is a whole-number column that tells each row's part. It is not stored with the rows.
    """
    spark, path = df.sparkSession, _new_folder(root, name)
    df.hint("rebalance", part).write.mode("errorifexists").partitionBy(part).parquet(path)
    # Counting by the partition column reads file footers only.
    sizes = spark.read.schema(df.schema).parquet(path).groupBy(part).count().collect()
    if sizes:
        _commit_all(spark, root, name, [(f"{path}/{part}={r[part]}", r["count"], str(r[part]), None) for r in sizes])


def high_mark(spark: SparkSession, root: str, name: str):
    """The largest mark recorded by any committed increment of ``name``, or None."""
    return commits(spark, root, name).agg(F.max("high_mark")).first()[0]


def read_increments(spark: SparkSession, root: str, name: str, schema: T.StructType,
                    tags: list[str] | None = None) -> DataFrame:
    """All committed increments of ``name`` as one DataFrame (empty with ``schema`` if none).

    When several increments carry the same tag (a unit of work replayed after
    a failure), only the newest of them counts. With ``tags``, only increments
    carrying one of them are read.
    """
    log = commits(spark, root, name)
    if tags is not None:
        log = log.where(F.col("tag").isin(tags))
    newest = (
        log.withColumn("_tag", F.coalesce(F.col("tag"), F.col("path")))
        .groupBy("_tag").agg(F.max_by("path", "committed_at").alias("path"))
    )
    paths = [r["path"] for r in newest.collect()]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)
