"""Append-only changelogs of absolute values, and their current state.

A changelog grows with every micro-batch. ``compact`` writes the current rows
of all batches but the last into a folder beside them; once that copy is
complete, readers take it and skip the batches it replaces, whose files may
then be removed.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH = "batch"
COMPACTED = "_compacted"
COMPACT_EVERY = 10
# Files of each partition in a compacted copy.
PARTS = 8


def append_batch(batch: DataFrame, path: str, batch_id: int, *partitions: str) -> None:
    """Append one micro-batch's rows under ``batch=<id>``, below further ``partitions``.

    A batch that is replayed after a failure writes the same absolute values
    again; readers collapse them, so nothing has to be removed.
    """
    batch.withColumn(BATCH, F.lit(int(batch_id)).cast("long")).write.mode("append") \
        .partitionBy(*partitions, BATCH).parquet(path)


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a table has any data file; a run without rows leaves a folder without one."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return False
    files = fs.listFiles(root, True)
    while files.hasNext():
        if files.next().getPath().getName().startswith("part-"):
            return True
    return False


def _compacted(spark: SparkSession, path: str) -> tuple[str, int] | None:
    """The newest complete compacted copy and the last batch in it."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(join_path(path, COMPACTED))
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return None
    complete = [f.getPath() for f in fs.listStatus(root) if fs.exists(jvm.org.apache.hadoop.fs.Path(f.getPath(), "_SUCCESS"))]
    if not complete:
        return None
    newest = max(complete, key=lambda f: f.getName())
    return newest.toString(), int(newest.getName().split("-")[0])


def read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The rows of a changelog with their batch numbers; none while nothing has been written."""
    full = f"{schema}, {BATCH} bigint"
    if not exists(spark, path):
        return spark.createDataFrame([], full)
    log, copy = spark.read.schema(full).parquet(path), _compacted(spark, path)
    if copy is None:
        return log
    folder, until = copy
    return spark.read.schema(full).parquet(folder).unionByName(log.where(F.col(BATCH) > until).select(*log.columns))


def compact(spark: SparkSession, path: str, group: list[str], schema: str, *partitions: str) -> None:
    """Write the rows of each ``group``'s latest batch as a compacted copy, for readers to use instead of all batches.

    The last batch stays out, since a stream that restarts may write it again.
    """
    log = read(spark, path, schema)
    newest = log.agg(F.max(BATCH)).first()[0]
    if newest:
        until = newest - 1
        rows = _latest_rows(log.where(F.col(BATCH) <= until), group)
        if partitions:
            rows = rows.repartition(*partitions, F.pmod(F.xxhash64(*group), F.lit(PARTS)))
        rows.write.partitionBy(*partitions).parquet(join_path(path, COMPACTED, f"{until:020d}-{uuid.uuid4().hex}"))


def compact_at_times(spark: SparkSession, batch_id: int, path: str, group: list[str], schema: str, *partitions: str) -> None:
    """``compact`` before every COMPACT_EVERY-th batch, so that no batch reads more than the current rows and a few batches."""
    if batch_id and batch_id % COMPACT_EVERY == 0:
        compact(spark, path, group, schema, *partitions)


def _latest_rows(log: DataFrame, group: list[str]) -> DataFrame:
    last = log.groupBy(*group).agg(F.max(BATCH).alias("_last"))
    return log.join(last, group).where(F.col(BATCH) == F.col("_last")).select(*log.columns).distinct()


def latest(log: DataFrame, keys: list[str]) -> DataFrame:
    """The latest value of every key in the rows of a changelog."""
    values = [c for c in log.columns if c not in keys and c != BATCH]
    newest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH)).alias("_v"))
    return newest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def current(spark: SparkSession, path: str, keys: list[str], schema: str) -> DataFrame:
    """The latest value of every key in the changelog at ``path``."""
    return latest(read(spark, path, schema), keys)


def current_groups(spark: SparkSession, path: str, group: list[str], schema: str) -> DataFrame:
    """Rows of the latest batch of every group (for lists rewritten as a whole)."""
    return _latest_rows(read(spark, path, schema), group).drop(BATCH)


def join_path(*parts: str) -> str:
    return os.path.join(*parts)
