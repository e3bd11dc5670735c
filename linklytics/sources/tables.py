"""Typed scans.

A table lives at ``<root>/<name>.parquet``, a file or a folder of files. The
scan always applies the declared schema, so Catalyst can prune columns and
push filters into the Parquet reader.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from linklytics.sources.schemas import SCHEMAS


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one table of the catalog with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def read_tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, root, name) for name in names]


def read_stream(spark: SparkSession, folder: str, name: str,
                files_per_trigger: int | None = None) -> DataFrame:
    """Read a landing folder of Parquet files as a stream with the table's schema."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder)
