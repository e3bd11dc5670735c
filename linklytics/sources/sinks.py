"""Sinks: JSON documents, new snapshots and idempotent appends.

No sink overwrites or removes an existing path: snapshots go to a new
location, and appends are made idempotent by what they skip, not by what
they delete.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linklytics.functions.values import utc_date


def export_json(documents: DataFrame, path: str) -> None:
    """One JSON document per row, NULL fields and empty arrays kept."""
    documents.write.mode("errorifexists").option("ignoreNullFields", "false").json(path)


def write_snapshot(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write a table snapshot to a new location; an existing path is an error."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_click_log(clicks: DataFrame, path: str) -> None:
    """Write clicks as a new log partitioned by UTC date of clicked_at."""
    write_snapshot(clicks.withColumn("click_date", utc_date("clicked_at")), path, ["click_date"])


def append_clicks(clicks: DataFrame, path: str, existing: DataFrame | None = None) -> int:
    """Append clicks to a date-partitioned log, skipping click ids it already holds.

    Only the date partitions the new clicks fall in are read for the check, so
    a rerun or a retry after a partial write appends no click twice. Returns
    the number of rows appended.
    """
    dated = clicks.withColumn("click_date", utc_date("clicked_at"))
    if existing is not None:
        dates = [r[0] for r in dated.select("click_date").distinct().collect()]
        held = existing.where(F.col("click_date").isin(dates)).select("click_id")
        dated = dated.join(held, "click_id", "left_anti")
    dated = dated.persist()
    n = dated.count()
    if n:
        dated.write.mode("append").partitionBy("click_date").parquet(path)
    dated.unpersist()
    return n
