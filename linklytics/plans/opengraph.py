"""Page metadata queries over ``<root>/<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linklytics.operators import opengraph as og
from linklytics.sources import read_table


def meta_tags(spark: SparkSession, root: str) -> DataFrame:
    return og.meta_tags(read_table(spark, root, "page_snapshots"))


def og_properties(spark: SparkSession, root: str) -> DataFrame:
    return og.og_properties(read_table(spark, root, "page_snapshots"))


def og_locales(spark: SparkSession, root: str) -> DataFrame:
    return og.og_locales(read_table(spark, root, "page_snapshots"))


def og_media(spark: SparkSession, root: str) -> DataFrame:
    return og.og_media(read_table(spark, root, "page_snapshots"))


def page_previews(spark: SparkSession, root: str) -> DataFrame:
    return og.page_previews(read_table(spark, root, "page_snapshots"))


def autofill_links(spark: SparkSession, root: str) -> DataFrame:
    return og.autofill_links(read_table(spark, root, "links"), read_table(spark, root, "page_snapshots"))
