"""Approximate click queries over ``<root>/<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linklytics.operators import sketches
from linklytics.sources import read_table


def approx_unique_visitors_per_link(spark: SparkSession, root: str) -> DataFrame:
    return sketches.approx_unique_visitors_per_link(read_table(spark, root, "links"),
                                                    read_table(spark, root, "click_log"))


def approx_daily_unique_visitors(spark: SparkSession, root: str) -> DataFrame:
    return sketches.approx_daily_unique_visitors(read_table(spark, root, "links"),
                                                 read_table(spark, root, "click_log"))


def approx_referrer_heavy_hitters(spark: SparkSession, root: str) -> DataFrame:
    return sketches.approx_referrer_heavy_hitters(read_table(spark, root, "links"),
                                                  read_table(spark, root, "click_log"))


def delay_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return sketches.delay_quantiles(sketches.daily_delay_sketches(read_table(spark, root, "redirect_requests")))
