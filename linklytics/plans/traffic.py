"""Queries about the origin, fading and loss of clicks over ``<root>/<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linklytics.operators import traffic
from linklytics.plans.redirects import resolved_requests
from linklytics.sources import read_table
from linklytics.sources.tables import read_tables


def referrer_hosts_per_link(spark: SparkSession, root: str) -> DataFrame:
    return traffic.referrer_hosts_per_link(*read_tables(spark, root, "links", "click_log", "archived_clicks"))


def qr_scan_share(spark: SparkSession, root: str) -> DataFrame:
    return traffic.qr_scan_share(*read_tables(spark, root, "links", "click_log"))


def click_decay_by_cohort(spark: SparkSession, root: str) -> DataFrame:
    return traffic.click_decay_by_cohort(*read_tables(spark, root, "links", "click_log", "archived_clicks"))


def lost_click_audit(spark: SparkSession, root: str) -> DataFrame:
    return traffic.lost_click_audit(read_table(spark, root, "redirect_requests"), resolved_requests(spark, root),
                                    read_table(spark, root, "click_log"))


def click_bursts(spark: SparkSession, root: str) -> DataFrame:
    return traffic.click_bursts(*read_tables(spark, root, "links", "click_log"))


def code_typo_suggestions(spark: SparkSession, root: str) -> DataFrame:
    return traffic.code_typo_suggestions(*read_tables(spark, root, "redirect_requests", "links"))


def campaign_rollup(spark: SparkSession, root: str) -> DataFrame:
    return traffic.campaign_rollup(*read_tables(spark, root, "links", "click_log"))
