"""Queries about visitors, sites, previews and repairs over ``<root>/<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linklytics.operators import history, redirects, repair, traffic, visits
from linklytics.plans.redirects import resolved_requests
from linklytics.plans.reports import backfill_click_countries
from linklytics.sources.tables import read_table, read_tables


def visitor_sessions(spark: SparkSession, root: str) -> DataFrame:
    return visits.visitor_sessions(resolved_requests(spark, root))


def genuine_clicks_per_link(spark: SparkSession, root: str) -> DataFrame:
    needs = (redirects.ADDRESS, redirects.DEVICE, redirects.AGENT)
    return visits.genuine_clicks_per_link(resolved_requests(spark, root, needs=needs))


def password_guess_runs(spark: SparkSession, root: str) -> DataFrame:
    return visits.password_guess_runs(resolved_requests(spark, root))


def destination_sites(spark: SparkSession, root: str) -> DataFrame:
    return traffic.destination_sites(resolved_requests(spark, root))


def preview_at_click(spark: SparkSession, root: str) -> DataFrame:
    return history.preview_at_click(*read_tables(spark, root, "links", "link_changes", "click_log", "page_snapshots"))


def repair_link_catalog(spark: SparkSession, root: str) -> DataFrame:
    return repair.repair_catalog(*read_tables(spark, root, "links", "link_expirations", "country_blocks")).links


def restore_click_history(spark: SparkSession, root: str) -> DataFrame:
    rebuilt = redirects.build_click_log(resolved_requests(spark, root, needs=redirects.CLICK_NEEDS))
    return repair.restore_clicks(rebuilt, backfill_click_countries(spark, root), read_table(spark, root, "archived_clicks"))
