"""Click report queries over ``<root>/<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linklytics.operators import reports
from linklytics.operators.clicks import backfill_click_countries as _backfill
from linklytics.operators.clicks import compact_country_history
from linklytics.operators.clicks import dedupe_click_log as _dedupe
from linklytics.sources import read_table


def _links_clicks(spark: SparkSession, root: str):
    return read_table(spark, root, "links"), read_table(spark, root, "click_log")


def clicks_per_link(spark: SparkSession, root: str) -> DataFrame:
    return reports.clicks_per_link(*_links_clicks(spark, root))


def top_values_per_link(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_values_per_link(*_links_clicks(spark, root))


def link_overview(spark: SparkSession, root: str) -> DataFrame:
    return reports.link_overview(*_links_clicks(spark, root))


def owner_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.owner_summary(*_links_clicks(spark, root))


def link_details(spark: SparkSession, root: str) -> DataFrame:
    return reports.link_details(read_table(spark, root, "links"))


def link_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return reports.link_breakdown(*_links_clicks(spark, root))


def breakdown_shares(spark: SparkSession, root: str) -> DataFrame:
    return reports.breakdown_shares(reports.link_breakdown(*_links_clicks(spark, root)))


def breakdown_side_by_side(spark: SparkSession, root: str) -> DataFrame:
    return reports.breakdown_side_by_side(reports.link_breakdown(*_links_clicks(spark, root)))


def link_report(spark: SparkSession, root: str, owner: str | None = None, link: str | None = None) -> DataFrame:
    return reports.link_report(*_links_clicks(spark, root), username=owner, link_id=link)


def owner_report(spark: SparkSession, root: str, owner: str | None = None, sort: str | None = None) -> DataFrame:
    return reports.owner_report(*_links_clicks(spark, root), sort=sort, username=owner)


def answer_report_calls(spark: SparkSession, root: str) -> DataFrame:
    """Every caller and link of the change requests, taken as calls for that link's report."""
    return reports.answer_report_calls(read_table(spark, root, "link_changes"), *_links_clicks(spark, root))


def daily_clicks_per_link(spark: SparkSession, root: str) -> DataFrame:
    return reports.daily_clicks_per_link(*_links_clicks(spark, root))


def campaign_performance(spark: SparkSession, root: str) -> DataFrame:
    return reports.campaign_performance(*_links_clicks(spark, root))


def top_links_by_clicks(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_links_by_clicks(*_links_clicks(spark, root))


def link_activity_span(spark: SparkSession, root: str) -> DataFrame:
    return reports.link_activity_span(*_links_clicks(spark, root))


def owner_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return reports.owner_breakdown(*_links_clicks(spark, root))


def owner_link_inventory(spark: SparkSession, root: str) -> DataFrame:
    return reports.owner_link_inventory(read_table(spark, root, "links"),
                                        read_table(spark, root, "country_blocks"),
                                        read_table(spark, root, "link_expirations"))


def dedupe_click_log(spark: SparkSession, root: str) -> DataFrame:
    return _dedupe(read_table(spark, root, "click_log"))


def backfill_click_countries(spark: SparkSession, root: str) -> DataFrame:
    return _backfill(read_table(spark, root, "click_log"),
                     read_table(spark, root, "country_patches"))


def compact_change_history(spark: SparkSession, root: str) -> DataFrame:
    return compact_country_history(read_table(spark, root, "country_patches"))


def link_inventory_by_tag(spark: SparkSession, root: str) -> DataFrame:
    return reports.link_inventory_by_tag(*_links_clicks(spark, root))
