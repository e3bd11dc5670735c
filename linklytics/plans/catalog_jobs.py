"""Catalog queries over ``<root>/<table>.parquet``: creation, changes and checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linklytics.operators import catalog
from linklytics.sources import read_table
from linklytics.sources.tables import read_tables

PARSED_COLUMNS = ["request_id", "error", "long_url", "name", "tag", "description", "http_status",
                  "qr_code", "expires_at", "has_password", "not_found_url", "android_deep_link",
                  "ios_deep_link", "play_store_link", "mobile_url", "desktop_url", "country_block",
                  "campaign"]


def _parsed(spark: SparkSession, root: str) -> DataFrame:
    return catalog.parse_link_submissions(read_table(spark, root, "link_submissions"))


def parse_link_submissions(spark: SparkSession, root: str) -> DataFrame:
    return _parsed(spark, root).select(*PARSED_COLUMNS)


def attribute_owners(spark: SparkSession, root: str) -> DataFrame:
    return catalog.attribute_owners(read_table(spark, root, "link_submissions"),
                                    read_table(spark, root, "user_sessions"))


def assign_short_codes(spark: SparkSession, root: str) -> DataFrame:
    return catalog.assign_short_codes(catalog.accepted(_parsed(spark, root)),
                                      read_table(spark, root, "links"))


def link_flags(spark: SparkSession, root: str) -> DataFrame:
    return catalog.link_flags(_parsed(spark, root))


def link_campaigns(spark: SparkSession, root: str) -> DataFrame:
    return catalog.link_campaigns(_parsed(spark, root))


def link_country_blocks(spark: SparkSession, root: str) -> DataFrame:
    return catalog.link_country_blocks(_parsed(spark, root))


def create_links_from_submissions(spark: SparkSession, root: str) -> DataFrame:
    return catalog.create_links(read_table(spark, root, "link_submissions"),
                                read_table(spark, root, "user_sessions"),
                                read_table(spark, root, "links")).results


def update_link_destinations(spark: SparkSession, root: str) -> DataFrame:
    return catalog.update_link_destinations(read_table(spark, root, "links"),
                                            read_table(spark, root, "link_changes"))


def delete_links_cascade(spark: SparkSession, root: str) -> DataFrame:
    return catalog.delete_links_cascade(
        read_table(spark, root, "links"), read_table(spark, root, "link_changes"),
        read_table(spark, root, "click_log"), read_table(spark, root, "link_expirations"),
        read_table(spark, root, "country_blocks")).results


def refresh_link_catalog(spark: SparkSession, root: str) -> DataFrame:
    return catalog.refresh_link_catalog(read_table(spark, root, "links"),
                                        read_table(spark, root, "link_changes"))


def check_constraints(spark: SparkSession, root: str) -> DataFrame:
    return catalog.check_constraints(read_table(spark, root, "links"),
                                     read_table(spark, root, "click_log"),
                                     read_table(spark, root, "link_expirations"),
                                     read_table(spark, root, "country_blocks"))


def session_link_activity(spark: SparkSession, root: str) -> DataFrame:
    return catalog.session_link_activity(read_table(spark, root, "link_submissions"),
                                         read_table(spark, root, "user_sessions"))


def current_link_catalog(spark: SparkSession, root: str) -> DataFrame:
    return catalog.catalog_listing(catalog.current_catalog(
        *read_tables(spark, root, "links", "link_submissions", "user_sessions", "link_changes")))


def destination_history(spark: SparkSession, root: str) -> DataFrame:
    return catalog.destination_history(*read_tables(spark, root, "links", "link_changes", "click_log"))
