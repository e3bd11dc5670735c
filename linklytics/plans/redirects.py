"""Redirect resolution queries over ``<root>/<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linklytics.operators import redirects as rd
from linklytics.sources import read_table


def resolved_requests(spark: SparkSession, root: str, links: DataFrame | None = None,
                      needs: tuple[str, ...] = (rd.ADDRESS, rd.DEVICE)) -> DataFrame:
    """The full resolution of the request log against the catalog (or ``links``)."""
    return rd.resolve(read_table(spark, root, "redirect_requests"),
                      links if links is not None else read_table(spark, root, "links"),
                      read_table(spark, root, "link_expirations"),
                      read_table(spark, root, "country_blocks"),
                      read_table(spark, root, "geo_ranges"),
                      read_table(spark, root, "country_names"), needs=needs)


def link_rules(spark: SparkSession, root: str, *needs: str) -> DataFrame:
    """Resolution by the links' own settings alone, for steps that don't depend on the visitor's country."""
    return rd.resolve(read_table(spark, root, "redirect_requests"), read_table(spark, root, "links"),
                      read_table(spark, root, "link_expirations"), None, None, None, needs=needs)


def extract_link_codes(spark: SparkSession, root: str) -> DataFrame:
    return rd.extract_link_codes(read_table(spark, root, "redirect_requests"))


def lookup_links(spark: SparkSession, root: str) -> DataFrame:
    return rd.lookup_links(link_rules(spark, root))


def apply_expiry(spark: SparkSession, root: str) -> DataFrame:
    return rd.apply_expiry(link_rules(spark, root))


def apply_country_block(spark: SparkSession, root: str) -> DataFrame:
    return rd.apply_country_block(resolved_requests(spark, root))


def apply_password_gate(spark: SparkSession, root: str) -> DataFrame:
    return rd.apply_password_gate(link_rules(spark, root))


def route_by_device(spark: SparkSession, root: str) -> DataFrame:
    return rd.route_by_device(link_rules(spark, root, rd.DEVICE))


def resolve_redirects(spark: SparkSession, root: str) -> DataFrame:
    return rd.resolve_redirects(resolved_requests(spark, root))


def build_click_log(spark: SparkSession, root: str) -> DataFrame:
    return rd.build_click_log(resolved_requests(spark, root, needs=rd.CLICK_NEEDS))


def outcome_counts_per_link(spark: SparkSession, root: str) -> DataFrame:
    return rd.outcome_counts_per_link(resolved_requests(spark, root))


def blocked_requests_by_country(spark: SparkSession, root: str) -> DataFrame:
    return rd.blocked_requests_by_country(resolved_requests(spark, root))


def password_failures_by_client(spark: SparkSession, root: str) -> DataFrame:
    return rd.password_failures_by_client(resolved_requests(spark, root))


def unknown_code_requests(spark: SparkSession, root: str) -> DataFrame:
    return rd.unknown_code_requests(resolved_requests(spark, root))


def routing_target_mix(spark: SparkSession, root: str) -> DataFrame:
    return rd.routing_target_mix(resolved_requests(spark, root))


def rule_change_impact(spark: SparkSession, root: str) -> DataFrame:
    from linklytics.operators.catalog import refresh_link_catalog
    links = read_table(spark, root, "links")
    after = refresh_link_catalog(links, read_table(spark, root, "link_changes"))
    return rd.rule_change_impact(read_table(spark, root, "redirect_requests"), links, after,
                                 read_table(spark, root, "link_expirations"),
                                 read_table(spark, root, "country_blocks"),
                                 read_table(spark, root, "geo_ranges"),
                                 read_table(spark, root, "country_names"))


def expired_link_traffic(spark: SparkSession, root: str) -> DataFrame:
    return rd.expired_link_traffic(resolved_requests(spark, root))
