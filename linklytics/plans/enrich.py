"""Request enrichment queries over ``<root>/<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linklytics.operators import enrich
from linklytics.sources import read_table


def classify_user_agents(spark: SparkSession, root: str) -> DataFrame:
    return enrich.classify_user_agents(read_table(spark, root, "redirect_requests"))


def detect_mobile(spark: SparkSession, root: str) -> DataFrame:
    return enrich.detect_mobile(read_table(spark, root, "redirect_requests"))


def client_ip(spark: SparkSession, root: str) -> DataFrame:
    return enrich.client_ip(read_table(spark, root, "redirect_requests"))


def geolocate_addresses(spark: SparkSession, root: str) -> DataFrame:
    return enrich.geolocate_addresses(read_table(spark, root, "redirect_requests"),
                                      read_table(spark, root, "geo_ranges"),
                                      read_table(spark, root, "country_names"))


def enrich_requests(spark: SparkSession, root: str) -> DataFrame:
    return enrich.enrich_requests(read_table(spark, root, "redirect_requests"),
                                  read_table(spark, root, "geo_ranges"),
                                  read_table(spark, root, "country_names"))


def extract_campaign_params(spark: SparkSession, root: str) -> DataFrame:
    return enrich.extract_campaign_params(read_table(spark, root, "links"))


def redirect_latency_by_hour(spark: SparkSession, root: str) -> DataFrame:
    return enrich.redirect_latency_by_hour(read_table(spark, root, "redirect_requests"))
