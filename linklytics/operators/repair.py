"""Repairs: a catalog that agrees with its side tables, and a click history without gaps."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linklytics.functions.values import blank_to_null, is_set, utc_date
from linklytics.operators.clicks import CLICK_COLUMNS, distinct_clicks
from linklytics.operators.frames import written_once
from linklytics.operators.redirects import block_pairs, link_settings

# Optional texts of a link in which '' means that nothing is set.
OPTIONAL_TEXTS = ["username", "link_name", "link_tag", "link_description", "password_hash", "android_deep_link",
                  "play_store_link", "ios_deep_link", "mobile_url", "desktop_url"]
LINK_DAY = ["link_id", "click_date"]


@dataclass
class RepairedCatalog:
    links: DataFrame               # the catalog's columns and blocked_countries
    country_blocks: DataFrame      # link_id, country_code; clean, each pair once
    orphan_blocks: DataFrame       # stored blocks whose link doesn't exist
    orphan_expirations: DataFrame  # stored deadlines whose link doesn't exist


def repair_catalog(links: DataFrame, link_expirations: DataFrame, country_blocks: DataFrame) -> RepairedCatalog:
    """Bring flags, deadlines, fallbacks and block lists of all links into agreement with the side tables.

    The stored flags play no part. A repaired catalog stays the same when it is
    repaired again, and redirects resolve as before.
    """
    pairs = block_pairs(country_blocks)
    lists = pairs.groupBy("link_id").agg(F.sort_array(F.collect_set("code")).alias("blocked_countries"))
    settings = link_settings(links, link_expirations).select("link_id", F.col("expires_at").alias("_expires"), F.col("fallback_url").alias("_fallback"),
                                                             F.col("http_status").alias("_status"))
    joined = links.join(settings, "link_id").join(lists, "link_id", "left")
    repaired = {
        "expires_at": F.col("_expires"), "not_found_url": F.col("_fallback"), "http_status": F.col("_status"),
        "has_country_block": F.col("blocked_countries").isNotNull(), "has_device_redirect": is_set("mobile_url") | is_set("desktop_url"),
        **{name: blank_to_null(name) for name in OPTIONAL_TEXTS}}
    known = links.select("link_id")
    return RepairedCatalog(
        joined.select(*[repaired.get(c, F.col(c)).alias(c) for c in links.columns],
                      F.coalesce("blocked_countries", F.array().cast("array<string>")).alias("blocked_countries")),
        pairs.join(known, "link_id", "left_semi").select("link_id", F.col("code").alias("country_code")),
        country_blocks.join(known, "link_id", "left_anti"), link_expirations.join(known, "link_id", "left_anti"))


def restore_clicks(rebuilt: DataFrame, click_log: DataFrame, archived_clicks: DataFrame) -> DataFrame:
    """The whole click history, with clicks from the request log wherever that proves more than were stored.

    ``rebuilt`` are the clicks that the request log gives, ``click_log`` the stored
    ones with their countries, one row each. For each link and UTC date, the
    larger number wins as a whole; stored clicks win a tie. ``origin`` is
    ``rebuilt``, ``stored`` or ``archived``.
    """
    dated = lambda df, origin: df.withColumn("origin", F.lit(origin)).withColumn("click_date", utc_date("clicked_at"))
    made = dated(written_once(rebuilt), "rebuilt")
    archived = distinct_clicks(archived_clicks, "link_id", "clicked_at", "referrer")
    stored = dated(click_log, "stored").unionByName(dated(archived, "archived"), allowMissingColumns=True)
    signed = made.groupBy(*LINK_DAY).agg(F.count("*").alias("more")).unionByName(
        stored.groupBy(*LINK_DAY).agg((-F.count("*")).alias("more")))
    # Only links and dates with losses are listed; all others keep what is stored.
    losses = written_once(signed.groupBy(*LINK_DAY).agg(F.sum("more").alias("more")).where("more > 0").select(*LINK_DAY))
    return made.join(losses, LINK_DAY, "left_semi").unionByName(stored.join(losses, LINK_DAY, "left_anti")).select("origin", *CLICK_COLUMNS)
