"""The stored click log: one row per click, restricted to known links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CLICK_COLUMNS = ["click_id", "link_id", "clicked_at", "campaign", "source",
                 "medium", "os", "browser", "device_type", "referrer", "ip",
                 "country"]


def distinct_clicks(click_log: DataFrame, *columns: str) -> DataFrame:
    """One row per click_id, with ``columns`` (all columns when none are named).

    Retried inserts store identical copies, so deduplicating the click id
    together with the columns a report needs is exact. Grouping on the
    values themselves runs as a hash aggregation that is applied map-side
    first, so even a click stored very many times is collapsed before the
    shuffle, and only the named columns are read and shuffled.
    """
    if columns:
        wanted = ["click_id", *[c for c in columns if c != "click_id"]]
        return click_log.select(*wanted).distinct()
    return click_log.distinct()


def known_link_clicks(links: DataFrame, click_log: DataFrame, *columns: str) -> DataFrame:
    """Distinct clicks whose link_id names a link of the catalog."""
    return distinct_clicks(click_log, "link_id", *columns).join(
        links.select("link_id"), "link_id", "left_semi")


def dedupe_click_log(click_log: DataFrame) -> DataFrame:
    """Compacted click log, orphans kept, with a ``click_date`` for partitioning."""
    return distinct_clicks(click_log).select(*CLICK_COLUMNS)


def best_country_patches(country_patches: DataFrame) -> DataFrame:
    """Per click_id, the country of its latest successful lookup.

    Failed lookups (NULL country) are ignored; among lookups at the same time
    the smallest country wins. This is an ordinary aggregation, so a click
    with very many lookups is reduced map-side.
    """
    ranked = F.min(F.struct((-F.unix_micros("looked_up_at")).alias("t"),
                            F.col("country").alias("c")))
    return (country_patches.where(F.col("country").isNotNull())
            .groupBy("click_id").agg(ranked.alias("best"))
            .select("click_id", F.timestamp_micros(-F.col("best.t")).alias("looked_up_at"),
                    F.col("best.c").alias("patched_country")))


def compact_country_history(country_patches: DataFrame) -> DataFrame:
    """The stored country lookups, reduced to the one per click that counts.

    Parts of a history can be compacted on their own and their results
    together again; a backfill from the result gives the same click log.
    """
    return best_country_patches(country_patches).withColumnRenamed("patched_country", "country")


def backfill_click_countries(click_log: DataFrame, country_patches: DataFrame) -> DataFrame:
    """Distinct clicks with the country of their latest successful lookup."""
    patched = best_country_patches(country_patches).drop("looked_up_at")
    clicks = distinct_clicks(click_log)
    joined = clicks.join(patched, "click_id", "left")
    return joined.select(
        *[F.coalesce("patched_country", "country").alias("country") if c == "country"
          else F.col(c) for c in CLICK_COLUMNS])
