"""What held at the time of each event: links, their settings and page previews as they stood at a moment.

An event is matched with the last earlier version of its key by putting both in
one order of time and carrying versions forward. So a key with very many events
and versions is spread over many tasks, and no event is joined with more than
one version.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linklytics.functions.values import blank_to_null, is_set
from linklytics.operators.clicks import distinct_clicks
from linklytics.operators.frames import latest_before, written_once
from linklytics.operators.opengraph import page_previews

EVENT = "event"


def as_of(events: DataFrame, versions: DataFrame, key: str, name: str) -> DataFrame:
    """Add ``name`` to each event: the value of the latest version of its ``key`` that is not after it, or NULL.

    ``events`` has ``key``, ``at``, ``id`` and other columns. ``versions`` has
    ``key``, ``at`` (NULL: since ever), ``id`` (orders versions of the same time)
    and ``value``.
    """
    others = [c for c in events.columns if c not in (key, "at", "id")]
    asked = events.select(key, "at", F.lit(1).alias("_kind"), "id", F.struct(*others).alias(EVENT),
                          F.lit(None).cast(versions.schema["value"].dataType).alias("value"))
    known = versions.select(key, "at", F.lit(0).alias("_kind"), "id", F.lit(None).cast(asked.schema[EVENT].dataType).alias(EVENT), "value")
    placed = latest_before(asked.unionByName(known), [key], ["at", "_kind", "id"], F.col("value"), name)
    return placed.where("_kind = 1").select(key, "at", "id", f"{EVENT}.*", name)


def link_versions(catalog: DataFrame, changes: DataFrame) -> DataFrame:
    """Every state that a link has been in: ``link_id``, ``at``, ``id`` and ``value`` (found, username, url).

    ``catalog`` has ``link_id``, ``username``, ``url`` and ``born_at`` (NULL for
    links that were there from the start). The owner's updates start a new state,
    and the owner's first delete ends the link. A change that was requested before
    the link was made doesn't apply to it.
    """
    state = lambda found, url: F.struct(found.alias("found"), blank_to_null("username").alias("username"), url.alias("url"))
    first = catalog.select("link_id", F.col("born_at").alias("at"), F.lit(None).cast("bigint").alias("id"), state(F.lit(True), F.col("url")).alias("value"))
    owned = catalog.where(is_set("username")).select("link_id", "username", "born_at")
    applied = changes.join(owned, ["link_id", "username"]).where("born_at is null or requested_at >= born_at")
    removed = applied.where("action = 'delete'").groupBy("link_id").agg(F.min(F.struct("requested_at", "request_id")).alias("_first"))
    steps = applied.join(removed, "link_id", "left").where(F.col("_first").isNull() | (F.struct("requested_at", "request_id") <= F.col("_first")))
    is_update = F.col("action") == "update"
    return first.unionByName(steps.select("link_id", F.col("requested_at").alias("at"), F.col("request_id").alias("id"),
                                          state(is_update, F.col("new_url")).alias("value")).distinct())


def lookup_as_of(requests: DataFrame, catalog: DataFrame, changes: DataFrame) -> DataFrame:
    """Each request's link as it stood at ``requested_at``.

    ``requests`` has ``request_id``, ``requested_at`` and ``link_code``. Returns these
    with ``found``, ``username`` and ``url``; the last two are NULL when the code
    named no link at that time. Changes of exactly that time count.
    """
    versions = link_versions(catalog, changes).withColumnRenamed("link_id", "link_code")
    asked = requests.select("link_code", F.col("requested_at").alias("at"), F.col("request_id").alias("id"))
    found: Column = F.coalesce(F.col("now.found"), F.lit(False))
    return as_of(asked.withColumn("_", F.lit(0)), versions, "link_code", "now").select(
        F.col("id").alias("request_id"), F.col("at").alias("requested_at"), "link_code", found.alias("found"),
        F.when(found, F.col("now.username")).alias("username"), F.when(found, F.col("now.url")).alias("url"))


def preview_at_click(links: DataFrame, changes: DataFrame, click_log: DataFrame, pages: DataFrame) -> DataFrame:
    """Clicks of each link by the preview that its destination page had at the time.

    A click's destination is the link's URL at that moment, and its preview the
    latest snapshot of exactly that URL. Clicks before the first snapshot form
    the link's row without a page; clicks on removed links are left out. Only
    pages that were in effect at some click are parsed.
    """
    catalog = links.select("link_id", "username", "url", F.lit(None).cast("timestamp").alias("born_at"))
    clicks = distinct_clicks(click_log, "link_id", "clicked_at").select(
        "link_id", F.col("clicked_at").alias("at"), F.col("click_id").alias("id"), F.lit(0).alias("_"))
    sent = as_of(clicks, link_versions(catalog, changes), "link_id", "now").where("now.found") \
        .select(F.col("now.url").alias("url"), "at", "id", "link_id")
    snapshots = pages.select("url", F.col("fetched_at").alias("at"), F.col("page_id").alias("id"), F.col("page_id").alias("value"))
    counts = written_once(as_of(sent, snapshots, "url", "page_id").groupBy("link_id", "page_id").agg(F.count("*").alias("clicks")))
    shown = pages.join(counts.select("page_id"), "page_id", "left_semi")
    previews = page_previews(shown).select("page_id", "title", F.get("images", F.lit(0))["url"].alias("image_url")) \
        .join(shown.select("page_id", "fetched_at"), "page_id")
    return counts.join(previews, "page_id", "left").select("link_id", "page_id", "fetched_at", "title", "image_url", "clicks")
