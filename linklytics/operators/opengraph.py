"""Open Graph metadata of stored pages.

``meta_tags`` lists the property tags of each document in order; the other
operators read that list. Everything works per page (one stored document is
one row), so no group is larger than one document's tags.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linklytics.functions.html import meta_tag_texts, parse_meta_tag
from linklytics.operators.frames import written_once

SCALAR_PROPERTIES = [("title", "og:title"), ("type", "og:type"), ("url", "og:url"),
                     ("description", "og:description"), ("site_name", "og:site_name"),
                     ("determiner", "og:determiner")]

# Sub-properties each media kind keeps; others are ignored.
MEDIA_FIELDS = {
    "image": ["width", "height", "alt", "type", "secure_url"],
    "video": ["width", "height", "type", "secure_url"],
    "audio": ["type", "secure_url"],
}
ALL_MEDIA_FIELDS = ["secure_url", "type", "width", "height", "alt"]


def meta_tags(pages: DataFrame) -> DataFrame:
    """(page_id, pos, property, content) for every meta tag with a property."""
    parsed = F.transform(meta_tag_texts("html"), parse_meta_tag)
    kept = F.filter(parsed, lambda t: t["property"].isNotNull())
    return (pages.select("page_id", F.posexplode(kept).alias("_i", "_t"))
            .select("page_id", (F.col("_i") + 1).cast("int").alias("pos"),
                    F.col("_t.property").alias("property"), F.col("_t.content").alias("content")))


def og_properties(pages: DataFrame, tags: DataFrame | None = None) -> DataFrame:
    """The six scalar properties per page; the last tag of a property wins."""
    tags = meta_tags(pages) if tags is None else tags
    wanted = tags.where(F.col("property").isin([p for _, p in SCALAR_PROPERTIES]))
    last = wanted.groupBy("page_id").agg(*[
        F.max_by(F.when(F.col("property") == p, F.col("content")),
                 F.when(F.col("property") == p, F.col("pos"))).alias(name)
        for name, p in SCALAR_PROPERTIES])
    return pages.select("page_id").join(last, "page_id", "left")


def og_locales(pages: DataFrame, tags: DataFrame | None = None) -> DataFrame:
    """Primary locale (first non-empty og:locale) and all later ones as alternates."""
    tags = meta_tags(pages) if tags is None else tags
    grouped = (tags.where(F.col("property") == "og:locale").groupBy("page_id")
               .agg(F.min(F.when(F.col("content") != "", F.col("pos"))).alias("_first"),
                    F.array_sort(F.collect_list(F.struct("pos", "content"))).alias("_all")))
    picked = grouped.select(
        "page_id",
        F.try_element_at(F.filter("_all", lambda t: t["pos"] == F.col("_first")), F.lit(1))["content"].alias("locale"),
        F.transform(F.filter("_all", lambda t: t["pos"] > F.col("_first")), lambda t: t["content"]).alias("alternates"))
    return (pages.select("page_id").join(picked, "page_id", "left")
            .select("page_id", "locale",
                    F.coalesce("alternates", F.array().cast("array<string>")).alias("alternates")))


def og_media(pages: DataFrame, tags: DataFrame | None = None) -> DataFrame:
    """One row per page, media kind and URL entry, with its sub-properties.

    A root tag 'og:KIND' opens (or reopens) the entry of its URL; a
    sub-property attaches to the latest root of its kind before it, or to
    the entry with URL '' when there is none yet. The last value wins.
    """
    tags = meta_tags(pages) if tags is None else tags
    kind = F.regexp_extract("property", r"^og:(image|video|audio)(?::|$)", 1)
    media = tags.withColumn("kind", kind).where(F.col("kind") != "")
    is_root = F.col("property") == F.concat(F.lit("og:"), F.col("kind"))
    field = F.when(~is_root, F.substring_index("property", ":", -1))
    fits = F.lit(False)
    for k, fields in MEDIA_FIELDS.items():
        fits = fits | ((F.col("kind") == k) & F.col("property").isin([f"og:{k}:{f}" for f in fields]))
    media = media.withColumn("is_root", is_root).withColumn("field", field).where(is_root | fits)
    walk = Window.partitionBy("page_id", "kind").orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
    media = media.withColumn(
        "url", F.coalesce(F.last(F.when(F.col("is_root"), F.col("content")), ignorenulls=True).over(walk),
                          F.lit("")))
    values = [F.max_by(F.when(F.col("field") == f, F.col("content")),
                       F.when(F.col("field") == f, F.col("pos"))).alias(f) for f in ALL_MEDIA_FIELDS]
    entries = media.groupBy("page_id", "kind", "url").agg(F.min("pos").alias("_first"), *values)
    entries = entries.withColumn(
        "position", F.row_number().over(Window.partitionBy("page_id", "kind").orderBy("_first")))
    cols = ["page_id", "kind", "url", "position"]
    for f in ALL_MEDIA_FIELDS:
        has = F.col("kind").isin([k for k, fields in MEDIA_FIELDS.items() if f in fields])
        cols.append(F.when(has, F.coalesce(F.col(f), F.lit(""))).alias(f))
    return entries.select(*cols)


MEDIA_STRUCTS = {
    "images": ("image", ["url", "secure_url", "type", "width", "height", "alt"]),
    "videos": ("video", ["url", "secure_url", "type", "width", "height"]),
    "audios": ("audio", ["url", "secure_url", "type"]),
}


def _drop_position(fields: list[str]):
    def project(e):
        return F.struct(*[e[f].alias(f) for f in fields])
    return project


def page_previews(pages: DataFrame) -> DataFrame:
    """One nested preview per page: scalars ('' when absent), locales and media lists.

    Each document is parsed once; its tags, which are short, are written and read for every part.
    """
    tags = written_once(meta_tags(pages))
    props = og_properties(pages, tags)
    locales = og_locales(pages, tags)
    media = og_media(pages, tags)
    lists = []
    for out, (kind, fields) in MEDIA_STRUCTS.items():
        entry = F.when(F.col("kind") == kind, F.struct("position", *fields))
        lists.append(F.transform(F.array_sort(F.collect_list(entry)), _drop_position(fields)).alias(out))
    per_page = media.groupBy("page_id").agg(*lists)
    joined = (pages.select("page_id", F.col("url").alias("page_url"))
              .join(props, "page_id", "left").join(locales, "page_id", "left")
              .join(per_page, "page_id", "left"))
    cols = ["page_id", "page_url", *[F.coalesce(name, F.lit("")).alias(name) for name, _ in SCALAR_PROPERTIES],
            F.coalesce("locale", F.lit("")).alias("locale"),
            F.coalesce("alternates", F.array().cast("array<string>")).alias("alternates")]
    for out, (_, fields) in MEDIA_STRUCTS.items():
        kind_type = "array<struct<" + ",".join(f"{f}:string" for f in fields) + ">>"
        cols.append(F.coalesce(out, F.array().cast(kind_type)).alias(out))
    return joined.select(*cols)


def latest_page_per_url(pages: DataFrame) -> DataFrame:
    """(url, page_id) of the latest snapshot of each URL, ties to the larger page_id."""
    return pages.groupBy("url").agg(F.max_by("page_id", F.struct("fetched_at", "page_id")).alias("page_id"))


def autofill_links(links: DataFrame, pages: DataFrame) -> DataFrame:
    """Each link with name, tag, description and image taken from its page's preview.

    Only pages that a link leads to are parsed.
    """
    best = written_once(latest_page_per_url(pages.join(links.select("url"), "url", "left_semi")))
    chosen = pages.join(best.select("page_id"), "page_id", "left_semi")
    previews = page_previews(chosen).select(
        "page_id", "title", "site_name", "description",
        F.try_element_at("images", F.lit(1))["url"].alias("image_url"))
    by_url = best.join(previews, "page_id").withColumnRenamed("url", "_page_url")
    joined = links.join(by_url, links["url"] == by_url["_page_url"], "left")
    has_page = F.col("page_id").isNotNull()
    return joined.select(
        "link_id",
        F.when(has_page, F.col("title")).otherwise(F.col("link_name")).alias("link_name"),
        F.when(has_page, F.col("site_name")).otherwise(F.col("link_tag")).alias("link_tag"),
        F.when(has_page, F.col("description")).otherwise(F.col("link_description")).alias("link_description"),
        F.when(has_page, F.col("image_url")).alias("image_url"),
        (has_page & ~((F.col("title") == "") & (F.col("site_name") == "") & (F.col("description") == "")))
        .alias("has_preview"))


def autofilled_catalog(links: DataFrame, pages: DataFrame) -> DataFrame:
    """The catalog with the filled name, tag and description, ready to write as a snapshot."""
    filled = autofill_links(links, pages).select(
        "link_id", F.col("link_name").alias("_n"), F.col("link_tag").alias("_t"),
        F.col("link_description").alias("_d"))
    joined = links.join(filled, "link_id", "left")
    swap = {"link_name": "_n", "link_tag": "_t", "link_description": "_d"}
    return joined.select(*[F.col(swap[c]).alias(c) if c in swap else F.col(c) for c in links.columns])
