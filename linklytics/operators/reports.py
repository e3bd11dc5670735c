"""Click reports: counts, top values, rankings and report documents.

All reports read the catalog and the click log. Clicks are deduplicated by
click_id first, and every report aggregates before it joins to the catalog,
so a link that takes a large share of the traffic is reduced map-side and
never ships its raw clicks through a join. Rankings within a link or an
owner use ``number_within``, which spreads a large group over many tasks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linklytics.functions.values import blank_to_null, is_set, utc_date, utc_text
from linklytics.operators.clicks import distinct_clicks
from linklytics.operators.frames import number_within, written_once

TOP_DIMENSIONS = ["device_type", "browser", "os"]
BREAKDOWN_DIMENSIONS = ["browser", "os", "device_type", "referrer", "country"]
SORTS = ("time_latest", "time_oldest", "clicks_asc", "clicks_desc")


def owned_links(links: DataFrame, username: str | None = None) -> DataFrame:
    """Links with an owner; optionally only those of one owner (exact match)."""
    owned = links.where(is_set("username"))
    if username is not None:
        owned = owned.where(F.col("username") == F.lit(username))
    return owned


def link_click_counts(click_log: DataFrame) -> DataFrame:
    """(link_id, clicks) over distinct clicks, for every link_id in the log."""
    return (distinct_clicks(click_log, "link_id").groupBy("link_id")
            .agg(F.count(F.lit(1)).alias("clicks")))


def clicks_per_link(links: DataFrame, click_log: DataFrame) -> DataFrame:
    """Every catalog link with its number of distinct clicks, 0 when none."""
    counts = link_click_counts(click_log)
    return (links.select("link_id").join(counts, "link_id", "left")
            .select("link_id", F.coalesce("clicks", F.lit(0)).cast("long").alias("clicks")))


def dimension_counts(links: DataFrame, click_log: DataFrame,
                     dimensions: list[str]) -> DataFrame:
    """(link_id, dimension, value, clicks) for known links; NULL values kept.

    One scan of the log feeds every dimension: the columns are unpivoted and
    counted in one aggregation instead of one scan per dimension.
    """
    clicks = distinct_clicks(click_log, "link_id", *dimensions).select("link_id", *dimensions)
    long = clicks.unpivot(["link_id"], dimensions, "dimension", "value")
    counts = (long.groupBy("link_id", "dimension", "value")
              .agg(F.count(F.lit(1)).alias("clicks")))
    return counts.join(links.select("link_id"), "link_id", "left_semi")


def top_values_per_link(links: DataFrame, click_log: DataFrame,
                        dimensions: list[str] = TOP_DIMENSIONS,
                        counts: DataFrame | None = None) -> DataFrame:
    """Most frequent value per link and dimension, every tie kept.

    A dimension whose values are all NULL gives one row with value NULL and
    clicks 0.
    """
    if counts is None:
        counts = dimension_counts(links, click_log, dimensions)
    best = (counts.groupBy("link_id", "dimension")
            .agg(F.max(F.when(F.col("value").isNotNull(), F.col("clicks"))).alias("best")))
    joined = counts.join(best, ["link_id", "dimension"])
    keep = ((F.col("value").isNotNull() & (F.col("clicks") == F.col("best")))
            | (F.col("value").isNull() & F.col("best").isNull()))
    return joined.where(keep).select(
        "link_id", "dimension", "value",
        F.when(F.col("value").isNull(), F.lit(0).cast("long"))
         .otherwise(F.col("clicks")).alias("clicks"))


def _position_order(sort: str | None) -> list[Column]:
    by_clicks_desc = [F.col("total_clicks").desc(), F.col("created_at").desc(), F.col("link_id").asc()]
    orders = {
        "time_latest": [F.col("created_at").desc(), F.col("link_id").asc()],
        "time_oldest": [F.col("created_at").asc(), F.col("link_id").asc()],
        "clicks_asc": [F.col("total_clicks").asc(), F.col("created_at").desc(), F.col("link_id").asc()],
        "clicks_desc": by_clicks_desc,
    }
    return orders.get(sort or "clicks_desc", by_clicks_desc)


def _tie_lists(counts: DataFrame) -> DataFrame:
    """Per link: the tied top values of each dimension as arrays and the total.

    Ties are found with a window over one link's value list of a dimension,
    which holds distinct label values, not clicks. A list whose values are
    all NULL becomes [NULL], so the link still gets one row.
    """
    w = Window.partitionBy("link_id", "dimension")
    tagged = counts.withColumns({
        "_best": F.max(F.when(F.col("value").isNotNull(), F.col("clicks"))).over(w),
        "_total": F.sum("clicks").over(w)})
    tied = tagged.where((F.col("value").isNotNull() & (F.col("clicks") == F.col("_best")))
                        | F.col("_best").isNull())
    lists = [F.array_sort(F.collect_list(F.when(F.col("dimension") == dim, F.col("value")))).alias(name)
             for dim, name in [("browser", "_b"), ("os", "_o"), ("device_type", "_d")]]
    per_link = tied.groupBy("link_id").agg(
        *lists, F.max(F.when(F.col("dimension") == "browser", F.col("_total"))).cast("long").alias("_total"))
    one_null = F.array(F.lit(None).cast("string"))
    return per_link.select("link_id", "_total", *[
        F.when(F.size(c) == 0, one_null).otherwise(F.col(c)).alias(c) for c in ("_b", "_o", "_d")])


def link_overview(links: DataFrame, click_log: DataFrame, username: str | None = None,
                  sort: str | None = None, ties: str = "all", counts: DataFrame | None = None) -> DataFrame:
    """The owner dashboard: one row per owned link and combination of tied tops.

    One aggregation of the deduplicated clicks gives every value count; each
    link's tied values are collected into three short lists and fanned out
    with ``explode_outer``, so the combinations need no joins. ``position``
    numbers an owner's links in the chosen sort (any unknown sort means most
    clicked first); all rows of one link share it. With ``ties="first"``
    only the smallest tied value of each dimension is kept. ``counts`` are the
    links' ``dimension_counts``, if the caller has them already.
    """
    owned = owned_links(links, username).select(
        "username", "link_id", "link_tag", "link_name", "url", "created_at")
    if counts is None:
        counts = dimension_counts(owned, click_log, TOP_DIMENSIONS)
    tops = _tie_lists(counts)
    if ties == "first":
        tops = tops.select("link_id", "_total", *[F.slice(c, 1, 1).alias(c) for c in ("_b", "_o", "_d")])
    with_totals = (owned.join(tops, "link_id", "left")
                   .withColumn("total_clicks", F.coalesce("_total", F.lit(0)).cast("long")).drop("_total"))
    positioned = number_within(with_totals, ["username"], _position_order(sort), "position") \
        .withColumn("position", F.col("position").cast("int"))
    out = (positioned.withColumn("top_browser", F.explode_outer("_b"))
           .withColumn("top_os", F.explode_outer("_o"))
           .withColumn("top_device", F.explode_outer("_d")))
    return out.select("username", "link_id", "link_tag", "link_name", "url", "top_browser",
                      "top_os", "top_device", "total_clicks", "created_at", "position")


def owner_summary(links: DataFrame, click_log: DataFrame, username: str | None = None,
                  counts: DataFrame | None = None) -> DataFrame:
    """Per owner: total clicks and the single top browser, platform and device.

    Value counts per link are summed per owner once; the same aggregation
    per owner and dimension yields the top value (ties to the smallest) and,
    for one dimension, the total. ``counts`` are the links'
    ``dimension_counts``, if the caller has them already.
    """
    owned = owned_links(links, username).select("link_id", "username")
    owners = owned.select("username").distinct()
    if counts is None:
        counts = dimension_counts(owned, click_log, TOP_DIMENSIONS)
    per_owner = (counts.join(owned, "link_id")
                 .groupBy("username", "dimension", "value")
                 .agg(F.sum("clicks").alias("clicks")))
    pick = F.min(F.when(F.col("value").isNotNull(),
                        F.struct((-F.col("clicks")).alias("n"), F.col("value").alias("v"))))
    per_dim = (per_owner.groupBy("username", "dimension")
               .agg(pick.alias("best"), F.sum("clicks").alias("total")))
    wide = (per_dim.groupBy("username").pivot("dimension", TOP_DIMENSIONS)
            .agg(F.first(F.col("best.v")).alias("top"), F.first("total").alias("total")))
    return (owners.join(wide, "username", "left")
            .select("username",
                    F.coalesce("browser_total", F.lit(0)).cast("long").alias("total_clicks"),
                    F.col("browser_top").alias("top_browser"), F.col("os_top").alias("top_os"),
                    F.col("device_type_top").alias("top_device")))


def link_details(links: DataFrame, username: str | None = None,
                 link_id: str | None = None) -> DataFrame:
    """Detail card of each owned link; creation time as UTC text to the second.

    With ``username`` only that owner's links are visible, so asking for
    another owner's ``link_id`` gives no row.
    """
    owned = owned_links(links, username)
    if link_id is not None:
        owned = owned.where(F.col("link_id") == F.lit(link_id))
    return owned.select(
        "username", "link_id", "url", "qr_code", "link_name", "link_tag",
        "link_description",
        utc_text("created_at").alias("created"))


def _rank_values(counts: DataFrame, group: list[str]) -> DataFrame:
    return number_within(counts, [*group, "dimension"],
                         [F.col("clicks").desc(), F.col("value").asc()], "rank") \
        .withColumn("rank", F.col("rank").cast("int"))


def link_breakdown(links: DataFrame, click_log: DataFrame,
                   link_id: str | None = None) -> DataFrame:
    """Full ranked counts per link for browser, platform, device, referrer and
    country; NULL values dropped, '' kept, no length limit."""
    counts = dimension_counts(links, click_log, BREAKDOWN_DIMENSIONS)
    counts = counts.where(F.col("value").isNotNull())
    if link_id is not None:
        counts = counts.where(F.col("link_id") == F.lit(link_id))
    return _rank_values(counts, ["link_id"]).select(
        "link_id", "dimension", "value", "clicks", "rank")


def breakdown_shares(breakdown: DataFrame) -> DataFrame:
    """Each value's share of its list in percent, rounded half up to 2 decimals
    with exact integer arithmetic."""
    totals = (breakdown.groupBy("link_id", "dimension")
              .agg(F.sum("clicks").alias("_total")))
    share = F.expr("(20000 * clicks + _total) div (2 * _total)") / F.lit(100.0)
    return (breakdown.join(totals, ["link_id", "dimension"])
            .select("link_id", "dimension", "value", "clicks", "rank",
                    share.cast("double").alias("share")))


def breakdown_side_by_side(breakdown: DataFrame) -> DataFrame:
    """The five ranked lists of a link side by side, one row per rank."""
    wide = (breakdown.groupBy("link_id", "rank").pivot("dimension", BREAKDOWN_DIMENSIONS)
            .agg(F.first("value").alias("v"), F.first("clicks").alias("c")))
    cols = ["link_id", "rank"]
    for dim in BREAKDOWN_DIMENSIONS:
        cols += [F.col(f"{dim}_v").alias(dim), F.col(f"{dim}_c").alias(f"{dim}_clicks")]
    return wide.select(*cols)


REPORT_LISTS = [("browsers", "browser"), ("oses", "os"), ("devices", "device_type"),
                ("referrers", "referrer"), ("countries", "country")]


def clicks_of(owned: DataFrame, click_log: DataFrame, username: str | None, link_id: str | None = None) -> DataFrame:
    """The clicks that a report on one link or owner needs, chosen before anything is counted."""
    if link_id is not None:
        click_log = click_log.where(F.col("link_id") == F.lit(link_id))
    if username is not None:
        click_log = click_log.join(owned.select("link_id"), "link_id", "left_semi").select(*click_log.columns)
    return click_log


def link_report(links: DataFrame, click_log: DataFrame, username: str | None = None,
                link_id: str | None = None) -> DataFrame:
    """Detail card plus five rank-ordered {name, value} lists per owned link.

    With ``username`` and ``link_id`` only that owner's links, or that link,
    are read and counted; another owner's link gives no row.

    A list is one array in one row, so a link with a very long referrer list
    is best read from ``link_breakdown`` instead.
    """
    details = link_details(links, username, link_id)
    owned = owned_links(links, username)
    if link_id is not None:
        owned = owned.where(F.col("link_id") == F.lit(link_id))
    breakdown = link_breakdown(owned, clicks_of(owned, click_log, username, link_id))
    lists = []
    for out_name, dim in REPORT_LISTS:
        entry = F.when(F.col("dimension") == dim,
                       F.struct("rank", F.col("value").alias("name"), F.col("clicks").alias("value")))
        lists.append(F.transform(F.array_sort(F.collect_list(entry)),
                                 lambda e: F.struct(e["name"].alias("name"), e["value"].alias("value"))
                                 ).alias(out_name))
    arrays = breakdown.groupBy("link_id").agg(*lists)
    empty = F.array().cast("array<struct<name:string,value:bigint>>")
    return details.join(arrays, "link_id", "left").select(
        *details.columns, *[F.coalesce(name, empty).alias(name) for name, _ in REPORT_LISTS])


OVERVIEW_FIELDS = ["link_id", "link_tag", "link_name", "url", "top_browser", "top_os",
                   "top_device", "total_clicks", "created_at"]


def owner_report(links: DataFrame, click_log: DataFrame, sort: str | None = None,
                 username: str | None = None) -> DataFrame:
    """Owner summary plus the owner's overview rows, in dashboard order; of all owners, or of ``username`` alone.

    The clicks are counted once; summary and overview both read the written counts.
    """
    owned = owned_links(links, username)
    click_log = clicks_of(owned, click_log, username)
    counts = written_once(dimension_counts(owned, click_log, TOP_DIMENSIONS))
    summary = owner_summary(links, click_log, username, counts)
    overview = link_overview(links, click_log, username, sort, counts=counts)

    def nulls_first(name: str) -> list[Column]:
        return [F.col(name).isNotNull().alias(f"{name}_set"), F.col(name)]

    key = F.struct(F.col("position"), *nulls_first("top_browser"), *nulls_first("top_os"),
                   *nulls_first("top_device"))
    entry = F.struct(key.alias("k"), F.struct(*OVERVIEW_FIELDS).alias("e"))
    rows = (overview.groupBy("username")
            .agg(F.transform(F.array_sort(F.collect_list(entry)), lambda x: x["e"]).alias("links")))
    return summary.join(rows, "username", "left").select(
        "username", "total_clicks", "top_browser", "top_os", "top_device", "links")


def answer_call(links: DataFrame, click_log: DataFrame, username: str | None, link_id: str | None = None,
                sort: str | None = None) -> DataFrame:
    """What one caller gets: the report of the link they name, or else their owner report in the order ``sort``.

    No row means not found, which covers callers without a name, unknown
    links and the links of other owners alike.
    """
    if link_id is not None:
        return link_report(links, click_log, username or "", link_id)
    return owner_report(links, click_log, sort, username or "")


def answer_report_calls(calls: DataFrame, links: DataFrame, click_log: DataFrame) -> DataFrame:
    """The answer to each different (username, link_id) in ``calls``: the link's report if the caller owns it.

    Any other call is 'not_found', with every report column NULL. Only the
    clicks of links that their owners ask for are counted.
    """
    asked = calls.select("username", "link_id").distinct()
    wanted = links.join(asked.where(is_set("username")), ["username", "link_id"], "left_semi").select(*links.columns)
    clicks = click_log.join(wanted.select("link_id"), "link_id", "left_semi").select(*click_log.columns)
    answers = link_report(wanted, clicks).withColumn("_found", F.lit("found"))
    fields = [c for c in answers.columns if c not in ("username", "link_id", "_found")]
    return asked.join(answers, ["username", "link_id"], "left").select(
        "username", "link_id", F.coalesce("_found", F.lit("not_found")).alias("status"), *fields)


def daily_clicks_per_link(links: DataFrame, click_log: DataFrame) -> DataFrame:
    """Clicks per link and UTC calendar day."""
    daily = (distinct_clicks(click_log, "link_id", "clicked_at")
             .groupBy("link_id", utc_date("clicked_at").alias("click_date"))
             .agg(F.count(F.lit(1)).alias("clicks")))
    return daily.join(links.select("link_id"), "link_id", "left_semi")


def campaign_performance(links: DataFrame, click_log: DataFrame) -> DataFrame:
    """Clicks and links involved per owner and logged campaign, source, medium."""
    tag = [F.coalesce(c, F.lit("")).alias(c) for c in ("campaign", "source", "medium")]
    per_link = (distinct_clicks(click_log, "link_id", "campaign", "source", "medium")
                .groupBy("link_id", *tag)
                .agg(F.count(F.lit(1)).alias("clicks")))
    owners = links.select("link_id", blank_to_null("username").alias("username"))
    return (per_link.join(owners, "link_id")
            .groupBy("username", "campaign", "source", "medium")
            .agg(F.sum("clicks").cast("long").alias("clicks"),
                 F.count(F.lit(1)).cast("long").alias("links")))


def top_links_by_clicks(links: DataFrame, click_log: DataFrame, k: int = 100) -> DataFrame:
    """The k most clicked links with competition ranks, ties at the boundary kept.

    A distributed top-k finds the k-th largest count; every link at or above
    it is a candidate. Candidates hold at most k distinct counts, so ranks
    come from a table of at most k rows, broadcast back by count.
    """
    counts = link_click_counts(click_log).join(links.select("link_id", "username"), "link_id")
    counts = counts.where(F.col("clicks") > 0)
    threshold = counts.orderBy(F.col("clicks").desc()).limit(k).select(F.min("clicks")).scalar()
    candidates = counts.where(F.col("clicks") >= threshold)
    per_count = candidates.groupBy("clicks").agg(F.count(F.lit(1)).alias("_n"))
    ranks = per_count.select(
        "clicks",
        (F.coalesce(F.sum("_n").over(Window.orderBy(F.col("clicks").desc())
                                     .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
         + F.lit(1)).cast("int").alias("rank"))
    return (candidates.join(F.broadcast(ranks), "clicks")
            .where(F.col("rank") <= F.lit(k))
            .select("link_id", "username", "clicks", "rank"))


def link_activity_span(links: DataFrame, click_log: DataFrame) -> DataFrame:
    """First and last click, active UTC days and clicks of every clicked link."""
    per_day = (distinct_clicks(click_log, "link_id", "clicked_at")
               .groupBy("link_id", utc_date("clicked_at").alias("d"))
               .agg(F.min("clicked_at").alias("first"), F.max("clicked_at").alias("last"),
                    F.count(F.lit(1)).alias("n")))
    span = per_day.groupBy("link_id").agg(
        F.min("first").alias("first_click_at"), F.max("last").alias("last_click_at"),
        F.count(F.lit(1)).alias("active_days"), F.sum("n").cast("long").alias("clicks"))
    return span.join(links.select("link_id"), "link_id", "left_semi")


def owner_breakdown(links: DataFrame, click_log: DataFrame) -> DataFrame:
    """Ranked counts per owner over all their links, for the five dimensions."""
    owned = owned_links(links).select("link_id", "username")
    counts = dimension_counts(owned, click_log, BREAKDOWN_DIMENSIONS)
    per_owner = (counts.where(F.col("value").isNotNull()).join(owned, "link_id")
                 .groupBy("username", "dimension", "value")
                 .agg(F.sum("clicks").cast("long").alias("clicks")))
    return _rank_values(per_owner, ["username"]).select(
        "username", "dimension", "value", "clicks", "rank")


DEVICE_FIELDS = ["android_deep_link", "play_store_link", "ios_deep_link", "mobile_url", "desktop_url"]


def owner_link_inventory(links: DataFrame, country_blocks: DataFrame,
                         link_expirations: DataFrame) -> DataFrame:
    """Per owner (anonymous as one NULL group) the number of links with each feature."""
    expiring = link_expirations.select("link_id").distinct().withColumn("_exp", F.lit(True))
    blocking = country_blocks.select("link_id").distinct().withColumn("_blk", F.lit(True))
    flagged = links.join(expiring, "link_id", "left").join(blocking, "link_id", "left")
    routed = reduce(lambda a, b: a | b, [is_set(c) for c in DEVICE_FIELDS])

    def count_if(cond: Column) -> Column:
        return F.count(F.when(cond, F.lit(1))).cast("long")

    return (flagged.groupBy(blank_to_null("username").alias("username"))
            .agg(F.count(F.lit(1)).cast("long").alias("links"),
                 count_if(is_set("password_hash")).alias("protected"),
                 count_if(F.col("_exp").isNotNull() | F.col("expires_at").isNotNull()).alias("expiring"),
                 count_if(F.col("_blk").isNotNull()).alias("blocking"),
                 count_if(routed).alias("device_routed"),
                 count_if(F.coalesce(F.col("qr_code"), F.lit(False))).alias("with_qr")))


def link_inventory_by_tag(links: DataFrame, click_log: DataFrame) -> DataFrame:
    """Per owner and link tag (NULL as its own group): links held and the
    distinct clicks they drew, for tag filters on the dashboard. Clicks are
    counted per link first, so the join carries one row per link."""
    counts = link_click_counts(click_log)
    owned = owned_links(links).select("username", "link_id", "link_tag")
    return (owned.join(counts, "link_id", "left")
            .groupBy("username", "link_tag")
            .agg(F.count(F.lit(1)).cast("long").alias("links"),
                 F.coalesce(F.sum("clicks"), F.lit(0)).cast("long").alias("clicks")))
