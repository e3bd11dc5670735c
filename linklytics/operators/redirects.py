"""Redirect resolution over the request log.

Each logged request to a short code is resolved the way the service decides
a live redirect: unknown code, country block, password gate, expiry with or
without a fallback, then device routing. The link's settings (deadline
override, fallback, block list) are folded into one row per link first, so
the request log joins the catalog exactly once. Spark broadcasts that join
when the catalog is small in bytes. Otherwise it shuffles, and the most
requested codes are spread over several tasks each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linklytics.functions.urls import campaign_field
from linklytics.functions.values import blank_to_null, is_set, trim_space
from linklytics.operators.enrich import (
    with_agent_labels, with_client_ip, with_country, with_link_code,
    with_mobile_type,
)
from linklytics.operators.frames import fits_broadcast, in_all_parts, most_frequent, row_part, written_once

HOME_URL = "https://home.example/"
DEFAULT_STATUS = 308
NOT_FOUND_STATUS = 302

# Device routing: target kind, the link field it serves, and when it applies.
DEVICE_ROUTES = [
    ("android_deep_link", lambda r: r["mobile_type"] == F.lit("android")),
    ("play_store_link", lambda r: r["mobile_type"] == F.lit("android")),
    ("ios_deep_link", lambda r: r["mobile_type"] == F.lit("ios")),
    ("mobile_url", lambda r: r["is_mobile"]),
    ("desktop_url", lambda r: F.lit(True)),
]

# What a request's client can be asked for, with the columns it takes; a query names what it needs.
ADDRESS, DEVICE, LABELS, REFERRER, AGENT = "address", "device", "labels", "referrer", "agent"
CLIENT_COLUMNS = {ADDRESS: [("client_ip", "string")], DEVICE: [("mobile_type", "string"), ("is_mobile", "boolean")],
                  LABELS: [("browser", "string"), ("os", "string"), ("device_type", "string")],
                  REFERRER: [("referrer", "string")], AGENT: [("user_agent", "string")]}

CLICK_NEEDS = (ADDRESS, DEVICE, LABELS, REFERRER)


def extract_link_codes(requests: DataFrame) -> DataFrame:
    """request_id, requested_at and the requested code of every request with one."""
    coded = with_link_code(requests).where(F.col("link_code").isNotNull())
    return coded.select("request_id", "requested_at", "link_code").distinct()


def clean_block_code(code: str | Column) -> Column:
    """A stored block code without surrounding white space and one pair of JSON quotes."""
    trimmed = trim_space(code)
    return F.regexp_replace(trimmed, r'^"(.*)"$', "$1")


def block_pairs(country_blocks: DataFrame) -> DataFrame:
    """Distinct (link_id, code) pairs with the stored codes cleaned."""
    return country_blocks.select("link_id", clean_block_code("country_code").alias("code")).distinct()


def link_settings(links: DataFrame, link_expirations: DataFrame | None = None,
                  country_blocks: DataFrame | None = None) -> DataFrame:
    """One row per link with everything resolution reads."""
    out = links
    if link_expirations is not None:
        exp = link_expirations.select("link_id", F.col("expires_at").alias("_exp_at"),
                                      F.col("expired_url").alias("_exp_url"),
                                      F.lit(True).alias("_has_exp")).distinct()
        out = out.join(exp, "link_id", "left")
    else:
        out = (out.withColumn("_exp_at", F.lit(None).cast("timestamp"))
                  .withColumn("_exp_url", F.lit(None).cast("string"))
                  .withColumn("_has_exp", F.lit(None).cast("boolean")))
    if country_blocks is not None:
        listed = country_blocks.select("link_id").distinct().withColumn("_listed", F.lit(True))
        out = out.join(listed, "link_id", "left")
    else:
        out = out.withColumn("_listed", F.lit(None).cast("boolean"))
    return out.select(
        "link_id",
        blank_to_null("username").alias("username"),
        "url",
        F.coalesce("http_status", F.lit(DEFAULT_STATUS)).alias("http_status"),
        F.when(F.col("_has_exp"), F.col("_exp_at")).otherwise(F.col("expires_at")).alias("expires_at"),
        F.coalesce(F.when(is_set("not_found_url"), F.col("not_found_url")),
                   F.when(is_set("_exp_url"), F.col("_exp_url"))).alias("fallback_url"),
        is_set("password_hash").alias("protected"),
        F.coalesce(F.col("_listed"), F.lit(False)).alias("has_block_list"),
        "android_deep_link", "play_store_link", "ios_deep_link", "mobile_url", "desktop_url")


def _attach_links(coded: DataFrame, settings: DataFrame, hot: list[str]) -> DataFrame:
    side = in_all_parts(settings.withColumnRenamed("link_id", "_link_id"), "_link_id", hot)
    joined = coded.join(side, (F.col("link_code") == F.col("_link_id")) & (F.col("_part") == F.col("_side_part")), "left")
    return joined.withColumn("found", F.col("_link_id").isNotNull()).drop("_link_id", "_side_part")


def _device_target(r) -> tuple[Column, Column]:
    kind, url = None, None
    for field, applies in DEVICE_ROUTES:
        cond = applies(r) & is_set(r[field])
        kind = F.when(cond, F.lit(field)) if kind is None else kind.when(cond, F.lit(field))
        url = F.when(cond, r[field]) if url is None else url.when(cond, r[field])
    return kind.otherwise(F.lit("url")), url.otherwise(r["url"])


def request_details(requests: DataFrame, geo_ranges: DataFrame | None = None, country_names: DataFrame | None = None,
                    needs: tuple[str, ...] = (DEVICE,), deduplicate: bool = True, cache_dimensions: bool = False) -> DataFrame:
    """Every coded request once, with those details of its client that ``needs`` names; others are NULL.

    An address is located only if ``geo_ranges`` are given.
    """
    coded = with_link_code(requests).where(F.col("link_code").isNotNull())
    for need, add in ((ADDRESS, with_client_ip), (DEVICE, with_mobile_type), (LABELS, with_agent_labels)):
        if need in needs:
            coded = add(coded)
    coded = coded.select("request_id", "requested_at", "link_code", "password_ok", *[c for need in needs for c, _ in CLIENT_COLUMNS[need]])
    if deduplicate:
        # Copies are identical, so deduplicating the derived values is exact
        # and shuffles short labels rather than agent and header texts.
        coded = coded.distinct()
    coded = coded.withColumns({c: F.lit(None).cast(kind) for need, columns in CLIENT_COLUMNS.items() if need not in needs for c, kind in columns})
    if geo_ranges is None:
        return coded.withColumns({c: F.lit(None).cast("string") for c in ("country_code", "country_name")})
    return with_country(coded, geo_ranges, country_names, cache=cache_dimensions)


def resolve(requests: DataFrame, links: DataFrame, link_expirations: DataFrame | None,
            country_blocks: DataFrame | None, geo_ranges: DataFrame | None, country_names: DataFrame | None,
            home_url: str = HOME_URL, needs: tuple[str, ...] = (ADDRESS, DEVICE), deduplicate: bool = True,
            cache_dimensions: bool = False, hot: list[str] | None = None) -> DataFrame:
    """Every coded request with its link settings, each rule's verdict, the
    outcome, target and status. Works on a stream as well when
    ``deduplicate`` is False and the stream is deduplicated upstream; a
    stream passes ``cache_dimensions`` so the static sides are built once
    instead of once per micro-batch. ``hot`` names codes that get a large share
    of the requests, which a stream can't find out by itself."""
    details = request_details(requests, geo_ranges, country_names, needs, deduplicate, cache_dimensions)
    if hot is None:
        hot = [] if requests.isStreaming or fits_broadcast(links) else most_frequent(with_link_code(requests), "link_code")
    return decide(details, links, link_expirations, country_blocks, home_url, cache_dimensions, hot)


def decide(details: DataFrame, links: DataFrame, link_expirations: DataFrame | None, country_blocks: DataFrame | None,
           home_url: str = HOME_URL, cache_dimensions: bool = False, hot: list[str] | None = None) -> DataFrame:
    """The rules' verdicts for requests from ``request_details``; rows of the codes in ``hot`` are spread over several tasks."""
    hot = hot or []
    coded = details.withColumn("_part", row_part("link_code", "request_id", hot))
    settings = link_settings(links, link_expirations, country_blocks)
    if cache_dimensions:
        settings = settings.persist()
    r = _attach_links(coded, settings, hot)
    if country_blocks is not None:
        # Membership of the visitor's country in the link's list is an
        # equi-join on (code, country), so no list is ever gathered per link.
        pairs = block_pairs(country_blocks).select(
            F.col("link_id").alias("_bl_link"), F.col("code").alias("_bl_code"), F.lit(True).alias("_in_list"))
        if cache_dimensions:
            pairs = pairs.persist()
        same = ((F.col("link_code") == F.col("_bl_link")) & (F.col("country_code") == F.col("_bl_code"))
                & (F.col("_part") == F.col("_side_part")))
        r = r.join(in_all_parts(pairs, "_bl_link", hot), same, "left").drop("_bl_link", "_bl_code", "_side_part")
    else:
        r = r.withColumn("_in_list", F.lit(None).cast("boolean"))
    r = r.drop("_part")
    kind, route_url = _device_target(r)
    r = r.withColumns({
        "expired": F.coalesce(F.col("found") & F.col("expires_at").isNotNull()
                              & (F.col("requested_at") > F.col("expires_at")), F.lit(False)),
        "blocked": F.col("found") & F.col("has_block_list") & (
            F.col("country_code").isNull() | F.coalesce(F.col("_in_list"), F.lit(False))),
        "gate": (F.when(~F.col("protected"), F.lit("open"))
                  .when(F.col("password_ok").isNull(), F.lit("challenge"))
                  .when(F.col("password_ok"), F.lit("passed"))
                  .otherwise(F.lit("rejected"))),
        "target_kind": kind,
        "route_url": route_url,
    })
    r = r.withColumn("outcome", (F.when(~F.col("found"), F.lit("not_found"))
                                  .when(F.col("blocked"), F.lit("blocked"))
                                  .when(F.col("gate") == "challenge", F.lit("password_required"))
                                  .when(F.col("gate") == "rejected", F.lit("password_rejected"))
                                  .when(F.col("expired") & F.col("fallback_url").isNull(), F.lit("expired"))
                                  .when(F.col("expired"), F.lit("fallback"))
                                  .otherwise(F.lit("redirected"))))
    served = F.col("outcome").isin("fallback", "redirected")
    r = r.withColumns({
        "target_url": (F.when(F.col("outcome") == "not_found", F.lit(home_url))
                        .when(F.col("outcome") == "fallback", F.col("fallback_url"))
                        .when(F.col("outcome") == "redirected", F.col("route_url"))),
        "final_status": (F.when(F.col("outcome") == "not_found", F.lit(NOT_FOUND_STATUS))
                          .when(served, F.col("http_status")).cast("int")),
        "log_click": served & F.col("username").isNotNull(),
    })
    return r


def resolve_redirects(resolved: DataFrame) -> DataFrame:
    return resolved.select("request_id", "requested_at", "link_code", "outcome", "target_url",
                           F.col("final_status").alias("http_status"), "log_click", "country_code")


def lookup_links(resolved: DataFrame) -> DataFrame:
    return resolved.select("request_id", "link_code", "found", "username", "url",
                           "http_status", "expires_at", "fallback_url")


def apply_expiry(resolved: DataFrame) -> DataFrame:
    return resolved.where("found").select(
        "request_id", "link_code", "expired",
        F.when(F.col("expired"), F.col("fallback_url")).alias("fallback_url"))


def apply_country_block(resolved: DataFrame) -> DataFrame:
    return resolved.where("found").select("request_id", "link_code", "country_code",
                                          "has_block_list", "blocked")


def apply_password_gate(resolved: DataFrame) -> DataFrame:
    return resolved.where("found").select("request_id", "link_code", "gate")


def route_by_device(resolved: DataFrame) -> DataFrame:
    return resolved.where("found").select("request_id", "link_code", "target_kind",
                                          F.col("route_url").alias("target_url"))


def build_click_log(resolved: DataFrame) -> DataFrame:
    """Enriched click rows of the served redirects of owned links (from a
    resolution made with the needs CLICK_NEEDS)."""
    clicks = resolved.where("log_click")
    return clicks.select(
        F.col("request_id").alias("click_id"), F.col("link_code").alias("link_id"),
        F.col("requested_at").alias("clicked_at"),
        campaign_field("url", "campaign").alias("campaign"),
        campaign_field("url", "source").alias("source"),
        campaign_field("url", "medium").alias("medium"),
        "os", "browser", "device_type",
        F.coalesce("referrer", F.lit("")).alias("referrer"),
        F.col("client_ip").alias("ip"), F.col("country_name").alias("country"))


def outcome_counts_per_link(resolved: DataFrame) -> DataFrame:
    return (resolved.groupBy("link_code", "outcome")
            .agg(F.count(F.lit(1)).alias("requests")))


def blocked_requests_by_country(resolved: DataFrame) -> DataFrame:
    return (resolved.where(F.col("outcome") == "blocked")
            .groupBy("link_code", "country_code")
            .agg(F.first("country_name", ignorenulls=True).alias("country_name"),
                 F.count(F.lit(1)).alias("requests")))


def password_failures_by_client(resolved: DataFrame) -> DataFrame:
    return (resolved.where(F.col("outcome") == "password_rejected")
            .groupBy("link_code", "client_ip")
            .agg(F.count(F.lit(1)).alias("failures"), F.min("requested_at").alias("first_at"),
                 F.max("requested_at").alias("last_at")))


def unknown_code_requests(resolved: DataFrame) -> DataFrame:
    return (resolved.where(F.col("outcome") == "not_found")
            .groupBy("link_code")
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.count_distinct("client_ip").alias("clients"),
                 F.min("requested_at").alias("first_at"), F.max("requested_at").alias("last_at")))


def routing_target_mix(resolved: DataFrame) -> DataFrame:
    return (resolved.where(F.col("outcome") == "redirected")
            .groupBy("link_code", "target_kind").agg(F.count(F.lit(1)).alias("requests")))


def changed_link_ids(before: DataFrame, after: DataFrame) -> DataFrame:
    """Codes whose catalog row was removed or whose URL changed."""
    b = before.select("link_id", F.col("url").alias("_before"))
    a = after.select("link_id", F.col("url").alias("_after"), F.lit(True).alias("_kept"))
    joined = b.join(a, "link_id", "left")
    return joined.where(F.col("_kept").isNull() | ~F.col("_before").eqNullSafe(F.col("_after"))).select("link_id")


def rule_change_impact(requests: DataFrame, before: DataFrame, after: DataFrame,
                       link_expirations: DataFrame, country_blocks: DataFrame,
                       geo_ranges: DataFrame, country_names: DataFrame) -> DataFrame:
    """Requests whose outcome, target or status differs between two catalogs.

    Only requests for a changed code can resolve differently. They are found and
    described once, and both catalogs decide on that copy.
    """
    changed = changed_link_ids(before, after)
    coded = with_link_code(requests)
    affected = coded.join(changed, coded["link_code"] == changed["link_id"], "left_semi").drop("link_code")
    details = written_once(request_details(affected, geo_ranges, country_names, (ADDRESS, DEVICE)))
    hot = [] if fits_broadcast(before) else most_frequent(details, "link_code")

    def run(links: DataFrame) -> DataFrame:
        return decide(details, links.join(changed, "link_id", "left_semi"), link_expirations, country_blocks, hot=hot) \
            .select("request_id", "link_code", "outcome", "target_url", "final_status")

    old, new = run(before).alias("o"), run(after).alias("n")
    joined = old.join(new, "request_id")
    differs = ~(F.col("o.outcome").eqNullSafe(F.col("n.outcome"))
                & F.col("o.target_url").eqNullSafe(F.col("n.target_url"))
                & F.col("o.final_status").eqNullSafe(F.col("n.final_status")))
    return joined.where(differs).select(
        "request_id", F.col("o.link_code").alias("link_code"),
        F.col("o.outcome").alias("outcome_before"), F.col("o.target_url").alias("target_before"),
        F.col("n.outcome").alias("outcome_after"), F.col("n.target_url").alias("target_after"))


def expired_link_traffic(resolved: DataFrame) -> DataFrame:
    """Requests that reached an expired link, per code and UTC day, split into
    those served a fallback and those served nothing; shows which expired
    links still draw visitors and may be worth extending."""
    from linklytics.functions.values import utc_date
    hit = resolved.where(F.col("outcome").isin("expired", "fallback"))
    return (hit.groupBy("link_code", utc_date("requested_at").alias("request_date"))
            .agg(F.count(F.when(F.col("outcome") == "fallback", F.lit(1))).alias("fallback_served"),
                 F.count(F.when(F.col("outcome") == "expired", F.lit(1))).alias("not_served"),
                 F.count(F.lit(1)).alias("requests")))
