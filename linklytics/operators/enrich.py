"""Request enrichment: user-agent labels, mobile type, client address, country.

Requests delivered twice are identical, so every operator works on one row
per request_id. Geolocation is a range join turned into an equi-join: each
address range is listed under every /16 block it touches (disjoint ranges
give at most 65,536 + ranges rows), an address joins on its block and then
checks the bounds. The block table has a proven size bound and is broadcast,
so the request log is never shuffled for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linklytics.functions import agents
from linklytics.functions.addresses import client_address, ipv4_number
from linklytics.functions.codes import is_link_code, path_code

_UA = "_ua_lower"
GEO_BLOCK_BITS = 16
HEADER_COLUMNS = ["x_forwarded_for", "remote_addr", "x_real_ip"]


def with_agent_labels(requests: DataFrame) -> DataFrame:
    """Add browser, os and device_type; the agent text is lower-cased once."""
    lowered = requests.withColumn(_UA, F.lower("user_agent"))
    return lowered.withColumns({"browser": agents.browser_label(_UA, lowered=True),
                                "os": agents.os_label(_UA, lowered=True),
                                "device_type": agents.device_label(_UA, lowered=True)}).drop(_UA)


def with_mobile_type(requests: DataFrame) -> DataFrame:
    lowered = requests.withColumn(_UA, F.lower("user_agent"))
    return lowered.withColumns({"mobile_type": agents.mobile_type(_UA, lowered=True),
                                "is_mobile": agents.is_mobile(_UA, lowered=True)}).drop(_UA)


def with_client_ip(requests: DataFrame) -> DataFrame:
    return requests.withColumn(
        "client_ip", client_address("x_forwarded_for", "remote_addr", "x_real_ip"))


def with_link_code(requests: DataFrame) -> DataFrame:
    code = path_code("path")
    return requests.withColumn("link_code", F.when(is_link_code(code), code))


def geo_blocks(geo_ranges: DataFrame) -> DataFrame:
    """(block, ip_lo, ip_hi, country_code) with one row per range and /16 block."""
    ranges = geo_ranges.select(ipv4_number("ip_start").alias("ip_lo"),
                               ipv4_number("ip_end").alias("ip_hi"), "country_code")
    ranges = ranges.where(F.col("ip_lo").isNotNull() & F.col("ip_hi").isNotNull()
                          & (F.col("ip_lo") <= F.col("ip_hi")))
    blocks = F.sequence(F.shiftright("ip_lo", GEO_BLOCK_BITS), F.shiftright("ip_hi", GEO_BLOCK_BITS))
    return ranges.select(F.explode(blocks).alias("geo_block"), "ip_lo", "ip_hi", "country_code")


def with_country(df: DataFrame, geo_ranges: DataFrame, country_names: DataFrame,
                 ip_col: str = "client_ip", cache: bool = False) -> DataFrame:
    """Add country_code and country_name of an address column; NULL for IPv6,
    invalid or unlisted addresses. With ``cache`` the two small lookup
    tables are kept in memory, for streams that join them every batch."""
    blocks = geo_blocks(geo_ranges)
    names = country_names.select("country_code", "country_name").distinct()
    if cache:
        blocks, names = blocks.persist(), names.persist()
    number = ipv4_number(ip_col)
    keyed = df.withColumns({"_ip_num": number, "_geo_block": F.shiftright(number, GEO_BLOCK_BITS)})
    cond = ((keyed["_geo_block"] == blocks["geo_block"])
            & (keyed["_ip_num"] >= blocks["ip_lo"]) & (keyed["_ip_num"] <= blocks["ip_hi"]))
    located = keyed.join(blocks, cond, "left").select(*[keyed[c] for c in df.columns],
                                                      blocks["country_code"])
    named = located.join(names, "country_code", "left")
    return named.select(*df.columns, "country_code", "country_name")


# Derived values are computed map-side, before deduplication: copies of a
# request are identical, so their derived values are too, and the shuffle
# then carries short labels instead of long header and agent texts.

def classify_user_agents(requests: DataFrame) -> DataFrame:
    return with_agent_labels(requests).select("request_id", "browser", "os", "device_type").distinct()


def detect_mobile(requests: DataFrame) -> DataFrame:
    return with_mobile_type(requests).select("request_id", "mobile_type", "is_mobile").distinct()


def client_ip(requests: DataFrame) -> DataFrame:
    return with_client_ip(requests).select("request_id", "client_ip").distinct()


def geolocate_addresses(requests: DataFrame, geo_ranges: DataFrame,
                        country_names: DataFrame) -> DataFrame:
    located = with_country(client_ip(requests), geo_ranges, country_names)
    return located.select("request_id", "client_ip", "country_code", "country_name")


def enrich_requests(requests: DataFrame, geo_ranges: DataFrame,
                    country_names: DataFrame) -> DataFrame:
    """Every derived client detail of each request in one row."""
    derived = with_mobile_type(with_agent_labels(with_client_ip(with_link_code(requests))))
    base = derived.select("request_id", "requested_at", "link_code", "client_ip", "browser", "os",
                          "device_type", "mobile_type", "is_mobile", "referrer").distinct()
    enriched = with_country(base, geo_ranges, country_names)
    return enriched.select("request_id", "requested_at", "link_code", "client_ip",
                           "country_code", "country_name", "browser", "os", "device_type",
                           "mobile_type", "is_mobile", "referrer")


def extract_campaign_params(links: DataFrame) -> DataFrame:
    """Campaign, source and medium of each link from its destination URL."""
    from linklytics.functions.urls import campaign_field
    return links.select("link_id", *[campaign_field("url", f).alias(f)
                                     for f in ("campaign", "source", "medium")])


def redirect_latency_by_hour(requests: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per UTC hour of request time: requests and the delay (seconds) until
    they reached the log, as median, 95th percentile and maximum, to size
    the lateness bound of the request stream. Percentiles are approximate
    with rank error at most 1/``accuracy`` of the hour's requests; the
    maximum is exact."""
    from linklytics.functions.values import utc_hour_start
    delays = (requests.select("request_id", "requested_at", "received_at").distinct()
              .withColumn("delay", (F.unix_micros("received_at") - F.unix_micros("requested_at")) / F.lit(1e6)))
    stats = (delays.groupBy(utc_hour_start("requested_at").alias("hour_start"))
             .agg(F.count(F.lit(1)).alias("requests"),
                  F.percentile_approx("delay", [0.5, 0.95], accuracy).alias("_p"),
                  F.max("delay").alias("max_delay_s")))
    return stats.select("hour_start", "requests", F.col("_p")[0].alias("p50_delay_s"),
                        F.col("_p")[1].alias("p95_delay_s"), "max_delay_s")
