"""Approximate answers with stated error bounds.

Distinct visitors use theta sketches: a sketch keeps every hash below its
nominal size (so small counts are exact) and has a relative standard error
of 1/sqrt(2^lg) beyond it. Sketches are built map-side, merged per key and
unioned across links, so a hot link never ships its raw addresses.

Heavy hitters use frequent-item summaries of a fixed size, built and merged
the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linklytics.functions.values import utc_date
from linklytics.operators.clicks import distinct_clicks
from linklytics.operators.reports import owned_links

# 2^14 hashes: exact below 16,384 distinct values, relative standard error
# about 0.8% above, so a 5% error is more than six standard errors away.
THETA_LG_ENTRIES = 14


def _address(ip: str):
    """The address as sketches take it: they skip empty strings, which count as an address here."""
    return F.concat(F.lit("="), F.col(ip))


def approx_unique_visitors_per_link(links: DataFrame, click_log: DataFrame,
                                    lg_entries: int = THETA_LG_ENTRIES) -> DataFrame:
    """Estimated distinct non-NULL ip per clicked link (copies of a click do not
    change a distinct count, so no deduplication is needed)."""
    sketches = (click_log.groupBy("link_id")
                .agg(F.theta_sketch_agg(_address("ip"), lg_entries).alias("_s")))
    return (sketches.join(links.select("link_id"), "link_id", "left_semi")
            .select("link_id", F.theta_sketch_estimate("_s").cast("double").alias("visitors")))


def approx_daily_unique_visitors(links: DataFrame, click_log: DataFrame,
                                 lg_entries: int = THETA_LG_ENTRIES) -> DataFrame:
    """Estimated distinct non-NULL ip per owner and UTC day.

    Sketches are built per link and day, joined to the owner (one row per
    link and day, never per click) and unioned per owner and day.
    """
    per_link = (click_log.groupBy("link_id", utc_date("clicked_at").alias("click_date"))
                .agg(F.theta_sketch_agg(_address("ip"), lg_entries).alias("_s")))
    owners = owned_links(links).select("link_id", "username")
    merged = (per_link.join(owners, "link_id")
              .groupBy("username", "click_date").agg(F.theta_union_agg("_s", lg_entries).alias("_s")))
    return merged.select("username", "click_date",
                         F.theta_sketch_estimate("_s").cast("double").alias("visitors"))


HEAVY_HITTER_ITEMS = 10_000         # referrers a summary keeps; estimates err by about 0.02% of all clicks
REPORT_SHARE = 0.0075               # report when the estimate reaches 0.75% of all clicks


def approx_referrer_heavy_hitters(links: DataFrame, click_log: DataFrame,
                                  items: int = HEAVY_HITTER_ITEMS,
                                  share: float = REPORT_SHARE) -> DataFrame:
    """Referrers with an estimated share of at least ``share`` of all clicks.

    Every referrer with at least 1% of the clicks is reported and none below
    0.5%. Clicks are summarised per link before links are looked up, so a join
    sees one summary for each link and never a click. NULL referrers count as
    clicks only.
    """
    per_link = distinct_clicks(click_log, "link_id", "referrer").groupBy("link_id").agg(
        F.count(F.lit(1)).alias("clicks"),
        F.expr(f"approx_top_k_accumulate(referrer, {items}) FILTER (WHERE referrer IS NOT NULL)").alias("summary"))
    # Grouped by a constant, so that a log without clicks gives no group: summaries of no rows can't be merged.
    merged = per_link.join(links.select("link_id"), "link_id", "left_semi").groupBy(F.lit("all")).agg(
        F.sum("clicks").alias("all_clicks"),
        F.expr(f"approx_top_k_estimate(approx_top_k_combine(summary, {items}), {int(1 / share) + 1})").alias("top"))
    return merged.select("all_clicks", F.inline("top")).where(F.col("count") >= F.lit(share) * F.col("all_clicks")) \
        .select(F.col("item").alias("referrer"), F.col("count").cast("double").alias("estimated_clicks"))


# Ranks of reported quantiles err by less than 0.5 % of a period's requests with a sketch of this size.
DELAY_SKETCH_SIZE = 800
QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}


def daily_delay_sketches(requests: DataFrame) -> DataFrame:
    """A sketch, for each UTC day of request time, of how long requests took to reach the log.

    A sketch has a fixed size whatever the day's traffic, so days can be stored
    for good and merged to any period without reading the requests again.
    ``requests`` and ``longest_us`` are exact.
    """
    delays = requests.select("request_id", utc_date("requested_at").alias("request_date"),
                             (F.unix_micros("received_at") - F.unix_micros("requested_at")).alias("delay")).distinct()
    return delays.groupBy("request_date").agg(F.count("*").alias("requests"), F.max("delay").alias("longest_us"),
                                              F.kll_sketch_agg_bigint("delay", DELAY_SKETCH_SIZE).alias("sketch"))


def delay_quantiles(sketches: DataFrame, period: str = "month") -> DataFrame:
    """Median, 95th and 99th percentile and maximum of the delay, in seconds, for each ``period``.

    ``sketches`` are those of ``daily_delay_sketches``; ``period`` is a unit that
    ``trunc`` knows (week, month, quarter or year).
    """
    merged = sketches.groupBy(F.trunc("request_date", period).alias("period_start")).agg(
        F.sum("requests").alias("requests"), F.max("longest_us").alias("longest"), F.kll_merge_agg_bigint("sketch", DELAY_SKETCH_SIZE).alias("sketch"))
    return merged.select("period_start", "requests", *[
        (F.kll_sketch_get_quantile_bigint("sketch", F.lit(share)) / 1e6).alias(f"{name}_delay_s") for name, share in QUANTILES.items()],
        (F.col("longest") / 1e6).alias("max_delay_s"))
