"""Where clicks come from, how they fade with a link's age, and which were lost."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linklytics.functions.values import is_set, trim_space, utc_date
from linklytics.operators.clicks import distinct_clicks
from linklytics.operators.enrich import with_link_code
from linklytics.operators.frames import SIDE_PART, in_all_parts, most_frequent, number_within, row_part

MICROS_PER_WEEK = 7 * 86_400_000_000


def referrer_host(referrer: str | Column) -> Column:
    """The host in a referring address as browsers send it, in lower case; '' when nothing is left.

    Scheme, user name, port, path, query and fragment go; ``www.`` stays.
    """
    address = F.regexp_replace(trim_space(referrer), r"^([^/?#]+:)?//", "")
    authority = F.regexp_extract(address, r"^[^/?#]*", 0)
    return F.lower(F.regexp_replace(F.regexp_replace(authority, r"(?s)^.*@", ""), r":[0-9]+\z", ""))


def referrer_hosts_per_link(links: DataFrame, click_log: DataFrame, archived_clicks: DataFrame) -> DataFrame:
    """Ranked click counts per link and referring host, so that all pages of a site count as one.

    Hosts are taken before copies of a click are removed, which shuffles short
    names instead of whole addresses. Clicks without a recorded referrer are left out.
    """
    def hosts(clicks: DataFrame) -> DataFrame:
        known = clicks.where(F.col("referrer").isNotNull())
        return distinct_clicks(known.select("click_id", "link_id", referrer_host("referrer").alias("host")))

    counts = hosts(click_log).unionByName(hosts(archived_clicks)).groupBy("link_id", "host").agg(
        F.count(F.lit(1)).alias("clicks")).join(links.select("link_id"), "link_id", "left_semi")
    ranked = number_within(counts, ["link_id"], [F.col("clicks").desc(), F.col("host").asc()], "rank")
    return ranked.select("link_id", "host", "clicks", F.col("rank").cast("int").alias("rank"))


def qr_scan_share(links: DataFrame, click_log: DataFrame) -> DataFrame:
    """Per QR-enabled link and UTC day: clicks, and how many look like scans.

    A scan comes from a phone and sends an empty referrer. A referrer or
    device that wasn't recorded makes no scan.
    """
    scan = (F.col("referrer") == "") & (F.lower(trim_space("device_type")) == "phone")
    daily = distinct_clicks(click_log.select("click_id", "link_id", utc_date("clicked_at").alias("click_date"),
                                             F.coalesce(scan, F.lit(False)).alias("scan"))) \
        .groupBy("link_id", "click_date").agg(F.count(F.lit(1)).alias("clicks"), F.count_if("scan").alias("scans"))
    return daily.join(links.where("qr_code").select("link_id"), "link_id", "left_semi") \
        .withColumn("share", F.col("scans") / F.col("clicks"))


def click_decay_by_cohort(links: DataFrame, click_log: DataFrame, archived_clicks: DataFrame) -> DataFrame:
    """Clicks by link age in whole weeks, for the links made in the same UTC month.

    ``links`` counts all links of the month, ``active_links`` those clicked at
    that age. A click's age needs its link's creation time, so single clicks
    are joined to links; the most clicked links are spread over several tasks.
    """
    logs = [click_log, archived_clicks]
    hot = most_frequent(logs[0].select("link_id").unionByName(logs[1].select("link_id")), "link_id")
    first, second = (distinct_clicks(log, "link_id", "clicked_at") for log in logs)
    clicks = first.unionByName(second).withColumn(SIDE_PART, row_part("link_id", "click_id", hot))
    dated = links.select("link_id", "created_at", F.trunc(utc_date("created_at"), "month").alias("cohort"))
    age = F.unix_micros("clicked_at") - F.unix_micros("created_at")
    weeks = ((age - F.pmod(age, F.lit(MICROS_PER_WEEK))) / MICROS_PER_WEEK).cast("int")
    per_link = clicks.join(in_all_parts(dated, "link_id", hot), ["link_id", SIDE_PART]) \
        .groupBy("cohort", weeks.alias("age_weeks"), "link_id").agg(F.count(F.lit(1)).alias("clicks"))
    by_age = per_link.groupBy("cohort", "age_weeks").agg(
        F.count(F.lit(1)).alias("active_links"), F.sum("clicks").cast("bigint").alias("clicks"))
    sizes = dated.groupBy("cohort").agg(F.count(F.lit(1)).alias("links"))
    return by_age.join(sizes, "cohort").select("cohort", "age_weeks", "links", "active_links", "clicks")


def lost_click_audit(requests: DataFrame, resolved: DataFrame, click_log: DataFrame) -> DataFrame:
    """Links and UTC days on which served and stored clicks differ in number.

    ``resolved`` is the resolution of ``requests``. Stored clicks count only on
    the days from the first to the last request. ``missing`` is negative where
    more clicks are stored than were served.
    """
    day = utc_date("requested_at")
    first, last = (requests.select(pick(day)).scalar() for pick in (F.min, F.max))
    served = resolved.where("log_click").groupBy(F.col("link_code").alias("link_id"), day.alias("click_date")) \
        .agg(F.count(F.lit(1)).alias("served")).withColumn("stored", F.lit(0).cast("bigint"))
    stored = distinct_clicks(click_log.select("click_id", "link_id", utc_date("clicked_at").alias("click_date"))) \
        .where(F.col("click_date").between(first, last)).groupBy("link_id", "click_date") \
        .agg(F.count(F.lit(1)).alias("stored")).withColumn("served", F.lit(0).cast("bigint"))
    both = served.unionByName(stored).groupBy("link_id", "click_date").agg(
        F.sum("served").alias("served"), F.sum("stored").alias("stored"))
    return both.where("served <> stored").withColumn("missing", F.col("served") - F.col("stored"))


def destination_sites(resolved: DataFrame) -> DataFrame:
    """The sites that visitors are really sent to, with the requests, links and owners behind each.

    Covers device and fallback addresses. Requests are summed per link first, so
    a busy site doesn't gather all its requests in one task.
    """
    sent = resolved.where(F.col("outcome").isin("redirected", "fallback") & F.col("target_url").isNotNull())
    per_link = sent.groupBy(referrer_host("target_url").alias("host"), "link_code").agg(
        F.count("*").alias("requests"), F.first("username").alias("username"), F.min("requested_at").alias("first_at"), F.max("requested_at").alias("last_at"))
    return per_link.groupBy("host").agg(
        F.sum("requests").alias("requests"), F.count("*").alias("links"), F.count_distinct("username").alias("owners"),
        F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"))


def click_bursts(links: DataFrame, click_log: DataFrame, seconds: int = 60) -> DataFrame:
    """The most clicks that each link ever got within ``seconds``, and when.

    Each click also ends its own stay in the window ``seconds`` later. In the
    order of all these events, a click's place tells how many stays have ended
    before it, and so how many clicks are in the window. Links are not gathered,
    so a link with a third of all clicks is spread over many tasks. ``burst_at``
    is the click that completes the first of the largest bursts.
    """
    clicks = distinct_clicks(click_log, "link_id", "clicked_at").join(links.select("link_id"), "link_id", "left_semi")
    numbered = number_within(clicks, ["link_id"], [F.col("clicked_at"), F.col("click_id")], "number")
    # A stay that ends at the time of a click is over: exactly ``seconds`` apart is not within them.
    events = numbered.select("link_id", "click_id", "number", "clicked_at", F.explode(F.array(
        F.struct(F.col("clicked_at").alias("at"), F.lit(1).alias("kind")),
        F.struct(F.timestamp_add("SECOND", F.lit(seconds), F.col("clicked_at")).alias("at"), F.lit(0).alias("kind")))).alias("event")) \
        .select("link_id", "click_id", "number", "clicked_at", "event.*")
    placed = number_within(events, ["link_id"], [F.col(c) for c in ("at", "kind", "click_id")], "place")
    inside = (F.lit(2) * F.col("number") - F.col("place")).alias("clicks")
    best = placed.where("kind = 1").select("link_id", inside, "clicked_at") \
        .groupBy("link_id").agg(F.max(F.struct("clicks", (-F.unix_micros("clicked_at")).alias("age"))).alias("best"))
    return best.select("link_id", F.col("best.clicks").alias("clicks"), F.timestamp_micros(-F.col("best.age")).alias("burst_at"))


def code_typo_suggestions(requests: DataFrame, links: DataFrame) -> DataFrame:
    """Existing codes that differ from a requested unknown one by a single letter, changed, added, left out.

    Two such codes are equal once a letter is left out of one or both. So each code
    is listed under itself and under its forms without one letter, and codes meet
    in a join on these forms; no code is compared with all others. Longer codes
    than any in the catalog, but for one letter, can't have a match and aren't listed.
    """
    asked = with_link_code(requests).where(F.col("link_code").isNotNull()).select("request_id", "link_code").distinct() \
        .groupBy("link_code").agg(F.count("*").alias("requests"))
    unknown = asked.join(links.select(F.col("link_id").alias("link_code")), "link_code", "left_anti")
    longest = links.agg(F.max(F.char_length("link_id"))).first()[0] or 0

    def forms(code: str) -> Column:
        size = F.char_length(code)
        shorter = F.transform(F.sequence(F.lit(1), size), lambda i: F.concat(F.left(F.col(code), i - 1), F.substring(F.col(code), i + 1, size)))
        return F.explode(F.array_distinct(F.concat(F.array(F.col(code)), shorter))).alias("form")

    near = unknown.where((F.col("link_code") != "") & (F.char_length("link_code") <= longest + 1)).select("link_code", "requests", forms("link_code"))
    known = links.where("link_id <> ''").select("link_id", forms("link_id"))
    # Two letters that changed places share a form as well, but are two changes.
    return near.join(known, "form").where(F.levenshtein("link_code", "link_id") == 1) \
        .select("link_code", "requests", F.col("link_id").alias("suggestion")).distinct()


def campaign_rollup(links: DataFrame, click_log: DataFrame) -> DataFrame:
    """Clicks per campaign, source and medium, with subtotals by source and campaign and the total of each owner.

    ``level`` tells a subtotal from a value that was not recorded: 0 is the full
    detail, 1 sums over media, 2 over campaigns too, and 3 is the owner's total.
    Clicks are counted per link first, so the levels are summed from few rows.
    """
    labels = ["source", "campaign", "medium"]
    counts = distinct_clicks(click_log, "link_id", *labels).groupBy("link_id", *labels).agg(F.count("*").alias("clicks"))
    owned = counts.join(links.where(is_set("username")).select("link_id", "username"), "link_id") \
        .groupBy("username", *labels).agg(F.sum("clicks").alias("clicks"))
    sets = [[F.col(c) for c in ["username", *labels[:n]]] for n in (3, 2, 1, 0)]
    level = F.bit_count(F.grouping_id("username", *labels)).cast("int").alias("level")
    return owned.groupingSets(sets, "username", *labels).agg(level, F.sum("clicks").alias("clicks")) \
        .select("username", "level", *labels, "clicks")
