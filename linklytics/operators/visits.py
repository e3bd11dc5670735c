"""What visitors do over time: visits, repeated clicks and guessed passwords.

Each question needs what came before a request of the same visitor. Visitors can
be as busy as a third of the log, so rows look back through ``latest_before``,
which spreads one visitor over many tasks, and groups are only ever summed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linklytics.operators.frames import latest_before

PAUSE_MINUTES = 30
REPEAT_SECONDS = 60
# Parts of the names by which crawlers, preview fetchers and scripts announce themselves.
MACHINE_AGENT = r"(?i)bot|crawl|spider|preview|curl/"


def _seconds_since(later: str, earlier: str):
    return (F.unix_micros(later) - F.unix_micros(earlier)) / 1_000_000


def visitor_sessions(resolved: DataFrame) -> DataFrame:
    """Visits: a visitor's served requests with at most half an hour between one and the next.

    A visitor is a client address. Visits have no greatest length.
    """
    order = ["requested_at", "request_id"]
    clicks = resolved.where(F.col("outcome").isin("redirected", "fallback") & F.col("client_ip").isNotNull()) \
                     .select("client_ip", *order, "link_code")
    seen = latest_before(clicks, ["client_ip"], order, F.col("requested_at"), "previous")
    opens = F.col("previous").isNull() | (_seconds_since("requested_at", "previous") > PAUSE_MINUTES * 60)
    opened = seen.withColumn("opening", F.when(opens, F.struct(F.col("requested_at").alias("started_at"), F.col("link_code").alias("first_link"))))
    placed = latest_before(opened, ["client_ip"], order, F.col("opening"), "running")
    visit = F.coalesce("opening", "running")
    return placed.select("client_ip", visit.alias("visit"), "requested_at", "link_code") \
        .groupBy("client_ip", "visit").agg(F.max("requested_at").alias("ended_at"), F.count("*").alias("clicks"),
                                           F.count_distinct("link_code").alias("links")) \
        .select("client_ip", "visit.started_at", "ended_at", "clicks", "links", "visit.first_link")


def genuine_clicks_per_link(resolved: DataFrame) -> DataFrame:
    """Logged clicks of each link: by machines, repeats within a minute, and genuine ones.

    A repeat follows a click of the same address and agent on the same link,
    which may be a repeat itself. Clicks without an address are never repeats.
    """
    machine = F.coalesce(F.col("user_agent").rlike(MACHINE_AGENT), F.lit(False))
    clicks = resolved.where("log_click").select(
        F.col("link_code").alias("link_id"), "client_ip", "user_agent",
        "requested_at", "request_id", machine.alias("machine"))
    people = clicks.where(~F.col("machine") & F.col("client_ip").isNotNull())
    seen = latest_before(people, ["link_id", "client_ip", "user_agent"], ["requested_at", "request_id"],
                         F.col("requested_at"), "previous")
    repeats = seen.where(_seconds_since("requested_at", "previous") <= REPEAT_SECONDS).groupBy("link_id").agg(F.count("*").alias("repeats"))
    totals = clicks.groupBy("link_id").agg(F.count("*").alias("clicks"), F.count_if("machine").alias("machine"))
    found = F.coalesce("repeats", F.lit(0))
    return totals.join(repeats, "link_id", "left").select(
        "link_id", "clicks", "machine", found.alias("repeats"), (F.col("clicks") - F.col("machine") - found).alias("genuine"))


def password_guess_runs(resolved: DataFrame) -> DataFrame:
    """Failed password attempts of one client on one link that end in a success, as one row each.

    Every attempt belongs to the run that the client's last success before it
    left open. Attempts from blocked countries or without an address don't count.
    """
    attempts = resolved.where(F.col("found") & F.col("gate").isin("rejected", "passed") & ~F.col("blocked") & F.col("client_ip").isNotNull()) \
        .select("link_code", "client_ip", "requested_at", "request_id", (F.col("gate") == "passed").alias("passed"))
    runs = latest_before(attempts, ["link_code", "client_ip"], ["requested_at", "request_id"],
                         F.when(F.col("passed"), F.col("request_id")), "after_pass")
    return runs.groupBy("link_code", "client_ip", "after_pass").agg(
        F.max(F.when(F.col("passed"), F.col("request_id"))).alias("request_id"), F.count_if(~F.col("passed")).alias("failures"),
        F.min(F.when(~F.col("passed"), F.col("requested_at"))).alias("first_at"),
        F.max(F.when(F.col("passed"), F.col("requested_at"))).alias("passed_at")) \
        .where("request_id is not null and failures > 0") \
        .select("request_id", "link_code", "client_ip", "failures", "first_at", "passed_at")
