"""Small cases worked out by hand: late and repeated arrivals, first runs without rows, odd values."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from linklytics.functions.codes import base62_code, base62_value
from linklytics.functions.urls import form_decode
from linklytics.operators import redirects, reports
from linklytics.operators.catalog import parse_link_submissions
from linklytics.operators.sketches import approx_unique_visitors_per_link
from linklytics.plans import jobs
from linklytics.streaming import jobs as streams
from tests.helpers import click, link, table, ts


def one(spark, column):
    return spark.range(1).select(column.alias("v")).first()["v"]


@pytest.mark.parametrize("number, code", [(1, "a"), (62, "9"), (63, "aa"), (10 ** 18, "ak09NVCKkTh")])
def test_codes_of_numbers(spark, number, code):
    assert one(spark, base62_code(F.lit(number))) == code
    assert one(spark, base62_value(F.lit(code))) == number


def test_codes_reach_the_largest_number_and_no_further(spark):
    largest = 2 ** 63 - 1
    assert one(spark, base62_value(base62_code(F.lit(largest)))) == largest
    assert one(spark, base62_value(F.lit("99999999999"))) is None


@pytest.mark.parametrize("raw, text", [("caf%C3%A9+x", "café x"), ("caf%E9", "caf%E9"), ("a%zz", "a%zz"), ("%EF%BF%BD", "�")])
def test_escapes_that_are_not_utf8_stay(spark, raw, text):
    assert one(spark, form_decode(F.lit(raw))) == text


def test_an_empty_address_is_a_visitor(spark):
    clicks = table(spark, "click_log", [click(1, "a", ip=""), click(2, "a", ip="1.1.1.1"), click(3, "a", ip=None)])
    assert approx_unique_visitors_per_link(table(spark, "links", [link("a")]), clicks).first()["visitors"] == 2


def test_repeated_keys_and_a_newline_after_the_expiration(spark):
    # Made-up request bodies.
    bodies = ['{"longUrl": "https://one/", "longUrl": "https://two/"}', '{"longUrl": "https://one/", "expiration": "2024-05-01T10:00\\n"}']
    rows = [{"request_id": i, "submitted_at": ts("2024-01-01T00:00:00"), "body": b} for i, b in enumerate(bodies)]
    got = {r["request_id"]: r for r in parse_link_submissions(table(spark, "link_submissions", rows)).collect()}
    assert (got[0]["long_url"], got[0]["error"]) == ("https://two/", None)
    assert got[1]["error"] == "bad_expiration"


def land(df, folder, name):
    df.write.parquet(os.path.join(folder, name))


def test_stream_counts_clicks_in_any_order(spark, scratch):
    links = table(spark, "links", [link("a", seq=1), link("b", seq=2)])
    arrivals = [[click(9, "zz")], [click(1, "a", browser="X", clicked_at=ts("2024-03-20T00:00:00"))],
                [click(2, "a", browser="X", clicked_at=ts("2024-03-01T00:00:00")), click(3, "b", browser=None)],
                [click(1, "a", browser="X", clicked_at=ts("2024-03-20T00:00:00")), click(2, "a", browser="X", clicked_at=ts("2024-03-01T00:00:00"))]]
    landing, out, progress = (os.path.join(scratch, p) for p in ("landing", "out", "progress"))
    for i, rows in enumerate(arrivals):
        land(table(spark, "click_log", rows), landing, f"f{i}")
        streams.start_link_counts(spark, os.path.join(landing, "*"), links, out, progress).awaitTermination()
    log = table(spark, "click_log", [c for rows in arrivals for c in rows])
    want = reports.link_breakdown(links, log)
    for got, expected in ((streams.read_link_counts(spark, out), want.drop("rank")), (streams.read_ranked_lists(spark, out), want)):
        assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))
    assert (("a", "browser", "X", 2) in set(map(tuple, streams.read_link_counts(spark, out).collect())))


def lookups(spark, *rows):
    return table(spark, "country_patches", [{"click_id": 1, "looked_up_at": ts(t), "country": c} for t, c in rows])


def test_latest_lookup_wins_over_all_runs(spark, scratch):
    log = table(spark, "click_log", [click(1, "a", country="A"), click(2, "a", country="C")])
    country = lambda df: {r["click_id"]: r["country"] for r in df.collect()}
    root = os.path.join(scratch, "back-and-forth")
    assert country(jobs.run_country_backfill(spark, log, lookups(spark, ("2024-03-01T00:00:00", None)), root)) == {1: "A", 2: "C"}
    assert country(jobs.run_country_backfill(spark, log, lookups(spark, ("2024-03-02T00:00:00", "B")), root))[1] == "B"
    assert country(jobs.run_country_backfill(spark, log, lookups(spark, ("2024-03-04T00:00:00", "A")), root))[1] == "A"
    assert country(jobs.run_country_backfill(spark, log, lookups(spark, ("2024-03-03T00:00:00", "B")), root))[1] == "A"


def test_creation_recovers_from_a_run_that_rejects_everything(spark, scratch):
    links, sessions = table(spark, "links", [link("a", seq=1)]), table(spark, "user_sessions", [])
    # Made-up request bodies.
    ask = lambda i, body: table(spark, "link_submissions", [{"request_id": i, "submitted_at": ts("2024-01-01T00:00:00"), "body": body}])
    assert [r["status"] for r in jobs.run_link_creation(spark, ask(1, "junk"), sessions, links, scratch).collect()] == ["rejected"]
    made = jobs.run_link_creation(spark, ask(2, '{"longUrl": "https://new/"}'), sessions, links, scratch).collect()
    assert [(r["status"], r["link_id"]) for r in made] == [("created", "b")]


def test_streams_without_a_result_are_empty(spark, scratch):
    patches = os.path.join(scratch, "patches")
    land(lookups(spark, ("2024-03-01T00:00:00", None)), patches, "p")
    out = os.path.join(scratch, "out")
    streams.start_country_backfill(spark, os.path.join(patches, "*"), out, os.path.join(scratch, "c1")).awaitTermination()
    assert streams.patched_click_log(spark, table(spark, "click_log", [click(1, "a", country="A")]), out).first()["country"] == "A"
    assert streams.read_click_log(spark, os.path.join(scratch, "nothing")).count() == 0


def test_a_hot_code_is_spread_over_tasks(spark):
    requests = table(spark, "redirect_requests", [
        {"request_id": i, "requested_at": ts("2024-02-01T00:00:00"), "received_at": ts("2024-02-01T00:00:01"),
         "path": "/a" if i % 3 else f"/c{i}", "remote_addr": "1.2.3.4:1"} for i in range(600)])
    links = table(spark, "links", [link("a", seq=1), *(link(f"c{i}", seq=i + 2) for i in range(600))])
    limits = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in limits}
    try:
        for k, v in limits.items():
            spark.conf.set(k, v)
        resolved = redirects.resolve(requests, links, None, None, None, None)
        hot = redirects.resolve_redirects(resolved).where("link_code = 'a'")
        assert hot.select(F.spark_partition_id()).distinct().count() > 3
        counts = {r["link_code"]: r["requests"] for r in redirects.outcome_counts_per_link(resolved).collect()}
        assert counts["a"] == 400 and counts["c3"] == 1
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_reports_of_one_owner_and_one_link(spark):
    links = table(spark, "links", [link("a", seq=1, username="ann"), link("b", seq=2, username="bob"), link("c", seq=3, username="ann")])
    clicks = table(spark, "click_log", [click(1, "a"), click(2, "b"), click(3, "c")])
    assert [r["link_id"] for r in reports.link_report(links, clicks, "ann", "a").collect()] == ["a"]
    assert reports.link_report(links, clicks, "ann", "b").count() == 0
    assert [(r["username"], r["total_clicks"]) for r in reports.owner_report(links, clicks, username="ann").collect()] == [("ann", 2)]
