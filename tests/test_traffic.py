"""Click origin, link age, lost clicks, report calls and the current catalog, on answers worked out by hand."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from linklytics.operators import catalog, reports, traffic
from linklytics.operators.redirects import resolve
from linklytics.plans import jobs
from linklytics.sources import read_table
from linklytics.streaming import changelog
from tests.helpers import click, link, table, ts


def change(request_id, at, action, link_id, username="ann", new_url=None):
    return {"request_id": request_id, "requested_at": ts(at), "action": action, "link_id": link_id,
            "username": username, "new_url": new_url}


def test_referrer_hosts(spark):
    cases = {" HTTPS://me@Site.example:8443/a?b": "site.example", "": "", "  ": "", "//cdn.example#x": "cdn.example",
             "www.example.com/a@b": "www.example.com", "a@b@host:80": "host", "site.example?to=http://other/": "site.example",
             "android-app://com.mail/": "com.mail", "https://": "", "host:80\n": "host"}
    df = spark.createDataFrame([(r,) for r in cases], "referrer string")
    got = dict(df.select("referrer", traffic.referrer_host("referrer")).collect())
    assert got == cases


def test_link_age_counts_whole_weeks(spark):
    links = table(spark, "links", [link("a", seq=1), link("b", seq=2)])  # made 2024-01-01
    clicks = table(spark, "click_log", [click(1, "a", clicked_at=ts("2024-01-08T00:00:00")),
                                        click(2, "a", clicked_at=ts("2024-01-07T23:59:59")),
                                        click(3, "a", clicked_at=ts("2023-12-31T23:00:00")), click(4, "zz")])
    archive = table(spark, "archived_clicks", [{"click_id": 1, "link_id": "b", "clicked_at": ts("2024-01-09T00:00:00")}] * 2)
    got = {tuple(r) for r in traffic.click_decay_by_cohort(links, clicks, archive).collect()}
    january = dt.date(2024, 1, 1)
    assert got == {(january, 1, 2, 2, 2), (january, 0, 2, 1, 1), (january, -1, 2, 1, 1)}


def test_lost_clicks(spark):
    links = table(spark, "links", [link("a", seq=1), link("b", seq=2)])
    asked = [{"request_id": i, "requested_at": ts(at), "received_at": ts(at), "path": f"/{code}", "remote_addr": "1.2.3.4:1"}
             for i, (at, code) in enumerate([("2024-02-01T10:00:00", "a"), ("2024-02-01T11:00:00", "a"),
                                             ("2024-02-02T10:00:00", "b")])]
    requests = table(spark, "redirect_requests", asked + asked[:1])
    stored = table(spark, "click_log", [click(1, "a"), click(1, "a"), click(2, "zz"),
                                        click(3, "b", clicked_at=ts("2024-02-02T01:00:00")),
                                        click(4, "a", clicked_at=ts("2024-02-03T01:00:00"))])
    empty = [table(spark, t, []) for t in ("link_expirations", "country_blocks", "geo_ranges", "country_names")]
    got = {tuple(r) for r in traffic.lost_click_audit(requests, resolve(requests, links, *empty), stored)
           .select("link_id", "click_date", "served", "stored", "missing").collect()}
    day = dt.date(2024, 2, 1)
    assert got == {("a", day, 2, 1, 1), ("zz", day, 0, 1, -1)}


def test_report_calls_show_links_to_their_owners_only(spark):
    links = table(spark, "links", [link("a", seq=1), link("b", seq=2, username="bob"), link("c", seq=3), link("n", seq=4, username=None)])
    clicks = table(spark, "click_log", [click(1, "a"), click(2, "b")])
    calls = table(spark, "link_changes", [change(1, "2024-01-01", "update", "a"), change(2, "2024-01-02", "delete", "a"),
                                          change(3, "2024-01-01", "update", "b"), change(4, "2024-01-01", "update", "c"),
                                          change(5, "2024-01-01", "update", "n", username=None),
                                          change(6, "2024-01-01", "update", "a", username="Ann")])
    got = {(r["username"], r["link_id"]): r for r in reports.answer_report_calls(calls, links, clicks).collect()}
    assert {k: r["status"] for k, r in got.items()} == {
        ("ann", "a"): "found", ("ann", "b"): "not_found", ("ann", "c"): "found", (None, "n"): "not_found", ("Ann", "a"): "not_found"}
    assert got["ann", "a"]["browsers"][0].asDict() == {"name": "Chrome", "value": 1}
    assert got["ann", "c"]["browsers"] == [] and got["ann", "b"]["browsers"] is None
    assert reports.answer_call(links, clicks, "ann", "b").count() == 0
    assert reports.answer_call(links, clicks, None, "n").count() == 0
    assert [e["link_id"] for e in reports.answer_call(links, clicks, "ann", sort="clicks_asc").first()["links"]] == ["c", "a"]


def test_current_catalog(spark, scratch):
    links = table(spark, "links", [link("a", seq=1, link_tag="", password_hash=""), link("b", seq=2)])
    body = json.dumps({"longUrl": "https://new.example/", "country_block": ["AA"], "campaign": {"name": "spring"}})
    submissions = table(spark, "link_submissions", [
        {"request_id": i, "submitted_at": ts("2024-03-01T00:00:00"), "session_id": "s", "body": body} for i in (1, 2)])
    sessions = table(spark, "user_sessions", [{"session_id": "s", "username": "ann", "login_at": ts("2024-01-01")}])
    changes = table(spark, "link_changes", [
        change(1, "2024-02-01", "delete", "c"), change(2, "2024-04-01", "update", "c", new_url="https://later.example/"),
        change(3, "2024-04-01", "delete", "d"), change(4, "2024-04-01", "delete", "b")])
    blocks = table(spark, "country_blocks", [{"link_id": "a", "country_code": "BB"}, {"link_id": "b", "country_code": "BB"}])
    listing = {r["link_id"]: r for r in catalog.catalog_listing(
        catalog.current_catalog(links, submissions, sessions, changes)).collect()}
    assert set(listing) == {"a", "c"}  # the requests made c and d; d and b are removed again
    assert listing["c"]["url"] == "https://later.example/" and listing["c"]["campaign_name"] == "spring"
    assert listing["a"]["link_tag"] is None and not listing["a"]["protected"] and listing["a"]["http_status"] == 308
    jobs.write_current_catalog(links, submissions, sessions, changes, blocks, scratch + "/now")
    stored = read_table(spark, scratch + "/now", "country_blocks").collect()
    assert {tuple(r) for r in stored} == {("a", "BB"), ("c", "AA")}
    assert read_table(spark, scratch + "/now", "links").count() == 2


def test_destination_history(spark):
    links = table(spark, "links", [link("a", seq=1, url="v1"), link("b", seq=2, url="w1")])
    changes = table(spark, "link_changes", [
        change(1, "2024-02-02", "update", "a", new_url="v2"), change(2, "2024-02-02", "update", "a", new_url=""),
        change(3, "2024-02-04", "delete", "a"), change(4, "2024-02-05", "update", "a", new_url="never"),
        change(5, "2024-02-02", "update", "b", username="bob", new_url="not his")])
    clicks = table(spark, "click_log", [click(i, "a", clicked_at=ts(f"2024-02-0{i}")) for i in range(1, 6)] + [click(9, "b")])
    got = {tuple(r) for r in catalog.destination_history(links, changes, clicks)
           .select("link_id", "version", "url", F.dayofmonth("valid_from"), F.dayofmonth("valid_to"), "clicks").collect()}
    assert got == {("a", 1, "v1", None, 2, 1), ("a", 2, "v2", 2, 2, 0), ("a", 3, "", 2, 4, 2), ("b", 1, "w1", None, None, 1)}


def test_compacted_changelog_reads_the_same(spark, scratch):
    path, schema = scratch + "/log", "k string, v int"
    for batch, rows in enumerate([[("a", 1), ("b", 1)], [("a", 2)], [("c", 3)], [("a", 4)]]):
        changelog.append_batch(spark.createDataFrame(rows, schema), path, batch)
    before = set(changelog.current(spark, path, ["k"], schema).collect())
    changelog.compact(spark, path, ["k"], schema)
    assert changelog.read(spark, path, schema).count() == 4  # a, b and c, and the last batch
    assert set(changelog.current(spark, path, ["k"], schema).collect()) == before
    changelog.append_batch(spark.createDataFrame([("b", 5)], schema), path, 4)
    changelog.compact(spark, path, ["k"], schema)
    assert {tuple(r) for r in changelog.current(spark, path, ["k"], schema).collect()} == {("a", 4), ("b", 5), ("c", 3)}
