"""Jobs that write: snapshots, exports and idempotent click-log builds."""

from __future__ import annotations

import json
import os
from pathlib import Path

import pytest

from linklytics.operators.repair import repair_catalog
from linklytics.plans import jobs
from tests.helpers import click, link, table, ts


def test_snapshots_never_overwrite_and_cascade(spark, scratch):
    links = table(spark, "links", [link("a", seq=1, username="ann"), link("b", seq=2, username="bob")])
    changes = table(spark, "link_changes", [
        {"request_id": 1, "requested_at": ts("2024-03-01T00:00:00"), "action": "delete", "link_id": "a",
         "username": "ann"},
        {"request_id": 2, "requested_at": ts("2024-03-01T00:00:00"), "action": "update", "link_id": "b",
         "username": "bob", "new_url": "https://new/"}])
    clicks = table(spark, "click_log", [click(1, "a"), click(2, "b"), click(3, "zz")])
    exps = table(spark, "link_expirations", [{"link_id": "a", "expires_at": ts("2024-05-01T00:00:00")}])
    blocks = table(spark, "country_blocks", [{"link_id": "a", "country_code": "AA"}, {"link_id": "zz", "country_code": "B"}])
    root = os.path.join(scratch, "after-delete")
    campaigns = spark.createDataFrame([("a", "spring"), ("b", "autumn")], "link_id string, name string")
    statuses = jobs.write_deletion_snapshots(links, changes, clicks, exps, blocks, root, campaigns)
    assert [r["name"] for r in spark.read.parquet(os.path.join(root, "campaigns")).collect()] == ["autumn"]
    assert [tuple(r) for r in statuses.collect()] == [(1, "a", "removed")]
    assert sorted(r["click_id"] for r in spark.read.parquet(os.path.join(root, "click_log")).collect()) == [2, 3]
    assert spark.read.parquet(os.path.join(root, "link_expirations")).count() == 0
    assert [r["link_id"] for r in spark.read.parquet(os.path.join(root, "country_blocks")).collect()] == ["zz"]
    path = os.path.join(scratch, "updated")
    jobs.write_updated_catalog(links, changes, path)
    urls = {r["link_id"]: r["url"] for r in spark.read.parquet(path).collect()}
    assert urls["b"] == "https://new/"
    with pytest.raises(Exception):
        jobs.write_updated_catalog(links, changes, path)


def test_owner_report_export_keeps_nulls(spark, scratch):
    links = table(spark, "links", [link("a", link_tag=None)])
    path = os.path.join(scratch, "owners")
    jobs.export_owner_reports(links, table(spark, "click_log", []), path)
    docs = [json.loads(x) for f in Path(path).glob("part-*.json") for x in f.read_text().splitlines()]
    assert docs[0]["top_browser"] is None and docs[0]["links"][0]["link_tag"] is None


def test_click_log_build_appends_once(spark, scratch):
    links = table(spark, "links", [link("a", seq=1)])
    reqs = table(spark, "redirect_requests", [
        {"request_id": 7, "requested_at": ts("2024-02-01T00:00:00"), "received_at": ts("2024-02-01T00:00:01"),
         "path": "/a", "user_agent": "Mozilla/5.0 (Windows NT 10.0) Chrome/1", "remote_addr": "1.2.3.4:1"}] * 2)
    empty = [table(spark, t, []) for t in ("link_expirations", "country_blocks", "geo_ranges", "country_names")]
    log = os.path.join(scratch, "log")
    assert jobs.append_served_clicks(spark, reqs, links, *empty, log) == 1
    assert jobs.append_served_clicks(spark, reqs, links, *empty, log) == 0
    assert spark.read.parquet(log).count() == 1


def test_page_previews_and_the_catalog_they_fill(spark, scratch):
    page = '<html><head><meta property="og:title" content="Shop &amp; more"><meta property="og:image" content="https://i/1"></head></html>'
    pages = table(spark, "page_snapshots", [{"page_id": 1, "url": "https://d.example/a", "fetched_at": ts("2024-01-01T00:00:00"), "html": page}])
    jobs.export_page_previews(pages, os.path.join(scratch, "previews"))
    docs = [json.loads(x) for f in Path(scratch, "previews").glob("part-*.json") for x in f.read_text().splitlines()]
    assert docs[0]["title"] == "Shop & more" and docs[0]["images"][0]["url"] == "https://i/1" and docs[0]["videos"] == []
    jobs.write_autofilled_catalog(table(spark, "links", [link("a", link_name="old"), link("b", seq=2, link_name="kept")]), pages, os.path.join(scratch, "filled"))
    names = {r["link_id"]: r["link_name"] for r in spark.read.parquet(os.path.join(scratch, "filled")).collect()}
    assert names == {"a": "Shop & more", "b": "kept"}


def test_repaired_catalog_resolves_as_before_and_needs_no_second_repair(spark, scratch):
    links = table(spark, "links", [link("a", has_country_block=False, desktop_url="", link_tag=""), link("b", seq=2, has_country_block=True, mobile_url="https://m/")])
    deadlines = table(spark, "link_expirations", [{"link_id": "a", "expires_at": ts("2024-01-05T00:00:00"), "expired_url": "https://late/"},
                                                  {"link_id": "gone", "expires_at": ts("2024-01-05T00:00:00")}])
    blocks = table(spark, "country_blocks", [{"link_id": i, "country_code": c} for i, c in (("a", '"AB"'), ("a", "AB"), ("a", "AA"), ("gone", "AA"))])
    root = os.path.join(scratch, "repaired")
    jobs.write_repaired_catalog(links, deadlines, blocks, root)
    read = lambda name: spark.read.parquet(os.path.join(root, name))
    a, b = read("links").orderBy("link_id").collect()
    assert (a["has_country_block"], a["blocked_countries"], a["not_found_url"], a["link_tag"], a["has_device_redirect"]) == (True, ["AA", "AB"], "https://late/", None, False)
    assert (b["has_country_block"], b["blocked_countries"], b["has_device_redirect"], b["http_status"]) == (False, [], True, 308)
    assert sorted(map(tuple, read("country_blocks").collect())) == [("a", "AA"), ("a", "AB")]
    assert [r["link_id"] for r in read("orphan_blocks").collect()] == [r["link_id"] for r in read("orphan_expirations").collect()] == ["gone"]
    again = repair_catalog(read("links").drop("blocked_countries"), deadlines, read("country_blocks")).links
    assert sorted(map(str, again.collect())) == sorted(map(str, [a, b]))
