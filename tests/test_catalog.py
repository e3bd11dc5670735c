"""Bulk creation, change replay and constraint checks."""

from __future__ import annotations

import json
import os

import pytest

from linklytics.operators import catalog
from linklytics.plans import jobs
from tests.helpers import link, table, ts


def submissions(spark, bodies, session="s1"):
    return table(spark, "link_submissions", [
        {"request_id": i, "submitted_at": ts("2024-03-01T12:00:00"), "session_id": session, "body": b}
        for i, b in enumerate(bodies, 1)])


def test_parse_errors_and_types(spark):
    good = json.dumps({"longUrl": "https://x.example/a", "name": "", "http_status": "307", "qr_code": "true",
                       "expiration": "2024-05-01T12:30", "psswd": "secret", "country_block": ["AA", "AA", None],
                       "campaign": {"name": "n", "id": 5}, "extra": 1})
    bodies = [
        "  " + good + "\n",
        good + " trailing",                  # made up for the test: junk after the object
        '{"longUrl": "https://x", }',        # made up for the test: trailing comma
        "[" + good + "]",
        '{"LongUrl": "https://x"}',
        '{"longUrl": ""}',
        '{"longUrl": "https://x", "expiration": "2024-02-30 10:00"}',
        '{"longUrl": "https://x", "expiration": "2024-02-03 10:00:60"}',
        '{"longUrl": "https://x", "expiration": "soon"}',
        '{"longUrl": "https://x", "expiration": "2024-02-03 10:00:05", "http_status": 301.0, "qr_code": false}',
        '{"longUrl": "https://x"',
    ]
    got = {r["request_id"]: r for r in catalog.parse_link_submissions(submissions(spark, bodies)).collect()}
    first = got[1]
    assert first["error"] is None and first["name"] == "" and first["http_status"] == 307
    assert first["qr_code"] is None and first["has_password"] is True
    assert first["country_block"] == ["AA", "AA", None]
    assert first["campaign"]["name"] == "n" and first["campaign"]["id"] == "5" and first["campaign"]["term"] is None
    assert first["expires_at"] == ts("2024-05-01T12:30:00").replace(tzinfo=None)
    assert [got[i]["error"] for i in range(2, 12)] == [
        "malformed_json", "malformed_json", "malformed_json", "missing_url", "missing_url",
        "bad_expiration", "bad_expiration", "bad_expiration", None, "malformed_json"]
    assert got[10]["http_status"] == 301 and got[10]["qr_code"] is False
    assert got[2]["long_url"] is None and got[2]["has_password"] is None


@pytest.mark.parametrize("expiration", ["5", "1714566600", "true", "false", "[]", '["2024-05-01T12:30"]', "{}", "1.5"])
def test_an_expiration_that_is_no_text_is_rejected(spark, expiration):
    # Made-up request bodies.
    subs = submissions(spark, ['{"longUrl": "https://x", "expiration": %s}' % e for e in (expiration, "null", '""')])
    assert [r["error"] for r in catalog.parse_link_submissions(subs).orderBy("request_id").collect()] == ["bad_expiration", None, None]
    made = catalog.create_links(subs, table(spark, "user_sessions", []), table(spark, "links", [link("a", seq=1)]))
    assert [(r["status"], r["seq"]) for r in made.results.orderBy("request_id").collect()] == [("rejected", None), ("created", 2), ("created", 3)]


def test_owner_from_live_session_only(spark):
    subs = table(spark, "link_submissions", [
        {"request_id": 1, "submitted_at": ts("2024-03-01T12:00:00"), "session_id": "s1", "body": "{}"},
        {"request_id": 2, "submitted_at": ts("2024-03-05T12:00:00"), "session_id": "s1", "body": "{}"},
        {"request_id": 3, "submitted_at": ts("2024-03-01T12:00:00"), "session_id": "S1", "body": "{}"},
        {"request_id": 4, "submitted_at": ts("2024-03-01T12:00:00"), "session_id": None, "body": "{}"},
        {"request_id": 5, "submitted_at": ts("2024-02-01T12:00:00"), "session_id": "s1", "body": "{}"},
        {"request_id": 6, "submitted_at": ts("2024-03-01T12:00:00"), "session_id": "s2", "body": "{}"}])
    sessions = table(spark, "user_sessions", [
        {"session_id": "s1", "username": "ann", "login_at": ts("2024-02-10T00:00:00"),
         "logout_at": ts("2024-03-05T12:00:00")},
        {"session_id": "s2", "username": "", "login_at": ts("2024-01-01T00:00:00")}])
    got = dict(catalog.attribute_owners(subs, sessions).collect())
    assert got == {1: "ann", 2: None, 3: None, 4: None, 5: None, 6: None}


def test_codes_skip_taken_and_reserved(spark):
    # 'auth' is the bijective base-62 code of a number just above the catalog's mark.
    auth_value = spark.range(1).selectExpr("1").select(
        catalog.base62_value(catalog.F.lit("auth")).alias("v")).first()["v"]
    links = table(spark, "links", [link("x", seq=auth_value - 2), link("dup", seq=1),
                                   link(None, seq=2)])
    taken_code = spark.range(1).select(catalog.base62_code(catalog.F.lit(auth_value - 1)).alias("c")).first()["c"]
    links = links.unionByName(table(spark, "links", [link(taken_code, seq=3)]))
    reqs = spark.createDataFrame([(r,) for r in (30, 10, 20)], "request_id long")
    got = sorted((r["request_id"], r["seq"], r["link_id"]) for r in catalog.assign_short_codes(reqs, links).collect())
    assert [g[1] for g in got] == [auth_value + 1, auth_value + 2, auth_value + 3]
    assert all(g[2] not in ("auth", taken_code) for g in got)


def test_update_delete_refresh_replay(spark):
    links = table(spark, "links", [link("a", seq=1, username="ann", url="u0"), link("b", seq=2, username="bob"),
                                   link("c", seq=3, username="")])
    changes = table(spark, "link_changes", [
        {"request_id": 1, "requested_at": ts("2024-03-01T00:00:00"), "action": "update", "link_id": "a",
         "username": "ann", "new_url": "u1"},
        {"request_id": 2, "requested_at": ts("2024-03-01T00:00:00"), "action": "update", "link_id": "a",
         "username": "ANN", "new_url": "bad"},
        {"request_id": 3, "requested_at": ts("2024-03-02T00:00:00"), "action": "update", "link_id": "a",
         "username": "ann", "new_url": "u2"},
        {"request_id": 4, "requested_at": ts("2024-03-03T00:00:00"), "action": "delete", "link_id": "b",
         "username": "bob"},
        {"request_id": 5, "requested_at": ts("2024-03-04T00:00:00"), "action": "delete", "link_id": "b",
         "username": "bob"},
        {"request_id": 6, "requested_at": ts("2024-03-04T00:00:00"), "action": "update", "link_id": "b",
         "username": "bob", "new_url": "late"},
        {"request_id": 7, "requested_at": ts("2024-03-04T00:00:00"), "action": "update", "link_id": "c",
         "username": "", "new_url": "x"}])
    upd = {r["request_id"]: r for r in catalog.update_link_destinations(links, changes).collect()}
    assert (upd[1]["status"], upd[1]["old_url"]) == ("updated", "u0")
    assert (upd[3]["status"], upd[3]["old_url"]) == ("updated", "u1")
    assert upd[2]["status"] == "not_found" and upd[7]["status"] == "not_found"
    assert upd[6]["status"] == "updated"
    deleted = catalog.delete_links_cascade(links, changes, table(spark, "click_log", []),
                                           table(spark, "link_expirations", []), table(spark, "country_blocks", []))
    assert dict((r["request_id"], r["status"]) for r in deleted.results.collect()) == {4: "removed", 5: "not_found"}
    refreshed = {r["link_id"]: r["url"] for r in catalog.refresh_link_catalog(links, changes).collect()}
    assert refreshed == {"a": "u2", "c": "https://d.example/c"}


def test_creation_job_is_idempotent(spark, scratch):
    body = json.dumps({"longUrl": "https://same.example/", "psswd": "p"})
    subs = submissions(spark, [body, body, "{broken"])
    sessions = table(spark, "user_sessions", [{"session_id": "s1", "username": "ann",
                                               "login_at": ts("2024-01-01T00:00:00")}])
    links = table(spark, "links", [link("a", seq=1)])
    root = os.path.join(scratch, "catalog")
    first = {r["request_id"]: r for r in jobs.run_link_creation(spark, subs, sessions, links, root).collect()}
    assert [first[i]["status"] for i in (1, 2, 3)] == ["created", "created", "rejected"]
    assert first[1]["link_id"] != first[2]["link_id"] and first[1]["username"] == "ann"
    again = jobs.run_link_creation(spark, subs, sessions, links, root)
    assert again.count() == 0
    made = jobs.read_committed(spark, root, "links")
    assert made.count() == 2 and made.where("password_hash IS NULL").count() == 0
    assert "p" not in [r["password_hash"] for r in made.collect()]


def test_constraint_violations(spark):
    links = table(spark, "links", [link("a", seq=1), link("a", seq=2), link("b", seq=2, username="x" * 21),
                                   link("c" * 63, seq=4)])
    clicks = table(spark, "click_log", [{"click_id": 1, "link_id": "zz", "clicked_at": ts("2024-01-01T00:00:00"),
                                         "browser": "b" * 21}])
    found = {tuple(r) for r in catalog.check_constraints(
        links, clicks, table(spark, "link_expirations", []), table(spark, "country_blocks", [])).collect()}
    assert ("links", "link_id", "duplicate_key", "a") in found
    assert ("links", "seq", "duplicate_key", "a") in found and ("links", "seq", "duplicate_key", "b") in found
    assert ("links", "username", "too_long", "b") in found
    assert ("links", "link_id", "too_long", "c" * 63) in found
    assert ("click_log", "link_id", "orphan", "1") in found and ("click_log", "browser", "too_long", "1") in found
