"""Streams that follow a changing catalog end where a look at all rows at once ends."""

from __future__ import annotations

import datetime as dt
import json
import os
import random

import pytest
from pyspark.sql import functions as F

from linklytics.functions.codes import RESERVED_ROUTES
from linklytics.operators.frames import latest_before
from linklytics.operators.history import lookup_as_of
from linklytics.operators.catalog import current_catalog
from linklytics.operators.clicks import backfill_click_countries
from linklytics.operators.reports import BREAKDOWN_DIMENSIONS
from linklytics.streaming import changelog, dashboard, live
from tests.helpers import click, link, table, ts

START = ts("2024-02-01T00:00:00")


def minute(n):
    return START + dt.timedelta(minutes=n)


def utc(stamp):
    return stamp.replace(tzinfo=dt.timezone.utc)


def test_latest_before_looks_back_over_slices(spark):
    rng = random.Random(1)
    rows = [("hot" if rng.random() < 0.8 else rng.choice(["a", None]), i, i if rng.random() < 0.02 else None) for i in range(3000)]
    got = latest_before(spark.createDataFrame(rows, "k string, i int, v int").repartition(5), ["k"], ["i"], F.col("v"), "before").collect()
    last, want = {}, set()
    for k, i, v in rows:
        want.add((k, i, v, last.get(k)))
        last[k] = v if v is not None else last.get(k)
    assert {tuple(r) for r in got} == want and len(got) == 3000


def test_lookups_at_the_time_of_each_request(spark):
    catalog = spark.createDataFrame([("a", "ann", "u0", None), ("b", "", "ub", None), ("n", "bob", "un", minute(10))],
                                    "link_id string, username string, url string, born_at timestamp")
    change = lambda i, at, link_id, user, url: {"request_id": i, "requested_at": minute(at), "action": "update" if url else "delete",
                                                "link_id": link_id, "username": user, "new_url": url}
    changes = table(spark, "link_changes", [
        change(1, 5, "a", "ann", "u1"), change(2, 5, "a", "ann", "u2"), change(3, 6, "a", "Ann", "no"), change(4, 20, "a", "ann", None),
        change(5, 21, "a", "ann", "late"), change(6, 9, "n", "bob", None), change(7, 12, "n", "bob", "v1"), change(8, 1, "b", "", None)])
    asked = [(1, 4, "a"), (2, 5, "a"), (3, 19, "a"), (4, 20, "a"), (5, 22, "a"), (6, 9, "n"), (7, 10, "n"), (8, 12, "n"), (9, 2, "b"), (10, 2, "zz")]
    requests = spark.createDataFrame([(i, minute(at), c) for i, at, c in asked], "request_id bigint, requested_at timestamp, link_code string")
    got = {r["request_id"]: tuple(r)[3:] for r in lookup_as_of(requests, catalog, changes).collect()}
    gone = (False, None, None)
    assert got == {1: (True, "ann", "u0"), 2: (True, "ann", "u2"), 3: (True, "ann", "u2"), 4: gone, 5: gone, 6: gone, 7: (True, "bob", "un"),
                   8: (True, "bob", "v1"), 9: (True, None, "ub"), 10: gone}


def world(seed):
    """Made-up links, creation requests, changes and redirect requests that often concern the same few codes."""
    rng = random.Random(seed)
    links = [link(c, seq=i, url=f"https://old/{c}", username=rng.choice(["ann", "bob", None])) for i, c in enumerate("abcdef", 1)]
    submissions = [{"request_id": i, "submitted_at": minute(rng.randrange(100)), "session_id": rng.choice(["s1", "s2", None]),
                    "body": json.dumps({"longUrl": f"https://new/{i}"} if rng.random() < 0.8 else {})} for i in range(1, 16)]
    changes = [{"request_id": i, "requested_at": minute(rng.randrange(100)), "action": rng.choice(["update", "update", "delete"]),
                "link_id": rng.choice("abcdefghijklmnopq"), "username": rng.choice(["ann", "bob"]), "new_url": f"https://changed/{i}"} for i in range(40)]
    requests = [{"request_id": i, "requested_at": minute(rng.randrange(100)), "received_at": minute(200), "path": "/" + rng.choice("aaaabcdefghijklmnopqrs")}
                for i in range(150)]
    requests += requests[:10]
    return links, {"redirect_requests": requests, "link_submissions": submissions, "link_changes": changes}, rng


SESSIONS = [{"session_id": s, "username": u, "login_at": ts("2024-01-01T00:00:00")} for s, u in (("s1", "ann"), ("s2", "bob"))]


def simulate(links, arrivals):
    """Row by row: number the created links, then look at the catalog's state at each request."""
    owner = {s["session_id"]: s["username"] for s in SESSIONS}
    letters = [c for c in "ghijklmnopqrstuvwxyz" if c not in RESERVED_ROUTES]
    known = {l["link_id"]: (None, l["username"], l["url"]) for l in links}
    for s in sorted(arrivals["link_submissions"], key=lambda s: s["request_id"]):
        if json.loads(s["body"]).get("longUrl"):
            known[letters.pop(0)] = (s["submitted_at"], owner.get(s["session_id"]), json.loads(s["body"])["longUrl"])
    changes = sorted(arrivals["link_changes"], key=lambda c: (c["requested_at"], c["request_id"]))
    answers = {}
    for r in arrivals["redirect_requests"]:
        code, at = r["path"][1:], r["requested_at"]
        born, user, url = known.get(code, (None, None, None))
        found = code in known and (born is None or born <= at)
        for c in changes:
            if found and c["link_id"] == code and c["username"] == user and c["requested_at"] <= at and (born is None or c["requested_at"] >= born):
                found, url = c["action"] == "update", c["new_url"]
        answers[r["request_id"]] = (at, code, found, user if found else None, url if found else None)
    return answers


def arrive(spark, scratch, arrivals, names, rng, start, parts=3):
    """Deal the rows over ``parts`` arrivals at random and restart the stream after each."""
    landings = {name: os.path.join(scratch, name, "*") for name in names}
    cuts = {name: [[] for _ in range(parts)] for name in names}
    for name in names:
        for row in arrivals[name]:
            rng.choice(cuts[name]).append(row)
    for i in range(parts):
        for name in names:
            table(spark, name, cuts[name][i]).coalesce(1).write.parquet(os.path.join(scratch, name, f"f{i}"))
        start(landings, os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")).awaitTermination()
        yield i


@pytest.mark.parametrize("seed", [1, 2])
def test_live_lookups_in_any_order_of_arrival(spark, scratch, seed):
    links, arrivals, rng = world(seed)
    static = table(spark, "links", links), table(spark, "user_sessions", SESSIONS)
    for i in arrive(spark, scratch, arrivals, live.INPUTS, rng,
                    lambda landings, *paths: live.start_live_lookups(spark, landings, *static, *paths)):
        if i == 1:
            live.compact_live_lookups(spark, os.path.join(scratch, "out"))
    got = {r["request_id"]: (utc(r["requested_at"]), *tuple(r)[2:]) for r in live.read_live_lookups(spark, os.path.join(scratch, "out")).collect()}
    assert got == simulate(links, arrivals)


@pytest.mark.parametrize("seed", [3, 4])
def test_dashboard_equals_a_recount_after_every_batch(spark, scratch, monkeypatch, seed):
    monkeypatch.setattr(changelog, "COMPACT_EVERY", 2)
    links, arrivals, rng = world(seed)
    labels = lambda: {"browser": rng.choice(["X", "Y", None]), "os": rng.choice(["W", ""]), "country": rng.choice(["A", None]), "referrer": None}
    clicks = [click(i, rng.choice("aaaabcdefghijklmnopqrs"), clicked_at=minute(i % 100), **labels()) for i in range(200)]
    arrivals |= {"click_log": clicks + clicks[:30], "country_patches": [
        {"click_id": rng.randrange(220), "looked_up_at": minute(rng.randrange(5)), "country": rng.choice(["A", "B", "C", None])} for _ in range(150)]}
    static = table(spark, "links", links), table(spark, "user_sessions", SESSIONS)
    for _ in arrive(spark, scratch, arrivals, dashboard.INPUTS, rng,
                    lambda landings, *paths: dashboard.start_owner_dashboard(spark, landings, *static, *paths)):
        so_far = {name: spark.read.parquet(os.path.join(scratch, name, "*")) for name in dashboard.INPUTS}
        owned = current_catalog(static[0], so_far["link_submissions"], static[1], so_far["link_changes"]).links \
            .where("username <> ''").select("link_id", "username")
        log = backfill_click_countries(so_far["click_log"], so_far["country_patches"]).join(owned, "link_id")
        want = log.unpivot(["username"], BREAKDOWN_DIMENSIONS, "dimension", "value").where("value is not null") \
            .groupBy("username", "dimension", "value").count().unionByName(
                owned.join(log.select("link_id", F.lit(1).alias("n")), "link_id", "left").groupBy("username", F.lit("link").alias("dimension"), F.col("link_id").alias("value"))
                .agg(F.count("n").alias("count")))
        got = dashboard.read_owner_dashboard(spark, os.path.join(scratch, "out"))
        assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
