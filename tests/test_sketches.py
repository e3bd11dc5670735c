"""Approximate queries against exact brute-force answers."""

from __future__ import annotations

import datetime as dt
import random
from bisect import bisect
from collections import Counter

from linklytics.operators import sketches
from tests.helpers import click, link, table, ts


def skewed(spark, n=20000, seed=3):
    rng = random.Random(seed)
    links = table(spark, "links", [link(c, seq=i, username="ann" if i % 2 else "bob") for i, c in enumerate("abcde", 1)])
    rows = []
    for i in range(n):
        r = rng.random()
        ref = "" if r < 0.3 else ("https://big.example/" if r < 0.42 else
                                  ("https://mid.example/" if r < 0.4275 else f"https://tail{rng.randint(0, 5000)}/"))
        rows.append(click(i, rng.choice("aaaabcdez"), referrer=None if rng.random() < 0.02 else ref,
                          ip=None if rng.random() < 0.05 else f"10.0.{rng.randint(0, 40)}.{rng.randint(0, 255)}"))
    rows += rows[:500]  # stored twice
    return links, table(spark, "click_log", rows).repartition(6), rows


def test_heavy_hitter_guarantees(spark):
    links, clicks, rows = skewed(spark)
    known = {r["click_id"]: r for r in rows if r["link_id"] in "abcde"}
    n = len(known)
    exact = Counter(r["referrer"] for r in known.values() if r["referrer"] is not None)
    got = {r["referrer"]: r["estimated_clicks"] for r in
           sketches.approx_referrer_heavy_hitters(links, clicks).collect()}
    for value, f in exact.items():
        if f >= 0.01 * n:
            assert value in got
        if f < 0.005 * n:
            assert value not in got
    for value, est in got.items():
        assert abs(est - exact[value]) <= 0.001 * n


def test_heavy_hitters_without_referrers(spark):
    links = table(spark, "links", [link("a")])
    assert sketches.approx_referrer_heavy_hitters(links, table(spark, "click_log", [])).collect() == []
    silent = table(spark, "click_log", [click(1, "a", referrer=None)])
    assert sketches.approx_referrer_heavy_hitters(links, silent).collect() == []


def test_visitor_estimates_exact_for_small_counts(spark):
    links, clicks, rows = skewed(spark)
    exact = {}
    for r in rows:
        if r["link_id"] in "abcde" and r["ip"] is not None:
            exact.setdefault(r["link_id"], set()).add(r["ip"])
    got = dict(sketches.approx_unique_visitors_per_link(links, clicks).collect())
    assert set(got) == {r["link_id"] for r in rows if r["link_id"] in "abcde"}
    for lid, ips in exact.items():
        assert abs(got[lid] - len(ips)) <= 0.05 * len(ips)
    daily = sketches.approx_daily_unique_visitors(links, clicks).collect()
    assert {r["username"] for r in daily} == {"ann", "bob"}


def test_delays_of_merged_days_are_close_to_exact(spark):
    rng = random.Random(3)
    rows = [{"request_id": i, "requested_at": ts(f"2024-0{1 + i % 3}-{1 + i % 28:02d}T10:00:00"), "path": "/a",
             "received_at": ts(f"2024-0{1 + i % 3}-{1 + i % 28:02d}T10:00:00") + dt.timedelta(seconds=rng.expovariate(0.01))} for i in range(30_000)]
    days = sketches.daily_delay_sketches(table(spark, "redirect_requests", rows + rows[:50]))
    assert days.count() == 84
    got = {r["period_start"].month: r for r in sketches.delay_quantiles(days).collect()}
    for month, row in got.items():
        exact = sorted((r["received_at"] - r["requested_at"]).total_seconds() for r in rows if r["requested_at"].month == month)
        assert row["requests"] == len(exact) and row["max_delay_s"] == exact[-1]
        for name, share in (("p50_delay_s", 0.5), ("p95_delay_s", 0.95), ("p99_delay_s", 0.99)):
            assert abs(bisect(exact, row[name]) / len(exact) - share) <= 0.005
