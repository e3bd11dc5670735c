"""Click reports on small hand-built tables with ties, NULLs and stored copies."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from linklytics.operators import reports
from linklytics.operators.frames import number_within
from tests.helpers import click, link, table, ts


def catalog(spark):
    links = table(spark, "links", [
        link("a", seq=1, username="ann", created_at=ts("2024-01-01T00:00:00")),
        link("b", seq=2, username="ann", created_at=ts("2024-01-02T00:00:00")),
        link("c", seq=3, username="Ann", created_at=ts("2024-01-03T00:00:00")),
        link("d", seq=4, username="", created_at=ts("2024-01-04T00:00:00")),
        link("e", seq=5, username=None),
        link("f", seq=6, username="bob"),
    ])
    clicks = table(spark, "click_log", [
        click(1, "a", browser="Chrome", os="Windows", device_type="Computer"),
        click(1, "a", browser="Chrome", os="Windows", device_type="Computer"),  # stored twice
        click(2, "a", browser="Firefox", os="Linux", device_type="Computer", referrer="https://r.example/"),
        click(3, "a", browser=None, os=None, device_type="Phone", country="X"),
        click(4, "b", browser=None, os=None, device_type=None, referrer=None),
        click(5, "c", browser="chrome ", os="Mac"),
        click(6, "zz", browser="Chrome"),  # no such link
        click(7, "d", browser="Safari"),
    ])
    return links, clicks


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_clicks_per_link_counts_copies_once_and_skips_orphans(spark):
    links, clicks = catalog(spark)
    got = dict(reports.clicks_per_link(links, clicks).collect())
    assert got == {"a": 3, "b": 1, "c": 1, "d": 1, "e": 0, "f": 0}


def test_top_values_keep_ties_and_null_only_lists(spark):
    links, clicks = catalog(spark)
    got = rows(reports.top_values_per_link(links, clicks), "link_id", "dimension", "value", "clicks")
    assert ("a", "browser", "Chrome", 1) in got and ("a", "browser", "Firefox", 1) in got
    assert ("a", "device_type", "Computer", 2) in got
    assert ("b", "browser", None, 0) in got and ("b", "device_type", None, 0) in got
    assert not any(r[0] in ("e", "f") for r in got)


def test_link_overview_fans_out_ties_and_positions(spark):
    links, clicks = catalog(spark)
    out = reports.link_overview(links, clicks)
    a_rows = [r for r in out.collect() if r["link_id"] == "a"]
    assert len(a_rows) == 4  # two tied browsers x two tied platforms x one device
    assert {r["total_clicks"] for r in a_rows} == {3}
    assert {r["position"] for r in a_rows} == {1}
    by_link = {r["link_id"]: r for r in out.collect()}
    assert by_link["b"]["position"] == 2 and by_link["b"]["top_browser"] is None
    assert by_link["f"]["total_clicks"] == 0 and by_link["f"]["position"] == 1
    assert "d" not in by_link and "e" not in by_link
    assert by_link["c"]["username"] == "Ann"


def test_owner_summary_single_top_ties_to_smallest(spark):
    links, clicks = catalog(spark)
    got = {r["username"]: r for r in reports.owner_summary(links, clicks).collect()}
    assert set(got) == {"ann", "Ann", "bob"}
    assert got["ann"]["total_clicks"] == 4 and got["ann"]["top_browser"] == "Chrome"
    assert got["ann"]["top_os"] == "Linux"  # Linux and Windows tie; Linux is smaller
    assert got["bob"]["total_clicks"] == 0 and got["bob"]["top_browser"] is None


def test_breakdown_ranks_and_shares(spark):
    links = table(spark, "links", [link("x")])
    clicks = table(spark, "click_log", [click(1, "x", browser="X"), click(2, "x", browser="X"),
                                        click(3, "x", browser="Y"), click(4, "x", browser=None)])
    shares = reports.breakdown_shares(reports.link_breakdown(links, clicks))
    got = rows(shares.where("dimension = 'browser'"), "value", "clicks", "rank", "share")
    assert got == [("X", 2, 1, 66.67), ("Y", 1, 2, 33.33)]


def test_side_by_side_pads_short_lists(spark):
    links = table(spark, "links", [link("x")])
    clicks = table(spark, "click_log", [click(1, "x", browser="A", referrer="r1"),
                                        click(2, "x", browser="A", referrer="r2"),
                                        click(3, "x", browser="A", referrer="r3")])
    wide = reports.breakdown_side_by_side(reports.link_breakdown(links, clicks)).orderBy("rank").collect()
    assert [r["rank"] for r in wide] == [1, 2, 3]
    assert wide[0]["browser"] == "A" and wide[1]["browser"] is None and wide[2]["referrer"] == "r3"


def test_top_links_keep_boundary_ties(spark):
    links = table(spark, "links", [link(c, seq=i) for i, c in enumerate("pqrst", 1)])
    clicks = table(spark, "click_log", [click(i, lid) for i, lid in enumerate("pppqqrrs")])
    got = rows(reports.top_links_by_clicks(links, clicks, k=2), "link_id", "clicks", "rank")
    assert got == [("p", 3, 1), ("q", 2, 2), ("r", 2, 2)]


def test_reports_with_arrays_are_never_null(spark):
    links, clicks = catalog(spark)
    rep = {r["link_id"]: r for r in reports.link_report(links, clicks).collect()}
    assert rep["f"]["browsers"] == [] and rep["f"]["countries"] == []
    assert [e["name"] for e in rep["a"]["devices"]] == ["Computer", "Phone"]
    own = {r["username"]: r for r in reports.owner_report(links, clicks).collect()}
    assert len(own["bob"]["links"]) == 1
    assert [e["link_id"] for e in own["ann"]["links"]][:4] == ["a"] * 4


def test_number_within_matches_row_number_for_skewed_groups(spark):
    rng = random.Random(7)
    data = [("hot" if rng.random() < 0.4 else f"k{rng.randint(0, 20)}", rng.randint(0, 5), i) for i in range(3000)]
    df = spark.createDataFrame(data, "k string, score int, id int").repartition(7)
    order = [F.col("score").desc(), F.col("id").asc()]
    got = number_within(df, ["k"], order, "n")
    want = df.withColumn("n", F.row_number().over(Window.partitionBy("k").orderBy(*order)))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    glob = number_within(df, [], [F.col("id").asc()], "n")
    assert sorted(r["n"] for r in glob.collect()) == list(range(1, 3001))
    assert glob.where(F.col("n") != F.col("id") + 1).count() == 0


def test_overview_sort_orders_and_first_ties(spark):
    links, clicks = catalog(spark)
    newest = {r["link_id"]: r["position"] for r in reports.link_overview(links, clicks, sort="time_latest").collect()
              if r["username"] == "ann"}
    assert newest == {"b": 1, "a": 2}
    fewest = {r["link_id"]: r["position"] for r in reports.link_overview(links, clicks, sort="clicks_asc").collect()
              if r["username"] == "ann"}
    assert fewest == {"b": 1, "a": 2}
    unknown = {r["link_id"]: r["position"] for r in reports.link_overview(links, clicks, sort="bogus").collect()
               if r["username"] == "ann"}
    assert unknown == {"a": 1, "b": 2}
    first = [r for r in reports.link_overview(links, clicks, ties="first").collect() if r["link_id"] == "a"]
    assert [(r["top_browser"], r["top_os"]) for r in first] == [("Chrome", "Linux")]
    only_ann = reports.link_overview(links, clicks, username="ann").select("username").distinct().collect()
    assert [r[0] for r in only_ann] == ["ann"]


def test_results_do_not_depend_on_partitioning(spark):
    rng = random.Random(11)
    links = table(spark, "links", [link(f"l{i}", seq=i, username=f"u{i % 3}") for i in range(12)])
    rows = [click(i, f"l{rng.randint(0, 13)}", browser=rng.choice(["A", "B", None, ""]),
                  referrer=rng.choice(["", "r1", "r2", None]), country=rng.choice(["X", "Y", None]))
            for i in range(400)]
    clicks = table(spark, "click_log", rows + rows[:40])
    for build in (reports.link_breakdown, reports.link_overview, reports.owner_breakdown, reports.owner_summary):
        base = build(links, clicks.coalesce(1))
        for parts in (3, 17):
            other = build(links, clicks.repartition(parts))
            assert base.exceptAll(other).count() == 0 and other.exceptAll(base).count() == 0, build.__name__
