"""Streams end in the same state as the batch queries, across restarts."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from linklytics.functions.values import utc_hour_start
from linklytics.operators import redirects, reports
from linklytics.operators.clicks import backfill_click_countries
from linklytics.plans import jobs
from linklytics.streaming import changelog
from linklytics.streaming import jobs as streams
from tests.helpers import click, link, table, ts


def land(df, folder, name):
    df.coalesce(1).write.parquet(os.path.join(folder, name))


def test_link_counts_stream_restart_and_repeats(spark, scratch):
    links = table(spark, "links", [link("a", seq=1), link("b", seq=2)])
    first = [click(1, "a", browser="X"), click(2, "a", browser="Y"), click(3, "zz")]
    second = [click(2, "a", browser="Y"), click(4, "b", browser=None, referrer="r"), click(5, "a", browser="X")]
    landing, out, ckpt = (os.path.join(scratch, p) for p in ("landing", "out", "ckpt"))
    land(table(spark, "click_log", first), landing, "f1")
    streams.start_link_counts(spark, os.path.join(landing, "*"), links, out, ckpt).awaitTermination()
    land(table(spark, "click_log", second), landing, "f2")
    streams.start_link_counts(spark, os.path.join(landing, "*"), links, out, ckpt).awaitTermination()
    got = streams.read_link_counts(spark, out)
    both = table(spark, "click_log", first + second)
    want = reports.link_breakdown(links, both).drop("rank")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    ranked = streams.read_ranked_lists(spark, out)
    assert ranked.exceptAll(reports.link_breakdown(links, both)).count() == 0


def test_country_backfill_stream_equals_batch(spark, scratch):
    log = table(spark, "click_log", [click(1, "a", country=None), click(2, "a", country="Old"), click(3, "a")])
    patches = [{"click_id": 1, "looked_up_at": ts("2024-03-01T00:00:00"), "country": "B"},
               {"click_id": 1, "looked_up_at": ts("2024-03-01T00:00:00"), "country": "A"},
               {"click_id": 2, "looked_up_at": ts("2024-03-02T00:00:00"), "country": None},
               {"click_id": 1, "looked_up_at": ts("2024-02-01T00:00:00"), "country": "C"},
               {"click_id": 9, "looked_up_at": ts("2024-03-01T00:00:00"), "country": "Z"}]
    landing, out, ckpt = (os.path.join(scratch, p) for p in ("landing", "out", "ckpt"))
    for i, p in enumerate(patches):
        land(table(spark, "country_patches", [p]), landing, f"p{i}")
        streams.start_country_backfill(spark, os.path.join(landing, "*"), out, ckpt).awaitTermination()
    got = streams.patched_click_log(spark, log, out)
    want = backfill_click_countries(log, table(spark, "country_patches", patches))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert {r["click_id"]: r["country"] for r in got.collect()} == {1: "A", 2: "Old", 3: None}
    overrides = os.path.join(scratch, "overrides")
    batch_view = jobs.run_country_backfill(spark, log, table(spark, "country_patches", patches), overrides)
    rerun = jobs.run_country_backfill(spark, log, table(spark, "country_patches", patches), overrides)
    assert batch_view.exceptAll(want).count() == 0 and rerun.exceptAll(want).count() == 0


def test_incremental_counts_count_each_partition_once(spark, scratch):
    links = table(spark, "links", [link("a", seq=1), link("b", seq=2)])
    clicks = table(spark, "click_log", [click(1, "a"), click(1, "a"), click(2, "a", clicked_at=ts("2024-02-03T00:00:00")),
                                        click(3, "zz")])
    log, state = os.path.join(scratch, "log"), os.path.join(scratch, "state")
    from linklytics.functions.values import utc_date
    dated = clicks.withColumn("click_date", utc_date("clicked_at"))
    dated.where("click_id = 1").write.partitionBy("click_date").parquet(log)
    jobs.run_incremental_counts(spark, links, log, state)
    jobs.run_incremental_counts(spark, links, log, state)
    dated.where("click_id <> 1").write.mode("append").partitionBy("click_date").parquet(log)
    totals = dict(jobs.run_incremental_counts(spark, links, log, state).collect())
    assert totals == {"a": 2, "b": 0}


def requests_for(codes):
    return [{"request_id": i, "requested_at": ts(f"2024-02-01T{i % 5:02d}:{i % 60:02d}:00"), "received_at": ts("2024-02-02T00:00:00"), "path": f"/{code}"}
            for i, code in enumerate(codes)]


def test_click_streams_equal_the_batch(spark, scratch):
    links = table(spark, "links", [link("a", seq=1), link("b", seq=2), link("c", seq=3, username=None)])
    empty = [table(spark, t, []) for t in ("link_expirations", "country_blocks", "geo_ranges", "country_names")]
    requests = requests_for("aababcazbaacaab" * 4)
    landing = os.path.join(scratch, "landing")
    out = {name: [os.path.join(scratch, f"{name}-{part}") for part in ("out", "ckpt")] for name in ("hourly", "log")}
    for i in range(3):
        # The second arrival repeats some requests of the first.
        land(table(spark, "redirect_requests", requests[20 * i:20 * i + 20] + requests[5:9] * (i == 1)), landing, f"f{i}")
        streams.start_hourly_clicks(spark, os.path.join(landing, "*"), links, *empty, *out["hourly"]).awaitTermination()
        streams.start_click_log(spark, os.path.join(landing, "*"), links, *empty, *out["log"]).awaitTermination()
    clicks = redirects.build_click_log(redirects.resolve(table(spark, "redirect_requests", requests), links, *empty, needs=redirects.CLICK_NEEDS))
    want = clicks.groupBy("link_id", utc_hour_start("clicked_at").alias("hour_start")).count()
    assert sorted(map(tuple, streams.read_hourly_clicks(spark, out["hourly"][0]).collect())) == sorted(map(tuple, want.collect()))
    assert sorted(map(str, streams.read_click_log(spark, out["log"][0]).collect())) == sorted(map(str, clicks.collect()))


def test_a_hot_code_of_a_stream_is_spread_over_tasks(spark, scratch):
    links = table(spark, "links", [link("a", seq=1), link("b", seq=2)])
    empty = [table(spark, t, []) for t in ("link_expirations", "country_blocks", "geo_ranges", "country_names")]
    landing = os.path.join(scratch, "landing")
    land(table(spark, "redirect_requests", requests_for("a" * 300 + "b")), landing, "f")
    history = table(spark, "click_log", [click(i, "a") for i in range(9)])
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        clicks = streams.served_clicks(streams.read_stream(spark, os.path.join(landing, "*"), "redirect_requests"), links, *empty, history=history)
        clicks.select("link_id", F.spark_partition_id().alias("task")).writeStream.format("memory").queryName("spread_clicks") \
            .option("checkpointLocation", os.path.join(scratch, "ckpt")).trigger(availableNow=True).start().awaitTermination()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    found = spark.table("spread_clicks")
    assert found.count() == 301 and found.where("link_id = 'a'").select("task").distinct().count() > 3


def test_compacted_counts_stay_the_same(spark, scratch, monkeypatch):
    monkeypatch.setattr(changelog, "COMPACT_EVERY", 2)
    links = table(spark, "links", [link("a", seq=1), link("b", seq=2)])
    landing, out, ckpt = (os.path.join(scratch, p) for p in ("landing", "out", "ckpt"))
    clicks = [click(i, "ab"[i % 3 % 2], browser="XYZ"[i % 3]) for i in range(60)]
    for i in range(5):
        # Each arrival repeats clicks that an earlier one brought.
        land(table(spark, "click_log", clicks[10 * i:10 * i + 20]), landing, f"f{i}")
        streams.start_link_counts(spark, os.path.join(landing, "*"), links, out, ckpt).awaitTermination()
    want = sorted(map(str, reports.link_breakdown(links, table(spark, "click_log", clicks)).drop("rank").collect()))
    assert sorted(map(str, streams.read_link_counts(spark, out).collect())) == want
    assert os.path.isdir(os.path.join(out, "seen", changelog.COMPACTED))
    streams.compact_link_counts(spark, out)
    assert sorted(map(str, streams.read_link_counts(spark, out).collect())) == want
