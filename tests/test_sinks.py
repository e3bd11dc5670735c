"""Sinks: JSON exports, snapshots and idempotent click appends."""

from __future__ import annotations

import json
import os
from pathlib import Path

import pytest

from linklytics.operators import reports
from linklytics.sources import sinks
from tests.helpers import click, link, table, ts


def test_export_keeps_nulls_and_empty_arrays(spark, scratch):
    links = table(spark, "links", [link("a", link_tag=None)])
    docs = reports.link_report(links, table(spark, "click_log", []))
    path = os.path.join(scratch, "reports")
    sinks.export_json(docs, path)
    lines = [json.loads(x) for f in Path(path).glob("part-*.json") for x in f.read_text().splitlines()]
    assert len(lines) == 1 and lines[0]["link_tag"] is None and lines[0]["browsers"] == []
    with pytest.raises(Exception):
        sinks.export_json(docs, path)


def test_append_clicks_is_idempotent(spark, scratch):
    path = os.path.join(scratch, "log")
    batch = table(spark, "click_log", [click(1, "a"), click(2, "a", clicked_at=ts("2024-02-02T00:00:00"))])
    assert sinks.append_clicks(batch, path) == 2
    again = table(spark, "click_log", [click(2, "a", clicked_at=ts("2024-02-02T00:00:00")), click(3, "b")])
    assert sinks.append_clicks(again, path, existing=spark.read.parquet(path)) == 1
    stored = spark.read.parquet(path)
    assert sorted(r["click_id"] for r in stored.collect()) == [1, 2, 3]
    assert {str(r["click_date"]) for r in stored.collect()} == {"2024-02-01", "2024-02-02"}
