"""Small tables built by the tests, with the declared schemas."""

from __future__ import annotations

import datetime as dt

from linklytics.sources.schemas import SCHEMAS

UTC = dt.timezone.utc


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def table(spark, name: str, rows: list[dict]):
    schema = SCHEMAS[name]
    full = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(full, schema)


def link(link_id, **kw):
    base = {"link_id": link_id, "seq": kw.pop("seq", 1), "username": "ann", "url": f"https://d.example/{link_id}",
            "created_at": ts("2024-01-01T00:00:00"), "has_country_block": False, "has_device_redirect": True}
    base.update(kw)
    return base


def click(click_id, link_id, **kw):
    base = {"click_id": click_id, "link_id": link_id, "clicked_at": ts("2024-02-01T10:00:00"),
            "browser": "Chrome", "os": "Windows", "device_type": "Computer", "referrer": "", "ip": "1.1.1.1"}
    base.update(kw)
    return base
