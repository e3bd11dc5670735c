"""Open Graph properties, locales and media entries."""

from __future__ import annotations

from linklytics.operators import opengraph as og
from tests.helpers import link, table, ts


def page(spark, html, page_id=1, url="https://p.example/"):
    return table(spark, "page_snapshots", [{"page_id": page_id, "url": url, "fetched_at": ts("2024-01-01T00:00:00"),
                                            "html": html}])


def meta(prop, content):
    return f'<meta property="{prop}" content="{content}">'


def test_last_scalar_wins_even_when_empty(spark):
    html = meta("og:title", "A") + meta("og:title", "") + meta("OG:TITLE", "no") + "<meta name='og:type' content='n'>"
    row = og.og_properties(page(spark, html)).first()
    assert row["title"] == "" and row["type"] is None


def test_locales(spark):
    html = "".join(meta("og:locale", v) for v in ["", "en", "fr", "fr"]) + meta("og:locale:alternate", "de")
    row = og.og_locales(page(spark, html)).first()
    assert row["locale"] == "en" and row["alternates"] == ["fr", "fr"]
    empty = og.og_locales(page(spark, "<p>none</p>")).first()
    assert empty["locale"] is None and empty["alternates"] == []


def test_media_attachment(spark):
    html = (meta("og:image:width", "1") + meta("og:image", "a") + meta("og:image:width", "2")
            + meta("og:image", "b") + meta("og:image", "a") + meta("og:image:height", "3")
            + meta("og:audio:width", "9") + meta("og:audio", "s"))
    got = {(r["kind"], r["url"]): r for r in og.og_media(page(spark, html)).collect()}
    assert [(k, got[k]["position"], got[k]["width"], got[k]["height"]) for k in
            [("image", ""), ("image", "a"), ("image", "b")]] == [
        (("image", ""), 1, "1", ""), (("image", "a"), 2, "2", "3"), (("image", "b"), 3, "", "")]
    assert got[("audio", "s")]["width"] is None and got[("audio", "s")]["type"] == ""


def test_previews_and_autofill(spark):
    pages = table(spark, "page_snapshots", [
        {"page_id": 1, "url": "https://p/", "fetched_at": ts("2024-01-01T00:00:00"),
         "html": meta("og:title", "old")},
        {"page_id": 2, "url": "https://p/", "fetched_at": ts("2024-01-02T00:00:00"),
         "html": meta("og:title", "T") + meta("og:image", "i1") + meta("og:image", "i2")},
        {"page_id": 3, "url": "https://q/", "fetched_at": ts("2024-01-02T00:00:00"), "html": "<p>no tags</p>"}])
    prev = {r["page_id"]: r for r in og.page_previews(pages).collect()}
    assert prev[3]["images"] == [] and prev[3]["title"] == "" and prev[2]["images"][1]["url"] == "i2"
    links = table(spark, "links", [link("a", url="https://p/", link_name="keep"), link("b", url="https://q/"),
                                   link("c", url="https://P/", link_name="mine")])
    filled = {r["link_id"]: r for r in og.autofill_links(links, pages).collect()}
    assert (filled["a"]["link_name"], filled["a"]["image_url"], filled["a"]["has_preview"]) == ("T", "i1", True)
    assert (filled["b"]["link_name"], filled["b"]["has_preview"]) == ("", False)
    assert (filled["c"]["link_name"], filled["c"]["image_url"], filled["c"]["has_preview"]) == ("mine", None, False)
