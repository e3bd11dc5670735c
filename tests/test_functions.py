"""Column helpers: codes, addresses, URLs, user agents and HTML entities."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from linklytics.functions import addresses, agents, codes, html, urls
from linklytics.functions.values import utc_text


def one(spark, expr, value, kind="string"):
    return spark.createDataFrame([(value,)], f"v {kind}").select(expr("v").alias("r")).first()["r"]


def test_base62_examples(spark):
    df = spark.createDataFrame([(n,) for n in [1, 26, 27, 62, 63, 3906, 3907, 410]], "n long")
    got = dict(df.select("n", codes.base62_code("n").alias("c")).collect())
    assert got == {1: "a", 26: "z", 27: "A", 62: "9", 63: "aa", 3906: "99", 3907: "aaa", 410: "fL"}


@settings(max_examples=5, deadline=None)
@given(st.lists(st.integers(min_value=1, max_value=62 ** 6), min_size=1, max_size=50))
def test_base62_round_trip(spark, numbers):
    df = spark.createDataFrame([(n,) for n in numbers], "n long")
    out = df.select("n", codes.base62_value(codes.base62_code("n")).alias("back")).collect()
    assert all(r["n"] == r["back"] for r in out)


def test_base62_value_rejects_other_text(spark):
    df = spark.createDataFrame([("auth",), ("a-b",), ("index.html",), ("",)], "c string")
    got = dict(df.select("c", codes.base62_value("c").alias("v")).collect())
    assert got["a-b"] is None and got["index.html"] is None and got[""] is None
    assert got["auth"] is not None


def test_path_codes(spark):
    cases = {"/Ab": "Ab", "/Ab/x": "Ab", "/Ab?ref=1": "Ab", "/Ab#top": "Ab", "//x": "", "/": "", "": "",
             "Ab": "Ab", "/aB": "aB"}
    df = spark.createDataFrame([(k,) for k in cases], "p string")
    got = dict(df.select("p", codes.path_code("p").alias("c")).collect())
    assert got == cases


def test_client_address_order_and_validity(spark):
    rows = [
        ("unknown, 10.0.0.1", "10.1.1.1:443", None, "10.1.1.1"),
        (" 1.2.3.4 , 5.6.7.8", "9.9.9.9:1", None, "1.2.3.4"),
        ("999.1.1.1", "[2001:db8::1]:443", None, "2001:db8::1"),
        (None, "[fe80::1%eth0]:1", " 8.8.8.8 ", "8.8.8.8"),
        ("", None, "unknown", None),
        (None, "010.001.000.255", None, "010.001.000.255"),
        ("1:2:3:4:5:6:7:8", None, None, "1:2:3:4:5:6:7:8"),
        ("1::2::3", "[::]:80", None, "::"),
    ]
    df = spark.createDataFrame(rows, "x string, r string, i string, want string")
    for r in df.select(addresses.client_address("x", "r", "i").alias("got"), "want").collect():
        assert r["got"] == r["want"]


def test_ipv4_number(spark):
    assert one(spark, addresses.ipv4_number, "10.7.255.255") == 10 * 2 ** 24 + 7 * 2 ** 16 + 255 * 256 + 255
    assert one(spark, addresses.ipv4_number, "2001:db8::1") is None
    assert one(spark, addresses.ipv4_number, "256.1.1.1") is None


def test_campaign_fields(spark):
    df = spark.createDataFrame([
        ("https://x/p?utm_source=a+b%21&utm_source=z",),
        ("x y?camapgin=%ZZ&source&meidum=m#frag&medium=no",),
        ("https://x/p?campaign=plain&utm_campaign=tagged",),
        ("https://x/p",), (None,)], "u string")
    rows = df.select(*[urls.campaign_field("u", f).alias(f) for f in ("campaign", "source", "medium")]).collect()
    assert tuple(rows[0]) == ("", "a b!", "")
    assert tuple(rows[1]) == ("%ZZ", "", "m")
    assert tuple(rows[2]) == ("tagged", "", "")
    assert tuple(rows[3]) == ("", "", "")
    assert tuple(rows[4]) == ("", "", "")


def test_agent_labels_ignore_case(spark):
    ua = "Mozilla/5.0 (Linux; Android 14; SM-X) AppleWebKit Chrome/120 Safari/537"
    df = spark.createDataFrame([(ua,), (ua.upper(),), ("",), (None,)], "user_agent string")
    rows = df.select(agents.browser_label("user_agent"), agents.os_label("user_agent"),
                     agents.device_label("user_agent"), agents.mobile_type("user_agent"),
                     agents.is_mobile("user_agent")).collect()
    assert tuple(rows[0]) == tuple(rows[1]) == ("Chrome", "Android", "Tablet", "android", True)
    assert tuple(rows[2]) == tuple(rows[3]) == (None, None, None, "unknown", False)


def test_edge_before_chrome_and_phone_rules(spark):
    df = spark.createDataFrame([
        ("Mozilla/5.0 (Windows NT 10.0) Chrome/120 Safari/537 Edg/120",),
        ("Mozilla/5.0 (iPhone; CPU iPhone OS 17) Mobile Safari/604",),
        ("Opera/9.80 (J2ME/MIDP; Opera Mini/9) Presto",),
        ("curl/8.0",)], "user_agent string")
    rows = df.select(agents.browser_label("user_agent"), agents.os_label("user_agent"),
                     agents.device_label("user_agent")).collect()
    assert tuple(rows[0]) == ("Edge", "Windows", "Computer")
    assert tuple(rows[1]) == ("Safari", "iPhone", "Phone")
    assert tuple(rows[2]) == ("Opera", None, "Phone")
    assert tuple(rows[3]) == (None, None, None)


def test_entities_decode_once(spark):
    text = "A &amp;lt; B &#233;&#x1F600; &#39;q&#39; &quot;x&quot; &gt; &#0; &nbsp;"
    assert one(spark, html.decode_entities, text) == "A &lt; B é😀 'q' \"x\" > � &nbsp;"


def test_meta_tags_skip_comments_scripts_and_cut_tags(spark):
    doc = ("<html><!-- <meta property='og:title' content='hidden'> -->"
           "<META content='first &amp; last' PROPERTY=\"og:title\"/>"
           "<script>var s = '<meta property=\"og:type\" content=\"no\">';</script>"
           "<style>meta{}</style><meta name='og:site_name' content='by name'>"
           "<meta\n property=og:url\n content=\"https://a/b?x=1&amp;y=2\" >"
           "<meta property=\"og:description\" content=\"a > b\">"
           "<meta property='og:image' content='cut")
    df = spark.createDataFrame([(doc,)], "html string")
    tags = df.select(F.transform(html.meta_tag_texts("html"), html.parse_meta_tag).alias("t")).first()["t"]
    found = [(t["property"], t["content"]) for t in tags if t["property"] is not None]
    assert found == [("og:title", "first & last"), ("og:url", "https://a/b?x=1&y=2"),
                     ("og:description", "a > b")]


def test_latency_percentiles_match_exact_ranks(spark):
    import datetime as dt
    import math

    from linklytics.operators.enrich import redirect_latency_by_hour
    from tests.helpers import table, ts
    base = ts("2024-01-01T10:00:00")
    delays = [1, 2, 3, 4, 5, 6, 7, 8, 9, 3600, 7200, 2, 2]
    rows = [{"request_id": i, "requested_at": base + dt.timedelta(seconds=i), "path": "/a",
             "received_at": base + dt.timedelta(seconds=i + d)} for i, d in enumerate(delays)]
    reqs = table(spark, "redirect_requests", rows + rows[:3])
    got = redirect_latency_by_hour(reqs).first()
    ordered = sorted(delays)
    assert got["requests"] == len(delays) and got["max_delay_s"] == 7200
    assert got["p50_delay_s"] == ordered[math.ceil(0.5 * len(ordered)) - 1]
    assert got["p95_delay_s"] == ordered[math.ceil(0.95 * len(ordered)) - 1]


def test_utc_text_in_a_session_with_summer_time(spark):
    stamps = [dt.datetime(2024, 3, 31, 2, 30, 5, 999999, dt.timezone.utc), dt.datetime(1969, 12, 31, 23, 59, 59, 1, dt.timezone.utc), None]
    table = spark.createDataFrame([(s,) for s in stamps], "at timestamp")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        got = [r[0] for r in table.select(utc_text("at")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == ["2024-03-31T02:30:05Z", "1969-12-31T23:59:59Z", None]
