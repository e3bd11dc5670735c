"""Redirect resolution: one request per outcome, plus device routing."""

from __future__ import annotations

from linklytics.operators import redirects as rd
from tests.helpers import link, table, ts

ANDROID = "Mozilla/5.0 (Linux; Android 14; Pixel) Mobile Safari/537"
IPHONE = "Mozilla/5.0 (iPhone; CPU iPhone OS 17) Mobile Safari/604"
DESKTOP = "Mozilla/5.0 (Windows NT 10.0) Chrome/120 Safari/537"


def world(spark):
    links = table(spark, "links", [
        link("open", seq=1, http_status=None, android_deep_link="app://open", mobile_url="https://m/open"),
        link("blk", seq=2),
        link("pw", seq=3, password_hash="h"),
        link("old", seq=4, expires_at=ts("2024-01-10T00:00:00")),
        link("fb", seq=5, expires_at=ts("2024-01-10T00:00:00"), http_status=301),
        link("anon", seq=6, username=""),
        link("dk", seq=7, desktop_url="https://desk/dk", ios_deep_link=""),
    ])
    expirations = table(spark, "link_expirations", [
        {"link_id": "fb", "expires_at": ts("2024-01-12T00:00:00"), "expired_url": "https://gone/fb"}])
    blocks = table(spark, "country_blocks", [{"link_id": "blk", "country_code": ' "AA" '},
                                             {"link_id": "blk", "country_code": "AA"}])
    geo = table(spark, "geo_ranges", [{"ip_start": "10.0.0.0", "ip_end": "10.7.255.255", "country_code": "AA"},
                                      {"ip_start": "11.0.0.0", "ip_end": "11.0.0.255", "country_code": "BB"}])
    names = table(spark, "country_names", [{"country_code": "AA", "country_name": "Aland"},
                                           {"country_code": "BB", "country_name": "Bland"}])
    return links, expirations, blocks, geo, names


def request(rid, path, at="2024-01-15T00:00:00", ua=DESKTOP, ip="11.0.0.1", pw=None):
    return {"request_id": rid, "requested_at": ts(at), "received_at": ts(at), "path": path, "user_agent": ua,
            "remote_addr": f"{ip}:443", "referrer": None, "password_ok": pw}


def test_every_outcome(spark):
    reqs = table(spark, "redirect_requests", [
        request(1, "/nope"), request(2, "/blk", ip="10.7.255.255"), request(3, "/blk", ip="11.0.0.5"), request(16, "/blk", ip="10.8.0.0"),
        request(4, "/blk", ip="2001:db8::1"), request(5, "/pw"), request(6, "/pw", pw=False),
        request(7, "/pw", pw=True), request(8, "/old"), request(9, "/fb"), request(10, "/open", ua=ANDROID),
        request(11, "/open", ua=IPHONE), request(12, "/anon"), request(13, "/dk", ua=IPHONE),
        request(13, "/dk", ua=IPHONE), request(14, "/favicon.ico"), request(15, "/old", at="2024-01-10T00:00:00"),
    ])
    resolved = rd.resolve(reqs, *world(spark), needs=rd.CLICK_NEEDS)
    got = {r["request_id"]: r for r in rd.resolve_redirects(resolved).collect()}
    assert 14 not in got and len(got) == 15
    assert got[16]["country_code"] is None and got[2]["country_code"] == "AA"
    expect = {1: ("not_found", "https://home.example/", 302, False),
              2: ("blocked", None, None, False),
              3: ("redirected", "https://d.example/blk", 308, True),
              4: ("blocked", None, None, False),
              5: ("password_required", None, None, False),
              6: ("password_rejected", None, None, False),
              7: ("redirected", "https://d.example/pw", 308, True),
              8: ("expired", None, None, False),
              9: ("fallback", "https://gone/fb", 301, True),
              10: ("redirected", "app://open", 308, True),
              11: ("redirected", "https://m/open", 308, True),
              12: ("redirected", "https://d.example/anon", 308, False),
              13: ("redirected", "https://desk/dk", 308, True),
              15: ("redirected", "https://d.example/old", 308, True),
              16: ("blocked", None, None, False)}
    for rid, (outcome, target, status, logged) in expect.items():
        r = got[rid]
        assert (r["outcome"], r["target_url"], r["http_status"], r["log_click"]) == (outcome, target, status, logged), rid
    clicks = rd.build_click_log(resolved)
    assert clicks.count() == sum(1 for v in expect.values() if v[3])
    assert clicks.where("click_id = 13").first()["referrer"] == ""


def test_rule_change_impact_only_changed_codes(spark):
    links, expirations, blocks, geo, names = world(spark)
    reqs = table(spark, "redirect_requests", [request(1, "/open"), request(2, "/dk"), request(3, "/nope")])
    after = links.where("link_id <> 'dk'")
    out = {r["request_id"]: r for r in rd.rule_change_impact(reqs, links, after, expirations, blocks, geo, names).collect()}
    assert set(out) == {2}
    assert out[2]["outcome_after"] == "not_found" and out[2]["target_before"] == "https://desk/dk"
