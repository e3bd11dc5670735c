"""Declared schemas of the service's tables.

Every scan uses one of these, so a file with a drifting or wider schema is
read the same way each time and nothing is inferred.
"""

from pyspark.sql.types import (
    BooleanType, IntegerType, LongType, StringType, StructField, StructType,
    TimestampType,
)


def _struct(*fields):
    return StructType([StructField(name, kind, True) for name, kind in fields])


S, L, I, B, T = StringType(), LongType(), IntegerType(), BooleanType(), TimestampType()

LINKS = _struct(
    ("link_id", S), ("seq", L), ("username", S), ("url", S), ("link_name", S),
    ("link_tag", S), ("link_description", S), ("created_at", T), ("qr_code", B),
    ("http_status", I), ("password_hash", S), ("not_found_url", S),
    ("android_deep_link", S), ("play_store_link", S), ("ios_deep_link", S),
    ("mobile_url", S), ("desktop_url", S), ("expires_at", T),
    ("has_country_block", B), ("has_device_redirect", B),
)

REDIRECT_REQUESTS = _struct(
    ("request_id", L), ("requested_at", T), ("received_at", T), ("path", S),
    ("user_agent", S), ("x_forwarded_for", S), ("remote_addr", S),
    ("x_real_ip", S), ("referrer", S), ("password_ok", B),
)

CLICK_LOG = _struct(
    ("click_id", L), ("link_id", S), ("clicked_at", T), ("campaign", S),
    ("source", S), ("medium", S), ("os", S), ("browser", S), ("device_type", S),
    ("referrer", S), ("ip", S), ("country", S),
)

ARCHIVED_CLICKS = _struct(("click_id", L), ("link_id", S), ("clicked_at", T), ("referrer", S))

COUNTRY_PATCHES = _struct(("click_id", L), ("looked_up_at", T), ("country", S))

LINK_SUBMISSIONS = _struct(
    ("request_id", L), ("submitted_at", T), ("session_id", S), ("body", S),
)

USER_SESSIONS = _struct(
    ("session_id", S), ("username", S), ("login_at", T), ("logout_at", T),
)

COUNTRY_BLOCKS = _struct(("link_id", S), ("country_code", S))

LINK_EXPIRATIONS = _struct(("link_id", S), ("expires_at", T), ("expired_url", S))

LINK_CHANGES = _struct(
    ("request_id", L), ("requested_at", T), ("action", S), ("link_id", S),
    ("username", S), ("new_url", S),
)

PAGE_SNAPSHOTS = _struct(("page_id", L), ("url", S), ("fetched_at", T), ("html", S))

GEO_RANGES = _struct(("ip_start", S), ("ip_end", S), ("country_code", S))

COUNTRY_NAMES = _struct(("country_code", S), ("country_name", S))

SCHEMAS = {
    "links": LINKS,
    "redirect_requests": REDIRECT_REQUESTS,
    "click_log": CLICK_LOG,
    "archived_clicks": ARCHIVED_CLICKS,
    "country_patches": COUNTRY_PATCHES,
    "link_submissions": LINK_SUBMISSIONS,
    "user_sessions": USER_SESSIONS,
    "country_blocks": COUNTRY_BLOCKS,
    "link_expirations": LINK_EXPIRATIONS,
    "link_changes": LINK_CHANGES,
    "page_snapshots": PAGE_SNAPSHOTS,
    "geo_ranges": GEO_RANGES,
    "country_names": COUNTRY_NAMES,
}
