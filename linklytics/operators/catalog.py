"""Link catalog maintenance: bulk creation, owner-scoped updates and deletes,
snapshot refresh and constraint checks.

Creation parses raw request bodies (kept as text and validated strictly),
finds each request's owner from its session, numbers accepted requests
densely after the catalog's high-water mark and encodes the numbers as
bijective base-62 codes. Changes are replayed in request order; because a
change never alters a link's owner, whether a request matches is known up
front, and the replay reduces to per-link aggregates and one self-join on a
per-link sequence number instead of a row-by-row loop.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linklytics.functions.codes import RESERVED_ROUTES, base62_code, base62_value
from linklytics.functions.values import blank_to_null, is_set, trim_space
from linklytics.operators.clicks import distinct_clicks
from linklytics.operators.frames import number_within, written_once

REPEATED_KEYS = "spark.sql.variant.allowDuplicateKeys"
SHORT_URL_BASE = "https://lnk.example/"
DEFAULT_STATUS = 308
CAMPAIGN_FIELDS = ["name", "medium", "source", "term", "content", "id"]
STRING_FIELDS = [("name", "name"), ("tag", "tag"), ("description", "description"),
                 ("not_found_url", "not_found_url"), ("android_deep_link", "android_deep_link"),
                 ("ios_deep_link", "ios_deep_link"), ("play_store_link", "play_store_link"),
                 ("mobile_url", "mobile_url"), ("desktop_url", "desktop_url")]
NUMERIC_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE"]
EXPIRATION_PATTERN = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})[T ]([0-9]{2}):([0-9]{2})(?::([0-9]{2}))?\z"


# ---------------------------------------------------------------- parsing

@contextmanager
def _repeated_keys_allowed(spark: SparkSession) -> Iterator[None]:
    """Let JSON objects repeat a key, of which the last value counts, in columns selected inside.

    Spark takes this choice from the session when a column is resolved.
    """
    before = spark.conf.get(REPEATED_KEYS, "false")
    spark.conf.set(REPEATED_KEYS, "true")
    try:
        yield
    finally:
        spark.conf.set(REPEATED_KEYS, before)


def _json_type(v: Column, path: str) -> Column:
    return F.schema_of_variant(F.try_variant_get(v, path, "variant"))


def _typed(v: Column, path: str, kind: str, json_type: str) -> Column:
    return F.when(_json_type(v, path) == F.lit(json_type), F.try_variant_get(v, path, kind))


def _strict_object(body: Column) -> tuple[Column, Column]:
    """(is one JSON object, its value as a variant).

    Spark's JSON readers ignore text after the first complete value, so the
    body is parsed inside two wrappers: as the only element of an array and
    as the only value of an object. Any trailing text breaks one of the two.
    """
    as_array = F.try_parse_json(F.concat(F.lit("["), body, F.lit("]")))
    as_member = F.try_parse_json(F.concat(F.lit('{"k":'), body, F.lit("}")))
    first = F.try_variant_get(as_array, "$[0]", "variant")
    valid = (as_array.isNotNull() & as_member.isNotNull()
             & F.try_variant_get(as_array, "$[1]", "variant").isNull()
             & F.startswith(F.schema_of_variant(first), F.lit("OBJECT")))
    return F.coalesce(valid, F.lit(False)), first


def parse_link_submissions(submissions: DataFrame, keep_secret: bool = False) -> DataFrame:
    """Typed fields of each creation body, with the first error found.

    Errors, in order: 'malformed_json' (not exactly one JSON object; all
    fields NULL), 'missing_url' (longUrl absent, null or ''), 'bad_expiration'
    (not '', absent or a valid UTC 'YYYY-MM-DD[T ]HH:MM[:SS]'). With
    ``keep_secret`` the password is kept in ``_secret`` for hashing by the
    creation job; it is never part of the parsed output.
    """
    body = trim_space("body")
    valid, first = _strict_object(body)
    with _repeated_keys_allowed(submissions.sparkSession):
        staged = submissions.select("request_id", "submitted_at", valid.alias("_valid"),
                                    F.when(valid, first).alias("_v"))
    v = F.col("_v")
    fields = [
        F.col("request_id"), F.col("submitted_at"), F.col("_valid"),
        _typed(v, "$.longUrl", "string", "STRING").alias("long_url"),
        *[_typed(v, f"$.{key}", "string", "STRING").alias(out) for key, out in STRING_FIELDS],
        _json_type(v, "$.expiration").alias("_exp_type"),
        F.try_variant_get(v, "$.expiration", "string").alias("_exp_raw"),
        _json_type(v, "$.http_status").alias("_status_type"),
        F.try_variant_get(v, "$.http_status", "int").alias("_status"),
        _typed(v, "$.qr_code", "boolean", "BOOLEAN").alias("qr_code"),
        _typed(v, "$.psswd", "string", "STRING").alias("_secret"),
        F.when(_json_type(v, "$.country_block").startswith("ARRAY"),
               F.try_variant_get(v, "$.country_block", "array<string>")).alias("country_block"),
        F.when(_json_type(v, "$.campaign").startswith("OBJECT"),
               F.struct(*[F.try_variant_get(v, f"$.campaign.{f}", "string").alias(f)
                          for f in CAMPAIGN_FIELDS])).alias("campaign"),
    ]
    # Each field reads the parsed body once. The generator keeps filters on
    # derived columns (such as error IS NULL) from being pushed below it,
    # which would re-inline the whole parse into every predicate.
    staged = staged.select(F.inline(F.array(F.struct(*fields))))
    staged = staged.withColumn("_exp_text", F.when(F.col("_exp_type") == "STRING", F.col("_exp_raw")))
    exp_text = F.col("_exp_text")
    parts = [F.regexp_extract(exp_text, EXPIRATION_PATTERN, i) for i in range(1, 7)]
    seconds = F.when(parts[5] == "", F.lit(0)).otherwise(parts[5].cast("int"))
    stamp = F.try_make_timestamp(parts[0].cast("int"), parts[1].cast("int"), parts[2].cast("int"),
                                 parts[3].cast("int"), parts[4].cast("int"),
                                 seconds.cast("decimal(16,6)"), F.lit("UTC"))
    staged = staged.withColumn(
        "_stamp", F.when(exp_text.rlike(EXPIRATION_PATTERN) & (seconds <= 59), stamp))
    exp_type = F.col("_exp_type")
    exp_absent = exp_type.isNull() | (exp_type == "VOID") | F.coalesce(exp_text == "", F.lit(False))
    status_type = F.col("_status_type")
    status_ok = status_type.isin(*NUMERIC_TYPES) | status_type.startswith("DECIMAL") | (status_type == "STRING")
    url, valid, secret = F.col("long_url"), F.col("_valid"), F.col("_secret")
    error = (F.when(~valid, F.lit("malformed_json"))
              .when(url.isNull() | (url == ""), F.lit("missing_url"))
              .when(~exp_absent & F.col("_stamp").isNull(), F.lit("bad_expiration")))
    cols = [
        "request_id", error.alias("error"), "long_url",
        *[out for _, out in STRING_FIELDS[:3]],
        F.when(status_ok, F.col("_status")).alias("http_status"),
        "qr_code",
        F.when(~exp_absent, F.col("_stamp")).alias("expires_at"),
        F.when(valid, F.coalesce(secret != "", F.lit(False))).alias("has_password"),
        *[out for _, out in STRING_FIELDS[3:]],
        "country_block", "campaign",
    ]
    if keep_secret:
        cols.append("_secret")
    return staged.select(*cols, "submitted_at")


def accepted(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("error").isNull())


def attribute_owners(submissions: DataFrame, sessions: DataFrame) -> DataFrame:
    """Owner of each request from a session live at submission time, else NULL."""
    s = sessions.select(F.col("session_id").alias("_sid"), F.col("username").alias("_user"),
                        "login_at", "logout_at")
    live = ((submissions["session_id"] == s["_sid"]) & (s["login_at"] <= submissions["submitted_at"])
            & (s["logout_at"].isNull() | (submissions["submitted_at"] < s["logout_at"])))
    return (submissions.join(s, live, "left")
            .select("request_id", blank_to_null("_user").alias("username")))


def link_flags(parsed: DataFrame) -> DataFrame:
    return accepted(parsed).select(
        "request_id",
        F.coalesce(F.size("country_block") > 0, F.lit(False)).alias("has_country_block"),
        (is_set("mobile_url") | is_set("desktop_url")).alias("has_device_redirect"))


def link_campaigns(parsed: DataFrame) -> DataFrame:
    return accepted(parsed).select(
        "request_id", *[F.col(f"campaign.{f}").alias("campaign_id" if f == "id" else f)
                        for f in CAMPAIGN_FIELDS])


def link_country_blocks(parsed: DataFrame) -> DataFrame:
    codes = F.array_distinct(F.filter("country_block", lambda c: c.isNotNull() & (c != "")))
    return accepted(parsed).select("request_id", F.explode(codes).alias("country_code"))


# ---------------------------------------------------------- numbering

def high_water_mark(links: DataFrame, stored_mark: int | None = None) -> int:
    """The largest sequence number handed out: the catalog's or a stored one."""
    top = links.agg(F.max("seq")).first()[0] or 0
    return max(int(top), int(stored_mark or 0))


def assign_short_codes(requests: DataFrame, links: DataFrame, stored_mark: int | None = None,
                       base_url: str = SHORT_URL_BASE) -> DataFrame:
    """Give each request (ascending request_id) the next free sequence number.

    A number is free when its code is neither a catalog code nor a reserved
    route. Candidate numbers are generated as one distributed range just
    long enough for every request plus every taken number above the mark;
    the taken ones are removed by an anti-join, and the i-th free number is
    matched to the i-th request by an equi-join on i.
    """
    spark = requests.sparkSession
    base = high_water_mark(links, stored_mark)
    reserved = spark.createDataFrame([(r,) for r in RESERVED_ROUTES], "code string")
    taken = (links.select(F.col("link_id").alias("code")).unionByName(reserved)
             .select(base62_value("code").alias("id")).where(F.col("id") > F.lit(base)).distinct())
    wanted = requests.select("request_id")
    counts = wanted.agg(F.count(F.lit(1))).first()[0]
    n_taken = taken.count()
    if counts == 0:
        return wanted.select("request_id", F.lit(None).cast("long").alias("seq"),
                             F.lit(None).cast("string").alias("link_id"),
                             F.lit(None).cast("string").alias("short_url")).limit(0)
    candidates = spark.range(base + 1, base + counts + n_taken + 1)
    free = candidates.join(taken, "id", "left_anti")
    free = number_within(free, [], [F.col("id").asc()], "i")
    numbered = number_within(wanted, [], [F.col("request_id").asc()], "i")
    assigned = numbered.join(free, "i").select("request_id", F.col("id").alias("seq"))
    code = base62_code("seq")
    return assigned.select("request_id", "seq", code.alias("link_id"),
                           F.concat(F.lit(base_url), code).alias("short_url"))


# ---------------------------------------------------------- creation

@dataclass
class Creation:
    """Everything one bulk creation produces."""

    results: DataFrame      # request_id, status, error, username, link_id, seq
    links: DataFrame        # new catalog rows, catalog schema
    campaigns: DataFrame    # link_id and the six campaign fields
    country_blocks: DataFrame  # link_id, country_code
    rejects: DataFrame      # request_id, submitted_at, error, body


def _password_digest(secret: Column, request_id: Column) -> Column:
    """Salted SHA-256 of a password; the clear text is never stored."""
    return F.when(is_set(secret), F.sha2(F.concat_ws(":", request_id.cast("string"), secret), 256))


def create_links(submissions: DataFrame, sessions: DataFrame, links: DataFrame,
                 processed: DataFrame | None = None, stored_mark: int | None = None,
                 base_url: str = SHORT_URL_BASE) -> Creation:
    """Bulk creation from raw requests. Requests already in ``processed``
    (request_id) are skipped, so a rerun creates nothing new."""
    if processed is not None:
        submissions = submissions.join(processed.select("request_id"), "request_id", "left_anti")
    parsed = parse_link_submissions(submissions, keep_secret=True)
    owners = attribute_owners(submissions, sessions)
    codes = assign_short_codes(accepted(parsed), links, stored_mark, base_url)
    results = (parsed.select("request_id", "error").join(owners, "request_id", "left")
               .join(codes.select("request_id", "link_id", "seq"), "request_id", "left")
               .select("request_id",
                       F.when(F.col("error").isNull(), F.lit("created")).otherwise(F.lit("rejected")).alias("status"),
                       "error", "username", "link_id", "seq"))
    flags = link_flags(parsed)
    made = (accepted(parsed).join(codes, "request_id").join(owners, "request_id", "left")
            .join(flags, "request_id"))
    new_links = made.select(
        "link_id", "seq", "username", F.col("long_url").alias("url"),
        blank_to_null("name").alias("link_name"), blank_to_null("tag").alias("link_tag"),
        blank_to_null("description").alias("link_description"),
        F.col("submitted_at").alias("created_at"), "qr_code",
        F.coalesce("http_status", F.lit(DEFAULT_STATUS)).alias("http_status"),
        _password_digest(F.col("_secret"), F.col("request_id")).alias("password_hash"),
        *[blank_to_null(c).alias(c) for c in ["not_found_url", "android_deep_link", "play_store_link",
                                              "ios_deep_link", "mobile_url", "desktop_url"]],
        "expires_at", "has_country_block", "has_device_redirect")
    by_link = codes.select("request_id", "link_id")
    campaigns = link_campaigns(parsed).join(by_link, "request_id").drop("request_id")
    blocks = link_country_blocks(parsed).join(by_link, "request_id").select("link_id", "country_code")
    rejects = (parsed.where(F.col("error").isNotNull()).select("request_id", "error")
               .join(submissions.select("request_id", "submitted_at", "body"), "request_id"))
    return Creation(results, new_links, campaigns, blocks, rejects)


# ---------------------------------------------------------- changes

_ORDER = ["requested_at", "request_id"]


def _matched_changes(links: DataFrame, changes: DataFrame) -> DataFrame:
    """Changes with ``matches``: the link exists and the caller is its owner."""
    owners = links.where(is_set("username")).select(
        F.col("link_id").alias("_lid"), F.col("username").alias("_owner"), F.col("url").alias("_url"))
    joined = changes.join(owners, changes["link_id"] == owners["_lid"], "left")
    return joined.withColumn("matches", F.coalesce(F.col("_owner").isNotNull()
                                                   & (F.col("username") == F.col("_owner")), F.lit(False)))


def update_link_destinations(links: DataFrame, changes: DataFrame) -> DataFrame:
    """Status, old and new URL of each update request, applied in request order."""
    updates = _matched_changes(links, changes.where(F.col("action") == "update"))
    hits = number_within(updates.where("matches"), ["link_id"],
                         [F.col(c).asc() for c in _ORDER], "_n")
    previous = hits.select("link_id", (F.col("_n") + 1).alias("_n"), F.col("new_url").alias("_prev"))
    with_prev = hits.join(previous, ["link_id", "_n"], "left").select(
        "request_id", F.when(F.col("_n") == 1, F.col("_url")).otherwise(F.col("_prev")).alias("old_url"))
    return (updates.join(with_prev, "request_id", "left")
            .select("request_id", "link_id",
                    F.when(F.col("matches"), F.lit("updated")).otherwise(F.lit("not_found")).alias("status"),
                    "old_url", "new_url"))


def _last_update_urls(matched: DataFrame) -> DataFrame:
    return (matched.where(F.col("matches") & (F.col("action") == "update"))
            .groupBy("link_id")
            .agg(F.max_by(F.struct(F.col("new_url").alias("u")), F.struct(*_ORDER)).alias("_last")))


def updated_links(links: DataFrame, changes: DataFrame) -> DataFrame:
    """The catalog after all update requests (deletes ignored)."""
    matched = _matched_changes(links, changes.where(F.col("action") == "update"))
    return _with_urls(links, _last_update_urls(matched))


def _with_urls(links: DataFrame, last: DataFrame) -> DataFrame:
    joined = links.join(last, "link_id", "left")
    return joined.select(*[F.when(F.col("_last").isNotNull(), F.col("_last.u")).otherwise(F.col("url")).alias("url")
                           if c == "url" else F.col(c) for c in links.columns])


def _first_deletes(matched: DataFrame) -> DataFrame:
    return (matched.where(F.col("matches") & (F.col("action") == "delete"))
            .groupBy("link_id").agg(F.min(F.struct(*_ORDER)).alias("_first")))


@dataclass
class Deletion:
    results: DataFrame          # request_id, link_id, status
    links: DataFrame
    click_log: DataFrame
    link_expirations: DataFrame
    country_blocks: DataFrame
    campaigns: DataFrame | None     # None if none were given


def delete_links_cascade(links: DataFrame, changes: DataFrame, click_log: DataFrame, link_expirations: DataFrame,
                         country_blocks: DataFrame, campaigns: DataFrame | None = None) -> Deletion:
    """Owner-authorised deletes and the snapshots left after cascading them.

    ``campaigns`` are the stored campaign records, by ``link_id``.
    """
    matched = _matched_changes(links, changes.where(F.col("action") == "delete"))
    first = _first_deletes(matched)
    flagged = matched.join(first, "link_id", "left")
    is_first = F.coalesce(F.col("matches") & (F.struct(*_ORDER) == F.col("_first")), F.lit(False))
    results = flagged.select("request_id", "link_id",
                             F.when(is_first, F.lit("removed")).otherwise(F.lit("not_found")).alias("status"))
    removed = first.select("link_id")

    def keep(df: DataFrame) -> DataFrame:
        return df.join(removed, "link_id", "left_anti").select(*df.columns)

    return Deletion(results, keep(links), keep(click_log), keep(link_expirations), keep(country_blocks),
                    None if campaigns is None else keep(campaigns))


def refresh_link_catalog(links: DataFrame, changes: DataFrame) -> DataFrame:
    """The catalog after replaying updates and deletes interleaved in request order.

    A matching delete removes the link, so later requests for it match
    nothing; updates before it are lost with the link. Remaining links take
    the URL of their last matching update.
    """
    matched = _matched_changes(links, changes)
    removed = _first_deletes(matched).select("link_id")
    remaining = links.join(removed, "link_id", "left_anti")
    return _with_urls(remaining, _last_update_urls(matched))


# ---------------------------------------------------------- current catalog

@dataclass
class Catalog:
    """The catalog as redirects must see it, with what belongs to its links."""

    links: DataFrame           # catalog schema
    campaigns: DataFrame       # link_id and the six campaign fields of links made from requests
    country_blocks: DataFrame  # link_id, country_code


def current_catalog(links: DataFrame, submissions: DataFrame, sessions: DataFrame, changes: DataFrame,
                    country_blocks: DataFrame | None = None) -> Catalog:
    """Stored links and those that ``submissions`` create, after all owners' changes.

    A change requested before a new link was made doesn't apply to it.
    Campaigns and country blocks of removed links are left out.
    """
    made = create_links(submissions, sessions, links)
    new = written_once(made.links)
    born = new.select(F.col("link_id").alias("_new"), "created_at")
    too_early = (F.col("link_id") == F.col("_new")) & (F.col("requested_at") < F.col("created_at"))
    applied = changes.join(born, too_early, "left_anti")
    now = written_once(refresh_link_catalog(links.unionByName(new), applied))
    blocks = made.country_blocks if country_blocks is None else country_blocks.unionByName(made.country_blocks)

    def of_present_links(df: DataFrame) -> DataFrame:
        return df.join(now.select("link_id"), "link_id", "left_semi").select(*df.columns)

    return Catalog(now, of_present_links(made.campaigns), of_present_links(blocks))


def catalog_listing(catalog: Catalog) -> DataFrame:
    """One row per link for readers: '' as NULL (but in link_id and url), whether it is protected, its campaign."""
    names = catalog.campaigns.select("link_id", blank_to_null("name").alias("campaign_name"))
    columns = []
    for name, kind in catalog.links.dtypes:
        if name == "password_hash":
            columns.append(is_set(name).alias("protected"))
        elif name == "http_status":
            columns.append(F.coalesce(name, F.lit(DEFAULT_STATUS)).alias(name))
        elif kind == "string" and name not in ("link_id", "url"):
            columns.append(blank_to_null(name).alias(name))
        else:
            columns.append(F.col(name))
    return catalog.links.join(names, "link_id", "left").select(*columns, "campaign_name")


# ---------------------------------------------------------- destinations over time

def destination_history(links: DataFrame, changes: DataFrame, click_log: DataFrame) -> DataFrame:
    """Every destination each link has had, from when to when, and the clicks in that time.

    Version 1 is the stored URL, open at its start; each matching update
    starts the next one and the matching delete ends the last. To count the
    clicks of a version, clicks and changes of a link are numbered together in
    order of time: a change's number tells how many clicks came before it. So a
    link with very many clicks and changes needs no join of one with the other.
    """
    matched = _matched_changes(links, changes).where("matches")
    first = _first_deletes(matched)
    effective = matched.join(first, "link_id", "left").where(
        F.col("_first").isNull() | (F.struct(*_ORDER) <= F.col("_first")))
    steps = written_once(number_within(effective.select("link_id", *_ORDER, "action", "new_url"), ["link_id"],
                                       [F.col(c).asc() for c in _ORDER], "step"))
    clicks = distinct_clicks(click_log, "link_id", "clicked_at").join(steps.select("link_id"), "link_id", "left_semi")
    # At the same time a change comes first, as its version includes its start.
    events = steps.select("link_id", F.col("requested_at").alias("at"), F.lit(0).alias("kind"), F.col("step").alias("id")) \
        .unionByName(clicks.select("link_id", F.col("clicked_at").alias("at"), F.lit(1).alias("kind"), F.col("click_id").alias("id")))
    placed = number_within(events, ["link_id"], [F.col(c).asc() for c in ("at", "kind", "id")], "place")
    before = placed.where("kind = 0").select("link_id", F.col("id").alias("step"), (F.col("place") - F.col("id")).alias("before"))
    marks = written_once(steps.join(before, ["link_id", "step"]))
    starts = links.select("link_id", F.lit(1).cast("bigint").alias("version"), "url",
                          F.lit(None).cast("timestamp").alias("valid_from"), F.lit(0).cast("bigint").alias("_from")) \
        .unionByName(marks.where("action = 'update'").select(
            "link_id", (F.col("step") + 1).alias("version"), F.col("new_url").alias("url"),
            F.col("requested_at").alias("valid_from"), F.col("before").alias("_from")))
    ends = marks.select("link_id", F.col("step").alias("version"), F.col("requested_at").alias("valid_to"),
                        F.col("before").alias("_to"))
    totals = distinct_clicks(click_log, "link_id").groupBy("link_id").agg(F.count(F.lit(1)).alias("_all"))
    return starts.join(ends, ["link_id", "version"], "left").join(totals, "link_id", "left").select(
        "link_id", F.col("version").cast("int").alias("version"), "url", "valid_from", "valid_to",
        (F.coalesce("_to", "_all", F.lit(0)) - F.col("_from")).cast("bigint").alias("clicks"))


# ---------------------------------------------------------- constraints

# Character limits of the service's columns.
LENGTH_LIMITS = {
    "links": {"link_id": 62, "url": 2083, "username": 20, "link_tag": 20},
    "click_log": {"campaign": 200, "source": 200, "medium": 200, "os": 20, "browser": 20,
                  "device_type": 20},
}


def check_constraints(links: DataFrame, click_log: DataFrame, link_expirations: DataFrame,
                      country_blocks: DataFrame) -> DataFrame:
    """One row per violation of keys, references, required columns and lengths."""
    def rows(df: DataFrame, table: str, column: str, rule: str, key: str) -> DataFrame:
        return df.select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                         F.lit(rule).alias("rule"), F.col(key).cast("string").alias("row_key"))

    def repeated(df: DataFrame, column: str) -> DataFrame:
        return df.where(F.col(column).isNotNull()).groupBy(column).count().where("count > 1").select(column)

    def within_rows(df: DataFrame, table: str, key: str, required: list[str]) -> DataFrame:
        """Violations that a row shows by itself, all found in one pass."""
        checks = [(column, "null_required", F.col(column).isNull()) for column in required]
        checks += [(column, "too_long", F.char_length(column) > limit) for column, limit in LENGTH_LIMITS[table].items()]
        broken = F.array_compact(F.array(*[
            F.when(fails, F.struct(F.lit(column).alias("column_name"), F.lit(rule).alias("rule")))
            for column, rule, fails in checks]))
        return df.select(F.lit(table).alias("table_name"), F.col(key).cast("string").alias("row_key"),
                         F.explode(broken).alias("_broken")).select("table_name", "_broken.*", "row_key")

    link_ids = links.select("link_id").where(F.col("link_id").isNotNull()).distinct()
    parts = [
        rows(repeated(links, "link_id"), "links", "link_id", "duplicate_key", "link_id"),
        rows(links.join(repeated(links, "seq"), "seq", "left_semi"), "links", "seq", "duplicate_key", "link_id"),
        rows(repeated(click_log, "click_id"), "click_log", "click_id", "duplicate_key", "click_id"),
        rows(repeated(link_expirations, "link_id"), "link_expirations", "link_id", "duplicate_key", "link_id"),
        rows(click_log.join(link_ids, "link_id", "left_anti"), "click_log", "link_id", "orphan", "click_id"),
        rows(link_expirations.join(link_ids, "link_id", "left_anti"), "link_expirations", "link_id", "orphan", "link_id"),
        rows(country_blocks.join(link_ids, "link_id", "left_anti"), "country_blocks", "link_id", "orphan", "link_id"),
        within_rows(links, "links", "link_id", ["link_id", "seq"]),
        within_rows(click_log, "click_log", "click_id", ["link_id", "clicked_at"]),
    ]
    return reduce(DataFrame.unionByName, parts).distinct()


def session_link_activity(submissions: DataFrame, sessions: DataFrame) -> DataFrame:
    """Per session id that submitted creation requests (NULL and '' as one
    group with session_id NULL) and its owner at submission time: requests,
    accepted and rejected ones, and the first and last submission."""
    parsed = parse_link_submissions(submissions).select("request_id", "error")
    owners = attribute_owners(submissions, sessions)
    rows = (submissions.select("request_id", blank_to_null("session_id").alias("session_id"), "submitted_at")
            .join(parsed, "request_id").join(owners, "request_id"))
    return (rows.groupBy("session_id", "username")
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.count(F.when(F.col("error").isNull(), F.lit(1))).alias("accepted"),
                 F.count(F.when(F.col("error").isNotNull(), F.lit(1))).alias("rejected"),
                 F.min("submitted_at").alias("first_at"), F.max("submitted_at").alias("last_at")))
