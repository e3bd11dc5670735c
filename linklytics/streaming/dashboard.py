"""Every owner's dashboard, kept current while all that it shows changes.

Clicks, late country lookups, creation requests and owners' changes arrive as one
stream, in any order and at any pace. A batch turns them into signed changes: a
new click adds one to its link's counts, a country found later takes one from the
old value and adds one to the new, and a link that is removed, or whose code passes
to another request, takes its counts from one owner and gives them to the next. So
a batch reads and writes only what it touches. As in ``live``, everything is
stored as changelogs of absolute values, compacted every few batches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linklytics.functions.values import blank_to_null
from linklytics.operators.frames import written_once
from linklytics.operators.reports import BREAKDOWN_DIMENSIONS
from linklytics.streaming import changelog
from linklytics.streaming.live import CREATED_SCHEMA, arrivals, arrived, number_creations

INPUTS = ["link_submissions", "link_changes", "click_log", "country_patches"]
BUCKETS = 64
LINK = "link"
KEYS = ["username", "dimension", "value"]
# Name: (columns, key, folder columns). ``lookups`` are the countries that late lookups found,
# ``totals`` the clicks by link, and ``holders`` the owners whose dashboards show a link.
STORES = {
    "created": (CREATED_SCHEMA, ["request_id"], []),
    "removals": ("link_id string, username string, requested_at timestamp", ["link_id", "username", "requested_at"], []),
    "clicks": ("click_id bigint, link_id string, " + ", ".join(f"{d} string" for d in BREAKDOWN_DIMENSIONS) + ", bucket int", ["click_id"], ["bucket"]),
    "lookups": ("click_id bigint, looked_up_at timestamp, found string, bucket int", ["click_id"], ["bucket"]),
    "totals": ("link_id string, dimension string, value string, clicks bigint", ["link_id", "dimension", "value"], []),
    "holders": ("link_id string, username string", ["link_id"], []),
    "dashboard": ("username string, dimension string, value string, clicks bigint, shown boolean", KEYS, []),
}


class _Store:
    """The changelogs below one output folder, as an earlier batch left them."""

    def __init__(self, spark: SparkSession, output: str, batch_id: int):
        self.spark, self.output, self.batch_id = spark, output, batch_id
        for name, (schema, key, folders) in STORES.items():
            changelog.compact_at_times(spark, batch_id, self.path(name), key, schema, *folders)

    def path(self, name: str) -> str:
        return changelog.join_path(self.output, name)

    def current(self, name: str, buckets: list[int] | None = None) -> DataFrame:
        schema, key, _ = STORES[name]
        log = changelog.read(self.spark, self.path(name), schema).where(F.col(changelog.BATCH) < self.batch_id)
        if buckets is not None:
            log = log.where(F.col("bucket").isin(buckets))
        # A store of keys alone has nothing that could change.
        return log.select(*key).distinct() if len(schema.split(", ")) == len(key) else changelog.latest(log, key)

    def append(self, name: str, rows: DataFrame) -> None:
        columns = [c.split()[0] for c in STORES[name][0].split(", ")]
        changelog.append_batch(rows.select(*columns), self.path(name), self.batch_id, *STORES[name][2])


def _click_changes(store: _Store, clicks: DataFrame, patches: DataFrame) -> DataFrame:
    """Signed changes (``link_id``, ``dimension``, ``value``, ``n``) from new clicks and newly found countries."""
    bucket = F.pmod("click_id", F.lit(BUCKETS)).cast("int").alias("bucket")
    # The latest successful lookup counts; of several at the same time, the smallest country.
    latest = lambda df: df.groupBy("click_id", "bucket").agg(F.min(F.struct((-F.unix_micros("looked_up_at")).alias("age"), "found")).alias("best")) \
        .select("click_id", F.timestamp_micros(-F.col("best.age")).alias("looked_up_at"), "best.found", "bucket")
    incoming = written_once(clicks.select("click_id", "link_id", *BREAKDOWN_DIMENSIONS, bucket).distinct())
    found = written_once(latest(patches.where(F.col("country").isNotNull()).select("click_id", "looked_up_at", F.col("country").alias("found"), bucket)))
    buckets = [r[0] for r in incoming.select("bucket").union(found.select("bucket")).distinct().collect()]
    seen = store.current("clicks", buckets)
    fresh = written_once(incoming.join(seen.select("click_id"), "click_id", "left_anti"))
    known = store.current("lookups", buckets)
    merged = written_once(latest(known.join(found.select("click_id"), "click_id", "left_semi").unionByName(found)))
    store.append("clicks", fresh)
    store.append("lookups", merged)
    lookup = lambda df, name: df.select("click_id", F.col("found").alias(name))
    # New clicks, with a country that may have been looked up before they came.
    now = lookup(known.join(found.select("click_id"), "click_id", "left_anti").unionByName(merged), "new")
    added = fresh.join(now, "click_id", "left").withColumn("country", F.coalesce("new", "country")) \
        .withColumn(LINK, F.col("link_id")).unpivot(["link_id"], [*BREAKDOWN_DIMENSIONS, LINK], "dimension", "value").withColumn("n", F.lit(1))
    moved = seen.join(lookup(merged, "new"), "click_id").join(lookup(known, "old"), "click_id", "left") \
        .select("link_id", F.lit("country").alias("dimension"), F.explode(F.array(
            F.struct(F.coalesce("old", "country").alias("value"), F.lit(-1).alias("n")),
            F.struct(F.col("new").alias("value"), F.lit(1).alias("n")))).alias("change")).select("link_id", "dimension", "change.*")
    return added.unionByName(moved).where("value is not null").groupBy("link_id", "dimension", "value") \
        .agg(F.sum("n").alias("n")).where("n <> 0")


def _holder_changes(store: _Store, links: DataFrame, sessions: DataFrame, submissions: DataFrame, changes: DataFrame) -> DataFrame:
    """Links that passed from one dashboard (``held_by``) to another (``username``); NULL is none."""
    created = store.current("created")
    touched = changes.select("link_id")
    if not submissions.isEmpty():
        renumbered = written_once(number_creations(submissions, sessions, links, created))
        store.append("created", renumbered)
        ids = renumbered.select("request_id")
        touched = touched.union(created.join(ids, "request_id", "left_semi").select("link_id")).union(renumbered.select("link_id"))
        created = created.join(ids, "request_id", "left_anti").unionByName(renumbered)
    removals = written_once(changes.where("action = 'delete' and username is not null").select("link_id", "username", "requested_at").distinct())
    store.append("removals", removals)
    catalog = links.select("link_id", blank_to_null("username").alias("username"), F.lit(None).cast("timestamp").alias("born_at")) \
        .unionByName(created.select("link_id", "username", "born_at"))
    if store.batch_id:
        catalog = catalog.join(touched.distinct(), "link_id", "left_semi")
        old = store.current("holders").join(touched.distinct(), "link_id", "left_semi")
    else:
        old = store.current("holders")
    requested = store.current("removals").unionByName(removals).distinct().withColumnsRenamed({"username": "caller", "link_id": "gone"})
    removed = catalog.join(requested, (F.col("link_id") == F.col("gone")) & (F.col("username") == F.col("caller"))
                           & (F.col("born_at").isNull() | (F.col("requested_at") >= F.col("born_at")))).select("link_id").distinct()
    now = catalog.where("username is not null").join(removed, "link_id", "left_anti").select("link_id", "username")
    passed = written_once(now.join(old.withColumnRenamed("username", "held_by"), "link_id", "full").where(~F.col("username").eqNullSafe(F.col("held_by"))))
    store.append("holders", passed)
    return passed


def start_owner_dashboard(spark: SparkSession, landings: dict[str, str], links: DataFrame, sessions: DataFrame, output: str,
                          checkpoint: str, files_per_trigger: int | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Keep the clicks of every owner by link, browser, os, device type, referrer and country.

    ``landings`` names the landing folder of each table in ``INPUTS``; ``links`` and
    ``sessions`` are static. ``read_owner_dashboard`` returns the dashboards as they
    stand after the last batch.
    """
    def update(batch: DataFrame, batch_id: int) -> None:
        store = _Store(spark, output, batch_id)
        changed = written_once(_click_changes(store, arrived(batch, "click_log"), arrived(batch, "country_patches")))
        passed = _holder_changes(store, links, sessions, arrived(batch, "link_submissions"), arrived(batch, "link_changes"))
        touched = changed.select("link_id").union(passed.select("link_id")).distinct()
        before = written_once(store.current("totals").join(touched, "link_id", "left_semi"))
        keys = ["link_id", "dimension", "value"]
        after = written_once(before.unionByName(changed.withColumnRenamed("n", "clicks")).groupBy(*keys).agg(F.sum("clicks").alias("clicks")))
        store.append("totals", after.join(changed.select(*keys), keys, "left_semi"))
        # Links that stay with their owner bring what changed; those that pass on take and bring all that they have.
        staying = store.current("holders").join(passed.select("link_id"), "link_id", "left_anti").where("username is not null")
        holder = lambda name: passed.where(F.col(name).isNotNull()).select("link_id", F.col(name).alias("username"))
        signed = changed.join(staying, "link_id").select(*KEYS, "n") \
            .unionByName(before.join(holder("held_by"), "link_id").select(*KEYS, (-F.col("clicks")).alias("n"))) \
            .unionByName(after.join(holder("username"), "link_id").select(*KEYS, F.col("clicks").alias("n")))
        # A link is listed even if it was never clicked, and only by the owner who has it.
        listed = holder("held_by").withColumn("shown", F.lit(False)).unionByName(holder("username").withColumn("shown", F.lit(True))) \
            .select("username", F.lit(LINK).alias("dimension"), F.col("link_id").alias("value"), "shown")
        sums = signed.groupBy(*KEYS).agg(F.sum("n").alias("n")).join(listed, KEYS, "full")
        present = store.current("dashboard").withColumnsRenamed({"clicks": "had", "shown": "was_shown"})
        rows = sums.join(present, KEYS, "left").withColumn("clicks", F.coalesce("had", F.lit(0)) + F.coalesce("n", F.lit(0)))
        is_shown: Column = F.when(F.col("dimension") == LINK, F.coalesce("shown", "was_shown", F.lit(False))).otherwise(F.col("clicks") > 0)
        store.append("dashboard", rows.withColumn("shown", is_shown))

    writer = arrivals(spark, landings, INPUTS, files_per_trigger).writeStream.foreachBatch(update).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_owner_dashboard(spark: SparkSession, output: str) -> DataFrame:
    """``username``, ``dimension``, ``value`` and ``clicks`` of all dashboards."""
    schema, key, _ = STORES["dashboard"]
    return changelog.current(spark, changelog.join_path(output, "dashboard"), key, schema).where("shown").select(*KEYS, "clicks")
