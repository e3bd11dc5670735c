"""The streaming jobs.

All four read a landing folder of Parquet files with a declared schema and
keep their progress in a checkpoint, so a stop and restart neither loses nor
repeats input. ``trigger`` defaults to processing what is available and
stopping; pass ``{"processingTime": "1 minute"}`` to run continuously.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linklytics.functions.values import utc_date
from linklytics.operators.clicks import CLICK_COLUMNS, distinct_clicks
from linklytics.operators.frames import fits_broadcast, most_frequent, number_within
from linklytics.operators.redirects import CLICK_NEEDS, build_click_log, resolve
from linklytics.operators.reports import BREAKDOWN_DIMENSIONS
from linklytics.sources.schemas import SCHEMAS
from linklytics.sources.tables import read_stream
from linklytics.streaming import changelog

# Requests reach the log up to 48 hours after they were made; the
# watermark on request time keeps an hour more than that.
REQUEST_LATENESS = "49 hours"

# A busy day of one micro-batch is written by so many tasks.
WRITERS_PER_DATE = 8

HOURLY_SCHEMA = "link_id string, hour_start timestamp, clicks bigint"
SEEN_SCHEMA = "click_id bigint, click_month date"
COUNTS_SCHEMA = "link_id string, dimension string, value string, clicks bigint"
RANKED_SCHEMA = f"{COUNTS_SCHEMA}, rank int"
PATCHES_SCHEMA = "click_id bigint, country string"


def _trigger(writer, trigger: dict | None):
    return writer.trigger(**(trigger or {"availableNow": True}))


def served_clicks(requests: DataFrame, links: DataFrame, link_expirations: DataFrame,
                  country_blocks: DataFrame, geo_ranges: DataFrame, country_names: DataFrame,
                  lateness: str = REQUEST_LATENESS, history: DataFrame | None = None) -> DataFrame:
    """Click rows of a request stream; a request delivered twice within the
    lateness bound is dropped by checkpointed state. The most clicked codes of
    ``history``, a stored click log, are spread over several tasks each, where
    the catalog is too large to be sent to every task."""
    hot = [] if history is None or fits_broadcast(links) else most_frequent(history, "link_id")
    deduped = (requests.withWatermark("requested_at", lateness)
               .dropDuplicatesWithinWatermark(["request_id"]))
    resolved = resolve(deduped, links, link_expirations, country_blocks, geo_ranges,
                       country_names, deduplicate=False, cache_dimensions=True, needs=CLICK_NEEDS, hot=hot)
    return build_click_log(resolved)


def start_click_log(spark: SparkSession, landing: str, links: DataFrame,
                    link_expirations: DataFrame, country_blocks: DataFrame,
                    geo_ranges: DataFrame, country_names: DataFrame, output: str,
                    checkpoint: str, files_per_trigger: int | None = None,
                    trigger: dict | None = None, history: DataFrame | None = None) -> StreamingQuery:
    """Resolve arriving requests and append served clicks of owned links to a
    click log partitioned by UTC date. ``history`` is a stored click log that
    tells which codes are busy."""
    requests = read_stream(spark, landing, "redirect_requests", files_per_trigger)
    clicks = served_clicks(requests, links, link_expirations, country_blocks, geo_ranges, country_names, history=history)
    # A date's rows go to few writers, so that files stay few, but never to a single one.
    dated = clicks.withColumn("click_date", utc_date("clicked_at")) \
        .repartition("click_date", F.pmod("click_id", F.lit(WRITERS_PER_DATE)))
    writer = (dated.writeStream
              .format("parquet").partitionBy("click_date").outputMode("append")
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, trigger).start(output)


def read_click_log(spark: SparkSession, output: str) -> DataFrame:
    """The clicks written by ``start_click_log`` (committed files only); none before the first served click."""
    if not changelog.exists(spark, output):
        return spark.createDataFrame([], SCHEMAS["click_log"]).select(*CLICK_COLUMNS)
    return spark.read.parquet(output).select(*CLICK_COLUMNS)


def start_hourly_clicks(spark: SparkSession, landing: str, links: DataFrame,
                        link_expirations: DataFrame, country_blocks: DataFrame,
                        geo_ranges: DataFrame, country_names: DataFrame, output: str,
                        checkpoint: str, files_per_trigger: int | None = None,
                        trigger: dict | None = None, history: DataFrame | None = None) -> StreamingQuery:
    """Served clicks per link and UTC hour of request time, late requests
    counted in their own hour. Hour windows leave state once the watermark
    passes them."""
    requests = read_stream(spark, landing, "redirect_requests", files_per_trigger)
    clicks = served_clicks(requests, links, link_expirations, country_blocks, geo_ranges, country_names, history=history)
    hourly = (clicks.groupBy("link_id", F.window("clicked_at", "1 hour"))
              .agg(F.count(F.lit(1)).alias("clicks"))
              .select("link_id", F.col("window.start").alias("hour_start"), "clicks"))

    def store(batch: DataFrame, batch_id: int) -> None:
        changelog.append_batch(batch, output, batch_id)

    writer = (hourly.writeStream.outputMode("update").foreachBatch(store)
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, trigger).start()


def read_hourly_clicks(spark: SparkSession, output: str) -> DataFrame:
    return changelog.current(spark, output, ["link_id", "hour_start"], HOURLY_SCHEMA).select(
        "link_id", "hour_start", "clicks")


def start_link_counts(spark: SparkSession, landing: str, links: DataFrame, output: str,
                      checkpoint: str, files_per_trigger: int | None = None,
                      trigger: dict | None = None) -> StreamingQuery:
    """Running all-time counts per link, dimension and value from the click
    log read as a stream; after each batch the touched ranked lists are
    stored as well.

    Every click counts once, however late it arrives. Copies of a click share
    its time, so a batch is compared with the stored click ids of its own
    months only. A batch reads what earlier batches stored and writes absolute
    counts under its own number, so a replayed batch repeats itself. What is
    stored is compacted every few batches, so a batch doesn't become slower the
    more came before it.
    """
    clicks = read_stream(spark, landing, "click_log", files_per_trigger)
    seen_path, counts_path, ranked_path = (changelog.join_path(output, p) for p in ("seen", "counts", "ranked"))
    keys = ["link_id", "dimension", "value"]

    def store(batch: DataFrame, batch_id: int) -> None:
        compact_link_counts(spark, output, batch_id)
        earlier = F.col(changelog.BATCH) < batch_id
        arrived = batch.select("click_id", "link_id", F.trunc(utc_date("clicked_at"), "month").alias("click_month"),
                               *BREAKDOWN_DIMENSIONS) \
            .distinct().join(links.select("link_id"), "link_id", "left_semi").persist()
        months = [r[0] for r in arrived.select("click_month").distinct().collect()]
        seen = changelog.read(spark, seen_path, SEEN_SCHEMA).where(earlier & F.col("click_month").isin(months))
        fresh = arrived.join(seen.select("click_id"), "click_id", "left_anti").persist()
        changelog.append_batch(fresh.select("click_id", "click_month").repartition("click_month", F.pmod("click_id", F.lit(WRITERS_PER_DATE))),
                               seen_path, batch_id, "click_month")
        added = fresh.unpivot(["link_id"], BREAKDOWN_DIMENSIONS, "dimension", "value").where("value is not null") \
            .groupBy(*keys).agg(F.count(F.lit(1)).alias("added")).persist()
        touched = added.select("link_id", "dimension").distinct()
        # Counts only grow, so the largest one stored is the latest.
        before = changelog.read(spark, counts_path, COUNTS_SCHEMA).where(earlier).join(touched, ["link_id", "dimension"], "left_semi")
        merged = before.select(*keys, "clicks", F.lit(0).cast("bigint").alias("added")) \
            .unionByName(added.withColumn("clicks", F.lit(0).cast("bigint"))) \
            .groupBy(*keys).agg(F.max("clicks").alias("had"), F.max("added").alias("added")) \
            .select(*keys, (F.col("had") + F.col("added")).alias("clicks"), "added").persist()
        changelog.append_batch(merged.where("added > 0").drop("added"), counts_path, batch_id)
        lists = merged.drop("added")
        ranked = number_within(lists, ["link_id", "dimension"],
                               [F.col("clicks").desc(), F.col("value").asc()], "rank")
        changelog.append_batch(ranked.withColumn("rank", F.col("rank").cast("int")), ranked_path, batch_id)
        for kept in (merged, added, fresh, arrived):
            kept.unpersist()

    writer = clicks.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger).start()


def read_link_counts(spark: SparkSession, output: str) -> DataFrame:
    return changelog.current(spark, changelog.join_path(output, "counts"),
                             ["link_id", "dimension", "value"], COUNTS_SCHEMA).select(
        "link_id", "dimension", "value", "clicks")


def read_ranked_lists(spark: SparkSession, output: str) -> DataFrame:
    """The stored ranked lists: for each (link, dimension) the list written by
    the latest batch that touched it."""
    return changelog.current_groups(spark, changelog.join_path(output, "ranked"),
                                    ["link_id", "dimension"], RANKED_SCHEMA).select(
        "link_id", "dimension", "value", "clicks", "rank")


def compact_link_counts(spark: SparkSession, output: str, batch_id: int | None = None) -> None:
    """Reduce the stored counts and lists to the current ones, and the seen click ids to few files; the stream may go on meanwhile.

    With a ``batch_id``, only when that batch's turn has come.
    """
    for name, group, schema, *partitions in [
            ("seen", ["click_id"], SEEN_SCHEMA, "click_month"), ("counts", ["link_id", "dimension", "value"], COUNTS_SCHEMA),
            ("ranked", ["link_id", "dimension"], RANKED_SCHEMA)]:
        path = changelog.join_path(output, name)
        if batch_id is None:
            changelog.compact(spark, path, group, schema, *partitions)
        else:
            changelog.compact_at_times(spark, batch_id, path, group, schema, *partitions)


def start_country_backfill(spark: SparkSession, landing: str, output: str, checkpoint: str,
                           files_per_trigger: int | None = None,
                           trigger: dict | None = None) -> StreamingQuery:
    """Keep, per click_id, the country of its latest successful lookup (ties to
    the smallest country) in checkpointed state, and append the updated
    values of each batch to a changelog of country overrides."""
    patches = read_stream(spark, landing, "country_patches", files_per_trigger)
    best = (patches.where(F.col("country").isNotNull()).groupBy("click_id")
            .agg(F.min(F.struct((-F.unix_micros("looked_up_at")).alias("t"),
                                F.col("country").alias("c"))).alias("best"))
            .select("click_id", F.col("best.c").alias("country")))

    def store(batch: DataFrame, batch_id: int) -> None:
        changelog.append_batch(batch, output, batch_id)

    writer = (best.writeStream.outputMode("update").foreachBatch(store)
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, trigger).start()


def patched_click_log(spark: SparkSession, click_log: DataFrame, output: str) -> DataFrame:
    """The click log (one row per click) with the stream's country overrides applied."""
    clicks = distinct_clicks(click_log)
    overrides = changelog.current(spark, output, ["click_id"], PATCHES_SCHEMA).withColumnRenamed("country", "_patched")
    joined = clicks.join(overrides, "click_id", "left")
    return joined.select(*[F.coalesce("_patched", "country").alias("country") if c == "country"
                           else F.col(c) for c in CLICK_COLUMNS])
