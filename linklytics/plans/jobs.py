"""Jobs that write: bulk creation with a commit record, exports, snapshots,
click-log appends, incremental counts and country overrides.

A job writes everything of one run below ``run=<id>`` and records the run in
a small commit table last; readers only see committed runs, so a job that
fails midway leaves nothing visible and its rerun starts clean.
"""

from __future__ import annotations

import os
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linklytics.operators import catalog
from linklytics.operators.clicks import (CLICK_COLUMNS, backfill_click_countries, best_country_patches,
                                         distinct_clicks)
from linklytics.sources.schemas import LINKS
from linklytics.sources.tables import table_path
from linklytics.streaming.changelog import exists

COMMITS = "_commits"


def _run_id() -> str:
    """Run ids sort in start order."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def _commit(spark: SparkSession, root: str, run: str, **facts) -> None:
    row = {"run": run, **{k: str(v) for k, v in facts.items()}}
    schema = ", ".join(f"{k} string" for k in row)
    spark.createDataFrame([tuple(row.values())], schema).write.mode("append").parquet(
        os.path.join(root, COMMITS))


def committed_runs(spark: SparkSession, root: str) -> DataFrame:
    path = os.path.join(root, COMMITS)
    if not exists(spark, path):
        return spark.createDataFrame([], "run string")
    return spark.read.parquet(path)


def read_committed(spark: SparkSession, root: str, table: str) -> DataFrame | None:
    """Rows of ``table`` written by committed runs, or None if there are none."""
    path = os.path.join(root, table)
    if not exists(spark, path):
        return None
    df = spark.read.option("basePath", path).parquet(path).withColumn("run", F.col("run").cast("string"))
    runs = committed_runs(spark, root).select("run").distinct()
    return df.join(runs, "run", "left_semi").drop("run")


# ------------------------------------------------------------ link creation

CREATED_TABLES = ["links", "campaigns", "country_blocks", "results", "rejects"]


def run_link_creation(spark: SparkSession, submissions: DataFrame, sessions: DataFrame,
                      links: DataFrame, catalog_root: str) -> DataFrame:
    """Create links from raw requests into a catalog folder; returns this run's results.

    Requests with a committed result are skipped, so a rerun on the same
    input creates nothing. New links, their campaigns and block rows, the
    rejected requests and the new high-water mark are written under the
    run's id, and the run is committed last.
    """
    done = read_committed(spark, catalog_root, "results")
    created = read_committed(spark, catalog_root, "links")
    catalog_now = links if created is None else links.unionByName(created.select(*LINKS.fieldNames()))
    marks = committed_runs(spark, catalog_root)
    stored = None
    if "high_water" in marks.columns:
        top = marks.agg(F.max(F.col("high_water").cast("long"))).first()[0]
        stored = int(top) if top is not None else None
    made = catalog.create_links(submissions, sessions, catalog_now, processed=done, stored_mark=stored)
    run = _run_id()
    outputs = {"links": made.links, "campaigns": made.campaigns,
               "country_blocks": made.country_blocks, "rejects": made.rejects, "results": made.results}
    for table, df in outputs.items():
        df.withColumn("run", F.lit(run)).write.mode("append").partitionBy("run").parquet(
            os.path.join(catalog_root, table))
    # Read back what was written: the plan itself would now see this run's requests as done.
    own = os.path.join(catalog_root, "results", f"run={run}")
    results = (spark.read.schema(made.results.schema).parquet(own) if exists(spark, own)
               else spark.createDataFrame([], made.results.schema))
    top = results.agg(F.max("seq")).first()[0]
    mark = max(int(top or 0), catalog.high_water_mark(links, stored))
    _commit(spark, catalog_root, run, high_water=mark)
    return results


def export_documents(documents: DataFrame, path: str) -> None:
    """Export report or preview documents as JSON, one per row."""
    from linklytics.sources.sinks import export_json
    export_json(documents, path)


# ------------------------------------------------------------ incremental counts

def run_incremental_counts(spark: SparkSession, links: DataFrame, click_log_path: str,
                           state_root: str) -> DataFrame:
    """Count only the click-log date partitions not counted before and return
    the totals per link (0 for links never clicked), also written to the
    state folder.

    Copies of a click share clicked_at, so deduplicating within a date
    partition is exact. Per-date counts of a run become visible only once the
    run is committed, so a failed run is simply counted again.
    """
    log = spark.read.parquet(click_log_path)
    available = log.select("click_date").distinct()
    counted_path = os.path.join(state_root, "counted_dates")
    daily = read_committed(spark, state_root, "daily_counts")
    counted = read_committed(spark, state_root, "counted_dates")
    new_dates = available if counted is None else available.join(counted, "click_date", "left_anti")
    dates = [r[0] for r in new_dates.collect()]
    run = _run_id()
    if dates:
        fresh = (distinct_clicks(log.where(F.col("click_date").isin(dates)), "click_date", "link_id")
                 .groupBy("click_date", "link_id").agg(F.count(F.lit(1)).alias("clicks")))
        fresh.withColumn("run", F.lit(run)).write.mode("append").partitionBy("run").parquet(
            os.path.join(state_root, "daily_counts"))
        (spark.createDataFrame([(d,) for d in dates], "click_date date").withColumn("run", F.lit(run))
         .write.mode("append").partitionBy("run").parquet(counted_path))
        _commit(spark, state_root, run, dates=len(dates))
        daily = read_committed(spark, state_root, "daily_counts")
    sums = (daily.groupBy("link_id").agg(F.sum("clicks").alias("clicks")) if daily is not None
            else spark.createDataFrame([], "link_id string, clicks long"))
    totals = (links.select("link_id").join(sums, "link_id", "left")
              .select("link_id", F.coalesce("clicks", F.lit(0)).cast("long").alias("clicks")))
    totals.write.mode("append").parquet(os.path.join(state_root, "totals", f"run={run}"))
    return spark.read.parquet(os.path.join(state_root, "totals", f"run={run}"))


# ------------------------------------------------------------ country overrides

def run_country_backfill(spark: SparkSession, click_log: DataFrame, patches: DataFrame,
                         overrides_root: str) -> DataFrame:
    """Record, per click, the country and time of its latest successful lookup;
    returns the patched log (one row per click).

    Lookups that agree with the log are recorded too: a later run may bring an
    older lookup, which must not win. Only looked-up clicks are written, and
    the log's own partitions are never rewritten; a rerun with the same
    patches records the same values and yields the same log.
    """
    found = best_country_patches(patches).join(distinct_clicks(click_log).select("click_id"), "click_id", "left_semi")
    run = _run_id()
    (found.select("click_id", "looked_up_at", F.col("patched_country").alias("country"))
     .withColumn("run", F.lit(run)).write.mode("append").partitionBy("run").parquet(
        os.path.join(overrides_root, "overrides")))
    _commit(spark, overrides_root, run)
    return patched_log(spark, click_log, overrides_root)


def patched_log(spark: SparkSession, click_log: DataFrame, overrides_root: str) -> DataFrame:
    """The click log with the latest committed lookup of each click applied."""
    overrides = read_committed(spark, overrides_root, "overrides")
    if overrides is None:
        return distinct_clicks(click_log).select(*CLICK_COLUMNS)
    return backfill_click_countries(click_log, overrides)


# ------------------------------------------------------------ snapshots and exports

def write_updated_catalog(links: DataFrame, changes: DataFrame, path: str) -> DataFrame:
    """Apply owner-scoped URL updates, write the new catalog snapshot to ``path``
    and return the per-request statuses."""
    from linklytics.sources.sinks import write_snapshot
    write_snapshot(catalog.updated_links(links, changes), path)
    return catalog.update_link_destinations(links, changes)


def write_deletion_snapshots(links: DataFrame, changes: DataFrame, click_log: DataFrame,
                             link_expirations: DataFrame, country_blocks: DataFrame,
                             root: str, campaigns: DataFrame | None = None) -> DataFrame:
    """Cascade owner-authorised deletes into new snapshots of the four tables,
    and of ``campaigns`` if given, below ``root`` and return the per-request
    statuses. The set is complete once it has its commit record, written last."""
    from linklytics.sources.sinks import write_click_log, write_snapshot
    done = catalog.delete_links_cascade(links, changes, click_log, link_expirations, country_blocks, campaigns)
    write_snapshot(done.links, os.path.join(root, "links"))
    write_click_log(done.click_log, os.path.join(root, "click_log"))
    write_snapshot(done.link_expirations, os.path.join(root, "link_expirations"))
    write_snapshot(done.country_blocks, os.path.join(root, "country_blocks"))
    if done.campaigns is not None:
        write_snapshot(done.campaigns, os.path.join(root, "campaigns"))
    _commit(links.sparkSession, root, _run_id())
    return done.results


def write_current_catalog(links: DataFrame, submissions: DataFrame, sessions: DataFrame, changes: DataFrame,
                          country_blocks: DataFrame, root: str) -> None:
    """Write the catalog as it is now below the new folder ``root``.

    It holds links.parquet and country_blocks.parquet as redirects and reports
    read them, and campaigns.parquet. The set is complete once it has its
    commit record, written last.
    """
    from linklytics.sources.sinks import write_snapshot
    now = catalog.current_catalog(links, submissions, sessions, changes, country_blocks)
    write_snapshot(now.links, table_path(root, "links"))
    write_snapshot(now.campaigns, table_path(root, "campaigns"))
    write_snapshot(now.country_blocks, table_path(root, "country_blocks"))
    _commit(links.sparkSession, root, _run_id())


def write_refreshed_catalog(links: DataFrame, changes: DataFrame, path: str) -> None:
    """Replay all change requests and write the next catalog snapshot to ``path``."""
    from linklytics.sources.sinks import write_snapshot
    write_snapshot(catalog.refresh_link_catalog(links, changes), path)


def write_autofilled_catalog(links: DataFrame, pages: DataFrame, path: str) -> None:
    """Write a catalog snapshot with names, tags and descriptions from page previews."""
    from linklytics.operators.opengraph import autofilled_catalog
    from linklytics.sources.sinks import write_snapshot
    write_snapshot(autofilled_catalog(links, pages), path)


def write_compacted_click_log(click_log: DataFrame, path: str) -> None:
    """Write the click log with stored copies removed, partitioned by UTC date."""
    from linklytics.operators.clicks import dedupe_click_log
    from linklytics.sources.sinks import write_click_log
    write_click_log(dedupe_click_log(click_log), path)


def append_served_clicks(spark: SparkSession, requests: DataFrame, links: DataFrame,
                         link_expirations: DataFrame, country_blocks: DataFrame,
                         geo_ranges: DataFrame, country_names: DataFrame, log_path: str) -> int:
    """Resolve a batch of logged requests and append the served clicks of owned
    links to the date-partitioned click log; a rerun appends nothing twice."""
    from linklytics.operators.redirects import CLICK_NEEDS, build_click_log, resolve
    from linklytics.sources.sinks import append_clicks
    clicks = build_click_log(resolve(requests, links, link_expirations, country_blocks,
                                     geo_ranges, country_names, needs=CLICK_NEEDS))
    existing = spark.read.parquet(log_path) if exists(spark, log_path) else None
    return append_clicks(clicks, log_path, existing)


def export_link_reports(links: DataFrame, click_log: DataFrame, path: str) -> None:
    from linklytics.operators.reports import link_report
    export_documents(link_report(links, click_log), path)


def export_owner_reports(links: DataFrame, click_log: DataFrame, path: str) -> None:
    from linklytics.operators.reports import owner_report
    export_documents(owner_report(links, click_log), path)


def export_page_previews(pages: DataFrame, path: str) -> None:
    from linklytics.operators.opengraph import page_previews
    export_documents(page_previews(pages), path)


# ------------------------------------------------------------ repairs

def write_repaired_catalog(links: DataFrame, link_expirations: DataFrame, country_blocks: DataFrame, root: str) -> None:
    """Write the repaired catalog to a new folder, with clean country blocks and, set aside, rows whose link doesn't exist."""
    from linklytics.operators.repair import repair_catalog
    from linklytics.sources.sinks import write_snapshot
    repaired = repair_catalog(links, link_expirations, country_blocks)
    for name in ("links", "country_blocks", "orphan_blocks", "orphan_expirations"):
        write_snapshot(getattr(repaired, name), os.path.join(root, name))


def write_restored_clicks(restored: DataFrame, path: str) -> None:
    """Write a restored click history (``restore_clicks``) to a new folder."""
    from linklytics.sources.sinks import write_snapshot
    write_snapshot(restored, path)
