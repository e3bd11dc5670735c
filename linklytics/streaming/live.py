"""Link lookups that follow the catalog while it changes.

Redirect requests, creation requests and owners' changes arrive as one stream,
in any order and at any pace. Each batch answers its own requests, and answers
earlier ones anew if it tells more about their links: a link created or changed
earlier than a request that was already answered, or a late creation request
that shifts the codes of the ones after it. Everything is stored as append-only
changelogs of absolute values below the output folder, so a batch that is
repeated after a stop changes nothing:

- ``asked``: the requests, in folders by code, so that a batch reads the codes it touches
- ``created``: accepted creation requests with the codes they have
- ``changes``: the owners' requests, in folders by link
- ``answers``: the answer of each request, the latest of which counts
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linklytics.operators import catalog
from linklytics.operators.frames import written_once
from linklytics.operators.history import lookup_as_of
from linklytics.operators.redirects import extract_link_codes
from linklytics.sources.schemas import SCHEMAS
from linklytics.sources.tables import read_stream
from linklytics.streaming import changelog

INPUTS = ["redirect_requests", "link_submissions", "link_changes"]
BUCKETS = 64
ASKED_SCHEMA = "request_id bigint, requested_at timestamp, link_code string, bucket int"
CREATED_SCHEMA = "request_id bigint, born_at timestamp, username string, url string, seq bigint, link_id string"
CHANGES_SCHEMA = "request_id bigint, requested_at timestamp, action string, link_id string, username string, new_url string, bucket int"
ANSWERS_SCHEMA = "request_id bigint, requested_at timestamp, link_code string, found boolean, username string, url string"


def code_bucket(code: str) -> Column:
    return F.pmod(F.xxhash64(code), F.lit(BUCKETS)).cast("int")


def arrivals(spark: SparkSession, landings: dict[str, str], names: list[str], files_per_trigger: int | None = None) -> DataFrame:
    """Several tables as one stream, each row as a struct in the column of its table."""
    def tagged(name: str) -> DataFrame:
        rows = read_stream(spark, landings[name], name, files_per_trigger)
        return rows.select(*[F.struct(*rows.columns).alias(n) if n == name else F.lit(None).cast(SCHEMAS[n]).alias(n) for n in names])

    streams = [tagged(name) for name in names]
    whole = streams[0]
    for more in streams[1:]:
        whole = whole.unionByName(more)
    return whole


def arrived(batch: DataFrame, name: str) -> DataFrame:
    """The rows of one table in a batch of ``arrivals``."""
    return batch.where(F.col(name).isNotNull()).select(f"{name}.*")


def number_creations(submissions: DataFrame, sessions: DataFrame, links: DataFrame, known: DataFrame) -> DataFrame:
    """Accepted creation requests whose code is new or differs from the one in ``known``.

    Codes follow the ids of the requests. So a request that arrives late takes the
    code of the one after it, and all later ones move on; those before it keep theirs.
    """
    parsed = catalog.accepted(catalog.parse_link_submissions(submissions)).select(
        "request_id", F.col("submitted_at").alias("born_at"), F.col("long_url").alias("url"))
    new = written_once(parsed.join(catalog.attribute_owners(submissions, sessions), "request_id")
                       .dropDuplicates(["request_id"]).join(known.select("request_id"), "request_id", "left_anti"))
    first = new.agg(F.min("request_id")).first()[0]
    if first is None:
        return known.limit(0)
    kept = known.where(F.col("request_id") < first).agg(F.max("seq")).first()[0]
    moved = known.where(F.col("request_id") > first)
    numbered = new.unionByName(moved.select(*new.columns))
    codes = catalog.assign_short_codes(numbered, links, kept)
    return numbered.join(codes.select("request_id", "seq", "link_id"), "request_id").select(*known.columns)


def start_live_lookups(spark: SparkSession, landings: dict[str, str], links: DataFrame, sessions: DataFrame, output: str,
                       checkpoint: str, files_per_trigger: int | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Answer each arriving request from the catalog as it stood at its time.

    ``landings`` names the landing folder of each table in ``INPUTS``; ``links`` and
    ``sessions`` are static. ``read_live_lookups`` returns the answers.
    """
    path = {name: changelog.join_path(output, name) for name in ("asked", "created", "changes", "answers")}
    stored_links = links.select("link_id", "username", "url", F.lit(None).cast("timestamp").alias("born_at"))

    def earlier(name: str, schema: str, batch_id: int) -> DataFrame:
        return changelog.read(spark, path[name], schema).where(F.col(changelog.BATCH) < batch_id)

    def store(batch: DataFrame, batch_id: int) -> None:
        new_asked = written_once(extract_link_codes(arrived(batch, "redirect_requests")).withColumn("bucket", code_bucket("link_code")))
        new_changes = written_once(arrived(batch, "link_changes").distinct().withColumn("bucket", code_bucket("link_id"))
                                   .select(*[c.split()[0] for c in CHANGES_SCHEMA.split(", ")]))
        created = changelog.latest(earlier("created", CREATED_SCHEMA, batch_id), ["request_id"])
        submissions = arrived(batch, "link_submissions")
        if not submissions.isEmpty():
            renumbered = written_once(number_creations(submissions, sessions, links, created))
            changelog.append_batch(renumbered, path["created"], batch_id)
            # Both the codes that moved requests had and those they have now.
            moved = created.join(renumbered.select("request_id"), "request_id", "left_semi").select("link_id").union(renumbered.select("link_id"))
            created = created.join(renumbered.select("request_id"), "request_id", "left_anti").unionByName(renumbered)
        else:
            moved = created.select("link_id").limit(0)
        touched = written_once(new_changes.select("link_id").union(moved).distinct().withColumn("bucket", code_bucket("link_id")))
        again = [r[0] for r in touched.select("bucket").distinct().collect()]
        revised = earlier("asked", ASKED_SCHEMA, batch_id).where(F.col("bucket").isin(again)) \
            .join(touched.select(F.col("link_id").alias("link_code")), "link_code", "left_semi")
        requests = written_once(revised.select(*new_asked.columns).unionByName(new_asked).distinct())
        buckets = [r[0] for r in requests.select("bucket").distinct().collect()]
        codes = requests.select(F.col("link_code").alias("link_id")).distinct()
        changes = earlier("changes", CHANGES_SCHEMA, batch_id).where(F.col("bucket").isin(buckets)) \
            .select(*new_changes.columns).unionByName(new_changes).distinct()
        known = stored_links.unionByName(created.select(*stored_links.columns)).join(codes, "link_id", "left_semi")
        answers = lookup_as_of(requests, known, changes.join(codes, "link_id", "left_semi"))
        changelog.append_batch(answers, path["answers"], batch_id)
        changelog.append_batch(new_changes, path["changes"], batch_id, "bucket")
        changelog.append_batch(new_asked, path["asked"], batch_id, "bucket")

    writer = arrivals(spark, landings, INPUTS, files_per_trigger).writeStream.foreachBatch(store).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_live_lookups(spark: SparkSession, output: str) -> DataFrame:
    """The current answer of every request."""
    return changelog.current(spark, changelog.join_path(output, "answers"), ["request_id"], ANSWERS_SCHEMA)


def compact_live_lookups(spark: SparkSession, output: str) -> None:
    """Reduce the stored answers and created links to the current ones; the stream may go on meanwhile."""
    changelog.compact(spark, changelog.join_path(output, "answers"), ["request_id"], ANSWERS_SCHEMA)
    changelog.compact(spark, changelog.join_path(output, "created"), ["request_id"], CREATED_SCHEMA)
