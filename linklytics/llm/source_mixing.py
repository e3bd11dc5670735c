"""Mix sources to target weights by entropy balancing.

Every document gets a rate: how often the mix should take it. Of all rates that
meet each source's target of words, and that don't exceed the most repeats,
those with the least relative entropy to taking every document once are wanted.
They are exponentially tilted: exp(multiplier * size), held at the most repeats,
with one multiplier for each source. The multipliers solve the convex dual
problem. Newton's method finds them for all sources at once; each step sums words
and their slope over all documents. The rates are then rounded into whole copies.
All steps are DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linklytics.llm.common import materialized, unused
from linklytics.operators.frames import number_within

WORD = r"[^\x20\x09-\x0D]+"
NEWTON_STEPS = 100
TOLERANCE = 1e-9


def word_count(text: Column) -> Column:
    """Number of runs without ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def source_targets(totals: DataFrame, weights: list[float], share: float, max_repeats: float) -> DataFrame:
    """Add ``place`` (the source's number in code point order, null last) and ``target`` words to each source.

    ``totals`` has ``source`` and ``source_size``. Sources take ``weights`` in turn
    and share ``share`` times all words. A target stops at ``max_repeats`` times its
    source's size, and the excess is shared among the others by weight until none
    is above.
    """
    # Sums are decimals, so that they don't depend on the order of rows.
    total = lambda c: F.coalesce(F.sum(F.col(c).cast("decimal(38,6)")), F.lit(0)).cast("double")
    ranked = materialized(number_within(totals, [], [F.col("source").asc_nulls_last()], "place").withColumn(
        "weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), ((F.col("place") - 1) % len(weights) + 1).cast("int")))
        .withColumn("limit", F.col("source_size") * float(max_repeats)))
    words = share * float(ranked.agg(F.sum("source_size")).first()[0] or 0)
    level, full = 0.0, -1
    while True:
        above = ranked.where(F.col("limit") <= level * F.col("weight")).agg(F.count("*"), total("limit")).first()
        rest = ranked.where(F.col("limit") > level * F.col("weight")).agg(total("weight")).first()[0]
        if above[0] == full or not rest:
            break
        full, level = above[0], max(level, (words - above[1]) / rest)
    return ranked.withColumn("target", F.least("limit", F.lit(level) * F.col("weight"))).drop("weight", "limit")


def balance(classes: DataFrame, targets: DataFrame, max_repeats: float) -> DataFrame:
    """``place`` and ``tilt`` of each source: a document of ``size`` words has the rate exp(tilt * size), at most ``max_repeats``.

    ``classes`` counts documents (``n``) by source (``place``) and ``size``, so a step
    of Newton's method sums over all documents without reading them again. A step
    that leaves the interval known to hold the solution is replaced by its middle.
    """
    least = classes.where("size > 0").groupBy("place").agg(F.min("size").alias("least"))
    # At the ends of the interval, the shortest documents alone decide whether the words suffice.
    ratio = F.greatest(F.col("target"), F.lit(1e-6)) / F.col("source_size")
    state = materialized(targets.join(least, "place").select(
        "place", "target", F.least(F.lit(0.0), F.log(ratio) / F.col("least")).alias("low"),
        F.when(ratio > 1, F.log(F.lit(float(max_repeats))) / F.col("least")).otherwise(0.0).alias("high"), F.lit(0.0).alias("tilt")))
    tilted = F.exp(F.least(F.col("tilt") * F.col("size"), F.lit(700.0)))
    words = F.col("n") * F.col("size") * F.least(tilted, F.lit(float(max_repeats)))
    exact = lambda c: F.sum(c.cast("decimal(38,9)")).cast("double")
    for _ in range(NEWTON_STEPS):
        sums = classes.join(state, "place").groupBy("place", "target", "low", "high", "tilt").agg(
            exact(words).alias("words"), exact(F.when(tilted < max_repeats, words * F.col("size")).otherwise(0)).alias("slope"))
        missing = F.col("target") - F.col("words")
        bounded = sums.withColumn("low", F.when(missing >= 0, F.col("tilt")).otherwise(F.col("low"))) \
                      .withColumn("high", F.when(missing <= 0, F.col("tilt")).otherwise(F.col("high")))
        newton = F.col("tilt") + missing / F.nullif("slope", F.lit(0.0))
        state = materialized(bounded.select(
            "place", "target", "low", "high", F.when((newton > F.col("low")) & (newton < F.col("high")), newton)
            .otherwise((F.col("low") + F.col("high")) / 2).alias("tilt"), (F.abs(missing) > F.col("target") * TOLERANCE).alias("open")))
        if not state.where("open").count():
            break
    return state.select("place", "tilt")


def mix_sources(docs: DataFrame, weights: list[float], share: float = 1.0, max_repeats: int = 2) -> DataFrame:
    """Whole copies of each document for a mix with target words per source.

    Returns ``doc_id``, ``source``, ``size`` (words), ``source_size``,
    ``target``, ``rate`` and ``copies`` (0 to ``max_repeats``) of every row. Where a
    source has to grow, long documents are repeated first; where it has to shrink,
    long ones go first, as this changes the fewest documents. Within a source,
    documents are taken from long to short, ties by id, and copies are the whole
    numbers that the running sum of rates passes; so the words taken differ from
    the target by less than one long document, and reruns agree. ``weights`` are
    above 0. Null and empty texts have size 0 and are taken once. A source may hold
    any share of the rows: its documents are numbered in slices. Repeated rows
    count separately.
    """
    sizes = materialized(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")))
    ordered = number_within(sizes, ["source"], [F.col("size").desc(), F.col("doc_id")], "number")
    counts = materialized(sizes.groupBy("source", "size").agg(F.count("*").alias("n")))
    totals = counts.groupBy("source").agg(F.sum(F.col("n") * F.col("size")).alias("source_size"))
    targets = materialized(source_targets(totals, weights, share, max_repeats)).withColumnRenamed("source", "_source")
    classes = materialized(counts.join(targets, F.col("source").eqNullSafe(F.col("_source"))).select("place", "size", "n"))
    rated = classes.join(targets, "place").join(balance(classes, targets, max_repeats), "place", "left") \
        .withColumn("rate", F.least(F.exp(F.least(F.coalesce("tilt", F.lit(0.0)) * F.col("size"), F.lit(700.0))), F.lit(float(max_repeats))))
    # A source's distinct sizes are few, whatever its number of documents.
    longer = Window.partitionBy("place").orderBy(F.col("size").desc()).rowsBetween(Window.unboundedPreceding, -1)
    rated = materialized(rated.select(
        "_source", F.col("size").alias("_size"), "source_size", "target", "rate",
        F.coalesce(F.sum("n").over(longer), F.lit(0)).alias("earlier"),
        F.coalesce(F.sum(F.col("n") * F.col("rate")).over(longer), F.lit(0.0)).alias("passed")))
    until = lambda number: F.floor(F.col("passed") + (number - F.col("earlier")) * F.col("rate") + 0.5)
    return ordered.join(rated, F.col("source").eqNullSafe(F.col("_source")) & (F.col("size") == F.col("_size"))).select(
        "doc_id", "source", "size", "source_size", "target", "rate",
        F.least(until(F.col("number")) - until(F.col("number") - 1), F.lit(max_repeats)).cast("int").alias("copies"))


def take_mix(docs: DataFrame, weights: list[float], share: float = 1.0, max_repeats: int = 2) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as ``mix_sources`` says, numbered by a last column ``copy``.

    Rows that share a doc_id are taken as often as the most taken of them. If
    ``docs`` has a column ``copy``, the number is called ``copy_``.
    """
    own_id, times, copy = (unused(docs, n) for n in ("taken_id", "times", "copy"))
    copies = mix_sources(docs, weights, share, max_repeats).groupBy(F.col("doc_id").alias(own_id)).agg(F.max("copies").alias(times))
    return docs.join(copies.where(F.col(times) > 0), F.col("doc_id").eqNullSafe(F.col(own_id))) \
        .withColumn(copy, F.explode(F.sequence(F.lit(1), times))).select(*docs.columns, copy)
