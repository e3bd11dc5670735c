"""How far the sources of a language differ in their words.

Sources are compared with each other, and each with its language as a whole, by
a symmetric chi-square distance of smoothed word shares. All sources of a
language can be compared without writing out a row for every word that two of
them share: the words are dealt into shards, each with its index from word to
sources. One source at a time follows its words through that index and adds up
what each other source has in common with it in one array, a row of the matrix
product of sources and words. Words that one or both sources lack have the same
share everywhere, so what they add follows from the sources' counts alone.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linklytics.llm.common import materialized

UNIT = 1_000_000_000
TERMS_AT_ONCE = 300_000
SHARD_ROWS = 100_000
# Letters stay, A-Z in lower case, and so do all bytes of other characters; the rest separates terms.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
COUNTS = "lang string, source string, term string, times bigint, docs bigint"


def terms(text: str) -> list[bytes]:
    """Runs of letters and non-ASCII characters, with A-Z in lower case, as UTF-8."""
    return [t for t in text.encode("utf-8", "surrogatepass").translate(TERM_BYTES).split(b" ") if t]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each term and documents with it, by language and source, added up while memory allows."""
    times, docs = defaultdict(Counter), defaultdict(Counter)

    def rows() -> pa.RecordBatch:
        flat = [(*group, term, n, docs[group][term]) for group, counted in times.items() for term, n in counted.items()]
        times.clear()
        docs.clear()
        columns = list(zip(*flat)) or [[]] * 5
        return pa.RecordBatch.from_arrays(
            [pa.array(columns[0], pa.string()), pa.array(columns[1], pa.string()), pa.array(columns[2], pa.binary()).cast(pa.string()),
             pa.array(columns[3], pa.int64()), pa.array(columns[4], pa.int64())], names=["lang", "source", "term", "times", "docs"])

    for batch in batches:
        for lang, source, text in zip(*(column.to_pylist() for column in batch.columns)):
            found = terms(text)
            times[lang, source].update(found)
            docs[lang, source].update(set(found))
        if sum(map(len, times.values())) > TERMS_AT_ONCE:
            yield rows()
    yield rows()


def share(times: str, total: str, kept: str) -> Column:
    """A term's smoothed share in billionths: 1 + floor(UNIT * (times + 2) / (total + 2 * kept)), exact at any count."""
    return F.expr(f"1 + (cast({times} + 2 as decimal(20, 0)) * {UNIT}) div greatest({total} + 2 * {kept}, 1)")


def distance(p: Column, q: Column) -> Column:
    """floor((p - q)^2 / (p + q)) of two shares."""
    return F.call_function("div", (p - q) * (p - q), p + q)


def _distances(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def accumulate_rows(postings: pd.DataFrame) -> pd.DataFrame:
    """What the terms that two sources share add to their distance, beyond the baseline of terms that one of them lacks.

    ``postings`` are one shard of a language: ``source``, ``term``, ``p`` (the
    share) and ``p_none`` (the source's share of a term it lacks).
    """
    postings = postings.sort_values("term", kind="stable", ignore_index=True)
    names, peer = np.unique(postings["source"].to_numpy(dtype=object), return_inverse=True)
    p, p_none = postings["p"].to_numpy(), postings["p_none"].to_numpy()
    term = pd.factorize(postings["term"])[0]
    starts = np.searchsorted(term, np.arange(term.max(initial=-1) + 2))
    by_source = np.argsort(peer, kind="stable")
    found = []
    for row, own in enumerate(np.split(by_source, np.cumsum(np.bincount(peer))[:-1]) if len(peer) else []):
        # All sources of this source's terms, by the index from term to sources.
        first, size = starts[term[own]], starts[term[own] + 1] - starts[term[own]]
        other = np.repeat(first - np.cumsum(size) + size, size) + np.arange(size.sum())
        mine, mine_none, theirs, theirs_none = np.repeat(p[own], size), p_none[own[0]], p[other], p_none[other]
        added = np.zeros(len(names), dtype=np.int64)
        np.add.at(added, peer[other], _distances(mine, theirs) - _distances(mine, theirs_none)
                  - _distances(mine_none, theirs) + _distances(mine_none, theirs_none))
        found.append(pd.DataFrame({"lang": postings["lang"].iloc[0], "source": names[row], "item": names, "added": added})[np.arange(len(names)) != row])
    return pd.concat(found, ignore_index=True)


def compare_sources(docs: DataFrame, min_documents: int = 10, top_terms: int = 10) -> DataFrame:
    """Distances between the sources of each language, and the terms that are most typical of each source.

    Terms are runs of letters or non-ASCII characters; a language keeps those in
    at least ``min_documents`` of its documents. Returns ``lang``, ``source``,
    ``part``, ``item``, ``value`` and ``rank`` (from 1, by value and then item):

    - part ``pair``: one row for each other source of the language; ``value`` is
      the distance summed over all kept terms, in billionths, 0 without any.
    - part ``term``: the ``top_terms`` terms with the greatest distance among those
      that the source has and uses more than its language does.

    Null text, language and source count as empty ones. Repeated rows count as
    documents of their own. A source without any term is still compared.
    """
    blank = lambda name: F.coalesce(F.col(name), F.lit("")).alias(name)
    cleaned = docs.select(blank("lang"), blank("source"), blank("text"))
    groups = materialized(cleaned.select("lang", "source").distinct())
    # Dealt by term once, for the counts of each source and of the whole language; only kept terms are written.
    per_term = Window.partitionBy("lang", "term")
    used = materialized(cleaned.mapInArrow(_count, COUNTS).repartition("lang", "term").groupBy("lang", "source", "term")
                        .agg(F.sum("times").alias("times"), F.sum("docs").alias("docs"))
                        .withColumns({"lang_docs": F.sum("docs").over(per_term), "lang_times": F.sum("times").over(per_term)})
                        .where(F.col("lang_docs") >= min_documents).drop("docs", "lang_docs"))
    kept = used.groupBy("lang", "term").agg(F.first("lang_times").alias("lang_times"))
    languages = groups.select("lang").distinct().join(
        kept.groupBy("lang").agg(F.count("*").alias("kept"), F.sum("lang_times").alias("lang_total")), "lang", "left") \
        .select("lang", F.coalesce("kept", F.lit(0)).alias("kept"), F.coalesce("lang_total", F.lit(0)).alias("lang_total"))
    totals = materialized(groups.join(used.groupBy("lang", "source").agg(F.sum("times").alias("total"), F.count("*").alias("own")),
                                      ["lang", "source"], "left").join(languages, "lang")
                          .select("lang", "source", F.coalesce("total", F.lit(0)).alias("total"), F.coalesce("own", F.lit(0)).alias("own"),
                                  "kept", "lang_total").withColumn("p_none", share("0", "total", "kept")))
    postings = materialized(used.join(totals, ["lang", "source"]).select(
        "lang", "source", "term", share("times", "total", "kept").alias("p"), "p_none",
        share("lang_times", "lang_total", "kept").alias("p_lang")))

    ranked = lambda df: df.withColumn("rank", F.row_number().over(
        Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item")))
    typical = ranked(postings.where("p > p_lang").select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
        distance(F.col("p"), F.col("p_lang")).alias("value"))).where(F.col("rank") <= top_terms)

    # What the terms of either source add while the other lacks them. Many terms of a source have the same share.
    shares = postings.groupBy("lang", "source", "p").agg(F.count("*").alias("n")) \
        .groupBy("lang", "source").agg(F.collect_list(F.struct("p", "n")).alias("shares"))
    sides = materialized(totals.join(shares, ["lang", "source"], "left")
                         .withColumn("shares", F.coalesce("shares", F.array().cast("array<struct<p:bigint,n:bigint>>"))))
    alone = lambda shares, none: F.aggregate(shares, F.lit(0).cast("bigint"), lambda s, e: s + e["n"] * distance(e["p"], none))
    peers = sides.select("lang", F.col("source").alias("item"), F.col("own").alias("other_own"),
                         F.col("p_none").alias("other_none"), F.col("shares").alias("other_shares"))
    neither = (F.col("kept") - F.col("own") - F.col("other_own")) * distance(F.col("p_none"), F.col("other_none"))
    baseline = sides.join(peers, "lang").where(F.col("source") != F.col("item")).select(
        "lang", "source", "item", (alone(F.col("shares"), F.col("other_none")) + alone(F.col("other_shares"), F.col("p_none")) + neither).alias("added"))
    shards = max(1, postings.count() // SHARD_ROWS)
    common = postings.withColumn("shard", F.pmod(F.xxhash64("term"), F.lit(shards))).groupBy("lang", "shard") \
        .applyInPandas(accumulate_rows, "lang string, source string, item string, added bigint")
    pairs = ranked(baseline.unionByName(common).groupBy("lang", "source", "item").agg(F.sum("added").alias("value"))
                   .select("lang", "source", F.lit("pair").alias("part"), "item", "value"))
    return pairs.unionByName(typical)
