"""Near-duplicate texts by SimHash fingerprints and a multi-index hash search.

A fingerprint is 64 bits: bit i is set when it is set in more than half of the
hashes of the text's word shingles. To find fingerprints that differ in few
bits without comparing all of them, each fingerprint is cut into segments. If
two fingerprints differ in at most r bits, one of s segments differs in at most
r // s bits, so looking up the small Hamming ball around each segment's value
in a table of segment values finds every such pair; the complete distance is
then verified.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linklytics.llm.common import LOWER_AZ, connected_components, materialized, unused

BITS = 64
HASH_SEED = 42


def text_fingerprint(text: str | None, shingle_words: int) -> int:
    """The SimHash of a text as a signed 64-bit integer; 0 when it has no word."""
    if not text:
        return 0
    words = text.encode("utf-8", "surrogatepass").translate(LOWER_AZ).split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = list(accumulate((len(w) + 1 for w in words)))
    last = min(shingle_words, len(words))
    starts = [0, *ends[:len(ends) - last]]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[s:e - 1], HASH_SEED) for s, e in zip(starts, ends[last - 1:])], dtype=">u8")
    set_bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * set_bits > len(hashes)).tobytes(), "big", signed=True)


def fingerprints(text: Column, shingle_words: int) -> Column:
    """Fingerprints of whole texts; words are runs without ASCII white space, A-Z lower-cased."""

    @F.pandas_udf("bigint")
    def compute(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([text_fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return compute(text)


def _ball(value: Column, width: int, radius: int) -> Column:
    """The values within ``radius`` bits of ``value`` that have some of its set bits cleared.

    Of two values that differ in one bit, the one where it is set reaches the
    other. For larger radii both directions are enumerated.
    """
    if radius == 0:
        return F.array(value)
    if radius == 1:
        one_bits = F.filter(F.array(*[F.lit(1 << i).cast("bigint") for i in range(width)]),
                            lambda bit: value.bitwiseAND(bit) != 0)
        return F.concat(F.array(value), F.transform(one_bits, lambda bit: value.bitwiseXOR(bit)))
    masks = [sum(1 << i for i in c) for r in range(radius + 1) for c in combinations(range(width), r)]
    return F.transform(F.array(*[F.lit(m).cast("bigint") for m in masks]), lambda m: value.bitwiseXOR(m))


def _keyed(segment: int, keys: Column) -> Column:
    return F.transform(keys, lambda key: F.struct(F.lit(segment).alias("segment"), key.alias("key")))


def close_pairs(prints: DataFrame, column: str, max_bits: int) -> DataFrame:
    """Pairs ``a``, ``b`` of different values of ``column`` that differ in at most ``max_bits`` bits.

    ``prints`` holds each value once. There are max_bits // 2 + 1 segments, two at
    least, so every ball has radius 1 at most.
    """
    segments = max(2, max_bits // 2 + 1)
    width = -(-BITS // segments)
    radius = max_bits // segments
    value = F.col(column)
    entries, probes = [], []
    for i in range(segments):
        bits = min(width, BITS - i * width)
        part = F.shiftrightunsigned(value, i * width).bitwiseAND(F.lit((1 << bits) - 1).cast("bigint")) \
            if bits < BITS else value
        entries.append(F.struct(F.lit(i).alias("segment"), part.alias("key")))
        probes.append(_keyed(i, _ball(part, bits, radius)))
    table = prints.select(value.alias("b"), F.explode(F.array(*entries)).alias("at"))
    asked = prints.select(value.alias("a"), F.explode(F.concat(*probes)).alias("at"))
    found = asked.select("a", "at.*").join(table.select("b", "at.*"), ["segment", "key"])
    return found.where((F.col("a") != F.col("b")) &
                       (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)).select("a", "b")


def _grouped(docs: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """``doc_id``, ``key`` (a hash of the text), ``print``, ``component`` (a print of the group) and ``component_id`` of every row."""
    prints = materialized(docs.select("doc_id", F.xxhash64("text").alias("key"), fingerprints(F.col("text"), shingle_words).alias("print")))
    nodes = materialized(prints.groupBy("print").agg(F.min("doc_id").alias("first_id")))
    groups = connected_components(close_pairs(nodes, "print", max_bits))
    named = nodes.join(groups, F.col("print") == F.col("node"), "left") \
                 .select("print", "first_id", F.coalesce("component", "print").alias("component"))
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    lookup = materialized(named.join(smallest, "component").select("print", "component", "component_id"))
    return prints.join(lookup, "print")


def group_near_copies(docs: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every row of ``docs``.

    Documents link when their fingerprints differ in at most ``max_bits`` bits;
    ``component_id`` is the smallest doc_id reachable over links. Equal
    fingerprints are one node of the search, so copies cost nothing beyond
    their fingerprint. Texts that are null, empty or blank have fingerprint 0
    and link like any other. Rows with a null doc_id get their group's id and
    never name a group; a group without any id has a null component_id.
    Repeated rows return one row each.
    """
    return _grouped(docs, shingle_words, max_bits).select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_per_group(docs: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """``docs`` without near copies: of each group, the document with the smallest doc_id stays.

    Repeated rows are reduced to one. Different texts with the same doc_id each
    stay if they lead a group of their own. Rows without a doc_id stay only if
    nothing in their group has one, as one row for each text.
    """
    leading = _grouped(docs, shingle_words, max_bits).where(F.col("doc_id").eqNullSafe(F.col("component_id"))) \
        .groupBy("doc_id", "component", "key").agg(F.count("*").alias("times"))
    own_id, own_key, times = (unused(docs, n) for n in ("leading_id", "leading_key", "times"))
    chosen = leading.where("doc_id is not null").groupBy("doc_id", "component").agg(F.min(F.struct("key", "times")).alias("one")) \
        .select("doc_id", "one.*").unionByName(leading.where("doc_id is null").select("doc_id", "key", "times"))
    kept = materialized(chosen.select(F.col("doc_id").alias(own_id), F.col("key").alias(own_key), F.col("times").alias(times)))
    same = F.col("doc_id").eqNullSafe(F.col(own_id)) & (F.xxhash64("text") == F.col(own_key))
    # Only rows that occur again have to be compared with each other.
    of = lambda rows: docs.join(rows, same, "left_semi")
    return of(kept.where(F.col(times) == 1)).unionByName(of(kept.where(F.col(times) > 1)).dropDuplicates(["doc_id", "text"]))
