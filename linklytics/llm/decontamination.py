"""Benchmark passages inside documents, by a prefix-filtered set join.

A benchmark item is a series of windows of consecutive words; a document
contains a window when it has all of its shingles in order. Shingles are
ordered by how rare they are in the corpus. A document that contains a window
has, in particular, the window's rarest shingle, so this one is the necessary
prefix that joins documents with windows. The position of the shingle in the
window and the lengths bound where the window can lie, and the words there are
compared with the window's.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linklytics.llm.common import materialized, unused

SHINGLE_WORDS = 3
FILTER_BITS = 24
_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], dtype=np.uint64)
# Words are made of digits, a-z (after lower-casing A-Z) and everything beyond ASCII.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32
                    for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    return text.encode("utf-8", "surrogatepass").translate(_WORD_BYTES).split() if text else []


def word_codes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(crc32, words), dtype=np.uint64, count=len(words))


def shingles(codes: np.ndarray, width: int = SHINGLE_WORDS) -> np.ndarray:
    """A 64-bit code of each run of ``width`` words, from the codes of the words."""
    if len(codes) < width:
        return np.zeros(0, dtype=np.int64)
    mixed = np.zeros(len(codes) - width + 1, dtype=np.uint64)
    for i in range(width):
        mixed += (codes[i:len(codes) - width + 1 + i] + np.uint64(i + 1)) * _MIX[i]
        mixed ^= mixed >> np.uint64(29)
    return mixed.view(np.int64)


def _bit(codes: np.ndarray) -> np.ndarray:
    return (codes.view(np.uint64) * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(64 - FILTER_BITS)).astype(np.int64)


def membership_filter(codes: DataFrame) -> bytes:
    """A bit table of fixed size with the bits of all values of column ``code`` set (packed)."""

    def words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = np.zeros(1 << FILTER_BITS, dtype=bool)
        for batch in batches:
            table[_bit(batch["code"].to_numpy(dtype=np.int64))] = True
        packed = np.packbits(table, bitorder="little").view(np.int64)
        used = np.flatnonzero(packed)
        yield pd.DataFrame({"word": used, "bits": packed[used]})

    parts = codes.select("code").mapInPandas(words, "word bigint, bits bigint") \
        .groupBy("word").agg(F.bit_or("bits").alias("bits")).toPandas()
    packed = np.zeros((1 << FILTER_BITS) // 64, dtype=np.int64)
    packed[parts["word"].to_numpy(dtype=np.int64)] = parts["bits"].to_numpy(dtype=np.int64)
    return packed.tobytes()


def _in_filter(codes: np.ndarray, table: np.ndarray) -> np.ndarray:
    bit = _bit(codes)
    return (table[bit >> 3] >> (bit & 7).astype(np.uint8)) & 1 == 1


def benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Different windows with the items that have them: ``window``, ``length``, ``codes`` and ``items``."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for item, text in zip(batch["item"], batch["text"]):
                words = words_of(text)
                width = min(window_words, len(words))
                for i in range(len(words) - width + 1 if width else 0):
                    part = words[i:i + width]
                    out.append((item, b" ".join(part).decode("utf-8", "replace"), width,
                                shingles(word_codes(part), min(width, SHINGLE_WORDS))))
            yield pd.DataFrame(out, columns=["item", "window", "length", "codes"])

    return benchmark.select(F.col("item_id").cast("string").alias("item"), "text") \
        .mapInPandas(cut, "item string, window string, length int, codes array<bigint>") \
        .groupBy("window").agg(F.first("length").alias("length"), F.first("codes").alias("codes"),
                               F.collect_set("item").alias("items"))


def _count_known(docs: DataFrame, packed: bytes) -> DataFrame:
    """How often each shingle that may belong to the benchmark occurs in all documents."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = np.frombuffer(packed, dtype=np.uint8)
        for batch in batches:
            found = [codes[_in_filter(codes, table)] for codes in (shingles(word_codes(words_of(t))) for t in batch["text"])]
            code, n = np.unique(np.concatenate([np.zeros(0, np.int64), *found]), return_counts=True)
            yield pd.DataFrame({"code": code, "n": n})

    return docs.select("text").mapInPandas(count, "code bigint, n bigint").groupBy("code").agg(F.sum("n").alias("n"))


def _candidates(docs: DataFrame, packed: bytes, lengths: list[int], reach: int) -> DataFrame:
    """Places in documents where a window's rarest shingle may lie, with the words around.

    Every document also gives one row without a place, which carries its length.
    """
    widths = sorted({min(n, SHINGLE_WORDS) for n in lengths})

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = np.frombuffer(packed, dtype=np.uint8)
        for batch in batches:
            out = []
            for doc_id, key, text in zip(batch["doc_id"], batch["text_key"], batch["text"]):
                words = words_of(text)
                out.append((doc_id, key, len(words), -1, 0, 0, ""))
                plain = word_codes(words)
                # Items of one or two words are shingles of their own length.
                for codes in (shingles(plain, n) for n in widths):
                    for at in np.flatnonzero(_in_filter(codes, table)).tolist() if len(codes) else ():
                        start = max(0, at - reach)
                        around = b" ".join(words[start:at + reach + SHINGLE_WORDS]).decode("utf-8", "replace")
                        out.append((doc_id, key, len(words), at, at - start, int(codes[at]), around))
            yield pd.DataFrame(out, columns=["doc_id", "text_key", "n_words", "at", "before", "code", "around"]) \
                .astype({"doc_id": "Int64"})

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.xxhash64("text").alias("text_key"), "text").mapInPandas(
        find, "doc_id bigint, text_key bigint, n_words bigint, at int, before int, code bigint, around string")


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, window_words: int = 13) -> DataFrame:
    """Benchmark windows in whole documents.

    Returns ``doc_id``, ``n_words``, ``passages`` (array of start and end word
    positions, by start) and ``items`` (ids of the items found, as sorted
    strings). An item shorter than a window is one window; an item without
    words never occurs. A null or empty text has no words. Rows that are equal
    in doc_id and text give one row.
    """
    windows = materialized(benchmark_windows(benchmark, window_words))
    known = windows.select(F.explode("codes").alias("code"))
    counts = _count_known(docs, membership_filter(known))
    places = windows.select("window", F.posexplode("codes").alias("offset", "code"))
    # Ordered by rarity, the first shingle of a window is the prefix that a containing text must have.
    rarest = places.join(counts, "code", "left").groupBy("window").agg(
        F.min(F.struct(F.coalesce("n", F.lit(0)), "offset", "code")).alias("first"))
    prefixes = materialized(windows.join(rarest, "window").select(
        "window", "length", "items", F.col("first.offset").alias("offset"), F.col("first.code").alias("code")))
    lengths = [r["length"] for r in prefixes.select("length").distinct().collect()]
    places = _candidates(docs, membership_filter(prefixes), lengths, window_words)
    start = F.col("at") - F.col("offset")
    # Words of the neighbourhood from the window's start on, as many as the window has.
    inside = F.array_join(F.slice(
        F.split("around", " "), F.greatest(F.lit(1), F.col("before") - F.col("offset") + 1), F.col("length")), " ")
    holds = F.when((F.col("at") >= 0) & (start >= 0) & (start + F.col("length") <= F.col("n_words")),
                   inside == F.col("window"))
    met = places.join(prefixes, "code", "left")
    return met.groupBy("doc_id", "text_key").agg(
        F.first("n_words").alias("n_words"),
        F.sort_array(F.collect_set(F.when(holds, F.struct(start.alias("start"), (start + F.col("length")).alias("end"))))).alias("passages"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set(F.when(holds, F.col("items")))))).alias("items")) \
        .drop("text_key")


def covered_words(passages: str):
    """How many words lie in any of the passages, which are sorted by start and may overlap."""
    first = F.struct(F.lit(0).alias("reach"), F.lit(0).alias("total"))
    return F.aggregate(passages, first, lambda done, p: F.struct(
        F.greatest(done["reach"], p["end"]).alias("reach"),
        (done["total"] + F.greatest(F.lit(0), p["end"] - F.greatest(done["reach"], p["start"]))).alias("total")),
        lambda done: done["total"].cast("bigint"))


def contamination(docs: DataFrame, benchmark: DataFrame, window_words: int = 13, min_percent: int = 5) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_hit``, ``items`` and ``contaminated`` of every document.

    A document is contaminated when at least ``min_percent`` of its words lie in benchmark windows.
    """
    found = find_benchmark_passages(docs, benchmark, window_words).withColumn("n_hit", covered_words("passages"))
    return found.select("doc_id", "n_words", "n_hit", "items",
                        ((F.col("n_hit") > 0) & (100 * F.col("n_hit") >= min_percent * F.col("n_words"))).alias("contaminated"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window_words: int = 13, min_percent: int = 5) -> DataFrame:
    """``docs`` without the documents that ``contamination`` marks; rows that share an id go together."""
    name = unused(docs, "marked")
    marked = contamination(docs, benchmark, window_words, min_percent).where("contaminated") \
        .select(F.col("doc_id").alias(name)).distinct()
    return docs.join(marked, F.col("doc_id").eqNullSafe(F.col(name)), "left_anti")
