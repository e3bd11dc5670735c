"""The trie of all beginnings that conversations share.

A node stands for a distinct sequence of first turns. It is named by a 128-bit
digest of these turns, so that texts never leave the scan. Conversations are dealt
into shards. Each shard lists the distinct digests of its conversations' prefixes
and gives each its own slot by a minimal perfect hash, checked against the whole
digest. Counts are scattered into flat arrays by slot and added to the parents'
slots level by level, the deepest first.

A beginning that many conversations share occurs in several shards, which are then
merged. Sums over whole subtrees take a second pass: every node's own value
counts in one shard only, that of its smallest member, where all nodes above it
have slots too.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linklytics.llm.common import materialized

SHARD_TURNS = 200_000
DIGEST = ["high", "low"]
PARENT = ["parent_high", "parent_low"]
PART = "shard int, high bigint, low bigint, depth int, parent_high bigint, parent_low bigint, chars bigint, " \
       "n_convs bigint, conv_id bigint, ends array<bigint>"


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers: a one-to-one map in which every bit depends on all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Slots:
    """A minimal perfect hash: distinct digests (two 64-bit words each) get the slots 0 .. n-1.

    Digests that are alone at their place in a table get a slot; the others try
    the next table with another hash.
    """

    def __init__(self, high: np.ndarray, low: np.ndarray):
        order = np.lexsort((low, high))
        high, low = high[order], low[order]
        new = np.ones(len(high), dtype=bool)
        new[1:] = (high[1:] != high[:-1]) | (low[1:] != low[:-1])
        high, low = high[new], low[new]
        self.tables: list[np.ndarray] = []
        self.high, self.low = np.zeros_like(high), np.zeros_like(low)
        given = 0
        while len(high):
            place = self._place(high, low, len(self.tables), 2 * len(high))
            alone = np.bincount(place, minlength=2 * len(high)) == 1
            self.tables.append(np.where(alone, given + np.cumsum(alone) - 1, -1))
            placed = alone[place]
            slot = self.tables[-1][place[placed]]
            self.high[slot], self.low[slot] = high[placed], low[placed]
            given += len(slot)
            high, low = high[~placed], low[~placed]

    def __len__(self) -> int:
        return len(self.high)

    @staticmethod
    def _place(high: np.ndarray, low: np.ndarray, table: int, size: int) -> np.ndarray:
        return (mix(high ^ mix(low + np.uint64(table))) % np.uint64(size)).astype(np.int64)

    def find(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        """The slot of each digest; one that has none is an error."""
        slot = np.full(len(high), -1, dtype=np.int64)
        for number, table in enumerate(self.tables):
            open_ = np.flatnonzero(slot < 0)
            slot[open_] = table[self._place(high[open_], low[open_], number, len(table))]
        if len(slot) and (slot.min() < 0 or (self.high[slot] != high).any() or (self.low[slot] != low).any()):
            raise ValueError("a prefix is not in the node table")
        return slot


def add_to_parents(parent: np.ndarray, depth: np.ndarray, values: np.ndarray, add=np.add) -> np.ndarray:
    """``values`` by slot, with those of all nodes below added in."""
    order = np.argsort(depth, kind="stable")
    bounds = np.searchsorted(depth[order], np.arange(1, depth.max(initial=0) + 2))
    for start, end in zip(bounds[-2::-1], bounds[:0:-1]):
        level = order[start:end]
        add.at(values, parent[level], values[level])
    return values


def _words(df: pd.DataFrame, names: list[str]) -> list[np.ndarray]:
    return [df[name].to_numpy().astype(np.int64).view(np.uint64) for name in names]


def shard_nodes(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    """The nodes of one shard's conversations, with the members and ends that the shard has.

    ``rows`` are turns (``conv_id``, ``untimed``, ``turn``, the turn's digest and its
    ``chars``), and for every conversation a row with ``chars`` -1 that stands for the root.
    """
    is_turn = rows["chars"].to_numpy() >= 0
    rows = rows.iloc[np.lexsort([rows[c].to_numpy() for c in ("low", "high", "turn")] + [-rows["untimed"].to_numpy(), is_turn, rows["conv_id"].to_numpy()])]
    conv, chars = rows["conv_id"].to_numpy(), np.maximum(rows["chars"].to_numpy(), 0)
    starts = np.flatnonzero(np.r_[True, conv[1:] != conv[:-1]])
    sizes = np.diff(np.r_[starts, len(conv)])
    depth = np.arange(len(conv)) - np.repeat(starts, sizes)
    digest, before = [], []
    for word in _words(rows, DIGEST):
        # A prefix's digest is the sum, over its turns, of what each turn means at its place.
        turn = np.where(depth > 0, mix(word + mix(depth.astype(np.uint64))), np.uint64(0))
        total = np.cumsum(turn, dtype=np.uint64)
        digest.append(total - np.repeat(total[starts], sizes))
        before.append(digest[-1] - turn)
    slots = Slots(*digest)
    slot, parent = slots.find(*digest), np.zeros(len(slots), dtype=np.int64)
    parent[slot] = slots.find(*before)
    levels, texts, parents = np.zeros(len(slots), dtype=np.int64), np.zeros(len(slots), dtype=np.int64), [np.zeros_like(slots.high) for _ in before]
    levels[slot], texts[slot], parents[0][slot], parents[1][slot] = depth, chars, *before
    last, members = slot[starts + sizes - 1], conv[starts]
    smallest = np.full(len(slots), np.iinfo(np.int64).max)
    np.minimum.at(smallest, last, members)
    ended = np.argsort(last, kind="stable")
    counts = np.bincount(last, minlength=len(slots))
    return pd.DataFrame({
        "shard": key[0], "high": slots.high.view(np.int64), "low": slots.low.view(np.int64), "depth": levels,
        "parent_high": parents[0].view(np.int64), "parent_low": parents[1].view(np.int64), "chars": texts,
        "ends": np.split(members[ended], np.cumsum(counts)[:-1]),
        "n_convs": add_to_parents(parent, levels, counts.astype(np.int64)),
        "conv_id": add_to_parents(parent, levels, smallest, np.minimum)})[[c.split()[0] for c in PART.split(", ")]]


def shard_subtrees(rows: pd.DataFrame) -> pd.DataFrame:
    """Leaves and savings below every node of a shard, from the nodes that count in it."""
    slots = Slots(*_words(rows, DIGEST))
    slot, parent, depth = slots.find(*_words(rows, DIGEST)), np.zeros(len(rows), dtype=np.int64), np.zeros(len(rows), dtype=np.int64)
    parent[slot], depth[slot] = slots.find(*_words(rows, PARENT)), rows["depth"].to_numpy()
    found = {"high": slots.high.view(np.int64), "low": slots.low.view(np.int64)}
    for name in ("leaves", "saved"):
        own = np.zeros(len(slots), dtype=np.int64)
        own[slot] = rows[name].to_numpy()
        found[name] = add_to_parents(parent, depth, own)
    return pd.DataFrame(found)


def _hash_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's ids, which arrive in order; none is held longer than its batch."""
    node, running = None, None

    def rows(done: list) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([d[0][0] for d in done], pa.int64()), pa.array([d[0][1] for d in done], pa.int64()),
                                           pa.array([d[1] for d in done], pa.string())], names=[*DIGEST, "ends_sha256"])

    for batch in batches:
        done = []
        for high, low, conv_id in zip(*(c.to_pylist() for c in batch.columns)):
            if (high, low) == node:
                running.update(b",%d" % conv_id)
                continue
            if running:
                done.append((node, running.hexdigest()))
            node, running = (high, low), hashlib.sha256(b"%d" % conv_id)
        yield rows(done)
    if running:
        yield rows([(node, running.hexdigest())])


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct beginning of the conversations in ``turns``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Turns follow their
    number, null first; those with the same number follow an order that depends on
    their role and text alone. Null role or text is the same as an empty one.
    ``conversations`` may name further ids (``conv_id``) of conversations without
    turns. Rows without a conv_id are left out; repeated rows are repeated turns.

    Returns ``conv_id`` (the smallest conversation that begins so), ``depth`` (0 for
    the root, which all conversations share), ``parent_conv_id``, ``n_convs``,
    ``n_children``, ``n_leaves`` (nodes without children in the subtree),
    ``saved_tokens`` (characters that a cache of shared beginnings saves in the
    subtree: for each node, its last text once for every conversation but one) and
    ``ends_sha256`` (of the comma-joined ids of the conversations that end here).

    A task holds some 100 bytes for each turn of its conversations, but no text.
    """
    said = [F.coalesce(F.col(name), F.lit("")) for name in ("role", "text")]
    hashed = turns.select(F.col("conv_id").cast("bigint").alias("conv_id"), F.col("turn").isNull().cast("int").alias("untimed"),
                          F.coalesce(F.col("turn").cast("bigint"), F.lit(0)).alias("turn"), F.xxhash64(*said).alias("high"),
                          F.xxhash64(F.lit("second"), *said).alias("low"), F.char_length(said[1]).cast("bigint").alias("chars"))
    ids = lambda df: df.select(F.col("conv_id").cast("bigint").alias("conv_id"))
    named = ids(turns) if conversations is None else ids(turns).unionByName(ids(conversations))
    roots = named.distinct().select("conv_id", F.lit(0).alias("untimed"),
                                    *[F.lit(0).cast("bigint").alias(c) for c in ("turn", *DIGEST)], F.lit(-1).cast("bigint").alias("chars"))
    rows = materialized(hashed.unionByName(roots).where("conv_id is not null"))
    shards = F.lit(max(1, rows.count() // SHARD_TURNS))
    shard = F.pmod(F.xxhash64("conv_id"), shards).cast("int")
    parts = materialized(rows.groupBy(shard.alias("shard")).applyInPandas(shard_nodes, PART))
    nodes = materialized(parts.groupBy(*DIGEST).agg(
        F.sum("n_convs").alias("n_convs"), F.min("conv_id").alias("conv_id"), *[F.max(c).alias(c) for c in ("depth", "chars", *PARENT)]))
    children = nodes.where("depth > 0").groupBy(*PARENT).agg(F.count("*").alias("n_children")) \
                    .withColumnsRenamed(dict(zip(PARENT, DIGEST)))
    known = materialized(nodes.join(children, DIGEST, "left").withColumn("n_children", F.coalesce("n_children", F.lit(0))))
    own = known.select(*DIGEST, shard.alias("home"), (F.col("n_children") == 0).cast("bigint").alias("leaves"),
                       ((F.col("n_convs") - 1) * F.col("chars")).alias("saved"))
    counted = lambda name: F.when(F.col("home") == F.col("shard"), F.col(name)).otherwise(0).alias(name)
    below = parts.join(own, DIGEST).select("shard", *DIGEST, "depth", *PARENT, counted("leaves"), counted("saved")) \
        .groupBy("shard").applyInPandas(shard_subtrees, "high bigint, low bigint, leaves bigint, saved bigint") \
        .groupBy(*DIGEST).agg(F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))
    ends = parts.select(*DIGEST, F.explode("ends").alias("ended")).repartition(*DIGEST).sortWithinPartitions(*DIGEST, "ended") \
        .mapInArrow(_hash_ends, "high bigint, low bigint, ends_sha256 string")
    above = known.select(F.col("high").alias("parent_high"), F.col("low").alias("parent_low"), F.col("conv_id").alias("above"))
    return known.join(below, DIGEST).join(ends, DIGEST, "left").join(above, PARENT).select(
        "conv_id", F.col("depth").cast("bigint").alias("depth"), F.when(F.col("depth") > 0, F.col("above")).alias("parent_conv_id"),
        "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"))
