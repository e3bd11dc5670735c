"""Near-duplicate vectors by a pivot-permutation index.

Every vector is described by its nearest reference points (pivots) in order.
Vectors at a small angle see nearly the same nearest pivots, so an inverted
list per pair of pivots holds every vector that has both among its nearest
ones: two vectors in one list share at least two pivots. Candidates are then
verified by their cosine. A pair that shares several lists counts in the list
of its two closest-ranked common pivots only.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations
from math import ceil, log

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linklytics.llm.common import connected_components, materialized

LEAST_NEAREST = 6
LIST_ROWS = 150
CELL_ROWS = 1000
SCORES_AT_ONCE = 4_000_000


@lru_cache(maxsize=8)
def pivots(dimension: int, count: int) -> np.ndarray:
    """Unit reference points, the same in every task."""
    points = np.random.default_rng(dimension).normal(size=(count, dimension))
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def index_size(rows: int, closeness: float = 0.9) -> tuple[int, int]:
    """How many pivots there are, and how many of the nearest ones describe a vector.

    Pivots grow with the root of the rows, so that an inverted list holds some
    hundred vectors at every size. The denser the pivots, the more the nearest
    ones of two close vectors differ, and all the more the smaller the cosine
    (``closeness``) is that close vectors have. More nearest pivots keep the recall.
    """
    # Fitted to simulated pairs: for cosines from 0.6 to 0.9, about 95 % or more share two pivots.
    sparse = 30 + 90 * max(0.0, closeness - 0.8) / 0.1
    nearest = LEAST_NEAREST
    for _ in range(4):
        count = int(max(2 * LEAST_NEAREST, nearest * (rows / LIST_ROWS) ** 0.5))
        nearest = LEAST_NEAREST + max(0, ceil(11 * (1 - closeness) * log(count / sparse, 4)))
    return count, min(count // 2, nearest)


def mean_directions(vectors: DataFrame) -> dict[int, np.ndarray]:
    """The mean of all unit vectors in column ``vector``, for each vector length."""

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sizes = batch["vector"].map(len)
            for size, own in batch["vector"].groupby(sizes):
                yield pd.DataFrame({"size": size, "n": len(own), "place": np.arange(size), "total": _unit(own).sum(axis=0)})

    sums = vectors.select("vector").mapInPandas(add, "size int, n bigint, place int, total double") \
        .groupBy("size", "place").agg((F.sum("total") / F.sum("n")).alias("mean")).orderBy("size", "place").toPandas()
    return {int(size): own["mean"].to_numpy() for size, own in sums.groupby("size")}


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not null, not zero, all components finite."""
    as_double = vector.cast("array<double>")
    finite = F.forall(as_double, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(as_double, lambda x: x != 0), F.lit(False))


def _unit(vectors: pd.Series) -> np.ndarray:
    stacked = np.stack([np.asarray(v, dtype=np.float64) for v in vectors])
    stacked /= np.abs(stacked).max(axis=1, keepdims=True)
    return stacked / np.linalg.norm(stacked, axis=1, keepdims=True)


def rank_pivots(unit: np.ndarray, count: int, nearest: int) -> np.ndarray:
    """Numbers of the ``nearest`` closest of ``count`` pivots of each row, closest first."""
    points, rows = pivots(unit.shape[1], count).T, max(1, SCORES_AT_ONCE // count)
    found = [np.zeros((0, nearest), dtype=np.int32)]
    for start in range(0, len(unit), rows):
        scores = -(unit[start:start + rows] @ points)
        best = np.argpartition(scores, nearest - 1, axis=1)[:, :nearest]
        order = np.argsort(np.take_along_axis(scores, best, axis=1), axis=1, kind="stable")
        found.append(np.take_along_axis(best, order, axis=1).astype(np.int32))
    return np.concatenate(found)


def spread(unit: np.ndarray, mean: np.ndarray) -> np.ndarray:
    """Directions as seen from the mean, so that vectors that all point one way still see different pivots."""
    apart = unit - mean
    return apart / np.maximum(np.linalg.norm(apart, axis=1, keepdims=True), 1e-12)


def nearest_pivots(vector: Column, count: int, nearest: int, means: dict[int, np.ndarray]) -> Column:
    """Numbers of the closest pivots, closest first."""

    @F.pandas_udf("array<int>")
    def rank(vectors: pd.Series) -> pd.Series:
        found: list = [None] * len(vectors)
        sizes = vectors.map(len).to_numpy()
        for size in np.unique(sizes):
            rows = np.flatnonzero(sizes == size)
            for row, order in zip(rows, rank_pivots(spread(_unit(vectors.iloc[rows]), means[int(size)]), count, nearest)):
                found[row] = order
        return pd.Series(found)

    return rank(vector)


def _linked_in_cell(rows: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Links within one cell of an inverted list.

    Returns, per vector with a link, the copies behind the vectors that it
    links with, and the smallest vector reachable by the cell's own links.
    """
    ids = rows["rep"].to_numpy()
    unit, near = _unit(rows["vector"]), np.stack(rows["near"].to_numpy())
    side_a, side_b = rows["side_a"].to_numpy(), rows["side_b"].to_numpy()
    linked = unit @ unit.T >= threshold
    np.fill_diagonal(linked, False)
    linked &= (side_a[:, None] & side_b[None, :]) | (side_b[:, None] & side_a[None, :])
    left, right = np.nonzero(np.triu(linked))
    if not len(left):
        return pd.DataFrame({"rep": [], "links": [], "root": []}).astype("int64")
    # The pair belongs to the list of its two smallest common pivots.
    ordered = np.sort(near, axis=1)
    keep = np.zeros(len(left), dtype=bool)
    first, second = int(rows["pivot_a"].iloc[0]), int(rows["pivot_b"].iloc[0])
    for start in range(0, len(left), 100_000):
        part = slice(start, start + 100_000)
        a, b = ordered[left[part]], ordered[right[part]]
        common = np.where((a[:, :, None] == b[:, None, :]).any(axis=2), a, np.iinfo(np.int32).max)
        common.sort(axis=1)
        keep[part] = (common[:, 0] == first) & (common[:, 1] == second)
    left, right = left[keep], right[keep]
    copies = rows["copies"].to_numpy()
    links = np.bincount(left, copies[right], len(ids)) + np.bincount(right, copies[left], len(ids))
    root = ids.copy()
    while True:
        lower = root.copy()
        np.minimum.at(lower, left, root[right])
        np.minimum.at(lower, right, root[left])
        if (lower == root).all():
            break
        root = lower
    hit = links > 0
    return pd.DataFrame({"rep": ids[hit], "links": links[hit].astype("int64"), "root": root[hit]})


def _by_cell(batches: Iterator[pd.DataFrame], threshold: float) -> Iterator[pd.DataFrame]:
    """Cells of a partition sorted by cell, one after the other."""
    keys = ["pivot_a", "pivot_b", "size", "block_a", "block_b"]
    rest: pd.DataFrame | None = None
    for batch in batches:
        rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        if not len(rows):
            continue
        k = rows[keys].to_numpy()
        starts = [0, *(np.flatnonzero((k[1:] != k[:-1]).any(axis=1)) + 1)]
        out = [_linked_in_cell(rows.iloc[s:e], threshold) for s, e in zip(starts, starts[1:]) if e - s > 1]
        rest = rows.iloc[starts[-1]:]
        if out:
            yield pd.concat(out, ignore_index=True)
    if rest is not None and len(rest) > 1:
        yield _linked_in_cell(rest, threshold)


def group_near_vectors(vectors: DataFrame, threshold: float = 0.9) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` of every row of ``vectors``.

    Two vectors of the same length link when their cosine, in double precision,
    is at least ``threshold``; only verified links count. Vectors that are null
    or zero, or hold null or non-finite components, link with nothing and are
    groups of their own. Equal vectors are compared once and count as often as
    they occur. Vectors of one model often share a direction; pivots are therefore
    ranked as seen from the mean of all vectors. A list with many vectors is cut into blocks and each pair of
    blocks is one unit of work, so no list has to fit one task; links are
    counted there and never written out pair by pair. Rows that repeat a vec_id
    are separate vectors. The pivots are directions fixed by the vector length;
    only the mean is fitted, on all vectors. Of the pairs at a cosine of exactly 0.9 it
    finds 95 % or more at every number of pivots up to 8,000, which is enough
    for billions of vectors, and nearly all pairs above 0.95.
    """
    raw = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
    ok = usable(F.col("vector"))
    # Zero has two signs; adding zero leaves one, so that equal vectors group together.
    same = materialized(raw.where(ok).select("vec_id", F.transform("vector", lambda x: x + 0.0).alias("vector"))
                        .withColumn("code", F.xxhash64("vector")))
    counted = same.groupBy("vector").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
    counted = materialized(counted)
    means = mean_directions(counted)
    # Seen from the mean, vectors at the threshold are further apart.
    shared = max((float(m @ m) for m in means.values()), default=0.0)
    closeness = min(threshold, max(0.5, 1 - (1 - threshold) / max(1e-9, 1 - shared)))
    pivot_total, nearest = index_size(counted.count(), closeness)
    reps = materialized(counted.select(
        F.xxhash64("vector").alias("rep"), "first_id", "copies", "vector",
        nearest_pivots(F.col("vector"), pivot_total, nearest, means).alias("near")))
    pairs = [F.struct(F.least(F.col("near")[i], F.col("near")[j]).alias("pivot_a"),
                      F.greatest(F.col("near")[i], F.col("near")[j]).alias("pivot_b"))
             for i, j in combinations(range(nearest), 2)]
    listed = reps.select("rep", F.size("vector").alias("size"), F.explode(F.array(*pairs)).alias("list")) \
                 .select("rep", "size", "list.*")
    keys = ["pivot_a", "pivot_b", "size"]
    lists = materialized(listed.groupBy(*keys).count().where("count > 1")
                         .withColumn("blocks", F.ceil(F.col("count") / (CELL_ROWS // 2)).cast("int")))
    posted = reps.select("rep", "copies", "vector", "near", F.size("vector").alias("size"),
                         F.explode(F.array(*pairs)).alias("list")).select("*", "list.*").drop("list")
    block = F.pmod(F.col("rep"), F.col("blocks")).cast("int")
    dealt = posted.join(lists, keys).withColumn("own", block) \
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))) \
        .withColumn("block_a", F.least("own", "other")).withColumn("block_b", F.greatest("own", "other")) \
        .withColumn("side_a", F.col("own") == F.col("block_a")).withColumn("side_b", F.col("own") == F.col("block_b")) \
        .select("rep", "copies", "vector", "near", *keys, "block_a", "block_b", "side_a", "side_b")
    cell = [*keys, "block_a", "block_b"]
    found = materialized(dealt.repartition(*cell).sortWithinPartitions(*cell).mapInPandas(
        lambda batches: _by_cell(batches, threshold), "rep bigint, links bigint, root bigint"))
    groups = connected_components(found.select(F.col("rep").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("rep").agg(F.sum("links").alias("links"))
    named = reps.select("rep", "first_id", "copies").join(links, "rep", "left") \
        .join(groups.withColumnRenamed("node", "rep"), "rep", "left") \
        .select("rep", "first_id", "copies", "links", F.coalesce("component", "rep").alias("component"))
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    lookup = materialized(named.join(smallest, "component").select(
        F.col("rep").alias("code"), "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    linked = same.select("vec_id", "code").join(lookup, "code").select("vec_id", "n_links", "component_id")
    alone = raw.where(~ok).select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))
