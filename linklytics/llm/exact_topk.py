"""Exact search for the vectors with the highest inner products, in three phases.

A vector's dimensions are cut into slices, and each slice ranks all rows by the
part of the inner product that it holds. (1) Every task gathers the k best rows
of each of its slice lists and reports their whole scores; the k-th best of all
reports is a cutoff that the true answer can't fall below. (2) The cutoff is
broadcast. A row whose parts all stay below an equal share of it can't reach it,
so each task collects only entries at or above that share. (3) Their remaining
parts are added, and the best rows are merged. The result is exact, and a task
reports at most k rows for each query in either phase.

Queries are taken in blocks of bounded size, each against all rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linklytics.llm.common import materialized
from linklytics.operators.frames import number_within

LEAST, MOST = np.iinfo(np.int64).min, np.iinfo(np.int64).max
SCORES_AT_ONCE = 2_000_000
REPORT = "query bigint, query_id bigint, vec_id bigint, score bigint"


def whole_numbers(vectors: pa.Array, width: int, scale: float) -> np.ndarray:
    """floor(scale * x) of every component as a matrix; shorter vectors continue with zeros, longer ones are cut.

    What is cut meets only zeros, as ``width`` is that of the longest query.
    """
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    lengths = np.diff(vectors.offsets.to_numpy())
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    place = np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    kept = place < width
    matrix = np.zeros((len(lengths), width))
    matrix[np.repeat(np.arange(len(lengths)), lengths)[kept], place[kept]] = values[kept]
    with np.errstate(over="ignore"):
        return np.nan_to_num(np.floor(matrix * scale))


def partial_scores(queries: np.ndarray, rows: np.ndarray, slices: int) -> np.ndarray:
    """Exact inner products in ``slices`` parts (part, query, row), of matrices that hold whole numbers.

    Products of doubles are exact below 2^53. Vectors with larger components are
    rare; they are multiplied as Python numbers, their whole score stands in the
    first part, and it is held within the range of a bigint.
    """
    safe = (2.0 ** 53 / max(1, queries.shape[1])) ** 0.5
    large_queries, large_rows = (np.abs(m).max(axis=1, initial=0) >= safe for m in (queries, rows))
    small_queries, small_rows = (np.where(large[:, None], 0, m) for large, m in ((large_queries, queries), (large_rows, rows)))
    parts = np.stack([small_queries[:, cut] @ small_rows[:, cut].T
                      for cut in np.array_split(np.arange(queries.shape[1]), slices)]).astype(np.int64)
    exact = lambda m: np.array([[int(x) for x in row] for row in m], dtype=object).reshape(m.shape)
    for some, others in ((large_queries, np.ones(len(rows), bool)), (~large_queries, large_rows)):
        if some.any() and others.any():
            parts[0][np.ix_(some, others)] = np.clip(exact(queries[some]) @ exact(rows[others]).T, LEAST, MOST).astype(np.int64)
    return parts


def best_of_each(query: np.ndarray, vec_id: np.ndarray, score: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The k highest scores of each query, ties to the smaller vec_id."""
    order = np.lexsort((vec_id, ~score, query))
    query = query[order]
    place = np.arange(len(query)) - np.searchsorted(query, query)
    kept = order[place < k]
    return query[place < k], vec_id[kept], score[kept]


def local_lists(parts: np.ndarray, own: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """Phase 1: the rows at the top of any slice's list, each once, with their whole scores."""
    listed = np.zeros(own.shape, dtype=bool)
    for part in parts:
        top = np.argpartition(np.where(own, LEAST, part), max(0, part.shape[1] - k), axis=1)[:, -k:]
        np.put_along_axis(listed, top, True, axis=1)
    query, row = np.nonzero(listed & ~own)
    return query, row, parts[:, query, row].sum(axis=0)


def above_cutoff(parts: np.ndarray, own: np.ndarray, cutoffs: np.ndarray) -> tuple[np.ndarray, ...]:
    """Phases 2 and 3: entries with a part of at least an equal share of the cutoff, whose whole score reaches it."""
    share = cutoffs // len(parts) + (cutoffs % len(parts) > 0)
    query, row = np.nonzero((parts >= share[None, :, None]).any(axis=0) & ~own)
    score = parts[:, query, row].sum(axis=0)
    reached = score >= cutoffs[query]
    return query[reached], row[reached], score[reached]


def _report(batches: Iterator[pa.RecordBatch], sent, scale: float, slices: int, k: int) -> Iterator[pa.RecordBatch]:
    """Entries of phase 1, or of phases 2 and 3 once there are cutoffs, reduced to k for each query of the task."""
    ids, numbers, cutoffs = sent.value
    best = tuple(np.zeros(0, np.int64) for _ in range(3))
    step = max(1, SCORES_AT_ONCE // len(ids))
    for batch in batches:
        for start in range(0, batch.num_rows, step):
            rows = batch.slice(start, step)
            vec_id = rows.column(0).to_numpy(zero_copy_only=False)
            own = ids[:, None] == vec_id[None, :]
            parts = partial_scores(numbers, whole_numbers(rows.column(1), numbers.shape[1], scale), slices)
            query, row, score = local_lists(parts, own, k) if cutoffs is None else above_cutoff(parts, own, cutoffs)
            best = best_of_each(*(np.concatenate(c) for c in zip(best, (query, vec_id[row], score))), k)
    yield pa.RecordBatch.from_arrays([pa.array(best[0]), pa.array(ids[best[0]]), pa.array(best[1]), pa.array(best[2])],
                                     names=["query", "query_id", "vec_id", "score"])


def _usable(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding``, as doubles, of the vectors that take part."""
    as_double = F.col("embedding").cast("array<double>")
    finite = F.forall(as_double, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col("vec_id").isNotNull() & F.coalesce(finite, F.lit(False))) \
                  .select(F.col("vec_id").cast("bigint").alias("vec_id"), as_double.alias("embedding"))


def top_matches(vectors: DataFrame, is_query: Column, k: int = 10, scale: float = 1024.0, slices: int = 2,
                block: int = 8192) -> DataFrame:
    """The ``k`` rows with the highest inner product for every query.

    ``vectors`` has ``vec_id`` and ``embedding``; the rows where ``is_query``
    holds are the queries, and all rows but the query's own are searched. Each
    component x counts as floor(scale * x), so scores are whole numbers and
    exact. Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, ties
    to the smaller vec_id; fewer than ``k`` rows if there are no more.

    Vectors that are null or hold null or non-finite components take no part,
    nor do rows without a vec_id. An empty vector scores 0 with every other.
    Vectors of different lengths are continued with zeros. A repeated row is
    found as often as it occurs, but asks once, and never finds itself. At most
    ``block`` queries are sent to the tasks at a time.
    """
    spark, rows = vectors.sparkSession, _usable(vectors)
    numbered = materialized(number_within(_usable(vectors.where(is_query)).distinct(), [],
                                          [F.col("vec_id"), F.col("embedding")], "number"))
    found = [spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score bigint")]
    for first in range(0, numbered.count(), block):
        part = numbered.where(F.col("number").between(first + 1, first + block)).orderBy("number").toArrow()
        ids, embeddings = part.column("vec_id").to_numpy(), part.column("embedding")
        numbers = whole_numbers(embeddings, max(len(v) for v in embeddings), scale)

        def ask(cutoffs: np.ndarray | None) -> DataFrame:
            sent = spark.sparkContext.broadcast((ids, numbers, cutoffs))
            return rows.mapInArrow(partial(_report, sent=sent, scale=scale, slices=slices, k=k), REPORT)

        # Repeated rows count once here, so that the cutoff stays safe.
        reported = ask(None).groupBy("query").agg(F.sort_array(F.collect_set(F.struct("score", "vec_id")), False).alias("best"))
        cutoffs = np.full(len(ids), LEAST)
        for query, cutoff in reported.where(F.size("best") >= k).select("query", F.col("best")[k - 1]["score"]).collect():
            cutoffs[query] = cutoff
        order = Window.partitionBy("query").orderBy(F.col("score").desc(), "vec_id")
        best = ask(cutoffs).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        found.append(materialized(best.select("query_id", "rank", "vec_id", "score")))
    return reduce(DataFrame.unionByName, found)
