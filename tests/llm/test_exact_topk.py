"""The three-phase search against scores of all pairs."""

from __future__ import annotations

from math import floor

import numpy as np
import pytest
from pyspark.sql import functions as F

from linklytics.llm.exact_topk import top_matches


def brute_force(rows, k, is_query=lambda i: i % 10 == 0):
    """Every query's k best rows by Python's whole numbers."""
    usable = [(i, [floor(1024 * x) for x in v]) for i, v, *_ in rows
              if i is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)]
    found = []
    for q, asked in {(i, tuple(v)) for i, v in usable if is_query(i)}:
        scores = sorted((-sum(a * b for a, b in zip(asked, v)), i) for i, v in usable if i != q)
        found += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)]
    return sorted(found)


def search(spark, rows, **options):
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, score int, rank string, query string").repartition(3)
    return sorted(map(tuple, top_matches(table, F.col("vec_id") % 10 == 0, **options).collect()))


@pytest.mark.parametrize("slices, block", [(1, 100), (2, 7), (5, 100)])
def test_search_equals_all_pairs(spark, slices, block):
    rng = np.random.default_rng(slices)
    base = np.round(rng.normal(size=(250, 12)), 1)          # coarse components give many ties
    vectors = [*base, *np.repeat(base[:1], 60, axis=0), *-base[:40]]
    rows = [(i, v.tolist(), 1, "x", "y") for i, v in enumerate(vectors)]
    assert search(spark, rows, k=5, slices=slices, block=block) == brute_force(rows, 5)


def test_odd_vectors(spark):
    odd = [None, [], [None, 1.0], [float("nan"), 1.0], [float("inf")], [0.0, 0.0], [-1.0, 0.5, 3.0], [1.0], [1e6, 2.5], [-3e6, 1e-9]]
    rows = [(i, v, 1, "x", "y") for i, v in enumerate(odd * 3)] + [(None, [1.0], 1, "x", "y"), (7, [1.0], 1, "x", "y"), (40, [2.0], 1, "x", "y"), (40, [2.0], 1, "x", "y")]
    rows += [(50, [], 1, "x", "y"), (60, [2e6, 1.0], 1, "x", "y"), (70, [0.25, -1.0], 1, "x", "y")]
    assert search(spark, rows, k=4) == brute_force(rows, 4)
    assert search(spark, rows[:1]) == search(spark, []) == []
    assert search(spark, rows[-1:]) == []
    few = [(i, [float(i - 15), 1.0], 1, "x", "y") for i in range(0, 30, 5)]
    assert search(spark, few) == brute_force(few, 10)


def test_scores_beyond_a_bigint_are_held_at_its_ends(spark):
    rows = [(0, [1e30], 1, "x", "y"), (1, [1e30], 1, "x", "y"), (2, [-1e300], 1, "x", "y"), (3, [1e-3], 1, "x", "y")]
    assert search(spark, rows) == [(0, 1, 1, 2 ** 63 - 1), (0, 2, 3, 2 ** 63 - 1), (0, 3, 2, -2 ** 63)]
