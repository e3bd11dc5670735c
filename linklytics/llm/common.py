"""Helpers shared by the training-data operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linklytics.session import checkpoint_root

LOWER_AZ = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def id_fold(doc_id: Column, folds: int) -> Column:
    """The fold 0 .. folds-1 of an id: CRC-32 of the id written as text (null for a null id)."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def id_share(doc_id: Column) -> Column:
    """A number in [0, 1) that depends on the id alone, for repeatable samples."""
    return F.pmod(F.xxhash64(doc_id, F.lit("share")), F.lit(1 << 30)) / float(1 << 30)


def unused(df: DataFrame, name: str) -> str:
    """``name``, or a longer one where ``df`` has a column of that name."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def materialized(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder, so that later steps read one copy."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest reachable id of every node of an undirected graph.

    ``edges`` has the bigint columns ``a`` and ``b``. Returns ``node`` and
    ``component``. Each pass hooks every node, and its parent, to the smallest
    grandparent among its neighbours and then halves the paths, so the number
    of passes grows with the logarithm of the longest chain. Everything is a
    join of written tables or a minimum with partial aggregation: a node with
    very many links is split by adaptive execution, and no link set reaches
    the driver. A null id or a link from a node to itself is ignored.
    """
    proper = edges.where(F.col("a") != F.col("b"))
    both = materialized(proper.select(F.explode(F.array(
        F.struct(F.col("a").alias("src"), F.col("b").alias("dst")),
        F.struct(F.col("b").alias("src"), F.col("a").alias("dst")))).alias("e")).select("e.*").distinct())
    parents = materialized(both.groupBy(F.col("src").alias("node")).agg(
        F.least(F.min("dst"), F.col("node")).alias("parent")))
    total = F.sum(F.col("parent").cast("decimal(38,0)"))
    before = parents.agg(total).first()[0]
    while before is not None:
        above = parents.select(F.col("node").alias("parent"), F.col("parent").alias("grand"))
        lifted = materialized(parents.join(above, "parent"))
        nearest = both.join(lifted.select(F.col("node").alias("dst"), "grand"), "dst") \
                      .groupBy(F.col("src").alias("node")).agg(F.min("grand").alias("near"))
        hooked = lifted.join(nearest, "node").select(F.explode(F.array(
            F.struct("node", F.least("near", "grand").alias("parent")),
            F.struct(F.col("parent").alias("node"), F.least("near", "grand").alias("parent")))).alias("e"))
        parents = materialized(hooked.select("e.*").groupBy("node").agg(F.min("parent").alias("parent")))
        after = parents.agg(total).first()[0]
        if after == before:
            break
        before = after
    return parents.select("node", F.col("parent").alias("component"))
