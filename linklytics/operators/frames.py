"""Building blocks that keep hot keys from landing in one task."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linklytics.session import checkpoint_root

_PART, _LOCAL, _BEFORE, _COUNT = "_nw_part", "_nw_local", "_nw_before", "_nw_count"
HOT_KEYS = 200
HOT_PARTS = 32
SIDE_PART = "_side_part"


def written_once(df: DataFrame) -> DataFrame:
    """``df`` computed once into the shared checkpoint folder, for several readers."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def number_within(df: DataFrame, keys: list[str], order: list[Column],
                  name: str) -> DataFrame:
    """``row_number()``, as a bigint, per group of ``keys`` in ``order``, for any group size.

    A plain window sends a whole group to one task, so one owner or one link
    holding a third of the rows would stall. Here the rows are range
    partitioned on the group and sort keys together, which splits a large
    group over many tasks; each task numbers its own slice, and the number of
    rows of the same group in earlier slices (a small per-slice count table)
    is added. ``order`` must be a total order within a group.

    The range-partitioned rows are checkpointed to the shared checkpoint
    folder, so the slice numbering and the slice counts read one
    materialized copy instead of evaluating the input twice, and a lost
    executor does not replay the input's lineage.
    """
    key_cols = [F.col(k) for k in keys]
    ranged = written_once(df.repartitionByRange(*key_cols, *order)).withColumn(_PART, F.spark_partition_id())
    local = ranged.withColumn(
        _LOCAL, F.row_number().over(Window.partitionBy(_PART, *keys).orderBy(*order)))
    counts = local.groupBy(_PART, *keys).agg(F.max(_LOCAL).alias(_COUNT))
    before = counts.withColumn(
        _BEFORE,
        F.coalesce(F.sum(_COUNT).over(
            Window.partitionBy(*keys).orderBy(_PART)
                  .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    # Fresh names on the count side keep the self-join unambiguous.
    side_names = [f"_nw_k{i}" for i in range(len(keys) + 1)]
    before = before.select(*[F.col(c).alias(n) for c, n in zip([_PART, *keys], side_names)], _BEFORE)
    cond = reduce(lambda a, b: a & b,
                  [F.col(c).eqNullSafe(F.col(n)) for c, n in zip([_PART, *keys], side_names)])
    joined = local.join(before, cond, "inner")
    return joined.select(*df.columns, (F.col(_LOCAL) + F.col(_BEFORE)).cast("bigint").alias(name))


def most_frequent(rows: DataFrame, key: str) -> list[str]:
    """The HOT_KEYS keys with most rows; any key above 1/HOT_KEYS of all rows is among them."""
    counts = rows.where(F.col(key).isNotNull()).groupBy(key).count()
    return [r[0] for r in counts.orderBy(F.desc("count"), key).limit(HOT_KEYS).collect()]


def estimated_bytes(df: DataFrame) -> int:
    """Spark's own estimate of a table's size."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(df: DataFrame) -> bool:
    """Whether Spark's own estimate of a table's size lets it broadcast the table, so that no join needs a shuffle by key."""
    return estimated_bytes(df) <= df.sparkSession._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def row_part(key: str, row_id: str, hot: list[str]) -> Column:
    """Which of a hot key's parts a row belongs to; other keys have one part."""
    if not hot:
        return F.lit(0)
    return F.when(F.col(key).isin(hot), F.pmod(F.xxhash64(row_id), F.lit(HOT_PARTS)).cast("int")).otherwise(0)


def in_all_parts(side: DataFrame, key: str, hot: list[str]) -> DataFrame:
    """``side`` with a row, numbered in SIDE_PART, for each part of its key, so that every part finds it."""
    if not hot:
        return side.withColumn(SIDE_PART, F.lit(0))
    parts = F.when(F.col(key).isin(hot), F.sequence(F.lit(0), F.lit(HOT_PARTS - 1))).otherwise(F.array(F.lit(0)))
    return side.withColumn(SIDE_PART, F.explode(parts))


def latest_before(df: DataFrame, keys: list[str], order: list[str], value: Column, name: str) -> DataFrame:
    """Add ``name``: the last non-null ``value`` among the earlier rows of the same group, for any group size.

    Rows of a group follow ``order`` ascending, nulls first; it must be a total
    order. As in ``number_within``, a large group is spread over many tasks.
    Each task looks back within its own slice, and the last value of every
    slice is handed on to the later ones.
    """
    ranged = written_once(df.withColumn("_lb_value", value).repartitionByRange(*keys, *order)).withColumn(_PART, F.spark_partition_id())
    earlier = Window.partitionBy(_PART, *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn(name, F.last("_lb_value", ignorenulls=True).over(earlier))
    has_value = F.col("_lb_value").isNotNull()
    ends = ranged.groupBy(_PART, *keys).agg(F.max_by(F.when(has_value, F.col("_lb_value")),
                                                     F.when(has_value, F.struct(*order))).alias("_lb_end"))
    slices_before = Window.partitionBy(*keys).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    side = [f"_lb_k{i}" for i in range(len(keys) + 1)]
    handed = ends.withColumn("_lb_handed", F.last("_lb_end", ignorenulls=True).over(slices_before)) \
                 .where(F.col("_lb_handed").isNotNull()) \
                 .select(*[F.col(c).alias(n) for c, n in zip([_PART, *keys], side)], "_lb_handed")
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(n)) for c, n in zip([_PART, *keys], side)])
    return local.join(handed, same, "left").select(*df.columns, F.coalesce(name, "_lb_handed").alias(name))
