"""Ordered scans of a group that do not funnel a hot group into one task.

A plain ``Window.partitionBy(group).orderBy(order)`` sends every row of a group
to one task; when one group holds a large share of all rows that task becomes
the job.  ``running_count`` instead cuts the order column into fixed blocks:

1. per (group, block) count the flagged rows (a partial aggregate);
2. per group, a running sum over its block counts gives each block's offset
   (one row per block, so even a hot group has few rows here);
3. inside each (group, block) a window adds the local running count; a block
   holds at most ``block_size`` consecutive order values, so no window
   partition exceeds that size.

``next_flagged`` looks ahead in the same way, with minima instead of counts.

``running_totals`` sums along any order columns, not only an integer: rows are
range partitioned by group and order, so partitions take the place of blocks.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.session import new_run_dir

DEFAULT_BLOCK = 1 << 16


def _running(
    df: DataFrame, group_cols: list[str], order_cols: list, values: dict[str, Column], combine: Callable, merge: Callable, upto: int
) -> DataFrame:
    """Add each of ``values`` combined over the rows of the same group up to ``upto`` rows from this one.

    ``merge`` joins what earlier partitions and this one give; see ``running_totals``."""
    spark, path, part = df.sparkSession, new_run_dir(df.sparkSession, "running"), "__part"
    own = {f"__own_{name}": value for name, value in values.items()}
    laid_out = df.withColumns(own).repartitionByRange(*group_cols, *order_cols)
    laid_out.withColumn(part, F.spark_partition_id()).write.parquet(path)
    placed = spark.read.parquet(path)

    before = Window.partitionBy(*group_cols).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        placed.groupBy(*group_cols, part)
        .agg(*[combine(c).alias(c) for c in own])
        .select(*group_cols, part, F.count(part).over(before).alias("__earlier"), *[combine(c).over(before).alias(f"{c}_before") for c in own])
        .where("__earlier > 0")
        .drop("__earlier")
    )
    rows = Window.partitionBy(part, *group_cols).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, upto)
    joined = placed.join(F.broadcast(carried), [*group_cols, part], "left")
    for name, c in zip(values, own, strict=True):
        kind = placed.select(combine(c).alias(c)).schema[c].dataType
        joined = joined.withColumn(name, merge(combine(c).over(rows), F.col(f"{c}_before"), F.lit(0)).cast(kind))
    return joined.select(*df.columns, *values)


def running_totals(
    df: DataFrame, group_cols: list[str], order_cols: list[str], totals: dict[str, Column]
) -> DataFrame:
    """Add each of ``totals``: the sum of its column over the rows of the same
    group up to and including this one in ``order_cols`` order (0 when all are
    null), in the type of that sum.

    ``order_cols`` must be unique within a group, and no group column null.
    A group larger than a partition is spread over several: the rows are laid
    out in the shared folder in range partitions, and each partition adds what
    its first group reached in earlier ones.  Only that one group per partition
    continues an earlier one, so the carried sums have at most one row per
    partition and are broadcast."""
    merge = lambda here, earlier, nothing: F.coalesce(here, nothing) + F.coalesce(earlier, nothing)
    return _running(df, group_cols, order_cols, totals, F.sum, merge, Window.currentRow)


def earlier_maximum(df: DataFrame, group_cols: list[str], order_cols: list, name: str, value: str) -> DataFrame:
    """Add ``name``: the largest ``value`` of the rows of the same group before
    this one in ``order_cols`` order (names or sorted columns); null when there
    is none.  Conditions and work are those of ``running_totals``."""
    return _running(df, group_cols, order_cols, {name: F.col(value)}, F.max, lambda here, earlier, _: F.greatest(here, earlier), -1)


def later_minimum(df: DataFrame, group_cols: list[str], order_col: str, name: str, value: str) -> DataFrame:
    """Add ``name``: the smallest ``value`` of the rows of the same group after
    this one in ``order_col`` order; null when there is none."""
    return _running(df, group_cols, [F.desc(order_col)], {name: F.col(value)}, F.min, lambda here, later, _: F.least(here, later), -1)


def running_count(
    df: DataFrame,
    group_cols: list[str],
    order_col: str,
    flag: Column,
    name: str,
    block_size: int = DEFAULT_BLOCK,
) -> DataFrame:
    """Add ``name``: the number of rows of the same group, up to and including
    this one in ``order_col`` order, for which ``flag`` is true.

    ``order_col`` must be an integral column, unique within a group.
    """
    blk, flg, off, tot = "__blk", "__flag", "__offset", "__block_total"
    marked = df.withColumn(blk, F.floor(F.col(order_col) / F.lit(block_size))).withColumn(
        flg, F.coalesce(flag, F.lit(False)).cast("long")
    )
    totals = marked.groupBy(*group_cols, blk).agg(F.sum(flg).alias(tot))
    before = Window.partitionBy(*group_cols).orderBy(blk).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*group_cols, blk, F.coalesce(F.sum(tot).over(before), F.lit(0)).alias(off))
    inside = Window.partitionBy(*group_cols, blk).orderBy(order_col).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        marked.join(offsets, [*group_cols, blk])
        .withColumn(name, F.col(off) + F.sum(flg).over(inside))
        .drop(blk, flg, off)
    )


def next_flagged(
    df: DataFrame,
    group_cols: list[str],
    order_col: str,
    flag: Column,
    name: str,
    block_size: int = DEFAULT_BLOCK,
) -> DataFrame:
    """Add ``name``: the lowest ``order_col`` of a flagged row of the same
    group, at or after this row; null when none follows.

    ``order_col`` must be an integral column.
    """
    blk, own, later = "__blk", "__flagged_at", "__later"
    marked = df.withColumn(blk, F.floor(F.col(order_col) / F.lit(block_size))).withColumn(
        own, F.when(flag, F.col(order_col))
    )
    firsts = marked.groupBy(*group_cols, blk).agg(F.min(own).alias(own))
    after = Window.partitionBy(*group_cols).orderBy(F.desc(blk)).rowsBetween(Window.unboundedPreceding, -1)
    following = firsts.select(*group_cols, blk, F.min(own).over(after).alias(later))
    inside = Window.partitionBy(*group_cols, blk).orderBy(F.desc(order_col)).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        marked.join(following, [*group_cols, blk])
        .withColumn(name, F.coalesce(F.min(own).over(inside), F.col(later)))
        .drop(blk, own, later)
    )
