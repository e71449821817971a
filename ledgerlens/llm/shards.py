"""Balanced shards: minimax contiguous partition of ordered atomic groups.

Rows with equal text form one group that stays together.  Groups are ordered
by a hash of the text, and the ordered sequence is cut into a fixed number of
contiguous shards so that the largest shard is as small as possible: the
smallest feasible capacity is found by binary search, with a greedy check.

Only sums over ranges of the hash reach the driver.  Ranges that some cut
could fall into are split finer, round by round, until they hold one group.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.session import new_run_dir

ROWS_PER_SLOT_BLOCK = 50_000
KEY_BITS, FIRST_BITS, MORE_BITS = 63, 14, 10


class Ranges(NamedTuple):
    """Ordered hash ranges: first key, summed size, and whether one group fills each."""

    low: np.ndarray
    size: np.ndarray
    single: np.ndarray


def greedy_cuts(sizes: np.ndarray, capacity: int) -> list[int]:
    """Ends of the shards when each takes as many groups in order as fit; no group exceeds the capacity."""
    total, ends, at = np.cumsum(sizes), [], 0
    while at < len(sizes):
        at = int(np.searchsorted(total, (total[at - 1] if at else 0) + capacity, "right"))
        ends.append(at)
    return ends


def smallest_capacity(sizes: np.ndarray, shards: int) -> int:
    """Smallest capacity at which the greedy check needs at most ``shards`` shards."""
    low, high = max(int(sizes.max()), -(-int(sizes.sum()) // shards)), int(sizes.sum())
    while low < high:
        middle = (low + high) // 2
        if len(greedy_cuts(sizes, middle)) <= shards:
            high = middle
        else:
            low = middle + 1
    return low


def _open_ranges(r: Ranges, shards: int) -> np.ndarray:
    """Ranges of several groups that a cut could fall into.

    The best capacity lies between the one for perfectly divisible ranges and
    the one for indivisible ranges.  The k-th cut therefore lies between the
    greedy cut over indivisible ranges at the lower bound and the one over
    divisible ranges at the upper bound.
    """
    total = np.cumsum(r.size)
    low, high = -(-int(total[-1]) // shards), smallest_capacity(r.size, shards)
    early = late = 0
    marked = np.zeros(len(r.size), bool)
    for _ in range(shards):
        first = int(np.searchsorted(total, early + low, "right"))
        early = max(early, int(total[first - 1]) if first else 0)
        late = min(late + high, int(total[-1]))
        marked[first : int(np.searchsorted(total, late, "left")) + 1] = True
    return np.flatnonzero(marked & ~r.single)


def _sums(groups: DataFrame, bits: int) -> Ranges:
    """Sizes per range of keys that agree in their first ``bits`` bits."""
    rows = (
        groups.groupBy(F.shiftright("key", KEY_BITS - bits).alias("part"))
        .agg(F.sum("bytes").alias("size"), (F.min("key") == F.max("key")).alias("single"), F.min("key").alias("low"))
        .collect()
    )
    rows.sort()
    column = lambda i, kind: np.array([r[i] for r in rows], kind)
    return Ranges(column(3, np.int64), column(1, np.int64), column(2, bool))


def minimax_bounds(groups: DataFrame, shards: int) -> list[int]:
    """First keys of the second and later shards, for ``groups`` (key, bytes) in key order."""
    bits = FIRST_BITS
    ranges = _sums(groups, bits)
    while len(ranges.size) and len(split := _open_ranges(ranges, shards)):
        parts = groups.sparkSession.createDataFrame([(int(x) >> (KEY_BITS - bits),) for x in ranges.low[split]], "part long")
        inside = groups.join(F.broadcast(parts), F.shiftright("key", KEY_BITS - bits) == F.col("part"), "left_semi")
        bits = min(bits + MORE_BITS, KEY_BITS)
        finer = _sums(inside, bits)
        joined = [np.concatenate([np.delete(old, split), new]) for old, new in zip(ranges, finer, strict=True)]
        order = np.argsort(joined[0])
        ranges = Ranges(*(column[order] for column in joined))
    if not len(ranges.size):
        return []
    return [int(ranges.low[end]) for end in greedy_cuts(ranges.size, smallest_capacity(ranges.size, shards))[:-1]]


def balanced_shards(docs: DataFrame, shards: int = 16) -> DataFrame:
    """Shard and slot of every document, equal texts together, byte sizes near equal.

    A document's size is its UTF-8 length plus one (its separator).  A group
    larger than an even share gets a shard of its own, and the others are
    partitioned over the rest.  Returns ``doc_id, size, text_crc32, shard,
    slot``; slots of a shard count from 0 without gaps, in no meaningful
    order.  A null text counts as empty; repeated rows each get a slot; an
    empty table gives an empty result; other columns are ignored.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    path = new_run_dir(spark, "shard_sizes")
    docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.shiftrightunsigned(F.xxhash64(text), 1).alias("key"),
    ).write.parquet(path)
    rows = spark.read.parquet(path)
    groups = rows.groupBy("key").agg(F.sum("size").alias("bytes"))
    total, count = rows.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()

    alone, left, rest = {}, shards, total
    for key, size in groups.where(F.col("bytes") * shards > total).orderBy(F.desc("bytes"), "key").collect():  # under `shards` rows
        if left > 1 and size * left > rest:
            left, rest = left - 1, rest - size
            alone[key] = left
    bounds = minimax_bounds(groups.where(~F.col("key").isin(list(alone))) if alone else groups, left)
    shard = sum(((F.col("key") >= b).cast("int") for b in bounds), F.lit(0))
    for key, own in alone.items():
        shard = F.when(F.col("key") == key, own).otherwise(shard)

    blocks = -(-count // ROWS_PER_SLOT_BLOCK) or 1
    placed = rows.withColumns({"shard": shard, "block": F.pmod(F.xxhash64("doc_id", "key"), F.lit(blocks))})
    sizes = placed.groupBy("shard", "block").agg(F.count("*").alias("n"))
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("shard", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    within = F.row_number().over(Window.partitionBy("shard", "block").orderBy("doc_id", "key"))
    return (
        placed.withColumn("within", within)
        .join(offsets, ["shard", "block"])
        .select("doc_id", "size", "text_crc32", "shard", (F.col("offset") + F.col("within") - 1).alias("slot"))
    )
