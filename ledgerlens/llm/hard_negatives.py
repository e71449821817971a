"""Hard negatives for contrastive training, by coordinate pruning.

For an anchor and each of its nearest rows of the same label, a hard negative is
a row of another label that scores nearly as high.  Scores are inner products of
quantised vectors, so they are whole numbers and exact.

All rows are dealt into blocks, and every anchor visits every block.  A block
keeps its rows in buckets of similar length, longest first, each with one sorted
list of normalised values per coordinate.  An anchor that looks for scores from a
threshold on stops at the first bucket too short to reach it.  In the others, the
threshold bounds the angle between anchor and row, and thereby the values that
the row can have in the anchor's largest coordinates.  Only rows within all of
these ranges are scored.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.session import new_run_dir

SCALE = 256
BLOCK_VALUES = 1 << 21
BUCKET_ROWS, BUCKET_RATIO = 4096, 0.9
FOCUS, SEEDS = 4, 64
EXACT = 2.0**53
SLACK = 1e-9  # for the rounding of normalised values and angles


class Bucket(NamedTuple):
    """Rows of similar length: ids, labels, vectors, the same normalised, and per
    coordinate their order and values from low to high."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    unit: np.ndarray
    order: np.ndarray
    values: np.ndarray
    longest: float
    largest: float


def buckets(ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> list[Bucket]:
    """Cut the rows into buckets by length, longest first."""
    lengths = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
    by_length = np.argsort(-lengths, kind="stable")
    falling, low, out = -lengths[by_length], 0, []
    while low < len(by_length):
        high = min(low + BUCKET_ROWS, int(np.searchsorted(falling, BUCKET_RATIO * falling[low], "right")))
        rows = by_length[low:high]
        unit = vectors[rows] / np.maximum(lengths[rows], 1e-300)[:, None]
        order = np.argsort(unit, axis=0)
        largest = float(np.abs(vectors[rows]).max(initial=0))
        out.append(Bucket(ids[rows], labels[rows], vectors[rows], unit, order, np.take_along_axis(unit, order, 0), -falling[low], largest))
        low = high
    return out


class Probe:
    """One anchor's search through the buckets of a block."""

    def __init__(self, vector: np.ndarray):
        self.vector, self.length = vector, float(np.sqrt(vector @ vector))
        self.unit = vector / max(self.length, 1e-300)
        self.focus = np.argsort(-np.abs(vector), kind="stable")[:FOCUS]

    def scores(self, bucket: Bucket, rows: np.ndarray | slice) -> np.ndarray:
        """Exact inner products; numbers too large for floating point are multiplied as Python integers."""
        vectors, largest = bucket.vectors[rows], float(np.abs(self.vector).max(initial=0))
        if len(self.vector) * largest * bucket.largest < EXACT:
            return (vectors @ self.vector).astype(np.int64)
        whole = np.frompyfunc(int, 1, 1)
        return np.array([sum(a * b) for a, b in ((whole(v), whole(self.vector)) for v in vectors)], object)

    def seeds(self, bucket: Bucket) -> np.ndarray:
        """Rows with the most extreme values in the anchor's largest coordinate, on the anchor's side."""
        ends = bucket.order[:, self.focus[0]] if len(self.focus) else np.zeros(0, np.int64)
        return ends[-SEEDS:] if len(self.focus) and self.vector[self.focus[0]] > 0 else ends[:SEEDS]

    def candidates(self, bucket: Bucket, threshold: float) -> np.ndarray | slice | None:
        """Rows of the bucket that can score ``threshold`` or more; None if no later bucket has any."""
        reach = self.length * bucket.longest * (1 + SLACK)
        if threshold <= 0 or not len(self.focus):
            return slice(None)
        if threshold > reach:
            return None
        # A row lies within `angle` of the anchor, so its angle to an axis differs from the anchor's by no more.
        angle = np.arccos(threshold / reach)
        axis = np.arccos(np.clip(self.unit[self.focus], -1, 1))
        low = np.cos(np.minimum(axis + angle, np.pi)) - SLACK
        high = np.cos(np.maximum(axis - angle, 0)) + SLACK
        begin = [int(np.searchsorted(bucket.values[:, f], x, "left")) for f, x in zip(self.focus, low, strict=True)]
        end = [int(np.searchsorted(bucket.values[:, f], x, "right")) for f, x in zip(self.focus, high, strict=True)]
        sizes = np.subtract(end, begin)
        narrow = np.flatnonzero(sizes < len(bucket.ids))
        if not len(narrow):
            return slice(None)
        first, *others = narrow[np.argsort(sizes[narrow])]
        rows = bucket.order[begin[first] : end[first], self.focus[first]]
        for i in others:
            value = bucket.unit[rows, self.focus[i]]
            rows = rows[(value >= low[i]) & (value <= high[i])]
        return rows


def _best(ids: np.ndarray, scores: np.ndarray, count: int) -> np.ndarray:
    """Positions of the highest scores, ties by smaller id."""
    return np.lexsort((ids, -scores))[:count]


def nearest_of_label(index: list[Bucket], anchor: int, label: int, vector: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the anchor's ``count`` best other rows of its label."""
    probe, threshold = Probe(vector), -np.inf
    ids, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
    wanted = lambda bucket, rows: (bucket.labels[rows] == label) & (bucket.ids[rows] != anchor)
    if index:
        seeds = probe.seeds(index[0])
        seeds = seeds[wanted(index[0], seeds)]
        if len(seeds) >= count:
            threshold = float(np.sort(probe.scores(index[0], seeds))[-count])
    for bucket in index:
        if (rows := probe.candidates(bucket, threshold)) is None:
            break
        rows = np.arange(len(bucket.ids))[rows]
        rows = rows[wanted(bucket, rows)]
        ids, scores = np.append(ids, bucket.ids[rows]), np.append(scores, probe.scores(bucket, rows))
        best = _best(ids, scores, count)
        ids, scores = ids[best], scores[best]
        if len(ids) == count:
            threshold = max(threshold, float(scores[-1]))
    return ids, scores


def negatives_below(
    index: list[Bucket], label: int, vector: np.ndarray, positives: list[int], band: tuple[int, int], count: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each positive score, ids and scores of the best ``count`` rows of other
    labels between the percentages ``band`` of it."""
    bands = [(band[0] * p, band[1] * p) for p in positives]
    found: list[tuple[np.ndarray, np.ndarray]] = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in bands]
    open_bands = [low for low, high in bands if low <= high]
    if not open_bands:
        return found
    probe = Probe(vector)
    for bucket in index:
        if (rows := probe.candidates(bucket, min(open_bands) / 100)) is None:
            break
        scores, ids = probe.scores(bucket, rows), bucket.ids[rows]
        other = bucket.labels[rows] != label
        for i, (low, high) in enumerate(bands):
            inside = np.flatnonzero(other & (100 * scores >= low) & (100 * scores <= high))
            if len(inside):
                all_ids, all_scores = np.append(found[i][0], ids[inside]), np.append(found[i][1], scores[inside])
                best = _best(all_ids, all_scores, count)
                found[i] = all_ids[best], all_scores[best]
    return found


def _vectors(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions and quantised vectors of the batch's rows, by number of dimensions."""
    column = batch.column("vector")
    offsets = column.offsets.to_numpy()
    sizes, values = np.diff(offsets), np.floor(column.values.to_numpy().astype(np.float64) * SCALE)
    for size in np.unique(sizes).tolist():
        rows = np.flatnonzero(sizes == size)
        yield rows, values[offsets[rows][:, None] + np.arange(size)]


def _index(batches: list[pa.RecordBatch]) -> dict[int, list[Bucket]]:
    """Buckets of a block's rows, by number of dimensions; the first of rows with equal ids counts."""
    if not batches:
        return {}
    table = pa.Table.from_batches(batches).combine_chunks().to_batches()[0]
    ids, labels = table.column("vec_id").to_numpy(), table.column("label").to_numpy()
    first = np.diff(ids, prepend=ids[0] - 1) != 0
    return {v.shape[1]: buckets(ids[rows[first[rows]]], labels[rows[first[rows]]], v[first[rows]]) for rows, v in _vectors(table)}


def _visits(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict[int, list[Bucket]], pa.RecordBatch]]:
    """Each batch of probes with the index of its block; rows come before the probes of their block."""
    block, rows, index = None, [], None
    for batch in batches:
        blocks, probes = batch.column("block").to_numpy(), batch.column("probe").to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero((np.diff(blocks) != 0) | (np.diff(probes.astype(int)) != 0)) + 1
        for low, high in zip([0, *cuts], [*cuts, len(blocks)], strict=True):
            if low == high:
                continue
            if blocks[low] != block:
                block, rows, index = blocks[low], [], None
            part = batch.slice(low, high - low)
            if not probes[low]:
                rows.append(part)
                continue
            if index is None:
                index, rows = _index(rows), []
            yield index, part


def _first(found: DataFrame, by: list[str], id_col: str, score: str, count: int) -> DataFrame:
    """The best ``count`` rows per key with their ``rank``; Spark drops the others before it shuffles."""
    order = Window.partitionBy(*by).orderBy(F.desc(score), id_col)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5, band: tuple[int, int] = (80, 100)) -> DataFrame:
    """Hard negatives of the rows of ``vectors`` (vec_id, embedding, label) for which ``anchors`` holds.

    An anchor's positives are its best ``positives`` other rows of the same
    label.  For each, the best ``negatives`` rows of other labels are returned
    whose scores lie between the percentages ``band`` of the positive's:
    ``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score``.  Higher scores come first, ties by smaller id.

    Rows with a null id, label or vector, or with a component that is null or
    not finite take no part.  Of rows that share an id the one with the
    smallest label and vector counts.  Vectors of different lengths don't meet.  Scores
    must fit into 64 bits.  An empty table gives an empty result; other columns
    are ignored.
    """
    spark, path = vectors.sparkSession, new_run_dir(vectors.sparkSession, "hard_negatives")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    valid = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & finite)
    valid.select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), F.col("embedding").alias("vector"), anchors.alias("anchor")
    ).write.parquet(f"{path}/rows")
    stored = spark.read.parquet(f"{path}/rows")
    values = stored.agg(F.sum(F.size("vector"))).first()[0] or 0
    blocks = max(2 * spark.sparkContext.defaultParallelism, -(-values // BLOCK_VALUES))

    goal = "array<struct<positive_id: long, positive_score: long>>"
    block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")
    rows = stored.select(block.alias("block"), F.lit(False).alias("probe"), "vec_id", "label", "vector", F.lit(None).cast(goal).alias("positives"))
    first = stored.where("anchor").groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.*")

    def visit(probes: DataFrame) -> DataFrame:
        """Rows and probes, each probe once per block and after the block's rows."""
        everywhere = probes.select(F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), F.lit(True).alias("probe"), "vec_id", "label", "vector", "positives")
        return rows.unionByName(everywhere).repartition(blocks, "block").sortWithinPartitions("block", "probe", "vec_id", "label", "vector")

    def find_positives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for index, batch in _visits(batches):
            ids, labels = batch.column("vec_id").to_pylist(), batch.column("label").to_pylist()
            for at, queries in _vectors(batch):
                found = [(ids[i], *nearest_of_label(index.get(len(q), []), ids[i], labels[i], q, positives)) for i, q in zip(at.tolist(), queries, strict=True)]
                out = [(anchor, *pair) for anchor, near, scores in found for pair in zip(near.tolist(), scores.tolist(), strict=True)]
                yield _batch(out, ["anchor_id", "positive_id", "positive_score"])

    def find_negatives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for index, batch in _visits(batches):
            ids, labels, goals = (batch.column(c).to_pylist() for c in ("vec_id", "label", "positives"))
            for at, queries in _vectors(batch):
                out = []
                for i, q in zip(at.tolist(), queries, strict=True):
                    scores = [g["positive_score"] for g in goals[i]]
                    found = negatives_below(index.get(len(q), []), labels[i], q, scores, band, negatives)
                    for g, (near, own) in zip(goals[i], found, strict=True):
                        out += [(ids[i], g["positive_id"], g["positive_score"], *pair) for pair in zip(near.tolist(), own.tolist(), strict=True)]
                yield _batch(out, ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])

    found = visit(first.withColumn("positives", F.lit(None).cast(goal))).mapInArrow(find_positives, "anchor_id long, positive_id long, positive_score long")
    chosen = _first(found, ["anchor_id"], "positive_id", "positive_score", positives)
    chosen.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives")).write.parquet(f"{path}/positives")
    probes = first.join(spark.read.parquet(f"{path}/positives"), "vec_id")
    schema = "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"
    best = _first(visit(probes).mapInArrow(find_negatives, schema), ["anchor_id", "positive_id"], "negative_id", "negative_score", negatives)
    return best.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def _batch(rows: list[tuple[int, ...]], names: list[str]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[] for _ in names]
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)
