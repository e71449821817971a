"""Hard negatives equal an exhaustive search, and pruning skips what cannot match."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import hard_negatives as hn

SCHEMA = "vec_id long, embedding array<float>, label int, rank string"


def plain(rows, is_anchor, positives=5, negatives=5, band=(80, 100)):
    """Score every anchor with every row."""
    rows = {i: ([int(np.floor(np.float64(x) * 256)) for x in v], label) for i, v, label in rows}
    out = set()
    for anchor, (v, label) in rows.items():
        if not is_anchor(anchor):
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, w, strict=True)), i, own) for i, (w, own) in rows.items() if len(w) == len(v) and i != anchor)
        for s, positive, _ in [x for x in scored if x[2] == label][:positives]:
            hard = [x for x in scored if x[2] != label and band[0] * -s <= 100 * -x[0] <= band[1] * -s][:negatives]
            out |= {(anchor, positive, rank, i, -s, -t) for rank, (t, i, _) in enumerate(hard, 1)}
    return out


def _rows(rng, count, dims, spread):
    """Vectors in a few directions, of lengths that differ by ``spread``, with ties and repeated vectors."""
    centres = rng.normal(size=(6, dims))
    vectors = centres[rng.integers(0, 6, count)] + 0.4 * rng.normal(size=(count, dims))
    vectors *= (np.exp(rng.uniform(-spread, spread, count)) / np.linalg.norm(vectors, axis=1))[:, None]
    vectors[count // 2 : count // 2 + 20] = vectors[0]
    return [(i, v.astype(np.float32).tolist(), int(label)) for i, (v, label) in enumerate(zip(vectors, rng.integers(0, 3, count) // 2, strict=True))]


@pytest.mark.parametrize("dims,spread", [(4, 1.5), (16, 0.0), (1, 1.0)])
def test_equals_exhaustive_search(spark, dims, spread):
    rows = _rows(np.random.default_rng(dims), 700, dims, spread)
    odd = [(None, [1.0] * dims, 0, "x"), (9001, None, 0, "x"), (9000, [float("nan")] * dims, 0, "x"), (9010, [float("-inf")] * dims, 1, "x"), (9020, [1.0] * dims, None, "x"), (9030, [None] * dims, 1, "x")]
    apart = [(8000, [0.5] * (dims + 1), 0), (8001, [0.5] * (dims + 1), 0), (8002, [0.5] * (dims + 1), 1), (8010, [], 1), (8011, [0.0] * dims, 1)]
    table = spark.createDataFrame([(*r, "x") for r in rows + rows[:50] + apart] + odd, SCHEMA)
    got = hn.hard_negatives(table, F.col("vec_id") % 10 == 0)
    assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    result = [tuple(r) for r in got.collect()]
    assert len(result) == len(set(result))
    assert set(result) == plain(rows + apart, lambda i: i % 10 == 0)


def test_empty_table_and_no_anchor(spark):
    table = spark.createDataFrame([(1, [1.0], 1, None), (2, [1.0], 2, None)], SCHEMA)
    assert hn.hard_negatives(table.where("false"), F.lit(True)).count() == 0
    assert hn.hard_negatives(table, F.lit(False)).count() == 0
    assert hn.hard_negatives(table, F.lit(True)).count() == 0


def test_pruning_skips_most_rows_and_no_match():
    rng = np.random.default_rng(4)
    vectors = np.floor(rng.normal(size=(20_000, 8)) * np.exp(rng.uniform(-2, 2, 20_000))[:, None] * 100)
    index = hn.buckets(np.arange(20_000), np.zeros(20_000, int), vectors)
    scored = 0
    for query in vectors[:50]:
        scores = vectors @ query
        threshold, found = float(np.sort(scores)[-20]), set()
        probe = hn.Probe(query)
        for bucket in index:
            if (rows := probe.candidates(bucket, threshold)) is None:
                break
            own = probe.scores(bucket, rows)
            scored += len(own)
            found |= set(bucket.ids[rows][own >= threshold].tolist())
        assert found == set(np.flatnonzero(scores >= threshold).tolist())
    assert scored < 0.1 * 50 * len(vectors)


def test_scores_beyond_floating_point_are_exact():
    vectors = np.array([[2.0**30 + 1, 3.0], [2.0**30, 1.0]])
    (bucket,) = hn.buckets(np.arange(2), np.zeros(2, int), vectors)
    scores = hn.Probe(np.array([2.0**30 + 1, 1.0])).scores(bucket, slice(None))
    assert scores.tolist() == [(2**30 + 1) ** 2 + 3, (2**30 + 1) * 2**30 + 1]
