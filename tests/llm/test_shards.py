import random
import zlib
from collections import Counter, defaultdict

import numpy as np

from ledgerlens.llm.shards import balanced_shards, greedy_cuts, minimax_bounds, smallest_capacity
from tests.llm.odd_texts import ODD, documents


def optimum(sizes, shards):
    """Smallest possible largest part of a contiguous partition, by dynamic programming."""
    total = np.concatenate([[0], np.cumsum(sizes)])
    best = total.astype(float)
    for _ in range(shards - 1):
        best = np.array([min(max(best[j], total[i] - total[j]) for j in range(i + 1)) for i in range(len(total))])
    return int(best[-1])


def test_capacity_is_the_smallest():
    rng = random.Random(2)
    for _ in range(40):
        sizes = np.array([rng.randint(1, 50) for _ in range(rng.randint(1, 40))])
        shards = rng.randint(1, 6)
        capacity = smallest_capacity(sizes, shards)
        assert capacity == optimum(sizes, shards) and len(greedy_cuts(sizes, capacity)) <= shards


def test_bounds_from_sums_equal_those_from_all_groups(spark):
    rng = random.Random(8)
    rows = sorted({(rng.getrandbits(63), rng.randint(1, 1000)) for _ in range(60_000)})
    sizes = np.array([s for _, s in rows])
    want = [rows[end][0] for end in greedy_cuts(sizes, smallest_capacity(sizes, 16))[:-1]]
    assert minimax_bounds(spark.createDataFrame(rows, "key long, bytes long"), 16) == want


def test_every_row_has_a_slot_and_copies_stay_together(spark):
    rng = random.Random(1)
    texts = ODD + ["copy " * 50] * 150 + ["z" * rng.randint(1, 900) + str(i) for i in range(600)]
    rows = balanced_shards(documents(spark, texts)).collect()
    assert sorted(r.doc_id for r in rows) == list(range(1, len(texts) + 1))
    slots, where, size = defaultdict(list), defaultdict(set), Counter()
    for r in rows:
        text = texts[r.doc_id - 1] or ""
        assert r.size == len(text.encode()) + 1 and r.text_crc32 == zlib.crc32(text.encode())
        slots[r.shard].append(r.slot)
        where[text].add(r.shard)
        size[r.shard] += r.size
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and set(slots) <= set(range(16))
    assert all(len(s) == 1 for s in where.values())
    texts_in = Counter(next(iter(s)) for s in where.values())
    shared = [size[s] for s in range(16) if texts_in[s] > 1]
    assert all(16 * size[s] > sum(size.values()) for s in range(16) if texts_in[s] == 1)  # only a group above an even share is alone
    assert len(size) == 16 and max(shared) < 1.05 * sum(shared) / len(shared)


def test_empty_table(spark):
    assert balanced_shards(documents(spark, ["x"]).where("false")).count() == 0
