"""The trie of conversations equals one built from plain dictionaries."""

import hashlib
import random
from collections import defaultdict

import pytest

from ledgerlens.llm import conversation_tries as ct

SCHEMA = "conv_id long, turn long, role string, text string, depth int"


def plain(sequences):
    """All nodes by brute force, for conv_id -> turns (role, text)."""
    members = defaultdict(list)
    for conv, turns in sequences.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
    out = set()
    for node, convs in members.items():
        below = [other for other in members if other[: len(node)] == node]
        parent = lambda n: any(len(o) == len(n) + 1 and o[: len(n)] == n for o in below)
        saved = sum((len(members[o]) - 1) * len((o[-1][1] or "").split()) for o in below if o)
        ends = sorted(c for c in convs if len(sequences[c]) == len(node))
        out.add((
            min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs),
            sum(len(o) == len(node) + 1 for o in below), sum(not parent(o) for o in below), saved,
            hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest(),
        ))
    return out


def _nodes(spark, rows, conversations=None):
    trie = ct.conversation_trie(spark.createDataFrame([(*r, 7) for r in rows], SCHEMA), conversations)
    table = ct.with_end_digests(trie).select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
    result = [tuple(r) for r in table.collect()]
    assert len(result) == len(set(result))
    return set(result), trie


@pytest.mark.parametrize("shard_ids,turns", [(ct.SHARD_IDS, 6), (1, 6), (7, 9), (40, 4)])
def test_nodes_equal_a_plain_trie(spark, monkeypatch, shard_ids, turns):
    monkeypatch.setattr(ct, "SHARD_IDS", shard_ids)
    monkeypatch.setattr(ct, "TAIL_BLOCK", 3)
    monkeypatch.setattr(ct, "ID_BLOCK", 4)
    rng = random.Random(shard_ids)
    # made-up turns from a tiny vocabulary, so that beginnings are often shared
    say = lambda: (rng.choice(["user", "assistant"]), rng.choice(["", "a", "a b", "c  d\te"]))
    sequences = {c: [say() if rng.random() < 0.5 else ("user", "a") for _ in range(rng.randint(1, turns))] for c in range(-5, 120)}
    for c in range(40):  # many copies of one conversation, and one that is alone for long
        sequences[500 + c] = sequences[3]
    sequences[900] = [("user", f"only here {i}") for i in range(20)]
    sequences[901] = sequences[902] = []
    rows = [(c, 10 * i, *turn) for c, own in sequences.items() for i, turn in enumerate(own)]
    rng.shuffle(rows)
    got, trie = _nodes(spark, rows, spark.createDataFrame([(c,) for c in [*sequences, 901, None]], "conv_id long"))
    assert got == plain(sequences)
    assert {r.conv_id: r.depth for r in trie.ends.collect()} == {c: len(own) for c, own in sequences.items()}


def test_odd_rows(spark):
    """Null turns come first, null roles and texts are empty, repeated rows are turns, rows without an id are left out."""
    rows = [
        (1, 5, "user", "b"), (1, None, None, None), (2, 0, "", ""), (2, 1, "user", "b"), (2, 1, "user", "b"),
        (3, 1, "us", "er"), (4, 1, "use", "r"), (None, 1, "user", "b"), (5, 1, "user", "x " * 50_000), (6, 1, "user", "x " * 50_000),
    ]
    empty, b = ("", ""), ("user", "b")
    long = ("user", "x " * 50_000)
    assert _nodes(spark, rows)[0] == plain({1: [empty, b], 2: [empty, b, b], 3: [("us", "er")], 4: [("use", "r")], 5: [long], 6: [long]})
    assert _nodes(spark, rows[:1])[0] == plain({1: [b]})


def test_no_conversation(spark):
    assert _nodes(spark, [])[0] == set()


def test_median_order_keeps_the_tree_flat():
    """1,000 first turns in order lead to searches of at most ten steps."""
    tree = ct.TernaryTree()
    for i in ct.medians_first(1000):
        tree.insert([i], [1])
    deepest, level = 0, [tree.equal[0]]
    while level := [n for n in level if n >= 0]:
        deepest, level = deepest + 1, [c for n in level for c in (tree.low[n], tree.high[n])]
    assert deepest == 10 and sorted(ct.medians_first(1000)) == list(range(1000))
