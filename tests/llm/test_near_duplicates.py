import random
import re

import numpy as np

from ledgerlens.llm import near_duplicates as nd
from ledgerlens.operators.components import components
from tests.llm.odd_texts import ODD, documents


def shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def plain_components(texts, size, threshold):
    sets = [shingles(t, size) for t in texts]
    root = list(range(len(texts)))

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= threshold * len(a | sets[j]):
                low, high = sorted((top(i), top(j)))
                root[high] = low
    return {i + 1: (len(s), top(i) + 1) for i, s in enumerate(sets)}


def edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def test_components_match_all_pairs(spark):
    rng = random.Random(11)
    texts = list(ODD)
    for group in range(60):
        words = [f"w{rng.randrange(300)}" for _ in range(rng.randint(6, 250))]
        texts += [edited(rng, words, rng.choice([0, 0, 1, 2, 3, 5, 8])) for _ in range(rng.randint(1, 12))]
    chain = [f"c{i}" for i in range(200)]
    texts += [" ".join(chain[10 * k :] + [f"d{i}" for i in range(10 * k)]) for k in range(12)]  # only neighbours are similar
    rng.shuffle(texts)
    rows = nd.near_duplicates(documents(spark, texts), 4, 80).collect()
    want = plain_components(texts, 4, 80)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == want
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows)


def test_large_cluster_is_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(nd, "BLOCK", 7)
    rng = random.Random(12)
    words = [f"w{i}" for i in range(120)]
    texts = [edited(rng, words, rng.randint(0, 9)) for _ in range(120)]
    rows = nd.near_duplicates(documents(spark, texts), 4, 80).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == plain_components(texts, 4, 80)


def test_pages_of_one_template_part_before_they_are_compared(spark, monkeypatch):
    monkeypatch.setattr(nd, "CROWDED", 100)
    monkeypatch.setattr(nd, "BLOCK", 200)
    compared = []
    blocks = nd._links_in_blocks

    def counted(judged, sizes, threshold):
        compared.append(sizes.agg({"n": "sum"}).first()[0] or 0)
        return blocks(judged, sizes, threshold)

    monkeypatch.setattr(nd, "_links_in_blocks", counted)
    rng = random.Random(5)
    template = [f"t{i}" for i in range(120)]
    texts = [" ".join([*template, *(f"w{rng.randrange(10**7)}" for _ in range(90))]) for _ in range(1500)]
    texts += [edited(rng, t.split(), 2) for t in texts[:40]]
    rng.shuffle(texts)
    rows = nd.near_duplicates(documents(spark, texts), 4, 80).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == plain_components(texts, 4, 80)
    assert sum(r.component_id != r.doc_id for r in rows) == 40
    assert sum(compared) < 100


def test_pairs_at_the_threshold_meet():
    rng = np.random.default_rng(3)
    missed = 0
    for _ in range(300):
        common, a, b = (rng.integers(0, 2**63, n, np.uint64) for n in (160, 20, 20))
        tokens = nd._minwise(np.concatenate([common, a, common, b]), np.array([0, 180, 360]))
        item, node = nd._paths(tokens)
        missed += not np.intersect1d(node[item == 0], node[item == 1]).size
    assert missed <= 1


def test_components_of_a_random_graph(spark):
    rng = random.Random(6)
    edges = [(rng.randrange(400), rng.randrange(400)) for _ in range(260)] + [(i, i + 1) for i in range(1000, 1100)] + [(None, 3), (5, 5)]
    root = {}

    def top(i):
        while root.get(i, i) != i:
            i = root[i]
        return i

    for a, b in edges:
        if a is not None:
            low, high = sorted((top(a), top(b)))
            root[high] = low
    want = {(i, top(i)) for e in edges if e[0] is not None for i in e if top(i) != i}
    assert {tuple(r) for r in components(spark.createDataFrame(edges, "a long, b long")).collect()} == want


def test_stage_keeps_columns_and_handles_no_rows(spark):
    text = " ".join(f"w{i}" for i in range(50))
    docs = documents(spark, [text, text, text + " more", None, "other"])
    docs = docs.withColumn("_id", docs.doc_id).withColumn("_gone", docs.doc_id)
    kept = nd.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [1, 4, 5]
    assert nd.near_duplicates(docs.where("false")).count() == 0


def test_rows_without_id_hide_no_links_and_stay_if_unique(spark):
    rng = random.Random(11)
    rows, clean = [], []
    for group in range(12):
        words = [f"w{rng.randrange(9999)}" for _ in range(200)]
        for k in range(3):
            text = " ".join([*words, f"end{k}"])
            rows.append((None if k == 2 else 2 * group + k, text))
        clean.append(" ".join(f"w{rng.randrange(9999)}" for _ in range(50)))
    docs = spark.createDataFrame(rows + [(None, t) for t in clean], "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in nd.near_duplicates(docs).collect() if r.doc_id is not None}
    assert found == {i: i - i % 2 for i in range(24)}
    left = nd.drop_near_duplicates(docs).collect()
    assert sorted(r.doc_id for r in left if r.doc_id is not None) == list(range(0, 24, 2))
    assert sorted(r.text for r in left if r.doc_id is None) == sorted(clean)
