import hashlib
import random
import re

from ledgerlens.llm.repeated_passages import lost_windows, remove_repeated_passages
from tests.llm.odd_texts import ODD, documents


def plain(texts, window):
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    first = {}
    for i, w in enumerate(words):
        for k in range(len(w) - window + 1):
            first.setdefault(tuple(w[k : k + window]), i)
    out = {}
    for i, w in enumerate(words):
        gone = {k + j for k in range(len(w) - window + 1) if first[tuple(w[k : k + window])] < i for j in range(window)}
        kept = " ".join(x for k, x in enumerate(w) if k not in gone)
        out[i + 1] = (len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest())
    return out


def test_removal_matches_all_windows(spark):
    rng = random.Random(21)
    fresh = lambda n: [f"é{rng.randrange(10**6)}" for _ in range(n)]
    shared = [fresh(rng.randint(45, 160)) for _ in range(12)] + [["tick"] * 70, ["a", "b"] * 60]
    texts = list(ODD)
    for _ in range(220):
        words = []
        for _ in range(rng.randint(1, 4)):
            part = rng.choice(shared)
            cut = rng.randrange(0, 30)
            words += fresh(rng.randint(0, 60)) + (part if rng.random() < 0.5 else part[cut:])
        texts.append(rng.choice([" ", "\n", "  "]).join(words))
    texts += texts[20:60]
    rows = remove_repeated_passages(documents(spark, texts)).collect()
    assert len(rows) == len(texts)
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in rows} == plain(texts, 50)
    assert any(0 < r.n_removed < r.n_words for r in rows)


def test_common_and_rare_passages_have_the_same_owners(spark):
    rng = random.Random(4)
    rows = [(7, rng.randrange(50, 999), k) for k in range(300)] + [(rng.randrange(100, 200), rng.randrange(999), k) for k in range(300)]
    first = {}
    for passage, doc, _ in rows:
        first[passage] = min(doc, first.get(passage, doc))
    passages = spark.createDataFrame(rows, "passage long, doc_id long, start int")
    want = sorted(r for r in rows if r[1] > first[r[0]])
    for common in (1, 10, 10_000):  # none, one and all of them common
        assert sorted(tuple(r) for r in lost_windows(passages, common).collect()) == want


def test_null_ids_repeated_rows_and_no_rows(spark):
    text = " ".join(f"w{i}" for i in range(80))
    docs = spark.createDataFrame([(3, text), (3, text), (None, text), (5, "x " + text), (None, None)], "doc_id long, text string")
    rows = sorted((r.doc_id or 0, r.n_removed) for r in remove_repeated_passages(docs).collect())
    assert rows == [(0, 0), (0, 0), (3, 0), (3, 0), (5, 80)]
    assert remove_repeated_passages(docs.where("false")).count() == 0
