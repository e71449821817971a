import random
import tracemalloc
from collections import Counter
from functools import lru_cache

import numpy as np

from ledgerlens.llm import decontamination as dc
from ledgerlens.llm.decontamination import contaminated, covered, drop_contaminated
from tests.llm.odd_texts import ODD, documents


def test_common_subsequence():
    @lru_cache(None)
    def longest(a, b):
        if not a or not b:
            return 0
        return 1 + longest(a[1:], b[1:]) if a[0] == b[0] else max(longest(a[1:], b), longest(a, b[1:]))

    rng = random.Random(1)
    for _ in range(100):
        a, b = (tuple(rng.randrange(5) for _ in range(rng.randint(1, 12))) for _ in range(2))
        assert covered(np.array(a), np.array(b)) == longest(a, b) / len(a)


def test_verbatim_and_paraphrased_items_are_found(spark):
    rng = random.Random(2)
    common = ["the", "of", "and", "to", "in", "is", "that", "was"]
    prose = lambda n: [rng.choice(common) if rng.random() < 0.4 else f"w{int(20000 * rng.random() ** 2)}" for _ in range(n)]
    items = [" ".join(prose(rng.randint(18, 60))) for _ in range(60)]
    texts, want = list(ODD), set()
    for i in range(700):
        words = prose(rng.randint(20, 300))
        if i % 5 == 0:
            item = rng.randrange(60)
            passage = items[item].split()
            if i % 10 == 0:  # a paraphrase: some words replaced, some left out
                passage = [f"x{rng.randrange(999)}" if rng.random() < 0.08 else w.upper() for w in passage if rng.random() > 0.04]
            at = rng.randrange(len(words))
            words[at:at] = passage
            want.add((len(texts) + 1, item))
        texts.append(" ".join(words))
    docs = documents(spark, texts)
    benchmark = spark.createDataFrame([*enumerate(items), (None, "x y"), (99, None), (98, "")], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in contaminated(docs, benchmark).collect()}
    assert len(found & want) >= 0.97 * len(want)
    assert len(found - want) <= 1
    kept = {r.doc_id for r in drop_contaminated(docs, benchmark).collect()}
    assert kept == set(range(1, len(texts) + 1)) - {d for d, _ in found}


def test_large_benchmark_finds_every_verbatim_copy(spark):
    rng = random.Random(8)
    prose = lambda n: [f"w{int(20000 * rng.random() ** 3)}" for _ in range(n)]
    items = [" ".join(prose(rng.randint(18, 50))) for _ in range(5000)]
    texts = [" ".join([*prose(rng.randint(10, 150)), items[i], *prose(rng.randint(10, 150))]) for i in range(400)]
    benchmark = spark.createDataFrame(list(enumerate(items, 1)), "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in contaminated(documents(spark, texts), benchmark).collect()}
    assert found == {(i, i) for i in range(1, 401)}


def test_sums_by_feature_keep_their_working_arrays_small():
    rng = np.random.default_rng(3)
    feature, step = rng.permutation(np.repeat(np.arange(1000), 100)).astype(np.uint16), np.arange(100_000) // dc.STEP
    feature[:3000] = 7  # one very frequent word
    rows, out = rng.standard_normal((step[-1] + 1, 8)).astype(np.float32), np.zeros((dc.FEATURES, 8), np.float32)
    tracemalloc.start()
    dc._add_by_feature(out, feature, step, rows)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    want = np.zeros(out.shape)
    np.add.at(want, feature, rows[step])
    assert np.allclose(out, want, atol=1e-3)
    assert peak < 10_000_000


def test_norm_of_every_passage():
    rng = random.Random(4)
    table = dc._table([" ".join(f"w{rng.randrange(12)}" for _ in range(n)).encode() for n in (0, 1, 15, 16, 17, 33, 100)])
    feature = (table.hashes % np.uint64(dc.FEATURES)).astype(np.uint16)
    begins, doc, goes_on = dc._steps(table)
    idf = np.random.default_rng(4).random(dc.FEATURES).astype(np.float32)
    step = np.repeat(np.arange(len(begins)), np.diff(np.append(begins, len(feature))))
    passages = [Counter(feature[b : min(b + 2 * dc.STEP, table.first[d + 1])].tolist()) for b, d in zip(begins.tolist(), doc.tolist(), strict=True)]
    want = [sum((float(idf[f]) * n) ** 2 for f, n in words.items()) ** 0.5 for words in passages]
    assert np.allclose(dc._lengths(feature, step, goes_on, idf), want)


def exhaustive(benchmark, texts):
    """Texts and items that the subsequence check confirms, over every passage and item."""
    table, found = dc._table(texts), set()
    common = benchmark.idf[(table.hashes % np.uint64(dc.FEATURES)).astype(np.int64)] < benchmark.common_idf
    for begin, doc in zip(*(x.tolist() for x in dc._steps(table)[:2]), strict=True):
        for item, words in enumerate(benchmark.words):
            low, high = max(table.first[doc], begin - benchmark.reach[item]), min(table.first[doc + 1], begin + 2 * dc.STEP + benchmark.reach[item])
            near = table.hashes[low:high]
            near = near[~common[low:high]] if benchmark.distinctive[item] else near
            least = benchmark.overlap if benchmark.distinctive[item] else dc.ORDINARY_OVERLAP
            if covered(words, near) >= least and covered(words[-benchmark.answer_words :], near) >= benchmark.answer_overlap:
                found.add((doc, benchmark.ids[item]))
    return found


def test_latent_search_finds_paraphrases_and_leaves_scattered_words(spark):
    rng = random.Random(5)
    common = ["the", "of", "and", "to", "in", "is", "that", "was"]
    prose = lambda n: [rng.choice(common) if rng.random() < 0.4 else f"w{int(20000 * rng.random() ** 2)}" for _ in range(n)]
    items = [prose(rng.randint(18, 50)) for _ in range(25)]
    texts = []
    for i in range(200):
        words, item = prose(rng.randint(30, 120)), items[i % 25]
        if i % 4 == 0:  # its words in order, but far apart
            passage = [x for w in item for x in (w, *prose(3))]
        else:  # a paraphrase with up to a third of the words replaced
            passage = [f"x{rng.randrange(9999)}" if rng.random() < rng.choice([0.1, 0.2, 0.33]) else w for w in item]
        at = rng.randrange(len(words))
        texts.append(" ".join([*words[:at], *passage, *words[at:]]))
    rows = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)], "item_id long, text string")
    (benchmark,) = dc.prepare(documents(spark, texts), rows)
    raw = [t.encode() for t in texts]
    everything = exhaustive(benchmark, raw)
    found = {(d, i) for d, i, *_ in benchmark.find(raw)}
    paraphrased = {(d, i) for d, i in everything if d % 4}
    assert len(paraphrased) > 100 and found <= everything
    assert len(found & paraphrased) >= 0.9 * len(paraphrased)
    benchmark.cosine = -1.1  # every passage a candidate: the search decides nothing
    assert {(d, i) for d, i, *_ in benchmark.find(raw)} == everything != found


def test_empty_tables(spark):
    docs = documents(spark, ["some words here"])
    items = spark.createDataFrame([(1, "other words there")], "item_id long, text string")
    assert contaminated(docs.where("false"), items).count() == 0
    assert contaminated(docs, items.where("false")).count() == 0
    assert drop_contaminated(docs, items.where("false")).count() == 1
