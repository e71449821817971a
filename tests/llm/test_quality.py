import base64
import random
import re
from collections import Counter

from ledgerlens.llm.jobs import quality_by_compression
from ledgerlens.llm.quality import CompressionRules, compression_filter, fit_limits, keep_good, length_band
from tests.llm.odd_texts import ODD, documents


def counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    seen = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    failed = len(words) < 10 or 100 * len(covered) > 20 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered), failed


def test_counts_match_a_plain_count(spark):
    rng = random.Random(5)
    texts = ODD + [" ".join(rng.choice(["a", "bé", "c#", "d\n", "<e>"]) for _ in range(rng.randint(1, 120))) for _ in range(60)]
    rows = compression_filter(documents(spark, texts), CompressionRules()).collect()
    assert {r.doc_id: tuple(r[1:7]) for r in rows} == {i: counts(t) for i, t in enumerate(texts, 1)}
    assert not any(r.kept for r in rows if r.base_failed)


def test_repetitive_and_incompressible_texts_go(spark):
    rng = random.Random(3)
    prose = [" ".join("".join(rng.choice(["an", "the", "ou", "st", "er", "li"]) for _ in range(rng.randint(1, 4))) for _ in range(400)) for _ in range(300)]
    varied = " ".join(f"ab{i % 7} again" for i in range(2000))  # repeats at a distance the word windows also see
    noise = " ".join("".join(chr(rng.randint(0x4E00, 0x9000)) for _ in range(9)) for _ in range(300))
    docs = documents(spark, [*prose, varied, noise])
    labels = docs.selectExpr("doc_id", "1 as quality").where("doc_id <= 300")
    limits = fit_limits(docs, labels)
    assert limits
    kept = {r.doc_id for r in keep_good(docs, CompressionRules(limits)).collect()}
    assert kept <= set(range(1, 301)) and len(kept) >= 297


def test_end_of_a_text_is_judged(spark):
    rng = random.Random(4)
    good = " ".join("".join(rng.choice(["an", "the", "ou", "st", "er", "li", "qua", "mo", "ck", "e"]) for _ in range(rng.randint(1, 4))) for _ in range(3000))
    encoded = base64.b64encode(rng.randbytes(3072)).decode()  # made up for the test
    limits = {length_band(n): (0.2, 0.7) for n in (4096, 8192, 12288)}
    texts = [good[:8192], good[:4096] + encoded, good[:8192] + encoded, good[:4097] + encoded[1:]]
    rows = sorted(compression_filter(documents(spark, texts), CompressionRules(limits)).collect())
    assert [r.bad_chunks for r in rows] == [0, 1 / 2, 1 / 3, 1 / 2]
    assert [r.kept for r in rows] == [True, False, False, False]


def test_verdict_does_not_depend_on_the_number_of_labels(spark, scratch_dir):
    rng = random.Random(6)
    parts = ["an", "the", "ou", "st", "er", "li"]
    word = lambda odd: "".join(rng.choice(parts) if rng.random() > odd else chr(rng.randint(97, 122)) for _ in range(rng.randint(1, 5)))
    docs = documents(spark, [" ".join(word(0.0 if i < 300 else (i - 300) / 50) for _ in range(400)) for i in range(350)])
    kept = []
    for labelled in (10, 300):
        folder = f"{scratch_dir}/{labelled}"
        docs.write.parquet(f"{folder}/documents.parquet")
        docs.selectExpr("doc_id", "1 as quality").where(f"doc_id <= {labelled}").write.parquet(f"{folder}/labels.parquet")
        kept.append({r.doc_id for r in quality_by_compression(spark, folder).collect() if r.kept})
    assert kept[0] == kept[1] and 0 < len(kept[0]) < 350


def test_empty_table_and_columns(spark):
    docs = documents(spark, ["x"]).where("false")
    assert compression_filter(docs, CompressionRules(fit_limits(docs, docs.selectExpr("doc_id", "1 as quality")))).count() == 0
    assert keep_good(docs, CompressionRules()).columns == docs.columns
