"""Packing into sequences: every token once, no padding, balanced steps."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from ledgerlens.llm import packing
from tests.llm.odd_texts import ODD, documents


@pytest.mark.parametrize("seed", range(20))
def test_pieces_cover_every_document_once(seed):
    rng = random.Random(seed)
    longest = rng.choice([3, 700, 5000])
    lengths = [rng.randint(1, longest) for _ in range(rng.choice([0, 1, 2, 50, 800]))]
    sequences = packing.pack(lengths)
    pieces = defaultdict(list)
    for sequence in sequences:
        for doc, start, length in sequence:
            assert length > 0
            pieces[doc].append((start, length))
    for doc, n in enumerate(lengths):
        at = 0
        for start, length in sorted(pieces[doc]):
            assert start == at
            at += length
        assert at == n
    sizes = Counter(sum(p[2] for p in s) for s in sequences)
    assert all(size in packing.CONTEXTS or size & (size - 1) == 0 for size in sizes)
    assert all(n == 1 for size, n in sizes.items() if size < packing.CONTEXTS[-1])


def test_short_documents_stay_whole_where_they_fit():
    """Four tiers of documents that fit each other exactly are never cut."""
    lengths = [1000, 24, 500, 12, 250, 6, 120, 8]
    assert sorted(len(s) for s in packing.pack(lengths)) == [2, 2, 2, 2]


def test_steps_hold_equal_numbers_of_tokens():
    rng = random.Random(2)
    sizes = [rng.choice(packing.CONTEXTS) for _ in range(5000)]
    tokens = Counter()
    for size, step in zip(sizes, packing.balanced_steps(sizes), strict=True):
        tokens[step] += size
    assert len(tokens) == round(sum(sizes) / packing.STEP_TOKENS)
    assert max(tokens.values()) - min(tokens.values()) <= 1024


@pytest.mark.parametrize("batch_tokens", [packing.BATCH_TOKENS, 100])
def test_documents_can_be_put_together_again(spark, vocabulary, monkeypatch, batch_tokens):
    monkeypatch.setattr(packing, "BATCH_TOKENS", batch_tokens)
    path = vocabulary("byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        packed = packing.pack_documents(documents(spark, ODD), file.read()).collect()
    tokenizer, own, places = Tokenizer.from_file(path), defaultdict(list), defaultdict(list)
    for row in packed:
        ids = np.frombuffer(row.ids, "<u4").tolist()
        own[row.doc_id].append((row.start, ids, row.doc_tokens))
        places[row.sequence_id, row.context].append((row.offset, len(ids)))
    for doc, text in enumerate(ODD, 1):
        want = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert [i for _, ids, _ in sorted(own[doc]) for i in ids] == want
        assert {n for _, _, n in own[doc]} == {len(want)}
    for (_, context), parts in places.items():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at == context


def test_empty_table_and_missing_ids(spark, vocabulary):
    with open(vocabulary("byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = file.read()
    docs = documents(spark, ["some words", "some words"])
    assert packing.pack_documents(docs.where("false"), definition).count() == 0
    rows = packing.pack_documents(docs.selectExpr("if(doc_id = 1, null, doc_id) as doc_id", "text", "spans as step"), definition).collect()
    assert {r.doc_id for r in rows} == {None, 2}
