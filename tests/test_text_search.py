"""Searches of the stored index find what reading every text finds."""

from __future__ import annotations

import random
from pathlib import Path

from ledgerlens.functions.text import matches_keyword
from ledgerlens.operators import text_search as ts

ALPHABET = ["a", "b", "A", " ", "\n", "№", "%", "_", "\\", "\U0001f600"]


def test_index_equals_full_scan(spark, scratch_dir):
    rng = random.Random(7)
    word = lambda n: "".join(rng.choices(ALPHABET[:6] * 3 + ALPHABET, k=n))
    texts = [(i, word(rng.randint(0, 30))) for i in range(1500)] + [(2000, None), (2001, "  "), (2002, "ab" * 3000)]
    table = spark.createDataFrame(texts + texts[:100], "payment_id long, ground string")
    keywords = {word(rng.choice([1, 2, 3, 4, 5, 7])) for _ in range(40)}
    keywords |= {"%", "_", "", " ", "___", "%_%", "a_", "_a", "a%_", "_%b", "a%_%b", "a_b", "ab__a", "a%a%a", "aba%bab", "\\", "№7", "ab%%b", "__%__"}
    first = table.where("payment_id < 900")
    ts.add_texts(first, f"{scratch_dir}/index")
    ts.add_texts(table.where("payment_id >= 700"), f"{scratch_dir}/index")
    asked = sorted(keywords)
    got = {k: set() for k in asked}
    rows = ts.search(spark, f"{scratch_dir}/index", asked).collect()
    assert len(rows) == len(set(rows))
    for r in rows:
        got[r.keyword].add(r.payment_id)
    flags = table.distinct().select("payment_id", *[matches_keyword("ground", k).alias(f"k{i}") for i, k in enumerate(asked)]).collect()
    for i, keyword in enumerate(asked):
        assert got[keyword] == {r.payment_id for r in flags if r[f"k{i}"]}, repr(keyword)


def test_files_hold_whole_texts_sorted_by_piece(spark, scratch_dir, monkeypatch):
    """Texts, not their pieces, are dealt to the files, whose number grows with the texts."""
    monkeypatch.setattr(ts, "PIECES_PER_FILE", 500)
    rows = [(i, f"payment {i} of invoice {i * 7}") for i in range(100)] * 2 + [(1000, None), (1001, " ")]
    ts.add_texts(spark.createDataFrame(rows, "payment_id long, ground string"), f"{scratch_dir}/index")
    files = {}
    for path in Path(f"{scratch_dir}/index").glob("*.parquet"):
        files[path] = [(r.piece, r.payment_id, r.at) for r in spark.read.parquet(str(path)).coalesce(1).collect()]
        assert files[path] == sorted(files[path])
    assert len([f for f in files.values() if f]) > 5
    assert sum(len({payment for _, payment, _ in f}) for f in files.values()) == 100
    assert sum(map(len, files.values())) == sum(len(text.replace(" ", "")) for _, text in rows[:100])


def test_no_texts_give_an_index_without_hits(spark, scratch_dir):
    for rows in ([], [(None, None), (1, None), (2, "  ")]):
        ts.add_texts(spark.createDataFrame(rows, "payment_id long, ground string"), f"{scratch_dir}/index")
    assert ts.search(spark, f"{scratch_dir}/index", ["a", "%"]).collect() == []


def test_searches_read_only_their_pieces(spark, scratch_dir):
    """The pieces' names reach the scan, where file statistics skip the others."""
    from tests.test_plans import plan_text

    ts.add_texts(spark.createDataFrame([(1, "возврат займа")], "payment_id long, ground string"), f"{scratch_dir}/index")
    text = plan_text(ts.search(spark, f"{scratch_dir}/index", ["врат"]))
    assert "PushedFilters: [Or(EqualTo(piece,вра),EqualTo(piece,рат))]" in text or "PushedFilters: [Or(EqualTo(piece,рат),EqualTo(piece,вра))]" in text
