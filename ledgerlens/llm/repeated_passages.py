"""Removal of passages that an earlier document already has.

A passage is any run of ``window`` consecutive words.  Its words are removed
from a document if the same run also starts in a document with a smaller id.

1. Every window of a text selects one short phrase, the one of smallest hash.
   Equal windows select equal phrases, so a window can only recur if its phrase
   is selected in two different texts.  This confirms the recurring phrases.
2. Texts with recurring phrases are dealt out to tasks.  Each task compiles the
   phrases of its share into an Aho-Corasick automaton and streams its texts
   through it, which locates every occurrence.
3. Only windows around an occurrence are compared across documents, by hash.
   The smallest document of each owns it, the others lose the words.  The owners
   of very common passages are broadcast, so no task reads all their windows.

Texts equal word by word are one text throughout: the smallest id owns it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.words import WordTable, run_hashes, slices, text_bytes, word_table
from ledgerlens.session import new_run_dir

WINDOW, PHRASE = 50, 8
#: A passage in over one of this many located windows is common; so there are fewer common passages than this.
COMMON = 1_000

#: One table for all that the first pass finds: texts (document, text id, words, hash of all words) and phrases (phrase, text id).
_ROW = "x long, text_id long, n_words long, all_sha256 string"


def _text_ids(table: WordTable) -> np.ndarray:
    """A 63-bit digest of each text's sequence of words."""
    raw = memoryview(table.hashes.tobytes())
    return np.array([xxhash.xxh3_64_intdigest(raw[8 * a : 8 * b]) >> 1 for a, b in zip(table.first[:-1].tolist(), table.first[1:].tolist(), strict=True)], np.int64)


def selected_phrases(table: WordTable, window: int, phrase: int) -> tuple[np.ndarray, np.ndarray]:
    """The phrase that each window selects: number of the text and hash, each pair once."""
    at, _ = table.windows(window)
    if not len(at):
        return at, np.zeros(0, np.int64)
    least, span, reach = run_hashes(table.hashes, phrase) >> np.uint64(1), 1, window - phrase + 1
    while span * 2 <= reach:
        least, span = np.minimum(least[:-span], least[span:]), span * 2
    values = np.minimum(least[at], least[at + reach - span]).view(np.int64)
    new = np.append(True, (values[1:] != values[:-1]) | (table.doc[at][1:] != table.doc[at][:-1]))
    pairs = np.unique(np.column_stack([table.doc[at][new], values[new]]), axis=0)
    return pairs[:, 0], pairs[:, 1]


def _first_pass(window: int, phrase: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            table = word_table(text_bytes(batch))
            ids, counts = _text_ids(table), np.diff(table.first)
            sha = [hashlib.sha256(b" ".join(table.words(a, b))).hexdigest() for a, b in zip(table.first[:-1].tolist(), table.first[1:].tolist(), strict=True)]
            names = ["x", "text_id", "n_words", "all_sha256"]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(ids), pa.array(counts, pa.int64()), pa.array(sha, pa.string())], names)
            doc, hashes = selected_phrases(table, window, phrase)
            none = len(doc)
            yield pa.RecordBatch.from_arrays([pa.array(hashes, pa.int64()), pa.array(ids[doc], pa.int64()), pa.nulls(none, pa.int64()), pa.nulls(none, pa.string())], names)

    return run


def phrase_automaton(table: WordTable, wanted: np.ndarray, phrase: int) -> ahocorasick.Automaton:
    """An automaton over the texts of those phrases of the table whose hash is wanted."""
    at, hashes = table.windows(phrase)
    _, where = np.unique(hashes, return_index=True)
    where = where[np.isin(hashes[where] >> np.uint64(1), wanted.astype(np.uint64))]
    automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
    for start in at[where].tolist():
        automaton.add_word(_line(table.words(start, start + phrase)))
    automaton.make_automaton()
    return automaton


def _line(words: list[bytes]) -> str:
    """Words between single spaces, one character per byte."""
    return (b" " + b" ".join(words) + b" ").decode("latin-1")


def windows_at_phrases(table: WordTable, automaton: ahocorasick.Automaton, window: int, phrase: int) -> np.ndarray:
    """First words of all windows that contain an occurrence of a phrase."""
    near = np.zeros(len(table.hashes) + 1, np.int64)
    for begin, end in zip(table.first[:-1].tolist(), table.first[1:].tolist(), strict=True):
        if end - begin >= window and len(automaton):
            ends = np.array([at for at, _ in automaton.iter(_line(table.words(begin, end)))], np.int64)
            after = np.cumsum(table.ends[begin:end] - table.starts[begin:end] + 1)  # position of the space after each word
            first = begin + np.searchsorted(after, ends) - phrase + 1
            np.add.at(near, np.maximum(begin, first + phrase - window), 1)
            np.add.at(near, first + 1, -1)
    at, _ = table.windows(window)
    return at[np.cumsum(near)[at] > 0]


def _own_words(batch: pa.RecordBatch) -> tuple[pa.RecordBatch, WordTable]:
    """The rows whose text is the one that ``text_id`` names (a repeated ``doc_id`` may bring another), and their words."""
    table = word_table(text_bytes(batch))
    same = _text_ids(table) == batch.column("text_id").to_numpy()
    if same.all():
        return batch, table
    batch = batch.filter(pa.array(same))
    return batch, word_table(text_bytes(batch))


def _locate(window: int, phrase: int):
    """Texts with their recurring phrases to the windows around every occurrence."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            batch, table = _own_words(batch)
            wanted = np.unique(batch.column("phrases").flatten().to_numpy(zero_copy_only=False))
            at = windows_at_phrases(table, phrase_automaton(table, wanted, phrase), window, phrase)
            doc = table.doc[at]
            hashes = run_hashes(table.hashes, window)[at] if len(at) else np.zeros(0, np.uint64)
            pick = lambda name: batch.column(name).take(pa.array(doc))
            start = pa.array(at - table.first[doc], pa.int32())
            yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pick("doc_id"), pick("text_id"), start], ["passage", "doc_id", "text_id", "start"])

    return run


def _remove(window: int):
    """Texts with the first words of lost windows to what is left of them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            batch, table = _own_words(batch)
            removed, kept = [], []
            for i, starts in enumerate(batch.column("starts")):
                begin, end = int(table.first[i]), int(table.first[i + 1])
                cover = np.zeros(end - begin + 1, np.int64)
                at = starts.values.to_numpy()
                np.add.at(cover, at, 1)
                np.add.at(cover, at + window, -1)
                stays = np.cumsum(cover)[:-1] == 0
                removed.append(int((~stays).sum()))
                words = table.words(begin, end)
                kept.append(b" ".join(words[k] for k in np.flatnonzero(stays).tolist()))
            columns = [batch.column("text_id"), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["text_id", "n_removed", "kept_text"])

    return run


def lost_windows(passages: DataFrame, common: int = COMMON) -> DataFrame:
    """The rows of ``passages`` (passage, doc_id, ...) whose passage a smaller document has too.

    ``passages`` is read several times and should be stored.
    """
    owners = passages.groupBy("passage").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), F.count("*").alias("n")).where("first < last")
    often = F.broadcast(owners.where(F.col("n") * common > passages.count()).select("passage", "first"))
    rare = passages.join(often, "passage", "left_anti").join(owners.select("passage", "first"), "passage")
    return passages.join(often, "passage").unionByName(rare).where("doc_id > first").drop("first")


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW, phrase: int = PHRASE) -> DataFrame:
    """``doc_id, n_words, n_removed, kept_sha256, kept_text`` for every document.

    ``kept_text`` has the words that stay, joined by one space; it is null
    where nothing is removed.  ``kept_sha256`` is the hash of these words in
    either case.  A null text has no words.  Rows with a null id neither lose
    words nor take them from others; repeated rows are reported alike; an
    empty table gives an empty result; other columns are ignored.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "repeated_passages")

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.schema(frame.schema).parquet(f"{folder}/{name}")

    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    found = stored(source.mapInArrow(_first_pass(window, phrase), _ROW), "found")
    texts = found.where("n_words is not null").withColumnRenamed("x", "doc_id")
    phrases = found.where("n_words is null").select(F.col("x").alias("phrase"), "text_id")
    owners = texts.where("doc_id is not null").groupBy("text_id").agg(F.min("doc_id").alias("owner"))

    recurring = phrases.groupBy("phrase").agg(F.min("text_id").alias("a"), F.max("text_id").alias("b")).where("a < b")
    wanted = phrases.join(recurring, "phrase", "left_semi").groupBy("text_id").agg(F.collect_set("phrase").alias("phrases"))
    wanted = wanted.join(owners, "text_id").select("text_id", F.col("owner").alias("doc_id"), "phrases")
    affected = stored(source.join(wanted, "doc_id"), "affected")

    passages = stored(affected.mapInArrow(_locate(window, phrase), "passage long, doc_id long, text_id long, start int"), "passages")
    lost = lost_windows(passages).groupBy("text_id").agg(F.collect_set("start").alias("starts"))
    left = affected.select("text_id", "text").join(lost, "text_id").mapInArrow(_remove(window), "text_id long, n_removed long, kept_text string").distinct()

    copy = F.coalesce((F.col("doc_id") > F.col("owner")) & (F.col("n_words") >= window), F.lit(False))
    own = F.col("doc_id").isNotNull() & F.col("n_removed").isNotNull()
    kept = F.when(copy, F.lit("")).when(own, F.col("kept_text"))
    return (
        texts.join(owners, "text_id", "left")
        .join(left, "text_id", "left")
        .select(
            "doc_id",
            "n_words",
            F.when(copy, F.col("n_words")).when(own, F.col("n_removed")).otherwise(F.lit(0)).cast("long").alias("n_removed"),
            F.coalesce(F.sha2(kept, 256), F.col("all_sha256")).alias("kept_sha256"),
            kept.alias("kept_text"),
        )
    )
