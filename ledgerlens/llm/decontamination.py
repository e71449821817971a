"""Benchmark passages in documents, also when paraphrased, by latent semantic retrieval.

Texts are cut into overlapping passages of hashed words weighted by TF-IDF, with
frequencies counted over the whole corpus.  A
randomised SVD of benchmark and corpus passages gives a latent space.  Every
passage of every text is compared with every benchmark item there, and those of
high cosine are the candidates.  A candidate is confirmed if the longest common
subsequence of distinctive words covers enough of the item, and of its last
words, where its answer stands.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.words import WordTable, slices, text_bytes, word_table

FEATURES, LATENT, OVERSAMPLING = 1 << 14, 96, 8
STEP = 16  # words; a passage is two steps long
TASKS_PER_CORE, ROWS_PER_BLOCK = 4, 256
ROWS_AT_ONCE, ROUNDS, FEATURES_PER_PRODUCT = 2048, 256, 64
PARTS_PER_SUM, PASSAGES_PER_PRODUCT = 64, 4096
ITEMS_PER_BLOCK = 5_000
#: Words in over this share of passages are common; an item with fewer distinctive ones must be covered almost wholly.
COMMON_SHARE, LEAST_DISTINCTIVE, ORDINARY_OVERLAP = 0.01, 5, 0.95
_PUNCTUATION = bytes(c if chr(c).isalnum() or c >= 128 or c < 33 else 32 for c in range(256))


def _table(texts: list[bytes | None]) -> WordTable:
    return word_table([t and t.translate(_PUNCTUATION) for t in texts], lower=True)


def _steps(table: WordTable) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word of every step of words, its text, and whether the next step is of the same text."""
    counts = np.diff(table.first)
    steps = -(-counts // STEP)
    doc = np.repeat(np.arange(len(counts)), steps)
    begins = table.first[doc] + STEP * (np.arange(len(doc)) - np.repeat(np.cumsum(steps) - steps, steps))
    return begins, doc, np.append(doc[1:] == doc[:-1], False) if len(doc) else np.zeros(0, bool)


def word_frequencies(docs: DataFrame) -> np.ndarray:
    """How often each feature occurs in all documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(FEATURES, np.int64)
        for batch in slices(batches):
            hashes = _table(text_bytes(batch)).hashes
            counts += np.bincount((hashes % np.uint64(FEATURES)).astype(np.int64), minlength=FEATURES)
        found = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts[found])], ["feature", "n"])

    total = np.zeros(FEATURES, np.int64)
    for row in docs.select(F.col("text").cast("string").alias("text")).mapInArrow(run, "feature long, n long").groupBy("feature").agg(F.sum("n")).collect():
        total[row[0]] = row[1]
    return total


def _lengths(feature: np.ndarray, step: np.ndarray, goes_on: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """TF-IDF norm of every passage."""
    narrow = len(goes_on) * FEATURES < 2**32  # half as wide, twice as fast to sort
    keys = step.astype(np.uint32 if narrow else np.uint64) * FEATURES + feature
    before = np.append(False, goes_on[:-1])[step]  # a step's words are in its own passage and in the one before
    keys = np.concatenate([keys, keys[before] - FEATURES])
    keys.sort()
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    keys, tf = keys[first], np.diff(np.append(first, len(keys)))
    passage = keys // FEATURES
    return np.sqrt(np.bincount(passage.astype(np.int64), (idf[keys - passage * FEATURES] * tf) ** 2))


def _weighted(dense: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Rows of a features x n matrix times their weight, and a row of zeros."""
    return np.vstack([dense * idf[:, None], np.zeros((1, dense.shape[1]), np.float32)]).astype(np.float32)


def _projected(weighted: np.ndarray, feature: np.ndarray, begins: np.ndarray, goes_on: np.ndarray) -> np.ndarray:
    """Sum of the words' rows for each passage, added word by word over as many steps at once as fit a processor's cache."""
    ends = np.append(begins[1:], len(feature))
    feature = np.append(feature, np.full(STEP, FEATURES, feature.dtype))
    out, one = np.empty((len(begins), weighted.shape[1]), np.float32), np.empty((ROWS_AT_ONCE, weighted.shape[1]), np.float32)
    for i in range(0, len(begins), ROWS_AT_ONCE):
        some = slice(i, i + ROWS_AT_ONCE)
        begin, end, sums = begins[some], ends[some], out[some]
        np.take(weighted, feature[begin], axis=0, out=sums, mode="clip")
        for k in range(1, STEP):
            at = np.where(begin + k < end, feature[begin + k], FEATURES)
            sums += np.take(weighted, at, axis=0, out=one[: len(sums)], mode="clip")
    out[:-1] += out[1:] * goes_on[:-1, None]
    return out


def _add_by_feature(out: np.ndarray, feature: np.ndarray, step: np.ndarray, rows: np.ndarray) -> None:
    """Add to each feature's row of ``out`` the rows of the steps in which it occurs.

    The few very frequent features take a matrix product, the others one round for each of their occurrences.
    """
    order = np.argsort(feature, kind="stable")
    step = step[order]
    size = np.bincount(feature, minlength=FEATURES)
    by_size = np.argsort(-size, kind="stable")[: np.count_nonzero(size)]
    at, size = (np.cumsum(size) - size)[by_size], size[by_size]
    frequent = int(np.count_nonzero(size > ROUNDS))
    for i in range(0, frequent, FEATURES_PER_PRODUCT):
        some = range(i, min(i + FEATURES_PER_PRODUCT, frequent))
        times = np.stack([np.bincount(step[at[f] : at[f] + size[f]], minlength=len(rows)) for f in some])
        out[by_size[some]] += times.astype(np.float32) @ rows
    one = np.empty((ROWS_AT_ONCE, rows.shape[1]), np.float32)
    for i in range(frequent, len(size), ROWS_AT_ONCE):
        some = slice(i, i + ROWS_AT_ONCE)
        begin, times = at[some], size[some]
        sums = np.take(rows, step[begin], axis=0)
        for k in range(1, times[0]):
            have = np.count_nonzero(times > k)
            sums[:have] += np.take(rows, step[begin[:have] + k], axis=0, out=one[:have], mode="clip")
        out[by_size[some]] += sums


def _add_product(out: np.ndarray, table: WordTable, idf: np.ndarray, weighted: np.ndarray) -> None:
    """With A the passages as rows of unit length and B the matrix in ``weighted``: add (AB)'AB to a square ``out``, else A'AB without the features' weights."""
    begins, _, goes_on = _steps(table)
    feature = (table.hashes % np.uint64(FEATURES)).astype(np.uint16)
    step = np.repeat(np.arange(len(begins)), np.diff(np.append(begins, len(feature))))
    length = _lengths(feature, step, goes_on, idf).astype(np.float32)[:, None]
    rows = _projected(weighted, feature, begins, goes_on) / length
    if len(out) == rows.shape[1]:
        out += rows.T @ rows
        return
    rows /= length
    rows[1:] += rows[:-1] * goes_on[:-1, None]  # a step's words are in its own passage and in the one before
    _add_by_feature(out, feature, step, rows)


def _summed(key: tuple, table: pa.Table) -> pa.Table:
    """One block of rows of a matrix, added up over some tasks in a fixed order."""
    parts = sorted(zip(table["task"].to_pylist(), table["sums"].to_pylist(), table["passages"].to_pylist(), strict=True))
    total = np.sum([np.frombuffer(sums, np.float32) for _, sums, _ in parts], axis=0, dtype=np.float64).astype(np.float32)
    columns = [pa.array([key[0].as_py()], pa.int32()), pa.array([parts[0][0]], pa.int32()), pa.array([total.tobytes()], pa.binary()), pa.array([sum(n for *_, n in parts)], pa.int64())]
    return pa.table(columns, names=["block", "task", "sums", "passages"])


def latent_space(texts: DataFrame, items: list[bytes], idf: np.ndarray, seed: int = 7) -> np.ndarray:
    """Leading right singular vectors (features x LATENT) of benchmark and corpus passages.

    Benchmark rows are weighted to carry as much as the corpus, so that the
    space represents them.  The first pass over the texts multiplies a random
    matrix by A'A, the second projects A on the range found.  Each task sends
    one partial product in blocks of rows, which are added up by block in two
    steps, so that no group holds the parts of all tasks; few tasks per core keep
    the partial products few.
    """
    spark = texts.sparkSession
    source = texts.select(F.col("text").cast("string").alias("text")).coalesce(TASKS_PER_CORE * spark.sparkContext.defaultParallelism)
    own = _table(items)

    def total(dense: np.ndarray, height: int) -> np.ndarray:
        weighted, shape = _weighted(dense, idf), (height, dense.shape[1])

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            found, passages = np.zeros(shape, np.float32), 0
            for batch in slices(batches, 1 << 20):
                table = _table(text_bytes(batch))
                if len(table.hashes):
                    _add_product(found, table, idf, weighted)
                    passages += len(_steps(table)[0])
            if passages:
                blocks = [found[i : i + ROWS_PER_BLOCK].tobytes() for i in range(0, len(found), ROWS_PER_BLOCK)]
                n, task = len(blocks), TaskContext.get().partitionId()
                columns = [pa.array(range(n), pa.int32()), pa.array([task] * n, pa.int32()), pa.array(blocks, pa.binary()), pa.array([passages] * n, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["block", "task", "sums", "passages"])

        schema = "block int, task int, sums binary, passages long"
        some = source.mapInArrow(run, schema).groupBy("block", F.floor(F.col("task") / PARTS_PER_SUM)).applyInArrow(_summed, schema)
        sums = sorted(some.groupBy("block").applyInArrow(_summed, schema).collect())
        out = np.zeros(shape, np.float32)
        _add_product(out, own, idf, weighted)
        if not sums:
            return out
        corpus = np.frombuffer(b"".join(s.sums for s in sums), np.float32).reshape(shape)
        return corpus + np.float32(sums[0].passages / len(_steps(own)[0])) * out

    start = np.random.default_rng(seed).standard_normal((FEATURES, LATENT + OVERSAMPLING)).astype(np.float32)
    basis = np.linalg.qr(total(start, FEATURES) * idf[:, None])[0].astype(np.float32)
    return (basis @ np.linalg.eigh(total(basis, LATENT + OVERSAMPLING))[1][:, ::-1][:, :LATENT]).astype(np.float32)


class SharedWords:
    """Finds the texts that hold enough of an item's words, in any order, to cover it."""

    def __init__(self, words: list[np.ndarray], least: list[float]):
        sizes = np.array([len(w) for w in words])
        self.least, self.n = np.array(least) * sizes - 1e-9, len(words)
        self.known, word = np.unique(np.concatenate(words), return_inverse=True)
        keys, self.times = np.unique(word * self.n + np.repeat(np.arange(self.n), sizes), return_counts=True)
        self.ends = np.zeros(1 << 20, bool)  # last bits of the known words, to pass over most others quickly
        self.ends[self.known & np.uint64(len(self.ends) - 1)] = True
        word, self.item = np.divmod(keys, self.n)
        self.size = np.bincount(word)
        self.first = np.cumsum(self.size) - self.size

    def pairs(self, table: WordTable) -> tuple[np.ndarray, np.ndarray]:
        """Text and item, in order of texts."""
        likely = np.flatnonzero(self.ends[table.hashes & np.uint64(len(self.ends) - 1)])
        hashes = table.hashes[likely]
        at = np.minimum(np.searchsorted(self.known, hashes), len(self.known) - 1)
        hit = self.known[at] == hashes
        doc, word = np.divmod(np.unique(table.doc[likely[hit]] * len(self.known) + at[hit]), len(self.known))
        size = self.size[word]
        listed = np.arange(size.sum()) + np.repeat(self.first[word] - np.cumsum(size) + size, size)
        keys, group = np.unique(np.repeat(doc, size) * self.n + self.item[listed], return_inverse=True)
        doc, item = np.divmod(keys, self.n)
        enough = np.bincount(group, self.times[listed], len(keys)) >= self.least[item]
        return doc[enough], item[enough]


@dataclass
class Benchmark:
    """Items and their place in the latent space; ``find`` looks for them in a batch of texts."""

    ids: list[int]
    words: list[np.ndarray]  # of each item, the distinctive ones if it has enough
    distinctive: list[bool]
    reach: list[int]  # words to look at on either side of a passage
    idf: np.ndarray
    weighted: np.ndarray  # latent vector of each feature times its weight, and a row of zeros
    queries: np.ndarray
    cosine: float
    overlap: float
    answer_words: int
    answer_overlap: float
    common_idf: float
    shared: SharedWords

    def candidates(self, table: WordTable) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Text, first word of the passage, item and cosine of all passages close to an item in the latent space."""
        begins, doc, goes_on = _steps(table)
        passages = _projected(self.weighted, (table.hashes % np.uint64(FEATURES)).astype(np.uint16), begins, goes_on)
        passages /= np.maximum(np.sqrt(np.einsum("ij,ij->i", passages, passages)), 1e-9)[:, None]
        found = []
        for first in range(0, len(begins), PASSAGES_PER_PRODUCT):
            cosine = passages[first : first + PASSAGES_PER_PRODUCT] @ self.queries.T
            passage, item = np.divmod(np.flatnonzero(cosine >= self.cosine), cosine.shape[1])
            found.append((passage + first, item, cosine[passage, item]))
        passage, item, cosine = (np.concatenate(x) for x in zip(*found, strict=True))
        return doc[passage], begins[passage], item, cosine

    def possible(self, table: WordTable) -> Iterator[tuple[int, int, int, float]]:
        """The candidates whose text holds enough of the item's words for any subsequence to cover it."""
        doc, begin, item, cosine = self.candidates(table)
        if len(doc):
            held, of = self.shared.pairs(table)
            enough = np.isin(doc * len(self.ids) + item, held * len(self.ids) + of)
            yield from zip(*(x[enough].tolist() for x in (doc, begin, item, cosine)), strict=True)

    def find(self, texts: list[bytes | None]) -> list[tuple[int, int, float, float, float]]:
        """Number of the text, item id, best cosine, covered share of the item and of its last words."""
        table = _table(texts)
        if not len(table.hashes):
            return []
        weight = self.idf[(table.hashes % np.uint64(FEATURES)).astype(np.int64)]
        listed = [w.tolist() for w in self.words]
        found: dict[tuple[int, int], tuple[float, float, float]] = {}
        for d, begin, i, cosine in self.possible(table):
            words, reach = self.words[i], self.reach[i]
            near = slice(max(table.first[d], begin - reach), min(table.first[d + 1], begin + 2 * STEP + reach))
            around = table.hashes[near]
            if self.distinctive[i]:
                around = around[weight[near] >= self.common_idf]
            least = self.overlap if self.distinctive[i] else ORDINARY_OVERLAP
            present = set(around.tolist())
            if sum(w in present for w in listed[i]) < least * len(words):  # no subsequence can be longer
                continue
            whole, answer = covered(words, around), covered(words[-self.answer_words :], around)
            if whole >= least and answer >= self.answer_overlap:
                found[d, i] = max(found.get((d, i), (0.0, 0.0, 0.0)), (whole, answer, cosine))
        return [(d, self.ids[i], c, w, a) for (d, i), (w, a, c) in sorted(found.items())]


def covered(words: np.ndarray, text: np.ndarray) -> float:
    """Length of the longest common subsequence as a share of ``words`` (bit-parallel over the words)."""
    at: dict[int, int] = {}
    for k, w in enumerate(words.tolist()):
        at[w] = at.get(w, 0) | 1 << k
    free = full = (1 << len(words)) - 1
    for w in text.tolist():
        if hit := free & at.get(w, 0):
            free = ((free + hit) | (free - hit)) & full
    return (full ^ free).bit_count() / len(words)


def prepare(docs: DataFrame, items: DataFrame, cosine: float = 0.5, overlap: float = 0.6, answer_words: int = 5, answer_overlap: float = 0.4) -> Iterator[Benchmark]:
    """Benchmarks of at most ITEMS_PER_BLOCK items each, ready to search for.

    Frequencies and the latent space come from all documents.  Items without
    words or id are left out.
    """
    usable = items.where("item_id is not null and text is not null").select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text")).distinct()
    blocks = -(-usable.count() // ITEMS_PER_BLOCK)
    if not blocks:
        return
    counts = word_frequencies(docs)
    share = (counts + 1) / (counts.sum() + FEATURES)
    idf = -np.log(1 - (1 - share) ** (2 * STEP)).astype(np.float32) + np.float32(0.01)  # chance that a passage has the word
    for block in range(blocks):
        rows = sorted(usable.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect())
        texts = [r.text.encode() for r in rows]
        table = _table(texts)
        full = np.flatnonzero(np.diff(table.first)).tolist()
        if not full:
            continue
        words = [table.hashes[table.first[i] : table.first[i + 1]] for i in full]
        weighted = _weighted(latent_space(docs, [texts[i] for i in full], idf), idf)
        features = [(w % np.uint64(FEATURES)).astype(np.int64) for w in words]
        queries = np.stack([weighted[f].sum(axis=0) for f in features])
        queries /= np.maximum(np.linalg.norm(queries, axis=1, keepdims=True), 1e-9)
        common = float(np.log(1 / COMMON_SHARE))
        rare = [w[idf[f] >= common] for w, f in zip(words, features, strict=True)]
        enough = [len(r) >= LEAST_DISTINCTIVE for r in rare]
        checked = [r if e else w for r, e, w in zip(rare, enough, words, strict=True)]
        shared = SharedWords(checked, [overlap if e else ORDINARY_OVERLAP for e in enough])
        ids, reach = [rows[i].item_id for i in full], [len(w) for w in words]
        yield Benchmark(ids, checked, enough, reach, idf, weighted, queries, cosine, overlap, answer_words, answer_overlap, common, shared)


def contaminated(docs: DataFrame, items: DataFrame, **rules) -> DataFrame:
    """``doc_id, item_id, cosine, overlap, answer_overlap``: each benchmark item found in a document.

    Rows with a null id or text have no findings; repeated rows are reported
    each; empty tables give an empty result; other columns are ignored.
    """
    schema = "doc_id long, item_id long, cosine double, overlap double, answer_overlap double"
    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).where("doc_id is not null")

    def search(benchmark: Benchmark):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches, 1 << 20):
                found = benchmark.find(text_bytes(batch))
                columns = [batch.column("doc_id").take(pa.array([x[0] for x in found], pa.int64())), pa.array([x[1] for x in found], pa.int64())]
                columns += [pa.array([x[k] for x in found], pa.float64()) for k in (2, 3, 4)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "item_id", "cosine", "overlap", "answer_overlap"])

        return run

    out = docs.sparkSession.createDataFrame([], schema)
    for benchmark in prepare(docs, items, **rules):
        out = out.unionAll(source.mapInArrow(search(benchmark), schema))
    return out


def drop_contaminated(docs: DataFrame, items: DataFrame, **rules) -> DataFrame:
    """The rows of ``docs`` in which no benchmark item is found, with all their columns.

    Rows with a null text stay; those with a null id are judged like others.
    Repeated rows go or stay together, texts are searched whole, and an empty
    table on either side gives ``docs`` back.
    """

    def clean(benchmark: Benchmark):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches, 1 << 20):
                keep = np.ones(batch.num_rows, bool)
                keep[[x[0] for x in benchmark.find(text_bytes(batch))]] = False
                yield batch.filter(pa.array(keep))

        return run

    out = docs
    for benchmark in prepare(docs, items, **rules):
        out = out.mapInArrow(clean(benchmark), docs.schema)
    return out
