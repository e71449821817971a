"""Token ids in byte-aligned variable-length files.

Documents are tokenized and written in ascending ``doc_id`` order.  A file is
a sequence of blocks, each complete in itself:

    header      magic, number of documents, ids, table entries, data bytes
    documents   int64 ids of the documents, then uint32 numbers of token ids
    table       uint32 token ids, most frequent in the block first
    control     2 bits per token: how many bytes its rank takes, less one
    data        the ranks, 1 to 4 little-endian bytes each

Frequent tokens have small ranks and so take one byte.  The control bytes
stand apart from the data: a table gives the four lengths of a control byte,
and a whole block is decoded by array lookups.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerlens.llm.words import mix, slices, text_bytes, word_table

MAGIC = b"FRV1"
HEADER = struct.Struct("<4sIQIQ")
_LENGTHS = np.array([[(c >> (2 * i) & 3) + 1 for i in range(4)] for c in range(256)], np.uint8)
CACHED_WORDS = 3_000_000
FILE_BYTES = 64 << 20


def encode_block(doc_ids: np.ndarray, counts: np.ndarray, ids: np.ndarray) -> bytes:
    """One block of the file format."""
    size = int(ids.max()) + 1 if len(ids) else 0
    frequency = np.bincount(ids, minlength=size)
    table = np.argsort(-frequency, kind="stable")[: np.count_nonzero(frequency)]
    rank_of = np.zeros(size, np.uint32)
    rank_of[table] = np.arange(len(table))
    ranks = rank_of[ids]
    extra = (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    padded = np.zeros(-(-len(ids) // 4) * 4, np.uint8)
    padded[: len(ids)] = extra
    control = padded.reshape(-1, 4) @ np.array([1, 4, 16, 64], np.uint8)
    data = ranks.astype("<u4").view(np.uint8).reshape(-1, 4)[np.arange(4) <= extra[:, None]]
    head = HEADER.pack(MAGIC, len(doc_ids), len(ids), len(table), len(data))
    parts = (doc_ids.astype("<i8"), counts.astype("<u4"), table.astype("<u4"), control.astype(np.uint8), data)
    return head + b"".join(x.tobytes() for x in parts)


def read_blocks(file) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Document ids, their token counts and all token ids of each block of an open file."""
    while head := file.read(HEADER.size):
        magic, n_docs, n_ids, n_table, n_data = HEADER.unpack(head)
        if magic != MAGIC:
            raise ValueError("not a token file")
        doc_ids = np.frombuffer(file.read(8 * n_docs), "<i8")
        counts = np.frombuffer(file.read(4 * n_docs), "<u4")
        table = np.frombuffer(file.read(4 * n_table), "<u4")
        control = np.frombuffer(file.read(-(-n_ids // 4)), np.uint8)
        data = np.frombuffer(file.read(n_data) + bytes(3), np.uint8)
        lengths = _LENGTHS[control].reshape(-1)[:n_ids]
        starts = np.cumsum(lengths, dtype=np.int64) - lengths
        ranks = data[starts].astype(np.uint32)
        for i in range(1, 4):
            longer = np.flatnonzero(lengths > i)
            ranks[longer] |= data[starts[longer] + i].astype(np.uint32) << np.uint32(8 * i)
        yield doc_ids, counts, table[ranks]


class WordwiseTokenizer:
    """A byte-level BPE tokenizer that remembers the ids of words it has met.

    Byte-level pre-tokenization always starts a new token at a single blank
    between two words, so a text without runs of blanks can be encoded word by
    word with the same ids.  Other texts, and those that contain the string of
    a special token, go to the tokenizer whole.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.special = [token.content.encode() for token in self.tokenizer.get_added_tokens_decoder().values()]
        vocabulary = self.tokenizer.get_vocab()
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.token_bytes[list(vocabulary.values())] = [len(token) for token in vocabulary]  # one character per byte
        self._forget()

    def _forget(self) -> None:
        #: Known words by hash, in order, and where their ids stand.
        self.hashes, self.begins, self.counts = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, "<u4")

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, hashes: np.ndarray, counts: np.ndarray, ids: np.ndarray) -> None:
        begins = len(self.ids) + np.cumsum(counts) - counts
        self.ids = np.concatenate([self.ids, ids])
        at = np.searchsorted(self.hashes, hashes)
        self.hashes, self.begins, self.counts = (np.insert(old, at, new) for old, new in ((self.hashes, hashes), (self.begins, begins), (self.counts, counts)))

    def _learn_inner(self, hashes: np.ndarray, words: list[bytes]) -> None:
        """Encode words that follow a blank as one text, and cut the ids where each word's bytes end."""
        ids = np.array(self._encode([" " + b" ".join(words).decode()])[0], "<u4")
        last = np.searchsorted(np.cumsum(self.token_bytes[ids]), np.cumsum([len(w) + 1 for w in words]))
        self._learn(hashes, np.diff(last, prepend=-1), ids)

    def _known(self, hashes: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self.hashes, hashes)
        return self.hashes[np.minimum(at, len(self.hashes) - 1)] == hashes if len(self.hashes) else np.zeros(len(hashes), bool)

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        """Ids of each text, given in UTF-8."""
        if len(self.hashes) > CACHED_WORDS:
            self._forget()
        plain = [b"  " not in t and not t.startswith(b" ") and not t.endswith(b" ") and not any(s in t for s in self.special) for t in texts]
        table = word_table([t if p else b"" for t, p in zip(texts, plain, strict=True)], blank_only=True)
        opening = table.first[:-1][np.diff(table.first) > 0]
        table.hashes[opening] = mix(table.hashes[opening])  # a text's first word has no blank before it, hence other ids

        unique, where, back = np.unique(table.hashes, return_index=True, return_inverse=True)
        new = ~self._known(unique)
        first = np.isin(where, opening)
        if (alone := np.flatnonzero(new & first)).size:
            ids = self._encode([table.words(i, i + 1)[0].decode() for i in where[alone].tolist()])
            self._learn(unique[alone], np.array([len(x) for x in ids]), np.array([i for x in ids for i in x], "<u4"))
        inner = np.flatnonzero(new & ~first)
        for i in range(0, len(inner), 5_000):
            part = inner[i : i + 5_000]
            self._learn_inner(unique[part], [table.data[table.starts[k] : table.ends[k]] for k in where[part].tolist()])

        at = np.searchsorted(self.hashes, unique)[back]
        counts = self.counts[at]
        ends = np.cumsum(counts)
        ids = self.ids[np.repeat(self.begins[at] - ends + counts, counts) + np.arange(ends[-1] if len(ends) else 0)]
        cuts = np.append(0, ends)[table.first].tolist()
        return [ids[a:b] if p else np.array(self._encode([t.decode()])[0], "<u4") for t, p, a, b in zip(texts, plain, cuts[:-1], cuts[1:], strict=True)]


@lru_cache(1)
def worker_tokenizer(definition: str) -> WordwiseTokenizer:
    """One tokenizer per Python worker."""
    return WordwiseTokenizer(definition)


def write_token_files(docs: DataFrame, definition: str, folder: str, end_id: int = 0, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Tokenize ``docs`` into files under ``folder``, in ascending ``doc_id`` order.

    ``definition`` is the content of a byte-level tokenizer file; ``end_id``
    closes each document.  Returns the manifest, one row per file: ``part,
    path, n_ids, start`` (ids in all files before it), also stored in
    ``folder``/manifest.  A task writes under a name of its own and then moves
    the file to its final name, so a repeated task replaces equal content.

    A null text counts as empty; rows with a null ``doc_id`` come first and
    carry the id -1; repeated rows are written each; an empty table writes no
    file; other columns are ignored.
    """
    source = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)).alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    size = source.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(docs.sparkSession.sparkContext.defaultParallelism, -(-size // file_bytes))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, total, out = TaskContext.get().partitionId(), 0, None
        store, root = fs.FileSystem.from_uri(folder)
        own = f"{root}/.{uuid.uuid4().hex}"
        tokenizer = worker_tokenizer(definition)
        end = np.array([end_id], "<u4")
        for batch in slices(batches, 4 << 20):
            if out is None:
                store.create_dir(root)
                out = store.open_output_stream(own)
            encoded = tokenizer.encode(text_bytes(batch))
            counts = np.array([len(ids) + 1 for ids in encoded])
            out.write(encode_block(batch.column("doc_id").to_numpy(), counts, np.concatenate([x for ids in encoded for x in (ids, end)])))
            total += int(counts.sum())
        if out is not None:
            out.close()
            store.move(own, path := f"{root}/part-{part:06d}.ids")
            yield pa.RecordBatch.from_pylist([{"part": part, "path": path, "n_ids": total}])

    ordered = source.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(run, "part long, path string, n_ids long").write.parquet(f"{folder}/manifest")
    return read_manifest(docs.sparkSession, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = spark.read.schema("part long, path string, n_ids long").parquet(f"{folder}/manifest")
    return files.withColumn("start", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))


def read_token_files(manifest: DataFrame, folder: str, with_ids: bool = False) -> DataFrame:
    """Documents of the files: ``doc_id, start, n_tokens, ids_crc32`` and, if asked for, ``ids``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder)
        for row in (r for batch in batches for r in batch.to_pylist()):
            start = row["start"]
            with store.open_input_stream(row["path"]) as file:
                for doc_ids, counts, ids in read_blocks(file):
                    ends = np.cumsum(counts, dtype=np.int64)
                    raw = memoryview(ids.astype("<u4").tobytes())
                    crc = [zlib.crc32(raw[4 * (e - n) : 4 * e]) for e, n in zip(ends.tolist(), counts.tolist(), strict=True)]
                    columns = {
                        "doc_id": pa.array(doc_ids),
                        "start": pa.array(start + ends - counts),
                        "n_tokens": pa.array(counts, pa.int64()),
                        "ids_crc32": pa.array(crc, pa.int64()),
                    }
                    if with_ids:
                        columns["ids"] = pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(ids, pa.int64()))
                    yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))
                    start += int(ends[-1]) if len(ends) else 0

    schema = "doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids array<long>" * with_ids
    files = manifest.count()
    return manifest.select("path", "start").repartition(max(1, files)).mapInArrow(run, schema)
