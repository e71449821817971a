"""Encode and decode text with the pieces of a SentencePiece model.

An Aho-Corasick automaton over all pieces reports, at each position of the
text, every piece that ends there (it follows output links).  One pass gives
the ids that SentencePiece gives:

- With log-probabilities (unigram models), each report relaxes the best score
  at its position, which leads to the segmentation of highest total score (Viterbi).
- With merge ranks (BPE models), exactly one of the pieces that end at a
  position is the last one of the text up to there: the one that the merge rules
  keep apart from the last piece of the text before it.

Characters that no piece covers are written as byte pieces, and decoding returns
the text exactly; a literal U+2581 is such a character, not a blank.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from ledgerlens.llm.words import slices

SPACE = "▁"
CACHED_WORDS, CACHED_LENGTH, CACHED_PAIRS = 500_000, 64, 1_000_000
_NEVER, _PIECES = float("-inf"), 1 << 32
_WORDS = re.compile(" *+[^ ]+| +")  # a run of spaces stays with the word after it


class Codec:
    """Segmenter and decoder for one model, given as the bytes of its file."""

    def __init__(self, model: bytes):
        pieces = SentencePieceProcessor(model_proto=model)
        size = pieces.get_piece_size()
        names = [pieces.id_to_piece(i) for i in range(size)]
        self.byte_ids = {int(names[i][3:5], 16): i for i in range(size) if pieces.is_byte(i)}
        if len(self.byte_ids) < 256:
            raise ValueError("the model has no byte pieces, so not every text can be encoded")
        plain = [i for i in range(size) if not (pieces.is_byte(i) or pieces.is_control(i) or pieces.is_unknown(i) or pieces.is_unused(i))]
        if any(SPACE in names[i].lstrip(SPACE) for i in plain):
            raise ValueError("pieces that span a word's end are not supported")
        scores = {i: pieces.get_score(i) for i in plain}
        self.ranked = all(x <= 0 and x == int(x) for x in scores.values())
        self.score_of = {names[i].replace(SPACE, " "): scores[i] for i in plain}
        self.prefix = " " if pieces.normalize("a") == SPACE + "a" else ""
        self.apart: dict[int, bool] = {}  # by both pieces: whether merging their characters ends with exactly these two
        self.worst = 2 * min(scores.values(), default=-1.0) - 1
        self.automaton = ahocorasick.Automaton()
        for i in plain:
            self.automaton.add_word(names[i].replace(SPACE, " "), (len(names[i]), scores[i], i))
        self.automaton.make_automaton()
        self.bytes_of = [names[i].replace(SPACE, " ").encode() for i in range(size)]
        for value, i in self.byte_ids.items():
            self.bytes_of[i] = bytes([value])
        self.cache: dict[str, bytes] = {}

    def segment(self, text: str) -> list[int]:
        """Ids of ``text`` as it stands, without the blank that a model may put before it."""
        back = self._merged(text) if self.ranked else self._best(text)
        ids, at = [], len(text)
        while at:
            length, piece = back[at]
            at -= length
            ids.extend([piece] if piece >= 0 else [self.byte_ids[b] for b in reversed(text[at].encode())])
        return ids[::-1]

    def _best(self, text: str) -> list[tuple[int, int]]:
        """Length and id of the last piece of the best segmentation up to each position."""
        best, back, reached = [0.0] * (len(text) + 1), [(1, -1)] * (len(text) + 1), 0
        for last, (length, score, piece) in self.automaton.iter(text):
            end = last + 1
            while reached < end:
                reached += 1
                best[reached] = best[reached - 1] + self.worst
            total = best[end - length] + score
            if total > best[end]:
                best[end], back[end] = total, (length, piece)
        return back

    def _merged(self, text: str) -> list[tuple[int, int]]:
        """Length and id of the last piece that the merge rules give up to each position."""
        back, done, apart = [(1, -1)] * (len(text) + 1), 0, self.apart.get
        if len(self.apart) > CACHED_PAIRS:
            self.apart.clear()
        for last, (length, _, piece) in self.automaton.iter(text):
            end = last + 1
            if end == done:
                continue
            start = end - length
            before, left = back[start] if start else (0, -2)
            known = apart(left * _PIECES + piece) if left != -1 else None
            if known is None:
                known = self._merge(text[start - before : end]) == [text[start - before : start], text[start:end]][not start :]
                if left != -1:
                    self.apart[left * _PIECES + piece] = known
            if known:
                back[end], done = (length, piece), end
        return back

    def _merge(self, text: str) -> list[str]:
        """Merge the neighbours of best rank, the first of equals, until none form a piece."""
        parts, score_of = list(text), self.score_of.get
        ranks = [score_of(a + b, _NEVER) for a, b in pairwise(parts)]
        while ranks and (best := max(ranks)) > _NEVER:
            i = ranks.index(best)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            del ranks[i]
            if i:
                ranks[i - 1] = score_of(parts[i - 1] + parts[i], _NEVER)
            if i < len(ranks):
                ranks[i] = score_of(parts[i] + parts[i + 1], _NEVER)
        return parts

    def encode(self, text: str) -> np.ndarray:
        """Ids of a whole text.  No piece spans a word's end, so words are segmented one by one and remembered."""
        text = text and self.prefix + text
        if "  " in text:
            words = _WORDS.findall(text)
        else:
            first, *rest = text.split(" ")
            words = [first, *[" " + word for word in rest]]
        if len(self.cache) > CACHED_WORDS:
            self.cache.clear()
        found = []
        for word in words:
            ids = self.cache.get(word)
            if ids is None:
                ids = np.array(self.segment(word), np.int32).tobytes()
                if len(word) <= CACHED_LENGTH:
                    self.cache[word] = ids
            found.append(ids)
        return np.frombuffer(b"".join(found), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.bytes_of.__getitem__, ids.tolist())).decode().removeprefix(self.prefix)


@lru_cache(1)
def _codec(model: bytes) -> Codec:
    """One automaton per Python worker."""
    return Codec(model)


def read_model(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def encode_texts(docs: DataFrame, model: bytes) -> DataFrame:
    """``doc_id`` and ``pieces`` (ids of its whole text), one row per document.

    ``model`` is the content of a SentencePiece model file with byte pieces;
    it travels with the tasks.  A null text has null pieces, an empty one none;
    repeated rows are encoded each; an empty table gives an empty result;
    other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(model)
        for batch in slices(batches):
            encoded = [None if t is None else codec.encode(t) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(encoded, pa.list_(pa.int32()))], ["doc_id", "pieces"])

    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return source.mapInArrow(run, "doc_id long, pieces array<int>")


def decode_pieces(encoded: DataFrame, model: bytes) -> DataFrame:
    """``doc_id`` and ``text`` of encoded documents; null pieces give a null text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(model)
        for batch in batches:
            pieces = batch.column("pieces")
            ids, ends = pieces.values.to_numpy(zero_copy_only=False), pieces.offsets.to_numpy()
            texts = [codec.decode(ids[a:b]) if known else None for a, b, known in zip(ends[:-1], ends[1:], pieces.is_valid().to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "text"])

    return encoded.select("doc_id", "pieces").mapInArrow(run, "doc_id long, text string")


def round_trip(docs: DataFrame, model: bytes) -> DataFrame:
    """Encode every document, decode the ids again and compare.

    Returns ``doc_id, n_pieces, pieces, exact``; ``exact`` is true when decoding
    gives the same text.  Null texts as in ``encode_texts``, with ``exact`` true.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(model)
        for batch in slices(batches):
            texts = batch.column("text").to_pylist()
            encoded = [None if t is None else codec.encode(t) for t in texts]
            exact = [t is None or codec.decode(ids) == t for t, ids in zip(texts, encoded, strict=True)]
            count = [0 if ids is None else len(ids) for ids in encoded]
            columns = [batch.column("doc_id"), pa.array(count, pa.int64()), pa.array(encoded, pa.list_(pa.int32())), pa.array(exact)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_pieces", "pieces", "exact"])

    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return source.mapInArrow(run, "doc_id long, n_pieces long, pieces array<int>, exact boolean")
