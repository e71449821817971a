"""Word tables of whole batches of texts, as numpy arrays.

A word is a maximal run of bytes other than space and the ASCII controls tab
to carriage return.  All texts of a batch are hashed together, so the cost per
document is a few array operations, not a Python loop over its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SPACES = b" \t\n\v\f\r"
_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
_MASK = np.array([(1 << (8 * n)) - 1 for n in range(9)], np.uint64)
_A, _B, _C = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93))
LONG_WORD = 512


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(32))) * _C
    x = (x ^ (x >> np.uint64(29))) * _A
    return x ^ (x >> np.uint64(32))


@dataclass
class WordTable:
    """Words of several texts in order: hash, text number and byte range."""

    hashes: np.ndarray
    doc: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray  # first word of each text, and the number of words at the end
    data: bytes

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every run of ``size`` words inside one text."""
        n = len(self.hashes) - size + 1
        if n <= 0:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        at = np.flatnonzero(self.doc[:n] == self.doc[size - 1 :])
        return at, run_hashes(self.hashes, size)[at]

    def words(self, start: int, end: int) -> list[bytes]:
        return [self.data[a:b] for a, b in zip(self.starts[start:end].tolist(), self.ends[start:end].tolist(), strict=True)]


def word_table(texts: list[bytes | None], lower: bool = False, blank_only: bool = False) -> WordTable:
    """Tabulate the words of ``texts``; a null text has none.

    ``lower`` maps A-Z to a-z first; with ``blank_only`` nothing but a blank ends a word.
    """
    data = b" " + b" ".join(t or b"" for t in texts) + b" " * 9
    if lower:
        data = data.translate(_LOWER)
    raw = np.frombuffer(data, np.uint8)
    space = raw == 32
    if not blank_only:
        space |= raw - np.uint8(9) < 5  # tab to carriage return; lower bytes wrap round
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    sizes = ends - starts
    eight = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))
    hashes = mix(sizes.astype(np.uint64) * _B ^ (eight[starts] & _MASK[np.minimum(sizes, 8)]))
    live, at = np.flatnonzero((sizes > 8) & (sizes <= LONG_WORD)), 8
    while len(live):
        part = eight[starts[live] + at] & _MASK[np.minimum(sizes[live] - at, 8)]
        hashes[live] = mix(hashes[live] ^ part)
        at += 8
        live = live[sizes[live] > at]
    for i in np.flatnonzero(sizes > LONG_WORD).tolist():
        hashes[i] = xxhash.xxh3_64_intdigest(data[starts[i] : ends[i]])
    text_at = np.cumsum([1] + [len(t or b"") + 1 for t in texts])
    first = np.searchsorted(starts, text_at)
    return WordTable(hashes, np.repeat(np.arange(len(texts)), np.diff(first)), starts, ends, first, data)


def run_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive items, built from runs of doubling length."""
    out, covered, power, length = None, 0, hashes, 1
    while True:
        if size & length:
            n = len(hashes) - covered - length + 1
            out = power[:n] if out is None else mix(out[:n] * _A + power[covered : covered + n] * _B)
            covered += length
            if covered == size:
                return out
        power = mix(power[:-length] * _C + power[length:])
        length *= 2


def slices(batches: Iterator[pa.RecordBatch], max_bytes: int = 2 << 20, column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``max_bytes`` of text (one text at least)."""
    for batch in batches:
        text = batch.column(column)
        if not len(text):
            continue
        sizes = pc.fill_null(pc.binary_length(text), 0).to_numpy(zero_copy_only=False)
        total, begin = np.cumsum(sizes, dtype=np.int64), 0
        while begin < len(sizes):
            done = total[begin - 1] if begin else 0
            end = max(begin + 1, int(np.searchsorted(total, done + max_bytes, "right")))
            yield batch.slice(begin, end - begin)
            begin = end


def text_bytes(batch: pa.RecordBatch, column: str = "text") -> list[bytes | None]:
    """The texts as UTF-8 bytes."""
    text = batch.column(column)
    kind = pa.large_binary() if pa.types.is_large_string(text.type) else pa.binary()
    return text.cast(kind).to_pylist()
