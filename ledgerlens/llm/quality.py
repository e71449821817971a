"""Quality filter by compression ratio.

Text that repeats itself compresses far better than prose of its length, and
random or encoded text far worse.  Zstandard ratios of the whole document and
of its fixed-size chunks are held against limits for their length.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.words import SPACES, slices, text_bytes, word_table

CHUNK_BYTES = 4096
SYMBOLS = b"#*$%&|<>"
#: Lowest and highest ratio per half-octave of length, as ``fit_limits`` finds them in 135,000 good documents and their chunks.
#: They are kept here so that a text gets the same verdict in every table.  Longer texts have the last limits.
LIMITS = {
    14: (0.501, 0.984), 15: (0.498, 0.898), 16: (0.498, 0.796), 17: (0.498, 0.747), 18: (0.498, 0.695), 19: (0.487, 0.658),
    20: (0.477, 0.605), 21: (0.465, 0.571), 22: (0.452, 0.547), 23: (0.441, 0.529), 24: (0.433, 0.508), 25: (0.420, 0.491),
    26: (0.412, 0.473), 27: (0.404, 0.461), 28: (0.398, 0.450), 29: (0.393, 0.449), 30: (0.388, 0.441), 31: (0.384, 0.434),
    32: (0.350, 0.434),
}
_CONTINUATION = bytes(range(0x80, 0xC0))


def _ratio(data: bytes, level: int) -> float:
    return len(zstandard.ZstdCompressor(level=level, write_content_size=False).compress(data)) / len(data)


def _chunks(data: bytes) -> list[bytes]:
    """Full chunks that cover a text longer than one; the last one ends with the text."""
    if len(data) <= CHUNK_BYTES:
        return []
    return [data[i : i + CHUNK_BYTES] for i in range(0, len(data) - CHUNK_BYTES, CHUNK_BYTES)] + [data[-CHUNK_BYTES:]]


def length_band(size: int) -> int:
    """Half-octave of a length in bytes."""
    return int(2 * math.log2(size)) if size else 0


def _repeat_words(texts: list[bytes | None], size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Words of each text, and those in a window of ``size`` words found twice or more in it."""
    table = word_table(texts)
    at, window = table.windows(size)
    order = np.lexsort((window, table.doc[at]))
    same = (window[order][1:] == window[order][:-1]) & (table.doc[at][order][1:] == table.doc[at][order][:-1])
    again = np.zeros(len(at), bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    cover = np.zeros(len(table.hashes) + 1, np.int64)
    np.add.at(cover, at[again], 1)
    np.add.at(cover, at[again] + size, -1)
    inside = np.cumsum(cover)[:-1] > 0
    return np.diff(table.first), np.bincount(table.doc[inside], minlength=len(texts))


def _dup_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip(SPACES)]
    return len(lines) - len(set(lines))


def _limits_of(size: int, limits: dict[int, tuple[float, float]] | None) -> tuple[float, float]:
    band = length_band(size)
    if limits and (own := limits.get(band)):
        return own
    return LIMITS.get(min(band, max(LIMITS)), (0.0, math.inf))


class CompressionRules:
    """Limits and thresholds of the filter; ``judge`` applies them to a batch of texts."""

    def __init__(
        self,
        limits: dict[int, tuple[float, float]] | None = None,
        min_bytes: int = 128,
        max_bad_chunks: float = 0.25,
        level: int = 3,
    ):
        self.limits, self.min_bytes, self.max_bad_chunks, self.level = limits, min_bytes, max_bad_chunks, level

    def _compression(self, data: bytes) -> tuple[float | None, float, bool]:
        """Ratio, share of chunks outside their limits, verdict."""
        if len(data) < self.min_bytes:
            return None, 0.0, True
        ratio = _ratio(data, self.level)
        low, high = _limits_of(len(data), self.limits)
        chunks = _chunks(data)
        bad = 0
        for chunk in chunks:
            least, most = _limits_of(CHUNK_BYTES, self.limits)
            bad += not least <= _ratio(chunk, self.level) <= most
        share = bad / len(chunks) if chunks else 0.0
        return ratio, share, low <= ratio <= high and share <= self.max_bad_chunks

    def judge(self, texts: list[bytes | None]) -> dict[str, pa.Array]:
        n_words, n_repeat = _repeat_words(texts)
        texts = [t or b"" for t in texts]
        failed = (n_words < 10) | (100 * n_repeat > 20 * n_words)
        ratio, bad, fits = zip(*map(self._compression, texts), strict=True)
        return {
            "n_words": pa.array(n_words, pa.int64()),
            "word_chars": pa.array([len(t.translate(None, SPACES + _CONTINUATION)) for t in texts], pa.int64()),
            "n_symbols": pa.array([len(t) - len(t.translate(None, SYMBOLS)) for t in texts], pa.int64()),
            "n_dup_lines": pa.array(map(_dup_lines, texts), pa.int64()),
            "n_repeat_words": pa.array(n_repeat, pa.int64()),
            "base_failed": pa.array(failed),
            "ratio": pa.array(ratio, pa.float64()),
            "bad_chunks": pa.array(bad, pa.float64()),
            "kept": pa.array(~failed & np.array(fits)),
        }


def compression_filter(docs: DataFrame, rules: CompressionRules) -> DataFrame:
    """Counts, ratios and verdict of every document, in one pass without a shuffle.

    Returns ``doc_id``, the counts of words, word characters, symbols, repeated
    lines and words in repeated five-word windows, ``base_failed`` (under ten
    words, or over a fifth of the words repeated), ``ratio``, ``bad_chunks``
    (share of full chunks outside their limits) and ``kept``.  Texts under
    ``min_bytes`` have no meaningful ratio and are judged by the counts alone.
    A null text counts as empty and fails; repeated rows are judged alike; an
    empty table gives an empty result; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            columns = {"doc_id": batch.column("doc_id"), **rules.judge(text_bytes(batch))}
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return source.mapInArrow(
        run,
        "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
        " base_failed boolean, ratio double, bad_chunks double, kept boolean",
    )


def keep_good(docs: DataFrame, rules: CompressionRules) -> DataFrame:
    """The rows whose text the filter keeps, with all their columns, in the same single pass."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield batch.filter(rules.judge(text_bytes(batch))["kept"])

    return docs.mapInArrow(run, docs.schema)


def fit_limits(
    docs: DataFrame, labels: DataFrame, sample: int = 20_000, tail: float = 0.002, margin: float = 0.02, least: int = 200
) -> dict[int, tuple[float, float]]:
    """Limits per half-octave of length for texts of another kind, from documents labelled as good.

    At most ``sample`` labelled documents are used, chosen by the hash of
    their id.  A band's limits are the ``tail`` quantiles of its good documents'
    ratios, widened by ``margin``; bands with under ``least`` of them keep
    the limits in ``LIMITS``.
    """
    good = labels.where("quality = 1 and doc_id is not null").select("doc_id").distinct()
    chosen = good.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id", "left_semi")

    def ratios(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text in text_bytes(batch):
                if text:
                    found.append((length_band(len(text)), _ratio(text, 3)))
                    found += [(length_band(CHUNK_BYTES), _ratio(chunk, 3)) for chunk in _chunks(text)]
            yield pa.RecordBatch.from_arrays([pa.array([x[0] for x in found], pa.int32()), pa.array([x[1] for x in found], pa.float64())], ["band", "ratio"])

    rows = (
        texts.mapInArrow(ratios, "band int, ratio double")
        .groupBy("band")
        .agg(F.count("*").alias("n"), F.percentile_approx("ratio", [tail, 1 - tail], 10_000).alias("q"))
        .where(F.col("n") >= least)
        .collect()
    )
    return {r["band"]: (r["q"][0] * (1 - margin), r["q"][1] * (1 + margin)) for r in rows}
