"""Packing of documents into training sequences of several context sizes.

Each document goes to the tier of the smallest context that holds it; what
exceeds the longest context is cut into full sequences first.  Tiers are packed
from the longest to the shortest: a sequence is opened with the longest document
of its tier, and its gap is filled with the longest documents of any shorter
tier that fit.  Where none fits, one is cut and its rest goes back to a tier.
Every sequence is therefore full, and no token is padding.

Sequences are then dealt to training steps, longest first and each to the
emptiest step, so that all steps of a block carry nearly the same number of tokens.

A task packs blocks of documents on its own.  Nothing is shuffled, and a block
costs a few sequences that are shorter than the shortest context.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.token_files import worker_tokenizer
from ledgerlens.llm.words import slices, text_bytes

CONTEXTS = (1024, 512, 256, 128)
STEP_TOKENS = 1 << 16
BLOCK_BYTES = 8 << 20
BATCH_TOKENS = 1 << 26
SCHEMA = "doc_id long, start long, ids binary, doc_tokens long, sequence_id long, offset long, context int, step long"
NAMES = [field.split()[0] for field in SCHEMA.split(", ")]

Piece = tuple[int, int, int]  # document, its tokens before the piece, length


def pack(lengths: list[int], contexts: tuple[int, ...] = CONTEXTS) -> list[list[Piece]]:
    """Sequences of pieces for documents of ``lengths`` tokens, each as long as one
    of ``contexts`` (longest first); only the last few are other powers of two."""
    longest, sequences = contexts[0], []
    waiting: list[list[tuple[int, int]]] = [[] for _ in range(longest)]
    held = 0  # bit n is set while pieces of n tokens wait

    def put(doc: int, start: int, length: int) -> None:
        nonlocal held
        waiting[length].append((doc, start))
        held |= 1 << length

    def take(length: int) -> Piece:
        nonlocal held
        doc, start = waiting[length].pop()
        if not waiting[length]:
            held ^= 1 << length
        return doc, start, length

    for doc, length in enumerate(lengths):
        whole = length - length % longest
        sequences.extend([(doc, start, longest)] for start in range(0, whole, longest))
        if length > whole:
            put(doc, whole, length - whole)
    for context, shorter in zip(contexts, (*contexts[1:], 0), strict=True):
        while (opening := held.bit_length() - 1) > shorter:
            sequence, gap = [take(opening)], context - opening
            while gap and held:
                if fitting := held & ((2 << gap) - 1):
                    sequence.append(take(fitting.bit_length() - 1))
                    gap -= sequence[-1][2]
                else:
                    doc, start, length = take((held & -held).bit_length() - 1)
                    sequence.append((doc, start, gap))
                    put(doc, start + gap, length - gap)
                    gap = 0
            sequences.extend(_powers_of_two(sequence) if gap else [sequence])
    return sequences


def _powers_of_two(pieces: list[Piece]) -> Iterator[list[Piece]]:
    """Cut one sequence into full ones whose lengths are powers of two."""
    left = sum(length for _, _, length in pieces)
    sequence, room = [], 1 << left.bit_length() - 1
    for doc, start, length in pieces:
        while length:
            part = min(length, room)
            sequence.append((doc, start, part))
            start, length, room, left = start + part, length - part, room - part, left - part
            if not room and sequence:
                yield sequence
                sequence, room = [], (1 << left.bit_length()) >> 1


def balanced_steps(sizes: list[int], step_tokens: int = STEP_TOKENS) -> list[int]:
    """Step of each sequence, such that all steps hold nearly the same number of tokens."""
    steps = [(0, step) for step in range(max(1, round(sum(sizes) / step_tokens)))]
    out = [0] * len(sizes)
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        tokens, out[i] = steps[0]
        heapq.heapreplace(steps, (tokens + sizes[i], out[i]))
    return out


def pack_documents(docs: DataFrame, definition: str, end_id: int = 0, contexts: tuple[int, ...] = CONTEXTS, step_tokens: int = STEP_TOKENS) -> DataFrame:
    """One row per piece of a document, with its token ids and its place in a sequence.

    ``definition`` is the content of a byte-level tokenizer file; ``end_id``
    closes each document.  Returns ``doc_id, start`` (the document's ids before
    the piece), ``ids`` (little-endian unsigned 32-bit integers), ``doc_tokens,
    sequence_id, offset`` (of the piece in its sequence), ``context`` (the
    sequence's length) and ``step``.  Every id lies in exactly one piece.

    A null text counts as empty, so it has only the closing id; repeated rows
    are packed each; a null ``doc_id`` stays null; an empty table gives an
    empty result; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, end = worker_tokenizer(definition), np.array([end_id], "<u4")
        sequence_base = step_base = TaskContext.get().partitionId() << 33
        for batch in slices(batches, BLOCK_BYTES):
            encoded = tokenizer.encode(text_bytes(batch))
            counts = np.array([len(ids) + 1 for ids in encoded])
            ids = np.concatenate([x for own in encoded for x in (own, end)]).astype("<u4")
            sequences = pack(counts.tolist(), contexts)
            sizes = [sum(piece[2] for piece in sequence) for sequence in sequences]
            steps = np.array(balanced_steps(sizes, step_tokens))
            doc, start, length = np.array([piece for sequence in sequences for piece in sequence]).T
            of = np.repeat(np.arange(len(sequences)), [len(sequence) for sequence in sequences])
            before = np.cumsum(length) - length
            offset = before - (np.cumsum(sizes) - sizes)[of]
            # In document order the pieces follow each other as their ids do.
            order = np.lexsort((start, doc))
            ends = np.cumsum(length[order])
            columns = {
                "doc_id": batch.column("doc_id").take(pa.array(doc[order])),
                "start": start[order],
                "doc_tokens": counts[doc[order]],
                "sequence_id": sequence_base + of[order],
                "offset": offset[order],
                "context": np.array(sizes, np.int32)[of[order]],
                "step": step_base + steps[of[order]],
            }
            low = 0
            while low < len(order):
                first = ends[low] - length[order[low]]
                high = max(low + 1, int(np.searchsorted(ends, first + BATCH_TOKENS, "right")))
                bounds = np.append(0, ends[low:high] - first).astype(np.int32) * 4
                data = pa.Array.from_buffers(pa.binary(), high - low, [None, pa.py_buffer(bounds), pa.py_buffer(ids[first : ends[high - 1]].tobytes())])
                rest = {name: pa.array(column[low:high]) if isinstance(column, np.ndarray) else column.slice(low, high - low) for name, column in columns.items()}
                yield pa.RecordBatch.from_pydict({name: data if name == "ids" else rest[name] for name in NAMES})
                low = high
            sequence_base += len(sequences)
            step_base += int(steps.max()) + 1

    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    return source.mapInArrow(run, SCHEMA)
