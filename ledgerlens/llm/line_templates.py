"""Removal of boilerplate lines by their templates, in a tree of fixed depth.

A line's path in the tree is its number of tokens and then its leading half.  So
that a variable field may stand anywhere, also at the beginning, there are two more
trees, which descend by the trailing half and by the outer tokens, and one by all
tokens.  A leaf holds the lines that agree in that half.  Over all documents of a
leaf, each open position keeps the token that most of them have there, or becomes a
variable field; tokens with digits count as equal, but not in rows of data, where
they are over half of the line.  A line follows the leaf's
template if it agrees with it in three quarters of its tokens, so lines that merely
begin alike don't.  Templates that enough documents follow are boilerplate.

Lines also recur in copies of a whole document, which are left for document
de-duplication: near-duplicates count as one document.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.near_duplicates import near_duplicates
from ledgerlens.llm.words import mix, slices, text_bytes, word_table
from ledgerlens.session import new_run_dir

TREES = 4
AGREEMENT = 0.75
_DIGITS = np.uint64(0x5851F42D4C957F2D)
LINES = "doc_id long, digest long, words long, number long, tokens long, leaf long, first boolean, open array<long>"


class Lines(NamedTuple):
    """Every line with words: text, number in it, first token, token count and a leaf per tree.
    ``token`` has the hash of each token at its place."""

    doc: np.ndarray
    number: np.ndarray
    begin: np.ndarray
    count: np.ndarray
    leaves: np.ndarray
    token: np.ndarray


def open_ranges(count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First open position and number of open ones, per line and tree."""
    half = count // 2
    return np.column_stack([count, count - half, 0 * count, count // 4]), np.column_stack([0 * count, half, half, half])


def tabulate_lines(texts: list[bytes | None]) -> Lines:
    table = word_table(texts)
    if not len(table.hashes):
        none = np.zeros(0, np.int64)
        return Lines(none, none, none, none, np.zeros((0, TREES), np.int64), none)
    raw = np.frombuffer(table.data, np.uint8)
    breaks = np.cumsum(raw == 10)
    digits = np.cumsum((raw >= 48) & (raw <= 57))
    line = breaks[table.starts]
    begin = np.flatnonzero(np.append(True, (line[1:] != line[:-1]) | (table.doc[1:] != table.doc[:-1])))
    count = np.diff(np.append(begin, len(line)))
    place = np.arange(len(line)) - np.repeat(begin, count)
    numeric = digits[table.ends - 1] > digits[table.starts - 1]
    few = 2 * np.add.reduceat(numeric, begin, dtype=np.int64) <= count
    token = np.where(numeric & np.repeat(few, count), _DIGITS, table.hashes)
    token = mix(token + place.astype(np.uint64) * _DIGITS)

    # Sums over ranges of tokens are differences of running sums.
    total = np.append(np.uint64(0), np.cumsum(token))
    low, size = open_ranges(count)
    low += begin[:, None]
    closed = (total[begin + count] - total[begin])[:, None] - (total[low + size] - total[low])
    tree = np.where(size > 0, np.arange(TREES), 0).astype(np.uint64)
    leaves = mix(closed + count.astype(np.uint64)[:, None] * _DIGITS + tree)

    text_at = np.cumsum([0] + [len(t or b"") + 1 for t in texts])[:-1]
    doc = table.doc[begin]
    return Lines(doc, line[begin] - breaks[text_at[doc]], begin, count, leaves.view(np.int64), token.view(np.int64))


def _leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each leaf of each document once."""
    for batch in slices(batches):
        lines = tabulate_lines(text_bytes(batch))
        pairs = np.unique(np.column_stack([np.repeat(lines.doc, TREES), lines.leaves.reshape(-1)]), axis=0)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(pairs[:, 0])), pa.array(pairs[:, 1])], ["doc_id", "leaf"])


def _lines_in_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The lines of each text that lie in one of its ``leaves``, with their tokens at open positions."""
    for batch in slices(batches):
        lines = tabulate_lines(text_bytes(batch))
        words = np.bincount(lines.doc, weights=lines.count, minlength=batch.num_rows).astype(np.int64)
        known = np.unique(batch.column("leaves").flatten().to_numpy(zero_copy_only=False))
        line, tree = np.nonzero(np.isin(lines.leaves, known))
        pairs = np.column_stack([lines.doc[line], lines.leaves[line, tree]])
        _, again = np.unique(np.column_stack([line, pairs[:, 1]]), axis=0, return_index=True)  # one-token lines have one leaf in all trees
        line, tree, pairs = line[again], tree[again], pairs[again]
        first = np.zeros(len(line), bool)
        first[np.unique(pairs, axis=0, return_index=True)[1]] = True
        low, size = (x[line, tree] for x in open_ranges(lines.count))
        ends = np.cumsum(size)
        tokens = lines.token[np.repeat(lines.begin[line] + low - ends + size, size) + np.arange(ends[-1] if len(ends) else 0)]
        row = pa.array(lines.doc[line])
        columns = [
            batch.column("doc_id").take(row),
            batch.column("digest").take(row),
            pa.array(words[lines.doc[line]]),
            pa.array(lines.number[line]),
            pa.array(lines.count[line]),
            pa.array(pairs[:, 1]),
            pa.array(first),
            pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(tokens)),
        ]
        yield pa.RecordBatch.from_arrays(columns, [field.split()[0] for field in LINES.split(", ")])


def _following_lines(lines: DataFrame) -> DataFrame:
    """Those of ``lines`` that follow the template of their leaf."""
    firsts = lines.where("first")
    documents = firsts.groupBy("leaf").agg(F.count("*").alias("documents"))
    tokens = firsts.select("leaf", F.explode("open").alias("token")).groupBy("leaf", "token").agg(F.count("*").alias("n"))
    templates = tokens.join(documents, "leaf").where("2 * n > documents").groupBy("leaf").agg(F.collect_list("token").alias("usual"))
    agreeing = F.coalesce(F.size(F.array_intersect("open", "usual")), F.lit(0))
    follows = F.col("tokens") - F.size("open") + agreeing >= AGREEMENT * F.col("tokens")
    return lines.join(templates, "leaf", "left").where(follows).drop("open", "usual", "first")


def boilerplate_lines(source: DataFrame, least_documents: int = 5, most_words: float = 0.5) -> DataFrame:
    """``doc_id, digest, number`` of the lines of ``source`` (doc_id, text, digest) whose template enough documents follow.

    Only texts with over ``most_words`` of their words in such lines can be copies
    that make lines recur, so only those are compared.
    """
    spark = source.sparkSession

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(path := new_run_dir(spark, name))
        return spark.read.schema(frame.schema).parquet(path)

    found = stored(source.mapInArrow(_leaves, "doc_id long, leaf long"), "line_leaves")
    often = found.groupBy("leaf").agg(F.count("*").alias("n")).where(F.col("n") >= least_documents)
    of_doc = found.join(often, "leaf", "left_semi").groupBy("doc_id").agg(F.collect_set("leaf").alias("leaves"))
    lines = stored(source.join(of_doc, "doc_id").mapInArrow(_lines_in_leaves, LINES), "lines_in_leaves")
    following = stored(_following_lines(lines), "lines_of_templates")

    recurring = following.select("doc_id", "digest", "words", "number", "tokens").distinct().groupBy("doc_id", "digest", "words").agg(F.sum("tokens").alias("n"))
    mostly = recurring.where(F.col("n") > most_words * F.col("words")).select("doc_id").distinct()
    groups = near_duplicates(stored(source.join(mostly, "doc_id", "left_semi").select("doc_id", "text"), "possible_copies"))
    copies = groups.where("component_id <> doc_id").select("doc_id", "component_id").distinct()
    counted = following.select("doc_id", "leaf").join(copies, "doc_id", "left").select("leaf", F.coalesce("component_id", "doc_id").alias("document")).distinct()
    enough = counted.groupBy("leaf").agg(F.count("*").alias("n")).where(F.col("n") >= least_documents)
    return following.join(enough, "leaf", "left_semi").select("doc_id", "digest", "number").distinct()


def drop_recurring_lines(docs: DataFrame, least_documents: int = 5, most_words: float = 0.5) -> DataFrame:
    """All rows and columns of ``docs``, with recurring lines gone from ``text``, and ``n_lines_dropped``.

    A line goes if ``least_documents`` documents or more follow its template;
    near-duplicates count as one (see ``boilerplate_lines`` for ``most_words``).
    Null and empty texts stay as they are, and so do texts of rows with a null
    id; repeated rows are treated alike; an empty table gives an empty result.
    An existing column ``n_lines_dropped`` is replaced.
    """
    docs = docs.drop("n_lines_dropped")
    names = docs.columns
    numbers = max(names, key=len) + "_"  # longer than any column of the input
    text = F.col("text").cast("string")
    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"), F.xxhash64(text).alias("digest")).where("doc_id is not null")
    of_text = boilerplate_lines(source, least_documents, most_words).groupBy("doc_id", "digest").agg(F.collect_list("number").alias(numbers))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts, dropped = text_bytes(batch), np.zeros(batch.num_rows, np.int64)
            recurring = batch.column(numbers)
            for at in np.flatnonzero(recurring.is_valid().to_numpy(zero_copy_only=False)).tolist():
                lines = set(recurring[at].as_py())
                dropped[at] = len(lines)
                texts[at] = b"\n".join(x for k, x in enumerate(texts[at].split(b"\n")) if k not in lines)
            columns = {n: batch.column(n) for n in names}
            columns["text"] = pa.array(texts, pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays([*columns.values(), pa.array(dropped)], [*columns, "n_lines_dropped"])

    left, right = docs.alias("left"), of_text.alias("right")
    same = (F.col("left.doc_id") == F.col("right.doc_id")) & (F.xxhash64(F.col("left.text").cast("string")) == F.col("right.digest"))
    joined = left.join(right, same, "left").select("left.*", numbers)
    return joined.mapInArrow(run, docs.withColumn("n_lines_dropped", F.lit(0).cast("long")).schema)
