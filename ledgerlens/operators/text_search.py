"""A stored search index of purpose texts.

Texts are normalised as in payment screening and cut into pieces: the three
characters from every position on, fewer at the end of the text.  The index holds
one row per piece with its payment, its position and the number of characters from
there to the end.  Each file holds all pieces of its texts, sorted by piece, so that a
search reads only the parts of the files that can hold its pieces.  A keyword is found
from the positions of its pieces alone; no text is read again.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.text import normalised_text

PIECE = 3
# Pieces that one task sorts in memory and writes as one file, and those in a page,
# the least that a search reads of a file.
PIECES_PER_FILE, PIECES_PER_PAGE = 2**20, 2000
INDEX = "piece string, payment_id long, at int, rest int"


def add_texts(texts: DataFrame, store: str) -> None:
    """Add texts (payment_id, ground) to the index in ``store``, which is made if it is missing.

    Null, empty and all-space texts have no pieces.  Adding a text again does no harm.
    Texts are dealt to the files before they are cut, since their pieces take many times the room."""
    cut = texts.select("payment_id", normalised_text("ground").alias("text")).where("text is not null").distinct()
    characters = texts.agg(F.sum(F.length("ground"))).first()[0] or 0
    files = characters // PIECES_PER_FILE + 1
    at = F.explode(F.sequence(F.lit(1), F.length("text")))
    pieces = cut.repartition(files, "payment_id", "text").select("payment_id", "text", at.alias("at")).select(
        F.substring("text", F.col("at"), F.lit(PIECE)).alias("piece"), "payment_id", "at", (F.length("text") - F.col("at") + 1).alias("rest")
    )
    in_order = pieces.sortWithinPartitions("piece", "payment_id", "at")
    in_order.write.mode("append").option("parquet.page.row.count.limit", PIECES_PER_PAGE).parquet(store)


class Part(NamedTuple):
    """A stretch of a keyword between two ``%``: its length and the pieces to find in it, by offset."""

    length: int
    pieces: list[tuple[int, str]]


def keyword_parts(keyword: str) -> list[Part]:
    """Parts of a normalised keyword, in order.

    Any single characters (``_``) that stand alone between two ``%`` are put
    before the next part, or after the last one: there they ask for the same."""
    parts, spare = [], 0
    for stretch in keyword.split("%"):
        if not stretch.strip("_"):
            spare += len(stretch)
            continue
        stretch, spare, pieces, start = "_" * spare + stretch, 0, [], 0
        for run in stretch.split("_"):
            last = max(len(run) - PIECE, 0)
            pieces += [(start + at, run[at : at + PIECE]) for at in sorted({min(at, last) for at in range(0, len(run), PIECE)})]
            start += len(run) + 1
        parts.append(Part(len(stretch), pieces))
    if spare or not parts:
        last = parts.pop() if parts else Part(0, [])
        parts.append(Part(last.length + spare, last.pieces))
    return parts


def _in_order(parts: list[Part]) -> Column:
    """Whether all parts of a keyword follow each other in ``starts``, sorted (start, part).

    Taking the earliest start of each part in turn leaves the most room for the next."""
    lengths = F.array(*[F.lit(part.length) for part in parts])
    state = F.struct(F.lit(0).alias("part"), F.lit(1).alias("free"))

    def step(now: Column, s: Column) -> Column:
        follows = (s["part"] == now["part"]) & (s["start"] >= now["free"])
        return F.when(follows, F.struct((now["part"] + 1).alias("part"), (s["start"] + F.get(lengths, s["part"])).alias("free"))).otherwise(now)

    return F.aggregate("starts", state, step, lambda now: now["part"] == len(parts))


def search(spark: SparkSession, store: str, keywords: list[str]) -> DataFrame:
    """``keyword, payment_id`` for every keyword that a text in the index contains.

    Matching is that of payment screening: case and spaces don't matter, ``%``
    stands for any run of characters and ``_`` for exactly one."""
    plain = F.array(*[F.replace(F.lower(F.lit(k)), F.lit(" "), F.lit("")) for k in keywords])
    normal = spark.range(1).select(plain).first()[0]
    index = spark.read.schema(INDEX).parquet(store)
    found = spark.createDataFrame([], "keyword string, payment_id long")
    for keyword, parts in zip(keywords, map(keyword_parts, normal), strict=True):
        if not parts[0].pieces:  # nothing but wildcards: only the text's length counts
            hits = index.where((F.col("at") == 1) & (F.col("rest") >= parts[0].length))
        else:
            hits = _matches(index, parts)
        found = found.unionByName(hits.select(F.lit(keyword).alias("keyword"), "payment_id").distinct())
    return found


def _matches(index: DataFrame, parts: list[Part]) -> DataFrame:
    """Payments whose pieces show all parts, in order and without overlap."""
    wanted = [(i, n, part.length, offset, piece) for i, part in enumerate(parts) for n, (offset, piece) in enumerate(part.pieces)]
    is_piece = lambda text: F.col("piece") == text if len(text) == PIECE else F.col("piece").startswith(text)
    condition = F.lit(False)
    for text in {w[-1] for w in wanted}:
        condition |= is_piece(text)
    seen = F.array(
        *[
            F.when(
                is_piece(text) & (F.col("at") > offset) & (F.col("rest") >= length - offset),
                F.struct(F.lit(i).alias("part"), F.lit(n).alias("n"), (F.col("at") - offset).alias("start")),
            )
            for i, n, length, offset, text in wanted
        ]
    )
    pieces = index.where(condition).select("payment_id", F.inline(F.filter(seen, lambda s: s.isNotNull()))).distinct()
    counts = F.get(F.array(*[F.lit(len(part.pieces)) for part in parts]), F.col("part"))
    whole = pieces.groupBy("payment_id", "part", "start").agg(F.count("*").alias("pieces")).where(F.col("pieces") == counts)
    if len(parts) == 1:
        return whole
    starts = F.sort_array(F.collect_list(F.struct("start", "part"))).alias("starts")
    return whole.groupBy("payment_id").agg(starts).where(_in_order(parts))
