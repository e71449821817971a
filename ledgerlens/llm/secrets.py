"""Secrets in texts, with DataFrame functions only.

Patterns find assignments to secret-like names, cloud access keys and long hex
strings.  Two character Markov models, one of random strings and one of
ordinary identifiers, find further keys: a long token is reported when its
transitions are likelier under the random model by a margin.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"(?<![0-9a-f])[0-9a-f]{24,}"
TOKEN = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}"
KINDS = ("assign", "access", "hex", "random")
SPANS = "array<struct<start:int,kind:int,end:int>>"

ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-"
#: Mean log-likelihood ratio per transition from which a token counts as random.
THRESHOLD = 0.5


def _spans(kind: int, pieces: Column, found: Column, keep: Column) -> Column:
    """Spans of matches from the texts between them (``pieces``) and the matches themselves.

    The three arrays are zipped first: read by position, they would be computed
    again for every match."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans"))

    def step(done: Column, item: Column) -> Column:
        begin = done["at"] + F.length(item["piece"])
        end = begin + F.length(item["found"])
        span = F.struct(begin.alias("start"), F.lit(kind).alias("kind"), end.alias("end"))
        return F.struct(end.alias("at"), F.when(item["keep"], F.concat(done["spans"], F.array(span))).otherwise(done["spans"]).alias("spans"))

    matches = F.zip_with(found, keep, lambda x, kept: F.struct(x.alias("found"), kept.alias("keep")))
    items = F.zip_with(pieces, matches, lambda piece, m: F.struct(piece.alias("piece"), m["found"].alias("found"), m["keep"].alias("keep")))
    return F.coalesce(F.aggregate(items, start, step, lambda done: done["spans"]), F.array().cast(SPANS))


def _clear_tokens(spans: Column) -> Column:
    """Those tokens among sorted ``spans`` that no other span overlaps.

    One pass: a token waits until the next span shows that it starts after it."""
    span = "struct<start:int,kind:int,end:int>"
    start = F.struct(F.lit(0).alias("reach"), F.lit(None).cast(span).alias("waiting"), F.array().cast(SPANS).alias("clear"))
    settled = lambda now: F.when(now["waiting"].isNull(), now["clear"]).otherwise(F.concat(now["clear"], F.array(now["waiting"])))

    def step(now: Column, s: Column) -> Column:
        token = F.struct(
            now["reach"].alias("reach"), F.when(s["start"] >= now["reach"], s).cast(span).alias("waiting"), settled(now).alias("clear")
        )
        other = F.struct(
            F.greatest(now["reach"], s["end"]).alias("reach"),
            F.when(now["waiting"]["end"] <= s["start"], now["waiting"]).cast(span).alias("waiting"),
            now["clear"].alias("clear"),
        )
        return F.when(s["kind"] == KINDS.index("random"), token).otherwise(other)

    return F.aggregate(spans, start, step, settled)


def _found(pattern: str, group: int = 0) -> Column:
    return F.regexp_extract_all("text", F.lit(pattern), F.lit(group))


def _codes(token: Column) -> Column:
    return F.transform(F.split(token, ""), lambda c: F.instr(F.lit(ALPHABET), c))


def _ratio(token: Column, model: Column) -> Column:
    """Mean log-likelihood ratio of a token's transitions."""
    pair = lambda a, b: F.element_at(model, ((a - 1) * len(ALPHABET) + b).cast("int"))
    n = F.length(token) - 1
    return F.aggregate(F.zip_with(F.slice(_codes(token), 1, n), F.slice(_codes(token), 2, n), pair), F.lit(0.0), lambda s, x: s + x) / n


def labelled_samples(docs: DataFrame, documents: int = 2_000) -> DataFrame:
    """``token, random``: ordinary words and identifiers of at most ``documents`` documents, and random strings.

    The documents are those with the smallest hash of their id.  Identifiers
    are words of a text joined with a date and a counter, and plain numbers.
    Random strings are digests of the same ids, written as base64, hex and
    capitals with digits, which is how keys usually look.
    """
    chosen = docs.select("doc_id").where("doc_id is not null").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(documents)
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id", "left_semi")
    found = texts.select("doc_id", F.regexp_extract_all("text", F.lit("(?<![A-Za-z0-9+/_-])[A-Za-z_-]{6,}(?![A-Za-z0-9+/_-])"), F.lit(0)).alias("words"))
    words = found.select(F.explode("words").alias("token"))
    number = F.abs(F.xxhash64("doc_id"))
    date = F.date_add(F.lit("1990-01-01").cast("date"), (number % 18_000).cast("int"))
    name = lambda i: F.coalesce(F.lower(F.get("words", F.lit(i))), F.lit("file"))
    named = F.array(
        F.concat_ws("_", name(0), name(1), F.year(date), F.lpad((number % 100).cast("string"), 2, "0")),
        F.concat_ws("-", name(1), date.cast("string"), (number % 10).cast("string")),
        F.concat(name(2), F.date_format(date, "yyyyMMdd"), F.lit("_"), (number % 1000).cast("string")),
        number.cast("string"),
    )
    words = words.unionAll(found.select(F.explode(named).alias("token")))
    digest = lambda part: F.sha2(F.concat_ws(":", F.lit(part), "doc_id"), 256)
    random = F.array(
        F.regexp_replace(F.base64(F.unhex(digest("a"))), "=", ""),
        digest("b"),
        F.upper(F.regexp_replace(F.base64(F.unhex(digest("c"))), "[^A-Za-z0-9]", "")),
    )
    return words.select("token", F.lit(False).alias("random")).unionAll(
        chosen.select(F.explode(random).alias("token"), F.lit(True).alias("random"))
    )


def fit_model(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio, random against ordinary, of each pair of characters.

    Pair counts of both classes (at most twice the squared alphabet) come to
    the driver; add-one smoothing leaves unseen pairs defined.
    """
    at = F.posexplode(F.slice(_codes(F.col("token")), 1, F.length("token") - 1))
    pairs = samples.where(F.length("token") > 1).select("random", _codes(F.col("token")).alias("codes"), at)
    counted = pairs.groupBy("random", F.col("col").alias("a"), F.get("codes", F.col("pos") + 1).alias("b")).count()
    size = len(ALPHABET)
    count = {kind: [[1.0] * size for _ in range(size)] for kind in (True, False)}
    for kind, a, b, n in counted.where("a > 0 and b > 0").collect():
        count[kind][a - 1][b - 1] += n
    return [
        math.log(r / sum(random)) - math.log(o / sum(ordinary))
        for random, ordinary in zip(count[True], count[False], strict=True)
        for r, o in zip(random, ordinary, strict=True)
    ]


def find_secrets(docs: DataFrame, model: list[float], threshold: float = THRESHOLD) -> DataFrame:
    """``doc_id`` and ``spans`` (start, kind, end) of every document, in code points, end exclusive.

    ``kind`` is a position in ``KINDS``; tokens judged by the models are
    reported where no pattern matched.  A null text has no spans; repeated
    rows are reported each; an empty table gives an empty result; other columns
    are ignored.
    """
    table = F.array(*map(F.lit, model))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    found = texts.withColumns({"assign": _found(ASSIGN), "value": _found(ASSIGN, 2), "access": _found(ACCESS), "hex": _found(HEX), "token": _found(TOKEN)})
    between = {f"{k}_between": F.when(F.size(k) > 0, F.split("text", p, -1)) for k, p in (("assign", ASSIGN), ("access", ACCESS), ("hex", HEX), ("token", TOKEN))}
    always = lambda k: F.transform(k, lambda _: F.lit(True))
    kept = {
        "assign": F.transform("value", lambda v: F.length(v) >= 6),
        "access": always("access"),
        "hex": always("hex"),
        "token": F.transform("token", lambda t: _ratio(t, table) >= threshold),
    }
    spans = {k: _spans(i, F.col(f"{k}_between"), F.col(k), kept[k]) for i, k in enumerate(kept)}
    each = found.withColumns(between).select("doc_id", *(spans[k].alias(k) for k in spans))
    base = each.select("doc_id", F.concat("assign", "access", "hex").alias("base"), "token")
    clear = F.when(F.size("token") > 0, _clear_tokens(F.array_sort(F.concat("base", "token")))).otherwise(F.col("token"))
    return base.select("doc_id", F.array_sort(F.concat("base", clear)).alias("spans"))


def span_digest(found: DataFrame) -> DataFrame:
    """Counts per pattern, all spans as text, and a hash of the patterns' spans.

    Takes ``doc_id, spans``; a span is written ``kind:start:end``, spans are joined by commas.
    """
    names = F.array(*map(F.lit, KINDS))
    written = lambda spans: F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])))
    count = lambda i: F.size(F.filter("spans", lambda s: s["kind"] == i)).cast("long").alias(f"n_{KINDS[i]}")
    return found.select(
        "doc_id",
        *map(count, range(len(KINDS))),
        F.sha2(written(F.filter("spans", lambda s: s["kind"] < 3)), 256).alias("base_sha256"),
        written(F.col("spans")).alias("spans"),
    )
