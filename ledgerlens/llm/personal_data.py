"""Personal data in texts: patterns propose, checksums confirm, context scores.

Patterns find e-mail and IP addresses, payment cards, phone numbers, bank
account numbers (IBAN) and national ids.  Cards must pass Luhn and IBANs the
mod-97 test.  A span's score starts from its kind and rises when a word about
that kind stands shortly before it; spans under the threshold are dropped.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.words import slices

KINDS = ("email", "ip", "card", "phone", "iban", "national_id")
#: Kinds with a fixed definition: their spans are reported whatever the score.
BASE_KINDS = KINDS[:4]

_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b")
_NATIONAL_ID = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")
_ANY_DIGIT = re.compile(r"[0-9]")

_LENGTHS = (
    "AD24 AE23 AL28 AT20 AZ28 BA20 BE16 BG22 BH22 BR29 BY28 CH21 CR22 CY28 CZ24 DE22 DK18 DO28 EE20 EG29 ES24 FI18 FO18 FR27 GB22 GE22 GI23 GL18 GR27"
    " GT28 HR21 HU28 IE22 IL23 IQ23 IS26 IT27 JO30 KW30 KZ20 LB28 LC32 LI21 LT20 LU20 LV21 MC27 MD24 ME22 MK19 MR27 MT31 MU30 NL18 NO15 PK24 PL28 PS29"
    " PT25 QA29 RO24 RS22 SA24 SC31 SE24 SI19 SK24 SM27 ST25 SV28 TL23 TN24 TR26 UA29 VA22 VG24 XK20"
)
#: Characters of an account number by country.
IBAN_LENGTH = {x[:2]: int(x[2:]) for x in _LENGTHS.split()}

#: Score of a confirmed span of each kind before its context is read.
START_SCORE = {"email": 0.9, "ip": 0.6, "card": 0.7, "phone": 0.6, "iban": 0.9, "national_id": 0.3}
#: Words that make a kind more likely when they stand just before the span.
CONTEXT = {
    "email": ("mail", "contact", "write"),
    "ip": ("ip", "address", "host", "server"),
    "card": ("card", "visa", "mastercard", "credit", "payment"),
    "phone": ("phone", "call", "tel", "mobile", "fax"),
    "iban": ("iban", "account", "bank", "transfer"),
    "national_id": ("ssn", "social", "security", "national", "insurance"),
}
CONTEXT_BONUS, CONTEXT_CHARS, THRESHOLD = 0.35, 48, 0.5


class Span(NamedTuple):
    start: int
    kind: int  # position in KINDS
    end: int
    score: float


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number fits."""
    total = 0
    for i, d in enumerate(map(int, reversed(digits))):
        total += d if i % 2 == 0 else 2 * d - 9 * (d > 4)
    return total % 10 == 0


def mod97(account: str) -> bool:
    """Whether the check digits of an IBAN fit."""
    moved = account[4:] + account[:4]
    return int("".join(str(int(c, 36)) for c in moved)) % 97 == 1


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right, found from their @ so that no long word is scanned twice."""
    done = 0
    for m in _DOMAIN.finditer(text):
        start = m.start()
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        if start < m.start():
            yield start, m.end()
            done = m.end()


def _accounts(text: str) -> Iterator[tuple[int, int]]:
    """Bank account numbers.

    A word after a number can look like its last group, so every group's end is
    tried: first one that gives the country's length, then the others from the last.
    """
    at = 0
    while m := _IBAN.search(text, at):
        at, end, ends = m.start() + 2, m.end(), []
        while len(account := text[m.start() : end].replace(" ", "")) >= 15:
            if len(account) <= 34 and mod97(account):
                ends.append((len(account) == IBAN_LENGTH.get(account[:2]), end))
            end = max(text.rfind(" ", m.start(), end), m.start())
        if ends:
            at = max(ends)[1]
            yield m.start(), at


def _confirmed(text: str) -> Iterator[tuple[int, int, int]]:
    if "@" in text:
        yield from ((a, 0, b) for a, b in _emails(text))
    if not _ANY_DIGIT.search(text):
        return
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) < 4 and int(part) <= 255 for part in m[0].split(".")):
            yield m.start(), 1, m.end()
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 12 and 12 <= len(digits := _digits(m[0])) <= 19 and luhn(digits):
            yield m.start(), 2, m.end()
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 9 <= len(_digits(m[0])) <= 15:
                yield m.start(), 3, m.end()
    yield from ((a, 4, b) for a, b in _accounts(text))
    for m in _NATIONAL_ID.finditer(text):
        yield m.start(), 5, m.end()


def find_spans(text: str | None) -> list[Span]:
    """Spans by start, then kind; offsets count code points, the end is exclusive."""
    spans = []
    for start, kind, end in _confirmed(text or ""):
        before = text[max(0, start - CONTEXT_CHARS) : start].lower()
        near = any(re.search(rf"\b{word}", before) for word in CONTEXT[KINDS[kind]])
        score = min(1.0, START_SCORE[KINDS[kind]] + CONTEXT_BONUS * near)
        if KINDS[kind] in BASE_KINDS or score >= THRESHOLD:
            spans.append(Span(start, kind, end, score))
    return sorted(spans)


def personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id`` and its ``spans`` (start, end, kind, score), one row per document.

    A null text has no spans; repeated rows are reported each; an empty table
    gives an empty result; other columns are ignored.
    """
    item = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string()), ("score", pa.float64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [[(s.start, s.end, KINDS[s.kind], s.score) for s in find_spans(t)] for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.list_(item))], ["doc_id", "spans"])

    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return source.mapInArrow(run, "doc_id long, spans array<struct<start: long, end: long, kind: string, score: double>>")


def span_digest(found: DataFrame) -> DataFrame:
    """Counts per kind, all spans as text, and a hash of the fixed kinds' spans.

    Takes ``doc_id, spans``; a span is written ``kind:start:end``, spans are joined by commas.
    """
    written = lambda spans: F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *map(count, KINDS), F.sha2(written(base), 256).alias("base_sha256"), written(F.col("spans")).alias("spans")
    )
