"""The payment mart, reconciliations, SWIFT fields and client groups."""

from __future__ import annotations

import datetime as dt
import random
import re
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerlens import schemas
from ledgerlens.functions.keys import id_of_key, padded_key
from ledgerlens.operators import mart, payments as pay, swift
from ledgerlens.plans import lookup_jobs, payment_jobs
from ledgerlens.sources.tables import read_tables
from tests.conftest import rows_of, table_folder
from tests.test_cases import frame
from tests.test_plans import plan_text

D = dt.date
ODD = table_folder("odd")


def test_ids_and_keys_match_both_ways(spark):
    ids = [0, 1, 10, 9_999_999_999, -5, 10_000_000_000]
    keys = spark.createDataFrame([(i,) for i in ids], "id long").select("id", padded_key("id", 10).alias("key"))
    assert {r.id: r.back for r in keys.select("id", id_of_key("key", 10).alias("back")).collect()} == {
        **{i: i for i in ids[:-1]},
        ids[-1]: 1_000_000_000,  # a key that was cut is the key of another id
    }
    strange = spark.createDataFrame([(k,) for k in ["", "12", "00000000 7", "00000000x7", None]], "key string")
    assert [r[0] for r in strange.select(id_of_key("key", 10)).collect()] == [None] * 5


# ------------------------------------------------------------------ client groups


def _groups(links):
    """Union-find over pairs: member -> (lowest member, size)."""
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in links:
        parent[max(find(a), find(b))] = min(find(a), find(b))
    roots = {x: find(x) for x in list(parent)}
    return {x: (r, list(roots.values()).count(r)) for x, r in roots.items()}


def test_client_groups_follow_chains_to_their_end(spark):
    rng = random.Random(5)
    chain = list(range(100, 1100))
    rng.shuffle(chain)
    links = list(zip(chain, chain[1:])) + [(5000 + rng.randrange(300), 5000 + rng.randrange(300)) for _ in range(200)]
    links = [(a, b) if rng.random() < 0.5 else (b, a) for a, b in links if a != b]
    nobody = [(-1, 100), (100, 1), (1, 5000), (None, 7), (8, None), (9, 9)]
    payments = spark.createDataFrame(links + nobody + links[:50], "payer_id long, receiver_id long")
    got = {r.party_id: (r.group_id, r.group_size) for r in pay.linked_client_groups(payments).collect()}
    assert got == _groups(links)
    assert got[chain[0]] == (100, 1000)


# ------------------------------------------------------------------ mart


def test_mart_holds_what_the_single_jobs_give(spark):
    got = payment_jobs.payment_mart(spark, ODD).cache()
    payments, texts = read_tables(spark, ODD, "payments", "payment_texts")
    assert rows_of(got.select(payments.columns)) == rows_of(payments)
    categories = lookup_jobs.category_as_of(spark, ODD)
    assert rows_of(got.select("payment_id", "receiver_category")) == rows_of(categories.select("payment_id", categories.columns[-1]))
    assert rows_of(got.select("payment_id", "note_text")) == rows_of(lookup_jobs.swift_note(spark, ODD).select("payment_id", "note_text"))
    grounds = {r.payment_id: r.ground for r in texts.collect()}
    assert all(r.ground == grounds.get(r.payment_id) for r in got.collect())
    assert got.where("closed is null or operation_count is null").count() == 0


def test_mart_moves_the_wide_payment_rows_once(spark):
    """One exchange carries all payment columns, however many tables are joined."""
    names = ("payments", "payment_texts", "operations", "operation_statuses", "object_categories", "notes")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan_text(mart.payment_mart(*read_tables(spark, ODD, *names)))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    exchanged = re.findall(r"\) Exchange\nInput \[\d+\]: \[([^\]]*)\]", text)
    assert sum("payer_account" in columns for columns in exchanged) == 1


# ------------------------------------------------------------------ reconciliation


def test_findings_of_payments_against_the_ledger(spark):
    def posting(number, payment, amount):
        return dict(posting_id=number, document_id=payment, account_no=f"{number:020d}", chapter=None,
                    posting_date=D(2021, 1, 1), amount=amount and Decimal(amount), recorded_at=dt.datetime(2021, 1, 1))

    postings = [
        posting(1, 10, "5"), posting(2, 10, "-5"), posting(2, 10, "-5"),  # closed, balanced; a copy counts once
        posting(3, 11, "5"), posting(4, 11, None),  # closed, out of balance
        posting(5, 12, "5"), posting(6, 12, "-5"),  # open, yet booked
        posting(7, 99, "5"), posting(8, None, "5"),  # no payment
    ]
    closed = {10: 900, 11: 901, 13: 903, 98: 904}
    operations = [dict(operation_id=o, document_key=str(p).zfill(34), doc_kind=7, oper_date=D(2021, 1, 1)) for p, o in closed.items()]
    operations += [dict(operation_id=902, document_key="12".zfill(34), doc_kind=201), dict(operation_id=905, document_key="13", doc_kind=201)]
    statuses = [dict(operation_id=o, status_kind=291, status_value=3) for o in closed.values()]
    statuses += [dict(operation_id=902, status_kind=291, status_value=2), dict(operation_id=902, status_kind=292, status_value=3)]
    found = mart.reconcile_payments_with_ledger(
        frame(spark, schemas.PAYMENTS, [dict(payment_id=p, amount=Decimal(1), currency="810") for p in (10, 11, 12, 13, 14)]),
        frame(spark, schemas.POSTINGS, postings),
        frame(spark, schemas.OPERATIONS, operations),
        frame(spark, schemas.OPERATION_STATUSES, statuses),
    )
    assert {tuple(r) for r in found.collect()} == {
        (11, "unbalanced", 2, Decimal(5)),
        (12, "not_closed", 2, Decimal(0)),
        (13, "not_booked", 0, Decimal(0)),
    }


GOOD = (D(2021, 2, 3), "RUB", Decimal("250.5"))
FIELDS_32A = {
    ":20:X\r\n:32A:210203RUB250,5\r\n:70:Y": GOOD,
    ":32A:210203RUB250,5": GOOD,
    ":32A:210203RUB250,5\r\n:32A:200101USD1,": GOOD,
    ":32A:210203RUB250,": (D(2021, 2, 3), "RUB", Decimal(250)),
    ":32A:990203RUB12345678901234,99\r\n": (D(2099, 2, 3), "RUB", Decimal("12345678901234.99")),
    ":32A:\r\n:32A:210203RUB250,5": None,  # the first such line counts
    ":32A:210230RUB250,5": None,  # no such day
    ":32A:210203RUB250.5": None,
    ":32A:210203RUB250": None,
    ":32A:210203RUB250,555": None,
    ":32A:210203RUB,5": None,
    ":32A:210203RUB123456789012345,5": None,
    ":32A:210203rub250,5": None,
    ":32A: 210203RUB250,5": None,
    ":32A:210203RUB250,5 ": None,
    ":32A:210203RUB250,5\n": None,  # only CR LF ends a line
    ":20:X\n:32A:210203RUB250,5": None,
    "x:32A:210203RUB250,5": None,
    "": None,
    None: None,
}


def _notes(spark, payloads, **columns):
    rows = [dict(note_id=i, object_type=501, object_key=str(i).zfill(10), note_kind=150, payload=p and bytearray(p)) | columns for i, p in enumerate(payloads, 1)]
    return frame(spark, schemas.NOTES, rows)


def test_value_date_field_has_exactly_its_form(spark):
    payments = [dict(payment_id=i, value_date=D(2021, 2, 3), amount=Decimal("250.5"), currency="840") for i in range(1, 40)]
    notes = _notes(spark, [None if t is None else t.encode() for t in FIELDS_32A])
    got = sorted(swift.reconcile_swift_notes(frame(spark, schemas.PAYMENTS, payments), notes).collect())
    for row, (text, want) in zip(got, FIELDS_32A.items(), strict=True):
        assert (row.swift_date, row.swift_currency, row.swift_amount) == (want or (None, None, None)), text
        assert row.agrees == (want == GOOD), text


def test_notes_fall_into_fields(spark):
    payloads = [
        b"head\r\n:20:A\r\n:50K:one\r\n two \r\nthree\n\r\n:70:\r\n:70:x:71A:\r\n\0\0",
        "::1:\r\n:59:Возврат".encode("windows-1251"),
        ":59:Возврат\r\n\r\n".encode(),
        b":5:no\r\n:590:no\r\n:59k:no\r\n:59KK:no",
        b":20:\x98\xff",
        None,
        b"",
    ]
    got = sorted(tuple(r) for r in swift.note_fields(_notes(spark, payloads)).collect())
    assert got == [
        (1, 1, "20", "A"),
        (1, 2, "50K", "one\n two \nthree\n"),
        (1, 3, "70", ""),
        (1, 4, "70", "x:71A:"),
        (2, 1, "59", "Возврат"),
        (3, 1, "59", "Возврат\n"),
        (5, 1, "20", "\ufffdя"),
    ]
    assert swift.note_fields(_notes(spark, payloads, note_kind=149)).count() == 0


def test_other_kinds_come_second(spark):
    notes = frame(spark, schemas.NOTES, [
        dict(note_id=n, object_type=501, object_key="0000000001", note_kind=k, payload=bytearray(f":32A:210203RUB{n},".encode()))
        for n, k in [(1, 151), (3, 150), (2, 150), (0, 149)]
    ])
    payments = frame(spark, schemas.PAYMENTS, [dict(payment_id=1, amount=Decimal(2), currency="810")])
    (row,) = swift.reconcile_swift_notes(payments, notes).collect()
    assert (row.note_id, row.swift_amount, row.agrees) == (2, Decimal(2), False)


def test_mart_is_stored_by_month(spark, scratch_dir):
    names = ("payments", "payment_texts", "operations", "operation_statuses", "object_categories", "notes")
    wide = mart.payment_mart(*read_tables(spark, ODD, *names))
    assert wide.where("value_month is distinct from trunc(value_date, 'month')").count() == 0
    assert wide.select(F.countDistinct("payment_id")).first()[0] == wide.count()
