"""Hand-worked cases for the rules that are easy to get wrong."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlens import schemas
from ledgerlens.operators import audit, ledger, lookups, notes, orders, packs, payments, rollback
from ledgerlens.plans.ledger_jobs import write_pnl_report
from ledgerlens.sources.sinks import read_lines

D = dt.date


def frame(spark, schema, rows):
    """Rows given as dicts; missing columns are null."""
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


# ------------------------------------------------------------------ P&L


def _account_no(balance_account, currency, serial, symbol):
    return f"{balance_account}{currency}{serial:05d}{symbol}000"


PNL_ROWS = [
    ("70601", "810", "1101", 1, "-1500"),
    ("70601", "810", "1101", 1, "500"),
    ("70602", "810", "1101", 1, "3000"),
    ("70601", "840", "1101", 1, "250"),
    ("70603", "978", "1101", 1, "-125.50"),
    ("70606", "810", "1101", 1, "4000"),
    ("70607", "840", "2202", 1, "0"),
    ("70604", "810", "1101", 1, "9999"),
    ("70601", "810", "1101", 3, "9999"),
]


def _pnl_tables(spark, rows):
    accts, posts = [], []
    for i, (bal, cur, sym, chapter, balance) in enumerate(rows, start=1):
        no = _account_no(bal, cur, i, sym)
        accts.append(dict(account_id=i, account_no=no, balance_account=bal, chapter=chapter, opened_date=D(2019, 1, 1)))
        posts.append(
            dict(
                posting_id=i,
                document_id=i,
                account_no=no,
                chapter=chapter,
                posting_date=D(2021, 6, 1),
                amount=Decimal(balance),
                recorded_at=dt.datetime(2021, 6, 1),
            )
        )
    return frame(spark, schemas.ACCOUNTS, accts), frame(spark, schemas.POSTINGS, posts)


def _report(spark, rows, local="sum"):
    accounts, postings = _pnl_tables(spark, rows)
    bal = ledger.balances_as_of(ledger.pnl_accounts(accounts), postings, D(2021, 12, 31), restrict=True)
    return ledger.pnl_report(ledger.pnl_symbol_totals(bal), local=local)


def test_pnl_report_file_text(spark, scratch_dir):
    path = write_pnl_report(_report(spark, PNL_ROWS), f"{scratch_dir}/report.csv")
    lines = [r.line for r in read_lines(spark, path).orderBy("line_no").collect()]
    assert lines == [
        '"11101","5.0000000","0.3755000","5.3755000"',
        '"21101","4.0000000","0.0000000","4.0000000"',
        '"22202","0.0000000","0.0000000","0.0000000"',
    ]


def test_pnl_report_last_local_amount(spark):
    got = {r.symbol: (r.local_amount, r.foreign_amount, r.total_amount) for r in _report(spark, PNL_ROWS, "last").collect()}
    assert got["11101"] == (Decimal("3.0000000"), Decimal("0.3755000"), Decimal("3.3755000"))
    assert got["21101"] == (Decimal("4.0000000"), Decimal("0E-7"), Decimal("4.0000000"))


def test_pnl_report_empty_input_gives_no_rows(spark):
    assert _report(spark, []).count() == 0


def test_pnl_absolute_value_applies_per_account(spark):
    totals = {
        (r.symbol, r.balance_account, r.currency): r.amount
        for r in ledger.pnl_symbol_totals(
            ledger.balances_as_of(
                ledger.pnl_accounts(_pnl_tables(spark, PNL_ROWS)[0]), _pnl_tables(spark, PNL_ROWS)[1], D(2021, 12, 31)
            )
        ).collect()
    }
    assert totals[("11101", "70601", "810")] == Decimal("2.0000000")


def test_posting_copies_and_null_amounts_count_once(spark):
    accounts, postings = _pnl_tables(spark, PNL_ROWS[:1])
    extra = frame(
        spark,
        schemas.POSTINGS,
        [
            dict(posting_id=1, document_id=1, account_no=_account_no("70601", "810", 1, "1101"), chapter=1,
                 posting_date=D(2021, 6, 1), amount=Decimal("-1500"), recorded_at=dt.datetime(2021, 6, 1)),
            dict(posting_id=50, document_id=1, account_no=_account_no("70601", "810", 1, "1101"), chapter=1,
                 posting_date=D(2021, 6, 1), amount=None, recorded_at=dt.datetime(2021, 6, 1)),
            dict(posting_id=51, document_id=1, account_no=_account_no("70601", "810", 1, "1101"), chapter=1,
                 posting_date=D(2022, 6, 1), amount=Decimal("7"), recorded_at=dt.datetime(2022, 6, 1)),
        ],
    )
    out = ledger.balances_as_of(accounts, postings.unionByName(extra), D(2021, 12, 31)).collect()
    assert [r.balance for r in out] == [Decimal("-1500.0000")]


def test_balances_at_month_ends_are_cumulative(spark):
    accounts, postings = _pnl_tables(spark, PNL_ROWS[:1])
    out = ledger.balances_at_dates(accounts, postings, ledger.month_ends(D(2021, 5, 1), D(2021, 7, 1)))
    got = [(r.as_of, r.balance) for r in out.orderBy("as_of").collect()]
    assert got == [
        (D(2021, 5, 31), Decimal("0.0000")),
        (D(2021, 6, 30), Decimal("-1500.0000")),
        (D(2021, 7, 31), Decimal("-1500.0000")),
    ]


# ------------------------------------------------------------------ screening

BASE_PAYMENT = dict(
    payment_id=10,
    payer_id=1,
    receiver_id=2,
    payer_account="40702810000000000001",
    receiver_account="30102810000000000002",
    value_date=D(2021, 5, 5),
    amount=Decimal("10"),
    currency="810",
)


def _clients(spark, keyword="loan repayment", ground="Loan Repayment", payment=None, ops=None, statuses=None,
             codes=None, wildcards=True):
    pay = frame(spark, schemas.PAYMENTS, [{**BASE_PAYMENT, **(payment or {})}])
    key = "10".rjust(34, "0")
    ops = ops if ops is not None else [dict(operation_id=100, document_key=key, doc_kind=201, oper_date=D(2021, 5, 5))]
    statuses = statuses if statuses is not None else [dict(operation_id=100, status_kind=291, status_value=3)]
    codes = codes if codes is not None else [
        dict(object_id=1, object_type=3, code_kind=1, code="A1"),
        dict(object_id=2, object_type=3, code_kind=1, code="B1"),
    ]
    screened = payments.screen_closed_payments(
        pay,
        frame(spark, schemas.OPERATIONS, ops),
        frame(spark, schemas.OPERATION_STATUSES, statuses),
        frame(spark, schemas.PAYMENT_TEXTS, [dict(payment_id=10, ground=ground)]),
        keyword,
        D(2020, 1, 1),
        D(2021, 12, 31),
        wildcards=wildcards,
    )
    return [r.party_id for r in payments.keyword_clients(screened, frame(spark, schemas.OBJECT_CODES, codes)).collect()]


@pytest.mark.parametrize(
    "kwargs,expected",
    [
        (dict(), [1, 2]),
        (dict(ground="LOANREPAY MENT"), [1, 2]),
        (dict(ground="Loan\tRepayment"), []),
        (dict(keyword="возврат займа", ground="Возврат ЗАЙМА"), [1, 2]),
        (dict(keyword="l_an%ment"), [1, 2]),
        (dict(keyword="l_an%ment", wildcards=False), []),
        (dict(keyword="o'neil\\x", ground="o'neil\\x"), [1, 2]),
        (dict(keyword=""), [1, 2]),
        (dict(keyword="", ground=None), []),
        (dict(keyword="", ground="   "), []),
        (dict(payment=dict(payer_account="40712810000000000001", receiver_account="30112810000000000002")), [1, 2]),
        (dict(payment=dict(payer_account="40012810000000000001", receiver_account="40912810000000000002")), []),
        (dict(payment=dict(value_date=D(2020, 1, 1))), [1, 2]),
        (dict(payment=dict(value_date=D(2021, 12, 31))), [1, 2]),
        (dict(payment=dict(value_date=D(2022, 1, 1))), []),
        (dict(statuses=[dict(operation_id=100, status_kind=291, status_value=2)]), []),
        (dict(statuses=[dict(operation_id=100, status_kind=292, status_value=3)]), []),
        (dict(ops=[dict(operation_id=100, document_key="10".rjust(34, "0"), doc_kind=70, oper_date=D(2021, 5, 5))]), []),
        (
            dict(
                ops=[
                    dict(operation_id=100, document_key="10".rjust(34, "0"), doc_kind=201, oper_date=D(2021, 5, 5)),
                    dict(operation_id=101, document_key="10".rjust(34, "0"), doc_kind=16, oper_date=D(2021, 5, 5)),
                ],
                statuses=[
                    dict(operation_id=100, status_kind=291, status_value=3),
                    dict(operation_id=101, status_kind=291, status_value=3),
                ],
            ),
            [1, 2],
        ),
        (dict(payment=dict(receiver_id=-1)), [1]),
        (dict(codes=[dict(object_id=1, object_type=3, code_kind=1, code="A1")]), [1]),
        (
            dict(
                codes=[
                    dict(object_id=1, object_type=3, code_kind=1, code="A1"),
                    dict(object_id=1, object_type=3, code_kind=1, code="A2"),
                    dict(object_id=2, object_type=3, code_kind=1, code="B1"),
                ]
            ),
            [1, 1, 2],
        ),
    ],
)
def test_keyword_screening_cases(spark, kwargs, expected):
    assert _clients(spark, **kwargs) == expected


# ------------------------------------------------------------------ categories

PROBE_DATE = D(2020, 6, 30)


def _cat(attr, valid_from=D(2020, 1, 1), valid_to=D(2020, 12, 31), general="X", sys_date=D(2020, 1, 1),
         time=(0, 0, 0)):
    return dict(
        object_type=3,
        object_key="0000000007",
        group_id=1,
        attr_id=attr,
        valid_from=valid_from,
        valid_to=valid_to,
        general_flag=general,
        sys_date=sys_date,
        sys_time=dt.datetime(2000, 1, 1, *time),
    )


def _category(spark, history, probes=1):
    cats = frame(spark, schemas.OBJECT_CATEGORIES, history)
    df = spark.createDataFrame([(i, 7, PROBE_DATE) for i in range(probes)], "row long, party long, d date")
    return [r.category for r in lookups.category_as_of(df, cats, "party", "d").orderBy("row").collect()]


@pytest.mark.parametrize(
    "history,expected",
    [
        ([], 0),
        ([_cat(5, valid_from=PROBE_DATE, valid_to=PROBE_DATE)], 5),
        ([_cat(5, sys_date=D(2020, 3, 1), time=(9, 0, 59)), _cat(6, sys_date=D(2020, 3, 1), time=(10, 0, 1))], 6),
        ([_cat(5, valid_from=D(2020, 6, 1), sys_date=D(2020, 6, 1)), _cat(6, sys_date=D(2021, 2, 1))], 6),
        ([_cat(5, time=(8, 0, 0)), _cat(5, time=(8, 0, 0))], 0),
        ([_cat(5, time=(8, 0, 0)), _cat(6, time=(8, 0, 0)), _cat(7, time=(9, 0, 0))], 7),
        ([_cat(5), _cat(6, general=None, sys_date=D(2020, 2, 1))], 5),
        ([_cat(5), _cat(6, valid_to=D(2020, 6, 29), sys_date=D(2020, 2, 1))], 5),
        ([_cat(None)], None),
        ([_cat(5, valid_to=None)], 0),
    ],
)
def test_category_cases(spark, history, expected):
    assert _category(spark, history) == [expected]


def test_category_repeated_probes_do_not_tie(spark):
    assert _category(spark, [_cat(5)], probes=2) == [5, 5]


def test_category_null_time_is_midnight_and_null_date_disqualifies(spark):
    early = {**_cat(5), "sys_time": None, "sys_date": D(2020, 3, 2)}
    late = _cat(6, sys_date=D(2020, 3, 1), time=(23, 59, 59))
    assert _category(spark, [early, late]) == [5]
    assert _category(spark, [{**_cat(5), "sys_date": None}]) == [0]


# ------------------------------------------------------------------ notes


RACE_T0 = dt.datetime(2021, 3, 14, 2, 30, 0)  # a wall-clock time that some zones skip


def _timed_cmd(seq, op, seconds, key="0000000001", kind=150):
    return dict(seq=seq, ts=RACE_T0 + dt.timedelta(seconds=seconds), op=op, object_type=501, object_key=key,
                note_kind=kind, note_value="v" if op == 1 else None)


def _racing(spark, rows, seconds=10):
    df = frame(spark, schemas.NOTE_COMMANDS, rows)
    flags = notes.racing_flags(df, dt.timedelta(seconds=seconds))
    return {r.seq: r.racing for r in flags.collect()}


def test_racing_window_is_inclusive_and_needs_opposite_ops(spark):
    rows = [_timed_cmd(1, 1, 0), _timed_cmd(2, 2, 10), _timed_cmd(3, 1, 30), _timed_cmd(4, 1, 35), _timed_cmd(5, 2, 45.000001),
            _timed_cmd(6, 2, 0, key="0000000002"), _timed_cmd(7, 3, 1), _timed_cmd(8, 2, 1, key=None)]
    assert _racing(spark, rows) == {1: True, 2: True, 3: False, 4: False, 5: False, 6: False}


def test_command_conflicts_count_each_command_once(spark):
    rows = [_timed_cmd(1, 1, 0), _timed_cmd(1, 1, 0), _timed_cmd(2, 2, 5), _timed_cmd(3, 1, 100), _timed_cmd(4, 2, 500, kind=151)]
    df = frame(spark, schemas.NOTE_COMMANDS, rows)
    got = [tuple(r) for r in notes.command_conflicts(df, dt.timedelta(seconds=10)).collect()]
    assert got == [(501, "0000000001", 150, 2, 1, 2, RACE_T0, 3, 1)]


@pytest.mark.parametrize("seed", [1, 2])
def test_racing_flags_match_brute_force(spark, seed):
    rnd = random.Random(seed)
    rows = []
    for seq in range(1, 200):
        offset = rnd.choice([-1, 1]) * rnd.randrange(0, 400) + rnd.random() * rnd.choice([0, 1])
        if rnd.random() < 0.1:
            offset -= 52 * 365 * 86400  # before 1970
        rows.append(_timed_cmd(seq, rnd.choice([1, 2]), offset, key=rnd.choice(["0000000001", "0000000002"])))
    got = _racing(spark, rows, seconds=30)
    for r in rows:
        partners = [o for o in rows if o["object_key"] == r["object_key"] and o["op"] != r["op"]
                    and abs(o["ts"] - r["ts"]) <= dt.timedelta(seconds=30)]
        assert got[r["seq"]] == bool(partners), r


def _note(note_id, kind, text, object_type=501, key="0000000042"):
    return dict(note_id=note_id, object_type=object_type, object_key=key, note_kind=kind,
                payload=None if text is None else bytearray(text.encode("utf-8")))


@pytest.mark.parametrize(
    "rows,expected",
    [
        ([_note(1, 151, "b"), _note(2, 150, "a"), _note(3, 149, "c")], "a"),
        ([_note(1, 152, "x")], None),
        ([_note(1, 150, "x", object_type=3)], None),
        ([_note(2, 150, "late"), _note(1, 150, "first\r\n\x00 ")], "first\r\n\x00 "),
    ],
)
def test_swift_note_choice(spark, rows, expected):
    pays = spark.createDataFrame([(42,), (42,), (43,)], "payment_id long")
    out = lookups.swift_note(pays, frame(spark, schemas.NOTES, rows), "payment_id").collect()
    assert len(out) == 3
    assert sorted((r.payment_id, r.note_text) for r in out) == [(42, expected), (42, expected), (43, None)]


def _cmd(seq, op, value=None, key="0000000042", kind=150, object_type=501):
    return dict(seq=seq, ts=dt.datetime(2021, 1, 1), op=op, object_type=object_type, object_key=key,
                note_kind=kind, note_value=value)


def test_note_command_fold_and_idempotence(spark):
    base = frame(spark, schemas.NOTES, [_note(7, 150, "old"), _note(8, 150, "older"), _note(9, 151, "keep")])
    cmds = frame(
        spark,
        schemas.NOTE_COMMANDS,
        [_cmd(1, 1, "a"), _cmd(2, 2), _cmd(3, 1, "b"), _cmd(3, 1, "b"), _cmd(4, 2, key="0000000099"),
         _cmd(5, 9, "x"), _cmd(6, 1, None), _cmd(7, 1, "y", key=None)],
    )
    out, rejects = notes.apply_note_commands(base, cmds)
    got = sorted((r.note_id, r.note_kind, bytes(r.payload)) for r in out.collect())
    assert got == [(3, 150, b"b"), (9, 151, b"keep")]
    assert sorted((r.seq, r.reason) for r in rejects.collect()) == [(5, "unknown_op"), (6, "null_value"), (7, "null_key")]
    again, _ = notes.apply_note_commands(out, cmds)
    assert sorted((r.note_id, bytes(r.payload)) for r in again.collect()) == [(3, b"b"), (9, b"keep")]


# ------------------------------------------------------------------ packs


def _requests(spark, modes, session=1):
    rows = [
        dict(seq=i, session_id=session, payment_id=100 + i, doc_kind=16, pack_mode=m, requested_at=dt.datetime(2021, 1, 1))
        for i, m in enumerate(modes, start=1)
    ]
    return frame(spark, schemas.STEP_REQUESTS, rows)


def test_assign_packs_example(spark):
    out = packs.assign_packs(_requests(spark, [1, 0, 1, 2, 1]))
    assert [r.pack_id for r in out.orderBy("seq").collect()] == [4, 2, 4, 4, None]


def test_assign_packs_blocks_do_not_change_result(spark):
    modes = [1, 1, 0, 2, 1, 2, 0, 1, 1, 1, 2, 1]
    small = packs.assign_packs(_requests(spark, modes), block_size=2)
    big = packs.assign_packs(_requests(spark, modes))
    assert sorted(small.select("seq", "pack_id").collect()) == sorted(big.select("seq", "pack_id").collect())


def test_pack_outcomes_example(spark):
    def key(pid):
        return str(pid).rjust(34, "0")

    ops = frame(
        spark,
        schemas.OPERATIONS,
        [dict(operation_id=i, document_key=key(100 + i), doc_kind=16, oper_date=D(2021, 1, 1)) for i in (1, 2, 4, 5)],
    )
    out = packs.pack_outcomes(packs.assign_packs(_requests(spark, [1, 0, 1, 2, 1])), ops)
    got = sorted(tuple(r) for r in out.collect())
    assert got == [(2, 1, 0, None), (4, 3, 1, "no_operation:103")]


# ------------------------------------------------------------------ orders, rollback, audit


def _order(seq, number, **kw):
    row = dict(seq=seq, order_number=number, notify_number=32746, order_date=D(2021, 1, 1), sell_sum=Decimal("100"),
               sell_account="40702810000000000001", sell_rate=Decimal("34.52"), transfer_sum=Decimal("75"),
               transfer_account="40702840000000000001")
    row.update(kw)
    return row


def test_transfer_orders(spark):
    reqs = frame(
        spark,
        schemas.TRANSFER_ORDER_REQUESTS,
        [_order(1, 129), _order(2, 129), _order(3, 130, sell_account="40702"), _order(4, 131, sell_sum=Decimal("-1")),
         _order(5, 132, sell_rate=Decimal("0")), _order(6, 133, transfer_sum=Decimal("0")),
         _order(7, 134, sell_rate=None, sell_account=None)],
    )
    accepted, rejects = orders.ingest_transfer_orders(None, reqs)
    assert sorted((r.seq, r.sell_scale) for r in accepted.collect()) == [(1, 1), (6, 1)]
    assert sorted((r.seq, r.reason) for r in rejects.collect()) == [
        (2, "duplicate_number"), (3, "bad_account"), (4, "bad_amount"), (5, "bad_rate"), (7, "bad_account")]
    replay, _ = orders.ingest_transfer_orders(accepted, reqs)
    assert replay.count() == 0


def test_rollback(spark):
    pays = frame(spark, schemas.PAYMENTS, [{**BASE_PAYMENT, "payment_id": 1}, {**BASE_PAYMENT, "payment_id": 2}])
    texts = frame(spark, schemas.PAYMENT_TEXTS, [dict(payment_id=1, ground="a"), dict(payment_id=2, ground="b")])
    ops = frame(spark, schemas.OPERATIONS, [dict(operation_id=i, document_key=str(i).rjust(34, "0"), doc_kind=16,
                                                 oper_date=D(2021, 1, 1)) for i in (1, 2)])
    sts = frame(spark, schemas.OPERATION_STATUSES, [dict(operation_id=i, status_kind=291, status_value=3) for i in (1, 2)])
    reqs = spark.createDataFrame([(1, 2, 7), (2, 9, 7), (3, 2, 8)], "seq long, payment_id long, operator_id int")
    out = rollback.rollback_payments(pays, texts, ops, sts, reqs)
    assert [r.payment_id for r in out.payments.collect()] == [1]
    assert [r.payment_id for r in out.payment_texts.collect()] == [1]
    assert [r.operation_id for r in out.operations.collect()] == [1]
    assert [r.operation_id for r in out.operation_statuses.collect()] == [1]
    assert [tuple(r) for r in out.rejects.collect()] == [(2, 9, 7, 455)]


def test_route_postings(spark):
    df = spark.createDataFrame([(1, 1), (2, 3), (3, None)], "posting_id long, chapter int")
    assert [r.route for r in ledger.route_postings(df).orderBy("posting_id").collect()] == [
        "balance_sheet", "other", "other"]


def test_audit_arguments(spark):
    calls = spark.createDataFrame([(1, 501, None)], "id long, a int, b string")
    out = audit.audit_arguments(calls, "id", "notes", "set", ["a", "b"]).collect()
    assert [tuple(r) for r in out] == [(1, "NOTES", "SET", 0, "501"), (1, "NOTES", "SET", 1, None)]


def test_argument_types(spark):
    log = spark.createDataFrame(
        [(1, "M", "R", '[1, "a", 2.00, true, null, [1], {"k": 1}, 1e5, "12", -0.5]')],
        "call_id long, module string, routine string, arguments string",
    )
    got = [r.type_tag for r in audit.argument_types(log).orderBy("position").collect()]
    assert got == ["INTEGER", "STRING", "MONEY", "BOOL", "UNDEF", "UNKNOWN", "OBJECT", "MONEY", "STRING", "MONEY"]
    profile = audit.argument_type_profile(audit.argument_types(log)).where(F.col("position") == 0).collect()
    assert [tuple(r) for r in profile] == [(0, "INTEGER", 1)]


def test_category_lookup_keeps_latest_single_winner(spark):
    history = [_cat(5, time=(8, 0, 0)), _cat(5, time=(8, 0, 0)), _cat(6, time=(7, 0, 0)),
               _cat(7, valid_to=D(2020, 6, 29), time=(9, 0, 0)), _cat(8, time=(6, 0, 0))]
    probes = spark.createDataFrame(
        [(3, "0000000007", 1, PROBE_DATE), (3, "0000000007", 1, D(2020, 6, 1))],
        "object_type int, object_key string, group_id int, as_of date",
    )
    cats = frame(spark, schemas.OBJECT_CATEGORIES, history)
    got = sorted(tuple(r) for r in lookups.resolve_categories(probes, cats).collect())
    assert [r[-2:] for r in got] == [(1, 7), (2, 0)]


def _brute_lookup(history, day):
    live = [h for h in history if h["valid_from"] <= day <= h["valid_to"]]
    if not live:
        return None, 0
    moment = max((h["sys_date"], h["sys_time"].time()) for h in live)
    winners = [h for h in live if (h["sys_date"], h["sys_time"].time()) == moment]
    return len(winners), (winners[0]["attr_id"] if len(winners) == 1 else 0)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_category_lookup_matches_brute_force_on_random_histories(spark, seed):
    rnd = random.Random(seed)
    edges = [D(1, 1, 1), D(1969, 12, 31), D(1970, 1, 1), D(2019, 1, 1), D(2020, 2, 29), D(9999, 12, 30),
             D(9999, 12, 31)]

    def some_day():
        return rnd.choice(edges) if rnd.random() < 0.3 else D(2018, 1, 1) + dt.timedelta(days=rnd.randrange(2000))

    history = []
    for _ in range(60):
        start, end = sorted([some_day(), some_day()])
        if rnd.random() < 0.3:
            end = D(9999, 12, 31)  # open-ended rows nest every later one
        history.append(_cat(rnd.choice([1, 2, None]), valid_from=start, valid_to=end,
                            sys_date=D(2020, 1, rnd.randrange(1, 4)), time=(rnd.randrange(2), 0, 0)))
    history += history[:5]  # repeated rows tie with themselves
    days = sorted({some_day() for _ in range(80)} | {h["valid_from"] for h in history} | set(edges))
    probes = spark.createDataFrame(
        [(3, "0000000007", 1, d) for d in days], "object_type int, object_key string, group_id int, as_of date"
    )
    cats = frame(spark, schemas.OBJECT_CATEGORIES, history)
    got = {r.as_of: (r.winners, r.category) for r in lookups.resolve_categories(probes, cats).collect()}
    for d in days:
        want = _brute_lookup(history, d)
        assert got.get(d, (None, 0)) == want, d


def test_covering_blocks_partition_the_range(spark):
    ranges = [(0, 0), (0, 1), (1, 1), (3, 12), (5, 4), (1000, 1023), (1, (1 << 22) - 2), (17, 3652058)]
    df = lookups.covering_blocks(spark.createDataFrame(ranges, "a long, b long"), "a", "b")
    blocks = {}
    for r in df.collect():
        blocks.setdefault((r.a, r.b), []).append((r.level, r.node))
    for a, b in ranges:
        spans = sorted((k << lv, ((k + 1) << lv) - 1) for lv, k in blocks.get((a, b), []))
        if a > b:
            assert spans == []
            continue
        assert spans[0][0] == a and spans[-1][1] == b
        assert all(x[1] + 1 == y[0] for x, y in zip(spans, spans[1:]))
        assert len(spans) <= 2 * 15 * len(lookups.TREE_LEVELS)


def test_swift_note_single_byte_charset(spark):
    # made-up note text for the test, stored in a single-byte code page
    text = "Оплата услуг №5\r\n"
    notes_df = frame(spark, schemas.NOTES, [dict(note_id=1, object_type=501, object_key="0000000042", note_kind=150,
                                                 payload=bytearray(text.encode("cp1251")))])
    pays = spark.createDataFrame([(42,)], "payment_id long")
    got = lookups.swift_note(pays, notes_df, "payment_id", charset="windows-1251").collect()
    assert got[0].note_text == text
    utf8 = lookups.swift_note(pays, notes_df, "payment_id").collect()
    assert utf8[0].note_text == text.encode("cp1251").decode("utf-8", "replace")


def test_category_type_and_group_as_columns(spark):
    cats = frame(spark, schemas.OBJECT_CATEGORIES, [_cat(5), {**_cat(9), "group_id": 2}])
    df = spark.createDataFrame([(7, 1, PROBE_DATE), (7, 2, PROBE_DATE), (7, 3, PROBE_DATE)], "party long, g int, d date")
    out = lookups.category_as_of(df, cats, "party", "d", group_id=F.col("g"))
    assert sorted((r.g, r.category) for r in out.collect()) == [(1, 5), (2, 9), (3, 0)]


def test_category_type_and_group_as_numbers_or_columns_agree(spark):
    """Rows of another type or group, or with nulls there or in the key, never count."""
    others = [{"object_type": 4}, {"object_type": None}, {"group_id": 2}, {"group_id": None}, {"object_key": None}]
    cats = frame(spark, schemas.OBJECT_CATEGORIES, [_cat(5), *[{**_cat(9, sys_date=D(2021, 1, 1)), **other} for other in others]])
    df = spark.createDataFrame([(7, PROBE_DATE), (7, PROBE_DATE), (8, PROBE_DATE), (None, PROBE_DATE), (7, None)], "party long, d date")
    for kind in ({}, {"object_type": F.lit(3)}, {"group_id": F.lit(1)}, {"object_type": F.lit(3), "group_id": F.lit(1)}, {"only_probed": True}):
        got = lookups.category_as_of(df, cats, "party", "d", with_winners=True, **kind).collect()
        assert sorted((r.party or 0, r.d is None, r.category, r.winners) for r in got) == [
            (0, False, 0, None), (7, False, 5, 1), (7, False, 5, 1), (7, True, 0, None), (8, False, 0, None)
        ]


def test_zero_and_small_amounts_print_without_exponent(spark):
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        report = spark.sql(
            "SELECT '1' AS symbol, CAST(0 AS DECIMAL(28,7)) AS local_amount,"
            " CAST('-0.0000001' AS DECIMAL(28,7)) AS foreign_amount, CAST('123456789012345678901.5' AS DECIMAL(28,7)) AS total_amount"
        )
        texts = tuple(ledger.report_lines(report).first())
        audited = audit.audit_arguments(report.withColumn("id", F.lit(1)), "id", "m", "r", ["local_amount"]).first().value
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")
    assert texts == ("1", "0.0000000", "-0.0000001", "123456789012345678901.5000000") and audited == "0.0000000"


def test_daily_position_reports_days_without_movement(spark):
    own, other = "1" * 20, "2" * 20
    rows = [
        (1, other, 1, "2021-01-01", "5"), (2, own, 1, "2021-01-02", "10.5"), (2, own, 1, "2021-01-02", "10.5"),
        (3, own, 2, "2021-01-03", "7"), (4, own, 1, "2021-01-04", None), (5, own, 1, "2021-01-05", "-3"),
    ]
    postings = spark.createDataFrame(rows, "posting_id long, account_no string, chapter int, d string, a string").select(
        "posting_id", "account_no", "chapter", F.to_date("d").alias("posting_date"), F.col("a").cast("decimal(19,4)").alias("amount")
    )
    got = ledger.daily_position(postings, own).orderBy("business_day").collect()
    assert [(r.business_day.day, float(r.balance)) for r in got] == [(1, 0), (2, 10.5), (3, 10.5), (4, 10.5), (5, 7.5)]
