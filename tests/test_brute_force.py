"""Jobs without a SQL statement, checked against brute-force Python over the
same rows: approximate statistics within their stated error, note decoding,
category timelines and pack assignment."""

from __future__ import annotations

import datetime as dt
import math
import os
import random
from collections import defaultdict

import pandas as pd
import pytest

from ledgerlens import schemas
from ledgerlens.operators import packs
from ledgerlens.plans import ledger_jobs, lookup_jobs, payment_jobs
from tests.conftest import table_folder


def _pandas(folder: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(os.path.join(folder, f"{name}.parquet"))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_heavy_accounts_within_tolerance(spark, folder):
    data = table_folder(folder)
    p = _pandas(data, "postings").drop_duplicates("posting_id")
    exact = p.groupby("account_no")["posting_id"].nunique()
    total = p["posting_id"].nunique()
    got = {r.account_no: r.posting_count for r in ledger_jobs.approx_heavy_accounts(spark, data).collect()}
    for acc, n in exact.items():
        if n >= 0.01 * total:
            assert acc in got, acc
        if n < 0.009 * total:
            assert acc not in got, acc
    for acc, n in got.items():
        assert abs(n - exact[acc]) <= 0.01 * exact[acc]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_posting_quantiles_within_tolerance(spark, folder):
    data = table_folder(folder)
    p = _pandas(data, "postings").drop_duplicates("posting_id").dropna(subset=["amount"])
    p["ba"] = p["account_no"].str.slice(0, 5)
    got = {r.balance_account: r for r in ledger_jobs.posting_amount_quantiles(spark, data).collect()}
    assert set(got) == set(p["ba"].unique())
    for ba, grp in p.groupby("ba"):
        values = sorted(abs(float(v)) for v in grp["amount"])
        n = len(values)
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            value = getattr(got[ba], name)
            exact = values[max(target, 1) - 1]
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            ok_rank = any(abs(r - target) <= 0.01 * n for r in ranks)
            assert ok_rank or abs(value - exact) <= 0.05 * abs(exact), (ba, name, value, exact)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_parties_by_month_within_tolerance(spark, folder):
    data = table_folder(folder)
    p = _pandas(data, "payments").dropna(subset=["value_date"])
    p["month"] = pd.to_datetime(p["value_date"]).dt.to_period("M").dt.start_time.dt.date
    exact = {}
    for month, grp in p.groupby("month"):
        ids = set(grp["payer_id"].dropna()) | set(grp["receiver_id"].dropna())
        exact[month] = len(ids - {-1})
    got = {r.month: r.parties for r in payment_jobs.approx_parties_by_month(spark, data).collect()}
    assert set(got) == set(exact)
    for month, n in exact.items():
        assert abs(got[month] - n) <= 0.05 * n


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_swift_note_matches_python_decoding(spark, folder):
    data = table_folder(folder)
    n = _pandas(data, "notes")
    n = n[(n.object_type == 501) & n.note_kind.isin([150, 151])].sort_values(["note_kind", "note_id"])
    first = n.groupby("object_key", sort=False).head(1).set_index("object_key")["payload"]
    want = {}
    for pid in _pandas(data, "payments")["payment_id"]:
        key = str(pid).rjust(10, "0")[:10]
        raw = first.get(key)
        want[pid] = None if raw is None or (isinstance(raw, float)) else bytes(raw).decode("utf-8", "replace")
    got = {r.payment_id: r.note_text for r in lookup_jobs.swift_note(spark, data).collect()}
    assert got == want


def _moment(row) -> int:
    t = row.sys_time
    tod = 0 if t is None or pd.isna(t) else t.hour * 3600 + t.minute * 60 + t.second
    return (row.sys_date - dt.date(1970, 1, 1)).days * 86400 + tod


def _brute_category(rows, day):
    cands = [r for r in rows if r.valid_from <= day <= r.valid_to]
    if not cands:
        return 0
    best = max(_moment(r) for r in cands)
    winners = [r for r in cands if _moment(r) == best]
    if len(winners) != 1:
        return 0
    a = winners[0].attr_id
    return None if a is None or pd.isna(a) else int(a)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_category_intervals_match_daily_lookup(spark, folder):
    data = table_folder(folder)
    c = _pandas(data, "object_categories")
    c = c[(c.general_flag == "X") & c.valid_from.notna() & c.valid_to.notna() & c.sys_date.notna()]
    by_key = defaultdict(list)
    for r in c.itertuples(index=False):
        by_key[(r.object_type, r.object_key, r.group_id)].append(r)
    out = lookup_jobs.category_intervals(spark, data).collect()
    spans = defaultdict(list)
    for r in out:
        spans[(r.object_type, r.object_key, r.group_id)].append(r)
    assert set(spans) == set(by_key)
    for key, intervals in spans.items():
        intervals.sort(key=lambda r: r.valid_from)
        for a, b in zip(intervals, intervals[1:]):
            assert a.valid_to + dt.timedelta(days=1) == b.valid_from
            assert a.category != b.category
        for r in intervals:
            for day in {r.valid_from, min(r.valid_to, dt.date(9000, 1, 1))}:
                assert _brute_category(by_key[key], day) == r.category, (key, day)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_category_flapping_matches_daily_lookup(spark, folder):
    data = table_folder(folder)
    c = _pandas(data, "object_categories")
    c = c[(c.general_flag == "X") & c.valid_from.notna() & c.valid_to.notna() & c.sys_date.notna()]
    changes = defaultdict(list)
    for key, rows in c.groupby(["object_type", "object_key", "group_id"]):
        rows = list(rows.itertuples(index=False))
        bounds = {r.valid_from for r in rows} | {r.valid_to + dt.timedelta(days=1) for r in rows
                                                  if r.valid_to < dt.date(9999, 12, 31)}
        cats = [(d, _brute_category(rows, d)) for d in sorted(bounds)]
        for (_, a), (d, b) in zip(cats, cats[1:]):
            if a != b:
                changes[(*key, d.year)].append(d)
    want = sorted((*k, len(v), min(v), max(v)) for k, v in changes.items() if len(v) > 1)
    got = sorted(tuple(r) for r in lookup_jobs.category_flapping(spark, data, max_changes=1).collect())
    assert got == want


def _swift_notes_by_payment(data):
    n = _pandas(data, "notes")
    n = n[(n.object_type == 501) & n.note_kind.isin([150, 151])].sort_values(["note_kind", "note_id"])
    first = n.groupby("object_key", sort=False).head(1).set_index("object_key")["payload"]

    def note(pid):
        raw = first.get(str(pid).rjust(10, "0")[:10])
        return None if raw is None or isinstance(raw, float) else bytes(raw).decode("utf-8", "replace")

    return note


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_screened_payments_with_notes_match_python(spark, folder):
    data = table_folder(folder)
    note = _swift_notes_by_payment(data)
    screened = sorted(r.payment_id for r in payment_jobs.screen_payments(spark, data).collect())
    got = payment_jobs.screened_payments_with_notes(spark, data).collect()
    assert sorted(r.payment_id for r in got) == screened
    for r in got:
        assert r.note_text == note(r.payment_id), r.payment_id


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_keyword_clients_with_category_match_python(spark, folder):
    data = table_folder(folder)
    c = _pandas(data, "object_categories")
    c = c[(c.general_flag == "X") & c.valid_from.notna() & c.valid_to.notna() & c.sys_date.notna()
          & (c.object_type == 3) & (c.group_id == 1)]
    history = defaultdict(list)
    for r in c.itertuples(index=False):
        history[r.object_key].append(r)
    clients = sorted(tuple(r) for r in payment_jobs.keyword_clients(spark, data).collect())
    got = payment_jobs.keyword_clients_with_category(spark, data).collect()
    assert sorted((r.party_id, r.code) for r in got) == clients
    for r in got:
        key = str(r.party_id).rjust(10, "0")[:10]
        assert r.category == _brute_category(history[key], payment_jobs.PERIOD_TO), r


def _brute_packs(rows):
    out = {}
    for seq, session, mode in rows:
        if mode in (0, 2):
            out[seq] = seq
        else:
            later = [s for s, sess, m in rows if sess == session and m == 2 and s > seq]
            out[seq] = min(later) if later else None
    return out


@pytest.mark.parametrize("seed,block", [(1, 3), (2, 7), (3, 1 << 16)])
def test_assign_packs_random_logs(spark, seed, block):
    rnd = random.Random(seed)
    seqs = rnd.sample(range(1, 400), 150)
    rows = [(s, rnd.choice([1, 2, 3]), rnd.choice([0, 1, 1, 1, 2])) for s in sorted(seqs)]
    df = spark.createDataFrame(
        [(s, sess, 5, 16, m, dt.datetime(2021, 1, 1)) for s, sess, m in rows], schemas.STEP_REQUESTS
    )
    got = {r.seq: r.pack_id for r in packs.assign_packs(df, block_size=block).collect()}
    assert got == _brute_packs(rows)


@pytest.mark.parametrize("days", [1, 7, 1024])
def test_category_intervals_block_size_does_not_matter(spark, days):
    from ledgerlens.operators.lookups import category_intervals
    from ledgerlens.sources.tables import read_table

    cats = read_table(spark, table_folder("odd"), "object_categories")
    got = sorted(tuple(r) for r in category_intervals(cats, days_per_block=days).collect())
    want = sorted(tuple(r) for r in category_intervals(cats).collect())
    assert got == want
