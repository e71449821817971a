"""Account statements over a hot account, and dumps of call logs."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerlens import schemas
from ledgerlens.functions.scans import running_totals
from ledgerlens.operators import audit, ledger
from ledgerlens.sources.sinks import append_dump
from tests.test_cases import frame


def test_statement_of_a_hot_account_equals_a_plain_loop(spark):
    rng = random.Random(3)
    numbers = ["1" * 20] * 3000 + ["2" * 20] * 40 + ["3" * 20]
    rng.shuffle(numbers)
    postings = [
        dict(posting_id=i, document_id=1, account_no=a, chapter=1, posting_date=dt.date(2021, 1, 1 + rng.randrange(5)),
             amount=None if rng.random() < 0.05 else Decimal(rng.randrange(-99999, 99999)) / 100,
             recorded_at=dt.datetime(2021, 1, 1))
        for i, a in enumerate(numbers)
    ]
    accounts = [dict(account_id=int(a), account_no=str(a) * 20, chapter=c, balance_account="1", opened_date=dt.date(2020, 1, 1))
                for a, c in [(1, 1), (2, 1), (4, 1)]] + [dict(account_id=9, account_no="1" * 20, chapter=3)]
    repeated = postings + postings[:100]
    got = ledger.account_statements(frame(spark, schemas.ACCOUNTS, accounts), frame(spark, schemas.POSTINGS, repeated)).collect()
    want, state = [], {}
    for p in sorted(postings, key=lambda p: (p["posting_date"], p["posting_id"])):
        account = int(p["account_no"][0])
        if account in (1, 2):
            line, balance = state.get(account, (0, Decimal(0)))
            state[account] = line + 1, balance + (p["amount"] or 0)
            want.append((account, line + 1, p["posting_id"], p["posting_date"], p["amount"], state[account][1]))
    assert sorted(tuple(r) for r in got) == sorted(want)


def test_running_totals_split_a_group_over_partitions(spark, monkeypatch):
    """A group of most rows lies in several partitions, and the totals run through all of them."""
    seen = []
    write = "ledgerlens.functions.scans.new_run_dir"
    from ledgerlens.functions import scans

    original = scans.new_run_dir
    monkeypatch.setattr(write, lambda *a: seen.append(original(*a)) or seen[-1])
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        rows = spark.range(20_000).select((F.col("id") % 10 > 0).alias("g"), F.pmod(F.xxhash64("id"), F.lit(10**12)).alias("o"), "id")
        got = running_totals(rows, ["g"], ["o", "id"], {"n": F.lit(1).cast("long"), "s": F.col("id")})
        assert got.groupBy("g").agg(F.max("n").alias("n"), F.max_by("s", "n").alias("s")).orderBy("g").collect() == [
            (False, 2000, sum(range(0, 20_000, 10))), (True, 18_000, sum(x for x in range(20_000) if x % 10)),
        ]
        largest = spark.read.parquet(seen[0]).groupBy("__part", "g").count().agg(F.max("count")).first()[0]
        assert largest < 6_000
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)


def test_dump_keeps_logged_digits_and_lists_properties(spark, scratch_dir):
    # made-up arguments with every JSON form
    arguments = r'[100.0000, "a \"1.50\" \u0041", null, {"x": {"y": 1.50}, "z": null, "w": "5"}, [1, "q r"], 1.5E3, {}, -0.10, true]'
    calls = spark.createDataFrame([(1, "M", "R", arguments), (2, "M", "R", "no json"), (3, "M", "R", None)], "call_id long, module string, routine string, arguments string")
    log = f"{scratch_dir}/dumps"
    got = append_dump(audit.dump_arguments(calls), log)
    assert {tuple(r)[3:] for r in got.collect()} == {
        (0, None, "100.0000", "MONEY"),
        (1, None, 'a "1.50" A', "STRING"),
        (2, None, None, "UNDEF"),
        (3, "x", '{"y":1.50}', "UNKNOWN"),
        (3, "z", None, "UNDEF"),
        (3, "w", "5", "STRING"),
        (4, None, '[1,"q r"]', "UNKNOWN"),
        (5, None, "1500", "MONEY"),
        (7, None, "-0.10", "MONEY"),
        (8, None, "true", "BOOL"),
    }
    append_dump(audit.dump_arguments(calls), log)
    both = spark.read.parquet(log)
    assert both.count() == 2 * got.count() and both.select("dump").distinct().count() == 2
