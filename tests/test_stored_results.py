"""Stores that grow over time: month closes, balance snapshots, the payment mart; and tracing of money."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from ledgerlens.functions.scans import earlier_maximum, later_minimum
from ledgerlens.operators import closing, ledger, mart, notes, rollback, snapshots, tracing
from ledgerlens.plans import ledger_jobs, note_jobs
from ledgerlens.sources.tables import read_table, read_tables
from tests.conftest import rows_of, table_folder

D = dt.date
ODD = table_folder("odd")
MONTHS = ledger.month_ends(D(2019, 1, 1), D(2022, 12, 1))


def test_closing_in_steps_or_again_changes_nothing(spark, scratch_dir):
    accounts, postings = read_tables(spark, ODD, "accounts", "postings")
    closing.start_closes(spark, scratch_dir + "/s")
    for months in (MONTHS[:30], MONTHS[:30], MONTHS[20:], MONTHS):
        closing.close_months(spark, scratch_dir + "/s", accounts, postings, months)
    assert rows_of(closing.read_closes(spark, scratch_dir + "/s").select(closing.TOTALS)) == rows_of(ledger_jobs.close_months(spark, ODD))
    stored = closing.ledger_postings(spark, scratch_dir + "/s")
    assert stored.count() == stored.select("posting_id").distinct().count()
    assert stored.where("(reason is null) <> (outcome = 'ledger')").count() == 0
    folder = closing.read_closes(spark, scratch_dir + "/s").orderBy("month_end").first().folder
    lines = spark.read.text(f"{folder}/reports/as_of=2020-12-31").collect()
    assert lines and all(line.value.startswith('"') and line.value.count('","') == 3 for line in lines)


def test_latest_snapshots_are_the_month_end_balances(spark):
    versions = ledger_jobs.balance_snapshots(spark, ODD)
    latest = versions.groupBy("account_id", "month_end").agg(F.max_by("balance", "refreshed_on").alias("balance"))
    assert rows_of(latest) == rows_of(ledger_jobs.balances_month_end(spark, ODD))


def test_repeated_refresh_adds_no_snapshot(spark, scratch_dir):
    accounts, postings = read_tables(spark, ODD, "accounts", "postings")
    store, counts = f"{scratch_dir}/s", []
    for upto in (D(2019, 3, 31), D(2019, 3, 31), D(2019, 4, 30), D(2019, 4, 30)):
        snapshots.refresh_snapshots(spark, store, accounts, postings, MONTHS[0], MONTHS[-1], upto, started=bool(counts))
        counts.append(snapshots.read_snapshots(spark, store).count())
    assert counts[0] == counts[1] < counts[2] == counts[3]
    later = ledger_jobs.balance_snapshots(spark, ODD).where("refreshed_on <= '2019-04-30'")
    assert rows_of(snapshots.read_snapshots(spark, store)) == rows_of(later)


def test_snapshots_in_steps_with_odd_postings(spark, scratch_dir):
    """Made-up postings with nulls, copies and a correction that reaches back over earlier refreshes."""
    accounts = spark.createDataFrame([(1, "a", 1), (2, "b", 1), (3, "a", None)], "account_id long, account_no string, chapter int")
    rows = [
        (1, "a", 1, D(2019, 1, 5), dt.datetime(2019, 1, 5), 10),
        (1, "a", 1, D(2019, 1, 5), dt.datetime(2019, 1, 5), 10),
        (2, "a", 1, D(2019, 2, 5), dt.datetime(2019, 5, 1), 5),
        (3, "a", 1, D(2019, 1, 9), dt.datetime(2019, 6, 2), -10),
        (4, "a", 1, None, dt.datetime(2019, 3, 3), 1),
        (5, "b", 1, D(2019, 3, 3), None, 7),
        (6, "b", 1, D(2019, 3, 4), dt.datetime(2019, 4, 4), None),
        (7, "a", None, D(2019, 1, 4), dt.datetime(2019, 1, 4), 100),
        (8, None, 1, None, None, 100),
    ]
    postings = spark.createDataFrame(rows, "posting_id long, account_no string, chapter int, posting_date date, recorded_at timestamp_ntz, amount int")
    postings = postings.withColumn("amount", F.col("amount").cast("decimal(19,4)"))
    for name, days in (("once", [D(2019, 7, 31)]), ("steps", ledger.month_ends(D(2019, 1, 1), D(2019, 7, 1)))):
        for i, upto in enumerate(days):
            snapshots.refresh_snapshots(spark, f"{scratch_dir}/{name}", accounts, postings, D(2019, 1, 31), D(2019, 4, 30), upto, started=i > 0)
    steps = snapshots.read_snapshots(spark, f"{scratch_dir}/steps")
    assert rows_of(steps) == rows_of(snapshots.read_snapshots(spark, f"{scratch_dir}/once"))
    first = steps.where("account_id = 1 and month_end = '2019-02-28'").orderBy("refreshed_on").collect()
    assert [(r.refreshed_on.month, int(r.balance)) for r in first] == [(2, 10), (3, 11), (5, 16), (6, 6)]


def test_snapshot_versions_come_from_stored_sums(spark):
    """Postings are read once a refresh, however many steps use their sums."""
    accounts, postings = read_tables(spark, ODD, "accounts", "postings")
    due = postings.withColumn("due", snapshots.due_on())
    versions = snapshots.snapshot_versions(accounts, due, None, MONTHS[:3], MONTHS[-1])
    assert not [f for f in versions.inputFiles() if "postings" in f]


def test_refreshed_mart_equals_a_new_one(spark, scratch_dir):
    names = ("payments", "payment_texts", "operations", "operation_statuses", "object_categories", "notes", "note_commands")
    payments, texts, operations, statuses, categories, base, commands = read_tables(spark, ODD, *names)
    store = f"{scratch_dir}/mart"
    mart.store_mart(mart.payment_mart(payments, texts, operations, statuses, categories, base), store)
    gone = payments.where("value_date between '2020-05-10' and '2020-05-20' or payment_id % 2000 = 0").select("payment_id")
    commands = commands.where("seq % 50 = 0")
    mart.refresh_mart(spark, store, gone, base, commands)
    requests = gone.select(F.col("payment_id").alias("seq"), "payment_id", F.lit(1).alias("operator_id"))
    left = rollback.rollback_payments(payments, texts, operations, statuses, requests)
    after = notes.apply_note_commands(base, commands)[0]
    want = rows_of(mart.payment_mart(left.payments, left.payment_texts, left.operations, left.operation_statuses, categories, after))
    assert rows_of(mart.read_mart(spark, store)) == want

    versions = spark.read.schema(mart.VERSIONS).parquet(f"{store}/versions")
    count = versions.count()
    mart.refresh_mart(spark, store, gone, base, commands)
    mart.refresh_mart(spark, store, gone.where("false"), base, commands.where("false"))
    assert spark.read.schema(mart.VERSIONS).parquet(f"{store}/versions").count() == count
    assert rows_of(mart.read_mart(spark, store)) == want


def test_only_changed_months_are_written_again(spark, scratch_dir):
    rows = [(i, D(2021, 1 + i % 3, 5) if i < 9 else None) for i in range(10)]
    wide = spark.createDataFrame(rows, "payment_id long, value_date date").withColumn("value_month", F.trunc("value_date", "month"))
    fields = [f.split() for f in mart.MART.split(", ")]
    wide = wide.select(*[F.col(n) if n in wide.columns else F.lit(None).cast(t).alias(n) for n, t in fields])
    empty = [spark.createDataFrame([], read_table(spark, ODD, t).schema) for t in ("notes", "note_commands")]
    mart.store_mart(wide, f"{scratch_dir}/m")
    gone = lambda *ids: spark.createDataFrame([(i,) for i in ids], "payment_id long")
    mart.refresh_mart(spark, f"{scratch_dir}/m", gone(0, 3, 6, 77), *empty)
    versions = spark.read.schema(mart.VERSIONS).parquet(f"{scratch_dir}/m/versions").collect()
    first = {r.value_month: r.folder for r in versions if r.version == 0}
    assert {r.value_month: r.folder for r in versions if r.version == 1} == {m: f for m, f in first.items() if m != D(2021, 1, 1)}
    mart.refresh_mart(spark, f"{scratch_dir}/m", gone(9), *empty)
    assert {r.payment_id for r in mart.read_mart(spark, f"{scratch_dir}/m").collect()} == {1, 2, 4, 5, 7, 8}


@pytest.mark.parametrize("moment", [dt.datetime(2019, 6, 1), dt.datetime(2021, 7, 1), dt.datetime(2023, 1, 1)])
def test_history_gives_the_notes_of_any_moment(spark, moment):
    history = note_jobs.note_history(spark, ODD)
    at = F.lit(str(moment)).cast("timestamp_ntz")
    then = history.where((F.col("valid_from").isNull() | (F.col("valid_from") < at)) & (F.col("valid_to").isNull() | (F.col("valid_to") >= at)))
    assert rows_of(then.drop("valid_from", "valid_to")) == rows_of(note_jobs.notes_as_of(spark, ODD, moment))


def test_neighbours_of_a_hot_group(spark):
    rng = random.Random(1)
    values = rng.sample(range(10**6), 5000)
    rows = spark.createDataFrame([("hot" if i % 20 else "cold", i, v) for i, v in enumerate(values)], "g string, o int, v int")
    before = earlier_maximum(rows, ["g"], ["o"], "m", "v")
    both = later_minimum(before, ["g"], "o", "n", "v").collect()
    groups = {g: [(i, v) for i, v in enumerate(values) if (i % 20 > 0) == (g == "hot")] for g in ("hot", "cold")}
    want = set()
    for g, own in groups.items():
        so_far = None
        for k, (i, v) in enumerate(own):
            want.add((g, i, v, so_far))
            so_far = v if so_far is None else max(so_far, v)
    assert {tuple(r)[:4] for r in both} == want
    for g, own in groups.items():
        later, expected = None, {}
        for i, v in reversed(own):
            expected[i], later = later, v if later is None else min(later, v)
        assert {r.o: r.n for r in both if r.g == g} == expected


def test_money_follows_payments_in_time(spark):
    day = lambda n: D(2021, 1, n)
    chain = [(i, i + 1, day(9)) for i in range(100, 140)]  # all on one day, and followed to the end
    links = [
        (10, 11, day(5)), (11, 12, day(4)), (11, 13, day(5)), (13, 14, day(7)), (10, 14, day(8)), (14, 15, day(7)),
        (15, 10, day(9)), (12, 16, day(9)), (10, 1, day(6)), (1, 17, day(7)), (10, -1, day(6)), (None, 18, day(6)), (10, 19, None), (10, 100, day(9)),
    ]
    schema = "payer_id long, receiver_id long, value_date date"
    starts = [(99, 10, day(5)), (98, 10, day(6)), (None, 13, day(6)), (99, 1, day(1)), (99, 20, None)]
    shuffled = links + chain
    random.Random(2).shuffle(shuffled)
    got = {tuple(r) for r in tracing.trace_onward(spark.createDataFrame(starts, schema), spark.createDataFrame(shuffled, schema)).collect()}
    assert got == {
        (10, day(5), True), (11, day(5), False), (13, day(5), True), (14, day(7), False), (15, day(7), False),
    } | {(i, day(9), False) for i in range(100, 141)}
