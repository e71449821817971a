"""Inputs that once stopped a job or slipped through its checks."""

import datetime as dt
from decimal import Decimal

from ledgerlens.functions.accounts import is_account_number
from ledgerlens.operators.audit import argument_types, malformed_calls
from ledgerlens.plans import ledger_jobs, payment_jobs
from ledgerlens.schemas import TABLES


def test_line_breaks_do_not_pass_as_digits(spark):
    digits = "4" * 20
    rows = [(digits,), (digits + "\n",), (digits + "\r\n",), (digits + "1",), (None,)]
    got = spark.createDataFrame(rows, "a string").select(is_account_number("a")).collect()
    assert [r[0] for r in got] == [True, False, False, False, False]


def test_malformed_calls_are_reported_not_fatal(spark):
    rows = [(1, "m", "r", '[1, "x"]'), (2, "m", "r", "[1,"), (3, "m", "r", None), (4, "m", "r", '{"a": 1}')]
    calls = spark.createDataFrame(rows, "call_id long, module string, routine string, arguments string")
    assert {r.call_id for r in argument_types(calls).collect()} == {1}
    assert {r.call_id for r in malformed_calls(calls).collect()} == {2, 3, 4}


def test_ingest_without_a_clean_row_is_empty(spark, scratch_dir):
    spark.createDataFrame([], TABLES["payments"]).write.parquet(f"{scratch_dir}/payments.parquet")
    spark.createDataFrame([], TABLES["accounts"]).write.parquet(f"{scratch_dir}/accounts.parquet")
    posting = {"posting_id": 1, "document_id": 2, "account_no": "bad", "chapter": 1, "posting_date": dt.date(2020, 1, 1)}
    posting |= {"amount": Decimal(1), "recorded_at": dt.datetime(2020, 1, 1)}
    row = tuple(posting[name] for name in TABLES["postings"].names)
    spark.createDataFrame([row], TABLES["postings"]).write.parquet(f"{scratch_dir}/postings.parquet")
    assert ledger_jobs.load_postings(spark, scratch_dir).count() == 0
    assert payment_jobs.load_payments(spark, scratch_dir).count() == 0
