"""Properties that hold on any tables: report totals add up, lookups keep the
row count, and every order request is either accepted or refused."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import lookups, orders
from ledgerlens.plans import ledger_jobs
from ledgerlens.sources.tables import read_table
from tests.conftest import table_folder

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("job", [ledger_jobs.pnl_report_frame, ledger_jobs.pnl_report_between, ledger_jobs.pnl_report_monthly],
                         ids=lambda f: f.__name__)
def test_report_total_is_local_plus_foreign(spark, folder, job):
    report = job(spark, table_folder(folder))
    bad = report.where(F.col("total_amount") != F.col("local_amount") + F.col("foreign_amount"))
    assert report.count() > 0
    assert bad.count() == 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_lookups_keep_the_row_count(spark, folder):
    data = table_folder(folder)
    payments = read_table(spark, data, "payments")
    categories = read_table(spark, data, "object_categories")
    notes = read_table(spark, data, "notes")
    n = payments.count()
    assert lookups.category_as_of(payments, categories, "receiver_id", "value_date").count() == n
    assert lookups.swift_note(payments, notes, "payment_id").count() == n


@pytest.mark.parametrize("folder", FOLDERS)
def test_every_order_request_is_accepted_or_refused_once(spark, folder):
    requests = read_table(spark, table_folder(folder), "transfer_order_requests")
    accepted, rejects = orders.ingest_transfer_orders(None, requests)
    decided = accepted.select("seq").unionByName(rejects.select("seq"))
    assert decided.count() == decided.distinct().count() == requests.count()


@pytest.mark.parametrize("folder", FOLDERS)
def test_category_lookup_restricted_to_probed_objects_is_the_same(spark, folder):
    data = table_folder(folder)
    payments = read_table(spark, data, "payments").select("payment_id", "receiver_id", "value_date")
    categories = read_table(spark, data, "object_categories")
    full, narrow = (
        sorted(tuple(r) for r in lookups.category_as_of(payments, categories, "receiver_id", "value_date",
                                                         only_probed=flag).collect())
        for flag in (False, True)
    )
    assert full == narrow


def test_wall_clock_literal_is_zone_free(spark):
    import datetime as dt

    from ledgerlens.functions.times import wall_clock, wall_clock_micros

    moment = dt.datetime(2021, 3, 14, 2, 30, 0, 5)  # a time some zones skip
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        row = spark.range(1).select(wall_clock(moment).alias("t")).select("t", wall_clock_micros("t").alias("us")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert row.t == moment
    assert row.us == (moment - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1)
    with pytest.raises(ValueError):
        wall_clock(moment.replace(tzinfo=dt.timezone.utc))
