"""Every job that also has a DuckDB SQL statement returns exactly its rows, on the
smallest scale and on the table copy with nulls, repeats and odd keys."""

from __future__ import annotations

import pytest

from ledgerlens.plans import ledger_jobs, lookup_jobs, note_jobs, order_jobs, pack_jobs, payment_jobs, stream_jobs
from tests.conftest import assert_same_rows, table_folder

MODULES = [ledger_jobs, payment_jobs, lookup_jobs, note_jobs, pack_jobs, order_jobs, stream_jobs]


def _cases():
    for mod in MODULES:
        for attr in sorted(dir(mod)):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                name = attr[: -len("_SQL")].lower()
                yield pytest.param(mod, name, attr, id=name)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("mod,name,attr", list(_cases()))
def test_job_matches_sql(spark, folder, mod, name, attr):
    data = table_folder(folder)
    assert_same_rows(getattr(mod, name)(spark, data), data, getattr(mod, attr))


# Jobs that compare or subtract wall-clock timestamps (no zone); their results
# must not move with the session time zone.
WALL_CLOCK_JOBS = [
    (ledger_jobs, "restated_balances"),
    (ledger_jobs, "restated_pnl_report"),
    (ledger_jobs, "late_posting_profile"),
    (note_jobs, "notes_as_of"),
    (note_jobs, "note_command_conflicts"),
    (pack_jobs, "pack_latency"),
]


@pytest.fixture
def zoned_session(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize("mod,name", WALL_CLOCK_JOBS, ids=[n for _, n in WALL_CLOCK_JOBS])
def test_wall_clock_jobs_ignore_session_time_zone(zoned_session, mod, name):
    data = table_folder("sf0.01")
    assert_same_rows(getattr(mod, name)(zoned_session, data), data, getattr(mod, f"{name.upper()}_SQL"))
