"""No result depends on how Spark partitions the work: the order-sensitive
jobs give the same rows with one shuffle partition and adaptive execution
off as with many partitions and adaptive execution on."""

from __future__ import annotations

import pytest

from ledgerlens.plans import ledger_jobs, lookup_jobs, note_jobs, order_jobs, pack_jobs
from tests.conftest import rows_of, table_folder

JOBS = [
    ledger_jobs.balances_month_end,
    ledger_jobs.top_accounts_by_postings,
    lookup_jobs.category_as_of,
    lookup_jobs.category_intervals,
    note_jobs.note_command_state,
    note_jobs.note_command_conflicts,
    pack_jobs.assign_packs,
    pack_jobs.pack_outcomes,
    order_jobs.ingest_transfer_orders,
]

SETTINGS = {
    "one partition": {"spark.sql.shuffle.partitions": "1", "spark.sql.adaptive.enabled": "false"},
    "many partitions": {"spark.sql.shuffle.partitions": "13", "spark.sql.adaptive.enabled": "true"},
}


def _run(spark, job, folder, settings):
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        return rows_of(job(spark, folder))
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


@pytest.mark.parametrize("job", JOBS, ids=lambda f: f.__name__)
def test_result_does_not_depend_on_partitioning(spark, job):
    folder = table_folder("odd")
    one, many = (_run(spark, job, folder, s) for s in SETTINGS.values())
    assert one == many
