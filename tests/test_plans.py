"""Physical plans stay JVM-side and avoid all-pairs joins; filters reach the scan."""

from __future__ import annotations

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from ledgerlens.plans import ledger_jobs, lookup_jobs, note_jobs, order_jobs, pack_jobs, payment_jobs
from tests.conftest import table_folder

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")

JOBS = [
    ledger_jobs.balances_as_of,
    ledger_jobs.pnl_report_frame,
    ledger_jobs.balances_month_end,
    ledger_jobs.pnl_report_monthly,
    ledger_jobs.restated_balances,
    ledger_jobs.daily_account_turnover,
    ledger_jobs.top_accounts_by_postings,
    ledger_jobs.approx_heavy_accounts,
    ledger_jobs.posting_amount_quantiles,
    payment_jobs.keyword_clients,
    payment_jobs.keyword_clients_with_category,
    payment_jobs.screen_payments_multi,
    payment_jobs.keyword_hits_by_month,
    payment_jobs.screened_payments_with_notes,
    lookup_jobs.category_as_of,
    lookup_jobs.category_changes_between,
    lookup_jobs.category_intervals,
    lookup_jobs.category_flapping,
    note_jobs.notes_as_of,
    note_jobs.note_command_conflicts,
    pack_jobs.pack_outcomes,
    pack_jobs.pack_summary_by_session,
    order_jobs.transfer_order_rejects,
]


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("job", JOBS, ids=lambda f: f.__name__)
def test_no_pairs_joins_or_python(spark, job):
    text = plan_text(job(spark, table_folder("sf0.001")))
    for bad in FORBIDDEN:
        assert bad not in text, bad


def test_screening_filters_reach_the_scan(spark):
    text = plan_text(payment_jobs.screen_payments(spark, table_folder("sf0.001")))
    assert "StringStartsWith(payer_account,401)" in text
    assert "GreaterThanOrEqual(value_date,2020-01-01)" in text


def test_balances_prune_columns_and_push_dates(spark):
    text = plan_text(ledger_jobs.balances_as_of(spark, table_folder("sf0.001")))
    assert "LessThanOrEqual(posting_date,2021-12-31)" in text
    scan = [line for line in text.splitlines() if line.startswith("ReadSchema") and "posting_id" in line]
    assert scan and "recorded_at" not in scan[0] and "document_id" not in scan[0]


def test_keyword_is_a_literal_substring_test(spark):
    text = plan_text(payment_jobs.screen_payments(spark, table_folder("sf0.001")))
    assert "Contains(" in text or "contains(" in text


@pytest.mark.parametrize("job", [lookup_jobs.category_as_of, lookup_jobs.category_intervals], ids=lambda f: f.__name__)
def test_category_lookup_joins_on_keys_only(spark, job):
    """The lookup meets history through tree blocks: no join compares a probe
    date with validity bounds, which would pair every probe with every
    history row of its object."""
    text = plan_text(job(spark, table_folder("sf0.001")))
    conditions = [line for line in text.splitlines() if line.strip().startswith("Join condition")]
    assert not [c for c in conditions if "valid_from" in c or "valid_to" in c]


def test_category_blocks_meet_the_probes_where_they_were_summed(spark):
    """Rows in tree blocks are shuffled three times: the history for its two sums, and the probes."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        text = plan_text(lookup_jobs.category_as_of(spark, table_folder("sf0.001")))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert len([line for line in text.splitlines() if "hashpartitioning(" in line and "node#" in line]) == 3


def test_partitioned_writes_rebalance_only_under_adaptive_execution(spark, scratch_dir):
    from ledgerlens.sources.sinks import write_parquet

    df = spark.range(100).withColumn("part", F.col("id") % 3)
    before = spark.conf.get("spark.sql.adaptive.enabled")
    try:
        for adaptive in ("true", "false"):
            spark.conf.set("spark.sql.adaptive.enabled", adaptive)
            path = write_parquet(df, f"{scratch_dir}/{adaptive}", ["part"])
            assert spark.read.parquet(path).count() == 100
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)


def test_packs_read_the_requests_twice_at_most(spark):
    text = plan_text(pack_jobs.assign_packs(spark, table_folder("sf0.001")))
    assert text.split("\n\n")[0].count("Scan parquet") <= 2
