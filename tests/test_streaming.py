"""Streams end where the batch jobs end, whatever the batching, arrival
order, redelivery or restart.

Each test lands a table in several files, runs the stream over the first
files, stops, lands the rest (plus redelivered rows) and resumes from the
same checkpoint."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgerlens import schemas
from ledgerlens.operators import ledger, notes, orders, packs
from ledgerlens.operators.ledger import route_postings
from ledgerlens.sources.tables import read_stream, read_table
from ledgerlens.streaming import run_to_end
from ledgerlens.streaming.batches import (
    start_assign_packs,
    start_transfer_orders,
    streamed_order_rejects,
    streamed_orders,
    streamed_packs,
)
from ledgerlens.streaming.notes import (
    notes_with_changes,
    read_changes,
    start_audit_commands,
    start_note_changes,
    start_note_rejects,
)
from ledgerlens.streaming.postings import current_balances, start_balances, start_route_postings
from tests.conftest import rows_of, table_folder

FOLDER = table_folder("odd")
LANDING_EPOCH = 1_900_000_000


def land(table: pa.Table, landing: str, name: str, first: int, parts: int, start: int = 0) -> None:
    """Write rows [start..] of ``table`` as ``parts`` files numbered from ``first``."""
    n = table.num_rows - start
    size = max(1, -(-n // parts))
    for i in range(parts):
        chunk = table.slice(start + i * size, size)
        if chunk.num_rows:
            path = os.path.join(landing, f"{name}-{first + i:04d}.parquet")
            pq.write_table(chunk, path)
            # the file source takes new files in modification-time order
            stamp = LANDING_EPOCH + first + i
            os.utime(path, (stamp, stamp))


def _source(name: str, sort_by: str | None = None) -> pa.Table:
    t = pq.read_table(os.path.join(FOLDER, f"{name}.parquet"))
    return t.sort_by(sort_by) if sort_by else t


def _two_runs(spark, landing, name, table, start_fn, redeliver: int = 0):
    """Run over the first half in 2 files, stop, land the rest in 3 files
    (plus ``redeliver`` rows from the start again), resume."""
    half = table.num_rows // 2
    land(table.slice(0, half), landing, name, 0, 2)
    run_to_end(*start_fn(read_stream(spark, landing, name, max_files_per_trigger=1)))
    land(table, landing, name, 10, 3, start=half)
    if redeliver:
        land(table.slice(0, redeliver), landing, name, 20, 1)
    run_to_end(*start_fn(read_stream(spark, landing, name, max_files_per_trigger=1)))


def test_stream_balances_equal_batch(spark, scratch_dir):
    landing = f"{scratch_dir}/in"
    os.makedirs(landing)
    table = _source("postings")
    _two_runs(
        spark, landing, "postings", table,
        lambda s: [start_balances(s, f"{scratch_dir}/changes", f"{scratch_dir}/ck")], redeliver=50,
    )
    postings = read_table(spark, FOLDER, "postings")
    want = (
        ledger.unique_postings(postings, "account_no", "chapter", "amount")
        .where(F.col("chapter").isNotNull())
        .groupBy("account_no", "chapter")
        .agg(F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(38,4)").alias("balance"))
    )
    assert rows_of(current_balances(spark, f"{scratch_dir}/changes")) == rows_of(want)


def test_stream_route_postings_no_loss_no_repeat(spark, scratch_dir):
    landing = f"{scratch_dir}/in"
    os.makedirs(landing)
    _two_runs(
        spark, landing, "postings", _source("postings"),
        lambda s: [start_route_postings(s, f"{scratch_dir}/out", f"{scratch_dir}/ck")],
    )
    got = spark.read.parquet(f"{scratch_dir}/out").select("posting_id", "chapter", "route")
    want = route_postings(read_table(spark, FOLDER, "postings")).select("posting_id", "chapter", "route")
    assert rows_of(got) == rows_of(want)


def test_stream_notes_equal_batch_fold(spark, scratch_dir):
    landing = f"{scratch_dir}/in"
    os.makedirs(landing)

    def start(s):
        return [
            start_note_changes(s, f"{scratch_dir}/changes", f"{scratch_dir}/ck1"),
            start_note_rejects(s, f"{scratch_dir}/rejects", f"{scratch_dir}/ck2"),
            start_audit_commands(
                s, f"{scratch_dir}/audit", f"{scratch_dir}/ck3", "notes", "command",
                ["op", "object_type", "object_key", "note_kind", "note_value"],
            ),
        ]

    _two_runs(spark, landing, "note_commands", _source("note_commands"), start, redeliver=40)
    base, cmds = read_table(spark, FOLDER, "notes"), read_table(spark, FOLDER, "note_commands")
    want_notes, want_rejects = notes.apply_note_commands(base, cmds)
    got_notes = notes_with_changes(base, read_changes(spark, f"{scratch_dir}/changes"))
    assert rows_of(got_notes) == rows_of(want_notes)
    assert rows_of(spark.read.parquet(f"{scratch_dir}/rejects")) == rows_of(want_rejects)
    audit_rows = spark.read.parquet(f"{scratch_dir}/audit")
    assert audit_rows.count() == 5 * cmds.select("seq").distinct().count()


def test_stream_late_lower_seq_cannot_revive(spark, scratch_dir):
    landing = f"{scratch_dir}/in"
    os.makedirs(landing)

    def cmd(seq, op, value):
        return dict(seq=seq, ts=dt.datetime(2021, 1, 1), op=op, object_type=501, object_key="0000000042",
                    note_kind=150, note_value=value)

    arrow_schema = spark.createDataFrame([], schemas.NOTE_COMMANDS).toArrow().schema
    for i, rows in enumerate([[cmd(2, 2, None)], [cmd(1, 1, "revived?")]]):
        path = f"{landing}/note_commands-{i}.parquet"
        pq.write_table(pa.Table.from_pylist(rows, schema=arrow_schema), path)
        os.utime(path, (LANDING_EPOCH + i, LANDING_EPOCH + i))
    run_to_end(start_note_changes(read_stream(spark, landing, "note_commands", max_files_per_trigger=1),
                                  f"{scratch_dir}/changes", f"{scratch_dir}/ck"))
    base = spark.createDataFrame(
        [(7, 501, "0000000042", 150, bytearray(b"old"))], schemas.NOTES
    )
    assert notes_with_changes(base, read_changes(spark, f"{scratch_dir}/changes")).count() == 0


@pytest.mark.parametrize("order", ["seq", None], ids=["in_order", "as_stored"])
def test_stream_packs_equal_batch(spark, scratch_dir, order):
    landing = f"{scratch_dir}/in"
    os.makedirs(landing)
    _two_runs(
        spark, landing, "step_requests", _source("step_requests", order),
        lambda s: [start_assign_packs(s, f"{scratch_dir}/out", f"{scratch_dir}/ck")],
    )
    got = streamed_packs(spark, f"{scratch_dir}/out").select("seq", "session_id", "pack_id")
    want = packs.assign_packs(read_table(spark, FOLDER, "step_requests")).select("seq", "session_id", "pack_id")
    assert rows_of(got) == rows_of(want)


@pytest.mark.parametrize("order", ["seq", None], ids=["in_order", "as_stored"])
def test_stream_orders_equal_batch(spark, scratch_dir, order):
    landing = f"{scratch_dir}/in"
    os.makedirs(landing)
    _two_runs(
        spark, landing, "transfer_order_requests", _source("transfer_order_requests", order),
        lambda s: [start_transfer_orders(s, f"{scratch_dir}/decisions", f"{scratch_dir}/ck")],
    )
    want_orders, want_rejects = orders.ingest_transfer_orders(None, read_table(spark, FOLDER, "transfer_order_requests"))
    assert rows_of(streamed_orders(spark, f"{scratch_dir}/decisions")) == rows_of(want_orders)
    assert rows_of(streamed_order_rejects(spark, f"{scratch_dir}/decisions")) == rows_of(want_rejects)
