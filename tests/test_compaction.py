"""Compaction of streamed note changes, and how far a late step request reaches."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from ledgerlens import schemas
from ledgerlens.operators import notes
from ledgerlens.sources.tables import read_stream, read_table
from ledgerlens.streaming import run_to_end
from ledgerlens.streaming.batches import start_assign_packs, streamed_packs
from ledgerlens.streaming.notes import compact_changes, current_notes, newest_base, start_base, start_note_changes
from tests.conftest import rows_of
from tests.test_streaming import FOLDER, LANDING_EPOCH, _source, _two_runs


def _land(spark, landing, name, schema, number, rows):
    os.makedirs(landing, exist_ok=True)
    arrow = spark.createDataFrame([], schema).toArrow().schema
    path = f"{landing}/{name}-{number}.parquet"
    pq.write_table(pa.Table.from_pylist(rows, schema=arrow), path)
    os.utime(path, (LANDING_EPOCH + number, LANDING_EPOCH + number))


def test_compaction_between_batches_changes_no_note(spark, scratch_dir):
    bases, changes, landing = (f"{scratch_dir}/{x}" for x in ("bases", "changes", "in"))
    os.makedirs(landing)
    base = read_table(spark, FOLDER, "notes")
    start_base(base, bases)
    same = []

    def compact(batch_id):
        if batch_id in (1, 3):
            before = rows_of(current_notes(spark, bases, changes))
            compact_changes(spark, bases, changes, batch_id)
            compact_changes(spark, bases, changes, batch_id)  # a repeated batch compacts again
            same.append(before == rows_of(current_notes(spark, bases, changes)) == rows_of(newest_base(spark, bases).notes))

    start = lambda s: [start_note_changes(s, changes, f"{scratch_dir}/ck", after_batch=compact)]
    _two_runs(spark, landing, "note_commands", _source("note_commands"), start, redeliver=40)
    assert same == [True, True]
    want = rows_of(notes.apply_note_commands(base, read_table(spark, FOLDER, "note_commands"))[0])
    assert rows_of(current_notes(spark, bases, changes)) == want
    assert (newest_base(spark, bases).version, newest_base(spark, bases).folded_batch) == (2, 3)


def test_a_late_command_cannot_revive_a_note_deleted_before_compaction(spark, scratch_dir):
    bases, changes, landing = (f"{scratch_dir}/{x}" for x in ("bases", "changes", "in"))

    def command(seq, op, key, value=None):
        return dict(seq=seq, ts=dt.datetime(2021, 1, 1), op=op, object_type=501, object_key=key, note_kind=150, note_value=value)

    start_base(spark.createDataFrame([(7, 501, "a", 150, bytearray(b"old")), (8, 501, "b", 150, bytearray(b"kept"))], schemas.NOTES), bases)
    _land(spark, landing, "note_commands", schemas.NOTE_COMMANDS, 0, [command(5, 2, "a"), command(6, 1, "c", "new")])
    run_to_end(start_note_changes(read_stream(spark, landing, "note_commands"), changes, f"{scratch_dir}/ck"))
    compact_changes(spark, bases, changes, 0)
    # a stream that has lost its state passes the late commands on, under later batch ids
    late = [command(4, 1, "a", "revived"), command(3, 2, "c"), command(9, 1, "c", "newer")]
    state = spark.createDataFrame([(501, r["object_key"], 150, r["seq"], r["op"], r["note_value"], 1) for r in late],
                                  "object_type int, object_key string, note_kind int, last_seq long, last_op int, note_value string, batch_id long")
    state.where("last_seq < 9").write.mode("append").partitionBy("batch_id").parquet(changes)
    read = lambda df: {(r.object_key, bytes(r.payload)) for r in df.collect()}
    assert read(current_notes(spark, bases, changes)) == {("b", b"kept"), ("c", b"new")}
    compact_changes(spark, bases, changes, 1)
    state.where("last_seq = 9").withColumn("batch_id", F.lit(2).cast("long")).write.mode("append").partitionBy("batch_id").parquet(changes)
    assert read(current_notes(spark, bases, changes)) == {("b", b"kept"), ("c", b"newer")}


def test_a_late_request_rewrites_no_pack_of_another_session(spark, scratch_dir):
    landing, out = f"{scratch_dir}/in", f"{scratch_dir}/out"
    step = lambda seq, session, mode: dict(seq=seq, session_id=session, payment_id=seq, doc_kind=1, pack_mode=mode, requested_at=dt.datetime(2021, 1, 1))
    # two sessions with three packs of two requests each
    first = [step(10 * pack + 2 * part + session, session, 1 + part) for session in (1, 2) for pack in (1, 2, 3) for part in (0, 1)]
    _land(spark, landing, "step_requests", schemas.STEP_REQUESTS, 0, first)
    start = lambda: run_to_end(start_assign_packs(read_stream(spark, landing, "step_requests"), out, f"{scratch_dir}/ck"))
    start()
    _land(spark, landing, "step_requests", schemas.STEP_REQUESTS, 1, [step(20, 1, 1)])
    start()
    again = spark.read.parquet(out).where("batch_id = 1")
    assert {(r.seq, r.session_id, r.pack_id) for r in again.collect()} == {(20, 1, 23), (21, 1, 23), (23, 1, 23)}
    assert {r.seq: r.pack_id for r in streamed_packs(spark, out).collect()} == {
        11: 13, 13: 13, 20: 23, 21: 23, 23: 23, 31: 33, 33: 33, 12: 14, 14: 14, 22: 24, 24: 24, 32: 34, 34: 34,
    }
