"""Streaming jobs: each reads one table as a stream, runs until the table
is consumed (availableNow trigger) and returns the final result read back
from the outputs it wrote.  In production the same ``start_*`` functions run
with a processing-time trigger against a landing folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.plans import ledger_jobs, note_jobs, payment_jobs
from ledgerlens.session import new_run_dir
from ledgerlens.sources.tables import read_stream, read_table, read_tables, stream_table
from ledgerlens.streaming import run_to_end
from ledgerlens.streaming.batches import (
    start_assign_packs,
    start_transfer_orders,
    streamed_order_rejects,
    streamed_orders,
    streamed_packs,
)
from ledgerlens.streaming.notes import (
    compact_changes,
    newest_base,
    notes_with_changes,
    read_changes,
    start_audit_commands,
    start_base,
    start_note_changes,
    start_note_rejects,
)
from ledgerlens.streaming.postings import current_balances, start_balances, start_route_postings
from ledgerlens.streaming.screening import start_screen_payments


def stream_route_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route streamed postings into folders; return the folders' content."""
    run = new_run_dir(spark, "stream_route_postings")
    run_to_end(start_route_postings(stream_table(spark, data_dir, "postings"), f"{run}/out", f"{run}/checkpoint"))
    return spark.read.parquet(f"{run}/out").select("posting_id", "chapter", "route")


def stream_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running balance per account and chapter after the whole stream."""
    run = new_run_dir(spark, "stream_balances")
    run_to_end(start_balances(stream_table(spark, data_dir, "postings"), f"{run}/changes", f"{run}/checkpoint"))
    return current_balances(spark, f"{run}/changes").select("account_no", "chapter", "balance")


def stream_screen_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyword screening of streamed payments; the matches written."""
    operations, statuses, texts = read_tables(spark, data_dir, "operations", "operation_statuses", "payment_texts")
    run = new_run_dir(spark, "stream_screen_payments")
    query = start_screen_payments(
        stream_table(spark, data_dir, "payments"),
        operations,
        statuses,
        texts,
        payment_jobs.KEYWORD,
        payment_jobs.PERIOD_FROM,
        payment_jobs.PERIOD_TO,
        f"{run}/out",
        f"{run}/checkpoint",
    )
    run_to_end(query)
    return spark.read.parquet(f"{run}/out")


def _note_stream_run(spark: SparkSession, data_dir: str) -> str:
    run = new_run_dir(spark, "stream_note_commands")
    commands = stream_table(spark, data_dir, "note_commands")
    run_to_end(
        start_note_changes(commands, f"{run}/changes", f"{run}/checkpoint-changes"),
        start_note_rejects(commands, f"{run}/rejects", f"{run}/checkpoint-rejects"),
    )
    return run


def stream_note_commands(spark: SparkSession, data_dir: str) -> DataFrame:
    """The notes table kept current from the streamed command log."""
    run = _note_stream_run(spark, data_dir)
    return notes_with_changes(read_table(spark, data_dir, "notes"), read_changes(spark, f"{run}/changes"))


def compact_note_changes(spark: SparkSession, data_dir: str, batches: int = 4, compact_every: int = 2) -> DataFrame:
    """Stream the command log in several batches, folding the changes into a new
    base every ``compact_every`` batches and at the end; the last base's notes."""
    run = new_run_dir(spark, "compact_note_changes")
    bases, changes = f"{run}/bases", f"{run}/changes"
    start_base(read_table(spark, data_dir, "notes"), bases)
    in_order = read_table(spark, data_dir, "note_commands").withColumn("row", F.monotonically_increasing_id())
    in_order.repartitionByRange(batches, "row").sortWithinPartitions("row").drop("row").write.parquet(f"{run}/log")

    def compact(batch_id: int) -> None:
        if batch_id % compact_every == compact_every - 1:
            compact_changes(spark, bases, changes, batch_id)

    files = len(spark.read.parquet(f"{run}/log").inputFiles())  # Spark may have written more than asked for
    log = read_stream(spark, f"{run}/log", "note_commands", file_glob="*.parquet", max_files_per_trigger=-(-files // batches))
    query = start_note_changes(log, changes, f"{run}/checkpoint", after_batch=compact)
    run_to_end(query)
    compact_changes(spark, bases, changes, read_changes(spark, changes).agg(F.max("batch_id")).first()[0])
    return newest_base(spark, bases).notes


def stream_note_command_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rejects output of the streaming note job."""
    run = _note_stream_run(spark, data_dir)
    return spark.read.parquet(f"{run}/rejects").select("seq", "reason")


def stream_audit_note_commands(spark: SparkSession, data_dir: str) -> DataFrame:
    """The note-command audit trail written from the command stream."""
    run = new_run_dir(spark, "stream_audit_note_commands")
    query = start_audit_commands(
        stream_table(spark, data_dir, "note_commands"),
        f"{run}/out",
        f"{run}/checkpoint",
        note_jobs.AUDIT_MODULE,
        note_jobs.AUDIT_ROUTINE,
        note_jobs.COMMAND_ARGUMENTS,
    )
    run_to_end(query)
    return spark.read.parquet(f"{run}/out")


def stream_assign_packs(spark: SparkSession, data_dir: str) -> DataFrame:
    """pack_id of every streamed step request (null while its pack is open)."""
    run = new_run_dir(spark, "stream_assign_packs")
    query = start_assign_packs(stream_table(spark, data_dir, "step_requests"), f"{run}/out", f"{run}/checkpoint")
    run_to_end(query)
    return streamed_packs(spark, f"{run}/out").select("seq", "session_id", "pack_id")


def _order_stream_run(spark: SparkSession, data_dir: str) -> str:
    run = new_run_dir(spark, "stream_transfer_orders")
    query = start_transfer_orders(
        stream_table(spark, data_dir, "transfer_order_requests"), f"{run}/decisions", f"{run}/checkpoint"
    )
    run_to_end(query)
    return f"{run}/decisions"


def stream_transfer_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders accepted from the streamed requests."""
    return streamed_orders(spark, _order_stream_run(spark, data_dir))


def stream_transfer_order_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refusals of the streaming order job."""
    return streamed_order_rejects(spark, _order_stream_run(spark, data_dir))


# The final state of each stream equals the batch job over the whole table,
# so the batch SQL states what each stream must end with.
STREAM_ROUTE_POSTINGS_SQL = ledger_jobs.ROUTE_POSTINGS_SQL

STREAM_BALANCES_SQL = """
WITH p AS (SELECT DISTINCT posting_id, account_no, chapter, amount FROM postings WHERE chapter IS NOT NULL)
SELECT account_no, chapter, CAST(coalesce(sum(amount), 0) AS DECIMAL(38,4)) AS balance
FROM p GROUP BY account_no, chapter
"""

STREAM_SCREEN_PAYMENTS_SQL = payment_jobs.SCREEN_PAYMENTS_SQL
STREAM_NOTE_COMMANDS_SQL = note_jobs.APPLY_NOTE_COMMANDS_SQL
COMPACT_NOTE_CHANGES_SQL = note_jobs.APPLY_NOTE_COMMANDS_SQL
STREAM_NOTE_COMMAND_REJECTS_SQL = note_jobs.APPLY_NOTE_COMMAND_REJECTS_SQL
STREAM_AUDIT_NOTE_COMMANDS_SQL = note_jobs.AUDIT_NOTE_COMMANDS_SQL


def _pack_sql():
    from ledgerlens.plans import pack_jobs

    return pack_jobs.ASSIGN_PACKS_SQL


def _order_sql():
    from ledgerlens.plans import order_jobs

    return order_jobs.INGEST_TRANSFER_ORDERS_SQL, order_jobs.TRANSFER_ORDER_REJECTS_SQL


STREAM_ASSIGN_PACKS_SQL = _pack_sql()
STREAM_TRANSFER_ORDERS_SQL, STREAM_TRANSFER_ORDER_REJECTS_SQL = _order_sql()
