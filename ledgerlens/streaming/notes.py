"""Keep the notes table current from a stream of set/delete commands.

The state of the job is the winning command per note key (deletes
included), kept by a streaming ``max_by`` on seq in update mode.  Because
the winner only moves to a higher seq, a late command with a lower seq can
neither revive a deleted note nor overwrite a newer value, and redelivered
commands change nothing.  Each micro-batch appends the winners it changed
to a changes table; readers fold base notes + changes with the batch rules.
Invalid commands go to a separate, stateless-per-command rejects stream.

So that reading stays fast, change batches are folded into a new base from
time to time.  A base is a folder with the notes and the rank (seq) of every
key that a command decided, deleted ones included; a late command must beat
that rank.  The table of bases names each base with the last batch folded into
it.  Readers follow its newest row and read later batches only; bases being
read are never touched.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlens.operators.audit import audit_arguments
from ledgerlens.operators.notes import NOTE_KEY, apply_winners, command_reason, winning_commands
from ledgerlens.streaming import trigger_options

KEY_FIELDS = "object_type int, object_key string, note_kind int"
RANKS = f"{KEY_FIELDS}, last_seq long, last_op int"
CHANGES = f"{RANKS}, note_value string, batch_id long"
NOTES = f"note_id long, {KEY_FIELDS}, payload binary"
BASES = "version long, folded_batch long, folder string"


def start_note_changes(
    commands: DataFrame,
    changes_path: str,
    checkpoint: str,
    trigger: dict | None = None,
    after_batch: Callable[[int], None] | None = None,
) -> StreamingQuery:
    """Write the winners that each micro-batch changed, in a folder per batch.

    ``after_batch`` is called with the batch id once its changes are written;
    ``compact_changes`` may run there."""
    winners = winning_commands(commands.where(command_reason().isNull()))

    def write(batch: DataFrame, batch_id: int) -> None:
        tagged = batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
        tagged.write.mode("append").partitionBy("batch_id").parquet(changes_path)
        if after_batch:
            after_batch(batch_id)

    return (
        winners.writeStream.outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger_options(trigger))
        .start()
    )


def start_note_rejects(
    commands: DataFrame, rejects_path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """(seq, reason) of invalid commands, once per seq even if redelivered."""
    rejects = (
        commands.select("seq", command_reason().alias("reason"))
        .where(F.col("reason").isNotNull())
        .dropDuplicates(["seq"])
    )
    return (
        rejects.writeStream.format("parquet")
        .option("path", rejects_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(**trigger_options(trigger))
        .start()
    )


def _winners(changes: DataFrame) -> DataFrame:
    """The latest change of each key."""
    w = F.max_by(F.struct("last_seq", "last_op", "note_value"), F.col("last_seq"))
    return changes.groupBy(*NOTE_KEY).agg(w.alias("w")).select(*NOTE_KEY, "w.last_seq", "w.last_op", "w.note_value")


def notes_with_changes(notes: DataFrame, changes: DataFrame) -> DataFrame:
    """Base notes with every streamed change applied."""
    return apply_winners(notes, _winners(changes))


def read_changes(spark: SparkSession, changes_path: str) -> DataFrame:
    return spark.read.schema(CHANGES).parquet(changes_path)


# ------------------------------------------------------------------ compaction


class NoteBase(NamedTuple):
    """One base: its number, the last batch folded into it, its notes and ranks."""

    version: int
    folded_batch: int
    notes: DataFrame
    ranks: DataFrame


def _store_base(bases_path: str, version: int, folded_batch: int, notes: DataFrame, ranks: DataFrame) -> None:
    """Write a new folder first and name it in the table of bases last, so readers never see half a base."""
    spark, folder = notes.sparkSession, f"{bases_path}/{version:06d}-{uuid.uuid4().hex[:12]}"
    notes.write.parquet(f"{folder}/notes")
    ranks.write.parquet(f"{folder}/ranks")
    entry = spark.range(1).select(F.lit(version).cast("long").alias("version"), F.lit(folded_batch).cast("long").alias("folded_batch"), F.lit(folder).alias("folder"))
    entry.write.mode("append").parquet(f"{bases_path}/versions")


def start_base(notes: DataFrame, bases_path: str) -> None:
    """Store ``notes`` as the first base, with no batch folded in."""
    spark = notes.sparkSession
    _store_base(bases_path, 0, -1, notes, spark.createDataFrame([], RANKS))


def newest_base(spark: SparkSession, bases_path: str) -> NoteBase:
    versions = spark.read.schema(BASES).parquet(f"{bases_path}/versions")
    last = versions.orderBy(F.desc("version"), F.desc("folded_batch"), "folder").first()
    read = lambda part, schema: spark.read.schema(schema).parquet(f"{last.folder}/{part}")
    return NoteBase(last.version, last.folded_batch, read("notes", NOTES), read("ranks", RANKS))


def _fresh_winners(base: NoteBase, changes: DataFrame) -> DataFrame:
    """Winners among the changes not folded in yet that beat what the base knows of their key."""
    known = base.ranks.select(*NOTE_KEY, F.col("last_seq").alias("rank"))
    later = _winners(changes.where(F.col("batch_id") > base.folded_batch))
    return later.join(known, NOTE_KEY, "left").where("rank is null or last_seq > rank").drop("rank")


def current_notes(spark: SparkSession, bases_path: str, changes_path: str) -> DataFrame:
    """Notes as of the last batch: the newest base and the change batches after it."""
    base = newest_base(spark, bases_path)
    return apply_winners(base.notes, _fresh_winners(base, read_changes(spark, changes_path)))


def compact_changes(spark: SparkSession, bases_path: str, changes_path: str, through: int) -> None:
    """Fold the change batches up to ``through`` into a new base.

    ``through`` must be a batch that is written in full, as in the stream's
    ``after_batch`` or after the stream has stopped.  Folding a batch again
    changes nothing, so a repeated batch or compaction does no harm."""
    base = newest_base(spark, bases_path)
    if through <= base.folded_batch:
        return
    fresh = _fresh_winners(base, read_changes(spark, changes_path).where(F.col("batch_id") <= through))
    last = F.max(F.struct("last_seq", "last_op")).alias("last")
    ranks = base.ranks.unionByName(fresh.drop("note_value")).groupBy(*NOTE_KEY).agg(last).select(*NOTE_KEY, "last.*")
    _store_base(bases_path, base.version + 1, through, apply_winners(base.notes, fresh), ranks)


def start_audit_commands(
    commands: DataFrame,
    out_path: str,
    checkpoint: str,
    module: str,
    routine: str,
    arg_cols: list[str],
    trigger: dict | None = None,
) -> StreamingQuery:
    """Append the audit rows of each new command; a redelivered seq is
    dropped by the streaming de-duplication, and the file sink is
    exactly-once, so no row is lost or written twice."""
    audit = audit_arguments(commands.dropDuplicates(["seq"]), "seq", module, routine, arg_cols)
    return (
        audit.writeStream.format("parquet")
        .option("path", out_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(**trigger_options(trigger))
        .start()
    )
