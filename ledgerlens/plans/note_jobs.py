"""Note jobs: bulk set and delete, folding the command log, audit of commands."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.times import wall_clock
from ledgerlens.operators import audit, notes as nt
from ledgerlens.session import new_run_dir
from ledgerlens.sources.sinks import write_parquet
from ledgerlens.sources.tables import read_table, read_tables

# The moment notes_as_of reconstructs, and the audit names of a note command.
NOTES_MOMENT = dt.datetime(2021, 7, 1, 0, 0, 0)
AUDIT_MODULE, AUDIT_ROUTINE = "notes", "command"
COMMAND_ARGUMENTS = ["op", "object_type", "object_key", "note_kind", "note_value"]


def set_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Notes after a bulk upsert with every valid set command of the log."""
    notes, commands = read_tables(spark, data_dir, "notes", "note_commands")
    return nt.set_notes(notes, commands)


def delete_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Notes after a bulk delete of every key named by a delete command."""
    notes, commands = read_tables(spark, data_dir, "notes", "note_commands")
    return nt.delete_notes(notes, commands.where(F.col("op") == nt.DELETE))


def apply_note_commands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold the whole command log into the notes table.

    The new table and the rejected commands are written to a new run folder
    (never over the table being read); returns the new table as written."""
    notes, commands = read_tables(spark, data_dir, "notes", "note_commands")
    new_notes, rejects = nt.apply_note_commands(notes, commands)
    run = new_run_dir(spark, "apply_note_commands")
    write_parquet(rejects, f"{run}/rejects")
    return spark.read.parquet(write_parquet(new_notes, f"{run}/notes"))


def apply_note_command_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invalid commands of the log with their reason."""
    return nt.command_rejects(read_table(spark, data_dir, "note_commands"))


def note_command_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per note key, the seq and op of the winning valid command."""
    return nt.note_command_state(read_table(spark, data_dir, "note_commands")).select(
        "object_type", "object_key", "note_kind", "last_seq", "last_op"
    )


def notes_as_of(spark: SparkSession, data_dir: str, moment: dt.datetime = NOTES_MOMENT) -> DataFrame:
    """The notes table after the commands issued before ``moment``."""
    notes, commands = read_tables(spark, data_dir, "notes", "note_commands")
    return nt.apply_note_commands(notes, commands.where(F.col("ts") < wall_clock(moment)))[0]


def note_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every note with the time it was in force, so that any moment can be looked up."""
    return nt.note_history(*read_tables(spark, data_dir, "notes", "note_commands"))


def note_command_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Note keys that received a set and a delete within one day of each
    other, with the winning command, to audit racing senders."""
    return nt.command_conflicts(read_table(spark, data_dir, "note_commands")).select(
        "object_type",
        "object_key",
        "note_kind",
        "sets",
        "deletes",
        "racing_commands",
        "first_race_at",
        "last_seq",
        "last_op",
    )


def audit_note_commands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit trail of note commands, one row per argument of each call."""
    commands = nt.distinct_commands(read_table(spark, data_dir, "note_commands"))
    return audit.audit_arguments(commands, "seq", AUDIT_MODULE, AUDIT_ROUTINE, COMMAND_ARGUMENTS)


# ------------------------------------------------------------------ SQL

_KEY_NOT_NULL = "object_type IS NOT NULL AND object_key IS NOT NULL AND note_kind IS NOT NULL"

_REASON = f"""
CASE WHEN NOT ({_KEY_NOT_NULL}) THEN 'null_key'
     WHEN op IS NULL OR op NOT IN (1, 2) THEN 'unknown_op'
     WHEN op = 1 AND note_value IS NULL THEN 'null_value' END
"""


def _fold(commands_filter: str) -> str:
    return f"""
WITH c AS (SELECT DISTINCT seq, ts, op, object_type, object_key, note_kind, note_value FROM note_commands
           WHERE {commands_filter}),
v AS (SELECT * FROM c WHERE ({_REASON}) IS NULL),
w AS (SELECT object_type, object_key, note_kind, max(seq) AS seq, arg_max(op, seq) AS op,
             arg_max(note_value, seq) AS note_value
      FROM v GROUP BY object_type, object_key, note_kind)
SELECT note_id, object_type, object_key, note_kind, payload FROM notes n
WHERE NOT EXISTS (SELECT 1 FROM w WHERE w.object_type = n.object_type AND w.object_key = n.object_key
                                    AND w.note_kind = n.note_kind)
UNION ALL
SELECT seq AS note_id, object_type, object_key, note_kind, encode(note_value) AS payload FROM w WHERE op = 1
"""


APPLY_NOTE_COMMANDS_SQL = _fold("true")

NOTES_AS_OF_SQL = _fold("ts < TIMESTAMP '2021-07-01 00:00:00'")

APPLY_NOTE_COMMAND_REJECTS_SQL = f"""
SELECT seq, reason FROM (SELECT DISTINCT seq, {_REASON} AS reason FROM note_commands) WHERE reason IS NOT NULL
"""

NOTE_COMMAND_STATE_SQL = f"""
WITH v AS (SELECT * FROM note_commands WHERE ({_REASON}) IS NULL)
SELECT object_type, object_key, note_kind, max(seq) AS last_seq, CAST(arg_max(op, seq) AS INTEGER) AS last_op
FROM v GROUP BY object_type, object_key, note_kind
"""

SET_NOTES_SQL = f"""
WITH u AS (SELECT DISTINCT seq, object_type, object_key, note_kind, note_value FROM note_commands
           WHERE op = 1 AND {_KEY_NOT_NULL} AND note_value IS NOT NULL),
w AS (SELECT object_type, object_key, note_kind, max(seq) AS seq, arg_max(note_value, seq) AS note_value
      FROM u GROUP BY object_type, object_key, note_kind)
SELECT note_id, object_type, object_key, note_kind, payload FROM notes n
WHERE NOT EXISTS (SELECT 1 FROM w WHERE w.object_type = n.object_type AND w.object_key = n.object_key
                                    AND w.note_kind = n.note_kind)
UNION ALL
SELECT seq AS note_id, object_type, object_key, note_kind, encode(note_value) AS payload FROM w
"""

DELETE_NOTES_SQL = f"""
SELECT note_id, object_type, object_key, note_kind, payload FROM notes n
WHERE NOT EXISTS (SELECT 1 FROM note_commands c
                  WHERE c.op = 2 AND c.object_type = n.object_type AND c.object_key = n.object_key
                    AND c.note_kind = n.note_kind)
"""

AUDIT_NOTE_COMMANDS_SQL = """
WITH c AS (SELECT DISTINCT seq, op, object_type, object_key, note_kind, note_value FROM note_commands)
SELECT seq AS call_id, 'NOTES' AS module, 'COMMAND' AS routine, CAST(position AS INTEGER) AS position, value
FROM (
  SELECT seq, 0 AS position, CAST(op AS VARCHAR) AS value FROM c
  UNION ALL SELECT seq, 1, CAST(object_type AS VARCHAR) FROM c
  UNION ALL SELECT seq, 2, object_key FROM c
  UNION ALL SELECT seq, 3, CAST(note_kind AS VARCHAR) FROM c
  UNION ALL SELECT seq, 4, note_value FROM c)
"""

NOTE_COMMAND_CONFLICTS_SQL = f"""
WITH c AS (SELECT DISTINCT seq, ts, op, object_type, object_key, note_kind, note_value FROM note_commands),
v AS (SELECT * FROM c WHERE ({_REASON}) IS NULL),
r AS (SELECT v.*, EXISTS (SELECT 1 FROM v o
                          WHERE o.object_type = v.object_type AND o.object_key = v.object_key
                            AND o.note_kind = v.note_kind AND o.op <> v.op
                            AND abs(epoch_us(o.ts) - epoch_us(v.ts)) <= 86400000000) AS racing
      FROM v)
SELECT object_type, object_key, note_kind,
       count(*) FILTER (WHERE op = 1) AS sets,
       count(*) FILTER (WHERE op = 2) AS deletes,
       count(*) FILTER (WHERE racing) AS racing_commands,
       min(ts) FILTER (WHERE racing) AS first_race_at,
       max(seq) AS last_seq,
       CAST(arg_max(op, seq) AS INTEGER) AS last_op
FROM r GROUP BY object_type, object_key, note_kind
HAVING count(*) FILTER (WHERE racing) > 0
"""

NOTE_HISTORY_SQL = f"""
WITH c AS (SELECT DISTINCT seq, ts, op, object_type, object_key, note_kind, note_value FROM note_commands),
v AS (SELECT * FROM c WHERE ({_REASON}) IS NULL),
e AS (SELECT * FROM v WHERE NOT EXISTS (SELECT 1 FROM v o WHERE o.object_type = v.object_type
        AND o.object_key = v.object_key AND o.note_kind = v.note_kind AND o.seq > v.seq AND o.ts <= v.ts)),
h AS (SELECT *, lead(ts) OVER (PARTITION BY object_type, object_key, note_kind ORDER BY ts) AS valid_to FROM e)
SELECT n.note_id, n.object_type, n.object_key, n.note_kind, n.payload, CAST(NULL AS TIMESTAMP) AS valid_from,
       (SELECT min(ts) FROM e WHERE e.object_type = n.object_type AND e.object_key = n.object_key
                                AND e.note_kind = n.note_kind) AS valid_to
FROM notes n
UNION ALL
SELECT seq, object_type, object_key, note_kind, encode(note_value), ts, valid_to FROM h WHERE op = 1
"""
