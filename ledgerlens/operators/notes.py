"""Note changes: bulk set, bulk delete and folding a command log.

A command is (seq, op, object_type, object_key, note_kind, note_value); op 1
sets the note of a key, op 2 deletes it.  Per key the valid command with the
highest ``seq`` wins, whatever its timestamp or arrival order, which makes
the fold order-free and idempotent.  Plain Parquet has no MERGE, so every
operator returns a new DataFrame; callers write it to a new location.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.scans import earlier_maximum, later_minimum
from ledgerlens.functions.times import wall_clock_micros

SET, DELETE = 1, 2
NOTE_KEY = ["object_type", "object_key", "note_kind"]
NOTE_COLUMNS = ["note_id", "object_type", "object_key", "note_kind", "payload"]


def distinct_commands(commands: DataFrame) -> DataFrame:
    """One row per seq: a redelivered command is an equal row, so distinct
    rows are distinct commands (a hash aggregate, partial map-side)."""
    return commands.distinct()


def command_reason() -> Column:
    """First failed check: null_key, unknown_op, null_value; null if valid."""
    key_null = F.col("object_type").isNull() | F.col("object_key").isNull() | F.col("note_kind").isNull()
    return (
        F.when(key_null, F.lit("null_key"))
        .when(F.col("op").isNull() | ~F.col("op").isin(SET, DELETE), F.lit("unknown_op"))
        .when((F.col("op") == SET) & F.col("note_value").isNull(), F.lit("null_value"))
    )


def command_rejects(commands: DataFrame) -> DataFrame:
    """(seq, reason) of every distinct invalid command."""
    checked = commands.select("seq", command_reason().alias("reason")).where(F.col("reason").isNotNull())
    return checked.distinct()


def valid_commands(commands: DataFrame) -> DataFrame:
    return commands.where(command_reason().isNull())


def winning_commands(commands: DataFrame) -> DataFrame:
    """Per note key the highest-seq command among ``commands``: key,
    last_seq, last_op, note_value.  Repeats of a seq do not change the
    result, so no de-duplication is needed; the aggregate is partial, so a
    hot key is combined map-side."""
    w = F.max_by(F.struct("seq", "op", "note_value"), F.col("seq"))
    return commands.groupBy(*NOTE_KEY).agg(w.alias("w")).select(
        *NOTE_KEY,
        F.col("w.seq").alias("last_seq"),
        F.col("w.op").cast("int").alias("last_op"),
        F.col("w.note_value").alias("note_value"),
    )


def apply_winners(notes: DataFrame, winners: DataFrame) -> DataFrame:
    """Replace or remove every note of each winning key.

    A winning set becomes one row (note_id = seq, payload = UTF-8 bytes of the
    value); a winning delete leaves nothing; other keys keep their rows."""
    kept = notes.join(winners.select(*NOTE_KEY), NOTE_KEY, "left_anti").select(*NOTE_COLUMNS)
    added = winners.where(F.col("last_op") == SET).select(
        F.col("last_seq").alias("note_id"),
        *NOTE_KEY,
        F.encode(F.col("note_value"), "UTF-8").alias("payload"),
    )
    return kept.unionByName(added)


def set_notes(notes: DataFrame, updates: DataFrame) -> DataFrame:
    """Bulk upsert: valid set commands in ``updates``, highest seq per key."""
    u = updates.where(
        (F.col("op") == SET)
        & F.col("object_type").isNotNull()
        & F.col("object_key").isNotNull()
        & F.col("note_kind").isNotNull()
        & F.col("note_value").isNotNull()
    )
    return apply_winners(notes, winning_commands(u))


def delete_notes(notes: DataFrame, keys: DataFrame) -> DataFrame:
    """Bulk delete of every note whose key is in ``keys``; unknown keys are no-ops."""
    k = keys.select(*NOTE_KEY).where(
        F.col("object_type").isNotNull() & F.col("object_key").isNotNull() & F.col("note_kind").isNotNull()
    )
    return notes.join(k.distinct(), NOTE_KEY, "left_anti").select(*NOTE_COLUMNS)


def note_command_state(commands: DataFrame) -> DataFrame:
    """Per key with a valid command: last_seq and last_op of the winner."""
    return winning_commands(valid_commands(commands)).drop("note_value")


def apply_note_commands(notes: DataFrame, commands: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(new notes, rejects) after folding the whole command log into ``notes``."""
    return apply_winners(notes, winning_commands(valid_commands(commands))), command_rejects(commands)


def note_history(notes: DataFrame, commands: DataFrame) -> DataFrame:
    """Every note there ever was, with the time it was in force: ``valid_from``
    (null for the rows of ``notes``) and ``valid_to`` (null while in force).

    A valid command takes effect when it is issued, unless one of the same key
    with a higher ``seq`` was issued by then.  It ends the key's notes, and a set
    starts a new one.  The commands that take effect rise in both time and
    ``seq``, so each is found from the highest ``seq`` before it and ended by the
    next.  Both scans spread a hot key over several tasks."""
    latest = F.max_by(F.struct("seq", "op", "note_value"), "seq").alias("c")
    issued = valid_commands(commands).groupBy(*NOTE_KEY, "ts").agg(latest).select(*NOTE_KEY, "ts", "c.*")
    effective = earlier_maximum(issued, NOTE_KEY, ["ts"], "__known", "seq").where("__known is null or seq > __known").drop("__known")
    ended = later_minimum(effective, NOTE_KEY, "ts", "valid_to", "ts")
    added = ended.where(F.col("op") == SET).select(
        F.col("seq").alias("note_id"), *NOTE_KEY, F.encode("note_value", "UTF-8").alias("payload"), F.col("ts").alias("valid_from"), "valid_to"
    )
    first = effective.groupBy(*NOTE_KEY).agg(F.min("ts").alias("valid_to"))
    base = notes.join(first, NOTE_KEY, "left").select(*NOTE_COLUMNS, F.lit(None).cast("timestamp_ntz").alias("valid_from"), "valid_to")
    return base.unionByName(added)


# Two opposite commands for one key issued this close together race: the
# outcome depends on which sender got the higher seq.  Commands are settled
# per business day, so the default window is one day.
RACE_WINDOW = dt.timedelta(days=1)


def _race_neighbours(commands: DataFrame, width: int) -> DataFrame:
    """Per (key, bucket start, op): what the opposite commands in the same
    and the two adjacent ``width``-wide time buckets look like, as
    ``__same`` (any in the bucket), ``__prev_last`` (latest time in the
    bucket before) and ``__next_first`` (earliest time in the bucket after).
    One summary row per (key, bucket, op) is built first with partial
    aggregates, so a hot key costs one row per bucket."""
    summary = commands.groupBy(*NOTE_KEY, "__bucket", "op").agg(
        F.min("__t").alias("__first"), F.max("__t").alias("__last")
    )
    offsets = F.array(
        *[
            F.struct(F.lit(side).alias("side"), (F.col("__bucket") + F.lit(shift)).alias("target"))
            for side, shift in (("same", 0), ("prev", width), ("next", -width))
        ]
    )
    spread = summary.select(
        *NOTE_KEY, "__first", "__last", (F.lit(SET + DELETE) - F.col("op")).alias("op"), F.inline(offsets)
    )
    side = F.col("side")
    return spread.groupBy(*NOTE_KEY, F.col("target").alias("__bucket"), "op").agg(
        F.max(side == "same").alias("__same"),
        F.max(F.when(side == "prev", F.col("__last"))).alias("__prev_last"),
        F.min(F.when(side == "next", F.col("__first"))).alias("__next_first"),
    )


def racing_flags(commands: DataFrame, window: dt.timedelta = RACE_WINDOW) -> DataFrame:
    """Distinct valid commands with ``racing``: true when a command of the
    opposite op for the same key was issued within ``window`` of it, before
    or after (inclusive).

    Exact without pairing commands: time is cut into buckets ``window``
    wide, so any two commands of one bucket are within the window, and a
    racing partner outside the bucket can only be in an adjacent one -- the
    latest opposite command of the bucket before, or the earliest of the
    bucket after, decides.  Each command is then one equi-join with its own
    (key, bucket, op) neighbour row."""
    width = window // dt.timedelta(microseconds=1)
    if width <= 0:
        raise ValueError("window must be positive")
    t = wall_clock_micros("ts")
    c = valid_commands(distinct_commands(commands)).select(
        "seq", *NOTE_KEY, "op", "ts", t.alias("__t"), (t - F.pmod(t, F.lit(width))).alias("__bucket")
    )
    joined = c.join(_race_neighbours(c, width), [*NOTE_KEY, "__bucket", "op"], "left")
    racing = (
        F.coalesce(F.col("__same"), F.lit(False))
        | F.coalesce(F.col("__prev_last") >= F.col("__t") - F.lit(width), F.lit(False))
        | F.coalesce(F.col("__next_first") <= F.col("__t") + F.lit(width), F.lit(False))
    )
    return joined.select("seq", *NOTE_KEY, "op", "ts", racing.alias("racing"))


def command_conflicts(commands: DataFrame, window: dt.timedelta = RACE_WINDOW) -> DataFrame:
    """Note keys that received racing set and delete commands: per key, the
    number of valid sets and deletes, how many of them raced, the first
    racing moment and the winning command (last_seq, last_op) that decided
    the outcome."""
    flagged = racing_flags(commands, window)
    racing = F.col("racing")
    per_key = flagged.groupBy(*NOTE_KEY).agg(
        F.count(F.when(F.col("op") == SET, F.lit(1))).alias("sets"),
        F.count(F.when(F.col("op") == DELETE, F.lit(1))).alias("deletes"),
        F.count(F.when(racing, F.lit(1))).alias("racing_commands"),
        F.min(F.when(racing, F.col("ts"))).alias("first_race_at"),
        F.max("seq").alias("last_seq"),
        F.max_by("op", "seq").cast("int").alias("last_op"),
    )
    return per_key.where(F.col("racing_commands") > 0)
