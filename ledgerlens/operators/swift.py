"""SWIFT notes: choosing a payment's note, its value date and amount, all of its fields."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.keys import OBJECT_KEY_WIDTH, padded_key
from ledgerlens.operators.lookups import PAYMENT_OBJECT_TYPE, SWIFT_NOTE_KINDS, decode_note

LINE_END = "\r\n"
VALUE_DATE_LINE = r"(?s)(?:^|\r\n):32A:(.*?)(?:\r\n|\z)"
# Date as yymmdd, currency, and an amount of up to 14 digits, a comma and up to 2 decimals.
VALUE_DATE_FORM = r"^([0-9]{6})([A-Z]{3})([0-9]{1,14}),([0-9]{0,2})\z"
TAG = ":[0-9]{2}[A-Z]?:"


def value_date_field(payload: Column) -> dict[str, Column]:
    """``swift_date``, ``swift_currency`` and ``swift_amount`` of the first
    line that starts with ``:32A:``.

    All three are null unless the line has exactly the field's form and its
    date exists; two-digit years are those of 2000 to 2099."""
    rest = F.regexp_extract(F.decode(payload, "ISO-8859-1"), VALUE_DATE_LINE, 1)
    part = lambda i: F.regexp_extract(rest, VALUE_DATE_FORM, i)
    date = F.try_to_date(F.concat(F.lit("20"), part(1)), "yyyyMMdd")
    amount = F.concat(part(3), F.lit("."), part(4), F.lit("0")).try_cast("decimal(19,4)")
    return {
        "swift_date": date,
        "swift_currency": F.when(date.isNotNull(), part(2)),
        "swift_amount": F.when(date.isNotNull(), amount),
    }


def reconcile_swift_notes(payments: DataFrame, notes: DataFrame) -> DataFrame:
    """Each payment that has a SWIFT note, with the note's value date, currency
    and amount, and whether date and amount agree with the payment's.

    A payment's note is the one of the lowest kind, then the lowest id."""
    first = F.struct("note_kind", "note_id")
    chosen = (
        notes.where((F.col("object_type") == PAYMENT_OBJECT_TYPE) & F.col("note_kind").isin(*SWIFT_NOTE_KINDS))
        .groupBy("object_key")
        .agg(F.min_by(F.struct("note_id", "payload"), first).alias("note"))
        .select("object_key", "note.note_id", *[c.alias(n) for n, c in value_date_field(F.col("note.payload")).items()])
    )
    keyed = payments.select("payment_id", "value_date", "amount", padded_key("payment_id", OBJECT_KEY_WIDTH).alias("object_key"))
    agrees = (F.col("swift_date") == F.col("value_date")) & (F.col("swift_amount") == F.col("amount"))
    return keyed.join(chosen, "object_key").select(
        "payment_id", "note_id", "swift_date", "swift_currency", "swift_amount", F.coalesce(agrees, F.lit(False)).alias("agrees")
    )


def note_text(payload: Column) -> Column:
    """A note's text: NUL bytes at its end are dropped, the rest is UTF-8 if it
    is valid throughout and Windows-1251 otherwise."""
    bare = F.regexp_replace(F.decode(payload, "ISO-8859-1"), r"\x00+\z", "")
    data = F.encode(bare, "ISO-8859-1")
    return F.when(F.is_valid_utf8(data.cast("string")), data.cast("string")).otherwise(decode_note(data, "windows-1251"))


def note_fields(notes: DataFrame) -> DataFrame:
    """One row per SWIFT note and field: ``note_id, field_no, tag, value``.

    A field starts at a line that begins with a colon, two digits, at most one
    capital letter and a colon, and ends before the next one.  Its further
    lines are joined by line feeds.  Lines before the first field are left out."""
    whole = F.regexp_replace(note_text(F.col("payload")), r"\r\n\z", "")
    parts = F.split(whole, rf"\r\n(?={TAG})")
    fields = F.filter(parts, lambda part: part.rlike(f"^{TAG}"))
    return (
        notes.where(F.col("note_kind").isin(*SWIFT_NOTE_KINDS))
        .select("note_id", F.posexplode(fields).alias("at", "field"))
        .select(
            "note_id",
            (F.col("at") + 1).alias("field_no"),
            F.regexp_extract("field", f"^:([0-9]{{2}}[A-Z]?):", 1).alias("tag"),
            F.replace(F.regexp_replace("field", f"^{TAG}", ""), F.lit(LINE_END), F.lit("\n")).alias("value"),
        )
    )
