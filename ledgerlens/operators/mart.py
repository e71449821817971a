"""The payment mart: one wide row per payment, and its reconciliation with the ledger.

Every source is first reduced to at most one row per payment and keyed by
``payment_id``, so all joins share one partitioning and the wide payment rows
are shuffled once, however many sources there are.

A stored mart is a set of folders by value month and a table of versions that says
in which folder each month lies.  A refresh writes the changed months into a new
folder and then names it in a new version, so readers see the mart from before or
after it, and unchanged months are not written again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.keys import OBJECT_KEY_WIDTH, id_of_key
from ledgerlens.functions.money import BALANCE
from ledgerlens.operators import lookups
from ledgerlens.operators.ledger import unique_postings
from ledgerlens.operators.notes import apply_note_commands, valid_commands
from ledgerlens.operators.payments import payment_operations
from ledgerlens.sources.sinks import write_parquet

MONTH = "value_month"


def payment_notes(notes: DataFrame) -> DataFrame:
    """``payment_id, note_text``: the SWIFT note of each payment that has one."""
    chosen = lookups.chosen_notes(notes)
    return chosen.select(
        id_of_key("object_key", OBJECT_KEY_WIDTH).alias("payment_id"), lookups.decode_note(F.col("payload")).alias("note_text")
    ).where("payment_id is not null")


def payment_mart(
    payments: DataFrame,
    texts: DataFrame,
    operations: DataFrame,
    statuses: DataFrame,
    categories: DataFrame,
    notes: DataFrame,
) -> DataFrame:
    """All payments with purpose text, number of operations, closed state, the
    receiver's category on the value date, SWIFT note and ``value_month``.

    No payment is lost or multiplied.  Ids of more than ten digits have no
    note key of their own and so no note."""
    dated = payments.select("payment_id", "receiver_id", "value_date")
    category = lookups.category_as_of(dated, categories, "receiver_id", "value_date", out="receiver_category")
    wide = (
        payments.join(texts.select("payment_id", "ground").dropDuplicates(["payment_id"]), "payment_id", "left")
        .join(payment_operations(operations, statuses), "payment_id", "left")
        .join(category.select("payment_id", "receiver_category"), "payment_id", "left")
        .join(payment_notes(notes), "payment_id", "left")
    )
    return wide.select(
        *payments.columns,
        "ground",
        F.coalesce("operation_count", F.lit(0)).cast("long").alias("operation_count"),
        F.coalesce("closed", F.lit(False)).alias("closed"),
        "receiver_category",
        "note_text",
        F.trunc("value_date", "month").alias(MONTH),
    )


# ------------------------------------------------------------------ storage

VERSIONS = "version long, value_month date, folder string"
MART = (
    "payment_id long, payer_id long, receiver_id long, payer_account string, receiver_account string, value_date date, amount decimal(19,4), "
    "currency string, ground string, operation_count long, closed boolean, receiver_category int, note_text string, value_month date"
)


def _newest(spark: SparkSession, store: str) -> list:
    """One row per month of the newest version."""
    versions = spark.read.schema(VERSIONS).parquet(f"{store}/versions")
    return versions.join(versions.agg(F.max("version").alias("version")), "version").collect()


def _store_months(wide: DataFrame, store: str, version: int, kept: list) -> None:
    """Write the months in ``wide`` and name them, with the months ``kept``, as ``version``."""
    spark, folder = wide.sparkSession, f"{store}/data-{uuid.uuid4().hex[:12]}"
    write_parquet(wide, folder, [MONTH])
    months = [r[0] for r in spark.read.schema(MART).parquet(folder).select(MONTH).distinct().collect()]
    entries = [(version, month, folder) for month in months] + [(version, r.value_month, r.folder) for r in kept]
    spark.createDataFrame(entries, VERSIONS).coalesce(1).write.mode("append").parquet(f"{store}/versions")


def store_mart(wide: DataFrame, store: str) -> None:
    """Store a new mart in ``store``."""
    _store_months(wide, store, 0, [])


def read_mart(spark: SparkSession, store: str) -> DataFrame:
    """The newest version, all months."""
    newest = _newest(spark, store)
    out = spark.createDataFrame([], MART)
    for folder in sorted({r.folder for r in newest}):
        months = [r.value_month for r in newest if r.folder == folder]
        dated = [m for m in months if m is not None]
        wanted = F.col(MONTH).isin(dated) if dated else F.lit(False)
        out = out.unionByName(spark.read.schema(MART).parquet(folder).where(wanted | F.col(MONTH).isNull() if None in months else wanted))
    return out


def refresh_mart(spark: SparkSession, store: str, removed: DataFrame, notes: DataFrame, commands: DataFrame) -> None:
    """Take up removed payments (payment_id) and note commands.

    ``notes`` are the notes from before the commands.  Only months in which a
    payment goes or its note changes are written again; if there is none, no
    version is added.  So a repeated refresh changes nothing."""
    keys = valid_commands(commands).where(F.col("object_type") == lookups.PAYMENT_OBJECT_TYPE).select("object_key").distinct()
    touched = keys.select(id_of_key("object_key", OBJECT_KEY_WIDTH).alias("payment_id")).where("payment_id is not null")
    after = payment_notes(apply_note_commands(notes, commands)[0].join(keys, "object_key", "left_semi"))
    changes = touched.join(after, "payment_id", "left").select("payment_id", F.lit(True).alias("noted"), F.col("note_text").alias("new_text"))
    gone = removed.select("payment_id").distinct().withColumn("gone", F.lit(True))

    now = read_mart(spark, store)
    merged = now.join(changes, "payment_id", "left").join(gone, "payment_id", "left")
    differs = F.col("gone") | (F.col("noted") & ~F.col("note_text").eqNullSafe(F.col("new_text")))
    months = [r[0] for r in merged.where(differs).select(MONTH).distinct().collect()]
    if not months:
        return
    dated = [m for m in months if m is not None]
    rewritten = F.col(MONTH).isin(dated) | F.col(MONTH).isNull() if None in months else F.col(MONTH).isin(dated)
    text = F.when(F.col("noted"), F.col("new_text")).otherwise(F.col("note_text"))
    left = merged.where(rewritten & F.col("gone").isNull()).withColumn("note_text", text).select(now.columns)
    newest = _newest(spark, store)
    _store_months(left, store, newest[0].version + 1, [r for r in newest if r.value_month not in months])


# ------------------------------------------------------------------ reconciliation

NOT_BOOKED, NOT_CLOSED, UNBALANCED = "not_booked", "not_closed", "unbalanced"


def reconcile_payments_with_ledger(
    payments: DataFrame, postings: DataFrame, operations: DataFrame, statuses: DataFrame
) -> DataFrame:
    """Payments whose postings disagree with their state.

    ``not_booked``: closed without postings; ``not_closed``: postings but not
    closed; ``unbalanced``: closed with postings that don't add up to 0.
    Payments, postings and operations are reduced in one aggregate by payment,
    which combines rows before they are shuffled."""
    nothing = {"known": F.lit(None).cast("boolean"), "closed": F.lit(None).cast("boolean"), "posting": F.lit(None).cast("long"), "amount": F.lit(None).cast("decimal(19,4)")}
    row = lambda df, key, **given: df.select(F.col(key).alias("payment_id"), *[given.get(n, c).alias(n) for n, c in nothing.items()])
    booked = unique_postings(postings, "document_id", "amount")
    sources = (
        row(payments, "payment_id", known=F.lit(True))
        .unionByName(row(booked, "document_id", posting=F.lit(1).cast("long"), amount=F.col("amount")))
        .unionByName(row(payment_operations(operations, statuses), "payment_id", closed=F.col("closed")))
    )
    closed = F.coalesce(F.col("closed"), F.lit(False))
    finding = (
        F.when(closed & (F.col("posting_count") == 0), F.lit(NOT_BOOKED))
        .when(~closed & (F.col("posting_count") > 0), F.lit(NOT_CLOSED))
        .when(closed & (F.col("net_amount") != 0), F.lit(UNBALANCED))
    )
    return (
        sources.groupBy("payment_id")
        .agg(
            F.max("known").alias("known"),
            F.max("closed").alias("closed"),
            F.count("posting").alias("posting_count"),
            F.coalesce(F.sum("amount"), F.lit(0)).cast(BALANCE).alias("net_amount"),
        )
        .where("known")
        .select("payment_id", finding.alias("finding"), "posting_count", "net_amount")
        .where("finding is not null")
    )
