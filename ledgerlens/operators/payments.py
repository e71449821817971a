"""Payment screening: status, period, client accounts and purpose keywords.

The naive form of this question, a four-table join (payments x operations
x statuses x texts, once per party side), is planned here as a chain of
semi joins on a single payment scan; parties are then taken with one
``explode`` instead of a union of two identical joins.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.accounts import class_in, is_account_number
from ledgerlens.functions.keys import DOCUMENT_KEY_WIDTH, id_of_key, padded_key
from ledgerlens.functions.text import contains_pattern, normalised_text
from ledgerlens.operators.components import grouped_members

# Document kinds, operation state and account classes used by the screening.
SCREENED_DOC_KINDS = (201, 320, 16)
CLOSED_STATUS_KIND = 291
CLOSED_STATUS_VALUE = 3
CLIENT_ACCOUNT_CLASSES = ("401", "402", "403", "404", "405", "406", "407", "408")
UNKNOWN_PARTY = -1
BANK_PARTY = 1
PARTY_OBJECT_TYPE = 3
CLIENT_CODE_KIND = 1


def document_key(id_col="payment_id") -> Column:
    return padded_key(id_col, DOCUMENT_KEY_WIDTH)


def closed_document_keys(
    operations: DataFrame,
    statuses: DataFrame,
    doc_kinds=SCREENED_DOC_KINDS,
    status_kind: int = CLOSED_STATUS_KIND,
    status_value: int = CLOSED_STATUS_VALUE,
) -> DataFrame:
    """document_key of operations of ``doc_kinds`` in the given state."""
    closed = statuses.where(
        (F.col("status_kind") == status_kind) & (F.col("status_value") == status_value)
    ).select("operation_id")
    return (
        operations.where(F.col("doc_kind").isin(*doc_kinds))
        .select("operation_id", "document_key")
        .join(closed, "operation_id", "left_semi")
        .select("document_key")
    )


def payments_in_status(
    payments: DataFrame,
    operations: DataFrame,
    statuses: DataFrame,
    doc_kinds=SCREENED_DOC_KINDS,
    status_kind: int = CLOSED_STATUS_KIND,
    status_value: int = CLOSED_STATUS_VALUE,
) -> DataFrame:
    """Payments with an operation of ``doc_kinds`` whose status ``status_kind``
    has ``status_value``; one row per payment however many operations."""
    keys = closed_document_keys(operations, statuses, doc_kinds, status_kind, status_value)
    return (
        payments.withColumn("__doc_key", document_key("payment_id"))
        .join(keys.withColumnRenamed("document_key", "__doc_key"), "__doc_key", "left_semi")
        .drop("__doc_key")
    )


def payment_operations(
    operations: DataFrame,
    statuses: DataFrame,
    status_kind: int = CLOSED_STATUS_KIND,
    status_value: int = CLOSED_STATUS_VALUE,
) -> DataFrame:
    """``payment_id, operation_count, closed`` of every document that has
    operations, of any kind; closed when one of them is in the given state."""
    done = (
        statuses.where((F.col("status_kind") == status_kind) & (F.col("status_value") == status_value))
        .select("operation_id", F.lit(True).alias("done"))
        .distinct()
    )
    return (
        operations.select("operation_id", id_of_key("document_key", DOCUMENT_KEY_WIDTH).alias("payment_id"))
        .where("payment_id is not null")
        .join(done, "operation_id", "left")
        .groupBy("payment_id")
        .agg(F.count("*").alias("operation_count"), F.coalesce(F.max("done"), F.lit(False)).alias("closed"))
    )


def payments_without_operation(payments: DataFrame, operations: DataFrame) -> DataFrame:
    """Payments that no operation refers to, whatever its kind or status."""
    keys = operations.select(F.col("document_key").alias("__doc_key"))
    return (
        payments.withColumn("__doc_key", document_key("payment_id"))
        .join(keys, "__doc_key", "left_anti")
        .drop("__doc_key")
    )


def in_period_with_client_account(
    payments: DataFrame, date_from: dt.date, date_to: dt.date, account_classes=CLIENT_ACCOUNT_CLASSES
) -> DataFrame:
    """Payments valued in [date_from, date_to] with a client account (class
    in ``account_classes``) on either side.  Both tests reach the scan."""
    return payments.where(
        F.col("value_date").between(F.lit(date_from), F.lit(date_to))
        & (class_in("payer_account", account_classes) | class_in("receiver_account", account_classes))
    )


def texts_matching(texts: DataFrame, keyword: str, wildcards: bool = True) -> DataFrame:
    """payment_id of purpose texts containing ``keyword`` (see functions.text)."""
    return texts.where(F.like(normalised_text("ground"), contains_pattern(keyword, wildcards))).select(
        "payment_id"
    )


def screen_payments(
    payments: DataFrame,
    texts: DataFrame,
    keyword: str,
    date_from: dt.date,
    date_to: dt.date,
    account_classes=CLIENT_ACCOUNT_CLASSES,
    wildcards: bool = True,
) -> DataFrame:
    """Payments in the period, with a client account on either side and a
    purpose text matching ``keyword``.  The keyword is a literal of the plan,
    never spliced into SQL text."""
    candidates = in_period_with_client_account(payments, date_from, date_to, account_classes)
    return candidates.join(texts_matching(texts, keyword, wildcards), "payment_id", "left_semi")


def screen_closed_payments(
    payments: DataFrame,
    operations: DataFrame,
    statuses: DataFrame,
    texts: DataFrame,
    keyword: str,
    date_from: dt.date,
    date_to: dt.date,
    account_classes=CLIENT_ACCOUNT_CLASSES,
    wildcards: bool = True,
) -> DataFrame:
    """Screening of closed payments: period and account filters at the scan,
    then the text semi join, then the status semi join."""
    screened = screen_payments(payments, texts, keyword, date_from, date_to, account_classes, wildcards)
    return payments_in_status(screened, operations, statuses)


def screen_payments_multi(
    payments: DataFrame,
    operations: DataFrame,
    statuses: DataFrame,
    texts: DataFrame,
    keywords: list[str],
    date_from: dt.date,
    date_to: dt.date,
    account_classes=CLIENT_ACCOUNT_CLASSES,
    wildcards: bool = True,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """(keyword, payment_id) for every keyword a screened payment matches,
    with the payment's columns named in ``keep``.

    The texts are scanned once: each row carries the list of keywords it
    matches, built from one literal LIKE per keyword, then is exploded."""
    norm = normalised_text("ground")
    tagged = F.array(
        *[F.when(F.like(norm, contains_pattern(k, wildcards)), F.lit(k)) for k in keywords]
    )
    hits = (
        texts.select("payment_id", F.explode(tagged).alias("keyword"))
        .where(F.col("keyword").isNotNull())
        .distinct()
    )
    candidates = payments_in_status(
        in_period_with_client_account(payments, date_from, date_to, account_classes).select("payment_id", *keep),
        operations,
        statuses,
    )
    return hits.join(candidates, "payment_id", "inner" if keep else "left_semi").select("keyword", "payment_id", *keep)


def payment_parties(payments: DataFrame, known_only: bool = False) -> DataFrame:
    """Distinct ``party_id`` over payers and receivers (one explode, one
    distinct whose partial aggregate collapses hot parties map-side)."""
    parties = payments.select(F.explode(F.array("payer_id", "receiver_id")).alias("party_id"))
    if known_only:
        parties = parties.where(F.col("party_id").isNotNull() & (F.col("party_id") != UNKNOWN_PARTY))
    return parties.distinct()


def is_client(party: str) -> Column:
    """The party is known and not the bank itself; false for null."""
    return F.coalesce(~F.col(party).isin(UNKNOWN_PARTY, BANK_PARTY), F.lit(False))


def linked_client_groups(payments: DataFrame) -> DataFrame:
    """``party_id, group_id, group_size`` of the clients that ``payments``
    connect, directly or through others; a group is named by its lowest party.

    Direction, amount and number of payments don't matter.  Unknown parties
    and the bank itself link nobody."""
    links = payments.where(is_client("payer_id") & is_client("receiver_id")).select(
        F.col("payer_id").alias("a"), F.col("receiver_id").alias("b")
    )
    return grouped_members(links).select(
        F.col("node").alias("party_id"), F.col("root").alias("group_id"), F.col("size").alias("group_size")
    )


def client_codes(codes: DataFrame, object_type: int = PARTY_OBJECT_TYPE, code_kind: int = CLIENT_CODE_KIND) -> DataFrame:
    return codes.where((F.col("object_type") == object_type) & (F.col("code_kind") == code_kind)).select(
        F.col("object_id").alias("party_id"), "code"
    )


def keyword_clients(screened: DataFrame, codes: DataFrame) -> DataFrame:
    """Known parties of the screened payments with their client codes, in
    code order.  A party with two codes gives two rows, one without none."""
    parties = payment_parties(screened, known_only=True)
    return (
        parties.join(client_codes(codes), "party_id")
        .select("party_id", "code")
        .orderBy(F.asc_nulls_last("code"), F.asc_nulls_last("party_id"))
    )


def payment_view(payments: DataFrame, predicate: Column | str) -> DataFrame:
    """Payments satisfying the caller's predicate, all columns.  A text
    predicate is trusted SQL; pass untrusted values as Column literals."""
    cond = F.expr(predicate) if isinstance(predicate, str) else predicate
    return payments.where(cond)


def keyword_hits_by_month(hits: DataFrame) -> DataFrame:
    """Per keyword and value month: screened payments and distinct known parties,
    of keyword hits with ``value_date``, ``payer_id`` and ``receiver_id``."""
    dated = hits.withColumn("month", F.trunc("value_date", "month"))
    counts = dated.groupBy("keyword", "month").agg(F.count(F.lit(1)).alias("payments"))
    parties = (
        dated.select("keyword", "month", F.explode(F.array("payer_id", "receiver_id")).alias("party_id"))
        .where(F.col("party_id").isNotNull() & (F.col("party_id") != UNKNOWN_PARTY))
        .distinct()
        .groupBy("keyword", "month")
        .agg(F.count(F.lit(1)).alias("parties"))
    )
    return counts.join(parties, ["keyword", "month"], "left").select(
        "keyword", "month", "payments", F.coalesce("parties", F.lit(0)).cast("long").alias("parties")
    )


def approx_parties_by_month(payments: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct known parties per value month (HyperLogLog++;
    one small sketch per month, merged across tasks)."""
    return (
        payments.where(F.col("value_date").isNotNull())
        .select(F.trunc("value_date", "month").alias("month"), F.explode(F.array("payer_id", "receiver_id")).alias("p"))
        .groupBy("month")
        .agg(
            F.approx_count_distinct(F.when(F.col("p") != UNKNOWN_PARTY, F.col("p")), rsd)
            .cast("double")
            .alias("parties")
        )
    )


# ---------------------------------------------------------------- ingest


def payment_reasons(payments: DataFrame) -> DataFrame:
    """Add ``reason``: first failed check of null_value_date, null_party,
    bad_payer_account, bad_receiver_account; null when all pass."""
    return payments.withColumn(
        "reason",
        F.when(F.col("value_date").isNull(), F.lit("null_value_date"))
        .when(F.col("payer_id").isNull() | F.col("receiver_id").isNull(), F.lit("null_party"))
        .when(~is_account_number("payer_account"), F.lit("bad_payer_account"))
        .when(~is_account_number("receiver_account"), F.lit("bad_receiver_account")),
    )


def split_payments(payments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantine) of an ingest run; no shuffle at all."""
    checked = payment_reasons(payments)
    clean = checked.where(F.col("reason").isNull()).drop("reason")
    quarantine = checked.where(F.col("reason").isNotNull()).select("payment_id", "reason")
    return clean, quarantine


def screened_party_exposure(screened: DataFrame) -> DataFrame:
    """Per known party of the screened payments and currency: amount paid,
    amount received and the number of payments, to rank clients for review.
    One explode over both sides, then a partial aggregate."""
    sides = F.explode(
        F.array(
            F.struct(F.col("payer_id").alias("party_id"), F.lit(True).alias("paid")),
            F.struct(F.col("receiver_id").alias("party_id"), F.lit(False).alias("paid")),
        )
    )
    rows = screened.select("payment_id", "amount", "currency", sides.alias("s")).select(
        "payment_id", "amount", "currency", "s.party_id", "s.paid"
    )
    rows = rows.where(F.col("party_id").isNotNull() & (F.col("party_id") != UNKNOWN_PARTY))
    zero = F.lit(0).cast("decimal(38,4)")
    return rows.groupBy("party_id", "currency").agg(
        F.coalesce(F.sum(F.when(F.col("paid"), F.col("amount"))), zero).cast("decimal(38,4)").alias("paid_amount"),
        F.coalesce(F.sum(F.when(~F.col("paid"), F.col("amount"))), zero).cast("decimal(38,4)").alias(
            "received_amount"
        ),
        F.countDistinct("payment_id").alias("payments"),
    )
