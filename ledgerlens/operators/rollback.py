"""Payment rollback: remove payments with their dependent rows.

The rules are this library's: a request naming an existing payment removes
it, its purpose texts, every operation whose document key is its padded id
and those operations' statuses; a request naming no payment is rejected with
code 455.  Everything is a semi or anti join on the request ids, so the big
tables are scanned once each and never collected.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.keys import DOCUMENT_KEY_WIDTH, padded_key

ROLLBACK_FAILED = 455


class RollbackResult(NamedTuple):
    payments: DataFrame
    payment_texts: DataFrame
    operations: DataFrame
    operation_statuses: DataFrame
    rejects: DataFrame


def rollback_payments(
    payments: DataFrame,
    texts: DataFrame,
    operations: DataFrame,
    statuses: DataFrame,
    requests: DataFrame,
) -> RollbackResult:
    """Apply rollback ``requests`` (seq, payment_id, operator_id).

    Several requests for one payment remove it once.  The operator id is
    only copied to the rejects."""
    ids = payments.select("payment_id")
    removed = requests.select("payment_id").distinct().join(ids, "payment_id", "left_semi")
    removed_keys = removed.select(padded_key("payment_id", DOCUMENT_KEY_WIDTH).alias("document_key"))
    removed_ops = operations.join(removed_keys, "document_key", "left_semi").select("operation_id")
    rejects = requests.join(ids, "payment_id", "left_anti").select(
        "seq", "payment_id", F.col("operator_id").cast("int"), F.lit(ROLLBACK_FAILED).alias("code")
    )
    return RollbackResult(
        payments=payments.join(removed, "payment_id", "left_anti"),
        payment_texts=texts.join(removed, "payment_id", "left_anti"),
        operations=operations.join(removed_keys, "document_key", "left_anti"),
        operation_statuses=statuses.join(removed_ops, "operation_id", "left_anti"),
        rejects=rejects,
    )
