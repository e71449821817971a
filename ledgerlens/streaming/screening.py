"""Keyword screening of payments as they arrive.

Stream-static semi joins: the streamed payments are filtered at once on
period and client accounts, then semi-joined to the fixed tables (texts
matching the keyword, closed operations).  The file sink is exactly-once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ledgerlens.operators.payments import CLIENT_ACCOUNT_CLASSES, screen_closed_payments
from ledgerlens.streaming import trigger_options


def start_screen_payments(
    payments: DataFrame,
    operations: DataFrame,
    statuses: DataFrame,
    texts: DataFrame,
    keyword: str,
    date_from: dt.date,
    date_to: dt.date,
    out_path: str,
    checkpoint: str,
    account_classes=CLIENT_ACCOUNT_CLASSES,
    trigger: dict | None = None,
) -> StreamingQuery:
    screened = screen_closed_payments(
        payments, operations, statuses, texts, keyword, date_from, date_to, account_classes
    ).select("payment_id", "payer_id", "receiver_id")
    return (
        screened.writeStream.format("parquet")
        .option("path", out_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(**trigger_options(trigger))
        .start()
    )
