"""Currency sale and transfer orders: validation on ingest.

The checks and their order are this library's rules: bad_account,
bad_amount, bad_rate, then duplicate_number.  A request passing the first
three is accepted when its order number is not stored yet and no lower-seq
request with the same number passed them too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.accounts import is_account_number

ORDER_COLUMNS = [
    "seq",
    "order_number",
    "notify_number",
    "order_date",
    "sell_sum",
    "sell_account",
    "sell_rate",
    "sell_scale",
    "sell_bank_code",
    "transfer_sum",
    "transfer_account",
]
DEFAULT_SCALE = 1


def _bad_amount(c: str):
    return F.col(c).isNull() | (F.col(c) < 0)


def order_reason():
    """First failure among the field checks; null when all pass."""
    bad_amount = _bad_amount
    return (
        F.when(~is_account_number("sell_account") | ~is_account_number("transfer_account"), F.lit("bad_account"))
        .when(bad_amount("sell_sum") | bad_amount("transfer_sum"), F.lit("bad_amount"))
        .when(F.col("sell_rate").isNull() | (F.col("sell_rate") <= 0), F.lit("bad_rate"))
    )


def ingest_transfer_orders(existing: DataFrame | None, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted orders, rejects) for ``requests`` against stored ``existing``.

    The first passing request (lowest seq) of an order number is accepted
    unless the number is already stored; later ones are duplicates.  Found
    with a partial ``min(seq)`` per number and an equi-join, so a number that
    repeats very often is still combined map-side."""
    checked = requests.withColumn("reason", order_reason())
    passed = checked.where(F.col("reason").isNull())
    first = passed.groupBy("order_number").agg(F.min("seq").alias("__first"))
    marked = passed.join(first, "order_number")
    if existing is not None:
        stored = existing.select("order_number").distinct().withColumn("__stored", F.lit(True))
        marked = marked.join(stored, "order_number", "left")
    else:
        marked = marked.withColumn("__stored", F.lit(None).cast("boolean"))
    is_new = (F.col("seq") == F.col("__first")) & F.col("__stored").isNull()
    accepted = marked.where(is_new).select(
        *[
            F.coalesce(F.col(c), F.lit(DEFAULT_SCALE)).cast("int").alias(c) if c == "sell_scale" else F.col(c)
            for c in ORDER_COLUMNS
        ]
    )
    duplicates = marked.where(~is_new).select("seq", "order_number", F.lit("duplicate_number").alias("reason"))
    rejects = checked.where(F.col("reason").isNotNull()).select("seq", "order_number", "reason").unionByName(duplicates)
    return accepted, rejects
