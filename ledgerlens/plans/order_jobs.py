"""Transfer order jobs: validated ingest and the audit of order calls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import audit, orders
from ledgerlens.session import new_run_dir
from ledgerlens.sources.sinks import write_parquet
from ledgerlens.sources.tables import read_table

# Audit names of an order-creation call; its arguments are every request
# column after seq, in table order.
AUDIT_MODULE, AUDIT_ROUTINE = "orders", "create"
ORDER_ARGUMENTS = orders.ORDER_COLUMNS[1:]


def ingest_transfer_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every request against an empty order store; append accepted
    orders to a new orders table and refusals to a rejects table; returns the
    orders as written."""
    requests = read_table(spark, data_dir, "transfer_order_requests")
    accepted, rejects = orders.ingest_transfer_orders(None, requests)
    run = new_run_dir(spark, "ingest_transfer_orders")
    path = f"{run}/orders"
    accepted.write.mode("append").parquet(path)
    write_parquet(rejects, f"{run}/rejects")
    return spark.read.parquet(path).select(*orders.ORDER_COLUMNS)


def transfer_order_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests refused on ingest with the first failing check."""
    return orders.ingest_transfer_orders(None, read_table(spark, data_dir, "transfer_order_requests"))[1]


def audit_transfer_order_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit trail of order-creation calls, one row per argument."""
    requests = read_table(spark, data_dir, "transfer_order_requests")
    return audit.audit_arguments(requests, "seq", AUDIT_MODULE, AUDIT_ROUTINE, ORDER_ARGUMENTS)


# ------------------------------------------------------------------ SQL

_VALID = "coalesce(regexp_full_match({0}, '[0-9]{{20}}'), false)"

_CHECKED = f"""
r AS (
  SELECT *, CASE WHEN NOT {_VALID.format('sell_account')} OR NOT {_VALID.format('transfer_account')}
                   THEN 'bad_account'
                 WHEN sell_sum IS NULL OR sell_sum < 0 OR transfer_sum IS NULL OR transfer_sum < 0
                   THEN 'bad_amount'
                 WHEN sell_rate IS NULL OR sell_rate <= 0 THEN 'bad_rate' END AS reason
  FROM transfer_order_requests),
p AS (SELECT *, min(seq) OVER (PARTITION BY order_number) AS first_seq FROM r WHERE reason IS NULL)
"""

INGEST_TRANSFER_ORDERS_SQL = f"""
WITH {_CHECKED}
SELECT seq, order_number, notify_number, order_date, sell_sum, sell_account, sell_rate,
       CAST(coalesce(sell_scale, 1) AS INTEGER) AS sell_scale, sell_bank_code, transfer_sum, transfer_account
FROM p WHERE seq = first_seq
"""

TRANSFER_ORDER_REJECTS_SQL = f"""
WITH {_CHECKED}
SELECT seq, order_number, reason FROM r WHERE reason IS NOT NULL
UNION ALL
SELECT seq, order_number, 'duplicate_number' FROM p WHERE seq <> first_seq
"""

AUDIT_TRANSFER_ORDER_REQUESTS_SQL = "SELECT call_id, module, routine, CAST(position AS INTEGER) AS position, value FROM (" + (
    " UNION ALL ".join(
        f"SELECT seq AS call_id, 'ORDERS' AS module, 'CREATE' AS routine, {i} AS position, "
        f"CAST({c} AS VARCHAR) AS value FROM transfer_order_requests"
        for i, c in enumerate(ORDER_ARGUMENTS)
    )
    + ")"
)
