"""Workflow step jobs: packs, their outcomes and the audit of step calls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import audit, packs
from ledgerlens.sources.tables import read_table, read_tables

# Audit names of a workflow step call and its logged arguments.
AUDIT_MODULE, AUDIT_ROUTINE = "operations", "execute_step"
STEP_ARGUMENTS = ["payment_id", "doc_kind", "pack_mode", "session_id"]


def packed_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every step request with its pack_id (all request columns)."""
    return packs.assign_packs(read_table(spark, data_dir, "step_requests"))


def assign_packs(spark: SparkSession, data_dir: str) -> DataFrame:
    """pack_id of every step request."""
    return packed_requests(spark, data_dir).select("seq", "session_id", "pack_id")


def pack_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per closed pack: requests, failed requests and the first error."""
    requests, operations = read_tables(spark, data_dir, "step_requests", "operations")
    return packs.pack_outcomes(packs.assign_packs(requests), operations)


def pack_summary_by_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per session: closed packs, packed requests and open requests."""
    return packs.pack_summary_by_session(packed_requests(spark, data_dir))


def audit_step_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit trail of step calls, one row per argument."""
    requests = read_table(spark, data_dir, "step_requests")
    return audit.audit_arguments(requests, "seq", AUDIT_MODULE, AUDIT_ROUTINE, STEP_ARGUMENTS)


def pack_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per closed pack: requests, first request, close time and wait."""
    return packs.pack_latency(packed_requests(spark, data_dir))


# ------------------------------------------------------------------ SQL

_PACKS = """
packs AS (
  SELECT r.*, CASE WHEN r.pack_mode IN (0, 2) THEN r.seq
                   WHEN r.pack_mode = 1 THEN (SELECT min(c.seq) FROM step_requests c
                                              WHERE c.session_id = r.session_id AND c.pack_mode = 2
                                                AND c.seq > r.seq) END AS pack_id
  FROM step_requests r)
"""

ASSIGN_PACKS_SQL = f"WITH {_PACKS} SELECT seq, session_id, pack_id FROM packs"

PACK_OUTCOMES_SQL = f"""
WITH {_PACKS},
chk AS (
  SELECT p.*, NOT EXISTS (SELECT 1 FROM operations o
                          WHERE o.document_key = lpad(CAST(p.payment_id AS VARCHAR), 34, '0')
                            AND o.doc_kind = p.doc_kind) AS failed
  FROM packs p WHERE pack_id IS NOT NULL)
SELECT pack_id, count(*) AS request_count, CAST(sum(CASE WHEN failed THEN 1 ELSE 0 END) AS BIGINT) AS error_count,
       'no_operation:' || CAST(arg_min(payment_id, seq) FILTER (WHERE failed) AS VARCHAR) AS first_error
FROM chk GROUP BY pack_id
"""

PACK_SUMMARY_BY_SESSION_SQL = f"""
WITH {_PACKS}
SELECT session_id, count(DISTINCT pack_id) AS closed_packs,
       count(pack_id) AS packed_requests, count(*) - count(pack_id) AS open_requests
FROM packs GROUP BY session_id
"""

AUDIT_STEP_REQUESTS_SQL = """
SELECT seq AS call_id, 'OPERATIONS' AS module, 'EXECUTE_STEP' AS routine, CAST(position AS INTEGER) AS position, value
FROM (
  SELECT seq, 0 AS position, CAST(payment_id AS VARCHAR) AS value FROM step_requests
  UNION ALL SELECT seq, 1, CAST(doc_kind AS VARCHAR) FROM step_requests
  UNION ALL SELECT seq, 2, CAST(pack_mode AS VARCHAR) FROM step_requests
  UNION ALL SELECT seq, 3, CAST(session_id AS VARCHAR) FROM step_requests)
"""

PACK_LATENCY_SQL = f"""
WITH {_PACKS}
SELECT pack_id, any_value(session_id) AS session_id, count(*) AS requests,
       min(requested_at) AS first_requested_at, arg_max(requested_at, seq) AS closed_at,
       CAST((epoch_us(arg_max(requested_at, seq)) - epoch_us(min(requested_at))) // 1000000 AS BIGINT) AS wait_seconds
FROM packs WHERE pack_id IS NOT NULL GROUP BY pack_id
"""
