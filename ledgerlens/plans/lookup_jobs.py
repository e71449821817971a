"""Lookup jobs: receiver categories as of value dates, category history and
SWIFT notes of payments."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import lookups
from ledgerlens.sources.tables import read_table, read_tables

# Business parameters: the category group looked up, the two year ends
# compared by category_changes_between, and how many category changes in one
# year category_flapping tolerates.
CATEGORY_GROUP = 1
YEAR_END_BEFORE, YEAR_END_AFTER = dt.date(2020, 12, 31), dt.date(2021, 12, 31)
FLAPPING_CHANGES = 2
# Reports up to this moment were made without the corrections recorded since.
REPORT_CUTOFF = dt.datetime(2022, 1, 10)


def _receiver_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    payments, categories = read_tables(spark, data_dir, "payments", "object_categories")
    return lookups.category_as_of(
        payments.select("payment_id", "receiver_id", "value_date"),
        categories,
        "receiver_id",
        "value_date",
        object_type=lookups.PARTY_OBJECT_TYPE,
        group_id=CATEGORY_GROUP,
        with_winners=True,
    )


def category_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every payment, the receiver's group-1 category on the value date."""
    return _receiver_categories(spark, data_dir).select("payment_id", "receiver_id", "category")


def category_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments whose receiver lookup tied at the latest recording second."""
    return (
        _receiver_categories(spark, data_dir)
        .where(F.col("winners") >= 2)
        .select("payment_id", F.col("winners").cast("long").alias("winners"))
    )


def category_changes_between(
    spark: SparkSession, data_dir: str, before: dt.date = YEAR_END_BEFORE, after: dt.date = YEAR_END_AFTER
) -> DataFrame:
    """Parties whose group-1 category differs between two dates."""
    codes, categories = read_tables(spark, data_dir, "object_codes", "object_categories")
    parties = codes.where(F.col("object_type") == lookups.PARTY_OBJECT_TYPE).select("object_id")
    return lookups.category_changes_between(parties, categories, before, after, group_id=CATEGORY_GROUP)


def category_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per object and group, the date ranges over which the category is constant."""
    return lookups.category_intervals(read_table(spark, data_dir, "object_categories"))


def category_flapping(spark: SparkSession, data_dir: str, max_changes: int = FLAPPING_CHANGES) -> DataFrame:
    """Objects whose group category changed more than ``max_changes`` times
    in a calendar year, from the category timeline: unstable classification
    that deserves a look by the data owners."""
    timeline = lookups.category_intervals(read_table(spark, data_dir, "object_categories"))
    return lookups.category_flapping(timeline, max_changes).select(
        "object_type", "object_key", "group_id", "year", "changes", "first_change", "last_change"
    )


def swift_note(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every payment, its SWIFT note text (null when none)."""
    payments, notes = read_tables(spark, data_dir, "payments", "notes")
    return lookups.swift_note(payments.select("payment_id"), notes, "payment_id")


def category_correction_impact(spark: SparkSession, data_dir: str, cutoff: dt.datetime = REPORT_CUTOFF) -> DataFrame:
    """Payments whose receiver category changed through rows recorded after the report cutoff."""
    payments, categories = read_tables(spark, data_dir, "payments", "object_categories")
    dated = payments.select("payment_id", "receiver_id", "value_date")
    return lookups.category_correction_impact(dated, categories, cutoff, "receiver_id", "value_date", CATEGORY_GROUP)


# ------------------------------------------------------------------ SQL

_CANDIDATES = """
cand AS (
  SELECT object_type, object_key, group_id, valid_from, valid_to, attr_id,
         date_diff('day', DATE '1970-01-01', sys_date) * 86400
           + coalesce(hour(sys_time) * 3600 + minute(sys_time) * 60 + second(sys_time), 0) AS moment
  FROM object_categories
  WHERE general_flag = 'X' AND valid_from IS NOT NULL AND valid_to IS NOT NULL AND sys_date IS NOT NULL)
"""


def _resolved(probe_sql: str) -> str:
    """CTEs resolving probes (k = padded key, d = date) for type 3, group 1."""
    return f"""
{_CANDIDATES},
probe AS ({probe_sql}),
m AS (SELECT p.k, p.d, c.moment, c.attr_id FROM probe p
      JOIN cand c ON c.object_type = 3 AND c.group_id = 1 AND c.object_key = p.k
                 AND c.valid_from <= p.d AND p.d <= c.valid_to),
mx AS (SELECT k, d, max(moment) AS mm FROM m GROUP BY k, d),
w AS (SELECT m.k, m.d, count(*) AS n, max(m.attr_id) AS attr
      FROM m JOIN mx ON m.k = mx.k AND m.d = mx.d AND m.moment = mx.mm GROUP BY m.k, m.d)
"""


_CATEGORY = "CAST(CASE WHEN w.n IS NULL THEN 0 WHEN w.n = 1 THEN w.attr ELSE 0 END AS INTEGER)"

_PAYMENT_PROBES = _resolved(
    "SELECT DISTINCT lpad(CAST(receiver_id AS VARCHAR), 10, '0') AS k, value_date AS d FROM payments"
    " WHERE receiver_id IS NOT NULL AND value_date IS NOT NULL"
)

CATEGORY_AS_OF_SQL = f"""
WITH {_PAYMENT_PROBES}
SELECT p.payment_id, p.receiver_id, {_CATEGORY} AS category
FROM payments p LEFT JOIN w ON w.k = lpad(CAST(p.receiver_id AS VARCHAR), 10, '0') AND w.d = p.value_date
"""

CATEGORY_TIES_SQL = f"""
WITH {_PAYMENT_PROBES}
SELECT p.payment_id, w.n AS winners
FROM payments p JOIN w ON w.k = lpad(CAST(p.receiver_id AS VARCHAR), 10, '0') AND w.d = p.value_date
WHERE w.n >= 2
"""

_PARTY_PROBES = _resolved(
    "SELECT DISTINCT lpad(CAST(object_id AS VARCHAR), 10, '0') AS k, d FROM object_codes,"
    " (VALUES (DATE '2020-12-31'), (DATE '2021-12-31')) v(d) WHERE object_type = 3"
)

CATEGORY_CHANGES_BETWEEN_SQL = f"""
WITH {_PARTY_PROBES},
parties AS (SELECT DISTINCT object_id FROM object_codes WHERE object_type = 3),
cats AS (
  SELECT p.object_id,
         (SELECT {_CATEGORY} FROM (SELECT 1) x LEFT JOIN w ON w.k = lpad(CAST(p.object_id AS VARCHAR), 10, '0')
                                                      AND w.d = DATE '2020-12-31') AS before,
         (SELECT {_CATEGORY} FROM (SELECT 1) x LEFT JOIN w ON w.k = lpad(CAST(p.object_id AS VARCHAR), 10, '0')
                                                      AND w.d = DATE '2021-12-31') AS after
  FROM parties p)
SELECT object_id, before, after FROM cats WHERE before IS DISTINCT FROM after
"""


def _payment_categories(history: str) -> str:
    """payment_id and category from the rows of the history that ``history`` allows."""
    body = CATEGORY_AS_OF_SQL.replace("WHERE general_flag = 'X'", f"WHERE {history} AND general_flag = 'X'")
    return f"SELECT payment_id, category FROM ({body})"


_BEFORE_CUTOFF = "sys_date < DATE '2022-01-10'"  # the cutoff is at midnight

CATEGORY_CORRECTION_IMPACT_SQL = f"""
SELECT p.payment_id, p.receiver_id, p.value_date, b.category AS before, a.category AS after
FROM payments p JOIN ({_payment_categories(_BEFORE_CUTOFF)}) b ON b.payment_id = p.payment_id
JOIN ({_payment_categories("true")}) a ON a.payment_id = p.payment_id
WHERE a.category IS DISTINCT FROM b.category
"""
