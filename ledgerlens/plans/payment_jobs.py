"""Payment jobs: status and keyword screening, parties, views and ingest."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import lookups, mart, payments as pay, swift, text_search, tracing
from ledgerlens.session import new_run_dir
from ledgerlens.sources.sinks import write_parquet
from ledgerlens.sources.tables import read_table, read_tables

# Business parameters of the screening jobs.
KEYWORD = "возврат займа"
PERIOD_FROM, PERIOD_TO = dt.date(2020, 1, 1), dt.date(2021, 12, 31)
KEYWORDS = ["возврат займа", "loan repayment", "заработной платы", "налог", "o'neil\\co"]
SEARCHED_KEYWORDS = ["возврат_займа", "договор_ № 7", "НДС 20%руб.", "O'Neil\\Co", "VAT included", "№7"]
VIEW_AFTER, VIEW_BEFORE = dt.date(2021, 3, 1), dt.date(2021, 4, 1)
PAYMENT_COLUMNS = [
    "payment_id",
    "payer_id",
    "receiver_id",
    "payer_account",
    "receiver_account",
    "value_date",
    "amount",
    "currency",
]


def _screening_tables(spark: SparkSession, data_dir: str):
    return read_tables(spark, data_dir, "payments", "operations", "operation_statuses", "payment_texts")


def screened_payments(
    spark: SparkSession,
    data_dir: str,
    keyword: str = KEYWORD,
    date_from: dt.date = PERIOD_FROM,
    date_to: dt.date = PERIOD_TO,
) -> DataFrame:
    """Closed payments of the period with a client account and the keyword (all columns)."""
    payments, operations, statuses, texts = _screening_tables(spark, data_dir)
    return pay.screen_closed_payments(payments, operations, statuses, texts, keyword, date_from, date_to)


def payments_in_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments with an operation of a screened kind in the closed state."""
    payments, operations, statuses = read_tables(spark, data_dir, "payments", "operations", "operation_statuses")
    return pay.payments_in_status(payments.select("payment_id"), operations, statuses)


def screen_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closed payments in the period with a client account and the keyword."""
    return screened_payments(spark, data_dir).select("payment_id", "payer_id", "receiver_id")


def payment_parties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct payer or receiver ids of all payments."""
    return pay.payment_parties(read_table(spark, data_dir, "payments"))


def keyword_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Client codes of the parties to screened payments, ordered by code."""
    codes = read_table(spark, data_dir, "object_codes")
    return pay.keyword_clients(screened_payments(spark, data_dir), codes)


def keyword_clients_with_category(spark: SparkSession, data_dir: str, as_of: dt.date = PERIOD_TO) -> DataFrame:
    """Keyword clients with their group-1 category at the end of the period."""
    categories = read_table(spark, data_dir, "object_categories")
    clients = keyword_clients(spark, data_dir)
    # the screened clients are few next to all parties with a history
    return lookups.category_as_of(clients, categories, "party_id", F.lit(as_of), only_probed=True).select(
        "party_id", "code", "category"
    )


def payment_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments valued strictly inside the open range (VIEW_AFTER, VIEW_BEFORE)."""
    payments = read_table(spark, data_dir, "payments")
    predicate = (F.col("value_date") > F.lit(VIEW_AFTER)) & (F.col("value_date") < F.lit(VIEW_BEFORE))
    return pay.payment_view(payments, predicate)


def screen_payments_multi(
    spark: SparkSession, data_dir: str, keywords: list[str] | None = None, keep: tuple[str, ...] = ()
) -> DataFrame:
    """(keyword, payment_id) pairs of screening against several keywords at once."""
    payments, operations, statuses, texts = _screening_tables(spark, data_dir)
    return pay.screen_payments_multi(
        payments, operations, statuses, texts, keywords or KEYWORDS, PERIOD_FROM, PERIOD_TO, keep=keep
    )


def keyword_hits_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per keyword and month: screened payments and distinct known parties."""
    hits = screen_payments_multi(spark, data_dir, keep=("value_date", "payer_id", "receiver_id"))
    return pay.keyword_hits_by_month(hits)


def screened_payments_with_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screened payments with their SWIFT note text."""
    notes = read_table(spark, data_dir, "notes")
    screened = screened_payments(spark, data_dir).select("payment_id", "value_date")
    return lookups.swift_note(screened, notes, "payment_id")


def payments_without_operation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments that no operation refers to."""
    payments, operations = read_tables(spark, data_dir, "payments", "operations")
    return pay.payments_without_operation(payments.select("payment_id"), operations)


def approx_parties_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct known parties per value month."""
    return pay.approx_parties_by_month(read_table(spark, data_dir, "payments"))


def load_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest payments in one pass: clean and quarantined rows are written
    together, partitioned by outcome and value month; returns the clean table."""
    checked = pay.payment_reasons(read_table(spark, data_dir, "payments")).withColumns(
        {
            "outcome": F.when(F.col("reason").isNull(), F.lit("clean")).otherwise(F.lit("quarantine")),
            "value_month": F.date_format("value_date", "yyyy-MM"),
        }
    )
    path = write_parquet(checked, f"{new_run_dir(spark, 'load_payments')}/payments", ["outcome", "value_month"])
    return spark.read.schema(checked.schema).parquet(path).where("outcome = 'clean'").select(*PAYMENT_COLUMNS)


def payments_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments rejected on ingest with the first check they fail."""
    return pay.split_payments(read_table(spark, data_dir, "payments"))[1]


def screened_party_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per screened client and currency: paid, received and payment count."""
    return pay.screened_party_exposure(screened_payments(spark, data_dir))


def linked_client_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clients connected by loan-repayment payments, to review borrowers together."""
    return pay.linked_client_groups(screened_payments(spark, data_dir))


def new_payment_mart(spark: SparkSession, data_dir: str) -> str:
    """Build and store the mart; the folder it is in."""
    names = ("payments", "payment_texts", "operations", "operation_statuses", "object_categories", "notes")
    store = new_run_dir(spark, "payment_mart")
    mart.store_mart(mart.payment_mart(*read_tables(spark, data_dir, *names)), store)
    return store


def trace_repaid_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clients that repaid loan money may have reached through later payments, and when."""
    payments, operations, statuses = read_tables(spark, data_dir, "payments", "operations", "operation_statuses")
    return tracing.trace_onward(screened_payments(spark, data_dir), pay.payments_in_status(payments, operations, statuses))


def search_payment_texts(spark: SparkSession, data_dir: str, keywords: list[str] | None = None) -> DataFrame:
    """Search all purpose texts for several keywords, from a stored index.

    The index is made from the older payments' texts, then the newer ones' are added."""
    texts = read_table(spark, data_dir, "payment_texts")
    store = f"{new_run_dir(spark, 'search_payment_texts')}/index"
    newest = texts.agg(F.percentile_approx("payment_id", 0.9)).first()[0]
    older = F.col("payment_id") <= F.lit(newest)
    text_search.add_texts(texts.where(older), store)
    text_search.add_texts(texts.where(~older), store)
    return text_search.search(spark, store, keywords or SEARCHED_KEYWORDS)


def payment_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the wide payment table by value month; return it as stored."""
    return mart.read_mart(spark, new_payment_mart(spark, data_dir)).drop(mart.MONTH)


def reconcile_payments_with_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments closed but not booked, booked but not closed, or out of balance."""
    return mart.reconcile_payments_with_ledger(
        *read_tables(spark, data_dir, "payments", "postings", "operations", "operation_statuses")
    )


def reconcile_swift_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value date and amount of every payment's SWIFT note, and whether they agree."""
    return swift.reconcile_swift_notes(*read_tables(spark, data_dir, "payments", "notes"))


def swift_note_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every SWIFT note, field by field, in readable text."""
    return swift.note_fields(read_table(spark, data_dir, "notes"))


# ------------------------------------------------------------------ SQL


def _quote(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


_CLASSES = ", ".join(_quote(c) for c in pay.CLIENT_ACCOUNT_CLASSES)

_IN_STATUS = """
closed_keys AS (
  SELECT o.document_key FROM operations o
  WHERE o.doc_kind IN (201, 320, 16)
    AND EXISTS (SELECT 1 FROM operation_statuses s
                WHERE s.operation_id = o.operation_id AND s.status_kind = 291 AND s.status_value = 3)),
in_status AS (
  SELECT * FROM payments p
  WHERE lpad(CAST(p.payment_id AS VARCHAR), 34, '0') IN (SELECT document_key FROM closed_keys))
"""

_CANDIDATES = f"""
cand AS (
  SELECT * FROM in_status p
  WHERE p.value_date BETWEEN DATE '2020-01-01' AND DATE '2021-12-31'
    AND (substr(p.payer_account, 1, 3) IN ({_CLASSES}) OR substr(p.receiver_account, 1, 3) IN ({_CLASSES})))
"""


def _matches(text_expr: str, keyword_expr: str) -> str:
    return (
        f"nullif(replace(lower({text_expr}), ' ', ''), '') LIKE "
        f"'%' || replace(lower({keyword_expr}), ' ', '') || '%'"
    )


_SCREENED = f"""
{_IN_STATUS}, {_CANDIDATES},
screened AS (
  SELECT * FROM cand p
  WHERE EXISTS (SELECT 1 FROM payment_texts t
                WHERE t.payment_id = p.payment_id AND {_matches('t.ground', _quote(KEYWORD))}))
"""

_KEYWORD_CLIENTS = f"""
{_SCREENED},
parties AS (
  SELECT DISTINCT party_id FROM (SELECT payer_id AS party_id FROM screened
                                 UNION ALL SELECT receiver_id FROM screened)
  WHERE party_id IS NOT NULL AND party_id <> -1),
clients AS (
  SELECT p.party_id, c.code FROM parties p
  JOIN object_codes c ON c.object_id = p.party_id AND c.object_type = 3 AND c.code_kind = 1)
"""

PAYMENTS_IN_STATUS_SQL = f"WITH {_IN_STATUS} SELECT payment_id FROM in_status"

SCREEN_PAYMENTS_SQL = f"WITH {_SCREENED} SELECT payment_id, payer_id, receiver_id FROM screened"

KEYWORD_CLIENTS_SQL = f"WITH {_KEYWORD_CLIENTS} SELECT party_id, code FROM clients ORDER BY code, party_id"

PAYMENT_PARTIES_SQL = """
SELECT DISTINCT party_id FROM (SELECT payer_id AS party_id FROM payments UNION ALL SELECT receiver_id FROM payments)
"""

PAYMENT_VIEW_SQL = """
SELECT * FROM payments WHERE value_date > DATE '2021-03-01' AND value_date < DATE '2021-04-01'
"""

_KEYWORD_VALUES = ", ".join(f"({_quote(k)})" for k in KEYWORDS)

_MULTI = f"""
{_IN_STATUS}, {_CANDIDATES},
kw AS (SELECT * FROM (VALUES {_KEYWORD_VALUES}) v(keyword)),
pairs AS (
  SELECT DISTINCT kw.keyword, p.payment_id
  FROM cand p JOIN payment_texts t ON t.payment_id = p.payment_id
  JOIN kw ON {_matches('t.ground', 'kw.keyword')})
"""

SCREEN_PAYMENTS_MULTI_SQL = f"WITH {_MULTI} SELECT keyword, payment_id FROM pairs"

KEYWORD_HITS_BY_MONTH_SQL = f"""
WITH {_MULTI},
dated AS (SELECT pairs.keyword, p.payment_id, CAST(date_trunc('month', p.value_date) AS DATE) AS month,
                 p.payer_id, p.receiver_id
          FROM pairs JOIN payments p ON p.payment_id = pairs.payment_id),
cnt AS (SELECT keyword, month, count(*) AS payments FROM dated GROUP BY keyword, month),
pty AS (SELECT keyword, month, count(DISTINCT party_id) AS parties FROM (
          SELECT keyword, month, payer_id AS party_id FROM dated
          UNION ALL SELECT keyword, month, receiver_id FROM dated)
        WHERE party_id IS NOT NULL AND party_id <> -1 GROUP BY keyword, month)
SELECT cnt.keyword, cnt.month, cnt.payments, coalesce(pty.parties, 0) AS parties
FROM cnt LEFT JOIN pty ON pty.keyword = cnt.keyword AND pty.month = cnt.month
"""

PAYMENTS_WITHOUT_OPERATION_SQL = """
SELECT payment_id FROM payments p
WHERE NOT EXISTS (SELECT 1 FROM operations o WHERE o.document_key = lpad(CAST(p.payment_id AS VARCHAR), 34, '0'))
"""

_VALID = "coalesce(regexp_full_match({0}, '[0-9]{{20}}'), false)"

_PAYMENT_REASON = f"""
CASE WHEN value_date IS NULL THEN 'null_value_date'
     WHEN payer_id IS NULL OR receiver_id IS NULL THEN 'null_party'
     WHEN NOT {_VALID.format('payer_account')} THEN 'bad_payer_account'
     WHEN NOT {_VALID.format('receiver_account')} THEN 'bad_receiver_account' END
"""

LOAD_PAYMENTS_SQL = f"SELECT * FROM payments WHERE ({_PAYMENT_REASON}) IS NULL"

PAYMENTS_QUARANTINE_SQL = f"""
SELECT payment_id, reason FROM (SELECT payment_id, {_PAYMENT_REASON} AS reason FROM payments)
WHERE reason IS NOT NULL
"""

SCREENED_PARTY_EXPOSURE_SQL = f"""
WITH {_SCREENED},
sides AS (SELECT payment_id, amount, currency, payer_id AS party_id, true AS paid FROM screened
          UNION ALL SELECT payment_id, amount, currency, receiver_id, false FROM screened)
SELECT party_id, currency,
       CAST(coalesce(sum(amount) FILTER (WHERE paid), 0) AS DECIMAL(38,4)) AS paid_amount,
       CAST(coalesce(sum(amount) FILTER (WHERE NOT paid), 0) AS DECIMAL(38,4)) AS received_amount,
       count(DISTINCT payment_id) AS payments
FROM sides WHERE party_id IS NOT NULL AND party_id <> -1 GROUP BY party_id, currency
"""

LINKED_CLIENT_GROUPS_SQL = f"""
WITH RECURSIVE {_SCREENED},
l AS (SELECT payer_id AS a, receiver_id AS b FROM screened
      WHERE payer_id NOT IN (-1, 1) AND receiver_id NOT IN (-1, 1) AND payer_id <> receiver_id),
e AS (SELECT a, b FROM l UNION SELECT b, a FROM l),
r AS (SELECT a AS party_id, a AS other FROM e UNION SELECT r.party_id, e.b FROM r JOIN e ON e.a = r.other)
SELECT party_id, min(other) AS group_id, count(*) AS group_size FROM r GROUP BY party_id
"""

_STATES = """
ops AS (SELECT o.document_key, count(*) AS n,
               bool_or(EXISTS (SELECT 1 FROM operation_statuses s WHERE s.operation_id = o.operation_id
                                 AND s.status_kind = 291 AND s.status_value = 3)) AS closed
        FROM operations o GROUP BY 1)
"""

RECONCILE_PAYMENTS_WITH_LEDGER_SQL = f"""
WITH {_STATES},
b AS (SELECT document_id, count(*) AS n, coalesce(sum(amount), 0) AS net
      FROM (SELECT DISTINCT posting_id, document_id, amount FROM postings) GROUP BY 1),
j AS (SELECT p.payment_id, coalesce(ops.closed, false) AS closed, coalesce(b.n, 0) AS n, coalesce(b.net, 0) AS net
      FROM payments p LEFT JOIN b ON b.document_id = p.payment_id
      LEFT JOIN ops ON ops.document_key = lpad(CAST(p.payment_id AS VARCHAR), 34, '0')),
f AS (SELECT payment_id, CASE WHEN closed AND n = 0 THEN 'not_booked' WHEN NOT closed AND n > 0 THEN 'not_closed'
                              WHEN closed AND net <> 0 THEN 'unbalanced' END AS finding,
             n AS posting_count, CAST(net AS DECIMAL(38,4)) AS net_amount FROM j)
SELECT * FROM f WHERE finding IS NOT NULL
"""

SEARCH_PAYMENT_TEXTS_SQL = f"""
WITH k AS (SELECT unnest([{', '.join(map(_quote, SEARCHED_KEYWORDS))}]) AS keyword)
SELECT DISTINCT keyword, payment_id FROM payment_texts t, k WHERE {_matches('t.ground', 'k.keyword')}
"""

TRACE_REPAID_LOANS_SQL = f"""
WITH RECURSIVE {_SCREENED},
s AS (SELECT receiver_id AS party_id, min(value_date) AS reached_on FROM screened
      WHERE receiver_id NOT IN (-1, 1) GROUP BY 1),
l AS (SELECT DISTINCT payer_id, receiver_id, value_date FROM in_status
      WHERE payer_id NOT IN (-1, 1) AND receiver_id NOT IN (-1, 1) AND value_date IS NOT NULL),
r AS (SELECT party_id, reached_on FROM s
      UNION SELECT l.receiver_id, l.value_date FROM r JOIN l ON l.payer_id = r.party_id AND l.value_date >= r.reached_on)
SELECT party_id, min(reached_on) AS reached_on, party_id IN (SELECT party_id FROM s) AS direct FROM r GROUP BY party_id
"""
