"""Ledger jobs: segments, balances, the P&L report and posting statistics."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import closing, ledger, snapshots
from ledgerlens.session import ensure_checkpoint_dir, new_run_dir
from ledgerlens.sources.sinks import read_lines, write_parquet, write_quoted_csv
from ledgerlens.sources.tables import read_table

# Business parameters of the ledger jobs.
REPORT_DATE = dt.date(2021, 12, 31)
PREVIOUS_YEAR_END = dt.date(2020, 12, 31)
RESTATEMENT_CUTOFF = dt.datetime(2022, 1, 10, 0, 0, 0)
CORRESPONDENT_ACCOUNT = "30102810700000000101"
FIRST_MONTH, LAST_MONTH = dt.date(2019, 1, 1), dt.date(2022, 12, 31)

REPORT_COLUMNS = ["symbol", "local_amount", "foreign_amount", "total_amount"]


def account_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account class, currency and symbol code of every account."""
    accounts = read_table(spark, data_dir, "accounts")
    return ledger.account_segments(accounts).select(
        "account_id", "account_no", "account_class", "currency", "symbol_code"
    )


def payment_account_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same three segments for both account numbers of every payment."""
    payments = read_table(spark, data_dir, "payments")
    out = ledger.account_segments(payments, "payer_account", ("payer_class", "payer_currency", "payer_symbol"))
    out = ledger.account_segments(
        out, "receiver_account", ("receiver_class", "receiver_currency", "receiver_symbol")
    )
    return out.select(
        "payment_id",
        "payer_class",
        "payer_currency",
        "payer_symbol",
        "receiver_class",
        "receiver_currency",
        "receiver_symbol",
    )


def pnl_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Income and expense accounts of the balance sheet with their symbols."""
    accounts = read_table(spark, data_dir, "accounts")
    return ledger.pnl_accounts(accounts).select("account_id", "account_no", "balance_account", "currency", "symbol")


def balances_as_of(spark: SparkSession, data_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Signed balance of every account on ``as_of``."""
    accounts = read_table(spark, data_dir, "accounts")
    postings = read_table(spark, data_dir, "postings")
    return ledger.balances_as_of(accounts, postings, as_of).select("account_id", "account_no", "chapter", "balance")


def _pnl_balances(spark: SparkSession, data_dir: str, as_of: dt.date) -> DataFrame:
    accounts = ledger.pnl_accounts(read_table(spark, data_dir, "accounts"))
    postings = read_table(spark, data_dir, "postings")
    return ledger.balances_as_of(accounts, postings, as_of, restrict=True)


def pnl_symbol_totals(spark: SparkSession, data_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Sum of |balance| in thousands per symbol, balance account and currency."""
    return ledger.pnl_symbol_totals(_pnl_balances(spark, data_dir, as_of)).select(
        "symbol", "balance_account", "currency", "amount"
    )


def pnl_report_frame(spark: SparkSession, data_dir: str, as_of: dt.date = REPORT_DATE, local: str = "sum") -> DataFrame:
    """The P&L report on ``as_of`` as a DataFrame (no file written)."""
    totals = ledger.pnl_symbol_totals(_pnl_balances(spark, data_dir, as_of))
    return ledger.pnl_report(totals, local=local).select(*REPORT_COLUMNS)


def write_pnl_report(report: DataFrame, path: str) -> str:
    """One headerless, fully quoted CSV file in symbol order."""
    return write_quoted_csv(ledger.report_lines(report), path, ["symbol"])


def pnl_report(spark: SparkSession, data_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """P&L report on ``as_of``, written as a quoted CSV file; returns the report.

    The report is checkpointed first, so writing the file and returning the
    rows share one computation."""
    ensure_checkpoint_dir(spark)
    report = pnl_report_frame(spark, data_dir, as_of).checkpoint(eager=True)
    write_pnl_report(report, f"{new_run_dir(spark, 'pnl_report')}/report.csv")
    return report


def pnl_report_between(
    spark: SparkSession, data_dir: str, after: dt.date = PREVIOUS_YEAR_END, upto: dt.date = REPORT_DATE
) -> DataFrame:
    """P&L report of the period (after, upto]: the same symbols, thousands and
    local/foreign split as the report on a date, from the movement of each
    income and expense account over the period instead of its balance (the
    report on a date is cumulative; a quarter's or a year's result is the
    movement)."""
    accounts = ledger.pnl_accounts(read_table(spark, data_dir, "accounts"))
    postings = read_table(spark, data_dir, "postings")
    moved = ledger.balance_change_between(accounts, postings, after, upto, restrict=True)
    totals = ledger.pnl_symbol_totals(moved.withColumnRenamed("change", "balance"))
    return ledger.pnl_report(totals).select(*REPORT_COLUMNS)


def pnl_report_last(spark: SparkSession, data_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """P&L report whose local amount is that of the highest local balance account."""
    return pnl_report_frame(spark, data_dir, as_of, local="last")


def pnl_report_csv(spark: SparkSession, data_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """The written report file, line by line (line_no, line)."""
    path = write_pnl_report(pnl_report_frame(spark, data_dir, as_of), f"{new_run_dir(spark, 'pnl_report')}/report.csv")
    return read_lines(spark, path)


def balances_month_end(
    spark: SparkSession, data_dir: str, first: dt.date = FIRST_MONTH, last: dt.date = LAST_MONTH
) -> DataFrame:
    """Balance of every account at every month end from ``first`` to ``last``."""
    accounts = read_table(spark, data_dir, "accounts")
    postings = read_table(spark, data_dir, "postings")
    out = ledger.balances_at_dates(accounts, postings, ledger.month_ends(first, last))
    return out.select("account_id", F.col("as_of").alias("month_end"), "balance")


def pnl_report_monthly(
    spark: SparkSession, data_dir: str, first: dt.date = FIRST_MONTH, last: dt.date = LAST_MONTH
) -> DataFrame:
    """The P&L report at every month end from ``first`` to ``last``."""
    accounts = ledger.pnl_accounts(read_table(spark, data_dir, "accounts"))
    postings = read_table(spark, data_dir, "postings")
    balances = ledger.balances_at_dates(accounts, postings, ledger.month_ends(first, last), restrict=True)
    totals = ledger.pnl_symbol_totals(balances, by=("as_of",))
    return ledger.pnl_report(totals, by=("as_of",)).select(F.col("as_of").alias("month_end"), *REPORT_COLUMNS)


def balance_change_between(
    spark: SparkSession, data_dir: str, after: dt.date = PREVIOUS_YEAR_END, upto: dt.date = REPORT_DATE
) -> DataFrame:
    """Change of every account's balance over (after, upto]."""
    accounts = read_table(spark, data_dir, "accounts")
    postings = read_table(spark, data_dir, "postings")
    return ledger.balance_change_between(accounts, postings, after, upto).select("account_id", "change")


def restated_balances(
    spark: SparkSession, data_dir: str, as_of: dt.date = REPORT_DATE, cutoff: dt.datetime = RESTATEMENT_CUTOFF
) -> DataFrame:
    """Accounts whose balance on ``as_of`` moved through late-recorded postings."""
    accounts = read_table(spark, data_dir, "accounts")
    postings = read_table(spark, data_dir, "postings")
    return ledger.restated_balances(accounts, postings, as_of, cutoff).select(
        "account_id", "reported_balance", "restated_balance", "difference"
    )


def restated_pnl_report(
    spark: SparkSession, data_dir: str, as_of: dt.date = REPORT_DATE, cutoff: dt.datetime = RESTATEMENT_CUTOFF
) -> DataFrame:
    """The P&L report on ``as_of`` as first reported (postings recorded before
    ``cutoff``) beside the restated one, per symbol, with the change of the
    total: explains why a published report was revised."""
    accounts = ledger.pnl_accounts(read_table(spark, data_dir, "accounts"))
    postings = read_table(spark, data_dir, "postings")
    both = ledger.reported_and_restated_balances(accounts, postings, as_of, cutoff, restrict=True)

    versions = ("reported", "restated")
    balance_of = [F.struct(F.lit(v).alias("version"), F.col(f"{v}_balance").alias("balance")) for v in versions]
    rows = both.select("symbol", "balance_account", "currency", F.inline(F.array(*balance_of)))
    report = ledger.pnl_report(ledger.pnl_symbol_totals(rows, by=("version",)), by=("version",))
    joined = report.groupBy("symbol").agg(
        *[F.max(F.when(F.col("version") == v, F.col(c))).alias(f"{v}_{c}") for v in versions for c in REPORT_COLUMNS[1:]]
    )
    return joined.withColumn(
        "total_change", (F.col("restated_total_amount") - F.col("reported_total_amount")).cast("decimal(28,7)")
    )


def correspondent_daily_position(
    spark: SparkSession, data_dir: str, account_no: str = CORRESPONDENT_ACCOUNT
) -> DataFrame:
    """End-of-day balance of the bank's own correspondent account for every
    business day, to watch liquidity."""
    return ledger.daily_position(read_table(spark, data_dir, "postings"), account_no)


def daily_account_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Money in, money out and posting count per account, chapter and day."""
    return ledger.daily_account_turnover(read_table(spark, data_dir, "postings"))


def top_accounts_by_postings(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` account numbers with the most postings."""
    return ledger.top_accounts_by_postings(read_table(spark, data_dir, "postings"), n)


def duplicate_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postings delivered more than once, with their copy counts."""
    return ledger.duplicate_postings(read_table(spark, data_dir, "postings"))


def approx_heavy_accounts(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Accounts carrying at least ``share`` of all postings."""
    return ledger.heavy_accounts(read_table(spark, data_dir, "postings"), share)


def posting_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate p50, p90 and p99 of |amount| per balance account."""
    return ledger.posting_amount_quantiles(read_table(spark, data_dir, "postings"))


def route_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every posting into a folder per route; return (posting_id,
    chapter, route) as read back from the folders."""
    path = f"{new_run_dir(spark, 'route_postings')}/postings"
    write_parquet(ledger.route_postings(read_table(spark, data_dir, "postings")), path, ["route"], rebalance=False)
    return spark.read.parquet(path).select("posting_id", "chapter", "route")


def _ingest_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One pass: de-duplicate, check and write clean and quarantined postings
    together, partitioned by outcome and posting month."""
    postings = read_table(spark, data_dir, "postings")
    accounts = read_table(spark, data_dir, "accounts")
    checked = ledger.posting_reasons(postings.distinct(), accounts)
    out = checked.withColumns(
        {
            "outcome": F.when(F.col("reason").isNull(), F.lit("clean")).otherwise(F.lit("quarantine")),
            "posting_month": F.date_format("posting_date", "yyyy-MM"),
        }
    )
    path = f"{new_run_dir(spark, 'load_postings')}/postings"
    write_parquet(out, path, ["outcome", "posting_month"])
    return spark.read.schema(out.schema).parquet(path)


def load_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest postings: the clean ledger table (one row per posting)."""
    checked = _ingest_postings(spark, data_dir)
    return checked.where("outcome = 'clean'").select(*read_table(spark, data_dir, "postings").columns)


def postings_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postings rejected on ingest with the first check they fail."""
    postings = read_table(spark, data_dir, "postings")
    accounts = read_table(spark, data_dir, "accounts")
    return ledger.split_postings(postings, accounts)[1]


def late_posting_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per posting month: postings recorded after the month closed."""
    return ledger.late_posting_profile(read_table(spark, data_dir, "postings"))


def account_turnover_by_month(
    spark: SparkSession, data_dir: str, first: dt.date = FIRST_MONTH, last: dt.date = LAST_MONTH
) -> DataFrame:
    """Monthly statement of every account: opening, in, out, closing."""
    accounts = read_table(spark, data_dir, "accounts")
    postings = read_table(spark, data_dir, "postings")
    return ledger.account_turnover_by_month(accounts, postings, first, last)


def balance_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-end balances with every later correction, from a store refreshed
    until all postings are recorded; here a year's refreshes at a time."""
    accounts, postings = read_table(spark, data_dir, "accounts"), read_table(spark, data_dir, "postings")
    store = f"{new_run_dir(spark, 'balance_snapshots')}/snapshots"
    last = max(LAST_MONTH, postings.agg(F.max(snapshots.due_on())).first()[0] or LAST_MONTH)
    for i, year in enumerate(range(FIRST_MONTH.year, last.year + 1)):
        upto = min(last, dt.date(year, 12, 31))
        snapshots.refresh_snapshots(spark, store, accounts, postings, ledger.month_ends(FIRST_MONTH, FIRST_MONTH)[0], LAST_MONTH, upto, started=i > 0)
    return snapshots.read_snapshots(spark, store)


def close_months(spark: SparkSession, data_dir: str, first: dt.date = FIRST_MONTH, last: dt.date = LAST_MONTH) -> DataFrame:
    """Close all months: store ledger, quarantine and reports; return the control totals."""
    accounts, postings = read_table(spark, data_dir, "accounts"), read_table(spark, data_dir, "postings")
    store = new_run_dir(spark, "close_months")
    closing.start_closes(spark, store)
    closing.close_months(spark, store, accounts, postings, ledger.month_ends(first, last))
    return closing.read_closes(spark, store).select(closing.TOTALS)


def account_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every posting of every account in order, with the balance after it."""
    return ledger.account_statements(read_table(spark, data_dir, "accounts"), read_table(spark, data_dir, "postings"))


# ------------------------------------------------------------------ SQL
# The same questions in DuckDB SQL over views named after the tables.

_PNL_ACCOUNTS = """
  SELECT account_id, account_no, balance_account, chapter, substr(account_no, 6, 3) AS currency,
         (CASE WHEN balance_account IN ('70601','70602','70603','70605') THEN '1' ELSE '2' END)
           || substr(account_no, 14, 4) AS symbol
  FROM accounts
  WHERE chapter = 1
    AND balance_account IN ('70601','70602','70603','70605','70606','70607','70608','70610','70611')
"""

ACCOUNT_SEGMENTS_SQL = """
SELECT account_id, account_no, substr(account_no, 1, 3) AS account_class,
       substr(account_no, 6, 3) AS currency, substr(account_no, 14, 4) AS symbol_code
FROM accounts
"""

PAYMENT_ACCOUNT_SEGMENTS_SQL = """
SELECT payment_id,
       substr(payer_account, 1, 3) AS payer_class, substr(payer_account, 6, 3) AS payer_currency,
       substr(payer_account, 14, 4) AS payer_symbol,
       substr(receiver_account, 1, 3) AS receiver_class, substr(receiver_account, 6, 3) AS receiver_currency,
       substr(receiver_account, 14, 4) AS receiver_symbol
FROM payments
"""

PNL_ACCOUNTS_SQL = f"SELECT account_id, account_no, balance_account, currency, symbol FROM ({_PNL_ACCOUNTS})"

BALANCES_AS_OF_SQL = """
WITH p AS (SELECT DISTINCT posting_id, account_no, chapter, amount FROM postings
           WHERE posting_date <= DATE '2021-12-31'),
s AS (SELECT account_no, chapter, sum(amount) AS balance FROM p GROUP BY account_no, chapter)
SELECT a.account_id, a.account_no, a.chapter, CAST(coalesce(s.balance, 0) AS DECIMAL(38,4)) AS balance
FROM accounts a LEFT JOIN s ON s.account_no = a.account_no AND s.chapter = a.chapter
"""

def _pnl_amounts(posting_filter: str) -> str:
    return f"""
acc AS ({_PNL_ACCOUNTS}),
p AS (SELECT DISTINCT posting_id, account_no, chapter, amount FROM postings
      WHERE {posting_filter}),
s AS (SELECT account_no, chapter, sum(amount) AS balance FROM p GROUP BY account_no, chapter),
amt AS (
  SELECT acc.*, CAST(CAST(abs(coalesce(s.balance, 0)) AS DECIMAL(28,4)) * CAST(0.001 AS DECIMAL(4,3))
                     AS DECIMAL(28,7)) AS amount
  FROM acc LEFT JOIN s ON s.account_no = acc.account_no AND s.chapter = acc.chapter)
"""


_PNL_AMOUNTS = _pnl_amounts("posting_date <= DATE '2021-12-31'")

PNL_SYMBOL_TOTALS_SQL = f"""
WITH {_PNL_AMOUNTS}
SELECT symbol, balance_account, currency, CAST(sum(amount) AS DECIMAL(28,7)) AS amount
FROM amt GROUP BY symbol, balance_account, currency
"""


def _pnl_report(amounts: str) -> str:
    return f"""
WITH {amounts},
r AS (
  SELECT symbol,
         CAST(coalesce(sum(amount) FILTER (WHERE currency = '810'), 0) AS DECIMAL(28,7)) AS local_amount,
         CAST(coalesce(sum(amount) FILTER (WHERE currency IS DISTINCT FROM '810'), 0) AS DECIMAL(28,7))
           AS foreign_amount
  FROM amt GROUP BY symbol)
SELECT symbol, local_amount, foreign_amount, CAST(local_amount + foreign_amount AS DECIMAL(28,7)) AS total_amount
FROM r
"""


PNL_REPORT_SQL = _pnl_report(_PNL_AMOUNTS)

RESTATED_PNL_REPORT_SQL = f"""
WITH reported AS ({_pnl_report(_pnl_amounts(
    "posting_date <= DATE '2021-12-31' AND recorded_at < TIMESTAMP '2022-01-10 00:00:00'"))}),
restated AS ({PNL_REPORT_SQL})
SELECT symbol,
       reported.local_amount AS reported_local_amount, reported.foreign_amount AS reported_foreign_amount,
       reported.total_amount AS reported_total_amount,
       restated.local_amount AS restated_local_amount, restated.foreign_amount AS restated_foreign_amount,
       restated.total_amount AS restated_total_amount,
       CAST(restated.total_amount - reported.total_amount AS DECIMAL(28,7)) AS total_change
FROM reported JOIN restated USING (symbol)
"""

PNL_REPORT_BETWEEN_SQL = _pnl_report(
    _pnl_amounts("posting_date > DATE '2020-12-31' AND posting_date <= DATE '2021-12-31'")
)

PNL_REPORT_LAST_SQL = f"""
WITH {_PNL_AMOUNTS},
t AS (SELECT symbol, balance_account, currency, sum(amount) AS amount FROM amt
      GROUP BY symbol, balance_account, currency),
r AS (
  SELECT symbol,
         CAST(coalesce(arg_max(amount, balance_account) FILTER (WHERE currency = '810'), 0) AS DECIMAL(28,7))
           AS local_amount,
         CAST(coalesce(sum(amount) FILTER (WHERE currency IS DISTINCT FROM '810'), 0) AS DECIMAL(28,7))
           AS foreign_amount
  FROM t GROUP BY symbol)
SELECT symbol, local_amount, foreign_amount, CAST(local_amount + foreign_amount AS DECIMAL(28,7)) AS total_amount
FROM r
"""

PNL_REPORT_CSV_SQL = f"""
WITH rep AS ({PNL_REPORT_SQL})
SELECT CAST(row_number() OVER (ORDER BY symbol) AS INTEGER) AS line_no,
       '"' || symbol || '","' || CAST(local_amount AS VARCHAR) || '","' || CAST(foreign_amount AS VARCHAR)
         || '","' || CAST(total_amount AS VARCHAR) || '"' AS line
FROM rep
"""

_MONTH_ENDS = """
me AS (SELECT CAST(last_day(CAST(d AS DATE)) AS DATE) AS month_end
       FROM range(TIMESTAMP '2019-01-01', TIMESTAMP '2023-01-01', INTERVAL 1 MONTH) t(d))
"""

BALANCES_MONTH_END_SQL = f"""
WITH {_MONTH_ENDS},
p AS (SELECT DISTINCT posting_id, account_no, chapter, posting_date, amount FROM postings
      WHERE posting_date <= DATE '2022-12-31'),
s AS (SELECT a.account_id, me.month_end, sum(p.amount) AS balance
      FROM accounts a CROSS JOIN me
      JOIN p ON p.account_no = a.account_no AND p.chapter = a.chapter AND p.posting_date <= me.month_end
      GROUP BY a.account_id, me.month_end)
SELECT a.account_id, me.month_end, CAST(coalesce(s.balance, 0) AS DECIMAL(38,4)) AS balance
FROM accounts a CROSS JOIN me
LEFT JOIN s ON s.account_id = a.account_id AND s.month_end = me.month_end
"""

PNL_REPORT_MONTHLY_SQL = f"""
WITH {_MONTH_ENDS},
acc AS ({_PNL_ACCOUNTS}),
p AS (SELECT DISTINCT posting_id, account_no, chapter, posting_date, amount FROM postings
      WHERE posting_date <= DATE '2022-12-31'),
s AS (SELECT acc.account_id, me.month_end, sum(p.amount) AS balance
      FROM acc CROSS JOIN me
      JOIN p ON p.account_no = acc.account_no AND p.chapter = acc.chapter AND p.posting_date <= me.month_end
      GROUP BY acc.account_id, me.month_end),
amt AS (SELECT me.month_end, acc.symbol, acc.currency,
               CAST(CAST(abs(coalesce(s.balance, 0)) AS DECIMAL(28,4)) * CAST(0.001 AS DECIMAL(4,3))
                    AS DECIMAL(28,7)) AS amount
        FROM acc CROSS JOIN me
        LEFT JOIN s ON s.account_id = acc.account_id AND s.month_end = me.month_end),
r AS (SELECT month_end, symbol,
             CAST(coalesce(sum(amount) FILTER (WHERE currency = '810'), 0) AS DECIMAL(28,7)) AS local_amount,
             CAST(coalesce(sum(amount) FILTER (WHERE currency IS DISTINCT FROM '810'), 0) AS DECIMAL(28,7))
               AS foreign_amount
      FROM amt GROUP BY month_end, symbol)
SELECT month_end, symbol, local_amount, foreign_amount,
       CAST(local_amount + foreign_amount AS DECIMAL(28,7)) AS total_amount
FROM r
"""

BALANCE_CHANGE_BETWEEN_SQL = """
WITH p AS (SELECT DISTINCT posting_id, account_no, chapter, amount FROM postings
           WHERE posting_date > DATE '2020-12-31' AND posting_date <= DATE '2021-12-31'),
s AS (SELECT account_no, chapter, sum(amount) AS change FROM p GROUP BY account_no, chapter)
SELECT a.account_id, CAST(coalesce(s.change, 0) AS DECIMAL(38,4)) AS change
FROM accounts a LEFT JOIN s ON s.account_no = a.account_no AND s.chapter = a.chapter
"""

RESTATED_BALANCES_SQL = """
WITH p AS (SELECT DISTINCT posting_id, account_no, chapter, amount, recorded_at FROM postings
           WHERE posting_date <= DATE '2021-12-31'),
s AS (SELECT account_no, chapter,
             coalesce(sum(amount) FILTER (WHERE recorded_at < TIMESTAMP '2022-01-10 00:00:00'), 0) AS reported,
             coalesce(sum(amount), 0) AS restated
      FROM p GROUP BY account_no, chapter),
b AS (SELECT a.account_id, CAST(coalesce(s.reported, 0) AS DECIMAL(38,4)) AS reported_balance,
             CAST(coalesce(s.restated, 0) AS DECIMAL(38,4)) AS restated_balance
      FROM accounts a LEFT JOIN s ON s.account_no = a.account_no AND s.chapter = a.chapter)
SELECT account_id, reported_balance, restated_balance,
       CAST(restated_balance - reported_balance AS DECIMAL(38,4)) AS difference
FROM b WHERE reported_balance <> restated_balance
"""

DAILY_ACCOUNT_TURNOVER_SQL = """
WITH p AS (SELECT DISTINCT posting_id, account_no, chapter, posting_date, amount FROM postings)
SELECT account_no, chapter, posting_date,
       CAST(coalesce(sum(amount) FILTER (WHERE amount > 0), 0) AS DECIMAL(38,4)) AS inflow,
       CAST(coalesce(sum(-amount) FILTER (WHERE amount < 0), 0) AS DECIMAL(38,4)) AS outflow,
       count(*) AS postings
FROM p GROUP BY account_no, chapter, posting_date
"""

TOP_ACCOUNTS_BY_POSTINGS_SQL = """
WITH c AS (SELECT account_no, count(DISTINCT posting_id) AS posting_count FROM postings GROUP BY account_no)
SELECT CAST(row_number() OVER (ORDER BY posting_count DESC, account_no ASC) AS INTEGER) AS rank,
       account_no, posting_count
FROM c ORDER BY rank LIMIT 10
"""

DUPLICATE_POSTINGS_SQL = """
SELECT posting_id, count(*) AS copies FROM postings GROUP BY posting_id HAVING count(*) > 1
"""

ROUTE_POSTINGS_SQL = """
SELECT posting_id, chapter, CASE WHEN chapter = 1 THEN 'balance_sheet' ELSE 'other' END AS route
FROM postings
"""

LOAD_POSTINGS_SQL = """
WITH p AS (SELECT DISTINCT * FROM postings)
SELECT * FROM p
WHERE amount IS NOT NULL AND chapter IS NOT NULL
  AND EXISTS (SELECT 1 FROM accounts a WHERE a.account_no = p.account_no AND a.chapter = p.chapter)
"""

POSTINGS_QUARANTINE_SQL = """
WITH p AS (SELECT DISTINCT * FROM postings)
SELECT posting_id,
       CASE WHEN amount IS NULL THEN 'null_amount' WHEN chapter IS NULL THEN 'null_chapter'
            ELSE 'unknown_account' END AS reason
FROM p
WHERE amount IS NULL OR chapter IS NULL
   OR NOT EXISTS (SELECT 1 FROM accounts a WHERE a.account_no = p.account_no AND a.chapter = p.chapter)
"""

CORRESPONDENT_DAILY_POSITION_SQL = f"""
WITH p AS (SELECT DISTINCT posting_id, posting_date, amount FROM postings
           WHERE account_no = '{CORRESPONDENT_ACCOUNT}' AND chapter = 1)
SELECT d.posting_date AS business_day,
       CAST(coalesce((SELECT sum(amount) FROM p WHERE p.posting_date <= d.posting_date), 0) AS DECIMAL(38,4)) AS balance
FROM (SELECT DISTINCT posting_date FROM postings) d
"""

LATE_POSTING_PROFILE_SQL = """
WITH p AS (SELECT DISTINCT posting_id, posting_date, amount, recorded_at FROM postings),
q AS (SELECT *, CAST(recorded_at AS DATE) > last_day(posting_date) AS late FROM p)
SELECT CAST(date_trunc('month', posting_date) AS DATE) AS month, count(*) AS postings,
       count(*) FILTER (WHERE late) AS late_postings,
       CAST(coalesce(sum(amount) FILTER (WHERE late), 0) AS DECIMAL(38,4)) AS late_amount,
       CAST(max(date_diff('day', posting_date, CAST(recorded_at AS DATE))) FILTER (WHERE late) AS INTEGER)
         AS max_days_late
FROM q GROUP BY 1
"""

ACCOUNT_TURNOVER_BY_MONTH_SQL = f"""
WITH {_MONTH_ENDS},
p AS (SELECT DISTINCT posting_id, account_no, chapter, posting_date, amount FROM postings
      WHERE chapter IS NOT NULL AND posting_date <= DATE '2022-12-31'),
m AS (SELECT a.account_id, CAST(date_trunc('month', me.month_end) AS DATE) AS month,
             coalesce(sum(p.amount) FILTER (WHERE p.amount > 0), 0) AS inflow,
             coalesce(sum(-p.amount) FILTER (WHERE p.amount < 0), 0) AS outflow,
             (SELECT coalesce(sum(q.amount), 0) FROM p q WHERE q.account_no = a.account_no
                AND q.chapter = a.chapter AND q.posting_date <= me.month_end) AS closing
      FROM accounts a CROSS JOIN me
      LEFT JOIN p ON p.account_no = a.account_no AND p.chapter = a.chapter
                 AND date_trunc('month', p.posting_date) = date_trunc('month', me.month_end)
      GROUP BY a.account_id, a.account_no, a.chapter, me.month_end)
SELECT account_id, month, CAST(closing - inflow + outflow AS DECIMAL(38,4)) AS opening_balance,
       CAST(inflow AS DECIMAL(38,4)) AS inflow, CAST(outflow AS DECIMAL(38,4)) AS outflow,
       CAST(closing AS DECIMAL(38,4)) AS closing_balance
FROM m
"""

ACCOUNT_STATEMENTS_SQL = """
WITH p AS (SELECT DISTINCT posting_id, account_no, chapter, posting_date, amount FROM postings)
SELECT account_id, row_number() OVER w AS line_no, posting_id, posting_date, amount,
       CAST(coalesce(sum(amount) OVER w, 0) AS DECIMAL(38,4)) AS balance_after
FROM p JOIN accounts a ON a.account_no = p.account_no AND a.chapter = p.chapter
WINDOW w AS (PARTITION BY account_id ORDER BY posting_date, posting_id ROWS UNBOUNDED PRECEDING)
"""

BALANCE_SNAPSHOTS_SQL = f"""
WITH {_MONTH_ENDS},
p AS (SELECT DISTINCT posting_id, account_no, chapter, posting_date, recorded_at, amount FROM postings),
r AS (SELECT CAST(last_day(CAST(d AS DATE)) AS DATE) AS refreshed_on
      FROM range(TIMESTAMP '2019-01-01', (SELECT max(greatest(recorded_at, posting_date, TIMESTAMP '2022-12-01'))
                                          + INTERVAL 1 MONTH FROM p), INTERVAL 1 MONTH) t(d)),
c AS (SELECT a.account_id, greatest(posting_date, DATE '2019-01-31') AS dated,
             last_day(greatest(posting_date, CAST(recorded_at AS DATE))) AS due, sum(amount) AS amount
      FROM p JOIN accounts a ON a.account_no = p.account_no AND a.chapter = p.chapter GROUP BY 1, 2, 3),
b AS (SELECT g.account_id, g.month_end, g.refreshed_on, coalesce(sum(c.amount), 0) AS balance
      FROM (SELECT account_id, month_end, refreshed_on FROM accounts, me, r WHERE refreshed_on >= month_end
              AND (refreshed_on = month_end OR refreshed_on IN (SELECT due FROM c WHERE c.account_id = accounts.account_id))) g
      LEFT JOIN c ON c.account_id = g.account_id AND c.dated <= g.month_end AND c.due <= g.refreshed_on
      GROUP BY ALL),
v AS (SELECT *, lag(balance) OVER (PARTITION BY account_id, month_end ORDER BY refreshed_on) AS earlier FROM b)
SELECT account_id, month_end, refreshed_on, CAST(balance AS DECIMAL(38,4)) AS balance
FROM v WHERE refreshed_on = month_end OR balance <> earlier
"""

CLOSE_MONTHS_SQL = f"""
WITH {_MONTH_ENDS},
acc AS ({_PNL_ACCOUNTS}),
p AS (SELECT *, EXISTS (SELECT 1 FROM accounts a WHERE a.account_no = q.account_no AND a.chapter = q.chapter)
                  AND amount IS NOT NULL AS good,
             (SELECT min(month_end) FROM me WHERE q.posting_date <= month_end
                AND q.recorded_at < month_end + INTERVAL 10 DAY) AS close
      FROM (SELECT DISTINCT * FROM postings) q),
g AS (SELECT * FROM p WHERE good AND close IS NOT NULL),
amt AS (SELECT me.month_end, acc.account_id,
               CAST(CAST(abs(coalesce(sum(g.amount), 0)) AS DECIMAL(28,4)) * CAST(0.001 AS DECIMAL(4,3))
                    AS DECIMAL(28,7)) AS amount
        FROM acc CROSS JOIN me
        LEFT JOIN g ON g.account_no = acc.account_no AND g.chapter = acc.chapter AND g.close <= me.month_end
        GROUP BY ALL)
SELECT month_end,
       (SELECT count(*) FROM g WHERE close = month_end) AS loaded,
       (SELECT count(*) FROM p WHERE close = month_end AND NOT good) AS rejected,
       (SELECT count(*) FROM g WHERE close = month_end AND posting_date < date_trunc('month', month_end)) AS late,
       CAST((SELECT coalesce(sum(amount), 0) FROM g WHERE close <= month_end) AS DECIMAL(38,4)) AS ledger_total,
       CAST((SELECT coalesce(sum(amount), 0) FROM amt WHERE amt.month_end = me.month_end) AS DECIMAL(38,7))
         AS report_total
FROM me
"""
