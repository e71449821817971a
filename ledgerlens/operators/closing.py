"""Month-end closes: which postings a close takes, the ledger they build, and its control totals.

A close takes the postings dated up to the month's last day and recorded before
the tenth of the next month that no earlier close took, so a posting's close
follows from its two dates alone.  All open months are closed in one pass.

A run writes postings and reports into a folder of its own first.  The table of
closes, which names that folder, is appended last: until then the run counts for
nothing, and a month that stands there is never closed again.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.money import BALANCE
from ledgerlens.operators import ledger

RECORDED_BEFORE_DAY = 10
CLOSES = "month_end date, loaded long, rejected long, late long, ledger_total decimal(38,4), report_total decimal(38,7), folder string"
TOTALS = [field.split()[0] for field in CLOSES.split(", ")][:-1]


def closed_on() -> Column:
    """Last day of the first month whose close can take the posting."""
    recorded = F.to_date("recorded_at")
    of_month = F.when(F.day(recorded) < RECORDED_BEFORE_DAY, F.add_months(F.trunc(recorded, "month"), -1)).otherwise(recorded)
    return F.last_day(F.greatest("posting_date", of_month))


def read_closes(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.schema(CLOSES).parquet(f"{store}/closes")


def start_closes(spark: SparkSession, store: str) -> None:
    """Make an empty table of closes."""
    spark.createDataFrame([], CLOSES).write.parquet(f"{store}/closes")


def ledger_postings(spark: SparkSession, store: str) -> DataFrame:
    """All postings of finished closes with ``close`` (the month end) and ``reason`` (null if loaded)."""
    folders = [r.folder for r in read_closes(spark, store).select("folder").distinct().collect()]  # one per run
    frames = [spark.read.parquet(f"{folder}/postings") for folder in sorted(folders)]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def close_months(spark: SparkSession, store: str, accounts: DataFrame, postings: DataFrame, months: list[dt.date]) -> None:
    """Close those of ``months`` (month ends in a row) that are still open.

    Accepted and rejected postings are stored by outcome and close, rejected ones
    with the first check they fail, and each month's report as a quoted CSV file."""
    closed = read_closes(spark, store).orderBy(F.desc("month_end")).first()
    months = [m for m in months if closed is None or m > closed.month_end]
    if not months:
        return
    folder = f"{store}/run-{uuid.uuid4().hex[:12]}"
    close = F.greatest(closed_on(), F.lit(months[0])) if closed is None else closed_on()
    taken = postings.withColumn("close", close).where((F.col("close") >= F.lit(months[0])) & (F.col("close") <= F.lit(months[-1])))
    checked = ledger.posting_reasons(taken.distinct(), accounts)
    outcome = F.when(F.col("reason").isNull(), F.lit("ledger")).otherwise(F.lit("quarantine"))
    checked.withColumn("outcome", outcome).hint("rebalance", "outcome", "close").write.partitionBy("outcome", "close").parquet(f"{folder}/postings")
    own = spark.read.parquet(f"{folder}/postings")

    # Reports are made from the whole ledger, in which a posting counts from its close on.
    whole = own if closed is None else ledger_postings(spark, store).unionByName(own)
    as_loaded = whole.where("outcome = 'ledger'").withColumn("posting_date", F.col("close"))
    balances = ledger.balances_at_dates(ledger.pnl_accounts(accounts), as_loaded, months, restrict=True)
    report = ledger.pnl_report(ledger.pnl_symbol_totals(balances, by=("as_of",)), by=("as_of",))
    report.write.parquet(f"{folder}/report_rows")
    rows = spark.read.parquet(f"{folder}/report_rows")
    lines = ledger.report_lines(rows, by=("as_of",))
    lines.repartition("as_of").sortWithinPartitions("as_of", "symbol").write.partitionBy("as_of").option("quoteAll", True).csv(f"{folder}/reports")

    loaded = F.col("outcome") == "ledger"
    counts = own.groupBy(F.col("close").alias("month_end")).agg(
        F.count_if(loaded).alias("loaded"),
        F.count_if(~loaded).alias("rejected"),
        F.count_if(loaded & (F.col("posting_date") < F.trunc("close", "month"))).alias("late"),
        F.sum(F.when(loaded, F.col("amount"))).alias("amount"),
    )
    reported = rows.groupBy(F.col("as_of").alias("month_end")).agg(F.sum("total_amount").alias("report_total"))
    so_far = Window.orderBy("month_end").rowsBetween(Window.unboundedPreceding, Window.currentRow)  # one row per month
    before = F.lit(closed.ledger_total if closed else 0).cast(BALANCE)
    every = spark.createDataFrame([(m,) for m in months], "month_end date").join(counts, "month_end", "left").join(reported, "month_end", "left")
    count = lambda c: F.coalesce(c, F.lit(0)).cast("long").alias(c)
    every.select(
        "month_end",
        count("loaded"),
        count("rejected"),
        count("late"),
        (before + F.coalesce(F.sum("amount").over(so_far), F.lit(0))).cast(BALANCE).alias("ledger_total"),
        F.coalesce("report_total", F.lit(0)).cast("decimal(38,7)").alias("report_total"),
        F.lit(folder).alias("folder"),
    ).coalesce(1).write.mode("append").parquet(f"{store}/closes")
