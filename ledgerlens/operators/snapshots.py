"""Month-end balances, stored and corrected as late postings arrive.

The store holds one row per account, month end and version.  A month end's first
version is taken on that day.  Each later refresh at which the balance differs
adds a version under the refresh's day, so every figure ever reported can be read
again.  A refresh reads the stored snapshots and the postings that fell due since
the last one, not the whole ledger.  Refreshes are made on the last day of every
month; one call makes all that are missing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.money import BALANCE, zero
from ledgerlens.operators.ledger import ACCOUNT_KEY, month_ends, unique_postings
from ledgerlens.session import new_run_dir
from ledgerlens.sources.sinks import write_parquet

SNAPSHOTS = "account_id long, refreshed_on date, balance decimal(38,4), month_end date"


def due_on() -> Column:
    """Last day of the month in which a posting is both dated and recorded: the first refresh that sees it."""
    return F.last_day(F.greatest("posting_date", F.to_date("recorded_at")))


def read_snapshots(spark: SparkSession, store: str) -> DataFrame:
    """All versions in the store."""
    return spark.read.schema(SNAPSHOTS).parquet(store).select("account_id", "month_end", "refreshed_on", "balance")


def snapshot_versions(accounts: DataFrame, due: DataFrame, stored: DataFrame | None, refreshes: list[dt.date], last_month_end: dt.date) -> DataFrame:
    """The versions that ``refreshes`` (month ends in a row) add to ``stored``.

    ``due`` are the postings that fall due on one of them, with ``due``, their
    day.  Postings are summed once per account, month and refresh; everything
    after works on these sums, which are stored since several steps read them."""
    cells = due.groupBy(*ACCOUNT_KEY, F.last_day("posting_date").alias("month"), "due").agg(F.sum("amount").alias("amount"))
    cells = cells.where("amount <> 0").join(accounts.select("account_id", *ACCOUNT_KEY), ACCOUNT_KEY).drop(*ACCOUNT_KEY)
    spark = accounts.sparkSession
    cells = spark.read.schema(cells.schema).parquet(write_parquet(cells, new_run_dir(spark, "snapshot_sums")))

    # First versions: all that was due by the month's end.
    firsts = [d for d in refreshes if d <= last_month_end]
    new = accounts.select("account_id").limit(0).select("account_id", *[F.lit(None).cast(t).alias(n) for n, t in (("month_end", "date"), ("refreshed_on", "date"), ("balance", BALANCE))])
    if firsts:
        upto = cells.groupBy("account_id").agg(*[F.sum(F.when(F.col("due") <= F.lit(d), F.col("amount"))).alias(f"__{i}") for i, d in enumerate(firsts)])
        before = None
        if stored is not None:
            last = F.lit(firsts[0].replace(day=1) - dt.timedelta(days=1))
            before = stored.where((F.col("month_end") == last) & (F.col("refreshed_on") == last)).select("account_id", F.col("balance").alias("__before"))
        rows = accounts.select("account_id").join(upto, "account_id", "left")
        rows = rows.join(before, "account_id", "left") if before is not None else rows.withColumn("__before", F.lit(None).cast(BALANCE))
        opening = F.coalesce("__before", zero())
        each = F.array(*[F.struct(F.lit(d).alias("month_end"), F.lit(d).alias("refreshed_on"), (opening + F.coalesce(f"__{i}", zero())).cast(BALANCE).alias("balance")) for i, d in enumerate(firsts)])
        new = rows.select("account_id", F.inline(each))

    # Later versions: what late postings change in the months from theirs to the one before they were seen.
    late = cells.where("month < due").withColumn("until", F.least(F.add_months("due", -1), F.lit(last_month_end)))
    months = F.explode(F.sequence(F.trunc("month", "month"), F.trunc("until", "month"), F.expr("interval 1 month")))
    changes = (
        late.where("month <= last_day(until)")
        .select("account_id", F.col("due").alias("refreshed_on"), "amount", months.alias("first"))
        .groupBy("account_id", F.last_day("first").alias("month_end"), "refreshed_on")
        .agg(F.sum("amount").cast(BALANCE).alias("balance"))
        .where("balance <> 0")
    )
    parts = new.withColumn("known", F.lit(False)).unionByName(changes.withColumn("known", F.lit(False)))
    earliest = late.agg(F.min("month")).first()[0] if stored is not None else None
    if earliest is not None:  # no month before it changes
        stored = stored.where(F.col("month_end") >= F.lit(earliest))
        changed = changes.select("account_id", "month_end").distinct()
        latest = stored.join(changed, ["account_id", "month_end"], "left_semi").groupBy("account_id", "month_end").agg(F.max("refreshed_on").alias("refreshed_on"), F.max_by("balance", "refreshed_on").alias("balance"))
        parts = parts.unionByName(latest.withColumn("known", F.lit(True)))
    # A month's versions are at most one per refresh, so the window is small for every account.
    versions = Window.partitionBy("account_id", "month_end").orderBy("refreshed_on")
    return parts.withColumn("balance", F.sum("balance").over(versions).cast(BALANCE)).where("not known").drop("known")


def refresh_snapshots(
    spark: SparkSession, store: str, accounts: DataFrame, postings: DataFrame, first_month_end: dt.date, last_month_end: dt.date, upto: dt.date, started: bool = True
) -> None:
    """Make all refreshes up to ``upto`` (a month end) that the store lacks.

    ``started`` is false for a store that does not exist yet.  Snapshots are
    kept for the month ends from ``first_month_end`` to ``last_month_end``;
    refreshes go on after that, as long as postings arrive.  Repeating a refresh
    adds nothing."""
    stored = read_snapshots(spark, store) if started else None
    last = stored.agg(F.max("refreshed_on")).first()[0] if started else None
    refreshes = month_ends(last + dt.timedelta(days=1) if last else first_month_end, upto)
    if not refreshes:
        return
    since = due_on() > F.lit(last) if last else F.lit(True)
    fresh = postings.where(F.col("chapter").isNotNull() & since & (due_on() <= F.lit(upto)))
    # What was due before the first refresh is seen by it.
    due = unique_postings(fresh, *ACCOUNT_KEY, "posting_date", "recorded_at", "amount").withColumn("due", F.greatest(due_on(), F.lit(refreshes[0])))
    due = due.withColumn("posting_date", F.greatest("posting_date", F.lit(first_month_end)))
    versions = snapshot_versions(accounts, due, stored, refreshes, last_month_end)
    versions.hint("rebalance", "month_end").write.mode("append").partitionBy("month_end").parquet(store)
