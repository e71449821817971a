"""Ledger reporting: account segments, balances and the profit-and-loss report.

Balances are computed set-wise: postings are de-duplicated by ``posting_id``
(redelivered copies are identical rows), filtered, and summed per
``(account_no, chapter)`` with a partial (map-side) aggregate, then joined to
the accounts.  Nothing is fetched per account.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.accounts import account_class, currency_of, symbol_code_of
from ledgerlens.functions.money import BALANCE, REPORT, in_units, plain_text, zero
from ledgerlens.functions.scans import running_totals
from ledgerlens.functions.times import wall_clock

# Balance accounts of the P&L report: income accounts get symbol prefix "1",
# expense accounts prefix "2".  70604 and 70609 are deliberately not listed.
INCOME_ACCOUNTS = ("70601", "70602", "70603", "70605")
EXPENSE_ACCOUNTS = ("70606", "70607", "70608", "70610", "70611")
INCOME_PREFIX, EXPENSE_PREFIX = "1", "2"
BALANCE_SHEET_CHAPTER = 1
LOCAL_CURRENCY = "810"

ACCOUNT_KEY = ["account_no", "chapter"]


def account_segments(
    df: DataFrame,
    account_col: str = "account_no",
    names: tuple[str, str, str] = ("account_class", "currency", "symbol_code"),
) -> DataFrame:
    """Add account class (chars 1-3), currency (6-8) and symbol code (14-17),
    taken from the raw text; short numbers give what exists, null gives null."""
    acc = F.col(account_col)
    return df.withColumns(
        {names[0]: account_class(acc), names[1]: currency_of(acc), names[2]: symbol_code_of(acc)}
    )


def pnl_accounts(
    accounts: DataFrame,
    chapter: int = BALANCE_SHEET_CHAPTER,
    income: tuple[str, ...] = INCOME_ACCOUNTS,
    expense: tuple[str, ...] = EXPENSE_ACCOUNTS,
) -> DataFrame:
    """Income and expense accounts of ``chapter`` with their report ``symbol``
    (prefix + symbol code) and ``currency``."""
    bal = F.col("balance_account")
    prefix = F.when(bal.isin(*income), F.lit(INCOME_PREFIX)).when(bal.isin(*expense), F.lit(EXPENSE_PREFIX))
    return accounts.where((F.col("chapter") == chapter) & bal.isin(*income, *expense)).select(
        "account_id",
        "account_no",
        "balance_account",
        "chapter",
        currency_of("account_no").alias("currency"),
        F.concat_ws("", prefix, symbol_code_of("account_no")).alias("symbol"),
    )


def unique_postings(postings: DataFrame, *cols: str) -> DataFrame:
    """One row per ``posting_id``, keeping only ``cols`` (plus the id).

    Rows that share a posting_id are copies of one row, so the distinct
    projected rows are one per posting.  Project before de-duplicating so
    the shuffle carries only the needed columns; ``distinct`` plans as a
    hash aggregate with a map-side partial step, where a de-duplication by
    id alone would keep a string column with ``first`` and fall back to a
    sort-based aggregate."""
    keep = ["posting_id", *[c for c in cols if c != "posting_id"]]
    return postings.select(*keep).distinct()


def _restrict(postings: DataFrame, accounts: DataFrame | None) -> DataFrame:
    """Keep only postings of the given accounts before the big shuffle."""
    if accounts is None:
        return postings
    return postings.join(accounts.select(*ACCOUNT_KEY).distinct(), ACCOUNT_KEY, "left_semi")


def posting_sums(
    postings: DataFrame,
    aggregates: dict[str, Column],
    where: Column | None = None,
    accounts: DataFrame | None = None,
    extra_cols: tuple[str, ...] = (),
) -> DataFrame:
    """Per (account_no, chapter): the named aggregates over unique postings.

    ``where`` is applied before de-duplication (copies agree on every column),
    so it is pushed to the scan; ``accounts`` optionally restricts the postings
    to those accounts first (a semi join whose small side Spark may broadcast
    after measuring it)."""
    p = postings.where(F.col("chapter").isNotNull())
    if where is not None:
        p = p.where(where)
    cols = {"account_no", "chapter", "amount", "posting_date", *extra_cols}
    p = _restrict(p.select("posting_id", *sorted(cols)), accounts)
    return unique_postings(p, *sorted(cols)).groupBy(*ACCOUNT_KEY).agg(
        *[expr.alias(name) for name, expr in aggregates.items()]
    )


def _attach(accounts: DataFrame, sums: DataFrame, names: list[str]) -> DataFrame:
    joined = accounts.join(sums, ACCOUNT_KEY, "left")
    return joined.withColumns({n: F.coalesce(F.col(n).cast(BALANCE), zero()) for n in names})


def balances_as_of(
    accounts: DataFrame, postings: DataFrame, as_of: dt.date, restrict: bool = False
) -> DataFrame:
    """Add ``balance``: the signed sum of the account's postings dated on or
    before ``as_of`` (0 when none).  A posting belongs to the account with the
    same account_no and chapter, compared exactly.

    Set ``restrict`` when ``accounts`` is a small subset of the ledger: the
    postings are then semi-joined to it before de-duplication."""
    sums = posting_sums(
        postings,
        {"balance": F.sum("amount")},
        where=F.col("posting_date") <= F.lit(as_of),
        accounts=accounts if restrict else None,
    )
    return _attach(accounts, sums, ["balance"])


def balance_change_between(
    accounts: DataFrame, postings: DataFrame, after: dt.date, upto: dt.date, restrict: bool = False
) -> DataFrame:
    """Add ``change``: sum of postings dated in (after, upto]; ``restrict``
    as for ``balances_as_of``."""
    sums = posting_sums(
        postings,
        {"change": F.sum("amount")},
        where=(F.col("posting_date") > F.lit(after)) & (F.col("posting_date") <= F.lit(upto)),
        accounts=accounts if restrict else None,
    )
    return _attach(accounts, sums, ["change"])


def reported_and_restated_balances(
    accounts: DataFrame, postings: DataFrame, as_of: dt.date, cutoff: dt.datetime, restrict: bool = False
) -> DataFrame:
    """Add ``reported_balance`` (postings dated on or before ``as_of`` and
    recorded before ``cutoff``) and ``restated_balance`` (all postings dated
    on or before ``as_of``), from one pass over the postings."""
    sums = posting_sums(
        postings,
        {
            "reported_balance": F.sum(F.when(F.col("recorded_at") < wall_clock(cutoff), F.col("amount"))),
            "restated_balance": F.sum("amount"),
        },
        where=F.col("posting_date") <= F.lit(as_of),
        accounts=accounts if restrict else None,
        extra_cols=("recorded_at",),
    )
    return _attach(accounts, sums, ["reported_balance", "restated_balance"])


def restated_balances(accounts: DataFrame, postings: DataFrame, as_of: dt.date, cutoff: dt.datetime) -> DataFrame:
    """Balances on ``as_of`` as reported at ``cutoff`` (postings recorded
    before it) and as restated with every posting; rows where they differ."""
    out = reported_and_restated_balances(accounts, postings, as_of, cutoff)
    return out.where(F.col("reported_balance") != F.col("restated_balance")).withColumn(
        "difference", (F.col("restated_balance") - F.col("reported_balance")).cast(BALANCE)
    )


def month_ends(first: dt.date, last: dt.date) -> list[dt.date]:
    """Month-end dates from the month of ``first`` to the month of ``last``."""
    out, y, m = [], first.year, first.month
    while (y, m) <= (last.year, last.month):
        ny, nm = (y + 1, 1) if m == 12 else (y, m + 1)
        out.append(dt.date(ny, nm, 1) - dt.timedelta(days=1))
        y, m = ny, nm
    return out


def balances_at_dates(
    accounts: DataFrame, postings: DataFrame, dates: list[dt.date], restrict: bool = False
) -> DataFrame:
    """One row per account and date in ``dates``: ``as_of`` and ``balance``.

    Each posting is tagged with the index of the first date on or after its
    posting date and summed per (account, index): a partial aggregate over
    the postings, one pass whatever the number of dates.  The running
    balances are then conditional sums over at most ``len(dates)`` rows per
    account, and the per-date rows come from exploding an array (no join
    per date)."""
    dates = sorted(set(dates))
    posting_date = F.col("posting_date")
    index = F.when(posting_date <= F.lit(dates[0]), F.lit(0))
    for i, d in enumerate(dates[1:], start=1):
        index = index.when(posting_date <= F.lit(d), F.lit(i))
    p = postings.where(F.col("chapter").isNotNull() & (posting_date <= F.lit(dates[-1])))
    p = _restrict(p.select("posting_id", *ACCOUNT_KEY, "amount", "posting_date"), accounts if restrict else None)
    per_period = unique_postings(p, *ACCOUNT_KEY, "amount", "posting_date").groupBy(
        *ACCOUNT_KEY, index.alias("__i")
    ).agg(F.sum("amount").alias("__net"))
    names = [f"__b{i}" for i in range(len(dates))]
    sums = per_period.groupBy(*ACCOUNT_KEY).agg(
        *[F.sum(F.when(F.col("__i") <= i, F.col("__net"))).alias(n) for i, n in enumerate(names)]
    )
    joined = _attach(accounts, sums, names)
    pairs = F.arrays_zip(
        F.array(*[F.lit(d) for d in dates]).alias("as_of"), F.array(*[F.col(n) for n in names]).alias("balance")
    )
    return joined.select(*accounts.columns, F.inline(pairs)).drop(*names)


def pnl_amounts(balances: DataFrame, unit: int = 1000) -> DataFrame:
    """Add ``amount`` = |balance| / unit, exact, as decimal(28,7)."""
    return balances.withColumn("amount", in_units(F.abs(F.col("balance")), unit))


def pnl_symbol_totals(balances: DataFrame, unit: int = 1000, by: tuple[str, ...] = ()) -> DataFrame:
    """Sum of |balance| / unit per symbol, balance account and currency."""
    keys = [*by, "symbol", "balance_account", "currency"]
    return (
        pnl_amounts(balances, unit)
        .groupBy(*keys)
        .agg(F.sum("amount").cast(REPORT).alias("amount"))
    )


def pnl_report(
    totals: DataFrame, local_currency: str = LOCAL_CURRENCY, local: str = "sum", by: tuple[str, ...] = ()
) -> DataFrame:
    """One row per symbol: ``local_amount``, ``foreign_amount`` and their sum.

    Every currency other than ``local_currency`` (null included) is foreign;
    an empty side is 0.  ``local='last'`` takes, instead of the local sum, the
    local total of the symbol's highest balance account."""
    is_local = F.coalesce(F.col("currency") == F.lit(local_currency), F.lit(False))
    foreign = F.sum(F.when(~is_local, F.col("amount")))
    if local == "sum":
        local_amount = F.sum(F.when(is_local, F.col("amount")))
    elif local == "last":
        local_amount = F.max_by(F.when(is_local, F.col("amount")), F.when(is_local, F.col("balance_account")))
    else:
        raise ValueError("local must be 'sum' or 'last'")
    report = totals.groupBy(*by, "symbol").agg(
        F.coalesce(local_amount, zero(REPORT)).cast(REPORT).alias("local_amount"),
        F.coalesce(foreign, zero(REPORT)).cast(REPORT).alias("foreign_amount"),
    )
    return report.withColumn("total_amount", (F.col("local_amount") + F.col("foreign_amount")).cast(REPORT))


def report_lines(report: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """The report as the text fields written to the file, in symbol order."""
    return report.select(
        *by,
        F.col("symbol").cast("string").alias("symbol"),
        *[
            plain_text(F.col(c), report.schema[c].dataType.scale).alias(c)
            for c in ("local_amount", "foreign_amount", "total_amount")
        ],
    )


def daily_position(postings: DataFrame, account_no: str, chapter: int = BALANCE_SHEET_CHAPTER) -> DataFrame:
    """End-of-day ``balance`` of one account for every ``business_day``.

    Business days are the posting dates of the whole ledger, so days on which
    the account did not move are reported too.  The account's postings are
    summed per day first; the running total then reads one row per calendar
    day, however large the ledger is."""
    own = postings.where((F.col("account_no") == account_no) & (F.col("chapter") == chapter))
    moves = unique_postings(own, "posting_date", "amount").groupBy("posting_date").agg(F.sum("amount").alias("net"))
    days = postings.where(F.col("posting_date").isNotNull()).select("posting_date").distinct()
    so_far = Window.orderBy("posting_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return days.join(moves, "posting_date", "left").select(
        F.col("posting_date").alias("business_day"),
        F.coalesce(F.sum("net").over(so_far).cast(BALANCE), zero()).alias("balance"),
    )


def daily_account_turnover(postings: DataFrame) -> DataFrame:
    """Per (account_no, chapter, posting_date): inflow, outflow, postings.

    Null keys form their own groups.  The hot correspondent account is cheap
    here: the aggregate is partial, so each task sends one row per group."""
    amt = F.col("amount")
    return (
        unique_postings(postings, "account_no", "chapter", "posting_date", "amount")
        .groupBy("account_no", "chapter", "posting_date")
        .agg(
            F.coalesce(F.sum(F.when(amt > 0, amt)), zero()).cast(BALANCE).alias("inflow"),
            F.coalesce(F.sum(F.when(amt < 0, -amt)), zero()).cast(BALANCE).alias("outflow"),
            F.count(F.lit(1)).alias("postings"),
        )
    )


def postings_per_account(postings: DataFrame) -> DataFrame:
    """Distinct ``posting_id`` count per account_no (all chapters)."""
    return (
        postings.select("account_no", "posting_id")
        .distinct()
        .groupBy("account_no")
        .agg(F.count(F.lit(1)).alias("posting_count"))
    )


def top_accounts_by_postings(postings: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` account numbers with the most distinct postings; ties by
    account_no.  ``limit`` after ``orderBy`` plans as a distributed top-k."""
    top = postings_per_account(postings).orderBy(F.desc("posting_count"), F.asc("account_no")).limit(n)
    return top.select(
        F.row_number().over(_top_order()).cast("int").alias("rank"), "account_no", "posting_count"
    )


def _top_order():
    return Window.orderBy(F.desc("posting_count"), F.asc("account_no"))


def duplicate_postings(postings: DataFrame) -> DataFrame:
    """posting_id values carried by two or more rows, with the row count."""
    return (
        postings.groupBy("posting_id")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def heavy_accounts(
    postings: DataFrame, share: float = 0.01, margin: float = 0.95, sketch_rsd: float = 0.01
) -> DataFrame:
    """Accounts holding at least ``share`` of all distinct postings.

    Heavy-hitter search without de-duplicating the whole table:

    1. ``count(*)`` per account (partial aggregate; copies only inflate it);
    2. an approximate distinct count of all posting ids (one HyperLogLog++
       sketch with relative error ``sketch_rsd``);
    3. accounts whose row count reaches ``margin * share`` of that total are
       candidates -- at most about ``rows / (margin * share * total)`` of
       them, a few hundred, so the candidate list is broadcast;
    4. only the candidates' postings are de-duplicated and counted exactly,
       and kept when the exact count reaches ``margin * share`` of the total.

    With the defaults an account at or above 1% is always kept and one below
    0.9% always dropped unless the sketch errs by more than 5% (five standard
    errors); the counts returned are exact."""
    rows = postings.groupBy("account_no").agg(F.count(F.lit(1)).alias("rows"))
    total = postings.agg(F.approx_count_distinct("posting_id", sketch_rsd).alias("n")).scalar()
    candidates = rows.where(F.col("rows") >= total * F.lit(share * margin)).select("account_no")
    exact = postings_per_account(postings.join(F.broadcast(candidates), "account_no", "left_semi"))
    return exact.where(F.col("posting_count") >= total * F.lit(share * margin)).select(
        "account_no", F.col("posting_count").cast("double").alias("posting_count")
    )


def posting_amount_quantiles(
    postings: DataFrame, quantiles: tuple[float, ...] = (0.5, 0.9, 0.99), accuracy: int = 10000
) -> DataFrame:
    """Approximate quantiles of |amount| per balance account (chars 1-5).

    ``percentile_approx`` keeps a mergeable quantile summary per group, so a
    hot balance account is summarised map-side; the rank error is at most
    group size / ``accuracy``."""
    from ledgerlens.functions.accounts import balance_account_of

    p = unique_postings(postings, "account_no", "amount").where(F.col("amount").isNotNull())
    q = F.percentile_approx(F.abs(F.col("amount")).cast("double"), list(quantiles), accuracy)
    names = [f"p{int(round(x * 100))}" for x in quantiles]
    return (
        p.groupBy(balance_account_of("account_no").alias("balance_account"))
        .agg(q.alias("__q"))
        .select("balance_account", *[F.col("__q")[i].alias(n) for i, n in enumerate(names)])
    )


def route_postings(postings: DataFrame, chapter: int = BALANCE_SHEET_CHAPTER) -> DataFrame:
    """Add ``route``: 'balance_sheet' for the balance-sheet chapter, otherwise
    'other' (null chapter included)."""
    return postings.withColumn(
        "route",
        F.when(F.coalesce(F.col("chapter") == chapter, F.lit(False)), F.lit("balance_sheet")).otherwise(
            F.lit("other")
        ),
    )


# ---------------------------------------------------------------- ingest


def posting_reasons(postings: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add ``reason``: the first failed ingest check, null when all pass.

    Checks in order: null_amount, null_chapter, unknown_account (no accounts
    row with the same account_no and chapter)."""
    known = accounts.select(*ACCOUNT_KEY).distinct().withColumn("__known", F.lit(True))
    return postings.join(known, ACCOUNT_KEY, "left").select(
        *postings.columns,
        F.when(F.col("amount").isNull(), F.lit("null_amount"))
        .when(F.col("chapter").isNull(), F.lit("null_chapter"))
        .when(F.col("__known").isNull(), F.lit("unknown_account"))
        .alias("reason"),
    )


def split_postings(postings: DataFrame, accounts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantine): one row per distinct posting_id on each side
    (copies of a posting are equal rows, so distinct rows are distinct ids)."""
    checked = posting_reasons(postings.distinct(), accounts)
    clean = checked.where(F.col("reason").isNull()).drop("reason")
    quarantine = checked.where(F.col("reason").isNotNull()).select("posting_id", "reason")
    return clean, quarantine


# ---------------------------------------------------------------- statements


def account_statements(accounts: DataFrame, postings: DataFrame) -> DataFrame:
    """Every posting of every account in order of date and id, numbered from 1
    per account, with the balance after it.

    Null amounts add nothing.  Accounts without postings and postings without
    an account are absent.  No task holds a whole account: see
    ``running_totals``."""
    booked = unique_postings(postings.where(F.col("chapter").isNotNull()), *ACCOUNT_KEY, "posting_date", "amount")
    lines = booked.join(accounts.select("account_id", *ACCOUNT_KEY), ACCOUNT_KEY).drop(*ACCOUNT_KEY)
    totals = {"line_no": F.lit(1).cast("long"), "balance_after": F.col("amount")}
    return running_totals(lines, ["account_id"], ["posting_date", "posting_id"], totals).select(
        "account_id", "line_no", "posting_id", "posting_date", "amount", F.col("balance_after").cast(BALANCE).alias("balance_after")
    )


def late_posting_profile(postings: DataFrame) -> DataFrame:
    """Per posting month: postings, those recorded after the month closed,
    their signed sum and the largest delay in days (recording date minus
    posting date).  Sizes the restatements a month-end report will see."""
    p = unique_postings(postings, "posting_date", "amount", "recorded_at")
    month = F.trunc("posting_date", "month")
    late = F.to_date("recorded_at") > F.last_day("posting_date")
    return p.groupBy(month.alias("month")).agg(
        F.count(F.lit(1)).alias("postings"),
        F.count(F.when(late, F.lit(1))).alias("late_postings"),
        F.coalesce(F.sum(F.when(late, F.col("amount"))), zero()).cast(BALANCE).alias("late_amount"),
        F.max(F.when(late, F.datediff(F.to_date("recorded_at"), F.col("posting_date")))).cast("int").alias(
            "max_days_late"
        ),
    )


def account_turnover_by_month(
    accounts: DataFrame, postings: DataFrame, first_month: dt.date, last_month: dt.date
) -> DataFrame:
    """Monthly statement of every account: opening balance, money in, money
    out and closing balance for each month from ``first_month`` to
    ``last_month``.

    Postings are summed once per (account, chapter, month) with a partial
    aggregate; each account then has exactly one row per month, so the
    running window that carries balances forward is bounded by the number
    of months, however busy the account."""
    first = dt.date(first_month.year, first_month.month, 1)
    ends = month_ends(first, last_month)
    amt = F.col("amount")
    p = unique_postings(
        postings.where(F.col("chapter").isNotNull() & (F.col("posting_date") <= F.lit(ends[-1]))),
        "account_no", "chapter", "posting_date", "amount",
    )
    is_open = F.col("posting_date") < F.lit(first)
    monthly = p.groupBy(
        *ACCOUNT_KEY, F.when(is_open, F.lit(None)).otherwise(F.trunc("posting_date", "month")).alias("month")
    ).agg(
        F.sum(F.when(amt > 0, amt)).alias("inflow"),
        F.sum(F.when(amt < 0, -amt)).alias("outflow"),
        F.sum(amt).alias("net"),
    )
    opening = monthly.where(F.col("month").isNull()).select(*ACCOUNT_KEY, F.col("net").alias("__before"))
    months = F.array(*[F.lit(dt.date(d.year, d.month, 1)) for d in ends])
    grid = accounts.select("account_id", *ACCOUNT_KEY).withColumn("month", F.explode(months))
    joined = grid.join(monthly.where(F.col("month").isNotNull()), [*ACCOUNT_KEY, "month"], "left").join(
        opening, ACCOUNT_KEY, "left"
    )
    upto = Window.partitionBy("account_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    net = F.coalesce(F.col("net"), zero())
    closing = F.coalesce(F.col("__before"), zero()) + F.sum(net).over(upto)
    out = joined.withColumn("closing_balance", closing.cast(BALANCE))
    return out.select(
        "account_id",
        "month",
        (F.col("closing_balance") - net).cast(BALANCE).alias("opening_balance"),
        F.coalesce(F.col("inflow"), zero()).cast(BALANCE).alias("inflow"),
        F.coalesce(F.col("outflow"), zero()).cast(BALANCE).alias("outflow"),
        "closing_balance",
    )
