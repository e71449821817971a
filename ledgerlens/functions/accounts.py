"""Account-number expressions.

A 20-character account number carries its account class in characters 1-3,
the balance account in 1-5, the currency code in 6-8 and, for income and
expense accounts, the P&L symbol code in 14-17 (all counted from 1).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CLASS_POS, CLASS_LEN = 1, 3
BALANCE_POS, BALANCE_LEN = 1, 5
CURRENCY_POS, CURRENCY_LEN = 6, 3
SYMBOL_POS, SYMBOL_LEN = 14, 4


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def account_class(acc) -> Column:
    return F.substring(_col(acc), CLASS_POS, CLASS_LEN)


def balance_account_of(acc) -> Column:
    return F.substring(_col(acc), BALANCE_POS, BALANCE_LEN)


def currency_of(acc) -> Column:
    return F.substring(_col(acc), CURRENCY_POS, CURRENCY_LEN)


def symbol_code_of(acc) -> Column:
    return F.substring(_col(acc), SYMBOL_POS, SYMBOL_LEN)


def is_account_number(acc, width: int = 20) -> Column:
    """True when the text is exactly ``width`` ASCII digits; false for null."""
    return F.coalesce(_col(acc).rlike(f"^[0-9]{{{width}}}\\z"), F.lit(False))


def class_in(acc, classes) -> Column:
    """Characters 1-3 are one of ``classes`` (null for a null account, which
    a filter treats as false).  Written as a disjunction of prefix tests so
    the predicate is pushed into the Parquet scan."""
    c = _col(acc)
    cond = None
    for cls in classes:
        term = c.startswith(str(cls))
        cond = term if cond is None else (cond | term)
    return cond
