"""Generic object keys: ids written as zero-padded decimal text.

Attribute tables address an object by its id left-padded with zeros to a fixed
width (34 for documents, 10 for notes and categories).  ``lpad`` also cuts
longer text to the width, so ids wider than the key collide; that is the
stored convention and is kept.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

DOCUMENT_KEY_WIDTH = 34
OBJECT_KEY_WIDTH = 10


def padded_key(id_col, width: int) -> Column:
    c = F.col(id_col) if isinstance(id_col, str) else id_col
    return F.lpad(c.cast("string"), width, "0")


def id_of_key(key: str, width: int) -> Column:
    """The id whose ``padded_key`` is ``key``; null for any other text.

    Joins of several attribute tables to one table can then all use its id,
    so that its rows are shuffled once.  A key that was cut names no id."""
    digits = F.expr(f"trim(LEADING '0' FROM `{key}`)")
    number = F.when(digits == "", F.lit(0)).otherwise(digits.try_cast("long"))
    return F.when(padded_key(number, width) == F.col(key), number)
