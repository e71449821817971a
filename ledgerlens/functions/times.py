"""Wall-clock timestamps (no zone) as plain numbers.

Casting a ``timestamp_ntz`` to a zoned timestamp goes through the session
time zone, which shifts wall-clock times around daylight-saving changes.
These helpers read the date and time fields directly, so the result is the
same in every session.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def wall_clock(value: dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal holding the fields of ``value``.

    ``F.lit`` of a datetime makes a zoned timestamp, and comparing that with
    a ``timestamp_ntz`` column moves the column through the session time
    zone; a literal built from the text of the fields does not."""
    if value.tzinfo is not None:
        raise ValueError("a wall-clock moment has no time zone")
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def wall_clock_micros(ts) -> Column:
    """Microseconds from 1970-01-01 00:00 to the wall-clock time ``ts``."""
    t = F.col(ts) if isinstance(ts, str) else ts
    seconds = F.date_part(F.lit("SECOND"), t)
    return (
        F.unix_date(t.cast("date")).cast("long") * F.lit(MICROS_PER_DAY)
        + (F.hour(t) * 3600 + F.minute(t) * 60).cast("long") * F.lit(1_000_000)
        + (seconds * 1_000_000).cast("long")
    )
