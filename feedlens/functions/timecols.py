"""UTC calendar helpers that do not depend on the session time zone.

Days, minutes and fixed intervals are cut from the instant's microseconds
since the epoch, so a session set to another zone gets the same groups.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedlens.functions.text import col_of

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col_of(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))


def floor_to_seconds(ts: Column | str, seconds: int) -> Column:
    """Start of the ``seconds``-long interval holding ``ts``, aligned to the epoch."""
    step = seconds * MICROS_PER_SECOND
    micros = F.unix_micros(col_of(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(step)))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in seconds, with microsecond precision."""
    return (F.unix_micros(col_of(end)) - F.unix_micros(col_of(start))) / F.lit(float(MICROS_PER_SECOND))
