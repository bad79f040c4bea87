"""Time buckets computed from epoch arithmetic, so results never depend on the session zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rivulet.functions.text import col

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def floor_to_seconds(ts, seconds: int) -> Column:
    """A timestamp floored to a multiple of ``seconds`` since the epoch (integer arithmetic)."""
    m = F.unix_micros(col(ts))
    step = F.lit(int(seconds * MICROS_PER_SECOND))
    return F.timestamp_micros(m - F.pmod(m, step))


def epoch_millis(ts) -> Column:
    """Epoch milliseconds of a timestamp."""
    return F.unix_millis(col(ts))


def utc_date(ts) -> Column:
    """The UTC calendar date of a timestamp."""
    m = F.unix_micros(col(ts))
    return F.date_from_unix_date(((m - F.pmod(m, F.lit(MICROS_PER_DAY))) / MICROS_PER_DAY).cast("int"))


def utc_date_of_millis(ms) -> Column:
    """The UTC calendar date of epoch milliseconds, or null if a date can't hold it."""
    ms = col(ms)
    day_ms = F.lit(86_400_000).cast("long")
    # The remainder has the sign of ms; taking it off first keeps the division exact.
    days = ((ms - ms % day_ms) / day_ms).cast("long") - F.when(ms % day_ms < 0, 1).otherwise(0)
    return F.date_from_unix_date(days.try_cast("int"))


def month_text(day) -> Column:
    """'yyyyMM' of a date."""
    return F.date_format(col(day), "yyyyMM")


def day_start(day) -> Column:
    """Midnight UTC of a date, as a timestamp."""
    return F.timestamp_seconds(F.unix_date(col(day)).cast("long") * 86_400)


def utc_text(ts) -> Column:
    """'yyyy-MM-dd HH:mm:ss' of a timestamp in UTC."""
    m = F.unix_micros(col(ts))
    sec_of_day = (F.pmod(m, F.lit(MICROS_PER_DAY)) / MICROS_PER_SECOND).cast("long")
    text = F.format_string("%s %02d:%02d:%02d", F.date_format(utc_date(ts), "yyyy-MM-dd"),
                           (sec_of_day / 3600).cast("int"),
                           F.pmod((sec_of_day / 60).cast("long"), F.lit(60)).cast("int"),
                           F.pmod(sec_of_day, F.lit(60)).cast("int"))
    return F.when(m.isNotNull(), text)
