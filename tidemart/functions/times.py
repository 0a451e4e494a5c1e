"""Time expressions. The warehouse clock is UTC (see ``session``).

Change events carry times as epoch-millisecond text or as
``yyyy-MM-dd HH:mm:ss`` text, depending on the capturing server; both forms
are accepted everywhere.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_MS = 86_400_000
DATE_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


#: Epoch milliseconds of the first and the last moment that a timestamp can print with a four-digit year.
FIRST_MS, LAST_MS = -62_135_596_800_000, 253_402_300_799_999


def printable_ms(ms: Column) -> Column:
    """Epoch milliseconds of the years 1 to 9999; null beyond, where time functions would fail."""
    return F.when(ms.between(FIRST_MS, LAST_MS), ms)


def number_ms(text: Column) -> Column:
    """Epoch milliseconds from text holding a number; null when it is not one or no time of the years 1 to 9999."""
    as_long = text.try_cast("bigint")
    return printable_ms(F.coalesce(as_long, text.try_cast("decimal(38,6)").try_cast("bigint")))


def parse_time(text: Column) -> Column:
    """A timestamp from all-digit epoch-ms text or from ``yyyy-MM-dd HH:mm:ss`` text."""
    return (F.when(text.rlike(r"^[0-9]+$"), F.timestamp_millis(printable_ms(text.try_cast("bigint"))))
            .otherwise(F.try_to_timestamp(text, F.lit(DATE_TIME_FORMAT))))


def ms_to_timestamp(ms: Column) -> Column:
    return F.timestamp_millis(printable_ms(ms))


def day_number(ms: Column) -> Column:
    """Days since the epoch (UTC) of an epoch-ms value."""
    return F.floor(ms / F.lit(DAY_MS)).cast("bigint")


def ms_date(ms: Column) -> Column:
    """``yyyy-MM-dd`` of an epoch-ms value."""
    return F.date_format(ms_to_timestamp(ms), "yyyy-MM-dd")


def ms_compact_date(ms: Column) -> Column:
    """``yyyyMMdd`` of an epoch-ms value: the partition key of daily tables."""
    return F.date_format(ms_to_timestamp(ms), "yyyyMMdd")


def ts_date(ts: Column) -> Column:
    return F.date_format(ts, "yyyy-MM-dd")


def window_start_ms(ms: Column, size_ms: int) -> Column:
    """Start of the epoch-aligned tumbling window ``[start, start + size)``."""
    return ms - F.pmod(ms, F.lit(size_ms))


def window_labels(start_ms: Column, size_ms: int) -> list[Column]:
    """``stt``, ``edt`` and ``cur_date`` of a window, as the summaries print them."""
    return [
        F.date_format(ms_to_timestamp(start_ms), DATE_TIME_FORMAT).alias("stt"),
        F.date_format(ms_to_timestamp(start_ms + F.lit(size_ms)), DATE_TIME_FORMAT).alias("edt"),
        F.date_format(ms_to_timestamp(start_ms), "yyyy-MM-dd").alias("cur_date"),
    ]
