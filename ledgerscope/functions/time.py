"""Timestamps and ISO week periods.

A *period* is one ISO week, keyed ``iso_year * 100 + iso_week`` as an integer so weeks order as numbers.
The legacy key joins the *calendar* year with the unpadded ISO week as text; it is kept for reading older
outputs and sorts wrongly as text, so nothing orders by it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact export layout of a block time: YYYY-MM-DD HH:MM:SS, no zone.
TIMESTAMP_LAYOUT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp(text: Column | str) -> Column:
    """Parse export text into ``timestamp_ntz``; anything but a real date and time in the exact layout is null.

    Surrounding spaces are trimmed. Impossible dates and times give null, and the result never depends on the session
    time zone.
    """
    t = F.trim(_col(text))
    return F.when(t.rlike(TIMESTAMP_LAYOUT), t.try_cast("timestamp_ntz"))


def iso_year(ts: Column | str) -> Column:
    """ISO week-based year: 2021-01-01 is in 2020, 2019-12-30 in 2020."""
    return F.extract(F.lit("YEAROFWEEK"), _col(ts)).cast("int")


def iso_week(ts: Column | str) -> Column:
    return F.weekofyear(_col(ts)).cast("int")


def period_of(ts: Column | str) -> Column:
    """ISO week key ``iso_year * 100 + iso_week``; null for a null timestamp."""
    return (iso_year(ts) * 100 + iso_week(ts)).cast("int")


def legacy_period_key(ts: Column | str) -> Column:
    """Calendar year followed by the unpadded ISO week, as text; ``"0"`` when the time is unknown."""
    c = _col(ts)
    key = F.concat(F.year(c).cast("string"), iso_week(c).cast("string"))
    return F.coalesce(key, F.lit("0"))


def legacy_key_year(key: Column | str) -> Column:
    """First four characters of a legacy key as a number; null for the unknown key ``"0"``."""
    k = _col(key)
    return F.when(F.length(k) > 4, F.substring(k, 1, 4).try_cast("int"))


def legacy_key_week(key: Column | str) -> Column:
    """Characters after the fourth as a number; null for the unknown key ``"0"``."""
    k = _col(key)
    return F.when(F.length(k) > 4, F.substring(k, 5, 8).try_cast("int"))


def period_year(period: Column | str) -> Column:
    return F.floor(_col(period) / 100).cast("int")


def period_week(period: Column | str) -> Column:
    return F.pmod(_col(period), F.lit(100)).cast("int")


def week_number(period: Column | str) -> Column:
    """Weeks from the one that holds 1 January 1970 to a period's, so that differences count calendar weeks, also over
    the end of a year with 53 of them."""
    # 4 January always lies in the first ISO week; 1970-01-01 was a Thursday, so days + 3 count from a Monday.
    first = F.unix_date(F.make_date(period_year(period), F.lit(1), F.lit(4)))
    return (F.floor((first + 3) / 7) + period_week(period) - 1).cast("int")


def period_report_date(period: Column | str) -> Column:
    """1 January of the period's year plus 7 x week days (the report date; not the week's Monday)."""
    return F.date_add(F.make_date(period_year(period), F.lit(1), F.lit(1)), period_week(period) * 7)


def with_week(df, ts: str = "ts", year_mode: str = "iso"):
    """Add ``year_no``, ``week_no`` and ``period`` from the timestamp column ``ts``.

    ``year_mode="iso"`` pairs the ISO week with its ISO week-based year (2021-01-01 is week 53 of 2020).
    ``year_mode="calendar"`` pairs it with the calendar year instead, as older weekly tables did (2021-01-01
    becomes week 53 of 2021 and 2019-12-30 week 1 of 2019); such keys are not in time order at year ends.
    """
    if year_mode == "iso":
        year = iso_year(ts)
    elif year_mode == "calendar":
        year = F.year(_col(ts)).cast("int")
    else:
        raise ValueError(f"unknown year mode {year_mode!r}")
    return (
        df.withColumn("year_no", year)
        .withColumn("week_no", iso_week(ts))
        .withColumn("period", (F.col("year_no") * 100 + F.col("week_no")).cast("int"))
    )
