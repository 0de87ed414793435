"""Date and time expressions. All instants are UTC; jobs pin the session zone to UTC."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column, functions as F

from tierload.specs import PIPELINE_START, as_utc

# Release dates arrive as day-MonthAbbrev-year (one or two day digits) or ISO dates.
DAY_MONTH_YEAR = r"^\d{1,2}-[A-Za-z]{3}-\d{4}$"
ISO_DATE = r"^\d{4}-\d{2}-\d{2}$"
# A stored high-water mark: ISO date, 'T' or a space, time, optional fraction.
MARK_TEXT = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_release_date(c: Column | str) -> Column:
    """Release-date text to a midnight-UTC timestamp; other text and impossible dates give null.

    Accepted: ``dd-Mon-yyyy`` and ``d-Mon-yyyy`` (English month abbreviation, any case) and
    ``yyyy-MM-dd``, matched against the whole text. Two-digit years are refused.
    """
    c = _col(c)
    return (
        F.when(c.rlike(DAY_MONTH_YEAR), F.try_to_timestamp(c, F.lit("d-MMM-yyyy")))
        .when(c.rlike(ISO_DATE), F.try_to_timestamp(c, F.lit("yyyy-MM-dd")))
        .cast("timestamp")
    )


def epoch_to_timestamp(c: Column | str) -> Column:
    """Epoch seconds to a UTC instant."""
    return F.timestamp_seconds(_col(c))


def naive_to_utc(c: Column | str) -> Column:
    """Attach UTC to a naive wall-clock value without moving it (session zone is UTC)."""
    return _col(c).cast("timestamp")


def utc_to_naive(c: Column | str) -> Column:
    """Drop the zone of a UTC instant, keeping its UTC wall clock (session zone is UTC)."""
    return _col(c).cast("timestamp_ntz")


def wall_clock(c: Column | str) -> Column:
    """The UTC wall clock of an instant as a zone-free value (session zone is UTC).

    Collected ``timestamp`` values become datetimes in the Python process's own zone; collecting
    this instead keeps driver-side mark arithmetic independent of where the driver runs.
    """
    return _col(c).cast("timestamp_ntz")


def month_key(c: Column | str) -> Column:
    """Calendar month of an instant as ``yyyy-MM``."""
    return F.date_format(_col(c), "yyyy-MM")


def month_bounds(month: Column | str) -> dict[str, Column]:
    """First day, next month's first day (exclusive) and partition name of a ``yyyy-MM`` month."""
    start = F.to_date(F.concat(_col(month), F.lit("-01")), "yyyy-MM-dd")
    return {
        "month_start": start,
        "next_start": F.add_months(start, 1),
        "partition_name": F.format_string("ratings_%04d_%02d", F.year(start), F.month(start)),
    }


def week_start(c: Column | str, origin: datetime = PIPELINE_START) -> Column:
    """Start date of the 7-day week holding an instant, weeks aligned so one starts at ``origin``."""
    d = F.to_date(_col(c))
    return F.date_sub(d, F.pmod(F.datediff(d, F.lit(as_utc(origin).date())), F.lit(7)))


def parse_mark(c: Column | str) -> Column:
    """A stored mark text as a naive UTC date-time; anything that is not a date-time gives null."""
    c = _col(c)
    return F.when(c.rlike(MARK_TEXT), F.regexp_replace(c, "T", " ").try_cast("timestamp_ntz"))


def mark_text(c: Column | str) -> Column:
    """An instant written as a mark: ``yyyy-MM-ddTHH:mm:ss`` in UTC."""
    return F.date_format(_col(c), "yyyy-MM-dd'T'HH:mm:ss")


def months_for_window(lo: date | datetime, hi: date | datetime) -> list[str]:
    """Every ``yyyy-MM`` month that overlaps the half-open window ``[lo, hi)``, in order."""
    lo_u, hi_u = as_utc(lo), as_utc(hi)
    if hi_u <= lo_u:
        return []
    last = hi_u - timedelta(microseconds=1)  # the last instant inside the window
    y, m = lo_u.year, lo_u.month
    out = []
    while (y, m) <= (last.year, last.month):
        out.append(f"{y:04d}-{m:02d}")
        m += 1
        if m == 13:
            y, m = y + 1, 1
    return out
