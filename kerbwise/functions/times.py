"""Reading the publisher's date and time text, and the reporting-period rules."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO 8601 UTC date-time as published: T separator, optional fraction, Z suffix.
ISO_TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?Z$"
ISO_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}$"


def iso_timestamp(c: Column) -> Column:
    """UTC timestamp of ISO 8601 text such as `2024-02-12T07:36:25.000Z`; anything else is NULL."""
    return F.when(c.rlike(ISO_TIMESTAMP_PATTERN), c.try_cast("timestamp"))


def iso_date(c: Column) -> Column:
    """Date of `YYYY-MM-DD` text; anything else (including impossible dates) is NULL."""
    return F.when(c.rlike(ISO_DATE_PATTERN), c.try_cast("date"))


def utc_date(c: Column) -> Column:
    """UTC date of ISO 8601 date-time text, whatever the session's time zone; NULL if unreadable."""
    return F.when(iso_timestamp(c).isNotNull(), F.substring(c, 1, 10).try_cast("date"))


def hours_between(start: Column, end: Column) -> Column:
    """Fractional hours from `start` to `end` (timestamps)."""
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(3_600_000_000.0)


def period_label(year: int, month: int) -> str:
    """`MM_YYYY` label of a month."""
    return f"{month:02d}_{year:04d}"


def previous_month(year: int, month: int) -> tuple[int, int]:
    """The calendar month before (year, month)."""
    return (year - 1, 12) if month == 1 else (year, month - 1)


def reporting_period(run_date: _dt.date, rule: str = "calendar") -> tuple[int, int, str]:
    """Reporting month for a run on `run_date`.

    `calendar` takes the previous calendar month (the loader's rule); `minus_32_days` takes the
    month of `run_date - 32 days` (the report builder's rule). The two disagree on some days, for
    example every 1st of the month, so callers should pass one explicit period to a whole run.
    """
    if rule == "calendar":
        y, m = previous_month(run_date.year, run_date.month)
    elif rule == "minus_32_days":
        d = run_date - _dt.timedelta(days=32)
        y, m = d.year, d.month
    else:
        raise ValueError(f"unknown reporting period rule: {rule}")
    return y, m, period_label(y, m)


def archive_period(year: int, month: int) -> str:
    """Archive label for a run reporting (year, month): the month of its first day minus 32 days."""
    d = _dt.date(year, month, 1) - _dt.timedelta(days=32)
    return period_label(d.year, d.month)


def clock_column(clock=None) -> Column:
    """The run clock as a timestamp column: `current_timestamp()` unless a fixed time is given."""
    if clock is None:
        return F.current_timestamp()
    if isinstance(clock, Column):
        return clock
    if isinstance(clock, str):
        return F.lit(clock).cast("timestamp")
    return F.lit(clock).cast("timestamp")


def stamp_processed(df, at=None, as_text: bool = False):
    """Add the run clock: `date_processed` (timestamp), or for the register
    `date_time_processed` as `yyyy-MM-dd HH:mm:ss` text."""
    if as_text:
        return df.withColumn("date_time_processed", F.date_format(clock_column(at), "yyyy-MM-dd HH:mm:ss"))
    return df.withColumn("date_processed", clock_column(at))
