"""Parsing and formatting of dates and times."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Formats tried in order for hand-typed dates: month first, then day first, then
# year first. A value is taken by the first format that gives a real calendar date.
DATE_FORMATS = ("MM-dd-yyyy", "dd-MM-yyyy", "MM/dd/yyyy", "dd/MM/yyyy", "yyyy/MM/dd", "yyyy-MM-dd")


def _shape(fmt: str) -> str:
    """A regex for the text shape of a numeric date pattern: 'MM-dd-yyyy' -> \\d{2}-\\d{2}-\\d{4}."""
    return "^" + re.sub(r"([yMdHms])\1*", lambda m: r"\d{%d}" % len(m.group(0)),
                        re.escape(fmt).replace("\\-", "-")) + "$"


def parse_date_multi(col: Column, formats: tuple[str, ...] = DATE_FORMATS) -> Column:
    """Parse text by the first matching format into a zone-less timestamp; else NULL.

    A format is only tried on text of its shape (digits where the pattern has fields),
    which skips the costly failing parses; the calendar check is the parser's own.
    """
    parsed = F.coalesce(*[F.when(col.rlike(_shape(fmt)), F.try_to_date(col, fmt))
                          for fmt in formats])
    return parsed.cast("timestamp_ntz")


def parse_timestamp_micros(col: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` with an optional fraction of up to six digits."""
    ok = col.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?\z")
    return F.when(ok, col.try_cast("timestamp_ntz"))


def month_start(col: Column) -> Column:
    """First day of the month of a date or timestamp, as a DATE."""
    return F.trunc(F.to_date(col), "month")


def month_end(col: Column) -> Column:
    """Last day of the month of a date or timestamp, as a DATE."""
    return F.last_day(F.to_date(col))


def seconds_to_clock(seconds: Column, with_seconds: bool = True) -> Column:
    """Whole seconds as ``HH:MM:SS`` (or ``HH:MM``); hours do not wrap at 24."""
    s = seconds.cast("long")
    hours = F.floor(s / 3600).cast("long")
    minutes = F.floor(F.pmod(s, F.lit(3600)) / 60).cast("long")
    if with_seconds:
        return F.format_string("%02d:%02d:%02d", hours, minutes, F.pmod(s, F.lit(60)))
    return F.format_string("%02d:%02d", hours, minutes)
