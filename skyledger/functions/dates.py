"""Date parsing, formatting and calendar arithmetic as Column expressions."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

COMPACT = "yyyyMMdd"
ISO = "yyyy-MM-dd"


def parse_compact(text: Column) -> Column:
    """``yyyyMMdd`` text, whole text, real calendar day; else NULL."""
    return F.when(text.rlike(r"^[0-9]{8}$"), F.try_to_date(text, COMPACT))


def parse_iso(text: Column) -> Column:
    """``yyyy-MM-dd`` text, whole text, real calendar day; else NULL."""
    return F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(text, ISO))


def parse_day_text(text: Column) -> Column:
    """A stored date text in either spelling; NULL, ``None`` and anything
    else give NULL."""
    return F.coalesce(parse_compact(text), parse_iso(text))


def day_spellings(day: _dt.date) -> list[str]:
    """The two text spellings of ``day`` found in stored tables.  Used as a
    pushed-down prefilter before the text is parsed."""
    return [day.strftime("%Y%m%d"), day.isoformat()]


def compact_text(day: Column) -> Column:
    return F.date_format(day, COMPACT)


def iso_text(day: Column) -> Column:
    return F.date_format(day, ISO)


def month_bound(as_of: _dt.date) -> _dt.date:
    """The trailing-month lower bound: add a day first, then go back one
    calendar month, clamped to the month's last day."""
    nxt = as_of + _dt.timedelta(days=1)
    year, month = (nxt.year, nxt.month - 1) if nxt.month > 1 else (nxt.year - 1, 12)
    last = (_dt.date(year + (month // 12), month % 12 + 1, 1) - _dt.timedelta(days=1)).day
    return _dt.date(year, month, min(nxt.day, last))


def date_spine(start: Column, end: Column) -> Column:
    """Every day from ``start`` through ``end``; empty when reversed or when
    either end is NULL."""
    return F.when(
        start.isNotNull() & end.isNotNull() & (start <= end),
        F.sequence(start, end, F.expr("INTERVAL 1 DAY")),
    ).otherwise(F.array().cast("array<date>"))



def compact_day(text: str) -> _dt.date | None:
    """The day that eight ASCII digits spell, if it exists."""
    if len(text) != 8 or not (text.isascii() and text.isdigit()):
        return None
    try:
        return _dt.date(int(text[:4]), int(text[4:6]), int(text[6:]))
    except ValueError:
        return None
