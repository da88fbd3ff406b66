"""Column expressions used inside the operators.

Everything here builds on ``pyspark.sql.functions`` so it stays inside
whole-stage code generation; nothing calls back into Python.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from convene.schema import ROLE_NAMES

# Leading or trailing white space, Unicode separators included.
_EDGE_SPACE = r"^[\s\p{Z}]+|[\s\p{Z}]+$"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: str | Column) -> Column:
    """Remove surrounding white space (tabs, new lines, Unicode spaces)."""
    return F.regexp_replace(col(c), _EDGE_SPACE, "")


def folded(c: str | Column) -> Column:
    """Text with surrounding space removed and case folded, for loose matching."""
    return F.lower(strip(c))


def is_word(c: str | Column, word: str) -> Column:
    """True when a status column holds ``word``, ignoring case and surrounding space."""
    return folded(c) == F.lit(word.lower())


def is_word_in(c: str | Column, words: list[str]) -> Column:
    return folded(c).isin([w.lower() for w in words])


def null_safe_bool(c: Column) -> Column:
    """A predicate where NULL counts as false."""
    return F.coalesce(c, F.lit(False))


def as_timestamp(value: str | _dt.datetime) -> Column:
    """A wall-clock timestamp literal (no zone), independent of the session and OS zones."""
    if isinstance(value, _dt.datetime):
        value = value.isoformat(sep=" ")
    return F.lit(value).cast("timestamp_ntz")


def as_date(value: str | _dt.date | _dt.datetime) -> Column:
    if isinstance(value, _dt.datetime):
        value = value.date()
    if isinstance(value, _dt.date):
        value = value.isoformat()
    return F.lit(value[:10]).cast("date")


def wall_clock_instant(c: str | Column) -> Column:
    """A wall-clock timestamp as the instant with the same UTC reading, whatever the session zone.

    Event-time operators (watermarks, time windows) need an instant; reading
    the wall clock as UTC keeps one-day windows aligned to calendar days.
    Fractions of a second are dropped.
    """
    ts = col(c)
    days = F.unix_date(F.to_date(ts)).cast("long")
    secs = F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)
    return F.timestamp_seconds(days * 86400 + secs.cast("long"))


def instant_day(c: str | Column) -> Column:
    """The UTC calendar day of an instant, whatever the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(col(c)) / 86400).cast("int"))


def role_name(role_id: str | Column) -> Column:
    """Role name for role ids 1-5, null for any other id."""
    return _role_case(col(role_id))


def _role_case(rid: Column) -> Column:
    expr = None
    for i, name in enumerate(ROLE_NAMES, start=1):
        expr = F.when(rid == i, F.lit(name)) if expr is None else expr.when(rid == i, F.lit(name))
    return expr


DEFAULT_STAY_DAYS = 3


def default_checkout(check_in: str | Column, days: int = DEFAULT_STAY_DAYS) -> Column:
    """Scheduled check-out when none is given: the check-in date plus a default stay."""
    return F.date_add(col(check_in), days)


def hours_between(start: str | Column, end: str | Column) -> Column:
    """Length in hours of a booking held as seconds since midnight."""
    return (col(end) - col(start)).cast("double") / F.lit(3600.0)


def overlaps(s1: Column, e1: Column, s2: Column, e2: Column, mode: str) -> Column:
    """Interval tests used by the scheduling rules.

    ``closed``: ``s1 <= e2 and s2 <= e1`` (back-to-back bookings clash);
    ``half_open``: ``s1 < e2 and s2 < e1``;
    ``endpoint``: ``s1`` or ``e1`` lies within ``[s2, e2]``.
    """
    if mode == "closed":
        return (s1 <= e2) & (s2 <= e1)
    if mode == "half_open":
        return (s1 < e2) & (s2 < e1)
    if mode == "endpoint":
        return s1.between(s2, e2) | e1.between(s2, e2)
    raise ValueError(f"unknown overlap mode {mode!r}")


def valid_rubric(prefix: str = "") -> Column:
    """All three rubric parts lie in 0-100 inclusive."""
    parts = ["TechnicalScore", "PresentationScore", "InnovationScore"]
    cond = None
    for p in parts:
        c = F.col(prefix + p).between(0, 100)
        cond = c if cond is None else cond & c
    return null_safe_bool(cond)


def clock_label(hour: str | Column) -> Column:
    """``HH:00`` label for an hour of the day."""
    return F.format_string("%02d:00", col(hour))


def money_sum(c: str | Column) -> Column:
    """Exact decimal sum widened to decimal(20,2)."""
    return F.sum(col(c)).cast("decimal(20,2)")


__all__ = [
    "col", "strip", "folded", "is_word", "is_word_in", "null_safe_bool", "as_timestamp",
    "as_date", "wall_clock_instant", "instant_day", "role_name", "default_checkout", "DEFAULT_STAY_DAYS", "hours_between", "overlaps", "valid_rubric", "clock_label",
    "money_sum",
]
