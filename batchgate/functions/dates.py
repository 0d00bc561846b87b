"""Business dates, elapsed time and SLA deadlines."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_DAY = 86_400
MICROS_PER_DAY = SECONDS_PER_DAY * MICROS_PER_SECOND

# SLA times are Japan Standard Time (a fixed +09:00) and default to 09:00.
SLA_UTC_OFFSET_HOURS = 9
DEFAULT_SLA_HOUR = 9
DEFAULT_SLA_MINUTE = 0

_ISO_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def floor_div(value: Column, divisor: int) -> Column:
    """Divide integers, rounding towards negative infinity, with full 64-bit precision."""
    return F.call_function("div", value - F.pmod(value, divisor), F.lit(divisor))


def parse_iso_date(text: Column) -> Column:
    """Parse a strict ``YYYY-MM-DD`` date, or return null. A plain cast also accepts ``2024-3``."""
    return F.when(text.rlike(_ISO_DATE), text.try_cast("date"))


def format_iso_date(date_col: Column) -> Column:
    """Format a date as ``YYYY-MM-DD``."""
    return date_col.cast("string")


def is_in_dates(dates: Iterable[date], column: str = "batch_date") -> Column:
    """Check whether a column's value is in ``dates``. SQL literals, unlike ``isin``, support any year."""
    literals = ", ".join(f"DATE '{day.isoformat()}'" for day in sorted(dates))
    return F.expr(f"{column} IN ({literals})" if literals else "false")


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        floor_div(F.unix_micros(timestamp), MICROS_PER_DAY).cast("int")
    )


def utc_midnight_plus_seconds(date_col: str, seconds: str | int = 0) -> Column:
    """Return 00:00 UTC on ``date_col`` plus ``seconds``, which is a column name or an integer."""
    return F.expr(
        f"timestamp_seconds(unix_date({date_col}) * {SECONDS_PER_DAY}L + {seconds})"
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds elapsed from ``start`` to ``end``, rounded down."""
    return floor_div(F.unix_micros(end) - F.unix_micros(start), MICROS_PER_SECOND)


def sla_seconds() -> Column:
    """Return a manifest row's SLA deadline as seconds after 00:00 UTC on the business date.

    The deadline falls on the day after the business date. An invalid hour or minute returns null.
    """
    hour = f"coalesce(sla_hour_jst, {DEFAULT_SLA_HOUR})"
    minute = f"coalesce(sla_minute_jst, {DEFAULT_SLA_MINUTE})"
    return F.expr(
        f"CASE WHEN {hour} BETWEEN 0 AND 23 AND {minute} BETWEEN 0 AND 59"
        f" THEN {SECONDS_PER_DAY} + ({hour} - {SLA_UTC_OFFSET_HOURS}) * 3600 + {minute} * 60 END"
    )


def batch_deadline() -> Column:
    """Compute the SLA deadline from a row's ``batch_date`` and its job's ``sla_seconds``."""
    return utc_midnight_plus_seconds("batch_date", "sla_seconds")
