"""Sets of batch dates encoded as bitmasks, so one row represents about a month of daily rows.

Dates are bucketed into 32-day periods, and a mask has one bit per day of its ``period``.
Joins and shuffles then process one row per job and period instead of one per date, and set
operations become bitwise operations: ``complete & ~launched`` gives the dates that are ready.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PERIOD_DAYS = 32

# SQL for the period of a row's ``batch_date``, and for a mask with only that date's bit set.
PERIOD_SQL = f"int(floor(unix_date(batch_date) / {PERIOD_DAYS}))"
DATE_BIT_SQL = f"shiftleft(1L, pmod(unix_date(batch_date), {PERIOD_DAYS}))"


def pack_dates(
    df: DataFrame, keys: Sequence[str], **conditions: Column | bool
) -> DataFrame:
    """Group by key and period, building for each named condition a bitmask of dates with a matching row."""
    date_bit = F.expr(DATE_BIT_SQL)
    masks = [
        F.bit_or(F.when(F.lit(condition), date_bit).otherwise(0)).alias(name)
        for name, condition in conditions.items()
    ]
    return df.groupBy(*keys, F.expr(PERIOD_SQL).alias("period")).agg(*masks)


def unpack_dates(periods: DataFrame, mask_sql: str) -> DataFrame:
    """Explode each row into one row per ``batch_date`` in the bitmask expression ``mask_sql``."""
    return (
        periods.selectExpr("*", f"explode(sequence(0, {PERIOD_DAYS - 1})) AS day_no")
        .filter(f"bit_get({mask_sql}, day_no) = 1")
        .selectExpr(
            "* EXCEPT (day_no)", f"{_date_at_offset_sql('day_no')} AS batch_date"
        )
    )


def has_date_sql(mask_sql: str) -> str:
    """Return a SQL predicate that checks whether a bitmask contains the row's ``batch_date``."""
    return f"(({mask_sql}) & {DATE_BIT_SQL} <> 0)"


def first_date(mask_sql: str) -> str:
    """Return SQL that evaluates to the earliest date in a bitmask, or null if the mask is empty."""
    trailing_zeros_sql = f"bit_count((({mask_sql}) - 1) & ~({mask_sql}))"
    return f"if(({mask_sql}) = 0, NULL, {_date_at_offset_sql(trailing_zeros_sql)})"


def drop_earlier_dates_sql(mask_sql: str) -> str:
    """Return SQL that clears the bits for dates before the row's ``batch_date``."""
    return f"({mask_sql}) & ~({DATE_BIT_SQL} - 1)"


def _date_at_offset_sql(offset_sql: str) -> str:
    return f"date_from_unix_date(period * {PERIOD_DAYS} + {offset_sql})"
