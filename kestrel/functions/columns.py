"""Column expressions shared by the jobs. All are built-in Spark expressions (codegen-friendly)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def cents(c: Column | str) -> Column:
    """Money in EUR as whole cents (BIGINT); rounding half away from zero."""
    return F.round(_col(c) * 100).cast("bigint")


def norm_lower(c: Column | str) -> Column:
    """Trimmed, lower-cased code, for columns whose case and padding vary in the feed."""
    return F.lower(F.trim(_col(c)))


def norm_upper(c: Column | str) -> Column:
    return F.upper(F.trim(_col(c)))


def ntz(literal: str) -> Column:
    """A TIMESTAMP_NTZ literal such as ``ntz('2026-01-01 00:00:00')``."""
    return F.lit(literal).cast("timestamp_ntz")


def month_start(c: Column | str) -> Column:
    """First day (DATE) of the calendar month of a timestamp."""
    return F.trunc(F.to_date(_col(c)), "month")


def micros_between(earlier: Column | str, later: Column | str) -> Column:
    """``later - earlier`` in microseconds (BIGINT), independent of the session time zone."""
    return F.timestamp_diff("MICROSECOND", _col(earlier), _col(later))


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """``later - earlier`` in seconds as a double, microsecond exact."""
    return micros_between(earlier, later) / F.lit(1e6)


def floor_days_between(later: Column | str, earlier: Column | str) -> Column:
    """Whole days (floor) from ``earlier`` to ``later``."""
    return F.floor(micros_between(earlier, later) / F.lit(86_400_000_000)).cast("int")


def hour_start(c: Column | str) -> Column:
    """A wall-clock timestamp truncated to its hour, without any time-zone conversion."""
    c = _col(c)
    return F.make_timestamp_ntz(
        F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0)
    )


def or_unknown(c: Column | str) -> Column:
    return F.coalesce(_col(c), F.lit("UNKNOWN"))


def safe_ratio(num: Column, den: Column) -> Column:
    """``num / den`` as double, null when the denominator is 0 or null."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
