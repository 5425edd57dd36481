"""Column expressions shared by the jobs: exact ratios, names, calendar keys and lateness."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(num: Column | str, den: Column | str, places: int, num_scale: int = 0,
          den_scale: int = 0, precision: int = 18) -> Column:
    """``num / den`` rounded half away from zero to ``places`` decimals, exactly.

    ``num`` and ``den`` are integers or decimals with at most ``num_scale`` and
    ``den_scale`` decimals.  Both are turned into whole decimals and divided
    without intermediate rounding that could shift a half.  The
    result is NULL when ``den`` is 0 or NULL.
    """
    n = (_col(num) * F.lit(10 ** num_scale)).cast("decimal(28,0)")
    d = (_col(den) * F.lit(10 ** den_scale)).cast("decimal(28,0)")
    big_n = (n * F.lit(Decimal(10 ** (places + den_scale)))).cast("decimal(36,0)")
    big_d = (d * F.lit(Decimal(10 ** num_scale))).cast("decimal(36,0)")
    quotient = F.call_function("div", F.abs(big_n) + F.abs(big_n) + big_d, big_d + big_d)
    signed = F.when(big_n < 0, -quotient).otherwise(quotient)
    unit = F.lit(Decimal(1).scaleb(-places)) if places > 0 else F.lit(1)
    value = (signed.cast(f"decimal({precision},0)") * unit).cast(f"decimal({precision},{places})")
    return F.when(d > 0, value)


def pct(part: Column | str, whole: Column | str, places: int = 1, part_scale: int = 0,
        whole_scale: int = 0, precision: int = 5) -> Column:
    """``100 * part / whole`` rounded half away from zero, NULL when ``whole`` is 0."""
    return ratio(_col(part) * F.lit(100), whole, places, part_scale, whole_scale, precision)


def full_name(first: str = "first_name", last: str = "last_name") -> Column:
    """First name, one space, last name, exactly as stored."""
    return F.concat(F.col(first), F.lit(" "), F.col(last))


def month_key(ts: Column | str) -> Column:
    """Calendar month of a timestamp as ``yyyy-MM`` text."""
    return F.date_format(_col(ts), "yyyy-MM")


def day_name(ts: Column | str) -> Column:
    """Full English day name of a timestamp, ``Monday`` .. ``Sunday``."""
    return F.date_format(_col(ts), "EEEE")


def days_kept(rental_date: Column | str = "rental_date", return_date: Column | str = "return_date") -> Column:
    """Calendar days between the dates of checkout and return (times of day ignored)."""
    return F.datediff(F.to_date(_col(return_date)), F.to_date(_col(rental_date)))


def is_late(rental_date: Column | str = "rental_date", return_date: Column | str = "return_date",
            duration: Column | str = "rental_duration") -> Column:
    """True when a returned rental was kept longer than its allowed days; false otherwise."""
    late = days_kept(rental_date, return_date) > _col(duration)
    return F.coalesce(late, F.lit(False))


def late_days(rental_date: Column | str = "rental_date", return_date: Column | str = "return_date",
              duration: Column | str = "rental_duration") -> Column:
    """Days beyond the allowed duration, 0 when on time or not returned."""
    over = days_kept(rental_date, return_date) - _col(duration)
    return F.coalesce(F.greatest(over, F.lit(0)), F.lit(0))


def money(c: Column | str, precision: int = 18) -> Column:
    """Cast a money column to ``decimal(precision, 2)``."""
    return _col(c).cast(f"decimal({precision},2)")


def _naive_utc(value: dt.datetime) -> dt.datetime:
    if value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value


def ntz_literal(value) -> Column:
    """A wall-clock (``timestamp_ntz``) literal, independent of any time zone."""
    if isinstance(value, dt.datetime):
        text = value.replace(tzinfo=None).isoformat(sep=" ", timespec="microseconds")
    elif isinstance(value, dt.date):
        text = f"{value.isoformat()} 00:00:00"
    else:
        text = str(value)
    return F.lit(text).cast("timestamp_ntz")


def utc_literal(value) -> Column:
    """A ``timestamp`` literal: aware datetimes keep their instant, naive ones
    are read as UTC wall-clock time, whatever the session time zone."""
    if isinstance(value, dt.datetime):
        text = _naive_utc(value).isoformat(timespec="microseconds")
    elif isinstance(value, dt.date):
        text = f"{value.isoformat()}T00:00:00"
    else:
        text = str(value).replace(" ", "T")
    return F.lit(text + "Z").cast("timestamp")


def ntz_micros(ts: Column | str) -> Column:
    """Microseconds of a wall-clock timestamp since 1970, untouched by any time zone."""
    t = _col(ts)
    day = F.datediff(F.to_date(t), F.lit("1970-01-01").cast("date")).cast("long")
    seconds = (day * 24 + F.hour(t)) * 3600 + F.minute(t) * 60
    return seconds * 1_000_000 + (F.extract(F.lit("SECOND"), t) * 1_000_000).cast("long")


def ntz_as_utc(c: Column | str) -> Column:
    """Read a wall-clock timestamp as UTC time, whatever the session time zone."""
    return F.concat(_col(c).cast("timestamp_ntz").cast("string"), F.lit("Z")).cast("timestamp")
