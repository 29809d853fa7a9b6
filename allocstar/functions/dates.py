"""Date and time columns: wall clocks, day ids and period ids.

All helpers are independent of the session time zone: instants are turned into
UTC wall-clock values by arithmetic on a ``TIMESTAMP_NTZ`` epoch and then moved
to the wanted zone with ``convert_timezone``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NTZ_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"

# Local time zone of the allocations warehouse.
DEFAULT_TZ = "America/New_York"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_wall_clock(ts) -> Column:
    """An instant (TIMESTAMP) as its UTC wall-clock TIMESTAMP_NTZ."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(_col(ts)), F.expr(NTZ_EPOCH))


def local_wall_clock(ts, tz: str = DEFAULT_TZ) -> Column:
    """An instant as the wall-clock time of zone ``tz`` (TIMESTAMP_NTZ)."""
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc_wall_clock(ts))


def epoch_seconds_wall_clock(seconds) -> Column:
    """Epoch seconds as a UTC wall-clock TIMESTAMP_NTZ."""
    return F.timestamp_add("SECOND", _col(seconds).cast("bigint"), F.expr(NTZ_EPOCH))


def day_id(d) -> Column:
    """``year * 100000 + day of year``: ordered, not contiguous."""
    d = _col(d)
    return (F.year(d) * 100000 + F.dayofyear(d)).cast("int")


def month_id(d) -> Column:
    d = _col(d)
    return (F.year(d) * 100000 + F.month(d)).cast("int")


def quarter_id(d) -> Column:
    d = _col(d)
    return (F.year(d) * 100000 + F.quarter(d)).cast("int")


def year_id(d) -> Column:
    return (F.year(_col(d)) * 100000).cast("int")


PERIOD_UNITS = ("day", "month", "quarter", "year")


def period_id(d, unit: str) -> Column:
    """Period id of a date: day id, or ``year * 100000 + ordinal`` (0 for years)."""
    if unit == "day":
        return day_id(d)
    if unit == "month":
        return month_id(d)
    if unit == "quarter":
        return quarter_id(d)
    if unit == "year":
        return year_id(d)
    raise ValueError(f"unknown period unit {unit!r}")


def date_of_day_id(did) -> Column:
    """The calendar date behind a day id."""
    did = _col(did)
    year = F.floor(did / 100000).cast("int")
    doy = F.pmod(did, F.lit(100000)).cast("int")
    return F.date_add(F.make_date(year, F.lit(1), F.lit(1)), doy - 1)


def parse_wall_clock(text) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ss`` text as a wall-clock TIMESTAMP_NTZ.

    ``Unknown``, ``None`` and any other text that is not a valid date-time give null.
    """
    text = _col(text)
    return F.when(
        text.rlike(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}$"), text.try_cast("timestamp_ntz")
    )


def parse_instant(text) -> Column:
    """ISO date-time with ``Z`` or an offset, seconds optional; zone-less text is UTC.

    Returns an instant (TIMESTAMP); unparseable text gives null.
    """
    t = F.trim(_col(text))
    zoned = F.when(
        t.rlike(r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}(:\d{2}(\.\d+)?)?$"), F.concat(t, F.lit("Z"))
    ).otherwise(t)
    iso = F.regexp_replace(zoned, " ", "T")
    patterns = [
        "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
        "yyyy-MM-dd'T'HH:mm:ss.SSSXXX",
        "yyyy-MM-dd'T'HH:mm:ssXXX",
        "yyyy-MM-dd'T'HH:mmXXX",
        "yyyy-MM-dd'T'HH:mm:ssXX",
        "yyyy-MM-dd'T'HH:mmXX",
        "yyyy-MM-dd'T'HH:mm:ssX",
        "yyyy-MM-dd'T'HH:mmX",
    ]
    return F.coalesce(*[F.try_to_timestamp(iso, F.lit(p)) for p in patterns])
