"""Column functions for event times.

All times are handled in UTC. Text times arrive as ``yyyy-MM-dd HH:mm:ss`` with an
optional fraction of up to seven digits; anything else is treated as missing rather
than failing the job. Epoch values are 64-bit seconds, so years after 2038 survive.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shape of a valid text time: date, a single space, time, optional 1-7 digit fraction.
# ``\z`` anchors at the very end (``$`` would also accept a trailing line break).
TEXT_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,7})?\z"

# 2018-01-01 12:00:00 UTC: the calendar dimension starts here.
CALENDAR_FLOOR = 1514808000

# Range of epoch seconds a Spark timestamp can hold (years 0001 to 9999).
MIN_EPOCH_SECONDS = -62135596800
MAX_EPOCH_SECONDS = 253402300799

# Three-letter weekday labels, Monday first.
WEEKDAYS = ["Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun"]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def text_to_datetime(text: Column | str) -> Column:
    """Parse a text time as UTC, truncated to the whole second; NULL when invalid.

    The fraction is cut, never rounded, so ``.9999999`` stays in the same second.
    Impossible dates (``2019-02-30``) and hours (``24:00:00``) give NULL.
    """
    t = _col(text)
    # A cast reads this shape several times faster than a formatter with a pattern.
    return F.when(t.rlike(TEXT_TIME_PATTERN), F.substring(t, 1, 19).try_cast("timestamp"))


def epoch_seconds(ts: Column | str) -> Column:
    """Whole epoch seconds of a timestamp (NULL stays NULL)."""
    return F.unix_seconds(_col(ts))


def unix_to_seconds(value: Column | str, unit: str = "s") -> Column:
    """Epoch number in ``unit`` ('s' or 'ms') to epoch seconds, truncating toward zero."""
    v = _col(value).cast("long")
    if unit == "s":
        return v
    if unit == "ms":
        return F.call_function("div", v, F.lit(1000))
    raise ValueError(f"unknown epoch unit {unit!r}; use 's' or 'ms'")


def seconds_to_datetime(seconds: Column | str) -> Column:
    """Epoch seconds to a UTC timestamp; NULL outside the representable range."""
    s = _col(seconds)
    return F.when(s.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS), F.timestamp_seconds(s))


def in_calendar(seconds: Column | str, floor: int = CALENDAR_FLOOR) -> Column:
    """True when a valid event second belongs to the calendar dimension.

    The calendar holds every valid second seen in any feed from ``floor`` on, and every
    fact second comes from those feeds, so membership is this range test. Reports use
    it instead of joining the calendar, which saves a shuffle over the whole fact.
    """
    s = _col(seconds)
    return s.between(F.lit(floor), F.lit(MAX_EPOCH_SECONDS))


def calendar_parts(seconds: Column | str) -> dict[str, Column]:
    """UTC hour, day, ISO week, month, year and weekday label of epoch seconds."""
    date, of_day = utc_date(seconds), F.pmod(_col(seconds), F.lit(86400))
    return {
        "hour": F.when(date.isNotNull(), F.floor(of_day / 3600).cast("int")),
        "day": F.dayofmonth(date),
        "week": F.weekofyear(date),
        "month": F.month(date),
        "year": F.year(date),
        "weekday": F.get(F.array(*[F.lit(d) for d in WEEKDAYS]), F.weekday(date)),
    }


def year_month_label(year: Column | str, month: Column | str) -> Column:
    """Unpadded 'year-month' label such as '2019-3'."""
    return F.concat(_col(year).cast("string"), F.lit("-"), _col(month).cast("string"))


def utc_date(seconds: Column | str) -> Column:
    """UTC calendar date of epoch seconds; NULL outside the representable range."""
    s = _col(seconds)
    # Counting days is several times faster than reading a timestamp in a time zone.
    return F.when(s.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS), F.date_from_unix_date(F.floor(s / 86400).cast("int")))
