"""Event-time helpers that do not depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The log's time text: four-digit year, two-digit fields, '.' and 1 to 3 fraction digits.
_LOG_TIME_SHAPE = r"\A\d{4}-\d{2}-\d{2}/\d{2}:\d{2}:\d{2}\.\d{1,3}\z"
_LOG_TIME_PARSE_FORMAT = "yyyy-MM-dd/HH:mm:ss.SSSXXX"

_MICROS_PER_SECOND = 1_000_000
_MICROS_PER_HOUR = 3_600 * _MICROS_PER_SECOND
_MICROS_PER_DAY = 24 * _MICROS_PER_HOUR


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_log_timestamp(text, precision: str = "millis") -> Column:
    """Read ``yyyy-MM-dd/HH:mm:ss.SSS`` as a UTC instant; NULL for any other text.

    A 1 to 3 digit fraction is kept to the millisecond ('.6' is 600 ms). ISO
    forms, a missing fraction, trailing text and impossible dates give NULL
    and never fail the job. The explicit ``+00:00`` offset pins UTC whatever
    the session time zone is. ``precision="seconds"`` drops the fraction.
    """
    text = _col(text)
    parsed = F.when(
        text.rlike(_LOG_TIME_SHAPE),
        F.try_to_timestamp(F.concat(text, F.lit("+00:00")), F.lit(_LOG_TIME_PARSE_FORMAT)),
    )
    if precision == "seconds":
        return truncate_to_second(parsed)
    if precision != "millis":
        raise ValueError(f"precision must be 'millis' or 'seconds', not {precision!r}")
    return parsed


def _floor_micros(ts, unit: int) -> Column:
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(unit)))


def truncate_to_second(ts) -> Column:
    """Cut a timestamp down to the whole second (the fraction is dropped)."""
    return _floor_micros(ts, _MICROS_PER_SECOND)


def hour_start(ts) -> Column:
    """Start of the UTC hour holding ``ts``."""
    return _floor_micros(ts, _MICROS_PER_HOUR)


def utc_date(ts) -> Column:
    """Calendar date of ``ts`` in UTC."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)
