"""Event-time parsing, formatting and the UTC calendar.

Date and hour are computed from epoch microseconds, so they are UTC whatever
the session time zone is.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 date and time with an optional fraction of up to six digits and an
# offset of Z or +hh:mm / -hh:mm. Text of any other shape parses to null.
ISO_EVENT_TIME = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})\z"

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_event_time(ts) -> Column:
    """ISO-8601 text to a timestamp (an instant); null rather than an error.

    The offset is applied, so ``2024-01-01T01:30:00.123456+02:00`` is the
    instant 2023-12-31 23:30:00.123456 UTC. Surrounding white space is not
    trimmed, and impossible dates such as 30 February give null.
    """
    text = _col(ts)
    return F.when(text.rlike(ISO_EVENT_TIME), text.try_cast("timestamp"))


def utc_date(ts) -> Column:
    """UTC calendar date of a timestamp."""
    micros = F.unix_micros(_col(ts))
    days = (micros - F.pmod(micros, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)
    return F.date_from_unix_date(days.cast("int"))


def utc_hour_of_day(ts) -> Column:
    """UTC hour of a timestamp as two digits, '00' to '23'."""
    micros = F.unix_micros(_col(ts))
    hour = F.floor(F.pmod(micros, F.lit(MICROS_PER_DAY)) / F.lit(MICROS_PER_HOUR))
    return F.lpad(hour.cast("string"), 2, "0")


def truncate_to_utc_hour(ts) -> Column:
    """The timestamp cut down to the start of its UTC hour."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_HOUR)))


def activity_day(response_ts, prompt_ts) -> Column:
    """The day a request counts on: its response's UTC date, else its prompt's."""
    return utc_date(F.coalesce(_col(response_ts), _col(prompt_ts)))


def arrival_date(at=None) -> Column:
    """UTC date a row lands under; ``at`` defaults to the current time."""
    return utc_date(F.current_timestamp() if at is None else _col(at))


def arrival_hour(at=None) -> Column:
    """UTC hour a row lands under, two digits; ``at`` defaults to now."""
    return utc_hour_of_day(F.current_timestamp() if at is None else _col(at))


def format_event_time(ts) -> Column:
    """Timestamp to ``yyyy-MM-ddTHH:mm:ss.ffffff+00:00`` in UTC.

    All six fraction digits are always written. The parts come from epoch
    microseconds, so the text does not depend on the session zone or on its
    clock changes.
    """
    micros = F.pmod(F.unix_micros(_col(ts)), F.lit(MICROS_PER_HOUR))
    part = lambda unit, size, digits: F.lpad(
        F.pmod(F.floor(micros / F.lit(unit)), F.lit(size)).cast("string"), digits, "0")
    return F.concat(
        F.date_format(utc_date(ts), "yyyy-MM-dd"), F.lit("T"), utc_hour_of_day(ts), F.lit(":"),
        part(60_000_000, 60, 2), F.lit(":"), part(1_000_000, 60, 2), F.lit("."),
        part(1, 1_000_000, 6), F.lit("+00:00"))
