"""Strict parsers for dates, timestamps and HHMM times, and date arithmetic in UTC."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 3_600
DAY = 86_400

# Epoch seconds of 10000-01-01, the exclusive upper bound for four-digit years.
MAX_EPOCH_SECONDS = 253_402_300_800
# Ordinal of 1970-01-01, where 0001-01-01 is day 1.
EPOCH_ORDINAL = 719_163

_YEAR = r"(?!0000)\d{4}"
_TIME_12 = r"(?:0[1-9]|1[0-2]):[0-5]\d:[0-5]\d [AP]M"
_TIME_24 = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_MONTH_FIRST = rf"^\d\d/\d\d/{_YEAR} {_TIME_12}\z"
_YEAR_FIRST = rf"^{_YEAR}-\d\d-\d\d(?: {_TIME_24})?\z"
_ISO_TIME = rf"^{_YEAR}-\d\d-\d\d[T ]{_TIME_24}(?:\.\d{{1,6}})?(?:Z|[+-]\d\d:\d\d)?\z"


def parse_date_text(text: Column) -> Column:
    """Parse `MM/dd/yyyy hh:mm:ss AM`, `yyyy-MM-dd HH:mm:ss` or `yyyy-MM-dd` as UTC. Return null for other input.

    Every scan of the historical data parses two dates per row, and substring slicing is much faster than a formatter.
    """
    reordered = F.concat_ws(
        "-", text.substr(7, 4), text.substr(1, 2), text.substr(4, 2)
    )
    iso_date = F.when(text.rlike(_MONTH_FIRST), reordered).when(
        text.rlike(_YEAR_FIRST), text.substr(1, 10)
    )
    return F.timestamp_seconds(
        F.unix_date(iso_date.try_cast("date")).cast("long") * DAY + _time_of_day(text)
    )


def _time_of_day(text: Column) -> Column:
    """Return seconds since midnight. The time component has the same offset in both date formats."""
    hour, minute, second = (
        text.substr(start, 2).try_cast("int") for start in (12, 15, 18)
    )
    is_pm = text.endswith("PM").cast("int")
    hour = hour % F.when(text.endswith("M"), 12).otherwise(24) + 12 * is_pm
    is_midnight = text.endswith("12:00:00 AM") | (F.octet_length(text) == 10)
    return F.when(is_midnight, 0).otherwise(hour * HOUR + minute * MINUTE + second)


def parse_iso_time(text: Column) -> Column:
    """Parse an ISO timestamp with up to six fractional digits, defaulting to UTC. Return null for other input."""
    has_zone = text.endswith("Z") | text.substr(-6, 1).isin("+", "-")
    zoned_text = F.when(has_zone, text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(_ISO_TIME), zoned_text.try_cast("timestamp"))


def parse_epoch_text(text: Column) -> Column:
    """Losslessly parse epoch seconds with up to six fractional digits. Return null outside the years 1970 to 9999."""
    seconds = text.try_cast("decimal(18,6)")
    return F.when(
        text.rlike(r"^\d+(?:\.\d{1,6})?\z") & (seconds < MAX_EPOCH_SECONDS),
        F.timestamp_seconds(seconds),
    )


def format_epoch_text(timestamp: Column) -> Column:
    """Format a timestamp from 1970 onward as epoch seconds with the fewest fractional digits needed (at least one)."""
    micros = F.unix_micros(timestamp) % 1_000_000
    fraction = F.when(micros == 0, "0").otherwise(
        F.rtrim(F.lpad(micros.cast("string"), 6, "0"), F.lit("0"))
    )
    return F.concat(F.unix_seconds(timestamp).cast("string"), F.lit("."), fraction)


def is_valid_epoch(ticks: Column, per_second: int = 1) -> Column:
    """Return whether an epoch value is in the years 1970 to 9999. Catches values sent in a finer unit than expected."""
    return (ticks >= 0) & (ticks < MAX_EPOCH_SECONDS * per_second)


def parse_clock(hhmm: Column) -> Column:
    """Pad or truncate an HHMM value to four characters and cast to int: 930 -> 930, 12345 -> 1234, -5 -> null."""
    return F.when(hhmm.between(0, 9999), hhmm).otherwise(
        F.lpad(hhmm.cast("string"), 4, "0").try_cast("int")
    )


def clock_hour(hhmm: Column) -> Column:
    """Extract the hour from an HHMM value."""
    return (hhmm / 100).cast("int")


def clock_seconds(hhmm: Column) -> Column:
    """Convert an HHMM value to seconds since midnight. Out-of-range values such as 1275 or 2400 roll over."""
    return clock_hour(hhmm) * HOUR + F.abs(hhmm) % 100 * MINUTE


def utc_clock(timestamp: Column) -> Column:
    """Return a timestamp's UTC time of day as an HHMM value."""
    minutes = (F.pmod(F.unix_seconds(timestamp), F.lit(DAY)) / MINUTE).cast("int")
    return (minutes / 60).cast("int") * 100 + minutes % 60


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(timestamp) / DAY).cast("int"))


def utc_midnight(date: Column) -> Column:
    """Return the timestamp of midnight UTC on the given date."""
    return F.timestamp_seconds(F.unix_date(date).cast("long") * DAY)


def floor_time(timestamp: Column, interval_seconds: int) -> Column:
    """Round a timestamp down to the start of its epoch-aligned interval."""
    return F.timestamp_seconds(
        F.floor(F.unix_seconds(timestamp) / interval_seconds) * interval_seconds
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return `end` minus `start` in seconds, with microsecond precision."""
    return (F.unix_micros(end) - F.unix_micros(start)) / 1_000_000


def day_ordinal(date: Column) -> Column:
    """Return the ordinal of a date, where 0001-01-01 is day 1."""
    return F.unix_date(date) + EPOCH_ORDINAL
