"""Parsing, bucketing and formatting of wall-clock timestamps.

A string parses only if it fully matches the expected format and is a valid date and time; anything else
yields null. The session time zone is never used, so daylight-saving gaps do not shift values.
"""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_from_unix_date,
    date_sub,
    datediff,
    get,
    hour,
    lit,
    minute,
    regexp_replace,
    replace,
    sequence,
    substring,
    substring_index,
    transform,
    trunc,
    unix_date,
    weekday,
    when,
)

from caretally.functions.arguments import ColumnOrName, as_column
from caretally.vocabulary import UNSCHEDULED, WEEKDAYS

# Days since the last visit at which a palliative patient becomes due and overdue.
DUE_DAYS = 20
OVERDUE_DAYS = 30

_SECONDS_PER_DAY = 86_400
_YEAR = r"(?!0000)\d{4}"
_HOUR = r"(?:[01]?\d|2[0-3])"
_MINUTE = r"[0-5]?\d"
_ISO_DATE_PATTERN = rf"\A{_YEAR}-\d\d?-\d\d?\z"
_STRICT_TIMESTAMP_PATTERN = rf"\A\d\d?\.\d\d?\.{_YEAR} {_HOUR}:{_MINUTE}:{_MINUTE}\z"
_LENIENT_TIMESTAMP_PATTERN = (
    rf"\A\d\d?\.\d\d?\.{_YEAR}(?: {_HOUR}:{_MINUTE}(?::{_MINUTE})?)?\z"
)


def _parse_day_first(text: ColumnOrName, pattern: str, sql_type: str) -> Column:
    """Validate with a regex, reorder to ISO format and cast. Much faster than parsing with a datetime pattern."""
    text, dash = as_column(text), lit("-")
    day = substring_index(text, ".", 1)
    year_and_time = substring_index(text, ".", -1)
    month = substring_index(substring_index(text, ".", 2), ".", -1)
    time_of_day = [] if sql_type == "date" else [substring(year_and_time, 5, 9)]
    iso_text = concat(
        substring(year_and_time, 1, 4), dash, month, dash, day, *time_of_day
    )
    return when(text.rlike(pattern), iso_text.try_cast(sql_type))


def text_time(text: ColumnOrName) -> Column:
    """The time written as ``31.01.2024 09:00:00``; fields other than the year need no padding."""
    return _parse_day_first(text, _STRICT_TIMESTAMP_PATTERN, "timestamp_ntz")


def text_date(text: ColumnOrName) -> Column:
    """Parse the date from a string in the ``text_time`` format."""
    return _parse_day_first(text, _STRICT_TIMESTAMP_PATTERN, "date")


def format_timestamp(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as a string that ``text_time`` can parse."""
    return regexp_replace(
        as_column(timestamp).cast("string"), r"\A(\d+)-(\d+)-(\d+)", "$3.$2.$1"
    )


def iso_date(text: ColumnOrName) -> Column:
    """Parse an ISO date such as ``2024-01-31``."""
    text = as_column(text)
    return when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def loose_time(text: ColumnOrName) -> Column:
    """Parse a day-first date (time and seconds optional) or an ISO date as a timestamp, never month-first."""
    return coalesce(
        _parse_day_first(text, _LENIENT_TIMESTAMP_PATTERN, "timestamp_ntz"),
        iso_date(text).cast("timestamp_ntz"),
    )


def loose_date(text: ColumnOrName) -> Column:
    """Parse the date from a string in any format that ``loose_time`` accepts."""
    return coalesce(
        _parse_day_first(text, _LENIENT_TIMESTAMP_PATTERN, "date"), iso_date(text)
    )


def serial_time(serial: ColumnOrName) -> Column:
    """Convert a spreadsheet serial date (1900 date system) to a timestamp, rounded to the nearest second.

    That system includes the nonexistent 29 February 1900 (serial 60) and ends with the year 9999.
    """
    seconds = F.round(as_column(serial) * _SECONDS_PER_DAY)
    day = seconds / _SECONDS_PER_DAY
    elapsed_seconds = when((day >= 61) & (day < 2_958_466), seconds).when(
        (day >= 1) & (day < 60), seconds + _SECONDS_PER_DAY
    )
    return timestamp_ntz_literal(date(1899, 12, 30)) + elapsed_seconds.cast(
        "long"
    ).cast("interval second")


def timestamp_ntz_literal(value: date | datetime) -> Column:
    """Create a ``timestamp_ntz`` literal. A date is treated as midnight."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of whole wall-clock seconds from ``start`` to ``end``."""
    return (as_column(end) - as_column(start)).cast("long")


def week_start(day: ColumnOrName) -> Column:
    """Truncate a date to the Monday of its week."""
    return trunc(day, "week")


def period_start(run_date: ColumnOrName) -> Column:
    """Return the start of the reporting period: the last Monday strictly before ``run_date``."""
    return week_start(date_sub(run_date, 1))


def date_range(start_date: ColumnOrName, end_date: ColumnOrName) -> Column:
    """Return an array of the dates in an inclusive range. ``end_date`` must not precede ``start_date``."""
    return transform(
        sequence(unix_date(start_date), unix_date(end_date)), date_from_unix_date
    )


def weekday_name(day: ColumnOrName) -> Column:
    """Return the weekday name used in reports, regardless of locale."""
    return get(lit(list(WEEKDAYS)), weekday(day))


def is_unscheduled(slot: ColumnOrName) -> Column:
    """Check whether a slot falls in the first minute of the day, which is how walk-in visits are logged."""
    return (hour(slot) == 0) & (minute(slot) == 0)


def slot_label(slot: ColumnOrName) -> Column:
    """A slot as ``2024-01-16 09:30``; an unscheduled one keeps its date and says so in place of the time."""
    without_seconds = substring_index(as_column(slot).cast("string"), ":", 2)
    return replace(without_seconds, lit("00:00"), lit(UNSCHEDULED))


def recency_band(
    last_visit: ColumnOrName, run_date: date, never: str = "none"
) -> Column:
    """Return ``red`` if a visit is overdue, ``yellow`` if due, otherwise ``none``. Null dates map to ``never``."""
    days_since_visit = datediff(lit(run_date), last_visit)
    return (
        when(days_since_visit >= OVERDUE_DAYS, "red")
        .when(days_since_visit >= DUE_DAYS, "yellow")
        .when(days_since_visit.isNull(), never)
        .otherwise("none")
    )
