"""Event times and calendar fields. Everything is UTC, whatever the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from playmart.functions.numbers import as_column, floor_div, parse_number
from playmart.schemas import BIGINT

SECOND_MS = 1000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS
WEEK_MS = 7 * DAY_MS

TIME_ENCODINGS = ("epoch_ms", "digits")

# A timestamp counts microseconds in 64 bits.
_MAX_EPOCH_MS = (2**63 - 1) // 1000
_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-(0[1-9]|1[0-2])-(0[1-9]|[12]\d|3[01]) ([01]\d|2[0-3]):[0-5]\d:[0-5]\d\z"


def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def from_epoch_ms(ms: Column | str) -> Column:
    """Epoch milliseconds as a timestamp without zone; null if no timestamp is that far away."""
    ms = as_column(ms)
    in_range = ms.between(-_MAX_EPOCH_MS, _MAX_EPOCH_MS)
    return F.when(in_range, F.timestamp_add("MILLISECOND", ms, _epoch()))


def from_epoch_micros(micros: Column | str) -> Column:
    """Epoch microseconds as a timestamp without zone."""
    return F.timestamp_add("MICROSECOND", as_column(micros), _epoch())


def epoch_seconds(moment: Column | str) -> Column:
    """Whole seconds from 1970 to a timestamp without zone, negative before."""
    return F.timestamp_diff("SECOND", _epoch(), moment)


def epoch_micros(moment: Column | str) -> Column:
    """Microseconds from 1970 to a timestamp without zone, negative before."""
    return F.timestamp_diff("MICROSECOND", _epoch(), moment)


def utc_date(ms: Column | str) -> Column:
    """The date on which epoch milliseconds fall."""
    return F.date_from_unix_date(floor_div(ms, DAY_MS).try_cast("int"))


def week_start(date: Column | str) -> Column:
    """The Monday of a date's week."""
    return F.trunc(date, "week")


def month_start(date: Column | str) -> Column:
    """The first day of a date's month."""
    return F.trunc(date, "month")


def format_digits(number: Column | str) -> Column:
    """A number's digits in the mask ``9999-99-99 99:99:99``; null if negative or too long."""
    number = as_column(number)
    digits = F.lpad(number.cast("string"), 14, "0")
    masked = F.regexp_replace(digits, "(....)(..)(..)(..)(..)(..)", "$1-$2-$3 $4:$5:$6")
    return F.when(number.between(0, 10**14 - 1), masked)


def parse_timestamp(text: Column | str) -> Column:
    """``YYYY-MM-DD HH:MM:SS`` on a 24-hour clock; null unless the text names a real moment."""
    text = as_column(text)
    year = F.substring(text, 1, 4).cast("int")
    month, day, hour, minute, second = (
        F.substring(text, start, 2).cast("int") for start in (6, 9, 12, 15, 18)
    )
    day_exists = day <= F.dayofmonth(F.last_day(F.make_date(year, month, F.lit(1))))
    moment = F.make_timestamp_ntz(year, month, day, hour, minute, second)
    return F.when(text.rlike(_TIMESTAMP_PATTERN), F.when(day_exists, moment))


def event_time(ts: Column | str, encoding: str = "epoch_ms") -> Column:
    """The moment of a log's ``ts``, given as text or number; null unless it is a whole number.

    With ``encoding="digits"`` the number spells ``YYYYMMDDHHMMSS``. One that spells no moment
    fails the job, because it most likely means that the log uses the other encoding.
    """
    if encoding not in TIME_ENCODINGS:
        raise ValueError(
            f"unknown time encoding {encoding!r}; choose from {TIME_ENCODINGS}"
        )
    number = parse_number(ts, BIGINT)
    if encoding == "epoch_ms":
        return from_epoch_ms(number)
    refusal = F.raise_error(
        F.format_string("ts %d does not spell a date and time", number)
    )
    return F.when(
        number.isNotNull(), F.coalesce(parse_timestamp(format_digits(number)), refusal)
    )


def calendar_parts(moment: Column | str) -> list[Column]:
    """Hour, day of the month, ISO week, month, calendar year and weekday (0 is Sunday)."""
    return [
        F.hour(moment).alias("hour"),
        F.dayofmonth(moment).alias("day"),
        F.weekofyear(moment).alias("week"),
        F.month(moment).alias("month"),
        F.year(moment).alias("year"),
        (F.dayofweek(moment) - 1).alias("weekday"),
    ]
