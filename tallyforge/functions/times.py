"""Date and timestamp parsing, and calendar helpers.

Inputs have no time zone, so they are parsed as ``timestamp_ntz``, independent of the session time
zone. Each value is matched against each format's regex, converted to an ISO string and cast. This
is faster than trying Spark's pattern parser once per format, which throws on every mismatch.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyforge.functions.columns import ColumnOrName, as_column

_ENGLISH_MONTHS = "jan,feb,mar,apr,may,jun,jul,aug,sep,oct,nov,dec"
_YEAR_PATTERN = r"(?!0000)\d{4}"


@dataclass(frozen=True)
class TimeFormat:
    """A date or timestamp format: its name, a full-match regex and a converter to ISO format."""

    name: str
    shape: str
    to_iso: Callable[[Column], Column] = as_column

    def matches(self, text: Column) -> Column:
        """Check whether the entire untrimmed value matches this format's regex."""
        return text.rlike(rf"\A{self.shape}\z")


def _us_date_to_iso(text: Column) -> Column:
    return F.concat_ws("-", text.substr(7, 4), text.substr(1, 2), text.substr(4, 2))


def _named_month_to_iso(text: Column) -> Column:
    month = F.find_in_set(F.lower(text.substr(4, 3)), F.lit(_ENGLISH_MONTHS))
    return F.concat_ws("-", text.substr(8, 4), month.cast("string"), text.substr(1, 2))


def _us_time_to_iso(text: Column) -> Column:
    is_pm = text.substr(18, 1).isin("P", "p")
    hour = text.substr(12, 2).try_cast("int") % 12 + F.when(is_pm, 12).otherwise(0)
    return F.concat(
        _us_date_to_iso(text), F.lit(" "), hour.cast("string"), text.substr(14, 3)
    )


ISO_MONTH = TimeFormat("iso_month", rf"{_YEAR_PATTERN}-\d\d")
ISO_DATE = TimeFormat("iso_date", rf"{_YEAR_PATTERN}-\d\d-\d\d")
ISO_TIME = TimeFormat("iso_time", rf"{_YEAR_PATTERN}-\d\d-\d\d \d\d:\d\d:\d\d")
US_DATE = TimeFormat("us_date", rf"\d\d/\d\d/{_YEAR_PATTERN}", _us_date_to_iso)
US_TIME = TimeFormat(
    "us_time",
    rf"\d\d/\d\d/{_YEAR_PATTERN} (?:0[1-9]|1[0-2]):\d\d [AaPp][Mm]",
    _us_time_to_iso,
)
NAMED_MONTH = TimeFormat(
    "named_month", rf"\d\d-[A-Za-z]{{3}}-{_YEAR_PATTERN}", _named_month_to_iso
)


def _to_iso_string(text: ColumnOrName, formats: Sequence[TimeFormat]) -> Column:
    text = as_column(text)
    return F.coalesce(*(F.when(fmt.matches(text), fmt.to_iso(text)) for fmt in formats))


def parse_time(
    text: ColumnOrName, formats: Sequence[TimeFormat] = (ISO_TIME,)
) -> Column:
    """Parse a timestamp in any of ``formats``; return null for other formats or invalid dates."""
    return _to_iso_string(text, formats).try_cast("timestamp_ntz")


def parse_date(
    text: ColumnOrName, formats: Sequence[TimeFormat] = (ISO_DATE,)
) -> Column:
    """Like :func:`parse_time`, but return the calendar date."""
    return parse_time(text, formats).cast("date")


def parse_date_strict(
    col_name: str, formats: Sequence[TimeFormat] = (ISO_DATE,)
) -> Column:
    """Parse a required date column; fail the job and report the value if it is null or invalid."""
    error_message = F.concat(
        F.lit(f"unreadable {col_name}: "), F.coalesce(F.col(col_name), F.lit("null"))
    )
    return F.coalesce(parse_date(col_name, formats), F.raise_error(error_message))


def detect_time_format(text: ColumnOrName, formats: Sequence[TimeFormat]) -> Column:
    """Return the name of the first matching format, or null if none matches."""
    text = as_column(text)
    return F.coalesce(*(F.when(fmt.matches(text), fmt.name) for fmt in formats))


def week_start(timestamp: ColumnOrName) -> Column:
    """Return the Monday of the week."""
    return F.trunc(as_column(timestamp).cast("date"), "week")


def month_start(timestamp: ColumnOrName) -> Column:
    """Return the first day of the month."""
    return F.trunc(as_column(timestamp).cast("date"), "month")


def elapsed_days(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of 24-hour periods from ``start`` to ``end``, rounded down.

    This differs from ``datediff``, which counts calendar day boundaries.
    """
    elapsed = as_column(end) - as_column(start)
    days = F.extract(F.lit("DAY"), elapsed)
    return days - (elapsed < F.expr("INTERVAL 1 DAY") * days).cast("int")


def date_parts(date: ColumnOrName) -> dict[str, Column]:
    """Extract the calendar year, month, day, English weekday name and ISO week number."""
    weekdays = [
        "Monday",
        "Tuesday",
        "Wednesday",
        "Thursday",
        "Friday",
        "Saturday",
        "Sunday",
    ]
    return {
        "year": F.year(date),
        "month": F.month(date),
        "day": F.dayofmonth(date),
        "weekday": F.get(F.lit(weekdays), F.weekday(date)),
        "week": F.weekofyear(date),
    }


def decade_label(year: ColumnOrName) -> Column:
    """Return the decade label for a year, such as ``"1980s"`` for 1987."""
    return F.concat((F.floor(as_column(year) / 10) * 10).cast("string"), F.lit("s"))
