"""Expressions for timezone-naive timestamps. None of them depends on the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO_PATTERN = (
    r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}[ T](?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
)
_ISO_LENGTH = len("yyyy-MM-dd HH:mm:ss")
_UTC_OFFSET_PATTERN = r"\+(?:(?:0[0-9]|1[0-7])(?::[0-5][0-9])?|18(?::00)?)"
_SLASH_DATE_TEMPLATE = (
    r"\A([0-9]{1,2})/([0-9]{1,2})/(%s) ((?:[01]?[0-9]|2[0-3]):[0-5][0-9])\z"
)
_SLASH_DATE_SHORT_YEAR_PATTERN = _SLASH_DATE_TEMPLATE % "[0-9]{2}"
_SLASH_DATE_FULL_YEAR_PATTERN = _SLASH_DATE_TEMPLATE % "(?!0000)[0-9]{4}"


def timestamp_ntz_literal(value: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal. ``F.lit`` would interpret the value in the system time zone."""
    return F.lit(value.isoformat(" ")).cast("timestamp_ntz")


def parse_iso_time(text: Column) -> Column:
    """Strictly parse ``yyyy-MM-dd HH:mm:ss`` with a space or ``T`` separator, returning null for anything else."""
    return F.when(text.rlike(rf"\A{_ISO_PATTERN}\z"), text.try_cast("timestamp_ntz"))


def parse_mixed_time(text: Column) -> Column:
    """Parse the report files' timestamp formats as UTC, returning null for other formats and invalid dates.

    The supported formats are ISO with an optional ``+HH`` or ``+HH:mm`` offset, ``M/d/yyyy H:mm``, and
    ``M/d/yy H:mm`` with two-digit years read as 20yy.
    """
    local_time = text.substr(1, _ISO_LENGTH).try_cast("timestamp_ntz")
    offset = F.make_dt_interval(
        hours=text.substr(_ISO_LENGTH + 2, 2).try_cast("int"),
        mins=F.lpad(text.substr(_ISO_LENGTH + 5, 2), 2, "0").try_cast("int"),
    )

    def parse_slash_date(pattern: str, iso_template: str) -> Column:
        return F.regexp_replace(text, pattern, iso_template).try_cast("timestamp_ntz")

    return (
        F.when(text.rlike(rf"\A{_ISO_PATTERN}\z"), local_time)
        .when(
            text.rlike(rf"\A{_ISO_PATTERN}{_UTC_OFFSET_PATTERN}\z"), local_time - offset
        )
        .when(
            text.rlike(_SLASH_DATE_SHORT_YEAR_PATTERN),
            parse_slash_date(_SLASH_DATE_SHORT_YEAR_PATTERN, "20$3-$1-$2 $4"),
        )
        .when(
            text.rlike(_SLASH_DATE_FULL_YEAR_PATTERN),
            parse_slash_date(_SLASH_DATE_FULL_YEAR_PATTERN, "$3-$1-$2 $4"),
        )
    )


def month_start(timestamp: Column) -> Column:
    """Return the first day of the month as a date."""
    return F.trunc(timestamp.cast("date"), "month")


def days_since(timestamp: Column, origin: datetime) -> Column:
    """Return the fractional days from ``origin`` to ``timestamp``, negative if ``timestamp`` is earlier."""
    return (timestamp - timestamp_ntz_literal(origin)).cast("decimal(18,6)").cast(
        "double"
    ) / 86_400


def epoch_seconds(timestamp: Column) -> Column:
    """Return the exact seconds since the Unix epoch, treating ``timestamp`` as UTC."""
    return (timestamp - timestamp_ntz_literal(datetime(1970, 1, 1))).cast(
        "decimal(18,6)"
    )
