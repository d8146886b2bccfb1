"""Timestamp arithmetic based on epoch offsets, so results are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    concat_ws,
    date_from_unix_date,
    from_utc_timestamp,
    lit,
    lpad,
    pmod,
    rpad,
    substring_index,
    timestamp_micros,
    unix_micros,
    unix_millis,
    when,
)

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS_PER_SECOND = 1_000_000

OPERATOR_ZONE = "America/Regina"

_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?\z"
)


def floor_div(value: Column, divisor: Column | int) -> Column:
    """Divide by a positive integer, rounding toward negative infinity."""
    return call_function("div", value - pmod(value, lit(divisor)), lit(divisor))


def window_index(time: Column | str, seconds: int) -> Column:
    """Return the index of the epoch-aligned tumbling window that contains ``time``."""
    return floor_div(unix_micros(time), seconds * MICROS_PER_SECOND)


def window_start(time: Column | str, seconds: Column | int) -> Column:
    """Return the start of the epoch-aligned tumbling window that contains ``time``."""
    micros = unix_micros(time)
    return timestamp_micros(micros - pmod(micros, lit(seconds * MICROS_PER_SECOND)))


def add_seconds(time: Column | str, seconds: Column | int) -> Column:
    """Add seconds to a timestamp."""
    return timestamp_micros(
        unix_micros(time) + lit(seconds).cast("long") * MICROS_PER_SECOND
    )


def add_millis(time: Column | str, millis: Column) -> Column:
    """Add milliseconds to a timestamp."""
    return timestamp_micros(unix_micros(time) + millis * 1000)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return unix_micros(end) - unix_micros(start)


def millis_between(start: Column | str, end: Column | str) -> Column:
    """Return the milliseconds from ``start`` to ``end``, rounded toward negative infinity."""
    return floor_div(micros_between(start, end), 1000)


def utc_date(time: Column | str) -> Column:
    """Return the calendar date in UTC."""
    return date_from_unix_date(window_index(time, DAY).cast("int"))


def utc_hour_of_day(time: Column | str) -> Column:
    """Return the hour of day in UTC, from 0 to 23."""
    return pmod(window_index(time, HOUR), lit(24)).cast("int")


def local_date(time: Column | str, zone: str = OPERATOR_ZONE) -> Column:
    """Return the calendar date in ``zone``."""
    return utc_date(from_utc_timestamp(time, zone))


def local_time_text(time: Column | str, zone: str = OPERATOR_ZONE) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss.SSS`` in ``zone``.

    ``date_format`` uses the session time zone and would shift times that fall in its
    daylight-saving gap, so the string is built from the individual time components.
    """
    millis_of_day = pmod(unix_millis(from_utc_timestamp(time, zone)), lit(DAY * 1000))

    def format_part(unit_millis: int, modulus: int, digits: int) -> Column:
        return lpad(
            (floor_div(millis_of_day, unit_millis) % modulus).cast("string"),
            digits,
            "0",
        )

    time_of_day = concat_ws(
        ":",
        format_part(HOUR * 1000, 24, 2),
        format_part(MINUTE * 1000, 60, 2),
        format_part(1000, 60, 2),
    )
    return concat(
        local_date(time, zone).cast("string"),
        lit(" "),
        time_of_day,
        lit("."),
        format_part(1, 1000, 3),
    )


def format_standard_time(
    time: Column | str, offset: str = "-06:00", zone_name: str = "CST"
) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss`` at a fixed UTC offset, followed by the zone name."""
    return concat(
        substring_index(local_time_text(time, offset), ".", 1), lit(f" {zone_name}")
    )


def parse_utc(text: Column) -> Column:
    """Parse ``yyyy-MM-dd`` or ``yyyy-MM-dd HH:mm:ss`` as a UTC timestamp; other formats and invalid dates yield null."""
    padded_text = rpad(text, len("yyyy-MM-dd HH:mm:ss"), " 00:00:00")
    return when(
        text.rlike(_TIMESTAMP_PATTERN),
        concat(padded_text, lit("Z")).try_cast("timestamp_ltz"),
    )
