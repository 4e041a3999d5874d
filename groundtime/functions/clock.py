"""Date and time expressions based on integer minutes.

Flight records use local times without a time zone, so every day has 1440 minutes and nothing
here depends on the session time zone. An *epoch minute* is the number of minutes since 1970-01-01 00:00.
"""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_MINUTES = 1440

# The night window is 23:00 to 07:00, in minutes since midnight on the date it begins.
NIGHT_START = 1380
NIGHT_END = 1860
NIGHT_MINUTES = 480


def flight_date() -> Column:
    """Build a date from `year`, `month` and `day`, or return null if a part is missing or the date is invalid."""
    return F.expr("""
        case when year between 1 and 9999 and month between 1 and 12 and day >= 1 then
            case when day <= 28 or day <= dayofmonth(last_day(make_date(year, month, 1)))
                 then make_date(year, month, day) end
        end
        """)


def minute_of_day(hhmm: str) -> Column:
    """Convert an HHMM column to minutes since midnight. 2400 gives 0. Input is not validated, so 1275 gives 795."""
    return F.expr(
        f"cast((int({hhmm}) div 100 * 60 + int({hhmm}) % 100) % {DAY_MINUTES} as int)"
    )


def overlap_minutes(
    start: Column | str,
    end: Column | str,
    window_start: Column | int,
    window_end: Column | int,
) -> Column:
    """Return the overlap in minutes of [start, end) and [window_start, window_end). All bounds must be non-null."""
    return F.greatest(
        F.least(end, F.lit(window_end)) - F.greatest(start, F.lit(window_start)),
        F.lit(0),
    )


def minutes_to_day_offset(minutes: Column) -> Column:
    """Convert a minute offset to a day offset, rounding down: -6 gives -1."""
    return F.floor(minutes / DAY_MINUTES).cast("int")


def date_to_epoch_minute(date: Column | str) -> Column:
    """Return the epoch minute at the start of a date."""
    return F.unix_date(date).cast("bigint") * DAY_MINUTES


def epoch_minute_to_date(epoch_minute: Column) -> Column:
    """Convert an epoch minute to a date."""
    return F.date_from_unix_date(minutes_to_day_offset(epoch_minute))


def epoch_minute_to_timestamp(epoch_minute: Column) -> Column:
    """Convert an epoch minute to a `timestamp_ntz`."""
    return F.expr("timestamp_ntz '1970-01-01 00:00:00'") + epoch_minute * F.expr(
        "interval 1 minute"
    )


def month_start(date: Column | str = "flight_date") -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date, "month").alias("month_start")


def current_load_timestamp() -> Column:
    """Return the current UTC time as a `timestamp_ntz` literal."""
    return F.lit(datetime.now(UTC).replace(tzinfo=None).isoformat()).cast(
        "timestamp_ntz"
    )
