"""Date ranges and date filters. Even a large table has few enough distinct dates to collect on the driver.

Dates are passed back to Spark as strings or epoch days, because PySpark cannot pass dates before the
year 1000, which occur in records with a two-digit year.
"""

from collections.abc import Collection, Iterable
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from groundtime.functions import clock


class DateRange(NamedTuple):
    """The inclusive date range of a table. Both bounds are None for an empty table."""

    first: date | None
    last: date | None

    @classmethod
    def spanning(cls, dates: Iterable[date]) -> "DateRange":
        dates = list(dates)
        return cls(min(dates, default=None), max(dates, default=None))

    def bounds(self) -> tuple[Column, Column]:
        first, last = (
            F.lit(day.isoformat() if day else None).cast("date") for day in self
        )
        return first, last

    def holds(self, column: str) -> Column:
        return F.col(column).between(*self.bounds())


def collect_flight_dates(records: DataFrame) -> list[date]:
    """Collect the distinct valid flight dates in `records`, in ascending order."""
    dates_df = (
        records.select("year", "month", "day")
        .distinct()
        .select(clock.flight_date().alias("flight_date"))
    )
    return sorted(row.flight_date for row in dates_df.collect() if row.flight_date)


def is_in_dates(column: Column | str, dates: Iterable[date]) -> Column:
    """Check whether a date column's value is in `dates`."""
    return F.unix_date(column).isin(
        sorted((day - date(1970, 1, 1)).days for day in dates)
    )


def flight_date_in(dates: Collection[date]) -> Column:
    """Check whether a source record's flight date is in `dates`. Year and month filters are pushed down to Parquet."""
    year_month_filter = F.col("year").isin({day.year for day in dates}) & F.col(
        "month"
    ).isin({day.month for day in dates})
    return year_month_filter & is_in_dates(clock.flight_date(), dates)


def with_adjacent_dates(dates: Iterable[date]) -> set[date]:
    """Expand `dates` by one day on either side, the maximum offset at which a flight's minutes are allocated."""
    ordinals = {day.toordinal() + offset for day in dates for offset in (-1, 0, 1)}
    return {
        date.fromordinal(ordinal)
        for ordinal in ordinals
        if 1 <= ordinal <= date.max.toordinal()
    }


def affected_dates(
    changed_dates: Iterable[date], all_dates: Iterable[date]
) -> list[date]:
    """Return the dates whose availability may change after upserting flights for `changed_dates`.

    These are the changed dates and their adjacent dates. If the table's range grew, the previously
    excluded day just past the old boundary is included too. That boundary is derived from the
    unchanged dates, so no prior state is needed and a restarted job gets the same result.
    """
    changed_dates = set(changed_dates)
    if not changed_dates:
        return []
    unchanged_dates = set(all_dates) - changed_dates
    affected = with_adjacent_dates(changed_dates)
    if unchanged_dates:
        old_range = DateRange.spanning(unchanged_dates)
        affected |= {
            day
            for day in with_adjacent_dates(old_range)
            if not old_range.first <= day <= old_range.last
        }
    new_range = DateRange.spanning(changed_dates | unchanged_dates)
    return sorted(day for day in affected if new_range.first <= day <= new_range.last)
