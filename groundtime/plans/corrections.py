"""Apply a batch of corrections, reading and writing only the affected date partitions of Silver and Gold."""

import logging
from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame

from groundtime.operators import availability, calendar, mastering, merging
from groundtime.operators.gates import require_columns
from groundtime.plans import silver
from groundtime.schema import BUSINESS_KEY
from groundtime.sources.lake import Lake

log = logging.getLogger(__name__)


class MergeResult(NamedTuple):
    """The dates rewritten by a merge, and the outcome counts for each."""

    dates: list[date]
    outcomes: DataFrame


def quarantine_batch(lake: Lake, feed: DataFrame, batch: str) -> None:
    """Quarantine the feed's unusable rows and discarded duplicates. Raises if a key column is missing."""
    require_columns(feed.columns, BUSINESS_KEY, "The feed")
    rejected_count = lake.batch_rejects(batch).replace(mastering.feed_rejects(feed))
    log.info("Batch %s: %d rows set aside", batch, rejected_count)


def merge_batch(
    lake: Lake,
    feed: DataFrame,
    rule: merging.MergeRule = merging.MergeRule.FEED_WINS,
    dates: list[date] | None = None,
) -> MergeResult:
    """Upsert the usable rows of `feed` into Silver. Pass all their `dates`, if known, to avoid an extra scan."""
    require_columns(feed.columns, BUSINESS_KEY, "The feed")
    if dates is None:
        dates = calendar.collect_flight_dates(mastering.usable(feed))
    outcomes = silver.stage_merge(lake, feed, dates, rule)
    silver.publish(lake)
    log.info("Silver: %d dates rewritten", len(dates))
    return MergeResult(dates, outcomes)


def refresh_gold(lake: Lake, changed_dates: Sequence[date]) -> list[date]:
    """Incrementally refresh Gold after Silver's `changed_dates` were rewritten, and return the rebuilt dates.

    The result matches a full rebuild. A date whose flights were all removed by corrections is left empty.
    """
    silver_dates = lake.silver.dates()
    affected_dates = calendar.affected_dates(changed_dates, silver_dates)
    flights = lake.silver.read_dates(calendar.with_adjacent_dates(affected_dates))
    rebuilt_df = availability.compute_availability_for_dates(
        flights, calendar.DateRange.spanning(silver_dates), affected_dates
    )
    lake.gold.replace_dates(rebuilt_df, affected_dates)
    log.info("Gold: %d dates rebuilt", len(affected_dates))
    return affected_dates
