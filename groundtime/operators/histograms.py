"""Exact percentiles from histograms, so that group size scales with distinct values rather than row count."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_cumulative_counts(
    histogram: DataFrame, keys: Sequence[str], value_column: str, count_column: str
) -> DataFrame:
    """Add the cumulative and total counts per group that `percentile` requires."""
    group_window = Window.partitionBy(*keys)
    count_sum = F.sum(count_column)
    return histogram.withColumns(
        {
            "_reached": count_sum.over(group_window.orderBy(value_column)),
            "_total": count_sum.over(group_window),
        }
    )


def percentile(value_column: str, percent: int) -> Column:
    """Return the nearest-rank percentile: the smallest value with at least `percent`% of the group at or below it."""
    return F.min(
        F.when(
            F.col("_reached") * 100 >= F.col("_total") * percent, F.col(value_column)
        )
    )
