"""Detect volume anomalies in a feed against each airline's baseline row count per weekday."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groundtime.functions import clock
from groundtime.operators.calendar import DateRange


def fit(history: DataFrame, date_range: DateRange) -> DataFrame:
    """Compute the mean and standard deviation of daily row counts per airline and weekday.

    Dates in `date_range` with no rows count as 0.
    """
    counts = _count_rows(history)
    date_spine = (
        counts.select("airline")
        .distinct()
        .withColumn("flight_date", F.explode(F.sequence(*date_range.bounds())))
    )
    weekday_spine = (
        counts.select("airline")
        .distinct()
        .withColumn("weekday", F.explode(F.lit(list(range(7)))))
    )
    daily_counts = (
        date_spine.join(counts, ["airline", "flight_date"], "left")
        .fillna({"row_count": 0})
        .withColumn("weekday", F.weekday("flight_date"))
    )
    return (
        daily_counts.unionByName(weekday_spine, allowMissingColumns=True)
        .groupBy("airline", "weekday")
        .agg(
            F.when(F.count("row_count") > 1, F.avg("row_count")).alias("expected_rows"),
            F.stddev_samp("row_count").alias("spread"),
        )
    )


def score(model: DataFrame, feed: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Compute the row count z-score for each run, flight date and airline in the model, and flag anomalies."""
    counts = _count_rows(feed, "run_date").filter("flight_date is not null")
    z_score = (F.col("row_count") - F.col("expected_rows")) / F.greatest(
        "spread", F.lit(1.0)
    )
    return (
        counts.select(
            "run_date", "flight_date", F.weekday("flight_date").alias("weekday")
        )
        .distinct()
        .join(model, "weekday")
        .join(counts, ["run_date", "flight_date", "airline"], "left")
        .fillna({"row_count": 0})
        .select(
            "run_date", "flight_date", "airline", "row_count", "expected_rows", "spread"
        )
        .withColumns(
            {
                "score": z_score,
                "anomalous": F.coalesce(F.abs(z_score) > threshold, F.lit(False)),
            }
        )
    )


def _count_rows(records: DataFrame, *keys: str) -> DataFrame:
    flight_date = clock.flight_date().alias("flight_date")
    return records.groupBy(*keys, flight_date, "airline").agg(
        F.count("*").alias("row_count")
    )
