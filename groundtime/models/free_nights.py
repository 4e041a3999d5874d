"""Predict the probability that an aircraft stays on the ground all night from its own history."""

from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from groundtime.functions.clock import NIGHT_MINUTES
from groundtime.operators.calendar import DateRange
from groundtime.operators.fleet import filter_known_aircraft
from groundtime.sources.scratch import stage


class Weights(NamedTuple):
    """Logistic regression intercept and per-feature coefficients for the log odds of a free night."""

    intercept: float
    per_habit: list[float]


def build_examples(aircraft_days: DataFrame) -> DataFrame:
    """Build the `free_night` label and `habits` features for each known aircraft-day.

    The features use earlier dates only. They are the log odds of a free night over the aircraft's
    full history, its last 14 flying days, its last flying day, and earlier dates on the same weekday.
    All are 0 for a new aircraft.
    """
    by_date = Window.partitionBy("tail_number").orderBy("flight_date")
    by_weekday = Window.partitionBy("tail_number", F.weekday("flight_date")).orderBy(
        "flight_date"
    )
    windows = [
        by_date.rowsBetween(start, -1) for start in (Window.unboundedPreceding, -14, -1)
    ]
    windows.append(by_weekday.rowsBetween(Window.unboundedPreceding, -1))
    return (
        filter_known_aircraft(aircraft_days)
        .withColumn("free_night", F.col("night_availability") == NIGHT_MINUTES)
        .select(
            "flight_date",
            "tail_number",
            "airline",
            "free_night",
            F.array(*map(_log_odds, windows)).alias("habits"),
        )
    )


def fit(examples: DataFrame) -> Weights:
    """Fit a logistic regression on the output of `build_examples`.

    Examples with the same rounded features and label are aggregated into one weighted row, so each
    iteration scans a small table regardless of fleet size. Training requires both classes; otherwise
    the weights fall back to the aircraft's historical rate.
    """
    rounded_features = F.transform("habits", lambda feature: F.round(feature, 1)).alias(
        "habits"
    )
    weighted_examples = stage(
        examples.groupBy(
            rounded_features, F.expr("double(free_night) as label")
        ).count()
    )
    if weighted_examples.select("label").distinct().count() < 2:
        return Weights(0.0, [1.0])
    regression = LogisticRegression(weightCol="count", regParam=0.001, tol=1e-4)
    model = regression.fit(
        weighted_examples.withColumn("features", array_to_vector("habits"))
    )
    return Weights(model.intercept, model.coefficients.toArray().tolist())


def predict(weights: Weights, examples: DataFrame) -> DataFrame:
    """Score the output of `build_examples`, replacing `habits` with the `probability` of a free night."""
    terms = (
        F.col("habits")[index] * weight
        for index, weight in enumerate(weights.per_habit)
    )
    return examples.withColumn(
        "probability", 1 / (1 + F.exp(-sum(terms, F.lit(weights.intercept))))
    ).drop("habits")


def backtest(
    aircraft_days: DataFrame, date_range: DateRange, holdout_days: int = 28
) -> DataFrame:
    """Predict the `holdout_days` before the last day of `date_range`, which is excluded as its night is incomplete."""
    age_days = F.datediff(date_range.bounds()[1], "flight_date")
    examples = stage(build_examples(aircraft_days))
    return predict(
        fit(examples.filter(age_days > holdout_days)),
        examples.filter(age_days.between(1, holdout_days)),
    )


def _log_odds(past: WindowSpec) -> Column:
    free_count = F.count_if("free_night").over(past)
    return F.log((free_count + 0.5) / (F.count("*").over(past) - free_count + 0.5))
