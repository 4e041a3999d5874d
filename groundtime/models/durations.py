"""Predict gate-to-gate times to flag implausible recorded durations.

Airlines pad their schedules by different amounts, and winds and taxi times depend on the origin and
destination. The prediction is therefore the scheduled time plus additive effects for airline,
origin and destination, which also generalizes to unseen routes.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groundtime.operators.calendar import DateRange
from groundtime.operators.histograms import percentile, with_cumulative_counts
from groundtime.sources.scratch import stage_and_measure

_FACTORS = ["airline", "origin_airport", "destination_airport"]

# Shrinks the coefficients of rarely seen airports towards zero.
_RIDGE_PENALTY = 0.5


def fit(flights: DataFrame) -> PipelineModel | None:
    """Fit the duration model, or return None if no flight has both a scheduled and an elapsed time.

    The regression is trained on the median overrun per airline and route, weighted by flight count.
    This makes it robust to outliers and keeps its input small regardless of the number of flights.
    """
    overruns = (
        flights.filter("elapsed_time > 0 and scheduled_time is not null")
        .groupBy(*_FACTORS, F.expr("bigint(elapsed_time) - scheduled_time as overrun"))
        .agg(F.count("*").alias("flights"))
    )
    medians = (
        with_cumulative_counts(overruns, _FACTORS, "overrun", "flights")
        .groupBy(*_FACTORS)
        .agg(
            F.sum("flights").alias("flights"),
            percentile("overrun", 50).alias("overrun"),
        )
    )
    routes, route_count = stage_and_measure(medians, F.count("*"))
    if not route_count:
        return None
    index_cols = [f"{name}_index" for name in _FACTORS]
    vector_cols = [f"{name}_vector" for name in _FACTORS]
    stages = [
        StringIndexer(inputCols=_FACTORS, outputCols=index_cols, handleInvalid="keep"),
        OneHotEncoder(
            inputCols=index_cols, outputCols=vector_cols, handleInvalid="keep"
        ),
        VectorAssembler(inputCols=vector_cols, outputCol="features"),
        LinearRegression(
            labelCol="overrun",
            weightCol="flights",
            predictionCol="usual_overrun",
            regParam=_RIDGE_PENALTY,
        ),
    ]
    return Pipeline(stages=stages).fit(routes)


def predict(
    model: PipelineModel | None, flights: DataFrame, tolerance_minutes: int = 60
) -> DataFrame:
    """Return flights that have both durations, adding `predicted_minutes` and an `implausible` elapsed time flag."""
    eligible = flights.filter("scheduled_time is not null and elapsed_time is not null")
    scored = (
        model.transform(eligible)
        if model
        else eligible.withColumn("usual_overrun", F.lit(0.0))
    )
    return scored.select(
        *flights.columns,
        F.expr("greatest(scheduled_time + usual_overrun, 1) as predicted_minutes"),
    ).withColumn(
        "implausible",
        F.expr(
            f"elapsed_time <= 0 or abs(elapsed_time - predicted_minutes) > {tolerance_minutes}"
        ),
    )


def backtest(
    flights: DataFrame, date_range: DateRange, holdout_days: int = 28
) -> DataFrame:
    """Predict the last `holdout_days` of `date_range` with a model trained on earlier flights."""
    is_holdout = F.col("flight_date") > F.date_sub(date_range.bounds()[1], holdout_days)
    return predict(fit(flights.filter(~is_holdout)), flights.filter(is_holdout))
