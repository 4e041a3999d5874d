"""Queries for model outputs. Predictions cover the most recent days, which are held out from training."""

from pyspark.sql import DataFrame, SparkSession

from groundtime.models import durations, forecast, free_nights, usage, volume
from groundtime.operators import availability
from groundtime.queries import common
from groundtime.schema import BUSINESS_KEY
from groundtime.sources.scratch import stage


def availability_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each airline's actual and forecast ground time for the last two weeks, training on earlier weeks."""
    return forecast.backtest(stage(common.airline_days(spark, data_dir)))


def feed_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect feed days on which an airline's row count is unusually high or low for that weekday."""
    history_df, feed_df = common.read_history_and_feed(spark, data_dir)
    return volume.score(
        volume.fit(history_df, common.read_history_date_range(spark, data_dir)), feed_df
    )


def elapsed_time_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict flight durations for the last 28 days and flag implausible recorded values."""
    scored_df = durations.backtest(
        *common.read_flights_with_date_range(spark, data_dir, "scheduled_time")
    )
    return scored_df.select(
        *BUSINESS_KEY, "elapsed_time", "predicted_minutes", "implausible"
    )


def free_night_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability that each aircraft stays on the ground all night, with actual outcomes, for 28 nights."""
    flights, date_range = common.read_with_date_range(
        common.known_flights, spark, data_dir
    )
    return free_nights.backtest(
        flights.each(availability.aircraft_days, date_range).united(), date_range
    )


def aircraft_usage_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster all known aircraft into four usage patterns."""
    flights, date_range = common.read_with_date_range(
        common.known_flights, spark, data_dir
    )
    return usage.cluster_aircraft(
        usage.compute_usage_shares(
            flights.each(availability.aircraft_days, date_range).united(), date_range
        )
    )
