"""Cluster aircraft by usage: the share of the day and night spent on the ground, and the share of days flown."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groundtime.functions.clock import DAY_MINUTES, NIGHT_MINUTES
from groundtime.operators.calendar import DateRange
from groundtime.operators.fleet import filter_known_aircraft
from groundtime.session import run_concurrently
from groundtime.sources.scratch import stage_and_measure

SHARES = ["ground_share", "night_share", "flying_share"]


def compute_usage_shares(aircraft_days: DataFrame, date_range: DateRange) -> DataFrame:
    """Compute three usage shares per known aircraft. All are between 0 and 1, so no feature scaling is needed."""
    start_date, end_date = date_range.bounds()
    return (
        filter_known_aircraft(aircraft_days)
        .groupBy("tail_number")
        .agg(
            (F.avg("availability") / DAY_MINUTES).alias("ground_share"),
            (F.avg("night_availability") / NIGHT_MINUTES).alias("night_share"),
            (F.count("*") / (F.datediff(end_date, start_date) + 1)).alias(
                "flying_share"
            ),
        )
    )


def cluster_aircraft(
    shares: DataFrame, n_clusters: int = 4, n_init: int = 2
) -> DataFrame:
    """Add a `cluster_id` using k-means, keeping the best of `n_init` runs as it can converge to a poor local optimum."""
    shares, aircraft_count = stage_and_measure(shares, F.count("*"))
    if not aircraft_count:
        return shares.withColumn("cluster_id", F.lit(0))
    points = shares.withColumn("features", array_to_vector(F.array(*SHARES)))
    estimators = [
        KMeans(
            k=n_clusters, predictionCol="cluster_id", initSteps=3, maxIter=100, seed=n
        )
        for n in range(n_init)
    ]
    models = run_concurrently(
        points.sparkSession,
        *[partial(estimator.fit, points) for estimator in estimators]
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(points).drop("features")
