"""Recomputation after executor loss must not change results or double-count rows."""

import pytest
from pyspark.sql import functions as F

from groundtime.operators.tally import ObservedCounts
from groundtime.session import run_concurrently
from groundtime.sources.scratch import cached, stage
from tests.support import values


def lose_executor_state(spark):
    """Simulate executor loss by dropping all shuffle output and cached blocks."""
    context = spark.sparkContext._jsc
    block_manager = context.sc().env().blockManager()
    context.sc().env().mapOutputTracker().removeOutputsOnExecutor(
        block_manager.blockManagerId().executorId()
    )
    for rdd_id in context.getPersistentRDDs():
        block_manager.removeRdd(rdd_id)


def test_staged_and_cached_data_survives_executor_loss(spark):
    counts_df = (
        spark.range(100, numPartitions=4)
        .groupBy((F.col("id") % 3).alias("remainder"))
        .count()
    )
    staged_df = stage(counts_df.withColumn("draw", F.expr("uuid()")))
    rows_before = values(staged_df)
    with cached(counts_df) as cached_df:
        cached_df.count()
        lose_executor_state(spark)
        assert values(cached_df) == [(0, 34), (1, 33), (2, 33)]
    assert values(staged_df) == rows_before


@pytest.mark.parametrize("times_read", [1, 2])
def test_observed_counts_are_exact_regardless_of_recomputation(
    spark, monkeypatch, times_read
):
    counts = ObservedCounts(
        spark.range(100, numPartitions=4), F.count("*").alias("rows")
    )
    if times_read == 1:
        monkeypatch.delattr(ObservedCounts, "recount")
    # Range partitioning computes its input twice because it runs a sampling pass first.
    shuffled_df = (
        counts.rows.repartition(2, "id")
        if times_read == 1
        else counts.rows.repartitionByRange(2, "id")
    )
    shuffled_df.write.format("noop").mode("overwrite").save()
    assert counts.observed() == {"rows": 100}


def test_run_concurrently_waits_for_all_steps_before_raising(spark, tmp_path):
    def fail():
        raise ConnectionError

    with pytest.raises(ConnectionError):
        run_concurrently(
            spark, fail, lambda: spark.range(3).write.parquet(str(tmp_path / "rows"))
        )
    assert (tmp_path / "rows" / "_SUCCESS").exists()
