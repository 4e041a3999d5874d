"""Stage and cache intermediate results. Staged data is in the shared checkpoint directory, so survives executor loss."""

import tempfile
from collections import deque
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from groundtime.session import unless_configured
from groundtime.sources.files import OwnFolder


def scratch_folder(spark: SparkSession, purpose: str) -> OwnFolder:
    """A new folder under `spark.checkpoint.dir`. Only a local session may leave that unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="groundtime-"))
        checkpoint_dir = sc.getCheckpointDir()
    return OwnFolder(spark, checkpoint_dir, purpose)


def stage(rows: DataFrame, staging_dir: OwnFolder | None = None) -> DataFrame:
    """Materialize `rows` to a temporary Parquet table and read it back, truncating the lineage."""
    spark = rows.sparkSession
    path = f"{(staging_dir or scratch_folder(spark, 'stage')).path}/rows"
    rows.write.parquet(path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(path)


def stage_and_measure(
    rows: DataFrame, metric: Column, staging_dir: OwnFolder | None = None
) -> tuple[DataFrame, int]:
    """Stage `rows` and return them with the value of `metric`, a count or sum observed during the write."""
    observation = Observation()
    staged_df = stage(rows.observe(observation, metric.alias("measure")), staging_dir)
    return staged_df, observation.get["measure"] or 0


def rolling_folders(spark: SparkSession, live: int = 2) -> Iterator[OwnFolder]:
    """Yield a new directory for each loop iteration's state, deleting all but the latest `live` directories."""
    active_dirs = deque()
    while True:
        active_dirs.append(scratch_folder(spark, "state"))
        if len(active_dirs) > live:
            active_dirs.popleft().remove()
        yield active_dirs[-1]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` on the executors for reuse within the `with` block. Lost partitions are recomputed."""
    spark = rows.sparkSession
    with (
        # Serialized blocks are already compressed, so skipping per-column compression is faster.
        unless_configured(
            spark, "spark.sql.inMemoryColumnarStorage.compressed", "false"
        ),
        # Let AQE coalesce small partitions, or each would be written as a separate file.
        unless_configured(
            spark, "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning", "true"
        ),
    ):
        rows.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            yield rows
        finally:
            rows.unpersist()
