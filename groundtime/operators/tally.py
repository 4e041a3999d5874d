"""Collect row counts as observed metrics of another job to avoid a separate scan."""

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

# `monotonically_increasing_id` starts at a multiple of this value in each partition.
_IDS_PER_PARTITION = 2**33


class ObservedCounts:
    """Named count metrics for a DataFrame. An action on `self.rows` must complete before `observed` is called."""

    def __init__(self, rows: DataFrame, *count_exprs: Column):
        self._own_pass = rows.agg(*count_exprs)
        self._observation = Observation()
        first_id = F.when(F.col("_id") % _IDS_PER_PARTITION == 0, F.col("_id"))
        recomputed_partitions = (
            F.count(first_id) - F.size(F.collect_set(first_id))
        ).alias("_repeated_partitions")
        rows_with_id = rows.withColumn("_id", F.monotonically_increasing_id())
        self.rows = rows_with_id.observe(
            self._observation, recomputed_partitions, *count_exprs
        ).drop("_id")

    def observed(self) -> dict[str, int]:
        """Return the observed counts, falling back to `recount` if a recomputed partition was double-counted."""
        counts = dict(self._observation.get)
        return self.recount() if counts.pop("_repeated_partitions") else counts

    def recount(self) -> dict[str, int]:
        """Compute the counts in a separate scan."""
        return self._own_pass.first().asDict()
