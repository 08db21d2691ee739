"""Partition sizing for stages where Spark's default parallelism would be too low."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Compressed input up to this size never needs more than one task.
SINGLE_TASK_BYTES = 256 * 1024
# Target input file bytes per aggregation or sort task. The rows are tens of times larger in memory.
TASK_BYTES = 4 << 20
# Approximate row count at which a key is too skewed to shuffle to a single task.
FREQUENT_KEY_ROWS = 500_000
_PROBES_PER_FREQUENT_KEY = 50


def _estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which is derived from the input files without reading any rows."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _tasks_for_files(rows: DataFrame) -> int:
    """Return a task count of one per ``TASK_BYTES`` of source files. Unlike plan estimates, joins do not inflate it."""
    spark = rows.sparkSession
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()

    def get_file_bytes(leaf) -> int:
        # A streaming micro-batch no longer lists its files, but keeps their size and has at most one split per task.
        is_micro_batch = (
            leaf.nodeName() == "LogicalRDD" and not leaf.rdd().isCheckpointed()
        )
        if not is_micro_batch and leaf.nodeName() != "LogicalRelation":
            return 0
        if (
            size := int(str(leaf.stats().sizeInBytes()))
        ) >= spark._jconf.defaultSizeInBytes():
            return 0
        return (
            min(size, leaf.rdd().getNumPartitions() * split_bytes(spark))
            if is_micro_batch
            else size
        )

    return (
        sum(get_file_bytes(leaves.apply(index)) for index in range(leaves.size()))
        // TASK_BYTES
        + 1
    )


def _is_large(rows: DataFrame) -> bool:
    return (
        not rows.isStreaming
        and _tasks_for_files(rows) > rows.sparkSession.sparkContext.defaultParallelism
    )


def fits_one_task(rows: DataFrame) -> bool:
    """Return whether ``rows`` is small enough for an unpartitioned window."""
    return _estimated_bytes(rows) <= SINGLE_TASK_BYTES


def fits_one_split(rows: DataFrame) -> bool:
    """Return whether ``rows`` fits in a single input split."""
    return _estimated_bytes(rows) <= split_bytes(rows.sparkSession)


def split_bytes(spark: SparkSession) -> int:
    return spark._jconf.filesMaxPartitionBytes()


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the estimated size of ``rows`` is within the broadcast join threshold."""
    return (
        _estimated_bytes(rows) <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def max_tasks(spark: SparkSession) -> int:
    """Return the larger of the session's shuffle partition count and its default parallelism."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def num_tasks_for(rows: DataFrame) -> int:
    """Return the task count for work that is much larger than its input ``rows``, such as expanding a grid.

    Spark would coalesce these tasks based on input size. This uses ``max_tasks`` instead, scaling down to one
    task per core only when the input is so small that more would produce tiny files. Large inputs get more
    tasks, so that the data per task stays bounded.
    """
    spark = rows.sparkSession
    tasks_by_size = _estimated_bytes(rows) // SINGLE_TASK_BYTES
    return max(
        spark.sparkContext.defaultParallelism,
        min(max_tasks(spark), tasks_by_size),
        _tasks_for_files(rows),
    )


def repartition_by_key(rows: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition large input into fixed-size partitions before an aggregation, window or join on ``keys``.

    This replaces that operation's own shuffle. It is intended for high-cardinality keys, where a task would
    otherwise hold nearly all rows of its split, or of a shuffle partition whose count ignores the input size.
    """
    return rows.repartition(_tasks_for_files(rows), *keys) if _is_large(rows) else rows


def join_by_key(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Run ``rows.join(lookup, keys, how)`` in fixed-size partitions, for two growing tables with few rows per key.

    Only ``lookup`` is repartitioned, and Spark shuffles ``rows`` to match. The reverse would not work, because
    the optimizer pushes a semi join below any repartition of its left side.
    """
    if _is_large(rows) or _is_large(lookup):
        lookup = lookup.repartition(
            max(_tasks_for_files(rows), _tasks_for_files(lookup)), *keys
        )
    return rows.join(lookup, list(keys), how)


def aggregate_by(
    rows: DataFrame, keys: Sequence[Column | str], *agg_exprs: Column
) -> DataFrame:
    """Run ``rows.groupBy(*keys).agg(*agg_exprs)`` in fixed-size partitions, for data where most keys have few rows.

    Large input is sampled eagerly to detect skewed keys. Their rows are aggregated map-side, and all other rows
    are repartitioned first. The sample only decides which path a key takes, so the result is always exact.
    """
    if not _is_large(rows):
        return rows.groupBy(*keys).agg(*agg_exprs)
    # Partition by a hash: Spark normalizes float grouping keys, so partitioning by them would cause a second shuffle.
    hashed = rows.withColumn("_key_hash", F.hash(*keys))
    sample = hashed.select("_key_hash").sample(
        fraction=_PROBES_PER_FREQUENT_KEY / FREQUENT_KEY_ROWS, seed=0
    )
    skewed_keys = (
        sample.groupBy("_key_hash")
        .count()
        .filter(F.col("count") >= _PROBES_PER_FREQUENT_KEY)
        .collect()
    )

    def aggregate(df: DataFrame) -> DataFrame:
        return df.groupBy("_key_hash", *keys).agg(*agg_exprs).drop("_key_hash")

    if not skewed_keys:
        return aggregate(repartition_by_key(hashed, "_key_hash"))
    is_skewed = F.col("_key_hash").isin([row[0] for row in skewed_keys])
    return aggregate(repartition_by_key(hashed.filter(~is_skewed), "_key_hash")).union(
        aggregate(hashed.filter(is_skewed))
    )


def num_partitions_for(rows: DataFrame, partition_bytes: int) -> int:
    """Return the partition count for about ``partition_bytes`` per partition, between 1 and ``max_tasks``."""
    return min(
        max_tasks(rows.sparkSession), _estimated_bytes(rows) // partition_bytes + 1
    )


def repartition_across_cores(rows: DataFrame) -> DataFrame:
    """Repartition a table that fits in one split across all cores, for work that costs far more than the scan.

    Such a table is often a single row group, which one task would read. Larger tables are returned unchanged.
    """
    return (
        rows.repartition(rows.sparkSession.sparkContext.defaultParallelism)
        if fits_one_split(rows)
        else rows
    )
