"""Mergeable quantile sketches stored as tables of logarithmic bucket counts (DDSketch: Masson, Rim and Lee, 2019).

A sketch has at most a few thousand rows regardless of input size, and partial aggregation reduces a hot key to
that size within each task. Merging sums the counts, so results do not depend on partitioning or row order.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RELATIVE_ERROR = 0.005
# Smaller values are treated as 0.
MIN_TRACKED_VALUE = 1e-6

_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)
_ZERO_BUCKET = math.floor(math.log(MIN_TRACKED_VALUE, _BUCKET_GROWTH_FACTOR)) - 1


def sketch(df: DataFrame, keys: Sequence[str], value_column: str) -> DataFrame:
    """Sketch the non-negative ``value_column`` per key, as rows of ``bucket`` and ``count``. Nulls are ignored."""
    bucket = F.when(
        F.col(value_column) >= MIN_TRACKED_VALUE,
        F.ceil(F.log(_BUCKET_GROWTH_FACTOR, value_column)),
    ).otherwise(_ZERO_BUCKET)
    return (
        df.filter(F.col(value_column).isNotNull())
        .groupBy(*keys, bucket.alias("bucket"))
        .count()
    )


def merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches with the same ``keys``, for example across sources or crawls."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("count").alias("count"))


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return each key's ``count`` and a named quantile per entry in ``probabilities``, within ``RELATIVE_ERROR``."""
    key_window = Window.partitionBy(*keys)
    bucket = F.col("bucket")
    cdf = F.sum("count").over(key_window.orderBy(bucket)) / F.sum("count").over(
        key_window
    )
    bucket_value = F.when(
        bucket > _ZERO_BUCKET,
        F.pow(F.lit(_BUCKET_GROWTH_FACTOR), bucket) * (2 / (_BUCKET_GROWTH_FACTOR + 1)),
    ).otherwise(0.0)
    estimates = [
        F.min(F.when(F.col("reached") >= p, bucket_value)).alias(name)
        for name, p in probabilities.items()
    ]
    return (
        sketches.withColumn("reached", cdf)
        .groupBy(*keys)
        .agg(F.sum("count").alias("count"), *estimates)
    )
