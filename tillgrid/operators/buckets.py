"""Merge-on-read tables bucketed by key, so their layers can be merged without a shuffle.

Spark reads bucketing metadata from its catalog, so each table is registered on first use as an external table named
``tillgrid_<digest>``. The catalog entry owns no files and can be dropped whenever no job is running.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from hashlib import sha256
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillgrid.functions.columns import named, quoted
from tillgrid.operators.merge import MergeOnReadTable, group_by_partition
from tillgrid.sizing import num_partitions_for
from tillgrid.sources import files

# Target bytes per bucket for a write. The bucket count is capped at the session's number of tasks.
BUCKET_BYTES = 8 << 20
# The bucket count increases only when a write needs at least this multiple of the current count.
BUCKET_GROWTH_FACTOR = 4


def bucket_count(folder: str) -> int:
    """Parse the bucket count from a folder name, or return 0 if the folder is not bucketed."""
    match = re.match(r"version=b([0-9]+)v", folder)
    return int(match[1]) if match else 0


@dataclass(kw_only=True)
class BucketedTable(MergeOnReadTable):
    """A ``MergeOnReadTable`` bucketed on ``bucket_by``, a subset of its key columns.

    One task reads the same bucket from every layer, so merging layers and grouping or joining on ``bucket_by`` do
    not shuffle stored rows. Unless ``buckets`` is set, the bucket count scales with the size of the write. A
    partition whose layers have different bucket counts is compacted.
    """

    bucket_by: Sequence[str]
    buckets: int | None = None

    def read(self, partitions: Iterable | None = None) -> DataFrame:
        commit = self._latest()
        folders_by_layout = defaultdict(list)
        for layers in group_by_partition(commit.folders_of(partitions)).values():
            folders_by_layout[
                0 if _has_mixed_bucket_counts(layers) else bucket_count(layers[0]),
                len(layers) > 1,
            ] += layers
        empty_df = self._scan(commit, [], revision="long")
        dfs = []
        for (num_buckets, needs_merge), folders in folders_by_layout.items():
            if num_buckets:
                layers_df = self._bucketed_scan(empty_df.schema, num_buckets, folders)
            else:
                layers_df = self._scan(commit, folders, revision="long")
            dfs.append(self._resolved(layers_df) if needs_merge else layers_df)
        columns = list(map(named, empty_df.drop("revision").columns))
        return reduce(DataFrame.union, (df.select(columns) for df in dfs or [empty_df]))

    def arranged(self, df: DataFrame) -> DataFrame:
        bucket_id = F.pmod(
            F.hash(*map(named, self.bucket_by)), F.lit(self._buckets_for(df))
        )
        return (
            df.withColumn("_bucket", bucket_id)
            .hint("rebalance", *self._levels[1:], "_bucket")
            .drop("_bucket")
        )

    def _is_due_for_compaction(self, layers: list[str]) -> bool:
        return _has_mixed_bucket_counts(layers) or super()._is_due_for_compaction(
            layers
        )

    def _buckets_for(self, df: DataFrame) -> int:
        if self.buckets:
            return self.buckets
        current = max(map(bucket_count, self._latest().folders), default=0)
        target = num_partitions_for(df, BUCKET_BYTES)
        return target if target >= BUCKET_GROWTH_FACTOR * current else current

    def _new_version(self, df: DataFrame) -> str:
        return f"version=b{self._buckets_for(df)}v{uuid4().hex}"

    @property
    def _levels(self) -> list[str]:
        """The partition columns, in directory order."""
        return ["version", self.partition_by] if self.partition_by else ["version"]

    def _write(self, df: DataFrame, folder: str) -> None:
        version = folder.rpartition("/")[2]
        if not bucket_count(version):
            super()._write(df, folder)
            return
        layer_df = self._as_layer(df)
        table_name = self._register(layer_df.schema, bucket_count(version))
        insert_columns = [
            column for column in sorted(layer_df.columns) if column != self.partition_by
        ] + self._levels
        versioned_df = layer_df.withColumn("version", F.lit(version.partition("=")[2]))
        versioned_df.select(*map(named, insert_columns)).write.insertInto(table_name)

    def _bucketed_scan(
        self, schema: StructType, num_buckets: int, folders: list[str]
    ) -> DataFrame:
        table_name = self._register(schema, num_buckets)
        partition_columns = list(map(quoted, self._levels))
        partition_values = [
            [segment.partition("=")[2] for segment in folder.split("/")]
            for folder in folders
        ]
        specs = (
            ", ".join(map("{} = '{}'".format, partition_columns, values))
            for values in partition_values
        )
        self.spark.sql(
            f"ALTER TABLE {table_name} ADD IF NOT EXISTS "
            + " ".join(f"PARTITION ({spec})" for spec in specs)
        )
        is_committed = F.concat_ws("/", *map(named, self._levels)).isin(
            list(map("/".join, partition_values))
        )
        return self.spark.table(table_name).filter(is_committed).drop("version")

    def _register(self, schema: StructType, num_buckets: int) -> str:
        columns = ", ".join(
            f"{quoted(name)} {schema[name].dataType.simpleString()}"
            for name in sorted(schema.names)
        )
        location = re.sub(
            r"[\\']", r"\\\g<0>", files.qualify_path(self.spark, self._data)
        )
        ddl = f"""({columns}, version string) USING parquet
            PARTITIONED BY ({", ".join(map(quoted, self._levels))})
            CLUSTERED BY ({", ".join(map(quoted, self.bucket_by))}) INTO {num_buckets} BUCKETS
            LOCATION '{location}'"""
        table_name = f"tillgrid_{sha256(ddl.encode()).hexdigest()[:24]}"
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {table_name} {ddl}")
        return table_name


def _has_mixed_bucket_counts(layers: list[str]) -> bool:
    return len(set(map(bucket_count, layers))) > 1
