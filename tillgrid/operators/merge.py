"""Incremental merges whose cost scales with the batch size rather than the table size."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillgrid.sizing import fits_broadcast, num_tasks_for
from tillgrid.sources.store import Batch, Facts, StoredTable, partition_value
from tillgrid.sources.workspace import materialize_with_metrics

# A partition is compacted once it has more than this many layers (appended batches).
MAX_LAYERS = 32
MAX_PRUNING_VALUES = 5_000
# Maximum keys per task when merging layers. The limit is a row count because a stored row can take under a byte.
MAX_KEYS_PER_TASK = 500_000


def partition_values(rows: DataFrame, column: str) -> list:
    """Collect the sorted distinct values of a partition column, which must have low cardinality (e.g. months)."""
    return sorted(row[0] for row in rows.select(column).distinct().collect())


@dataclass(kw_only=True)
class MergeOnReadTable(StoredTable):
    """A table with one row per key that supports upserts without rewriting existing data.

    Each batch is appended as a layer, and partitions with multiple layers are merged at read time. Columns in
    ``combine`` use the aggregate function named there, such as 'sum'; all others take their latest value. Key
    comparison is null-safe. The keys must determine the partition.
    """

    keys: Sequence[str]
    combine: Mapping[str, str]

    def merge(
        self,
        rows: DataFrame,
        batch: Batch = None,
        arranged: bool = False,
        facts: Facts = None,
    ) -> None:
        """Upsert ``rows``, which must be unique by key. They are shuffled once unless already ``arranged`` for writing."""
        self.append(rows if arranged else self.arranged(rows), batch, facts)
        layers_by_partition = group_by_partition(self._latest().folders)
        if to_compact := [
            partition
            for partition, layers in layers_by_partition.items()
            if self._is_due_for_compaction(layers)
        ]:
            self.replace(to_compact, self.arranged(self.read(to_compact)))

    def read(self, partitions: Iterable | None = None) -> DataFrame:
        commit = self._latest()
        partition_layers = group_by_partition(commit.folders_of(partitions)).values()
        single_layer_df = self._scan(
            commit, [layers[0] for layers in partition_layers if len(layers) == 1]
        )
        base_folders = [layers[0] for layers in partition_layers if len(layers) > 1]
        update_folders = [
            folder for layers in partition_layers for folder in layers[1:]
        ]
        if not update_folders:
            return single_layer_df
        if self.combine:
            layers_df = self._scan(
                commit, base_folders + update_folders, revision="long"
            )
            num_tasks = max(
                num_tasks_for(layers_df), layers_df.count() // MAX_KEYS_PER_TASK + 1
            )
            return single_layer_df.unionByName(
                self._resolved(layers_df.repartition(num_tasks, *self.keys))
            )
        # Updates overwrite earlier rows, so tasks hold only the updates in memory and stream the base layers.
        base_df = self._scan(commit, base_folders)
        updates_df = self._scan(commit, update_folders, revision="long")
        if (update_count := updates_df.count()) <= MAX_KEYS_PER_TASK:
            unchanged_df = _null_safe_join(
                base_df, F.broadcast(updates_df), self.keys, "left_anti"
            )
        else:
            num_tasks = max(
                num_tasks_for(base_df), update_count // MAX_KEYS_PER_TASK + 1
            )
            unchanged_df = _anti_join(base_df, updates_df, self.keys, num_tasks)
            updates_df = updates_df.repartition(num_tasks, *self.keys)
        return single_layer_df.unionByName(unchanged_df).unionByName(
            self._resolved(updates_df)
        )

    def _resolved(self, layers_df: DataFrame) -> DataFrame:
        def merge_column(name: str) -> Column:
            agg_function = self.combine.get(name)
            return (
                F.call_function(agg_function, F.col(name))
                if agg_function
                else F.max_by(name, "revision")
            ).alias(name)

        keys = [
            name
            for name in layers_df.columns
            if name in self.keys or name == self.partition_by
        ]
        return layers_df.groupBy(keys).agg(
            *map(merge_column, layers_df.drop(*keys, "revision").columns)
        )

    def _is_due_for_compaction(self, layers: list[str]) -> bool:
        return len(layers) > MAX_LAYERS

    def _as_layer(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn("revision", F.lit(self._latest().number).cast("long"))

    def _write(self, rows: DataFrame, folder: str) -> None:
        super()._write(self._as_layer(rows), folder)


def insert_new(
    table: StoredTable,
    rows: DataFrame,
    keys: Sequence[str],
    batch: Batch,
    prune_by: str,
) -> None:
    """Append the ``rows`` whose keys are not yet in the partitioned ``table``, without rewriting existing data.

    Key comparison is null-safe. Files are sorted by the key column ``prune_by``, and reads are pruned to the batch's
    values of it. Those are collected to the driver, so its cardinality must not grow with the row count (e.g. sale date).
    """
    if table.has(batch):
        return
    if table.exists():
        rows, pruning_stats = materialize_with_metrics(
            rows, *_pruning_aggregates(table, prune_by)
        )
        rows = _null_safe_join(
            rows,
            find_existing_rows(table, rows, keys, prune_by, pruning_stats),
            keys,
            "left_anti",
        )
    table.append(
        table.arranged(rows).sortWithinPartitions(table.partition_by, prune_by), batch
    )


def find_existing_rows(
    table: StoredTable,
    rows: DataFrame,
    keys: Sequence[str],
    prune_by: str,
    pruning_stats: Sequence | None = None,
) -> DataFrame:
    """Return a superset of the stored rows whose keys match ``rows``. ``pruning_stats`` are computed if not given.

    If the batch can be broadcast, only the matching rows are returned and no other stored row is shuffled. For a
    larger batch, all rows left after pruning are returned, since a semi join would shuffle both sides again.
    """
    partitions, prune_values, has_null = (
        pruning_stats or rows.agg(*_pruning_aggregates(table, prune_by)).first()
    )
    stored_df = table.read(partitions)
    if len(prune_values) <= MAX_PRUNING_VALUES:
        stored_df = stored_df.filter(
            F.col(prune_by).isin(prune_values) | (F.col(prune_by).isNull() & has_null)
        )
    return (
        _null_safe_join(stored_df, rows, keys, "left_semi")
        if fits_broadcast(rows)
        else stored_df
    )


def _pruning_aggregates(table: StoredTable, prune_by: str) -> list[Column]:
    """Build the pruning aggregates: distinct partitions, distinct ``prune_by`` values, and whether any of those is null."""
    prune_values = F.slice(F.collect_set(prune_by), 1, MAX_PRUNING_VALUES + 1)
    return [
        F.collect_set(table.partition_by),
        prune_values,
        F.count_if(F.col(prune_by).isNull()) > 0,
    ]


def compact(table: StoredTable) -> None:
    """Rewrite a table to compact the small files left by many batches, preserving its rows and batch labels."""
    table.overwrite(table.arranged(table.read()))


def group_by_partition(folders: Iterable[str]) -> dict[str, list[str]]:
    folders_by_partition = defaultdict(list)
    for folder in folders:
        folders_by_partition[partition_value(folder)].append(folder)
    return folders_by_partition


def _null_safe_join(
    rows: DataFrame, other_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    join_conditions = [
        F.col(f"this.{key}").eqNullSafe(F.col(f"other.{key}")) for key in keys
    ]
    return rows.alias("this").join(other_df.alias("other"), join_conditions, how)


def _anti_join(
    rows: DataFrame, other_df: DataFrame, keys: Sequence[str], num_tasks: int
) -> DataFrame:
    """Return the ``rows`` whose keys are not in ``other_df``. Each task holds only one partition of the keys of ``other_df``.

    A struct join key makes the join null-safe. With ``eqNullSafe`` Spark would shuffle again, ignoring ``num_tasks``.
    """
    join_key = F.struct(*keys)
    other_keys_df = (
        other_df.select(join_key.alias("_key"))
        .repartition(num_tasks, "_key")
        .hint("shuffle_hash")
    )
    return rows.join(other_keys_df, join_key == F.col("_key"), "left_anti")
