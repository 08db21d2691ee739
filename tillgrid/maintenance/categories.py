"""Propagate catalog changes to the category attributes of a stored panel.

Changes are first compared with a list of the panel's items, which avoids scanning any cells. The panel is bucketed
by item, so the cells of stale items are found without a shuffle, and if there are few such items, the other buckets
are pruned. Only changed cells are written, as a new merge-on-read layer. They are also recorded in a numbered change
log, which lets readers consume changes incrementally or time travel to the panel that an earlier model saw.
"""

from __future__ import annotations

from dataclasses import replace
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillgrid.maintenance.catalog import LATEST, load_catalog_lines
from tillgrid.model import (
    CATEGORY,
    CELL_KEY,
    DEFAULT_SPEC,
    ITEM,
    MAIN_CATEGORY,
    MINOR_CATEGORY,
    MONTH,
    TARGET,
    PanelSpec,
)
from tillgrid.operators.buckets import BucketedTable
from tillgrid.operators.dimensions import (
    category_attributes,
    item_attributes,
    require_unique_ids,
)
from tillgrid.operators.grid import Grid, active_shops, num_tasks_for_cells
from tillgrid.operators.merge import MAX_PRUNING_VALUES, MergeOnReadTable
from tillgrid.operators.totals import filter_sales_history, build_sparse_panel
from tillgrid.sources import files
from tillgrid.sources.store import Facts, StoredTable
from tillgrid.sources.tables import read_sales, read_table, table_path
from tillgrid.sources.workspace import materialize_with_metrics, resolve_output_folder

CATEGORY_ATTRIBUTES = [CATEGORY, MAIN_CATEGORY, MINOR_CATEGORY]
OLD_CATEGORY = "old_category_id"
CHANGE_ID = "category_change"


def categorized_panel(spark: SparkSession, output: str) -> BucketedTable:
    """Return the month-partitioned table in ``output`` that holds each cell's target and three category attributes."""
    return BucketedTable(
        spark,
        f"{output}/categorized_panel",
        MONTH,
        keys=CELL_KEY,
        combine={},
        bucket_by=[ITEM],
    )


def write_panel_cells(
    panel: BucketedTable,
    sales: DataFrame,
    catalog: DataFrame,
    categories: DataFrame,
    spec: PanelSpec = DEFAULT_SPEC,
) -> None:
    """Overwrite ``panel`` with every history cell of ``sales``. Each task expands the items of one bucket.

    The bucket count scales with the number of cells, since a task sorts a whole bucket to write or join it. The panel
    is reset to having no catalog changes applied.
    """
    require_unique_ids(item_catalog=catalog, item_categories=categories)
    history = filter_sales_history(sales, spec)
    item_dim = item_attributes(catalog, categories)
    grid = Grid(active_shops(history))
    num_buckets = num_tasks_for_cells(sales, grid.estimate_cells(history))
    # Repartition before the join too: Spark may reuse the join's shuffle for a later one and coalesce its partitions.
    sparse_panel = (
        build_sparse_panel(sales, spec)
        .repartition(num_buckets, ITEM)
        .join(item_dim, ITEM, "left")
    )
    cells = grid.zero_fill(
        sparse_panel, [TARGET], spread=lambda df: df.repartition(num_buckets, ITEM)
    )
    attributes = [F.col(name).cast("bigint") for name in CATEGORY_ATTRIBUTES]
    metadata = {CHANGE_ID: 0, "sources": None}
    replace(panel, buckets=num_buckets).overwrite(
        cells.select(*CELL_KEY, TARGET, *attributes), facts=metadata
    )
    _write_item_list(
        panel,
        history.select(ITEM)
        .distinct()
        .join(item_dim, ITEM, "left")
        .select(ITEM, *attributes),
    )


def get_panel_items(panel: MergeOnReadTable) -> DataFrame:
    """Return the items of ``panel`` with the attributes stored in their cells.

    The list is cached in a side table. It is rebuilt from the cells only if it is out of sync with them, for example
    after an interrupted run or a write by another job.
    """
    item_table = _item_list_table(panel)
    if item_table.fact("cells") != _panel_fingerprint(panel):
        _write_item_list(panel, panel.read())
    return item_table.read()


def find_stale_items(
    cells: DataFrame, assignments: DataFrame, categories: DataFrame
) -> DataFrame:
    """Return the items of ``cells`` with outdated attributes, with their current attributes and ``old_category_id``.

    ``assignments`` sets the category of some items, possibly to null; the others keep theirs. Codes are looked up for
    all items, since a new category can shift the codes of existing ones. An item whose cells disagree has one row per
    distinct set of stored attributes (``held``).
    """
    stored = _nest_stored_attributes(
        cells.select(ITEM, *CATEGORY_ATTRIBUTES).distinct()
    )
    assigned = stored.join(
        assignments.select(ITEM, F.struct(CATEGORY).alias("assigned")), ITEM, "left"
    )
    old_category = F.col("held")[CATEGORY]
    new_category = F.when(F.col("assigned").isNull(), old_category).otherwise(
        F.col("assigned")[CATEGORY]
    )
    enriched = assigned.withColumn(CATEGORY, new_category).join(
        category_attributes(categories), CATEGORY, "left"
    )
    current = [F.col(name).cast("bigint").alias(name) for name in CATEGORY_ATTRIBUTES]
    return enriched.filter(F.struct(*current) != F.col("held")).select(
        ITEM, "held", old_category.alias(OLD_CATEGORY), *current
    )


def recategorize(
    panel: MergeOnReadTable,
    assignments: DataFrame,
    categories: DataFrame,
    metadata: Facts = None,
) -> DataFrame:
    """Update the cells of the items found by ``find_stale_items``, and return the cells whose category changed.

    No cells are added or removed, and all other columns are unchanged. A duplicate id raises ``BadValueError``.
    """
    require_unique_ids(item_catalog=assignments, item_categories=categories)
    items = get_panel_items(panel)
    stale_items, (stale_count,) = materialize_with_metrics(
        find_stale_items(items, assignments, categories), F.count("*")
    )
    if not stale_count:
        panel.record(metadata)
        return _empty_category_changes(panel)
    cells = panel.read()
    if stale_count <= MAX_PRUNING_VALUES:
        cells = cells.filter(
            f"{ITEM} IN ({', '.join(str(int(row[ITEM])) for row in stale_items.select(ITEM).collect())})"
        )
    # Write the log first. If the run fails before the merge, the next run overwrites the entry under the same id.
    change_log = _change_log_table(panel)
    change_id = get_latest_change_id(panel) + 1
    change_log.replace(
        [change_id],
        _update_stale_cells(cells, stale_items).withColumn(CHANGE_ID, F.lit(change_id)),
    )
    panel.merge(
        change_log.read([change_id]).select(cells.columns),
        facts={**(metadata or {}), CHANGE_ID: change_id},
    )
    unchanged = (
        _nest_stored_attributes(items)
        .join(stale_items, [ITEM, "held"], "left_anti")
        .select(ITEM, "held.*")
    )
    _write_item_list(
        panel, unchanged.union(stale_items.select(ITEM, *CATEGORY_ATTRIBUTES))
    )
    return get_category_changes_since(panel, change_id - 1).drop(CHANGE_ID)


def get_latest_change_id(panel: MergeOnReadTable) -> int:
    """Return the id of the latest committed attribute change to ``panel``, or 0 for a newly built panel."""
    return panel.fact(CHANGE_ID) or 0


def get_category_changes_since(panel: MergeOnReadTable, change_id: int) -> DataFrame:
    """Return the ``recategorize`` output of each change committed after ``change_id``, even if its run then failed."""
    recategorized = _read_change_log_since(panel, change_id).filter(
        ~F.col(CATEGORY).eqNullSafe(F.col(OLD_CATEGORY))
    )
    return recategorized.select(
        CHANGE_ID, *CELL_KEY, OLD_CATEGORY, *CATEGORY_ATTRIBUTES
    )


def read_panel_as_of(panel: MergeOnReadTable, change_id: int) -> DataFrame:
    """Read ``panel`` with all attribute changes after ``change_id`` reverted, including shifted codes.

    Other columns, and cells added since, keep their current values. Only the cells of changed items are shuffled.
    """
    cells = panel.read()
    later_changes = _read_change_log_since(panel, change_id)
    changed_items = later_changes.select(ITEM).distinct()
    originals = later_changes.groupBy(CELL_KEY).agg(
        F.min_by("held", CHANGE_ID).alias("held")
    )
    attributes = F.coalesce("held", F.struct(*CATEGORY_ATTRIBUTES))
    changed_cells = cells.join(changed_items, ITEM, "left_semi").join(
        originals, CELL_KEY, "left"
    )
    restored = changed_cells.withColumns(
        {name: attributes[name] for name in CATEGORY_ATTRIBUTES}
    ).select(cells.columns)
    return restored.unionByName(cells.join(changed_items, ITEM, "left_anti"))


def panel_recategorize(
    spark: SparkSession,
    tables: str,
    landing: str,
    output: str | None = None,
    spec: PanelSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Apply the delivered catalog changes to the stored panel, and return the cells whose category changed.

    If ``output`` has no panel yet, it is first built with the categories of ``item_catalog``. Each item's latest
    well-formed line then sets its category in all months. Later runs read only new files, and a rerun on the same
    files reads no cells and writes nothing.
    """
    output = resolve_output_folder(spark, output)
    panel = categorized_panel(spark, output)
    categories = read_table(spark, tables, "item_categories")
    if not panel.exists():
        write_panel_cells(
            panel,
            read_sales(spark, tables),
            read_table(spark, tables, "item_catalog"),
            categories,
            spec,
        )
    source_fingerprint = files.fingerprint(
        spark, [landing, table_path(tables, "item_categories")]
    )
    if panel.fact("sources") == source_fingerprint:
        return _empty_category_changes(panel)
    assignments = (
        load_catalog_lines(spark, landing, output).read([LATEST]).select(ITEM, CATEGORY)
    )
    return recategorize(panel, assignments, categories, {"sources": source_fingerprint})


def _nest_stored_attributes(df: DataFrame) -> DataFrame:
    return df.withColumn("held", F.struct(*CATEGORY_ATTRIBUTES)).drop(
        *CATEGORY_ATTRIBUTES
    )


def _update_stale_cells(cells: DataFrame, stale_items: DataFrame) -> DataFrame:
    """Return the cells matching ``stale_items`` with their new attributes. The join key is the bucket column alone."""
    by_item = stale_items.groupBy(ITEM).agg(
        F.collect_list(F.struct("held", OLD_CATEGORY, *CATEGORY_ATTRIBUTES)).alias(
            "fixes"
        )
    )
    matching_updates = F.filter(
        "fixes", lambda update: update["held"] == F.struct(*CATEGORY_ATTRIBUTES)
    )
    return cells.join(by_item, ITEM).select(
        *cells.drop(*CATEGORY_ATTRIBUTES).columns, F.inline(matching_updates)
    )


def _change_log_table(panel: MergeOnReadTable) -> StoredTable:
    return StoredTable(panel.spark, f"{panel.path}_changes", CHANGE_ID)


def _read_change_log_since(panel: MergeOnReadTable, change_id: int) -> DataFrame:
    """Read the cells written by changes committed after ``change_id``, with their previous attributes in ``held``."""
    if not 0 <= change_id <= (latest_id := get_latest_change_id(panel)):
        raise ValueError(
            f"the panel at {panel.path} has the changes 0 to {latest_id}, and not {change_id}"
        )
    if change_id == latest_id:
        return _empty_category_changes(panel).withColumns(
            {"held": F.struct(*CATEGORY_ATTRIBUTES), CHANGE_ID: F.lit(latest_id)}
        )
    return _change_log_table(panel).read(range(change_id + 1, latest_id + 1))


def _item_list_table(panel: MergeOnReadTable) -> StoredTable:
    return StoredTable(panel.spark, f"{panel.path}_items")


def _panel_fingerprint(panel: MergeOnReadTable) -> str:
    return sha256("\n".join(panel.current_folders()).encode()).hexdigest()


def _write_item_list(panel: MergeOnReadTable, df: DataFrame) -> None:
    _item_list_table(panel).overwrite(
        df.select(ITEM, *CATEGORY_ATTRIBUTES).distinct(),
        facts={"cells": _panel_fingerprint(panel)},
    )


def _empty_category_changes(panel: MergeOnReadTable) -> DataFrame:
    return panel.read([]).select(
        *CELL_KEY, F.col(CATEGORY).alias(OLD_CATEGORY), *CATEGORY_ATTRIBUTES
    )
