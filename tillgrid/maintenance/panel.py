"""Backfill, incremental refresh and monthly rollover for a stored panel of cells and targets."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillgrid.functions.dates import received_before
from tillgrid.functions.numeric import clip_target
from tillgrid.model import (
    CELL_KEY,
    DEFAULT_SPEC,
    ITEM,
    MONTH,
    MONTHLY_UNITS,
    SHOP,
    TARGET,
    PanelSpec,
)
from tillgrid.operators.grid import (
    Grid,
    active_items,
    active_shops,
    history_cells,
    zero_filled_totals,
)
from tillgrid.operators.merge import MergeOnReadTable, partition_values
from tillgrid.operators.panel import append_scoring_month, scoring_cells
from tillgrid.operators.totals import (
    filter_sales_history,
    build_sparse_panel,
    sum_by_cell,
)
from tillgrid.sources.store import StoredTable
from tillgrid.sources.tables import read_sales, read_table
from tillgrid.sources.workspace import (
    literal_table,
    materialize,
    resolve_output_folder,
    create_scratch_folder,
)


def cells_table(spark: SparkSession, output: str) -> MergeOnReadTable:
    """Return the table of panel cells in ``output``, partitioned by month."""
    return MergeOnReadTable(
        spark, f"{output}/panel_cells", MONTH, keys=CELL_KEY, combine={}
    )


def backfill(
    panel: StoredTable,
    sales: DataFrame,
    run: int,
    months: Iterable[int] | None = None,
    spec: PanelSpec = DEFAULT_SPEC,
) -> None:
    """Write the ``months`` (by default the whole history) that are missing from ``panel``, tagged with ``run``.

    Sales are aggregated once. Each month is then zero-filled and committed separately, even if empty, and counts as
    complete from then on. An interrupted run loses only the month in progress, which the next run rewrites.
    """
    stored_months = panel.partitions()
    requested_months = range(spec.scoring_month) if months is None else months
    missing_months = [
        month
        for month in requested_months
        if str(month) not in stored_months and not panel.has(f"month-{month}")
    ]
    if not missing_months:
        return
    totals = StoredTable(panel.spark, create_scratch_folder(panel.spark), MONTH)
    totals.overwrite(
        totals.arranged(
            sum_by_cell(
                filter_sales_history(sales, spec).filter(
                    F.col(MONTH).isin(missing_months)
                )
            )
        )
    )
    grid = Grid(active_shops(totals.read()))
    for month in missing_months:
        cells = grid.zero_fill(totals.read([month]), [MONTHLY_UNITS]).withColumn(
            TARGET, clip_target(MONTHLY_UNITS, spec)
        )
        panel.replace(
            [month], cells.select(*CELL_KEY, TARGET), f"month-{month}", note=str(run)
        )


def summarize_stored_months(panel: StoredTable) -> DataFrame:
    """Return each stored month's cell count, positive cell count, target sum and backfill run, if any."""
    month_runs = [
        (int(month), int(run)) for month, run in panel.partitions().items() if run
    ]
    aggregations = (
        F.count("*").alias("cells"),
        F.count_if(F.col(TARGET) > 0).alias("positive_cells"),
        F.sum(TARGET).alias("target_sum"),
    )
    monthly_stats = panel.read().groupBy(MONTH).agg(*aggregations)
    return monthly_stats.join(
        literal_table(panel.spark, month_runs, f"{MONTH} int, written_by_run int"),
        MONTH,
        "left",
    )


def find_changed_cells(stored_cells: DataFrame, sparse_panel: DataFrame) -> DataFrame:
    """Return the cells that ``sparse_panel`` inserts into ``stored_cells`` or whose target it updates.

    The stored cells are first reduced to their shops, items and non-zero targets. This representation is
    lossless and avoids joining two dense grids.
    """
    old_shops = active_shops(stored_cells).withColumn("old_shop", F.lit(True))
    old_items = active_items(stored_cells).withColumn("old_item", F.lit(True))
    old_targets = stored_cells.filter(F.col(TARGET) != 0).select(
        *CELL_KEY, F.col(TARGET).alias("old_target")
    )

    cells = Grid(
        active_shops(sparse_panel).join(old_shops, [MONTH, SHOP], "left")
    ).zero_fill(
        sparse_panel.withColumnRenamed(TARGET, "new_target").join(
            old_targets, CELL_KEY, "left"
        ),
        ["old_target", "new_target"],
        active_items(sparse_panel).join(old_items, [MONTH, ITEM], "left"),
    )
    existed = F.col("old_shop").isNotNull() & F.col("old_item").isNotNull()
    return cells.filter(~existed | (F.col("old_target") != F.col("new_target"))).select(
        *CELL_KEY,
        F.when(existed, "updated").otherwise("inserted").alias("action"),
        F.when(existed, F.col("old_target")).alias("old_target"),
        "new_target",
    )


def refresh_panel(
    panel: StoredTable, sales: DataFrame, since: date, spec: PanelSpec = DEFAULT_SPEC
) -> DataFrame:
    """Update ``panel`` with the sales received on or after ``since``, and return the changed cells.

    Only months with new rows are compared, and only those with changes are rewritten.
    """
    affected_months = partition_values(
        filter_sales_history(sales, spec).filter(~received_before(since)), MONTH
    )
    sparse_panel = materialize(
        build_sparse_panel(sales.filter(F.col(MONTH).isin(affected_months)), spec)
    )
    changes = materialize(find_changed_cells(panel.read(affected_months), sparse_panel))
    if changed_months := partition_values(changes, MONTH):
        sparse_panel = sparse_panel.filter(F.col(MONTH).isin(changed_months))
        panel.replace(
            changed_months,
            Grid(active_shops(sparse_panel))
            .zero_fill(sparse_panel, [TARGET])
            .select(*CELL_KEY, TARGET),
        )
    return changes


def panel_late_refresh(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    spec: PanelSpec = DEFAULT_SPEC,
    cutoff: date = date(2023, 10, 16),
) -> DataFrame:
    """Refresh the panel built as of ``cutoff`` with late-arriving sales, and return the changed cells."""
    sales = read_sales(spark, tables)
    panel = cells_table(spark, resolve_output_folder(spark, output))
    if not panel.exists():
        panel.overwrite(history_cells(sales.filter(received_before(cutoff)), spec))
    return refresh_panel(panel, sales, cutoff, spec)


def cells_with_placeholders(
    sales: DataFrame, scoring_pairs: DataFrame, spec: PanelSpec = DEFAULT_SPEC
) -> DataFrame:
    """Return the history cells plus a placeholder in the scoring month for each distinct scoring pair."""
    cells = append_scoring_month(
        zero_filled_totals(sales, spec),
        scoring_cells(scoring_pairs, spec).distinct(),
        spec,
    )
    return cells.withColumnRenamed(MONTHLY_UNITS, TARGET)


def roll_over_month(
    panel: StoredTable,
    sales: DataFrame,
    scoring_pairs: DataFrame,
    spec: PanelSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Replace the last history month's placeholders with actual sales, and add placeholders for the scoring month.

    Returns every cell of the two months with the ``action`` applied to it. Earlier months are not read.
    """
    months = [spec.last_month, spec.scoring_month]
    old_cells = panel.read(months).select(*CELL_KEY, F.lit(True).alias("existed"))
    new_cells = cells_with_placeholders(
        sales.filter(F.col(MONTH) == spec.last_month), scoring_pairs, spec
    )
    panel.replace(months, new_cells, f"scoring-month-{spec.scoring_month}")
    action = (
        F.when(F.col("existed").isNull(), "inserted")
        .when(F.col(TARGET).isNull(), "deleted")
        .otherwise("updated")
    )
    return (
        panel.read(months)
        .join(old_cells, CELL_KEY, "full")
        .select(*CELL_KEY, action.alias("action"), TARGET)
    )


def panel_month_rollover(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    spec: PanelSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Roll the previous month's panel over to the current scoring month, and return the affected cells."""
    sales = read_sales(spark, tables)
    scoring_pairs = read_table(spark, tables, "scoring_pairs")
    panel = cells_table(spark, resolve_output_folder(spark, output))
    if not panel.exists():
        panel.overwrite(
            cells_with_placeholders(
                sales, scoring_pairs, replace(spec, scoring_month=spec.last_month)
            )
        )
    return roll_over_month(panel, sales, scoring_pairs, spec)
