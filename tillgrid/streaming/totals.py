"""Incrementally update monthly totals and the zero-filled panel from a sales stream."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillgrid.functions.numeric import clip_target, total
from tillgrid.maintenance.panel import cells_table
from tillgrid.maintenance.totals import (
    FIRST_RECEIVED,
    aggregate_batch_totals,
    merge_sales,
    totals_table,
)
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
from tillgrid.operators.grid import Grid, spread_by_month
from tillgrid.operators.merge import partition_values
from tillgrid.operators.totals import filter_sales_history
from tillgrid.session import UNSORTED_WRITE_SETTINGS, with_settings
from tillgrid.sizing import repartition_by_key
from tillgrid.sources.store import Batch
from tillgrid.sources.workspace import materialize, resolve_output_folder
from tillgrid.streaming.batches import (
    create_batch_writer,
    run_available_now,
    read_sales_stream,
)


def totals_writer(sales: DataFrame, output: str) -> DataStreamWriter:
    """Create a writer that merges each batch into the ``monthly_totals`` table."""
    totals = totals_table(sales.sparkSession, output)
    return create_batch_writer(
        sales,
        f"{totals.path}/progress",
        lambda batch_df, batch: merge_sales(totals, batch_df, batch),
    )


def stream_monthly_totals(
    spark: SparkSession,
    landing: str,
    output: str | None = None,
    spec: PanelSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Incrementally update monthly totals. Sums are stored unclipped so that late product returns apply correctly."""
    output = resolve_output_folder(spark, output)
    run_available_now(totals_writer(read_sales_stream(spark, landing), output))
    totals_df = totals_table(spark, output).read()
    return totals_df.select(
        *CELL_KEY,
        "sale_rows",
        MONTHLY_UNITS,
        clip_target(MONTHLY_UNITS, spec).alias(TARGET),
    )


def compute_changed_cells(
    stored_df: DataFrame, delta_df: DataFrame, spec: PanelSpec = DEFAULT_SPEC
) -> DataFrame:
    """Return the cells created or changed by the totals in ``delta_df``, given the stored totals for the same months.

    A cell's ``known_since`` is the later of its shop's and its item's first arrival in that month. A shop or item that
    is new to the month, or whose first arrival moves earlier, therefore affects all of its cells. Any other cell
    changes only if its target does.
    """
    is_old = F.col("is_old")
    union_df = stored_df.withColumn("is_old", F.lit(True)).unionByName(
        delta_df.withColumn("is_old", F.lit(False))
    )

    def get_first_arrivals(key: str, prefix: str) -> DataFrame:
        first_received = F.min(FIRST_RECEIVED)
        is_unchanged = first_received.eqNullSafe(
            F.min(F.when(is_old, F.col(FIRST_RECEIVED)))
        )
        return union_df.groupBy(MONTH, key).agg(
            first_received.alias(f"{prefix}_since"),
            is_unchanged.alias(f"{prefix}_settled"),
        )

    grid = Grid(get_first_arrivals(SHOP, "shop"))
    items_df = get_first_arrivals(ITEM, "item")
    sums = total(MONTHLY_UNITS).alias(MONTHLY_UNITS), total(
        MONTHLY_UNITS, is_old
    ).alias("old_units")
    cell_totals_df = (
        repartition_by_key(union_df, *CELL_KEY).groupBy(CELL_KEY).agg(*sums)
    )
    units_df = cell_totals_df.drop("old_units")
    unchanged_items_df = items_df.filter("item_settled")

    def zero_fill_cells(shop_grid: Grid, grid_items_df: DataFrame) -> DataFrame:
        repartition = partial(
            spread_by_month, cells=shop_grid.estimate_cells(grid_items_df)
        )
        return shop_grid.zero_fill(
            units_df, [MONTHLY_UNITS], grid_items_df, repartition
        )

    changed_targets_df = cell_totals_df.filter(
        clip_target(MONTHLY_UNITS, spec) != clip_target("old_units", spec)
    )
    cell_dfs = [
        zero_fill_cells(grid, items_df.filter(~F.col("item_settled"))),
        grid.with_shop_columns(changed_targets_df)
        .filter("shop_settled")
        .join(unchanged_items_df, [MONTH, ITEM]),
    ]
    changed_shops_df = grid.shops.filter(~F.col("shop_settled")).join(
        stored_df.select(MONTH).distinct(), MONTH
    )
    if not changed_shops_df.isEmpty():
        cell_dfs.append(zero_fill_cells(Grid(changed_shops_df), unchanged_items_df))
    value_cols = clip_target(MONTHLY_UNITS, spec).alias(TARGET), F.greatest(
        "shop_since", "item_since"
    ).alias("known_since")
    return reduce(
        DataFrame.union, (df.select(*CELL_KEY, *value_cols) for df in cell_dfs)
    )


def panel_writer(
    sales: DataFrame, output: str, spec: PanelSpec = DEFAULT_SPEC
) -> DataStreamWriter:
    """Create a writer that upserts each batch's changed cells into ``panel_cells``, using sparse totals to find them."""
    panel = cells_table(sales.sparkSession, output)
    totals = totals_table(sales.sparkSession, panel.path)

    def upsert_batch(batch_df: DataFrame, batch: Batch) -> None:
        delta_df = materialize(aggregate_batch_totals(batch_df))
        totals.create(delta_df.schema)
        # Totals are committed after the panel, so if the panel lacks this batch, they still hold the pre-batch state.
        if not panel.has(batch):
            cells_df = compute_changed_cells(
                totals.read(partition_values(delta_df, MONTH)), delta_df, spec
            )
            with with_settings(cells_df.sparkSession, UNSORTED_WRITE_SETTINGS):
                panel.merge(cells_df, batch, arranged=True)
        totals.merge(delta_df, batch)

    return create_batch_writer(
        filter_sales_history(sales, spec), f"{panel.path}/progress", upsert_batch
    )


def stream_panel_cells(
    spark: SparkSession,
    landing: str,
    output: str | None = None,
    spec: PanelSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Incrementally update the zero-filled panel. After each batch, it is complete for all sales processed so far."""
    output = resolve_output_folder(spark, output)
    run_available_now(panel_writer(read_sales_stream(spark, landing), output, spec))
    return cells_table(spark, output).read()
