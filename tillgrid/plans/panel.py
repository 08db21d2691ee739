"""The training panel and its intermediate transformations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillgrid.functions.numeric import revenue
from tillgrid.model import (
    CATEGORY,
    CATEGORY_NAME,
    CELL_KEY,
    DEFAULT_SPEC,
    ITEM,
    ITEM_NAME,
    MONTH,
    SALE_COLUMNS,
    SHOP,
    SHOP_NAME,
    TARGET,
    PanelSpec,
)
from tillgrid.operators.dimensions import enrich, item_attributes
from tillgrid.operators.encoding import apply_codes, code_book
from tillgrid.operators.grid import (
    Grid,
    active_items,
    active_shops,
    spread_by_item,
    zero_filled_totals,
)
from tillgrid.operators.lags import lag_name, lagged_cells
from tillgrid.operators.panel import build_panel, scoring_cells
from tillgrid.operators.ranking import add_rank, add_running_count
from tillgrid.operators.totals import (
    filter_sales_history,
    build_sparse_panel,
    sum_by_cell,
)
from tillgrid.session import run_in_parallel
from tillgrid.sources.store import StoredTable
from tillgrid.sources.tables import (
    inputs_fingerprint,
    read_inputs,
    read_sales,
    read_table,
)
from tillgrid.sources.workspace import materialize, resolve_output_folder


def panel_table(spark: SparkSession, output: str) -> StoredTable:
    """Return the panel table in ``output``. ``read([month])`` scans only that month's partition."""
    return StoredTable(spark, f"{output}/panel", MONTH)


def training_panel(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    spec: PanelSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Build the zero-filled (month, shop, item) training panel for demand models and write it partitioned by month.

    A rerun with the same input files and settings reuses the existing panel in ``output``.
    """
    panel = panel_table(spark, resolve_output_folder(spark, output))
    panel.build_once(
        inputs_fingerprint(spark, tables, spec),
        lambda: build_panel(read_inputs(spark, tables), spec),
    )
    return panel.read()


def monthly_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Sum daily units per month, shop and item, without clipping or filtering by month."""
    return sum_by_cell(read_sales(spark, tables))


def sales_revenue(spark: SparkSession, tables: str) -> DataFrame:
    """Add revenue (price times units) to every sales row."""
    return read_sales(spark, tables).select(*SALE_COLUMNS, revenue().alias("revenue"))


def period_grid(
    spark: SparkSession, tables: str, spec: PanelSpec = DEFAULT_SPEC
) -> DataFrame:
    """Cross join each month's active shops and items, numbering the cells in month, shop and item order.

    A cell's position is its offset (the cell count of all preceding months and shops) plus its item's rank within
    the month, so only the small shop and item tables are sorted rather than the full grid.
    """
    history = filter_sales_history(read_sales(spark, tables), spec)
    items = materialize(active_items(history))
    shops = active_shops(history).join(items.groupBy(MONTH).count(), MONTH)
    offsets = add_running_count(
        materialize(shops), [MONTH, SHOP], weight="count"
    ).select(MONTH, SHOP, "preceding")
    cells = Grid(offsets).expand(
        spread_by_item(add_rank(items, [ITEM], "item_rank", within=[MONTH]))
    )
    return cells.select(
        *CELL_KEY, (F.col("preceding") + F.col("item_rank")).alias("grid_position")
    )


def unclipped_panel(
    spark: SparkSession, tables: str, spec: PanelSpec = DEFAULT_SPEC
) -> DataFrame:
    """Return unclipped monthly units for every history cell, for planning that needs actual volumes."""
    return zero_filled_totals(read_sales(spark, tables), spec)


def lagged_panel(
    spark: SparkSession,
    tables: str,
    spec: PanelSpec = DEFAULT_SPEC,
    lags: Sequence[int] = (1, 2, 3, 12),
) -> DataFrame:
    """Return every history cell's target with the lagged targets of the same shop and item."""
    history = filter_sales_history(read_sales(spark, tables), spec)
    cells = lagged_cells(
        Grid(active_shops(history)), build_sparse_panel(history, spec), lags
    )
    return cells.select(*CELL_KEY, TARGET, *map(lag_name, lags))


def enrich_sales(spark: SparkSession, tables: str) -> DataFrame:
    """Join shop, item and category names onto every sales row."""
    dimensions = (
        read_table(spark, tables, name)
        for name in ("shops", "item_catalog", "item_categories")
    )
    return enrich(read_sales(spark, tables), *dimensions).select(
        *SALE_COLUMNS, SHOP_NAME, ITEM_NAME, CATEGORY, CATEGORY_NAME
    )


def item_category_levels(spark: SparkSession, tables: str) -> DataFrame:
    """Return each catalog item's main and minor category codes, as used in the panel."""
    return item_attributes(
        read_table(spark, tables, "item_catalog"),
        read_table(spark, tables, "item_categories"),
    )


def label_encode_keys(
    spark: SparkSession, tables: str, spec: PanelSpec = DEFAULT_SPEC
) -> DataFrame:
    """Label-encode shops and items with consecutive codes in id order, shared by history and scoring rows."""
    history = read_sales(spark, tables).select(
        F.lit("history").alias("origin"), *CELL_KEY
    )
    scoring = scoring_cells(
        read_table(spark, tables, "scoring_pairs"), spec
    ).withColumn("origin", F.lit("scoring"))
    combined = history.unionByName(scoring)
    shop_lookup, item_lookup = run_in_parallel(
        spark, lambda key: materialize(code_book(combined, key)), [SHOP, ITEM]
    )
    return apply_codes(
        apply_codes(combined, shop_lookup, SHOP, "shop_code"),
        item_lookup,
        ITEM,
        "item_code",
    )
