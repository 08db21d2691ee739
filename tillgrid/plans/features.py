"""Point-in-time panel features: mean target encodings, last known prices and revenue from prior months.

All features but one are computed per shop or per item on the sparse panel; cells without sales are only counted.
Each pair's last price is forward-filled in the task that expands the item, which avoids shuffling the grid.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tillgrid.functions.numeric import revenue, total
from tillgrid.model import (
    CATEGORY,
    CELL_KEY,
    DEFAULT_SPEC,
    ITEM,
    MONTH,
    PAIR_KEY,
    PRICE,
    SHOP,
    TARGET,
    PanelSpec,
)
from tillgrid.operators.dimensions import require_unique_ids, with_category
from tillgrid.operators.grid import Grid, spread_by_item
from tillgrid.operators.panel import scoring_cells
from tillgrid.operators.totals import build_sparse_panel
from tillgrid.sizing import fits_broadcast, repartition_by_key
from tillgrid.sources import files
from tillgrid.sources.store import StoredTable
from tillgrid.sources.tables import read_table, table_path
from tillgrid.sources.workspace import materialize, resolve_output_folder

FEATURES = [
    "shop_mean",
    "item_mean",
    "shop_category_mean",
    "pair_last_price",
    "item_last_price",
    "shop_revenue",
    "item_revenue",
]
_SOURCE_TABLES = ("daily_sales", "scoring_pairs", "item_catalog")


def feature_table(spark: SparkSession, output: str) -> StoredTable:
    """Return the feature table in ``output``, partitioned by month."""
    return StoredTable(spark, f"{output}/panel_features", MONTH)


def build_features(
    sales: DataFrame,
    scoring_pairs: DataFrame,
    catalog: DataFrame,
    spec: PanelSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Compute ``target`` and ``FEATURES`` for every history cell and distinct scoring pair.

    Means cover all cells of prior months, including those without sales. Items with no known category form one group.
    The last price is the unweighted mean price of the latest prior month with prices. Means and last prices are null
    without prior data. Revenue is the previous month's total, defaulting to 0.
    """
    require_unique_ids(item_catalog=catalog)
    price = F.col(PRICE).cast("double")
    measures = (
        total(price).alias("price_sum"),
        F.count(price).alias("prices"),
        total(revenue()).alias("revenue"),
    )
    pairs = repartition_by_key(scoring_cells(scoring_pairs, spec).dropna(), *PAIR_KEY)
    requested_cells = pairs.distinct().withColumn("requested", F.lit(1))
    combined_cells = build_sparse_panel(sales, spec, *measures).unionByName(
        requested_cells, allowMissingColumns=True
    )
    if not fits_broadcast(catalog):
        combined_cells = repartition_by_key(combined_cells, ITEM)
    # Wrap the category in a struct to make it a null-safe join key.
    sparse_panel = materialize(
        with_category(combined_cells, catalog)
        .withColumn("group", F.struct(CATEGORY))
        .drop(CATEGORY)
    )

    sums = [
        total(name).alias(name) for name in (TARGET, "revenue", "price_sum", "prices")
    ]
    items = materialize(
        repartition_by_key(sparse_panel, ITEM).groupBy(MONTH, ITEM, "group").agg(*sums)
    )
    shops = (
        sparse_panel.groupBy(MONTH, SHOP)
        .agg(*sums)
        .join(_count_cells_per_month(items), MONTH)
    )
    grid = Grid(
        shops.select(
            MONTH,
            SHOP,
            _expanding_mean(SHOP).alias("shop_mean"),
            _previous_month_revenue(SHOP).alias("shop_revenue"),
        )
    )
    item_features = (
        repartition_by_key(items, ITEM)
        .join(_count_cells_per_month(grid.shops), MONTH)
        .select(
            MONTH,
            ITEM,
            "group",
            _expanding_mean(ITEM).alias("item_mean"),
            _last_price(ITEM).alias("item_last_price"),
            _previous_month_revenue(ITEM).alias("item_revenue"),
        )
    )

    value_columns = [TARGET, "price_sum", "prices", "requested"]
    repartition = partial(spread_by_item, cells=grid.estimate_cells(items))
    cells = grid.zero_fill(
        sparse_panel.select(*CELL_KEY, *value_columns),
        value_columns,
        item_features,
        repartition,
    )
    return (
        cells.filter((F.col(MONTH) < spec.scoring_month) | (F.col("requested") > 0))
        .withColumn("pair_last_price", _last_price(ITEM, SHOP))
        .join(
            materialize(_shop_category_means(grid, sparse_panel, items)),
            [MONTH, SHOP, "group"],
        )
        .select(*CELL_KEY, TARGET, *FEATURES)
    )


def panel_feature_table(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    spec: PanelSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Write the panel with point-in-time target means, last prices and revenue, partitioned by month.

    A rerun with the same input files and settings reuses the existing table in ``output``.
    """
    features = feature_table(spark, resolve_output_folder(spark, output))
    version = files.fingerprint(
        spark, [table_path(tables, name) for name in _SOURCE_TABLES], spec
    )
    features.build_once(
        version,
        lambda: build_features(
            *(read_table(spark, tables, name) for name in _SOURCE_TABLES), spec
        ),
    )
    return features.read()


def _shop_category_means(
    grid: Grid, sparse_panel: DataFrame, items: DataFrame
) -> DataFrame:
    """Compute the expanding target mean per shop and category, reusing the grid with the category as the item key."""
    category_key = F.col("group").alias(ITEM)
    targets = sparse_panel.groupBy(MONTH, SHOP, category_key).agg(
        total(TARGET).alias(TARGET)
    )
    category_sizes = items.groupBy(MONTH, category_key).agg(F.count("*").alias("cells"))
    zero_filled = grid.zero_fill(targets, [TARGET], category_sizes, spread_by_item)
    return zero_filled.select(
        MONTH,
        SHOP,
        F.col(ITEM).alias("group"),
        _expanding_mean(ITEM, SHOP).alias("shop_category_mean"),
    )


def _count_cells_per_month(dimension: DataFrame) -> DataFrame:
    """Count one grid dimension's rows per month, which equals the ``cells`` per member of the other dimension."""
    return F.broadcast(dimension.groupBy(MONTH).agg(F.count("*").alias("cells")))


def _prior_months_window(*keys: str) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(MONTH)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _expanding_mean(*keys: str) -> Column:
    return F.sum(TARGET).over(_prior_months_window(*keys)) / F.sum("cells").over(
        _prior_months_window(*keys)
    )


def _last_price(*keys: str) -> Column:
    return F.last(
        F.when(F.col("prices") > 0, F.col("price_sum") / F.col("prices")), True
    ).over(_prior_months_window(*keys))


def _previous_month_revenue(key: str) -> Column:
    return F.coalesce(
        F.sum("revenue").over(
            Window.partitionBy(key).orderBy(MONTH).rangeBetween(-1, -1)
        ),
        F.lit(0.0),
    )
