"""Build the grid: the cross join of active shops and active items within each month.

The grid is many times larger than the source sales, so it is generated last to avoid shuffling it:
joins and repartitioning operate on one row per month and item, and each task then expands its rows
against that month's shops.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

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
from tillgrid.operators.totals import filter_sales_history, sum_by_cell
from tillgrid.sizing import max_tasks, num_tasks_for
from tillgrid.sources.workspace import checkpoint, materialize

# Broadcast thresholds for shops. If either is exceeded, the grid is split into tiles and built with a shuffle join.
MAX_BROADCAST_SHOPS_PER_MONTH = 2_000
MAX_BROADCAST_SHOP_ROWS = 200_000
TILES_PER_TASK = 8
# A write partitioned by month sorts each task's cells, which takes 100 to 200 bytes per cell.
MAX_CELLS_PER_TASK = 2_000_000


def active_shops(rows: DataFrame) -> DataFrame:
    """Return the distinct (month, shop) pairs in ``rows``."""
    return rows.select(MONTH, SHOP).distinct()


def active_items(rows: DataFrame) -> DataFrame:
    """Return the distinct (month, item) pairs in ``rows``."""
    return rows.select(MONTH, ITEM).distinct()


def compute_monthly_grid_sizes(history: DataFrame) -> DataFrame:
    """Count the distinct ``shops`` and ``items`` per month, and the resulting grid ``cells``."""
    sizes = history.groupBy(MONTH).agg(
        F.count_distinct(SHOP).alias("shops"), F.count_distinct(ITEM).alias("items")
    )
    return sizes.withColumn("cells", F.col("shops") * F.col("items"))


def count_shops_per_month(history: DataFrame) -> DataFrame:
    """Count the distinct ``shops`` per month, which is also the number of cells per item in that month.

    The result has a broadcast hint, since it contains at most one row per history month.
    """
    return F.broadcast(
        history.groupBy(MONTH).agg(F.count_distinct(SHOP).alias("shops"))
    )


def num_tasks_for_cells(rows: DataFrame, cells: int) -> int:
    """Return the number of tasks needed to expand ``rows`` to about ``cells`` cells within ``MAX_CELLS_PER_TASK``."""
    return max(num_tasks_for(rows), math.ceil(cells / MAX_CELLS_PER_TASK))


def spread_by_month(rows: DataFrame, cells: int = 0) -> DataFrame:
    """Range-partition by month and item, so tasks are balanced and a write partitioned by month creates few files.

    Pass the expected number of output ``cells``, if known, to limit the cells written per task.
    """
    return rows.repartitionByRange(num_tasks_for_cells(rows, cells), MONTH, ITEM)


def spread_by_item(rows: DataFrame, cells: int = 0) -> DataFrame:
    """Hash-partition by item, co-locating all its months. Pass ``cells``, if known, to limit the cells per task."""
    return rows.repartition(num_tasks_for_cells(rows, cells), ITEM)


class Grid:
    """The active shops of each month, ready to be cross joined with that month's items.

    ``shops`` has one row per month and shop; any extra columns are carried over to the cells. It is
    checkpointed and counted once, at construction.
    """

    def __init__(self, shops: DataFrame):
        self.shops = checkpoint(shops)
        max_shops, num_rows = (
            self.shops.groupBy(MONTH)
            .count()
            .agg(F.max("count"), F.sum("count"))
            .first()
        )
        self.has_few_shops = (max_shops or 0) <= MAX_BROADCAST_SHOPS_PER_MONTH and (
            num_rows or 0
        ) <= MAX_BROADCAST_SHOP_ROWS

    def estimate_cells(self, rows: DataFrame) -> int:
        """Estimate the number of cells for the months and items in ``rows``, with one scan of those two columns."""
        item_counts = rows.groupBy(MONTH).agg(
            F.approx_count_distinct(ITEM).alias("items")
        )
        monthly_counts = item_counts.join(count_shops_per_month(self.shops), MONTH)
        return (
            monthly_counts.agg(F.sum(F.col("items") * F.col("shops"))).first()[0] or 0
        )

    def with_shop_columns(self, rows: DataFrame, how: str = "inner") -> DataFrame:
        """Join the shop columns to ``rows`` on month and shop."""
        return rows.join(
            F.broadcast(self.shops) if self.has_few_shops else self.shops,
            [MONTH, SHOP],
            how,
        )

    def expand(self, items: DataFrame) -> DataFrame:
        """Expand one row per month and item, already partitioned by month or by item, into one row per cell."""
        return (
            items.join(F.broadcast(self.shops), MONTH)
            if self.has_few_shops
            else self._expand_tiles(items)
        )

    def pack(
        self,
        entries: DataFrame,
        items: DataFrame | None,
        spread: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Aggregate to one row per month and item, collecting each shop's ``entry`` into the ``by_shop`` map.

        Other columns of ``entries`` are item attributes and are preserved. If ``items`` is given, it determines
        the output rows and adds its columns. ``spread`` must co-locate rows with the same month and item.
        """
        if not self.has_few_shops:
            raise ValueError(
                "there are too many shops to hold an item's shops in one row"
            )
        group_keys = [name for name in entries.columns if name not in (SHOP, "entry")]
        by_shop = F.map_from_entries(
            F.collect_list(F.when(F.col(SHOP).isNotNull(), F.struct(SHOP, "entry")))
        )
        if items is None:
            return spread(entries).groupBy(group_keys).agg(by_shop.alias("by_shop"))
        # Union instead of joining, so items and entries share a single shuffle.
        item_structs_df = items.select(MONTH, ITEM, F.struct("*").alias("item"))
        packed_df = (
            spread(entries.unionByName(item_structs_df, allowMissingColumns=True))
            .groupBy(MONTH, ITEM)
            .agg(
                by_shop.alias("by_shop"),
                F.first("item", ignorenulls=True).alias("item"),
            )
        )
        item_columns = (
            f"item.{name}" for name in items.columns if name not in (MONTH, ITEM)
        )
        return packed_df.filter(F.col("item").isNotNull()).select(
            MONTH, ITEM, *item_columns, "by_shop"
        )

    def zero_fill(
        self,
        values: DataFrame,
        measures: Sequence[str],
        items: DataFrame | None = None,
        spread: Callable[[DataFrame], DataFrame] = spread_by_month,
    ) -> DataFrame:
        """Return every cell with its ``measures`` from ``values``, filling missing cells with 0.

        ``values`` has at most one row per cell. ``items`` lists each month's items, plus any columns to carry
        over to their cells. It defaults to the items in ``values`` with that DataFrame's remaining columns.
        """
        if not self.has_few_shops:
            cells = self.expand(
                values.drop(SHOP, *measures).distinct() if items is None else items
            )
            joined_df = cells.join(
                values.select(*CELL_KEY, *measures), CELL_KEY, "left"
            )
            return joined_df.withColumns(
                {name: F.zeroifnull(name) for name in measures}
            )

        entries = values.withColumn("entry", F.struct(*measures)).drop(*measures)
        return self._unpack(self.pack(entries, items, spread), measures)

    def zero_fill_described(
        self,
        values: DataFrame,
        measures: Sequence[str],
        attributes: DataFrame,
        broadcast: bool,
        cells: int,
    ) -> DataFrame:
        """Run ``zero_fill`` for about ``cells`` cells, joining the item ``attributes`` to the packed rows.

        Set ``broadcast`` if the attributes are small enough to broadcast; they are then joined last. Otherwise
        packing reuses the shuffle required by the join, and only the packed rows are repartitioned by month.
        """
        if not self.has_few_shops:
            return self.zero_fill(
                values, measures, active_items(values).join(attributes, ITEM, "left")
            )
        entries = values.withColumn("entry", F.struct(*measures)).drop(*measures)
        spread = partial(spread_by_month, cells=cells)
        if broadcast:
            return self._unpack(
                self.pack(entries, None, spread).join(
                    F.broadcast(attributes), ITEM, "left"
                ),
                measures,
            )
        packed_df = self.pack(entries, None, spread_by_item).join(
            attributes, ITEM, "left"
        )
        # Range partitioning samples its input first, so materialize it to avoid packing and joining twice.
        # The materialized data is far smaller than its sources, so derive the task count from the original plan.
        cell_capacity = num_tasks_for_cells(packed_df, cells) * MAX_CELLS_PER_TASK
        return self._unpack(
            spread(materialize(packed_df), cells=cell_capacity), measures
        )

    def _unpack(self, packed_df: DataFrame, measures: Sequence[str]) -> DataFrame:
        cells = self.expand(packed_df).withColumn(
            "entry", F.try_element_at("by_shop", SHOP)
        )
        return cells.withColumns(
            {name: F.zeroifnull(f"entry.{name}") for name in measures}
        ).drop("by_shop", "entry")

    def _expand_tiles(self, items: DataFrame) -> DataFrame:
        """Join on a square grid of tiles per month, several per task, so even one very large month causes no skew."""
        num_tasks = max_tasks(items.sparkSession)
        num_bands = math.ceil(math.sqrt(TILES_PER_TASK * num_tasks))
        tile_key = [MONTH, "shop_band", "item_band"]

        def assign_tiles(
            rows: DataFrame, key: str, hash_band: str, replica_band: str
        ) -> DataFrame:
            banded_df = rows.withColumn(
                hash_band, F.pmod(F.hash(key), F.lit(num_bands))
            )
            replicated_df = banded_df.withColumn(
                replica_band, F.explode(F.sequence(F.lit(0), F.lit(num_bands - 1)))
            )
            return replicated_df.repartition(num_tasks, *tile_key)

        shops = assign_tiles(self.shops, SHOP, "shop_band", "item_band")
        return (
            assign_tiles(items, ITEM, "item_band", "shop_band")
            .join(shops.hint("merge"), tile_key)
            .drop(*tile_key[1:])
        )


def full_grid(
    sales: DataFrame, spec: PanelSpec = DEFAULT_SPEC, ordered: bool = False
) -> DataFrame:
    """Return the month, shop and item of every history cell. ``ordered`` sorts them, which shuffles the whole grid."""
    history = filter_sales_history(sales, spec)
    grid = Grid(active_shops(history))
    cells = grid.expand(spread_by_month(active_items(history))).select(CELL_KEY)
    return cells.orderBy(CELL_KEY) if ordered else cells


def zero_filled_totals(sales: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Return every history cell with its unclipped ``item_cnt_month``."""
    history = filter_sales_history(sales, spec)
    return (
        Grid(active_shops(history))
        .zero_fill(sum_by_cell(history), [MONTHLY_UNITS])
        .select(*CELL_KEY, MONTHLY_UNITS)
    )


def history_cells(sales: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Return every history cell with its clipped ``target``."""
    return zero_filled_totals(sales, spec).select(
        *CELL_KEY, clip_target(MONTHLY_UNITS, spec).alias(TARGET)
    )
