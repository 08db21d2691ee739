"""Drift between each history month and the scoring rows, for choosing representative training and validation months.

Within a month's grid, all shops have the same number of cells, as do all items. A value's share of the cells
therefore equals its share of the month's shops or items, so the grid never needs to be expanded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillgrid.functions.columns import explode_rows
from tillgrid.functions.numeric import total
from tillgrid.functions.text import city_name, main_category_name, minor_category_name
from tillgrid.model import (
    CATEGORY,
    CATEGORY_NAME,
    DEFAULT_SPEC,
    ITEM,
    MONTH,
    SHOP,
    SHOP_NAME,
    PanelSpec,
)
from tillgrid.operators.dimensions import require_unique_keys, with_category
from tillgrid.operators.panel import scoring_cells
from tillgrid.operators.totals import filter_sales_history
from tillgrid.sources.tables import Inputs, read_inputs
from tillgrid.sources.workspace import materialize

_DISTRIBUTION_KEY = [MONTH, "attribute"]


def compute_attribute_distributions(
    inputs: Inputs, spec: PanelSpec = DEFAULT_SPEC
) -> DataFrame:
    """Compute a ``weight`` per month, ``attribute`` and ``value``, proportional to its cell or scoring row count.

    Null and unmatched attributes are grouped under a single null value.
    """
    history = filter_sales_history(inputs.daily_sales, spec)
    scoring = scoring_cells(inputs.scoring_pairs, spec)

    def compute_weights(key: str) -> DataFrame:
        active_keys = (
            history.select(MONTH, key).distinct().withColumn("count", F.lit(1))
        )
        return active_keys.unionByName(scoring.groupBy(MONTH, key).count())

    def unpivot_attributes(df: DataFrame, **attributes: Column) -> DataFrame:
        values = (
            {"attribute": F.lit(name), "value": value.cast("string")}
            for name, value in attributes.items()
        )
        return df.select(MONTH, explode_rows(*values), "count")

    shops = compute_weights(SHOP).join(
        inputs.shops.select(SHOP, SHOP_NAME), SHOP, "left"
    )
    categories = inputs.item_categories.select(CATEGORY, CATEGORY_NAME)
    items = with_category(compute_weights(ITEM), inputs.item_catalog).join(
        categories, CATEGORY, "left"
    )
    category_levels = {
        "main": main_category_name(CATEGORY_NAME),
        "minor": minor_category_name(CATEGORY_NAME),
    }
    shop_attributes = unpivot_attributes(
        shops, shop=F.col(SHOP), city=city_name(SHOP_NAME)
    )
    item_attributes = unpivot_attributes(
        items, item=F.col(ITEM), category=F.col(CATEGORY), **category_levels
    )
    return (
        shop_attributes.union(item_attributes)
        .groupBy(*_DISTRIBUTION_KEY, "value")
        .agg(F.sum("count").alias("weight"))
    )


def scoring_drift_report(
    spark: SparkSession, tables: str, spec: PanelSpec = DEFAULT_SPEC
) -> DataFrame:
    """Compare each history month's distributions of shops, items and their attributes with those of the scoring rows.

    ``distance`` is the total variation distance: 0 for identical distributions, 1 for disjoint ones. ``unseen_share``
    is the fraction of scoring rows whose value is absent from the month. Both are null if there are no scoring rows.
    """
    inputs = read_inputs(spark, tables)
    require_unique_keys(inputs)
    distributions = materialize(compute_attribute_distributions(inputs, spec))
    is_scoring = F.col(MONTH) == spec.scoring_month
    request_count = inputs.scoring_pairs.count()

    # Wrap the value in a struct to make it a null-safe join key.
    keyed = distributions.withColumn("value", F.struct("value"))
    scoring_counts = keyed.filter(is_scoring).select(
        "attribute", "value", F.col("weight").alias("requests")
    )
    dimension_totals = (
        total("weight", F.col("attribute") == dimension).alias(dimension)
        for dimension in ("shop", "item")
    )
    grid_sizes = F.broadcast(distributions.groupBy(MONTH).agg(*dimension_totals))
    dimension_size = F.when(
        F.col("attribute").isin("shop", "city"), F.col("shop")
    ).otherwise(F.col("item"))
    joined = (
        keyed.filter(~is_scoring)
        .join(scoring_counts, ["attribute", "value"], "left")
        .join(grid_sizes, MONTH)
    )

    # The distance is the sum of positive share differences. Integer arithmetic gives exactly 0 for equal distributions.
    scaled_diff = (
        _to_decimal(F.col("weight")) * request_count
        - _to_decimal(F.zeroifnull("requests")) * dimension_size
    )
    return joined.groupBy(
        *_DISTRIBUTION_KEY, (F.col("shop") * F.col("item")).alias("cells")
    ).agg(
        F.try_divide(
            total(scaled_diff, scaled_diff > 0).cast("double"),
            F.sum("weight") * float(request_count),
        ).alias("distance"),
        F.try_divide(request_count - total("requests"), F.lit(request_count)).alias(
            "unseen_share"
        ),
    )


def _to_decimal(count: Column) -> Column:
    return count.cast("decimal(18, 0)")
