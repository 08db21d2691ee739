"""Shop, item and category dimension lookups.

Lookups are left joins on the dimension's unique key, so they neither drop nor duplicate rows. They use no
broadcast hint: Spark broadcasts a dimension that is below the session's threshold, and otherwise uses a
shuffle join and splits skewed partitions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillgrid.errors import BadValueError
from tillgrid.functions.columns import require_columns
from tillgrid.functions.text import city_name, main_category_name, minor_category_name
from tillgrid.model import (
    CATEGORY,
    CATEGORY_NAME,
    CITY,
    ITEM,
    MAIN_CATEGORY,
    MINOR_CATEGORY,
    SHOP,
    SHOP_NAME,
)
from tillgrid.operators.encoding import label_encode
from tillgrid.sources.tables import Inputs

DIMENSION_KEYS = {"item_catalog": ITEM, "item_categories": CATEGORY, "shops": SHOP}


def require_unique_keys(inputs: Inputs) -> None:
    """Run ``require_unique_ids`` on the three dimension tables of ``inputs``."""
    require_unique_ids(**{name: getattr(inputs, name) for name in DIMENSION_KEYS})


def require_unique_ids(**dimensions: DataFrame) -> None:
    """Raise if a dimension has duplicate ids, which would fan out joins. Null ids never match and are ignored."""

    def find_duplicate_ids(name: str) -> DataFrame:
        key = DIMENSION_KEYS[name]
        counts = (
            require_columns(dimensions[name], [key], name)
            .dropna(subset=key)
            .groupBy(key)
            .count()
        )
        return counts.filter(F.col("count") > 1).select(
            F.lit(name), F.col(key).cast("string")
        )

    duplicates_df = reduce(DataFrame.union, map(find_duplicate_ids, dimensions)).toDF(
        "table", "id"
    )
    for name, value in duplicates_df.orderBy("table", "id").take(1):
        key = DIMENSION_KEYS[name]
        raise BadValueError(
            f"{name} lists {key} {value} more than once", "duplicate", key
        )


def shop_attributes(shops: DataFrame) -> DataFrame:
    """Return each shop's ``city_id``, label-encoded from the shop name if the column is absent."""
    require_columns(shops, [SHOP], "shops")
    return _with_code(shops, "shops", CITY, SHOP_NAME, city_name(SHOP_NAME)).select(
        SHOP, CITY
    )


def category_attributes(categories: DataFrame) -> DataFrame:
    """Return each category's main and minor id, label-encoded from the category name if the column is absent."""
    df = require_columns(categories, [CATEGORY], "item_categories")
    df = _with_code(
        df,
        "item_categories",
        MAIN_CATEGORY,
        CATEGORY_NAME,
        main_category_name(CATEGORY_NAME),
    )
    df = _with_code(
        df,
        "item_categories",
        MINOR_CATEGORY,
        CATEGORY_NAME,
        minor_category_name(CATEGORY_NAME),
    )
    return df.select(CATEGORY, MAIN_CATEGORY, MINOR_CATEGORY)


def item_attributes(catalog: DataFrame, categories: DataFrame) -> DataFrame:
    """Return each item's category, main category and minor category ids. An unmatched category keeps its id."""
    items = require_columns(catalog, [ITEM, CATEGORY], "item_catalog").select(
        ITEM, CATEGORY
    )
    enriched_df = items.join(category_attributes(categories), CATEGORY, "left")
    return enriched_df.select(ITEM, CATEGORY, MAIN_CATEGORY, MINOR_CATEGORY)


def with_category(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add ``item_category_id``, which is null for null, unknown and uncategorized items."""
    return df.join(catalog.select(ITEM, CATEGORY), ITEM, "left")


def enrich(
    df: DataFrame, shops: DataFrame, catalog: DataFrame, categories: DataFrame
) -> DataFrame:
    """Append all columns of the three dimensions. A null or unmatched join key leaves its dependent columns null."""
    joined_df = (
        df.join(shops, SHOP, "left")
        .join(catalog, ITEM, "left")
        .join(categories, CATEGORY, "left")
    )
    return joined_df.select(
        *dict.fromkeys(
            [*df.columns, *shops.columns, *catalog.columns, *categories.columns]
        )
    )


def _with_code(
    df: DataFrame, table_name: str, code_column: str, source_column: str, label: Column
) -> DataFrame:
    if code_column in df.columns:
        return df
    return label_encode(
        require_columns(df, [source_column], table_name).withColumn(code_column, label),
        code_column,
    )
