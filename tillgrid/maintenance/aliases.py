"""Merge the sales histories of shops that appear twice in the shop table because their id changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillgrid.functions.text import name_key
from tillgrid.model import DEFAULT_SPEC, SHOP, SHOP_NAME, PanelSpec
from tillgrid.operators.totals import filter_sales_history, sum_by_cell
from tillgrid.sources.store import StoredTable
from tillgrid.sources.tables import read_sales, read_table
from tillgrid.sources.workspace import resolve_output_folder

MERGED_SHOP = "merged_shop_id"


def build_shop_aliases(shops: DataFrame) -> DataFrame:
    """Map every shop to the smallest id among shops with the same normalized name (letters and digits only)."""
    keyed_shops = shops.select(SHOP, name_key(SHOP_NAME).alias("name_key"))
    canonical_ids = keyed_shops.groupBy("name_key").agg(F.min(SHOP).alias(MERGED_SHOP))
    return keyed_shops.join(canonical_ids, "name_key", "left").select(
        SHOP, F.coalesce(MERGED_SHOP, SHOP).alias(MERGED_SHOP)
    )


def shop_alias_merge(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    spec: PanelSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Aggregate monthly sales by merged shop id, and write the mapping to the ``shop_aliases`` table."""
    alias_table = StoredTable(
        spark, f"{resolve_output_folder(spark, output)}/shop_aliases"
    )
    alias_table.overwrite(build_shop_aliases(read_table(spark, tables, "shops")))
    remapped_shops = alias_table.read().filter(F.col(SHOP) != F.col(MERGED_SHOP))
    history = filter_sales_history(read_sales(spark, tables), spec).join(
        remapped_shops, SHOP, "left"
    )
    merged = history.withColumn(SHOP, F.coalesce(MERGED_SHOP, SHOP))
    return sum_by_cell(merged, F.count(MERGED_SHOP).alias("moved_rows"))
