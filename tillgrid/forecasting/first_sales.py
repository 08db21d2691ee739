"""Rank the known items that each shop is most likely to sell for the first time.

A pair's score is the item's predicted log-odds of a first sale in a new shop, plus a non-negative boost for
the shop's category affinity. Items within a category therefore rank the same in every shop, so the exact
top-N pairs can be found without a cross join of shops and items.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillgrid.forecasting.models import log_odds
from tillgrid.model import (
    CATEGORY,
    CELL_KEY,
    DEFAULT_SPEC,
    ITEM,
    MONTH,
    PAIR_KEY,
    SHOP,
    PanelSpec,
)
from tillgrid.operators.dimensions import with_category
from tillgrid.operators.duplicates import COPY_COUNT, expand_duplicates
from tillgrid.operators.ranking import add_rank, top_n_per_group
from tillgrid.operators.totals import filter_sales_history
from tillgrid.sources.tables import read_sales, read_table
from tillgrid.sources.workspace import checkpoint, materialize

# Both score components are rounded to this many decimals so that floating-point addition cannot introduce ties.
DECIMALS = 8
# When a shop has average affinity for a category, the odds are multiplied by 1 plus this value.
CATEGORY_PRIOR_STRENGTH = 8.0
TERM_BIN_WIDTH = 0.3

_ALL_ITEMS = "all"


def estimate_item_log_odds(
    cells: DataFrame, pairs_df: DataFrame, shop_count: int, month: int
) -> DataFrame:
    """Estimate each item's ``log_odds`` of a first sale in a given shop in the month after ``month``.

    Each item and earlier month is a training example that counts, among shops that had not yet sold the item,
    how many did and did not the next month. Examples are binned by feature value to fit a weighted logistic regression.
    """

    def collect_monthly_counts(df: DataFrame, output_col: str) -> DataFrame:
        counts_df = df.groupBy(ITEM, MONTH).count()
        return counts_df.groupBy(ITEM).agg(
            F.map_from_entries(F.collect_list(F.struct(MONTH, "count"))).alias(
                output_col
            )
        )

    def count_at_offset(map_col: str, offset: int) -> Column:
        return F.zeroifnull(F.try_element_at(map_col, F.col(MONTH) + offset))

    cumulative_shops = F.col("reached")
    next_month_new_shops = count_at_offset("new_shops", 1)
    raw_features = [
        *(count_at_offset("shops", offset) for offset in (0, -1, -2)),
        cumulative_shops,
        F.col(MONTH) - F.col("launch"),
    ]
    features = {
        f"term_{index}": F.log1p(feature) for index, feature in enumerate(raw_features)
    }
    item_months_df = materialize(
        collect_monthly_counts(cells, "shops")
        .join(collect_monthly_counts(pairs_df, "new_shops"), ITEM)
        .withColumn("launch", F.array_min(F.map_keys("new_shops")))
        .withColumn(MONTH, F.explode(F.sequence("launch", F.lit(month))))
        .withColumn(
            "reached",
            F.sum(count_at_offset("new_shops", 0)).over(
                Window.partitionBy(ITEM).orderBy(MONTH)
            ),
        )
        .withColumns(
            {
                **features,
                "won": next_month_new_shops,
                "missed": shop_count - cumulative_shops - next_month_new_shops,
            }
        )
        .select(ITEM, MONTH, *features, "won", "missed")
    )
    train_df = checkpoint(
        item_months_df.filter(F.col(MONTH) < month)
        .groupBy(
            *(
                F.floor(F.col(name) / TERM_BIN_WIDTH).alias(f"{name}_bin")
                for name in features
            )
        )
        .agg(
            *(F.avg(name).alias(name) for name in features),
            F.array(F.sum("missed"), F.sum("won")).alias("outcomes"),
        )
        .select(*features, F.posexplode("outcomes").alias("label", "weight"))
        .filter(F.col("weight") > 0)
    )

    current_df = item_months_df.filter(F.col(MONTH) == month)
    if train_df.select("label").distinct().count() < 2:
        # Training needs both classes, so fall back to ranking items by the number of shops that sold them.
        return current_df.select(ITEM, F.round("term_0", DECIMALS).alias("log_odds"))
    regression = LogisticRegression(
        weightCol="weight", regParam=1e-4, maxIter=20, tol=1e-4
    )
    model = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(features), outputCol="features"),
            regression,
        ]
    ).fit(train_df)
    return current_df.select(
        ITEM,
        F.round(log_odds(model.stages[-1], list(features)), DECIMALS).alias("log_odds"),
    )


def compute_category_boosts(pairs_df: DataFrame, pair_count: int) -> DataFrame:
    """Compute a ``boost`` for each shop and category it has sold in, increasing with the shop's category affinity."""
    counts_df = pairs_df.groupBy(SHOP, CATEGORY).count()
    shop_totals_df = counts_df.groupBy(SHOP).agg(F.sum("count").alias("shop_pairs"))
    category_totals_df = counts_df.groupBy(CATEGORY).agg(
        F.sum("count").alias("category_pairs")
    )
    expected_count = F.col("shop_pairs") / pair_count * F.col("category_pairs")
    boost = F.round(
        F.log1p(CATEGORY_PRIOR_STRENGTH * F.col("count") / (expected_count + 1)),
        DECIMALS,
    )
    return (
        counts_df.join(shop_totals_df, SHOP)
        .join(category_totals_df, CATEGORY)
        .select(SHOP, CATEGORY, boost.alias("boost"))
    )


def recommend_unseen_items(
    shops_df: DataFrame,
    items_df: DataFrame,
    boosts_df: DataFrame,
    seen_df: DataFrame,
    count: int,
) -> DataFrame:
    """Return each shop's top ``count`` items by ``log_odds + boost``, excluding the pairs in ``seen_df``.

    Items are ranked in one list per category and in one global list. If a shop has sold n items from a
    list, its top unsold items are within the first n + ``count``. The candidate set is therefore proportional
    to the number of seen pairs and still contains the exact top results.
    """
    category_list_key = F.col(CATEGORY).cast("string")
    list_keys = F.explode(
        F.array_compact(F.array(F.lit(_ALL_ITEMS), category_list_key))
    ).alias("list")
    entries_df = items_df.select(
        ITEM, "log_odds", (-F.col("log_odds")).alias("descending"), list_keys
    )
    ranked_df = add_rank(entries_df, ["descending", ITEM], "place", within=["list"])

    shop_lists_df = boosts_df.join(shops_df, SHOP, "left_semi").select(
        SHOP, category_list_key.alias("list"), "boost"
    )
    shop_lists_df = shop_lists_df.union(
        shops_df.select(SHOP, F.lit(_ALL_ITEMS), F.lit(0.0))
    )
    seen_counts_df = seen_df.select(SHOP, list_keys).groupBy(SHOP, "list").count()
    limits_df = shop_lists_df.join(seen_counts_df, [SHOP, "list"], "left").withColumn(
        COPY_COUNT, F.zeroifnull("count") + count
    )

    candidates_df = (
        expand_duplicates(limits_df.drop("count"), position="place")
        .join(ranked_df, ["list", "place"])
        .groupBy(PAIR_KEY)
        .agg(F.max(F.col("log_odds") + F.col("boost")).alias("score"))
        .join(seen_df, PAIR_KEY, "left_anti")
    )
    return top_n_per_group(
        candidates_df, [SHOP], [F.desc("score"), F.asc(ITEM)], count, "item_rank"
    )


def unseen_pair_ranking(
    spark: SparkSession, tables: str, spec: PanelSpec = DEFAULT_SPEC, count: int = 20
) -> DataFrame:
    """Rank each active shop's most likely first sales for the last history month, and flag those that occurred."""
    history_df = filter_sales_history(read_sales(spark, tables), spec)
    catalog_df = read_table(spark, tables, "item_catalog")
    cutoff_month = spec.last_month - 1
    cells_df = materialize(
        history_df.filter(F.col(MONTH) <= cutoff_month).select(CELL_KEY).distinct()
    )
    pairs_df = materialize(
        with_category(
            cells_df.groupBy(PAIR_KEY).agg(F.min(MONTH).alias(MONTH)), catalog_df
        )
    )
    shop_count, pair_count = pairs_df.agg(F.count_distinct(SHOP), F.count("*")).first()

    items_df = materialize(
        with_category(
            estimate_item_log_odds(cells_df, pairs_df, shop_count, cutoff_month),
            catalog_df,
        )
    )
    active_shops_df = (
        cells_df.filter(F.col(MONTH) == cutoff_month).select(SHOP).distinct()
    )
    top_items_df = recommend_unseen_items(
        active_shops_df,
        items_df,
        compute_category_boosts(pairs_df, pair_count),
        pairs_df,
        count,
    )

    actuals_df = (
        history_df.filter(F.col(MONTH) == spec.last_month)
        .select(PAIR_KEY)
        .distinct()
        .withColumn("hit", F.lit(True))
    )
    return (
        top_items_df.join(actuals_df, PAIR_KEY, "left")
        .select(SHOP, "item_rank", ITEM, "score", "hit")
        .fillna(False)
    )
