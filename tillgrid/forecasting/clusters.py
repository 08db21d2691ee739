"""Cluster items by their monthly demand distribution in the first year after launch."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillgrid.functions.numeric import total
from tillgrid.model import DEFAULT_SPEC, ITEM, MONTH, TARGET, PanelSpec
from tillgrid.operators.totals import build_sparse_panel
from tillgrid.sources.tables import read_sales
from tillgrid.sources.workspace import materialize

MONTHS_PER_YEAR = 12


def build_first_year_profiles(
    sales_df: DataFrame, spec: PanelSpec = DEFAULT_SPEC
) -> DataFrame:
    """Return total first-year demand and monthly shares for items with a complete first year and positive demand."""
    launch_month = F.col("launch")
    monthly_demand = F.array(
        *(
            total("demand", F.col(MONTH) - launch_month == month_offset)
            for month_offset in range(MONTHS_PER_YEAR)
        )
    )
    return (
        build_sparse_panel(sales_df, spec)
        .groupBy(MONTH, ITEM)
        .agg(F.sum(TARGET).alias("demand"))
        .withColumn("launch", F.min(MONTH).over(Window.partitionBy(ITEM)))
        .filter(
            (launch_month + MONTHS_PER_YEAR <= spec.scoring_month)
            & (F.col(MONTH) < launch_month + MONTHS_PER_YEAR)
        )
        .groupBy(ITEM)
        .agg(F.sum("demand").alias("first_year_units"), monthly_demand.alias("profile"))
        .filter(F.col("first_year_units") > 0)
        .withColumn(
            "profile",
            F.transform("profile", lambda demand: demand / F.col("first_year_units")),
        )
    )


def item_demand_clusters(
    spark: SparkSession,
    tables: str,
    spec: PanelSpec = DEFAULT_SPEC,
    clusters: int = 8,
    seed: int = 1,
) -> DataFrame:
    """Cluster first-year demand profiles with k-means to separate short-lived from steady demand."""
    profiles_df = materialize(
        build_first_year_profiles(read_sales(spark, tables), spec)
    )
    if profiles_df.isEmpty():
        return profiles_df.withColumn("cluster_id", F.lit(0))
    features_df = profiles_df.withColumn("features", array_to_vector(F.col("profile")))
    return (
        KMeans(predictionCol="cluster_id", k=clusters, seed=seed)
        .fit(features_df)
        .transform(features_df)
        .drop("features")
    )
