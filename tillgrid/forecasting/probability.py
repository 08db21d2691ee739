"""Predict whether a shop sells an item in a month. Most cells are zero, so this is a major part of the forecast."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillgrid.forecasting.features import PanelFeatures
from tillgrid.forecasting.models import LOG_TERMS, group_cells, log_odds, train
from tillgrid.functions.columns import explode_rows
from tillgrid.model import DEFAULT_SPEC, ITEM, PAIR_KEY, SHOP, TARGET, PanelSpec
from tillgrid.sources.tables import read_inputs
from tillgrid.sources.workspace import literal_table


def sale_probability(
    spark: SparkSession,
    tables: str,
    spec: PanelSpec = DEFAULT_SPEC,
    output: str | None = None,
) -> DataFrame:
    """Estimate the probability of a sale in each cell of the last history month.

    The model is a logistic regression trained on earlier months. The scoring pairs are read only when
    the features are shared with other jobs through ``output``.
    """
    if output:
        features = PanelFeatures.of(spark, tables, spec, output)
    else:
        empty_pairs_df = literal_table(spark, [], f"{SHOP} bigint, {ITEM} bigint")
        features = PanelFeatures(
            read_inputs(spark, tables, scoring_pairs=empty_pairs_df), spec
        )
    weighted_labels = explode_rows(
        {TARGET: F.lit(1.0), "cells": F.col("sold")},
        {TARGET: F.lit(0.0), "cells": F.col("cells") - F.col("sold")},
    )
    history_df = features.history(0, spec.last_month - 1)
    train_df = (
        group_cells(history_df, products=False)
        .select(*LOG_TERMS, weighted_labels)
        .filter("cells > 0")
    )
    model = train(
        LogisticRegression(family="binomial", regParam=1e-4, maxIter=30, tol=1e-4),
        LOG_TERMS,
        train_df,
    )
    transformer, _, regression = model.stages
    holdout_df = transformer.transform(
        features.history(spec.last_month, spec.last_month)
    )
    probability = 1 / (1 + F.exp(-log_odds(regression, list(LOG_TERMS))))
    return holdout_df.select(
        *PAIR_KEY, (F.col(TARGET) > 0).alias("sold"), probability.alias("probability")
    )
