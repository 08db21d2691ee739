"""Cold-start forecasts for the first month of items with no sales history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillgrid.forecasting.features import PanelFeatures
from tillgrid.forecasting.models import rmse, term_builder
from tillgrid.functions.numeric import clip_target
from tillgrid.model import CELL_KEY, DEFAULT_SPEC, MONTH, TARGET, PanelSpec

# Candidate prior strengths: the weight of the parent-level estimate, as a pseudo-count of launches.
PRIOR_CANDIDATES = [1, 10, 100, 1_000, 10_000]


def tune_priors(
    launches_df: DataFrame, spec: PanelSpec = DEFAULT_SPEC
) -> tuple[int, int]:
    """Grid-search the family and category priors that minimize RMSE on ``launches_df``. Ties go to larger priors."""
    prior_cols = ["family_prior", "category_prior"]
    for prior_col in prior_cols:
        launches_df = launches_df.withColumn(
            prior_col, F.explode(F.lit(PRIOR_CANDIDATES))
        )
    predictions_df = (
        term_builder(*prior_cols)
        .transform(launches_df)
        .withColumn("prediction", clip_target("expected", spec))
    )
    best_row = (
        predictions_df.groupBy(prior_cols)
        .agg(rmse().alias("error"))
        .orderBy("error", *map(F.desc, prior_cols))
        .first()
    )
    return best_row[:2] if best_row else (PRIOR_CANDIDATES[-1], PRIOR_CANDIDATES[-1])


def new_item_forecast(
    spark: SparkSession,
    tables: str,
    spec: PanelSpec = DEFAULT_SPEC,
    backtest_months: int = 6,
    output: str | None = None,
) -> DataFrame:
    """Forecast the scoring pairs of new items, and backtest on the launches of the last ``backtest_months``.

    The forecast is based on earlier launches in the same category, scaled by shop size and the shop's category
    affinity. Categories with few launches are shrunk toward their family, and families toward the global
    estimate. The shrinkage priors are tuned on launches before the first forecast month.
    """
    features = PanelFeatures.of(spark, tables, spec, output)
    first_month = spec.scoring_month - backtest_months
    transformer = term_builder(
        *tune_priors(features.launches(1).filter(F.col(MONTH) < first_month), spec)
    )
    cells_df = features.launches(first_month).unionByName(
        features.scoring().filter(F.col("item_age") == 0)
    )
    return transformer.transform(cells_df).select(
        *CELL_KEY, TARGET, clip_target("expected", spec).alias("prediction")
    )
