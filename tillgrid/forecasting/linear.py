"""An interpretable forecast: least-squares regression of the target on each pair's lagged targets."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillgrid.functions.numeric import total
from tillgrid.model import DEFAULT_SPEC, MONTH, TARGET, PanelSpec
from tillgrid.operators.grid import Grid, active_shops, compute_monthly_grid_sizes
from tillgrid.operators.lags import lag_name, nonzero_lagged_cells
from tillgrid.operators.totals import filter_sales_history, build_sparse_panel
from tillgrid.sources.tables import read_sales
from tillgrid.sources.workspace import literal_table

# The terms are treated as linearly dependent if their scaled Gram matrix has an eigenvalue below this threshold.
RANK_TOLERANCE = 1e-12


def linear_demand_fit(
    spark: SparkSession,
    tables: str,
    spec: PanelSpec = DEFAULT_SPEC,
    lags: Sequence[int] = (1, 2, 3),
) -> DataFrame:
    """Regress the target on an intercept and its monthly ``lags``, over all cells including those with no sales.

    A cell whose target and lags are all 0 contributes only to the row count in the normal equations. The sums
    are therefore aggregated over nonzero cells only, and the row count comes from the grid size.
    """
    history_df = filter_sales_history(read_sales(spark, tables), spec)
    is_training_month = F.col(MONTH) >= max(lags)
    lagged_df = nonzero_lagged_cells(
        Grid(active_shops(history_df)), build_sparse_panel(history_df, spec), lags
    ).filter(is_training_month)
    cell_count = (
        compute_monthly_grid_sizes(history_df.filter(is_training_month))
        .agg(total("cells"))
        .first()[0]
    )

    terms = ["intercept", *map(lag_name, lags)]
    product_sums = (
        total(F.col(a) * F.col(b))
        for a, b in combinations_with_replacement([*terms, TARGET], 2)
    )
    upper_triangle = np.zeros((len(terms) + 1,) * 2)
    upper_triangle[np.triu_indices_from(upper_triangle)] = (
        lagged_df.withColumn("intercept", F.lit(1.0)).agg(*product_sums).first()
    )
    upper_triangle[0, 0] = cell_count

    coefficients, rmse = _solve(upper_triangle + np.triu(upper_triangle, 1).T) or (
        [None] * len(terms),
        None,
    )
    return literal_table(
        spark,
        [
            (term, coefficient, cell_count, rmse)
            for term, coefficient in zip(terms, coefficients, strict=True)
        ],
        "term string, coefficient double, cells bigint, rmse double",
    )


def _solve(sums: np.ndarray) -> tuple[list[float], float] | None:
    """Return coefficients and RMSE from the cross-product matrix of (1, terms..., target), or None if singular."""
    gram = sums[:-1, :-1]
    moments = sums[:-1, -1]
    target_sum_squares = sums[-1, -1]
    cell_count = sums[0, 0]
    scale = np.sqrt(np.diag(gram))
    if (
        not scale.all()
        or np.linalg.eigvalsh(gram / np.outer(scale, scale))[0] < RANK_TOLERANCE
    ):
        return None
    coefficients = np.linalg.solve(gram, moments)
    return coefficients.tolist(), math.sqrt(
        max(target_sum_squares - coefficients @ moments, 0.0) / cell_count
    )
