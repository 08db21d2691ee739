"""Exponential smoothing forecasts, fitted independently to each shop-item time series.

Each series is stored as a sparse array of its months with sales, so its size is bounded by the history length.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillgrid.model import DEFAULT_SPEC, ITEM, MONTH, PAIR_KEY, TARGET, PanelSpec
from tillgrid.operators.totals import filter_sales_history, build_sparse_panel
from tillgrid.sizing import num_tasks_for
from tillgrid.sources.tables import read_sales

ALPHAS = (0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9)
# Fits whose sums of squared errors (SSE) are within this tolerance are treated as tied.
SSE_TOLERANCE = 1e-9


def _collect_series(panel_df: DataFrame) -> DataFrame:
    """Collect each pair's (month, target) values into a ``points`` array sorted by month."""
    points = F.sort_array(F.collect_list(F.struct(MONTH, TARGET)))
    return (
        panel_df.repartition(num_tasks_for(panel_df), *PAIR_KEY)
        .groupBy(PAIR_KEY)
        .agg(points.alias("points"))
    )


def _make_best_fit_udf(
    alphas: Sequence[float], month_count: int
) -> Callable[[str], Column]:
    """Build an Arrow UDF that maps a series' points to its best alpha, SSE and final level.

    The UDF makes one pass over the months, vectorized across a batch of series and all alphas. Spark's
    higher-order array functions would interpret every step, which is several times slower.
    """
    alpha_grid = np.sort(alphas)[:, np.newaxis]

    def fit(series: pa.Array) -> pa.Array:
        points = series.flatten()
        series_idx = np.arange(len(series))
        lengths = series.value_lengths().to_numpy()
        months = points.field(MONTH).to_numpy()
        values = np.zeros((month_count, len(series)))
        values[months, np.repeat(series_idx, lengths)] = points.field(TARGET).to_numpy()
        first_months = months[np.cumsum(lengths) - lengths]

        level = np.tile(values[first_months, series_idx], (len(alpha_grid), 1))
        sse = np.zeros_like(level)
        for month in range(1, month_count):
            error = (values[month] - level) * (month > first_months)
            sse += error * error
            level += alpha_grid * error

        best_idx = np.argmax(sse <= sse.min(axis=0) + SSE_TOLERANCE, axis=0)
        columns = [
            alpha_grid[best_idx, 0],
            sse[best_idx, series_idx],
            level[best_idx, series_idx],
        ]
        return pa.StructArray.from_arrays(columns, ["alpha", "sse", "forecast"])

    return F.arrow_udf(fit, "alpha double, sse double, forecast double")


def smoothed_forecast(
    spark: SparkSession,
    tables: str,
    spec: PanelSpec = DEFAULT_SPEC,
    alphas: Sequence[float] = ALPHAS,
) -> DataFrame:
    """Forecast each series by exponential smoothing, using the best of ``alphas``. Ties go to the smallest alpha.

    A series runs from the pair's first month to the end of the history, with months without sales filled with 0.
    """
    series_length = spec.scoring_month - F.get("points", 0)[MONTH]
    return (
        _collect_series(build_sparse_panel(read_sales(spark, tables), spec))
        .withColumn("fit", _make_best_fit_udf(alphas, spec.scoring_month)("points"))
        .select(*PAIR_KEY, series_length.alias("series_months"), "fit.*")
    )


def intermittent_forecast(
    spark: SparkSession,
    tables: str,
    spec: PanelSpec = DEFAULT_SPEC,
    weight: float = 0.1,
) -> DataFrame:
    """Forecast intermittent demand as smoothed demand size divided by smoothed demand interval (Croston, 1972).

    The first interval starts at the item's launch, which is its first month with a sales record in any shop.
    """
    sales_df = read_sales(spark, tables)
    launches_df = (
        filter_sales_history(sales_df, spec)
        .groupBy(ITEM)
        .agg(F.min(MONTH).alias("launch"))
    )

    def make_state(month: Column, size: Column, interval: Column) -> Column:
        return F.struct(
            month.alias("month"),
            size.alias("demand_size"),
            interval.alias("demand_interval"),
        )

    def update_state(state: Column, point: Column) -> Column:
        size = (1 - weight) * state.demand_size + weight * point[TARGET]
        return make_state(
            point[MONTH],
            size,
            (1 - weight) * state.demand_interval
            + weight * (point[MONTH] - state.month),
        )

    first_point = F.get("points", 0)
    remaining_points = F.slice("points", 2, F.size("points"))
    final_state = F.col("final")
    initial_state = make_state(
        first_point[MONTH],
        first_point[TARGET],
        first_point[MONTH] - F.col("launch") + 1.0,
    )
    return (
        _collect_series(build_sparse_panel(sales_df, spec).filter(F.col(TARGET) > 0))
        .join(launches_df, ITEM)
        .withColumn("final", F.aggregate(remaining_points, initial_state, update_state))
        .select(
            *PAIR_KEY,
            F.size("points").alias("demand_months"),
            "final.demand_size",
            "final.demand_interval",
            (final_state.demand_size / final_state.demand_interval).alias("forecast"),
        )
    )
