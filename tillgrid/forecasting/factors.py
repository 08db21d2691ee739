"""Decompose the target into month, shop and item factors using iterative proportional fitting (IPF).

The factors are fitted so that their products sum to the observed total of every month, shop and item.
Within a month the grid is a cross join of shops and items, so the fitted monthly total is the month factor
times the sum of its shop factors times the sum of its item factors. Substituting out the month factors
decouples shops from items, and each satisfies

    factor = member total / (sum, over its active months, of month total / month's sum of factors).

The fixed-point iteration runs on one row per distinct set of active months. It never rescans the grid or the
sales, and each iteration collects only one value per month to the driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillgrid.model import DEFAULT_SPEC, ITEM, MONTH, SHOP, TARGET, PanelSpec
from tillgrid.operators.totals import build_sparse_panel
from tillgrid.session import run_in_parallel
from tillgrid.sources.tables import read_sales
from tillgrid.sources.workspace import checkpoint, literal_table, materialize

MAX_ITERATIONS = 2_000


def _safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return np.divide(
        numerator, denominator, out=np.zeros_like(numerator), where=denominator > 0
    )


def _sum_over_active_months(values: np.ndarray) -> Column:
    return F.aggregate(
        "months", F.lit(0.0), lambda acc, month: acc + F.lit(values)[month]
    )


def _factor_expr(weights: np.ndarray) -> Column:
    return F.zeroifnull(F.try_divide("target_sum", _sum_over_active_months(weights)))


def _fit_factors(
    members_df: DataFrame,
    totals: np.ndarray,
    member_counts: np.ndarray,
    tolerance: float,
) -> tuple[Column, np.ndarray]:
    """Return a column expression for the factor of each row in ``members_df``, and the factor sums per month."""
    patterns_df = checkpoint(
        members_df.groupBy("months").agg(F.sum("target_sum").alias("target_sum"))
    )
    weights = previous_update = _safe_divide(totals, member_counts)
    previous_error, momentum_steps = np.inf, 0
    for _ in range(MAX_ITERATIONS):
        exploded_df = patterns_df.withColumn("factor", _factor_expr(weights)).select(
            F.explode("months").alias(MONTH), "factor"
        )
        factor_sums = np.zeros_like(totals)
        for month, factor_sum in exploded_df.groupBy(MONTH).sum("factor").collect():
            factor_sums[month] = factor_sum
        error = _safe_divide(np.abs(weights * factor_sums - totals), totals).max()
        if error <= tolerance:
            return _factor_expr(weights), factor_sums
        # Nesterov momentum, restarted whenever the error increases. Sparse panels need 10x the iterations without it.
        update = _safe_divide(totals, factor_sums)
        momentum_steps = momentum_steps + 1 if error < previous_error else 0
        weights = update * _safe_divide(update, previous_update) ** (
            momentum_steps / (momentum_steps + 3)
        )
        previous_update, previous_error = update, error
    raise RuntimeError(f"the factors did not settle within {MAX_ITERATIONS} passes")


def demand_factors(
    spark: SparkSession,
    tables: str,
    spec: PanelSpec = DEFAULT_SPEC,
    tolerance: float = 0.005,
) -> DataFrame:
    """Fit a demand factor per month, shop and item, adjusted for changes in which shops and items are active.

    Fitted totals match observed totals within ``tolerance``. Month and shop factors are normalized to a mean of 1.
    """
    marginals_df = materialize(
        build_sparse_panel(read_sales(spark, tables), spec)
        .groupingSets([[MONTH, SHOP], [MONTH, ITEM]], MONTH, SHOP, ITEM)
        .agg(F.sum(TARGET).alias(TARGET))
    )
    shops_df, items_df = (
        marginals_df.filter(F.col(key).isNotNull())
        .groupBy(F.col(key).alias("member_id"))
        .agg(
            F.sort_array(F.collect_list(MONTH)).alias("months"),
            F.sum(TARGET).alias("target_sum"),
        )
        for key in (SHOP, ITEM)
    )
    monthly_stats = np.zeros((spec.scoring_month, 3))
    month_total = F.sum(F.when(F.col(SHOP).isNotNull(), F.col(TARGET)))
    for month, *stats in (
        marginals_df.groupBy(MONTH)
        .agg(month_total, F.count(SHOP), F.count(ITEM))
        .collect()
    ):
        monthly_stats[month] = stats
    totals, shop_counts, item_counts = monthly_stats.T

    (shop_factor, shop_sums), (item_factor, item_sums) = run_in_parallel(
        spark,
        lambda args: _fit_factors(args[0], totals, args[1], tolerance),
        [(shops_df, shop_counts), (items_df, item_counts)],
    )
    active_months = np.flatnonzero(shop_counts)
    month_factors = _safe_divide(totals, shop_sums * item_sums)
    month_mean = (
        float(month_factors[active_months].mean()) if month_factors.any() else 1.0
    )
    shop_mean = shops_df.agg(F.avg(shop_factor)).first()[0] or 1.0

    def build_factor_rows(
        kind: str, members_df: DataFrame, cells_per_month: np.ndarray, factor: Column
    ) -> DataFrame:
        cell_count = _sum_over_active_months(cells_per_month).cast("bigint")
        return members_df.select(
            F.lit(kind), "member_id", cell_count, "target_sum", factor
        )

    month_cells = shop_counts * item_counts
    month_rows = [
        ("month", int(m), int(month_cells[m]), totals[m], month_factors[m] / month_mean)
        for m in active_months
    ]
    schema = (
        "kind string, member_id bigint, cells bigint, target_sum double, factor double"
    )
    return (
        literal_table(spark, month_rows, schema)
        .union(
            build_factor_rows("shop", shops_df, item_counts, shop_factor / shop_mean)
        )
        .union(
            build_factor_rows(
                "item", items_df, shop_counts, item_factor * shop_mean * month_mean
            )
        )
    )
