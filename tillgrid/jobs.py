"""Job registry. Each job takes a SparkSession and a ``tables`` or ``landing`` directory (or both) and returns a DataFrame."""

from tillgrid.forecasting.baselines import baseline_backtest, last_month_forecast
from tillgrid.forecasting.clusters import item_demand_clusters
from tillgrid.forecasting.demand import (
    demand_forecast,
    forecast_attribute_importance,
    forecast_model_selection,
)
from tillgrid.forecasting.factors import demand_factors
from tillgrid.forecasting.first_sales import unseen_pair_ranking
from tillgrid.forecasting.launches import new_item_forecast
from tillgrid.forecasting.linear import linear_demand_fit
from tillgrid.forecasting.probability import sale_probability
from tillgrid.forecasting.smoothing import intermittent_forecast, smoothed_forecast
from tillgrid.maintenance.aliases import shop_alias_merge
from tillgrid.maintenance.catalog import item_catalog_upsert
from tillgrid.maintenance.categories import panel_recategorize
from tillgrid.maintenance.codes import item_code_book_extend
from tillgrid.maintenance.panel import panel_late_refresh, panel_month_rollover
from tillgrid.maintenance.revision import (
    contract_revision_impact,
    contract_revision_rollout,
)
from tillgrid.maintenance.totals import monthly_totals_upsert
from tillgrid.plans.delivery_gate import delivery_gate
from tillgrid.plans.evolving import evolving_csv_ingest
from tillgrid.plans.features import panel_feature_table
from tillgrid.plans.ingest import (
    checked_ingest,
    csv_type_inference,
    item_csv_scan,
    sales_csv_scan,
)
from tillgrid.plans.inputs import column_profile, footprint_report, narrow_input_tables
from tillgrid.plans.panel import (
    enrich_sales,
    item_category_levels,
    label_encode_keys,
    lagged_panel,
    monthly_totals,
    period_grid,
    sales_revenue,
    training_panel,
    unclipped_panel,
)
from tillgrid.plans.validation import (
    duplicate_rows,
    inferred_contract_check,
    sales_quarantine,
    sales_schema_check,
    validation_report,
)
from tillgrid.reports.coverage import (
    history_span,
    pair_history_gaps,
    period_coverage,
    scoring_cold_start,
)
from tillgrid.reports.drift import scoring_drift_report
from tillgrid.reports.estimates import (
    approx_active_pairs,
    approx_grid_size,
    approx_heavy_items,
    approx_range_bounds,
)
from tillgrid.reports.quality import (
    float_narrowing_loss,
    orphan_keys,
    price_outliers,
    quality_by_shop_month,
)
from tillgrid.reports.revenue import (
    category_revenue_rollup,
    city_monthly_sales,
    price_demand_correlation,
    top_items_by_shop_month,
)
from tillgrid.reports.target import (
    item_age_curve,
    panel_reconciliation,
    target_distribution,
)
from tillgrid.streaming.ingest import stream_csv_ingest
from tillgrid.streaming.monitor import stream_validation_monitor
from tillgrid.streaming.month_close import stream_month_close
from tillgrid.streaming.resent import stream_drop_resent_rows
from tillgrid.streaming.revenue import stream_category_revenue
from tillgrid.streaming.totals import stream_monthly_totals, stream_panel_cells

JOBS = {
    job.__name__: job
    for job in (
        training_panel,
        monthly_totals,
        sales_revenue,
        period_grid,
        unclipped_panel,
        lagged_panel,
        panel_feature_table,
        enrich_sales,
        item_category_levels,
        label_encode_keys,
        column_profile,
        footprint_report,
        narrow_input_tables,
        validation_report,
        sales_schema_check,
        duplicate_rows,
        sales_quarantine,
        inferred_contract_check,
        sales_csv_scan,
        item_csv_scan,
        csv_type_inference,
        checked_ingest,
        delivery_gate,
        evolving_csv_ingest,
        price_demand_correlation,
        category_revenue_rollup,
        city_monthly_sales,
        top_items_by_shop_month,
        target_distribution,
        item_age_curve,
        panel_reconciliation,
        period_coverage,
        history_span,
        scoring_cold_start,
        scoring_drift_report,
        pair_history_gaps,
        approx_grid_size,
        approx_active_pairs,
        approx_range_bounds,
        approx_heavy_items,
        orphan_keys,
        quality_by_shop_month,
        float_narrowing_loss,
        price_outliers,
        monthly_totals_upsert,
        panel_late_refresh,
        panel_month_rollover,
        item_catalog_upsert,
        panel_recategorize,
        item_code_book_extend,
        shop_alias_merge,
        contract_revision_impact,
        contract_revision_rollout,
        stream_csv_ingest,
        stream_monthly_totals,
        stream_panel_cells,
        stream_month_close,
        stream_validation_monitor,
        stream_drop_resent_rows,
        stream_category_revenue,
        last_month_forecast,
        baseline_backtest,
        smoothed_forecast,
        intermittent_forecast,
        linear_demand_fit,
        demand_factors,
        item_demand_clusters,
        demand_forecast,
        forecast_model_selection,
        forecast_attribute_importance,
        sale_probability,
        new_item_forecast,
        unseen_pair_ranking,
    )
}
