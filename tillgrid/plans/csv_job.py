"""End-to-end job that builds and stores the training panel from a folder of five CSV inputs."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession

from tillgrid.model import (
    CATEGORY,
    CATEGORY_NAME,
    CELL_KEY,
    CITY,
    DEFAULT_SPEC,
    ITEM,
    ITEM_NAME,
    MAIN_CATEGORY,
    MINOR_CATEGORY,
    MONTH,
    PRICE,
    REQUEST_ID,
    SHOP,
    SHOP_NAME,
    UNITS,
    PanelSpec,
)
from tillgrid.operators.contract import Contract, adapt_contract_to_catalog
from tillgrid.operators.narrowing import (
    NarrowingResult,
    cast_numeric_columns,
    estimate_memory_footprint,
    narrow,
    observe_extremes,
)
from tillgrid.operators.panel import build_panel
from tillgrid.operators.validation import validate
from tillgrid.plans.inputs import union_reports
from tillgrid.plans.panel import panel_table
from tillgrid.session import run_in_parallel
from tillgrid.sources import files
from tillgrid.sources.csv import load_csv
from tillgrid.sources.inference import infer_numeric_types
from tillgrid.sources.store import StoredTable
from tillgrid.sources.tables import Inputs

# Relative path of each input, which may be a file or a folder of files.
CSV_FILES = {
    "daily_sales": "train.csv",
    "scoring_pairs": "test.csv",
    "shops": "shops.csv",
    "item_catalog": "items.csv",
    "item_categories": "item_categories.csv",
}

_NUMERIC_TYPES = {
    **dict.fromkeys(
        [MONTH, SHOP, ITEM, REQUEST_ID, CATEGORY, CITY, MAIN_CATEGORY, MINOR_CATEGORY],
        "bigint",
    ),
    **dict.fromkeys([PRICE, UNITS], "double"),
}
_NAME_COLUMNS = {SHOP_NAME, ITEM_NAME, CATEGORY_NAME}


def load_csv_inputs(
    spark: SparkSession,
    folder: str,
    multi_line_items: bool = False,
    profiles: Mapping[str, Observation] | None = None,
) -> Inputs:
    """Load the five inputs in ``folder``, with ids as 64-bit integers, amounts as doubles and other numeric types inferred.

    Multi-line fields require extra passes over a large file. They are always allowed in the small shop and category
    tables, but in the growing item catalog only with ``multi_line_items``. If ``profiles`` is given, loading also
    collects each input's metrics for ``narrow`` using ``observe_extremes``.
    """
    multi_line = {
        "shops": True,
        "item_categories": True,
        "item_catalog": multi_line_items,
    }

    def load_input(name: str) -> DataFrame:
        observe = (
            partial(observe_extremes, observation=profiles[name]) if profiles else None
        )
        df = load_csv(
            spark,
            f"{folder}/{CSV_FILES[name]}",
            _NUMERIC_TYPES,
            multi_line.get(name, False),
            observe,
        )
        undeclared_columns = [
            column
            for column in df.columns
            if column.lower() not in {*_NUMERIC_TYPES, *_NAME_COLUMNS}
        ]
        return infer_numeric_types(df, undeclared_columns)

    return Inputs(*run_in_parallel(spark, load_input, Inputs._fields))


def panel_from_csv(
    spark: SparkSession,
    folder: str,
    output: str,
    spec: PanelSpec = DEFAULT_SPEC,
    contract: Contract | None = None,
    multi_line_items: bool = False,
) -> DataFrame:
    """Load and narrow the five CSV inputs in ``folder``, validate the sales and store the training panel.

    Writes the tables ``footprint`` (memory saved by narrowing) and ``panel`` to ``output``. The first violated rule
    raises before any panel is written. Reruns on the same files and settings are idempotent, even after an interrupted
    run; otherwise the new panel replaces the old one once it is complete. By default the sales must satisfy the
    declared contract, with months before the scoring month and item ids up to the catalog's maximum.
    """

    def build() -> DataFrame:
        profiles = {name: Observation() for name in Inputs._fields}
        raw_inputs = load_csv_inputs(spark, folder, multi_line_items, profiles)
        return _validate_and_build_panel(
            spark, raw_inputs, profiles, output, spec, contract
        )

    panel = panel_table(spark, output)
    paths = [f"{folder}/{name}" for name in CSV_FILES.values()]
    panel.build_once(files.fingerprint(spark, paths, spec, contract), build)
    return panel.read()


def _validate_and_build_panel(
    spark: SparkSession,
    raw_inputs: Inputs,
    profiles: Mapping[str, Observation],
    output: str,
    spec: PanelSpec,
    contract: Contract | None,
) -> DataFrame:
    contract = contract or adapt_contract_to_catalog(
        raw_inputs.item_catalog
    ).with_id_limit(MONTH, spec.last_month)

    def narrow_input(name: str) -> NarrowingResult:
        return narrow(
            getattr(raw_inputs, name),
            contract.types if name == "daily_sales" else None,
            profiles[name],
        )

    sales_result, *other_results = run_in_parallel(spark, narrow_input, Inputs._fields)
    footprint_df = union_reports(
        estimate_memory_footprint(result.chosen)
        for result in [sales_result, *other_results]
    )
    StoredTable(spark, f"{output}/footprint").overwrite(footprint_df)

    validate(raw_inputs.daily_sales, contract, sales_result.types)

    # Downcast only the keys, which is lossless. Units keep their original type because downcasting floats can lose precision.
    sales_df = cast_numeric_columns(
        raw_inputs.daily_sales,
        {name: dtype for name, dtype in sales_result.types.items() if name in CELL_KEY},
    )
    return build_panel(
        Inputs(sales_df, *(result.table for result in other_results)), spec
    )
