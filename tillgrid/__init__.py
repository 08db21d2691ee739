"""Retail sales preparation and demand forecasting on Spark.

This module exports the most commonly used operators. See ``tillgrid.jobs`` for the built-in jobs.
"""

from tillgrid.errors import (
    BadValueError,
    ContractError,
    MissingColumnError,
    WrongTypeError,
)
from tillgrid.model import PanelSpec
from tillgrid.operators.contract import SALES_CONTRACT, Contract, infer_contract
from tillgrid.operators.dimensions import enrich
from tillgrid.operators.grid import full_grid, history_cells
from tillgrid.operators.narrowing import narrow
from tillgrid.operators.totals import sum_by_cell
from tillgrid.operators.validation import count_violations, screen_rows, validate
from tillgrid.plans.csv_job import panel_from_csv
from tillgrid.session import get_session
from tillgrid.sources.csv import read_csv
from tillgrid.sources.inference import infer_csv
from tillgrid.sources.tables import Inputs

__all__ = [
    "SALES_CONTRACT",
    "BadValueError",
    "Contract",
    "ContractError",
    "Inputs",
    "MissingColumnError",
    "PanelSpec",
    "WrongTypeError",
    "count_violations",
    "enrich",
    "full_grid",
    "get_session",
    "history_cells",
    "infer_contract",
    "infer_csv",
    "narrow",
    "panel_from_csv",
    "read_csv",
    "screen_rows",
    "sum_by_cell",
    "validate",
]
