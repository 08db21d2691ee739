"""Pandas reference implementation of the panel, for testing jobs that cannot be expressed in SQL."""

import pandas as pd

from tillgrid.model import CELL_KEY, ITEM, MONTH, SHOP, TARGET, UNITS


def table(tables_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{tables_dir}/{name}.parquet")


def history(tables_dir: str) -> pd.DataFrame:
    sales = (
        table(tables_dir, "daily_sales")
        .dropna(subset=CELL_KEY)
        .astype(dict.fromkeys(CELL_KEY, "int64"))
    )
    return sales[sales[MONTH].between(0, 33)]


def cells(tables_dir: str) -> pd.DataFrame:
    """Return every historical (month, shop, item) cell with its target and lags 1 to 3."""
    sales = history(tables_dir)
    grid = (
        sales[[MONTH, SHOP]]
        .drop_duplicates()
        .merge(sales[[MONTH, ITEM]].drop_duplicates())
    )
    monthly_units = sales.groupby(CELL_KEY)[UNITS].sum().clip(0, 20).reset_index()
    for lag, name in enumerate([TARGET, "lag_1", "lag_2", "lag_3"]):
        grid = grid.merge(
            monthly_units.assign(**{MONTH: monthly_units[MONTH] + lag}).rename(
                columns={UNITS: name}
            ),
            how="left",
            on=CELL_KEY,
        )
    return grid.fillna(0)
