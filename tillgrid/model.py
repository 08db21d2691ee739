"""Column names of the retail tables and the panel configuration."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

MONTH = "date_block_num"
SHOP = "shop_id"
ITEM = "item_id"
PRICE = "item_price"
UNITS = "item_cnt_day"
SALE_DATE = "sale_date"
RECEIVED = "received_at"

REQUEST_ID = "id"
SHOP_NAME = "shop_name"
ITEM_NAME = "item_name"
CATEGORY = "item_category_id"
CATEGORY_NAME = "item_category_name"

CITY = "city_id"
MAIN_CATEGORY = "main_category_id"
MINOR_CATEGORY = "minor_category_id"
MONTHLY_UNITS = "item_cnt_month"
TARGET = "target"

PAIR_KEY = [SHOP, ITEM]
CELL_KEY = [MONTH, SHOP, ITEM]
SALES_FIELDS = [MONTH, SHOP, ITEM, PRICE, UNITS]
SALE_COLUMNS = [*SALES_FIELDS, SALE_DATE]
PANEL_COLUMNS = [
    MONTH,
    SHOP,
    MONTHLY_UNITS,
    ITEM,
    CITY,
    CATEGORY,
    MAIN_CATEGORY,
    MINOR_CATEGORY,
]


@dataclass(frozen=True)
class PanelSpec:
    """The month range and target clipping bounds of a panel.

    Months are numbered from 0, and month 0 starts on ``first_day``. The history is every month before
    ``scoring_month``, the month to forecast.
    """

    scoring_month: int = 34
    clip_low: float = 0.0
    clip_high: float = 20.0
    first_day: date = date(2021, 1, 1)

    def __post_init__(self) -> None:
        if self.scoring_month < 1:
            raise ValueError("scoring_month must leave at least one month of history")
        if self.clip_low > self.clip_high:
            raise ValueError("clip_low must not exceed clip_high")

    @property
    def last_month(self) -> int:
        """The last month of the history."""
        return self.scoring_month - 1


DEFAULT_SPEC = PanelSpec()
