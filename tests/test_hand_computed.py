"""Test reports and simple forecasts against hand-computed results for twelve synthetic sales.

The historical panel cells, listed as shop/item: target, are:

    month 0    1/7: 20 (25 sold)   1/8: 0   2/7: 0   2/8: 0 (2 returned)
    month 1    1/7: 4              1/9: 4
    month 12   1/7: 0 (no count)   1/9: 0   5/7: 0   5/9: 2.5
"""

from math import sqrt

import pytest

from tests.samples import NAN, SALES_HEADER, make_archive_rows, make_sale, write_tables
from tillgrid import PanelSpec
from tillgrid.jobs import JOBS

SALES = [
    make_sale(0, 1, 7, 25.0, price=2.0),
    make_sale(0, 2, 8, -2.0),
    make_sale(0, None, 7, 3.0),
    make_sale(1, 1, 7, 1.0),
    make_sale(1, 1, 7, 1.0),
    make_sale(1, 1, 7, 1.0, received="2021-02-11 23:59:59"),
    make_sale(1, 1, 7, 1.0, received="2021-02-12"),
    make_sale(1, 1, 9, 4.0, price=None),
    make_sale(12, 1, 7, NAN, price=0.07),
    make_sale(12, 1, 7, None, price=0.07),
    make_sale(12, 5, 9, 2.5),
    make_sale(34, 1, 7, 669.0),
]


@pytest.fixture(scope="module")
def tables(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("by_hand"),
        daily_sales=SALES,
        scoring_pairs=[(0, 1, 7), (1, 2, 7), (2, 2, 99), (3, 3, 7), (4, 3, 99)],
        shops=[(1, "!Alpha Mall"), (2, "Alpha"), (3, None)],
        item_catalog=[(7, "Atlas", 0), (8, "atlas", 6), (10, "", None)],
        item_categories=[(0, "Books - Old - Rare")],
        sales_csv_lines=make_archive_rows(
            {
                1: [SALES_HEADER, "126,127,NA,65504.0,1", "-127,0,7,1,1e3", "x"],
                2: [SALES_HEADER],
            }
        ),
    )


def normalize_rows(rows) -> list[str]:
    """Return the rows as sorted strings for comparison, formatting all numbers to nine decimal places."""
    return sorted(
        str(
            [
                f"{value + 0:.9f}" if isinstance(value, int | float) else value
                for value in row
            ]
        )
        for row in rows
    )


def test_smoothing_selects_best_weight_and_breaks_ties_by_smallest(spark, tables):
    # The three series are [20, 4, 0], [0, 0, 0] and, starting in month 1, [4, 0].
    expected = [
        (1, 7, 3, 0.9, 16**2 + 5.6**2, 0.56),
        (2, 8, 3, 0.1, 0, 0),
        (1, 9, 2, 0.1, 16, 3.6),
    ]
    result = JOBS["smoothed_forecast"](spark, tables, PanelSpec(scoring_month=3))
    assert normalize_rows(result.collect()) == normalize_rows(expected)
