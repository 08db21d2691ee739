"""Test the forecasting models against brute-force reference implementations and on held-out months."""

import random

import numpy as np
import pandas as pd
import pytest

from tests import brute_force
from tests.samples import to_row_multiset, make_sale, write_tables
from tillgrid.forecasting.factors import demand_factors
from tillgrid.forecasting.first_sales import recommend_unseen_items
from tillgrid.forecasting.linear import linear_demand_fit
from tillgrid.model import ITEM, MONTH, SHOP, TARGET
from tillgrid.sources.workspace import literal_table


@pytest.fixture(scope="module", params=["odd_tables", "medium_tables"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def output(tables, tmp_path_factory) -> str:
    return str(tmp_path_factory.mktemp("models"))


def rmse(predicted, actual) -> float:
    return float(np.sqrt(np.mean((predicted - actual) ** 2)))


def assert_rows_equal(
    actual: pd.DataFrame, expected: pd.DataFrame, columns: list[str]
) -> None:
    assert sorted(actual[columns].itertuples(index=False)) == sorted(
        expected[columns].itertuples(index=False)
    )


def test_linear_fit_returns_nulls_for_constant_lags(spark, tmp_path):
    tables = write_tables(
        tmp_path, daily_sales=[make_sale(month, 1, 7, 0.3) for month in range(34)]
    )
    assert set(to_row_multiset(linear_demand_fit(spark, tables).drop("term"))) == {
        (None, 31, None)
    }


def assert_factors_fit(spark, tables):
    cells = brute_force.cells(tables)
    factors = demand_factors(spark, tables).toPandas()
    factors_by_column = {
        column: factors[factors.kind == kind].set_index("member_id").sort_index()
        for kind, column in {"month": MONTH, "shop": SHOP, "item": ITEM}.items()
    }
    cells["fitted"] = np.prod(
        [cells[column].map(pdf.factor) for column, pdf in factors_by_column.items()],
        axis=0,
    )
    for column, pdf in factors_by_column.items():
        totals = cells.groupby(column).agg(
            cells=(TARGET, "size"), target=(TARGET, "sum"), fitted=("fitted", "sum")
        )
        assert list(pdf.index) == list(totals.index) and list(pdf.cells) == list(
            totals.cells
        )
        np.testing.assert_allclose(pdf.target_sum, totals.target)
        np.testing.assert_allclose(totals.fitted, totals.target, rtol=0.01)
    assert (
        np.isfinite(factors.factor).all()
        and (np.sign(factors.factor) == np.sign(factors.target_sum)).all()
    )
    if cells[TARGET].any():
        assert [
            factors_by_column[column].factor.mean() for column in (MONTH, SHOP)
        ] == pytest.approx([1, 1])


def test_factors_reproduce_marginal_totals(spark, tables):
    assert_factors_fit(spark, tables)


@pytest.mark.parametrize(
    "sales",
    [
        [make_sale(0, 1, 7, 0.0), make_sale(1, 2, 8, -1.0)],
        [make_sale(0, 1, 7, 3.0), make_sale(5, 2, 8, 9.0), make_sale(6, 3, 9, 0.0)],
        [make_sale(0, 1, 7, 20.0), make_sale(1, 1, 7, 0.0), make_sale(1, 1, 8, 1.0)],
    ],
    ids=[
        "nothing sold",
        "months with nothing in common",
        "an exact fit needs an infinite factor",
    ],
)
def test_factors_fit_degenerate_panels(spark, tmp_path, sales):
    assert_factors_fit(spark, write_tables(tmp_path, daily_sales=sales))


@pytest.mark.parametrize("huge", [False, True])
def test_unseen_item_recommendations_match_brute_force(spark, request, huge):
    if huge:
        request.getfixturevalue("as_if_huge")
    rng = random.Random(3)
    items = [
        (item, float(rng.randrange(12)), rng.choice([0, 0, 1, 2, None]))
        for item in range(80)
    ]
    boost_keys = [
        (shop, category)
        for shop in range(1, 6)
        for category in rng.sample([0, 1, 2], 2)
    ]
    boosts = {key: float(rng.randrange(5)) for key in boost_keys}
    seen = [
        (shop, item, category)
        for shop in range(6)
        for item, _, category in items
        if rng.random() < shop / 5.2
    ]
    expected = set()
    for shop in range(6):
        scores = [
            (log_odds + boosts.get((shop, category), 0), -item)
            for item, log_odds, category in items
            if (shop, item, category) not in seen
        ]
        top_scores = sorted(scores, reverse=True)[:5]
        expected |= {
            (shop, -item, score, rank)
            for rank, (score, item) in enumerate(top_scores, 1)
        }

    boost_rows = [(*key, boost) for key, boost in boosts.items()]
    recommendations = recommend_unseen_items(
        literal_table(spark, zip(range(6)), "shop_id int"),
        literal_table(
            spark, items, "item_id int, log_odds double, item_category_id int"
        ),
        literal_table(
            spark, boost_rows, "shop_id int, item_category_id int, boost double"
        ),
        literal_table(spark, seen, "shop_id int, item_id int, item_category_id int"),
        count=5,
    )
    assert set(to_row_multiset(recommendations)) == expected
