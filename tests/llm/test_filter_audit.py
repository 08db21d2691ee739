import random
from collections import Counter
from fractions import Fraction
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_matches_sql
from tests.llm.corpus import prose, table
from tillgrid.llm.filter_audit import (
    MAX_FILTERS,
    audit_filters,
    evaluate_standard_filters,
)
from tillgrid.llm.queries import filter_interactions
from tillgrid.llm.shapley import compute_shapley_coefficients

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"
LABELS_SCHEMA = "doc_id long, quality int, toxic int"


@pytest.mark.parametrize("players", range(1, MAX_FILTERS + 1))
def test_shapley_coefficients_give_exact_mean_marginal_contribution(players):
    rng = random.Random(players)
    orders = list(permutations(range(players)))
    payoffs = [0, *(rng.randrange(10**18) for _ in range(2**players - 1))]
    contributions = Counter()
    for order in orders:
        coalition = 0
        for player in order:
            contributions[player] += (
                payoffs[coalition | 1 << player] - payoffs[coalition]
            )
            coalition |= 1 << player
    for player, row in enumerate(compute_shapley_coefficients(players)):
        assert sum(a * b for a, b in zip(row, payoffs, strict=True)) == Fraction(
            contributions[player], len(orders)
        )
        assert all((coefficient * len(orders)).denominator == 1 for coefficient in row)


def test_two_filter_audit_matches_hand_computed_values(spark):
    rows = (
        [(True, False, 1)] * 3
        + [(True, True, 0)] * 2
        + [(None, True, 1), (False, None, None)]
    )
    flags_df = table(spark, rows, "x boolean, y boolean, part int")
    audit_df = audit_filters(
        flags_df,
        {"X": F.col("x"), "Y": F.col("y")},
        F.lit(None),
        {"ones": F.col("part") == 1},
    )
    assert sorted(map(tuple, audit_df.collect())) == [
        ("", "XY", 1, 2, 5, 0, 3, 3, 8, "X"),
        ("", "XY", 2, 1, 1, 2, 1, 1, 4, "Y"),
        ("", "YX", 1, 4, 3, 0, 1, 1, 4, "Y"),
        ("", "YX", 2, 1, 3, 2, 3, 3, 8, "X"),
    ]
    with pytest.raises(ValueError, match="one character"):
        audit_filters(flags_df, {"long name": F.col("x")}, F.col("part"))


def test_flags_duplicate_only_when_same_text_has_smaller_id(spark):
    rows = [
        (2, "a", "x"),
        (2, "a", "x"),
        (3, "a", "y"),
        (None, "a", "x"),
        (None, "b", "z"),
        (2, "c", "z"),
    ]
    result = (
        evaluate_standard_filters(table(spark, rows, DOCUMENTS_SCHEMA))
        .select("doc_id", "part", "copied")
        .collect()
    )
    expected = [(2, "x", False)] * 2 + [
        (3, "y", True),
        (None, "x", True),
        (None, "z", False),
        (2, "z", False),
    ]
    assert Counter(map(tuple, result)) == Counter(expected)


def make_edge_case_texts() -> list[str | None]:
    unique_words = [f"w{i}" for i in range(100)]
    boundary_cases = [
        unique_words[:49],
        unique_words[:50],
        unique_words[:65] + ["w0"] * 35,
        unique_words[:64] + ["w0"] * 36,
    ]
    return [
        *map(" ".join, boundary_cases),
        *(
            separator.join(unique_words)
            for separator in "\t\n\v\f\r\xa0\u2003\x1c\x85#$%&*|<"
        ),
        *("A" + "😀" * length for length in (18, 19)),
        *[None, "", " ", "ÄÖÜ", prose(0, 100_000)],
        *[prose(1, 60)] * 30,
    ]


@pytest.mark.parametrize(
    "texts", [make_edge_case_texts(), []], ids=["odd rows", "no rows"]
)
def test_query_matches_sql_on_edge_cases(spark, tmp_path, as_if_huge, texts):
    rng = random.Random(0)
    docs = [
        (doc_id, text, rng.choice(["web", "books", "", None]))
        for doc_id, text in enumerate(texts)
    ]
    labels = [(rng.randrange(70), *rng.choices([0, 1, None], k=2)) for _ in texts]
    table(spark, docs, DOCUMENTS_SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    table(spark, labels, LABELS_SCHEMA).write.parquet(f"{tmp_path}/labels.parquet")
    assert_matches_sql(
        filter_interactions(spark, str(tmp_path)).toArrow(),
        filter_interactions,
        str(tmp_path),
    )


def test_query_matches_sql(spark, medium_tables):
    assert_matches_sql(
        filter_interactions(spark, medium_tables).toArrow(),
        filter_interactions,
        medium_tables,
    )
