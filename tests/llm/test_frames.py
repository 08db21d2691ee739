import pytest

from tests.samples import to_row_multiset
from tillgrid.llm import frames
from tillgrid.llm.frames import prefilter_by_keys, store, with_findings


@pytest.fixture(scope="module")
def rows_and_findings(spark):
    df = spark.range(5_000).selectExpr(
        "struct(nullif(id, 0) as id) as doc", "id as text"
    )
    return df, store(df.filter("text % 10 = 0").withColumnRenamed("text", "finding"))


@pytest.mark.parametrize(
    "cells", [frames.SIEVE_CELLS, 32, 1], ids=["roomy", "crowded", "too small"]
)
def test_join_result_is_independent_of_prefilter_size(
    rows_and_findings, monkeypatch, cells
):
    monkeypatch.setattr(frames, "SIEVE_CELLS", cells)
    df, findings_df = rows_and_findings
    for how in "inner", "left", "left_anti":
        assert to_row_multiset(with_findings(df, findings_df, how)) == to_row_multiset(
            df.join(findings_df, "doc", how)
        )


def test_prefilter_has_low_false_positive_rate(rows_and_findings):
    candidate_count, excluded_count = (
        df.count() for df in prefilter_by_keys(*rows_and_findings)
    )
    assert 500 <= candidate_count < 600 and candidate_count + excluded_count == 5_000
