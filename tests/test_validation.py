from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.samples import NAN, to_row_multiset
from tests.test_panel import SALES, SALES_SCHEMA
from tillgrid import (
    SALES_CONTRACT,
    BadValueError,
    Contract,
    MissingColumnError,
    WrongTypeError,
    count_violations,
    infer_contract,
    narrow,
    screen_rows,
    validate,
)
from tillgrid.operators import duplicates
from tillgrid.operators.contract import adapt_contract_to_catalog
from tillgrid.plans.validation import (
    read_accepted_sales,
    check_ranges_by_arrival_month,
    inferred_contract_check,
    sales_quarantine,
    sales_schema_check,
)
from tillgrid.sources.tables import read_sales, read_table
from tillgrid.sources.workspace import literal_table

CONTRACT = Contract(
    types={
        "date_block_num": "int32",
        "shop_id": "int32",
        "item_id": "int32",
        "item_price": "float64",
    },
    ranges=SALES_CONTRACT.ranges,
)


def create_sales_df(spark, *extra_rows):
    return literal_table(spark, [*SALES, *extra_rows], SALES_SCHEMA)


def get_violation_counts(df, contract=CONTRACT):
    return {
        (rule, name): count
        for rule, name, count in count_violations(df, contract).collect()
        if count
    }


def test_validate_returns_valid_input_unchanged(spark):
    boundary_df = create_sales_df(
        spark, (33, 59, 22169, 42980.0, 669.0), (0, 0, 0, 0.07, 0.0)
    )
    for df in (
        boundary_df,
        boundary_df.withColumn("note", F.lit("text")),
        boundary_df.filter("false"),
    ):
        assert validate(df, CONTRACT) is df


def test_downcast_boundary_values_satisfy_contract(spark):
    narrowed = narrow(
        create_sales_df(spark, (33, 59, 22169, 42980.0, 669.0), (0, 0, 0, 0.07, 0.0))
    )
    validate(narrowed.table, SALES_CONTRACT)
    float_df = literal_table(spark, [(0.1,)], "x float")
    validate(float_df, Contract(ranges={"x": (0, 0.1)}))


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        ([(34, 2, 100, 1.0, 1.0)], {("range", "date_block_num"): 1}),
        (
            [(0, 2, 100, None, 1.0), (0, 2, 100, NAN, 2.0)],
            {("missing", "item_price"): 2},
        ),
        ([SALES[0], SALES[0]], {("duplicate", "*"): 2}),
        (
            [(0, 2, 100, None, 1.0), (0, 2, 100, NAN, 1.0)],
            {("missing", "item_price"): 2, ("duplicate", "*"): 1},
        ),
        (
            [(0, 2, 100, 1.0, -1.0)],
            {("range", "item_cnt_day"): 1, ("negative", "item_cnt_day"): 1},
        ),
    ],
)
def test_counts_violations_and_raises_for_first_failed_rule(spark, rows, expected):
    df = create_sales_df(spark, *rows)
    assert get_violation_counts(df) == expected
    with pytest.raises(BadValueError) as exc_info:
        validate(df, CONTRACT)
    assert (exc_info.value.rule, exc_info.value.column_name) == next(iter(expected))
    assert exc_info.value.report.filter("first_failure").count() == 1


def test_missing_value_error_lists_all_affected_columns(spark):
    with pytest.raises(ValueError, match=r"shop_id \(1\), item_price \(1\)"):
        validate(create_sales_df(spark, (0, None, 100, None, 1.0)), CONTRACT)


def test_schema_errors_are_raised_before_reading_rows(spark):
    unreadable_df = create_sales_df(spark, SALES[0]).filter(
        F.raise_error(F.lit("a row was read")).isNull()
    )
    with pytest.raises(TypeError, match="shop_id"):
        validate(
            unreadable_df.withColumn("shop_id", F.col("shop_id").cast("bigint")),
            CONTRACT,
        )
    with pytest.raises(MissingColumnError, match="item_id"):
        validate(unreadable_df.drop("item_id"), CONTRACT)
    with pytest.raises(MissingColumnError, match="item_cnt_day"):
        count_violations(unreadable_df.drop("item_cnt_day"), CONTRACT)


def test_schema_check_distinguishes_missing_columns_from_type_mismatches(
    spark, small_tables
):
    contract = Contract(
        types={
            "date_block_num": "int8",
            "item_id": "int8",
            "sale_date": "date",
            "discount": "int8",
        }
    )
    verdicts = dict(
        sales_schema_check(spark, small_tables, contract)
        .select("column_name", "verdict")
        .collect()
    )
    assert verdicts == {
        "date_block_num": "ok",
        "item_id": "mistyped",
        "sale_date": "ok",
        "discount": "absent",
    }


def test_negative_check_covers_undeclared_columns_and_defaults_on_only_with_ranges(
    spark,
):
    df = create_sales_df(spark).withColumn("extra", F.lit(-1))
    assert get_violation_counts(df) == {("negative", "extra"): 5}
    assert get_violation_counts(df, Contract()) == {}
    assert get_violation_counts(df, Contract(check_negative=True)) == {
        ("negative", "extra"): 5
    }


def test_each_rule_can_be_disabled(spark):
    rules = {"type", "range", "negative", "missing", "duplicate"}
    for rule in rules:
        report_df = count_violations(create_sales_df(spark), CONTRACT.without(rule))
        assert {row.rule for row in report_df.collect()} == rules - {rule}
    assert count_violations(create_sales_df(spark), CONTRACT.without(*rules)).isEmpty()
    with pytest.raises(ValueError, match="unknown rules"):
        CONTRACT.without("spelling")


def test_contracts_support_arbitrary_schemas(spark):
    rows = [("a", -1, [1]), ("a", -1, [1]), (None, 5, None)]
    df = literal_table(spark, rows, "count string, `a.b` int, tags array<int>")
    contract = Contract(
        types={"count": "string"}, ranges={"a.b": (-5, 4)}, check_negative=False
    )
    expected = {
        ("range", "a.b"): 1,
        ("missing", "count"): 1,
        ("missing", "tags"): 1,
        ("duplicate", "*"): 1,
    }
    assert get_violation_counts(df, contract) == expected


def test_inferred_contract_accepts_source_data_and_round_trips(spark, tmp_path):
    df = create_sales_df(spark).withColumns(
        {"big": F.lit(2**62 + 1), "note": F.lit("text")}
    )
    contract = infer_contract(df)
    assert (
        contract.ranges["big"] == (2**62 + 1, 2**62 + 1)
        and "note" not in contract.ranges
    )
    validate(df, contract)
    assert infer_contract(df, ranges={}).ranges == {}

    contract.save(spark, f"{tmp_path}/contract.json")
    assert Contract.load(spark, f"{tmp_path}/contract.json") == contract


def test_saved_contract_is_reused_and_rejects_incompatible_schemas(
    spark, small_tables, odd_tables, tmp_path
):
    inferred_contract_check(spark, small_tables, str(tmp_path))
    saved_json = (tmp_path / "sales_contract.json").read_text()
    inferred_contract_check(spark, odd_tables, str(tmp_path)).collect()
    assert (tmp_path / "sales_contract.json").read_text() == saved_json

    contract = Contract.load(spark, f"{tmp_path}/sales_contract.json")
    sales_df = read_sales(spark, odd_tables)
    check_ranges_by_arrival_month(sales_df.withColumn("extra", F.lit(1)), contract)
    with pytest.raises(MissingColumnError):
        check_ranges_by_arrival_month(sales_df.drop("item_price"), contract)
    with pytest.raises(WrongTypeError):
        check_ranges_by_arrival_month(
            sales_df.withColumn("shop_id", F.col("shop_id").cast("int")), contract
        )


def test_union_of_accepted_and_quarantined_rows_equals_input(
    spark, odd_tables, tmp_path
):
    quarantined_df = sales_quarantine(spark, odd_tables, str(tmp_path)).drop(
        "reason", "column_name"
    )
    accepted_df = read_accepted_sales(spark, str(tmp_path))
    assert to_row_multiset(accepted_df) + to_row_multiset(
        quarantined_df
    ) == to_row_multiset(read_sales(spark, odd_tables))
    validate(
        accepted_df,
        adapt_contract_to_catalog(
            read_table(spark, odd_tables, "item_catalog")
        ).without("type"),
    )


def test_skewed_duplicate_group_is_spread_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(duplicates, "COPIES_PER_PIECE", 10)
    validated_df = screen_rows(
        literal_table(spark, [(1,)] * 1_005 + [(2,)], "x int"), Contract()
    )
    assert to_row_multiset(validated_df) == Counter(
        {(1, "duplicate", None): 1_004, (1, None, None): 1, (2, None, None): 1}
    )
    assert (
        validated_df.groupBy(F.spark_partition_id())
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 300
    )
